"""Web archives (WARC): writing, normalising a monolithic gzip, and reading by offset.

Crawlers often compress a whole WARC file as one gzip stream, which can only be
read from its start. The normaliser inflates such a file once and rewrites every
record as a gzip member of its own, with a sidecar index of offsets, so that any
record can be read alone. Records whose payload an earlier record holds become
revisits, which name that record instead of repeating it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.llm.store import open_folder, written
from driveline.session import new_run_dir
from driveline.sources.tables import load

#: A new archive begins after this many plain bytes.
ARCHIVE_BYTES = 64_000_000
GZIP_LEVEL = 6
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def block_head(size: int) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record; control characters in header values are percent-encoded."""
    clean = lambda v: re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", v) if " " in v or not v.isprintable() else v
    lines = [f"{k}: {clean(v)}" for k, v in [*headers.items(), ("Content-Length", str(len(block)))]]
    return "\r\n".join(["WARC/1.1", *lines]).encode("utf-8", "replace") + END + block + END


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a plain WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue  # between records
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as whole-file gzip archives; return (archive, place, page_id, digest, size), a row for each record.

    Each scan task streams its rows into archives of about ARCHIVE_BYTES. A task
    that runs twice writes other files, which nothing refers to.
    """
    kind = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        out, size, place, name = None, 0, 0, ""
        for batch in batches:
            rows = []
            for page_id, known, url, html in batch.itertuples(index=False, name=None):
                if out is None or size > ARCHIVE_BYTES:
                    if out:
                        out.close(), raw.close()
                    name = f"crawl-{uuid.uuid4().hex}.warc.gz"
                    raw = store.open_output_stream(f"{path}/{name}", compression=None)
                    out, size, place = gzip.GzipFile(filename="", fileobj=raw, mode="wb", compresslevel=GZIP_LEVEL, mtime=0), 0, 0
                payload = (html or "").encode("utf-8", "surrogatepass")
                digest = payload_digest(payload)
                headers = {
                    "WARC-Type": "response",
                    "WARC-Record-ID": f"<{RECORD_ID}{known}>",
                    "WARC-Date": DATE,
                    "WARC-Target-URI": url or "about:blank",
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "Content-Type": "application/http;msgtype=response",
                }
                data = record(headers, block_head(len(payload)) + payload)
                out.write(data)
                rows.append((name, place, page_id, digest, len(payload)))
                size, place = size + len(data), place + 1
            yield pd.DataFrame(rows, columns=["archive", "place", "page_id", "digest", "size"]).astype({"page_id": batch.dtypes.iloc[0]})
        if out:
            out.close(), raw.close()

    named = pages.select("page_id", F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("known"), "url", "html")
    return written(named.mapInPandas(run, f"archive string, place long, page_id {kind}, digest string, size long"), "warc_records")


def repeats(held: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(archive, place, original): records whose payload, of at least ``min_bytes``, a record with a smaller page_id holds.

    Of rows that share the smallest page_id, all stay responses; a null page_id
    is never an original where another exists.
    """
    firsts = held.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    firsts = written(firsts.where("n > 1 and original is not null").drop("n"), "warc_originals")
    return held.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("original"))).select("archive", "place", F.col("original").cast("string").alias("original"))


def normalise(archives: DataFrame, folder: str, revisits: DataFrame) -> DataFrame:
    """Rewrite each of ``archives`` (archive) with a gzip member for each record; return (archive, normalised, records).

    ``revisits`` (archive, place, original) names the records to turn into
    revisits. An archive is inflated once, as a stream, by one task; its index
    lies beside the new file as ``<name>.idx``, one JSON line for each record:
    offset, length and record id.
    """
    changes = revisits.groupBy("archive").agg(F.map_from_entries(F.collect_list(F.struct("place", "original"))).alias("originals"))
    tasks = max(1, archives.count())  # an archive each, though their rows are tiny
    work = archives.join(changes, "archive", "left").select("archive", F.to_json("originals").alias("originals"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        for batch in batches:
            for archive, originals in batch.itertuples(index=False, name=None):
                known = json.loads(originals) if originals else {}
                name, index, at = f"records-{uuid.uuid4().hex}.warc.gz", [], 0
                with store.open_input_stream(f"{path}/{archive}", compression=None) as raw, store.open_output_stream(f"{path}/{name}", compression=None) as out:
                    for place, (headers, block) in enumerate(records(gzip.GzipFile(fileobj=raw))):
                        if original := known.get(str(place)):
                            block = block[: block.index(END) + len(END)]  # the HTTP head alone, which has the payload's size
                            headers |= {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{original}>"}
                        headers.pop("Content-Length")
                        packer = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
                        member = packer.compress(record(headers, block)) + packer.flush()
                        out.write(member)
                        index.append(json.dumps({"offset": at, "length": len(member), "id": headers["WARC-Record-ID"]}))
                        at += len(member)
                with store.open_output_stream(f"{path}/{name}.idx") as out:
                    out.write("\n".join(index).encode())
                yield pd.DataFrame({"archive": [archive], "normalised": [name], "records": [len(index)]})

    return written(work.repartition(tasks).mapInPandas(run, "archive string, normalised string, records long"), "warc_normalised")


def read_records(files: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """Read every record of ``files`` (normalised) through its index, each by its own offset.

    Returns (page_id, url, payload_bytes, payload_digest, record_type,
    refers_to). Size and digest are those of the full payload: measured for
    responses, taken from the record's headers for revisits.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        for batch in batches:
            for name in batch["normalised"]:
                with store.open_input_file(f"{path}/{name}.idx") as f:
                    index = [json.loads(x) for x in f.read().splitlines()]
                rows = []
                with store.open_input_file(f"{path}/{name}") as f:
                    for entry in index:
                        f.seek(entry["offset"])
                        (headers, block), = records(gzip.GzipFile(fileobj=io.BytesIO(f.read(entry["length"]))))
                        head, _, payload = block.partition(END)
                        if headers["WARC-Type"] == "revisit":
                            size, digest = int(head.rpartition(b"Content-Length: ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        else:
                            size, digest = len(payload), payload_digest(payload)
                        ids = [headers.get(k, "").strip("<>").removeprefix(RECORD_ID) or None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                        rows.append((ids[0], headers["WARC-Target-URI"], size, digest, headers["WARC-Type"], ids[1]))
                yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    read = files.select("normalised").repartition(max(1, files.count())).mapInPandas(run, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return read.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")}).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages``, normalise the archives and read all records back.

    A null html has an empty payload, a null url becomes ``about:blank``, a null
    page_id stays null. Repeated rows have a record each. Extra columns are
    ignored, and an empty table gives an empty one.
    """
    folder = new_run_dir(pages.sparkSession, "warc_files")
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    held = write_archives(pages, folder)
    files = normalise(held.select("archive").distinct(), folder, repeats(held, min_bytes))
    return read_records(files, folder, pages.schema["page_id"].dataType.simpleString())


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as a record of a normalised web archive."""
    return archive_pages(load(spark, tables_dir, "pages"))
