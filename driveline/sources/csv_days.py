"""Read a folder tree of daily snapshot CSV files, binding columns by name.

Day files may list their columns in any order and may lack some. A plain
multi-file CSV read binds fields by position, taking the first file's
header for all files, which silently swaps or drops columns. Here every
file's own header decides:

1. ``spark.read.text`` yields every line with its file and split offset.
   The first line read from the split that starts at offset 0 is that
   file's header: one row per file, a small table.
2. Each other line is parsed with ``from_csv`` (quotes handled) into
   positional text fields, and each output column takes the field at the
   position its name has in the line's own header.
3. Values are cast by column name: dates, 0/1 failure flags, capacities and
   raw SMART counts as integers, normalized SMART values as doubles. A value
   that is none of its column's type is null; ``16.0`` is the integer 16.

The result has the columns of the ``drive_days`` table (with ``loaded_at`` =
the file's modification time), the place of each line, and a ``day_files``
listing, so every snapshot job runs on raw files unchanged. Files that a table
keeps as arrays of lines are read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.operators.joins import bounded_broadcast
from driveline.schema import BASE_COLUMNS, DATE, KEY, smart_order
from driveline.session import checkpoint_dir
from driveline.sources.snapshots import LINE


def column_type(name: str) -> str:
    if name == "date":
        return "date"
    if name == "failure":
        return "int"
    if name in ("capacity_bytes", "hard_live_cost", "row_id") or (name.startswith("smart_") and name.endswith("_raw")):
        return "bigint"
    if name.startswith("smart_") and name.endswith("_normalized"):
        return "double"
    return "string"


def _relative(path_col, root: str):
    prefix = root.rstrip("/") + "/"
    stripped = F.regexp_replace(path_col, r"^file:", "")
    return F.when(stripped.startswith(prefix), F.substring(stripped, len(prefix) + 1, 1 << 30)).otherwise(stripped)


def list_files(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """Every file under ``root`` (any depth): path, name, folder, size and modification time.

    The binary-file source is used only for its listing; file contents are not read.
    """
    base = relative_to if relative_to is not None else root
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    path = _relative(F.col("path"), _plain(base))
    return listing.select(
        path.alias("file_path"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("file_name"),
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("folder"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def _plain(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def typed(text, name: str):
    """A text field as the type of column ``name``; null when it is empty or not of that type."""
    kind = column_type(name)
    text = F.when(text != "", text)
    if kind == "date":
        text = F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text)
    elif kind in ("int", "bigint"):
        number = text.try_cast("decimal(38,18)")
        text = F.when(number == F.floor(number), F.floor(number))
    return text.try_cast(kind).alias(name)


def header_names(line):
    """Column names of a header line."""
    return F.transform(F.split(line, ","), lambda x: F.trim(F.regexp_replace(x, '"', "")))


def parse_lines(lines: DataFrame, headers: DataFrame, smart: list[str] | None = None) -> DataFrame:
    """Rows like ``drive_days`` from ``lines`` (value, file_path, loaded_at, line) and ``headers`` (file_path, header).

    Lines that repeat their file's header, and rows without a disk or a date, are left out.
    """
    facts = headers.select(F.max(F.size("header")).alias("width"), F.array_distinct(F.flatten(F.collect_set("header"))).alias("names")).first()
    wanted = [*BASE_COLUMNS, *(smart if smart is not None else smart_order(facts["names"] or []))]
    width = max(int(facts["width"] or 1), 1)
    csv = {"quote": '"', "escape": '"'}
    fields = F.array(F.from_csv(F.col("value"), ", ".join(f"f{i} STRING" for i in range(width)), csv))
    # as a bound variable the parsed line stands once in the expression, also in filters that Spark moves down here
    values = F.flatten(F.transform(fields, lambda f: F.array(*[f[f"f{i}"] for i in range(width)]))).alias("_v")
    parsed = lines.join(bounded_broadcast(headers), "file_path").where(header_names(F.col("value")) != F.col("header"))
    parsed = parsed.select("file_path", "loaded_at", LINE, "header", values)
    position = {c: F.array_position("header", c).cast("int") for c in wanted}
    cols = [typed(F.when(at > 0, F.element_at("_v", at)), c) for c, at in position.items()]
    return parsed.select(*cols, "file_path", "loaded_at", LINE).where(F.col(KEY).isNotNull() & F.col(DATE).isNotNull())


def read_day_files(
    spark: SparkSession, root: str, relative_to: str | None = None, smart: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse every ``*.csv`` file under ``root``; returns (rows like drive_days, listing like day_files).

    ``smart`` fixes the SMART columns of the output (default: those named in any header).
    """
    base = _plain(relative_to if relative_to is not None else root)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv*")
        .text(root)
        .select(
            F.col("value"),
            _relative(F.col("_metadata.file_path"), base).alias("file_path"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
            F.struct(
                F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")
            ).alias(LINE),
        )
    )
    first = lines.where(F.col(f"{LINE}.block") == 0).groupBy("file_path").agg(F.min_by("value", LINE).alias("_h"))
    checkpoint_dir(spark)
    headers = first.select("file_path", header_names(F.col("_h")).alias("header")).checkpoint(eager=True)
    listing = list_files(spark, root, relative_to).join(headers, "file_path", "left")
    return parse_lines(lines, headers, smart), listing


def day_files_in_table(files: DataFrame, smart: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The same from a table with one row per file: (file_path, modified_at, lines), the header line first."""
    is_csv = F.element_at(F.split("file_path", "/"), -1).contains(".csv")
    listing = files.select(
        "file_path",
        F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.length(F.array_join("lines", "\n")).cast("bigint").alias("size_bytes"),
        "modified_at",
        F.when(is_csv, header_names(F.get("lines", F.lit(0)))).alias("header"),
    )
    lines = files.where(is_csv).select(
        "file_path", F.col("modified_at").alias("loaded_at"), F.posexplode("lines").alias(LINE, "value")
    )
    return parse_lines(lines, listing.where("header IS NOT NULL").select("file_path", "header"), smart), listing


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """One headered CSV table (for example a training or holdout export), typed by column name.

    Columns keep their header names and are read as text first, then cast with
    the same name rules as day files, so no schema inference pass is needed.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(*[F.col(f"`{c}`").try_cast(column_type(c)).alias(c) for c in raw.columns])


def write_csv_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headered CSV table without an index column; ``single_file`` only for bounded outputs."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
