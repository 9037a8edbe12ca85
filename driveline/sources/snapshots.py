"""Snapshot rows: the daily SMART readings as delivered, cleaned into one table.

Day files are CSV files named ``YYYY-MM-DD.csv`` in quarter folders. Their
headers drift: columns come and go and change order. The delivered tables hold
every parsed row (``drive_days``, with ``file_path`` and ``loaded_at``) and
every listed file with its header (``day_files``). Snapshot rows are the rows
of accepted files (name ends in ``.csv``, header has ``serial_number`` and
``failure``), with SMART values bound by name, one row per disk and day: the
latest load wins, then the greatest file path.

Internally each row also carries ``_smart_present``, one flag per SMART column
telling whether its file's header had that column. The latest-reading rule
needs it: a null in a present column overwrites, an absent column does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.functions import date_from_file_name, failure_flag
from driveline.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from driveline.schema import CAPACITY, DATE, FAILURE, KEY, MODEL, REQUIRED_COLUMNS, is_smart, smart_order

PRESENT = "_smart_present"
LOADED_AT = "loaded_at"
MODIFIED_AT = "modified_at"
FILE_PATH = "file_path"
LINE = "line"


def header_smart_columns(day_files: DataFrame, drive_days: DataFrame | None = None) -> list[str]:
    """SMART columns named in any file header (and carried by the rows), in training-table order.

    Collects only the distinct header names, at most a few hundred strings.
    """
    names = [
        r[0]
        for r in day_files.select(F.explode("header").alias("c"))
        .where(F.col("c").startswith("smart_"))
        .distinct()
        .collect()
    ]
    cols = smart_order(names)
    if drive_days is not None:
        have = set(drive_days.columns)
        cols = [c for c in cols if c in have]
    return cols


def file_catalog(day_files: DataFrame, smart: list[str]) -> DataFrame:
    """One row per listed file with its acceptance and per-column header flags."""
    header = F.col("header")
    has = [F.coalesce(F.array_contains(header, c), F.lit(False)) for c in REQUIRED_COLUMNS]
    has_required = has[0]
    for h in has[1:]:
        has_required = has_required & h
    is_csv = F.coalesce(F.col("file_name").endswith(".csv"), F.lit(False))
    present = F.array(*[F.coalesce(F.array_contains(header, c), F.lit(False)) for c in smart]).cast("array<boolean>")
    return day_files.select(
        FILE_PATH,
        "file_name",
        "folder",
        is_csv.alias("is_csv"),
        has_required.alias("has_required"),
        (is_csv & has_required).alias("accepted"),
        date_from_file_name("file_name").alias("file_date"),
        MODIFIED_AT,
        present.alias(PRESENT),
    )


def _under(root: str):
    root = root or ""
    if root in ("", "/"):
        return F.lit(True)
    prefix = root if root.endswith("/") else root + "/"
    return F.col(FILE_PATH).startswith(prefix)


def _in_folder(folder: str):
    return F.col("folder") == F.lit(folder.rstrip("/"))


def accepted_files(day_files: DataFrame, smart: list[str], root: str = "fleet/", folder: str | None = None) -> DataFrame:
    cat = file_catalog(day_files, smart).where("accepted")
    cat = cat.where(_in_folder(folder)) if folder is not None else cat.where(_under(root))
    return cat.select(FILE_PATH, "file_date", MODIFIED_AT, PRESENT)


def catalog_facts(
    day_files: DataFrame, drive_days: DataFrame | None, root: str = "fleet/", folder: str | None = None
) -> tuple[list[str], int]:
    """SMART columns named in any header, and the number of accepted files, from one small aggregation."""
    cat = file_catalog(day_files, [])
    cat = cat.where(_in_folder(folder)) if folder is not None else cat.where(_under(root))
    names = day_files.select(
        F.col(FILE_PATH), F.explode_outer(F.filter("header", lambda x: x.startswith("smart_"))).alias("_c")
    )
    accepted = cat.where("accepted").select(FILE_PATH, F.lit(True).alias("_ok"))
    row = names.join(accepted, FILE_PATH, "left").agg(
        F.collect_set("_c").alias("names"), F.count_distinct(F.when(F.col("_ok"), F.col(FILE_PATH))).alias("n")
    ).first()
    cols = smart_order(row["names"] or [])
    if drive_days is not None:
        have = set(drive_days.columns)
        cols = [c for c in cols if c in have]
    return cols, int(row["n"] or 0)


def raw_snapshot_rows(
    drive_days: DataFrame,
    day_files: DataFrame,
    smart: list[str],
    root: str = "fleet/",
    folder: str | None = None,
    accepted_count: int | None = None,
) -> DataFrame:
    """Rows of accepted files with values bound by header; repeats not yet removed.

    The accepted-file list is broadcast when its counted size is within the
    broadcast bound; ``accepted_count`` passes a count already taken.
    """
    files = accepted_files(day_files, smart, root, folder)
    if accepted_count is None:
        files = bounded_broadcast(files)
    elif accepted_count <= BROADCAST_MAX_ROWS:
        files = F.broadcast(files)
    return bind_by_header(drive_days.join(files, FILE_PATH), smart)


def bind_by_header(rows: DataFrame, smart: list[str]) -> DataFrame:
    """Rows joined to their file's catalog entry, with SMART values only where the file's header had the column."""
    values = [F.when(F.col(PRESENT)[i], F.col(c)).alias(c) for i, c in enumerate(smart)]
    return rows.select(
        F.col(DATE),
        F.col(KEY),
        F.col(MODEL),
        F.col(CAPACITY).cast("bigint").alias(CAPACITY),
        F.col(FAILURE).cast("int").alias(FAILURE),
        *values,
        F.col(FILE_PATH),
        F.col(LOADED_AT),
        F.col("file_date"),
        F.col(PRESENT),
        *[c for c in [LINE] if c in rows.columns],
    )


def latest_per_disk_day(rows: DataFrame, smart: list[str]) -> DataFrame:
    """One row per (serial_number, date): greatest loaded_at, then greatest file_path, then the later line if known.

    A plain aggregate, so repeated rows collapse in the map-side partial
    aggregation before the shuffle; a heavily repeated key never lands whole in
    one task. Remaining ties fall to the row values, which keeps the result
    independent of row order and file splits.
    """
    payload = [*[c for c in [LINE] if c in rows.columns], MODEL, CAPACITY, FAILURE, *smart, PRESENT]
    best = F.max(F.struct(F.col(LOADED_AT), F.col(FILE_PATH), *[F.col(c) for c in payload])).alias("_best")
    return rows.groupBy(KEY, DATE).agg(best).select(
        DATE, KEY, *[F.col("_best." + c).alias(c) for c in [MODEL, CAPACITY, FAILURE, *smart]],
        F.col("_best." + FILE_PATH).alias(FILE_PATH),
        F.col("_best." + LOADED_AT).alias(LOADED_AT),
        F.col("_best." + PRESENT).alias(PRESENT),
    )


def snapshot_rows_internal(
    drive_days: DataFrame,
    day_files: DataFrame,
    root: str = "fleet/",
    folder: str | None = None,
    smart: list[str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Snapshot rows with lineage (file_path, loaded_at) and header flags, plus the SMART column list."""
    if smart is None:
        smart, count = catalog_facts(day_files, drive_days, root, folder)
    else:
        count = None
    rows = raw_snapshot_rows(drive_days, day_files, smart, root, folder, accepted_count=count)
    return latest_per_disk_day(rows, smart), smart


def public_columns(smart: list[str]) -> list[str]:
    return [DATE, KEY, MODEL, CAPACITY, FAILURE, *smart]


def read_snapshot_tree(drive_days: DataFrame, day_files: DataFrame, root: str = "fleet/") -> DataFrame:
    """Every accepted day file under ``root``, at any depth, as one row per disk and day."""
    rows, smart = snapshot_rows_internal(drive_days, day_files, root=root)
    return rows.select(*public_columns(smart), FILE_PATH)


def read_snapshots(drive_days: DataFrame, day_files: DataFrame, folder: str = "fleet/data_Q1_2023") -> DataFrame:
    """Accepted day files directly inside ``folder`` (not its subfolders), one row per disk and day."""
    rows, smart = snapshot_rows_internal(drive_days, day_files, folder=folder)
    return rows.select(*public_columns(smart), FILE_PATH)


def rejected_files(day_files: DataFrame) -> DataFrame:
    """Listed CSV files that lack a required column; their rows are never read."""
    return file_catalog(day_files, []).where(F.col("is_csv") & ~F.col("has_required")).select(FILE_PATH)


def read_failure_log(drive_days: DataFrame, day_files: DataFrame, root: str = "fleet/") -> DataFrame:
    """(date, serial_number, model, failed) per row of accepted ``YYYY-MM-DD.csv`` files, dated by file name.

    Repeated rows stay repeated; re-delivered copies such as ``YYYY-MM-DD (1).csv``
    are skipped because their names carry no plain date.
    """
    files = bounded_broadcast(accepted_files(day_files, [], root).where(F.col("file_date").isNotNull()))
    return drive_days.join(files, FILE_PATH).select(
        F.col("file_date").alias(DATE),
        F.col(KEY),
        F.col(MODEL),
        failure_flag(FAILURE).alias("failed"),
    )


def snapshot_file_audit(day_files: DataFrame, drive_days: DataFrame) -> DataFrame:
    """Classify every listed file and count the rows parsed from it."""
    header = F.col("header")
    smart_n = F.when(header.isNull(), 0).otherwise(F.size(F.filter(header, lambda x: x.startswith("smart_"))))
    cat = file_catalog(day_files, []).join(
        day_files.select(FILE_PATH, smart_n.cast("int").alias("smart_columns")), FILE_PATH
    )
    counts = drive_days.groupBy(FILE_PATH).agg(F.count(F.lit(1)).alias("row_count"))
    return cat.join(counts, FILE_PATH, "left").select(
        FILE_PATH,
        "file_date",
        "is_csv",
        "has_required",
        "accepted",
        "smart_columns",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def preview_snapshots(snapshots: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` snapshot rows in (serial_number, date) order: a distributed top-k."""
    return snapshots.select(DATE, KEY, MODEL, CAPACITY, FAILURE).orderBy(KEY, DATE).limit(n)


def align_smart_schema(df: DataFrame, smart: list[str]) -> DataFrame:
    """Add every SMART column in ``smart`` that ``df`` lacks, as typed nulls, in one select."""
    have = set(df.columns)
    extra = [
        F.lit(None).cast("bigint" if c.endswith("_raw") else "double").alias(c) for c in smart if c not in have
    ]
    return df.select("*", *extra)


def name_flags(rows: DataFrame, smart: list[str]) -> DataFrame:
    """Snapshot rows for storage: the header flags as the names of the columns that the file had.

    Names keep their meaning when later files bring new columns; positions don't.
    """
    named = F.filter(F.array(*[F.when(F.col(PRESENT)[i], F.lit(c)) for i, c in enumerate(smart)]), lambda c: c.isNotNull())
    return rows.withColumn(PRESENT, named.cast("array<string>"))


def read_named_rows(spark: SparkSession, path: str, smart: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Rows stored with :func:`name_flags`, and their SMART columns: those of ``smart``, else all in the table.

    Columns that older files of the table lack are null and flagged as absent there.
    """
    table = spark.read.option("mergeSchema", "true").parquet(path)
    smart = smart or smart_order(table.columns)
    flags = F.array(*[F.coalesce(F.array_contains(PRESENT, c), F.lit(False)) for c in smart]).cast("array<boolean>")
    others = [c for c in table.columns if not is_smart(c) and c != PRESENT]
    return align_smart_schema(table, smart).select(*others, *smart, flags.alias(PRESENT)), smart


def union_snapshots(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; a column missing from one input is null on its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
