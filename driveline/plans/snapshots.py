"""Jobs over the delivered snapshot tables: reading, auditing, previewing, compacting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.plans.sql_snapshots import SMART_COLUMNS, snapshot_rows_cte
from driveline.schema import CAPACITY, DATE, FAILURE, KEY, MODEL, smart_order
from driveline.session import new_run_dir
from driveline.sources import snapshots as snap
from driveline.sources.tables import FLEET_TABLES, load

SNAPSHOT_ROOT = "fleet/"

# DuckDB statement of the snapshot rows, as read_snapshot_tree returns them.
SNAPSHOT_TREE_SQL = f"""WITH {snapshot_rows_cte(SNAPSHOT_ROOT)}
SELECT date, serial_number, model, capacity_bytes, failure, {", ".join(SMART_COLUMNS)}, file_path FROM snap"""

# DuckDB statement of the compacted table: snapshot rows without lineage.
COMPACT_SNAPSHOTS_SQL = f"""WITH {snapshot_rows_cte(SNAPSHOT_ROOT)}
SELECT date, serial_number, model, capacity_bytes, failure, {", ".join(SMART_COLUMNS)} FROM snap"""

# DuckDB statement of one folder's rows: files directly inside fleet/data_Q1_2023.
READ_SNAPSHOTS_SQL = f"""WITH {snapshot_rows_cte(folder="fleet/data_Q1_2023")}
SELECT date, serial_number, model, capacity_bytes, failure, {", ".join(SMART_COLUMNS)}, file_path FROM snap"""

# DuckDB statement of the failure log: accepted files with a plain date name, one row per input row.
FAILURE_LOG_SQL = """
SELECT CAST(strptime(f.file_name, '%Y-%m-%d.csv') AS DATE) AS date, d.serial_number, d.model,
       coalesce(d.failure = 1, false) AS failed
FROM drive_days d JOIN day_files f ON d.file_path = f.file_path
WHERE regexp_full_match(f.file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}\\.csv')
  AND try_strptime(f.file_name, '%Y-%m-%d.csv') IS NOT NULL
  AND list_contains(f.header, 'serial_number') AND list_contains(f.header, 'failure')
  AND starts_with(f.file_path, 'fleet/')"""

# DuckDB statement of the file audit.
SNAPSHOT_FILE_AUDIT_SQL = """
SELECT f.file_path,
       CASE WHEN regexp_full_match(f.file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}\\.csv')
            THEN CAST(try_strptime(f.file_name, '%Y-%m-%d.csv') AS DATE) END AS file_date,
       f.file_name LIKE '%.csv' AS is_csv,
       coalesce(list_contains(f.header, 'serial_number') AND list_contains(f.header, 'failure'), false) AS has_required,
       f.file_name LIKE '%.csv'
         AND coalesce(list_contains(f.header, 'serial_number') AND list_contains(f.header, 'failure'), false) AS accepted,
       CAST(coalesce(len(list_filter(f.header, lambda x: starts_with(x, 'smart_'))), 0) AS INTEGER) AS smart_columns,
       CAST((SELECT count(*) FROM drive_days d WHERE d.file_path = f.file_path) AS BIGINT) AS row_count
FROM day_files f"""

# DuckDB statement of the table shapes, from the views' own column lists.
TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS column_count,
       (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = '{t}') AS column_names"""
    for t in FLEET_TABLES
)

# DuckDB statement of the reject list: CSV files whose header lacks a required column.
REJECTED_FILES_SQL = """SELECT file_path FROM day_files WHERE file_name LIKE '%.csv'
  AND NOT coalesce(list_contains(header, 'serial_number') AND list_contains(header, 'failure'), false)"""

# DuckDB statement of the preview: first five snapshot rows in key order.
PREVIEW_SNAPSHOTS_SQL = f"""WITH {snapshot_rows_cte(SNAPSHOT_ROOT)}
SELECT date, serial_number, model, capacity_bytes, failure FROM snap
ORDER BY serial_number, date LIMIT 5"""


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables_dir, "drive_days"), load(spark, tables_dir, "day_files")


def snapshot_rows(
    spark: SparkSession,
    tables_dir: str,
    root: str = SNAPSHOT_ROOT,
    compacted_path: str | None = None,
    smart: list[str] | None = None,
) -> DataFrame:
    """Snapshot rows (with lineage and header flags) used by the other jobs.

    With ``compacted_path`` they come from a compacted snapshot table instead,
    which skips the one-row-per-disk-day shuffle. ``smart`` names the SMART
    columns that the caller needs (default: all); an empty list keeps them out
    of the scan and the shuffle.
    """
    return snapshot_rows_and_columns(spark, tables_dir, root, compacted_path, smart)[0]


def snapshot_rows_and_columns(
    spark: SparkSession,
    tables_dir: str,
    root: str = SNAPSHOT_ROOT,
    compacted_path: str | None = None,
    smart: list[str] | None = None,
) -> tuple[DataFrame, list[str]]:
    if compacted_path is not None:
        return compacted_snapshot_rows(spark, compacted_path)
    drive_days, day_files = _inputs(spark, tables_dir)
    return snap.snapshot_rows_internal(drive_days, day_files, root=root, smart=smart)


def read_snapshot_tree_job(spark: SparkSession, tables_dir: str, root: str = SNAPSHOT_ROOT) -> DataFrame:
    """Every accepted day file under the snapshot root as one row per disk and day."""
    return snap.read_snapshot_tree(*_inputs(spark, tables_dir), root=root)


def read_snapshots_job(spark: SparkSession, tables_dir: str, folder: str = "fleet/data_Q1_2023") -> DataFrame:
    """Accepted day files directly inside one snapshot folder."""
    return snap.read_snapshots(*_inputs(spark, tables_dir), folder=folder)


def rejected_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files skipped because their header lacks serial_number or failure."""
    return snap.rejected_files(load(spark, tables_dir, "day_files"))


def read_failure_log_job(spark: SparkSession, tables_dir: str, root: str = SNAPSHOT_ROOT) -> DataFrame:
    """(date, serial_number, model, failed) rows dated by file name."""
    return snap.read_failure_log(*_inputs(spark, tables_dir), root=root)


def snapshot_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One classification row per listed file."""
    drive_days, day_files = _inputs(spark, tables_dir)
    return snap.snapshot_file_audit(day_files, drive_days)


def preview_snapshots_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first snapshot rows in key order."""
    return snap.preview_snapshots(snapshot_rows(spark, tables_dir, smart=[]), n)


def table_shape_job(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Row count, column count and column names of each delivered fleet table.

    Counts come from one union of per-table aggregates; Parquet answers them
    from file footers.
    """
    parts = []
    for name in tables or FLEET_TABLES:
        df = load(spark, tables_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
            )
        )
    return reduce(DataFrame.unionAll, parts)


def merge_day_files(
    drive_days: DataFrame, day_files: DataFrame, file_a: str, file_b: str, key: str = KEY
) -> DataFrame:
    """Full outer merge of two day files on ``key``; right-side columns that clash get ``_dup``.

    Each file's columns are those of its header. Each side is first reduced to
    one row per key (latest load), so a repeated key never multiplies rows.
    """
    headers = {
        r["file_path"]: list(r["header"] or [])
        for r in day_files.where(F.col("file_path").isin(file_a, file_b)).select("file_path", "header").collect()
    }

    def side(path: str) -> DataFrame:
        cols = [c for c in headers.get(path, []) if c in drive_days.columns]
        if key not in cols:
            raise ValueError(f"{path} has no {key} column")
        rows = drive_days.where(F.col("file_path") == path)
        best = F.max(F.struct("loaded_at", *[c for c in cols if c != key])).alias("_b")
        return rows.groupBy(key).agg(best).select(key, *[F.col("_b." + c).alias(c) for c in cols if c != key])

    a, b = side(file_a), side(file_b)
    clash = [c for c in b.columns if c != key and c in a.columns]
    b = b.select(key, *[F.col(c).alias(c + "_dup") if c in clash else F.col(c) for c in b.columns if c != key])
    joined = a.alias("a").join(b.alias("b"), F.col("a." + key) == F.col("b." + key), "full_outer")
    rest_a = [F.col("a." + c) for c in a.columns if c != key]
    rest_b = [F.col("b." + c) for c in b.columns if c != key]
    return joined.select(F.coalesce(F.col("a." + key), F.col("b." + key)).alias(key), *rest_a, *rest_b)


def merge_two_days_job(
    spark: SparkSession, tables_dir: str, file_a: str | None = None, file_b: str | None = None, key: str = KEY
) -> DataFrame:
    """Outer-merge two day files; by default the two earliest accepted day files."""
    drive_days, day_files = _inputs(spark, tables_dir)
    if file_a is None or file_b is None:
        first = (
            snap.file_catalog(day_files, [])
            .where(F.col("accepted") & F.col("file_date").isNotNull())
            .orderBy("file_date", "file_path")
            .select("file_path")
            .limit(2)
            .collect()
        )
        file_a, file_b = first[0][0], first[1][0]
    return merge_day_files(drive_days, day_files, file_a, file_b, key)


def compact(
    spark: SparkSession,
    drive_days: DataFrame,
    day_files: DataFrame,
    table_path: str,
    since=None,
    root: str = SNAPSHOT_ROOT,
) -> DataFrame:
    """Write snapshot rows as a date-partitioned Parquet table and return it read back.

    With ``since`` only days on or after it are rewritten (dynamic partition
    overwrite); earlier partitions stay as they are. Rows are range-partitioned
    on (date, serial_number) before the write, so each task writes a few date
    folders and a large day is split over several tasks.
    """
    rows, smart = snap.snapshot_rows_internal(drive_days, day_files, root=root)
    if since is not None:
        rows = rows.where(F.col(DATE) >= F.lit(since).cast("date"))
    lineage = [snap.FILE_PATH, snap.LOADED_AT, snap.PRESENT]
    out = snap.name_flags(rows.select(*snap.public_columns(smart), *lineage), smart).repartitionByRange(DATE, KEY)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE)
        .parquet(table_path)
    )
    return read_compacted(spark, table_path, smart)


def read_compacted(spark: SparkSession, table_path: str, smart: list[str] | None = None) -> DataFrame:
    """The compacted snapshot table with its public columns."""
    table, smart = snap.read_named_rows(spark, table_path, smart)
    return table.select(
        F.col(DATE).cast("date").alias(DATE), KEY, MODEL, F.col(CAPACITY).cast("bigint").alias(CAPACITY),
        F.col(FAILURE).cast("int").alias(FAILURE), *smart,
    )


def compacted_snapshot_rows(spark: SparkSession, table_path: str) -> tuple[DataFrame, list[str]]:
    """Snapshot rows from a compacted table, ready for the per-disk jobs without another dedupe.

    The table already holds one row per disk and day with its lineage and
    header flags; filters on ``date`` prune its date folders.
    """
    table, smart = snap.read_named_rows(spark, table_path)
    rows = table.select(
        F.col(DATE).cast("date").alias(DATE), KEY, MODEL, F.col(CAPACITY).cast("bigint").alias(CAPACITY),
        F.col(FAILURE).cast("int").alias(FAILURE), *smart, snap.FILE_PATH, snap.LOADED_AT, snap.PRESENT,
    )
    return rows, smart


def compact_snapshots_job(spark: SparkSession, tables_dir: str, table_path: str | None = None, since=None) -> DataFrame:
    """Merge all day files into one date-partitioned snapshot table."""
    drive_days, day_files = _inputs(spark, tables_dir)
    table_path = table_path or new_run_dir(spark, "compact_snapshots")
    return compact(spark, drive_days, day_files, table_path, since=since)
