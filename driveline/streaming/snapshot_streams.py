"""The snapshot streams: compaction, appearance counts, disk state and failure episodes.

Each ``*_stream`` function starts (or resumes, from ``checkpoint_location``)
a file-source stream over ``landing_dir``, processes every available file with
``trigger(availableNow=True)`` and returns what the stream maintains. Its
batch handler writes the history and its own tables under ``state_dir``,
all keyed by batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driveline.operators import lifetime as lt
from driveline.operators.joins import bounded_broadcast
from driveline.models.regression import PREDICTION
from driveline.schema import CAPACITY, DATE, FAILURE, KEY, MODEL
from driveline.sources import snapshots as snap
from driveline.plans.snapshots import read_compacted
from driveline.session import checkpoint_dir
from driveline.sources import stores
from driveline.streaming import history as hs
from driveline.streaming.episode_state import CHANGES, current_episodes, episode_changes

FILES_PER_TRIGGER = 8
#: How long a row waits for the listing of its file, or a listing for rows.
WAIT = "60 days"
#: Join keys over which the rows of one file are spread.
SPREAD = 8
#: In a stream of both rows and listed files, the column that holds a listed file; null for rows.
LISTED = "_listed"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def snapshot_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    """Arriving snapshot files as a stream, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def listed_rows(rows: DataFrame, listing: DataFrame, smart: list[str], root: str = "fleet/", wait: str = WAIT) -> DataFrame:
    """Rows of accepted files, from a stream of rows and a stream of the list of files.

    Whichever comes first, a row or the listing of its file, waits for the other
    in the state store, for up to ``wait`` by the times of loading and of
    listing; each row comes out once. A file's rows are spread over several
    join keys, so one day's file isn't joined by a single task.
    """
    files = snap.accepted_files(listing.withWatermark(snap.MODIFIED_AT, wait), smart, root)
    files = files.withColumnRenamed(snap.FILE_PATH, "_path").withColumn("_spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = F.pmod(F.xxhash64(KEY), F.lit(SPREAD)).cast("int")
    rows = rows.withWatermark(snap.LOADED_AT, wait).withColumn("_place", spread)
    near = F.expr(f"{snap.LOADED_AT} BETWEEN {snap.MODIFIED_AT} - INTERVAL {wait} AND {snap.MODIFIED_AT} + INTERVAL {wait}")
    same = (F.col(snap.FILE_PATH) == F.col("_path")) & (F.col("_place") == F.col("_spread"))
    return snap.bind_by_header(rows.join(files, same & near), smart)


def bound_rows(rows: DataFrame, day_files: DataFrame, smart: list[str], root: str = "fleet/") -> DataFrame:
    """Rows of accepted files, values bound by header; ``day_files`` is a table, or a stream that may run ahead or behind."""
    return listed_rows(rows, day_files, smart, root) if day_files.isStreaming else snap.raw_snapshot_rows(rows, day_files, smart, root)


def run_to_end(spark: SparkSession, writer, checkpoint_location: str) -> None:
    """Process every file available now in batches, then stop; resumable from the checkpoint."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # keeps state on disk; the session's own choice is restored
    try:
        query = writer.option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


class SnapshotBatches:
    """Turns a raw micro-batch into snapshot rows and records it in the history."""

    def __init__(self, spark: SparkSession, day_files: DataFrame, smart: list[str], state_dir: str, root: str = "fleet/"):
        self.spark = spark
        checkpoint_dir(spark)
        self.day_files = day_files
        self.smart = smart
        self.root = root
        self.history = state_dir + "/history"
        self.state_dir = state_dir
        self._written: dict[str, int] = {}
        self._has_history: bool | None = None

    def rows(self, batch: DataFrame) -> DataFrame:
        return snap.latest_per_disk_day(batch, self.smart)

    def run(self, landing_dir: str, files_per_trigger: int, handler, checkpoint_location: str) -> None:
        """Hand every micro-batch of accepted rows to ``handler``."""
        stream = snapshot_stream(self.spark, landing_dir, batch_schema(self.spark, landing_dir), files_per_trigger)
        if self.day_files.isStreaming:
            both = stream.unionByName(self.day_files.select(F.struct("*").alias(LISTED)), allowMissingColumns=True)
            writer = both.writeStream.foreachBatch(lambda batch, batch_id: handler(self.listed_so_far(batch, batch_id), batch_id))
        else:
            rows = snap.raw_snapshot_rows(stream, self.day_files, self.smart, self.root)
            writer = rows.writeStream.foreachBatch(handler)
        run_to_end(self.spark, writer, checkpoint_location)

    def listed_so_far(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Accepted rows that a batch of rows and listed files makes known: its own, and earlier ones whose file it lists.

        Only rows that come before the listing of their file are stored, however
        long they wait; all others pass without touching any state.
        """
        listing, waiting = self.state_dir + "/listing", self.state_dir + "/waiting"
        hs.write_part(batch.where(F.col(LISTED).isNotNull()).select(LISTED + ".*"), listing, batch_id)
        files = self.spark.read.parquet(listing).where(F.col(hs.BATCH) <= batch_id)
        rows = batch.where(F.col(LISTED).isNull()).drop(LISTED)
        unlisted = rows.join(bounded_broadcast(files.select(snap.FILE_PATH)), snap.FILE_PATH, "left_anti")
        hs.write_part(unlisted, waiting, batch_id)
        known = snap.raw_snapshot_rows(rows, files, self.smart, self.root)
        new = files.where(F.col(hs.BATCH) == batch_id)
        if new.isEmpty():
            return known
        earlier = self.spark.read.parquet(waiting).where(F.col(hs.BATCH) < batch_id)
        return known.unionByName(snap.raw_snapshot_rows(earlier, new, self.smart, self.root))

    def days(self, rows: DataFrame) -> list:
        # distinct days of one batch: bounded by the span of days
        return [r[0] for r in rows.select(DATE).distinct().collect()]

    def record(self, rows: DataFrame, batch_id: int) -> None:
        hs.write_batch(rows, self.history, batch_id, self.smart)
        self._has_history = True

    def earlier_rows(self, batch_id: int, days: list) -> DataFrame | None:
        """History of batches before this one, for ``days`` only; None if they brought none of these days."""
        if self._has_history is None:
            self._has_history = stores.exists(self.spark, self.history)
        if not self._has_history:
            return None
        earlier = hs.read_before(self.spark, self.history, batch_id, days)
        return earlier if earlier.limit(1).count() else None

    def previous_version(self, base: str, batch_id: int) -> DataFrame | None:
        """The table ``base`` as the latest batch before ``batch_id`` left it.

        Batches of one query run in order, so after the first lookup the last
        version written by this handler is the answer; only the first batch
        after a restart lists the stored versions.
        """
        known = self._written.get(base)
        if known is None or known >= batch_id:
            if not stores.exists(self.spark, base):
                return None
            row = self.spark.read.parquet(base).where(F.col("v") < batch_id).agg(F.max("v")).first()
            if row[0] is None:
                return None
            known = int(row[0])
        return stores.read_version(self.spark, base, known)

    def write_version(self, df: DataFrame, base: str, batch_id: int) -> None:
        stores.write_version(df, base, batch_id)
        self._written[base] = batch_id


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def write_days(rows: DataFrame, table_path: str) -> None:
    """Replace the days of a date-partitioned table that ``rows`` hold, each by its whole content."""
    ordered = rows.repartitionByRange(DATE, KEY).write.mode("overwrite")
    ordered.option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(table_path)


def compact_stream(
    spark: SparkSession,
    landing_dir: str,
    day_files: DataFrame,
    smart: list[str],
    state_dir: str,
    table_path: str,
    checkpoint_location: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    write: Callable[[DataFrame, str], None] = write_days,
) -> DataFrame:
    """Keep a date-partitioned snapshot table current: each batch rewrites only the days it carries.

    ``write`` may break off anywhere: the batch is replayed from the history and
    replaces whatever it left.
    """
    b = SnapshotBatches(spark, day_files, smart, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = b.rows(batch).cache()
        days = b.days(rows)
        if days:
            earlier = b.earlier_rows(batch_id, days)
            again = [] if earlier is None else b.days(earlier)
            b.record(rows, batch_id)
            merged = rows
            if again:  # only days that came before are put together from the history
                stored = hs.current_rows(spark, b.history, batch_id, smart, again)
                merged = rows.where(~F.col(DATE).isin(again)).unionByName(stored)
            lineage = [snap.FILE_PATH, snap.LOADED_AT, snap.PRESENT]
            write(snap.name_flags(merged.select(*snap.public_columns(smart), *lineage), smart), table_path)
        rows.unpersist()

    b.run(landing_dir, files_per_trigger, handle, checkpoint_location)
    return read_compacted(spark, table_path, smart)


def batch_schema(spark: SparkSession, landing_dir: str) -> T.StructType:
    """Schema of the landing files (read from their footers)."""
    return spark.read.parquet(landing_dir).schema


def appearance_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    day_files: DataFrame,
    smart: list[str],
    state_dir: str,
    checkpoint_location: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Per-disk counts of distinct snapshot days; a (disk, day) seen before never counts again.

    Readings don't matter to a count, so none of the ``smart`` columns is read or kept.
    """
    b = SnapshotBatches(spark, day_files, [], state_dir)
    counts = state_dir + "/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = b.rows(batch).cache()
        days = b.days(rows)
        if days:
            fresh, _ = hs.classify(rows, b.earlier_rows(batch_id, days), b.smart)
            delta = lt.appearance_counts(fresh)
            prev = b.previous_version(counts, batch_id)
            merged = delta if prev is None else lt.add_counts(prev, delta)
            b.write_version(_checkpointed(merged), counts, batch_id)
            b.record(rows, batch_id)
        rows.unpersist()

    b.run(landing_dir, files_per_trigger, handle, checkpoint_location)
    return stores.read_latest(spark, counts).select(KEY, "cost_failure")


def disk_state_stream(
    spark: SparkSession,
    landing_dir: str,
    day_files: DataFrame,
    smart: list[str],
    state_dir: str,
    checkpoint_location: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep per-disk lifetime state current; returns the training table as of the last day seen.

    New (disk, day) rows fold in by the order-independent state combine, late
    days included. Only disks where a later copy replaced a stored row are
    refolded from their history.
    """
    b = SnapshotBatches(spark, day_files, smart, state_dir)
    states = state_dir + "/disk_state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = b.rows(batch).cache()
        days = b.days(rows)
        if days:
            fresh, replaced = hs.classify(rows, b.earlier_rows(batch_id, days), smart)
            b.record(rows, batch_id)
            prev = b.previous_version(states, batch_id)
            delta = lt.fold_state(fresh, smart)
            state = delta if prev is None else lt.combine_states(prev, delta, smart)
            redo = replaced.select(KEY).distinct()
            if redo.limit(1).count():
                history = hs.current_rows(spark, b.history, batch_id, smart).join(redo, KEY, "left_semi")
                state = state.join(redo, KEY, "left_anti").unionByName(lt.fold_state(history, smart))
            b.write_version(_checkpointed(state), states, batch_id)
        rows.unpersist()

    b.run(landing_dir, files_per_trigger, handle, checkpoint_location)
    return lt.training_table(stores.read_latest(spark, states), smart)


def failure_episodes_stream(
    spark: SparkSession,
    landing_dir: str,
    day_files: DataFrame,
    state_dir: str,
    checkpoint_location: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Emit episodes as failure rows arrive; returns the episodes as of all rows seen.

    Each disk's days lie in the query's own state store, so a batch touches only
    the disks that it brings. What it emits is appended to a log of changes: a
    late or replaced day that alters an earlier episode adds a correction. The
    log's file sink and the checkpoint make every change appear in it once.
    """
    log = state_dir + "/episode_changes"
    rows = snapshot_stream(spark, landing_dir, batch_schema(spark, landing_dir), files_per_trigger)
    changes = episode_changes(bound_rows(rows, day_files, []))
    run_to_end(spark, changes.writeStream.format("parquet").option("path", log), checkpoint_location)
    return current_episodes(spark.read.schema(CHANGES).parquet(log))


def predictions_stream(
    spark: SparkSession,
    landing_dir: str,
    day_files: DataFrame,
    smart: list[str],
    model: PipelineModel,
    state_dir: str,
    checkpoint_location: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Score each disk's newest row as it arrives; returns the latest prediction of every disk.

    A batch scores one row per disk that it brings and adds the scores under its
    own id. The newest day counts, and of its deliveries the latest, so late
    older days and replayed batches change nothing.
    """
    b = SnapshotBatches(spark, day_files, smart, state_dir)
    version = [DATE, snap.LOADED_AT, snap.FILE_PATH, MODEL, CAPACITY, FAILURE, *smart]
    scores = state_dir + "/scores"

    def newest(rows: DataFrame, *more: str) -> DataFrame:
        return rows.groupBy(KEY).agg(F.max(F.struct(*version, *more)).alias("_newest")).select(KEY, "_newest.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = model.transform(newest(batch)).select(KEY, *version, F.col(PREDICTION).cast("double").alias("predicted_days_to_failure"))
        scored.write.mode("overwrite").parquet(f"{scores}/batch={batch_id}")

    b.run(landing_dir, files_per_trigger, handle, checkpoint_location)
    latest = newest(spark.read.parquet(scores), "predicted_days_to_failure")
    return latest.select(KEY, DATE, MODEL, CAPACITY, "predicted_days_to_failure")
