"""Failure episodes and the lifetime statistics built on them.

An episode runs from a disk's first healthy day to its next failure day. The
per-disk state machine (open on a healthy row, close on a failure row, ignore
a failure with nothing open) is written in closed form: number each row by the
count of failure rows strictly before it; every group then holds at most one
failure, its last row, and is an episode when it also holds a healthy row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driveline.functions import failure_flag, lifetime_days, parse_log_time
from driveline.operators.ranking import global_row_numbers
from driveline.schema import CAPACITY, DATE, FAILURE, KEY, MODEL

EPISODE_COLUMNS = [KEY, MODEL, "start_date", "failure_date"]
LOG_DATE_TEXT = "yyyy-MM-dd 00:00:00"


def service_spells(snapshots: DataFrame) -> DataFrame:
    """Spells in service: (serial_number, model, capacity_bytes, start_date, end_date, failed).

    A spell starts on the disk's first healthy day and ends with its next
    failure, or without one on the disk's latest day. Model and capacity are
    those of its last row. Needs one row per disk and day. The window and the
    grouping share one shuffle on serial_number, and each window partition
    holds one disk's days.
    """
    failed = failure_flag(FAILURE)
    before = Window.partitionBy(KEY).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    rows = snapshots.select(KEY, DATE, MODEL, CAPACITY, failed.alias("_failed"))
    rows = rows.withColumn("_spell", F.count(F.when(F.col("_failed"), 1)).over(before))
    last = F.max(F.struct(DATE, "_failed", MODEL, CAPACITY)).alias("_last")
    grouped = rows.groupBy(KEY, "_spell").agg(last, F.min(F.when(~F.col("_failed"), F.col(DATE))).alias("start_date"))
    return grouped.where(F.col("start_date").isNotNull()).select(
        KEY,
        F.col("_last." + MODEL).alias(MODEL),
        F.col("_last." + CAPACITY).alias(CAPACITY),
        "start_date",
        F.col("_last." + DATE).alias("end_date"),
        F.col("_last._failed").alias("failed"),
    )


def failure_episodes(snapshots: DataFrame) -> DataFrame:
    """Episodes (serial_number, model of the failure row, start_date, failure_date): the spells that end in failure."""
    ended = service_spells(snapshots).where("failed")
    return ended.select(KEY, MODEL, "start_date", F.col("end_date").alias("failure_date"))


def survival_curve(spells: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per model: the share of spells still healthy after ``days`` days.

    Spells that are still open count as at risk up to their latest day. The
    windows run over one row per model and spell length, however many disks
    there are. Each model has a row for day 0 and for each length with failures.
    """
    length = F.datediff("end_date", "start_date").alias("days")
    counts = spells.groupBy(MODEL, length).agg(
        F.count(F.lit(1)).alias("ended"), F.count(F.when(F.col("failed"), 1)).alias("failures")
    )
    day_0 = counts.select(MODEL, F.lit(0).alias("days"), *[F.lit(0).cast("bigint").alias(c) for c in ("ended", "failures")])
    counts = counts.unionByName(day_0.distinct()).groupBy(MODEL, "days").agg(
        F.sum("ended").alias("ended"), F.sum("failures").alias("failures")
    )
    by_days = Window.partitionBy(MODEL).orderBy("days")
    at_risk = F.sum("ended").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = F.product(1 - F.col("failures") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    curve = counts.withColumn("at_risk", at_risk).withColumn("survival", kept)
    return curve.where("days = 0 OR failures > 0").select(MODEL, "days", "at_risk", "failures", "survival")


def failure_rates(snapshots: DataFrame, days_ahead: int = 90) -> DataFrame:
    """Per capacity and model: days in service, failures, yearly failure rate and the failures to expect.

    ``expected_failures`` are those of ``days_ahead`` days among the disks that
    were in service on the fleet's last day, at the group's observed rate.
    """
    group = [CAPACITY, MODEL]
    last_day = snapshots.select(F.max(DATE)).scalar()
    in_service = (F.col(DATE) == last_day) & ~failure_flag(FAILURE)
    known = F.col(MODEL).isNotNull() & F.col(CAPACITY).isNotNull()
    counts = snapshots.where(known).groupBy(*group).agg(
        F.count(F.lit(1)).alias("disk_days"), F.count(F.when(in_service, 1)).alias("disks_in_service")
    )
    failed = service_spells(snapshots).where("failed").groupBy(*group).agg(F.count(F.lit(1)).alias("failures"))
    failures = F.coalesce("failures", F.lit(0)).cast("bigint")
    return counts.join(failed, group, "left").select(
        *group, "disk_days", failures.alias("failures"),
        (365 * failures / F.col("disk_days")).alias("annual_failure_rate"),
        "disks_in_service",
        (F.col("disks_in_service") * days_ahead * failures / F.col("disk_days")).alias("expected_failures"),
    )


def episodes_as_log_rows(episodes: DataFrame) -> DataFrame:
    """Episodes with dates written as ``YYYY-MM-DD 00:00:00`` text, like the stored log."""
    return episodes.select(
        KEY,
        MODEL,
        F.date_format("start_date", LOG_DATE_TEXT).alias("start_date"),
        F.date_format("failure_date", LOG_DATE_TEXT).alias("failure_date"),
    )


def with_parsed_dates(log: DataFrame) -> DataFrame:
    """Stored log rows with ``_start_ts`` and ``_failure_ts``; rows whose dates don't parse are dropped."""
    out = log.withColumn("_start_ts", parse_log_time("start_date")).withColumn(
        "_failure_ts", parse_log_time("failure_date")
    )
    return out.where(F.col("_start_ts").isNotNull() & F.col("_failure_ts").isNotNull())


def episode_lengths(log: DataFrame) -> DataFrame:
    """Stored episodes with ``diff``, the length in days; repeated rows stay."""
    parsed = with_parsed_dates(log)
    return parsed.select(
        KEY, MODEL, "start_date", "failure_date",
        lifetime_days("_start_ts", "_failure_ts").alias("diff"),
        F.col("_failure_ts"),
    )


def new_episodes_only(stored_log: DataFrame, episodes: DataFrame) -> DataFrame:
    """Episodes whose (serial_number, failure date) is not yet in the stored log, as log rows."""
    stored_keys = with_parsed_dates(stored_log).select(
        KEY, F.to_date("_failure_ts").alias("failure_date")
    ).distinct()
    fresh = episodes.join(stored_keys, [KEY, "failure_date"], "left_anti")
    return episodes_as_log_rows(fresh)


def dedupe_episode_log(log: DataFrame) -> DataFrame:
    """One row per (serial_number, failure date) with dates as DATE.

    Keeps the earliest start, then a non-null model, then the smallest model;
    an aggregate, so rerun repeats collapse before the shuffle.
    """
    parsed = with_parsed_dates(log).select(
        KEY,
        F.to_date("_failure_ts").alias("failure_date"),
        F.struct(
            F.to_date("_start_ts").alias("start_date"),
            F.col(MODEL).isNull().alias("_no_model"),
            F.col(MODEL).alias(MODEL),
        ).alias("_pick"),
    )
    best = parsed.groupBy(KEY, "failure_date").agg(F.min("_pick").alias("_pick"))
    return best.select(KEY, F.col("_pick." + MODEL).alias(MODEL), F.col("_pick.start_date").alias("start_date"), "failure_date")


def _kept_histogram(lengths: DataFrame, p: float) -> DataFrame:
    """Per (diff, model): how many of its episodes fall among the fleet's shortest floor(N * p).

    Fleet-wide rank order is diff, then model with nulls first; every episode of
    one (diff, model) pair has the same length and model, so the later tie keys
    do not change which lengths a model keeps. The work runs on the histogram,
    whose size is bounded by distinct lengths times models, never on all rows.
    """
    g = lengths.groupBy("diff", MODEL).agg(F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy("diff").orderBy(F.col(MODEL).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    g = g.withColumn("_seen_in_diff", F.coalesce(F.sum("n").over(within), F.lit(0)))
    per_diff = g.groupBy("diff").agg(F.sum("n").alias("_dn"))
    # one row per distinct episode length: bounded by the span of days
    per_diff = per_diff.select(
        "diff",
        F.coalesce(
            F.sum("_dn").over(Window.orderBy("diff").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_seen_before"),
        F.sum("_dn").over(Window.partitionBy()).alias("_total"),
    )
    k = F.floor(F.col("_total").cast("double") * F.lit(float(p)))
    seen = F.col("_seen_before") + F.col("_seen_in_diff")
    return (
        g.join(per_diff, "diff")
        .withColumn("_k", k)
        .withColumn("_seen", seen)
        .where(F.col("_seen") < F.col("_k"))
        .select("diff", MODEL, F.least(F.col("n"), F.col("_k") - F.col("_seen")).alias("kept"))
    )


def trimmed_lifetime_by_model(lengths: DataFrame, p: float = 0.9) -> DataFrame:
    """Mean length per model over the fleet's shortest floor(N * p) episodes (N * p in double)."""
    kept = _kept_histogram(lengths.select("diff", MODEL), p)
    return kept.groupBy(MODEL).agg(
        (F.sum(F.col("diff") * F.col("kept")) / F.sum("kept")).cast("double").alias("percentile")
    )


def mean_lifetime_by_model(lengths: DataFrame) -> DataFrame:
    """Mean episode length and episode count per model over every stored row."""
    return lengths.groupBy(MODEL).agg(
        F.avg("diff").cast("double").alias("mean_days"), F.count(F.lit(1)).alias("episodes")
    )


def lifetime_percentiles_by_model(
    lengths: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate per-model quantiles of episode length, with exact episode counts.

    ``percentile_approx`` keeps a bounded sketch per model and merges sketches
    across partitions, so a model holding most episodes needs no sort of them;
    its rank error is at most n / accuracy.
    """
    agg = lengths.groupBy(MODEL).agg(
        F.percentile_approx("diff", list(quantiles), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("episodes"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        MODEL, F.explode(F.arrays_zip(qs.alias("q"), F.col("_q").alias("v"))).alias("_z"), "episodes"
    ).select(
        MODEL,
        F.col("_z.q").alias("q"),
        F.col("_z.v").cast("double").alias("lifetime_days"),
        F.col("episodes").cast("bigint").alias("episodes"),
    )


def rank_lifetimes(lengths: DataFrame) -> DataFrame:
    """Every stored episode with its fleet-wide position by length and the total count."""
    order = [
        F.col("diff").asc(),
        F.col(MODEL).asc_nulls_first(),
        F.col(KEY).asc(),
        F.col("failure_date").asc(),
        F.col("start_date").asc(),
    ]
    rows = lengths.select(KEY, MODEL, "start_date", "failure_date", "diff")
    return global_row_numbers(rows, order, "row_num", "total_rows")


def shortest_fraction(ranked: DataFrame, p: float = 0.9) -> DataFrame:
    """Ranked episodes within the fleet's shortest floor(N * p)."""
    return ranked.where(F.col("row_num") <= F.floor(F.col("total_rows").cast("double") * F.lit(float(p))))
