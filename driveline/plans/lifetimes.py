"""Failure episodes and per-model lifetime statistics.

The fleet's lifetime statistic is the per-model mean episode length over the
fleet's shortest fraction p of episodes (p = 0.9 by default). Episodes come
either from snapshot rows or from the stored episode log, whose dates are
``YYYY-MM-DD HH:MM:SS`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driveline.operators import episodes as ep
from driveline.plans.snapshots import snapshot_rows
from driveline.plans.sql_snapshots import EPISODES_CTE, LOG_LENGTHS_CTE, snapshot_rows_cte
from driveline.session import new_run_dir
from driveline.sources.stores import append_failure_episodes
from driveline.sources.tables import load

# DuckDB statement of the episodes: for each failure row, the first healthy day
# after the disk's previous failure row.
FAILURE_EPISODES_SQL = f"""WITH {snapshot_rows_cte()}, {EPISODES_CTE}
SELECT serial_number, model, start_date, failure_date FROM episodes"""

# DuckDB statement of the log after appending new episodes.
RECORD_FAILURE_EPISODES_SQL = f"""WITH {snapshot_rows_cte()}, {EPISODES_CTE},
stored_keys AS (
  SELECT DISTINCT serial_number, CAST(try_strptime(failure_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS fd
  FROM episode_log
)
SELECT serial_number, model, start_date, failure_date FROM episode_log
UNION ALL
SELECT e.serial_number, e.model, strftime(e.start_date, '%Y-%m-%d 00:00:00'),
       strftime(e.failure_date, '%Y-%m-%d 00:00:00')
FROM episodes e
WHERE NOT EXISTS (SELECT 1 FROM stored_keys k WHERE k.serial_number = e.serial_number AND k.fd = e.failure_date)"""

# DuckDB statement of the cleaned log.
DEDUPE_EPISODE_LOG_SQL = f"""WITH {LOG_LENGTHS_CTE}
SELECT serial_number, model, CAST(s_ts AS DATE) AS start_date, CAST(f_ts AS DATE) AS failure_date
FROM parsed WHERE s_ts IS NOT NULL AND f_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY serial_number, CAST(f_ts AS DATE)
                           ORDER BY CAST(s_ts AS DATE), model IS NULL, model) = 1"""

# DuckDB statement of the episode ranking.
RANK_LIFETIMES_SQL = f"""WITH {LOG_LENGTHS_CTE}
SELECT serial_number, model, start_date, failure_date, diff,
       row_number() OVER (ORDER BY diff, model NULLS FIRST, serial_number, failure_date, start_date) AS row_num,
       count(*) OVER () AS total_rows
FROM lengths"""

# DuckDB statement of the kept fraction (p = 0.9).
SHORTEST_FRACTION_SQL = f"""WITH r AS ({RANK_LIFETIMES_SQL})
SELECT * FROM r WHERE row_num <= floor(total_rows * CAST(0.9 AS DOUBLE))"""

# DuckDB statement of the trimmed mean (p = 0.9): a plain global row_number.
TRIMMED_LIFETIME_BY_MODEL_SQL = f"""WITH {LOG_LENGTHS_CTE},
r AS (SELECT model, diff,
             row_number() OVER (ORDER BY diff, model NULLS FIRST, serial_number, f_ts) AS rn,
             count(*) OVER () AS n
      FROM lengths)
SELECT model, avg(diff) AS percentile FROM r WHERE rn <= floor(n * CAST(0.9 AS DOUBLE)) GROUP BY model"""

# DuckDB statement of the plain mean per model.
MEAN_LIFETIME_BY_MODEL_SQL = f"""WITH {LOG_LENGTHS_CTE}
SELECT model, avg(diff) AS mean_days, count(*) AS episodes FROM lengths GROUP BY model"""

# DuckDB statement of the per-model quantiles: the ceil(q * n)-th smallest length, the rank taken in
# double as the quantile sketch does. The approximate job equals it whenever the sketch holds every
# value, as on small logs; on large ones it stays within the sketch's rank error.
LIFETIME_PERCENTILES_BY_MODEL_SQL = f"""WITH {LOG_LENGTHS_CTE},
r AS (SELECT model, diff, row_number() OVER (PARTITION BY model ORDER BY diff) AS rn,
             count(*) OVER (PARTITION BY model) AS n FROM lengths),
qs AS (SELECT unnest([CAST(0.5 AS DOUBLE), CAST(0.9 AS DOUBLE)]) AS q)
SELECT r.model, qs.q, r.diff AS lifetime_days, r.n AS episodes
FROM r, qs WHERE r.rn = CAST(ceil(qs.q * r.n) AS BIGINT)"""

# DuckDB statement of the report: trimmed mean over episodes extracted from snapshot rows.
FLEET_LIFETIME_REPORT_SQL = f"""WITH {snapshot_rows_cte()}, {EPISODES_CTE},
r AS (SELECT model, CAST(date_diff('day', start_date, failure_date) AS DOUBLE) AS diff,
             row_number() OVER (ORDER BY date_diff('day', start_date, failure_date), model NULLS FIRST,
                                serial_number, failure_date) AS rn,
             count(*) OVER () AS n
      FROM episodes)
SELECT model, avg(diff) AS percentile FROM r WHERE rn <= floor(n * CAST(0.9 AS DOUBLE)) GROUP BY model"""


# DuckDB statement of the spells in service: the episodes, and each disk's days since its last failure.
_SPELLS_CTE = f"""{snapshot_rows_cte()}, {EPISODES_CTE},
spells AS (
  SELECT e.serial_number, e.model, s.capacity_bytes, e.start_date, e.failure_date AS end_date, true AS failed
  FROM episodes e JOIN snap s ON s.serial_number = e.serial_number AND s.date = e.failure_date
  UNION ALL
  SELECT s.serial_number, arg_max_null(s.model, s.date), arg_max_null(s.capacity_bytes, s.date),
         min(s.date), max(s.date), false
  FROM snap s LEFT JOIN (SELECT serial_number, max(failure_date) AS d FROM fails GROUP BY 1) f
    ON f.serial_number = s.serial_number
  WHERE f.d IS NULL OR s.date > f.d GROUP BY s.serial_number
)"""

# DuckDB statement of the survival curve.
LIFETIME_SURVIVAL_CURVE_SQL = f"""WITH {_SPELLS_CTE},
s AS (SELECT model, date_diff('day', start_date, end_date) AS n, failed FROM spells),
points AS (SELECT DISTINCT model, 0 AS days FROM s UNION SELECT model, n FROM s WHERE failed),
c AS (SELECT p.model, p.days, count(*) FILTER (WHERE n >= days) AS at_risk,
             count(*) FILTER (WHERE n = days AND failed) AS failures
      FROM points p JOIN s ON s.model IS NOT DISTINCT FROM p.model GROUP BY p.model, p.days)
SELECT model, CAST(days AS INTEGER) AS days, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY days) AS survival FROM c"""

# DuckDB statement of the spares plan (90 days ahead).
FAILURE_RATE_AND_SPARES_SQL = f"""WITH {_SPELLS_CTE},
f AS (SELECT capacity_bytes, model, count(*) AS n FROM spells WHERE failed GROUP BY ALL),
g AS (SELECT capacity_bytes, model, count(*) AS disk_days,
             count(*) FILTER (WHERE date = (SELECT max(date) FROM snap) AND failure IS DISTINCT FROM 1) AS live
      FROM snap WHERE model IS NOT NULL AND capacity_bytes IS NOT NULL GROUP BY ALL)
SELECT capacity_bytes, model, disk_days, coalesce(n, 0) AS failures,
       365 * coalesce(n, 0) / disk_days AS annual_failure_rate, live AS disks_in_service,
       live * 90 * coalesce(n, 0) / disk_days AS expected_failures
FROM g LEFT JOIN f USING (capacity_bytes, model)"""


def failure_episodes_job(spark: SparkSession, tables_dir: str, compacted_path: str | None = None) -> DataFrame:
    """Healthy-to-failed episodes per disk from the snapshot rows (or a compacted snapshot table)."""
    return ep.failure_episodes(snapshot_rows(spark, tables_dir, compacted_path=compacted_path, smart=[]))


def record_failure_episodes_job(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Append new episodes to an episode log seeded from the delivered one; returns the log.

    With ``log_path`` of an existing log the stored rows are used as they are;
    otherwise a fresh log is created from the delivered ``episode_log`` table.
    """
    if log_path is None:
        log_path = new_run_dir(spark, "episode_log")
        load(spark, tables_dir, "episode_log").write.parquet(log_path)
    return append_failure_episodes(spark, failure_episodes_job(spark, tables_dir), log_path)


def dedupe_episode_log_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The stored log with rerun repeats removed, written and read back."""
    cleaned = ep.dedupe_episode_log(load(spark, tables_dir, "episode_log"))
    out_path = out_path or new_run_dir(spark, "episode_log_clean")
    cleaned.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _log_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ep.episode_lengths(load(spark, tables_dir, "episode_log"))


def trimmed_lifetime_by_model_job(spark: SparkSession, tables_dir: str, p: float = 0.9) -> DataFrame:
    """Per-model mean length over the fleet's shortest fraction p of stored episodes."""
    return ep.trimmed_lifetime_by_model(_log_lengths(spark, tables_dir), p)


def mean_lifetime_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean episode length per model over the stored log."""
    return ep.mean_lifetime_by_model(_log_lengths(spark, tables_dir))


def rank_lifetimes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored episode with its fleet-wide rank by length and the total count."""
    return ep.rank_lifetimes(_log_lengths(spark, tables_dir))


def shortest_fraction_job(spark: SparkSession, tables_dir: str, p: float = 0.9) -> DataFrame:
    """The stored episodes that the lifetime statistic keeps."""
    return ep.shortest_fraction(rank_lifetimes_job(spark, tables_dir), p)


def lifetime_percentiles_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of episode length per model."""
    return ep.lifetime_percentiles_by_model(_log_lengths(spark, tables_dir))


def fleet_lifetime_report_job(
    spark: SparkSession, tables_dir: str, p: float = 0.9, log_path: str | None = None
) -> DataFrame:
    """Snapshot rows to episodes, stored in an episode log, to the trimmed mean per model."""
    log_path = log_path or new_run_dir(spark, "episode_log")
    log = append_failure_episodes(spark, failure_episodes_job(spark, tables_dir), log_path)
    return ep.trimmed_lifetime_by_model(ep.episode_lengths(log), p)


def lifetime_survival_curve_job(spark: SparkSession, tables_dir: str, compacted_path: str | None = None) -> DataFrame:
    """Per model, the share of disks still healthy after n days in service, counting those that never failed."""
    return ep.survival_curve(ep.service_spells(snapshot_rows(spark, tables_dir, compacted_path=compacted_path, smart=[])))


def failure_rate_and_spares_job(
    spark: SparkSession, tables_dir: str, days_ahead: int = 90, out_path: str | None = None
) -> DataFrame:
    """The spares plan per capacity and model, from observed failure rates; written and read back."""
    plan = ep.failure_rates(snapshot_rows(spark, tables_dir, smart=[]), days_ahead)
    out_path = out_path or new_run_dir(spark, "spares_plan")
    plan.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
