"""DuckDB statements of the snapshot-row rules, shared by the SQL checks.

The statements read the delivered tables as views named ``drive_days`` and
``day_files``. They are written independently of the Spark plans: a window
``row_number`` for the one-row-per-disk-day rule, and joins for the episodes.
"""

# SMART attributes carried by the delivered snapshot tables.
DELIVERED_SMART_ATTRIBUTES = [1, 4, 5, 7, 9, 12, 187, 188, 193, 194, 197, 198, 199, 241]

SMART_COLUMNS = [f"smart_{a}_normalized" for a in DELIVERED_SMART_ATTRIBUTES] + [
    f"smart_{a}_raw" for a in DELIVERED_SMART_ATTRIBUTES
]

_SMART_VALUES = ",\n       ".join(
    f"CASE WHEN list_contains(f.header, '{c}') THEN d.{c} END AS {c}" for c in SMART_COLUMNS
)
# Copies equal in loaded_at and file_path: prefer, field by field, the greater (non-null) value.
_TIE_BREAK = ", ".join(f"d.{c} DESC NULLS LAST" for c in ["model", "capacity_bytes", "failure", *SMART_COLUMNS])
_SMART_PRESENT = ",\n       ".join(f"list_contains(f.header, '{c}') AS has_{c}" for c in SMART_COLUMNS)


def snapshot_rows_cte(root: str = "fleet/", folder: str | None = None) -> str:
    """``snap``: accepted files under root (or directly in folder), one row per disk and day,
    plus ``has_<col>`` header flags."""
    where = f"folder = '{folder}'" if folder else f"starts_with(file_path, '{root}')"
    return f"""
accepted AS (
  SELECT file_path, header FROM day_files
  WHERE file_name LIKE '%.csv' AND list_contains(header, 'serial_number')
    AND list_contains(header, 'failure') AND {where}
),
snap AS (
  SELECT d.date, d.serial_number, d.model, d.capacity_bytes, d.failure,
       {_SMART_VALUES},
       d.file_path,
       {_SMART_PRESENT}
  FROM drive_days d JOIN accepted f ON d.file_path = f.file_path
  QUALIFY row_number() OVER (PARTITION BY d.serial_number, d.date
                             ORDER BY d.loaded_at DESC, d.file_path DESC, {_TIE_BREAK}) = 1
)"""


EPISODES_CTE = """
fails AS (
  SELECT serial_number, date AS failure_date, model,
         lag(date) OVER (PARTITION BY serial_number ORDER BY date) AS prev_failure
  FROM snap WHERE failure = 1
),
episodes AS (
  SELECT f.serial_number, f.model, min(s.date) AS start_date, f.failure_date
  FROM fails f JOIN snap s
    ON s.serial_number = f.serial_number AND s.date < f.failure_date
   AND (f.prev_failure IS NULL OR s.date > f.prev_failure)
   AND coalesce(s.failure, 0) <> 1
  GROUP BY f.serial_number, f.model, f.failure_date
)"""

LOG_LENGTHS_CTE = """
parsed AS (
  SELECT *, try_strptime(start_date, '%Y-%m-%d %H:%M:%S') AS s_ts,
            try_strptime(failure_date, '%Y-%m-%d %H:%M:%S') AS f_ts
  FROM episode_log
),
lengths AS (
  SELECT serial_number, model, start_date, failure_date, f_ts,
         date_diff('second', s_ts, f_ts) / 86400.0 AS diff
  FROM parsed WHERE s_ts IS NOT NULL AND f_ts IS NOT NULL
)"""
