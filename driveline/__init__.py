"""driveline: disk-fleet reliability analytics on Spark.

Daily drive-health (SMART) snapshots become per-disk lifetime labels, failure
episodes, per-model lifetime statistics, lifetime regressors and a replacement
forecast per model, capacity and three-month horizon. Every job is a Spark
DataFrame plan; see README.md for the job list.
"""

__version__ = "0.1.0"
