"""Session helpers: where jobs keep the tables they write.

Jobs that store tables (episode logs, training state, models, compacted
snapshots) write under one shared root. The root is the setting
``spark.driveline.store.dir`` when present, else a ``driveline`` folder inside
the cluster's ``spark.checkpoint.dir``. Only when the session names no
checkpoint folder at all (a bare local session) does this module pick a local
one, so that tests and laptops work without setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.driveline.store.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set locally only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="driveline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/driveline"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    return f"{store_root(spark)}/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder that stays the same across runs for the same ``parts``."""
    key = uuid.uuid5(uuid.NAMESPACE_URL, "/".join(parts)).hex
    return f"{store_root(spark)}/{job}/{key}"
