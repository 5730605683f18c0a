"""Where jobs keep their checkpoints, models and written tables.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; every job reads it from there. Only when it is unset
(a local session, as in tests) is a fresh folder made and set.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one if unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="parley-")
        log.warning("%s is unset; using local folder %s", CHECKPOINT_CONF, configured)
        spark.conf.set(CHECKPOINT_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the shared folder."""
    return f"{shared_dir(spark)}/parley/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job``, reused across runs (for tables that are replaced)."""
    return f"{shared_dir(spark)}/parley/{job}"
