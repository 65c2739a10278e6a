"""Where jobs keep what they write.

Jobs write their tables and reports under the shared folder that the cluster names in
`spark.checkpoint.dir`, the same folder Spark uses for reliable checkpoints, so every executor
and a restarted driver see them. Where no such folder is configured and Spark runs in local
mode (tests, a laptop), a fresh temporary folder is made and registered as the checkpoint
folder. On a cluster without the setting the job stops with an explanation instead of writing
to one machine's disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "airlag"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach "
            "(HDFS, S3, ...) so checkpoints and written tables survive lost executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airlag-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The output folder of `job` run over the input folder `source`.

    Runs over the same input share the folder, so a rerun replaces its earlier outputs and a
    stream resumes from its checkpoint; runs over other inputs never mix.
    """
    where = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(where.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{PACKAGE_FOLDER}/{job}/{tag}"


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A new output folder for one run of `job` over `source`, for jobs that build their output
    from scratch on every call (a fresh current table, a stream over the whole input)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job_dir(spark, job, source)}/run-{stamp}-{uuid.uuid4().hex[:8]}"
