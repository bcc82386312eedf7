"""Session construction and the shared folders that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# sizes at runtime (broadcast only when the measured side is small, split
# skewed partitions), timestamps are read without a session time zone shift,
# and the web UI stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for inputs of many terabytes on a large cluster.  Shuffles start wide
# (a partition per ~256 MB of the largest shuffle at 100 TB would be ~400,000;
# 20,000 initial partitions keep map-side files manageable) and adaptive
# execution coalesces them to the advisory size, counting bytes rather than
# maximising task count, so small stages do not fan out into thousands of tiny
# tasks.  Scan splits of 256 MB keep a task's input well inside executor memory
# while halving the task count of the default 128 MB; skewed partitions above
# 512 MB and 5x the median are split.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
}


def build_session(
    app_name: str = "feira",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
    large_input: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied.

    ``large_input`` adds :data:`LARGE_INPUT_CONF`; ``shuffle_partitions`` and
    ``conf`` override both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if large_input:
        settings.update(LARGE_INPUT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and must be set.  Only a
    local-mode session without it gets a fresh private folder, so that tests and
    single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feira-"))
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Spark setting that names the folder in which stream jobs keep offsets, state and results from run to run.
STATE_DIR_SETTING = "spark.feira.stateDir"


def stream_state_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    """The folder where a stream job over ``source_dir`` resumes, below the one that ``spark.feira.stateDir`` names.

    Without that setting it is a new folder, so that the run consumes the whole source.
    """
    base = spark.conf.get(STATE_DIR_SETTING, None)
    if not base:
        return new_output_dir(spark, name)
    return f"{base.rstrip('/')}/{name}-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)
