"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension table is broadcast to the join only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 100_000


def prepare_session(spark: SparkSession) -> SparkSession:
    """Make the session ready for the jobs: UTC session zone, package on the workers.

    Log times carry their own offsets and all instants are stored in UTC; the
    jobs format and bucket them with explicit offsets, so the session zone must
    not shift anything. Jobs that run pandas functions on executors need this
    package there: on a cluster install it on the executors (or pass it with
    ``--py-files``); in local mode the package folder is added to the Python
    workers' path here.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        import os

        import logpulse

        root = os.path.dirname(os.path.dirname(os.path.abspath(logpulse.__file__)))
        current = sc.environment.get("PYTHONPATH", "")
        if root not in current.split(os.pathsep):
            sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (root, current) if p)
    return spark


def small_side(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it is provably small, else leave it shuffled.

    The check counts the rows of ``df`` (a dimension or per-key summary), so
    only call it on inputs that are cheap to count.
    """
    return F.broadcast(df) if df.count() <= limit_rows else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting wins. Only when it is unset (local runs and tests)
    does the session fall back to a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logpulse-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's state."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cpu_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-bound pandas steps: twice the cluster's task slots."""
    return max(2, 2 * spark.sparkContext.defaultParallelism)


def spread_by(df: DataFrame, keys) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over :func:`cpu_partitions` before a grouped pandas step.

    The rows of such steps are few and small but expensive to process;
    without an explicit count, adaptive execution would coalesce their
    shuffle into a single task. A grouped map on the same keys reuses this
    partitioning, so it costs no extra shuffle.
    """
    return df.repartition(cpu_partitions(df.sparkSession), *[F.col(k) for k in keys])


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than task slots before a per-row pandas step."""
    n = cpu_partitions(df.sparkSession)
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df
