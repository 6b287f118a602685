"""Session helpers: where jobs put the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting (tests, a laptop) gets a fresh temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="fxledger-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so what
    follows neither repeats its work nor depends on the executors that did it."""
    root = checkpoint_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


MB = 1 << 20


def scale_settings(
    shuffle_bytes: int,
    cores: int,
    partition_bytes: int = 128 * MB,
    broadcast_bytes: int = 64 * MB,
) -> dict[str, str]:
    """Spark settings sized so each task's share fits in executor memory.

    ``shuffle_bytes`` is the expected size of the largest shuffle (after
    filters and column pruning), ``cores`` the total executor cores. Shuffle
    partitions aim at ``partition_bytes`` each and never fall below two waves
    of cores; adaptive execution then merges small partitions and splits
    skewed ones at run time.
    """
    wanted = -(-shuffle_bytes // partition_bytes)
    partitions = max(2 * cores, min(wanted, 200_000))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str], override: bool = False) -> None:
    """Set ``settings`` on the session, leaving values the cluster set alone
    unless ``override``."""
    for key, value in settings.items():
        if override or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
