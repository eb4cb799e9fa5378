"""Where jobs keep the tables they write between steps.

Jobs that write an intermediate table (the efficiency table, the salary change
log, streaming checkpoints) put it under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a job never has
to remove what an earlier run left behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, or fail if none is set."""
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder; returns it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions so each holds about ``target_bytes`` of input.

    Adaptive execution coalesces them at run time when a stage carries less,
    so erring high costs little while erring low makes tasks spill.
    """
    return max(200, -(-int(input_bytes) // target_bytes))


def recommended_conf(input_bytes: int | None = None) -> dict[str, str]:
    """Session settings these jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and switches joins to broadcast only once a side's real size is
    known to be small. With ``input_bytes`` (the size of the largest input),
    the shuffle partition count is sized so each partition holds about 256 MiB
    before coalescing, and file splits target the same size.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        # Streaming aggregation state (running word counts can reach the whole
        # vocabulary) lives in RocksDB on local disk instead of executor heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if input_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    return conf
