"""Session settings and the shared work folder.

Operators work in any session; these helpers only recommend settings and locate the
folder where jobs keep intermediate tables and checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from runtime sizes
# (broadcasting sides that turn out small, splitting skewed partitions) and coalesces
# small shuffle partitions.  Timestamps are read and written without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # state of streams that keep any is held on local disk, not heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def scaled_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan settings sized for an input of ``input_bytes`` on ``total_cores``.

    The initial shuffle partition count gives each post-shuffle partition about
    ``target_partition_bytes`` of input (at least two waves of tasks); adaptive execution
    then coalesces partitions that come out small and splits skewed ones, so the count is
    an upper bound, not a fixed choice.  Scan splits use the same target, so map tasks and
    reduce tasks hold similar amounts of data and fit in executor memory with spill.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only when none is
    set and Spark runs in local mode does it create a private folder, as tests do; on a
    cluster a missing setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/starforge/{name}-{uuid.uuid4().hex[:12]}"
