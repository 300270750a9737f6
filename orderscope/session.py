"""Session settings the jobs rely on, and the shared folder for lineage cuts."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings worth having on any cluster running these jobs: adaptive query
# execution (runtime broadcast conversion from measured sizes, partition
# coalescing, skew-join splitting), partitions sized for executor memory,
# ANSI parsing (bad input fails instead of turning into NULL) and UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # The streaming fact keeps one state row per order indefinitely (late rows
    # are never dropped), so state lives in RocksDB on local disk rather than
    # on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024**2, minimum: int = 200,
                           maximum: int = 100_000) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``.

    Adaptive execution coalesces small partitions at run time, so the
    initial count only has to be large enough that no partition of the
    biggest shuffle outgrows executor memory: about one per ``target_bytes``
    of input (an upper bound, since shuffles carry pruned columns).  The cap
    keeps the map-output bookkeeping (maps × reducers) manageable.
    """
    return min(maximum, max(minimum, -(-int(input_bytes) // target_bytes)))


def apply_recommended_conf(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Set the runtime settings above on an existing session.

    With ``input_bytes`` (the size of the raw export), also set the initial
    shuffle partition count from :func:`shuffle_partitions_for`.
    """
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    if input_bytes:
        n = str(shuffle_partitions_for(input_bytes))
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", n)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that need to cut lineage or keep state write there.  A session that
    runs in one process shares its disk with all its tasks, so there a new
    temporary folder is set if the setting is missing.  On a cluster a missing
    setting is an error: executors come and go, and with them their disks.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")
