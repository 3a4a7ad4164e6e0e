"""Session settings that the jobs in this package are tuned for.

The jobs never change settings of a session they are given; this helper is
for command-line runs and tests that start their own session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on for correct and scalable plans:
#  - UTC session time zone, so dates taken from wall-clock timestamps never shift;
#  - adaptive execution with skew-join splitting and partition coalescing, so a
#    hot article or reader is split at run time and small stages shrink;
#  - ANSI mode, so a bad cast fails loudly instead of producing NULL.
# On a cluster also size spark.sql.shuffle.partitions to the input (AQE then coalesces
# small partitions to spark.sql.adaptive.advisoryPartitionSizeInBytes) and set
# spark.checkpoint.dir to a shared folder: stored models and stream checkpoints go there.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (de-duplication keys, open windows) lives in RocksDB on local disk
    # and in the checkpoint, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "inkwell",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Start (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
