"""SparkSession builder with defaults tuned for pagemill jobs."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # Shuffled HTML compresses well but is expensive to parse, so allow small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A page can be 100 KB, so the default of 4,096 rows makes needlessly large column batches.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Likewise for Arrow: rows are buffered in memory while Python processes their batch.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Per-group lists and sketches are small, so avoid the sort-based fallback at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Capturing the Python call site of every column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a SparkSession. `conf` overrides the defaults; omit `master` on a cluster."""
    builder = SparkSession.builder.appName("pagemill")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULT_SPARK_CONF | (conf or {})).getOrCreate()
