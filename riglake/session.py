"""Spark session settings that the library relies on."""

from pyspark.sql import SparkSession

# Required for correctness: timestamps without an offset are UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so user settings take precedence.
TUNING_DEFAULTS = {
    # Small partitions can still be expensive to process, e.g. when writing one file per session.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # The JVM does not JIT-compile larger methods, and the generated code for parsing a tracker line would exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Session files are small: pack many into each task, and skip collecting stats when registering them.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.hive.gatherFastStats": "false",
    # Documents compress about 10x in Parquet. Account for that to avoid broadcasting large tables.
    "spark.sql.sources.fileCompressionFactor": "10",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any tuning defaults the user has not overridden."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * get_task_slots(spark)
        )
    }
    for key, value in (TUNING_DEFAULTS | listing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, or the target parallelism under dynamic allocation."""
    parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return parallelism


def open_session(app_name: str) -> SparkSession:
    """Return a configured session. Master, memory and catalog are left to ``spark-submit``."""
    startup_conf = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return configure(
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
