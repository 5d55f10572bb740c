"""SparkSession setup for the CLI. The monitor itself runs in any session and does not modify its configuration."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.app.name": "buzzledger",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each batch generates more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only if neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listings compress tenfold and are expensive to process, so even a small file is worth splitting across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Cap listing parallelism, or Spark would launch a task for each run's single-file folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    spark = SparkSession.builder.config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    ).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
