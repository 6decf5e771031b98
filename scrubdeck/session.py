"""Session helpers for local runs and tests.

On a cluster the session comes from the platform; these settings only make
small local runs behave like a well-configured cluster job (adaptive query
execution on, skew-join splitting on, no web UI).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "scrubdeck") -> SparkSession:
    """A local session sized to ``cores`` threads."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in CLUSTER_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
