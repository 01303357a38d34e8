"""SparkSession setup for jobs run from the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Tuning defaults that do not affect results. The cluster configuration takes precedence.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 type, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and packages come from `spark-submit`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
