"""Session settings the warehouse relies on."""

from pyspark.sql import SparkSession

# Settings every job of the warehouse expects.  Months and cutoffs are UTC
# calendar months, so the session zone must be UTC; AQE re-plans joins from
# runtime sizes (small dimensions become broadcasts) and splits skewed
# partitions such as the rows of one very large clinic network.  Small Arrow
# batches keep Python workers small where rows are large.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to a session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()
