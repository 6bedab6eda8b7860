"""Read Parquet measurement tables with a bounded input partition size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Measurements compress to two to four bytes per row, so Spark's default 128 MB split would give one
# task about fifty million rows to sort or aggregate.
_SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "128k",
}


def read_measurements(
    spark: SparkSession, schema: str, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet files in small splits, so larger tables produce more tasks rather than larger ones.

    Split size is configured on the session that reads the files, so the scan uses a separate session. The
    union rebinds the result to the caller's session without affecting its configuration or other scans.
    """
    scan_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _SMALL_SPLIT_CONF
    ).items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    df = scan_session.read.schema(schema).options(**options).parquet(*paths)
    return spark.range(0).limit(0).select().unionByName(df, allowMissingColumns=True)
