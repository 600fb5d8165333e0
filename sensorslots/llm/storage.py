"""Tables that operators keep between steps, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorslots.session import fresh_location

#: Spark's setting to delete the shuffle files of a statement when it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, free_disk: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back.

    The result no longer depends on the steps that made it, so a lost executor
    costs one read and not a recomputation.  With ``free_disk``, what the write
    shuffled is removed from the disks as soon as it ends.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true" if free_disk else before)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_batches(spark: SparkSession, rows: int = 1000, size: str = "4m") -> None:
    """Hand Python workers at most this many rows and bytes at a time, since whole texts can be long.

    This sets ``spark.sql.execution.arrow.maxRecordsPerBatch`` and ``maxBytesPerBatch`` for the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
