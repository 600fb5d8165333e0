"""Streaming sources with declared schemas.

File streams never infer a schema: the reading and line layouts are declared
here, and ``pattern`` picks one table's files inside a shared folder.  A match may
also be a folder of part files, as Spark writes tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("temperature_value", T.DoubleType()),
        T.StructField("sound_value", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files that match ``pattern`` in ``folder``, or lie in a folder that does, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{pattern}")


def readings_stream(spark: SparkSession, folder: str, pattern: str = "readings*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings files arriving in ``folder``."""
    return parquet_stream(spark, folder, READINGS_SCHEMA, pattern, max_files_per_trigger)


def lines_stream(spark: SparkSession, folder: str, pattern: str = "reading_lines*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw gateway line files arriving in ``folder``."""
    return parquet_stream(spark, folder, LINES_SCHEMA, pattern, max_files_per_trigger)
