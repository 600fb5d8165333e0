"""Parquet outputs that a repeated step cannot spoil.

Streams that only append leave the writing to Spark's own file sink.  All others
append to ordinary Parquet folders and are read by key: a step that runs again
after a stop appends the same rows once more, and readers take one row a key.  No
file is ever changed or removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in types.items()])


def append(df: DataFrame, path: str, **marks: int) -> None:
    """Append ``df``, with each of ``marks`` as a column of the same value."""
    df.withColumns({name: F.lit(value).cast("long") for name, value in marks.items()}).write.mode("append").parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows appended to ``path``; none before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest(rows: DataFrame, keys: Sequence[str], order: str = "step") -> DataFrame:
    """For every key the row with the largest ``order``, without that column."""
    others = [c for c in rows.columns if c not in keys and c != order]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("row"))
    return newest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in others])
