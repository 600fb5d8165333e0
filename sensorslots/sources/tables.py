"""Sources and sinks.

* ``read_table``   - a named Parquet table inside a data folder.
* ``catalog_scan`` - every row and column of a catalog table.
* ``jdbc_scan``    - a table over JDBC, read in parallel when bounds are given.
* ``table_sink`` / ``parquet_sink`` - writes that refuse to replace existing data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _quote(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def qualified_name(table: str, database: str | None = None) -> str:
    """``database.table`` with each part quoted on its own.

    One pair of backticks around ``db.table`` would name a single table whose
    name contains a dot, so the parts are quoted separately.
    """
    if not table:
        raise ValueError("a table name is required")
    return f"{_quote(database)}.{_quote(table)}" if database else _quote(table)


def catalog_scan(spark: SparkSession, table: str, database: str) -> DataFrame:
    """Every row and column of catalog table ``database.table``, unfiltered."""
    if not database:
        raise ValueError("a database name is required")
    return spark.table(qualified_name(table, database))


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    database: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read ``database.table`` over JDBC.

    With ``partition_column`` and both bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one full-table query on one task.
    Wall-clock columns stay ``TIMESTAMP_NTZ``.
    """
    if not url:
        raise ValueError("a JDBC url is required")
    if not table:
        raise ValueError("a table name is required")
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"{database}.{table}" if database else table)
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_input(spark: SparkSession, options: dict[str, str], **jdbc) -> DataFrame:
    """Open the source an options map names.

    ``connection_url`` selects JDBC; otherwise ``input_database`` and
    ``input_table`` name a catalog table.  Both names are required.  ``jdbc`` holds
    further arguments of ``jdbc_scan``: driver properties, and the bounds that let it read in parallel.
    """
    table = options.get("input_table")
    database = options.get("input_database")
    if not table or not database:
        raise ValueError("options must name both input_database and input_table")
    url = options.get("connection_url")
    if url:
        return jdbc_scan(spark, url, table, database, **jdbc)
    return catalog_scan(spark, table, database)


def table_sink(df: DataFrame, table: str, database: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Save ``df`` as a new catalog table and return the saved table.

    The write fails, leaving any existing table untouched, when the name is taken.
    """
    name = qualified_name(table, database)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the rows read back from it.

    The write fails without touching the folder when it already exists.  The
    read uses ``df``'s schema, so partition values keep their declared types.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, in any store that Spark reads."""
    try:
        spark.read.schema("x int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
