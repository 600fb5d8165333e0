"""Catalog reads, table and Parquet writes that refuse to replace data."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from sensorslots.plans import jobs
from sensorslots.sources import catalog_scan, parquet_sink, qualified_name, read_input, table_sink


def _readings_table(spark, data_dir):
    database = "io_tests"
    table = f"readings_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.catalog.createTable(f"{database}.{table}", path=os.path.join(data_dir, "readings.parquet"), source="parquet")
    return database, table


def test_qualified_name_quotes_each_part():
    assert qualified_name("t", "db") == "`db`.`t`"
    assert qualified_name("we`ird", "db") == "`db`.`we``ird`"
    with pytest.raises(ValueError):
        qualified_name("")


def test_catalog_scan_returns_every_row(spark, sf001):
    database, table = _readings_table(spark, sf001)
    scanned = catalog_scan(spark, table, database)
    direct = spark.read.parquet(os.path.join(sf001, "readings.parquet"))
    assert scanned.schema == direct.schema
    assert scanned.exceptAll(direct).count() == 0 and direct.exceptAll(scanned).count() == 0


def test_ingest_count_needs_both_names(spark, sf001):
    database, table = _readings_table(spark, sf001)
    direct = spark.read.parquet(os.path.join(sf001, "readings.parquet")).count()
    assert jobs.ingest_count(spark, table, database).first()["row_count"] == direct
    with pytest.raises(ValueError):
        jobs.ingest_count(spark, table, "")
    with pytest.raises(ValueError):
        jobs.ingest_count(spark, "", database)
    with pytest.raises(ValueError):
        read_input(spark, {"input_table": table})


def test_table_write_fails_and_keeps_existing_table(spark, sf001):
    name = f"forecast_{uuid.uuid4().hex[:8]}"
    saved = jobs.quiet_hour_forecast_table_write(spark, sf001, table=name)
    before = sorted(saved.collect())
    assert before == sorted(jobs.quiet_hour_forecast(spark, sf001).collect())
    with pytest.raises(AnalysisException):
        table_sink(spark.createDataFrame([(1,)], "timestamp INT"), name)
    assert sorted(spark.table(name).collect()) == before


def test_best_bin_table_write(spark, sf001):
    name = f"best_{uuid.uuid4().hex[:8]}"
    saved = jobs.daily_best_bin_table_write(spark, sf001, table=name)
    assert sorted(saved.collect()) == sorted(jobs.daily_best_bin(spark, sf001).collect())
    with pytest.raises(AnalysisException):
        jobs.daily_best_bin_table_write(spark, sf001, table=name)


def test_parquet_exports_round_trip_and_refuse_existing_folder(spark, odd_dir, scratch):
    target = str(scratch / "by_date")
    back = jobs.readings_parquet_export(spark, odd_dir, target)
    source = spark.read.parquet(os.path.join(odd_dir, "readings.parquet"))
    assert back.count() == source.count()
    assert back.drop("date").exceptAll(source).count() == 0
    assert back.where("date IS NULL").count() == source.where("timestamp IS NULL").count()
    files_before = sorted(os.listdir(target))
    with pytest.raises(AnalysisException):
        jobs.readings_parquet_export(spark, odd_dir, target)
    assert sorted(os.listdir(target)) == files_before

    legacy_target = str(scratch / "legacy")
    legacy = jobs.legacy_parquet_export(spark, odd_dir, legacy_target)
    raw = spark.read.parquet(os.path.join(odd_dir, "legacy_readings.parquet"))
    assert legacy.columns == ["timestamp", "temperature_value", "sound_value", "sensor_code"]
    assert legacy.count() == raw.count()
    with pytest.raises(AnalysisException):
        parquet_sink(legacy, legacy_target)


def test_jdbc_scan_checks_its_arguments(spark):
    from sensorslots.sources import jdbc_scan

    with pytest.raises(ValueError):
        jdbc_scan(spark, "", "readings")
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:hive2://example.invalid:10000/db", "")
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:hive2://example.invalid:10000/db", "readings", partition_column="reading_id")
