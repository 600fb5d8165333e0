"""Run saved predictor settings end to end: read, predict, save each result at its own target, report the outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorslots.operators.readings import legacy_as_readings
from sensorslots.operators.registry import resolve_legacy_sensor_codes
from sensorslots.operators.settings import run_outcomes, slots_by_setting
from sensorslots.session import fresh_location
from sensorslots.sources import folder_exists, parquet_sink, read_table, table_sink


def _targets(spark: SparkSession, outcomes: DataFrame, base: str, suffix: str) -> dict[int, tuple[str, str | None]]:
    """Each done setting's (folder, None) or (table, database); fails when one is taken or named twice."""
    targets: dict[int, tuple[str, str | None]] = {}
    for row in outcomes.where("done and trim(output_path) != ''").orderBy("setting_id").collect():
        path = row.output_path.strip()
        if path.startswith("/"):
            target, taken = (base + path, None), folder_exists(spark, base + path)
        else:
            database, _, table = path.rpartition(".")
            target = (table + suffix, database or None)
            taken = spark.catalog.tableExists(".".join(part for part in (database, table + suffix) if part))
        if taken or target in targets.values():
            raise ValueError(f"setting {row.setting_id} cannot save to {path}: it exists or another setting saves there")
        targets[row.setting_id] = target
    return targets


def run_saved_settings(spark: SparkSession, data_dir: str, base: str | None = None, table_suffix: str | None = None) -> DataFrame:
    """Run every saved setting and return its outcome: ``done``, the number of slots and the latest one.

    A setting that cannot run is reported, not raised; ``outcomes`` below ``base`` also
    holds the reasons.  Done settings save their slots where ``output_path`` says: in a
    folder below ``base`` if it starts with a slash, else in a new catalog table.  When a target is
    taken, the run fails before it saves anything.  ``table_suffix`` is added to table
    names; without ``base``, both are new for each run.

    All settings of one source are computed together; only the saving, a few
    rows a setting, goes from target to target.
    """
    suffix = table_suffix if table_suffix is not None else "" if base else "_" + fresh_location(spark, "run").rpartition("-")[2]
    base = (base or fresh_location(spark, "saved-runs")).rstrip("/")
    settings, sensors = read_table(spark, data_dir, "run_settings"), read_table(spark, data_dir, "sensors")
    legacy = resolve_legacy_sensor_codes(read_table(spark, data_dir, "legacy_readings"), sensors)
    sources = {"readings": read_table(spark, data_dir, "readings"), "legacy_readings": legacy_as_readings(legacy, keep=("sensor_id",))}
    found = [slots_by_setting(settings.where(settings["input_table"] == name), sensors, rows) for name, rows in sources.items()]
    slots = found[0].unionByName(found[1])
    # Nothing is saved at all when a target is taken, so targets are looked up by the settings alone first.
    _targets(spark, run_outcomes(settings, sensors, list(sources), slots.limit(0)), base, suffix)
    slots = parquet_sink(slots, f"{base}/slots")
    outcomes = parquet_sink(run_outcomes(settings, sensors, list(sources), slots), f"{base}/outcomes")
    for setting, (target, database) in _targets(spark, outcomes, base, suffix).items():
        rows = slots.where(slots["setting_id"] == setting).select("timestamp").coalesce(1)
        if target.startswith(base):
            parquet_sink(rows, target)
        else:
            if database:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            table_sink(rows, target, database)
    return outcomes.select("setting_id", "done", "slots", "last_slot")
