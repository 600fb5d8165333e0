"""Joins with the sensor registry.

The registry is a dimension: one row per sensor record, tiny next to the
readings.  Spark broadcasts it while its measured size allows; beyond that the
join shuffles both sides and adaptive execution splits the hot sensor's partition.  Readings are
pre-aggregated before they meet the registry wherever the result allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorslots.functions import slot_timestamp, strip_unicode_space
from sensorslots.operators.bins import bin_scores, daily_best_bin, top_bin
from sensorslots.operators.profiles import argmin_key
from sensorslots.operators.quality import latest_version
from sensorslots.operators.readings import (
    SOUND,
    TEMPERATURE,
    TIMESTAMP,
    bin_col,
    date_col,
    dated,
    hour_col,
    legacy_as_readings,
    sound_rows,
)

def normalized_code(c: str = "sensor_code") -> F.Column:
    """A typed device code without surrounding white space, upper-cased."""
    return F.upper(strip_unicode_space(c))


def normalized_site(c: str = "site") -> F.Column:
    """A building name trimmed and lower-cased, so spelling variants group together."""
    return F.lower(strip_unicode_space(c))


def readings_with_sensor(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every reading with its sensor's site, room and floor (null for unknown sensors)."""
    dim = sensors.select("sensor_id", "site", "room", "floor")
    return readings.join(dim, "sensor_id", "left").select(
        "reading_id", "sensor_id", TIMESTAMP, TEMPERATURE, SOUND, "site", "room", "floor"
    )


def out_of_service_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings stamped outside their sensor's [installed_at, retired_at) or from unknown sensors."""
    dim = (
        sensors.select("sensor_id", "installed_at", "retired_at").withColumn("_known", F.lit(True))
    )
    ts = F.col(TIMESTAMP)
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_sensor"))
        .when(ts < F.col("installed_at"), F.lit("before_install"))
        .when(F.col("retired_at").isNotNull() & (ts >= F.col("retired_at")), F.lit("after_retire"))
    )
    return (
        readings.where(ts.isNotNull())
        .join(dim, "sensor_id", "left")
        .select("reading_id", "sensor_id", TIMESTAMP, "batch_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def in_service_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings stamped inside their sensor's [installed_at, retired_at); unknown sensors are left out."""
    dim = sensors.select("sensor_id", "installed_at", "retired_at")
    ts = F.col(TIMESTAMP)
    inside = (ts >= F.col("installed_at")) & (F.col("retired_at").isNull() | (ts < F.col("retired_at")))
    return readings.join(dim, "sensor_id").where(inside).drop("installed_at", "retired_at")


def sensor_last_seen(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Every registered sensor with its latest reading time and row count.

    Readings are reduced to one row per sensor before the join.
    """
    seen = readings.groupBy("sensor_id").agg(
        F.max(TIMESTAMP).alias("last_timestamp"), F.count(F.lit(1)).alias("readings")
    )
    return sensors.select("sensor_id", "sensor_code").join(seen, "sensor_id", "left").select(
        "sensor_id",
        "sensor_code",
        "last_timestamp",
        F.coalesce("readings", F.lit(0).cast("bigint")).alias("readings"),
    )


def resolve_sensor_codes(rows: DataFrame, sensors: DataFrame, code: str = "sensor_code", ts: str = TIMESTAMP) -> DataFrame:
    """Attach ``sensor_id`` by typed device code and reading time.

    The code is stripped and upper-cased; the registry record with that code
    whose [installed_at, retired_at) holds the time wins (an open interval
    when retired_at is null).  A device keeps one record at any instant, so a
    row matches at most one record; unmatched rows get a null id.
    """
    dim = (
        sensors.select(
            F.col("sensor_id"),
            F.col("sensor_code").alias("_code"),
            F.col("installed_at").alias("_from"),
            F.col("retired_at").alias("_until"),
        )
    )
    t = F.col(ts)
    keyed = rows.withColumn("_key", normalized_code(code))
    cond = (
        (keyed["_key"] == dim["_code"])
        & (t >= dim["_from"])
        & (dim["_until"].isNull() | (t < dim["_until"]))
    )
    return keyed.join(dim, cond, "left").select(*rows.columns, "sensor_id")


def resolve_legacy_sensor_codes(legacy: DataFrame, sensors: DataFrame) -> DataFrame:
    """Older gateway exports with the sensor id their code and time resolve to."""
    return resolve_sensor_codes(legacy, sensors)


def unified_readings(readings: DataFrame, legacy: DataFrame, sensors: DataFrame) -> DataFrame:
    """Current readings plus every resolved legacy row, in one reading schema.

    ``source`` tells the parts apart; legacy rows have no reading_id and keep
    a null sensor_id when their code does not resolve.  Only the columns the
    result needs travel through the dedupe shuffle.
    """
    needed = readings.select("reading_id", "sensor_id", TIMESTAMP, TEMPERATURE, SOUND, "received_at")
    current = latest_version(needed).select(
        "reading_id", "sensor_id", TIMESTAMP, TEMPERATURE, SOUND, F.lit("readings").alias("source")
    )
    old = resolve_legacy_sensor_codes(legacy, sensors)
    old = legacy_as_readings(old, keep=("sensor_id",)).select(
        F.lit(None).cast("bigint").alias("reading_id"),
        "sensor_id",
        TIMESTAMP,
        TEMPERATURE,
        SOUND,
        F.lit("legacy").alias("source"),
    )
    return current.unionByName(old)


def unified_daily_best_bin(readings: DataFrame, legacy: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per-sensor daily best bins over current readings and resolved legacy rows."""
    rows = unified_readings(readings, legacy, sensors).where(F.col("sensor_id").isNotNull())
    return daily_best_bin(rows, by=["sensor_id"])


def site_hourly_noise(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Mean sound per building and hour of day; unknown sensors are left out.

    Sound is first summed per (sensor, hour), so only those partials meet the
    registry; the mean is the pooled sum over the pooled count.
    """
    partial = sound_rows(readings).groupBy("sensor_id", hour_col()).agg(
        F.sum(SOUND).alias("total"), F.count(SOUND).alias("n")
    )
    dim = sensors.select("sensor_id", normalized_site().alias("site"))
    return (
        partial.join(dim, "sensor_id")
        .groupBy("site", "hour")
        .agg((F.sum("total") / F.sum("n")).alias("mean_noise"), F.sum("n").alias("readings"))
    )


def site_daily_best_bin(readings: DataFrame, sensors: DataFrame, bin_seconds: int = 900) -> DataFrame:
    """Each building's daily best bin over its sensors pooled; unknown sensors are left out.

    Bin scores are summed per (sensor, date, bin) before they meet the
    registry, so only those partials are joined; site names are normalised.
    """
    partial = bin_scores(readings, ["sensor_id"], bin_seconds)
    dim = sensors.select("sensor_id", normalized_site().alias("site"))
    per_site = partial.join(dim, "sensor_id").groupBy("site", "date", "bin").agg(F.sum("score").alias("score"))
    return top_bin(per_site, ["site"])


def site_quiet_hour(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """The quietest hour of day for each building; ties to the lowest hour."""
    return (
        site_hourly_noise(readings, sensors)
        .groupBy("site")
        .agg(
            F.min_by("hour", argmin_key("mean_noise", "hour")).alias("best_hour"),
            F.min("mean_noise").alias("mean_noise"),
        )
    )


def legacy_calibration(legacy: DataFrame, readings: DataFrame, sensors: DataFrame, bin_seconds: int = 900) -> DataFrame:
    """Per sensor, how far its legacy exports lie above its current readings of the same quarter hour.

    Both sources are reduced to one mean a sensor, date and bin before they are paired.
    Bins that both sources have a value in count alike, however many rows they hold.
    """
    measures = {TEMPERATURE: "temperature", SOUND: "sound"}

    def binned(rows: DataFrame, suffix: str) -> DataFrame:
        means = [F.avg(m).alias(f"{name}_{suffix}") for m, name in measures.items()]
        return dated(rows).groupBy("sensor_id", date_col(), bin_col(bin_seconds)).agg(*means)

    old = legacy_as_readings(resolve_legacy_sensor_codes(legacy, sensors), keep=("sensor_id",)).where(F.col("sensor_id").isNotNull())
    pairs = binned(old, "old").join(binned(readings, "new"), ["sensor_id", "date", "bin"])
    gaps = pairs.select("sensor_id", *[(F.col(f"{n}_old") - F.col(f"{n}_new")).alias(n) for n in measures.values()])
    found = [e for n in measures.values() for e in (F.count(n).alias(f"{n}_slots"), F.avg(n).alias(f"{n}_offset"))]
    return gaps.groupBy("sensor_id").agg(*found).where("temperature_slots + sound_slots > 0")


def window_plan(current: DataFrame, legacy: DataFrame, lines: DataFrame, sensors: DataFrame) -> DataFrame:
    """Each sensor's quietest hour for the day after its latest reading, from all three sources together.

    ``current`` are readings by sensor id, of which the latest version counts; ``legacy``
    exports and valid gateway ``lines`` name their sensor by its code.  Rows outside their
    sensor's service are left out.  ``current_rows``, ``legacy_rows`` and ``line_rows``
    tell how many rows each source gave; sensors without a sound value have no row.

    Each source is shuffled only as far as it must be, then all are reduced to 24 rows a sensor.
    """
    needed = ["sensor_id", TIMESTAMP, TEMPERATURE, SOUND]
    versions = latest_version(current.select("reading_id", "received_at", *needed))
    old = legacy_as_readings(resolve_legacy_sensor_codes(legacy, sensors), keep=("sensor_id",))
    parts = {
        "current_rows": in_service_readings(versions, sensors),
        "legacy_rows": old.where("sensor_id is not null"),
        "line_rows": resolve_sensor_codes(lines, sensors).where("sensor_id is not null"),
    }
    rows = reduce(DataFrame.unionByName, [df.select(*needed, F.lit(name).alias("source")) for name, df in parts.items()])
    hours = dated(rows).groupBy("sensor_id", hour_col()).agg(
        F.avg(SOUND).alias("mean_noise"), F.max(TIMESTAMP).alias("latest"), *[F.count_if(F.col("source") == name).alias(name) for name in parts]
    )
    best = hours.groupBy("sensor_id").agg(
        *[F.sum(name).alias(name) for name in parts],
        F.min_by("hour", argmin_key("mean_noise", "hour")).alias("hour"),
        F.max("latest").alias("latest"),
    )
    next_slot = slot_timestamp(F.date_add(F.to_date("latest"), 1), "hour")
    return best.where("hour is not null").select("sensor_id", *parts, next_slot.alias("next_slot"))
