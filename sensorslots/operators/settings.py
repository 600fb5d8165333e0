"""Saved predictor runs: validate them and run many at once.

A setting names a predictor (``mean`` = quiet-hour forecast, ``markovian`` =
daily best bin), a bin width and an optional sensor.  All valid settings run
in one job: the readings are reduced per sensor and pooled over all sensors, and
those partial results meet the settings, so no raw row is repeated per setting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorslots.functions import second_of_day, time_bin
from sensorslots.operators.bins import BEST_BIN, top_bin
from sensorslots.operators.forecast import future_slots
from sensorslots.operators.profiles import argmin_key
from sensorslots.operators.readings import SOUND, TIMESTAMP, date_col, dated, gap_col, hour_col, scored_rows
from sensorslots.operators.transitions import next_day_best_bin

MEAN = "mean"
MARKOVIAN = "markovian"


def _checked_settings(settings: DataFrame, sensors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    known = sensors.select("sensor_id").distinct().withColumn("_known", F.lit(True))
    predictor = F.lower(F.trim(F.col("predictor_type")))
    problem = (
        F.when(predictor.isNull() | ~predictor.isin(MEAN, MARKOVIAN), F.lit("unknown_predictor"))
        .when(
            (predictor == MARKOVIAN) & (F.col("bin_seconds").isNull() | (F.col("bin_seconds") <= 0)),
            F.lit("bad_bin_seconds"),
        )
        .when(F.col("sensor_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_sensor"))
    )
    return settings.join(known, "sensor_id", "left").select(
        "setting_id",
        "sensor_id",
        "bin_seconds",
        "data_age_influence",
        *keep,
        predictor.alias("predictor"),
        problem.alias("problem"),
    )


def validate_run_settings(settings: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per setting: normalised predictor, whether it can run, and the first problem.

    Checks, in order: unknown_predictor, bad_bin_seconds (markovian with a
    null or non-positive width; widths that do not divide a day are allowed),
    unknown_sensor.
    """
    return _checked_settings(settings, sensors).select(
        "setting_id", "predictor", F.col("problem").isNull().alias("valid"), "problem"
    )


def runnable_settings(settings: DataFrame, sensors: DataFrame, predictor: str) -> DataFrame:
    """Valid settings of one predictor with their width and scope key.

    ``pooled`` is 1 for settings over all readings (null sensor), else 0.
    """
    runnable = _checked_settings(settings, sensors).where(
        F.col("problem").isNull() & (F.col("predictor") == predictor)
    )
    return (
        runnable.select(
            "setting_id",
            "bin_seconds",
            "data_age_influence",
            F.col("sensor_id").alias("scope"),
            F.col("sensor_id").isNull().cast("int").alias("pooled"),
        )
    )


def _per_scope(rows: DataFrame, keys: list[str], *aggregates) -> DataFrame:
    """Aggregates per sensor and pooled over all sensors, from one scan (grouping sets).

    ``pooled`` tells the pooled rows apart even if a sensor id were null.
    """
    return (
        rows.groupingSets([["sensor_id", *keys], keys], "sensor_id", *keys)
        .agg(*aggregates, F.grouping("sensor_id").cast("int").alias("pooled"))
        .withColumnRenamed("sensor_id", "scope")
    )


def _with_runs(scopes: DataFrame, runs: DataFrame) -> DataFrame:
    on = (scopes["pooled"] == runs["pooled"]) & scopes["scope"].eqNullSafe(runs["scope"])
    return scopes.join(runs, on)


def daily_best_bin_by_setting(settings: DataFrame, sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Each valid markovian setting's daily best bin, with its own width and scope.

    A reading is scored once for each bin width that its sensor's settings use, and once
    for each width used over all sensors; both are few, so scores are summed per bin
    before they are shuffled, and settings that share a width share the sums.
    """
    runs = runnable_settings(settings, sensors, MARKOVIAN)
    pooled = sorted(r[0] for r in runs.where("pooled = 1").select("bin_seconds").distinct().collect())
    own = runs.where("pooled = 0").groupBy(F.col("scope").alias("sensor_id")).agg(F.collect_set("bin_seconds").alias("widths"))
    rows = scored_rows(readings).select("sensor_id", date_col(), second_of_day(TIMESTAMP).alias("second"), gap_col())
    nowhere = F.lit(None).cast("bigint")
    uses = F.concat(
        F.transform(F.coalesce("widths", F.array().cast("array<int>")), lambda w: F.struct(F.col("sensor_id").alias("scope"), w.alias("width"))),
        F.array(*[F.struct(nowhere.alias("scope"), F.lit(w).alias("width")) for w in pooled]).cast("array<struct<scope:bigint,width:int>>"),
    )
    scores = (
        rows.join(own, "sensor_id", "left")
        .select("date", "second", "squared_gap", F.explode(uses).alias("use"))
        .groupBy("use.scope", "use.width", "date", time_bin(F.col("second"), F.col("use.width")).alias("bin"))
        .agg(F.sum("squared_gap").alias("score"))
    )
    best = top_bin(scores, ["scope", "width"], BEST_BIN)
    same = best["scope"].eqNullSafe(runs["scope"]) & (best["width"] == runs["bin_seconds"])
    return best.join(runs, same).select("setting_id", "date", BEST_BIN)


def quiet_hour_forecast_by_setting(settings: DataFrame, sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Each valid mean setting's quiet-hour forecast, for its sensor or all readings."""
    runs = runnable_settings(settings, sensors, MEAN)
    rows = dated(readings).select("sensor_id", hour_col(), TIMESTAMP, SOUND)
    scopes = _per_scope(
        rows,
        ["hour"],
        F.sum(SOUND).alias("total"),
        F.count(SOUND).alias("n"),
        F.min(TIMESTAMP).alias("first_timestamp"),
        F.max(TIMESTAMP).alias("last_timestamp"),
    )
    hourly = _with_runs(scopes, runs).select(
        "setting_id",
        "hour",
        F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean_noise"),
        "first_timestamp",
        "last_timestamp",
    )
    summary = (
        hourly.groupBy("setting_id")
        .agg(
            F.min_by("hour", argmin_key("mean_noise", "hour")).alias("best_hour"),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
        )
        .withColumn("days_difference", F.datediff(F.to_date("last_timestamp"), F.to_date("first_timestamp")))
    )
    return future_slots(summary, ["setting_id"])


def markovian_next_bin_by_setting(settings: DataFrame, sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Each valid markovian setting's prediction of the next day's best bin.

    The setting's own bin width and scope give its daily best bins; the
    transitions seen in its last ``data_age_influence`` days predict the bin
    for the day after its last day.  Settings without a positive
    ``data_age_influence`` have no look-back window and are left out.
    """
    daily = daily_best_bin_by_setting(settings, sensors, readings)
    ages = runnable_settings(settings, sensors, MARKOVIAN).where(F.col("data_age_influence") >= 1)
    with_age = daily.join(ages.select("setting_id", "data_age_influence"), "setting_id")
    return next_day_best_bin(with_age, ["setting_id"], "data_age_influence")


def slots_by_setting(settings: DataFrame, sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """(setting_id, timestamp) of all slots that the valid settings predict from ``readings``.

    For ``mean`` these are the quiet hours of the coming days, for ``markovian`` the
    starts of the best bins of the days read.
    """
    best = daily_best_bin_by_setting(settings, sensors, readings).join(settings.select("setting_id", "bin_seconds"), "setting_id")
    start = F.timestamp_add("SECOND", F.col(BEST_BIN) * F.col("bin_seconds"), F.col("date").cast("timestamp_ntz"))
    return quiet_hour_forecast_by_setting(settings, sensors, readings).unionByName(best.select("setting_id", start.alias("timestamp")))


def run_outcomes(settings: DataFrame, sensors: DataFrame, sources: Sequence[str], slots: DataFrame) -> DataFrame:
    """One row per setting: whether it ran, how many ``slots`` it found, the latest, and why it did not run."""
    found = slots.groupBy("setting_id").agg(F.count(F.lit(1)).alias("slots"), F.max("timestamp").alias("last_slot"))
    unknown = F.when(~F.coalesce(F.col("input_table").isin(*sources), F.lit(False)), F.lit("unknown_source"))
    checked = _checked_settings(settings, sensors, ["input_table", "output_path"]).withColumn("reason", F.coalesce("problem", unknown))
    done = F.col("reason").isNull()
    return checked.join(found, "setting_id", "left").select(
        "setting_id",
        done.alias("done"),
        F.when(done, F.coalesce("slots", F.lit(0))).alias("slots"),
        F.when(done, F.col("last_slot")).alias("last_slot"),
        "reason",
        "output_path",
    )
