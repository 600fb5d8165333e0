"""Runnable jobs over a folder of Parquet tables.

Every job takes a ``SparkSession`` and the folder holding ``readings``,
``sensors``, ``legacy_readings``, ``reading_lines`` and ``run_settings`` (one
``<name>.parquet`` each) and returns a lazy DataFrame.  Jobs that save data
also take the target; without one they create a fresh location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorslots.operators import (
    bins,
    forecast,
    history,
    learned,
    neighbours,
    noise,
    profiles,
    quality,
    registry,
    series,
    settings,
    transitions,
)
from sensorslots.operators.lines import quarantined_lines, valid_lines, validate_lines
from sensorslots.operators.readings import (
    READINGS_TABLE_COLUMNS,
    TIMESTAMP,
    hour_col,
    legacy_as_readings,
    reading_time_features as time_features,
)
from sensorslots.session import fresh_location, fresh_table_name
from sensorslots.sources import catalog_scan, parquet_sink, read_table, table_sink

SENSOR = ["sensor_id"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensors")


def _legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_readings")


# Pooled series: the readings of every sensor form one series.


def quiet_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quietest hour on each of the coming days, all readings pooled."""
    return forecast.quiet_hour_forecast(_readings(spark, data_dir))


def quiet_hour_forecast_reference_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiet-hour forecast whose horizon is the day-of-year difference, ignoring years."""
    return forecast.quiet_hour_forecast(_readings(spark, data_dir), span=profiles.SPAN_DAY_OF_YEAR)


def daily_best_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's 15-minute bin with the largest summed squared gap, all readings pooled."""
    return bins.daily_best_bin(_readings(spark, data_dir))


def hourly_mean_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sound per hour of day, all readings pooled."""
    return profiles.hourly_mean_noise(_readings(spark, data_dir))


def quietest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of day with the lowest mean sound, and that mean."""
    return profiles.quietest_hour(profiles.hourly_profile(_readings(spark, data_dir)))


def day_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading time and the calendar and day-of-year spans between them."""
    return profiles.day_span(_readings(spark, data_dir)).select(
        "first_timestamp", "last_timestamp", "day_span", "day_of_year_span"
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row summary behind the forecast."""
    return profiles.batch_summary(_readings(spark, data_dir)).select(
        "best_hour", "days_difference", "last_timestamp"
    )


def bin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed squared temperature-sound gap per date and 15-minute bin."""
    return bins.bin_scores(_readings(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's readings as one sorted array of (second of day, temperature, sound)."""
    return bins.daily_series(_readings(spark, data_dir))


def max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest temperature reported."""
    return profiles.max_temperature(_readings(spark, data_dir))


def future_slots_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled forecast as one array of future timestamps."""
    return forecast.future_slots_array(profiles.batch_summary(_readings(spark, data_dir)))


def reading_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with time-of-day, date, bin and squared-gap features."""
    return time_features(_readings(spark, data_dir))


def best_bin_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day best-bin transition counts and probabilities, all readings pooled."""
    return transitions.transition_matrix(bins.daily_best_bin(_readings(spark, data_dir)))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows the readings table holds, every row counted."""
    return profiles.row_count(_readings(spark, data_dir))


def last_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reading time."""
    return profiles.last_timestamp(_readings(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading reduced to its hour of day and sound value, the input of the hourly profile."""
    return _readings(spark, data_dir).select(hour_col(), "sound_value")


# Legacy exports, renamed to the reading schema.


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy exports given the three-column reading schema."""
    return legacy_as_readings(_legacy(spark, data_dir), keep=())



def legacy_daily_best_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily best bin over legacy exports, all codes pooled."""
    return bins.daily_best_bin(legacy_as_readings(_legacy(spark, data_dir), keep=()))


def legacy_quiet_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiet-hour forecast over legacy exports, all codes pooled."""
    return forecast.quiet_hour_forecast(legacy_as_readings(_legacy(spark, data_dir), keep=()))


# One series per sensor, load batch or building.


def quiet_hour_forecast_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiet-hour forecast computed separately for every sensor."""
    return forecast.quiet_hour_forecast(_readings(spark, data_dir), by=SENSOR)


def quiet_hour_forecast_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiet-hour forecast run on each load batch on its own."""
    return forecast.quiet_hour_forecast(_readings(spark, data_dir), by=["batch_id"])


def daily_best_bin_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and date, the best 15-minute bin."""
    return bins.daily_best_bin(_readings(spark, data_dir), by=SENSOR)


def daily_best_window_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and date, wall-clock start and end of the best 15-minute window."""
    return bins.daily_best_window(_readings(spark, data_dir), by=SENSOR)


def hourly_noise_profile_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sound and count of sound values per sensor and hour."""
    return profiles.hourly_profile(_readings(spark, data_dir), by=SENSOR)


def batch_summary_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: quietest hour, first and last reading time and the day span."""
    return profiles.batch_summary(_readings(spark, data_dir), by=SENSOR).select(
        "sensor_id", "best_hour", "first_timestamp", "last_timestamp", "days_difference"
    )


def best_bin_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each bin was a sensor's best bin of the day."""
    return bins.best_bin_frequency(bins.daily_best_bin(_readings(spark, data_dir), by=SENSOR))


def quietest_bin_of_day_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the bin of the day with the lowest mean sound over all days."""
    return bins.quietest_bin_of_day(_readings(spark, data_dir))


def sensor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and date: counts, temperature range and means, mean sound, best bin."""
    return bins.daily_summary(_readings(spark, data_dir))


def daily_bin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and date, how many 15-minute bins hold a reading."""
    return bins.daily_bin_coverage(_readings(spark, data_dir))


def sensor_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates inside each sensor's reporting range on which it sent nothing."""
    return history.sensor_gap_days(_readings(spark, data_dir))


def rolling_quiet_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and date, the quietest hour over the ten days ending that date."""
    return history.rolling_quiet_hour(_readings(spark, data_dir))


def quiet_hour_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day, the hour predicted from earlier days against the actual one."""
    return history.quiet_hour_backtest(_readings(spark, data_dir))


def hourly_noise_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of sound per sensor and hour."""
    return history.hourly_noise_quantiles(_readings(spark, data_dir))


def approx_daily_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sensors and exact rows per date."""
    return history.approx_daily_active_sensors(_readings(spark, data_dir))


def best_bin_transitions_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-bin transition counts and probabilities per sensor."""
    return transitions.transition_matrix(bins.daily_best_bin(_readings(spark, data_dir), by=SENSOR), by=SENSOR)


def next_day_best_bin(spark: SparkSession, data_dir: str, recent_days: int = 10) -> DataFrame:
    """Each sensor's predicted best bin for the day after its last day."""
    daily = bins.daily_best_bin(_readings(spark, data_dir), by=SENSOR)
    return transitions.next_day_best_bin(daily, SENSOR, recent_days)


def best_bin_horizon_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Each sensor's likeliest best bin rolled forward day by day."""
    daily = bins.daily_best_bin(_readings(spark, data_dir), by=SENSOR)
    return transitions.best_bin_horizon(daily, SENSOR, horizon)


def tune_data_age_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, which saved look-back length would have predicted its best bins most often."""
    daily = bins.daily_best_bin(_readings(spark, data_dir), by=SENSOR)
    return transitions.tune_look_back(daily, read_table(spark, data_dir, "run_settings"))


def best_bin_long_run_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, each best bin's share of the observed days and of the long run."""
    return transitions.long_run_shares(bins.daily_best_bin(_readings(spark, data_dir), by=SENSOR))


def best_bin_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sensor's daily best bin changed as late and corrected readings arrived."""
    return transitions.best_bin_revisions(_readings(spark, data_dir))


def regular_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's readings in service as an even 15-minute series with its gaps filled."""
    return series.regular_series(registry.in_service_readings(_readings(spark, data_dir), _sensors(spark, data_dir)))


def noise_episodes_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a sensor heard clearly more noise than usual for the hour."""
    return noise.noise_episodes(_readings(spark, data_dir))


def noise_level_shift_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date on which each sensor's noise level shifted most, over its readings in service."""
    return noise.noise_level_shift(registry.in_service_readings(_readings(spark, data_dir), _sensors(spark, data_dir)))


def learned_noise_forecast(spark: SparkSession, data_dir: str, root: str | None = None, days: int = 7) -> DataFrame:
    """The last ``days`` forecast hour by hour by a model of all earlier readings, beside what was measured.

    ``root`` receives the saved ``model`` and ``errors``, the forecast's mean error beside
    that of the hourly mean.
    """
    root = root or fresh_location(spark, "noise_forecast")
    readings = _readings(spark, data_dir)
    last = profiles.last_timestamp(readings).first()[0] or dt.datetime(1970, 1, 1)
    first = last.date() - dt.timedelta(days=days - 1)
    learned.fit_noise_model(readings, first, f"{root}/model")
    found = learned.forecast_noise(spark, f"{root}/model", learned.hourly_noise(readings).where(F.col("date") >= F.lit(first)))
    found = parquet_sink(found, f"{root}/forecast")
    parquet_sink(learned.forecast_errors(found), f"{root}/errors")
    return found.select("sensor_id", "date", "hour", "actual_noise", "predicted_noise")


# Data quality.


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every reading."""
    return quality.dedupe_readings(_readings(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor and time pairs reported under more than one reading id."""
    return quality.conflicting_readings(_readings(spark, data_dir))


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: rows, missing values, exact repeats and corrected ids."""
    return quality.quality_report(_readings(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch: rows and how late its readings arrived."""
    return quality.late_arrival_report(_readings(spark, data_dir))


# The sensor registry.


def readings_with_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its building, room and floor."""
    return registry.readings_with_sensor(_readings(spark, data_dir), _sensors(spark, data_dir))


def out_of_service_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings outside their sensor's service interval or from unknown sensors."""
    return registry.out_of_service_readings(_readings(spark, data_dir), _sensors(spark, data_dir))


def sensor_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered sensor with its latest reading time and row count."""
    return registry.sensor_last_seen(_sensors(spark, data_dir), _readings(spark, data_dir))


def resolve_legacy_sensor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy export rows with the sensor id their code and time resolve to."""
    return registry.resolve_legacy_sensor_codes(_legacy(spark, data_dir), _sensors(spark, data_dir))


def unified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings plus resolved legacy exports in one reading schema."""
    return registry.unified_readings(
        _readings(spark, data_dir), _legacy(spark, data_dir), _sensors(spark, data_dir)
    )


def unified_daily_best_bin_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor daily best bins over current readings plus resolved legacy rows."""
    return registry.unified_daily_best_bin(
        _readings(spark, data_dir), _legacy(spark, data_dir), _sensors(spark, data_dir)
    )


def quiet_hour_forecast_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor quiet-hour forecast over readings inside each sensor's service interval.

    Clock resets and rows stamped before installation would otherwise stretch
    a sensor's span, and so its horizon, to decades.
    """
    in_service = registry.in_service_readings(_readings(spark, data_dir), _sensors(spark, data_dir))
    return forecast.quiet_hour_forecast(in_service, by=SENSOR)


def site_hourly_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sound per building and hour of day."""
    return registry.site_hourly_noise(_readings(spark, data_dir), _sensors(spark, data_dir))


def site_daily_best_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's best 15-minute bin of every date, its sensors pooled."""
    return registry.site_daily_best_bin(_readings(spark, data_dir), _sensors(spark, data_dir))


def site_quiet_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quietest hour of day for each building."""
    return registry.site_quiet_hour(_readings(spark, data_dir), _sensors(spark, data_dir))


def latest_floor_neighbour_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading beside the latest earlier one from another sensor on its floor."""
    return neighbours.latest_neighbour_reading(_readings(spark, data_dir), _sensors(spark, data_dir))


def legacy_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, how far legacy exports lie above current readings of the same quarter hour."""
    return registry.legacy_calibration(_legacy(spark, data_dir), _readings(spark, data_dir), _sensors(spark, data_dir))


# Saved run settings.


def validate_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which saved settings can run, and why the others cannot."""
    return settings.validate_run_settings(read_table(spark, data_dir, "run_settings"), _sensors(spark, data_dir))


def daily_best_bin_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily best-bin job once per valid markovian setting."""
    return settings.daily_best_bin_by_setting(
        read_table(spark, data_dir, "run_settings"), _sensors(spark, data_dir), _readings(spark, data_dir)
    )


def quiet_hour_forecast_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quiet-hour forecast once per valid mean setting."""
    return settings.quiet_hour_forecast_by_setting(
        read_table(spark, data_dir, "run_settings"), _sensors(spark, data_dir), _readings(spark, data_dir)
    )


def markovian_next_bin_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next day's best bin per valid markovian setting, from its own recent transitions."""
    return settings.markovian_next_bin_by_setting(
        read_table(spark, data_dir, "run_settings"), _sensors(spark, data_dir), _readings(spark, data_dir)
    )


# Sources and sinks.


def ingest_count(spark: SparkSession, table: str, database: str) -> DataFrame:
    """Open the catalog table named by database and table, and count its rows."""
    if not database or not table:
        raise ValueError("both database and table must be given")
    return profiles.row_count(catalog_scan(spark, table, database))


def quiet_hour_forecast_table_write(
    spark: SparkSession, data_dir: str, table: str | None = None, database: str | None = None
) -> DataFrame:
    """Save the pooled forecast as a new catalog table and return the saved rows."""
    name = table or fresh_table_name("quiet_hour_forecast")
    return table_sink(quiet_hour_forecast(spark, data_dir), name, database)


def daily_best_bin_table_write(
    spark: SparkSession, data_dir: str, table: str | None = None, database: str | None = None
) -> DataFrame:
    """Save the pooled daily best bins as a new catalog table and return the saved rows."""
    name = table or fresh_table_name("daily_best_bin")
    return table_sink(daily_best_bin(spark, data_dir), name, database)


def readings_parquet_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every reading to a new Parquet folder partitioned by reading date.

    Rows without a timestamp go to the null-date partition.
    """
    target = path or fresh_location(spark, "readings_by_date")
    rows = _readings(spark, data_dir).select(*READINGS_TABLE_COLUMNS, F.to_date(TIMESTAMP).alias("date"))
    # Adaptive rebalancing by date: a hot date is split and small ones are
    # merged, so each date folder gets a few evenly sized files.
    return parquet_sink(rows.hint("rebalance", "date"), target, partition_by=["date"])


def legacy_parquet_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write legacy exports, renamed to the reading schema, to a new Parquet folder."""
    target = path or fresh_location(spark, "legacy_readings")
    return parquet_sink(legacy_as_readings(_legacy(spark, data_dir)), target)


# Raw gateway lines.


def quarantine_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw gateway line that fails validation, with its first failing check."""
    return quarantined_lines(validate_lines(read_table(spark, data_dir, "reading_lines")))


def parse_reading_lines(
    spark: SparkSession,
    data_dir: str,
    readings_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Validate raw gateway lines, save good ones as readings and bad ones to a quarantine.

    Lines are parsed once: the checked lines are persisted for the two writes
    and the saved readings are returned, read back from their folder.
    """
    readings_target = readings_path or fresh_location(spark, "line_readings")
    quarantine_target = quarantine_path or fresh_location(spark, "line_quarantine")
    checked = validate_lines(read_table(spark, data_dir, "reading_lines")).drop("payload").persist()
    try:
        saved = parquet_sink(valid_lines(checked), readings_target)
        parquet_sink(quarantined_lines(checked), quarantine_target)
    finally:
        checked.unpersist()
    return saved


def window_plan_from_all_sources(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    database: str | None = None,
    lines_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Each sensor's quietest hour for its next day from readings, legacy exports and gateway lines, saved as a new table.

    Lines delivered again are read once.  Invalid ones go to a quarantine folder.
    """
    lines = read_table(spark, data_dir, "reading_lines")
    once = lines.groupBy("source_file", "line_no", "payload").agg(F.min("line_id").alias("line_id"), F.min("received_at").alias("received_at"))
    checked = parquet_sink(validate_lines(once).drop("payload"), lines_path or fresh_location(spark, "checked_lines"))
    parquet_sink(quarantined_lines(checked), quarantine_path or fresh_location(spark, "line_quarantine"))
    plan = registry.window_plan(_readings(spark, data_dir), _legacy(spark, data_dir), valid_lines(checked), _sensors(spark, data_dir))
    return table_sink(plan, table or fresh_table_name("window_plan"), database)
