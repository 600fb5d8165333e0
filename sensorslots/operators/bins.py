"""Daily time bins: scores, each day's best bin and bin-level profiles.

A day is cut into half-open bins of ``bin_seconds`` that restart at midnight.
A bin's score is the *sum* of (temperature - sound)^2 over its readings: it
favours busy bins and rates loud-and-cold as highly as quiet-and-warm, which is
the model this package keeps.  Only partial sums cross the network: scores are
aggregated per (series, date, bin) before the per-date arg-max.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorslots.functions import reading_struct, second_of_day, window_start
from sensorslots.operators.profiles import argmax_key, argmin_key
from sensorslots.operators.readings import (
    DEFAULT_BIN_SECONDS,
    SOUND,
    TEMPERATURE,
    TIMESTAMP,
    bin_col,
    check_bin_seconds,
    date_col,
    dated,
    gap_col,
    scored_rows,
    sound_rows,
)

BEST_BIN = "optimal_time_region_index"


def bin_scores(readings: DataFrame, by: Sequence[str] = (), bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Summed squared gap per series, date and bin; unobserved bins have no row."""
    check_bin_seconds(bin_seconds)
    return (
        scored_rows(readings)
        .groupBy(*by, date_col(), bin_col(bin_seconds))
        .agg(F.sum(gap_col()).alias("score"))
    )


def top_bin(scores: DataFrame, by: Sequence[str] = (), name: str = BEST_BIN) -> DataFrame:
    """Per series and date, the bin with the largest score; ties to the lowest bin."""
    return scores.groupBy(*by, "date").agg(F.max_by("bin", argmax_key("score", "bin")).alias(name))


def daily_best_bin(
    readings: DataFrame, by: Sequence[str] = (), bin_seconds: int = DEFAULT_BIN_SECONDS, name: str = BEST_BIN
) -> DataFrame:
    """One row per series and date with a scored reading: its best bin."""
    return top_bin(bin_scores(readings, by, bin_seconds), by, name)


def daily_best_window(
    readings: DataFrame, by: Sequence[str] = (), bin_seconds: int = DEFAULT_BIN_SECONDS
) -> DataFrame:
    """Each day's best bin as wall-clock start and end; the last bin ends at midnight."""
    best = daily_best_bin(readings, by, bin_seconds, name="bin")
    start = window_start("date", "bin", bin_seconds)
    return best.select(
        *by,
        "date",
        start.alias("window_start"),
        F.timestamp_add("SECOND", F.least(F.lit(bin_seconds), 86400 - F.col("bin") * bin_seconds), start).alias(
            "window_end"
        ),
    )


def daily_series(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each date's readings gathered into one sorted array of packed readings.

    The array holds every row of the date, so its size grows with the busiest
    day; prefer ``bin_scores`` when only scores are needed.
    """
    packed = reading_struct(second_of_day(TIMESTAMP), F.col(TEMPERATURE), F.col(SOUND))
    return (
        dated(readings)
        .groupBy(*by, date_col())
        .agg(F.sort_array(F.collect_list(packed)).alias("readings"))
    )


def daily_bin_coverage(readings: DataFrame, by: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """How many of the day's 96 fifteen-minute bins hold at least one reading.

    The set of observed bins is kept as a 96-bit mask in two BIGINT words,
    merged with ``bit_or``: one map-side-combinable aggregate instead of a
    distinct count, whatever the number of rows per day.
    """
    b = F.col("bin")
    one = F.lit(1).cast("bigint")
    low = F.when(b < 64, F.call_function("shiftleft", one, b))
    high = F.when(b >= 64, F.call_function("shiftleft", one, b - 64))
    masks = (
        dated(readings)
        .select(*by, date_col(), bin_col(900))
        .groupBy(*by, "date")
        .agg(F.bit_or(low).alias("low"), F.bit_or(high).alias("high"))
    )
    observed = (F.coalesce(F.bit_count("low"), F.lit(0)) + F.coalesce(F.bit_count("high"), F.lit(0))).cast("int")
    return masks.select(*by, "date", observed.alias("observed_bins"), (96 - observed).cast("int").alias("missing_bins"))


def best_bin_frequency(daily: DataFrame, by: Sequence[str] = ("sensor_id",), bin_name: str = BEST_BIN) -> DataFrame:
    """How often each bin was a series' best bin, and its share of the series' dates."""
    counts = daily.groupBy(*by, F.col(bin_name).alias("bin")).agg(F.count(F.lit(1)).alias("days"))
    dates = F.sum("days").over(Window.partitionBy(*by))
    return counts.select(*by, "bin", "days", (F.col("days") / dates).alias("share"))


def quietest_bin_of_day(
    readings: DataFrame, by: Sequence[str] = ("sensor_id",), bin_seconds: int = DEFAULT_BIN_SECONDS
) -> DataFrame:
    """Per series, the bin of the day with the lowest mean sound over all dates."""
    check_bin_seconds(bin_seconds)
    per_bin = sound_rows(readings).groupBy(*by, bin_col(bin_seconds)).agg(F.avg(SOUND).alias("mean_noise"))
    return (
        per_bin.groupBy(*by)
        .agg(F.min_by("bin", argmin_key("mean_noise", "bin")).alias("bin"), F.min("mean_noise").alias("mean_noise"))
        .where(F.col("bin").isNotNull())
    )


def daily_summary(readings: DataFrame, by: Sequence[str] = ("sensor_id",), bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per series and date: row count, temperature range and mean, mean sound and best bin.

    A first aggregate per (series, date, bin) keeps additive partials and the
    bin score; the second folds them per date, so the best bin needs no join.
    """
    check_bin_seconds(bin_seconds)
    t, s = F.col(TEMPERATURE), F.col(SOUND)
    both = t.isNotNull() & s.isNotNull()
    per_bin = (
        dated(readings)
        .groupBy(*by, date_col(), bin_col(bin_seconds))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(t).alias("tmin"),
            F.max(t).alias("tmax"),
            F.sum(t).alias("tsum"),
            F.count(t).alias("tcount"),
            F.sum(s).alias("ssum"),
            F.count(s).alias("scount"),
            F.sum(F.when(both, gap_col())).alias("score"),
        )
    )
    return per_bin.groupBy(*by, "date").agg(
        F.sum("rows").alias("readings"),
        F.min("tmin").alias("min_temperature"),
        F.max("tmax").alias("max_temperature"),
        (F.sum("tsum") / F.sum("tcount")).alias("mean_temperature"),
        (F.sum("ssum") / F.sum("scount")).alias("mean_sound"),
        F.max_by("bin", argmax_key("score", "bin")).alias("best_bin"),
    )
