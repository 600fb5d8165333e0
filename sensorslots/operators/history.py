"""Per-sensor history: gaps, rolling quiet hours and a back-test of the quiet-hour rule.

Readings are first reduced to one row per (series, date) carrying the sound
total and count of each of the 24 hours.  The day-level logic then runs as a
window over those rows, partitioned by series and ordered by date: its size
is the number of dates a series reported, however many readings it sent, and
the readings are scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorslots.operators.readings import SOUND, TIMESTAMP, date_col, dated, hour_col

HOURS = range(24)


def hourly_day_totals(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per (series, date) with a timestamp: ``t<h>``/``n<h>`` = sound total and count of hour h."""
    hour = F.hour(TIMESTAMP)
    sound = F.col(SOUND)
    return (
        dated(readings)
        .groupBy(*by, date_col())
        .agg(
            *[F.sum(F.when(hour == h, sound)).alias(f"t{h}") for h in HOURS],
            *[F.count(F.when(hour == h, sound)).alias(f"n{h}") for h in HOURS],
        )
    )


def quietest_of(totals: Sequence[Column], counts: Sequence[Column]) -> Column:
    """Struct (mean_noise, hour) of the hour with the lowest mean; ties to the lowest hour.

    Null when no hour has a sound value.
    """
    candidates = F.array(
        *[
            F.when(counts[h] > 0, F.struct((totals[h] / counts[h]).alias("mean_noise"), F.lit(h).alias("hour")))
            for h in HOURS
        ]
    )
    return F.array_min(F.filter(candidates, lambda c: c.isNotNull()))


def sensor_gap_days(readings: DataFrame, by: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Dates inside each series' first-to-last reporting range on which it sent nothing.

    Each reporting date is paired with the series' next one; the dates strictly
    between them are the gaps.
    """
    present = dated(readings).groupBy(*by, date_col()).agg(F.count(F.lit(1)).alias("_n"))
    following = F.lead("date").over(Window.partitionBy(*by).orderBy("date"))
    return (
        present.select(*by, "date", following.alias("next_date"))
        .where(F.col("next_date") > F.date_add("date", 1))
        .select(*by, F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1))).alias("date"))
    )


def rolling_quiet_hour(readings: DataFrame, by: Sequence[str] = ("sensor_id",), days: int = 10) -> DataFrame:
    """Per series and reporting date d, the quietest hour over dates d-days+1..d."""
    if days < 1:
        raise ValueError("days must be at least 1")
    day_number = F.unix_date(F.col("date"))
    window = Window.partitionBy(*by).orderBy(day_number).rangeBetween(-(days - 1), 0)
    daily = hourly_day_totals(readings, by)
    pick = quietest_of(
        [F.sum(f"t{h}").over(window) for h in HOURS], [F.sum(f"n{h}").over(window) for h in HOURS]
    )
    return (
        daily.select(*by, "date", pick.alias("q"))
        .where(F.col("q").isNotNull())
        .select(*by, "date", F.col("q.hour").alias("best_hour"), F.col("q.mean_noise").alias("mean_noise"))
    )


def quiet_hour_backtest(readings: DataFrame, by: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Score the quiet-hour rule day by day.

    For each series and date d with a sound value and an earlier one: the hour
    predicted from all earlier dates against d's own quietest hour.
    """
    earlier = Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    daily = hourly_day_totals(readings, by)
    predicted = quietest_of(
        [F.sum(f"t{h}").over(earlier) for h in HOURS], [F.sum(f"n{h}").over(earlier) for h in HOURS]
    )
    actual = quietest_of([F.col(f"t{h}") for h in HOURS], [F.col(f"n{h}") for h in HOURS])
    return (
        daily.select(*by, "date", predicted.alias("p"), actual.alias("a"))
        .where(F.col("p").isNotNull() & F.col("a").isNotNull())
        .select(
            *by,
            "date",
            F.col("p.hour").alias("predicted_hour"),
            F.col("a.hour").alias("actual_hour"),
            (F.col("p.hour") == F.col("a.hour")).alias("hit"),
        )
    )


def approx_daily_active_sensors(readings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per date: an estimate of distinct reporting sensors and the exact row count.

    HyperLogLog++ sketches merge map-side, so a date's cost does not depend
    on how many sensors or rows it holds.
    """
    return (
        readings.where(F.col(TIMESTAMP).isNotNull())
        .groupBy(date_col())
        .agg(
            F.approx_count_distinct("sensor_id", rsd=relative_error).alias("active_sensors"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def hourly_noise_quantiles(readings: DataFrame, by: Sequence[str] = ("sensor_id",), accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of sound per series and hour.

    Quantile sketches merge map-side; the rank error is at most n/accuracy
    (0.1% by default), and the sketch size grows with ``accuracy``, which
    matters when there are millions of (series, hour) groups.
    """
    s = F.col(SOUND)
    q = F.percentile_approx(s, [0.5, 0.9], accuracy)
    return (
        dated(readings)
        .where(s.isNotNull())
        .groupBy(*by, hour_col())
        .agg(q.alias("q"), F.count(s).alias("readings"))
        .select(*by, "hour", F.col("q")[0].alias("median_noise"), F.col("q")[1].alias("p90_noise"), "readings")
    )
