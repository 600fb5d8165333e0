"""Even time series from irregular readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorslots.functions import epoch_micros
from sensorslots.operators.readings import DEFAULT_BIN_SECONDS, SOUND, TEMPERATURE, TIMESTAMP, check_bin_seconds, dated


def regular_series(readings: DataFrame, by: Sequence[str] = ("sensor_id",), slot_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """One row per series and slot from its first to its last slot with a reading, none missing.

    ``readings`` counts the slot's rows; each measure is the mean of its non-null
    values.  A slot without any takes the point on the straight line between the
    nearest earlier and later slots that have a mean, or null where one of them is
    missing.  Slots start at midnight when their width divides a day.

    Readings are reduced to slots first.  A series' slots then pass two windows, one in
    each direction of time, which find the known neighbours; gaps are filled by
    expanding the slot before them, so no grid is joined.
    """
    check_bin_seconds(slot_seconds)
    measures = (TEMPERATURE, SOUND)
    slots = (
        dated(readings)
        .groupBy(*by, F.floor(epoch_micros(TIMESTAMP) / F.lit(slot_seconds * 1_000_000)).alias("slot"))
        .agg(F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in measures])
    )
    forward = Window.partitionBy(*by).orderBy("slot")
    backward = Window.partitionBy(*by).orderBy(F.desc("slot"))

    def known(measure: str) -> Column:
        return F.when(F.col(measure).isNotNull(), F.struct("slot", F.col(measure).alias("value")))

    around = slots.select("*", F.lead("slot").over(forward).alias("next_slot"), *[F.last(known(m), ignorenulls=True).over(forward).alias(f"{m}_before") for m in measures])
    later = backward.rowsBetween(Window.unboundedPreceding, -1)
    around = around.select("*", *[F.last(known(m), ignorenulls=True).over(later).alias(f"{m}_after") for m in measures])
    filled = around.withColumn("at", F.explode(F.sequence("slot", F.coalesce(F.col("next_slot") - 1, "slot"))))
    own = F.col("at") == F.col("slot")

    def value(measure: str) -> Column:
        before, after = F.col(f"{measure}_before"), F.col(f"{measure}_after")
        share = (F.col("at") - before["slot"]) / (after["slot"] - before["slot"])
        line = before["value"] + (after["value"] - before["value"]) * share
        return F.when(own & F.col(measure).isNotNull(), F.col(measure)).otherwise(line).alias(measure)

    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return filled.select(
        *by,
        F.timestamp_add("SECOND", F.col("at") * slot_seconds, epoch).alias("slot_start"),
        F.when(own, F.col("readings")).otherwise(0).alias("readings"),
        *[value(m) for m in measures],
    )
