"""Each reading beside the latest earlier one of a neighbouring sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorslots.functions import calendar_date, epoch_micros
from sensorslots.operators.readings import SOUND, TEMPERATURE, TIMESTAMP
from sensorslots.operators.registry import normalized_site

FLOOR = ("site", "floor")
COPIED = ("reading_id", "sensor_id", TIMESTAMP, TEMPERATURE, SOUND)
#: Of two readings the later one is greater in the first of these columns in which they differ.
ARRIVAL = (TIMESTAMP, "received_at", "reading_id", "sensor_id", TEMPERATURE, SOUND)


def _other_sensor(a: Column, b: Column) -> Column:
    return a["sensor_id"] != b["sensor_id"]


def _known_before(readings: DataFrame, place: DataFrame) -> DataFrame:
    """Per floor and date, the latest reading of all earlier dates and the latest of another sensor, as rows of that date.

    Only each sensor's last reading of a date can be either, so the readings are reduced to those first.
    """
    last = readings.groupBy("sensor_id", calendar_date(TIMESTAMP).alias("date")).agg(F.max(F.struct(*ARRIVAL)).alias("row"))
    days = (
        last.join(place, "sensor_id")
        .groupBy(*FLOOR, "date")
        .agg(F.sort_array(F.collect_list("row"), asc=False).alias("rows"))
        .select(*FLOOR, "date", F.get("rows", F.lit(0)).alias("first"), F.get("rows", F.lit(1)).alias("second"))
    )
    by_date = Window.partitionBy(*FLOOR).orderBy("date")
    before = F.lag("first").over(by_date)
    # A date with one sensor only takes the other from the date before: its latest reading, or what that had found itself.
    found = F.coalesce("second", F.when(_other_sensor(before, F.col("first")), before))
    days = days.withColumn("second", found).withColumn("second", F.last("second", ignorenulls=True).over(by_date))
    known = F.array(F.lag("first").over(by_date), F.lag("second").over(by_date))
    rows = days.select(*FLOOR, "date", known.alias("known")).select(*FLOOR, "date", F.explode("known").alias("row"))
    return rows.where("row is not null").select(*FLOOR, "date", "row.*")


def latest_neighbour_reading(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every reading with the latest strictly earlier one from another sensor on its floor.

    Sensors are neighbours on the same non-null floor of the same site, spelling variants
    of the site's name aside.  Ties in time go to the latest arrival, then the highest
    reading id.  The ``neighbour_`` columns are null when there is no such reading.

    No readings are paired: knowing the latest row, and the latest one of a different sensor,
    at every moment is enough for all sensors of a floor.  Both are carried along within a
    day and then from day to day, so no task holds more than one floor's day.  Each reading
    is shuffled once, to its floor's day; those without a floor or a time stay where they are.
    """
    place = sensors.where(F.col("floor").isNotNull()).select("sensor_id", normalized_site().alias("site"), "floor")
    placed = readings.select(*ARRIVAL).join(place, "sensor_id", "left").withColumn("date", calendar_date(TIMESTAMP))
    has_floor_and_time = F.col("site").isNotNull() & F.col(TIMESTAMP).isNotNull()

    day = ["date", *FLOOR]
    in_order = Window.partitionBy(*day).orderBy("micros", *ARRIVAL[1:])
    earlier = Window.partitionBy(*day).orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    row, previous = F.struct(*ARRIVAL), F.struct(*[F.lag(c).over(in_order).alias(c) for c in ARRIVAL])
    own = F.struct("sensor_id")
    paired = (
        placed.where(has_floor_and_time)
        .unionByName(_known_before(readings.where(F.col(TIMESTAMP).isNotNull()), place))
        .repartition(*day)  # before the columns below are added, so that they are not shuffled
        .withColumn("micros", epoch_micros(TIMESTAMP))
        .withColumn("previous", previous)
        .withColumn("other", F.when(_other_sensor(F.col("previous"), own), F.col("previous")))
        # The latest row that another sensor's row follows is the latest one not from the sensor of ``first``.
        .select("date", *COPIED, F.max(row).over(earlier).alias("first"), F.max("other").over(earlier).alias("second"))
        .where(F.col("date") == calendar_date(TIMESTAMP))  # without the rows of earlier dates
        .withColumn("neighbour", F.when(_other_sensor(F.col("first"), own), F.col("first")).otherwise(F.col("second")))
    )
    copied = [F.col(f"neighbour.{c}").alias(f"neighbour_{c}") for c in COPIED]
    return paired.select(*COPIED, *copied).unionByName(placed.where(~has_floor_and_time).select(*COPIED), allowMissingColumns=True)
