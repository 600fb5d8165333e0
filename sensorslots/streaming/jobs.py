"""Structured Streaming jobs over the readings and gateway-line streams.

Each job keeps its checkpoint and its outputs under one root folder.  ``start``
launches the query (by default it processes what is available and stops);
``result`` reads the current table.  Restarting with the same root resumes from
the checkpoint: Spark replays at most the last unfinished micro-batch, whose
output is either skipped by Spark's file sink or appended again under the same
keys (see ``outputs``), so nothing counts twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorslots.functions import epoch_micros
from sensorslots.operators.bins import BEST_BIN, bin_scores, top_bin
from sensorslots.operators.forecast import future_slots
from sensorslots.operators.lines import QUARANTINE_COLUMNS, validate_lines
from sensorslots.operators.profiles import summary_of_hours
from sensorslots.operators.quality import first_version
from sensorslots.operators.readings import (
    DEFAULT_BIN_SECONDS,
    SOUND,
    TIMESTAMP,
    check_bin_seconds,
    dated,
    hour_col,
    sound_rows,
)
from sensorslots.streaming.outputs import append, columns, latest, read
from sensorslots.streaming.sources import LINES_SCHEMA, READINGS_SCHEMA

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_EPOCH_DAY = dt.date(1970, 1, 1)

#: Spark's disk-backed state store.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _StreamJob:
    """Shared start logic, with a checkpoint under ``root``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def write(self, prepared: DataFrame):
        """The stream's writer; by default each micro-batch goes to ``handle``."""
        return prepared.writeStream.foreachBatch(self.handle)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        raise NotImplementedError

    def start(self, stream: DataFrame, available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
        """Start the query with its state on local disk, so keys need not fit in executor memory."""
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        writer = self.write(self.prepare(stream)).outputMode(self.output_mode).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def run(self, stream: DataFrame) -> None:
        """Process everything available now, then stop."""
        self.start(stream, available_now=True).awaitTermination()


class HourlyNoiseProfileStream(_StreamJob):
    """Running sum and count of sound per (sensor, hour), kept in the streaming state store."""

    output_mode = "update"
    STATE = columns(sensor_id=T.LongType(), hour=T.IntegerType(), total=T.DoubleType(), n=T.LongType(), step=T.LongType())

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sound_rows(stream).groupBy("sensor_id", hour_col()).agg(F.sum(SOUND).alias("total"), F.count(SOUND).alias("n"))

    def handle(self, batch: DataFrame, epoch: int) -> None:
        append(batch, f"{self.root}/profile", step=epoch)

    def result(self) -> DataFrame:
        return latest(read(self.spark, f"{self.root}/profile", self.STATE), ["sensor_id", "hour"]).select(
            "sensor_id", "hour", (F.col("total") / F.col("n")).alias("mean_noise"), F.col("n").alias("readings")
        )


class QuietHourForecastStream(_StreamJob):
    """Each sensor's quiet-hour forecast, renewed with every micro-batch.

    The state store holds the one current row of every (sensor, hour) and hands
    over all of them, so a micro-batch reads nothing it wrote before.  One summary row
    for each sensor is kept; the forecast's days follow from it when it is read.
    """

    output_mode = "complete"
    SUMMARIES = columns(
        sensor_id=T.LongType(), best_hour=T.IntegerType(), last_timestamp=T.TimestampNTZType(), days_difference=T.IntegerType(), step=T.LongType()
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return dated(stream).groupBy("sensor_id", hour_col()).agg(
            F.avg(SOUND).alias("mean_noise"),
            F.min(TIMESTAMP).alias("first_timestamp"),
            F.max(TIMESTAMP).alias("last_timestamp"),
        )

    def handle(self, batch: DataFrame, epoch: int) -> None:
        append(summary_of_hours(batch, ["sensor_id"]).drop("first_timestamp"), f"{self.root}/summaries", step=epoch)

    def result(self) -> DataFrame:
        return future_slots(latest(read(self.spark, f"{self.root}/summaries", self.SUMMARIES), ["sensor_id"]), ["sensor_id"])


class SensorLastSeenStream(_StreamJob):
    """Per sensor: latest reading time, latest arrival and row count, upserted each micro-batch."""

    output_mode = "update"
    STATE = columns(
        sensor_id=T.LongType(), last_timestamp=T.TimestampNTZType(), last_received_at=T.TimestampType(), rows=T.LongType(), step=T.LongType()
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("sensor_id").agg(
            F.max(TIMESTAMP).alias("last_timestamp"),
            F.max("received_at").alias("last_received_at"),
            F.count(F.lit(1)).alias("rows"),
        )

    def handle(self, batch: DataFrame, epoch: int) -> None:
        append(batch, f"{self.root}/last_seen", step=epoch)

    def result(self) -> DataFrame:
        return latest(read(self.spark, f"{self.root}/last_seen", self.STATE), ["sensor_id"])


class DedupeStream(_StreamJob):
    """Pass each reading id once, at its first arrival.

    Seen ids live in Spark's streaming state store: an update-mode aggregate
    keeps every id's first arrival (the row with the smallest ``received_at``).  The
    stream arrives in ascending ``received_at``, so an id whose first arrival is
    earlier than the latest one passed before is not new and is left out.  Work per
    micro-batch is proportional to the micro-batch, not to the history.
    """

    output_mode = "update"
    MARKS = columns(latest=T.LongType(), step=T.LongType())

    def prepare(self, stream: DataFrame) -> DataFrame:
        others = [c for c in READINGS_SCHEMA.fieldNames() if c != "reading_id"]
        # Copies agree on (reading_id, received_at), so the smallest struct led by
        # received_at is the first arrival; a plain min keeps a compact buffer.
        ordered = ["received_at", *[c for c in others if c != "received_at"]]
        return stream.groupBy("reading_id").agg(F.min(F.struct(*ordered)).alias("first"))

    def handle(self, batch: DataFrame, epoch: int) -> None:
        marks = read(self.spark, f"{self.root}/marks", self.MARKS)
        before = marks.where(F.col("step") < epoch).agg(F.max("latest")).first()[0]
        rows = batch.select("reading_id", "first.*").select(*READINGS_SCHEMA.fieldNames())
        arrival = F.unix_micros("received_at")
        new = F.lit(True) if before is None else arrival >= before
        append(rows.where(new), f"{self.root}/passed", step=epoch)
        passed = read(self.spark, f"{self.root}/passed", T.StructType([*READINGS_SCHEMA.fields, T.StructField("step", T.LongType())]))
        append(passed.where(F.col("step") == epoch).agg(F.max(arrival).alias("latest")), f"{self.root}/marks", step=epoch)

    def result(self) -> DataFrame:
        """One row per id: an id at exactly the instant of the latest mark may have been appended twice."""
        return first_version(read(self.spark, f"{self.root}/passed", READINGS_SCHEMA))


class LineIngestStream(_StreamJob):
    """Validate gateway lines as they arrive: good ones to readings, bad ones to a quarantine.

    Spark's file sink writes every line once, with a folder for each of the two.
    """

    SAVED = columns(
        line_id=T.LongType(),
        source_file=T.StringType(),
        line_no=T.IntegerType(),
        received_at=T.TimestampType(),
        reason=T.StringType(),
        sensor_code=T.StringType(),
        timestamp=T.TimestampNTZType(),
        temperature_value=T.DoubleType(),
        sound_value=T.DoubleType(),
        valid=T.BooleanType(),
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        checked = validate_lines(stream.select(*LINES_SCHEMA.fieldNames())).drop("payload")
        return checked.withColumn("valid", F.col("reason").isNull())

    def write(self, prepared: DataFrame):
        return prepared.writeStream.format("parquet").partitionBy("valid").option("path", f"{self.root}/lines")

    def result(self) -> DataFrame:
        lines = read(self.spark, f"{self.root}/lines", self.SAVED).where("valid")
        return lines.select("line_id", "sensor_code", "timestamp", "temperature_value", "sound_value")

    def quarantined(self) -> DataFrame:
        return read(self.spark, f"{self.root}/lines", self.SAVED).where("not valid").select(*QUARANTINE_COLUMNS)


class SensorOutageStream(_StreamJob):
    """Report sensors that fall silent, while the silence lasts, and when they report again.

    Every sensor's last arrival is kept as state, with a timer that goes off when the
    stream's clock, the latest arrival of any sensor, passes it by more than
    ``silence``.  The timer reports an open silence; the sensor's next arrival reports
    it again with its end.  State, timers and output share one checkpoint, so a restart
    repeats no report.  Arrivals must come in ascending ``received_at``.
    """

    REPORTS = columns(sensor_id=T.LongType(), silent_from=T.TimestampType(), silent_until=T.TimestampType())

    def __init__(self, spark: SparkSession, root: str, silence: dt.timedelta = dt.timedelta(hours=24)):
        super().__init__(spark, root)
        self.silence = silence

    def prepare(self, stream: DataFrame) -> DataFrame:
        limit = int(self.silence.total_seconds() * 1_000_000)

        def follow(key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
            last = state.get[0] if state.exists else None
            if state.hasTimedOut:
                yield pd.DataFrame({"sensor_id": [key[0]], "from": [last], "until": pd.array([None], "Int64")})
                return
            # The order of rows within a micro-batch is not certain, so they are put in order here.
            times = pd.concat([part["at"] for part in arrivals]).drop_duplicates().sort_values().to_numpy()
            if last is not None:
                times = times[times > last]
                times = [last, *times]
            gaps = [(a, b) for a, b in zip(times[:-1], times[1:]) if b - a > limit]
            state.update((int(times[-1]),))
            # One second less than the silence, as the watermark stays one second behind the latest arrival.
            state.setTimeoutTimestamp((int(times[-1]) + limit) // 1000 - 1000)
            if gaps:
                yield pd.DataFrame({"sensor_id": key[0], "from": [int(a) for a, _ in gaps], "until": pd.array([int(b) for _, b in gaps], "Int64")})

        # The watermark stays a second behind, so rows at the very instant of the last micro-batch are not late.
        timed = stream.select("sensor_id", "received_at", F.unix_micros("received_at").alias("at")).withWatermark("received_at", "1 second")
        found = timed.groupBy("sensor_id").applyInPandasWithState(
            follow, "sensor_id long, `from` long, until long", "last long", "append", GroupStateTimeout.EventTimeTimeout
        )
        return found.select("sensor_id", F.timestamp_micros("from").alias("silent_from"), F.timestamp_micros("until").alias("silent_until"))

    def write(self, prepared: DataFrame):
        return prepared.writeStream.format("parquet").option("path", f"{self.root}/reports")

    def reports(self) -> DataFrame:
        """Every report made: one when a silence is noticed, one when it ends; a silence noticed late has only the second."""
        return read(self.spark, f"{self.root}/reports", self.REPORTS)

    def result(self) -> DataFrame:
        """One row per silence; ``silent_until`` is null while it lasts."""
        return self.reports().groupBy("sensor_id", "silent_from").agg(F.max("silent_until").alias("silent_until"))


class WatermarkedBestBinStream(_StreamJob):
    """Per-sensor daily best bins, dropping readings behind a per-load-batch watermark.

    A load batch's watermark is the largest timestamp of all load batches with
    smaller ids minus ``delay_hours``; its rows stamped below it are dropped.
    The largest timestamp of every load batch is kept, so it does not matter
    whether several load batches share a micro-batch or one is spread over
    several.  Spark's own event-time watermark would only advance between
    micro-batches.  Kept rows add their bin scores to the state.  A date is
    emitted once the watermark of the newest load batch passes its end; as
    load batches arrive in the order of their ids, no later row can change it.
    """

    MARKS = columns(batch_id=T.LongType(), max_micros=T.LongType(), step=T.LongType())
    SCORES = columns(sensor_id=T.LongType(), date=T.DateType(), bin=T.IntegerType(), score=T.DoubleType(), step=T.LongType())
    EMITTED = columns(sensor_id=T.LongType(), date=T.DateType(), **{BEST_BIN: T.IntegerType()}, step=T.LongType())

    def __init__(self, spark: SparkSession, root: str, delay_hours: int = 48, bin_seconds: int = DEFAULT_BIN_SECONDS):
        super().__init__(spark, root)
        self.delay = delay_hours * MICROS_PER_HOUR
        self.bin_seconds = check_bin_seconds(bin_seconds)

    def _watermarks(self, before: int) -> DataFrame:
        """(batch_id, watermark) of all load batches seen before a micro-batch; the first has none."""
        earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        marks = read(self.spark, f"{self.root}/marks", self.MARKS).where(F.col("step") < before)
        newest = marks.groupBy("batch_id").agg(F.max("max_micros").alias("latest"))
        return newest.select("batch_id", (F.max("latest").over(earlier) - F.lit(self.delay)).alias("watermark"))

    def _closed_until(self, before: int) -> dt.date | None:
        """The latest date closed by the load batches seen before a micro-batch."""
        newest = self._watermarks(before).agg(F.max_by("watermark", "batch_id").alias("w")).first()["w"]
        return None if newest is None else self._last_closed_day(newest)

    def _totals(self) -> DataFrame:
        """Scores of all kept rows; a micro-batch that ran twice counts once."""
        scores = read(self.spark, f"{self.root}/scores", self.SCORES)
        once = scores.groupBy("step", "sensor_id", "date", "bin").agg(F.max("score").alias("score"))
        return once.groupBy("sensor_id", "date", "bin").agg(F.sum("score").alias("score"))

    def handle(self, batch: DataFrame, epoch: int) -> None:
        rows = batch.where(F.col(TIMESTAMP).isNotNull()).withColumn("_us", epoch_micros(TIMESTAMP))
        append(rows.groupBy("batch_id").agg(F.max("_us").alias("max_micros")), f"{self.root}/marks", step=epoch)
        kept = rows.join(self._watermarks(epoch + 1), "batch_id").where(
            F.col("watermark").isNull() | (F.col("_us") >= F.col("watermark"))
        )
        # In order of date, so that reading a few dates skips most row groups.
        scores = bin_scores(kept, ["sensor_id"], self.bin_seconds).sortWithinPartitions("date")
        append(scores, f"{self.root}/scores", step=epoch)
        until = self._closed_until(epoch + 1)
        if until is not None:
            self._emit_closed(self._closed_until(epoch), until, epoch)

    @staticmethod
    def _last_closed_day(watermark: int) -> dt.date:
        """The latest date whose end (next midnight) is at or before the watermark."""
        return _EPOCH_DAY + dt.timedelta(days=watermark // MICROS_PER_DAY - 1)

    def _emit_closed(self, after: dt.date | None, until: dt.date, epoch: int) -> None:
        """Emit the dates the watermark closed in this micro-batch: (after, until]."""
        newly = F.col("date") <= F.lit(until)
        if after is not None:
            newly = newly & (F.col("date") > F.lit(after))
        append(top_bin(self._totals().where(newly), ["sensor_id"]), f"{self.root}/emitted", step=epoch)

    def result(self) -> DataFrame:
        """Best bins over all kept rows, emitted dates and still-open ones alike."""
        return top_bin(self._totals(), ["sensor_id"])

    def emitted_rows(self) -> DataFrame:
        return latest(read(self.spark, f"{self.root}/emitted", self.EMITTED), ["sensor_id", "date"])
