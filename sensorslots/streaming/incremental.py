"""Incremental jobs driven by load batches.

Readings arrive in load batches (``batch_id``).  Both jobs accept any set of
rows in any order.  A table names the batches applied and is written last, so a batch can be
re-run, a late one still counts, and a stopped run applies again what it had not
finished, which changes nothing.

* ``ReadingHistory`` upserts batches into a history keyed by reading id.
* ``IncrementalBestBins`` keeps per-sensor daily best bins current,
  recomputing only the sensor-dates a batch touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorslots.operators.bins import BEST_BIN, bin_scores, top_bin
from sensorslots.operators.quality import latest_version
from sensorslots.streaming.outputs import append, columns, latest, read
from sensorslots.streaming.sources import READINGS_SCHEMA


class _BatchJob:
    """Applies each load batch once."""

    BATCHES = columns(batch_id=T.LongType())

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def merged_batches(self) -> DataFrame:
        return read(self.spark, f"{self.root}/batches", self.BATCHES).distinct()

    def _merge(self, rows: DataFrame, apply: Callable[[DataFrame], None]) -> bool:
        """Hand the rows of batches not merged yet to ``apply``; returns False when there are none."""
        new = rows.select("batch_id").distinct().join(self.merged_batches(), "batch_id", "left_anti").persist()
        try:
            if new.isEmpty():
                return False
            apply(rows.join(new, "batch_id", "left_semi"))
            append(new, f"{self.root}/batches")
            return True
        finally:
            new.unpersist()


class ReadingHistory(_BatchJob):
    """A history of readings keyed by reading id; later arrivals replace older versions.

    Each merge appends the new batches, reduced to their latest version per id.
    The current history is the latest arrival per id, so rows appended twice do no harm.
    """

    def merge(self, rows: DataFrame) -> bool:
        """Upsert ``rows`` (one or more load batches); returns False when nothing was new."""
        whole = rows.select(*READINGS_SCHEMA.fieldNames())
        return self._merge(whole, lambda new: append(latest_version(new).select(*whole.columns), f"{self.root}/history"))

    def current(self) -> DataFrame:
        return latest_version(read(self.spark, f"{self.root}/history", READINGS_SCHEMA)).select(*READINGS_SCHEMA.fieldNames())


class IncrementalBestBins(_BatchJob):
    """Per-sensor daily best bins kept current as batches arrive.

    State: bin scores per (batch, sensor, date, bin), in order of date so that
    reading a few dates skips most row groups.  After each merge, only the (sensor,
    date) pairs of the new batches are recomputed and appended as a new version; the
    table is the latest version of every pair.
    """

    SCORES = columns(batch_id=T.LongType(), sensor_id=T.LongType(), date=T.DateType(), bin=T.IntegerType(), score=T.DoubleType())
    BEST = columns(sensor_id=T.LongType(), date=T.DateType(), **{BEST_BIN: T.IntegerType()}, version=T.LongType())

    def __init__(self, spark: SparkSession, root: str, bin_seconds: int = 900):
        super().__init__(spark, root)
        self.bin_seconds = bin_seconds

    def merge(self, rows: DataFrame) -> bool:
        """Apply new load batches in ``rows``; returns False when nothing changed."""
        return self._merge(rows, self._apply)

    def _apply(self, new: DataFrame) -> None:
        append(bin_scores(new, ["batch_id", "sensor_id"], self.bin_seconds).sortWithinPartitions("date"), f"{self.root}/scores")
        scores = read(self.spark, f"{self.root}/scores", self.SCORES)
        touched = scores.join(new.select("batch_id").distinct(), "batch_id", "left_semi").select("sensor_id", "date").distinct().persist()
        try:
            dates = [r["date"] for r in touched.select("date").distinct().collect()]
            once = scores.where(F.col("date").isin(dates)).join(touched, ["sensor_id", "date"], "left_semi").groupBy(
                "batch_id", "sensor_id", "date", "bin"
            )
            totals = once.agg(F.max("score").alias("score")).groupBy("sensor_id", "date", "bin").agg(F.sum("score").alias("score"))
            version = self._best().agg(F.max("version")).first()[0] or 0
            append(top_bin(totals, ["sensor_id"]), f"{self.root}/best", version=version + 1)
        finally:
            touched.unpersist()

    def _best(self) -> DataFrame:
        return read(self.spark, f"{self.root}/best", self.BEST)

    def table(self) -> DataFrame:
        return latest(self._best(), ["sensor_id", "date"], "version")
