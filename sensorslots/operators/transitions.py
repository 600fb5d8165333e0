"""How the daily best bin moves from one day to the next.

A transition pairs consecutive calendar dates d and d+1 that both have a best
bin; a date without one breaks the chain.  Daily best bins hold one row per
series and date, so everything here works on data bounded by series x dates,
never by the number of readings.  Each operator reads its daily input once:
transitions come from ``lead`` over a per-series date window, and the
per-series state (last date and bin) travels through the same aggregates
instead of being joined back, so the readings are scanned a single time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorslots.operators.bins import BEST_BIN
from sensorslots.operators.profiles import argmax_key
from sensorslots.operators.readings import DEFAULT_BIN_SECONDS, bin_col, date_col, gap_col


def _require_series(by: Sequence[str]) -> list[str]:
    if not by:
        raise ValueError("this operator needs at least one series key in `by`")
    return list(by)


def _by_date(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy("date") if by else Window.orderBy("date")


def with_next_day(
    daily: DataFrame, by: Sequence[str] = (), bin_name: str = BEST_BIN, keep: Sequence[str] = ()
) -> DataFrame:
    """Each series-date with ``to_bin``: the next date's best bin when that date is the next day.

    The window holds one series' dates, a number bounded by the calendar.
    Columns in ``keep`` are carried along unchanged.
    """
    w = _by_date(by)
    next_date = F.lead("date").over(w)
    return daily.select(
        *by,
        "date",
        *keep,
        F.col(bin_name).alias("from_bin"),
        F.when(next_date == F.date_add("date", 1), F.lead(bin_name).over(w)).alias("to_bin"),
        F.max("date").over(Window.partitionBy(*by) if by else Window.partitionBy()).alias("last_date"),
        F.last(bin_name).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last_bin"),
    )


def day_transitions(daily: DataFrame, by: Sequence[str] = (), bin_name: str = BEST_BIN) -> DataFrame:
    """Pairs (from_date, from_bin) -> (to_date = from_date + 1, to_bin), per series."""
    return (
        with_next_day(daily, by, bin_name)
        .where(F.col("to_bin").isNotNull())
        .select(*by, F.col("date").alias("from_date"), F.date_add("date", 1).alias("to_date"), "from_bin", "to_bin")
    )


def transition_matrix(daily: DataFrame, by: Sequence[str] = (), bin_name: str = BEST_BIN) -> DataFrame:
    """Counts per (from_bin, to_bin) and the share of transitions leaving from_bin."""
    counts = (
        day_transitions(daily, by, bin_name)
        .groupBy(*by, "from_bin", "to_bin")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    leaving = F.sum("transitions").over(Window.partitionBy(*by, "from_bin"))
    return counts.select(*by, "from_bin", "to_bin", "transitions", (F.col("transitions") / leaving).alias("probability"))


def next_day_best_bin(
    daily: DataFrame, by: Sequence[str] = ("sensor_id",), recent_days: int | str = 10, bin_name: str = BEST_BIN
) -> DataFrame:
    """Predict each series' best bin for the day after its last day.

    Only transitions arriving within the last ``recent_days`` days (to_date in
    L-recent_days+1..L) count; ``recent_days`` is a number or the name of a
    per-series column of ``daily``.  The likeliest successor of the last bin
    wins, ties to the lowest bin; with none, the last bin repeats (support 0).
    """
    keys = _require_series(by)
    if isinstance(recent_days, int) and recent_days < 1:
        raise ValueError("recent_days must be at least 1")
    keep = [recent_days] if isinstance(recent_days, str) else []
    x = with_next_day(daily, keys, bin_name, keep)
    window_days = F.col(recent_days) if isinstance(recent_days, str) else F.lit(recent_days)
    to_date = F.date_add("date", 1)
    counts_here = (
        F.col("to_bin").isNotNull()
        & (F.col("from_bin") == F.col("last_bin"))
        & (to_date >= F.date_sub("last_date", window_days - 1))
        & (to_date <= F.col("last_date"))
    )
    candidate = F.when(counts_here, F.col("to_bin")).alias("candidate")
    per_candidate = x.groupBy(*keys, candidate).agg(
        F.count_if(counts_here).alias("n"), F.max("last_date").alias("last_date"), F.max("last_bin").alias("last_bin")
    )
    best = per_candidate.groupBy(*keys).agg(
        F.max_by("candidate", argmax_key(F.when(F.col("n") > 0, F.col("n")), F.col("candidate"))).alias("predicted"),
        F.max("n").alias("support"),
        F.max("last_date").alias("last_date"),
        F.max("last_bin").alias("last_bin"),
    )
    return best.select(
        *keys,
        F.date_add("last_date", 1).alias("next_date"),
        "last_bin",
        F.coalesce("predicted", "last_bin").alias("predicted_bin"),
        F.col("support").cast("bigint").alias("support"),
    )


def best_bin_horizon(
    daily: DataFrame, by: Sequence[str] = ("sensor_id",), horizon: int = 7, bin_name: str = BEST_BIN
) -> DataFrame:
    """Roll each series' likeliest next best bin forward ``horizon`` days.

    successor(b) is the to_bin with most transitions from b (ties to the
    lowest); a bin nothing leaves repeats itself.  A series' successor table
    has at most one entry per bin of the day, so it is gathered into a map
    and the chain is unrolled with higher-order functions, JVM-side.
    """
    keys = _require_series(by)
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    x = with_next_day(daily, keys, bin_name)
    is_transition = F.col("to_bin").isNotNull()
    pairs = x.groupBy(*keys, F.when(is_transition, F.col("from_bin")).alias("f"), F.col("to_bin").alias("t")).agg(
        F.count_if(is_transition).alias("n"), F.max("last_date").alias("last_date"), F.max("last_bin").alias("last_bin")
    )
    successors = pairs.groupBy(*keys, "f").agg(
        F.max_by("t", argmax_key(F.when(F.col("n") > 0, F.col("n")), F.col("t"))).alias("t"),
        F.max("last_date").alias("last_date"),
        F.max("last_bin").alias("last_bin"),
    )
    entry = F.when(F.col("f").isNotNull() & F.col("t").isNotNull(), F.struct(F.col("f").alias("key"), F.col("t").alias("value")))
    state = successors.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("successor"),
        F.max("last_date").alias("last_date"),
        F.max("last_bin").alias("last_bin"),
    )

    def step(chain: Column, _: Column) -> Column:
        last = F.element_at(chain, -1)
        return F.concat(chain, F.array(F.coalesce(F.try_element_at(F.col("successor"), last), last)))

    chain = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.array(F.col("last_bin")), step)
    return state.select(*keys, "last_date", F.posexplode(F.slice(chain, 2, horizon)).alias("pos", "bin")).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("step"),
        F.date_add("last_date", F.col("pos") + 1).alias("date"),
        F.col("bin").cast("int").alias("bin"),
    )


def tune_look_back(daily: DataFrame, look_backs: DataFrame, bin_name: str = BEST_BIN) -> DataFrame:
    """Per sensor and look-back length, how often next-day predictions would have been right.

    ``look_backs`` holds the lengths to try, in days, in ``data_age_influence``; those that
    are null or not positive are left out.  Every transition is predicted from those
    in the days before it, as ``next_day_best_bin`` would have.  ``chosen`` marks the
    sensor's length with most hits, ties to the shortest.

    One pass serves all lengths: a window gathers the earlier transitions from the same
    bin within the longest look-back, and each length reads its own part of them.
    """
    lengths = sorted(r[0] for r in look_backs.where("data_age_influence > 0").select("data_age_influence").distinct().collect())
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    moves = with_next_day(daily, ["sensor_id"], bin_name).where("to_bin is not null").select("sensor_id", "from_bin", "to_bin", day.alias("day"))
    recent = Window.partitionBy("sensor_id", "from_bin").orderBy("day").rangeBetween(-max(lengths, default=1), -1)
    gathered = moves.withColumn("earlier", F.collect_list(F.struct("day", "to_bin")).over(recent))
    trials = gathered.withColumn("data_age_influence", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
    seen = F.transform(
        F.filter("earlier", lambda e: e["day"] >= F.col("day") - F.col("data_age_influence")), lambda e: e["to_bin"]
    )
    votes = F.transform(F.array_distinct("seen"), lambda b: F.struct(F.size(F.filter("seen", lambda s: s == b)).alias("n"), (-b).alias("bin")))
    predicted = F.coalesce(-F.array_max(votes)["bin"], "from_bin")
    per_length = (
        trials.withColumn("seen", seen)
        .groupBy("sensor_id", "data_age_influence")
        .agg(F.count(F.lit(1)).alias("trials"), F.count_if(predicted == F.col("to_bin")).alias("hits"))
    )
    best = Window.partitionBy("sensor_id").orderBy(F.desc("hits"), "data_age_influence")
    return per_length.withColumn("chosen", F.row_number().over(best) == 1)


def long_run_shares(daily: DataFrame, bin_name: str = BEST_BIN) -> DataFrame:
    """Per sensor and bin ever best, its share of the days observed and its share in the long run.

    A day's best bin is followed by the next date's or, where that has none, by any bin as
    often as it was observed.  The long-run share is the part of days that an endless
    chain of such steps spends in a bin.  Every chain can reach the end of the sensor's
    dates and from there any bin, so the shares are unique.

    Steps are counted by Spark; a sensor's counts, one row for each pair of bins, are then
    solved as one small system of equations.
    """
    steps = with_next_day(daily, ["sensor_id"], bin_name).groupBy("sensor_id", "from_bin", "to_bin").agg(F.count(F.lit(1)).alias("n"))

    def solve(counts: pd.DataFrame) -> pd.DataFrame:
        bins, start = np.unique(counts["from_bin"], return_inverse=True)
        n = counts["n"].to_numpy(float)
        observed = np.bincount(start, n) / n.sum()
        known = counts["to_bin"].notna().to_numpy()
        chance = np.zeros((len(bins), len(bins)))
        np.add.at(chance, (start[known], np.searchsorted(bins, counts["to_bin"][known])), n[known])
        chance += np.outer(np.bincount(start[~known], n[~known], len(bins)), observed)
        chance /= chance.sum(axis=1, keepdims=True)
        # shares @ chance = shares, and the shares sum to 1.
        equations = np.vstack([chance.T - np.eye(len(bins)), np.ones(len(bins))])
        shares = np.linalg.lstsq(equations, np.append(np.zeros(len(bins)), 1.0), rcond=None)[0]
        return pd.DataFrame({"sensor_id": counts["sensor_id"].iloc[0], "bin": bins, "observed_share": observed, "long_run_share": shares})

    return steps.groupBy("sensor_id").applyInPandas(solve, "sensor_id long, bin int, observed_share double, long_run_share double")


def best_bin_revisions(readings: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Every change of a sensor's daily best bin as load batches arrived, with the batch that caused it.

    After a batch, the latest arrival of every reading id so far counts, once.  Best bins
    are chosen by scores rounded to four decimals.  ``old_bin`` and ``new_bin`` are null
    where there was or is none; ``after_day`` tells changes made after the date itself.

    A new version of a reading adds its score to its bin and takes that of the version
    before from its own.  These changes, summed per batch and bin, are read in order; at
    any time a task holds the bins of one sensor's day.
    """
    # One struct led by the arrival time: its maximum is the latest version, and each field is shuffled once.
    version = F.struct("received_at", "sensor_id", date_col(), bin_col(bin_seconds), gap_col())
    arrivals = (
        readings.where("received_at is not null")
        .groupBy("reading_id", "batch_id")
        .agg(F.max(version).alias("reading"))
        .select("reading_id", "batch_id", "reading.*")
    )
    order = Window.partitionBy("reading_id").orderBy("batch_id")
    newest = F.max("received_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    versions = arrivals.withColumn("newest", newest).where("newest is null or received_at > newest")
    versions = versions.select("reading_id", "batch_id", F.struct("sensor_id", "date", "bin", "squared_gap").alias("reading"))
    versions = versions.withColumn("before", F.lag("reading").over(order))
    step = F.explode(F.array(F.struct("reading", F.lit(1).alias("sign")), F.struct(F.col("before").alias("reading"), F.lit(-1).alias("sign")))).alias("step")
    changes = (
        versions.select("batch_id", step)
        .select("batch_id", "step.sign", "step.reading.*")
        .where("date is not null and squared_gap is not null")
        .repartition("sensor_id", "date")
        .groupBy("sensor_id", "date", "batch_id", "bin")
        .agg(F.sum("sign").alias("rows"), F.sum(F.col("sign") * F.col("squared_gap")).alias("score"))
        .groupBy("sensor_id", "date", "batch_id")
        .agg(F.collect_list(F.struct("bin", "rows", "score")).alias("changes"))
        .sortWithinPartitions("sensor_id", "date", "batch_id")
    )
    schema = pa.schema([("sensor_id", pa.int64()), ("date", pa.date32()), ("batch_id", pa.int64()), ("old_bin", pa.int32()), ("new_bin", pa.int32())])

    def revisions(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        day, bins, best = None, {}, None
        for part in parts:
            found = []
            for row in part.to_pylist():
                if (row["sensor_id"], row["date"]) != day:
                    day, bins, best = (row["sensor_id"], row["date"]), {}, None
                for change in row["changes"]:
                    rows, score = bins.pop(change["bin"], (0, 0.0))
                    if rows + change["rows"]:
                        bins[change["bin"]] = (rows + change["rows"], score + change["score"])
                new = max(bins, key=lambda b: (round(bins[b][1], 4), -b), default=None)
                if new != best:
                    found.append({"sensor_id": day[0], "date": day[1], "batch_id": row["batch_id"], "old_bin": best, "new_bin": new})
                    best = new
            yield pa.RecordBatch.from_pylist(found, schema)

    found = changes.mapInArrow(revisions, "sensor_id long, date date, batch_id long, old_bin int, new_bin int")
    return found.withColumn("after_day", F.floor(F.col("batch_id") / 100) > F.date_format("date", "yyyyMMdd").cast("long"))
