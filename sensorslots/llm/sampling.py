"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def balanced_sample(rows: DataFrame, key: Column, label: str, per_label: int | dict) -> DataFrame:
    """About ``per_label`` rows of each label (or by label), chosen by a hash of ``key``.

    Labels with fewer rows keep all of them.  The counts take one aggregation,
    the choice is a filter on the scan, so no row is shuffled.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    places = 1 << 20
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(places))
    chosen = F.lit(False)
    for value, n in sorted(counts.items()):
        wanted = per_label[value] if isinstance(per_label, dict) else per_label
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < F.lit(min(places, int(places * wanted / n) + 1))))
    return rows.where(chosen)
