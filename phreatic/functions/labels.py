"""Counting label values across the repeated slot columns of one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_count(slots: Sequence[Column], label: str) -> Column:
    """Number of slots exactly equal to the label (missing slots count nothing)."""
    total = None
    for s in slots:
        hit = s.eqNullSafe(F.lit(label)).cast("long")
        total = hit if total is None else total + hit
    return total


def label_share(slots: Sequence[Column], label: str) -> Column:
    """Share of slots exactly equal to the label; missing slots do not match."""
    return label_count(slots, label).cast("double") / F.lit(float(len(slots)))


def slot_counts(slots: Sequence[Column]) -> Column:
    """MAP label -> number of slots holding it, over present slots; NULL if none is present."""
    present = F.array_compact(F.array(*slots))
    entries = F.transform(
        F.array_distinct(present),
        lambda v: F.struct(v.alias("key"), F.size(F.filter(present, lambda x: x == v)).cast("long").alias("value")),
    )
    return F.when(F.size(present) > 0, F.map_from_entries(entries))
