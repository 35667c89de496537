"""Running values over long histories of single keys.

A window over a key keeps all its rows in one task.  Here the rows of a key are cut into slots: each slot is scanned
by itself, and what the slots before it leave behind is carried over from one summary row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def scan(df: DataFrame, keys: list[str], slot: Column, order: str, running: dict[str, str] | None = None, previous: dict[str, str] | None = None) -> DataFrame:
    """``df`` with running sums and previous values per ``keys``, in ascending ``order``.

    ``running`` and ``previous`` map new columns to existing ones: the sum up to and including the row, and the
    value of the row before (null for a key's first).  ``slot`` must not fall as ``order`` rises, and ``order`` must
    tell the rows of a key apart; ``keys`` must not be null.
    """
    running, previous = running or {}, previous or {}
    cut = df.withColumn("_slot", slot)
    parts = cut.groupBy(*keys, "_slot").agg(
        *(F.sum(c).alias(f"_sum_{new}") for new, c in running.items()), *(F.max_by(F.struct(c), order).alias(f"_last_{new}") for new, c in previous.items())
    )
    slots = Window.partitionBy(*keys).orderBy("_slot")
    before = slots.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        *keys, "_slot", *(F.coalesce(F.sum(f"_sum_{new}").over(before), F.lit(0)).alias(f"_sum_{new}") for new in running),
        *(F.lag(f"_last_{new}").over(slots).alias(f"_last_{new}") for new in previous),
    )
    within = Window.partitionBy(*keys, "_slot").orderBy(order)
    found = cut.join(carried, [*keys, "_slot"])
    for new, c in running.items():
        found = found.withColumn(new, F.sum(c).over(within) + F.col(f"_sum_{new}"))
    for new, c in previous.items():
        value = F.coalesce(F.lag(F.struct(c)).over(within), F.col(f"_last_{new}"))
        found = found.withColumn(new, value[c])
    return found.drop("_slot", *(f"_sum_{new}" for new in running), *(f"_last_{new}" for new in previous))
