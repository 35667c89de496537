"""Range lookup: which of many sorted boundaries a value falls behind, as a plain column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F


def range_index(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending whole-number ``bounds`` are at or below ``value``.

    The boundaries are looked up in two steps of about sqrt(n) comparisons each, so thousands of ranges
    stay cheap; the list is a literal and must be of bounded length.
    """
    if not bounds:
        return F.lit(0)
    width = math.isqrt(len(bounds)) + 1
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    firsts = F.from_json(F.lit(str([g[0] for g in groups])), "array<bigint>")
    members = F.from_json(F.lit(str(groups)), "array<array<bigint>>")
    group = F.size(F.filter(firsts, lambda b: b <= value)) - 1
    within = F.aggregate(
        F.array(group), F.lit(0), lambda _, g: F.size(F.filter(F.get(members, g), lambda b: b <= value)) + g * width
    )
    return F.when(group < 0, F.lit(0)).otherwise(within)
