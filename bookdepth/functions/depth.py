"""Depth-weighted quantities and the bid/ask imbalance of one book."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metric parameters: ten weighted levels, the weight falling by 0.1 per level.
WEIGHTED_LEVELS = 10
WEIGHT_STEP = 0.1


def weighted_depth(side: Column, levels: int = WEIGHTED_LEVELS, step: float = WEIGHT_STEP) -> Column:
    """``sum(quantity[i] * (1.0 - i*step))`` over the first ``levels`` entries.

    Array order, no re-sort; double arithmetic added left to right from 0.0, so
    the result equals a sequential fold bit for bit. ``side`` holds parsed
    levels (``quantity`` a double).
    """
    weighted = F.transform(
        F.slice(side, 1, levels),
        lambda level, i: level["quantity"] * (F.lit(1.0) - i * F.lit(float(step))),
    )
    return F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)


def imbalance(weighted_bids: Column, weighted_asks: Column) -> Column:
    """``(wb - wa) / (wb + wa)``, exactly 0.0 when the total is 0; NaN propagates."""
    total = weighted_bids + weighted_asks
    return F.when(total == 0, F.lit(0.0)).otherwise((weighted_bids - weighted_asks) / total)
