"""Market-cap rank tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Disjoint rank bands (lowest rank, highest rank, label); anything else is the catch-all.
TIERS = [
    (1, 10, "TOP 10"),
    (11, 20, "TOP 10-20"),
    (21, 50, "TOP 20-50"),
    (51, 100, "TOP 50-100"),
]
CATCH_ALL_TIER = "TOP +100"

# Cumulative tiers: every rank from 1 up to the bound.
CUMULATIVE_TIERS = [(10, "TOP 10"), (20, "TOP 20"), (50, "TOP 50"), (100, "TOP 100")]


def rank_tier(rank, tiers=None, catch_all: str = CATCH_ALL_TIER) -> Column:
    """Label a rank with its disjoint tier; null, zero and negative ranks fall in the catch-all."""
    tiers = TIERS if tiers is None else tiers
    r = F.col(rank) if isinstance(rank, str) else rank
    out = None
    for lo, hi, label in tiers:
        cond = r.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(catch_all))
