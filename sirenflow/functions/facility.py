"""Bed-count rules for facilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICU share of total beds by size tier: below 100 beds, below 500 beds, from 500 beds.
ICU_TIERS = [(100.0, 0.05), (500.0, 0.10)]
ICU_TOP_RATE = 0.15


def beds_usable(beds: Column) -> Column:
    """True when beds is a finite number above zero (drops -999, 0, NaN, NULL)."""
    ok = beds.isNotNull() & ~F.isnan(beds) & (beds > 0) & (beds < F.lit(float("inf")))
    return F.coalesce(ok, F.lit(False))


def estimate_icu_beds(beds: Column) -> Column:
    """ICU beds from total beds: tiered share, rounded half to even, at least 1; 0 if unusable."""
    rate = F.lit(ICU_TOP_RATE)
    for limit, share in reversed(ICU_TIERS):
        rate = F.when(beds < limit, F.lit(share)).otherwise(rate)
    estimate = F.greatest(F.lit(1), F.rint(beds * rate).cast("int"))
    return F.when(beds_usable(beds), estimate).otherwise(F.lit(0))
