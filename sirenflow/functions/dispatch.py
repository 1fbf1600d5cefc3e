"""Severity rules used when choosing a hospital."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum ICU beds a hospital needs for each incident severity.
REQUIRED_BEDS_BY_SEVERITY = {1: 1, 2: 3, 3: 5, 4: 10}
# Beds needed for any other or missing severity.
DEFAULT_REQUIRED_BEDS = 1


def required_beds(severity: Column, table: dict[int, int] | None = None,
                  default: int = DEFAULT_REQUIRED_BEDS) -> Column:
    """ICU beds needed for a severity; never NULL."""
    rules = table or REQUIRED_BEDS_BY_SEVERITY
    out = F.lit(default)
    for sev, beds in sorted(rules.items(), reverse=True):
        out = F.when(severity == sev, F.lit(beds)).otherwise(out)
    return out
