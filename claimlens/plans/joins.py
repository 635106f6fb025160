"""Join helpers with explicit size checks.

A side is broadcast only after a cheap check proves it small: ``limit(n+1)``
stops reading as soon as the bound is exceeded, so the check costs one tiny
job.  Beyond the bound the join falls back to a shuffle join and AQE picks
the strategy (and splits skewed partitions) at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (departments, categories) are tiny by nature.
DIMENSION_MAX_ROWS = 100_000
# Staff grows with the organisation; a million rows of names is still cheap to ship.
STAFF_MAX_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
