"""Deduplication of redelivered and versioned records.

Both operators use partial aggregation, so each task deduplicates its input before the shuffle. A
record delivered millions of times is shuffled as at most one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def deduplicate_visits(visits: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``visit_id`` with the given columns. Assumes duplicates are identical."""
    return visits.select("visit_id", *columns).distinct()


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_columns``."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*version_columns))
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_latest"))
        .select(*[name if name in keys else f"_latest.{name}" for name in df.columns])
    )
