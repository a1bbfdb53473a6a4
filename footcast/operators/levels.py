"""Single-pass aggregation at multiple named levels using grouping sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from footcast.columns import SERIES_KEY

LOCATION_LEVELS = {"landmark": SERIES_KEY, "city": ("city",), "overall": ()}


def aggregate_by_level(
    df: DataFrame, levels: dict[str, tuple[str, ...]], *aggregates: Column
) -> DataFrame:
    """Aggregate by each level's keys and add a ``level`` column. A level's unused keys are null."""
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )
    level = lit(None)
    for name, level_keys in levels.items():
        grouping_id = sum(
            2**bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )
        level = when(F.grouping_id() == grouping_id, name).otherwise(level)
    result = df.groupingSets(list(levels.values()), *keys).agg(
        *aggregates, level.alias("level")
    )
    return result.select("level", *result.columns[:-1])
