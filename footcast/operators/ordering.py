"""Running totals, row numbers and order statistics for data too large to sort in one partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id, struct, when

from footcast.functions.nulls import present
from footcast.sources.storage import materialize


def with_running_total(
    df: DataFrame,
    weight: Column,
    bucket_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight``, and its ``grand_total``.

    ``bucket_col`` must split the sort order into contiguous ranges. Each bucket is sorted and
    summed independently, so the window that computes offsets only processes one total per bucket.
    Totals restart for each ``within`` group. The bucket and ``within`` columns must be non-null.
    """
    group_window = Window.partitionBy(*within)
    offsets = (
        df.groupBy(*within, bucket_col)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *within,
            bucket_col,
            (
                F.sum("_total").over(group_window.orderBy(bucket_col)) - col("_total")
            ).alias("_offset"),
            F.sum("_total").over(group_window).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy(*within, bucket_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("_in_bucket", F.sum(weight).over(running_window))
        .join(offsets, [*within, bucket_col])
        .select(
            *df.columns,
            (col("_offset") + col("_in_bucket")).alias("running_total"),
            "grand_total",
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number sorted by ``order_by``, which must have no ties."""
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    numbered = with_running_total(partitioned, lit(1), "_range", order_by)
    return numbered.select(*df.columns, col("running_total").alias(output_col))


def compute_order_statistics(
    df: DataFrame,
    value_col: str,
    rank_fns: dict[str, Callable[[Column], Column]],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute exact order statistics of each group's non-null integer values.

    ``rank_fns`` maps each output column to a function that takes the value count and returns a
    1-based rank. Equal values are counted before any shuffle, and the counts are summed in
    buckets of 65,536 values, so no task has to hold a whole group.
    """
    histogram = (
        df.filter(present(value_col))
        .groupBy(*within, value_col)
        .count()
        # Wrap the group keys in a struct to make the join on them null-safe.
        .withColumns({"_group": struct(*within), "_range": shiftright(value_col, 16)})
        .filter(present("_range"))
    )
    cumulative = with_running_total(
        histogram, col("count"), "_range", [value_col], ["_group"] if within else []
    )
    running_count = col("running_total")
    group_size = col("grand_total")
    return cumulative.groupBy(*within).agg(
        *[
            F.min(when(running_count >= rank_fn(group_size), col(value_col))).alias(
                name
            )
            for name, rank_fn in rank_fns.items()
        ]
    )
