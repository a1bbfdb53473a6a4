"""Fact-to-dimension joins for large tables with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footcast.session import get_shuffle_partitions
from footcast.sources.storage import estimate_size_bytes

_HASH_FILTER_BUCKETS = 1 << 23


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` on ``join_keys``, salting hot keys to mitigate skew.

    A dimension within the session's broadcast threshold is left for Spark to broadcast. Otherwise,
    each key with more than one shuffle partition's share of the facts is salted with a hash of
    ``salt_cols``, and only those keys' dimension rows are replicated, once per salt value.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Detecting hot keys takes a
    second pass over the facts. If they are expensive to compute, pass a cheaper table as
    ``skew_like``. It should contain some or all of the join keys with a similar distribution, such
    as the upstream aggregate wrapped in :func:`prevent_column_pruning`.
    """
    broadcastable_sides = [dimension, facts] if how == "inner" else [dimension]
    if any(map(_within_broadcast_threshold, broadcastable_sides)):
        return facts.join(dimension, list(join_keys), how)

    skew_source = facts if skew_like is None else skew_like
    skewed_keys = [key for key in join_keys if key in skew_source.columns]
    hot_keys = broadcast(_find_hot_keys(skew_source, skewed_keys))
    is_hot_key = xxhash64(*skewed_keys) == col("_hot_key")
    num_salts = coalesce("_parts", lit(1))
    salted_facts = facts.join(hot_keys, is_hot_key, "left").select(
        *facts.columns, pmod(xxhash64(*salt_cols), num_salts).alias("_salt")
    )
    salted_dimension = dimension.join(hot_keys, is_hot_key, "left").select(
        *dimension.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_facts.join(salted_dimension, [*join_keys, "_salt"], how).drop("_salt")


def prevent_column_pruning(aggregate: DataFrame) -> DataFrame:
    """Add an always-true filter that references every column to prevent column pruning.

    This lets a second consumer reuse the aggregate's shuffle exchange. With pruned columns it
    would need a separate shuffle and another scan of the source.
    """
    return aggregate.filter(pmod(F.hash(*aggregate.columns), lit(2)) >= 0)


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left_semi`` join, dropping most unmatched ``rows`` before the shuffle.

    The hash buckets of the ``lookup`` keys are broadcast as a prefilter, capped at 2^23 entries.
    With more keys than that the prefilter saturates, and the final join does all the filtering.
    """
    bucket = pmod(xxhash64(join_key), lit(_HASH_FILTER_BUCKETS))
    lookup_buckets = broadcast(lookup.select(bucket.alias("_slot")).distinct())
    return rows.join(lookup_buckets, bucket == col("_slot"), "left_semi").join(
        lookup, join_key, how
    )


def _within_broadcast_threshold(rows: DataFrame) -> bool:
    """Apply the same size check that Spark uses to choose a broadcast join."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and partition count of each key that fills more than one shuffle partition.

    There are always fewer hot keys than partitions, so the result size is bounded for any input.
    """
    key_counts = rows.groupBy(xxhash64(*keys).alias("_hot_key")).count()
    row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    num_partitions = ceil(row_fraction * get_shuffle_partitions(rows.sparkSession))
    return key_counts.select("_hot_key", num_partitions.alias("_parts")).filter(
        col("_parts") > 1
    )
