"""Pack tokenised documents into training sequences without splitting any that fit in one."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from footcast.llm.bin_completion import solve_bin_packing
from footcast.llm.tasks import ship_library, store

SEQUENCE_TOKENS = 1024
_BASE_STEPS = 1000
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "is_optimal")


def _pack_group(group: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack one group's pieces, using the key of each sequence's first piece as its id."""
    group = group.sort_by([("key", "descending")])
    keys_by_length = defaultdict(list)
    for key, length in zip(
        *(group[name].to_numpy().tolist() for name in ("key", "length"))
    ):
        keys_by_length[length].append(key)
    length_counts = np.bincount(group["length"], minlength=capacity + 1)
    packing = solve_bin_packing(
        length_counts, _BASE_STEPS + steps_per_piece * group.num_rows
    )
    placements = []
    for lengths in packing.bins:
        keys = [keys_by_length[length].pop() for length in lengths]
        offset = 0
        for key, length in zip(keys, lengths):
            placements.append((key, keys[0], offset, packing.is_optimal))
            offset += length
    return pa.table(list(zip(*placements)), names=["key", *_PLACEMENT_COLUMNS])


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = 32_768,
    steps_per_piece: int = 2,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based only on ``length``.

    A piece of ``capacity`` tokens forms its own sequence and is never shuffled.
    The rest are sorted by length and distributed round-robin into groups of about ``group_pieces``,
    so each group has the corpus's length distribution, even when lengths are skewed. Each group is
    packed by bin completion. ``is_optimal`` indicates whether the packing was proven optimal within
    the ``steps_per_piece`` search budget; if not, it is still complete and no worse than best fit.

    Every row is assigned, including duplicates; pieces of equal length are interchangeable. Rows
    whose length is null or outside 1 to ``capacity`` get a null placement. Empty input produces
    empty output, and existing columns with the output names are replaced.
    """
    ship_library(pieces.sparkSession)
    input_df = pieces.drop(*_PLACEMENT_COLUMNS).select(
        struct("*").alias("piece"), "length"
    )
    keyed_df = store(input_df.withColumn("key", monotonically_increasing_id()))
    packable_df = keyed_df.select("key", "length").filter(
        col("length").between(1, capacity - 1)
    )
    # ``turn`` is consecutive within each range partition, so each spreads evenly across the groups.
    sorted_df = store(
        packable_df.orderBy("length", "key").withColumn(
            "turn", monotonically_increasing_id()
        )
    )
    num_groups = sorted_df.count() // group_pieces + 1
    group_offset = pmod(xxhash64(shiftright("turn", 33)), lit(num_groups))
    placements_df = sorted_df.groupBy(
        ((group_offset + col("turn")) % num_groups).alias("group")
    ).applyInArrow(
        lambda group: _pack_group(group, capacity, steps_per_piece),
        "key long, sequence_id long, offset long, is_optimal boolean",
    )
    is_full = col("length").eqNullSafe(capacity)
    full_length_df = keyed_df.filter(is_full).select(
        "piece.*", "key", lit(0), lit(True)
    )
    return (
        keyed_df.filter(~is_full)
        .join(placements_df, "key", "left")
        .select("piece.*", *_PLACEMENT_COLUMNS)
        .union(full_length_df)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            aggregate(
                sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)
            ).alias("ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )
