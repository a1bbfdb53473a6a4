"""Helpers for running batch kernels on executors and materialising their results."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import footcast
from footcast.llm.arrays import SLICE_BYTES, iter_slices
from footcast.session import session_setting
from footcast.sources.storage import (
    join_path,
    materialize,
    create_scratch_folder,
    scratch_space,
    write_file,
)

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)
Checkpointer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_to: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was loaded from a ``--py-files`` zip."""
    package_dir = Path(footcast.__file__).parent
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = join_path(create_scratch_folder(spark), "footcast-sources.zip")
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def _release_memory() -> None:
    """Release unused memory to the OS, since workers outlive their tasks and may stay idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _slice_batches(
    batches: Iterator[Batch], sizing_col: str | None, max_bytes: int
) -> Iterator[Batch]:
    for batch in batches:
        for row_slice in iter_slices(
            batch[sizing_col] if sizing_col else batch, max_bytes
        ):
            yield batch[row_slice]


def with_kernel_columns(
    rows: DataFrame,
    input_col: Column,
    kernel: Callable[[pa.Array], dict],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing any with the same names.

    ``kernel`` receives about ``max_bytes`` of ``input_col`` per call and returns one array per
    output column.
    """
    ship_library(rows.sparkSession)

    @arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(kernel, _slice_batches(batches, None, max_bytes)):
            yield pa.record_batch(columns).to_struct_array()
        _release_memory()

    temp_col = f"kernel_{uuid.uuid4().hex}"
    # Marked nondeterministic only to stop a downstream filter from re-evaluating the kernel.
    result_df = rows.select(
        "*", apply_kernel.asNondeterministic()(input_col).alias(temp_col)
    )
    return (
        result_df.drop(*apply_kernel.returnType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def map_slices(
    rows: DataFrame,
    sizing_col: str,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``kernel`` over batch slices holding about ``max_bytes`` of ``sizing_col`` each."""
    ship_library(rows.sparkSession)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            pa.record_batch, map(kernel, _slice_batches(batches, sizing_col, max_bytes))
        )
        _release_memory()

    return rows.mapInArrow(apply_kernel, schema)


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on a numeric ``join_key`` that may be skewed in ``rows``.

    Adaptive query execution handles skew only if both sides come directly from a shuffle.
    Recomputing the aggregate's key stops Spark from reusing its partitioning for the join.
    """
    return rows.join(
        agg_df.withColumn(join_key, col(join_key).bitwiseXOR(0)), join_key, how
    )


def store(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Materialise ``rows`` in shared scratch space and clean up the upstream shuffle files."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows, within)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Checkpointer]:
    """Yield a checkpoint function that wraps ``store``; its tables are deleted on exit."""
    with scratch_space(spark) as scratch_dir:
        yield lambda rows: store(rows, scratch_dir)
