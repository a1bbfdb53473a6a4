"""Shared streaming infrastructure: file sources, checkpointing and micro-batch processing."""

import math
import uuid
from abc import ABC, abstractmethod
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from footcast.schemas import TABLES
from footcast.sources.storage import (
    join_path,
    estimate_size_bytes,
    exists,
    is_complete,
    overwrite_writer,
)
from footcast.sources.tables import read_table, table_path

MAX_BATCH_BYTES = 64 << 30


def read_parquet_stream(
    spark: SparkSession, source_dir: str, table: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the declared schema of ``table``.

    Each micro-batch reads up to ``batch_bytes`` of whole files, and always at least one file.
    """
    reader = spark.readStream.schema(TABLES[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(source_dir)


def _split_into_files(df: DataFrame, files_per_task: int, output_dir: str) -> None:
    """Write ``df`` without a shuffle, each task producing about ``files_per_task`` files."""
    rows_per_file = math.ceil(
        df.count() / (files_per_task * max(df.rdd.getNumPartitions(), 1))
    )
    overwrite_writer(df).option("maxRecordsPerFile", rows_per_file).parquet(output_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream a stored table as a backfill in about ``num_batches`` batches, or more if it is large.

    Micro-batches read whole files, so a table with enough files is read in place. Otherwise each
    file is split once into ``staging_dir``. Any files added later are then staged too, so a
    restarted stream never reads the same rows from two different paths.
    """
    source_dir = table_path(data_dir, table)
    files = read_table(spark, data_dir, table).inputFiles()
    reader = spark.read.schema(TABLES[table])
    if 0 < len(files) < num_batches or exists(spark, staging_dir):
        for file in files:
            split_dir = join_path(staging_dir, uuid.uuid5(uuid.NAMESPACE_URL, file).hex)
            if not is_complete(spark, split_dir):
                _split_into_files(reader.parquet(unquote(file)), num_batches, split_dir)
        source_dir = join_path(staging_dir, "*")
    # Add 10% headroom so that slightly uneven file sizes don't create extra batches.
    batch_bytes = (
        int(1.1 * estimate_size_bytes(reader.parquet(source_dir)) / num_batches) + 1
    )
    return read_parquet_stream(
        spark, source_dir, table, min(batch_bytes, MAX_BATCH_BYTES)
    )


def build_isin_filter(
    df: DataFrame, column: str, possible: int | None = None
) -> Column:
    """Build an ``isin`` predicate from the distinct values of a date or bucket column in ``df``.

    Cardinality is bounded by the date range or bucket count. Using literals allows predicate
    pushdown to skip files and row groups. ``possible`` is the column's maximum cardinality: if the
    first rows already contain that many distinct values, the full scan is skipped.
    """
    if possible:
        head_values = {value for (value,) in df.select(column).take(32 * possible)}
        if len(head_values) == possible:
            return col(column).isin(head_values)
    return col(column).isin(df.agg(collect_set(column)).first()[0])


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one folder.

    Writes are keyed by micro-batch id and are idempotent: a batch that Spark replays after a
    failure overwrites its previous attempt, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query plan."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of :meth:`transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without ``trigger_interval``, it stops once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
