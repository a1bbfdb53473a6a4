"""Streaming jobs that count each visit exactly once, despite duplicate or late delivery.

A duplicate can arrive at any time, so seen ids cannot be expired with a watermark. Instead of
keeping them all in executor state, each batch is deduplicated against the stored visits. Duplicates
are identical and therefore share a date, so only the dates in the batch need to be read.
"""

import math
from collections import Counter
from collections.abc import Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    rank,
    row_number,
    struct,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from footcast.columns import SERIES_KEY, WEEK
from footcast.functions.dates import week_start, year_month
from footcast.functions.nulls import null_to_zero, present
from footcast.operators.cleaning import has_missing_key
from footcast.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LOCAL_TIME,
    LONG,
    STRING,
    VISITS,
    build_schema,
)
from footcast.session import run_concurrently
from footcast.sources.incremental import UpsertTable
from footcast.sources.storage import join_path, glob_paths, materialize, scratch_space
from footcast.sources.tables import read_partitions
from footcast.streaming.job import StreamJob, build_isin_filter

_USER_BUCKETS = 1024
_ID_BUCKETS = 32
_ID_SLOTS = 1 << 20
_TASK_ROWS = 250_000
_FILE_SORT_COLUMNS = ("visit_month", "batch", "visit_date")
_USER_VISIT_SCHEMA = build_schema(
    visit_id=STRING,
    user_id=LONG,
    city=STRING,
    landmark_id=STRING,
    visit_timestamp=LOCAL_TIME,
)
_VISITOR_STATE_SCHEMA = build_schema(
    user_id=LONG,
    visits=LONG,
    first_visit_at=LOCAL_TIME,
    last_visit_at=LOCAL_TIME,
    first_city=STRING,
    first_landmark_id=STRING,
    has_returned=BOOLEAN,
    first_visit_id=STRING,
    user_bucket=INT,
)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "visit_month", coalesce(year_month("visit_date"), lit("undated"))
    )


def _collect_daily_stats(visits: DataFrame) -> list[Row]:
    """Collect each day's month, row count and estimated maximum duplicate count for one visit.

    Duplicates hash to the same id bucket, so ``most_copies`` is the day's max minus mean bucket size.
    """
    bucket = pmod(xxhash64("visit_id"), lit(_ID_BUCKETS))
    max_duplicates = F.max("count") - F.sum("count") / _ID_BUCKETS
    daily_stats = (
        visits.groupBy("visit_date", bucket)
        .count()
        .groupBy("visit_date")
        .agg(F.sum("count").alias("rows"), max_duplicates.alias("most_copies"))
    )
    return _with_month(daily_stats).collect()


def _count_rows_by_month(df: DataFrame) -> Counter[str]:
    return Counter(dict(df.groupBy("visit_month").count().collect()))


def _find_duplicate_candidates(
    existing: DataFrame, incoming: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the ``existing`` ids found in ``incoming``, plus false positives from hash collisions.

    Only hashes are shuffled, and each task holds one partition of the incoming ones. The slots of
    the matching hashes are then broadcast: at most 2^20, regardless of the number of duplicates.
    """
    id_hash = xxhash64("visit_id")
    existing_hashes, incoming_hashes = (
        df.filter(present("visit_id"))
        .select(id_hash.alias("_hash"))
        .repartition(num_partitions, "_hash")
        for df in (existing, incoming)
    )
    matched_hashes = existing_hashes.join(
        incoming_hashes.hint("shuffle_hash"), "_hash", "left_semi"
    )
    slots = matched_hashes.select(
        pmod("_hash", lit(_ID_SLOTS)).alias("_slot")
    ).distinct()
    join_condition = pmod(id_hash, lit(_ID_SLOTS)) == col("_slot")
    existing_ids = existing.select("visit_id", "visit_date", "visit_month")
    return existing_ids.join(broadcast(slots), join_condition, "left_semi")


def _repartition_by_month(df: DataFrame, month_counts: Mapping[str, int]) -> DataFrame:
    """Repartition visits evenly, co-locating duplicates and adding the partition id as ``_task``.

    Months get consecutive offset ranges sized by ``month_counts``, and offsets map to partitions.
    A small month therefore produces one or two files, while a large one is split by id hash.
    """
    id_hash = xxhash64("visit_id")
    months, counts = zip(*sorted(month_counts.items()))
    offsets = accumulate(counts, initial=0)
    month_ranges = [
        array(lit(offset), lit(count)) for offset, count in zip(offsets, counts)
    ]
    month_range = map_from_arrays(lit(list(months)), array(*month_ranges))[
        col("visit_month")
    ]
    partition_id = floor(
        (month_range[0] + pmod(id_hash, month_range[1])) / _TASK_ROWS
    ).cast("int")
    num_partitions = math.ceil(sum(counts) / _TASK_ROWS)
    return df.withColumn("_task", partition_id).repartitionById(num_partitions, "_task")


def _deduplicate_batch(
    incoming: DataFrame,
    existing: DataFrame,
    month_counts: Mapping[str, int],
    batch_id: int,
) -> DataFrame:
    """Return distinct ``incoming`` rows whose id is not in ``existing``, partitioned for writing.

    A single shuffle and sort covers deduplication, matching existing ids and ordering the files.
    """
    existing_ids = existing.filter(present("visit_id")).select(
        "visit_id", "visit_date", "visit_month"
    )
    value_columns = [
        name for name in incoming.columns if name not in existing_ids.columns
    ]
    tagged_dfs = [
        df.withColumns({"batch": lit(batch_id), "_is_new": lit(is_new)})
        for df, is_new in ((incoming, True), (existing_ids, False))
    ]
    id_window = Window.partitionBy(*_FILE_SORT_COLUMNS, "visit_id", "_task").orderBy(
        "_is_new", *value_columns
    )
    is_unseen = first("_is_new").over(
        id_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_first_occurrence = rank().over(id_window) == row_number().over(id_window)
    return (
        _repartition_by_month(
            tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True),
            month_counts,
        )
        .withColumn("_is_kept", is_unseen & is_first_occurrence)
        .filter("_is_kept")
        .select(*incoming.columns, "batch")
    )


def _write_batch(df: DataFrame, path: str) -> None:
    """Overwrite only this batch's partitions, one for each month in ``df``."""
    (
        df.sortWithinPartitions(*_FILE_SORT_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("visit_month", "batch")
        .parquet(path)
    )


@dataclass(frozen=True)
class DeduplicatedVisitTable:
    """A plain Parquet table of distinct visits, partitioned by ``visit_month`` and ``batch``.

    Files are sorted by ``visit_date``, so date-filtered scans can skip the rest of each month.
    Every ``compact_after`` batches, the ids are compacted into a hidden folder, and later batches
    are deduplicated against that smaller set of files instead.

    With ``match_hashes``, a batch whose dates already have many stored visits first filters the
    stored ids to duplicate candidates, so only those are sorted. This costs an extra id scan.
    """

    spark: SparkSession
    path: str
    schema: StructType
    compact_after: int = 32
    match_hashes: bool = False

    def _read(
        self, path: str, months: Collection[str] | None, batch_ids: range | None
    ) -> DataFrame:
        folders = glob_paths(self.spark, join_path(path, "visit_month=*"))
        if months is not None:
            folders = [
                folder for folder in folders if folder.rpartition("=")[2] in months
            ]
        if batch_ids is not None:
            batch_glob = f"batch={{{','.join(map(str, batch_ids))}}}"
            patterns = [join_path(folder, batch_glob) for folder in folders]
            folders = [
                batch_dir
                for pattern in patterns
                for batch_dir in glob_paths(self.spark, pattern)
            ]
        schema = build_schema(
            self.schema, visit_date=DATE, visit_month=STRING, batch=LONG
        )
        return read_partitions(self.spark, path, folders, schema)

    def read(self) -> DataFrame:
        """Read all stored visits."""
        return self._read(self.path, None, None)

    def _seen_before(self, batch_id: int, months: Collection[str]) -> DataFrame:
        compacted_path = join_path(self.path, "_ids")
        first_uncompacted = batch_id - batch_id % self.compact_after
        if batch_id == first_uncompacted > 0:
            to_compact = self._read(
                self.path, None, range(batch_id - self.compact_after, batch_id)
            )
            ids = to_compact.select("visit_id", "visit_date", "visit_month")
            # Rebalance to write one file per small month and split large months across tasks.
            rebalanced = ids.withColumn("batch", lit(batch_id - 1)).hint(
                "rebalance", "visit_month"
            )
            _write_batch(rebalanced, compacted_path)
        recent = self._read(self.path, months, range(first_uncompacted, batch_id))
        return (
            self._read(compacted_path, months, None).unionByName(recent)
            if first_uncompacted
            else recent
        )

    def append_unseen(self, visits: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the visits not stored by an earlier batch. Batch ids start at 0.

        Replays are idempotent: a batch selects the same visits and overwrites its own partitions.
        """
        incoming = visits.withColumn("visit_date", to_date("visit_timestamp"))
        daily_stats = _collect_daily_stats(incoming)
        incoming_counts = Counter()
        for day in daily_stats:
            incoming_counts[day.visit_month] += day.rows
        months = set(incoming_counts)
        dates = [day.visit_date for day in daily_stats if day.visit_date]
        date_filter = col("visit_date").isin(dates) | isnull("visit_date")
        existing = self._seen_before(batch_id, months).filter(date_filter)
        existing_counts = _count_rows_by_month(existing)
        with ExitStack() as stack:
            if any(day.most_copies > _TASK_ROWS for day in daily_stats):
                # A heavily duplicated visit would skew its partition, so deduplicate map-side first.
                incoming = incoming.distinct()
            elif self.match_hashes and existing_counts.total() > max(
                incoming_counts.total() / 2, _TASK_ROWS
            ):
                num_partitions = math.ceil(
                    (incoming_counts + existing_counts).total() / _TASK_ROWS
                )
                scratch = stack.enter_context(scratch_space(self.spark))
                existing = materialize(
                    _find_duplicate_candidates(existing, incoming, num_partitions),
                    scratch,
                )
                existing_counts = _count_rows_by_month(existing)
            if months:
                new_visits = _deduplicate_batch(
                    _with_month(incoming),
                    existing,
                    incoming_counts + existing_counts,
                    batch_id,
                )
                _write_batch(new_visits, self.path)
        return self._read(self.path, months, range(batch_id, batch_id + 1))


class VisitIngest(StreamJob):
    """Writes deduplicated visits to ``accepted``, or to ``quarantine`` if a key is missing."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.accepted = DeduplicatedVisitTable(
            spark, join_path(folder, "accepted"), VISITS, match_hashes=True
        )
        self.quarantine = DeduplicatedVisitTable(
            spark, join_path(folder, "quarantine"), VISITS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        write_accepted = partial(
            self.accepted.append_unseen, batch_df.filter(~has_missing_key()), batch_id
        )
        write_quarantine = partial(
            self.quarantine.append_unseen, batch_df.filter(has_missing_key()), batch_id
        )
        run_concurrently(self.spark, [write_accepted, write_quarantine])

    def result(self) -> DataFrame:
        """Return the visit count and total party size per destination table, city and week."""
        accepted = self.accepted.read().withColumn("destination", lit("accepted"))
        quarantine = self.quarantine.read().withColumn("destination", lit("quarantine"))
        return (
            accepted.union(quarantine)
            .groupBy("destination", "city", week_start("visit_timestamp").alias(WEEK))
            .agg(
                F.count("*").alias("stored_visits"),
                null_to_zero(F.sum("party_size")).alias("people"),
            )
        )


class VisitorState(StreamJob):
    """Maintains each user's visit count, first and latest visit, and returning-visitor flag.

    New visits are aggregated per user before the join with stored state, so a hot key costs only
    one row per task. Users are stored by hash bucket, and a batch reads only the affected buckets.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counted = DeduplicatedVisitTable(
            spark, join_path(folder, "counted_visits"), _USER_VISIT_SCHEMA
        )
        keys = ["user_bucket", "user_id"]
        self.visitors = UpsertTable(
            spark,
            join_path(folder, "visitors"),
            _VISITOR_STATE_SCHEMA,
            keys,
            sort_by=keys,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_visits = stream.filter(present("user_id", "visit_timestamp"))
        return valid_visits.select(*_USER_VISIT_SCHEMA.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_visits = self.counted.append_unseen(batch_df, batch_id).select(
            "user_id",
            pmod(F.hash("user_id"), lit(_USER_BUCKETS)).alias("user_bucket"),
            col("visit_timestamp").alias("first_visit_at"),
            *[col(name).alias(f"first_{name}") for name in ("visit_id", *SERIES_KEY)],
        )
        keys = list(self.visitors.keys)
        first_visit = struct(
            "first_visit_at", "first_visit_id", "first_city", "first_landmark_id"
        )
        user_stats = new_visits.groupBy(*keys).agg(
            F.count("*").alias("new_visits"),
            F.min(first_visit).alias("new_first"),
            F.max("first_visit_at").alias("new_last"),
        )
        bucket_filter = build_isin_filter(
            new_visits, "user_bucket", possible=_USER_BUCKETS
        )
        previous_state = self.visitors.read(before=batch_id).filter(bucket_filter)
        # Both sides are already partitioned by the full join key, so the join adds no shuffle.
        merged = user_stats.join(previous_state, keys, "left").select(
            *keys,
            (col("new_visits") + null_to_zero("visits")).alias("visits"),
            least("new_first", when(present("visits"), first_visit)).alias("first"),
            greatest("new_last", "last_visit_at").alias("last_visit_at"),
        )
        has_returned = (col("visits") > 1).alias("has_returned")
        self.visitors.upsert(merged.select("*", "first.*", has_returned), batch_id)

    def result(self) -> DataFrame:
        return self.visitors.read().drop("first_visit_id", "user_bucket")
