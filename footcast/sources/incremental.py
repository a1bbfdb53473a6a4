"""Incremental Parquet tables that remain readable if a job fails mid-write.

Each batch is written to its own partition and becomes visible once Spark writes the success marker.
Earlier batches are never rewritten, so write cost is proportional to the batch size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnull, lit, rank, struct
from pyspark.sql.types import StructType

from footcast.functions.nulls import present
from footcast.schemas import BOOLEAN, LONG, build_schema
from footcast.sources.storage import (
    SUCCESS_MARKER,
    join_path,
    glob_paths,
    read_json,
    overwrite_writer,
    fingerprint_source,
    write_json,
)
from footcast.sources.tables import read_partitions


@dataclass(frozen=True)
class AppendTable:
    """Table partitioned by batch ID. Rewriting a batch overwrites it, so replays are idempotent."""

    spark: SparkSession
    path: str
    schema: StructType

    def folder(self, batch_id: int | str) -> str:
        """Return the partition directory for a batch."""
        return join_path(self.path, f"batch={batch_id}")

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self.spark, join_path(self.folder("*"), SUCCESS_MARKER))
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as the given batch and read them back."""
        overwrite_writer(rows.select(*self.schema.names)).parquet(self.folder(batch_id))
        return self.read([batch_id])

    def read(
        self, batch_ids: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches (all by default), with a ``batch`` column if ``numbered``."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        schema = build_schema(self.schema, batch=LONG)
        rows = read_partitions(
            self.spark, self.path, list(map(self.folder, batch_ids)), schema
        )
        return rows.select(*(schema if numbered else self.schema).names)


@dataclass(frozen=True)
class UpsertTable:
    """Merge-on-read table for upserts and deletes, stored as a snapshot plus change batches.

    A batch replaces all rows for the keys it contains. Keys must be non-null. If ``version`` columns
    are set, the highest version takes precedence over the latest batch, so batches may arrive out of
    order. Changes are compacted into a new snapshot after ``compact_after`` batches. Files are
    sorted by ``sort_by`` to enable data skipping on those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    compact_after: int = 32

    @property
    def _snapshots(self) -> AppendTable:
        """Snapshot history, where snapshot n is the full table state before batch n."""
        return AppendTable(self.spark, join_path(self.path, "snapshots"), self.schema)

    @property
    def _changes(self) -> AppendTable:
        schema = build_schema(self.schema, _deleted=BOOLEAN)
        return AppendTable(self.spark, join_path(self.path, "changes"), schema)

    def _current(self, before: float = math.inf) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID (as a list of at most one) and the uncompacted batch IDs."""
        snapshot_ids = [n for n in self._snapshots.batches() if n <= before][-1:]
        start_id = max(snapshot_ids, default=0)
        return snapshot_ids, [
            n for n in self._changes.batches() if start_id <= n < before
        ]

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self.sort_by) if self.sort_by else rows

    def is_created(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self._snapshots.batches())

    def _next_batch(self) -> int:
        snapshot_ids, pending_ids = self._current()
        return pending_ids[-1] + 1 if pending_ids else max(snapshot_ids, default=0)

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot, unless one was already written from the same source files.

        If the source files have changed, ``rows`` becomes a new snapshot. Existing versioned rows
        still take precedence over it; changes to an unversioned table must be reapplied.
        """
        fingerprint = fingerprint_source(rows)
        metadata_path = join_path(self.path, "source.json")
        if self.is_created() and read_json(self.spark, metadata_path) == fingerprint:
            return
        batch_id = self._next_batch()
        if self.is_created() or batch_id:
            # Use a new ID so the current snapshot stays readable until the new one is committed.
            batch_id += 1
            versioned = self.read().filter(
                present(*self.version) if self.version else lit(False)
            )
            self._changes.write(versioned.withColumn("_deleted", lit(False)), batch_id)
        self._snapshots.write(self._sorted(rows), batch_id)
        write_json(self.spark, metadata_path, fingerprint)

    def _outranking(self, changes: DataFrame, base: DataFrame) -> DataFrame:
        """Filter out stale changes whose key has a higher version in ``base``."""
        version = struct(*self.version)
        base_versions = base.filter(present(*self.version)).select(
            *self.keys, version.alias("_held")
        )
        joined = changes.join(base_versions, list(self.keys), "left")
        return joined.filter(isnull("_held") | (version >= col("_held"))).drop("_held")

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        delete: DataFrame | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Apply one batch atomically and return the upserted rows as written.

        Keys in ``delete`` are deleted unless ``rows`` replaces them. ``batch_id`` defaults to the
        next ID; streaming jobs pass their own so that a replay overwrites the earlier attempt.

        Versions are checked against the snapshot once at write time rather than on every read. The
        check reads only versioned snapshot rows that match the optional ``within`` predicate, which
        must be true for every key in the batch.
        """
        snapshot_ids, pending_ids = self._current()
        batch_id = self._next_batch() if batch_id is None else batch_id
        changes = rows.withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones = delete.select(
                *self.keys, *self.version, lit(True).alias("_deleted")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if snapshot_ids and self.version:
            base = self._snapshots.read(snapshot_ids)
            changes = self._outranking(
                changes, base if within is None else base.filter(within)
            )
        written_changes = self._changes.write(self._sorted(changes), batch_id)
        if len(pending_ids) + 1 >= self.compact_after:
            self.compact()
        return written_changes.filter(~col("_deleted")).drop("_deleted")

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table as of the latest committed batch, or just ``before`` a given batch ID.

        The snapshot is scanned once and anti-joined with the changed keys. This avoids a shuffle as
        long as the set of changed keys is small enough to broadcast.
        """
        snapshot_ids, pending_ids = self._current(before)
        base = self._snapshots.read(snapshot_ids).filter(present(*self.keys))
        if not pending_ids:
            return base
        keys = list(self.keys)
        changes = self._changes.read(pending_ids, numbered=True)
        changed_keys = changes.select(*keys)
        window = Window.partitionBy(*keys).orderBy(*map(desc, [*self.version, "batch"]))
        latest = (
            changes.withColumn("_place", rank().over(window))
            .filter((col("_place") == 1) & ~col("_deleted").eqNullSafe(True))
            .select(*self.schema.names)
        )
        return (
            latest.unionByName(base.join(changed_keys, keys, "left_anti"))
            if snapshot_ids
            else latest
        )

    def compact(self) -> None:
        """Merge the latest snapshot and the pending change batches into a new snapshot."""
        _, pending_ids = self._current()
        if pending_ids:
            rows = (
                self.read().orderBy(*self.sort_by, *self.keys)
                if self.sort_by
                else self.read()
            )
            self._snapshots.write(rows, pending_ids[-1] + 1)

    def superseded(self) -> list[str]:
        """Return the directories made obsolete by compaction.

        They are retained for in-flight readers; delete them according to your retention policy.
        """
        latest_snapshot_id = max(self._snapshots.batches(), default=0)
        return [
            table.folder(batch_id)
            for table in (self._snapshots, self._changes)
            for batch_id in table.batches()
            if batch_id < latest_snapshot_id
        ]
