"""Approximate nearest neighbour search using multi-index hashing, reranked by Euclidean distance.

An index is a persisted table of vectors and their binary codes, with a trained quantiser and a
calibrated Hamming radius. A search hash-partitions the rows into shards by id, so duplicate vectors
don't cause skew, and splits the queries into blocks. Each task probes one shard's substring tables
for one query block, and only each shard's top-k results within the radius are shuffled.
"""

import logging
import math
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from footcast.llm.arrays import flatten_lists
from footcast.llm.hamming import (
    CODE_BITS,
    BinaryQuantiser,
    MultiIndexHash,
    fit_quantiser,
)
from footcast.llm.tasks import store, with_kernel_columns
from footcast.sources.storage import (
    MissingOutputError,
    join_path,
    read_json,
    create_scratch_folder,
    write_json,
)

_log = logging.getLogger(__name__)
_ROWS, _METADATA = "rows.parquet", "index.json"
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "hamming": pa.int32(),
    }
)


@dataclass(frozen=True)
class SearchSettings:
    """Neighbour count, target recall and per-task size limits for a vector search.

    The quantiser is trained on ``sample_rows`` rows. The Hamming radius is the smallest that reaches
    ``target_recall`` for ``probe_rows`` sampled rows, measured against their exact neighbours in the
    full table.
    """

    neighbours: int = 10
    target_recall: float = 0.97
    sample_rows: int = 8192
    probe_rows: int = 128
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 42


DEFAULT_SEARCH_SETTINGS = SearchSettings()


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose components are all finite."""
    vector = col("embedding").cast("array<double>")
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = array_contains(vector, float("inf")).isNotNull()
    return df.filter(
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    ).select(col("vec_id").cast("long"), "embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def _sample_vectors(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    return df.orderBy(xxhash64("vec_id", lit(seed)), "embedding").limit(sample_size)


def _encode_vectors(df: DataFrame, quantiser: BinaryQuantiser) -> DataFrame:
    """Keep valid vectors of the quantiser's dimension, deduplicate by id and add their ``code``."""
    valid_vectors = _filter_valid_vectors(df).filter(
        F.size("embedding") == len(quantiser.centre)
    )
    return with_kernel_columns(
        valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
        col("embedding"),
        lambda vectors: {"code": quantiser.encode(_to_matrix(vectors)).view(np.int64)},
        "code long",
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = table["code"].to_numpy().view(np.uint64)
    return table["vec_id"].to_numpy(), _to_matrix(table["embedding"]), codes


def _search_query_block(
    shard: pa.Table, queries: pa.Table, radii: list[int], k: int
) -> pa.Table:
    """Find each query's top ``k`` in one shard, trying ``radii`` until one has enough candidates."""
    if not shard.num_rows or not queries.num_rows:
        return _RESULT_SCHEMA.empty_table()
    ids, vectors, codes = _to_numpy_arrays(shard)
    index, results = MultiIndexHash(codes), []
    for query_id, query_vector, query_code in zip(*_to_numpy_arrays(queries)):
        for radius in radii:
            candidates = (
                index.within(query_code, radius)
                if radius < CODE_BITS
                else np.arange(len(ids))
            )
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates) >= k:
                break
        diffs = vectors[candidates]
        diffs -= query_vector
        distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        if len(candidates) > k:
            nearest_mask = distances <= np.partition(distances, k - 1)[k - 1]
            candidates = candidates[nearest_mask]
            distances = distances[nearest_mask]
        top_k = np.lexsort((ids[candidates], distances))[:k]
        hamming_distances = np.bitwise_count(codes[candidates[top_k]] ^ query_code)
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                distances[top_k],
                hamming_distances,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class VectorIndex:
    """A persisted index of ``size`` vectors, returned by ``build_index`` or ``load_index``."""

    rows: DataFrame
    size: int
    coder: BinaryQuantiser
    radius: int
    settings: SearchSettings

    def _nearest(
        self, queries: DataFrame, num_queries: int, radii: list[int]
    ) -> DataFrame:
        k = self.settings.neighbours
        num_shards = max(1, math.ceil(self.size / self.settings.shard_rows))
        num_blocks = max(1, math.ceil(num_queries / self.settings.block_queries))

        def hash_partition(num_partitions: int) -> Column:
            return pmod(F.hash("vec_id"), lit(num_partitions))

        def replicate(num_partitions: int) -> Column:
            return explode(sequence(lit(0), lit(num_partitions - 1)))

        def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
            # Re-alias the columns to avoid ambiguous references when both sides come from one table.
            columns = [
                col(col_name).alias(col_name)
                for col_name in ("vec_id", "embedding", "code")
            ]
            keyed_df = df.select(shard.alias("shard"), block.alias("block"), *columns)
            return keyed_df.groupBy("shard", "block")

        shard_results = (
            group_by_shard_and_block(
                self.rows, hash_partition(num_shards), replicate(num_blocks)
            )
            .cogroup(
                group_by_shard_and_block(
                    queries, replicate(num_shards), hash_partition(num_blocks)
                )
            )
            .applyInArrow(
                lambda shard, block: _search_query_block(shard, block, radii, k),
                "query_id long, vec_id long, score double, hamming int",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "hamming"
        )
        return ranked.filter(col("rank") <= k)

    def calibrated(self) -> "VectorIndex":
        """Return a copy with the smallest radius that meets the target recall against brute force."""
        settings = self.settings
        probes = _sample_vectors(self.rows, settings.probe_rows, settings.seed + 1)
        ground_truth = self._nearest(probes, settings.probe_rows, [CODE_BITS]).toArrow()
        if not ground_truth.num_rows:
            return replace(self, radius=CODE_BITS)
        hamming_distances = ground_truth["hamming"].to_numpy()
        radius = int(
            np.quantile(hamming_distances, settings.target_recall, method="higher")
        )
        _log.info(
            "Hamming radius %d has a recall of %.3f",
            radius,
            np.mean(hamming_distances <= radius),
        )
        return replace(self, radius=radius)

    def search(self, queries: DataFrame, radius: int | None = None) -> DataFrame:
        """Find each query's nearest neighbours among the rows within Hamming distance ``radius``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id``, the Euclidean distance ``score`` and
        the Hamming distance ``hamming``. Ties go to the smaller id, and a row with the query's own
        id is excluded. Queries are validated and deduplicated as in ``build_index``. ``radius``
        defaults to the index's radius. Only queries with too few results across all shards are
        retried, with increasing radii.
        """
        queries = store(_encode_vectors(queries, self.coder))
        radius = self.radius if radius is None else radius
        results = store(self._nearest(queries, queries.count(), [radius]))
        completed_ids = results.filter(col("rank") == self.settings.neighbours).select(
            "query_id"
        )
        retry_queries = queries.join(
            completed_ids.toDF("vec_id"), "vec_id", "left_anti"
        )
        if not (num_retry_queries := retry_queries.count()):
            return results
        retry_results = self._nearest(
            retry_queries,
            num_retry_queries,
            [*range(radius + 2, CODE_BITS, 2), CODE_BITS],
        )
        return results.join(completed_ids, "query_id", "left_semi").unionByName(
            retry_results
        )

    def recall(self, queries: DataFrame, results: DataFrame) -> float:
        """Return the fraction of the queries' exact (brute-force) neighbours found in ``results``."""
        queries = _encode_vectors(queries, self.coder)
        join_keys = ["query_id", "vec_id"]
        ground_truth = self._nearest(queries, queries.count(), [CODE_BITS])
        hits = ground_truth.join(
            results.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
        )
        return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _train_quantiser(vectors: DataFrame, settings: SearchSettings) -> BinaryQuantiser:
    """Fit a quantiser on a bounded sample of the valid vectors with the most common dimension."""
    valid_vectors = _filter_valid_vectors(vectors)
    dim = F.size("embedding").alias("length")
    most_common = (
        valid_vectors.groupBy(dim).count().orderBy(desc("count"), "length").first()
    )
    if most_common is None:
        return fit_quantiser(np.ones((1, 1)), settings.seed)
    sample = _sample_vectors(
        valid_vectors.filter(dim == most_common.length),
        settings.sample_rows,
        settings.seed,
    )
    return fit_quantiser(_to_matrix(sample.toArrow()["embedding"]), settings.seed)


def build_index(
    vectors: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
    path: str | None = None,
) -> VectorIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns. Other columns are ignored.

    The index is saved to ``path``, which must not already contain one, or to a scratch directory by
    default. Rows are dropped if their id is null, or if their vector is null, is all zeros, has a
    null or non-finite component, or doesn't have the most common dimension. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. An empty index returns no results.
    """
    spark = vectors.sparkSession
    path = path or create_scratch_folder(spark)
    quantiser = _train_quantiser(vectors, settings)
    encoded = _encode_vectors(vectors, quantiser)
    encoded.write.mode("errorifexists").parquet(join_path(path, _ROWS))
    rows = spark.read.schema(encoded.schema).parquet(join_path(path, _ROWS))
    index = VectorIndex(rows, rows.count(), quantiser, CODE_BITS, settings).calibrated()
    metadata = {
        "size": index.size,
        "radius": index.radius,
        "settings": asdict(settings),
        "coder": {name: values.tolist() for name, values in asdict(quantiser).items()},
    }
    write_json(spark, join_path(path, _METADATA), metadata)
    return index


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load a saved index. Raises ``MissingOutputError`` if the build didn't complete."""
    metadata = read_json(spark, join_path(path, _METADATA))
    if not metadata:
        raise MissingOutputError(f"there is no finished vector index at {path}")
    return VectorIndex(
        spark.read.parquet(join_path(path, _ROWS)),
        metadata["size"],
        BinaryQuantiser(
            **{name: np.array(values) for name, values in metadata["coder"].items()}
        ),
        metadata["radius"],
        SearchSettings(**metadata["settings"]),
    )
