"""Exact top-k cosine similarity search over a vector table of any size.

Vector tables have an integer ``id`` and a non-zero ``vector``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.batches import slices, to_matrix
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import create_local_table

MAX_BROADCAST_QUERIES = 4_096
CANDIDATES_PER_STEP = 2_048
CANDIDATES_PER_BLOCK = 2**16
COSINE_SCALE = 2**40

_MATCH_SCHEMA = "query_id bigint, neighbor_id bigint, cosine double"
_TIE_BITS = 22
_QUERIES_PER_BATCH = 256
_NO_MATCH = np.iinfo(np.int64).max


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of vectors to a matrix with L2-normalized rows."""
    matrix = to_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_top_k_matches(
    queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and cosines of each query's top ``k`` candidates, unordered. Inputs must be unit vectors.

    Cosines are quantized to 40 fractional bits so that equal vectors tie despite rounding error in the
    matrix product. Ties are broken by smaller id.
    """
    id_order = np.argsort(ids)
    sort_keys = np.rint((queries * -COSINE_SCALE) @ candidates[id_order].T).astype(
        np.int64
    )
    sort_keys <<= _TIE_BITS
    sort_keys += np.arange(len(ids))
    if len(ids) > k:
        sort_keys.partition(k, axis=1)
    top_keys = sort_keys[:, :k]
    return (
        ids[id_order][top_keys & (2**_TIE_BITS - 1)],
        -(top_keys >> _TIE_BITS) / COSINE_SCALE,
    )


class TopKMatcher:
    """Incremental ``find_top_k_matches`` where each query is compared with different subsets of the candidate ``ids``.

    A float32 pass prunes pairs that are clearly worse than a query's current top k. Exact cosines are needed only
    for the few remaining pairs in each subset.
    """

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self._queries = queries
        self._ids = np.sort(ids)
        self._ranks = np.argsort(np.argsort(ids))
        self._keys = np.full((len(queries), k), _NO_MATCH)

    def compare(
        self,
        query_indices: np.ndarray,
        candidate_indices: np.ndarray,
        candidates: np.ndarray,
    ) -> None:
        """Update the top k for ``query_indices`` using ``candidates``, the unit vectors of ``candidate_indices``."""
        k = self._keys.shape[1]
        candidates_f32 = candidates.T.astype(np.float32)
        tolerance = (candidates.shape[1] + 2) * 2.0**-22
        for batch_indices in (
            query_indices[start : start + _QUERIES_PER_BATCH]
            for start in range(0, len(query_indices), _QUERIES_PER_BATCH)
        ):
            queries = self._queries[batch_indices]
            current_keys = self._keys[batch_indices]
            approx_cosines = queries.astype(np.float32) @ candidates_f32
            thresholds = -(current_keys[:, -1] >> _TIE_BITS) / COSINE_SCALE
            if (
                len(candidate_indices) > k
                and (is_underfilled := current_keys[:, -1] == _NO_MATCH).any()
            ):
                thresholds[is_underfilled] = np.partition(
                    approx_cosines[is_underfilled], -k, axis=1
                )[:, -k]
            rows, columns = np.divmod(
                np.flatnonzero(
                    approx_cosines
                    >= (thresholds - tolerance).astype(np.float32)[:, None]
                ),
                len(candidate_indices),
            )
            if 32 * len(rows) > approx_cosines.size:
                cosines = (queries @ candidates.T)[rows, columns]
            else:
                cosines = np.einsum("nd,nd->n", queries[rows], candidates[columns])

            counts = np.bincount(rows, minlength=len(batch_indices))
            candidate_keys = np.full((len(batch_indices), counts.max()), _NO_MATCH)
            sort_keys = (
                np.rint(cosines * -COSINE_SCALE).astype(np.int64) << _TIE_BITS
            ) + self._ranks[candidate_indices[columns]]
            candidate_keys[
                rows, np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
            ] = sort_keys
            self._keys[batch_indices] = np.partition(
                np.hstack([current_keys, candidate_keys]), k - 1, axis=1
            )[:, :k]

    def lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-query offsets and the flattened match ids and cosines, unordered within each query."""
        is_match = self._keys != _NO_MATCH
        sort_keys = self._keys[is_match]
        offsets = np.append(0, np.cumsum(is_match.sum(axis=1))).astype(np.int32)
        return (
            offsets,
            self._ids[sort_keys & (2**_TIE_BITS - 1)],
            -(sort_keys >> _TIE_BITS) / COSINE_SCALE,
        )


def most_similar(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's ``k`` nearest neighbours, excluding itself, as ``query_id, rank, neighbor_id, cosine``.

    The queries are broadcast and each task emits only its local top matches per query. If the queries exceed the
    broadcast limit, both tables are partitioned into bounded-size blocks, and a task compares one block of each.
    """
    vectors = vectors.select("id", "vector")
    queries = queries.select("id", "vector")
    collected_queries = queries.limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    if collected_queries.num_rows > MAX_BROADCAST_QUERIES:
        return _rank_top_k(_search_in_blocks(vectors, snapshot(queries), k + 1), k)
    if collected_queries.num_rows == 0:
        return _rank_top_k(
            create_local_table(vectors.sparkSession, [], _MATCH_SCHEMA), k
        )
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(collected_queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _search_batch(broadcast_queries.value, batches, k + 1)

    return _rank_top_k(vectors.mapInArrow(search_partition, _MATCH_SCHEMA), k)


def _search_batch(
    queries: pa.Table, candidates: Iterable[pa.RecordBatch], keep: int
) -> pa.RecordBatch:
    query_ids = queries["id"].to_numpy()
    ids = np.empty((len(query_ids), 0), np.int64)
    cosines = np.empty((len(query_ids), 0))
    for batch in slices(candidates if len(query_ids) else (), CANDIDATES_PER_STEP):
        matches = find_top_k_matches(
            normalize_rows(queries["vector"]),
            normalize_rows(batch["vector"]),
            batch["id"].to_numpy(),
            keep,
        )
        ids = np.hstack([ids, matches[0]])
        cosines = np.hstack([cosines, matches[1]])
        order = np.lexsort((ids, -cosines))[:, :keep]
        ids = np.take_along_axis(ids, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, ids.shape[1]),
            "neighbor_id": ids.ravel(),
            "cosine": cosines.ravel(),
        }
    )


def _search_in_blocks(vectors: DataFrame, queries: DataFrame, keep: int) -> DataFrame:
    n_query_blocks = math.ceil(queries.count() / MAX_BROADCAST_QUERIES)
    n_vector_blocks = max(1, math.ceil(vectors.count() / CANDIDATES_PER_BLOCK))

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod(F.hash("id"), F.lit(n_blocks))

    def replicate_to_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def group_by_block_pair(df: DataFrame, query_block: Column, vector_block: Column):
        with_block_ids = df.select(query_block, vector_block, "id", "vector")
        return with_block_ids.toDF(
            "query_block", "vector_block", "id", "vector"
        ).groupBy("query_block", "vector_block")

    def search_block_pair(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_search_batch(query_block, vector_block.to_batches(), keep)]
        )

    grouped_queries = group_by_block_pair(
        queries, hash_to_block(n_query_blocks), replicate_to_blocks(n_vector_blocks)
    )
    grouped_vectors = group_by_block_pair(
        vectors, replicate_to_blocks(n_query_blocks), hash_to_block(n_vector_blocks)
    )
    return grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_block_pair, _MATCH_SCHEMA
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("cosine"), "neighbor_id")
    )
    non_self_matches = matches.filter(F.col("query_id") != F.col("neighbor_id"))
    return non_self_matches.select(
        "query_id", rank.alias("rank"), "neighbor_id", "cosine"
    ).filter(F.col("rank") <= k)
