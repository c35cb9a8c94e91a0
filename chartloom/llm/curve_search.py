"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

A range-partitioned sort on Hilbert keys assigns each distinct vector a position on each of several curves.
A query is compared with the vectors within a window of its own positions, and the candidates from all curves are
merged and ranked by exact distance. The window is the smallest that reaches the target recall against a brute-force
search on a sample of the queries. It is small for clustered vectors, and proportional to the table size for pure noise.

Searching a curve shuffles every vector, so each pass searches only a few curves and carries only the running top-k
candidates forward to the next pass.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from chartloom.functions.arrays import collect_in_order
from chartloom.functions.numeric import int_div
from chartloom.functions.vectors import all_finite, is_nonzero
from chartloom.llm.distribution import ManagedBroadcast
from chartloom.llm.hilbert import sample_curves
from chartloom.llm.texts import RaggedArray, from_utf8
from chartloom.operators.batches import Columns, map_batches, slices, to_matrix
from chartloom.operators.ordering import number_rows
from chartloom.operators.sampling import sample_at_most
from chartloom.sources.scratch import (
    freeing_snapshots,
    passing_snapshots,
    prompt_shuffle_cleanup,
    snapshot,
)
from chartloom.sources.tables import create_local_table

log = logging.getLogger(__name__)

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

# Each cogroup holds the vectors from one block of curve positions and the queries from one segment.
_BLOCK = 2**12
_STRETCH_QUERIES = 2**15
_QUERIES_PER_STEP = 256
# Queries within this many positions are batched together, however small the window is.
_MIN_STEP_POSITIONS = 512
_ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    column: str = "embedding",
    n_curves: int = 16,
    recall: float = 0.95,
    window: int | None = None,
    sample_size: int = 256,
    seed: int = 0,
    curves_per_pass: int = 2,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding the one with the query's own key.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double precision.
    Ties go to the smaller key. Samples of at most ``sample_size`` rows are used to scale the curves and, if ``window``
    (the number of positions to search on each side) is not set, to tune it to ``recall``. All rows are indexed.
    ``curves_per_pass`` sets how many copies of the vectors are shuffled at a time and does not affect the result.

    A row is skipped if its key is null, or if its vector is null, empty, zero, contains a null or non-finite value,
    or does not have the most common dimension. Rows with the same key are deduplicated, keeping the smallest distance.
    Other columns are ignored. The result is empty if there are no queries or no vectors.
    """
    if min(k, n_curves, curves_per_pass) < 1:
        raise ValueError("k, n_curves and curves_per_pass must be positive")
    spark = vectors.sparkSession
    vectors, queries = _select_valid_vectors(
        vectors, key, column
    ), _select_valid_vectors(queries, key, column)
    modal_dim = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if modal_dim is None:
        return create_local_table(spark, [], NEIGHBOURS_SCHEMA)
    vectors, queries = (
        df.filter(F.size("vector") == modal_dim["size"]) for df in (vectors, queries)
    )

    # Search for k + 1 neighbours because a query may match itself.
    with passing_snapshots(spark) as temp_snapshot, prompt_shuffle_cleanup(spark):
        with freeing_snapshots(spark):
            index = temp_snapshot(
                _with_curve_positions(
                    _deduplicate_points(vectors, queries, k + 1),
                    n_curves,
                    sample_size,
                    seed,
                )
            )
        if window is None:
            window = _fit_window(index, k + 1, recall, sample_size, seed)
        n_positions, top_k = index.count(), None
        segment_length = _max_segment_length(index, n_positions)
        for first_curve in range(0, n_curves, curves_per_pass):
            index_slice = index.withColumn(
                "places", F.slice("places", first_curve + 1, curves_per_pass)
            )
            matches = _search(index_slice, n_positions, window, segment_length, k + 1)
            top_k = temp_snapshot(
                _nearest(
                    matches if top_k is None else matches.unionByName(top_k),
                    "point",
                    k + 1,
                ).drop("rank")
            )
        neighbours = snapshot(top_k)

    pairs = (
        queries.select(F.col("id").alias("query_id"), "point")
        .join(neighbours, "point")
        .filter("id != query_id")
    )
    deduplicated = pairs.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    return _nearest(deduplicated, "query_id", k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def _select_valid_vectors(df: DataFrame, key: str, column: str) -> DataFrame:
    """Select ``id``, ``vector`` and ``point`` (the vector's digest) from valid rows. Floats are not upcast."""
    vector_type = (
        "array<float>"
        if df.schema[column].dataType.elementType == FloatType()
        else "array<double>"
    )
    rows = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(column).cast(vector_type).alias("vector"),
    )
    rows = rows.filter(
        F.col("id").isNotNull() & all_finite("vector") & is_nonzero("vector")
    )
    return rows.withColumn("point", F.unhex(F.md5(F.col("vector").cast("string"))))


def _deduplicate_points(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct vector, with the top ``k`` ``ids`` in tie-break order. ``asked`` flags queries."""
    id_rank = F.dense_rank().over(Window.partitionBy("point").orderBy("id"))
    top_ranked = (
        vectors.withColumn("turn", id_rank).filter(F.col("turn") <= k).drop("turn")
    )
    return (
        top_ranked.unionByName(queries.drop("id"), allowMissingColumns=True)
        .groupBy("point")
        .agg(
            F.any_value("vector").alias("vector"),
            F.collect_set("id").alias("ids"),
            F.bool_or(F.col("id").isNull()).alias("asked"),
        )
    )


def _with_curve_positions(
    points: DataFrame, n_curves: int, sample_size: int, seed: int
) -> DataFrame:
    """Add ``places``, each point's 0-based position on each curve."""
    # The sort carries a compact surrogate key instead of the digest. Snapshot it first so task retries cannot change it.
    points = snapshot(points.withColumn("number", F.monotonically_increasing_id()))
    sample = sample_at_most(
        points.select("point", "vector"), ["point"], sample_size, seed
    ).toArrow()
    curves = ManagedBroadcast(
        points.sparkSession, sample_curves(to_matrix(sample["vector"]), n_curves, seed)
    )

    def compute_sort_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
        vectors = to_matrix(batch["vector"])
        for curve_id, curve in enumerate(curves.value):
            key_bytes = curve.keys(vectors)
            bounds = np.arange(len(key_bytes) + 1) * key_bytes.shape[1]
            yield {
                "curve": np.full(len(key_bytes), curve_id),
                "key": from_utf8(RaggedArray(key_bytes.ravel(), bounds)),
            }

    keyed_points = points.select("number", F.hash("point").alias("tie"), "vector")
    entries = map_batches(
        keyed_points, ["vector"], compute_sort_keys, "curve int, key binary", _BLOCK
    )
    ordered, n_entries = number_rows(entries, ["curve", "key", "tie"])
    with_position = ordered.withColumn(
        "place", F.col("position") % (n_entries // n_curves)
    )
    positions = snapshot(
        with_position.groupBy("number").agg(
            collect_in_order("place", "curve").alias("places")
        )
    )
    return points.join(positions, "number").drop("number")


def _fit_window(
    index: DataFrame, k: int, recall: float, sample_size: int, seed: int
) -> int:
    """Estimate the window needed to reach ``recall``, using brute-force ground truth for a sample of the queries."""
    queries = (
        sample_at_most(index.filter("asked"), ["point"], sample_size, seed)
        .select("vector", "places")
        .toArrow()
    )
    if not queries.num_rows:
        return k
    sample = ManagedBroadcast(
        index.sparkSession, (to_matrix(queries["vector"]), to_matrix(queries["places"]))
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_vectors, query_positions = sample.value
        for batch in slices(batches, _BLOCK):
            for query_idx, row_idx, score in _closest(
                query_vectors, to_matrix(batch["vector"]), k
            ):
                gap = np.abs(
                    query_positions[query_idx] - to_matrix(batch["places"])[row_idx]
                ).min(axis=1)
                yield pa.record_batch(
                    {
                        "query": query_idx,
                        "ids": batch["ids"].take(row_idx),
                        "score": score,
                        "gap": gap,
                    }
                )

    matches = index.mapInArrow(
        search_brute_force, "query bigint, ids array<bigint>, score double, gap double"
    )
    ground_truth = _nearest(matches.withColumn("id", F.explode("ids")), "query", k)
    # Exclude self-matches: they are always found and would inflate the recall estimate.
    gaps = ground_truth.filter("gap > 0").select("gap").toArrow()["gap"].to_numpy()
    if not len(gaps):
        return k
    window = max(k, int(np.quantile(gaps, recall, method="higher")))
    log.info(
        "a window of %d places finds %.3f of the sampled queries' neighbours",
        window,
        np.mean(gaps <= window),
    )
    return window


def _max_segment_length(index: DataFrame, n_positions: int) -> int:
    """Return the largest segment length for which no segment on any curve exceeds the per-cogroup query limit.

    A vector is replicated to every segment within its window, so long segments shuffle less when queries are sparse.
    """
    queries = index.filter("asked").select(
        F.posexplode("places").alias("curve", "place")
    )
    base_counts = queries.groupBy(
        "curve", (F.col("place") - F.col("place") % _STRETCH_QUERIES).alias("start")
    ).count()
    lengths = [
        _STRETCH_QUERIES << shift
        for shift in range((n_positions // _STRETCH_QUERIES).bit_length() + 1)
    ]
    by_length = base_counts.withColumn(
        "length", F.explode(F.lit(lengths).cast("array<bigint>"))
    )
    query_counts = by_length.groupBy("length", "curve", F.expr("start div length")).agg(
        F.sum("count").alias("queries")
    )
    min_oversized_length = (
        query_counts.filter(F.col("queries") > _STRETCH_QUERIES)
        .agg(F.min("length"))
        .first()[0]
    )
    return min_oversized_length // 2 if min_oversized_length else lengths[-1]


def _search(
    index: DataFrame, n_positions: int, window: int, segment_length: int, k: int
) -> DataFrame:
    """Return the ``id`` and ``score`` of each query ``point``'s nearest candidates in each block of its windows."""
    entries = index.select(
        "point",
        "vector",
        "ids",
        "asked",
        F.posexplode("places").alias("curve", "place"),
    )
    position = F.col("place")
    last_position = F.lit(n_positions - 1)

    def explode_buckets(bucket_size: int) -> Column:
        first = F.greatest(position - window, F.lit(0))
        last = F.least(position + window, last_position)
        return F.explode(
            F.sequence(int_div(first, bucket_size), int_div(last, bucket_size))
        )

    def group_by_bucket(rows: DataFrame, segment: Column, block: Column, id_col: str):
        bucketed = rows.select(
            "curve",
            segment.alias("stretch"),
            block.alias("block"),
            "place",
            "vector",
            id_col,
        )
        return bucketed.toDF(*bucketed.columns).groupBy("curve", "stretch", "block")

    def search_block(segment: pa.Table, block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"point": pa.binary(), "ids": pa.list_(pa.int64()), "score": pa.float64()}
        )
        if not segment.num_rows or not block.num_rows:
            return schema.empty_table()
        segment, block = segment.sort_by("place"), block.sort_by("place")
        window_filter = segment["place"].to_numpy(), block["place"].to_numpy(), window
        match_tables = (
            pa.table(
                [segment["point"].take(query_idx), block["ids"].take(row_idx), score],
                schema=schema,
            )
            for query_idx, row_idx, score in _closest(
                to_matrix(segment["vector"]),
                to_matrix(block["vector"]),
                k,
                window_filter,
            )
        )
        return pa.concat_tables([schema.empty_table(), *match_tables])

    queries = group_by_bucket(
        entries.filter("asked"),
        int_div(position, segment_length),
        explode_buckets(_BLOCK),
        "point",
    )
    candidates = group_by_bucket(
        entries.filter(F.size("ids") > 0),
        explode_buckets(segment_length),
        int_div(position, _BLOCK),
        "ids",
    )
    matches = queries.cogroup(candidates).applyInArrow(
        search_block, "point binary, ids array<bigint>, score double"
    )
    return matches.select("point", F.explode("ids").alias("id"), "score")


def _closest(
    queries: np.ndarray,
    rows: np.ndarray,
    k: int,
    window_filter: tuple[np.ndarray, np.ndarray, int] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indexes, row indexes and exact distances for each query's ``k`` nearest rows and possible ties.

    Candidates are selected with a matrix product, allowing a margin for rounding error. ``window_filter`` holds the
    ascending curve positions of the queries and of the rows, and the maximum difference allowed between them.
    """
    row_sq_norms = np.square(rows).sum(axis=1)
    query_pos, row_pos, window = window_filter or (
        np.zeros(len(queries), np.int64),
        np.zeros(len(rows), np.int64),
        0,
    )
    for query_slice, row_slice in _steps(query_pos, row_pos, window):
        sq_norms = np.add.outer(
            np.square(queries[query_slice]).sum(axis=1), row_sq_norms[row_slice]
        )
        sq_distances = sq_norms - 2 * queries[query_slice] @ rows[row_slice].T
        margin = _ROUNDING_TOLERANCE * sq_norms
        in_window = (
            window_filter is None
            or np.abs(np.subtract.outer(query_pos[query_slice], row_pos[row_slice]))
            <= window
        )
        kth = min(k, row_slice.stop - row_slice.start) - 1
        threshold = np.partition(
            np.where(in_window, sq_distances + margin, np.inf), kth, axis=1
        )[:, [kth]]
        query_idx, row_idx = np.nonzero(
            in_window & ~(sq_distances - margin > threshold)
        )
        query_idx = query_idx + query_slice.start
        row_idx = row_idx + row_slice.start
        yield query_idx, row_idx, np.sqrt(
            np.square(queries[query_idx] - rows[row_idx]).sum(axis=1)
        )


def _steps(
    query_pos: np.ndarray, row_pos: np.ndarray, window: int
) -> Iterator[tuple[slice, slice]]:
    """Yield slices for each batch of nearby queries and the rows in their windows, skipping batches with no rows."""
    start = 0
    while start < len(query_pos):
        nearby_stop = np.searchsorted(
            query_pos, query_pos[start] + max(window, _MIN_STEP_POSITIONS), "right"
        )
        stop = min(start + _QUERIES_PER_STEP, nearby_stop)
        row_start, row_stop = np.searchsorted(
            row_pos, [query_pos[start] - window, query_pos[stop - 1] + window + 1]
        )
        if row_start < row_stop:
            yield slice(start, stop), slice(row_start, row_stop)
        start = stop


def _nearest(matches: DataFrame, by: str, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches for each value of ``by``, with their ``rank``."""
    rank = F.dense_rank().over(Window.partitionBy(by).orderBy("score", "id"))
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()
