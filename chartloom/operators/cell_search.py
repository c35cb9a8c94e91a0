"""Approximate cosine nearest neighbours for every vector in a table: inverted-file search, then graph refinement.

The vectors are clustered into cells, whose number grows with the table, and each vector is compared only with the
members of its nearest few cells. Rounds of ``neighbour_graph`` refinement then recover most missed neighbours. The
number of probes and rounds needed depends on the data, so both are calibrated against exact search on a sample.

Cells are searched in groups (districts), and a vector is shuffled to a district once, however many of its cells it
probes. A refinement round may shuffle it once per neighbour. When that costs far more, refinement is skipped and the
target recall is reached by probing alone.

After the table changes, the search can run incrementally from its previous result. Only vectors with an incomplete
neighbour list then probe cells, and refinement is limited to their neighbourhoods until it stalls.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_in_order
from chartloom.functions.randomness import random_bits
from chartloom.operators.cells import Cells, fit_cells, with_nearest_cells
from chartloom.operators.districts import search_districts
from chartloom.operators.neighbour_graph import (
    ShardedNodes,
    select_top_edges,
    measure_recall,
    refine_graph,
    estimate_replication_factor,
)
from chartloom.operators.neighbours import (
    CANDIDATES_PER_STEP,
    most_similar,
    normalize_rows,
)
from chartloom.operators.sampling import sample_at_most
from chartloom.operators.shaping import union_all
from chartloom.sources.scratch import snapshot

log = logging.getLogger(__name__)

# Limits on what a task holds in memory. A block gets fewer members if their vectors would exceed the element limit.
MEMBERS_PER_BLOCK = 2**19
ELEMENTS_PER_BLOCK = 2**25
VISITORS_PER_BLOCK = 2**14
MIN_RECALL = 0.94

_SAMPLE_SIZE = 512
_PROBE_GROWTH_FACTOR = 4
# The graph keeps this multiple of max(k, 10) neighbours per vector, as paths to further candidates.
_GRAPH_WIDTH = 3
# If a refinement round closes less than this fraction of the gap to the target recall, probe more cells instead.
_MIN_PROGRESS = 0.25
# Probing the cells of _MEMBERS_PER_PROBE members costs about as much as shuffling the vector _PROBE_COST times
# during refinement.
_MEMBERS_PER_PROBE = 0.8 * 2**17
_PROBE_COST = 4
# A search without refinement targets this fraction of the allowed misses, so stored lists tolerate some table changes.
_TARGET_MISS_RATIO = 2 / 3


class SearchStep(NamedTuple):
    """A search step's kind (``cells`` or ``refinement``), the probe count so far, and the resulting sample recall."""

    kind: str
    n_probes: int
    recall: float


def approximate_neighbours(
    vectors: DataFrame,
    k: int = 10,
    max_cosine_loss: float = 0.02,
    seed: int = 0,
    min_recall: float = MIN_RECALL,
    after_step: Callable[[SearchStep], None] | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per row, with exact cosines: ``query_id, rank, neighbor_id, cosine``.

    The initial search targets a mean cosine no more than ``max_cosine_loss`` below that of the exact neighbours. The
    result is then improved until recall on a sample of at most 512 vectors reaches ``min_recall``. Self-matches are
    excluded. Duplicate vectors are queried once, and only as many as can appear in a result are kept as candidates.

    ``earlier`` is the stored ``neighbour_lists`` of the table before vectors were added, changed or removed. If given,
    the recall target applies to two samples: one of the re-queried vectors and one of the rest.
    """
    hashed = vectors.select(
        "id",
        "vector",
        F.struct(*(random_bits(n, "vector") for n in (0, 1))).alias("content"),
    )
    copy_no = F.row_number().over(Window.partitionBy("content").orderBy("id"))
    members = snapshot(
        hashed.withColumn("copy_no", copy_no).filter(F.col("copy_no") <= k + 1)
    )
    n_members = members.count()
    if n_members <= k + 1:
        return most_similar(members, vectors, k)

    distinct_vectors = members.filter(F.col("copy_no") == 1)
    query_groups, refine = [distinct_vectors], refine_graph
    if earlier is not None:
        reusable_edges, stale_ids = _find_reusable_edges(earlier, members, k)
        query_groups = [
            distinct_vectors.join(stale_ids, "id", how)
            for how in ("left_semi", "left_anti")
        ]
        refine = partial(refine_graph, around=stale_ids)
    samples = [
        snapshot(
            sample_at_most(df.select("id", "vector"), ["id"], _SAMPLE_SIZE, seed + 1)
        )
        for df in query_groups
    ]
    sample = union_all(samples)
    exact = snapshot(most_similar(members, sample, 10 * k))
    ground_truths = (
        [exact]
        if earlier is None
        else [_filter_to_queries(exact, df) for df in samples if not df.isEmpty()]
    )
    cells = fit_cells(
        members, n_members / min(4 * math.sqrt(n_members), CANDIDATES_PER_STEP), seed
    )
    target_recall = 1 - _TARGET_MISS_RATIO * (1 - min_recall)
    n_probes, probes_for_recall = _estimate_probe_counts(
        members, cells, sample, exact, k, max_cosine_loss, target_recall
    )
    width = min(_GRAPH_WIDTH * max(k, 10), n_members)
    steps = []
    n_district_probes = min(
        probes_for_recall, math.ceil(n_members / _MEMBERS_PER_PROBE)
    )
    skip_refinement = _PROBE_COST * n_district_probes < estimate_replication_factor(
        n_members, width
    )
    if skip_refinement:
        n_probes = max(n_probes, probes_for_recall)
    # Extra matches are needed only as paths for refinement, or to update the lists of vectors that were not queried.
    search_all = partial(
        _search_with_adaptive_probes,
        members,
        cells,
        width=width,
        keep=k + 1 if skip_refinement else width,
    )

    def snapshot_and_evaluate(kind: str, edges: DataFrame) -> DataFrame:
        stored_edges = snapshot(edges)
        steps.append(
            SearchStep(
                kind,
                n_probes,
                min(measure_recall(stored_edges, truth, k) for truth in ground_truths),
            )
        )
        log.info("%d vectors in %d cells: %s", n_members, cells.n_cells, steps[-1])
        if after_step:
            after_step(steps[-1])
        return stored_edges

    if earlier is None:
        edges = search_all(n_probes)
    else:
        edges = _search_with_adaptive_probes(
            members, cells, n_probes, width, width, stale_ids
        )
        reverse_edges = edges.select("neighbor_id", "id", "cosine").toDF(
            "id", "neighbor_id", "cosine"
        )
        edges = select_top_edges(
            union_all([reusable_edges, edges, reverse_edges]), width
        )
    graph = snapshot_and_evaluate("cells", edges)
    nodes = None
    has_unqueried_vectors = skip_refinement and earlier is not None
    while steps[-1].recall < min_recall and (
        n_probes < cells.n_cells or has_unqueried_vectors
    ):
        has_stalled = steps[-1].kind == "refinement" and _has_stalled(
            steps[-2].recall, steps[-1].recall, min_recall
        )
        if skip_refinement or has_stalled:
            n_probes, refine, has_unqueried_vectors = (
                min(2 * n_probes, cells.n_cells),
                refine_graph,
                False,
            )
            expanded_edges = graph.unionByName(search_all(n_probes))
            graph = snapshot_and_evaluate(
                "cells", select_top_edges(expanded_edges, width)
            )
        else:
            nodes = nodes or ShardedNodes.of(
                snapshot(with_nearest_cells(members, cells, 1)), "cells"
            )
            graph = snapshot_and_evaluate("refinement", refine(nodes, graph, width))

    sorted_neighbours = collect_in_order(
        F.struct("neighbor_id", "cosine"), -F.col("cosine")
    )
    top_matches = graph.groupBy("id").agg(
        F.slice(sorted_neighbours, 1, k + 1).alias("best")
    )
    matches_by_hash = distinct_vectors.join(top_matches, "id").select("content", "best")
    neighbours = F.slice(
        F.filter("best", lambda match: match["neighbor_id"] != F.col("id")), 1, k
    )
    matches = hashed.join(matches_by_hash, "content").select(
        "id", F.posexplode(neighbours).alias("place", "match")
    )
    return matches.select(
        F.col("id").alias("query_id"), (F.col("place") + 1).alias("rank"), "match.*"
    )


def neighbour_lists(vectors: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each ``id`` and ``vector`` with its ``neighbours`` from a search result, nearest first."""
    sorted_neighbours = collect_in_order(
        F.struct("neighbor_id", "cosine"), "rank"
    ).alias("neighbours")
    lists = matches.groupBy(F.col("query_id").alias("id")).agg(sorted_neighbours)
    return vectors.select("id", "vector").join(lists, "id", "left")


def _find_reusable_edges(
    earlier: DataFrame, members: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the previous edges between unchanged members, and the ids that must be queried again.

    An id is queried again if it or any of its duplicates has an incomplete neighbour list. As in a full search, each
    vector has a self-edge so that its duplicates can find it.
    """
    unchanged = snapshot(
        earlier.join(members, ["id", "vector"], "left_semi").select("id", "neighbours")
    )
    edges = unchanged.select("id", F.inline("neighbours"))
    valid_edges = edges.join(
        unchanged.select(F.col("id").alias("neighbor_id")), "neighbor_id", "left_semi"
    )
    reusable_edges = snapshot(
        unchanged.selectExpr("id", "id AS neighbor_id", "1D AS cosine").unionByName(
            valid_edges
        )
    )
    incomplete = members.join(
        reusable_edges.groupBy("id").count().filter(F.col("count") > k),
        "id",
        "left_anti",
    )
    return reusable_edges, snapshot(
        members.join(incomplete.select("content"), "content", "left_semi").select("id")
    )


def _filter_to_queries(exact: DataFrame, queries: DataFrame) -> DataFrame:
    return exact.join(
        queries.select(F.col("id").alias("query_id")), "query_id", "left_semi"
    )


def _has_stalled(before: float, after: float, target: float) -> bool:
    return after - before < _MIN_PROGRESS * (target - before)


def _estimate_probe_counts(
    members: DataFrame,
    cells: Cells,
    sample: DataFrame,
    exact: DataFrame,
    k: int,
    max_cosine_loss: float,
    recall: float,
) -> tuple[int, int]:
    """Estimate from a sample the minimum probe counts to stay within ``max_cosine_loss`` and to reach ``recall``."""
    neighbours = exact.join(
        members.select(F.col("id").alias("neighbor_id"), "vector"), "neighbor_id"
    )
    assigned = (
        with_nearest_cells(neighbours, cells, 1)
        .withColumn("cell", F.col("cells")[0])
        .drop("vector", "cells")
    )
    matches = assigned.toArrow().sort_by(
        [("query_id", "ascending"), ("rank", "ascending")]
    )
    queries = normalize_rows(sample.toArrow().sort_by("id")["vector"])
    cosines, cell_ids = (
        matches[name].to_numpy().reshape(len(queries), -1)
        for name in ("cosine", "cell")
    )

    # A match from outside the exact list is scored as clearly worse than the list's last entry.
    fallback_cosines = cosines[:, -1:] - (cosines[:, :1] - cosines[:, -1:])
    n_probes, probes_for_loss, probes_for_recall = 2, cells.n_cells, cells.n_cells
    while n_probes < max(probes_for_loss, probes_for_recall):
        is_probed = np.array(
            [np.isin(*pair) for pair in zip(cell_ids, cells.nearest(queries, n_probes))]
        )
        approx_cosines = -np.sort(
            -np.where(is_probed, cosines, fallback_cosines), axis=1
        )
        if (cosines[:, :k] - approx_cosines[:, :k]).mean() <= max_cosine_loss:
            probes_for_loss = min(probes_for_loss, n_probes)
        if (
            np.minimum(
                (is_probed & (cosines >= cosines[:, k - 1, None])).sum(axis=1), k
            ).mean()
            >= recall * k
        ):
            probes_for_recall = min(probes_for_recall, n_probes)
        n_probes += 1 + n_probes // 8
    return probes_for_loss, probes_for_recall


def _search_with_adaptive_probes(
    members: DataFrame,
    cells: Cells,
    n_probes: int,
    width: int,
    keep: int,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return edges to the top ``keep`` matches of each distinct vector, querying just the ids in ``only`` if given.

    Queries that scan fewer than ``width`` candidates are retried with more probes.
    """
    assigned = snapshot(with_nearest_cells(members, cells, n_probes))
    queries = assigned.filter(F.col("copy_no") == 1)
    edge_dfs = []
    if only is not None:
        queries = snapshot(queries.join(only, "id", "left_semi"))
    while True:
        results = snapshot(
            queries.select("id").join(
                _search_cells(assigned, queries, keep), "id", "left"
            )
        )
        is_complete = (F.zeroifnull("n_met") >= width) | F.lit(
            n_probes == cells.n_cells
        )
        edge_dfs.append(
            results.filter(is_complete).select(
                "id", F.inline("best").alias("remoteness", "neighbor_id")
            )
        )
        if results.filter(~is_complete).isEmpty():
            return union_all(edge_dfs).select(
                "id", "neighbor_id", (0 - F.col("remoteness")).alias("cosine")
            )
        n_probes = min(_PROBE_GROWTH_FACTOR * n_probes, cells.n_cells)
        queries = snapshot(
            with_nearest_cells(
                members.join(results.filter(~is_complete), "id", "left_semi"),
                cells,
                n_probes,
            )
        )


def _search_cells(members: DataFrame, queries: DataFrame, keep: int) -> DataFrame:
    """Return, per query ``id``, the ``best`` matches among the ``n_met`` candidates in its probed cells."""
    n_dims = len(members.first()["vector"])
    block_capacity = min(MEMBERS_PER_BLOCK, ELEMENTS_PER_BLOCK // n_dims)
    block_matches = search_districts(
        members, queries, n_dims, keep, block_capacity, VISITORS_PER_BLOCK
    )
    merged = F.sort_array(F.flatten(F.collect_list(F.arrays_zip("remoteness", "id"))))
    results = block_matches.groupBy("query").agg(
        F.slice(merged, 1, keep).alias("best"), F.sum("n_met").alias("n_met")
    )
    return results.withColumnRenamed("query", "id")
