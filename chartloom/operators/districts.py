"""Compare query vectors with the candidates in the cells they probe, with little replication in the shuffle.

Cells are partitioned into districts. Each task holds one bounded shard of a district's candidates in memory and streams
one shard of its queries against them. Query shards exist only to keep the cores busy, so their number does not grow
with the table. Vectors are shuffled in packed chunks, each vector with a bitmask over the district's cells.

Both inputs must be materialized and have ``id``, ``vector`` and ``cells`` columns, with the vector's own cell first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.randomness import random_bits
from chartloom.operators.batches import slices, sum_over_partitions, to_matrix
from chartloom.operators.neighbours import CANDIDATES_PER_STEP, TopKMatcher

# Leave headroom when sizing districts, since one that overflows is split in two.
_DISTRICT_FILL_FACTOR = 0.8
_MIN_QUERIES_PER_TASK = 2**11
_ROWS_PER_CHUNK = 2**12

_CHUNK_SCHEMA = "block int, visiting boolean, ids binary, vectors binary, marks binary"
_RESULT_SCHEMA = (
    "query bigint, n_met bigint, remoteness array<double>, id array<bigint>"
)


class BlockLayout(NamedTuple):
    """The number of candidate shards (``parts``) and query shards (``lanes``) per district."""

    parts: np.ndarray
    lanes: np.ndarray

    @classmethod
    def of(
        cls, n_candidates: np.ndarray, n_queries: np.ndarray, room: int, n_tasks: int
    ) -> BlockLayout:
        """Cap candidate shards at about ``room`` rows, and shard queries to balance the work over about ``n_tasks``."""
        candidate_shards = np.ceil(n_candidates / room)
        cost = n_candidates * n_queries
        tasks = cost * max(n_tasks, candidate_shards.sum()) / max(cost.sum(), 1)
        query_shards = np.maximum(
            np.floor(tasks / candidate_shards.clip(1) + 0.25), cost > 0
        )
        return cls(candidate_shards.astype(int), query_shards.astype(int))


def search_districts(
    candidates: DataFrame,
    queries: DataFrame,
    size: int,
    keep: int,
    room: int,
    at_once: int,
) -> DataFrame:
    """Return the ``id`` and ``remoteness`` of the top ``keep`` of ``n_met`` compared candidates, per ``query`` and block.

    Vectors have ``size`` dimensions. A task holds at most about ``room`` candidates, and ``at_once`` queries at a time.
    """
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_candidates = candidates.count()
    n_queries = queries.count()
    n_tasks = min(cores, 1 + n_queries // _MIN_QUERIES_PER_TASK)
    # Candidates are replicated per query shard and queries per district; this count minimizes total shuffle volume.
    optimal_districts = min(
        n_tasks, math.isqrt(n_tasks * n_candidates // max(n_queries, 1))
    )
    n_districts = max(
        optimal_districts, math.ceil(n_candidates / (_DISTRICT_FILL_FACTOR * room))
    )

    sides = [candidates.withColumn("cells", F.slice("cells", 1, 1)), queries]
    row_counts = (
        sum_over_partitions(
            df.select("cells"), partial(_count_district_rows, n_districts), n_districts
        )
        for df in sides
    )
    blocks = BlockLayout.of(*row_counts, room, n_tasks)
    candidate_chunks, query_chunks = (
        df.select(
            "id", "vector", "cells", random_bits(0, "id").alias("lot")
        ).mapInArrow(partial(_pack_chunks, blocks, is_query), _CHUNK_SCHEMA)
        for df, is_query in zip(sides, (False, True))
    )
    partitioned = candidate_chunks.union(query_chunks).repartitionById(
        max(1, int(blocks.parts @ blocks.lanes)), "block"
    )
    return partitioned.sortWithinPartitions("block", "visiting").mapInArrow(
        partial(_search_partition, size, keep, at_once), _RESULT_SCHEMA
    )


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return dict(zip(keys[order[starts]].tolist(), np.split(values[order], starts[1:])))


def _route_to_districts(
    cell_lists: pa.ListArray, n_districts: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each district referenced by ``cell_lists``, the rows routed to it, and their cell bitmasks."""
    local_cells, districts = np.divmod(cell_lists.flatten().to_numpy(), n_districts)
    rows = np.repeat(np.arange(len(cell_lists)), cell_lists.value_lengths().to_numpy())
    for district, indices in _group_by_key(districts, np.arange(len(rows))).items():
        is_first = np.diff(rows[indices], prepend=-1) > 0
        cell_masks = np.zeros((is_first.sum(), local_cells[indices].max() + 1), bool)
        cell_masks[np.cumsum(is_first) - 1, local_cells[indices]] = True
        yield district, rows[indices[is_first]], np.packbits(cell_masks, axis=1)


def _count_district_rows(
    n_districts: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    counts = np.zeros(n_districts)
    for batch in slices(batches, _ROWS_PER_CHUNK):
        for district, rows, _ in _route_to_districts(batch["cells"], n_districts):
            counts[district] += len(rows)
    return counts


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast the vectors to float32 if no value changes as a result."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def _pack_chunks(
    blocks: BlockLayout, visiting: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows into chunks, replicating candidates across query shards and queries across candidate shards."""
    ends = np.cumsum(blocks.parts * blocks.lanes)
    for batch in slices(batches, _ROWS_PER_CHUNK):
        ids, salts = (batch[name].to_numpy().astype(np.int64) for name in ("id", "lot"))
        vectors = _downcast_if_lossless(to_matrix(batch["vector"]))
        for district, rows, cell_masks in _route_to_districts(
            batch["cells"], len(ends)
        ):
            shape = blocks.parts[district], blocks.lanes[district]
            grid = np.arange(
                ends[district] - math.prod(shape), ends[district], dtype=np.int32
            ).reshape(shape)
            shards = (grid.T if visiting else grid) if grid.size else ()
            for shard, target_blocks in enumerate(shards):
                if (in_shard := salts[rows] % len(shards) == shard).any():
                    arrays = {
                        "ids": ids[rows[in_shard]],
                        "vectors": vectors[rows[in_shard]],
                        "marks": cell_masks[in_shard],
                    }
                    chunk = {
                        name: pa.array([values.tobytes()])
                        for name, values in arrays.items()
                    }
                    for block in target_blocks[:, None]:
                        yield pa.record_batch(
                            {"block": block, "visiting": [visiting], **chunk}
                        )


def _unpack_chunks(
    chunks: Iterator[dict], size: int, target_rows: float
) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Read whole chunks until ``target_rows`` is reached, and return the IDs, unit vectors and row indices per cell."""
    # A bytearray grows in place, whereas concatenating arrays would hold the vectors in memory twice.
    ids = []
    vector_buffer = bytearray()
    rows = []
    cells = []
    n_rows = 0
    for chunk in chunks:
        ids.append(np.frombuffer(chunk["ids"], np.int64))
        n = len(ids[-1])
        dtype = f"f{len(chunk['vectors']) // (n * size)}"
        vectors = (
            np.frombuffer(chunk["vectors"], dtype).astype(np.float64).reshape(n, size)
        )
        vector_buffer += (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ).tobytes()
        row, cell = np.nonzero(
            np.unpackbits(
                np.frombuffer(chunk["marks"], np.uint8).reshape(n, -1), axis=1
            )
        )
        rows.append(row.astype(np.int32) + n_rows)
        cells.append(cell.astype(np.int32))
        if (n_rows := n_rows + n) >= target_rows:
            break
    rows_by_cell = _group_by_key(np.concatenate(cells), np.concatenate(rows))
    return (
        np.concatenate(ids),
        np.frombuffer(vector_buffer).reshape(-1, size),
        rows_by_cell,
    )


def _search_partition(
    size: int, keep: int, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_chunks = (
        chunk.as_py() for batch in batches for chunk in batch.to_struct_array()
    )
    for _, block in groupby(partition_chunks, itemgetter("block")):
        candidates_by_cell = None
        for is_query, chunks in groupby(block, itemgetter("visiting")):
            if not is_query:
                candidate_ids, candidate_vectors, candidates_by_cell = _unpack_chunks(
                    chunks, size, math.inf
                )
            while candidates_by_cell and (first := next(chunks, None)):
                query_ids, query_vectors, queries_by_cell = _unpack_chunks(
                    chain([first], chunks), size, at_once
                )
                matcher = TopKMatcher(query_vectors, candidate_ids, keep)
                n_compared = np.zeros(len(query_ids), np.int64)
                for cell in candidates_by_cell.keys() & queries_by_cell.keys():
                    n_compared[queries_by_cell[cell]] += len(candidates_by_cell[cell])
                    for candidate_rows in np.array_split(
                        candidates_by_cell[cell],
                        math.ceil(len(candidates_by_cell[cell]) / CANDIDATES_PER_STEP),
                    ):
                        matcher.compare(
                            queries_by_cell[cell],
                            candidate_rows,
                            candidate_vectors[candidate_rows],
                        )
                offsets, neighbour_ids, cosines = matcher.lists()
                lists = [
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (-cosines, neighbour_ids)
                ]
                yield pa.record_batch(
                    [query_ids, n_compared, *lists],
                    ["query", "n_met", "remoteness", "id"],
                )
