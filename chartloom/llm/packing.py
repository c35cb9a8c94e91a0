"""Packing documents into training sequences by best fit, keeping apart those that should not be seen together.

Documents are cut only where they are longer than a sequence (Ding et al., 2024). The pieces are dealt at random
into shards of bounded size, which spreads a dominant source or a large group of copies evenly, and each shard is
packed on its own. The shards depend on the data alone, so the packing is the same on any cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numeric import int_div
from chartloom.llm.distribution import map_shards
from chartloom.operators.ordering import number_rows_within_groups
from chartloom.sources.scratch import snapshot

CAPACITY = 2_048
SHARD_SIZE = 4_096

_BINS_PER_SHARD = 2**32


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    key: str = "doc_id",
    length: str = "n_tokens",
    source: str | None = "source",
    cluster: str | None = "cluster_id",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Place every token in a bin of ``capacity``, where no two pieces share a ``source`` or a duplicate ``cluster``.

    Returns one row for each piece: ``doc_id``, ``piece`` from 0, its ``start`` in the document and its ``n_tokens``,
    ``source``, ``cluster_id``, the ``bin_id``, which is unique but not consecutive, and its ``offset`` in the bin.
    A shard's most frequent source is placed first, since its pieces need a bin each anyway. Otherwise longer pieces
    come first, ties by key. A piece takes the fullest bin it may go in among those of its shard, which has about
    ``shard_size`` pieces; ties go to the oldest.

    A null source or cluster, or none named, conflicts with nothing. A document of null or no length is one piece of
    0 tokens with a null bin and offset. Repeated rows are each packed, and a null key is like any other. Other
    columns are ignored, and an empty table gives an empty result.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, got {capacity}")
    sized = docs.select(
        F.col(key).cast("long").alias("doc_id"),
        F.greatest(F.col(length).cast("long"), F.lit(0)).alias("length"),
        (F.col(source) if source else F.lit(None)).cast("string").alias("source"),
        (F.col(cluster) if cluster else F.lit(None)).cast("long").alias("cluster_id"),
    )
    last_piece = int_div(F.greatest(F.col("length") - 1, F.lit(0)), capacity)
    start = F.col("piece") * capacity
    # Numbering the copies of a row lets even identical rows spread over the shards.
    numbered = snapshot(
        number_rows_within_groups(snapshot(sized), sized.columns, ["length"], "copy")
    )
    cut = numbered.withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
    size = F.least(F.col("length") - start, F.lit(capacity))
    pieces = cut.select(
        "doc_id",
        "piece",
        start.alias("start"),
        size.alias("n_tokens"),
        "source",
        "cluster_id",
        "copy",
    )

    def pack(shard: pa.Table) -> pa.Table:
        ties = [
            (name, "ascending") for name in ("doc_id", "piece", "source", "cluster_id")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *ties])
        shard = shard.take(np.argsort(~_mode_mask(shard["source"]), kind="stable"))
        sizes = shard["n_tokens"].to_numpy().tolist()
        bins, offsets = best_fit(
            sizes, _bits(shard["source"]), _bits(shard["cluster_id"]), capacity
        )
        bin_ids = shard["shard"][0].as_py() * _BINS_PER_SHARD + np.array(bins)
        placed = shard.append_column("bin_id", [bin_ids]).append_column(
            "offset", [offsets]
        )
        return placed.drop_columns(["shard", "copy"])

    filled = pieces.filter("n_tokens > 0")
    empty = pieces.filter("n_tokens = 0").drop("copy")
    schema = f"{', '.join(map(' '.join, empty.dtypes))}, bin_id bigint, offset bigint"
    packed = map_shards(
        filled, pieces.columns, filled.count() / shard_size, pack, schema
    )
    return packed.unionByName(empty, allowMissingColumns=True)


def _codes(groups: pa.ChunkedArray) -> np.ndarray:
    return groups.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()


def _mode_mask(groups: pa.ChunkedArray) -> np.ndarray:
    """Whether each row has the most frequent value; of equally frequent ones, the first."""
    codes = _codes(groups)
    return codes == np.bincount(codes[codes >= 0], minlength=1).argmax()


def _bits(groups: pa.ChunkedArray) -> list[int]:
    """A bit of its own for each value that occurs more than once. Other values and null can conflict with nothing."""
    codes = _codes(groups)
    repeated = np.flatnonzero(np.bincount(codes[codes >= 0]) > 1)
    bit_of = {code: 1 << place for place, code in enumerate(repeated.tolist())}
    return [bit_of.get(code, 0) for code in codes.tolist()]


def best_fit(
    sizes: Sequence[int], sources: Sequence[int], clusters: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """The bin and offset of each piece, taken in the given order. ``sources`` and ``clusters`` are bitmaps.

    Open bins are kept in order of the room they have left, each with the bitmaps of what it holds. The search
    starts at the first with room enough and goes on through its successors until one has no conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    bins, offsets, n_bins = [], [], 0
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        for place in range(bisect_left(open_bins, (size,)), len(open_bins)):
            room, number, held_sources, held_clusters = open_bins[place]
            if not (held_sources & source or held_clusters & cluster):
                del open_bins[place]
                break
        else:
            room = capacity
            number = n_bins
            held_sources = 0
            held_clusters = 0
            n_bins += 1
        bins.append(number)
        offsets.append(capacity - room)
        if room > size:
            insort(
                open_bins,
                (room - size, number, held_sources | source, held_clusters | cluster),
            )
    return bins, offsets
