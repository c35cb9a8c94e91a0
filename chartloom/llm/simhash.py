"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first. With the bits split into ``radius + 2`` blocks, two fingerprints within the Hamming
radius match on at least two blocks, so each is assigned to one bucket per pair of blocks. Oversized buckets are split
recursively on their remaining bits, which bounds the bucket size without losing any edge. Fingerprints in a bucket are
compared using bit planes, and the resulting edges are merged into connected components.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartloom.functions import ColumnOrName
from chartloom.llm.bit_planes import find_close_pairs
from chartloom.llm.components import connected_components, contract_local_edges
from chartloom.llm.distribution import (
    IDENTITY_COLUMNS,
    unnest_columns,
    nest_columns,
    row_identity,
    map_shards,
)
from chartloom.llm.texts import map_texts, text_bytes
from chartloom.operators.joins import prepare_for_skew_join
from chartloom.operators.shaping import union_all
from chartloom.sources.scratch import Snapshot, passing_snapshots, snapshot

SHINGLE_WORDS = 3
RADIUS = 2
MAX_RADIUS = 8
HASH_SEED = 42

# A chunk has at most half as many words as bytes, so the per-bit counts of its shingle hashes fit in 16 bits.
_PART_BYTES = 2**16
_WHITE_SPACE = re.compile(rb"\s")
_SHARD_ROWS = 2**13
_BUCKET_COLUMNS = ["mask", "bits"]


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` words joined by spaces,
    and duplicate shingles are counted. A shorter text forms one shingle, and a text that is null or has no words gives 0.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in _iter_shingle_chunks(data, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(hashes)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, texts.to_pylist())), "<i8")
        )

    return map_texts(text_bytes(text), fingerprint_batch, "bigint")


def _iter_shingle_chunks(
    data: bytes, width: int, chunk_bytes: int = _PART_BYTES
) -> Iterator[Iterator[bytes]]:
    """Yield shingles for about ``chunk_bytes`` of text at a time. Chunks end at whitespace; trailing words carry over."""
    words, start, is_short_text = [], 0, True
    while start < len(data):
        separator = _WHITE_SPACE.search(data, start + chunk_bytes)
        stop = separator.end() if separator else len(data)
        words, start = words + data[start:stop].lower().split(), stop
        if len(words) >= width:
            yield map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(width))),
            )
            words, is_short_text = words[len(words) - width + 1 :], False
    if is_short_text and words:
        yield iter([b" ".join(words)])


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Long texts are never truncated.
    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are all returned. A null key
    is the smallest only if the component has no other key. Other columns are ignored, and the input may be empty.
    """
    fingerprints = snapshot(
        docs.select(
            F.col(key).alias("name"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    groups = label_components(fingerprints, radius)
    return groups.select(
        F.col("name").alias(key), "fingerprint", F.col("smallest").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the smallest key, with all its columns.

    This also holds for duplicate rows or keys: ties on key and text are broken by the row's JSON representation.
    All null and empty texts form one group. The texts are joined against the list of duplicates, so they are shuffled
    only if that list is too large to broadcast.
    """
    keyed_docs = docs.select(
        F.struct(*row_identity(key, text)).alias("name"), F.col(text).alias("text")
    )
    groups = group_near_duplicates(keyed_docs, "name", "text", shingle_words, radius)
    is_canonical = (F.col("name") == F.col("component_id")).alias("leads")
    duplicates = snapshot(
        groups.groupBy("name", is_canonical)
        .count()
        .filter("count > 1 OR NOT leads")
        .select("name.*", "leads")
    )
    rows = nest_columns(docs, *row_identity(key, text))
    canonical_duplicates = duplicates.filter("leads")
    deduplicated = rows.join(duplicates, IDENTITY_COLUMNS, "left_anti")
    if not canonical_duplicates.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(IDENTITY_COLUMNS).orderBy(F.to_json("row"))
        )
        ranked = rows.join(
            snapshot(canonical_duplicates), IDENTITY_COLUMNS, "left_semi"
        ).withColumn("copy", row_number)
        deduplicated = deduplicated.union(ranked.filter("copy = 1").drop("copy"))
    return unnest_columns(deduplicated)


def label_components(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_rows: int = 1_024
) -> DataFrame:
    """Label each (``name``, ``fingerprint``) row with ``smallest``, the minimum name in its connected component.

    ``bucket_rows`` limits how many fingerprints are compared pairwise and does not affect the result.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}, got {radius}")
    with passing_snapshots(fingerprints.sparkSession) as materialize:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min("name").alias("name"), F.count("*").alias("n")
            )
        )
        roots = connected_components(
            _build_edges(
                distinct.select("fingerprint"), radius, bucket_rows, materialize
            ),
            materialize,
        )
        with_roots = distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        duplicates = with_roots.filter("root IS NOT NULL OR n > 1").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        min_names = duplicates.groupBy("root").agg(F.min("name").alias("smallest"))
        labels = snapshot(
            duplicates.join(prepare_for_skew_join(min_names), "root").select(
                "fingerprint", "smallest"
            )
        )
    return fingerprints.join(labels, "fingerprint", "left").withColumn(
        "smallest", F.coalesce("smallest", "name")
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return wider signed masks such that fingerprints within ``radius`` that match on ``mask`` match on at least one."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    blocks = [sum(free_bits[start :: radius + 2]) for start in range(radius + 2)]
    return [
        ((mask | block_a | block_b) + 2**63) % 2**64 - 2**63
        for block_a, block_b in combinations(blocks, 2)
    ]


def _build_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int, materialize: Snapshot
) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as all pairs within ``radius``."""
    # Any bucket above this size still has enough unmasked bits to be split.
    max_bucket_rows = max(bucket_rows, 2 ** (radius + 1))
    pending, pending_counts = fingerprints.withColumn("mask", F.lit(0).cast("long")), {
        0: fingerprints.count()
    }
    bucketed_dfs, n_rows = [], 0
    while pending_counts:
        refined_masks = F.create_map(
            *(
                F.lit(item)
                for mask in pending_counts
                for item in (mask, _refine_mask(mask, radius))
            )
        )
        rows = pending.select(
            "fingerprint",
            F.explode(refined_masks[F.col("mask")].cast("array<bigint>")).alias("mask"),
        )
        rows = rows.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        n_rows += sum(pending_counts.values()) * math.comb(radius + 2, 2)
        oversized_buckets = materialize(
            rows.groupBy(_BUCKET_COLUMNS)
            .count()
            .filter(F.col("count") > max_bucket_rows)
        )
        pending_counts = dict(oversized_buckets.groupBy("mask").sum("count").collect())
        bucketed_dfs.append(
            rows.join(oversized_buckets, _BUCKET_COLUMNS, "left_anti")
            if pending_counts
            else rows
        )
        pending = rows.join(oversized_buckets, _BUCKET_COLUMNS, "left_semi").distinct()

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _BUCKET_COLUMNS])
        hashes, masks, bits = (
            shard[name].to_numpy() for name in ("fingerprint", *_BUCKET_COLUMNS)
        )
        bucket_ends = (
            np.flatnonzero(
                np.append((masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1]), True)
            )
            + 1
        )
        left, right = find_close_pairs(
            hashes.view(np.uint64),
            np.repeat(bucket_ends, np.diff(bucket_ends, prepend=0)),
            radius,
        )
        return pa.table(
            contract_local_edges(hashes[left], hashes[right]), ["node", "root"]
        )

    return map_shards(
        union_all(bucketed_dfs),
        _BUCKET_COLUMNS,
        n_rows / _SHARD_ROWS,
        find_shard_edges,
        "node bigint, root bigint",
    )
