"""Build a prefix trie of conversations to find shared leading turns and measure the savings from prefix caching.

Texts are hashed on read. Conversations are randomly sharded so that a common prefix cannot cause skew, and very long
conversations are split into segments. Each shard builds a partial trie as a ``NodeTable``, and the partial tries are
merged by summing their counts. The merge is exact because once-per-node contributions, such as child and leaf counts,
come only from the node's representative: the smallest ``conv_id`` with that prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.numeric import int_div
from chartloom.llm.distribution import map_shards
from chartloom.llm.node_table import NO_SLOT, NodeTable
from chartloom.llm.texts import text_bytes, sanitize_text
from chartloom.operators.batches import to_python
from chartloom.operators.ordering import number_rows_within_groups, add_running_totals
from chartloom.session import rows_per_task, get_shuffle_partitions
from chartloom.sources.scratch import snapshot

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SEGMENT_TURNS = 1_024

_DIGEST = ["high", "low"]
_PARENT = ["parent_high", "parent_low"]
_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_ATTRIBUTE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_tokens"]
_LANES = range(4)
_IDS_PER_CHUNK_BITS = 14
_ROWS_PER_BATCH = 2**14


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node_id``.

    Each node has a ``node_id`` and ``parent_id``; its representative ``conv_id`` and ``depth``, which together are also
    a unique key; ``parent_conv_id``; the ``n_tokens`` of its last turn; and the counts ``n_convs`` and ``n_children``.
    ``n_leaves`` and ``saved_tokens`` (the sum of ``n_tokens * (n_convs - 1)``) cover the node and all its descendants.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    n_tokens: str | None = None,
    stretch: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix. The root has depth 0 and no parent.

    Rows of ``turns`` are grouped into conversations by the integer ``key`` and sorted by ``order``, nulls first. Keys in
    ``conversations`` are included even if they have no turns. Turns are equal if their ``role`` and ``text`` match, with
    null treated as empty. ``n_tokens`` names a token count column, which must be consistent across equal turns; the
    default is the text's word count. ``stretch`` is the segment length in turns.

    Rows with a null key are dropped. Ties in ``order`` are broken deterministically by content, and duplicate rows count
    as repeated turns. Texts and conversations may be of any length, and other columns are ignored. With no
    conversations, the trie has no nodes. Prefixes are compared by 128-bit digest, and a collision raises an error.
    """
    spark = turns.sparkSession
    hashed_turns = _digest_turns(turns, key, order, role, text, n_tokens)
    prefixes = _compute_prefix_digests(hashed_turns)
    if conversations is not None:
        conv_ids = (
            conversations.select(F.col(key).cast("long").alias("conv_id"))
            .dropna()
            .distinct()
        )
        empty_convs = conv_ids.join(
            hashed_turns.select("conv_id").distinct(), "conv_id", "left_anti"
        )
        prefixes = prefixes.unionByName(empty_convs, allowMissingColumns=True).fillna(0)
    prefixes = snapshot(prefixes)

    segments = _assign_segments(_with_node_contributions(prefixes), stretch)
    schema = ", ".join(
        f"{name} bigint"
        for name in [*_DIGEST, *_PARENT, *_ATTRIBUTE_COLUMNS, *_SUM_COLUMNS]
    )
    n_shards = prefixes.count() / rows_per_task(spark)
    partial_nodes = map_shards(
        segments,
        ["conv_id", "stretch"],
        n_shards,
        lambda shard: _build_shard_trie(shard, stretch),
        schema,
    )
    ends = prefixes.filter("depth = n_turns").select(
        "conv_id", _node_id(*_DIGEST).alias("node_id")
    )
    return PrefixTrie(_aggregate_nodes(partial_nodes), ends)


def _content_digest(role: str, text: str) -> Column:
    return F.unhex(
        F.sha2(F.concat(F.unhex(F.sha2(text_bytes(role), 256)), text_bytes(text)), 256)
    )


def _digest_turns(
    turns: DataFrame, key: str, order: str, role: str, text: str, n_tokens: str | None
) -> DataFrame:
    """Materialise the turns as ``conv_id``, ``turn``, a ``content`` digest and ``n_tokens``, dropping the text."""
    token_count = n_tokens or F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN))
    hashed_turns = turns.select(
        F.col(key).cast("long"),
        order,
        _content_digest(role, text),
        F.zeroifnull(token_count).cast("long"),
    )
    return snapshot(
        hashed_turns.toDF("conv_id", "turn", "content", "n_tokens").dropna(
            subset="conv_id"
        )
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    return number_rows_within_groups(
        turns,
        ["conv_id"],
        [F.asc_nulls_first("turn"), "content"],
        "place",
        size="n_turns",
    )


def _compute_prefix_digests(turns: DataFrame) -> DataFrame:
    """Compute the prefix and parent digests for each conversation and ``depth`` from 0. The root digest is zero.

    A digest is a running sum of (position, content) hashes, so a long conversation can be split across tasks.
    """
    lanes = {
        f"lane{n}": F.shiftright(F.xxhash64(F.lit(n), "place", "content"), 32)
        for n in _LANES
    }
    hashed = _number_turns(turns).withColumns(lanes)
    running_totals = add_running_totals(
        hashed, ["conv_id"], ["place"], {lane: lane for lane in lanes}, has_ties=False
    )

    def pack_digest(sums: list[Column]) -> list[Column]:
        return [
            F.shiftleft(sums[n], 32).bitwiseOR(sums[n + 1].bitwiseAND(2**32 - 1))
            for n in (0, 2)
        ]

    prefix_digest = pack_digest([F.col(f"{lane}_running") for lane in lanes])
    parent_digest = pack_digest(
        [F.col(f"{lane}_running") - F.col(lane) for lane in lanes]
    )
    fields = dict(zip([*_DIGEST, *_PARENT], [*prefix_digest, *parent_digest])) | {
        "depth": F.col("place") + 1,
        "n_tokens": F.col("n_tokens"),
        "witness": F.xxhash64(*parent_digest, "place", "content", "n_tokens"),
    }
    prefix = F.struct(*(value.alias(name) for name, value in fields.items()))
    root = F.struct(*(F.lit(0).cast("long").alias(name) for name in fields))
    return running_totals.select(
        "conv_id",
        "n_turns",
        F.inline(
            F.when(F.col("place") == 0, F.array(root, prefix)).otherwise(
                F.array(prefix)
            )
        ),
    )


def _with_node_contributions(prefixes: DataFrame) -> DataFrame:
    """Add the node's representative (``first``) and each row's contribution to ``leaves`` and ``saved`` tokens."""
    has_next_turn = F.col("depth") < F.col("n_turns")
    collision_error = F.raise_error(
        F.lit(
            "different prefixes have the same digest, or equal turns differ in their tokens"
        )
    )
    nodes = prefixes.groupBy(_DIGEST).agg(
        F.count("*").alias("n_convs"),
        F.when(F.min("witness") == F.max("witness"), F.min("conv_id"))
        .otherwise(collision_error)
        .alias("first"),
        F.bool_or(has_next_turn).alias("has_children"),
    )
    joined = prefixes.join(
        snapshot(nodes.filter("n_convs > 1").drop("n_convs")), _DIGEST, "left"
    )
    is_representative = F.coalesce("first", "conv_id") == F.col("conv_id")
    contributions = {
        "first": F.coalesce("first", "conv_id"),
        "leaves": (is_representative & ~F.coalesce("has_children", has_next_turn)).cast(
            "long"
        ),
        "saved": F.when(is_representative, 0).otherwise(F.col("n_tokens")),
    }
    return joined.withColumns(contributions).drop("witness", "has_children")


def _assign_segments(prefixes: DataFrame, stretch: int) -> DataFrame:
    """Add each row's segment index (``stretch``) and the boundary values needed to process segments independently.

    The last row of a segment includes the ``leaves``, ``saved`` tokens and ``children`` carried over from later
    segments. ``first_above`` is the representative of the node just before the segment.
    """
    prefixes = prefixes.withColumn("stretch", int_div("depth", stretch))
    segment_window = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    descendant_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    boundaries = prefixes.filter(F.col("n_turns") >= stretch).groupBy(
        "conv_id", "stretch"
    )
    boundaries = boundaries.agg(
        F.lead(F.max("first")).over(segment_window).alias("first_above"),
        (F.lag(F.min("first")).over(segment_window) == F.col("conv_id"))
        .cast("long")
        .alias("children_below"),
        *(
            F.sum(F.sum(name)).over(descendant_window).alias(f"{name}_below")
            for name in ("leaves", "saved")
        ),
    )

    def get_carryover(name: str) -> Column:
        return F.zeroifnull(
            F.when((F.col("depth") + 1) % stretch == 0, F.col(f"{name}_below"))
        )

    joined = prefixes.join(snapshot(boundaries), ["conv_id", "stretch"], "left")
    counts = {
        name: F.col(name) + get_carryover(name) for name in ("leaves", "saved")
    } | {"children": get_carryover("children")}
    return joined.withColumns(counts).drop(
        "n_turns", *(f"{name}_below" for name in counts)
    )


def _build_shard_trie(shard: pa.Table, stretch: int) -> pa.Table:
    """Build the trie nodes for one shard's segments, with partial counts."""
    columns = {name: shard[name].fill_null(0).to_numpy() for name in shard.column_names}
    digests, parent_digests = (
        np.column_stack([columns[name] for name in names])
        for names in (_DIGEST, _PARENT)
    )
    table = NodeTable(digests, parent_digests, columns["depth"] % stretch)

    representatives = table.per_node(columns["first"])
    is_segment_root = table.parent_slots == NO_SLOT
    representative_counts = table.scatter(columns["first"] == columns["conv_id"])
    n_leaves, saved_tokens = table.accumulate(
        table.scatter(columns["leaves"]), table.scatter(columns["saved"])
    )
    nodes = {
        name: table.per_node(columns[name])
        for name in [*_DIGEST, *_PARENT, "depth", "n_tokens"]
    }
    nodes |= {
        "conv_id": representatives,
        "parent_conv_id": np.where(
            is_segment_root,
            table.per_node(columns["first_above"]),
            representatives[table.parent_slots],
        ),
        "n_convs": table.scatter(1),
        "n_children": table.from_children(representative_counts)
        + table.scatter(columns["children"]),
        "n_leaves": n_leaves,
        "saved_tokens": saved_tokens,
    }
    return pa.table(nodes)


def _aggregate_nodes(partial_nodes: DataFrame) -> DataFrame:
    nodes = partial_nodes.groupBy(_node_id(*_DIGEST).alias("node_id")).agg(
        *(F.min(name).alias(name) for name in [*_PARENT, *_ATTRIBUTE_COLUMNS]),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    has_parent = F.col("depth") > 0
    nodes = nodes.withColumn(
        "parent_conv_id", F.when(has_parent, F.col("parent_conv_id"))
    )
    return nodes.select(
        "node_id",
        F.when(has_parent, _node_id(*_PARENT)).alias("parent_id"),
        *_ATTRIBUTE_COLUMNS,
        *_SUM_COLUMNS,
    )


def _node_id(*digest_columns: str) -> Column:
    return F.lower(
        F.concat(*(F.lpad(F.hex(column), 16, "0") for column in digest_columns))
    )


def with_last_turns(
    nodes: DataFrame,
    turns: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, from the ``turns`` that the trie was built from.

    Both are null for the root, and empty where the turn's value was missing. The full set of nodes and the trie's
    ``ends`` are then enough to reconstruct every conversation, with each shared prefix stored once.
    """
    numbered_turns = _number_turns(
        _digest_turns(turns, key, order, role, text, None)
    ).withColumn("depth", F.col("place") + 1)
    turn_texts = turns.select(
        F.col(key).cast("long"),
        _content_digest(role, text),
        sanitize_text(role),
        sanitize_text(text),
    )
    turn_texts = turn_texts.toDF("conv_id", "content", "role", "text").dropDuplicates(
        ["conv_id", "content"]
    )
    last_turns = numbered_turns.join(turn_texts, ["conv_id", "content"]).select(
        "conv_id", "depth", "role", "text"
    )
    return nodes.drop("role", "text").join(last_turns, ["conv_id", "depth"], "left")


def find_longest_cached_prefixes(
    nodes: DataFrame,
    turns: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    n_tokens: str | None = None,
) -> DataFrame:
    """Find the longest cached prefix of each conversation in ``turns``. ``nodes`` may be any subset of a trie's nodes.

    Returns ``conv_id``, its ``n_turns`` and ``n_tokens``, and the ``node_id``, ``depth`` and ``cached_tokens`` of its
    longest prefix in ``nodes``; on a cache miss, these are null, 0 and 0. Turns are read as in ``build_prefix_trie``.
    """
    salt = F.pmod(
        F.xxhash64("conv_id"), F.lit(get_shuffle_partitions(turns.sparkSession))
    ).alias("lane")
    prefixes = _compute_prefix_digests(
        _digest_turns(turns, key, order, role, text, n_tokens)
    )
    prefixes = snapshot(
        prefixes.select(
            "conv_id", "depth", "n_tokens", _node_id(*_DIGEST).alias("node_id"), salt
        )
    )

    # Salt the join key to avoid skew: a common prefix is looked up once per salt, and its conversations stay spread out.
    cached_keys = (
        prefixes.select("node_id", "lane")
        .distinct()
        .join(nodes, "node_id", "left_semi")
    )
    hits_by_conv = prefixes.join(cached_keys, ["node_id", "lane"], "left_semi").groupBy(
        "conv_id"
    )
    longest_hits = snapshot(
        hits_by_conv.agg(
            F.max_by("node_id", "depth").alias("node_id"), F.max("depth").alias("reach")
        )
    )
    return (
        prefixes.drop("node_id")
        .join(longest_hits, "conv_id", "left")
        .groupBy("conv_id")
        .agg(
            F.max("depth").alias("n_turns"),
            F.sum("n_tokens").alias("n_tokens"),
            F.max("node_id").alias("node_id"),
            F.zeroifnull(F.max("reach")).alias("depth"),
            F.sum(
                F.when(F.col("depth") <= F.col("reach"), F.col("n_tokens")).otherwise(0)
            ).alias("cached_tokens"),
        )
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated conversation ids ending at each.

    Id ranges are concatenated in parallel and then hashed incrementally, so a node's full list is never held in memory.
    """
    id_ranges = trie.ends.groupBy(
        "node_id", F.shiftright("conv_id", _IDS_PER_CHUNK_BITS).alias("range")
    )
    chunks = id_ranges.agg(
        F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
    )
    sorted_chunks = (
        chunks.repartition("node_id")
        .sortWithinPartitions("node_id", "range")
        .drop("range")
    )
    digests = sorted_chunks.mapInArrow(
        _hash_chunks, "node_id string, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node_id", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[tuple[str, str]]) -> str:
        digest = hashlib.sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            digest.update(f",{ids}".encode())
        return digest.hexdigest()

    rows = (row for batch in batches for row in zip(*map(to_python, batch.columns)))
    digests = (
        (node_id, compute_digest(chunks))
        for node_id, chunks in groupby(rows, itemgetter(0))
    )
    while output_rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), ["node_id", "ends_sha256"]
        )
