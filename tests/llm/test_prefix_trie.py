"""Test the prefix trie against a reference dict keyed by full prefix. All chat turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.llm import jobs
from chartloom.llm.node_table import NO_SLOT, NodeTable, PerfectHash
from chartloom.llm.prefix_trie import (
    build_prefix_trie,
    find_longest_cached_prefixes,
    with_last_turns,
)
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import (
    reference_trie,
    group_turns_by_conversation,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, runs

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def create_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_local_table(spark, rows, TURN_SCHEMA).repartition(3)


def digests(*values: int) -> np.ndarray:
    return np.array([[0, value] for value in values], np.int64).reshape(-1, 2)


@given(st.integers(0, 3_000), st.integers(1, 63))
def test_perfect_hash_is_minimal_and_returns_no_slot_for_unknown_keys(n, bits):
    keys = np.unique(
        np.random.default_rng(n).integers(-(2**bits), 2**bits, (2 * n, 2)), axis=0
    )
    known_keys, unknown_keys = keys[::2], keys[1::2]
    index = PerfectHash(known_keys)
    assert sorted(index.find(known_keys)) == list(range(len(known_keys)))
    assert (index.digests[index.find(known_keys)] == known_keys).all() and (
        index.find(unknown_keys) == NO_SLOT
    ).all()


def test_counts_accumulate_through_parent_slots():
    table = NodeTable(
        digests(1, 2, 3, 1, 2, 4, 9),
        digests(0, 1, 2, 0, 1, 2, 0),
        np.array([0, 1, 2, 0, 1, 2, 0]),
    )
    [sums] = table.accumulate(table.scatter(np.array([1, 10, 100, 1, 10, 1_000, 5])))
    assert dict(zip(table.digests[:, 1], sums)) == {
        1: 1_122,
        2: 1_120,
        3: 100,
        4: 1_000,
        9: 5,
    }


def test_rejects_digest_collisions():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash(digests(1, 1))
    with pytest.raises(ValueError, match="collide"):
        NodeTable(digests(1, 2, 3, 3), digests(0, 0, 1, 2), np.array([0, 0, 1, 1]))


def test_trie_matches_hand_computed_example(spark):
    system_turn = ("system", "be very brief")
    user_turn = ("user", "dose of\taspirin please")
    conversations = {
        4: [system_turn, user_turn],
        2: [system_turn, user_turn, ("assistant", "one")],
        7: [system_turn, ("user", "hi")],
        9: [user_turn],
    }
    trie = build_prefix_trie(create_turns_df(spark, conversations))
    counts_df = trie.nodes.drop("node_id", "parent_id")
    assert counts_df.columns[:4] == ["conv_id", "depth", "parent_conv_id", "n_tokens"]
    assert sorted(map(tuple, counts_df.collect())) == [
        (2, 0, None, 0, 4, 2, 3, 10),
        (2, 1, 2, 3, 3, 2, 2, 10),
        (2, 2, 2, 4, 2, 1, 1, 4),
        (2, 3, 2, 1, 1, 0, 1, 0),
        (7, 2, 2, 1, 1, 0, 1, 0),
        (9, 1, 2, 4, 1, 0, 1, 0),
    ]
    nodes = {row["node_id"]: row for row in collect_rows(trie.nodes)}
    assert all(
        nodes[row["parent_id"]]["depth"] == row["depth"] - 1
        for row in nodes.values()
        if row["depth"]
    )
    assert {
        row["conv_id"]: nodes[row["node_id"]]["depth"]
        for row in collect_rows(trie.ends)
    } == {4: 2, 2: 3, 7: 2, 9: 1}


@pytest.mark.parametrize("stretch", [1, 3, 1_024])
def test_handles_skewed_prefixes_duplicates_and_long_conversations_across_shards(
    crowded, stretch
):
    rng = random.Random(stretch)
    turn_pool = [("user", "a b"), ("user", "c"), ("assistant", "c")]
    conversations = {
        9_000 * n - 50_000: rng.choices(turn_pool, k=rng.randint(0, 7))
        for n in range(90)
    }
    conversations |= {7_001 * n: turn_pool for n in range(1, 60)}
    conversations |= {1: turn_pool * 70, 2: turn_pool * 40 + turn_pool[::-1]}
    conv_ids_df = create_local_table(
        crowded, [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    trie = build_prefix_trie(
        create_turns_df(crowded, conversations), conv_ids_df, stretch=stretch
    )
    assert_same_rows(jobs.build_prefix_report(trie), reference_trie(conversations))


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 1_000_000
    rows = [
        (1, 5, "user", "late"),
        (1, None, None, None),
        (2, 0, "", ""),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, 0, "user", long_text),
        (5, 0, "user", long_text),
        (6, 1, "user", long_text),
    ]
    rows += [
        (7, 0, "user", "x"),
        (7, 0, "user", "y"),
        (8, 3, "user", "y"),
        (8, 3, "user", "x"),
    ]
    turns_df = add_conflicting_columns(
        create_local_table(spark, rows, TURN_SCHEMA)
    ).withColumns({"depth": F.lit(9), "content": F.lit("")})
    expected = {
        1: [("", ""), ("user", "late")],
        2: [("", "")],
        3: [("ab", "c")],
        4: [("a", "bc")],
        5: [("user", long_text)] * 2,
        6: [("user", long_text)],
        **dict.fromkeys([7, 8], [("user", "x"), ("user", "y")]),
    }
    assert_same_rows(
        jobs.build_prefix_report(build_prefix_trie(turns_df)), reference_trie(expected)
    )


def test_accepts_custom_token_counts_only_if_identical_turns_agree(spark):
    turns_df = create_turns_df(spark, dict.fromkeys([1, 2, 3], [("user", "hello")]))
    nodes_df = build_prefix_trie(
        turns_df.withColumn("size", F.lit(7)), n_tokens="size"
    ).nodes
    assert {row["saved_tokens"] for row in collect_rows(nodes_df)} == {14}
    with pytest.raises(Exception, match="equal turns differ"):
        build_prefix_trie(turns_df, n_tokens="conv_id")


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_root(spark):
    assert (
        collect_rows(
            jobs.build_prefix_report(build_prefix_trie(create_turns_df(spark, {})))
        )
        == []
    )
    conv_ids_df = create_local_table(
        spark, [(3,), (3,), (None,), (1,)], "conv_id bigint"
    )
    assert_same_rows(
        jobs.build_prefix_report(
            build_prefix_trie(create_turns_df(spark, {}), conv_ids_df)
        ),
        reference_trie({1: [], 3: []}),
    )


def test_reconstructs_conversations_and_finds_longest_cached_prefixes(spark):
    rng = random.Random(0)
    turn_pool = [("user", "a b"), ("user", "c"), ("assistant", "c"), (None, None)]
    existing_convs, new_convs = (
        {n: rng.choices(turn_pool, k=rng.randint(1, 6)) for n in range(60)}
        for _ in range(2)
    )
    trie = build_prefix_trie(create_turns_df(spark, existing_convs))
    nodes_df = snapshot(
        with_last_turns(
            trie.nodes, add_conflicting_columns(create_turns_df(spark, existing_convs))
        )
    )
    nodes = {row["node_id"]: row for row in collect_rows(nodes_df)}

    def reconstruct_prefix(node_id: str) -> list[tuple]:
        node = nodes[node_id]
        return (
            [
                *reconstruct_prefix(node["parent_id"]),
                (node["role"] or None, node["text"] or None),
            ]
            if node["depth"]
            else []
        )

    assert (
        nodes_df.count()
        == len(nodes)
        == len(
            {tuple(turns[:d]) for turns in existing_convs.values() for d in range(7)}
        )
    )
    assert {
        row["conv_id"]: reconstruct_prefix(row["node_id"])
        for row in collect_rows(trie.ends)
    } == existing_convs

    cache_df = nodes_df.filter("depth IN (2, 3) AND n_convs > 1")
    cached_prefixes = {
        tuple(reconstruct_prefix(row["node_id"])): row["node_id"]
        for row in collect_rows(cache_df)
    }

    def build_expected_row(conv_id: int, turns: list[tuple]) -> tuple:
        depth = max(
            (d for d in range(len(turns) + 1) if tuple(turns[:d]) in cached_prefixes),
            default=0,
        )
        token_counts = [len((text or "").split()) for _, text in turns]
        return (
            conv_id,
            len(turns),
            sum(token_counts),
            cached_prefixes.get(tuple(turns[:depth])),
            depth,
            sum(token_counts[:depth]),
        )

    expected = [build_expected_row(*entry) for entry in new_convs.items()]
    assert {row[4] for row in expected} == {0, 2, 3}
    assert (
        sorted(
            map(
                tuple,
                find_longest_cached_prefixes(
                    cache_df, add_conflicting_columns(create_turns_df(spark, new_convs))
                ).collect(),
            )
        )
        == expected
    )
    assert find_longest_cached_prefixes(cache_df, create_turns_df(spark, {})).isEmpty()


@runs(jobs.conversation_prefixes, "sf0.01")
def test_job_lists_every_prefix(run):
    assert_same_rows(
        run.rows,
        reference_trie(group_turns_by_conversation(run.input("conversations"))),
    )
    assert_same_rows(run.rows, run.stated("conversation_prefixes"))
