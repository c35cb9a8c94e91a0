import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartloom.llm.bit_planes import find_close_pairs
from chartloom.llm.components import connected_components, contract_local_edges
from chartloom.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    simhash,
    label_components,
)
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    reference_simhash,
    make_text,
    reference_connected_components,
    add_conflicting_columns,
)
from tests.support import evaluate_expression, collect_rows


def generate_clustered_fingerprints(
    n_rows: int, n_centres: int, max_flips: int
) -> list[int]:
    """Generate unsigned 64-bit fingerprints, each within ``max_flips`` bits of a random cluster centre."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(n_centres)]
    flipped_bits = (
        rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(n_rows)
    )
    return [
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flipped_bits
    ]


@pytest.mark.parametrize("radius", range(9))
def test_close_pairs_match_brute_force_hamming_search(radius):
    fingerprints = np.array(generate_clustered_fingerprints(400, 3, 7), np.uint64)
    ends = np.repeat([1, 64, 70, 333, 400], [1, 63, 6, 263, 67])
    close_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ).tolist()
    assert sorted(zip(*find_close_pairs(fingerprints, ends, radius))) == [
        (i, j) for i, j in close_pairs if i < j < ends[i]
    ]


def test_simhash_matches_reference_on_edge_cases_and_long_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "É é\x0bb\x1cc\u00a0d e",
        "a b c " * 30_000,
        make_text(0, 70_000),
    ]
    actual = evaluate_expression(
        spark, simhash("text"), "text string", *((text,) for text in texts)
    )
    assert [value % 2**64 for value in actual] == [
        reference_simhash(text) for text in texts
    ]
    assert actual[4] == spark.range(1).select(F.xxhash64(F.lit("one two"))).first()[0]


def test_long_shuffled_path_forms_single_component(spark):
    path = np.random.default_rng(0).permutation(60) - 30
    left = np.append(path[:-1], [100, 100, 200])
    right = np.append(path[1:], [101, 101, 200])
    expected = dict.fromkeys(range(-30, 30), -30) | {100: 100, 101: 100}
    assert dict(zip(*contract_local_edges(left, right))) == {
        node: root for node, root in expected.items() if node != root
    }
    edges_df = create_local_table(
        spark, list(zip(left.tolist(), right.tolist())), "one bigint, other bigint"
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_splitting_oversized_buckets_preserves_components(crowded):
    fingerprints = generate_clustered_fingerprints(900, 2, 5)
    rows = [
        (node_id, (value + 2**63) % 2**64 - 2**63)
        for node_id, value in enumerate(fingerprints)
    ]
    components_df = label_components(
        create_local_table(crowded, rows, "name bigint, fingerprint bigint"),
        bucket_rows=16,
    )
    expected = reference_connected_components(range(900), fingerprints, 2)
    assert (
        100 < len(set(expected)) < 800
        and [row.smallest for row in components_df.orderBy("name").collect()]
        == expected
    )


def test_grouping_and_deduplication_handle_edge_case_rows(spark):
    text = make_text(1, 3_000)
    rows = [
        (5, text),
        (3, f"{text.upper()} more"),
        (None, text),
        (7, None),
        (8, ""),
        (9, "alone"),
        (9, "alone"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (9, "other words"), (None, "without a key")])
    )
    groups = sorted(
        group_near_duplicates(docs_df).select("doc_id", "component_id").collect(),
        key=str,
    )
    assert groups == [
        (3, 3),
        (5, 3),
        (7, 7),
        (8, 7),
        (9, 9),
        (9, 9),
        (9, 9),
        (None, 3),
        (None, None),
    ]
    deduplicated_rows = collect_rows(drop_near_duplicates(docs_df))
    assert sorted(str(row["text"])[-5:] for row in deduplicated_rows) == [
        " more",
        "None",
        "a key",
        "alone",
        "words",
    ]
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_dropping_few_duplicates_does_not_shuffle_text(spark, tmp_path, capsys):
    documents(spark, [(n, make_text(n % 8, 30)) for n in range(10)]).write.parquet(
        f"{tmp_path}/docs"
    )
    deduplicated_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
    assert sorted(row["doc_id"] for row in deduplicated_df.collect()) == list(range(8))
    deduplicated_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        "Exchange hashpartitioning" not in final_plan
        and final_plan.count("FileScan parquet [doc_id") == 1
    )
