import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartloom.llm.corpus import pack_texts
from chartloom.llm.packing import best_fit, pack_documents
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import documents, make_text, add_conflicting_columns
from tests.support import assert_same_rows, group_rows, collect_rows

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, size bigint, source string, copies bigint"

bitmaps = st.sampled_from([0, 1, 2, 4])


def run_packing(df, **options):
    return collect_rows(
        pack_documents(
            add_conflicting_columns(df), 100, length="size", cluster="copies", **options
        )
    )


@given(st.lists(st.tuples(st.integers(1, 20), bitmaps, bitmaps), min_size=1))
def test_best_fit_selects_tightest_bin_without_conflict(pieces):
    bins: list[list[tuple]] = []
    for (size, source, cluster), bin_id, offset in zip(
        pieces, *best_fit(*zip(*pieces), capacity=20)
    ):
        bin_loads = [sum(piece[0] for piece in contents) for contents in bins]
        conflict_free = [
            n
            for n, contents in enumerate(bins)
            if not any(s & source or c & cluster for _, s, c in contents)
        ]
        candidates = [n for n in conflict_free if bin_loads[n] + size <= 20]
        assert bin_id == max(candidates, key=bin_loads.__getitem__, default=len(bins))
        assert offset == [*bin_loads, 0][bin_id]
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))


def test_packing_matches_hand_computed_example(spark):
    rows = [
        (1, 160, "a", 1),
        (2, 55, "b", 2),
        (3, 40, "a", 3),
        (4, 30, "c", 1),
        (5, 30, None, None),
        (6, None, "a", 6),
    ]
    packed = run_packing(create_local_table(spark, rows, SIZED_DOCUMENT_SCHEMA))
    assert {
        (r["doc_id"], r["start"]): (r["n_tokens"], r["bin_id"], r["offset"])
        for r in packed
    } == {
        (1, 0): (100, 0, 0),
        (1, 100): (60, 1, 0),
        (2, 0): (55, 2, 40),
        (3, 0): (40, 2, 0),
        (4, 0): (30, 3, 0),
        (5, 0): (30, 1, 60),
        (6, 0): (0, None, None),
    }


def test_skewed_source_and_cluster_spread_across_shards_regardless_of_row_order(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.randint(1, 90), f"s{n % 30 if n % 3 else 0}", n if n % 3 != 1 else -1)
        for n in range(1_500)
    ]
    rows += [
        (None, 50, None, None),
        (2_000, 0, "s0", 0),
        (2_001, 12_345, "s1", 2_001),
        rows[5],
    ]
    df = create_local_table(spark, rows, SIZED_DOCUMENT_SCHEMA)
    packed = run_packing(df, shard_size=300)
    assert_same_rows(run_packing(df.repartition(7), shard_size=300), packed)
    assert sum(row["n_tokens"] for row in packed) == sum(row[1] for row in rows)

    bins = group_rows((row for row in packed if row["n_tokens"]), "bin_id").values()
    for pieces in bins:
        ends = sorted(row["offset"] + row["n_tokens"] for row in pieces)
        assert (
            sorted(row["offset"] for row in pieces) == [0, *ends[:-1]]
            and ends[-1] <= 100
        )
        assert all(
            len({row[name] for row in pieces}) == len(pieces)
            for name in ("source", "cluster_id")
        )
    assert sum(row[1] for row in rows) / (100 * len(bins)) > 0.85


def test_short_pieces_of_dominant_source_share_bins_with_other_sources(spark):
    rows = [(1, 10, "hot", 1), (2, 10, "hot", 2), (3, 50, "a", 3), (4, 50, "b", 4)]
    assert (
        len(
            {
                row["bin_id"]
                for row in run_packing(
                    create_local_table(spark, rows, SIZED_DOCUMENT_SCHEMA)
                )
            }
        )
        == 2
    )


def test_handles_disabled_source_constraint_empty_input_and_invalid_capacity(spark):
    df = create_local_table(
        spark, [(1, 50, "a", 1), (2, 50, "a", 2)], SIZED_DOCUMENT_SCHEMA
    )
    assert {row["bin_id"] for row in run_packing(df, source=None)} == {0}
    assert run_packing(df.limit(0)) == []
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(df, 0)


def reference_packing(rows: list[tuple]) -> list[list[int]]:
    """Return the document IDs in each bin, using a brute-force best fit that scans every bin per document."""
    [(dominant_source, _)], bins = Counter(row[2] for row in rows).most_common(1), []
    for row in sorted(
        rows, key=lambda row: (row[2] != dominant_source, -row[1], row[0])
    ):
        conflict_free = [
            bin_rows
            for bin_rows in bins
            if all(other[2] != row[2] and other[3] != row[3] for other in bin_rows)
        ]
        candidates = [
            bin_rows
            for bin_rows in conflict_free
            if sum(other[1] for other in bin_rows) + row[1] <= 100
        ]
        if not candidates:
            bins.append([])
        max(
            candidates,
            key=lambda bin_rows: sum(other[1] for other in bin_rows),
            default=bins[-1],
        ).append(row)
    return [[row[0] for row in bin_rows] for bin_rows in bins]


def test_single_shard_matches_reference_and_sharding_adds_few_bins(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.randint(1, 99), f"s{n % 30 if n % 3 else 0}", n % 900)
        for n in range(2_000)
    ]
    df = create_local_table(spark, rows, SIZED_DOCUMENT_SCHEMA)
    expected = reference_packing(rows)
    bins = group_rows(
        sorted(run_packing(df), key=lambda row: (row["bin_id"], row["offset"])),
        "bin_id",
    )
    assert [
        [row["doc_id"] for row in bin_rows] for bin_rows in bins.values()
    ] == expected
    assert len(group_rows(run_packing(df, shard_size=500), "bin_id")) < 1.02 * len(
        expected
    )


def test_identical_rows_spread_over_shards(spark):
    packed = run_packing(
        create_local_table(spark, [(1, 10, None, None)] * 600, SIZED_DOCUMENT_SCHEMA),
        shard_size=100,
    )
    assert (
        len(packed) == 600
        and max(Counter(row["bin_id"] >> 32 for row in packed).values()) < 150
    )


def test_near_duplicates_never_share_a_bin_and_single_source_packs_densely(spark):
    texts = [make_text(n, 20 + n % 90) for n in range(1_500)]
    texts += [texts[0], texts[0].upper(), f"{texts[0]} "]
    packed = collect_rows(
        pack_texts(
            documents(spark, enumerate(texts)).selectExpr("*", "'web' AS source"),
            source=None,
        )
    )
    duplicates = [row for row in packed if row["cluster_id"] == 0]
    assert (
        sorted(row["doc_id"] for row in duplicates) == [0, 1_500, 1_501, 1_502]
        and len(group_rows(duplicates, "bin_id")) == 4
    )
    assert (
        sum(row["n_tokens"] for row in packed)
        / (2_048 * len(group_rows(packed, "bin_id")))
        > 0.95
    )
