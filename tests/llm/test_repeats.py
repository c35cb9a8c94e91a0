import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.llm import repeats
from chartloom.llm.anchors import RUN_DTYPE, find_anchored_runs
from chartloom.llm.repeats import find_repeats, remove_spans
from chartloom.llm.suffix_array import common_prefix_lengths, sort_suffixes
from chartloom.llm.texts import SPANS_SCHEMA, to_utf8
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    reference_duplicate_byte_masks,
    spans_of,
    add_conflicting_columns,
)
from tests.support import evaluate_expression, collect_rows

small_alphabet_bytes = st.lists(st.sampled_from(b"\0ab\xff"), max_size=120).map(bytes)


@given(
    st.one_of(
        small_alphabet_bytes,
        st.binary(max_size=60),
        small_alphabet_bytes.map(lambda sample: sample[:5] * 20),
    ),
    st.integers(1, 130),
)
def test_suffix_array_and_lcp_match_naive_sort(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text))) and padded == sorted(padded)
    for previous, current, lcp in zip(
        [b"", *prefixes], prefixes, common_prefix_lengths(data, suffix_array, depth)
    ):
        assert previous[:lcp] == current[:lcp]
        assert lcp == min(len(previous), len(current)) or previous[lcp] != current[lcp]


@given(st.lists(small_alphabet_bytes, max_size=5), st.integers(1, 12))
def test_every_window_is_in_one_run_and_equal_windows_share_their_anchor(texts, length):
    rows, runs, anchors = find_anchored_runs(
        to_utf8(pa.array(texts, pa.binary())), length
    )
    positions, anchor_by_window = [], {}
    for row, (anchor_offset, n_windows, start), anchor in zip(
        rows, runs.view(RUN_DTYPE).tolist(), anchors
    ):
        for pos in range(start, start + n_windows):
            positions.append((row, pos))
            window_anchor = anchor, start + anchor_offset - pos
            assert (
                anchor_by_window.setdefault(
                    texts[row][pos : pos + length], window_anchor
                )
                == window_anchor
            )
    assert positions == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]


def test_spans_match_reference_with_skewed_duplicates_and_edge_case_rows(
    crowded, monkeypatch
):
    passage = make_text(1, 60)
    line = make_text(2, 30)[:96]
    long_text = make_text(3, 60_000, "ta é ko 字 mi ñu re")
    texts = [
        passage,
        None,
        "",
        "short",
        "short",
        "a" * 5_000,
        "ab" * 70,
        passage[:99],
        passage[:100],
        passage[100:],
    ]
    texts += [
        f"{make_text(n, 20)} {line}{n % 2} {make_text(n // 2, 20)}"
        for n in range(100, 250)
    ] + [passage] * 90
    texts += [long_text, f"{long_text[-150:]}!{long_text[:40_000]}", f"{passage} last"]
    rows = [*enumerate(texts[:-1], start=-2), (None, texts[-1])]
    rows += [rows[0], rows[6]]
    random.Random(0).shuffle(rows)

    def spy_map_shards(segments_df, *args):
        max_bytes_per_key.append(
            segments_df.groupBy("key")
            .agg(F.sum(F.length("bytes")).alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )
        return original_map_shards(segments_df, *args)

    max_bytes_per_key = []
    original_map_shards = repeats.map_shards
    monkeypatch.setattr(repeats, "map_shards", spy_map_shards)
    actual = collect_rows(
        find_repeats(
            add_conflicting_columns(documents(crowded, rows)), shard_bytes=1_000
        )
    )
    expected = dict(
        zip(
            [*range(-2, len(texts) - 3), None],
            map(spans_of, reference_duplicate_byte_masks(texts, 100)),
        )
    )
    assert len(actual) == len(rows) and all(
        row["spans"] == expected[row["doc_id"]] for row in actual
    )
    assert max_bytes_per_key[0] <= 1_000
    assert_conflicting_columns_preserved(actual, "spans")


def test_different_texts_with_same_id_keep_one_copy_of_shared_substring(spark):
    repeats_df = find_repeats(
        documents(spark, [(1, "xx0123456789"), (1, "0123456789yyyy")]), length=5
    )
    assert sorted(
        sum(span.end - span.start for span in row.spans) for row in repeats_df.collect()
    ) == [0, 10]


@pytest.mark.parametrize(
    "whole_characters, remains", [(False, b"a\xc3\xa8b"), (True, b"ab")]
)
def test_removes_span_that_splits_multibyte_characters(
    spark, whole_characters, remains
):
    rows = ("aéèb", [{"start": 2, "end": 4}]), ("kept", []), (None, [])
    expr = remove_spans("text", whole_characters=whole_characters)
    assert evaluate_expression(
        spark, expr, f"text string, spans {SPANS_SCHEMA}", *rows
    ) == [remains, b"kept", b""]


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(documents(spark, [])).collect() == []
