"""Test BM25 ranking against a pure-Python reference that scores every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartloom.llm import jobs, lexical_search
from chartloom.llm.lexical_search import Bm25Params, rank_documents
from chartloom.llm.term_scan import TermScanner
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import documents, make_text, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows, runs


def reference_tokenize(text: str | None) -> list[str]:
    return [
        term.encode().lower().decode()
        for term in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]


def reference_bm25_ranking(
    docs: list[tuple], items: list[tuple], k: int = 50, k1: int = 20, b: int = 50
) -> list[dict]:
    term_freqs = [
        (doc_id, Counter(reference_tokenize(text)))
        for doc_id, text in docs
        if reference_tokenize(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    query_terms = {}
    rows = []
    for item_id, text in items:
        query_terms.setdefault(item_id, set()).update(reference_tokenize(text))
    length_norms = [
        100 - b + b * tf.total() * n_docs // n_terms for _, tf in term_freqs
    ]

    def score_document(terms: set, tf: Counter, norm: int) -> int:
        idf_weights = {
            t: math.floor(1_000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1)))
            for t in terms
            if t in tf
        }
        return sum(
            idf * (10**9 * tf[t] // (1_000 * tf[t] + k1 * norm))
            for t, idf in idf_weights.items()
        )

    for item_id, terms in query_terms.items():
        scored = sorted(
            (-score_document(terms, tf, norm), doc_id is None, doc_id)
            for (doc_id, tf), norm in zip(term_freqs, length_norms)
        )
        for rank, (neg_score, _, doc_id) in enumerate(scored[:k], start=1):
            rows += [
                {
                    "item_id": item_id,
                    "rank": rank,
                    "doc_id": doc_id,
                    "score": -neg_score,
                }
            ] * (neg_score < 0)
    return rows


def queries(spark, rows):
    return create_local_table(spark, rows, "item_id bigint, text string")


@given(
    st.lists(st.text("abAB é.\x00_\n", max_size=30), min_size=1, max_size=5),
    st.integers(1, 40),
)
def test_scanner_counts_whole_terms_across_window_boundaries(texts, window):
    keywords = ["a", "ab", "b", "aba", "é", "aé"]
    result = TermScanner(keywords).scan(pa.array(texts), window)
    expected = Counter(
        (row, term)
        for row, text in enumerate(texts)
        for term in reference_tokenize(text)
        if term in keywords
    )
    assert {
        (row, keywords[term]): n
        for row, term, n in zip(result.rows, result.terms, result.counts)
    } == expected
    assert result.lengths.tolist() == [len(reference_tokenize(text)) for text in texts]


@pytest.mark.parametrize("window", [100, 2**20])
def test_scanner_distinguishes_long_terms_with_same_suffix(window):
    suffix = "x" * 256
    keywords = [suffix, f"a{suffix}", f"bb{suffix}"]
    result = TermScanner(keywords).scan(
        pa.array([f"a{suffix} c{suffix} {suffix} abb{suffix} bb{suffix} A{suffix}"]),
        window,
    )
    assert dict(zip(result.terms, result.counts)) == {
        0: 1,
        1: 2,
        2: 1,
    } and result.lengths == [6]


def test_scores_match_hand_computed_values(spark):
    docs_df = documents(
        spark,
        [(1, "Fever, fever; cough"), (2, "cough"), (3, "feverish rash"), (4, "...")],
    )
    # 3 documents contain terms, 6 in total. The scaled IDF is 980 for "fever" and 470 for "cough".
    # The length norm is 125 for the first document and 75 for the second.
    first_score = 980 * 444_444 + 470 * 285_714
    second_score = 470 * 400_000
    result_df = rank_documents(docs_df, queries(spark, [(7, "FEVER or cough, cough")]))
    assert sorted(map(tuple, result_df.collect())) == [
        (7, 1, 1, first_score),
        (7, 2, 2, second_score),
    ]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    docs = [
        (5, "tie"),
        (None, "tie"),
        (3, "tie"),
        (3, "tie"),
        (-1, "tie"),
        (8, None),
        (9, ""),
        (10, "É é tie_break"),
    ]
    items = [
        (1, "tie"),
        (2, None),
        (3, ""),
        (4, "É"),
        (4, "break"),
        (None, "tie é"),
        (6, "absent"),
        (1, "tie"),
    ]
    result_df = rank_documents(
        add_conflicting_columns(documents(spark, docs)),
        add_conflicting_columns(queries(spark, items)),
        k=5,
    )
    assert_same_rows(result_df, reference_bm25_ranking(docs, items, k=5))


def test_ranking_is_unaffected_by_query_blocks_partitioning_and_skew(crowded):
    docs = [
        (doc_id, make_text(doc_id if doc_id % 3 else 0, 30)) for doc_id in range(600)
    ]
    items = [(item_id, make_text(item_id, 8)) for item_id in range(12)]
    random.Random(0).shuffle(docs)
    result_df = rank_documents(
        documents(crowded, docs),
        queries(crowded, items),
        9,
        Bm25Params(12, 75),
        max_block_bytes=200,
    )
    assert_same_rows(result_df, reference_bm25_ranking(docs, items, 9, k1=12, b=75))


def test_selective_queries_with_shared_terms_fit_in_one_block(spark, monkeypatch):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(400)]
    blocks = []
    original_search = lexical_search._search
    docs = [(doc_id, " ".join(rng.choices(words, k=4))) for doc_id in range(300)]
    items = [(item_id, " ".join(rng.choices(words, k=2))) for item_id in range(500)]
    monkeypatch.setattr(
        lexical_search,
        "_search",
        lambda *args: blocks.append(args[1]) or original_search(*args),
    )
    result_df = rank_documents(
        documents(spark, docs), queries(spark, items), k=3, max_block_bytes=2_000
    )
    assert_same_rows(result_df, reference_bm25_ranking(docs, items, k=3))
    assert [len(block.numbers) for block in blocks] == [500]


def test_sparse_matches_do_not_allocate_dense_score_matrix():
    thresholds = np.full(10**6, 5)
    cells = np.array([10**13, 7, 10**13, 8])
    filtered_cells, sums = lexical_search._sum_and_filter_cells(
        thresholds, cells, np.array([2, 4, 3, 9]), n_rows=10**8
    )
    assert dict(zip(filtered_cells, sums)) == {8: 9, 10**13: 5}


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 50), st.integers(1, 4)), max_size=60
    ),
    st.integers(1, 9),
)
def test_early_flush_preserves_top_k_results_and_ties(hits, max_buffered_rows):
    def get_top_k(rows: list[tuple]) -> list[list[tuple]]:
        return [
            sorted(
                (-score, doc_id)
                for query, doc_id, score in rows
                if query == target_query
            )[:2]
            for target_query in range(4)
        ]

    collector, emitted = lexical_search._TopKCollector(4, 2, max_buffered_rows), []
    for query, doc_id, score in hits:
        if score >= collector.bars[query]:
            emitted += collector.offer(
                pa.table({"query": [query], "doc_id": [doc_id], "score": [score]})
            )
    emitted.append(collector.best())
    assert max(table.num_rows for table in emitted) <= 2 * max_buffered_rows + 1
    assert get_top_k(
        [tuple(row.values()) for table in emitted for row in collect_rows(table)]
    ) == get_top_k(hits)


def test_long_documents_and_queries_are_not_truncated(spark):
    docs = [
        (1, make_text(1, 5_000) + " filler" * 600_000 + " needle"),
        (2, "needle filler"),
        (3, "x" * 3_000_000),
    ]
    items = [(1, "needle filler"), (2, make_text(2, 50_000) + " " + "x" * 3_000_000)]
    assert_same_rows(
        rank_documents(documents(spark, docs), queries(spark, items)),
        reference_bm25_ranking(docs, items),
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "?")], [(1, "a")])]
)
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    result_df = rank_documents(documents(spark, docs), queries(spark, items))
    assert collect_rows(result_df) == [] and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


@runs(jobs.benchmark_matches, "sf0.01")
def test_job_ranking_matches_brute_force_reference(run):
    docs = [(row["doc_id"], row["text"]) for row in run.input("documents")]
    assert_same_rows(
        run.rows,
        reference_bm25_ranking(
            docs, [(row["item_id"], row["text"]) for row in run.input("benchmark")]
        ),
    )
    assert_same_rows(run.rows, run.stated("benchmark_matches"))
