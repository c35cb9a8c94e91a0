"""Test each corpus job on full sample tables against a brute-force reference or held-out labels."""

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartloom.llm import jobs
from tests.llm.corpora import (
    reference_substring_edit_distance,
    reference_simhash,
    reference_duplicate_byte_masks,
    reference_connected_components,
    spans_of,
    reference_nearest_neighbours,
)
from tests.support import assert_same_rows, group_rows, compute_pairwise_auc, runs


def read_document_texts(run) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in run.input("documents", "doc_id", "text")
        )
    )


def count_tokens_by_doc(texts: dict[int, str]) -> dict[int, int]:
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return dict(
        zip(
            texts,
            map(
                len,
                tokenizer.encode_batch(list(texts.values()), add_special_tokens=False),
            ),
        )
    )


@runs(jobs.toxicity_scores, "sf0.1", "sf0.01")
def test_toxicity_scores_classify_held_out_documents(run):
    labels = {row["doc_id"]: row["toxic"] for row in run.input("labels")}
    assert sorted(row["doc_id"] for row in run.rows) == list(read_document_texts(run))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in run.rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in run.rows
    )
    held_out_rows = [
        row for row in run.rows if row["held_out"] and row["doc_id"] in labels
    ]
    y_true, y_pred = np.array(
        [(labels[row["doc_id"]], row["predicted"]) for row in held_out_rows]
    ).T
    assert compute_pairwise_auc([row["score"] for row in held_out_rows], y_true) > 0.95
    assert y_pred[y_true == 1].mean() > 0.8 and y_pred[y_true == 0].mean() < 0.01


@runs(jobs.curve_neighbours, "sf0.1")
def test_curve_search_recall_is_at_least_90_percent(run):
    vectors = {row["vec_id"]: row["embedding"] for row in run.input("embeddings")}
    rows_by_query = group_rows(run.rows, "query_id")
    hits = 0
    assert set(rows_by_query) == {vec_id for vec_id in vectors if vec_id % 100 == 0}
    for query_id, rows in rows_by_query.items():
        neighbours = [
            (row["score"], row["vec_id"])
            for row in sorted(rows, key=lambda row: row["rank"])
        ]
        exact_distances = {
            vec_id: distance
            for distance, vec_id in reference_nearest_neighbours(
                vectors, query_id, len(vectors)
            )
        }
        assert len(neighbours) == 10 and neighbours == sorted(neighbours)
        assert all(
            score == pytest.approx(exact_distances[vec_id], rel=1e-14)
            for score, vec_id in neighbours
        )
        hits += len(
            {vec_id for _, vec_id in neighbours} & set(list(exact_distances)[:10])
        )
    assert hits >= 0.9 * len(run.rows)


@runs(jobs.page_articles, "sf0.01")
def test_page_articles_extracts_article_element_text(run):
    def extract_article(page: dict) -> dict:
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    assert_same_rows(run.rows, [extract_article(page) for page in run.input("pages")])


@runs(jobs.document_languages, "sf0.01")
def test_identifies_language_of_held_out_documents(run):
    languages = {
        row["doc_id"]: row["lang"] for row in run.input("documents", "doc_id", "lang")
    }
    assert sorted(row["doc_id"] for row in run.rows) == sorted(languages)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in run.rows
    )
    assert all(0 <= row["score"] <= 1 for row in run.rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in run.rows
                if row["held_out"]
            ]
        )
        > 0.98
    )


@runs(jobs.packed_sequences, "sf0.01")
def test_packing_assigns_all_tokens_with_high_bin_utilization(run):
    packed_token_counts = {
        doc_id: sum(row["n_tokens"] for row in rows)
        for doc_id, rows in group_rows(run.rows, "doc_id").items()
    }
    bins = group_rows(run.rows, "bin_id").values()
    assert packed_token_counts == count_tokens_by_doc(read_document_texts(run))
    assert all(sum(row["n_tokens"] for row in rows) <= 2_048 for rows in bins)
    assert all(
        len({row[name] for row in rows}) == len(rows)
        for rows in bins
        for name in ("source", "cluster_id")
    )
    assert sum(packed_token_counts.values()) / (2_048 * len(bins)) > 0.98


@runs(jobs.repeated_passages, "sf0.01")
def test_repeated_passages_match_brute_force_reference(run):
    texts = read_document_texts(run)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(mask),
            "n_removed": int(mask.sum()),
            "n_spans": len(spans_of(mask)),
            "kept_sha256": hashlib.sha256(
                np.frombuffer(text.encode(), np.uint8)[~mask]
            ).hexdigest(),
        }
        for (doc_id, text), mask in zip(
            texts.items(), reference_duplicate_byte_masks(list(texts.values()), 100)
        )
    ]
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)
    assert_same_rows(run.rows, expected)


@runs(jobs.near_copy_groups, "sf0.01")
def test_near_duplicate_groups_match_brute_force_reference(run):
    texts = read_document_texts(run)
    fingerprints = [reference_simhash(text) for text in texts.values()]
    expected = zip(
        texts,
        fingerprints,
        reference_connected_components(list(texts), fingerprints, 2),
    )
    assert_same_rows(
        run.rows,
        [
            {"doc_id": doc_id, "fingerprint": f"{fp:016x}", "component_id": component}
            for doc_id, fp, component in expected
        ],
    )


@runs(jobs.url_verdicts, "sf0.01")
def test_url_verdicts_match_reference_query(run):
    assert {row["verdict"] for row in run.rows} == {"allow", "block"}
    assert_same_rows(run.rows, run.stated("url_verdicts"))


@runs(jobs.benchmark_leaks, "sf0.01")
def test_benchmark_leaks_include_all_exact_matches_and_no_false_positives(run):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    texts = read_document_texts(run)
    items = {
        row["item_id"]: normalize_text(row["text"]) for row in run.input("benchmark")
    }
    assert sorted(row["doc_id"] for row in run.rows) == list(texts) and any(
        row["contaminated"] for row in run.rows
    )
    for row in run.rows:
        text, normalized = texts[row["doc_id"]], normalize_text(texts[row["doc_id"]])
        assert {leak["item_id"] for leak in row["leaks"]} >= {
            item_id for item_id, item in items.items() if item in normalized
        }
        for leak in row["leaks"]:
            excerpt = normalize_text(text[leak["start"] : leak["end"]])
            assert (
                len(excerpt) > 60
                and reference_substring_edit_distance(excerpt, items[leak["item_id"]])
                <= leak["edits"]
            )


@runs(jobs.document_token_counts, "sf0.01")
def test_token_counts_match_tokenizer(run):
    texts = read_document_texts(run)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(texts[doc_id].encode()),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > 1_024,
        }
        for doc_id, n_tokens in count_tokens_by_doc(texts).items()
    ]
    assert_same_rows(run.rows, expected)
