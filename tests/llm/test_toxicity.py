import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartloom.llm.chain import fit_chain_crf, forward_backward
from chartloom.llm.toxicity import fit_toxicity, score_toxicity
from chartloom.llm.words import split_words
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_toxic_text,
    make_text,
    add_conflicting_columns,
)
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_marginals_match_brute_force_enumeration():
    scores = np.random.default_rng(0).normal(0, 2, 11)
    coupling = 1.3
    offsets = np.array([0, 4, 4, 5, 11])
    tag_sequences = np.array(list(itertools.product((0, 1), repeat=11)))
    adjacent_pairs = (
        tag_sequences
        * np.roll(tag_sequences, 1, axis=1)
        * ~np.isin(np.arange(11), offsets)
    )
    weights = np.exp(tag_sequences @ scores + coupling * adjacent_pairs.sum(axis=1))
    posterior = forward_backward(scores, coupling, offsets)
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))
    assert posterior.marked == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.marked_with_previous == pytest.approx(
        weights @ adjacent_pairs / weights.sum()
    )


@pytest.mark.parametrize("coupling", [-40.0, 40.0])
def test_forward_backward_is_stable_on_long_sequence_with_extreme_scores(coupling):
    marginals = forward_backward(
        np.tile([-99.0, 99.0, 99.0], 100_000), coupling, np.array([0, 300_000])
    ).marked
    assert ((marginals >= 0) & (marginals <= 1)).all()


def test_crf_tags_ambiguous_word_from_context():
    neutral, toxic, ambiguous = 1, 2, 3
    words = np.tile(
        [neutral, toxic, ambiguous, neutral, neutral, ambiguous, neutral], 50
    ).astype(np.uint64)[None]
    labels = np.tile([0, 1, 1, 0, 0, 0, 0], 50) > 0
    offsets = np.arange(0, 351, 7)
    assert np.array_equal(
        fit_chain_crf(words, labels, offsets, 0.1).marginals(words, offsets) > 0.5,
        labels,
    )


def test_word_features_ignore_case_and_position():
    words = split_words(pa.array(["", "😀 Über-all", "x über"]))
    assert (
        words.bounds.tolist() == [0, 0, 2, 4]
        and (words.features[:, 0] == words.features[:, 3]).all()
    )
    spans = pa.array([None, [{"start": 5, "end": 99}], [{"start": 1, "end": 2}]])
    assert [array.tolist() for array in words.runs(words.overlapping(spans))] == [
        [1],
        [2],
        [10],
    ]


def test_detects_words_in_lines_repeated_within_document():
    words = split_words(pa.array(["a b c\na b c\na b d", "a b c"]))
    assert words.echoes(np.array([1, 4, 7, 10])).tolist() == [4]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic documents, a third of which are near-duplicates of one toxic text containing a rare benign word."""
    duplicated_text = f"{make_toxic_text(0, 80)} zebra"
    texts = [make_text(n, 20 + n) for n in range(100)] + [
        make_toxic_text(n, n - 80) for n in range(100, 140)
    ]
    texts += [f"{duplicated_text} {make_text(n, 1)}" for n in range(70)] + [None, ""]
    labels = [(n, int(n >= 100)) for n in range(len(texts))] + [
        (None, 1),
        (0, None),
        (999, 1),
    ]
    return fit_toxicity(
        add_conflicting_columns(documents(spark, enumerate(texts))),
        create_local_table(spark, labels, LABEL_SCHEMA),
    )


def test_scores_and_spans_for_unseen_and_edge_case_texts(spark, model):
    long_text = make_text(7, 100_000)
    texts = {
        1: "😀 tako FRUMWIT, mire gronkle! su blarghax",
        2: f"zebra zebra {make_text(500, 30)} zebra",
        3: long_text,
    }
    texts |= {4: f"{long_text} gronkle", 5: None, 6: "", None: "?!"}
    rows = collect_rows(
        score_toxicity(
            add_conflicting_columns(documents(spark, [*texts.items(), (1, texts[1])])),
            model,
        )
    )
    scores = {row["doc_id"]: row["score"] for row in rows}
    span_texts = {
        row["doc_id"]: [
            row["text"][span["start"] : span["end"]] for span in row["spans"]
        ]
        for row in rows
    }
    assert len(rows) == 8 and scores[1] > 0.7 > 0.1 > max(scores[2], scores[3])
    assert scores[5] == scores[6] == scores[None] == 0
    assert span_texts == dict.fromkeys(texts, []) | {
        1: ["FRUMWIT", "gronkle", "blarghax"],
        4: ["gronkle"],
    }
    assert_conflicting_columns_preserved(rows, "score", "spans")


def test_document_score_matches_brute_force_enumeration(spark, model):
    crf, (bias, toxic_count_weight, word_count_weight) = (
        model.chain.value,
        model.score_weights,
    )
    texts = ["tako frumwit mire su gronkle no", "ta ko mi re su no ha li", "blarghax"]
    for row in collect_rows(score_toxicity(documents(spark, enumerate(texts)), model)):
        features = split_words(pa.array([row["text"]])).features
        scores = crf.bias + sum(
            crf.weights[crf.features.find(keys)] for keys in features
        )
        tag_sequences = np.array(list(itertools.product((0, 1), repeat=len(scores))))
        weights = np.exp(
            tag_sequences @ scores
            + crf.coupling * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        )
        soft_toxic_count = np.square(weights @ tag_sequences / weights.sum()).sum()
        logit = (
            bias
            + toxic_count_weight * np.log1p(soft_toxic_count)
            + word_count_weight * np.log1p(len(scores))
        )
        assert row["score"] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_scoring_is_single_pass_and_handles_invalid_utf8(spark, model, capsys):
    # The bytes are deliberately invalid UTF-8.
    scored_df = score_toxicity(
        spark.range(1).select(F.unhex(F.lit("74FF61")).cast("string").alias("text")),
        model,
    )
    assert (
        scored_df.select("spans").collect() == [([],)]
        and scored_df.limit(0).collect() == []
    )
    scored_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("each_step(") == 1 and "Exchange" not in plan


def test_model_fitted_without_labels_predicts_no_toxicity(spark):
    empty_model = fit_toxicity(
        documents(spark, []), create_local_table(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(
        documents(spark, [(1, "gronkle")]), empty_model
    ).collect() == [(1, "gronkle", 0.0, [])]
