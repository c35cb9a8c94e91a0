import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from chartloom.plans import corpus, embeddings
from chartloom.plans.corpus.questions import answer_questions
from chartloom.plans.embeddings.visits import embed_visits, pool_visits
from chartloom.sources.tables import create_local_table
from tests.support import (
    assert_principal_coordinates,
    get_data_folder,
    group_rows,
    compute_recall_at_k,
    collect_rows,
    runs,
)


def count_frequent_words(run):
    counts = Counter(
        word
        for document in run.stated("clean_corpus_tokens")
        for word in document["words"]
    )
    return {word: count for word, count in counts.items() if count >= 20}


def languages(run):
    """Return a word-to-language mapping for words that occur in exactly one language."""
    language_by_doc = {
        document["doc_id"]: document["lang"]
        for document in run.input("documents", "doc_id", "lang")
    }
    languages_by_word = defaultdict(set)
    for document in run.stated("clean_corpus_tokens"):
        for word in set(document["words"]):
            languages_by_word[word].add(language_by_doc[document["doc_id"]])
    return {
        word: langs.pop()
        for word, langs in languages_by_word.items()
        if len(langs) == 1
    }


def read_valid_vectors(run):
    """Return the valid input vectors in result row order."""
    vectors_by_id = {row["vec_id"]: row["v"] for row in run.stated("finite_vectors")}
    assert sorted(vectors_by_id) == sorted(row["vec_id"] for row in run.rows)
    return np.array([vectors_by_id[row["vec_id"]] for row in run.rows])


@runs([corpus.word_vectors, corpus.word_map], "sf0.01", "awkward")
def test_output_includes_all_frequent_words(run):
    assert {
        row["word"]: row["n_occurrences"] for row in run.rows
    } == count_frequent_words(run)


@runs(corpus.word_vectors, "sf0.01")
def test_same_language_words_have_higher_cosine_similarity(run):
    language_by_word = languages(run)
    rows = [row for row in run.rows if row["word"] in language_by_word]
    unit_vectors = np.array(
        [row["vector"] / np.linalg.norm(row["vector"]) for row in rows]
    )
    labels = np.array([language_by_word[row["word"]] for row in rows])
    same_language = labels[:, None] == labels
    assert (unit_vectors @ unit_vectors.T)[np.triu(same_language, 1)].mean() > (
        unit_vectors @ unit_vectors.T
    )[~same_language].mean() + 0.1


@pytest.fixture(scope="module")
def vector_of(spark):
    return {
        row["word"]: row["vector"]
        for row in collect_rows(corpus.word_vectors(spark, get_data_folder("sf0.01")))
    }


@runs(corpus.word_map, "sf0.01")
def test_word_map_matches_pca_projection(run, vector_of):
    assert_principal_coordinates(run.rows, [vector_of[row["word"]] for row in run.rows])


@runs(corpus.named_word_questions, "sf0.01")
def test_word_query_returns_exact_nearest_neighbours(run, vector_of):
    answers = group_rows(sorted(run.rows, key=lambda row: row["rank"]), "question")
    cosines = {
        word: np.dot(vector, vector_of["und"])
        for word, vector in vector_of.items()
        if word != "und"
    }
    nearest = sorted(cosines, key=cosines.get, reverse=True)[:10]
    assert [(row["word"], row["cosine"]) for row in answers["und"]] == [
        (w, approx(cosines[w])) for w in nearest
    ]
    assert len(answers) == 8 and answers["der und les blood"][0]["unknown_words"] == [
        "blood"
    ]


def test_answer_questions_matches_hand_computed_results(spark):
    vectors = [
        ("b", [0.0, 2.0]),
        ("a", [0.0, 1.0]),
        ("east", [3.0, 0.0]),
        ("west", [-1.0, 0.0]),
    ]
    questions = ["east", "b x east a y a", "west east", "x", ""]
    answers_df = answer_questions(
        create_local_table(spark, vectors, "word string, vector array<double>"),
        questions,
        2,
        size=2,
    )
    assert sorted(answers_df.collect()) == [
        ("", 0, None, None, []),
        ("b x east a y a", 1, "east", approx(1 / math.sqrt(5)), ["x", "y"]),
        ("b x east a y a", 2, "a", approx(2 / math.sqrt(5)), ["x", "y"]),
        ("b x east a y a", 3, "b", approx(2 / math.sqrt(5)), ["x", "y"]),
        ("east", 1, "a", 0.0, []),
        ("east", 2, "b", 0.0, []),
        ("west east", 1, "east", 0.0, []),
        ("west east", 2, "west", 0.0, []),
        ("x", 0, None, None, ["x"]),
    ]


@runs(corpus.similar_words, "sf0.01")
def test_similar_words_mostly_share_a_language(run):
    assert Counter(row["word"] for row in run.rows) == dict.fromkeys(
        count_frequent_words(run), 10
    )
    language_by_word = languages(run)
    pairs = [
        (language_by_word.get(row["word"]), language_by_word.get(row["similar_word"]))
        for row in run.rows
    ]
    assert np.mean([left == right for left, right in pairs if left and right]) > 0.8


@runs(corpus.similar_words, "sf0.01")
def test_similar_words_recall_is_at_least_90_percent(run, vector_of):
    assert (
        compute_recall_at_k(
            [(row["word"], row["similar_word"]) for row in run.rows], vector_of
        )
        >= 0.9
    )


@runs(embeddings.approx_nearest_vectors, "sf0.1", "awkward")
def test_approximate_neighbours_meet_similarity_and_recall_thresholds(run):
    valid_rows = [row for row in run.stated("finite_vectors") if row["norm"] > 0]
    unit_vectors = np.array([np.divide(row["v"], row["norm"]) for row in valid_rows])
    assert Counter(row["vec_id"] for row in run.rows) == {
        row["vec_id"]: 10 for row in valid_rows
    }
    assert (
        np.sort(unit_vectors @ unit_vectors.T)[:, -11:-1].mean()
        - np.mean(run.table["cosine"])
        < 0.03
    )
    pairs = [(row["vec_id"], row["neighbor_id"]) for row in run.rows]
    vectors = {r["vec_id"]: r["v"] for r in valid_rows}
    sampled_recall = max(
        row["recall"] for row in run.stored("reports/neighbour_search")
    )
    assert (
        0.9 <= compute_recall_at_k(pairs, vectors) == approx(sampled_recall, abs=0.02)
    )


@runs(embeddings.cluster_embeddings, "sf0.1", "awkward")
def test_clusters_have_converged(run):
    vectors = read_valid_vectors(run)
    clusters = run.table["cluster"].to_numpy()
    distances = np.array(
        [
            ((vectors - vectors[clusters == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in (0, 1)
        ]
    )
    assert min(run.rows, key=lambda row: row["vec_id"])["cluster"] == 0
    assert np.mean(distances.argmin(axis=0) == clusters) >= 0.99
    assert run.table["sq_distance"].to_numpy() == approx(np.choose(clusters, distances))
    assert run.stored("reports/cluster_separation")[0]["within_ss"] == approx(
        np.choose(clusters, distances).sum()
    )


@runs(embeddings.project_embeddings, "sf0.01", "awkward")
def test_projection_variances_match_top_two_eigenvalues(run):
    variances = np.linalg.eigvalsh(np.cov(read_valid_vectors(run).T))[::-1]
    coordinates = np.array([run.table["x"], run.table["y"]])
    assert np.allclose(coordinates.mean(axis=1), 0) and np.allclose(
        np.cov(coordinates), np.diag(variances[:2])
    )


def test_code_vectors_are_summed_per_visit_then_attention_pooled(spark):
    key_schema = "subject_id int, hadm_id int"
    diagnosis_rows = [
        (1, 10, "a"),
        (1, 10, "a"),
        (1, 10, "b"),
        (1, 20, "b"),
        (1, 20, "?"),
    ]
    codes_df = create_local_table(spark, diagnosis_rows, f"{key_schema}, code string")
    vectors_df = create_local_table(
        spark,
        [("a", [1.0, 0.0]), ("b", [2.0, 4.0])],
        "code string, vector array<double>",
    )
    embedded_df = embed_visits(codes_df, vectors_df, size=2)
    assert sorted(map(tuple, embedded_df.collect())) == [
        (10, 1, 2, [3.0, 4.0]),
        (20, 1, 1, [2.0, 4.0]),
    ]

    admission_rows = [(1, 10, datetime(2202, 1, 1)), (1, 20, datetime(2201, 1, 1))]
    large_score = 5000 + F.when(F.col("hadm_id") == 10, math.log(3)).otherwise(0)
    scored_df = embedded_df.withColumns(
        {"score": large_score, "gate": F.lit([1.0, 0.5])}
    )
    pooled_df = pool_visits(
        scored_df,
        create_local_table(
            spark, admission_rows, f"{key_schema}, admittime timestamp_ntz"
        ),
        size=2,
    )
    expected = {
        "subject_id": 1,
        "hadm_ids": [10, 20],
        "alphas": approx([0.75, 0.25]),
        "context": approx([2.75, 2.0]),
    }
    assert collect_rows(pooled_df) == [expected]
