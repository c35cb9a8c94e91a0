"""Test terminology, statistics, graph and vector jobs on synthetic tables against hand-computed results."""

from math import sqrt

import pytest
from pytest import approx

from chartloom.plans import corpus, embeddings, molecules, records
from tests.support import write_table


@pytest.fixture
def result_of(spark, tmp_path):
    """Provide a function that runs a job and returns its sorted rows. Pass each table as a header followed by rows."""

    def run_job(job, **tables):
        for table, (header, *rows) in tables.items():
            write_table(
                tmp_path, table, [dict(zip(header.split(), row)) for row in rows]
            )
        return sorted(map(tuple, job(spark, str(tmp_path)).collect()))

    return run_job


def test_code_ancestors_stops_at_missing_parents_and_cycles(result_of):
    codes = [
        ("V", "a", "b", "A"),
        ("V", "b", "c", "B"),
        ("V", "x", "y", "X"),
        ("V", "y", "x"),
        ("W", "c", "d", "C"),
    ]
    assert result_of(
        records.code_ancestors,
        medical_codes=["vocabulary code parent_code name", *codes],
    ) == [
        ("V", "a", "b", 1, "B"),
        ("V", "a", "c", 2, None),
        ("V", "b", "c", 1, None),
        ("V", "x", "y", 1, None),
        ("V", "y", "x", 1, "X"),
        ("W", "c", "d", 1, None),
    ]


def test_code_lookup_inserts_decimal_point_per_vocabulary(result_of):
    events = [("DIAGNOSES_ICD", code) for code in ("4280", "4280", "E8497", "428", "")]
    events += [("PROCEDURES_ICD", "4280"), ("PRESCRIPTIONS", "4280")]
    lookup = [
        "vocabulary code name indication",
        ("ICD9CM", "428.0", "failure"),
        ("NDC", "4280", "pill", "pain"),
    ]
    assert result_of(
        records.code_lookup,
        visit_codes=["source_table code", *events],
        medical_codes=lookup,
    ) == [
        ("ICD9CM", "428", "428", False, None, None, None, 1),
        ("ICD9CM", "4280", "428.0", True, "failure", None, None, 2),
        ("ICD9CM", "E8497", "E849.7", False, None, None, None, 1),
        ("ICD9PROC", "4280", "42.80", False, None, None, None, 1),
        ("NDC", "4280", "4280", True, "pill", None, "pain", 1),
    ]


def test_message_passing_on_path_graph_with_self_loop_and_isolated_node(result_of):
    edges = [(0, 1), (0, 1), (1, 0), (1, 2), (2, 1), (2, 2), (0, 9)]
    nodes = result_of(
        molecules.propagate_node_features,
        molecules=["graph_id atoms edges", (1, [0, 1, 2, 1], edges)],
    )
    assert [(degree, features[:3]) for _, _, degree, features in nodes] == [
        (2, approx([1 / 2, 1 / sqrt(6), 0])),
        (3, approx([1 / sqrt(6), 1 / 3, 1 / 3])),
        (3, approx([0, 1 / 3, 2 / 3])),
        (1, [0, 1, 0]),
    ]


def test_directed_edge_halves_source_feature_in_each_of_three_rounds(result_of):
    graphs = ["graph_id label atoms edges", (1, 1, [0, 1], [(0, 1)]), (2, 0, [], [])]
    message_sum = (1 + 1 / 2 + 1 / 4) / sqrt(2)
    expected = approx([1 / 16, (message_sum + 1) / 2, 0, 0, 0, 0, 0])
    assert result_of(molecules.molecule_embeddings, molecules=graphs) == [
        (1, 1, expected)
    ]


def test_top_words_concatenates_lines_and_breaks_ties_by_code_point(result_of):
    documents = ["doc_id text", (1, "É b B2 a\nb " * 20), (2, "rare " * 19), (3, None)]
    assert result_of(corpus.top_words, documents=documents) == [
        ("ab", 20, 2),
        ("b", 40, 1),
        ("é", 20, 3),
    ]


POINTS = [(0, 1, 0), (0, 5, 0), (0, 0, 2), (1, 3, 4), (1, 0, 0), (None, 1, 1)]
VECTORS = [
    "vec_id label embedding",
    *((n, label, [x, y, *[0] * 62]) for n, (label, x, y) in enumerate(POINTS)),
]


def test_odd_one_out_returns_vector_least_similar_to_mean_direction(result_of):
    assert result_of(embeddings.odd_one_out, embeddings=VECTORS) == [
        (0, 2, approx(1 / sqrt(5)), 3)
    ]


def test_class_similarity_excludes_self_pairs(result_of):
    assert result_of(embeddings.class_similarity, embeddings=VECTORS) == [
        (0, 0, 3, 3, approx(1 / 3)),
        (0, 1, 3, 1, approx((0.6 + 0.6 + 0.8) / 3)),
        (1, 1, 1, 1, None),
    ]
