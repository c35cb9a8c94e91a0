from chartloom.functions.arrays import (
    flatten_by_recency,
    flatten_with_separator,
    multi_hot,
    pad_sequences,
    padding_mask,
    reverse_sequences,
)
from tests.support import evaluate_expression

VISITS_SCHEMA = "visits array<array<int>>"
HISTORY = ([[0, 5, 2], [7, 0]],)


def test_multi_hot_ignores_duplicate_and_invalid_codes(spark):
    rows = [([4, 0, 4],), ([],), ([None, -1, 5, 2],)]
    vectors = evaluate_expression(
        spark, multi_hot("codes", 5), "codes array<int>", *rows
    )
    assert vectors == [[1, 0, 0, 0, 1], [0, 0, 0, 0, 0], [0, 0, 1, 0, 0]]
    assert evaluate_expression(
        spark, multi_hot("codes", 0), "codes array<int>", rows[0]
    ) == [[]]


def test_padding_mask_distinguishes_zero_values_from_padding(spark):
    assert evaluate_expression(
        spark, pad_sequences("visits", 3, 4), VISITS_SCHEMA, HISTORY
    ) == [[[0, 5, 2, 0], [7, 0, 0, 0], [0] * 4]]
    assert evaluate_expression(
        spark, padding_mask("visits", 3, 4), VISITS_SCHEMA, HISTORY
    ) == [[[1, 1, 1, 0], [1, 1, 0, 0], [0] * 4]]


def test_pad_sequences_does_not_truncate(spark):
    assert evaluate_expression(
        spark, pad_sequences("visits", 1, 1), VISITS_SCHEMA, HISTORY
    ) == list(HISTORY)


def test_reverse_sequences_keeps_padding_last(spark):
    reversed_visits = reverse_sequences(pad_sequences("visits", 3, 3), 2)
    assert evaluate_expression(spark, reversed_visits, VISITS_SCHEMA, HISTORY) == [
        [[7, 0, 0], [0, 5, 2], [0, 0, 0]]
    ]


def test_flatten_inserts_separator_only_between_visits(spark):
    histories = [([["a", "b"], [], ["c"]],), ([["a"]],), ([],)]
    flattened = evaluate_expression(
        spark,
        flatten_with_separator("visits"),
        "visits array<array<string>>",
        *histories
    )
    assert flattened == [["a", "b", "<gap>", "<gap>", "c"], ["a"], []]


def test_flatten_by_recency_indexes_from_latest_visit(spark):
    tagged_codes = flatten_by_recency(
        "visits", lambda code, recency: code + 100 * recency
    )
    assert evaluate_expression(spark, tagged_codes, VISITS_SCHEMA, HISTORY) == [
        [7, 0, 100, 105, 102]
    ]
