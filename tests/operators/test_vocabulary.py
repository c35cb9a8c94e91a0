import pytest

from chartloom.operators.vocabulary import (
    PAD,
    UNKNOWN,
    build_vocabulary,
    decode_tokens,
    get_distinct_tokens,
    encode_tokens,
    get_frequent_tokens,
)
from chartloom.sources.tables import create_local_table


@pytest.fixture(scope="module")
def histories(spark):
    rows = [(1, [["b", "a", "b"], [], ["é"]]), (2, []), (3, [["B", UNKNOWN]])]
    return create_local_table(spark, rows, "patient int, visits array<array<string>>")


@pytest.fixture(scope="module")
def vocabulary(histories):
    return build_vocabulary(histories, "visits", specials=[PAD, UNKNOWN])


def test_vocabulary_orders_special_tokens_first_then_by_code_point(vocabulary):
    assert dict(vocabulary.collect()) == {
        PAD: 0,
        UNKNOWN: 1,
        "B": 2,
        "a": 3,
        "b": 4,
        "é": 5,
    }


def test_nested_array_round_trip_preserves_empty_arrays(histories, vocabulary):
    encoded_df = encode_tokens(
        histories, vocabulary, "visits", "indexes", key=["patient"]
    )
    assert dict(encoded_df.collect()) == {1: [[4, 3, 4], [], [5]], 2: [], 3: [[2, 1]]}
    decoded_df = decode_tokens(
        encoded_df, vocabulary, "indexes", "visits", key=["patient"]
    )
    assert dict(decoded_df.collect()) == dict(histories.collect())


@pytest.mark.parametrize("unknown, expected", [("drop", [3]), ("mark", [1, 3])])
def test_out_of_vocabulary_tokens(spark, vocabulary, unknown, expected):
    array_df = create_local_table(
        spark, [(1, ["new", "a"])], "patient int, token array<string>"
    )
    assert (
        encode_tokens(array_df, vocabulary, unknown=unknown, key=["patient"]).first()[
            "token_idx"
        ]
        == expected
    )
    scalar_df = create_local_table(spark, [("new",), ("a",)], "token string")
    assert (
        sorted(
            row["token_idx"]
            for row in encode_tokens(scalar_df, vocabulary, unknown=unknown).collect()
        )
        == expected
    )


def test_encoding_arrays_requires_key(histories, vocabulary):
    with pytest.raises(ValueError, match="key"):
        encode_tokens(histories, vocabulary, "visits")


def test_frequent_and_distinct_tokens(histories):
    assert dict(get_frequent_tokens(histories, "visits", 2).collect()) == {"b": 2}
    patient_tokens = sorted(
        map(tuple, get_distinct_tokens(histories, "visits", by=["patient"]).collect())
    )
    assert patient_tokens == [(1, "a"), (1, "b"), (1, "é"), (3, UNKNOWN), (3, "B")]
