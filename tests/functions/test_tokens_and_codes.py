from chartloom.functions.codes import (
    icd9_category,
    normalize_icd9,
    pack_codes,
    unpack_codes,
)
from chartloom.functions.text import clean_tokens
from chartloom.functions.tokens import numeric_token, text_token
from tests.support import evaluate_expression


def test_numeric_token_counts_bin_edges_at_or_below_value(spark):
    edges = [2.0, 3.0, 4.0, 5.0, 6.0, 6.0, 7.0, 8.0, 9.0, 10.0]
    rows = [(7, float(value), edges) for value in range(1, 11)] + [(7, 1.0, None)]
    tokens = evaluate_expression(
        spark,
        numeric_token("item", "x", "edges"),
        "item int, x double, edges array<double>",
        *rows,
    )
    assert tokens == [
        f"7_{bin_index}" for bin_index in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10)
    ] + [None]


def test_text_token_replaces_only_the_first_space(spark):
    rows = [(7, text) for text in ("See Lab Comments", " É", "", None)]
    tokens = evaluate_expression(
        spark, text_token("item", "text"), "item int, text string", *rows
    )
    assert tokens == ["7_see_lab comments", "7__é", "7_", None]


def test_icd9_category(spark):
    codes = [("E8497",), ("e8497",), ("V4581",), ("0389",), ("42",)]
    assert evaluate_expression(spark, icd9_category("code"), "code string", *codes) == [
        "E849",
        "e84",
        "V45",
        "038",
        "42",
    ]


def test_normalize_icd9(spark):
    cases = {
        ("4280", "ICD9CM"): "428.0",
        ("428", "ICD9CM"): "428",
        ("42.80", "ICD9CM"): "42.80",
        ("E8497", "ICD9CM"): "E849.7",
        ("E849", "ICD9CM"): "E849",
        ("3961", "ICD9PROC"): "39.61",
        ("00123", "NDC"): "00123",
    }
    normalized = evaluate_expression(
        spark, normalize_icd9("code", "kind"), "code string, kind string", *cases
    )
    assert normalized == list(cases.values())


def test_pack_and_unpack_codes_round_trip(spark):
    rows = [([3, 0, 12],), ([],), (None,)]
    assert evaluate_expression(
        spark, pack_codes("codes"), "codes array<int>", *rows
    ) == ["3;0;12", "", None]
    assert evaluate_expression(
        spark, unpack_codes(pack_codes("codes")), "codes array<int>", *rows
    ) == [[3, 0, 12], [], None]


def test_clean_tokens(spark):
    texts = [("B-12 Dose.",), ("line\r\nbreak\tÉté",), ("1, 2",), (None,)]
    assert evaluate_expression(spark, clean_tokens("text"), "text string", *texts) == [
        ["b", "dose"],
        ["linebreak", "été"],
        [],
        [],
    ]
    assert evaluate_expression(
        spark, clean_tokens("text", newline=" "), "text string", texts[1]
    ) == [["line", "break", "été"]]
