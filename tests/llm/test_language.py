import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm.context_tree import longest_grams
from chartloom.llm.language import fit_languages, identify_languages
from chartloom.llm.texts import to_utf8
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    add_conflicting_columns,
)
from tests.support import collect_rows

MODEL_ORDER = 3
SYLLABLES = {"north": "ta ko mi re su no", "south": "é ña ço mi lu za"}
TRAINING_SAMPLES = [
    (lang, make_text(seed, 60, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(5)
]


def create_training_df(spark, rows=TRAINING_SAMPLES):
    return add_conflicting_columns(
        create_local_table(spark, rows, "lang string, text string")
    )


def reference_code_length(text: str, language: str) -> float:
    """Compute the code length in bits, one byte at a time, using PPM escape method C with exclusion."""
    counts = defaultdict(Counter)
    for sample in (
        sample.encode() for lang, sample in TRAINING_SAMPLES if lang == language
    ):
        for pos, byte in enumerate(sample):
            for order in range(min(MODEL_ORDER, pos) + 1):
                counts[sample[pos - order : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for context_counts in filter(
            None,
            (
                counts[data[pos - order : pos]]
                for order in range(min(MODEL_ORDER, pos), -1, -1)
            ),
        ):
            total = len(context_counts) + sum(
                n for symbol, n in context_counts.items() if symbol not in excluded
            )
            bits -= math.log2(context_counts.get(byte, len(context_counts)) / total)
            if byte in context_counts:
                break
            excluded |= set(context_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    return fit_languages(
        create_training_df(
            spark, [*TRAINING_SAMPLES, (None, "qqq"), ("north", None), ("mute", "123")]
        ),
        order=MODEL_ORDER,
    )


def test_code_lengths_match_reference(spark, models):
    texts = [
        make_text(9, 30, SYLLABLES["north"]),
        make_text(9, 30, SYLLABLES["south"]),
        "mi",
        "qx tako ñaço 字",
    ]
    for row in collect_rows(
        identify_languages(documents(spark, enumerate(texts)), models)
    ):
        bits = {lang: reference_code_length(row["text"], lang) for lang in SYLLABLES}
        assert (row["lang_pred"], row["bits"]) == (
            min(bits, key=bits.get),
            pytest.approx(min(bits.values())),
        )
        assert row["score"] == pytest.approx(
            1 / sum(2 ** (row["bits"] - code_length) for code_length in bits.values())
        )


@pytest.mark.parametrize("context", [b"", b"t", b"ako", b"qqo", b"qqq"])
def test_byte_probabilities_sum_to_one(models, context):
    texts = to_utf8(pa.array([context + bytes([byte]) for byte in range(256)]))
    bits = models.trees.value["north"].code_lengths(
        longest_grams(texts, MODEL_ORDER)[texts.bounds[1:] - 1]
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_handles_edge_case_rows_and_long_mixed_language_text(spark, models):
    mostly_south = f"{make_text(1, 50_000, SYLLABLES['north'])} {make_text(2, 200_000, SYLLABLES['south'])}"
    texts = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, "TAKO, RESU!"),
        (4, "TAKO, RESU!"),
        (None, mostly_south),
    ]
    rows = collect_rows(
        identify_languages(add_conflicting_columns(documents(spark, texts)), models)
    )
    predictions = {row["doc_id"]: row["lang_pred"] for row in rows}
    assert predictions == {1: "und", 2: "und", 3: "und", 4: "north", None: "south"}
    assert len(rows) == 6 and all(
        row["score"] == 0 for row in rows if row["lang_pred"] == "und"
    )
    assert_conflicting_columns_preserved(rows, "score")
    assert identify_languages(documents(spark, []), models).collect() == []


def test_pruned_models_identify_languages_and_break_ties_alphabetically(spark):
    duplicate_samples = [
        ("another north", text) for lang, text in TRAINING_SAMPLES if lang == "north"
    ]
    pruned_models = fit_languages(
        create_training_df(spark, TRAINING_SAMPLES + duplicate_samples), max_grams=150
    )
    docs_df = documents(
        spark,
        enumerate(make_text(9, 30, syllables) for syllables in SYLLABLES.values()),
    )
    predictions = (
        identify_languages(docs_df, pruned_models)
        .orderBy("doc_id")
        .select("lang_pred", "score")
        .collect()
    )
    assert predictions == [("another north", 0.5), ("south", 1.0)]


@pytest.mark.parametrize("max_grams", [0, 300])
def test_code_lengths_are_exact_when_counts_exceed_broadcast_limit(crowded, max_grams):
    texts = [
        make_text(9, 30, SYLLABLES["north"]),
        make_text(9, 30, SYLLABLES["south"]),
        "mi",
        "qx tako ñaço 字",
    ] * 2
    models = fit_languages(
        create_training_df(crowded), order=MODEL_ORDER, max_grams=max_grams
    )
    rows = collect_rows(
        identify_languages(
            add_conflicting_columns(
                documents(crowded, enumerate([*texts, None, "12"]))
            ),
            models,
        )
    )
    assert len(rows) == 10
    assert_conflicting_columns_preserved(rows, "score")
    for row in rows:
        if row["text"] not in texts:
            assert (row["lang_pred"], row["score"], row["bits"]) == ("und", 0, 0)
            continue
        bits = {lang: reference_code_length(row["text"], lang) for lang in SYLLABLES}
        assert (row["lang_pred"], row["bits"]) == (
            min(bits, key=bits.get),
            pytest.approx(min(bits.values())),
        )
        assert row["score"] == pytest.approx(
            1 / sum(2 ** (row["bits"] - code_length) for code_length in bits.values())
        )
    assert identify_languages(documents(crowded, []), models).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    result_df = identify_languages(
        documents(spark, [(1, "tako")]), fit_languages(create_training_df(spark, []))
    )
    assert result_df.select("lang_pred", "score").collect() == [("und", 0.0)]
