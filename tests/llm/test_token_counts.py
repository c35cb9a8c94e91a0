import json
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartloom.llm.pretokens import (
    ByteLevelBpe,
    TokenCountTable,
    TwoStageTokenizer,
    load_two_stage_tokenizer,
)
from chartloom.llm.texts import split_at_word_boundaries, from_utf8, totals, to_utf8
from chartloom.llm.token_counts import count_tokens, build_token_length_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    add_conflicting_columns,
)
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u2003\x1c\x85\0'stdmS1²!é字\u0301😀",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|end",
]
OTHER_TOKENIZER_FILES = ["word_bpe_49k.json", "piece_bpe_32k.model"]


def read_tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module")
def parts() -> ByteLevelBpe:
    return ByteLevelBpe(read_tokenizer_definition())


@settings(max_examples=400)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        ),
        min_size=1,
        max_size=4,
    )
)
def test_summed_pretoken_counts_match_reference_tokenizer(tokenizer, parts, texts):
    pretokens, offsets, n_added_tokens = parts.cut(pa.array(texts))
    counts = np.array(
        [parts.n_tokens(pretoken) for pretoken in from_utf8(pretokens).to_pylist()], int
    )
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert (totals(counts, offsets) + n_added_tokens).tolist() == expected


def test_pretokenization_handles_apostrophes_and_whitespace(parts):
    pretokens = from_utf8(
        parts.cut(pa.array(["we'll've it's 's!'t\n'dx  a\n\n", "'", "s"])).pieces
    ).to_pylist()
    assert b"|".join(pretokens) == b"we|'ll|'ve| it|'s| '|s|!'|t|\n|'d|x| | a|\n\n|'|s"


def test_lookup_table_requires_exact_pretoken_match():
    known = [b"a", b"12345678", b"123456789012345"]
    unknown = [b"a\0", b"1234567", b"123456789012346", b"1234567890123456"]
    table = TokenCountTable(to_utf8(pa.array(known)), np.array([1, 2, 3]))
    assert table.look_up(to_utf8(pa.array(unknown + known))).tolist() == [
        0,
        0,
        0,
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("sizes", [{}, {"table_size": 3, "cache_size": 5}])
def test_edge_case_counts_are_independent_of_table_and_cache_size(
    spark, tokenizer, sizes
):
    texts = [
        (1, None),
        (2, ""),
        (3, "a<|endoftext|> b"),
        (3, "a<|endoftext|> b"),
        (None, "x" * 9_999),
    ]
    rows = collect_rows(
        count_tokens(
            add_conflicting_columns(
                documents(spark, [*texts, (4, make_text(0, 100_000))])
            ),
            **sizes,
        )
    )
    assert len(rows) == 6
    assert all(
        row["n_tokens"]
        == len(tokenizer.encode(row["text"] or "", add_special_tokens=False))
        for row in rows
    )
    assert_conflicting_columns_preserved(rows, "n_tokens")


def test_lookup_table_contains_common_variants_of_frequent_words(tokenizer, parts):
    frequent = [
        " the",
        "the",
        " The",
        " hospital",
        "hospital",
        " patients",
        "patients",
        ",",
    ]
    rare = [" komiresu"]
    counts = (
        build_token_length_table(parts, 2**15)
        .look_up(to_utf8(pa.array(frequent + rare)))
        .tolist()
    )
    assert (
        counts
        == [
            *(
                len(tokenizer.encode(word, add_special_tokens=False))
                for word in frequent
            ),
            0,
        ]
        and 2 in counts
    )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 9),
)
def test_chunking_text_preserves_token_count(tokenizer, texts, chunk_size):
    chunks, offsets = split_at_word_boundaries(pa.array(texts), chunk_size)
    counts = np.array(
        [
            len(tokenizer.encode(chunk, add_special_tokens=False))
            for chunk in chunks.to_pylist()
        ]
    )
    assert totals(counts, offsets).tolist() == [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def test_count_tokens_runs_as_one_single_stage_job(spark):
    sc = spark.sparkContext
    docs_df = spark.range(0, 2_000, 1, 4).selectExpr(
        "repeat(concat(id, ' '), 9) AS text"
    )
    sc.setLocalProperty("spark.jobGroup.id", "token counts")
    try:
        assert len(count_tokens(docs_df).collect()) == 2_000
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    [job_id] = sc.statusTracker().getJobIdsForGroup("token counts")
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1


def test_count_tokens_handles_empty_input_and_does_not_shuffle(spark, capsys):
    counts_df = count_tokens(spark.range(0).selectExpr("string(id) AS text"))
    counts_df.explain()
    assert counts_df.collect() == [] and "Exchange" not in capsys.readouterr().out


def test_byte_level_bpe_rejects_normalizing_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(read_tokenizer_definition("word_bpe_49k.json"))


@cache
def split_and_whole(name: str) -> tuple[TwoStageTokenizer, Callable[[str], int]]:
    """Return a two-stage tokenizer and a reference function that counts a full text's tokens with the original library."""
    content = Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_proto=content)
        return load_two_stage_tokenizer(name, content), lambda text: len(
            model.encode(text)
        )
    reference_tokenizer = Tokenizer.from_buffer(content)
    return load_two_stage_tokenizer(name, content), lambda text: len(
        reference_tokenizer.encode(text, add_special_tokens=False)
    )


@pytest.mark.parametrize("name", OTHER_TOKENIZER_FILES)
@settings(max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "▁", "<s>", "İ"])).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_summed_pretoken_counts_match_reference_for_other_tokenizers(name, texts):
    two_stage_tokenizer, reference_count = split_and_whole(name)
    pretokens, offsets, n_added_tokens = two_stage_tokenizer.cut(pa.array(texts))
    counts = np.array(
        [
            two_stage_tokenizer.n_tokens(pretoken)
            for pretoken in from_utf8(pretokens).to_pylist()
        ],
        int,
    )
    assert (totals(counts, offsets) + n_added_tokens).tolist() == list(
        map(reference_count, texts)
    )


@pytest.mark.parametrize("name", OTHER_TOKENIZER_FILES)
def test_other_tokenizers_handle_edge_case_rows(spark, name):
    docs_df = documents(
        spark,
        enumerate([None, "", "  ", "A<|endoftext|>  b <s>", make_text(0, 20_000)]),
    )
    rows = collect_rows(count_tokens(docs_df, f"{os.environ['TOKENIZER_DIR']}/{name}"))
    assert len(rows) == 5 and all(
        row["n_tokens"] == split_and_whole(name)[1](row["text"] or "") for row in rows
    )


@pytest.mark.parametrize(
    "changed, reason",
    [
        ({"pre_tokenizer": None}, "pre-tokens"),
        ({"model": {"dropout": 0.1}}, "at random"),
        ({"added_tokens": [{"content": "<mask>", "lstrip": True}]}, "added tokens"),
    ],
)
def test_rejects_tokenizer_with_non_additive_counts(changed, reason):
    with pytest.raises(ValueError, match=reason):
        load_two_stage_tokenizer(
            "changed.json",
            json.dumps(json.loads(read_tokenizer_definition()) | changed).encode(),
        )
