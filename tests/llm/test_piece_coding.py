"""Test encoding and decoding against ``sentencepiece``, and backtracking against a reference BPE merge."""

import hashlib
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from chartloom.llm import jobs, piece_coding
from chartloom.llm.backtracking import BacktrackingTokenizer
from chartloom.llm.piece_coding import (
    Decoder,
    Encoder,
    PieceCodec,
    decode_ids,
    encode_texts,
)
from chartloom.llm.piece_model import BYTE, CONTROL, UNKNOWN, read_piece_model
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, runs

# Synthetic texts with irregular whitespace, space markers, control characters, special-token literals and unknown characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "▁marked▁▁ spaces",
    "a\x00b\r\n\r\r\tc",
    "<s>not special</s><unk><0x41>",
    "\U0001f9ec\U0001f9ec 患者の記録 � ﬁne Ａ",
    " " * 75 + "x" + " " * 15,
    "a" * 1_000 + "=" * 777,
]
FRAGMENTS = [
    *" ▁\n\rabehinst.-=0é記\U0001f9ec",
    "  ",
    "    ",
    "the",
    "ing",
    "tion",
    "ﬁ",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)
SCORES = st.dictionaries(
    st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=30
)


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. When appended to a model file, it overrides existing settings."""
    length_varint = [
        len(payload) >> shift & 0x7F | 0x80
        for shift in range(0, max(len(payload).bit_length(), 1), 7)
    ]
    return (
        bytes([field_number << 3 | 2, *length_varint[:-1], length_varint[-1] & 0x7F])
        + payload
    )


MODEL_PROTO = Path(os.environ["TOKENIZER_DIR"], piece_coding.DEFAULT_MODEL).read_bytes()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL_PROTO)
# A synthetic model without byte fallback, in which all pieces have the same score.
MINIMAL_MODEL_PROTO = field(1, field(1, b"<unk>") + b"\x18\x02") + field(2, b"\x18\x02")
MINIMAL_MODEL_PROTO += b"".join(
    field(1, field(1, piece.encode()))
    for piece in ["▁", "a", "b", "ab", "ba", "▁a", "th", "the"]
)
# Synthetic user-defined pieces that overlap each other and the base vocabulary.
USER_DEFINED_PIECES = [
    "<turn>",
    "<turn>▁the",
    "\n\n",
    "\n\n\n",
    "▁記▁",
    "\U0001f9ec",
    "he.",
    "e.=",
    "0a",
    "0ﬁ",
]
USER_DEFINED_PROTO = b"".join(
    field(1, field(1, piece.encode()) + b"\x18\x04") for piece in USER_DEFINED_PIECES
)
MODEL_VARIANTS = {
    "as it is": MODEL_PROTO,
    "no leading space": MODEL_PROTO + field(3, b"\x18\x00"),
    "trimmed spaces": MODEL_PROTO + field(3, b"\x20\x01"),
    "mapped characters": MODEL_PROTO
    + SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    + field(3, b"\x18\x01\x20\x01\x28\x01"),
    "no byte ids": MINIMAL_MODEL_PROTO + field(3, b"\x20\x00"),
    "user-defined pieces": MODEL_PROTO + USER_DEFINED_PROTO,
}
MODEL_VARIANTS["user-defined pieces and mapped characters"] = (
    MODEL_VARIANTS["mapped characters"] + USER_DEFINED_PROTO
)


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def coders(request):
    model_proto = MODEL_VARIANTS[request.param]
    model = read_piece_model(model_proto)
    return (
        SentencePieceProcessor(model_proto=model_proto),
        Encoder(model, model_proto, cache_size=50),
        Decoder(model),
    )


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark)


def reference_bpe_merge(text: str, scores: dict[str, int]) -> list[str]:
    symbols = list(text)
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@settings(max_examples=500)
@given(SCORES, st.text("abc", max_size=40))
def test_backtracking_matches_bpe_with_tied_scores_and_unreachable_pieces(scores, text):
    for sample in (text, text.replace("c", "")):
        assert BacktrackingTokenizer(scores).split(sample) == reference_bpe_merge(
            sample, scores
        )


def test_backtracks_when_bpe_would_not_produce_longest_match():
    tokenizer = BacktrackingTokenizer({"cd": 3, "ab": 2, "abc": 1})
    assert tokenizer.split("abc") == ["abc"] and tokenizer.split("abcd") == ["ab", "cd"]
    assert tokenizer.may_follow("ab", "cd") and not tokenizer.may_follow("abc", "d")


def test_memoizing_failed_positions_keeps_backtracking_linear(monkeypatch):
    tokenizer = BacktrackingTokenizer({"a" * n: 0 for n in range(2, 15)})
    checks = []
    may_follow = tokenizer.may_follow
    monkeypatch.setattr(
        tokenizer, "_checked", lambda *pair: checks.append(pair) or may_follow(*pair)
    )
    assert "".join(tokenizer.split("a" * 2_000)) == "a" * 2_000
    assert len(checks) < 14 * 2_000


def test_parsed_model_matches_sentencepiece():
    pieces = read_piece_model(MODEL_PROTO).pieces
    assert len(pieces) == REFERENCE_PROCESSOR.vocab_size()
    for piece_id, piece in enumerate(pieces):
        assert (piece.text.replace(" ", "▁"), piece.score) == (
            REFERENCE_PROCESSOR.id_to_piece(piece_id),
            REFERENCE_PROCESSOR.get_score(piece_id),
        )
        expected_flags = (
            REFERENCE_PROCESSOR.is_byte(piece_id),
            REFERENCE_PROCESSOR.is_control(piece_id),
            REFERENCE_PROCESSOR.is_unknown(piece_id),
        )
        assert (
            piece.kind == BYTE,
            piece.kind == CONTROL,
            piece.kind == UNKNOWN,
        ) == expected_flags


@pytest.mark.parametrize(
    "addition, complaint",
    [
        (field(2, b"\x18\x01"), "merging"),
        (field(1, field(1, b"<own>") + b"\x18\x05"), "unused"),
        (field(1, field(1, b"my own") + b"\x18\x04"), "unmarked space"),
    ],
)
def test_rejects_unsupported_models(addition, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_piece_model(MODEL_PROTO + addition)


@given(st.lists(TEXTS, max_size=6))
def test_encoding_matches_sentencepiece(coders, texts):
    reference, encoder, _ = coders
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode(text) for text in texts
    ]


def test_user_defined_pieces_are_never_split_or_matched_across_texts(coders):
    (reference, encoder, decoder), rng = coders, random.Random(0)
    fragments = [*USER_DEFINED_PIECES, *FRAGMENTS, "<tu", "rn>", " the"]
    texts = [
        "x\n",
        "\nx",
        "<tu",
        "rn>",
        *("".join(rng.choices(fragments, k=12)) for _ in range(3_000)),
    ]
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert decoder.decode(ids).to_pylist() == reference.decode(ids.to_pylist())


@given(st.data())
def test_decoding_arbitrary_ids_matches_sentencepiece(coders, data):
    reference, _, decoder = coders
    edge_case_ids = [0, 1, 2, 35, 132, 153, 172, 198, 229, 259, 264, 28_705]
    id_strategy = (st.sampled_from(edge_case_ids) | st.integers(0, 31_999)).map(
        lambda piece_id: piece_id % reference.vocab_size()
    )
    id_lists = data.draw(st.lists(st.lists(id_strategy, max_size=8), max_size=6))
    decoded = decoder.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) or "" for ids in id_lists]


def test_encoding_of_all_pieces_and_space_runs_matches_sentencepiece():
    model = read_piece_model(MODEL_PROTO)
    rng = random.Random(0)
    pieces = [piece.text for piece in model.pieces]
    texts = [*pieces, *(" " * n + "x" for n in range(200))]
    texts += ["".join(rng.choices(pieces, k=4)) for _ in range(10_000)]
    assert Encoder(model, MODEL_PROTO, 1_000).encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


def test_rejects_out_of_range_id():
    with pytest.raises(ValueError, match="ids must lie"):
        Decoder(read_piece_model(MINIMAL_MODEL_PROTO)).decode(pa.array([[1, 9]]))


def test_round_trip_preserves_edge_case_rows_duplicates_and_columns(spark, codec):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (1, "again"), (1, "again")]
    docs_df = add_conflicting_columns(documents(spark, rows)).withColumns(
        {"ids": F.lit("old"), "decoded": F.lit(0)}
    )
    actual = collect_rows(decode_ids(encode_texts(docs_df, codec), codec))
    assert sorted(map(str, rows)) == sorted(
        str((row["doc_id"], row["text"])) for row in actual
    )
    assert all(
        row["ids"] == REFERENCE_PROCESSOR.encode(row["text"] or "") for row in actual
    )
    assert all(
        row["decoded"] == (row["text"] or "").replace("▁", " ") for row in actual
    )
    assert_conflicting_columns_preserved(actual)


def test_long_text_round_trips_across_multiple_chunks(spark, codec):
    words = make_text(0, 40_000)
    long_word = "ab" * 50_000
    text = f"{words} " * 40 + long_word
    [row] = (
        decode_ids(encode_texts(documents(spark, [(1, text)]), codec), codec)
        .toArrow()
        .to_struct_array()
    )
    assert len(text) > 9_000_000 and row["decoded"].as_py() == text
    assert row["ids"].values.to_numpy().tolist() == REFERENCE_PROCESSOR.encode(
        words
    ) * 40 + REFERENCE_PROCESSOR.encode(long_word)


def test_handles_invalid_utf8_null_ids_and_empty_input(spark, codec):
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert encode_texts(invalid_utf8_df, codec).first()[
        "ids"
    ] == REFERENCE_PROCESSOR.encode("a�b")
    ids_df = create_local_table(
        spark, [(None,), ([],), ([None, 264, None, 264],)], "ids array<bigint>"
    )
    assert [row["decoded"] for row in collect_rows(decode_ids(ids_df, codec))] == [
        "",
        "",
        "a a",
    ]
    assert (
        collect_rows(decode_ids(encode_texts(documents(spark, []), codec), codec)) == []
    )


def test_custom_model_encodes_chat_marker_as_single_id(spark, tmp_path):
    (tmp_path / "chat.model").write_bytes(MODEL_VARIANTS["user-defined pieces"])
    codec = PieceCodec(spark, str(tmp_path / "chat.model"))
    text = "a<turn><turn>b"
    row = decode_ids(encode_texts(documents(spark, [(1, text)]), codec), codec).first()
    assert (
        row["ids"][1:-1] == [REFERENCE_PROCESSOR.vocab_size()] * 2
        and row["decoded"] == text
    )


def test_round_trip_encodes_once_without_shuffle(spark, codec, capsys):
    decode_ids(
        encode_texts(spark.range(3).selectExpr("string(id) AS text"), codec), codec
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("each_step") == 1 and "Exchange" not in plan


@runs(jobs.piece_round_trips, "sf0.01")
def test_job_digests_match_sentencepiece(run):
    def build_expected_row(doc: dict) -> dict:
        ids = REFERENCE_PROCESSOR.encode(doc["text"] or "")
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                (REFERENCE_PROCESSOR.decode(ids) or "").encode()
            ).hexdigest(),
        }

    assert_same_rows(
        run.rows, [build_expected_row(doc) for doc in run.input("documents")]
    )
