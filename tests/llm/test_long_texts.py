"""Chunked processing matches whole-text processing for any chunk boundaries and uses bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.chain import ChainCrf, forward_backward, chunked_marginals
from chartloom.llm.decontamination import _ItemIndex
from chartloom.llm.hashing import KeyIndex
from chartloom.llm.language import _iter_gram_chunks
from chartloom.llm.simhash import _iter_shingle_chunks
from chartloom.llm.texts import byte_offsets, to_utf8
from chartloom.llm.toxicity import _tag_batch
from chartloom.llm.words import concat_word_chunks, split_words, iter_word_chunks
from tests.llm.corpora import make_text

# The toxic words are made up for these tests.
TOXIC_WORDS = "gronkle frumwit"
TEXT_FRAGMENTS = [
    *TOXIC_WORDS.split(),
    "Ta",
    "ÑO",
    "字",
    "😀",
    "\u0301",
    "7",
    " ",
    " ",
    " ",
    "\n",
    "?!  ...   ",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)
SIZES = st.integers(1, 40)
QUESTIONS = [
    "quién escribió la novela de la gran ballena blanca",
    make_text(5, 40, "be di fo gu")[:128].strip(),
]

repeatable = settings(deadline=None, derandomize=True, database=None)


def build_toxicity_chain() -> ChainCrf:
    return ChainCrf(
        KeyIndex(split_words(pa.array([TOXIC_WORDS])).features[0]),
        np.array([8.0, 4.0, 0.0]),
        -5.0,
        2.0,
    )


def build_question_index() -> _ItemIndex:
    return _ItemIndex(
        pa.table({"item_id": [1, 2], "passage": QUESTIONS, "n_passages": [1, 1]}),
        0.1,
        8,
        64,
        13,
    )


@repeatable
@given(TEXTS, SIZES)
def test_byte_offsets_match_encoded_prefix_lengths(text, chunk_size):
    offsets = byte_offsets(
        to_utf8(pa.array([text])).values, np.arange(len(text) + 1), chunk_size
    )
    assert offsets.tolist() == [
        len(text[:end].encode()) for end in range(len(text) + 1)
    ]


@repeatable
@given(TEXTS, SIZES, st.integers(1, 5))
def test_shingles_span_chunk_boundaries(text, chunk_size, width):
    words = text.encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    shingles = [
        shingle
        for chunk in _iter_shingle_chunks(text.encode(), width, chunk_size)
        for shingle in chunk
    ]
    assert shingles == [b" ".join(words[start : start + width]) for start in starts]


@repeatable
@given(TEXTS, SIZES, st.integers(0, 6))
def test_byte_ngrams_preserve_context_across_chunks(text, chunk_size, order):
    (unchunked,), chunks = _iter_gram_chunks(pa.array([text]), order), list(
        _iter_gram_chunks(pa.array([text]), order, chunk_size)
    )
    assert (
        np.concatenate([chunk.values for chunk in chunks]).tolist()
        == unchunked.values.tolist()
    )
    assert all(chunk.bounds.tolist() == [0, len(chunk.values)] for chunk in chunks)


@repeatable
@given(TEXTS, SIZES)
def test_chunking_does_not_split_words(text, chunk_size):
    chunked = concat_word_chunks(list(iter_word_chunks(pa.array([text]), chunk_size)))
    unchunked = split_words(pa.array([text]))
    assert [field.tolist() for field in chunked] == [
        field.tolist() for field in unchunked
    ]


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_chunked_marginals_match_forward_backward(coupling):
    scores = np.random.default_rng(0).normal(-coupling, 2, 40)
    chunked = np.concatenate(
        list(chunked_marginals(np.split(scores, [1, 2, 9, 30, 39]), coupling))
    )
    assert chunked == pytest.approx(
        forward_backward(scores, coupling, np.array([0, 40])).marked
    )


@repeatable
@given(TEXTS, SIZES)
def test_toxic_spans_and_repeated_lines_cross_chunk_boundaries(line, chunk_size):
    text = pa.array([f"{line} ta ko mi re su no " * 2 if chunk_size % 2 else line])
    (chunked,), (unchunked,) = (
        _tag_batch(text, build_toxicity_chain(), size).to_pylist()
        for size in (chunk_size, 10**6)
    )
    assert chunked == unchunked | {
        "toxic_words": pytest.approx(unchunked["toxic_words"], abs=1e-8)
    }


@pytest.mark.parametrize("size", [7, 64, 150, 333, 1_000])
def test_benchmark_matches_span_chunk_boundaries_and_are_counted_once(size):
    padded_question = QUESTIONS[0].upper().replace(" DE ", " " + "·" * 400 + " DE ")
    filler = make_text(1, 60)
    text = f"😀 {filler} {QUESTIONS[0].replace('gran', 'gren')} {filler} {padded_question} {filler} {QUESTIONS[1][20:100]}"
    matches = sorted(
        build_question_index().search(pa.array([text]), size).to_pylist(),
        key=lambda match: match["item_id"],
    )
    assert [
        (match["item_id"], match["edits"], match["n_found"]) for match in matches
    ] == [(1, 0, 1), (2, 0, 0)]
    assert (text[matches[0]["start"] : matches[0]["end"]], matches[0]["n_bytes"]) == (
        padded_question,
        len(padded_question.encode()),
    )
    assert (
        matches
        == build_question_index()
        .search(pa.array([text]))
        .sort_by("item_id")
        .to_pylist()
    )


@repeatable
@given(TEXTS, SIZES)
def test_chunks_without_words_produce_no_matches(text, chunk_size):
    assert (
        build_question_index().search(pa.array(["-" * 50 + text]), chunk_size).num_rows
        == 0
    )


READERS = {
    "shingles": lambda text: sum(
        1
        for chunk in _iter_shingle_chunks(text[0].as_buffer().to_pybytes(), 3)
        for _ in chunk
    ),
    "grams": lambda text: sum(
        len(chunk.values) for chunk in _iter_gram_chunks(text, 4, 2**14)
    ),
    "toxic words": lambda text: _tag_batch(text, build_toxicity_chain(), 2**14),
    "quotations": lambda text: build_question_index().search(text, 2**14),
}


@pytest.mark.parametrize("reader", READERS)
def test_peak_memory_is_below_twice_the_text_size(reader):
    text = pa.array([f"{make_text(2, 10_000)} gronkle " * 80])
    tracemalloc.start()
    try:
        READERS[reader](text)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * text.nbytes
