"""Test decontamination with synthetic benchmark items and documents that quote them with deliberate corruptions."""

import random

import pyarrow as pa
import pytest

from chartloom.llm import qgram_index
from chartloom.llm.decontamination import find_leaks, is_contaminated
from chartloom.llm.qgram_index import QgramIndex
from chartloom.llm.texts import code_points
from chartloom.sources.tables import create_local_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    reference_substring_edit_distance,
    make_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"


def corrupt_text(text: str, n_edits: int, rng: random.Random) -> str:
    edit_chars = rng.choice([["x"], [""], ["x", "", "é"], ["é"]])
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        char = rng.choice(edit_chars)
        text = text[:pos] + char + text[pos + (char != "é") :]
    return text


@pytest.mark.parametrize("hits_per_step", [7, 2**20])
@pytest.mark.parametrize("q, error_rate", [(8, 0.1), (4, 0.2), (3, 0.0)])
def test_qgram_search_has_no_false_negatives_or_false_positives(
    q, error_rate, hits_per_step, monkeypatch
):
    monkeypatch.setattr(qgram_index, "_HITS_PER_STEP", hits_per_step)
    rng = random.Random(q)
    passages = [make_text(n, 40)[: rng.randint(24, 70)] for n in range(5)] + ["ab" * 12]
    excerpts = (
        corrupt_text(rng.choice(passages), rng.randint(0, 9), rng) for _ in range(30)
    )
    texts = [
        make_text(n, n % 3 * 4) + excerpt + make_text(-n, n % 2 * 5)
        for n, excerpt in enumerate(excerpts, start=10)
    ]
    texts += ["", passages[0][:20], passages[0][20:], *passages]

    matches = QgramIndex(code_points(pa.array(passages)), error_rate, q).search(
        code_points(pa.array(texts))
    )
    distances = [
        (t, p, reference_substring_edit_distance(passage, text))
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    ]
    max_edits = [
        min(int(error_rate * len(passage) + 1e-9), len(passage) // q - 1)
        for passage in passages
    ]
    assert list(zip(matches.text, matches.passage, matches.edits)) == [
        (t, p, n) for t, p, n in distances if n <= max_edits[p]
    ]
    for passage_index, edits, start, end in zip(*matches[1:]):
        assert (
            reference_substring_edit_distance(
                passages[passage_index], "".join(texts)[start:end]
            )
            == edits
        )


def test_finds_edited_uppercase_and_partial_matches_among_edge_case_rows(
    spark, crowded
):
    short_item = make_text(1, 16)
    long_item = make_text(2, 200)
    filler = make_text(3, 120_000)
    items = [
        (1, short_item),
        (2, long_item),
        (3, None),
        (4, "yes"),
        (1, short_item),
        (None, long_item[-128:].lstrip()),
    ]
    uppercased = short_item.upper().replace(" ", "!! ")
    texts = {
        1: f"😀 {uppercased}.",
        2: f"{filler} {corrupt_text(short_item, 4, random.Random(0))}",
        3: long_item[300:550],
    }
    texts |= {
        4: corrupt_text(short_item, 40, random.Random(0)),
        5: "yes",
        6: None,
        7: "",
        None: f"{long_item} {short_item}",
    }
    rows = [*texts.items(), (1, texts[1])]

    result_rows = collect_rows(
        find_leaks(
            add_conflicting_columns(documents(spark, rows)),
            create_local_table(spark, items, ITEM_SCHEMA),
        )
    )
    leaks = {row["doc_id"]: row["leaks"] for row in result_rows}
    item_ids_by_doc = {
        doc_id: [leak["item_id"] for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
        if doc_leaks
    }
    assert len(result_rows) == len(rows) and item_ids_by_doc == {
        1: [1],
        2: [1],
        3: [2],
        5: [4],
        None: [None, 1, 2],
    }
    expected_span = {"start": 2, "end": 2 + len(uppercased), "n_bytes": len(uppercased)}
    assert leaks[1] == [{"item_id": 1, "edits": 0, **expected_span, "share": 1.0}]
    assert (
        leaks[2][0]["start"] >= len(filler)
        and 0 < leaks[2][0]["edits"] <= 4
        and leaks[3][0]["share"] < 0.2
    )
    assert_conflicting_columns_preserved(result_rows, "leaks")

    input_dfs = add_conflicting_columns(documents(crowded, rows)), create_local_table(
        crowded, items, ITEM_SCHEMA
    )
    assert_same_rows(
        find_leaks(*input_dfs, max_index_chars=600, max_shared_bytes=1_500), result_rows
    )


@pytest.mark.parametrize("max_index_chars", [300, 2**21])
def test_items_with_shared_text_each_report_their_own_coverage(spark, max_index_chars):
    prefix = make_text(1, 99).replace(" ", "")[:128]
    suffix = make_text(2, 99).replace(" ", "")[:192]
    items_df = create_local_table(
        spark, [(3, prefix), (1, prefix + suffix), (2, prefix)], ITEM_SCHEMA
    )
    result_df = find_leaks(
        documents(spark, [(1, f"so {prefix}")] * 2),
        items_df,
        max_index_chars=max_index_chars,
    )
    expected_leaks = [
        (1, 0, 3, 131, 128, 0.25),
        (2, 0, 3, 131, 128, 1.0),
        (3, 0, 3, 131, 128, 1.0),
    ]
    assert result_df.select("leaks").collect() == [(expected_leaks,)] * 2


@pytest.mark.parametrize("max_index_chars", [600, 2**21])
def test_verbatim_excerpts_are_found_at_every_offset(spark, max_index_chars):
    item = make_text(1, 70)
    short_words = make_text(2, 60, "b f g j w x y z").split()
    cases = [(item[offset : offset + 64], [1]) for offset in range(len(item) - 63)]
    cases += [
        (" ".join(short_words[offset : offset + 13]), [2])
        for offset in range(len(short_words) - 12)
    ]
    cases += [(item[offset : offset + 40], []) for offset in range(0, len(item), 9)]
    docs_df = documents(
        spark,
        [(doc_id, f"Q: {excerpt} (7)") for doc_id, (excerpt, _) in enumerate(cases)],
    )
    items_df = create_local_table(
        spark, [(1, item), (2, " ".join(short_words))], ITEM_SCHEMA
    )
    result_df = find_leaks(docs_df, items_df, max_index_chars=max_index_chars).select(
        "doc_id", "leaks.item_id"
    )
    assert dict(result_df.collect()) == {
        doc_id: item_ids for doc_id, (_, item_ids) in enumerate(cases)
    }


def test_edited_excerpts_match_brute_force_alignment(spark):
    item = make_text(1, 99).replace(" ", "")[:230]
    rng = random.Random(0)
    excerpts = [
        corrupt_text(
            item[offset : offset + rng.randint(56, 80)], rng.randint(0, 9), rng
        )
        for offset in range(175)
    ]
    texts = [
        f"{'7' * (n % 3 * 5)}{excerpt}{'7' * (n % 2 * 9)}"
        for n, excerpt in enumerate(excerpts)
    ]
    edits = [
        min(
            reference_substring_edit_distance(item[offset : offset + 64], text)
            for offset in range(len(item) - 63)
        )
        for text in texts
    ]
    result_df = find_leaks(
        documents(spark, enumerate(texts)),
        create_local_table(spark, [(1, item)], ITEM_SCHEMA),
    )
    expected = {doc_id: [n] if n <= 6 else [] for doc_id, n in enumerate(edits)}
    assert {0, 6, 7} <= set(edits) and dict(
        result_df.select("doc_id", "leaks.edits").collect()
    ) == expected


def test_finds_short_items_but_flags_only_significant_matches_as_contaminated(spark):
    question = "下列哪一种药物最常用于治疗急性心力衰竭"
    items_df = create_local_table(
        spark,
        [(1, "Who wrote Moby Dick?"), (2, f"{question}？"), (3, "yes"), (4, "?!")],
        ITEM_SCHEMA,
    )
    filler = make_text(1, 50)
    texts = [
        f"{filler} who wrote moby-dick {filler}",
        f"问{question}答",
        f"{filler} yes",
        "Yes.",
        filler,
    ]
    result_df = find_leaks(documents(spark, enumerate(texts)), items_df).orderBy(
        "doc_id"
    )
    assert result_df.select(
        "leaks.item_id", "leaks.n_bytes", is_contaminated()
    ).collect() == [
        ([1], [19], True),
        ([2], [57], True),
        ([3], [3], False),
        ([3], [3], True),
        ([], [], False),
    ]


def test_items_of_every_length_match_up_to_max_edit_distance(spark):
    rng = random.Random(0)
    items = {
        n: "".join(rng.choices("abcdefghijklmnopqrstuvw", k=n)) for n in range(1, 45)
    }
    texts = [
        f"77{corrupt_text(item, n_edits, rng)}77"
        for item in list(items.values())[5:]
        for n_edits in range(5)
    ]
    result_df = find_leaks(
        documents(spark, enumerate(texts)),
        create_local_table(spark, list(items.items()), ITEM_SCHEMA),
    )
    expected_ids = [
        [
            n
            for n, item in items.items()
            if reference_substring_edit_distance(item, text) <= n // 10
        ]
        for text in texts
    ]
    assert dict(result_df.select("doc_id", "leaks.item_id").collect()) == dict(
        enumerate(expected_ids)
    )


@pytest.mark.parametrize("max_index_chars", [130, 2**21])
def test_corpus_is_scanned_once_without_shuffle_for_any_index_count(
    crowded, capsys, max_index_chars
):
    item = make_text(1, 90)
    docs_df = create_local_table(
        crowded, [(1, item[-200:]), (2, make_text(2, 30))], "doc_id bigint, text string"
    )
    annotated_df = find_leaks(
        docs_df,
        create_local_table(crowded, [(1, item)], ITEM_SCHEMA),
        max_index_chars=max_index_chars,
    )
    clean_df = annotated_df.filter(~is_contaminated()).drop("leaks")
    clean_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("quoted_items(") == 1
        and "Exchange" not in plan
        and "Join" not in plan
    )
    assert clean_df.collect() == [(2, make_text(2, 30))]


def test_empty_tables(spark):
    item = make_text(1, 30)
    assert find_leaks(
        documents(spark, [(1, item)]), create_local_table(spark, [], ITEM_SCHEMA)
    ).collect() == [(1, item, [])]
    assert (
        find_leaks(
            documents(spark, []), create_local_table(spark, [(1, item)], ITEM_SCHEMA)
        ).collect()
        == []
    )
