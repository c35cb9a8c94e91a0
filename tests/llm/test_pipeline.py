"""Test the pipeline on a synthetic corpus with a test case per stage, edge-case rows and conflicting column names."""

import pytest

import corpus_pipeline
from chartloom.session import map_concurrently
from chartloom.sources.tables import create_local_table
from chartloom.sources.workspace import Workspace
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_toxic_text,
    make_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = make_text(1_000, 60)
ITEM = make_text(1_001, 30)

TEXTS = {n: make_text(n, 40 + n) for n in range(60)} | {
    n: make_toxic_text(n, n - 20) for n in range(60, 90)
}
TEXTS |= {
    100: TEXTS[5],
    101: TEXTS[6].upper(),
    102: f"one {PASSAGE}é",
    103: f"{make_text(103, 90)}:{PASSAGE}è.",
}
TEXTS |= {
    104: TEXTS[50][:200],
    105: f"{make_text(105, 50)} {ITEM}",
    106: None,
    107: "",
    108: make_text(108, 40_000),
}
TEXTS |= {None: make_text(109, 40)}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, None, f"s{n % 7}" if n else None, text and len(text) or None)
        for n, text in TEXTS.items()
    ]
    tables = {
        "documents": add_conflicting_columns(
            create_local_table(spark, [*rows, rows[1]], DOCUMENT_SCHEMA)
        ),
        "labels": create_local_table(
            spark, [(n, int(n >= 60)) for n in range(85)], "doc_id bigint, toxic int"
        ),
        "benchmark": create_local_table(
            spark, [(0, ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_expected_documents(spark, corpus, tmp_path):
    packed = collect_rows(corpus_pipeline.run(spark, corpus, str(tmp_path)))
    workspace = Workspace(spark, str(tmp_path))
    expected_ids, input_dtypes = (
        set(TEXTS),
        spark.read.parquet(f"{corpus}/documents.parquet").dtypes,
    )
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(60, 90)), {100, 101, 107}, {104}, {105}]
    ):
        rows, expected_ids = (
            collect_rows(workspace.read(name)),
            expected_ids - dropped_ids,
        )
        assert {row["doc_id"] for row in rows} == expected_ids and workspace.read(
            name
        ).dtypes == input_dtypes
        assert_conflicting_columns_preserved(rows)

    deduplicated_text = f"{make_text(103, 90)}:."
    assert len(rows) == len(expected_ids)
    assert {row["doc_id"]: row["text"] for row in rows} == {
        n: TEXTS[n] for n in expected_ids
    } | {103: deduplicated_text}
    assert all(
        row["n_chars"] == (len(row["text"]) if row["text"] else None) for row in rows
    )
    assert {row["doc_id"] for row in packed} == expected_ids
    assert {row["doc_id"] for row in packed if row["bin_id"] is None} == {106}

    assert_same_rows(corpus_pipeline.run(spark, corpus, str(tmp_path)), packed)
    assert all(
        workspace.current(name).path.endswith("v0001")
        for name, _ in corpus_pipeline.STAGES
    )

    options = {"best_fit_packing": {"source": None, "capacity": 512}}
    repacked = collect_rows(
        corpus_pipeline.run(
            spark, corpus, str(tmp_path), ["benchmark_decontamination"], options
        )
    )
    assert [
        workspace.current(name).path[-1] for name, _ in corpus_pipeline.STAGES
    ] == list("11122")
    assert max(row["n_tokens"] for row in repacked) == 512


def test_pipeline_runs_on_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_dedup_breaks_id_and_text_ties_regardless_of_row_order(spark, corpus):
    rows = [
        (n, TEXTS[n], lang, "web", 1)
        for n, order in enumerate(["en de fr", "fr en de"])
        for lang in order.split()
    ]
    deduplicated_df = dict(corpus_pipeline.STAGES)["simhash_near_dedup"](
        spark, create_local_table(spark, rows, DOCUMENT_SCHEMA), corpus
    )
    assert sorted(deduplicated_df.select("doc_id", "lang").collect()) == [
        (0, "de"),
        (1, "de"),
    ]


def test_every_stage_handles_empty_input(spark, corpus):
    empty_df = create_local_table(spark, [], DOCUMENT_SCHEMA)
    results = map_concurrently(
        spark,
        lambda stage: stage[1](spark, empty_df, corpus).toArrow(),
        corpus_pipeline.STAGES,
    )
    assert [result.num_rows for result in results] == [0] * 5
    assert all(result.column_names == empty_df.columns for result in results[:-1])
