"""Test that incrementally updated word vectors and neighbour lists agree with a full recomputation."""

import numpy as np
import pytest

from chartloom.operators import cell_search, embeddings
from chartloom.operators.embeddings import mean_cosines
from chartloom.plans.corpus import (
    named_word_questions,
    update_word_vectors,
    word_map,
    word_vectors,
)
from chartloom.plans.embeddings import update_nearest_vectors
from chartloom.sources.tables import create_local_table
from tests.support import (
    assert_same_rows,
    group_rows,
    compute_recall_at_k,
    collect_rows,
    write_table,
)


def create_input_folder(path, table, rows):
    path.mkdir(exist_ok=True)
    write_table(path, table, rows)
    return str(path)


def test_incremental_word_vectors_match_full_build(spark, tmp_path):
    rng = np.random.default_rng(0)
    words = [consonant + vowel for consonant in "bdfgk" for vowel in "aeiou"]
    texts = [
        " ".join(rng.choice(words, 30)) + " seldom" * (doc_id % 10 == 0)
        for doc_id in range(40)
    ]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([*texts, None, ""])
    ]
    inputs = {"first": rows[:20], "second": rows[20:], "all": rows}
    first, second, combined = (
        create_input_folder(tmp_path / name, "documents", docs)
        for name, docs in inputs.items()
    )
    model_dir = str(tmp_path / "model")
    options = {"size": 6, "min_count": 3}

    assert (
        sorted(
            row["word"]
            for row in collect_rows(
                update_word_vectors(spark, first, model_dir, **options)
            )
        )
        == words
    )
    # Overwrite the first delivery so that rereading it would change the result.
    create_input_folder(
        tmp_path / "first", "documents", [{"doc_id": 0, "text": "spoilt " * 9}]
    )
    updated = collect_rows(update_word_vectors(spark, second, model_dir, **options))
    assert_same_rows(updated, word_vectors(spark, combined, **options))
    assert [row["n_occurrences"] for row in updated if row["word"] == "seldom"] == [4]
    assert_same_rows(
        update_word_vectors(spark, f"{second}/", model_dir, **options), updated
    )
    with pytest.raises(ValueError, match="has changed since it was counted"):
        update_word_vectors(spark, first, model_dir, **options)

    vectors = {row["word"]: np.array(row["vector"]) for row in updated}
    missing_dir = str(tmp_path / "nowhere")
    nearest = collect_rows(
        named_word_questions(spark, missing_dir, ["seldom"], 3, 3, model_dir).orderBy(
            "rank"
        )
    )
    assert [row["word"] for row in nearest] == sorted(
        words, key=lambda word: -vectors[word] @ vectors["seldom"]
    )[:3]
    assert word_map(spark, missing_dir, 5, model_dir).count() == len(words)


def test_neighbour_lists_reflect_inserted_updated_duplicated_and_deleted_vectors(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(1)
    points = np.tile(rng.normal(size=(30, 16)), (21, 1)) + rng.normal(0, 0.3, (630, 16))
    vectors, queried_ids = dict(enumerate(points.astype(np.float32).tolist())), []

    def write_input(vectors_by_id):
        rows = [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in vectors_by_id.items()
        ]
        return create_input_folder(tmp_path / "data", "embeddings", rows), str(
            tmp_path / "index"
        )

    def search_cells_spy(
        members, queries, keep, original_search=cell_search._search_cells
    ):
        queried_ids.extend(row["id"] for row in collect_rows(queries.select("id")))
        return original_search(members, queries, keep)

    before = collect_rows(
        update_nearest_vectors(
            spark, *write_input({i: vectors[i] for i in range(620)}), size=16
        )
    )
    vectors |= {3: [-value for value in vectors[3]], 700: vectors[5], -1: vectors[6]}
    del vectors[4]
    monkeypatch.setattr(cell_search, "_search_cells", search_cells_spy)
    folders = write_input(vectors)
    after = collect_rows(update_nearest_vectors(spark, *folders, size=16))

    invalidated_ids = {row["vec_id"] for row in before if row["neighbor_id"] in (3, 4)}
    assert set(queried_ids) == (invalidated_ids | {3, 5, 700, -1, *range(620, 630)}) - {
        4,
        6,
        700,
    }
    top_k = {
        vec_id: sorted(rows, key=lambda row: row["rank"])
        for vec_id, rows in group_rows(after, "vec_id").items()
    }
    assert set(top_k) == set(vectors)
    for vec_id, rows in top_k.items():
        query = np.array(vectors[vec_id])
        neighbours = np.array([vectors[row["neighbor_id"]] for row in rows])
        cosines = (
            neighbours
            @ query
            / np.linalg.norm(neighbours, axis=1)
            / np.linalg.norm(query)
        )
        assert len({row["neighbor_id"] for row in rows} - {vec_id}) == len(rows) == 10
        assert [row["cosine"] for row in rows] == pytest.approx(cosines) and (
            np.diff(cosines) < 1e-9
        ).all()
    assert [top_k[vec_id][0]["neighbor_id"] for vec_id in (5, 700, 6, -1)] == [
        700,
        5,
        -1,
        6,
    ]
    assert (
        compute_recall_at_k(
            [(row["vec_id"], row["neighbor_id"]) for row in after], vectors
        )
        >= 0.92
    )
    assert any(
        row["neighbor_id"] in range(620, 630) and row["vec_id"] not in queried_ids
        for row in after
    )

    queried_ids.clear()
    assert_same_rows(update_nearest_vectors(spark, *folders, size=16), after)
    assert not queried_ids


def test_mean_cosines_pairs_labels_in_blocks_without_cross_join(
    crowded, monkeypatch, capsys
):
    monkeypatch.setattr(embeddings, "LABELS_PER_BLOCK", 4)
    angles = np.linspace(0, 3, 15).tolist()
    rows = [
        (label, [np.cos(angle), np.sin(angle)]) for label, angle in enumerate(angles)
    ] * 2
    actual_df = mean_cosines(
        create_local_table(crowded, rows, "label int, vector array<double>"),
        "vector",
        "label",
        2,
    )
    expected = [
        {
            "label_a": i,
            "label_b": j,
            "n_a": 2,
            "n_b": 2,
            "mean_cosine": np.cos(angles[i] - angles[j]),
        }
        for i in range(15)
        for j in range(i, 15)
    ]
    assert_same_rows(actual_df, expected)
    actual_df.explain()
    plan = capsys.readouterr().out
    assert "NestedLoop" not in plan and "Cartesian" not in plan
