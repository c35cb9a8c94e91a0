from collections import Counter
from functools import partial

import numpy as np
import pytest

from chartloom.operators import cooccurrence
from chartloom.operators.cooccurrence import (
    TileGrid,
    merge_fragments,
    chunk_pieces,
    count_in_lists,
    build_chunks,
    recode_counts,
)
from chartloom.operators.packing import pack_int_arrays, unpack_int_arrays
from chartloom.plans.corpus.words import clean_corpus_tokens
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import create_local_table


def test_int_array_packing_round_trips():
    columns = [[], [0, 0], [255, 256, 2**63 - 1]]
    assert [
        column.tolist()
        for column in unpack_int_arrays(
            pack_int_arrays(*(np.array(values, np.int64) for values in columns))
        )
    ] == columns


@pytest.mark.parametrize(
    "counted_within, count", [(None, partial(count_in_lists, 3)), (3, recode_counts)]
)
def test_counts_all_pairs_while_shuffling_few_fragments(
    crowded, monkeypatch, counted_within, count
):
    monkeypatch.setattr(cooccurrence, "TOKENS_PER_CHUNK", 300)
    monkeypatch.setattr(cooccurrence, "_PAIRS_PER_MERGE", 100)
    rng = np.random.default_rng(0)
    token_to_row = {f"w{row}": row for row in range(40)}
    token_lists = [
        rng.choice([*token_to_row, "rare", None], size).tolist()
        for size in [*range(50), 700]
    ]
    expected = Counter(
        tuple(sorted([token_to_row[token], token_to_row[context_token]]))
        for tokens in token_lists
        for index, token in enumerate(tokens)
        for context_token in tokens[index + 1 : index + 4]
        if token in token_to_row and context_token in token_to_row
    )

    tokens_df = create_local_table(
        crowded, [(tokens,) for tokens in [*token_lists, None]], "tokens array<string>"
    )
    vocabulary_rows = [(token, row, 100 + row) for token, row in token_to_row.items()]
    vocabulary_df = create_local_table(
        crowded, vocabulary_rows, "token string, row bigint, n_occurrences bigint"
    )
    grid = TileGrid(3, 4)
    fragments_df = snapshot(
        chunk_pieces(
            snapshot(build_chunks(tokens_df, counted_within)),
            vocabulary_df,
            grid,
            count,
        )
    )
    assert fragments_df.count() < len(expected) / 5
    actual = []
    for tile in (
        merge_fragments(fragments_df, vocabulary_df, grid).toArrow().to_struct_array()
    ):
        pair_indices, token_counts, pair_counts = grid.read(tile)
        assert np.array_equal(token_counts, np.add(pair_indices, 100))
        actual += zip(
            map(tuple, np.sort(pair_indices, axis=0).T.tolist()), pair_counts.tolist()
        )
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize(
    "counted_within, count", [(None, partial(count_in_lists, 3)), (3, recode_counts)]
)
@pytest.mark.parametrize("listed, n_pieces", [([("a", 0), ("b", 1)], 1), ([], 0)])
def test_out_of_vocabulary_tokens_are_not_shuffled_back_to_chunks(
    spark, counted_within, count, listed, n_pieces
):
    def count_with_size_check(content, first_lookup, second_lookup):
        if len(first_lookup) > len(listed) + 2:
            raise ValueError("the chunk was sent its rare tokens")
        return count(content, first_lookup, second_lookup)

    chunks_df = snapshot(
        build_chunks(
            create_local_table(spark, [(list("abcdefg"),)], "tokens array<string>"),
            counted_within,
        )
    )
    vocabulary_df = create_local_table(spark, listed, "token string, row bigint")
    assert (
        chunk_pieces(
            chunks_df, vocabulary_df, TileGrid(1, 1), count_with_size_check
        ).count()
        == n_pieces
    )


def test_corpus_with_one_file_per_core_is_cleaned_without_shuffle(
    spark, tmp_path, capsys
):
    n_cores = spark.sparkContext.defaultParallelism
    columns = [
        "id AS doc_id",
        "'One, two' AS text",
        "'en' AS lang",
        "'web' AS source",
        "8L AS n_chars",
    ]
    spark.range(n_cores, numPartitions=n_cores).selectExpr(columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    cleaned_df = clean_corpus_tokens(spark, str(tmp_path))
    cleaned_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert cleaned_df.toArrow()["words"].to_pylist() == [["one", "two"]] * n_cores
