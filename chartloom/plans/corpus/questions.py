"""Nearest-neighbour and outlier queries over trained word vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_in_order
from chartloom.functions.vectors import dot, unit_vector, vector_mean
from chartloom.operators.neighbours import most_similar
from chartloom.operators.ordering import number_rows
from chartloom.plans.corpus.words import (
    MIN_WORD_COUNT,
    WORD_VECTOR_SIZE,
    load_or_train_word_vectors,
)
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import create_local_table

# Default queries, used when the caller provides none.
EXAMPLE_QUESTIONS = (
    "heart",
    "blood",
    "with",
    "und",
    "heart lung protein",
    "carbohydrate sugars lung",
    "the with und",
    "der und les blood",
)

# Compare cosine similarities and norms at this precision to ignore floating-point error.
_DECIMALS = 12


def named_word_questions(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = EXAMPLE_QUESTIONS,
    k: int = 10,
    min_count: int = MIN_WORD_COUNT,
    model_dir: str | None = None,
) -> DataFrame:
    """Train word vectors on the corpus once and return the nearest neighbours or outlier ranking for each query.

    If ``model_dir`` is set, use the vectors saved there by ``update_word_vectors`` without reading any documents.
    """
    vectors, size = load_or_train_word_vectors(spark, data_dir, min_count, model_dir)
    return answer_questions(vectors, questions, k, size)


def answer_questions(
    vectors: DataFrame,
    questions: Sequence[str],
    k: int = 10,
    size: int = WORD_VECTOR_SIZE,
) -> DataFrame:
    """Return ``rank``, ``word`` and ``cosine`` per ``question`` from a materialized table of ``word`` and ``vector``.

    A single-word query returns its ``k`` nearest neighbours, excluding itself. A multi-word query ranks its words by
    cosine similarity to the mean of their unit vectors, outlier first. Ties are broken by ascending word.
    ``unknown_words`` lists out-of-vocabulary words; a query with no known words returns a single row with rank 0.
    """
    tokenized = [(question, question.split()) for question in dict.fromkeys(questions)]
    query_words = create_local_table(
        vectors.sparkSession, tokenized, "question string, words array<string>"
    ).select(
        "question",
        (F.size("words") == 1).alias("single"),
        F.posexplode_outer("words").alias("place", "word"),
    )
    words = number_rows(vectors.select("word", "vector"), ["word"], "id").rows
    query_vectors = snapshot(
        query_words.join(words.join(query_words, "word", "left_semi"), "word", "left")
    )
    known_words = query_vectors.dropna(subset="id").dropDuplicates(["question", "word"])

    answers = _find_nearest_words(known_words.filter("single"), words, k).unionByName(
        _rank_outlier_words(known_words.filter("NOT single"), size)
    )
    unknown_words = collect_in_order(
        "word", "place", where=F.col("id").isNull() & F.col("word").isNotNull()
    )
    coverage = query_vectors.groupBy("question").agg(
        unknown_words.alias("unknown_words"), F.count("id").alias("n_known")
    )
    results = coverage.join(answers, "question", "left").filter(
        "n_known = 0 OR rank IS NOT NULL"
    )
    return results.select(
        "question",
        F.zeroifnull("rank").alias("rank"),
        "word",
        "cosine",
        "unknown_words",
    )


def _find_nearest_words(
    query_vectors: DataFrame, words: DataFrame, k: int
) -> DataFrame:
    matches = most_similar(words, query_vectors.dropDuplicates(["id"]), k)
    neighbours = matches.join(
        words.select(F.col("id").alias("neighbor_id"), "word"), "neighbor_id"
    )
    results = neighbours.join(
        query_vectors.select("question", F.col("id").alias("query_id")), "query_id"
    )
    return results.select("question", "rank", "word", "cosine")


def _rank_outlier_words(query_vectors: DataFrame, size: int) -> DataFrame:
    unit_vectors = query_vectors.select(
        "question", "word", unit_vector("vector").alias("unit")
    )
    centroids = unit_vectors.groupBy("question").agg(
        vector_mean("unit", size).alias("mean")
    )
    norm = F.sqrt(dot("mean", "mean"))
    cosine = F.when(F.round(norm, _DECIMALS) > 0, dot("unit", "mean") / norm).otherwise(
        0.0
    )
    rank = F.row_number().over(
        Window.partitionBy("question").orderBy(F.round("cosine", _DECIMALS), "word")
    )
    scored = unit_vectors.join(centroids, "question").withColumn("cosine", cosine)
    return scored.select("question", rank.alias("rank"), "word", "cosine")
