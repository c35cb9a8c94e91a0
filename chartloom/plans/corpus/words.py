"""Tokenization, word counts and word vector training for a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.text import clean_tokens
from chartloom.models.factorization import N_SWEEPS, Factorization
from chartloom.models.linear import fit_principal_axes
from chartloom.models.neighbour_map import N_STEPS
from chartloom.models.word_vectors import (
    fit_from_counts,
    fit_word2vec,
    accumulate_token_counts,
)
from chartloom.operators.cell_search import MIN_RECALL
from chartloom.operators.ordering import number_rows
from chartloom.operators.shaping import spread
from chartloom.operators.vocabulary import get_top_tokens
from chartloom.plans.embeddings.vectors import project_and_report, search_and_report
from chartloom.sources import filesystem
from chartloom.sources.fingerprints import compute_fingerprints
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import (
    scan_parquet,
    create_local_table,
    resolve_table_path,
)
from chartloom.sources.workspace import Workspace

MIN_WORD_COUNT = 20
WORD_VECTOR_SIZE = 100
WORD_VECTOR_SEED = 23432098


def clean_corpus_tokens(
    spark: SparkSession, data_dir: str, newline: str = ""
) -> DataFrame:
    """Tokenize each document into lowercase words, removing punctuation and digits."""
    documents = scan_parquet(spark, data_dir, "documents")
    # With at least one file per core there is enough parallelism, so skip shuffling the text.
    if len(documents.inputFiles()) < spark.sparkContext.defaultParallelism:
        documents = spread(documents, "doc_id")
    words = documents.select("doc_id", clean_tokens("text", newline).alias("words"))
    return words.withColumn("n_words", F.size("words"))


def top_words(
    spark: SparkSession, data_dir: str, k: int = 1_000, min_count: int = MIN_WORD_COUNT
) -> DataFrame:
    """Rank the ``k`` most frequent words among those that occur at least ``min_count`` times."""
    return get_top_tokens(
        clean_corpus_tokens(spark, data_dir), "words", k, min_count
    ).withColumnRenamed("token", "word")


def word_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = WORD_VECTOR_SIZE,
    min_count: int = MIN_WORD_COUNT,
    seed: int = WORD_VECTOR_SEED,
    n_sweeps: int | None = N_SWEEPS,
) -> DataFrame:
    """Train a vector for each frequent word from its context, so words in similar contexts get similar vectors.

    If ``n_sweeps`` is None, training runs until the loss converges. The loss after each half-step and the final
    convergence status are reported as ``word_vectors_fit``.
    """

    def report_fit(fit: Factorization) -> None:
        rows = [
            (iteration, loss, fit.converged)
            for iteration, loss in enumerate(fit.losses, start=1)
        ]
        loss_history = create_local_table(
            spark, rows, "iteration int, loss double, converged boolean"
        )
        Workspace(spark, out_dir).report("word_vectors_fit", loss_history.coalesce(1))

    words = clean_corpus_tokens(spark, data_dir)
    vectors = fit_word2vec(
        words,
        "words",
        size,
        min_count,
        seed=seed,
        n_sweeps=n_sweeps,
        after_fit=report_fit,
    )
    return vectors.withColumnRenamed("token", "word")


def update_word_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = WORD_VECTOR_SIZE,
    min_count: int = MIN_WORD_COUNT,
    seed: int = WORD_VECTOR_SEED,
) -> DataFrame:
    """Incrementally update the word vectors in ``out_dir`` with a batch of documents, without rereading prior batches.

    The result matches running ``word_vectors`` on all batches combined, so a word enters the vocabulary once its
    cumulative count reaches ``min_count``. Ingestion is idempotent: a directory is only counted once, and rerunning it
    with different options only retrains. Raises ``ValueError`` if its files have changed since they were ingested.
    """
    workspace = Workspace(spark, out_dir)
    path = filesystem.qualify_path(
        spark, resolve_table_path(spark, data_dir, "documents")
    )
    stored_counts = workspace.current("word_tally")
    fingerprints = compute_fingerprints(spark, [path])
    stored_fingerprints = stored_counts.notes["settings"] if stored_counts else {}
    if stored_fingerprints.get(path, fingerprints[path]) != fingerprints[path]:
        raise ValueError(
            f"{path} has changed since it was counted; deliver further documents in a folder of their own"
        )

    def update_counts() -> DataFrame:
        previous_counts = stored_counts.read(spark) if stored_counts else None
        return accumulate_token_counts(
            clean_corpus_tokens(spark, data_dir), "words", earlier=previous_counts
        )

    def train_vectors() -> DataFrame:
        return fit_from_counts(counts.rows, size, min_count, seed).withColumnRenamed(
            "token", "word"
        )

    counts = workspace.materialize(
        "word_tally", update_counts, stored_fingerprints | fingerprints
    )
    settings = {"size": size, "min_count": min_count, "seed": seed}
    return workspace.materialize(
        "word_vectors", train_vectors, settings, after=[counts]
    ).rows


def load_or_train_word_vectors(
    spark: SparkSession, data_dir: str, min_count: int, model_dir: str | None
) -> tuple[DataFrame, int]:
    """Return materialized word vectors and their dimension.

    Load the vectors saved in ``model_dir`` by ``update_word_vectors``, or train new ones if it is None.
    """
    if model_dir is None:
        return (
            snapshot(word_vectors(spark, data_dir, min_count=min_count)),
            WORD_VECTOR_SIZE,
        )
    workspace = Workspace(spark, model_dir)
    vectors = workspace.read("word_vectors").filter(F.col("n_occurrences") >= min_count)
    return vectors, workspace.current("word_vectors").notes["settings"]["size"]


def similar_words(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    min_count: int = MIN_WORD_COUNT,
    min_recall: float = MIN_RECALL,
    model_dir: str | None = None,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each frequent word by cosine similarity."""
    words = number_rows(
        load_or_train_word_vectors(spark, data_dir, min_count, model_dir)[0],
        ["word"],
        "id",
    ).rows
    matches = search_and_report(Workspace(spark, out_dir), words, k, min_recall)
    word_pairs = matches.join(
        words.select(F.col("id").alias("query_id"), "word"), "query_id"
    ).join(
        words.select(
            F.col("id").alias("neighbor_id"), F.col("word").alias("similar_word")
        ),
        "neighbor_id",
    )
    return word_pairs.select("word", "rank", "similar_word", "cosine")


def word_map(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_WORD_COUNT,
    model_dir: str | None = None,
) -> DataFrame:
    """Project each frequent word's vector to 2D using PCA."""
    vectors, size = load_or_train_word_vectors(spark, data_dir, min_count, model_dir)
    point = fit_principal_axes(vectors, "vector", size, k=2).coordinates("vector")
    return vectors.select(
        "word", "n_occurrences", point[0].alias("x"), point[1].alias("y")
    )


def word_neighbour_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    min_count: int = MIN_WORD_COUNT,
    n_steps: int = N_STEPS,
    model_dir: str | None = None,
) -> DataFrame:
    """Embed each frequent word in 2D close to its ``k`` nearest neighbours, so that topics form clusters."""
    vectors, size = load_or_train_word_vectors(spark, data_dir, min_count, model_dir)
    words = number_rows(vectors, ["word"], "id").rows
    points = project_and_report(Workspace(spark, out_dir), words, size, k, n_steps)
    return words.join(points, "id").select("word", "n_occurrences", "x", "y")
