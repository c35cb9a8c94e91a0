"""Jobs that run each corpus operator on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text). Each job reads only the tables it needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.corpus import (
    is_language_holdout,
    train_toxicity_model,
    pack_texts,
    read_table,
    read_texts,
    is_toxicity_holdout,
)
from chartloom.llm.curve_search import nearest_neighbours
from chartloom.llm.decontamination import MIN_LEAK_BYTES, find_leaks, is_contaminated
from chartloom.llm.language import fit_languages, identify_languages
from chartloom.llm.lexical_search import TOP_K, rank_documents
from chartloom.llm.main_text import extract_main_text
from chartloom.llm.packing import CAPACITY, SHARD_SIZE
from chartloom.llm.piece_coding import PieceCodec
from chartloom.llm.prefix_trie import PrefixTrie, build_prefix_trie, with_end_digests
from chartloom.llm.repeats import MIN_LENGTH, find_repeats, remove_spans
from chartloom.llm.simhash import RADIUS, SHINGLE_WORDS, group_near_duplicates
from chartloom.llm.token_counts import count_tokens
from chartloom.llm.toxicity import THRESHOLD, score_toxicity
from chartloom.llm.url_filter import ALLOW, BLOCK, classify_urls, create_url_rules

__all__ = [
    "curve_neighbours",
    "page_articles",
    "toxicity_scores",
    "document_languages",
    "packed_sequences",
    "repeated_passages",
    "near_copy_groups",
    "url_verdicts",
    "benchmark_leaks",
    "document_token_counts",
    "piece_round_trips",
    "benchmark_matches",
    "conversation_prefixes",
]

# Default allow/block rules by host and path.
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def _n_bytes() -> Column:
    return (
        F.zeroifnull(F.octet_length(F.col("text").cast("string")))
        .cast("long")
        .alias("n_bytes")
    )


def curve_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Search for the nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % query_every == 0), k
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its character count."""
    articles = extract_main_text(
        read_texts(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels from training."""
    scored = score_toxicity(
        read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_toxicity_holdout().alias("held_out"), "score", predicted, "spans"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and code length, holding out a quarter of them from training."""
    docs = read_texts(spark, data_dir)
    predictions = identify_languages(
        docs, fit_languages(docs.filter(~is_language_holdout()))
    )
    return predictions.select(
        "doc_id", is_language_holdout().alias("held_out"), "lang_pred", "score", "bits"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
    source: str | None = "source",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Assign document tokens to training sequences, with no repeated source or near-duplicates within a sequence."""
    return pack_texts(
        read_texts(spark, data_dir), capacity, tokenizer_file, source, shard_size
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = MIN_LENGTH
) -> DataFrame:
    """Report how much of each document duplicates earlier text, along with a digest of the deduplicated text."""
    with_spans = find_repeats(
        read_texts(spark, data_dir).select("doc_id", "text"), length
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return with_spans.select(
        "doc_id",
        _n_bytes(),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remove_spans("text"), 256).alias("kept_sha256"),
    )


def near_copy_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_texts(spark, data_dir), shingle_words=shingle_words, radius=radius
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        create_url_rules(spark, rules),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(
    spark: SparkSession, data_dir: str, min_bytes: int = MIN_LEAK_BYTES
) -> DataFrame:
    """Locate benchmark overlaps in each document and flag it as contaminated if any is too long to be coincidental."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    with_leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    contaminated = is_contaminated("text", min_bytes).alias("contaminated")
    return with_leaks.select(
        "doc_id", contaminated, F.size("leaks").cast("long").alias("n_items"), "leaks"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1_024,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those with more than ``limit`` tokens."""
    token_counts = count_tokens(read_texts(spark, data_dir), tokenizer_file)
    return token_counts.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    round_trip = PieceCodec(spark, model_file).round_trip("text").alias("both_ways")
    tokenized = (
        read_texts(spark, data_dir)
        .select("doc_id", round_trip)
        .select("doc_id", "both_ways.*")
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, ranked by BM25."""
    return rank_documents(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), k
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the tokens saved by sharing it."""
    return build_prefix_report(
        build_prefix_trie(read_texts(spark, data_dir, "conversations"))
    )


def build_prefix_report(trie: PrefixTrie) -> DataFrame:
    """Return trie nodes keyed by smallest ``conv_id`` and depth, with a digest of the conversations ending at each."""
    return with_end_digests(trie).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )
