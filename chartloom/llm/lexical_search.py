"""Rank documents against text queries with BM25, without building a document index.

An automaton of the query terms is broadcast and the corpus is scanned twice: once for statistics and once for scoring.
Each matched term is mapped to the queries that contain it, and each task emits only its local top hits per query.
Neither texts nor postings are shuffled. Scores are integers, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.distribution import ManagedBroadcast
from chartloom.llm.term_scan import TermCounts, TermScanner, extract_terms
from chartloom.llm.texts import (
    bounded_slices,
    lengths_to_bounds,
    concat_ranges,
    steps,
    sanitize_text,
)
from chartloom.operators.ordering import add_running_totals
from chartloom.operators.shaping import union_all
from chartloom.session import rows_per_task
from chartloom.sources.scratch import snapshot
from chartloom.sources.tables import create_local_table

TOP_K = 50
MAX_BLOCK_BYTES = 2**22

_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"
_MATCHES_PER_STEP = 2**19
# Sum matches in a dense document-query matrix if it has at most this many cells per match; otherwise sort them.
_CELLS_PER_MATCH = 8
_MAX_BUFFERED_HITS = 2**19
# Per-query overhead within a block, on top of the query's terms.
_QUERY_BYTES = 16
# The automaton dominates a block's memory. If all query terms fit in one, the block size is scaled by this factor.
_SHARED_TERMS_FACTOR = 8
_ALL_DOCUMENTS, _ALL_TERMS = -1, -2


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: ``k1`` (term frequency saturation) in tenths and ``b`` (length normalization) in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative and b must be a percentage, got {self}"
            )


class _CorpusStats(NamedTuple):
    """The number of documents with at least one term, their total term count, and each query term's IDF weight."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    def impacts(self, matches: TermCounts, scoring: Bm25Params) -> np.ndarray:
        """Return each matched term's contribution to its document's score for queries containing that term."""
        relative_lengths = (
            scoring.b_percent
            * self.n_docs
            * matches.lengths.astype(object)
            // self.n_terms
        ).astype(np.int64)
        length_norms = scoring.k1_tenths * (100 - scoring.b_percent + relative_lengths)
        return self.weights[matches.terms] * (
            10**9
            * matches.counts
            // (1_000 * matches.counts + length_norms[matches.rows])
        )


class _QueryBlock:
    """A block of queries, with a scanner for their terms and an inverted index from term to queries."""

    def __init__(self, queries: pa.Table):
        term_lists = queries["terms"].combine_chunks()
        terms = term_lists.flatten().dictionary_encode()
        self.numbers = queries["query"].to_numpy()
        self.scanner = TermScanner(terms.dictionary.to_pylist())
        self._askers = (
            term_lists.value_parent_indices()
            .to_numpy()[np.argsort(terms.indices)]
            .astype(np.int32)
        )
        self._bounds = lengths_to_bounds(np.bincount(terms.indices))

    def hits(
        self,
        matches: TermCounts,
        impacts: np.ndarray,
        doc_ids: pa.Array,
        thresholds: np.ndarray,
    ) -> Iterator[pa.Table]:
        """Yield hits that meet their query's score threshold. Cost scales with the number of matches, not queries."""
        starts = self._bounds[matches.terms]
        n_queries = len(self.numbers)
        fanout = self._bounds[matches.terms + 1] - starts
        doc_offsets = np.searchsorted(matches.rows, np.arange(len(matches.lengths) + 1))
        for doc_slice in bounded_slices(
            lengths_to_bounds(fanout)[doc_offsets], _MATCHES_PER_STEP
        ):
            match_slice = slice(
                doc_offsets[doc_slice.start], doc_offsets[doc_slice.stop]
            )
            cells = np.repeat(
                (matches.rows[match_slice] - doc_slice.start) * n_queries,
                fanout[match_slice],
            )
            cells += self._askers[
                concat_ranges(starts[match_slice], fanout[match_slice])
            ]
            cells, scores = _sum_and_filter_cells(
                thresholds,
                cells,
                np.repeat(impacts[match_slice], fanout[match_slice]),
                len(doc_ids[doc_slice]),
            )
            if len(cells):
                yield pa.table(
                    {
                        "query": cells % n_queries,
                        "doc_id": doc_ids[doc_slice].take(cells // n_queries),
                        "score": scores,
                    }
                )


def _sum_and_filter_cells(
    thresholds: np.ndarray, cells: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Sum values by matrix cell and return the cells that meet their column's threshold, along with their sums."""
    if n_rows * len(thresholds) <= _CELLS_PER_MATCH * len(cells):
        sums = np.zeros(n_rows * len(thresholds), np.int64)
        np.add.at(sums, cells, values)
        selected = np.flatnonzero(sums.reshape(n_rows, -1) >= thresholds)
        return selected, sums[selected]
    cells, inverse = np.unique(cells, return_inverse=True)
    sums = np.zeros(len(cells), np.int64)
    np.add.at(sums, inverse, values)
    selected = sums >= thresholds[cells % len(thresholds)]
    return cells[selected], sums[selected]


class _TopKCollector:
    """The running top ``k`` documents per query. ``bars`` holds each query's minimum score for new candidates."""

    def __init__(self, n_queries: int, k: int, max_buffered: int = _MAX_BUFFERED_HITS):
        self.bars = np.ones(n_queries, np.int64)
        self._k = k
        self._max_held = min(k * n_queries, max_buffered)
        self._held = [
            pa.table(dict.fromkeys(("query", "doc_id", "score"), np.empty(0, np.int64)))
        ]
        self._n_new = 0

    def offer(self, hits: pa.Table) -> Iterator[pa.Table]:
        """Buffer new hits. If the top hits exceed the buffer limit, flush them and keep only the score thresholds."""
        self._held.append(hits)
        self._n_new += hits.num_rows
        if (
            self._n_new > self._max_held
            and (top_hits := self.best()).num_rows > self._max_held
        ):
            self._held = [top_hits.schema.empty_table()]
            yield top_hits

    def best(self) -> pa.Table:
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        sorted_hits = pa.concat_tables(self._held).combine_chunks().sort_by(sort_keys)
        queries = sorted_hits["query"].to_numpy()
        ranks = np.arange(len(queries)) - np.searchsorted(queries, queries)
        self.bars[queries[ranks == self._k - 1]] = sorted_hits["score"].to_numpy()[
            ranks == self._k - 1
        ]
        self._held, self._n_new = [sorted_hits.filter(ranks < self._k)], 0
        return self._held[0]


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    scoring: Bm25Params = Bm25Params(),
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Given N documents with L terms in total, a term with document frequency df has the weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document with n terms has ``m = 100 - b + b n N div L``. Each distinct
    query term with term frequency tf contributes its weight times ``10**9 tf div (1000 tf + k1 m)`` to the score.
    Ties are broken by ascending integer ``key``, nulls last.

    Null and empty texts have no terms, so they never match and are excluded from the statistics. Very long texts are
    scanned in windows without truncation. Rows of ``docs`` are not deduplicated; rows of ``queries`` that share a key,
    including null, are merged into one query with the union of their terms. Other columns are ignored. The result is
    empty if either input is empty.

    Queries are broadcast in blocks of about ``max_block_bytes`` of terms, or eight times that if all distinct terms
    fit within ``max_block_bytes``. Each block scans the corpus twice, so ``docs`` should be materialized.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    corpus = docs.select(
        F.col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    query_blocks = _assign_query_blocks(
        queries.select(F.col(query_key).alias("item_id"), extract_terms(query_text)),
        max_block_bytes,
    )
    hits = [create_local_table(docs.sparkSession, [], f"{_HITS_SCHEMA}, rank int")]
    for [block_id] in query_blocks.select("block").distinct().collect():
        block = _QueryBlock(
            query_blocks.filter(F.col("block") == block_id)
            .select("query", "terms")
            .toArrow()
        )
        hits.append(_search(corpus, block, k, scoring))
    return (
        union_all(hits)
        .join(query_blocks.select("query", "item_id"), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def _assign_query_blocks(term_lists: DataFrame, max_block_bytes: int) -> DataFrame:
    """Return one row per ``item_id`` that has terms, with its distinct ``terms``, ``query`` id and ``block`` id."""
    query_terms = term_lists.toDF("item_id", "terms").select(
        "item_id", F.explode("terms").alias("term")
    )
    merged = snapshot(
        query_terms.groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    )
    vocabulary = merged.select(F.explode("terms").alias("term")).distinct()
    if (
        vocabulary.agg(F.zeroifnull(F.sum(F.octet_length("term") + 1))).first()[0]
        <= max_block_bytes
    ):
        max_block_bytes *= _SHARED_TERMS_FACTOR
    n_bytes = F.octet_length(F.array_join("terms", " ")).cast("long") + _QUERY_BYTES
    with_totals = add_running_totals(
        merged, [], ["item_id"], {"bytes": n_bytes}, has_ties=False
    )
    offset = F.col("bytes_running") - n_bytes
    block = F.floor(offset / max_block_bytes)
    return snapshot(
        with_totals.select(
            "item_id", "terms", offset.alias("query"), block.alias("block")
        )
    )


def _search(
    corpus: DataFrame, block: _QueryBlock, k: int, scoring: Bm25Params
) -> DataFrame:
    """Return a block's ranked hits, materialized so its broadcasts can be released before the next block runs."""
    spark = corpus.sparkSession
    with ManagedBroadcast(spark, block) as queries, ManagedBroadcast(
        spark, _compute_corpus_stats(corpus, queries)
    ) as statistics:

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for top_hits in _search_top_k(
                batches, queries.value, statistics.value, k, scoring
            ):
                yield from top_hits.set_column(
                    0, "query", [queries.value.numbers[top_hits["query"].to_numpy()]]
                ).to_batches()

        hits = corpus.mapInArrow(search_partition, _HITS_SCHEMA)
        n_salts = math.ceil(k * corpus.rdd.getNumPartitions() / rows_per_task(spark))
        if n_salts > 1:
            # With very many partitions, salt each query's hits and prune them in parallel before the final ranking.
            hits = _rank_top_k(
                hits.withColumn("lane", F.pmod(F.hash("doc_id"), F.lit(n_salts))),
                ["query", "lane"],
                k,
            )
        return snapshot(_rank_top_k(hits, ["query"], k))


def _search_top_k(
    batches: Iterator[pa.RecordBatch],
    block: _QueryBlock,
    statistics: _CorpusStats,
    k: int,
    scoring: Bm25Params,
) -> Iterator[pa.Table]:
    collector = _TopKCollector(len(block.numbers), k)
    for docs, matches in _scan_batches(batches, block.scanner):
        if len(matches.rows):
            for hits in block.hits(
                matches,
                statistics.impacts(matches, scoring),
                docs["doc_id"],
                collector.bars,
            ):
                yield from collector.offer(hits)
    yield collector.best()


def _scan_batches(
    batches: Iterator[pa.RecordBatch], scanner: TermScanner
) -> Iterator[tuple[pa.RecordBatch, TermCounts]]:
    for batch in batches:
        for rows in steps(batch["text"]):
            yield batch[rows], scanner.scan(batch["text"][rows])


def _compute_corpus_stats(
    corpus: DataFrame, queries: ManagedBroadcast[_QueryBlock]
) -> _CorpusStats:
    """Compute IDF weights from per-partition document frequencies, counting documents and terms in the same pass."""
    n_query_terms = queries.value.scanner.n_terms

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_query_terms + 2, np.int64)
        for _, matches in _scan_batches(batches, queries.value.scanner):
            np.add.at(counts, matches.terms, 1)
            counts[[_ALL_DOCUMENTS, _ALL_TERMS]] += (
                np.count_nonzero(matches.lengths),
                matches.lengths.sum(),
            )
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    sums = (
        corpus.select("text")
        .mapInArrow(count_partition, "term bigint, n bigint")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(n_query_terms + 2, np.int64)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    n_docs = int(totals[_ALL_DOCUMENTS])
    weights = np.floor(
        1_000 * np.log((2 * n_docs + 2) / (2 * totals[:n_query_terms] + 1))
    ).astype(np.int64)
    return _CorpusStats(n_docs, int(totals[_ALL_TERMS]), weights)


def _rank_top_k(hits: DataFrame, by: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    )
    return hits.select("query", "doc_id", "score", rank.alias("rank")).filter(
        F.col("rank") <= k
    )
