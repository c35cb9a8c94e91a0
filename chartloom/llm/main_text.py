"""Extract the main text from web pages, using per-host voting to find the article's DOM path.

A single page can be misleading: its comments or a notice may be longer than its article. Each page therefore votes for
the path of its highest-scoring container, and the votes are aggregated by host and path. The winning paths are joined
to the paths present in each page, and a second pass extracts the text at the matching path with the most votes.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.distribution import unnest_columns, nest_columns
from chartloom.llm.markup import Page, path_id
from chartloom.llm.texts import map_texts, sanitize_text
from chartloom.llm.url_filter import extract_url_host
from chartloom.sources.scratch import passing_snapshots, snapshot

MIN_VOTES = 2

_VOTE_TYPE = pa.struct(
    {
        "path": pa.string(),
        "path_id": pa.int64(),
        "content": pa.int64(),
        "paths": pa.list_(pa.int64()),
    }
)


def vote_on_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Return one row per ``host`` and winning path, with ``path``, ``path_id`` and ``votes``.

    Votes are deduplicated by content, so recurring notices and duplicate pages cannot dominate. Every path with at
    least two votes wins, so a host may have any number of layouts.
    """
    return _select_winning_paths(_compute_page_votes(pages, url, html))


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    host_paths: DataFrame | None = None,
) -> DataFrame:
    """Add ``text``: the page's article without menus, sidebars, notices, adverts, forms, comments and markup.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces. Of the host's
    winning paths present in the page, the one with the most votes is used; ties go to the page's own vote, then to the
    path that sorts first. Pages with no winning path, or no host in their URL, fall back to their highest-scoring
    container. Pass ``host_paths`` to reuse an earlier ``vote_on_paths`` result.

    Null, empty or boilerplate-only HTML produces an empty text. Pages are never truncated. All rows, including
    duplicates, and all other columns are preserved; an existing ``text`` column is overwritten. Empty input is
    supported.
    """
    with passing_snapshots(pages.sparkSession) as materialize:
        # Materialize the winning paths so Spark can broadcast them if small enough. Otherwise AQE splits skewed hosts.
        page_votes = materialize(_compute_page_votes(pages, url, html))
        overrides = snapshot(
            _find_path_overrides(
                page_votes,
                (
                    materialize(_select_winning_paths(page_votes))
                    if host_paths is None
                    else host_paths
                ),
            )
        )

    @F.arrow_udf("string")
    def extract_articles(html_docs: pa.Array, override_ids: pa.Array) -> pa.Array:
        texts = (
            _extract_article(Page(html_doc.as_py()), override_id.as_py())
            for html_doc, override_id in zip(html_docs, override_ids)
        )
        return pa.array(texts, pa.string())

    with_overrides = nest_columns(pages, _page_digest(url, html)).join(
        overrides, "page", "left"
    )
    return unnest_columns(
        with_overrides,
        text=extract_articles(sanitize_text(F.col("row")[html]), "winner"),
    )


def _page_digest(url: str, html: str) -> Column:
    return F.xxhash64(extract_url_host(url), html).alias("page")


def _compute_page_votes(pages: DataFrame, url: str, html: str) -> DataFrame:
    """For each page with a host, return its voted path, that path's ``content`` hash and all the page's ``paths``."""

    def compute_votes(html_docs: pa.Array) -> pa.Array:
        return pa.array(
            [_get_page_vote(Page(html_doc)) for html_doc in html_docs.to_pylist()],
            _VOTE_TYPE,
        )

    vote_schema = (
        "struct<path: string, path_id: bigint, content: bigint, paths: array<bigint>>"
    )
    vote = map_texts(sanitize_text(html), compute_votes, vote_schema).alias("ballot")
    page_votes = pages.filter(extract_url_host(url) != "").select(
        extract_url_host(url).alias("host"), _page_digest(url, html), vote
    )
    return page_votes.select("host", "page", "ballot.*")


def _select_winning_paths(page_votes: DataFrame) -> DataFrame:
    vote_counts = page_votes.groupBy("host", "path", "path_id").agg(
        F.count_distinct("content").alias("votes")
    )
    return vote_counts.filter(F.col("votes") >= MIN_VOTES)


def _find_path_overrides(page_votes: DataFrame, winning_paths: DataFrame) -> DataFrame:
    """Return the ``winner`` path id for each ``page`` whose own vote is overridden by its host's consensus."""
    candidates = page_votes.select(
        "host",
        "page",
        F.col("path_id").alias("own"),
        F.explode("paths").alias("path_id"),
    )
    is_override = (F.col("path_id") != F.col("own")).alias("differs")
    best_path = F.min(F.struct(-F.col("votes"), is_override, "path", "path_id")).alias(
        "best"
    )
    selected_paths = (
        candidates.join(winning_paths, ["host", "path_id"])
        .groupBy("page")
        .agg(best_path)
    )
    return selected_paths.filter("best.differs").select(
        "page", F.col("best.path_id").alias("winner")
    )


def _get_page_vote(page: Page) -> tuple | None:
    path = page.best_path()
    return (
        None
        if path is None
        else (
            path,
            path_id(path),
            zlib.crc32(page.text_at(path).encode()),
            page.path_ids(),
        )
    )


def _extract_article(page: Page, override_id: int | None) -> str:
    text = None if override_id is None else page.text_at(override_id)
    return page.text_at(page.best_path() or "") if text is None else text
