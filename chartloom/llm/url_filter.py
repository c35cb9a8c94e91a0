"""Classify URLs against allowlists and blocklists using only built-in Spark functions.

A blocked Bloom filter of the listed URLs (Putze, Sanders and Singler, 2007) is probed map-side as pages are read.
Pages with no possible match skip the join. The rest are hash-joined with the rule list, which can be any size,
to remove the filter's false positives.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column
from chartloom.functions.arrays import collect_in_order, bind_once
from chartloom.llm.distribution import unnest_columns, nest_columns
from chartloom.sources.scratch import snapshot

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*://"

# Each block is one cache line, and each key sets one bit in every 64-bit word of its block.
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def extract_url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, else empty."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_url_path(url: ColumnOrName) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(as_column(url).cast("string"), _HOST_AND_PATH, group),
        F.lit(""),
    )


def create_url_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a rules DataFrame from a small mapping of URLs to verdicts."""
    entries = F.create_map(
        *(F.lit(part) for entry in verdicts.items() for part in entry)
    ).cast("map<string, string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(entries).alias("url", "verdict")
    )


def classify_urls(
    pages: DataFrame,
    url_rules: DataFrame,
    url: str = "url",
    unlisted: str = ALLOW,
    bits_per_rule: float = 16,
    max_filter_bytes: int = 2**25,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict`` to each page.

    ``url_rules`` has ``url`` (scheme optional) and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule wins, with ties broken by the longer host.
    If no rule matches, ``rule`` is null and the verdict is ``unlisted``. The Bloom filter is sent to every task, so
    it is capped at ``max_filter_bytes``; beyond that, more rules only send more pages to the join.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Entries without a host or
    verdict are ignored, and block takes precedence if a rule has both verdicts. All rows, including duplicates, and
    all other columns are preserved. Existing columns with the output names are overwritten. Either input may be empty.
    """
    rules = snapshot(_normalize_rules(url_rules))
    n_rules, host_depths, path_lengths = rules.agg(
        F.count("*"), F.collect_set("depth"), F.collect_set("path_length")
    ).first()
    n_blocks = max(
        1, math.ceil(min(n_rules * bits_per_rule, 8 * max_filter_bytes) / _BLOCK_BITS)
    )
    bloom_filter = snapshot(_build_bloom_filter(rules, n_blocks)).scalar()

    def apply_bloom_filter(df: DataFrame, condition: Column) -> DataFrame:
        # The Bloom filter is used only in the predicate, so it is read in place and never copied into rows.
        return df.withColumn("blocks", bloom_filter).filter(condition).drop("blocks")

    def might_match(rule: Column) -> Column:
        return _might_contain(F.col("blocks"), n_blocks, rule)

    parsed_pages = nest_columns(
        pages, extract_url_host(url).alias("host"), extract_url_path(url).alias("path")
    )
    candidate_rules = _generate_candidate_rules(host_depths, path_lengths)
    unmatched_pages = apply_bloom_filter(
        parsed_pages, ~F.exists(candidate_rules, might_match)
    )
    candidate_pages = apply_bloom_filter(
        parsed_pages, F.exists(candidate_rules, might_match)
    ).withColumn("fitting", candidate_rules)

    lookup_keys = (
        candidate_pages.select("fitting")
        .distinct()
        .withColumn("rule", F.explode("fitting"))
    )
    resolved_pages = candidate_pages.join(
        snapshot(
            _resolve_verdicts(
                apply_bloom_filter(lookup_keys, might_match(F.col("rule"))), rules
            )
        ),
        "fitting",
        "left",
    )
    return unnest_columns(
        resolved_pages.unionByName(unmatched_pages, allowMissingColumns=True),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", F.lit(unlisted)),
    )


def _normalize_rules(url_rules: DataFrame) -> DataFrame:
    """Return one row per ``rule`` with its ``verdict``, host label count and path length."""
    normalized_url = F.concat(
        F.lit("://"), F.regexp_replace(F.trim("url"), _SCHEME, "")
    )
    entries = url_rules.select(
        extract_url_host(normalized_url).alias("host"),
        extract_url_path(normalized_url).alias("path"),
        "verdict",
    )
    valid_entries = entries.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return (
        valid_entries.groupBy("host", "path")
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocked"))
        .select(
            F.concat("host", "path").alias("rule"),
            F.when(F.col("blocked"), BLOCK).otherwise(ALLOW).alias("verdict"),
            F.size(F.split("host", r"\.")).alias("depth"),
            F.length("path").alias("path_length"),
        )
    )


def _bloom_block_index(rule: Column, n_blocks: int) -> Column:
    return F.pmod(F.hash(rule), F.lit(n_blocks))


def _bloom_bit_masks(hash_value: Column) -> list[Column]:
    """Return a single-bit mask for each word of a block, each derived from six bits of the hash."""
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftrightunsigned(hash_value, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return [F.call_function("shiftleft", one, position) for position in bit_positions]


def _build_bloom_filter(rules: DataFrame, n_blocks: int) -> DataFrame:
    """Build the Bloom filter as one row holding an array of blocks. Bits are combined map-side before the shuffle."""
    words = F.array([F.bit_or(mask) for mask in _bloom_bit_masks(F.xxhash64("rule"))])
    populated_blocks = rules.groupBy(
        _bloom_block_index(F.col("rule"), n_blocks).cast("long").alias("id")
    ).agg(words.alias("words"))
    all_blocks = rules.sparkSession.range(n_blocks, numPartitions=1).join(
        populated_blocks, "id", "left"
    )
    empty_block = F.array_repeat(F.lit(0).cast("long"), _WORDS_PER_BLOCK)
    return all_blocks.withColumn("words", F.coalesce("words", empty_block)).agg(
        collect_in_order("words", "id").alias("all")
    )


def _might_contain(blocks: Column, n_blocks: int, rule: Column) -> Column:
    def all_bits_set(probe: Column) -> Column:
        masks = enumerate(_bloom_bit_masks(probe["hashed"]))
        return reduce(
            and_, (probe["words"][i].bitwiseAND(mask) != 0 for i, mask in masks)
        )

    return bind_once(
        F.struct(
            blocks[_bloom_block_index(rule, n_blocks)].alias("words"),
            F.xxhash64(rule).alias("hashed"),
        ),
        all_bits_set,
    )


def _generate_candidate_rules(
    host_depths: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Combine every ``host`` suffix with every ``path`` prefix, limited to the depths and lengths used by the rules."""

    def extract_substrings(
        column: Column,
        sizes: Sequence[int],
        extract: Callable[[Column, Column], Column],
    ) -> Column:
        sizes_array = F.lit(sorted(sizes)).cast("array<int>")
        return bind_once(
            column,
            lambda text: F.array_distinct(
                F.transform(sizes_array, lambda size: extract(text, size))
            ),
        )

    domains = extract_substrings(
        F.col("host"),
        host_depths,
        lambda host, n: F.call_function("substring_index", host, F.lit("."), -n),
    )
    return bind_once(
        extract_substrings(F.col("path"), path_lengths, F.left),
        lambda paths: F.flatten(
            F.transform(
                domains,
                lambda domain: F.transform(paths, lambda p: F.concat(domain, p)),
            )
        ),
    )


def _resolve_verdicts(bloom_hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop Bloom false positives and return the best ``rule`` and its ``verdict`` per candidate list (``fitting``)."""
    best_match = F.max(F.struct(F.length("rule"), "depth", "rule", "verdict"))
    matches = bloom_hits.join(rules.hint("shuffle_hash"), "rule")
    return matches.groupBy("fitting").agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )
