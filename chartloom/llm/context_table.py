"""The code lengths of ``context_tree`` as a Spark table, for n-gram counts that don't fit in a single process.

A byte's code length is the escape cost of each known context in which it was never observed, plus its cost in the
longest context in which it was. This module decomposes that into a sum of independent *terms*. Each known context
adds its escape cost. Each known n-gram subtracts its context's escape cost, and adds its own cost minus that of its
next shorter suffix. Terms can therefore be looked up in any order and on any partition. A term's ``key`` is its
n-gram or its negated context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.sources.scratch import Snapshot


def term_keys(grams: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each suffix length, yield ``(positions, keys)`` for the n-grams' suffixes, then for their contexts.

    N-grams shorter than the suffix length are skipped.
    """
    grams = grams.view(np.int64)
    for sentinel in (256**length for length in range(1, order + 2)):
        positions = np.flatnonzero(grams >= sentinel)
        suffixes = grams[positions] % sentinel + sentinel
        yield positions, suffixes
        yield positions, -(suffixes >> 8)


def compute_code_length_terms(counts: DataFrame, checkpoint: Snapshot) -> DataFrame:
    """Compute each term's ``lang``, ``key``, ``bits`` and frequency ``n`` from counts ``n`` by ``(lang, gram)``."""
    n, n_distinct, mass, shorter_mass = map(
        F.col, ("n", "n_distinct", "mass", "shorter_mass")
    )
    grams = counts.withColumn("context", F.shiftright("gram", 8))
    context_aggs = F.count("*").alias("n_distinct"), (F.sum("n") + F.count("*")).alias(
        "mass"
    )
    grams = checkpoint(
        grams.join(
            grams.groupBy("lang", "context").agg(*context_aggs), ["lang", "context"]
        )
    )

    # The leading sentinel bit of the n-gram after dropping its oldest byte; each byte is two hex digits.
    msb = F.expr("shiftleft(1L, 4 * (length(hex(gram)) - 3))")
    suffixes = grams.selectExpr(
        "lang", "gram AS shorter", "n AS shorter_n", "mass AS shorter_mass"
    )
    joined = checkpoint(
        grams.withColumn("shorter", F.col("gram") % msb + msb).join(
            suffixes, ["lang", "shorter"], "left"
        )
    )

    contexts = joined.groupBy("lang", "context", n_distinct, mass, shorter_mass).agg(
        F.sum("shorter_n").alias("seen")
    )
    scale = F.coalesce(
        shorter_mass / (shorter_mass - F.col("seen")),
        1 / F.greatest(256 - n_distinct, F.lit(1)),
    )
    contexts = checkpoint(
        contexts.withColumn("escape", -F.log2(n_distinct / mass * scale))
    )

    gram_bits = (
        F.log2(mass / n)
        - F.zeroifnull(F.log2(shorter_mass / F.col("shorter_n")))
        - F.col("escape")
    )
    gram_terms = joined.join(
        contexts.select("lang", "context", "escape"), ["lang", "context"]
    )
    context_terms = contexts.select(
        "lang", -F.col("context"), "escape", mass - n_distinct
    )
    return (
        gram_terms.select("lang", "gram", gram_bits, n)
        .union(context_terms)
        .toDF("lang", "key", "bits", "n")
    )
