"""Synthetic test data and brute-force reference implementations for the corpus operators."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartloom.sources.tables import create_local_table

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """row id variant name key spans score leaks runs bytes n_tokens fingerprint copy cluster_id host hits
    blocks paths point bin_id a.b""".split()

# Nonsense placeholders for toxic words in synthetic documents.
TOXIC_WORDS = ("blarghax", "frumwit", "gronkle")


def make_text(
    seed: int, n_words: int, syllables: str = "ta ko mi re su no ha li pe do ve cu"
) -> str:
    """Generate ``n_words`` synthetic words from random syllables using the given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_toxic_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with three toxic words inserted at random positions."""
    rng = random.Random(seed)
    words = make_text(seed, n_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_local_table(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, with the name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(
    rows: Sequence[dict], *output_cols: str
) -> None:
    """Assert that the conflicting columns are unchanged, except for the operator's ``output_cols``."""
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in output_cols
    )


def reference_duplicate_byte_masks(
    texts: Sequence[str | None], length: int
) -> list[np.ndarray]:
    """Scan texts in order and return a mask for each, marking previously seen substrings of ``length`` bytes."""
    seen, masks = set(), []
    for data in ((text or "").encode() for text in texts):
        masks.append(np.zeros(len(data), bool))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                masks[-1][start : start + length] = True
            seen.add(data[start : start + length])
    return masks


def spans_of(mask: np.ndarray) -> list[dict]:
    """Return the half-open span of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def reference_simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash of the text's three-word shingles, one bit at a time."""
    normalized = "".join(
        c.lower() if "A" <= c <= "Z" else " " if "\t" <= c <= "\r" else c
        for c in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(
    ids: Sequence[int], fingerprints: Sequence[int], radius: int
) -> list[int]:
    """Return the minimum ID in each row's connected component, linking all pairs within Hamming distance ``radius``."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def reference_nearest_neighbours(
    vectors: dict[int, Sequence[float]], query_id: int, k: int
) -> list[tuple[float, int]]:
    """Return ``(distance, id)`` for the ``k`` nearest neighbours by brute force, excluding the query itself."""
    distances = np.sqrt(
        np.square(np.array(list(vectors.values())) - np.array(vectors[query_id])).sum(
            axis=1
        )
    )
    return sorted(
        (distance, vec_id)
        for distance, vec_id in zip(distances.tolist(), vectors)
        if vec_id != query_id
    )[:k]


def reference_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, computing the full DP table."""
    char_codes = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_length, char in enumerate(passage, start=1):
        row = np.append(
            prefix_length, np.minimum(row[1:] + 1, row[:-1] + (char_codes != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def group_turns_by_conversation(
    rows: Iterable[dict],
) -> dict[int, list[tuple[str, str]]]:
    """Group ``(role, text)`` pairs by conversation ID, ordered by turn with nulls first."""
    conversations: dict = {}
    sortable_rows = (
        (
            r["turn"] is not None,
            r["turn"],
            r["role"] or "",
            r["text"] or "",
            r["conv_id"],
        )
        for r in rows
    )
    for _, _, role, text, conv_id in sorted(sortable_rows):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Return one trie node per distinct conversation prefix by materializing every prefix."""
    ids_by_prefix: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = {}
    for prefix, conv_ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        nodes[prefix] = {
            "conv_id": conv_ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(conv_ids),
            **dict.fromkeys(["n_children", "n_leaves", "saved_tokens"], 0),
            "ends_sha256": hashlib.sha256(terminal_ids.encode()).hexdigest(),
        }
        if prefix:
            nodes[prefix[:-1]]["n_children"] += 1
    for prefix, node in nodes.items():
        n_words = len(prefix[-1][1].encode().split()) if prefix else 0
        for depth in range(len(prefix) + 1):
            nodes[prefix[:depth]]["n_leaves"] += node["n_children"] == 0
            nodes[prefix[:depth]]["saved_tokens"] += (node["n_convs"] - 1) * n_words
    return list(nodes.values())
