"""Left-to-right byte-pair encoding (BPE) by backtracking (van Antwerpen and Neubeck, 2024).

BPE repeatedly merges the two adjacent symbols that form the highest-scoring piece, choosing the leftmost on ties.
A token sequence is the BPE encoding if and only if each adjacent pair re-encodes to the same two tokens in isolation.
A text can therefore be encoded by trying the longest piece first and backtracking when no valid token can follow.
Each prefix has a unique encoding, so failed positions are never revisited and runtime is linear in the text length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

from ahocorasick import Automaton

_START = ""
_NO_MERGE = -math.inf
_PAIR_CACHE_SIZE = 2**17

# A token's (next merge score, first symbol, last symbol), recorded before each merge and after the final one.
_MergeHistory = list[tuple[float, str, str]]


class BacktrackingTokenizer:
    """BPE tokenizer defined by ``scores``, a mapping of piece to merge score. Any single character is a valid token."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = {
            piece: score for piece, score in scores.items() if len(piece) > 1
        }
        self._histories: dict[str, _MergeHistory] = {}
        self._checked = lru_cache(_PAIR_CACHE_SIZE)(self.may_follow)
        self._shorter = {piece: self._longest_prefix(piece) for piece in self._scores}
        self._automaton = Automaton()
        for piece in self._scores:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split ``text`` into BPE tokens."""
        if len(text) < 2 or not self._scores:
            return list(text)
        longest_matches = self._longest_matches(text)
        failed_bitset = bytearray(len(text) // 8 + 1)
        may_follow = self._checked
        longest_prefixes = self._shorter
        tokens = [_START]
        pos = 0
        token = longest_matches[0]
        while True:
            end = pos + len(token)
            if (
                may_follow(tokens[-1], token)
                and not failed_bitset[end >> 3] >> (end & 7) & 1
            ):
                tokens.append(token)
                if end == len(text):
                    return tokens[1:]
                pos, token = end, longest_matches[end]
            elif token in longest_prefixes:
                token = longest_prefixes[token]
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= len(token)

    def may_follow(self, left: str, right: str) -> bool:
        """Return whether BPE produces ``right`` as a separate token after ``left`` (empty at the start of a text).

        Replays the merges of both tokens in score order and fails if a merge across their boundary takes priority.
        """
        if left == _START:
            return self._history(right)[-1][1] == right
        left_merges = iter(self._history(left))
        right_merges = iter(self._history(right))
        (left_score, _, last), (right_score, first, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_score = self._scores.get(last + first, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, first, _ = next(right_merges)
            elif left_score > _NO_MERGE:
                left_score, _, last = next(left_merges)
            else:
                return first == right

    def _longest_matches(self, text: str) -> list[str]:
        """Return the longest piece starting at each position. Relies on matches being ordered by end position."""
        longest = list(text)
        for end, (offset, piece) in self._automaton.iter(text):
            longest[end - offset] = piece
        return longest

    def _longest_prefix(self, piece: str) -> str:
        return next(
            (
                piece[:n]
                for n in range(len(piece) - 1, 1, -1)
                if piece[:n] in self._scores
            ),
            piece[0],
        )

    def _history(self, token: str) -> _MergeHistory:
        history = self._histories.get(token)
        if history is None:
            history, symbols = [], list(token)
            while not history or history[-1][0] > _NO_MERGE:
                scores = [
                    self._scores.get(left + right, _NO_MERGE)
                    for left, right in pairwise(symbols)
                ] or [_NO_MERGE]
                pos = scores.index(max(scores))
                history.append((scores[pos], symbols[0], symbols[-1]))
                symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
            self._histories[token] = history
        return history
