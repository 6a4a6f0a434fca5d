"""Quality rules on repetition, from a suffix array of each text's words.

Neighbours in a suffix array share their longest common prefix, so the longer
of a suffix's two prefixes is the longest stretch from there that the text holds
again.  The union of those stretches is what repeated substrings cover.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from storelens.llm.common import judged_texts, kept_texts, words

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
# Bytes that begin no code point in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))
# Bytes of text whose suffixes are sorted together.
CHUNK_BYTES = 2 << 20

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "longest_repeat long, base_failed boolean, kept boolean")


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of non-negative numbers, ordered by the first, then the second."""
    key = high * (int(low.max(initial=0)) + 1) + low
    order = np.argsort(key, kind="stable")
    step = np.r_[False, key[order][1:] != key[order][:-1]] if len(key) else np.zeros(0, bool)
    out = np.empty(len(key), np.int64)
    out[order] = np.cumsum(step)
    return out


def suffix_array(doc: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of several texts in order, and each one's common prefix with the one before it, in words.

    ``doc`` (ascending) and ``word`` number the text and the word of each
    position.  Suffixes of different texts share no prefix.  Ranks by the first
    1, 2, 4, ... words are kept and then compared from the longest down.
    """
    n = len(word)
    levels, k = [_ranks(doc, word)], 1
    while n and levels[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        same = doc[k:] == doc[:-k] if k < n else np.zeros(0, bool)
        after[: n - k] = np.where(same, levels[-1][k:] + 1, 0)
        levels.append(_ranks(levels[-1], after))
        k *= 2
    order = np.argsort(levels[-1], kind="stable")
    shared = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    ends = np.searchsorted(doc, doc, side="right")
    for level in range(len(levels) - 1, -1, -1):
        w, r = 1 << level, levels[level]
        fit = np.flatnonzero((a + w <= ends[order[:-1]]) & (b + w <= ends[order[1:]]))
        fit = fit[r[a[fit]] == r[b[fit]]]
        shared[1:][fit] += w
        a[fit] += w
        b[fit] += w
    return order, shared


def repeats(doc: np.ndarray, word: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position: whether a repeated substring of ``window`` words or more covers it, and the longest repeat from it."""
    order, shared = suffix_array(doc, word)
    longest = np.zeros(len(word), np.int64)
    longest[order] = np.maximum(shared, np.r_[shared[1:], 0]) if len(word) else 0
    begins = np.flatnonzero(longest >= window)
    edge = np.zeros(len(word) + 1, np.int64)
    np.add.at(edge, begins, 1)
    np.add.at(edge, begins + longest[begins], -1)
    return np.cumsum(edge[:-1]) > 0, longest


def _may_repeat(doc: np.ndarray, word: np.ndarray, window: int) -> np.ndarray:
    """The texts that may hold a window twice, by a hash of each window: no repeat is missed, and chance equals do no harm."""
    n = len(word) - window + 1
    if n < 2:
        return doc[:0]
    h = doc[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(window):
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word[i : n + i].astype(np.uint64)
    h = np.sort(np.where(doc[:n] == doc[window - 1 :], (h & ~np.uint64(0xFFFFF)) | (doc[:n].astype(np.uint64) & np.uint64(0xFFFFF)), np.arange(n, dtype=np.uint64)))
    twice = h[1:][h[1:] == h[:-1]]
    return np.unique(twice & np.uint64(0xFFFFF)).astype(np.int64)


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict: window and repeats in words, ``max_covered`` as a share of a text's words."""

    window: int = 5
    min_words: int = 10
    max_covered: float = 0.2
    max_longest: int = 50

    def judge(self, texts: list[bytes | None]) -> dict[str, np.ndarray]:
        """The columns of :data:`SCHEMA` after ``doc_id`` for some texts."""
        number: defaultdict = defaultdict(count().__next__)
        split = [words(t) for t in texts]
        n_words = np.array([len(w) for w in split], np.int64)
        word = np.fromiter((number[w] for ws in split for w in ws), np.int64, int(n_words.sum()))
        doc = np.repeat(np.arange(len(texts)), n_words)
        chosen = np.zeros(len(texts), bool)
        chosen[_may_repeat(doc, word, self.window)] = True
        at = np.flatnonzero(chosen[doc])
        covered, longest = repeats(doc[at], word[at], self.window)
        n_repeat = np.bincount(doc[at], covered, len(texts)).astype(np.int64)
        most = np.zeros(len(texts), np.int64)
        np.maximum.at(most, doc[at], np.where(longest >= self.window, longest, 0))
        texts = [t or b"" for t in texts]
        lines = [[x for x in t.split(b"\n") if x.strip(BLANKS)] for t in texts]
        failed = (n_words < self.min_words) | (n_repeat > self.max_covered * n_words)
        return {
            "n_words": n_words,
            "word_chars": np.array([len(t.translate(None, BLANKS + CONTINUATION)) for t in texts], np.int64),
            "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
            "n_repeat_words": n_repeat,
            "longest_repeat": most,
            "base_failed": failed,
            "kept": ~failed & (most <= self.max_longest),
        }


def repetition_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per document with its counts and verdict (columns: :data:`SCHEMA`).

    ``n_repeat_words`` counts the words that repeated substrings of ``window``
    words or more cover, the first occurrence included; ``longest_repeat`` is the
    longest of them.  ``base_failed``: fewer than ``min_words`` words, or more
    than ``max_covered`` of them covered.  ``kept``: not that, and no repeat
    longer than ``max_longest`` words.  A null text has no words, so it fails.
    Repeated rows are judged one by one; other columns are ignored.
    """
    return judged_texts(docs, rules.judge, SCHEMA, CHUNK_BYTES)


def without_repetitive(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return kept_texts(docs, lambda texts: rules.judge(texts)["kept"], CHUNK_BYTES)
