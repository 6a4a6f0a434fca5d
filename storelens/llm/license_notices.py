"""Search for short license notices that may be miswritten.

A notice with at most k errors still holds one of k + 1 pieces of its text
exactly, so exact search for the pieces finds every place where it may stand.
There the ``regex`` library matches the whole notice within its bound of errors.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import text_batches

# Words are runs of digits, a-z and non-ASCII characters, with A-Z read as a-z; every other byte is a blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in range(256))
FOUND = "doc_id long, n_words long, notices array<struct<label:string,notice:string,errors:int,first_word:bigint,last_word:bigint,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Notice:
    """A notice's words, the label it stands for, and the ``exact`` words that tell it from other licenses'; ``errors`` may be anywhere else."""

    label: str
    text: str
    errors: int = 0
    exact: tuple[str, ...] = ()


NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("apache-2", "apache license version 2", 2, ("apache", "2")),
    Notice("cc-by-nc", "cc by nc"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 5),
    Notice("gpl", "gnu general public license", 2, ("general",)),
    Notice("lgpl", "gnu lesser general public license", 2, ("lesser",)),
    Notice("mpl-2", "mozilla public license version 2", 2, ("mozilla", "2")),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("all-rights-reserved", "all rights reserved", 1),
)


class Search:
    """Finds all places of some notices in texts."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = []
        for n in notices:
            cuts = [len(n.text) * i // (n.errors + 1) for i in range(n.errors + 2)]
            seeds = [(a, n.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            # Of all ways to match in a window, the one with the fewest errors; it begins and ends with whole words.
            pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(n.text, literal_spaces=True)}){{e<={n.errors}}}(?= )")
            self.notices.append((n, seeds, pattern))

    def places(self, text: str) -> Iterator[tuple[Notice, int, int, int]]:
        """``notice, start, end, errors`` of each place in a text of words with one space around each.

        Every exact place counts.  Of overlapping places with errors, the one with
        the fewest counts, then the first; none that overlaps an exact one does.
        """
        for notice, seeds, pattern in self.notices:
            size, errors = len(notice.text), notice.errors
            exact, near = [], set()
            for at, seed in seeds:
                found = text.find(seed)
                while found >= 0:
                    start = found - at
                    if start > 0 and text[start - 1 : start + size + 1] == f" {notice.text} ":
                        exact.append(start)
                    elif errors:
                        near.add(start)
                    found = text.find(seed, found + 1)
            exact = sorted(set(exact))
            yield from ((notice, start, start + size, 0) for start in exact)
            matched = set()
            for start in near:
                low = max(start - errors - 1, 0)
                if m := pattern.search(text, low, start + size + 2 * errors + 1):
                    if set(notice.exact) <= set(m[0].split()):
                        matched.add((sum(m.fuzzy_counts), m.start(), m.end()))
            taken = [(start, start + size) for start in exact]
            for count, start, end in sorted(matched):
                i = bisect(taken, (start, end))
                if (i == 0 or taken[i - 1][1] <= start) and (i == len(taken) or end <= taken[i][0]):
                    taken.insert(i, (start, end))
                    yield notice, start, end, count


def _word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in characters of the original text."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.r_[False, np.frombuffer(text.translate(_LETTERS), np.uint8) != 32, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    character = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)][edges]
    return character[::2], character[1::2]


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The license notices in every document's whole text (columns: :data:`FOUND`).

    A notice has its label, its right wording, the number of characters to
    change, add or leave out in the text for it, its first and last word, counted
    from 0, and its place in characters of the original text.  A null text counts
    as empty and has none.  Repeated rows get a row each; other columns are ignored.
    """
    fields = ("label", "notice", "errors", "first_word", "last_word", "start", "end")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(notices)
        for ids, texts in text_batches(batches, "doc_id", "text"):
            n_words, found = [], []
            for text in texts:
                words = (text or b"").translate(_LETTERS).split(b" ")
                words = list(filter(None, words))
                spaced = f" {b' '.join(words).decode('utf-8', 'replace')} "
                n_words.append(len(words))
                places = sorted(search.places(spaced), key=lambda p: (p[1], p[2], p[0].label))
                if places:
                    starts, ends = _word_spans(text)
                    blanks = np.flatnonzero(np.frombuffer(spaced.encode("utf-32-le"), "<u4") == 32)
                    first = np.searchsorted(blanks, [p[1] for p in places]) - 1
                    last = np.searchsorted(blanks, [p[2] for p in places]) - 1
                    found.append([dict(zip(fields, (p[0].label, p[0].text, p[3], a, b, starts[a], ends[b]), strict=True))
                                  for p, a, b in zip(places, first.tolist(), last.tolist(), strict=True)])
                else:
                    found.append([])
            kind = pa.struct([(f, pa.string() if f in ("label", "notice") else pa.int32() if f == "errors" else pa.int64()) for f in fields])
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(kind))], ["doc_id", "n_words", "notices"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, FOUND)
