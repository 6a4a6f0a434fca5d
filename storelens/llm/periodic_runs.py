"""Runs of words that repeat themselves with a fixed period, and texts without the repeats.

Periods are searched an octave at a time, from P to 2P - 1.  A text is cut into
overlapping tiles of that scale around places P words apart.  A run holds four
periods or more, so it passes such a place with at least 2P words to go, and the
Z-function there finds its period and how far it reaches within the tile.  Tiles
are solved on their own; the fragments of a run meet again by text and period.

Most tiles hold no repeat of 2P words at all, which a sum over their words shows.
Only the others leave the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import pieces, text_batches, words, written

# Bytes of text that are searched together, and places of one row of tiles.
CHUNK = 1 << 21
ROW_PLACES = 1 << 12
# A run has so many periods at least, and so many words.
PERIODS, LEAST_WORDS = 4, 6
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
TILES = "array<struct<octave:bigint,at:bigint,first:bigint,last:bigint,words:binary>>"


def periodic_places(ids: np.ndarray, ends: np.ndarray, octave: int) -> np.ndarray:
    """The places of an octave where the next ``2 * octave`` words stand again ``octave`` to ``2 * octave - 1`` words further on.

    ``ids`` has the words of several texts one after another, ``ends`` their ends.
    Chance may add a place, but none is missed.
    """
    begins = np.r_[0, ends[:-1]]
    places = (ends - begins - 3 * octave) // octave + 1  # a period and a repeat have to fit in after each
    places = np.maximum(places, 0)
    text = np.repeat(np.arange(len(ends)), places)
    at = begins[text] + (np.arange(len(text)) - np.repeat(np.cumsum(places) - places, places)) * octave
    if not len(at):
        return at
    # A word's weight grows by one factor from place to place, so equal stretches differ by the factor's power alone.
    factor = np.uint64(0x9E3779B97F4A7C15)
    weight = np.cumprod(np.full(len(ids), factor))
    value = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    total = np.r_[np.uint64(0), np.cumsum((value ^ value >> np.uint64(31)) * weight)]
    width = 2 * octave
    stretch = total[width:] - total[:-width]
    power, found = np.cumprod(np.full(2 * octave, factor)), np.zeros(len(at), bool)
    step = max(1, (1 << 20) // len(at))
    for first in range(octave, 2 * octave, step):
        shift = np.arange(first, min(first + step, 2 * octave))
        to = at[:, None] + shift
        fits = to + width <= ends[text][:, None]
        same = stretch[at][:, None] * power[shift - 1] == stretch[np.where(fits, to, 0)]
        found |= (same & fits).any(axis=1)
    return at[found]


def tiles_of(texts: list[list[bytes]]) -> list[list[dict]]:
    """For each text, given as words, the rows of tiles in which a run may lie."""
    number: defaultdict = defaultdict(count().__next__)
    sizes = np.array([len(w) for w in texts], np.int64)
    ids = np.fromiter((number[w] for ws in texts for w in ws), np.int64, int(sizes.sum()))
    ends, out = np.cumsum(sizes), [[] for _ in texts]
    octave = 1
    while len(sizes) and PERIODS * octave <= sizes.max():
        at = periodic_places(ids, ends, octave)
        text = np.searchsorted(ends, at, "right")
        new = (np.diff(at, prepend=-1) != octave) | (np.diff(text, prepend=-1) != 0)
        row = np.cumsum(new) * (len(at) + 1) + (np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))) // ROW_PLACES
        firsts = np.flatnonzero(np.diff(row, prepend=-1))
        lasts = np.r_[firsts, len(at)][1:] - 1
        for i, j in zip(firsts.tolist(), lasts[: len(firsts)].tolist(), strict=True):
            begin = int(ends[text[i]] - sizes[text[i]])
            low, high = max(begin, int(at[i]) - octave), min(int(ends[text[i]]), int(at[j]) + 5 * octave)
            out[text[i]].append({"octave": octave, "at": low - begin, "first": int(at[i]) - begin, "last": int(at[j]) - begin, "words": ids[low:high].astype("<u4").tobytes()})
        octave *= 2
    return out


def z_function(s: list[int]) -> list[int]:
    """For each place, how many of the items from there are the same as those from the start."""
    n = len(s)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def solve_tile(ids: list[int], place: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """``period, start, end`` of the words around ``place`` that are the same as those a period further on.

    Only for periods of the octave that no shorter one explains, and where the
    next ``2 * octave`` words are so.
    """
    ahead = z_function(ids[place : place + 5 * octave])
    longest = 0
    for p in range(1, min(2 * octave, len(ahead))):
        reach = p + ahead[p]
        if reach > longest and p >= octave and ahead[p] >= 2 * octave:
            behind = ids[max(place - octave, 0) : place][::-1]
            back = z_function([*behind, -1, *ids[place : place + 2 * octave][::-1]])[len(behind) + 1 + 2 * octave - p] if behind else 0
            yield p, place - back, place + ahead[p]
        longest = max(longest, reach)


def fragments(tiles: DataFrame) -> DataFrame:
    """``row, period, start, end`` of what each row of tiles holds of a run; fragments that touch within it are one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in text_batches(batches, "row", "octave", "at", "first", "last", "words"):
            out = []
            for row, octave, at, first, last, data in zip(*columns, strict=True):
                ids = np.frombuffer(data, "<u4").tolist()
                open_: dict[int, list[int]] = {}
                for place in range(first - at, last - at + 1, octave):
                    for p, start, end in solve_tile(ids, place, octave):
                        if p in open_ and start <= open_[p][1]:
                            open_[p][1] = max(end, open_[p][1])
                        else:
                            out += [(row, p, at + s, at + e) for s, e in ([open_[p]] if p in open_ else [])]
                            open_[p] = [start, end]
                out += [(row, p, at + s, at + e) for p, (s, e) in open_.items()]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else [[]] * 4)], ["row", "period", "start", "end"])

    return tiles.mapInArrow(run, "row long, period long, start long, end long")


def stitched(found: DataFrame) -> DataFrame:
    """``row, runs``: fragments of the same text and period that touch, put together, and of these the ones long enough."""
    before = Window.partitionBy("row", "period").orderBy("start", "end")
    new = F.coalesce(F.col("start") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    numbered = found.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(before))
    whole = numbered.groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    long = whole.filter((F.col("length") >= LEAST_WORDS) & (F.col("length") >= PERIODS * F.col("period")))
    return long.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def _split(docs: DataFrame, periodic: bool) -> DataFrame:
    """The texts that may hold runs, with their tiles, or all others; words have one space between them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for ids, texts in text_batches(batches, "doc_id", "text"):
            for part in pieces(texts, CHUNK):
                split = [words(t) for t in texts[part]]
                rows = [(i, b" ".join(w), t) for i, w, t in zip(ids[part], split, tiles_of(split), strict=True) if bool(t) == periodic]
                names, plain, tiles = zip(*rows, strict=True) if rows else ([], [], [])
                columns = [pa.array(names, pa.int64()), pa.array(plain, pa.binary()).cast(pa.string())]
                if periodic:
                    kind = pa.struct([*((n, pa.int64()) for n in ("octave", "at", "first", "last")), ("words", pa.binary())])
                    columns += [pa.array(range(row, row + len(rows)), pa.int64()), pa.array(tiles, pa.list_(kind))]
                row += len(rows)
                yield pa.record_batch(columns, ["doc_id", "text", "row", "tiles"][: len(columns)])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, text string" + f", row long, tiles {TILES}" * periodic)


def without_repeats(texts: DataFrame) -> DataFrame:
    """``doc_id, runs, text``: each text without the words that a run has after its first period."""
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, runs, plain in text_batches(batches, "doc_id", "runs", "text"):
            left = []
            for found, text in zip(runs, plain, strict=True):
                w = text.split(" ")
                edge = np.zeros(len(w) + 1, np.int64)
                for r in found or ():
                    edge[r["start"] + r["period"]] += 1
                    edge[r["start"] + r["length"]] -= 1
                left.append(" ".join([w[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([r or [] for r in runs], kind), pa.array(left, pa.string())], ["doc_id", "runs", "text"])

    return texts.select("doc_id", "runs", "text").mapInArrow(run, f"doc_id long, runs {RUNS}, text string")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` for every document.

    A run is a stretch of at least four periods and six words in which words a
    period apart are the same, for its smallest period, and which no neighbour
    extends.  ``runs`` lists them by start, then length.  ``text`` has the
    document's words with one space between them, without those that a run holds
    after its first period.  A null text has no words.  Repeated rows get a row
    each; other columns are ignored.  ``docs`` is read twice.
    """
    tiled = written(_split(docs, True), "periodic_texts")
    # Dealt out anew, the tiles of a long text are solved by many tasks.
    tiles = tiled.select("row", F.explode("tiles").alias("tile")).select("row", "tile.*").repartition(F.col("row"), F.col("octave"), F.col("first"))
    found = tiled.select("row", "doc_id", "text").join(stitched(fragments(tiles)), "row", "left")
    return without_repeats(found).unionByName(_split(docs, False).select("doc_id", F.array().cast(RUNS).alias("runs"), "text"))
