"""Removal of lines and passages that an earlier document already has.

Lines are cut into sentences.  What is compared are whole lines and stretches of
neighbouring sentences, both of some minimum length, so that a passage is found
even where it starts or ends inside a line.  Stretches between words that their
neighbours alone single out are compared too: a passage of 2.5 times the minimum
is found wherever it starts, even if it holds no whole sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from storelens.llm.common import text_batches, written

_SENTENCE = re.compile(r"[^\n.!?。！？]*(?:[.!?。！？]+[^\S\n]*|\n|\Z)")
_GAP = re.compile(r"[^\S\n]*")
_BLANK = np.array([chr(c).isspace() for c in range(0x3002)])  # no character after these is blank
#: Bits of the map of repeated digests. It takes 32 MB however many there are; past some 10^8, more single ones slip through to the exact comparison.
MAP_BITS = 1 << 28
ROWS = 1 << 16
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def landmarks(rank: np.ndarray, width: int) -> np.ndarray:
    """The places that have the lowest of some ``width`` neighbouring ranks below 2^32, the last one of equals."""
    n = len(rank)
    if n < width:
        return np.zeros(0, np.int64)
    # Rank and place in one number, so that the lowest number also says where it stands.
    low = rank << 31 | np.arange(n)[::-1]
    span = 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    at = n - 1 - (low & (1 << 31) - 1)
    return at[np.diff(at, prepend=-1) > 0]


def sentence_stretches(text: str, min_words: int) -> Iterator[tuple[int, int, str]]:
    """``start, end`` in characters and the normalised words of whole lines and sentences.

    These are the lines of ``min_words`` words or more, and from each sentence on
    the fewest sentences that have as many.  Words are in lower case with single
    spaces between them.
    """
    start = 0
    for line in text.split("\n"):
        if len(line) >= 2 * min_words - 1 and len(w := line.lower().split()) >= min_words:
            yield start, start + len(line), " ".join(w)
        start += len(line) + 1
    found = [(m.start(), m.end(), len(w), " ".join(w)) for m in _SENTENCE.finditer(text) if (w := m[0].lower().split())]
    last, held = 0, 0
    for first, (start, _, n, _) in enumerate(found):
        while held < min_words and last < len(found):
            held += found[last][2]
            last += 1
        if held < min_words:
            return
        yield start, found[last - 1][1], " ".join([s[3] for s in found[first:last]])
        held -= n


def word_stretches(text: str, min_words: int) -> Iterator[tuple[int, int, str]]:
    """The same of the words from each landmark to the next, or of ``min_words`` words if the next is nearer.

    Landmarks are at most ``width`` words apart and depend on no word further away
    than that, so any ``2 * width`` words hold a whole stretch, the same in every text.
    """
    width = min_words * 5 // 4
    lower = text.replace("İ", "i").lower()  # the one letter that is longer in lower case, so places stay the same
    letters = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4")
    blank = np.r_[True, _BLANK[np.minimum(letters, len(_BLANK) - 1)], True]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < width:
        return
    mixed = letters * np.uint64(0x9E3779B97F4A7C15)
    mixed = np.add.reduceat((mixed ^ mixed >> np.uint64(29)) * ~blank[1:-1], starts) * np.uint64(0xBF58476D1CE4E5B9)
    marks = landmarks((mixed >> np.uint64(32)).astype(np.int64), width)
    last = np.maximum(marks[1:], marks[:-1] + min_words)
    marks, last = marks[:-1][last <= len(starts)], last[last <= len(starts)]
    for start, end in zip(starts[marks].tolist(), ends[last - 1].tolist(), strict=True):
        yield start, end, " ".join(lower[start:end].split())


def stretches(text: str, min_words: int) -> Iterator[tuple[int, int, str, bool]]:
    """All that is compared of a text, and whether it is made of whole lines or sentences."""
    for found in sentence_stretches(text, min_words):
        yield *found, True
    for found in word_stretches(text, min_words):
        yield *found, False


def digests(docs: DataFrame, min_words: int) -> DataFrame:
    """One row for each stretch of ``docs`` (``doc_id, text_key, text``): its place and a 96-bit digest.

    A stretch that overlaps the one before it with the same words in its document is no repeat of it and has no row.
    """
    def table(rows: list[tuple]) -> pa.RecordBatch:
        *columns, whole, found = zip(*rows, strict=True)
        parts = np.frombuffer(b"".join(found), "<i4").reshape(-1, 4)
        return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array(whole), parts[:, :2].copy().view("<i8").ravel(), parts[:, 2].copy()],
                               ["doc_id", "text_key", "start", "end", "whole", "d1", "d2"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        rows = []
        for ids, keys, texts in text_batches(batches, "doc_id", "text_key", "text"):
            for doc_id, key, text in zip(ids, keys, texts, strict=True):
                ends: dict[bytes, int] = {}
                found = [(start, end, whole, xxhash.xxh3_128_digest(w)) for start, end, w, whole in stretches(text or "", min_words)]
                for start, end, whole, digest in sorted(found, key=itemgetter(0)):
                    if start >= ends.get(digest, 0):
                        ends[digest] = end
                        rows.append((doc_id, key, start, end, whole, digest))
                if len(rows) >= ROWS:
                    yield table(rows)
                    rows = []
        if rows:
            yield table(rows)

    return docs.mapInArrow(run, "doc_id long, text_key long, start long, end long, whole boolean, d1 long, d2 int")


def maybe_repeated(found: DataFrame) -> DataFrame:
    """``found`` without most of the digests that stand in one row only; every repeated one stays.

    Most digests are single.  Only their first half is shuffled to see that, not their places.
    """
    bit = (F.col("d1").bitwiseAND(MAP_BITS - 1) + 1).alias("bit")
    several = found.groupBy("d1").agg(F.count("*").alias("n")).filter("n > 1").select(bit)
    maps = several.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    held = np.zeros(MAP_BITS // 8, np.uint8)
    for part, bits in maps.collect():  # bounded by MAP_BITS
        held[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    shared = found.sparkSession.sparkContext.broadcast(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.column(b.schema.get_field_index("d1")).to_numpy() & (MAP_BITS - 1)
            yield b.filter(pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool)))

    return found.mapInArrow(run, found.schema)


def joined(text: str, spans: list[tuple[int, int]]) -> list[list[int]]:
    """``spans`` in order, those that overlap or have only blanks between them as one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and not text[out[-1][1] : start].strip():
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def taken(text: str, whole: list[tuple[int, int]], others: list[tuple[int, int]], min_words: int) -> list[tuple[int, int]]:
    """``whole``, and what ``others`` cover besides, where that is ``min_words`` words or more.

    So no sentence is torn for a few words next to whole ones that go.
    """
    if not others:
        return whole
    covered = np.zeros(len(text) + 2, np.int8)
    for start, end in joined(text, others):
        covered[start + 1 : end + 1] = 1
    for start, end in joined(text, whole):
        covered[start + 1 : end + 1] = 0
    edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2).tolist()
    return whole + [(a, _GAP.match(text, b).end()) for a, b in edges if len(text[a:b].split()) >= min_words]


def without(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without ``spans``, and the places really taken out: spans that touch are one, and whole lines go with their line break."""
    removed = joined(text, spans)
    kept, at = [], 0
    for span in removed:
        if span[0] == 0 or text[span[0] - 1] == "\n":
            if span[1] < len(text):
                span[1] += text[span[1]] == "\n"
            else:
                span[0] = max(span[0] - 1, 0)
        kept.append(text[at : span[0]])
        at = span[1]
    return "".join([*kept, text[at:]]), [(a, b) for a, b in removed]


def cut_out(rows: DataFrame, columns: list[str], min_words: int) -> DataFrame:
    """The fields of ``row`` with the stretches of ``gone`` taken out of ``text``, and ``removed``, the places taken out."""
    kinds = rows.schema["row"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fields, texts, places = b.column(0).flatten(), [], []
            text = fields[columns.index("text")]
            for t, s in zip(text.to_pylist(), b.column(1).to_pylist(), strict=True):
                whole, others = ([(x["start"], x["end"]) for x in s or [] if x["whole"] == kind] for kind in (True, False))
                left, removed = without(t, taken(t, whole, others, min_words)) if s else (t, [])
                texts.append(left)
                places.append([{"start": a, "end": b} for a, b in removed])
            fields[columns.index("text")] = pa.array(texts, text.type)
            spans = pa.array(places, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.record_batch([*fields, spans], [*columns, "removed"])

    return rows.mapInArrow(run, StructType([*kinds.fields, StructField("removed", SPANS)]))


def drop_repeated_lines(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with every repeated line or passage but the first taken out of ``text``, and ``removed``, the places taken out.

    Occurrences rank by ``doc_id`` (null last), then by place.  ``removed`` lists
    ``start, end`` in characters of the original text, in order: the text is the
    original without them.  What has fewer than ``min_words`` words stays, so
    headings and sign-offs do no harm.  A null text stays null, and a text of
    which nothing is left is empty.  Whole rows that are repeated count as one
    document.  All other columns stay; one called ``removed`` is replaced.
    """
    docs = docs.drop("removed")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    found = written(digests(keyed.select(F.col("id").alias("doc_id"), F.col("key").alias("text_key"), "row.text"), min_words), "stretches")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "start")
    found = written(maybe_repeated(found), "repeated_stretches")
    first = found.groupBy("d1", "d2").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Read from files, both sides of the join are shuffled for it alone, so that Spark can split a stretch that is very common.
    first = written(first, "first_stretches")
    later = found.join(first, ["d1", "d2"]).filter(place != F.col("first"))
    gone = later.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end", "whole")).alias("gone"))
    joined = keyed.join(gone, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
    return cut_out(joined.select("row", "gone"), docs.columns, min_words)
