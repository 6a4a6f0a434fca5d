"""Alignment of two tokenizers' tokens over the same text.

Every document is encoded twice.  Where a token of both ends at the same byte,
the text is cut into groups and the two tokens are linked.  The ends are merged
in lockstep: one vector of places in each tokenizer's list moves through all
documents of a batch at once, and what is finished leaves it.

One of two linked tokens is always the end of the other, so the vocabularies
alone bound how many pairs of tokens can ever be linked, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import byte_tokenizer, pack_ints, pieces, text_batches, unpack_ints

# Bytes of text that are encoded and merged together.
CHUNK = 1 << 21
# A document moves on by stretches of this many bytes side by side, so that a long one takes no more steps than others.
STRETCH = 256
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def _digits(size: int) -> np.ndarray:
    """The decimal digits of each number below ``size``, a row each, filled up with zero bytes."""
    return np.array([str(i).encode() for i in range(size)]).view(np.uint8).reshape(size, -1)


class Pair:
    """A byte-level BPE file (A) and a SentencePiece model (B) with the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        self.a, self.b = byte_tokenizer(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
        size = self.b.get_piece_size()
        names = self.b.id_to_piece(list(range(size)))
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        a_bytes = self.a.token_bytes
        self.a_size, self.b_size = np.zeros(max(a_bytes) + 1, np.int64), np.array([len(x) for x in self.b_bytes])
        self.a_size[list(a_bytes)] = [len(x) for x in a_bytes.values()]
        self.a_digits, self.b_digits = _digits(len(self.a_size)), _digits(size)
        self.links = self._possible_links()

    def _possible_links(self) -> np.ndarray:
        """All pairs of which one token is the end of the other, as ``a * size of B + b``, in order."""
        by_bytes: tuple[dict[bytes, list[int]], dict[bytes, list[int]]] = ({}, {})
        for found, tokens in zip(by_bytes, (self.a.token_bytes.items(), enumerate(self.b_bytes)), strict=True):
            for i, x in tokens:
                found.setdefault(x, []).append(i)
        a_ids, b_ids = by_bytes
        keys = {a * len(self.b_bytes) + b for x, own in a_ids.items() for k in range(len(x)) for b in b_ids.get(x[k:], ()) for a in own}
        keys |= {a * len(self.b_bytes) + b for x, own in b_ids.items() for k in range(len(x)) for a in a_ids.get(x[k:], ()) for b in own}
        return np.array(sorted(keys), np.int64)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both tokenizers' ids of each text with a space before it; none where the text is empty or B's bytes are not the text's."""
        none = np.zeros(0, np.int64)
        a, b = [none] * len(texts), [none] * len(texts)
        some = [i for i, t in enumerate(texts) if t]
        for i, ids in zip(some, self.b.encode([texts[i] for i in some], num_threads=1), strict=True):
            text = f" {texts[i]}"
            if b"".join(map(self.b_bytes.__getitem__, ids)) == text.encode("utf-8", "replace"):
                a[i], b[i] = self.a.ids(text, special=False).astype(np.int64), np.array(ids, np.int64)
        return a, b


@lru_cache(maxsize=1)
def _pair(byte_file: str, piece_file: str) -> Pair:
    return Pair(byte_file, piece_file)


def common_ends(a_end: np.ndarray, b_end: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two ascending lists that hold the same number, merged between each two ``edges`` side by side."""
    i, j = np.searchsorted(a_end, edges[:-1], "right"), np.searchsorted(b_end, edges[:-1], "right")
    i_stop, j_stop = np.searchsorted(a_end, edges[1:], "right"), np.searchsorted(b_end, edges[1:], "right")
    found: list[tuple[np.ndarray, np.ndarray]] = [(i[:0], j[:0])]
    while True:
        going = (i < i_stop) & (j < j_stop)
        if not going.all():
            i, j, i_stop, j_stop = i[going], j[going], i_stop[going], j_stop[going]
        if not len(i):
            break
        x, y = a_end[i], b_end[j]
        same = x == y
        found.append((i[same], j[same]))
        i, j = i + (x <= y), j + (y <= x)
    a, b = (np.sort(np.concatenate(side)) for side in zip(*found, strict=True))
    return a, b


def group_texts(pair: Pair, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as one text, ``a1,a2|b1;a3|b2,b3``, and where each one starts in it; ``last`` marks the last group of a document."""
    count_a, count_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
    width = max(pair.a_digits.shape[1], pair.b_digits.shape[1]) + 1
    cells = np.zeros((len(a) + len(b), width), np.uint8)
    # A group's tokens of A come after those of B in all groups before it, and the other way round.
    place_a = np.arange(len(a)) + np.repeat(at_b + 1 - count_b, count_a)
    place_b = np.arange(len(b)) + np.repeat(at_a + 1, count_b)
    cells[place_a, : pair.a_digits.shape[1]] = pair.a_digits[a]
    cells[place_b, : pair.b_digits.shape[1]] = pair.b_digits[b]
    cells[:, -1] = ord(",")
    cells[place_a[at_a], -1] = ord("|")
    cells[place_b[at_b], -1] = np.where(last, 0, ord(";"))
    used = cells != 0
    size = np.r_[0, np.cumsum(used.sum(axis=1))]
    return cells[used], size[at_a + at_b + 2]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The tokens of every document's whole text by two tokenizers, and how they go together (columns: :data:`ALIGNED`).

    ``groups`` lists both tokenizers' ids between each two common ends, and
    ``links`` the pairs of tokens with a common end, packed, by their place among
    all pairs that can be linked.  A text has no tokens if it is null or empty,
    or if the tokenizer B changes it.  Strings of special tokens are plain text.
    Repeated rows get a row each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(byte_file, piece_file)
        for ids, texts in text_batches(batches, "doc_id", "text"):
            for part in pieces(texts, CHUNK):
                each_a, each_b = pair.encode(texts[part])
                n_a, n_b = np.array([len(x) for x in each_a]), np.array([len(x) for x in each_b])
                a, b = np.concatenate(each_a), np.concatenate(each_b)
                a_end, b_end = np.cumsum(pair.a_size[a]), np.cumsum(pair.b_size[b])
                # Both tokenizers cover the same bytes, so the documents' ends are the same in both lists.
                ends = np.r_[0, a_end][np.cumsum(n_a)]
                begins = np.r_[0, ends[:-1]]
                edges = np.unique(np.r_[ends, 0, np.concatenate([np.arange(s, e, STRETCH) for s, e in zip(begins, ends, strict=True)])]).astype(np.int64)
                at_a, at_b = common_ends(a_end, b_end, edges)
                upto = np.searchsorted(a_end[at_a], ends, "right")
                last = np.zeros(len(at_a), bool)
                last[upto[n_a > 0] - 1] = True
                text, group_end = group_texts(pair, a, b, at_a, at_b, last)
                offsets = np.r_[0, np.r_[0, group_end][upto]]
                groups = pa.LargeStringArray.from_buffers(len(n_a), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text))
                links = np.searchsorted(pair.links, a[at_a] * len(pair.b_bytes) + b[at_b])
                packed = [pack_ints(x) for x in np.split(links, upto[:-1])]
                yield pa.record_batch([pa.array(ids[part], pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(np.diff(upto, prepend=0)), groups.cast(pa.string()), pa.array(packed, pa.binary())],
                                      ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def weigh_links(aligned: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` in place of ``links``.

    A pair of tokens counts as often as it is linked in all of ``aligned``.
    ``count_sum`` adds the counts of a document's links; ``n_best`` says how many
    of them have the highest count of their B token.  ``aligned`` should come from
    files, since it is read twice.
    """
    pair = _pair(byte_file, piece_file)
    size = len(pair.links)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for (links,) in text_batches(batches, "links"):
            for some in pieces(links, CHUNK):
                total += np.bincount(np.concatenate([unpack_ints(x) for x in links[some]]), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["link", "n"])

    # At most one row for each pair of tokens that the vocabularies allow.
    found = aligned.select("links").mapInArrow(counted, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    count = np.zeros(size, np.int64)
    count[found.column("link").to_numpy()] = found.column("n").to_numpy()
    b = pair.links % len(pair.b_bytes)
    most = np.zeros(len(pair.b_bytes), np.int64)
    np.maximum.at(most, b, count)
    shared = aligned.sparkSession.sparkContext.broadcast((count, count == most[b]))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = shared.value
        for batch in batches:
            at = batch.schema.get_field_index("links")
            links = [unpack_ints(x) for x in batch.column(at).to_pylist()]
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            added = [[len(x) for x in links], [int(best[x].sum()) for x in links], [int(count[x].sum()) for x in links]]
            yield pa.record_batch([*columns, *(pa.array(x, pa.int64()) for x in added)], [*kept, "n_links", "n_best", "count_sum"])

    kept = [c for c in aligned.columns if c != "links"]
    schema = aligned.drop("links").schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    return aligned.mapInArrow(weighed, schema)
