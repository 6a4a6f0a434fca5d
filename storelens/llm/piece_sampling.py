"""Sampled segmentations of text into the pieces of a SentencePiece model, and their decoding.

The pieces that fit a text form a lattice.  Forward filtering sums the weights
of all ways to reach each place, and backward sampling then draws one way from
the end, each with its share of the total.  No piece reaches from a word into
the blank after it, so every word is a lattice of its own, worked out once
however often it occurs.  The draws come from a hash of the row's key, so that
a text is cut the same way wherever and whenever it is processed.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import pieces, text_batches

SPACE = "▁"
CHUNK_BYTES = 1 << 20
# Lattice places that a worker remembers.
REMEMBERED = 2_000_000
# A share takes so many bits, the same at every place, so that a text is cut alike wherever its units are remembered.
SHARE_BITS = 36

_UNITS = re.compile(r" *[^ \n]+|\n| +")


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def drawn_share(place: np.ndarray, state: np.ndarray) -> np.ndarray:
    """A place with a random share in its low bits; it is below the place's last edge, whatever ``state`` is."""
    return (place << SHARE_BITS) + (state >> np.uint64(64 - SHARE_BITS)).astype(np.int64)


class PieceLattice:
    """Pieces of a model with their weights, and the filtered lattices of the words seen so far."""

    def __init__(self, path: str, alpha: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.bytes, self.weight, self.byte_piece = [b""] * n, np.zeros(n), np.zeros(256, np.int32)
        tree: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for i in range(n):
            piece, rank = model.id_to_piece(i), n
            if model.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
                self.byte_piece[self.bytes[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes[i], rank, at = piece.replace(SPACE, " ").encode(), min(n, 2 - model.get_score(i)), 0
                for c in self.bytes[i]:
                    if c not in tree[at]:
                        tree[at][c] = len(tree)
                        tree.append({})
                    at = tree[at][c]
                ends[at] = i
            # The scores are ranks of merges; by Zipf's law a piece's frequency falls with its rank.
            self.weight[i] = -alpha * (math.log(rank) + math.log(math.log(n)))
        self.step = np.zeros((len(tree), 256), np.int32)
        for at, after in enumerate(tree):
            self.step[at, list(after)] = list(after.values())
        self.ends_piece = np.full(len(tree), -1, np.int32)
        self.ends_piece[list(ends)] = list(ends.values())
        self.forget()

    def forget(self) -> None:
        self.ends: dict[str, int] = {}
        # The next free place; for each edge into a place: the place's number and in the low bits the share of its ways so far, the piece, the place it comes from.
        self.free, self.upto, self.piece, self.back = 1, array("q"), array("i"), array("q")

    def _edges(self, data: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, last byte and piece of everything that fits; ``until`` is where each byte's unit ends."""
        begins = np.flatnonzero(data & 0xC0 != 0x80)  # characters
        width = np.diff(np.r_[begins, len(data)])
        found, at, node, covered = [], begins, np.zeros(len(begins), np.int32), np.zeros(len(data), bool)
        for depth in range(len(self.step)):
            node = self.step[node, data[at + depth]]
            piece = self.ends_piece[node]
            hit = piece >= 0
            found.append((at[hit], at[hit] + depth, piece[hit]))
            alive = (node > 0) & (at + depth + 1 < until[at])
            at, node = at[alive], node[alive]
            if not len(at):
                break
        for start, end, _ in found:  # a character without a piece of its own is written in bytes
            covered[start[end - start + 1 == width[np.searchsorted(begins, start)]]] = True
        rest = np.flatnonzero(~np.repeat(covered[begins], width))
        found.append((rest, rest, self.byte_piece[data[rest]]))
        start, end, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        return start, end, piece

    def filter(self, units: list[str]) -> None:
        """Adds the lattices of new units; place 0 is the start of each. Units advance side by side, a byte at a time."""
        raw = [u.encode() for u in units]
        size = np.array([len(r) for r in raw])
        data, last = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(size)
        origin = np.repeat(last - size, size)
        start, end, piece = self._edges(data, np.repeat(last, size))
        order = np.lexsort((start, end, end - origin[end]))
        start, end, piece = start[order], end[order], piece[order]
        ways, total, share = self.weight[piece], np.zeros(len(data) + 1), np.zeros(len(piece))
        cuts = np.flatnonzero(np.diff(end - origin[end])) + 1
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(end)], strict=True):
            first = np.flatnonzero(np.r_[True, np.diff(end[a:b]) != 0])
            many = np.diff(np.r_[first, b - a])
            way = ways[a:b] + np.where(start[a:b] > origin[start[a:b]], total[start[a:b] - 1], 0)
            most = np.maximum.reduceat(way, first)
            part = np.exp(way - np.repeat(most, many))
            summed = np.add.reduceat(part, first)
            total[end[a:b][first]] = most + np.log(summed)
            upto = np.cumsum(part / np.repeat(summed, many))
            upto -= np.repeat(np.r_[0, upto[first[1:] - 1]], many)
            upto[np.r_[first[1:], b - a] - 1] = 1
            share[a:b] = np.minimum(upto, 1)
        order = np.argsort(end, kind="stable")
        self.upto.frombytes((((self.free + end) << SHARE_BITS) + np.rint(share * 2.0**SHARE_BITS).astype(np.int64))[order].tobytes())
        self.piece.frombytes(piece[order].astype(np.int32).tobytes())
        self.back.frombytes(np.where(start > origin[start], self.free + start - 1, 0)[order].tobytes())
        self.ends.update(zip(units, (self.free + last - 1).tolist(), strict=True))
        self.free += len(data)

    def sample(self, keys: list, texts: list[str], seed: int) -> list[np.ndarray]:
        """One segmentation of each text as piece ids, drawn by its key."""
        import xxhash

        if self.free > REMEMBERED:
            self.forget()
        if not sum(map(len, texts)):
            return [np.zeros(0, np.int32) for _ in texts]
        units, ends = [_UNITS.findall(" " + t) if t else [] for t in texts], self.ends
        if new := list({u for us in units for u in us if u not in ends}):
            self.filter(new)
        upto, piece, back = np.frombuffer(self.upto, np.int64), np.frombuffer(self.piece, np.int32), np.frombuffer(self.back, np.int64)
        n_units = np.array([len(u) for u in units], np.int64)
        place = np.fromiter((ends[u] for us in units for u in us), np.int64, int(n_units.sum()))
        row = np.array([xxhash.xxh64_intdigest(str(k), seed) for k in keys], np.uint64)
        within = np.arange(len(place)) - np.repeat(np.cumsum(n_units) - n_units, n_units)
        state = _mixed(np.repeat(row, n_units) + within.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        drawn, length, at = [], np.zeros(len(place), np.int64), np.arange(len(place))
        while len(at):
            state = _mixed(state + np.uint64(0x9E3779B97F4A7C15))
            edge = np.searchsorted(upto, drawn_share(place, state), side="right")
            drawn.append((at, piece[edge]))
            length[at] += 1
            place = back[edge]
            alive = place > 0
            at, place, state = at[alive], place[alive], state[alive]
        last = np.cumsum(length) - 1
        out = np.zeros(int(length.sum()), np.int32)
        for step, (where, ids) in enumerate(drawn):  # drawn from the end of each unit
            out[last[where] - step] = ids
        sizes = np.add.reduceat(np.r_[length, 0], np.cumsum(n_units) - n_units) * (n_units > 0) if len(texts) else []
        return np.split(out, np.cumsum(sizes)[:-1]) if len(texts) else []

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation, exactly."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode()


_lattices: dict[tuple[str, float], PieceLattice] = {}


def _lattice(path: str, alpha: float = 0.5) -> PieceLattice:
    if (path, alpha) not in _lattices:
        _lattices[path, alpha] = PieceLattice(path, alpha)
    return _lattices[path, alpha]


def sample_pieces(docs: DataFrame, model: str, seed: int = 0, alpha: float = 0.5) -> DataFrame:
    """``doc_id, ids, lossless``: a sampled segmentation of every text into the pieces of the ``model`` file.

    ``lossless`` says whether the text decoded from ``ids`` is the same again.

    ``seed`` gives another sample of all texts; ``alpha`` below 1 evens out the
    shares of the segmentations, above 1 sharpens them.  Rows with equal ids and
    texts are cut alike.  A null text has null ``ids``, an empty one none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model, alpha)
        for names, texts in text_batches(batches, "doc_id", "text"):
            for part in pieces(texts, CHUNK_BYTES):
                ids = lattice.sample(names[part], [t or "" for t in texts[part]], seed)
                same = [t is None or lattice.decode(x.tolist()) == t for t, x in zip(texts[part], ids, strict=True)]
                ids = [None if t is None else x for t, x in zip(texts[part], ids, strict=True)]
                yield pa.record_batch([pa.array(names[part], pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())], ["doc_id", "ids", "lossless"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, lossless boolean")


def decode_pieces(sampled: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text``: the texts that segmentations came from. Null ``ids`` give a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for b in batches:
            column = b.column(b.schema.get_field_index("ids"))
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                texts = [None if x is None else lattice.decode(x) for x in column.slice(at, 256).to_pylist()]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return sampled.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
