"""Packing of texts into training sequences under several limits at once.

A sequence has limits on its tokens, its segments and its loss-bearing tokens.
It is filled with the piece whose needs, as a vector, have the largest dot
product with what is left of the limits, so that what is plentiful is used
first and no limit runs out long before the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import byte_tokenizer, text_batches

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
# Token ids that wait before some of them are packed.
POOL = 1 << 21


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class Packer:
    """Fills sequences with pieces of documents; :meth:`fill` may be called again as documents arrive.

    Pieces with the same needs wait on one pile, so the time to find the next
    one depends on how many lengths there are, not on how many pieces wait.
    """

    def __init__(self, limits: Limits):
        self.limits, self.left = limits, 0
        self._renew({})

    def _renew(self, piles: dict[tuple[int, int], list[tuple[int, int]]]) -> None:
        """Starts over with ``piles`` of pieces, ``document, start``, by their tokens and their loss-bearing ones."""
        self.piles, self.place = list(piles.values()), {need: i for i, need in enumerate(piles)}
        room = 2 * len(piles) + 1024
        self.tokens, self.loss, self.waits = np.zeros(room), np.zeros(room), np.zeros(room, bool)
        for i, need in enumerate(piles):
            self.tokens[i], self.loss[i] = need
            self.waits[i] = True

    def _put(self, need: tuple[int, int], piece: tuple[int, int]) -> None:
        i = self.place.get(need)
        if i is None:
            if len(self.piles) == len(self.waits):
                self._renew(self._waiting())
            i = self.place[need] = len(self.piles)
            self.piles.append([])
            self.tokens[i], self.loss[i] = need
        self.piles[i].append(piece)
        self.waits[i] = True

    def _waiting(self) -> dict[tuple[int, int], list[tuple[int, int]]]:
        return {need: self.piles[i] for need, i in self.place.items() if self.piles[i]}

    def documents(self) -> set[int]:
        """Those of which a piece still waits."""
        return {doc for pile in self.piles for doc, _ in pile}

    def add(self, doc: int, tokens: int, free: int) -> None:
        """A document of ``tokens`` ids, the first ``free`` of which bear no loss."""
        self._put((tokens, max(tokens - free, 0)), (doc, 0))
        self.left += tokens

    def _next(self, tokens: int, segments: int, loss: int) -> int | None:
        """The pile of the best piece for what is left of a sequence: one that fits whole, else one to cut."""
        fits = self.waits & (self.tokens <= tokens) & (self.loss <= loss)
        if not fits.any():
            fits = self.waits
            if not fits.any():
                return None
        gain = self.tokens * (tokens / self.limits.tokens**2) + self.loss * (loss / self.limits.loss_tokens**2) + segments / self.limits.segments**2
        return int(np.argmax(np.where(fits, gain, -1)))

    def fill(self, last: bool) -> Iterator[list[tuple[int, int, int]]]:
        """Sequences as lists of ``document, start, length``; what doesn't fill one waits, unless this is the ``last`` call.

        At the end, the rest is cut into sequences whose lengths are powers of two, which need no padding.
        """
        while self.left >= self.limits.tokens or last and self.left:
            room = self.limits.tokens if self.left >= self.limits.tokens else 1 << (self.left.bit_length() - 1)
            segments, loss_room, sequence = self.limits.segments, self.limits.loss_tokens, []
            while room and segments and (i := self._next(room, segments, loss_room)) is not None:
                tokens, loss = int(self.tokens[i]), int(self.loss[i])
                free = tokens - loss
                n = min(tokens, room, free + loss_room)
                if not n:
                    break
                doc, start = self.piles[i].pop()
                self.waits[i] = bool(self.piles[i])
                used = max(n - free, 0)
                if n < tokens:
                    self._put((tokens - n, loss - used), (doc, start + n))
                sequence.append((doc, start, n))
                room, segments, loss_room = room - n, segments - 1, loss_room - used
                self.left -= n
            yield sequence
        self._renew(self._waiting())


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), loss_free: str | None = None) -> DataFrame:
    """Every token id of every document in exactly one piece of one sequence (columns: :data:`SCHEMA`).

    A document's ids are those of the ``tokenizer`` file, then ``end_id``.
    ``start`` counts its ids before the piece, ``offset`` those before it in the
    sequence, and ``ids_crc32`` is taken over the piece's ids as little-endian
    unsigned 32-bit integers.  The column ``loss_free`` may say how many of a
    document's first ids bear no loss, such as a prompt's; else it is the first.

    Each task packs its own rows, in sequences of its own, without a shuffle.
    ``docs`` should come from files, so that a task that runs again sees the same
    rows.  Null texts count as empty and still have their end; repeated rows are
    packed as often as they occur.
    """
    free = F.coalesce(F.col(loss_free).cast("long"), F.lit(1)) if loss_free else F.lit(1).cast("long")
    fields = [f.split()[0] for f in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, held = byte_tokenizer(tokenizer), Packer(limits), {}
        sequence_id, number, end = TaskContext.get().partitionId() << 32, 0, np.array([end_id], np.uint32)

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal sequence_id
            out = []
            for sequence in packer.fill(last):
                offset = 0
                for doc, start, length in sequence:
                    name, ids = held[doc]
                    out.append((name, start, length, zlib.crc32(ids[start : start + length]), len(ids), sequence_id, offset))
                    offset += length
                sequence_id += 1
            waiting = packer.documents()
            for doc in [d for d in held if d not in waiting]:
                del held[doc]
            return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else [[]] * len(fields))], fields)

        for ids, texts, frees in text_batches(batches, "doc_id", "text", "free"):
            for name, text, n in zip(ids, texts, frees, strict=True):
                held[number] = name, np.concatenate([encoder.ids(text or ""), end])
                packer.add(number, len(held[number][1]), n)
                number += 1
                if packer.left >= POOL:
                    yield rows(False)
        yield rows(True)

    return docs.select(F.col("doc_id").cast("long"), "text", free.alias("free")).mapInArrow(run, SCHEMA)
