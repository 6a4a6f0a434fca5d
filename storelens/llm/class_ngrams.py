"""Language-model scores from class-based bigrams.

Every word belongs to one class.  A word's probability is that of its class
after the class of the word before, times its share of its class.  The classes
come from exchange clustering: words move to the class that raises the
likelihood of the class bigrams most.

The corpus is encoded once, in blocks with a word list each, so that words meet
their corpus-wide counts through one shuffle of the lists, not of the tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import pack_ints, text_batches, unpack_ints, words, written

# Classes; the first holds only the end of a text. Words without a class of their own yet count as one more in contexts.
CLASSES = 48
POOL = CLASSES
# Words that make up at least this share of a block move on their own during the exchange; there can't be more than its inverse, twice.
FREQUENT = 2.0**-14
BLOCK_TOKENS = 1 << 22
# Counts that tasks send on together, compressed.
PART = 1 << 16


def encode_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """The corpus in blocks: ``tokens`` number the block's ``words``, of which the first, an empty one, ends each text; ``counts`` are those to learn from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        number: defaultdict = defaultdict(count().__next__)
        ids, learns, parts = [], [], []

        def encoded() -> pa.RecordBatch:
            sizes = np.array([len(p) for p in parts], np.int64)
            tokens = np.concatenate(parts)
            seen = np.bincount(tokens[np.repeat(np.array(learns, bool), sizes)], minlength=len(number))
            columns = [[block], [ids], [learns], [sizes.tolist()], [pack_ints(tokens)], [list(number)], [seen]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["block", "ids", "learn", "sizes", "tokens", "words", "counts"])

        held = number[b""]
        for names, texts, flags in text_batches(batches, "doc_id", "text", "learn"):
            for name, text, flag in zip(names, texts, flags, strict=True):
                w = words((text or b"").lower())
                parts.append(np.fromiter(map(number.__getitem__, [*w, b""]), np.int32, len(w) + 1))
                ids.append(name)
                learns.append(bool(flag))
                held += len(w) + 1
                if held >= BLOCK_TOKENS:
                    yield encoded()
                    number.clear()
                    number.default_factory = count().__next__
                    block, held, ids, learns, parts = block + 1, number[b""], [], [], []
        if parts:
            yield encoded()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), learn.alias("learn")).mapInArrow(
        run, "block long, ids array<long>, learn array<boolean>, sizes array<long>, tokens binary, words array<binary>, counts array<long>")


def frequent_words(blocks: DataFrame) -> list[bytes]:
    """The words that move on their own, most frequent first; the end of a text comes before them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_batches(batches, "words", "counts"):
            for listed, counts in zip(*rows, strict=True):
                counts = np.array(counts)
                often = np.flatnonzero(counts > counts.sum() * FREQUENT / 2)
                yield pa.record_batch([pa.array([listed[i] for i in often], pa.binary()), pa.array(counts[often])], ["word", "n"])

    each = blocks.select("words", "counts").mapInArrow(run, "word binary, n long")
    some = each.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(int(1 / FREQUENT))
    return [b"", *(w for w in (bytes(r[0]) for r in some.collect()) if w)]


def _around(classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class before and after each token; a text follows on the end of another, and nothing but an end comes after its end."""
    before, after = np.r_[0, classes[:-1]], np.r_[classes[1:], 0]
    ends = np.cumsum(sizes) - 1
    before[(ends + 1)[:-1]] = 0
    after[ends] = 0
    return before, after


def context_counts(blocks: DataFrame, frequent: list[bytes], classes: np.ndarray) -> np.ndarray:
    """For each frequent word, how often each class comes before and after it, over all text to learn from."""
    shape = (len(frequent), 2, CLASSES + 1)
    model = blocks.sparkSession.sparkContext.broadcast((frequent, classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, own = model.value
        place, total = {w: i for i, w in enumerate(names)}, np.zeros(shape, np.int64).ravel()
        for rows in text_batches(batches, "learn", "sizes", "tokens", "words"):
            for learn, sizes, tokens, listed in zip(*rows, strict=True):
                at = np.array([place.get(w, -1) for w in listed])
                tokens = unpack_ints(tokens)
                before, after = _around(np.where(at >= 0, own[at], POOL)[tokens], sizes)
                word = at[tokens]
                known = (word >= 0) & np.repeat(np.array(learn, bool), sizes)
                cell = word[known] * 2 * (CLASSES + 1)
                total += np.bincount(cell + before[known], minlength=len(total))
                total += np.bincount(cell + CLASSES + 1 + after[known], minlength=len(total))
        parts = [pack_ints(total[at : at + PART]) for at in range(0, len(total), PART)]
        yield pa.record_batch([pa.array(np.arange(len(parts))), pa.array(parts, pa.binary())], ["part", "counts"])

    def added(table: pa.Table) -> pa.Table:
        total = sum(unpack_ints(x.as_py()).astype(np.int64) for x in table.column("counts"))
        return pa.table([table.column("part")[:1], pa.array([total], pa.list_(pa.int64()))], ["part", "total"])

    summed = blocks.select("learn", "sizes", "tokens", "words").mapInArrow(run, "part long, counts binary").groupBy("part").applyInArrow(added, "part long, total array<long>")
    rows = sorted(summed.collect())  # bounded by the number of frequent words
    return np.concatenate([r[1] for r in rows]).reshape(shape) if rows else np.zeros(shape, np.int64)


def _fit(contexts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log share of each context class around a class's words: what a word gains there for each time it stands in that context."""
    return np.log((contexts + 0.1) / (n[..., None, None] + 1))


def exchange(contexts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Moves each word to the class where the bigram likelihood gains most, its own counts taken out of its present class.

    Returns the classes and their gain table.  The end of a text stays alone.
    """
    n = contexts[:, 0].sum(axis=1)
    table, size = np.zeros((POOL + 1, 2, CLASSES + 1)), np.bincount(classes, n, POOL + 1)
    np.add.at(table, classes, contexts)
    gain = _fit(table, size)[:POOL]
    flat = contexts.reshape(len(contexts), -1)
    score = flat @ gain.reshape(POOL, -1).T
    placed = np.flatnonzero(classes < POOL)
    alone = _fit(table[classes[placed]] - contexts[placed], size[classes[placed]] - n[placed])
    score[placed, classes[placed]] = (flat[placed] * alone.reshape(len(placed), -1)).sum(axis=1)
    score[:, 0] = -np.inf
    moved = np.argmax(score, axis=1)
    moved[0] = 0
    np.add.at(table := np.zeros_like(table), moved, contexts)
    return moved, _fit(table, np.bincount(moved, n, POOL + 1))[:POOL]


def cluster(blocks: DataFrame, frequent: list[bytes], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the frequent words, which start as the commonest words, each alone."""
    classes = np.minimum(np.arange(len(frequent)), POOL)
    gain = np.zeros((POOL, 2, CLASSES + 1))
    for _ in range(rounds):
        classes, gain = exchange(context_counts(blocks, frequent, classes), classes)
    return classes, gain


def _letter_pairs(listed: list[bytes]) -> np.ndarray:
    """Each word's bytes after one another, as ``before * 256 + byte``; a blank stands before and after a word."""
    letters = np.frombuffer(b" ".join([b"", *listed, b""]), np.uint8).astype(np.int64)
    return letters[:-1] * 256 + letters[1:]


def spelling_model(blocks: DataFrame) -> np.ndarray:
    """log10 probability of each byte after each other one in words of the text to learn from, each counted once a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for rows in text_batches(batches, "words", "counts"):
            for listed, counts in zip(*rows, strict=True):
                if some := [w for w, n in zip(listed, counts, strict=True) if n and w]:
                    total += np.bincount(_letter_pairs(some), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    total = np.full(1 << 16, 0.01)
    for pair, n in blocks.select("words", "counts").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():  # pairs of bytes
        total[pair] += n
    total = total.reshape(256, 256)
    return np.log10(total / total.sum(axis=1, keepdims=True)).ravel()


def spelled(listed: list[bytes], letters: np.ndarray) -> np.ndarray:
    """log10 probability of each word's spelling; those of all spellings add up to one."""
    if not listed:
        return np.zeros(0)
    size = np.array([len(w) + 1 for w in listed])
    return np.add.reduceat(letters[_letter_pairs(listed)], np.cumsum(size) - size)


def word_votes(blocks: DataFrame, frequent: list[bytes], classes: np.ndarray, gain: np.ndarray) -> DataFrame:
    """Each block's words with their counts, the class that gains most from the places where they stand there, and the ``spelling`` of those that may be unknown."""
    model = blocks.sparkSession.sparkContext.broadcast((frequent, classes, gain.astype(np.float32), spelling_model(blocks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, own, table, letters = model.value
        place = {w: i for i, w in enumerate(names)}
        left, right = np.ascontiguousarray(table[:, 0].T), np.ascontiguousarray(table[:, 1].T)
        for rows in text_batches(batches, "block", "learn", "sizes", "tokens", "words", "counts"):
            for block, learn, sizes, tokens, listed, counts in zip(*rows, strict=True):
                at = np.array([place.get(w, -1) for w in listed])
                tokens = unpack_ints(tokens)
                vote = np.where(at >= 0, own[at], POOL)
                before, after = _around(vote[tokens], sizes)
                rare = np.flatnonzero((at[tokens] < 0) & np.repeat(np.array(learn, bool), sizes))
                rare = rare[np.argsort(tokens[rare], kind="stable")]
                for start in range(0, len(listed), 1 << 15):
                    some = rare[slice(*np.searchsorted(tokens[rare], [start, start + (1 << 15)]))]
                    for few in np.array_split(some, max(1, len(some) >> 18)) if len(some) else ():
                        word, first = np.unique(tokens[few], return_index=True)
                        vote[word] = np.argmax(np.add.reduceat(left[before[few]] + right[after[few]], first)[:, 1:], axis=1) + 1
                vote = np.where(vote == POOL, 1, vote)
                spelling, new = np.zeros(len(listed), np.float32), np.flatnonzero(np.array(counts) == 0)
                new = new[new > 0]  # the end of a text is never unknown
                spelling[new] = spelled([listed[i] for i in new], letters)
                columns = [np.full(len(listed), block), np.arange(len(listed), dtype=np.int32), pa.array(listed, pa.binary()), np.array(counts), vote.astype(np.int8), spelling]
                for i in range(0, len(listed), 50_000):
                    yield pa.record_batch([pa.array(c[i : i + 50_000]) for c in columns], ["block", "local", "word", "n", "class", "spelling"])

    return blocks.select("block", "learn", "sizes", "tokens", "words", "counts").mapInArrow(run, "block long, local int, word binary, n long, class byte, spelling float")


def annotate(blocks: DataFrame, votes: DataFrame) -> DataFrame:
    """The blocks with every token's corpus-wide count and class; ``new_words`` counts each known word in one block only."""
    word, kind = Window.partitionBy("word"), Window.partitionBy("word", "class")
    # Dealt out by word, the votes serve both windows; otherwise each would shuffle them.
    summed = votes.repartition("word").withColumn("votes", F.sum("n").over(kind)).select(
        "block", "local", "spelling", F.sum("n").over(word).alias("total"), F.max(F.struct("votes", "class")).over(word)["class"].alias("class"),
        (F.row_number().over(word.orderBy("class")) == 1).alias("first"))

    def joined(left: pa.Table, right: pa.Table) -> pa.Table:
        local = right.column("local").to_numpy()
        total, own = np.zeros(len(local), np.int64), np.zeros(len(local), np.uint8)
        total[local], own[local] = right.column("total").to_numpy(), right.column("class").to_numpy()
        spelling = np.zeros(len(local), np.float32)
        spelling[local] = right.column("spelling").to_numpy()
        new = int((right.column("first").to_numpy() & (right.column("total").to_numpy() > 0)).sum())
        tokens = unpack_ints(left.column("tokens")[0].as_py())
        columns = [left.column("ids"), left.column("learn"), left.column("sizes"), pa.array([pack_ints(total.view("<u4"))]), pa.array([own.tobytes()]),
                   pa.array([spelling.tobytes()]), pa.array([pack_ints(tokens)]), pa.array([new])]
        return pa.table(columns, ["ids", "learn", "sizes", "totals", "classes", "spelling", "tokens", "new_words"])

    return blocks.select("block", "ids", "learn", "sizes", "tokens").groupBy("block").cogroup(summed.groupBy("block")).applyInArrow(
        joined, "ids array<long>, learn array<boolean>, sizes array<long>, totals binary, classes binary, spelling binary, tokens binary, new_words long")


def _tokens(row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, class and context of each token; the context is the class before, or one more class after a word seen once or never."""
    sizes, totals, classes, tokens = row
    tokens = unpack_ints(tokens)
    total, own = unpack_ints(totals).view("<i8")[tokens], np.frombuffer(classes, np.uint8)[tokens].astype(np.int64)
    before, _ = _around(np.where(total > 1, own, CLASSES), sizes)
    return total, own, before


def class_bigrams(annotated: DataFrame) -> np.ndarray:
    """How often each class follows each context in the text to learn from; the last column counts words seen once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((CLASSES + 1) ** 2, np.int64)
        for rows in text_batches(batches, "learn", "sizes", "totals", "classes", "tokens"):
            for learn, *row in zip(*rows, strict=True):
                total, own, before = _tokens(row)
                use = np.repeat(np.array(learn, bool), row[0])
                out += np.bincount((before * (CLASSES + 1) + own)[use], minlength=len(out))
                out += np.bincount((before * (CLASSES + 1) + CLASSES)[use & (total == 1)], minlength=len(out))
        yield pa.record_batch([pa.array(np.arange(len(out))), pa.array(out)], ["cell", "n"])

    cells = annotated.drop("ids", "spelling", "new_words").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros((CLASSES + 1) ** 2)
    for cell, n in cells:  # one for each pair of classes
        out[cell] = n
    return out.reshape(CLASSES + 1, CLASSES + 1)


def log_probabilities(bigrams: np.ndarray, smoothing: float = 10.0) -> tuple[np.ndarray, np.ndarray]:
    """log10 of what to multiply a word's count with, by context and class, and of an unknown word, by context.

    Class bigrams are smoothed by the classes' own shares.  An unknown word is as
    likely as a word seen once was in that context.  For each context, all
    known words and the unknown one add up to one.
    """
    known, once = bigrams[:, :CLASSES], bigrams[:, CLASSES]
    size, seen = known.sum(axis=0), known.sum(axis=1)
    unknown = (once + 1) / (seen + 2)
    follow = (known + smoothing * size / max(size.sum(), 1)) / (seen + smoothing)[:, None]
    with np.errstate(divide="ignore"):
        return np.log10(follow * (1 - unknown)[:, None] / np.maximum(size, 1)), np.log10(unknown)


def score_documents(docs: DataFrame, learn: Column, rounds: int = 5) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Texts are read with A-Z as a-z and end in one token more.  Counts and classes
    come from all rows where ``learn`` holds.  ``score`` is the log10 probability
    of the text in the class model, ``base_score`` that with add-one word
    frequencies.  In the first, unknown words share their mass by how likely their
    spelling is; in the second they are one outcome.
    A null text counts as empty and scores its end alone.  If no row is to be
    learned from, every word is unknown.  Repeated rows count as often as they
    occur; other columns are ignored.
    """
    blocks = written(encode_blocks(docs, learn), "encoded_corpus")
    frequent = frequent_words(blocks)
    annotated = written(annotate(blocks, word_votes(blocks, frequent, *cluster(blocks, frequent, rounds))), "annotated_corpus")
    bigrams = class_bigrams(annotated)
    by_class, unknown = log_probabilities(bigrams)
    n = int(bigrams[:, :CLASSES].sum())
    outcomes = n + (annotated.agg(F.sum("new_words")).first()[0] or 0) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_batches(batches, "ids", "spelling", "sizes", "totals", "classes", "tokens"):
            for ids, spelling, *row in zip(*rows, strict=True):
                total, own, before = _tokens(row)
                spelling = np.frombuffer(spelling, np.float32)[unpack_ints(row[-1])]
                starts = np.cumsum(row[0]) - row[0]
                score = np.where(total > 0, by_class[before, own] + np.log10(np.maximum(total, 1)), unknown[before] + spelling)
                columns = [np.array(row[0]), np.add.reduceat((total > 0).astype(np.int64), starts), np.full(len(ids), n),
                           np.add.reduceat(np.log10((total + 1) / outcomes), starts), np.add.reduceat(score, starts)]
                yield pa.record_batch([pa.array(ids, pa.int64()), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return annotated.drop("learn", "new_words").mapInArrow(run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
