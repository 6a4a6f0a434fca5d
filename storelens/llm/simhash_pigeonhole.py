"""Near-duplicate documents by SimHash, joined with the generalised pigeonhole principle.

A text's fingerprint has 64 bits; each is set if more than half of the text's
word shingles set it in their hash.  Two fingerprints that differ in at most
``max_bits`` bits are linked, and links chain into components.

To find the links, the 64 bit positions are cut into parts.  If the parts get
thresholds that add up to ``max_bits - parts + 1``, every linked pair is within
its threshold in one part at least.  Bits that go together share a part, and
the thresholds (-1 skips a part) are those with the fewest expected candidates,
found by dynamic programming.  A fingerprint is filed under its part's value
with each choice of ``threshold`` bits masked out, so that two values within the
threshold meet under one key.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import text_batches, words, written
from storelens.llm.components import connected_components

BITS = 64
# Rows of one key that are compared in one piece; larger keys are cut into blocks and compared block against block.
BLOCK = 1 << 14
# Fingerprints compared with each other to estimate how selective a part is.
SAMPLE = 2048
# What handling one filed row costs, in comparisons of two fingerprints.
ROW_COST = 300


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The SimHash of a text in UTF-8, A-Z read as a-z; zero if it has no word."""
    import xxhash

    w = words(text.lower()) if text else []
    if not w:
        return 0
    n = min(shingle_words, len(w))
    shingles = map(b" ".join, zip(*(w[i:] for i in range(n))))
    h = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(42)), np.uint64, len(w) - n + 1)
    ones = np.add.reduce(np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"), axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fp`` per document; ``fp`` is the fingerprint as a signed long. A null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches, "doc_id", "text"):
            fps = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(fps)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def bit_statistics(fps: DataFrame) -> np.ndarray:
    """How often each two of the 64 bits are set together, over all fingerprints; the last row counts the fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS))
        for b in batches:
            x = np.unpackbits(b.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total[:BITS] += x.T @ x
            total[BITS] += len(x)
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "n"])

    rows = fps.select("fp").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros((BITS + 1) * BITS)
    for cell, n in rows:  # 65 x 64 cells at most
        out[cell] = n
    return out.reshape(BITS + 1, BITS)


def correlated_parts(together: np.ndarray, parts: int) -> list[list[int]]:
    """The bit positions cut into ``parts`` groups of near equal size, each grown by the bit most correlated with it."""
    n = max(together[BITS, 0], 1)
    p = np.diag(together[:BITS]) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    corr = np.abs((together[:BITS] / n - np.outer(p, p)) / np.outer(spread, spread))
    free, out = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [min(free, key=lambda b: (abs(p[b] - 0.5), b))]
        free.remove(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda b: corr[b, group].sum())
            group.append(best)
            free.remove(best)
        out.append(sorted(group))
    return out


def thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to ``total``; ``costs[i][t + 1]`` is what threshold t costs in part i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for s, (c, chosen) in best.items():
            for t, more in enumerate(part, start=-1):
                if s + t not in step or c + more < step[s + t][0]:
                    step[s + t] = (c + more, [*chosen, t])
        best = step
    return best[total]


def plan_parts(fps: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts and thresholds with the least estimated work: ``[(bit positions, threshold), ...]``.

    Bit statistics cover all fingerprints; the shares of candidates come from
    comparing :data:`SAMPLE` of them with each other.  They steer cost only: any
    plan finds every link.
    """
    together = bit_statistics(fps)
    n = together[BITS, 0]
    rows = fps.orderBy(F.xxhash64("fp")).limit(SAMPLE).select("fp").collect()
    sample = np.array([r[0] for r in rows], np.int64).view(np.uint64)
    found = []
    for parts in range(2, max_bits + 2):
        groups, costs = correlated_parts(together, parts), []
        for bits in groups:
            mask = np.uint64(sum(1 << b for b in bits))
            apart = np.zeros(BITS + 1)
            for x in sample:
                apart += np.bincount(np.bitwise_count((sample ^ x) & mask), minlength=BITS + 1)
            apart[0] -= len(sample)
            share = (apart.cumsum() + 0.5) / max(len(sample) * (len(sample) - 1), 1)
            costs.append([0.0, *(math.comb(len(bits), t) * ROW_COST + n * share[t] * (t + 1) for t in range(max_bits - parts + 2 + (parts > 2)))])
        cost, chosen = thresholds(costs, max_bits - parts + 1)
        found.append((cost, [(bits, t) for bits, t in zip(groups, chosen, strict=True) if t >= 0]))
    return min(found, key=lambda x: x[0])[1]


def filed(fps: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``part, key, fp``: every fingerprint under each of its keys."""
    masks = []
    for part, (bits, t) in enumerate(plan):
        for hidden in itertools.combinations(bits, t):
            mask = sum(1 << b for b in bits if b not in hidden)
            masks.append((len(masks), mask - (1 << BITS) if mask >> (BITS - 1) else mask))
    kinds = F.array(*(F.struct(F.lit(i).alias("part"), F.lit(m).cast("long").alias("mask")) for i, m in masks))
    return fps.select("fp", F.explode(kinds).alias("k")).select("k.part", F.col("fp").bitwiseAND(F.col("k.mask")).alias("key"), "fp")


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of ``values`` that are linked, directly or by chain, without listing every pair.

    A value once reached is never compared with another reached one, so a dense
    group of copies costs little more than its size.
    """
    left, a, b = values, [], []
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            x = front.pop()
            near = np.bitwise_count(left ^ x) <= max_bits
            if near.any():
                hit, left = left[near], left[~near]
                a.append(np.full(len(hit), x))
                b.append(hit)
                front.extend(hit)
    empty = np.zeros(0, np.uint64)
    return np.concatenate(a or [empty]), np.concatenate(b or [empty])


def links(fps: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links between distinct fingerprints that span all pairs within ``max_bits`` bits."""
    rows = filed(fps, plan_parts(fps, max_bits))
    large = rows.groupBy("part", "key").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK)
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / BLOCK).cast("int")
    rows = rows.join(large, ["part", "key"], "left").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("fp"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("part", "key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(group: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            found = []
            cuts = np.flatnonzero(np.diff(group)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(group)]
            size = ends - starts
            small = np.repeat(size <= 32, size)
            for d in range(1, min(32, int(size.max(initial=0)))):  # small groups: each row with the d-th after it
                hit = np.flatnonzero((group[d:] == group[:-d]) & small[d:] & (np.bitwise_count(fp[d:] ^ fp[:-d]) <= max_bits))
                found.append((fp[hit], fp[hit + d]))
            found += [spanning_links(fp[starts[i]:ends[i]], max_bits) for i in np.flatnonzero(size > 32)]
            a, b = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (zip(*found) if found else ((), ())))
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held_group, held_fp = [], []  # the last group may go on in the next batch
        for batch in batches:
            group, fp = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(group):
                continue
            if held_group and group[-1] == held_group[0][0]:
                held_group.append(group)
                held_fp.append(fp)
                continue
            group, fp = np.concatenate([*held_group, group]), np.concatenate([*held_fp, fp])
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield pairs(group[:last], fp[:last])
            held_group, held_fp = [group[last:]], [fp[last:]]
        if held_group:
            yield pairs(np.concatenate(held_group), np.concatenate(held_fp))

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Documents with equal fingerprints are one node, so
    a group of exact copies costs one row.  Null and wordless texts have
    fingerprint zero and link like others.  Repeated ids give a row each; a null
    id gets its group's smallest id, or null if the group has none.  Other
    columns of ``docs`` are ignored.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    nodes = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint_nodes")
    roots = connected_components(links(nodes.select("fp"), max_bits))
    rooted = nodes.join(roots, nodes.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, with all its columns.

    Of documents without an id, those stay that no document with an id is a copy of.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi").dropDuplicates(["doc_id", "text"])
