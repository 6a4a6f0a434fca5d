"""Quality scores from attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is
encoded; a gated attention layer learns how much each one counts, and the
weighted mean of the passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import judged_texts, pieces, text_batches

PASSAGE_BYTES = 512
CHUNK_BYTES = 2 << 20
# Kinds of characters; a passage is described by how often each kind follows each other.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",;:", b"!?", b"#$%&*", b"|",
         b"<>/\\{}[]()=_+~^@", b"'\"-`", bytes(range(128, 256)))
WIDTH = len(KINDS) + 1
# A passage's vector: the pairs of kinds, then the share of its three-character sequences that are new to it.
SIZE = WIDTH**2 + 1


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), np.int64)
    for k, members in enumerate(KINDS):
        table[list(members)] = k
    return table


def encode_passages(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A vector for every passage, and the number of passages of each text; an empty text has one passage of zeros."""
    texts = [t or b"" for t in texts]
    size = np.array([len(t) for t in texts])
    passages = np.maximum(1, -(-size // PASSAGE_BYTES))
    kind = _kind_table()[np.frombuffer(b"".join(texts), np.uint8)]
    within = np.arange(len(kind)) - np.repeat(np.cumsum(size) - size, size)
    passage = np.repeat(np.cumsum(passages) - passages, size) + within // PASSAGE_BYTES
    same = within[1:] > 0
    cells = (passage[1:] * WIDTH + kind[:-1])[same] * WIDTH + kind[1:][same]
    counts = np.bincount(cells, minlength=int(passages.sum()) * WIDTH**2).reshape(-1, WIDTH**2).astype(np.float32)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    raw = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    triple = (raw[:-2] * 961 + raw[1:-1] * 31 + raw[2:]) & 4095
    seen = np.zeros(len(counts) * 4096, bool)
    inside = within[2:] > 1  # a sequence that ends in the next text is none
    seen[passage[: len(triple)][inside] * 4096 + triple[inside]] = True
    fresh = seen.reshape(-1, 4096).sum(axis=1, dtype=np.float32)[:, None] / total
    return np.hstack([np.sqrt(counts / total), fresh]), passages


class AttentionModel:
    """Encoder, gated attention and scorer; trained by gradient steps on whole bags."""

    def __init__(self, hidden: int = 24, seed: int = 7):
        r = np.random.default_rng(seed)
        n = SIZE
        self.w = {"encode": r.normal(0, n**-0.5, (n, hidden)), "tanh": r.normal(0, hidden**-0.5, (hidden, hidden)),
                  "gate": r.normal(0, hidden**-0.5, (hidden, hidden)), "attend": r.normal(0, hidden**-0.5, (hidden, 1)),
                  "score": r.normal(0, hidden**-0.5, (hidden, 1)), "bias": np.zeros((1, 1))}
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def forward(self, x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.w, np.cumsum(passages) - passages
        h = np.tanh(10 * (x @ w["encode"]))
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = np.exp(np.clip((t * g) @ w["attend"], -30, 30))
        a = e / np.repeat(np.add.reduceat(e, starts), passages, axis=0)
        z = np.add.reduceat(a * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["bias"], -30, 30)))}

    def fit(self, x: np.ndarray, passages: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.01, decay: float = 1e-4) -> None:
        """Adam on the mean log loss over all bags at once."""
        m = {k: np.zeros_like(v) for k, v in self.w.items()}
        v2 = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            f, w = self.forward(x, passages), self.w
            d = ((f["p"] - labels[:, None]) / len(labels)).astype(np.float32)
            dz = np.repeat(d @ w["score"].T, passages, axis=0)
            through = (dz * f["h"]).sum(axis=1, keepdims=True)
            mean = np.repeat(np.add.reduceat(f["a"] * through, np.cumsum(passages) - passages), passages, axis=0)
            ds = f["a"] * (through - mean)
            dtg = ds @ w["attend"].T
            dt, dg = dtg * f["g"] * (1 - f["t"] ** 2), dtg * f["t"] * f["g"] * (1 - f["g"])
            dh = (f["a"] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2) * 10
            grad = {"encode": x.T @ dh, "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg, "attend": (f["t"] * f["g"]).T @ ds,
                    "score": f["z"].T @ d, "bias": d.sum(axis=0, keepdims=True)}
            for k, g in grad.items():
                g = g + decay * w[k]
                m[k] = 0.9 * m[k] + 0.1 * g
                v2[k] = 0.999 * v2[k] + 0.001 * g * g
                w[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v2[k] / (1 - 0.999**step)) + 1e-8)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        return self.forward(*encode_passages(texts))["p"][:, 0].astype(float) if texts else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, sample_passages: int = 100) -> Broadcast:
    """The model of the ``sample_rows`` labelled documents of lowest hash, sent to the executors.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are ignored).
    Passages are encoded in Spark tasks; of a document with more than
    ``sample_passages``, as many are taken from all over it.  With no labelled row the model is
    untrained and scores near a half.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    few = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, quality in text_batches(batches, "text", "quality"):
            for part in pieces(texts, CHUNK_BYTES):
                x, passages = encode_passages(texts[part])
                vectors = [v[np.linspace(0, len(v) - 1, min(len(v), sample_passages)).astype(int)].astype("<f4").tobytes() for v in np.split(x, np.cumsum(passages)[:-1])]
                yield pa.record_batch([pa.array(vectors, pa.binary()), pa.array(quality[part], pa.int32())], ["x", "quality"])

    rows = docs.join(F.broadcast(few), "doc_id").select("doc_id", F.col("text").cast("binary"), F.col("quality").cast("int"))
    found = sorted((bytes(x), q) for x, q in rows.mapInArrow(encoded, "x binary, quality int").collect())
    model = AttentionModel()
    if found:
        bags = [np.frombuffer(x, "<f4").reshape(-1, SIZE) for x, _ in found]
        model.fit(np.concatenate(bags), np.array([len(b) for b in bags]), np.array([q for _, q in found], float))
    return docs.sparkSession.sparkContext.broadcast(model)


def score_quality(docs: DataFrame, model: Broadcast) -> DataFrame:
    """``doc_id, score`` for every document's whole text; higher means that quality 1 is likelier.

    Null and empty texts get the score of a passage without characters.
    Repeated rows get a row each; other columns are ignored.
    """
    return judged_texts(docs, lambda texts: {"score": model.value.score(texts)}, "doc_id long, score double", CHUNK_BYTES)
