"""Language identification by cross-parsing entropy.

Each language has a suffix automaton of a sample of its text.  A text is cut,
from left to right, into the longest phrases that the sample contains; the
fewer phrases, each weighed by the bits that point into the sample, the closer
the text is to that language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import judged_texts, pieces

# A text is parsed in stretches of this many bytes, side by side; each adds one phrase at most, for every language alike.
STRETCH = 512
# Bytes of text that are parsed together.
CHUNK = 1 << 22
# Bytes that the parsing tables of all languages take at most; with more languages, each sample is cut shorter.
TABLE_BYTES = 1 << 27

_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def suffix_automaton(codes: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] != length[p] + 1:
                twin = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = twin
                    p = link[p]
                link[q] = twin
                q = twin
            link[new] = q
        last = new
    return step


def parsing_table(sample: bytes, alphabet: np.ndarray, size: int) -> np.ndarray:
    """The automaton as one array: at ``state * size + code`` the next state twice, plus one where a phrase ends first.

    Code 0 is padding and stays in its state.
    """
    step = suffix_automaton(alphabet[np.frombuffer(sample, np.uint8)].tobytes())
    first = np.ones(size, np.int32)
    for c, to in step[0].items():
        first[c] = 2 * to + 1
    table = np.tile(first, len(step))
    table[::size] = 2 * np.arange(len(step))
    at, to = zip(*((s * size + c, 2 * x) for s, t in enumerate(step) for c, x in t.items()), strict=True)
    table[list(at)] = to
    return table


def language_samples(docs: DataFrame, learn: Column, sample_rows: int, sample_bytes: int, max_languages: int) -> list[tuple[str, bytes]]:
    """Up to ``sample_bytes`` of labelled text per language: the texts of its ``sample_rows`` rows of lowest hash, one after another until the sample is full."""
    labelled = docs.filter(learn & F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    few = labelled.select("lang", "doc_id", F.row_number().over(order).alias("n")).filter(F.col("n") <= sample_rows)
    rows = labelled.join(F.broadcast(few.orderBy("n", "lang").limit(sample_rows * max_languages)), ["lang", "doc_id"]).select(
        "lang", "n", F.expr(f"substring(cast(text as binary), 1, {sample_bytes})").alias("text"))
    found: dict[str, bytes] = {}
    for lang, _, text in sorted(rows.collect()):
        found[lang] = (found.get(lang, b"") + bytes(text).lower() + b"\n")[:sample_bytes]
    return sorted(found.items())


class LanguageModel:
    """Parsing tables of several languages; :meth:`predict` judges texts by them."""

    def __init__(self, samples: list[tuple[str, bytes]]):
        seen = sorted(set(b"".join(t for _, t in samples)))
        self.size = len(seen) + 2  # padding, then bytes that no sample has, then the others
        # An automaton has two states a byte at most, each with a 4-byte entry for every character.
        most = TABLE_BYTES // (8 * self.size * max(1, len(samples)))
        samples = [(n, t[:most]) for n, t in samples]
        self.alphabet = np.ones(256, np.uint8)
        self.alphabet[seen] = np.arange(2, self.size)
        self.alphabet[65:91] = self.alphabet[97:123]
        self.names = [n for n, _ in samples]
        self.bits = np.log2([len(t) + 1 for _, t in samples])
        self.tables = [parsing_table(t, self.alphabet, self.size) for _, t in samples]

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """How many phrases each text takes in each language."""
        parts = np.array([-(-len(t) // STRETCH) for t in texts])
        codes = np.zeros(int(parts.sum()) * STRETCH, np.uint8)
        at = 0
        for t, n in zip(texts, parts, strict=True):
            codes[at : at + len(t)] = self.alphabet[np.frombuffer(t, np.uint8)]
            at += n * STRETCH
        columns = np.ascontiguousarray(codes.reshape(-1, STRETCH).T)
        owner = np.repeat(np.arange(len(texts)), parts)
        out = np.zeros((len(texts), len(self.names)))
        for k, table in enumerate(self.tables):
            state, ended = np.zeros(columns.shape[1], np.int32), np.zeros(columns.shape[1], np.int32)
            for c in columns:
                state = table[state * self.size + c]
                ended += state & 1
                state >>= 1
            out[:, k] = np.bincount(owner, ended + 1, len(texts))
        return out

    def predict(self, texts: list[bytes | None]) -> dict[str, np.ndarray]:
        """Per text the language, its weight against the others, and the bits that a byte takes in it."""
        lang, score, bits = np.full(len(texts), "und", object), np.zeros(len(texts)), np.zeros(len(texts))
        at = np.array([i for i, t in enumerate(texts) if self.names and has_letter(t)], int)
        if len(at):
            phrases = self.phrases([texts[i] for i in at])
            cost = phrases * self.bits
            size = np.array([len(texts[i]) for i in at])
            # The phrases that a stretch's end cuts off say nothing of the text.
            bits[at] = ((phrases + (-size // STRETCH)[:, None]) * self.bits).min(axis=1) / size
            cost -= cost.min(axis=1, keepdims=True)
            score[at] = 1 / np.exp2(-np.minimum(cost, 1000)).sum(axis=1)
            lang[at] = np.array(self.names, object)[cost.argmin(axis=1)]
        return {"lang_pred": lang, "score": score, "bits": bits}


def has_letter(text: bytes | None) -> bool:
    return text is not None and (_ASCII_LETTER.search(text) is not None or any(map(str.isalpha, text.decode("utf-8", "replace"))))


def fit_languages(docs: DataFrame, learn: Column, sample_rows: int = 64, sample_bytes: int = 32768, max_languages: int = 64) -> Broadcast:
    """The language model of a bounded sample, sent to the executors.

    The sample has rows where ``learn`` holds and ``lang`` is known:
    ``sample_rows`` per language and ``sample_bytes`` of their text.
    """
    model = LanguageModel(language_samples(docs, learn, sample_rows, sample_bytes, max_languages))
    return docs.sparkSession.sparkContext.broadcast(model)


def predict_languages(docs: DataFrame, model: Broadcast) -> DataFrame:
    """``doc_id, lang_pred, score, bits`` for every document, judged by its whole text alone.

    ``score`` is the winner's weight if every further bit of a language's
    parsing halves its odds; ``bits`` is what a byte of the text takes in it.  A
    null text, one without a letter, and every text if the model has no language
    get ``und`` and 0.  Repeated rows get a row each; other columns are ignored.
    """
    return judged_texts(docs, lambda texts: model.value.predict(texts), "doc_id long, lang_pred string, score double, bits double", CHUNK)


def in_known_language(docs: DataFrame, model: Broadcast, most_bits: float = 4.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a language of the model, with all their columns; ``lang`` becomes that language.

    A text that takes over ``most_bits`` a byte in every language, such as
    random letters, markup or another script, is in none of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text").cast(pa.binary()).to_pylist()
            found = [model.value.predict(texts[part]) for part in pieces(texts, CHUNK)]
            if found:
                lang, bits = (np.concatenate([f[name] for f in found]) for name in ("lang_pred", "bits"))
                renamed = b.set_column(b.schema.get_field_index("lang"), "lang", pa.array(lang, pa.string()))
                yield renamed.filter(pa.array((lang != "und") & (bits <= most_bits)))

    return docs.mapInArrow(run, docs.schema)
