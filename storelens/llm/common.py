"""Helpers shared by the text jobs: word bytes, stable sampling, durable intermediate tables and token ids."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import work_dir


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of anything but space, tab, line and page breaks.

    ``bytes.split`` cuts at exactly the six ASCII blanks, unlike ``str.split``,
    which also cuts at Unicode spaces.
    """
    return text.split() if text else []


def remainder(key: Column, divisor: int) -> Column:
    """``crc32`` of the key written as text, modulo ``divisor``: a stable way to set rows aside."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    Later stages start from the files, so a lost executor costs no recomputation
    of what came before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_batches(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[list, ...]]:
    """The named columns of each Arrow batch as Python lists."""
    for b in batches:
        yield tuple(b.column(b.schema.get_field_index(n)).to_pylist() for n in names)


def pieces(texts: list[bytes | None], most: int) -> Iterator[slice]:
    """Cuts a batch where its texts reach ``most`` bytes, so that memory doesn't follow the batch."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t or b"")
        if held >= most or i + 1 == len(texts):
            yield slice(start, i + 1)
            start, held = i + 1, 0


def judged_texts(docs: DataFrame, judge: Callable[[list], dict], schema: str, most: int) -> DataFrame:
    """``doc_id`` and what ``judge`` says of each text, some ``most`` bytes at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_batches(batches, "doc_id", "text"):
            for part in pieces(texts, most):
                found = judge(texts[part])
                yield pa.record_batch([pa.array(ids[part], pa.int64()), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, schema)


def kept_texts(docs: DataFrame, keep: Callable[[list], np.ndarray], most: int) -> DataFrame:
    """The rows of ``docs`` whose text ``keep`` holds for, with all their columns and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(b.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
            keeps = [keep(texts[part]) for part in pieces(texts, most)]
            if keeps:
                yield b.filter(pa.array(np.concatenate(keeps)))

    return docs.mapInArrow(run, docs.schema)


def pack_ints(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers as compressed bytes; the four byte planes are laid end to end, which compresses well."""
    import zstandard

    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_ints(data: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def tokenizer_dir() -> str:
    """The folder of public tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


# How the public byte-level vocabularies cut text before they merge bytes.
BYTE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is visible in Latin-1, else the next from U+0100 on."""
    visible = {b for b in range(256) if 33 <= b <= 126 or 161 <= b and b != 173}
    hidden = [b for b in range(256) if b not in visible]
    return {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


class ByteTokenizer:
    """Token ids of a byte-level BPE file, the same as the ``tokenizers`` library gives, but found faster.

    The merges of such a file stand in the order of their ids, so the ids serve
    as ranks.  Texts with blanks too long for the split pattern go to
    ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        self.path, self.special = path, {t["content"]: t["id"] for t in file["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in file["model"]["vocab"].items() if t not in self.special}
        self.token_bytes = {i: b for b, i in ranks.items()}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of ``text``; with ``special``, the strings of special tokens in it become those tokens."""
        try:
            return np.frombuffer(self.encoding._core_bpe.encode_to_tiktoken_buffer(text, set(self.special) if special else set()), np.uint32)
        except ValueError:
            from tokenizers import Tokenizer

            slow = Tokenizer.from_file(self.path)
            slow.encode_special_tokens = not special
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    return ByteTokenizer(path)
