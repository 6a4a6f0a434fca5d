"""The text jobs against plain versions of the same rules, on small invented rows with odd ones among them."""

import collections
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storelens.llm import class_ngrams, cross_parsing, line_dedup, passage_attention, piece_sampling, simhash_pigeonhole, suffix_repeats, vector_packing
from storelens.llm.common import byte_tokenizer

SCHEMA = "doc_id long, text string, lang string, component_id string, removed int"
R = random.Random(3)
WORDS = ["".join(R.choices("abcdefgh", k=R.randint(1, 7))) for _ in range(300)]


def prose(n):
    return " ".join(R.choices(WORDS, k=n))


LONG, SHARED = prose(6000), prose(60)
TEXTS = [None, "", " ", "a", "...", LONG, LONG + " x", LONG, SHARED, f"{SHARED}\n{prose(30)}\n{SHARED}", "é ▁ 漢字\n\n  b", *(prose(R.randint(3, 200)) for _ in range(60)),
         " ".join(["again"] * 50), "la la la\n" * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[20], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().split()


def test_repetition_counts(docs, empty):
    got = {r["doc_id"]: r for r in suffix_repeats.repetition_rules(docs).collect()}
    for i, text in enumerate(TEXTS):
        w = split(text)
        seen = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        covered = {j for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(w), len(covered))
        assert got[i]["base_failed"] == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
    assert got[9]["longest_repeat"] == 60 and not got[9]["kept"]
    assert suffix_repeats.repetition_rules(empty).count() == 0
    assert suffix_repeats.without_repetitive(docs).columns == docs.columns


def test_suffix_array_is_sorted():
    word = np.array([R.randint(0, 3) for _ in range(200)])
    doc = np.repeat([0, 1, 2], [90, 1, 109])
    order, shared = suffix_repeats.suffix_array(doc, word)
    suffix = [(doc[i], word[i:][doc[i:] == doc[i]].tolist()) for i in order]
    assert suffix == sorted(suffix)
    for (d, a), (e, b), n in zip(suffix, suffix[1:], shared[1:], strict=False):
        assert n == (len(os.path.commonprefix([a, b])) if d == e else 0)


def test_languages(spark, docs, empty):
    digits = [(1000 + i, " ".join(R.choices(["zyx", "wvu", "tsr", "qpo"], k=40)), "zz", None, None) for i in range(30)]
    both = docs.unionByName(spark.createDataFrame(digits, SCHEMA))
    got = {r["doc_id"]: r for r in cross_parsing.predict_languages(both, cross_parsing.fit_languages(both, F.col("doc_id") % 3 > 0)).collect()}
    assert all(got[1000 + i]["lang_pred"] == "zz" for i in range(30)) and got[5]["lang_pred"] == "en"
    assert [got[i]["lang_pred"] for i in (0, 1, 2, 4)] == ["und"] * 4
    assert cross_parsing.predict_languages(docs, cross_parsing.fit_languages(empty, F.lit(True))).filter("lang_pred <> 'und'").count() == 0


def test_texts_in_no_language_go(spark):
    odd = ["".join(chr(R.randint(97, 122)) for _ in range(900)), "漢字かな" * 90, "12 34", None]
    known = [(i, prose(150), "en", "clash", 1) for i in range(40)]
    docs = spark.createDataFrame([*known, *((100 + i, t, "en", "clash", 1) for i, t in enumerate(odd)), (200, prose(90), None, None, None)], SCHEMA)
    got = cross_parsing.in_known_language(docs, cross_parsing.fit_languages(docs.filter("doc_id < 30"), F.lit(True)))
    assert got.columns == docs.columns and {r["doc_id"]: r["lang"] for r in got.collect()} == {**{i: "en" for i in range(40)}, 200: "en"}


def test_parsing_equals_search_for_the_longest_phrases():
    """Phrases of every text, found with plain substring search in each sample."""
    samples = [("a", " ".join(R.choices(WORDS, k=200)).encode()), ("b", " ".join(R.choices(WORDS[:40], k=200)).encode())]
    texts = [prose(R.randint(1, 60)).encode()[:500] for _ in range(20)]
    want = []
    for text in texts:
        row = []
        for _, sample in samples:
            n, at = 1, 0
            for end in range(1, len(text) + 1):
                if text[at:end] not in sample:
                    n, at = n + 1, end - 1
            row.append(float(n))
        want.append(row)
    assert cross_parsing.LanguageModel(samples).phrases(texts).tolist() == want


def test_fewest_phrases():
    model = cross_parsing.LanguageModel([("a", b"abcabd"), ("b", b"xyz")])
    # "a" has it as abcabd|c; in "b" every character is a phrase of its own.
    assert model.phrases([b"abcabdc"]).tolist() == [[2.0, 8.0]]


def test_near_duplicates(docs, empty):
    def fingerprint(text):
        w = split((text or "").lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in itertools.combinations(range(len(TEXTS)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_pigeonhole.near_duplicate_groups(docs).collect()}
    assert [got[i] for i in range(len(TEXTS))] == [(f"{p:016x}", c) for p, c in zip(prints, root, strict=True)]
    assert sorted(r["doc_id"] for r in simhash_pigeonhole.one_per_group(docs).filter("doc_id is not null").collect()) == sorted(set(root))
    assert simhash_pigeonhole.near_duplicate_groups(empty).count() == 0


def test_repeated_lines(docs, empty):
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(got) == len(TEXTS) + 1 and got[0]["text"] is None and got[5]["text"] == LONG and got[7]["text"] == ""
    assert got[8]["text"] == SHARED and got[9]["text"] == TEXTS[9].split("\n")[1]
    for i, text in enumerate(TEXTS):
        left, at = "", 0
        for start, end in got[i]["removed"]:
            assert start >= at and len(text[start:end].split()) >= 20
            left, at = left + text[at:start], end
        assert got[i]["text"] == (None if text is None else left + text[at:])
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_passages_inside_lines(spark):
    passage = ". ".join(prose(9) for _ in range(8)) + "."
    texts = [f"{prose(12)}. {prose(5)} {passage} {prose(30)}.", f"{prose(25)}.\n{prose(7)} {passage}\n{prose(8)}. Yes. No.", "Yes. No. " * 9, "Yes. No.\nYes."]
    rows = [(1, texts[0], "a"), (2, texts[1], "b"), (3, texts[2], "c"), (4, texts[3], "d")]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, text_key string")).collect()}
    assert [got[i]["text"] for i in (1, 3, 4)] == [texts[0], texts[2], texts[3]]
    inner = passage.split(". ", 1)[1]
    assert got[2]["text"] == texts[1].replace(inner, "") and got[2]["text_key"] == "b"


def test_passages_without_whole_sentences(spark):
    def made(n):
        return [f"w{R.randrange(10**6)}" for _ in range(n)]

    rows, passages = [], []
    for i in range(40):
        passage = made(50)
        passage[R.randrange(50)] += "."
        passages.append(" ".join(passage))
        rows += [(2 * i + k, f"{' '.join(made(R.randint(1, 40)))} {passages[i]} {' '.join(made(R.randint(1, 40)))}.") for k in (0, 1)]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        spans, at = got[i]["removed"], text.index(passages[i // 2])
        assert len(spans) == i % 2 and all(at <= a < b <= at + len(passages[i // 2]) + 1 for a, b in spans)


def test_sentence_inside_a_line_and_as_a_line(spark):
    sentence, before, after = prose(22) + ".", prose(6), prose(7)
    rows = [(1, sentence), (2, f"{before}. {sentence} {after}.\n{sentence}")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: sentence, 2: f"{before}. {after}."}


def test_packing(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    limits = vector_packing.Limits(256, 8, 200)
    rows = vector_packing.pack_documents(docs.filter("doc_id <> 20"), path, 1, limits).collect()
    from tokenizers import Tokenizer

    for i, text in enumerate(TEXTS[:12]):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]
        spans = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        assert [s for s, _, _ in spans] == [0, *itertools.accumulate(m for _, m, _ in spans)][:-1] and sum(m for _, m, _ in spans) == len(ids)
        assert all(crc == zlib.crc32(np.array(ids[s : s + m], "<u4").tobytes()) for s, m, crc in spans)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        group = list(group)
        assert sum(r["length"] for r in group) <= 256 and len(group) <= 8 and sum(r["length"] - (r["start"] == 0) for r in group) <= 200
        assert [r["offset"] for r in group] == [0, *itertools.accumulate(r["length"] for r in group)][:-1]
    assert vector_packing.pack_documents(empty, path, 1).count() == 0


def test_many_short_texts_pack_whole():
    packer = vector_packing.Packer(vector_packing.Limits())
    size = [R.randint(1, 60) for _ in range(40_000)]
    for i, n in enumerate(size):
        packer.add(i, n, R.randint(0, 3))
    took = collections.Counter()
    for sequence in packer.fill(True):
        assert sum(n for _, _, n in sequence) <= 2048 and len(sequence) <= 64
        for doc, _, n in sequence:
            took[doc] += n
    assert [took[i] for i in range(len(size))] == size


def test_token_ids_of_odd_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    ours, theirs = byte_tokenizer(path), Tokenizer.from_file(path)
    parts = [" ", "  ", "\n", "\t", "\r\n", "a", "B", "the", "12", ".", "'s", "'", "é", "漢", "\u3000", "\xa0", "<|endoftext|>", "\u200b", "😀", "don't"]
    for text in [*("".join(R.choices(parts, k=R.randint(0, 30))) for _ in range(3000)), " " * 300_000 + "x"]:
        assert ours.ids(text).tolist() == theirs.encode(text, add_special_tokens=False).ids
    theirs.encode_special_tokens = True
    assert ours.ids("a<|endoftext|>", special=False).tolist() == theirs.encode("a<|endoftext|>", add_special_tokens=False).ids


def test_pieces_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    first, again = (piece_sampling.decode_pieces(piece_sampling.sample_pieces(d, path), path) for d in (docs, docs.repartition(4)))
    assert {r["doc_id"]: r["text"] for r in first.collect()} == {**dict(enumerate(TEXTS)), None: "no id"}
    assert {r["doc_id"]: r["ids"] for r in first.collect()} == {r["doc_id"]: r["ids"] for r in again.collect()}
    assert piece_sampling.sample_pieces(empty, path).count() == 0


def test_sampled_pieces_have_their_shares():
    """All segmentations of short words, with the product of their pieces' weights, against 20,000 samples."""
    lattice = piece_sampling.PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.5)
    pieces = {b: i for i, b in enumerate(lattice.bytes) if i not in set(lattice.byte_piece)}

    def ways(rest):
        if not rest:
            return {(): 0.0}
        return {(pieces[rest[:k]], *w): lattice.weight[pieces[rest[:k]]] + x for k in range(1, len(rest) + 1) if rest[:k] in pieces for w, x in ways(rest[k:]).items()}

    for word in ("the", "over"):
        want = {w: np.exp(x) for w, x in ways(f" {word}".encode()).items()}
        got = collections.Counter(tuple(x.tolist()) for x in lattice.sample(range(20_000), [word] * 20_000, 1))
        assert set(got) <= set(want)
        assert all(abs(got[w] / 20_000 - x / sum(want.values())) < 0.02 for w, x in want.items())


def test_the_last_share_stays_at_its_place():
    place = np.array([1, 5, 2_000_000])
    top = piece_sampling.drawn_share(place, np.full(3, 2**64 - 1, np.uint64))
    assert (top < (place + 1) << piece_sampling.SHARE_BITS).all() and (top >= place << piece_sampling.SHARE_BITS).all()


def test_random_letters_are_less_likely_than_text(spark):
    noise = [" ".join("".join(R.choices("qxzjkvbwy", k=7)) for _ in range(60)) for _ in range(20)]
    rows = [*enumerate(prose(60) for _ in range(200)), *((1000 + i, t) for i, t in enumerate(noise))]
    got = class_ngrams.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 150).collect()
    each = {r["doc_id"]: r["score"] / r["n_tokens"] for r in got}
    assert max(each[1000 + i] for i in range(20)) < min(each[i] for i in range(150, 200)) - 1


def test_spellings_add_up():
    letters = np.log10(np.random.default_rng(1).dirichlet(np.ones(256), 256)).ravel()
    p = 10.0 ** letters.reshape(256, 256)
    one = 10 ** class_ngrams.spelled([bytes([b]) for b in range(256) if b != 32], letters)
    assert one.sum() == pytest.approx(sum(p[32, b] * p[b, 32] for b in range(256) if b != 32))


def test_class_bigrams(docs, empty):
    got = {r["doc_id"]: r for r in class_ngrams.score_documents(docs, F.col("doc_id") % 3 > 0).collect()}
    counts = collections.Counter(w for i, t in [*enumerate(TEXTS), (20, TEXTS[20])] if i % 3 for w in [*split((t or "").lower()), b""])
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(TEXTS):
        w = [*split((t or "").lower()), b""]
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(w), sum(x in counts for x in w), n)
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((counts[x] + 1) / (n + v + 1)) for x in w))
        assert got[i]["score"] < 0
    assert class_ngrams.score_documents(empty, F.lit(True)).count() == 0


def test_class_probabilities_add_up():
    r = np.random.default_rng(1)
    k = class_ngrams.CLASSES
    bigrams = np.hstack([r.integers(0, 50, (k + 1, k)), r.integers(0, 5, (k + 1, 1))]).astype(float)
    by_class, unknown = class_ngrams.log_probabilities(bigrams)
    assert (10**by_class @ bigrams[:, :k].sum(axis=0) + 10**unknown) == pytest.approx(np.ones(k + 1))


def test_quality(spark, empty):
    # Invented documents: half of them have one passage of shouted symbols.
    rows = [(i, prose(200) + (" ##A$$ !!" * 80 if i % 2 else "") + prose(80), None, None, None) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in passage_attention.score_quality(docs, passage_attention.fit_quality(docs, labels)).collect()}
    model = passage_attention.AttentionModel()
    texts = [r[1].encode() for r in rows[:50]] + [b"", b"a", b"ab"]
    turned = model.score(texts[::-1])[::-1]
    assert np.allclose(model.score(texts), turned, atol=1e-6) and np.allclose(turned, [model.score([t])[0] for t in texts], atol=1e-6)
    assert np.mean([(got[i] > 0.5) == (i % 2 == 0) for i in range(100, 200)]) > 0.95 and 0 <= got[900] <= 1
    assert passage_attention.score_quality(empty, passage_attention.fit_quality(docs, labels.limit(0))).count() == 0
