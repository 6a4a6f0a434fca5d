"""License notices, token alignment and periodic runs against plain versions, on small invented texts."""

import collections
import os
import random

from storelens.llm import license_notices, periodic_runs, token_alignment

R = random.Random(11)
SCHEMA = "doc_id long, text string, notices string, n_a int, runs int"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def frame(spark, texts):
    """The texts with columns whose names clash with results; the last row is there twice."""
    rows = [(i, t, "clash", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], SCHEMA)


def errors(a, b):
    """Characters to change, add or leave out to get from ``a`` to ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def miswritten(text, n):
    for _ in range(n):
        i = R.randrange(len(text))
        text = R.choice([text[:i] + text[i + 1 :], text[:i] + "q" + text[i:], text[:i] + "q" + text[i + 1 :]])
    return text


def test_notices(spark):
    notices = license_notices.NOTICES
    texts, want = [None, "", "license", "CC-BY-NC cc by\n\nnc, é Under the MIT  License!", "under the mpl license", "apache license version 1", "all rights reservd " * 3000], {}
    for i in range(150):
        n = R.choice(notices)
        written = miswritten(n.text, R.randint(0, n.errors + 2))
        want[len(texts)] = (n, written)
        texts.append(f"{'é b ' * R.randint(0, 5)}{written.replace(' ', ', ').upper()} c")
    got = {r["doc_id"]: r for r in license_notices.find_notices(frame(spark, texts)).collect()}
    assert [got[i]["notices"] for i in (0, 1, 2, 4, 5)] == [[]] * 5 and [got[i]["n_words"] for i in range(4)] == [0, 0, 1, 11]
    found = [(n["label"], n["first_word"], n["last_word"], texts[3][n["start"] : n["end"]], n["errors"]) for n in got[3]["notices"]]
    assert found == [("cc-by-nc", 0, 2, "CC-BY-NC", 0), ("cc-by-nc", 3, 5, "cc by\n\nnc", 0), ("mit", 7, 10, "Under the MIT  License", 0)]
    assert len(got[6]["notices"]) == 3000 and {n["errors"] for n in got[6]["notices"]} == {1}
    for i, (notice, written) in want.items():
        words = f"{texts[i].lower().replace(',', '')}".split()
        spans = {" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 1, len(words) + 1)}
        fewest = min(errors(s, notice.text) for s in spans)
        mine = [n for n in got[i]["notices"] if n["notice"] == notice.text]
        if fewest > notice.errors:
            assert not mine
        elif all(w in written.split() for w in notice.exact):
            assert [n["errors"] for n in mine] == [fewest]
    assert license_notices.find_notices(frame(spark, texts).limit(0)).count() == 0


def plain_groups(text):
    """Token ids of both tokenizers between each two common ends, found with sets."""
    pair = token_alignment.Pair(*FILES)
    whole = f" {text}"
    sides = [(pair.a.ids(whole, special=False).tolist(), pair.a.token_bytes), (pair.b.encode(text), pair.b_bytes)] if text else []
    if not text or any(b"".join(names[i] for i in ids) != whole.encode() for ids, names in sides):
        return []
    ends = []
    for ids, names in sides:
        at = 0
        ends.append([at := at + len(names[i]) for i in ids])
    groups, before = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(ids, end, strict=True) if before < e <= cut] for (ids, _), end in zip(sides, ends, strict=True)])
        before = cut
    return groups


def test_token_groups(spark, monkeypatch):
    pair = token_alignment.Pair(*FILES)
    monkeypatch.setattr(token_alignment, "Pair", lambda *_: pair)
    parts = [" ", "  ", "the", "é", "漢", "ab", "\n", "1234", "ing", "ed", ".", "<|endoftext|>", "<s>"]
    texts = [None, "", " ", "\u2581x", "a" * 5000, *("".join(R.choices(parts, k=R.randint(1, 200))) for _ in range(60))]
    aligned = token_alignment.align_tokens(frame(spark, texts), *FILES)
    groups = [plain_groups(t) for t in [*texts, texts[-1]]]
    links = collections.Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = collections.defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    got = sorted(token_alignment.weigh_links(aligned, *FILES).collect())
    assert len(got) == len(groups)
    for r, g in zip(got, groups, strict=True):
        ends = [(a[-1], b[-1]) for a, b in g]
        assert r["groups"] == ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g))
        assert (r["n_best"], r["count_sum"]) == (sum(links[e] == most[e[1]] for e in ends), sum(links[e] for e in ends))
    assert token_alignment.weigh_links(token_alignment.align_tokens(frame(spark, texts).limit(0), *FILES), *FILES).count() == 0


def plain_runs(w):
    found = {}
    for p in range(1, len(w) // 4 + 1):
        i = 0
        while i + p < len(w):
            start = i
            while i + p < len(w) and w[i] == w[i + p]:
                i += 1
            if i - start + p >= max(6, 4 * p):
                found.setdefault((start, i - start + p), p)
            i += 1
    return sorted((start, length, p) for (start, length), p in found.items())


def periodic_text():
    k = R.choice([1, 2, 3, 50])
    w = [str(R.randrange(k)) for _ in range(R.randrange(60))]
    for _ in range(R.randrange(4)):
        unit = [str(R.randrange(k)) for _ in range(R.randrange(1, 40))]
        w += (unit * R.randrange(2, 9))[: R.randrange(1, 300)] + [str(R.randrange(k)) for _ in range(R.randrange(20))]
    return w


def test_periodic_runs(spark):
    texts = [None, "", "\n a\ta ", "é " * 5, "é\u3000é " * 6, *("  ".join(periodic_text()) for _ in range(150)), "x y " * 20_000]  # the last run is spread over several rows of tiles
    got = sorted(map(tuple, periodic_runs.periodic_runs(frame(spark, texts)).collect()))
    assert len(got) == len(texts) + 1 and got[-1] == got[-2]
    for text, (_, runs, left) in zip(texts, got, strict=False):
        w = (text or "").encode().split()
        want = plain_runs(w) if len(w) < 5000 else [(0, 40_000, 2)]
        gone = {i for start, length, p in want for i in range(start + p, start + length)}
        assert [tuple(r) for r in runs] == want and left == b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
    assert periodic_runs.periodic_runs(frame(spark, texts).limit(0)).count() == 0
