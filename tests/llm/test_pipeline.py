"""All stages in a row, on small invented documents and on none."""

import random

import corpus_pipeline

R = random.Random(5)
WORDS = ["".join(R.choices("aeioulnrst", k=R.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(R.choices(WORDS, k=n))


def stored(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_stages_drop_what_they_reject(spark, tmp_path):
    passage = prose(60)
    texts = [prose(120) for _ in range(30)]
    texts += [texts[0], f"{prose(40)}\n{passage}", f"{prose(40)}\n{passage}\n{prose(30)}", "too short", "again and " * 80, None, "",
              " ".join("".join(R.choices("qwxzkjvbp0918", k=9)) for _ in range(90))]
    folder = stored(spark, tmp_path / "some", [(i, t, None if i == 37 else "en", None, len(t or "")) for i, t in enumerate(texts)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        kept.append({r["doc_id"] for r in docs.collect()})
    whole = set(range(30))
    assert kept[0] == {*whole, 30, 31, 32, 37} and kept[1] == {*whole, 30, 31, 32}
    assert kept[2] == {*whole, 31, 32} == kept[3]
    assert passage not in docs.filter("doc_id = 32").first()["text"]
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == kept[3]


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path / "none", [])).count() == 0
