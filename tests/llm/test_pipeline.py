"""The corpus stages on small documents; texts and credentials are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, secrets string, score double, lang_pred string"


@pytest.fixture()
def tables(spark, out_dir):
    pick = random.Random(5)
    letters = {"aa": "abcdeilmnors", "bb": "ghjkpqtuvwyz"}
    names = {k: ["".join(pick.choices(v, k=6)) for _ in range(400)] for k, v in letters.items()}
    item = " ".join(pick.choices(names["aa"], k=20))
    texts = {n: (lang := "ab"[n % 2] * 2, " ".join(pick.choices(names[lang], k=60))) for n in range(20)}
    texts[20] = ("aa", texts[0][1])
    texts[21] = ("aa", texts[2][1] + " more")
    texts[22] = ("aa", item)
    texts[23] = ("aa", texts[4][1][:200] + " token=abc123xyz " + " ".join(pick.choices(names["aa"], k=90)))
    texts |= {24: (None, None), 25: (None, ""), 26: ("aa", "12 34"), 27: (None, texts[1][1][::-1])}
    rows = [(n, text, lang, "web", 7, "own", 0.5, "own") for n, (lang, text) in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    return out_dir


def test_each_stage_takes_effect_and_keeps_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.collect()}
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        rows = {r.doc_id: r for r in docs.collect()}
        gone.append(before - set(rows))
    assert gone == [{24, 25, 26}, {20, 21}, {22}, set()]
    assert "[SECRET]" in rows[23].text and "abc123xyz" not in rows[23].text
    assert rows[23].n_chars == len(rows[23].text)
    assert {(r.secrets, r.score, r.lang_pred) for r in rows.values()} == {("own", 0.5, "own")}
    assert all(r.lang == "ab"[n % 2] * 2 for n, r in rows.items() if n < 20)


def test_whole_run(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == {*range(20), 23, 27}


def test_empty_table(spark, tables, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 + 3", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, "some text", None)]
