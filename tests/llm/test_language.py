"""Languages of held-out, mixed and odd texts, in languages made up for the test."""

import random

import pytest

from billsift.llm.language import learn_languages, with_languages

LETTERS = {"aa": "abcdeilmnors", "bb": "ghjkpqtuvwyz", "cc": "aeioubdgklmp"}


@pytest.fixture(scope="module")
def words():
    pick = random.Random(6)
    return {name: ["".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(300)] for name, letters in LETTERS.items()}


@pytest.fixture(scope="module")
def model(spark, words):
    pick = random.Random(7)
    rows = [(" ".join(pick.choices(words[name], k=50)), name) for name in LETTERS for _ in range(40)]
    return learn_languages(spark.createDataFrame([*rows, (None, "aa"), ("text", None), ("", "bb")], "text string, lang string"))


def test_held_out_texts(spark, words, model):
    pick = random.Random(8)
    rows = [(" ".join(pick.choices(words[name], k=30)), name) for name in LETTERS for _ in range(30)]
    found = with_languages(spark.createDataFrame(rows, "text string, truth string"), model).collect()
    assert len(found) == len(rows)
    assert all(r.lang_pred == r.truth and 0.8 < r.score <= 1 for r in found)


def test_mixed_text_gives_the_share_of_its_main_language(spark, words, model):
    pick = random.Random(9)
    text = " ".join(pick.choices(words["bb"], k=300) + pick.choices(words["aa"], k=100))
    (found,) = with_languages(spark.createDataFrame([(text,)], "text string"), model).collect()
    assert found.lang_pred == "bb"
    assert 0.65 < found.score < 0.85


def test_text_in_five_languages(spark):
    names = ["abcde", "fghij", "klmno", "pqrst", "uvwxy"]
    pick = random.Random(10)
    text = {name: " ".join("".join(pick.choices(name, k=6)) for _ in range(400)) for name in names}
    model = learn_languages(spark.createDataFrame([(t, name) for name, t in text.items()], "text string, lang string"))
    mixed = " ".join([text["klmno"], *text.values()])
    (found,) = with_languages(spark.createDataFrame([(mixed,)], "text string"), model).collect()
    assert found.lang_pred == "klmno"
    assert abs(found.score - 2 / 6) < 0.03


def test_odd_texts_and_clashing_columns(spark, words, model):
    long = " ".join(words["aa"] * 2000)
    rows = [(None, "x", 1), ("", "x", 2), ("12 + 34 — 56", "x", 3), (long, "x", 4), (long, "x", 4)]
    found = with_languages(spark.createDataFrame(rows, "text string, lang_pred string, n int"), model)
    assert found.columns == ["text", "n", "lang_pred", "score"]
    assert sorted((r.n, r.lang_pred, r.score > 0) for r in found.collect()) == [
        (1, "und", False), (2, "und", False), (3, "und", False), (4, "aa", True), (4, "aa", True),
    ]


def test_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    (found,) = with_languages(docs, learn_languages(docs)).collect()
    assert (found.lang_pred, found.score) == ("und", 0.0)
    assert with_languages(docs.limit(0), learn_languages(docs.limit(0))).collect() == []
