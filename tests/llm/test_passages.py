"""Repeated passages against a comparison of all windows of small invented texts."""

import random
from collections import defaultdict

from billsift.llm.paragraph_dedup import repeated_paragraphs_job
from billsift.llm.passages import MATCH, repeated_passages
from billsift.llm.shared import Workspace


def repeated_words(rows):
    """For each document, the numbers of all words in a window that another document has too."""
    owners = defaultdict(set)
    windows = [(key, at, tuple(words[at : at + MATCH])) for key, text in rows for words in [text.lower().split()] for at in range(len(words) - MATCH + 1)]
    for key, _, window in windows:
        owners[window].add(key)
    return {(key, at + k) for key, at, window in windows if len(owners[window]) > 1 for k in range(MATCH)}


def test_covers_every_repeated_window(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)] + ["é", "Ab"]
    shared = [pick.choices(vocabulary, k=n) for n in (50, 51, 54, 90, 300)] + [["la"] * 70, ["la", "lo", "li"] * 30]
    rows = []
    for key in range(150):
        words = []
        for _ in range(pick.randint(0, 4)):
            source = pick.choice(shared)
            start = pick.choice([0, 0, pick.randrange(40)])
            words += pick.choices(vocabulary, k=pick.randint(0, 60)) + source[start : start + pick.choice([60, 400])]
        rows.append((key, "".join(word + pick.choice(["  ", " ", " ", "\n"]) for word in words)))
    docs = spark.createDataFrame([*rows, (None, rows[5][1]), (900, None)], "doc_id long, text string").repartition(4)
    found = repeated_passages(docs, Workspace(spark)).collect()
    texts, covered, classes = dict(rows), set(), defaultdict(list)
    for r in found:
        data = texts[r.doc_id].encode()
        before, own = data[: r.start].decode(), data[r.start : r.end].decode()
        assert len(own.split()) == r.n_words >= MATCH and own == own.strip() and before.count("\n") == r.paragraph
        covered |= {(r.doc_id, len(before.split()) + k) for k in range(r.n_words)}
        classes[r.component_id].append(r)
    assert covered == repeated_words(rows)
    for own in classes.values():
        assert [r.doc_id for r in own if r.kept] == [min(r.doc_id for r in own)] == list({r.first_doc_id for r in own})


def test_job_finds_a_passage_within_longer_lines(spark, tmp_path):
    passage = [f"p{i}" for i in range(54)]
    texts = [
        " ".join([f"a{i}" for i in range(40)] + passage[:15]) + "\n" + " ".join(passage[15:] + [f"b{i}" for i in range(40)]),
        " ".join([f"c{i}" for i in range(25)] + passage),
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = repeated_paragraphs_job(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, " ".join(texts[r.doc_id][r.start : r.end].split()), r.kept) for r in found) == [
        (0, " ".join(passage), True), (1, " ".join(passage), False),
    ]


def test_no_rows(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string"), Workspace(spark)).count() == 0
