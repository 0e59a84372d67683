"""Benchmark passages in documents against a plain search on small invented texts."""

import random
import re

from billsift.llm.decontaminate import benchmark_hits
from billsift.llm.shared import Workspace

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    out = {}
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(13, len(w))
            windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item)
        out[key] = (len(own), len(hit), sorted(found))
    return out


def test_matches_plain_search(spark):
    pick = random.Random(6)
    vocabulary = [f"w{i}" for i in range(50)] + ["the"] * 30 + ["Éa", "ß"]
    items = [(k, " ".join(pick.choices(vocabulary, k=pick.choice([1, 5, 12, 13, 14, 30])))) for k in range(10, 40)]
    items += [(10, items[1][1]), (41, None), (42, " - "), (43, items[2][1] + "."), (44, "the " * 20)]
    docs = [(1, None), (2, ""), (3, "..."), (4, "the, THE " * 11), (5, items[5][1])]
    for key in range(10, 90):
        text = " ".join(pick.choices(vocabulary, k=pick.randint(0, 60)))
        for _ in range(pick.choice([0, 1, 2])):
            passage = pick.choice(items)[1] or ""
            text += "\n" + passage[: pick.choice([len(passage), 40])].upper().replace(" ", "-") + " " + pick.choice(vocabulary)
        docs.append((key, text))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame([(*i, 1) for i in [*items, (None, "w1 w2")]], "item_id long, text string, doc_id int")
    found = benchmark_hits(frame, benchmark, Workspace(spark)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found} == expected(docs, items)


def test_no_rows(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(1, "a b")], docs)
    assert benchmark_hits(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items), Workspace(spark)).count() == 0
    assert [tuple(r) for r in benchmark_hits(some, spark.createDataFrame([], items), Workspace(spark)).collect()] == [(1, 2, 0, [])]
