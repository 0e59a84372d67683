"""Near duplicates against a comparison of all pairs of small invented texts."""

import random
import re

import numpy as np

from billsift.llm import minhash
from billsift.llm.components import components
from billsift.llm.shared import Workspace


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {key: shingles(text) for key, text in rows}
    least = {key: key for key in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != least[b]
            least[a] = least[b] = low
    return {key: (len(sets[key]), least[key]) for key in sets}


def invented_rows():
    pick = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)] + ["Straße", "naïve"]
    bases = [pick.choices(vocabulary, k=n) for n in (3, 4, 5, 6, 30, 80, 200)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "A B"), (904, "a\tb"), (905, "b a")]
    for key in range(200):
        words = list(pick.choice(bases))
        for _ in range(pick.choice([0, 0, 1, 2, 4])):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        rows.append((key, " ".join(words)))
    return rows


def test_matches_all_pairs(spark):
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, set_id int").repartition(4)
    found = minhash.near_duplicates(docs, Workspace(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)


def test_large_buckets_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 10)
    rows = invented_rows()
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Workspace(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)


def test_no_rows_and_no_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(empty, Workspace(spark)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, minhash.near_duplicates(docs, Workspace(spark)).collect()), key=str) == [
        (3, 2, 3), (None, 0, None), (None, 2, None),
    ]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(1000, 1100)] + [(7, 7)]
    random.Random(2).shuffle(links)
    found = components(spark.createDataFrame(links, "a long, b long"), Workspace(spark))
    assert {r.node: r.component for r in found.collect()} == {k: 100 for k in range(100, 161)} | {k: 5 for k in [5, *range(1000, 1100)]}


def test_components_of_paths_in_any_order(spark):
    pick = random.Random(3)
    paths = []
    for number, size in enumerate([7] * 100 + [50, 400], 1):
        paths.append(pick.sample(range(1000 * number, 1000 * number + size), size))
    links = [link for path in paths for link in zip(path, path[1:], strict=False)]
    found = components(spark.createDataFrame(links, "a long, b long"), Workspace(spark))
    assert {r.node: r.component for r in found.collect()} == {node: min(path) for path in paths for node in path}


def test_a_path_alone_is_one_component(spark):
    links = [(1, 4), (4, 5), (5, 3), (3, 6), (6, 7), (7, 2)]
    found = components(spark.createDataFrame(links, "a long, b long"), Workspace(spark))
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys(range(1, 8), 1)


def test_signature_estimates_similarity():
    pick = np.random.default_rng(4)
    both, own, other = (pick.integers(0, 1 << 63, n, dtype=np.uint64) for n in (800, 100, 100))
    same = minhash.band_keys(np.sort(np.r_[both, own])) == minhash.band_keys(np.sort(np.r_[both, other]))
    assert 8 <= same.sum() <= 28  # 0.8 ** 4 of 32 on average


def test_copies_of_one_text_do_not_meet_in_one_task(spark):
    text = "one two three four five six seven"
    rows = [(k, text if k % 3 else f"{k} other words {k * k}") for k in range(3000)] + [(None, text), (None, None), (5000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = minhash.near_duplicates(frame, Workspace(spark))
    assert "Exchange" not in found._jdf.queryExecution().toString()
    expected = {(k, 1 if k % 3 else k) for k in range(3000)} | {(None, None), (5000, 5000)}
    assert {(r.doc_id, r.component_id) for r in found.collect()} == expected
    assert found.count() == len(rows)
