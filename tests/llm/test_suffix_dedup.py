"""Removal of repeated passages against a brute-force version on small invented texts."""

import random
import tracemalloc

import numpy as np
import pytest

from billsift.llm.shared import Workspace
from billsift.llm.suffix_dedup import common_prefixes, shard_strings, suffix_array, without_repeats


def expected(rows, match):
    out = {}
    for key, text in rows:
        data = (text or "").encode()
        earlier = {
            other[i : i + match]
            for k, t in rows
            if key is None and k is not None or None not in (k, key) and k < key
            for other in [(t or "").encode()]
            for i in range(len(other) - match + 1)
        }
        gone = set()
        for i in range(len(data) - match + 1):
            if data[i : i + match] in earlier:
                gone.update(range(i, i + match))
        out[key] = (len(data), bytes(b for i, b in enumerate(data) if i not in gone), len(gone))
    return out


def test_matches_brute_force(spark):
    pick = random.Random(3)
    common = ["".join(pick.choices("abcé \n", k=n)) for n in (49, 50, 51, 90, 200)]
    rows = [(9, common[3]), (4, common[3]), (5, None), (6, ""), (7, "é" * 60), (8, "é" * 70), (None, common[4] + "!")]
    for key in range(20, 60):
        parts = [pick.choice(common) if pick.random() < 0.5 else "".join(pick.choices("abcdef", k=pick.randint(0, 70))) for _ in range(4)]
        rows.append((key, "".join(parts)))
    rows += [(100 + k, text) for k, (_, text) in enumerate(rows[:25])]
    pick.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(5)
    found = without_repeats(docs, Workspace(spark)).collect()
    want = expected(rows, 50)
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_bytes, bytes(r.kept), sum(x.end - x.start for x in r.removed)) == want[r.doc_id]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string"), Workspace(spark)).count() == 0


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_suffix_array_and_common_prefixes(letters):
    pick = random.Random(1)
    text = "".join(pick.choices(letters, k=700)) + "x" + letters * 30
    data = np.frombuffer(text.encode(), np.uint8)
    order = suffix_array(data, 50)
    heads = [text[i : i + 50].ljust(50, "\0") for i in order]
    assert heads == sorted(heads) and sorted(order) == list(range(len(text)))
    shared = common_prefixes(data, order, 50, lanes=16)
    for k in range(1, len(order)):
        a, b = text[order[k - 1] :], text[order[k] :]
        n = next((i for i in range(50) if i >= len(a) or i >= len(b) or a[i] != b[i]), 50)
        assert shared[k] == n


def test_common_prefixes_of_passages_repeated_many_times():
    """Passages longer than the sorted depth leave equal strings in any order; their ends must still be told apart."""
    pick = random.Random(5)
    passages = ["".join(pick.choices("abcdefgh ", k=120)) for _ in range(20)]
    text = "".join(pick.choice(passages) + "".join(pick.choices("abcdefgh ", k=pick.randint(0, 30))) for _ in range(150))
    data = np.frombuffer(text.encode(), np.uint8)
    order = suffix_array(data, 50)
    heads = [text[i : i + 50] for i in order]
    same = [len(a) == 50 and a == b for a, b in zip(heads, heads[1:], strict=False)]
    assert ((common_prefixes(data, order, 50) >= 50)[1:] == same).all()


def test_a_shard_takes_little_memory():
    data = np.random.default_rng(2).integers(97, 105, 1 << 20).astype(np.uint8)
    data[1 << 19 :] = data[: 1 << 19]
    starts = np.arange(len(data) - 49, dtype=np.int64)
    shard_strings(data[:1000], starts[:951], starts[:951], 50)
    tracemalloc.start()
    try:
        found, _, _ = shard_strings(data, starts, starts // 1000, 50)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 1 << 19
    assert peak < 80 * len(data)
