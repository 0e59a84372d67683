"""Quality scores on held-out texts, and the machine's formula against a sum over all pairs."""

import random

import numpy as np

from billsift.llm.quality import N_FEATURES, RANK, FactorisationMachine, learn_quality, with_quality


def test_margin_is_the_sum_over_pairs():
    pick = np.random.default_rng(1)
    machine = FactorisationMachine(0.3, pick.normal(size=N_FEATURES), pick.normal(size=(N_FEATURES, RANK)))
    index, value = pick.integers(0, N_FEATURES, 9), pick.normal(size=9)
    margins, _ = machine.margins(index, value, np.array([0, 4]))
    for margin, own in zip(margins, (range(4), range(4, 9)), strict=True):
        pairs = sum(machine.factors[index[i]] @ machine.factors[index[j]] * value[i] * value[j] for i in own for j in own if i < j)
        assert np.isclose(margin, 0.3 + sum(machine.weights[index[i]] * value[i] for i in own) + pairs)


def test_held_out_texts_and_odd_rows(spark):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghilmnoprstu", k=pick.randint(2, 9))) for _ in range(500)]

    def text(good):
        if good:
            return ". ".join(" ".join(pick.choices(words, k=9)).capitalize() for _ in range(8))
        return " ".join(pick.choices(["CLICK", "WIN", "!!!", "$$$", *words[:20]], k=70))

    rows = [(n, text(n % 2)) for n in range(600)]
    labels = [(n, n % 2) for n in range(400)] + [(1, None), (None, 1), (2, 7), (9999, 1)]
    docs = spark.createDataFrame([*rows, (600, None), (601, ""), (602, "word " * 300_000), (0, rows[0][1])], "doc_id long, text string")
    machine = learn_quality(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    found = with_quality(docs, machine).collect()
    assert len(found) == 604
    assert all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if 400 <= r.doc_id < 600]
    assert sum((r.score >= 0.5) == (r.doc_id % 2) for r in held) >= 0.98 * len(held)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    (found,) = with_quality(docs, learn_quality(docs, none)).collect()
    assert 0.4 < found.score < 0.6
    assert with_quality(docs.limit(0), learn_quality(docs.limit(0), none)).collect() == []
