"""The model of word sequences against a plain computation of the same formulas on invented sentences."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from billsift.llm.kneser_ney import discounts, merging, score, sent, sequence_keys, sequences_of, train
from billsift.llm.shared import KeyStore, Workspace
from billsift.llm.words import text_slices


def sequences(text, order):
    tokens = [*(text or "").lower().split(), None]
    padded = ["<s>"] * (order - 1) + tokens
    return [tuple(padded[i : i + order]) for i in range(len(tokens))]


def plain_model(texts, order):
    counts = {order: Counter(s for text in texts for s in sequences(text, order))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(s[1:] for s in counts[k + 1])
    off = {k: discounts(np.array([sum(c == n for c in counts[k].values()) for n in (1, 2, 3, 4)], float)) for k in counts}

    def p(s):
        if not s:
            return 1 / (len(counts[1]) + 1)
        after = [c for other, c in counts[len(s)].items() if other[:-1] == s[:-1]]
        if not after:
            return p(s[1:])
        d, c = off[len(s)], counts[len(s)][s]
        return (max(c - d[min(c, 3)], 0) + sum(d[min(n, 3)] for n in after) * p(s[1:])) / sum(after)

    return Counter(s[-1] for text in texts for s in sequences(text, 1)), p


@pytest.mark.parametrize("order", [2, 3, 4])
def test_matches_plain_computation_and_sums_to_one(spark, order):
    pick = random.Random(5)
    vocabulary = "the a cat dog sat ran on mat Über naïve".split()
    texts = [" ".join(pick.choices(vocabulary, range(10, 0, -1), k=pick.randint(0, 9))) for _ in range(60)]
    words, p = plain_model(texts, order)
    for context in (("the", "a", "the"), ("<s>",) * 3, ("<s>", "<s>", "the"), ("the", "unknown", "a")):
        assert sum(p((*context[-order + 1 :], w)) for w in [*words, "unknown"]) == pytest.approx(1)
    rows = list(enumerate([*texts, None, "", "  \t", "a new WORD sat", "the " * 5000]))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string").repartition(4)
    model = train(frame.where("doc_id < 60"), Workspace(spark), order)
    assert (model.n_tokens, model.n_words, model.order) == (sum(words.values()), len(words), order)
    found = {r.doc_id: r for r in score(frame, model).collect()}
    known = {}
    for key, text in rows:
        parts = sequences(text, order)
        r = found[key]
        assert (r.n_tokens, r.n_known) == (len(parts), sum(words[s[-1]] > 0 for s in parts))
        n = sum(words.values()) + len(words) + 1
        assert r.base_score == pytest.approx(sum(math.log10((words[s[-1]] + 1) / n) for s in parts))
        known |= {s: math.log10(p(s)) for s in parts if s not in known}
        assert r.score == pytest.approx(sum(known[s] for s in parts))


def test_pairs_after_a_common_word_spread_over_the_ranges(spark):
    text = " ".join(f"the w{i}" for i in range(2000))
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    model = train(frame, Workspace(spark))
    (texts,) = text_slices(frame.toArrow()["text"])
    columns, _ = sequences_of(texts, 2)
    after_the = np.sort(sequence_keys(columns)[1:-1:2])
    pairs = model.levels[0].sequences
    assert len(after_the) == 2000 and pairs.find(after_the)[0].all()
    held = [np.isin(pairs.array(number, 0), after_the).sum() for number in pairs.ranges]
    assert len(held) == 32 and max(held) < 2 * 2000 / 32
    _, (total, ones, twos, more) = model.levels[0].contexts.find(columns[-1][:1])
    assert [int(x[0]) for x in (total, ones, twos, more)] == [2000, 2000, 0, 0]


def test_counts_beyond_32_bits_are_kept(tmp_path):
    words = [np.array([5], np.uint64), np.array([7], np.uint64)]
    keys = sequence_keys(words)
    rows = [sent("sequences", keys, [*words, np.array([3 << 30])], 5)] * 2
    merging(2, str(tmp_path), 5, np.int64)((), pa.Table.from_batches(rows))
    saved = KeyStore(str(tmp_path), 5, rows[0]["range"].to_pylist(), (np.int64,))
    assert saved.find(keys)[1][0].tolist() == [6 << 30]


def test_no_training_text_and_nothing_to_score(spark):
    frame = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = train(frame.where("false"), Workspace(spark), 3)
    assert {r.doc_id: (r.n_known, r.score) for r in score(frame, model).collect()} == {1: (0, 0.0), 2: (0, 0.0)}
    assert score(frame.where("false"), train(frame, Workspace(spark))).collect() == []


def test_a_sequence_has_two_words_at_least(spark):
    with pytest.raises(ValueError, match="two words"):
        train(spark.createDataFrame([("a",)], "text string"), Workspace(spark), 1)
