"""Packed sequences: complete, gapless, cut as agreed, and few; texts are invented."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from billsift.llm.packing import _best_fit, _rounded, combinations, fewest_sequences, packed, token_ids
from billsift.llm.shared import Workspace

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "don't  stop\n\n now  ", "é" * 3000, "a <|endoftext|> b", "x1 22 ½ ² 三   “quoted”'s", "tab\t\ttab", "word " * 5000, "word" + " word" * 5000,
]


def reference_ids(text):
    return [*Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("text", TEXTS)
def test_token_ids(text):
    assert np.frombuffer(token_ids(text, FOLDER), "<u4").tolist() == reference_ids(text)


def test_token_ids_of_random_texts():
    pick, full = random.Random(7), Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    parts = [" ", " ", " ", "  ", "\n", "\t", "\u00a0", "don't", "'s", "'", "ab", "É", "12", "½", "...", "!", "三", "x"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 12)))
        assert np.frombuffer(token_ids(text, FOLDER), "<u4").tolist() == [*full.encode(text, add_special_tokens=False).ids, 2], text


def test_pieces_come_back_whole(spark):
    pick = random.Random(4)
    texts = TEXTS + ["".join(pick.choices("abc de fé\n1.", k=pick.choice([3, 40, 900, 6000]))) for _ in range(80)]
    rows = [(k, text, 0) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    found = packed(docs, Workspace(spark), FOLDER).collect()
    by_doc = {k: sorted((r for r in found if r.doc_id == k), key=lambda r: r.piece) for k in range(len(texts))}
    for k, text in enumerate(texts):
        ids = np.array(reference_ids(text), "<u4")
        assert [r.start for r in by_doc[k]] == [0, *range((len(ids) - 1) % 1024 + 1, len(ids), 1024)]
        assert sum(r.length for r in by_doc[k]) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in by_doc[k])
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_no_rows(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string"), Workspace(spark), FOLDER).count() == 0


@pytest.mark.parametrize("low", [1, 300])
def test_few_sequences(low):
    histogram = np.bincount(np.random.default_rng(low).integers(low, 1025, 20000), minlength=1025)
    plan = combinations(histogram)
    held = np.zeros(1025, int)
    for lengths, copies in plan:
        assert sum(lengths) <= 1024
        np.add.at(held, lengths, copies)
    assert (held == histogram).all()
    bound = -(-int((histogram * np.arange(1025)).sum()) // 1024)
    assert sum(copies for _, copies in plan) <= (bound * 1.01 if low == 1 else bound * 1.11)


def sequences(plan):
    return sum(copies for _, copies in plan)


@pytest.mark.parametrize("low, high, most", [(340, 519, 24_860), (200, 400, 14_720), (1, 1024, 25_100), (513, 1024, 50_000)])
def test_between_the_bound_and_plain_best_fit(low, high, most):
    """Lengths of which best fit alone wastes room; the prices prove how few sequences could do."""
    histogram = np.bincount(np.random.default_rng(1).integers(low, high + 1, 50_000), minlength=1025)
    bound = fewest_sequences(histogram)
    volume = (histogram @ np.arange(1025)) / 1024
    found = sequences(combinations(histogram))
    assert volume * 0.9999 <= bound <= found + 1e-6 <= 1e-6 + min(most, sequences(_best_fit(histogram.tolist())))


def test_moving_prices_save_sequences():
    """The same rounding with prices that stay as they are needs hundreds of sequences more."""
    histogram = np.bincount(np.random.default_rng(1).integers(200, 401, 50_000), minlength=1025)
    assert sequences(_rounded(histogram, 0.01, 0.0, 0.2)) + 300 < sequences(_rounded(histogram, 0.01, 0.0, 0.2, rate=0))


def test_few_and_no_lengths():
    assert combinations(np.zeros(1025, int)) == []
    for length, n, most in ((1024, 7, 7), (1, 1025, 2), (513, 3, 3)):
        assert sequences(combinations(np.bincount([length] * n, minlength=1025))) == most


def test_a_text_of_two_million_blanks(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b"), (2, "c")], "doc_id long, text string")
    found = packed(docs, Workspace(spark), FOLDER).collect()
    assert sum(r.length for r in found if r.doc_id == 1) == len(reference_ids("a" + " " * 2_000_000 + "b"))
