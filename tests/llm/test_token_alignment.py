"""Aligned tokens against a plain walk over both tokenizers' output; texts are invented."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from billsift.llm.shared import Workspace
from billsift.llm.token_alignment import aligned_tokens, fragment, joined, stream

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
FIRST.encode_special_tokens = True
SECOND = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
WORDS = ["the", "Straße", "don't", "日本語", "naïve", "x=1;", "\n", "\n\n", "\t", "", "", "<s>", "<|endoftext|>", "½", "🙂", "12345", "a\r\n", "tokenizer", "…"]


def byte_letters():
    """The letter that stands for each byte in the first vocabulary's file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def plain_tokens(text):
    """Ids and bytes under each vocabulary; nothing if they do not give back the text."""
    letters = byte_letters()
    if not text:
        return [], []
    a = [(i, bytes(letters[c] for c in FIRST.id_to_token(i))) for i in FIRST.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in SECOND.encode(text):
        name = SECOND.id_to_piece(i)
        b.append((i, bytes([int(name[3:5], 16)]) if SECOND.is_byte(i) else name.replace("▁", " ").encode()))
    both = [b"".join(x for _, x in side) for side in (a, b)]
    return (a, b) if both == [(" " + text).encode()] * 2 else ([], [])


def plain(texts):
    """Expected rows for texts by document."""
    rows, links, counts = {}, {}, Counter()
    for key, text in texts:
        sides = []
        for tokens in plain_tokens(text):
            end, ends = 0, {}
            for i, own in tokens:
                end += len(own)
                ends[end] = i
            sides.append(ends)
        groups, a, b, links[key] = [], [], [], []
        for end in sorted(sides[0].keys() | sides[1].keys()):
            a += [str(sides[0][end])] if end in sides[0] else []
            b += [str(sides[1][end])] if end in sides[1] else []
            if end in sides[0] and end in sides[1]:
                groups.append(",".join(a) + "|" + ",".join(b))
                links[key].append((sides[0][end], sides[1][end]))
                a, b = [], []
        counts.update(links[key])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows[key] = [len(sides[0]), len(sides[1]), len(groups), len(links[key]), digest]
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted(
        (key, *row[:4], sum(counts[x] == most[x[1]] for x in links[key]), sum(counts[x] for x in links[key]), row[4]) for key, row in rows.items()
    )


def found(spark, texts, **options):
    docs = spark.createDataFrame([(k, text, 7, "x") for k, text in texts], "doc_id long, text string, n_a int, links string")
    return sorted(map(tuple, aligned_tokens(docs.repartition(3), Workspace(spark), FOLDER, **options).collect()))


def texts():
    pick = random.Random(5)
    own = [None, "", " ", "  ", "a", "\n", "a ", " a", "▁ mark", "one <s> two</s>", "x" * 3000, "日本" * 900, " " * 700 + "end" + " " * 300, "tab\t \t x"]
    own += [" ".join(pick.choices(WORDS, k=pick.choice([1, 5, 60, 900]))) for _ in range(60)]
    return list(enumerate(own + own[20:30]))


@pytest.mark.parametrize("options", [{}, {"long_text": 50, "size": 20}, {"long_text": 1, "size": 7}])
def test_same_as_a_plain_walk(spark, options):
    """Whole texts, and texts cut into many short ranges that are put together again."""
    expected = plain(texts())
    assert sum(row[3] for row in expected) > 5000
    assert found(spark, texts(), **options) == expected


def test_no_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, None), (2, "")]) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]


def test_fragments_join_in_any_grouping():
    """Cut at random places, also within groups, and joined in random order of neighbours."""
    pick = np.random.default_rng(2)
    for _ in range(300):
        ends = [np.r_[np.flatnonzero(pick.random(40) < share), 40] for share in pick.choice([0.1, 0.5, 0.9], 2)]
        ids = [pick.integers(0, 99, len(e)) for e in ends]
        whole = fragment(stream(ids[0], ends[0], ids[1], ends[1]))
        cuts = [np.sort(pick.integers(0, 41, 4)), None]
        cuts[1] = np.sort(np.clip(cuts[0] + pick.integers(-2, 3, 4), 0, 40))
        parts = []
        for low, high in zip(zip(*([0, *c] for c in cuts), strict=True), zip(*([*c, 99] for c in cuts), strict=True), strict=True):
            own = [(e >= a) & (e < b) for e, a, b in zip(ends, low, high, strict=True)]
            parts.append(fragment(stream(ids[0][own[0]], ends[0][own[0]], ids[1][own[1]], ends[1][own[1]])))
        while len(parts) > 1:
            k = int(pick.integers(0, len(parts) - 1))
            parts[k : k + 2] = [reduce(joined, parts[k : k + 2])]
        for a, b in zip(parts[0], whole, strict=True):
            assert np.array_equal(a, b) if isinstance(a, np.ndarray) else a == b


def test_long_runs_of_white_space(spark):
    """A run that the faster tokenizer cannot take is still aligned."""
    row = found(spark, [(1, "a" + " " * 2_000_000 + "b")])[0]
    assert row[1] > 1 and row[3] == row[4] > 0 and row[7]
