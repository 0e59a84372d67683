"""Repeated paragraphs against a comparison of all pairs of small invented texts."""

import random

from billsift.llm.paragraph_dedup import MIN_WORDS, repeated_paragraphs, tuned_bands
from billsift.llm.shared import Workspace


def shingles(line):
    words = line.lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def expected(rows):
    places = [
        (key, number, shingles(line))
        for key, text in rows
        if key is not None
        for number, line in enumerate((text or "").split("\n"))
        if len(line.split()) >= MIN_WORDS
    ]
    group = list(range(len(places)))
    for i, (_, _, a) in enumerate(places):
        for j, (_, _, b) in enumerate(places[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    out = set()
    for g in set(group):
        own = sorted((key, number) for (key, number, _), x in zip(places, group) if x == g)
        if own[0][0] != own[-1][0]:
            out |= {(key, number, own[0][0], (key, number) == own[0]) for key, number in own}
    return out


def test_matches_all_pairs(spark):
    pick = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "ß"]
    shared = [pick.choices(vocabulary, k=n) for n in (10, 20, 25, 60, 120)]
    rows = [(900, None), (901, ""), (None, " ".join(shared[4])), (902, "\n\n"), (903, "\n".join([" ".join(vocabulary[:30])] * 3))]
    for key in range(120):
        lines = []
        for _ in range(pick.randint(1, 5)):
            words = list(pick.choice(shared)) if pick.random() < 0.4 else pick.choices(vocabulary, k=pick.randint(1, 60))
            for _ in range(pick.choice([0, 0, 1, 3])):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            lines.append(" ".join(words))
        rows.append((key, "\n".join(lines)))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(4)
    found = repeated_paragraphs(docs, Workspace(spark)).collect()
    assert {(r.doc_id, r.paragraph, r.first_doc_id, r.kept) for r in found} == expected(rows)
    texts = dict(rows)
    for r in found:
        own = texts[r.doc_id].encode()[r.start : r.end].decode()
        assert own.rstrip("\n") == texts[r.doc_id].split("\n")[r.paragraph] and len(own.split()) == r.n_words


def test_no_rows(spark):
    assert repeated_paragraphs(spark.createDataFrame([], "doc_id long, text string"), Workspace(spark)).count() == 0


def test_bands_for_recall():
    bands, rows = tuned_bands(0.75, 1e-5)
    assert (1 - 0.75**rows) ** bands <= 1e-5 < (1 - 0.75**rows) ** (bands - 1)
