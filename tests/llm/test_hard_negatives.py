"""Hard negatives against a plain search over all rows; vectors and labels are invented."""

import random

import numpy as np
import pytest

from billsift.llm.hard_negatives import hard_negatives, hard_negatives_job, whole_labelled
from billsift.llm.shared import Workspace

COLUMNS = "vec_id long, embedding array<double>, label int, vector string"


def plain(rows, anchors, positives=5, negatives=10, least=30, most=90):
    rows = [(i, v, label) for i, v, label, *_ in rows if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, v, _ in rows), default=1)
    whole = np.array([[int(np.floor(256.0 * x)) for x in v] + [0] * (width - len(v)) for _, v, _ in rows], object).reshape(-1, width)
    found = []
    for k, (anchor, _, label) in enumerate(rows):
        if anchor in anchors:
            scored = sorted((-int(whole[k] @ whole[j]), i, other) for j, (i, _, other) in enumerate(rows) if i != anchor)
            for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
                fits = [x for x in scored if x[2] != label and least * -score <= 100 * -x[0] <= most * -score][:negatives]
                found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


def mined(spark, rows, parts=3, **options):
    vectors = whole_labelled(spark.createDataFrame(rows, COLUMNS).repartition(parts))
    return sorted(map(tuple, hard_negatives(vectors, vectors.vec_id % 10 == 0, Workspace(spark), **options).collect()))


@pytest.mark.parametrize("width", [2, 24])
def test_same_as_a_plain_search(spark, width):
    """A third of the rows are near copies of one vector; others are scattered, doubled, zero or of other lengths."""
    pick = np.random.default_rng(width)
    centre, rows = pick.normal(size=width), []
    for k in range(600):
        vector = centre + pick.normal(size=width) * 0.05 if k % 3 == 0 else pick.normal(size=width) * pick.choice([0.01, 1, 9])
        rows.append((k, vector.tolist(), int(pick.integers(0, 4)), "x"))
    rows += [(600 + k, rows[k][1], (rows[k][2] + k) % 4, "copy") for k in range(40)]
    rows += [(700, [0.0] * width, 1, None), (701, [0.0] * width, 2, None), (702, [1.0], 2, None), (703, [], 1, None)]
    random.Random(1).shuffle(rows)
    expected = plain(rows, set(range(0, 710, 10)))
    assert len(expected) > 500
    assert mined(spark, rows) == expected


def test_rows_that_lack_something_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0], 1, ""), (1, [1.0, 0.1], 1, ""), (2, [0.5, 0.0], 2, ""), (3, [0.6, 0.0], None, ""), (4, None, 2, ""),
        (5, [0.5, None], 2, ""), (6, [0.5, nan], 2, ""), (7, [-inf, 0.0], 2, ""), (8, [0.99, 0.0], 2, ""), (9, [0.5, 0.0], 3, ""),
    ]
    assert mined(spark, rows) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 9, 65536, 32768)] == plain(rows, {0})


def test_bounds_are_inclusive_and_fewer_rows_are_enough(spark):
    rows = [(0, [100 / 256], 1, ""), (1, [100 / 256], 1, ""), (2, [90 / 256], 2, ""), (3, [91 / 256], 2, ""), (4, [30 / 256], 3, ""), (5, [29 / 256], 3, ""), (10, [1.0], 9, "")]
    assert [r[3] for r in mined(spark, rows) if r[0] == 0] == [2, 4]
    assert mined(spark, rows) == plain(rows, {0, 10})


def test_no_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, None, 1, "")]) == []


def test_job_relabels_every_seventh_vector(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label) for r in rows]
    expected = plain(rows, set(range(0, 10**6, 100)))
    assert expected and sorted(map(tuple, hard_negatives_job(spark, sf001).collect())) == expected
