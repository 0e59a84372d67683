"""Near-duplicate vectors against all cosines; vectors are invented."""

import numpy as np
import pytest

from billsift.llm import vector_dedup
from billsift.llm.shared import Workspace
from billsift.llm.vector_dedup import Estimates, rotations, similar_vectors, table_shape


def plain(rows, cosine=0.95):
    """Links and least reachable id of each row, from all cosines."""
    width = max(len(v or []) for _, v in rows)
    usable = [v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    whole = np.array([[*v, *[0.0] * (width - len(v))] if ok else [0.0] * width for ok, (_, v) in zip(usable, rows, strict=True)])
    whole /= np.maximum(np.abs(whole).max(1, keepdims=True), 1e-300)
    lengths = np.sqrt((whole**2).sum(1))
    linked = whole @ whole.T / np.maximum(np.outer(lengths, lengths), 1e-300) >= cosine
    np.fill_diagonal(linked, False)
    least = [i for i, _ in rows]
    for _ in rows:
        least = [min([own, *(least[j] for j in np.flatnonzero(linked[k]))]) for k, own in enumerate(least)]
    return sorted((i, int(linked[k].sum()), least[k]) for k, (i, _) in enumerate(rows))


def found(spark, rows, kind="float", **options):
    vectors = spark.createDataFrame([(i, v, -1, "x") for i, v in rows], f"vec_id long, embedding array<{kind}>, component_id int, node string")
    return sorted(map(tuple, similar_vectors(vectors.repartition(3), Workspace(spark), **options).collect()))


@pytest.mark.parametrize("block", [1024, 50])
@pytest.mark.parametrize("width", [3, 64])
def test_same_as_all_cosines(spark, monkeypatch, width, block):
    """A large group of near copies, chains in which only neighbours are alike, exact copies and scattered vectors."""
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    monkeypatch.setattr(vector_dedup, "USUAL_GROUP", 20)
    pick = np.random.default_rng(width + block)
    centre = pick.normal(size=width)
    rows = [centre + pick.normal(size=width) * 0.22 for _ in range(200)]
    rows += [pick.normal(size=width) * pick.choice([1e-3, 1, 1e3]) for _ in range(200)]
    step, across = np.linalg.qr(pick.normal(size=(width, 2)))[0].T
    rows += [np.cos(k * 0.3) * step + np.sin(k * 0.3) * across for k in range(9)]
    rows += [rows[k] for k in range(0, 409, 7)] * 2
    rows = [v.astype(np.float32).tolist() for v in rows]
    ids = pick.permutation(5 * len(rows))[: len(rows)].tolist()
    rows = list(zip(ids, rows, strict=True))
    expected = plain(rows)
    assert sum(n for _, n, _ in expected) > 5000
    assert found(spark, rows) == expected


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, nan]), (6, [inf, 1.0]), (7, [1.0, 0.0]), (8, [1.0]),
        (9, [1e300, 0.0]), (10, [1e-300, -0.0]), (11, [-1.0, 0.0]), (12, [0.0, 3.0]), (13, [0.0, 0.0]),
    ]
    assert found(spark, rows, "double") == plain(rows)
    assert {i: n for i, n, _ in found(spark, rows, "double")}[7] == 3


def test_no_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [(5, None)]) == [(5, 0, 5)]


def test_a_row_without_an_id_has_no_component(spark):
    vectors = spark.createDataFrame([(None, [1.0]), (5, [1.0])], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in similar_vectors(vectors, Workspace(spark)).collect()} == {(None, 0, None), (5, 0, 5)}


def test_estimates_are_unbiased_and_within_their_bounds():
    """Over many rotations, the estimated cosine of two vectors is the true one on average."""
    pick = np.random.default_rng(3)
    a, b = pick.normal(size=(2, 64))
    b = a + 0.3 * b
    pair = np.array([a, b]) / np.sqrt((np.array([a, b]) ** 2).sum(1))[:, None]
    estimates = [Estimates(pair, turn) for turn in rotations(64, 800)]
    values = [float(e.codes[0] @ e.turned[1] / e.factors[0]) for e in estimates]
    true = float(pair[0] @ pair[1])
    assert abs(np.mean(values) - true) < 4 * np.std(values) / np.sqrt(len(values))
    assert all(e.may_reach(true, slice(0, 1), slice(1, 2)).all() for e in estimates)
    apart = Estimates(np.eye(64)[:2], rotations(64, 1)[0])
    assert not apart.may_reach(0.95, slice(0, 1), slice(1, 2)).any()


def test_tables_grow_slowly_with_the_vectors():
    assert table_shape(500, 0.95)[0] == 1
    (bits, few), (more_bits, many) = table_shape(50_000, 0.95), table_shape(50_000_000, 0.95)
    assert more_bits == bits + 10 and many < 5 * few
