"""Highest inner products against all products, on invented vectors."""

import math
import random

from pyspark.sql import functions as F

from billsift.llm import vector_search
from billsift.llm.shared import Workspace
from billsift.llm.vector_search import top_products, whole_vectors


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    pick = random.Random(1)
    rows = [(k, [pick.gauss(0, 1) / (1 + d) for d in range(12)]) for k in range(600)]
    rows += [(k, rows[5][1]) for k in range(600, 900)]
    usable = {k: [math.floor(256 * x) for x in v] for k, v in rows}
    rows += [(1000, None), (1050, [1.0, None] * 6), (1100, [math.nan] * 12), (1150, [math.inf] * 12), (None, [1.0] * 12)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int").repartition(4)
    found = top_products(whole_vectors(frame), F.col("vec_id") % 50 == 0, Workspace(spark)).collect()
    expected = set()
    for q in (k for k in usable if k % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(usable[q], v)), k) for k, v in usable.items() if k != q)[:5]
        expected |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    none, two = spark.createDataFrame([], schema), spark.createDataFrame([(0, [0.5, 1.0]), (3, [1.0])], schema)
    assert top_products(whole_vectors(none), F.lit(True), Workspace(spark)).count() == 0
    assert {tuple(r) for r in top_products(whole_vectors(two), F.lit(True), Workspace(spark)).collect()} == {(0, 1, 3, 32768), (3, 1, 0, 32768)}
