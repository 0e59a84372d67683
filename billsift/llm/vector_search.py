"""Exact search for the highest inner products, without most of the multiplications.

Vectors lie in shared storage in blocks, longest first. All are rotated so that the first axes hold
most of their length (from the singular vectors of the whole table). For a block of queries, vector
blocks are read in order until no further vector is long enough to matter. Within a block, the
product over the first axes, plus the product of the remaining lengths (Cauchy-Schwarz), bounds each
score; only pairs whose bound reaches a query's current k-th best are multiplied in full, as integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm.shared import KeyStore, Workspace, save_arrays
from billsift.sources.tables import read_table

SCALE = 256
BEST = 5
VECTOR_BLOCK, QUERY_BLOCK = 8192, 64
#: Part of the squared length that the first axes hold.
HELD = 0.6


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: components times ``scale``, rounded down; only vectors whose components are all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    usable = vectors.where("vec_id is not null and embedding is not null").where(finite)
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


def _axes(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Singular vectors of all rows, strongest first, and how many hold ``HELD`` of the squared length."""

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width).astype(float)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(width)), pa.array(list(total), pa.list_(pa.float64()))], ["axis", "row"])

    sums = F.array(*(F.sum(F.col("row")[k]) for k in range(width)))
    rows = vectors.select("vector").mapInArrow(squares, "axis long, row array<double>").groupBy("axis").agg(sums.alias("row"))
    gram = np.array([r.row for r in rows.orderBy("axis").collect()]).reshape(-1, width)  # width by width numbers
    if not len(gram):
        return np.eye(width), width
    strength, axes = np.linalg.eigh(gram)
    strength = np.maximum(strength[::-1], 0)
    return axes[:, ::-1].copy(), int(np.searchsorted(np.cumsum(strength), HELD * strength.sum())) + 1


def top_products(vectors: DataFrame, is_query: Column, workspace: Workspace, best: int = BEST) -> DataFrame:
    """The ``best`` highest inner products of each query with all other rows, ties to the smaller id.

    ``vectors`` has ``vec_id`` (each once) and ``vector``, whole numbers; ``is_query`` says which rows
    are queries. Vectors of different length are compared over the axes they share. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer rows if there are fewer others.
    """
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 1)
    axes, held = _axes(vectors, width)
    folder = workspace.path("vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    parts = max(1, vectors.rdd.getNumPartitions())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        number = part << 20
        for batch in batches:
            for start in range(0, batch.num_rows, VECTOR_BLOCK):
                own = batch.slice(start, VECTOR_BLOCK)
                rows = _matrix(own["vector"], width)
                turned = rows @ axes
                rest = np.sqrt((turned[:, held:] ** 2).sum(1))
                save_arrays(folder, number, (own["vec_id"].to_numpy().view(np.uint64), rows, turned[:, :held], rest))
                yield pa.record_batch([[number], [len(rows)], [float(np.sqrt(own["square"][0].as_py()))]], ["block", "n", "longest"])
                number += 1

    ordered = vectors.withColumn("square", square).repartitionByRange(parts, F.desc("square"), "vec_id")
    ordered = ordered.sortWithinPartitions(F.desc("square"), "vec_id")
    written = ordered.mapInArrow(write, "block long, n long, longest double")
    blocks = [(r.block, r.longest) for r in sorted(written.collect())]  # a row for each block
    store = KeyStore(folder, 1, [])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_BLOCK):
                own = batch.slice(start, QUERY_BLOCK)
                ids, rows = own["vec_id"].to_numpy(), _matrix(own["vector"], width)
                query, rank, found, score = _best_of_blocks(ids, rows, rows @ axes, blocks, store, held, width, best)
                yield pa.record_batch([pa.array(ids[query]), pa.array(rank.astype(np.int32)), pa.array(found), pa.array(score)], ["query_id", "rank", "vec_id", "score"])

    queries = vectors.where(is_query)
    tasks = max(1, -(-queries.count() // QUERY_BLOCK))
    return queries.repartition(tasks).mapInArrow(search, "query_id long, rank int, vec_id long, score long")


def _best_of_blocks(
    ids: np.ndarray, rows: np.ndarray, turned: np.ndarray, blocks: list[tuple[int, float]], store: KeyStore, held: int, width: int, best: int
) -> tuple[np.ndarray, ...]:
    length, rest = np.sqrt((turned**2).sum(1)), np.sqrt((turned[:, held:] ** 2).sum(1))
    least = np.full(len(ids), -np.inf)
    query, found, score = (np.zeros(0, np.int64) for _ in range(3))
    for number, longest in blocks:
        slack = 1e-9 * (1 + length * longest)
        live = np.flatnonzero(length * longest + slack >= least)
        if not len(live):
            break
        vec_ids = store.array(number, 0).view(np.int64)
        others = store.array(number, 1, np.int64).reshape(-1, width)
        bound = turned[live, :held] @ store.array(number, 2, np.float64).reshape(-1, held).T
        bound += rest[live][:, None] * store.array(number, 3, np.float64)
        q, v = np.nonzero(bound + slack[live][:, None] >= least[live][:, None])
        q = live[q]
        q, v = q[vec_ids[v] != ids[q]], v[vec_ids[v] != ids[q]]
        own = np.concatenate([(rows[q[k : k + 65536]] * others[v[k : k + 65536]]).sum(1) for k in range(0, len(q), 65536)] or [score[:0]])
        query, found, score = np.r_[query, q], np.r_[found, vec_ids[v]], np.r_[score, own]
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        query, found, score, rank = (x[rank < best] for x in (query, found, score, rank))
        full = rank == best - 1
        least[query[full]] = score[full]
    return query, np.arange(len(query)) - np.searchsorted(query, query) + 1, found, score


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    workspace = Workspace(spark)
    vectors = workspace.table(whole_vectors(read_table(spark, tables_dir, "embeddings")), "whole")
    return workspace.finish(top_products(vectors, F.col("vec_id") % 50 == 0, workspace))
