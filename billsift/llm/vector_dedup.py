"""Near-duplicate embeddings: all pairs of vectors whose cosine reaches a threshold.

Each distinct vector is turned by random rotations, and the signs of its components are kept as binary
codes. Pieces of the codes are table keys: vectors meet in every table where their pieces agree, and
there are enough tables that a pair at the threshold meets in none with a probability of ``MISSED`` at
most. Where two vectors meet, the code of one and the components of the other give an unbiased
estimate of their cosine, corrected by a factor stored with the code. Pairs whose estimate lies too far
below the threshold for any confidence bound go; the others are computed exactly, in double precision.
Each pair counts in the first table where it meets. Of the links in a group only their number for each
vector, and the least vector connected to each, leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from billsift.llm.components import components
from billsift.llm.shared import Workspace
from billsift.llm.vectors import finite, matrix, width_of
from billsift.sources.tables import read_table

COSINE = 0.95
#: Probability that a pair just at the threshold shares no table.
MISSED = 1e-6
#: Vectors that share a table key, on average, if they are not alike.
USUAL_GROUP = 256
#: Vectors compared with one another at once; larger groups are compared as pairs of blocks.
BLOCK = 1024
#: Standard deviations of the estimate within which a pair is computed exactly.
CONFIDENCE = 6.0


def rotations(width: int, count: int) -> list[np.ndarray]:
    """Random orthogonal matrices, the same on every machine."""
    random = np.random.default_rng(20240401)
    return [np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(count)]


def table_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Bits of a table key, and how many tables there are."""
    bits = max(1, math.ceil(math.log2(max(1, vectors / USUAL_GROUP))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same)) if same < 1 else 1


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows in double precision, each times a power of two so that its largest component is near 1."""
    rows = rows.astype(float)
    _, powers = np.frexp(np.abs(rows).max(1, initial=0))
    return np.ldexp(rows, -powers[:, None])


def table_keys(rows: np.ndarray, turns: list[np.ndarray], bits: int, tables: int) -> np.ndarray:
    """For each row its key in every table."""
    signs = np.hstack([rows @ turn for turn in turns])[:, : bits * tables] > 0
    return signs.reshape(len(rows), tables, bits).astype(np.int64) @ (1 << np.arange(bits))


class Estimates:
    """Binary codes of some unit vectors, from which their cosines are estimated."""

    def __init__(self, units: np.ndarray, turn: np.ndarray):
        turned = (units @ turn).astype(np.float32)
        self.turned, self.codes = turned, np.where(turned > 0, np.float32(1), np.float32(-1))
        self.factors = np.abs(turned).sum(1)
        width = units.shape[1]
        # The part of the code that the vector itself does not explain, relative to the part that it does.
        rest = np.sqrt(np.maximum(width - self.factors**2, 0)) / self.factors
        self.spread = rest * min(1.0, CONFIDENCE / math.sqrt(max(1, width - 1)))

    def may_reach(self, cosine: float, rows: slice, columns: slice) -> np.ndarray:
        """Pairs whose cosine may be ``cosine`` or more, as far as the confidence bounds tell."""
        estimate = self.codes[rows] @ self.turned[columns].T
        least = cosine - math.sqrt(1 - cosine**2) * self.spread[rows] - 1e-4
        return estimate >= (least * self.factors[rows])[:, None]


def _linked(vectors: np.ndarray, blocks: np.ndarray, keys: np.ndarray, table: int, turn: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of a group's vectors are linked and meet here first, as a symmetric matrix.

    Of a group in two blocks, only pairs from one block to the other count.
    """
    n = len(vectors)
    linked = np.zeros((n, n), bool)
    lengths = np.sqrt((vectors**2).sum(1))
    estimates = Estimates(vectors / lengths[:, None], turn)
    across = blocks[0] != blocks[-1]
    for start in range(0, n, 256):
        rows = slice(start, min(start + 256, n))
        i, j = np.nonzero(estimates.may_reach(cosine, rows, slice(start, n)))
        i, j = i + start, j + start
        wanted = (i < j) & ((blocks[i] != blocks[j]) if across else True)
        i, j = i[wanted], j[wanted]
        for earlier in range(table):
            if not len(i):
                break
            apart = keys[i, earlier] != keys[j, earlier]
            i, j = i[apart], j[apart]
        for k in range(0, len(i), 65536):
            a, b = i[k : k + 65536], j[k : k + 65536]
            exact = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (lengths[a] * lengths[b])
            linked[a[exact >= cosine], b[exact >= cosine]] = True
    return linked | linked.T


def _least_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that its links lead to."""
    least = np.arange(len(linked))
    while True:
        near = np.where(linked, least, len(linked)).min(1, initial=len(linked))
        nearer = np.minimum(least, near)
        nearer = nearer[nearer]
        if (nearer == least).all():
            return least
        least = nearer


def _group_links(group: pa.RecordBatch, width: int, kind: type, tables: int, turn: np.ndarray, cosine: float) -> list[np.ndarray]:
    order = np.lexsort((group["node"].to_numpy(), group["block"].to_numpy()))
    group = group.take(pa.array(order))
    vectors = np.frombuffer(b"".join(group["vector"].to_pylist()), kind).reshape(-1, width)
    keys = np.frombuffer(b"".join(group["keys"].to_pylist()), np.int64).reshape(-1, tables)
    linked = _linked(scaled(vectors), group["block"].to_numpy(), keys, group["table"][0].as_py(), turn, cosine)
    some = np.flatnonzero(linked.any(1))
    linked, nodes, copies = linked[np.ix_(some, some)], group["node"].to_numpy()[some], group["copies"].to_numpy()[some]
    return [nodes, linked @ copies, nodes[_least_connected(linked)]]


def similar_vectors(vectors: DataFrame, workspace: Workspace, cosine: float = COSINE) -> DataFrame:
    """Each vector's number of near duplicates, and the least id that chains of them lead to.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns ``vec_id``, ``n_links`` (other
    vectors with a cosine of ``cosine`` or more) and ``component_id``. Vectors that are null or zero, or
    hold a null or a number that is not finite, are linked with nothing; of two lengths, the shorter one
    counts as filled up with zeros. Rows that share a ``vec_id`` share their links, and the component of
    a row without one is null.
    """
    element = vectors.schema["embedding"].dataType
    kind, name = (np.float32, "float") if isinstance(element, ArrayType) and isinstance(element.elementType, FloatType) else (np.float64, "double")
    usable = F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0)
    # Adding zero makes a negative zero positive, so equal vectors have equal digests.
    plain = F.when(usable, F.transform("embedding", lambda x: (x + F.lit(0).cast(name)).cast(name)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), plain.alias("vector"))
    digest = F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector").alias("a"), F.hash("vector").alias("b")))
    rows = workspace.table(rows.withColumn("digest", digest), "vectors")
    distinct = (
        rows.where("vector is not null")
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    distinct = workspace.table(distinct, "distinct")
    width = width_of(distinct, "vector")
    bits, tables = table_shape(distinct.count(), cosine)
    turns = rotations(width, -(-bits * tables // width))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch["vector"], width)
            keys = table_keys(scaled(own), turns, bits, tables)
            packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (own, keys)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * tables), pa.array(keys.ravel()))
            yield pa.record_batch([batch["node"], batch["copies"], *packed, lists], ["node", "copies", "vector", "keys", "places"])

    coded = distinct.select("node", "copies", "vector").mapInArrow(encode, "node long, copies long, vector binary, keys binary, places array<long>")
    coded = workspace.table(coded, "coded")
    place = F.posexplode("places").alias("table", "key")
    large = coded.select(place).groupBy("table", "key").count().where(F.col("count") > BLOCK)
    large = workspace.table(large.select("table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large")
    found = _dealt(coded.select("node", "copies", "vector", "keys", place).join(large, ["table", "key"], "left"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            links = _group_links(group, width, kind, tables, turns[0], cosine)
            yield pa.record_batch([pa.array(c) for c in links], ["node", "n", "least"])

    links = workspace.table(found.mapInArrow(compare, "node long, n long, least long"), "links")
    classes = components(links.select(F.col("node").alias("a"), F.col("least").alias("b")), workspace)
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    nodes = distinct.select("digest", "node", "copies").join(counts, "node", "left").join(classes, "node", "left")
    own = nodes.select(
        "digest", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.select("vec_id", "digest").join(own, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def _dealt(members: DataFrame) -> DataFrame:
    """Each vector once for every group that it is compared in, sorted by ``task``."""
    blocks = F.coalesce("blocks", F.lit(1))
    own: Column = F.pmod(F.xxhash64("node"), blocks).cast("int")
    members = members.withColumn("block", own)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    task = F.xxhash64("table", "key", F.least("block", "other"), F.greatest("block", "other"))
    members = members.select(task.alias("task"), F.col("table").cast("long").alias("table"), "node", "copies", "vector", "keys", F.col("block").cast("long").alias("block"))
    return members.repartition("task").sortWithinPartitions("task")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one task after the other; those of a single vector are left out."""
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        tasks = batch["task"].to_numpy()
        cuts = np.flatnonzero(np.r_[True, tasks[1:] != tasks[:-1], True]) if len(tasks) else []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[0]["task"][0].as_py() != tasks[a]:
                if sum(x.num_rows for x in held) > 1:
                    yield joined()
                held = []
            held.append(batch.slice(a, b - a))
    if sum(x.num_rows for x in held) > 1:
        yield joined()


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's near duplicates counted, its class, and whether it is the one to keep."""
    workspace = Workspace(spark)
    found = similar_vectors(read_table(spark, tables_dir, "embeddings"), workspace)
    return workspace.finish(found.withColumn("kept", F.col("vec_id") == F.col("component_id")))
