"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Every row's angles to a few reference directions are stored. By the triangle inequality, the angle
between an anchor and a row lies between the difference and the sum of their angles to any one
reference, so the row's score lies between the cosines of the two, times both lengths. Rows lie in
shared storage in blocks around one reference each, in the order of their angle to it: those whose
interval overlaps the scores that an anchor looks for form a window, found by binary search. Only
windows are multiplied, as whole numbers. Angles are widened by ``SLACK``, far more than rounding can
shift them, so no row is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm.shared import KeyStore, Workspace, save_arrays
from billsift.llm.vectors import finite, matrix, width_of
from billsift.sources.tables import read_table

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
REFERENCES = 16
#: Rows among which the reference directions are chosen. The choice changes the time taken, not the result.
SAMPLE_ROWS = 2048
VECTOR_BLOCK, ANCHOR_BLOCK = 8192, 64
SLACK = 1e-6
_LOWEST = np.iinfo(np.int64).min


def whole_labelled(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: components times ``scale``, rounded down; rows that lack any of them go."""
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    usable = vectors.where("vec_id is not null and label is not null").where(finite("embedding"))
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"))


def reference_directions(vectors: DataFrame, width: int, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors in the densest parts of a bounded sample, as rows; at least one."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    sample = matrix(rows["vector"].combine_chunks(), width).astype(float)
    sample = sample[np.abs(sample).sum(1) > 0]
    if not len(sample):
        return np.eye(1, width)
    sample /= np.sqrt((sample**2).sum(1))[:, None]
    near = sample @ sample.T >= 0.8
    left, chosen = np.ones(len(sample), bool), []
    while len(chosen) < count and left.any():
        chosen.append(int(np.argmax(near[:, left].sum(1) * left)))
        left &= ~near[chosen[-1]]
        left[chosen[-1]] = False
    return sample[chosen]


def _angles(rows: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's length, and its angle to every reference; a row of zeros is at right angles to all."""
    rows = rows.astype(float)
    lengths = np.sqrt((rows**2).sum(1))
    return lengths, np.arccos(np.clip(rows @ references.T / np.maximum(lengths, 1e-300)[:, None], -1, 1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, in floating point where every sum is sure to be exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if most < 2**53 else a @ b.T


class Block(NamedTuple):
    """What is known of a stored block: its reference, lengths, and angles to all references."""

    number: int
    home: int
    shortest: float
    longest: float
    least: np.ndarray
    most: np.ndarray


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    angles: np.ndarray


def _angle_of(score: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The angle at which two vectors, with this product of lengths, have the score."""
    return np.arccos(np.clip(score / np.maximum(lengths, 1e-300), -1, 1))


def _windows(anchors: Anchors, block: Block, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and reference, the angles of rows that may score from ``low`` to ``high``; none if empty."""
    short, long = anchors.lengths * block.shortest, anchors.lengths * block.longest
    widest = _angle_of(low, np.where(low > 0, long, short))[:, None] + SLACK
    closest = _angle_of(high, np.where(high > 0, short, long))[:, None] - SLACK
    first = np.maximum(anchors.angles - widest, closest - anchors.angles)
    last = np.minimum(anchors.angles + widest, 2 * np.pi - closest - anchors.angles)
    return first, last


class Best:
    """For each anchor the highest scores between two bounds, ties to the smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high, self.most = low.copy(), high, most
        self.anchor, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, live: np.ndarray, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        """Scores of the ``live`` anchors with some rows; ``allowed`` says which pairs count."""
        fits = allowed & (scores >= self.low[live][:, None]) & (scores <= self.high[live][:, None])
        if len(ids) > self.most:
            last = np.partition(np.where(fits, scores, _LOWEST), -self.most, axis=1)[:, -self.most]
            fits &= scores >= last[:, None]
        own, at = np.nonzero(fits)
        if not len(own):
            return
        anchor = np.r_[self.anchor, live[own]]
        ids, scores = np.r_[self.ids, ids[at]], np.r_[self.scores, scores[own, at]]
        order = np.lexsort((ids, -scores, anchor))
        anchor, ids, scores = anchor[order], ids[order], scores[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        self.anchor, self.ids, self.scores = (x[rank < self.most] for x in (anchor, ids, scores))
        full = rank == self.most - 1
        self.low[anchor[full]] = scores[full]

    @property
    def ranks(self) -> np.ndarray:
        return np.arange(len(self.anchor)) - np.searchsorted(self.anchor, self.anchor)


def _walk(anchors: Anchors, blocks: list[Block], store: KeyStore, wanted: list[Best], same_label: bool) -> None:
    """Offers to ``wanted`` every row of the same label, or of others, whose score may lie within its bounds."""
    for block in blocks:
        low = np.min([best.low for best in wanted], axis=0).astype(float)
        high = np.max([best.high for best in wanted], axis=0).astype(float)
        first, last = _windows(anchors, block, low, high)
        live = np.flatnonzero((low <= high) & ((first <= block.most) & (last >= block.least) & (first <= last)).all(1))
        if not len(live):
            continue
        angles = store.array(block.number, 3, np.float64)
        starts = np.searchsorted(angles, first[live, block.home])
        ends = np.searchsorted(angles, last[live, block.home], "right")
        live, starts, ends = live[starts < ends], starts[starts < ends], ends[starts < ends]
        if not len(live):
            continue
        part = slice(starts.min(), ends.max())
        ids, labels = store.array(block.number, 0).view(np.int64)[part], store.array(block.number, 1, np.int64)[part]
        others = store.array(block.number, 2, np.int64).reshape(-1, anchors.rows.shape[1])[part]
        scores = products(anchors.rows[live], others)
        allowed = (labels == anchors.labels[live][:, None]) == same_label
        allowed &= ids != anchors.ids[live][:, None]
        for best in wanted:
            best.add(live, ids, scores, allowed)


def _mined(anchors: Anchors, blocks: list[Block], store: KeyStore, positives: int, negatives: int, percents: tuple[int, int]) -> list[np.ndarray]:
    n = len(anchors.ids)
    best = Best(np.full(n, _LOWEST), np.full(n, np.iinfo(np.int64).max), positives)
    _walk(anchors, blocks, store, [best], True)
    found, wanted = [], []
    for rank in range(positives):
        own = best.ranks == rank
        low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, _LOWEST)
        positive, score = np.zeros(n, np.int64), np.zeros(n, np.int64)
        positive[best.anchor[own]], score[best.anchor[own]] = best.ids[own], best.scores[own]
        low[best.anchor[own]] = -(-percents[0] * best.scores[own] // 100)
        high[best.anchor[own]] = percents[1] * best.scores[own] // 100
        wanted.append(Best(low, high, negatives))
        found.append((positive, score))
    _walk(anchors, blocks, store, wanted, False)
    columns = [
        (anchors.ids[w.anchor], positive[w.anchor], w.ranks + 1, w.ids, score[w.anchor], w.scores)
        for w, (positive, score) in zip(wanted, found, strict=True)
    ]
    return [np.concatenate(c) for c in zip(*columns, strict=True)]


SETTLED = "vec_id long, label long, vector array<long>, anchor boolean, home int, angle double"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, workspace: Workspace, positives: int = POSITIVES, negatives: int = NEGATIVES,
    percents: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT),
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within bounds.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers; shorter ones count as filled up
    with zeros). A score is the inner product with the anchor; ties go to the smaller id. The positives
    are the anchor's ``positives`` best rows of its label. Negatives score from the first to the second
    of ``percents`` of the positive's score, so a positive below zero has none. Rows that share a
    ``vec_id`` each count, but never as each other's partner. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    width = width_of(vectors, "vector")
    references = reference_directions(vectors, width)
    folder, parts = workspace.path("blocks"), max(1, vectors.rdd.getNumPartitions())

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, angles = _angles(matrix(batch["vector"], width), references)
            home = angles.argmin(1)
            columns = [pa.array(home.astype(np.int32)), pa.array(angles[np.arange(len(home)), home])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "home", "angle"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 20
        for batch in batches:
            home = batch["home"].to_numpy()
            changes = np.flatnonzero(np.r_[True, home[1:] != home[:-1], True]) if len(home) else []
            for start, end in zip(changes[:-1], changes[1:], strict=True):
                for a in range(start, end, VECTOR_BLOCK):
                    own = batch.slice(a, min(end - a, VECTOR_BLOCK))
                    rows = matrix(own["vector"], width)
                    lengths, angles = _angles(rows, references)
                    ids, order = own["vec_id"].to_numpy(), np.argsort(angles[:, home[a]], kind="stable")
                    arrays = ids[order].view(np.uint64), own["label"].to_numpy()[order], rows[order], angles[order, home[a]]
                    save_arrays(folder, number, arrays)
                    summary = [[number], [int(home[a])], [lengths.min()], [lengths.max()], [angles.min(0)], [angles.max(0)]]
                    yield pa.record_batch(summary, list(Block._fields))
                    number += 1

    settled = workspace.table(vectors.select("vec_id", "label", "vector", is_anchor.alias("anchor")).mapInArrow(settle, SETTLED), "settled")
    dealt = settled.repartitionByRange(parts, "home", "angle", "vec_id").sortWithinPartitions("home", "angle", "vec_id")
    written = dealt.mapInArrow(write, "number long, home long, shortest double, longest double, least array<double>, most array<double>")
    blocks = [Block(*r[:4], np.array(r.least), np.array(r.most)) for r in sorted(written.collect())]  # a row for each block
    store, between = KeyStore(folder, 1, []), -(references @ references.T)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ANCHOR_BLOCK):
                own = batch.slice(start, ANCHOR_BLOCK)
                rows, home = matrix(own["vector"], width), own["home"][0].as_py()
                anchors = Anchors(own["vec_id"].to_numpy(), own["label"].to_numpy(), rows, *_angles(rows, references))
                nearest = sorted(blocks, key=lambda block: between[home, block.home])
                found = _mined(anchors, nearest, store, positives, negatives, percents)
                found[2] = found[2].astype(np.int32)
                yield pa.record_batch([pa.array(c) for c in found], [x.split()[0] for x in MINED.split(", ")])

    anchors = settled.where("anchor")
    tasks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    return anchors.repartitionByRange(tasks, "home", "vec_id").mapInArrow(mine, MINED)


def hard_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh counts under the next label, as a wrongly labelled one would."""
    workspace = Workspace(spark)
    vectors = whole_labelled(read_table(spark, tables_dir, "embeddings"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = workspace.table(vectors.withColumn("label", label), "whole")
    return workspace.finish(hard_negatives(vectors, F.col("vec_id") % 100 == 0, workspace))
