"""Text quality by a factorisation machine over hashed words, structure statistics and length.

The machine scores a text by weights of its features and by products of low-rank factors for each
pair of them. The sum over pairs is half the square of the sum less the sum of squares, so it takes
time linear in the number of features. It is fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm.kneser_ney import held_out
from billsift.llm.words import BLANKS, Texts, byte_class, text_slices, words_of
from billsift.sources.tables import read_table

WORD_BITS = 16
#: Steps that a statistic is divided into; each step is a feature of its own.
LEVELS = 24
RANK = 6
#: Labelled texts that are fitted at most.
SAMPLE_ROWS = 12_000
PASSES = 12
THRESHOLD = 0.3

_UPPER, _DIGITS = byte_class((65, 90)), byte_class((48, 57))
_MARKS = byte_class((33, 47), (58, 64), (91, 96), (123, 126))
_STOPS = byte_class((44, 44), (46, 46))


def _statistics(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: statistics from 0 to 1; then the text and hash bucket of each distinct word."""
    words = words_of(texts, BLANKS)
    size = np.maximum(np.diff(texts.bounds), 1)
    n = np.maximum(words.counts, 1)

    def share(table: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(table[texts.data])][texts.bounds]) / size

    owner = np.repeat(np.arange(len(texts)), words.counts)
    again = np.zeros(len(owner), np.int64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    keys = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (words.hashes >> np.uint64(32)))
    text = (keys >> np.uint64(32)).astype(np.int64)
    bucket = (keys & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
    distinct = np.bincount(text, minlength=len(texts))
    stops = share(_STOPS)
    columns = [
        share(_UPPER), share(_DIGITS), (share(_MARKS) - stops) * 4, stops * 8,
        np.diff(np.r_[0, np.cumsum(again)][words.firsts]) / n, distinct / n, size / n / 20,
        np.log2(size) / 20, np.log2(n) / 20,
    ]
    return np.clip(np.array(columns).T, 0, 1), text, bucket


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, joined, and where each text's begin.

    Every text has at least its statistics; words share a value that does not grow with their number.
    """
    stats, text, bucket = _statistics(texts)
    n, k = stats.shape
    steps = (1 << WORD_BITS) + np.arange(k) * LEVELS + np.minimum((stats * LEVELS).astype(np.int64), LEVELS - 1)
    distinct = np.bincount(text, minlength=n)
    index = np.concatenate([steps.ravel(), bucket])
    value = np.concatenate([np.ones(n * k), 1 / np.sqrt(np.maximum(distinct, 1))[text]])
    owner = np.concatenate([np.repeat(np.arange(n), k), text])
    order = np.argsort(owner, kind="stable")
    return index[order], value[order], np.r_[0, np.cumsum(distinct + k)]


N_FEATURES = (1 << WORD_BITS) + 16 * LEVELS


@dataclass
class FactorisationMachine:
    """A bias, a weight for each feature, and its factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, index: np.ndarray, value: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row of features, and its sums of factors."""
        own = self.factors[index] * value[:, None]
        sums = np.add.reduceat(own, firsts, axis=0)
        squares = np.add.reduceat((own * own).sum(1), firsts)
        linear = np.add.reduceat(self.weights[index] * value, firsts)
        return self.bias + linear + 0.5 * ((sums * sums).sum(1) - squares), sums


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 1) -> FactorisationMachine:
    """Fits by AdaGrad on the logistic loss, ``PASSES`` times over rows of feature numbers and values."""
    pick = np.random.default_rng(seed)
    machine = FactorisationMachine(0.0, np.zeros(N_FEATURES), pick.normal(0, 0.05, (N_FEATURES, RANK)))
    steps = np.full(N_FEATURES, 1e-6), np.full((N_FEATURES, RANK), 1e-6)
    for _ in range(PASSES if len(rows) else 0):
        order = pick.permutation(len(rows))
        for some in np.array_split(order, max(1, len(rows) // 100)):
            index = np.concatenate([rows[k][0] for k in some])
            value = np.concatenate([rows[k][1] for k in some])
            sizes = np.array([len(rows[k][0]) for k in some])
            margin, sums = machine.margins(index, value, np.cumsum(sizes) - sizes)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some]) / len(some)
            each = np.repeat(error, sizes) * value
            machine.bias -= 0.5 * error.sum()
            known, back = np.unique(index, return_inverse=True)
            down = np.bincount(back, each, len(known)) + 1e-6 * machine.weights[known]
            steps[0][known] += down**2
            machine.weights[known] -= 0.1 * down / np.sqrt(steps[0][known])
            slope = each[:, None] * (np.repeat(sums, sizes, axis=0) - machine.factors[index] * value[:, None])
            down = np.array([np.bincount(back, column, len(known)) for column in slope.T]).T + 1e-5 * machine.factors[known]
            steps[1][known] += down**2
            machine.factors[known] -= 0.03 * down / np.sqrt(steps[1][known])
    return machine


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fits on labelled documents, at most ``sample_rows`` of them, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text`` (null is empty), ``labels`` has ``doc_id`` and ``label``;
    labels other than 0 and 1 are passed over.
    """
    chosen = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("long").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))  # two numbers a row
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("text", "label")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                index, value, firsts = features(texts)
                offsets = pa.array(firsts.astype(np.int32))
                columns = [pa.array(index.astype(np.int32)), pa.array(value.astype(np.float32))]
                yield pa.record_batch(
                    [batch.column(1).slice(texts.first_row, len(texts)), *(pa.ListArray.from_arrays(offsets, x) for x in columns)],
                    ["label", "index", "value"],
                )

    found = sample.mapInArrow(collect, "label long, index array<int>, value array<float>").toArrow()
    pairs = [(i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(found["index"], found["value"], strict=True)]
    return fit(pairs, found["label"].to_numpy())


def with_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for each row of ``doc_id`` and ``text``; null is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # N_FEATURES times RANK + 1 numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                index, value, firsts = features(texts)
                margin, _ = shared.value.margins(index, value, firsts[:-1])
                score = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
                yield pa.record_batch([batch.column(0).slice(texts.first_row, len(texts)), pa.array(score)], ["doc_id", "score"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, score double")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    labels = labels.where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    scored = with_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
