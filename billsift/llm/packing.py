"""Packing tokenised documents into as few training sequences as possible.

Which lengths share a sequence is decided on the histogram of lengths alone, so its cost does not
grow with the corpus. It is the configuration problem of bin packing: choose how often to use each
combination of lengths so that all pieces are covered. Prices of lengths are multiplicative weights, and a
knapsack over the sequence length finds the most valuable combination with every length at once. First the
prices move until they prove how many sequences are needed at least. Then, from prices by length,
combinations worth a whole sequence are taken, a part at a time and in whole numbers; lengths that lag
behind become dearer, and what is left goes where it fits best. Each piece finds its place from its number
among the pieces of its length, without a shuffle of texts or ids.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billsift.llm.shared import Workspace
from billsift.llm.tokens import byte_token_ids
from billsift.sources.tables import read_table

SEQUENCE = 1024
END_ID = 2
SPECIAL = "<|endoftext|>"
#: How fast prices move while the bound rises, and rounds without a rise after which they are settled.
PRICE_RATE, PATIENCE = 0.5, 40
#: How fast prices follow the pieces left while combinations are taken, and how often they do at most.
RATE, PASSES = 0.05, 25
#: Ways of rounding, of which the best is kept: how much less than a whole sequence a combination may be worth, what
#: is taken off the price of every piece, so that short ones stay for the end, and the part of the pieces left that a
#: combination takes at a time.
ROUNDINGS = ((0.002, 0.0, 0.2), (0.01, 0.0, 0.2), (0.002, 0.01, 0.9))


def token_ids(text: str | None, folder: str) -> bytes:
    """The text's token ids, then ``END_ID``, as little-endian 32-bit numbers."""
    return array("I", [*byte_token_ids(text or "", folder, SPECIAL), END_ID]).tobytes()


def _fillings(prices: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """For each room what its most valuable filling is worth, and the length it takes next; 0 leaves one place free."""
    size = len(prices) - 1
    worth, choice, own = np.zeros(size + 1), [0] * (size + 1), prices[lengths]
    for room in range(int(lengths[0]), size + 1):
        usable = int(np.searchsorted(lengths, room, "right"))
        values = own[:usable] + worth[room - lengths[:usable]]
        k = int(values.argmax())
        worth[room] = worth[room - 1]
        if values[k] > worth[room] + 1e-12:
            worth[room], choice[room] = values[k], int(lengths[k])
    return worth, choice


def fewest_sequences(histogram: np.ndarray) -> float:
    """A number of sequences that no packing can go below, proved by prices.

    No sequence holds pieces worth more than 1, so all pieces' worth is such a number. Lengths that no
    combination worth a whole sequence holds become dearer until that no longer raises it.
    """
    size, lengths = len(histogram) - 1, np.flatnonzero(histogram)
    prices = np.arange(size + 1) / size
    best, waited = 0.0, 0
    while len(lengths) and waited < PATIENCE:
        worth, _ = _fillings(prices, lengths)
        prices, worth = prices / worth[size], worth / worth[size]
        bound = float(histogram @ prices)
        waited = 0 if bound > best * 1.0001 else waited + 1
        best = max(best, bound)
        prices[lengths] *= np.exp(PRICE_RATE * (1 - prices[lengths] - worth[size - lengths]))
    return best


def _best_fit(left: list[int]) -> list[tuple[list[int], int]]:
    """Packs what is left, longest first, each into the fullest sequence with room; equal ones go together."""
    size = len(left) - 1
    by_room: list[list[tuple[list[int], int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        n, room = left[length], length
        while n and room <= size:
            if not by_room[room]:
                room += 1
                continue
            used, copies = by_room[room].pop()
            some = min(n, copies)
            by_room[room - length].append(([*used, length], some))
            if copies > some:
                by_room[room].append((used, copies - some))
            n, room = n - some, length
        most = size // length
        for times, copies in ((most, n // most), (n % most, 1)):
            if times and copies:
                by_room[size - times * length].append(([length] * times, copies))
    return [group for groups in by_room for group in groups]


def combinations(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each is used; together they hold every piece once.

    ``histogram[n]`` is the number of pieces of length ``n``; its last index is the room of a sequence.
    Never more sequences than placing each piece where it fits best, longest first, would need.
    """
    enough = fewest_sequences(histogram) + 1 - 1e-6
    best = _best_fit(histogram.tolist())
    for rounding in ROUNDINGS:
        if _sequences(best) < enough:
            break
        best = min(best, _rounded(histogram, *rounding), key=_sequences)
    return best


def _sequences(plan: list[tuple[list[int], int]]) -> int:
    return sum(copies for _, copies in plan)


def _rounded(histogram: np.ndarray, slack: float, off: float, part: float, rate: float = RATE) -> list[tuple[list[int], int]]:
    """Takes combinations that the prices call worth a whole sequence, then places the rest where it fits best."""
    size, left, plan = len(histogram) - 1, histogram.tolist(), []
    prices = np.arange(size + 1) / size
    for _ in range(PASSES):
        if not any(left):
            break
        lengths = np.flatnonzero(left)
        own = np.maximum(prices - off, 1e-9)
        worth, choice = _fillings(own, lengths)
        whole = own[lengths] + worth[size - lengths] >= (1 - slack) * worth[size]
        for seed in lengths[whole][::-1].tolist():
            if not left[seed]:
                continue
            used, room = [seed], size - seed
            while room:
                used += [choice[room]] if choice[room] else []
                room -= choice[room] or 1
            times = Counter(used)
            copies = min(left[length] // n for length, n in times.items())
            if copies:
                copies = max(1, int(copies * part))
                for length, n in times.items():
                    left[length] -= copies * n
                plan.append((used, copies))
        lag = np.array(left) / np.maximum(histogram, 1)
        prices = prices * np.exp(rate * (lag - np.average(lag, weights=histogram * np.arange(size + 1))))
    return plan + _best_fit(left)


class Places:
    """Where the pieces of each length go, by their number among the pieces of that length."""

    def __init__(self, plan: list[tuple[list[int], int]]):
        rows: dict[int, list[tuple[int, int, int, int]]] = {}
        sequence = 0
        for used, copies in plan:
            offset = 0
            for length in sorted(set(used), reverse=True):
                times = used.count(length)
                rows.setdefault(length, []).append((times * copies, times, sequence, offset))
                offset += times * length
            sequence += copies
        self.n_sequences = sequence
        self.by_length = {}
        for length, own in rows.items():
            table = np.array(own, np.int64).T
            self.by_length[length] = np.cumsum(table[0]) - table[0], *table[1:]

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths).tolist():
            own = lengths == length
            first, times, base, start = self.by_length[length]
            k = np.searchsorted(first, numbers[own], "right") - 1
            within = numbers[own] - first[k]
            sequence[own] = base[k] + within // times[k]
            offset[own] = start[k] + within % times[k] * length
        return sequence, offset


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"


def pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE) -> DataFrame:
    """Each document's tokens, cut into pieces of ``size`` if there are more; only the first piece may be shorter.

    ``part`` and ``number`` count the pieces of a length within a partition.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(text.as_py(), tokenizer_dir)
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % size + 1, n, size), n]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    length = end - start
                    rows.append((key, piece, start, length, zlib.crc32(ids[4 * start : 4 * end]), part, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in PIECES.split(", ")])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, PIECES)


def packed(docs: DataFrame, workspace: Workspace, tokenizer_dir: str, size: int = SEQUENCE) -> DataFrame:
    """Every document's pieces, each with its ``sequence_id`` and ``offset`` there; sequences have no gaps.

    Takes ``doc_id`` and ``text``; other columns are ignored; a null text is empty, and an empty one
    has the end token alone. Returns also ``piece``, ``start``, ``length`` and ``ids_crc32`` of the
    token ids as little-endian 32-bit numbers.
    """
    found = workspace.table(pieces(docs, tokenizer_dir, size), "pieces")
    counts = workspace.table(found.groupBy("part", "length").agg(F.count("*").alias("n")), "counts")
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # a row for each length up to size
        histogram[length] = n
    places = docs.sparkSession.sparkContext.broadcast(Places(combinations(histogram)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbered = found.join(counts.select("part", "length", before.alias("before")), ["part", "length"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:5], "sequence_id", "offset"]
            )

    return numbered.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with the vocabulary in ``TOKENIZER_DIR``."""
    workspace = Workspace(spark)
    return workspace.finish(packed(read_table(spark, tables_dir, "documents"), workspace, os.environ["TOKENIZER_DIR"]))
