"""Finding benchmark passages in documents by a prefix-filtered join on their rarest words.

Each benchmark item is a set of windows of ``WINDOW`` consecutive words. A window lies in a document
only if all its words do, so one necessary word is enough to look for it: the one that is rarest in
the documents. Where that word stands, its place in the window bounds where the window begins and
ends, and the whole window is compared. The index lies in shared storage and may grow with the
benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm.shared import (
    PACKED_SCHEMA,
    KeyStore,
    Workspace,
    combined,
    merge_ranges,
    packed_rows,
    range_bits,
    save_arrays,
)
from billsift.llm.words import NOT_ALPHANUMERIC, text_slices, words_of
from billsift.sources.tables import read_table

WINDOW = 13
#: A document is contaminated if at least one word in so many lies in a benchmark window.
SHARE = 20
SIEVE_BITS = 22


class _Sieve:
    """Tells most words that are not in a store from those that may be, without a search."""

    def __init__(self, store: KeyStore):
        self.store, self.table = store, None

    def __getstate__(self) -> dict:
        return {"store": self.store, "table": None}

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the words that may be stored."""
        shift = np.uint64(64 - SIEVE_BITS)
        if self.table is None:
            self.table = np.zeros(1 << SIEVE_BITS, bool)
            for number in self.store.ranges:
                self.table[self.store.array(number, 0) >> shift] = True
        return np.flatnonzero(self.table[hashes >> shift])


def _windows(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All windows of a batch of items: item id, length, and word hashes (0 past the end of a short item)."""
    ids = batch.column(0).to_numpy()
    for texts in text_slices(batch.column(1)):
        words = words_of(texts, NOT_ALPHANUMERIC)
        counts = words.counts
        n = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        item = np.repeat(np.arange(len(texts)), n)
        start = words.firsts[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
        length = np.minimum(counts[item], window)
        at = start[:, None] + np.arange(window)
        hashes = np.where(np.arange(window) < length[:, None], words.hashes[np.minimum(at, len(words.hashes) - 1)] if len(words.hashes) else np.uint64(0), np.uint64(0))
        yield ids[texts.first_row + item], length, hashes


def _rarity(docs: DataFrame, items: DataFrame, workspace: Workspace) -> KeyStore:
    """How often each word of the benchmark occurs in the documents."""
    bits = range_bits(items)

    def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                keys = np.unique(words_of(texts, NOT_ALPHANUMERIC).hashes)
                yield packed_rows(keys, np.zeros(len(keys), np.int64), bits)

    def add(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        return combined(keys, counts, np.add)

    words = items.mapInArrow(item_words, PACKED_SCHEMA)
    ranges = [r for r, _ in merge_ranges(words, workspace.path("vocabulary"), np.int64, add)]
    known = _Sieve(KeyStore(workspace.path("vocabulary"), bits, ranges))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                hashes = words_of(texts, NOT_ALPHANUMERIC).hashes
                keys, counts = combined(hashes[known.passing(hashes)], None, np.add)
                own = known.store.find(keys)[0]
                total = combined(np.r_[total[0], keys[own]], np.r_[total[1], counts[own]], np.add)
        yield packed_rows(*total, bits)

    counted = docs.select("text").mapInArrow(count, PACKED_SCHEMA)
    ranges = [r for r, _ in merge_ranges(counted, workspace.path("rarity"), np.int64, add)]
    return KeyStore(workspace.path("rarity"), bits, ranges, (np.int64,))


class WindowIndex:
    """Windows by their rarest word: its place, the window's length and words, and the item."""

    def __init__(self, folder: str, bits: int, ranges: list[int], window: int):
        self.rarest = _Sieve(KeyStore(folder, bits, ranges, (np.int64, np.int64)))
        self.window = window

    def occurrences(self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Windows in some texts: start, length and item; ``first`` and ``last`` bound each word's text."""
        at = self.rarest.passing(hashes)
        store = self.rarest.store
        found, (begin, size) = store.find_any(hashes[at])
        at, begin, size = at[found], begin[found], size[found]
        ranges = (hashes[at] >> np.uint64(64 - store.bits)).astype(np.int64)
        out = [np.zeros((3, 0), np.int64)]
        for number in np.unique(ranges).tolist():
            own = ranges == number
            n = size[own]
            word = np.repeat(at[own], n)
            entry = np.repeat(begin[own] - np.cumsum(n) + n, n) + np.arange(len(word))
            place, length, item = (store.array(number, k, np.int64)[entry] for k in (3, 4, 5))
            start = word - place
            fits = (start >= first[word]) & (start + length <= last[word])
            start, length, item, entry = start[fits], length[fits], item[fits], entry[fits]
            wanted = store.array(number, 6, np.uint64).reshape(-1, self.window)
            for k in range(self.window):
                same = (length <= k) | (hashes[np.minimum(start + k, len(hashes) - 1)] == wanted[entry, k])
                start, length, item, entry = start[same], length[same], item[same], entry[same]
            out.append(np.array([start, length, item]))
        return tuple(np.concatenate(out, axis=1))


def _index(docs: DataFrame, items: DataFrame, workspace: Workspace, window: int) -> WindowIndex:
    rarity = _rarity(docs, items, workspace)
    folder, bits = workspace.path("windows"), rarity.bits

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, length, hashes in _windows(batch, window):
                counts = rarity.find_any(hashes.ravel())[1][0].reshape(hashes.shape)
                counts[np.arange(window) >= length[:, None]] = np.iinfo(np.int64).max
                place = counts.argmin(1)
                rarest = hashes[np.arange(len(place)), place]
                yield pa.record_batch(
                    [
                        pa.array((rarest >> np.uint64(64 - bits)).astype(np.int32)),
                        pa.array(rarest.view(np.int64)),
                        pa.array(place.astype(np.int64)),
                        pa.array(length.astype(np.int64)),
                        pa.array(item),
                        pa.array([row.tobytes() for row in hashes], pa.binary()),
                    ],
                    ["range", "rarest", "place", "length", "item", "words"],
                )

    def write(_key: tuple, table: pa.Table) -> pa.Table:
        rarest = table["rarest"].to_numpy().view(np.uint64)
        order = np.argsort(rarest, kind="stable")
        keys, first, size = np.unique(rarest[order], return_index=True, return_counts=True)
        words = np.frombuffer(b"".join(x.as_py() for x in table["words"]), np.uint64).reshape(-1, window)
        flat = [table[name].to_numpy()[order] for name in ("place", "length", "item")]
        number = table["range"][0].as_py()
        save_arrays(folder, number, (keys, first.astype(np.int64), size.astype(np.int64), *flat, words[order]))
        return pa.table({"range": pa.array([number], pa.int32())})

    rows = items.mapInArrow(entries, "range int, rarest long, place long, length long, item long, words binary").distinct()
    ranges = rows.groupBy("range").applyInArrow(write, "range int").collect()
    return WindowIndex(folder, bits, sorted(r["range"] for r in ranges), window)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, workspace: Workspace, window: int = WINDOW) -> DataFrame:
    """How much of each document lies in windows of ``window`` words that a benchmark item has too.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has an integer ``item_id`` and ``text``;
    other columns are ignored, and so are items without an id. Words are runs of digits, letters and
    all characters beyond ASCII; A-Z count as lower case. An item of fewer words is one window; one
    without words has none. Returns ``doc_id``, ``n_words``, ``n_hit`` (words in any occurrence of a
    window) and ``items`` (ids of the items found, each once). A null text has no words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    index = _index(docs, items.where("item_id is not null"), workspace, window)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = words_of(texts, NOT_ALPHANUMERIC)
                counts = words.counts
                first, last = (np.repeat(x, counts) for x in (words.firsts[:-1], words.firsts[1:]))
                start, length, item = index.occurrences(words.hashes, first, last)
                steps = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(steps, start, 1)
                np.add.at(steps, start + length, -1)
                hit = np.r_[0, np.cumsum(np.cumsum(steps[:-1]) > 0)]
                text = np.searchsorted(words.firsts, start, "right") - 1
                found = np.unique(np.array([text, item]), axis=1)
                offsets = np.searchsorted(found[0], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array(counts),
                        pa.array(np.diff(hit[words.firsts])),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[1].copy())),
                    ],
                    ["doc_id", "n_words", "n_hit", "items"],
                )

    return docs.mapInArrow(hits, "doc_id long, n_words long, n_hit long, items array<long>")


def contaminated() -> F.Column:
    """Whether benchmark windows make up enough of a document to drop it."""
    return (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark, and whether it is contaminated."""
    workspace = Workspace(spark)
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = benchmark_hits(docs, benchmark, workspace)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return workspace.finish(
        found.select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(names.cast("binary"), 256).alias("items_sha256"),
            contaminated().alias("contaminated"),
        )
    )
