"""Near-duplicate sets of word shingles by circulant MinHash, banding and exact Jaccard similarity.

Two permutations give all signature coordinates: one spreads the shingles over a circle, the other,
shifted by k places, orders them for coordinate k. Sets that agree on all rows of a band are
compared by their full shingle sets, which lie in shared storage; nothing but ids is shuffled.

With 32 bands of 4 rows, a pair of similarity 0.75 is missed with probability 5e-6, and closer pairs
more rarely. Sets are known by a 64-bit digest of all their shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm.components import components
from billsift.llm.shared import (
    PACKED_SCHEMA,
    KeyStore,
    Workspace,
    combined,
    gathered,
    merge_ranges,
    packed_rows,
    range_bits,
    save_arrays,
)
from billsift.llm.words import BLANKS, SMALL_SLICE_BYTES, mixed, ngrams_by_text, text_slices, words_of
from billsift.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, ROWS = 32, 4
CIRCLE = 1 << 20
#: Members of a bucket that one task compares at a time; larger buckets are dealt as pairs of blocks.
BLOCK = 4096
#: Places of the sketch that spares most exact comparisons, and how far its estimate may be off.
PLACES, TOLERANCE = 512, 0.09

_order = np.random.default_rng(77).permutation(CIRCLE).astype(np.uint32)
_shifted = np.lib.stride_tricks.sliding_window_view(np.r_[_order, _order[: BANDS * ROWS]], BANDS * ROWS)


def distinct_sets(shingles: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each of ``n`` owners, joined, and where each owner's begin."""
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.searchsorted(owners[new], np.arange(n + 1))


def set_digests(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each sorted set, as a signed number; 0 for an empty one."""
    full = np.flatnonzero(np.diff(cuts))
    out = np.zeros(len(cuts) - 1, np.uint64)
    if len(full):
        place = (np.arange(len(shingles)) - np.repeat(cuts[:-1], np.diff(cuts))).astype(np.uint64)
        out[full] = mixed(np.add.reduceat(mixed(shingles + place * np.uint64(0xA0761D6478BD642F)), cuts[full]))
    return out.view(np.int64)


def band_keys(shingles: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """A key for each band of one set's circulant signature."""
    shifted = _shifted[:, : bands * rows]
    places = (mixed(shingles) >> np.uint64(44)).astype(np.int64)
    least = shifted[places[0]].copy()
    for k in range(0, len(places), 256):
        np.minimum(least, shifted[places[k : k + 256]].min(axis=0), out=least)
    values = least.reshape(bands, rows).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
    return keys.view(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The least shingle of each of many equal ranges, as a byte; 0 where there is none."""
    out = np.zeros(PLACES, np.uint8)
    places = (shingles >> np.uint64(55)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    out[places[first]] = (shingles[first] >> np.uint64(20)).astype(np.uint8) | np.uint8(1)
    return out


class SetStore:
    """Full shingle sets in shared storage, read where they are compared."""

    def __init__(self, folder: str, bits: int, ranges: list[int]):
        self.index = KeyStore(folder, bits, ranges, (np.int64, np.int64))

    def get(self, ids: np.ndarray) -> list[np.ndarray]:
        """The set of each id."""
        keys = ids.view(np.uint64)
        _, (start, size) = self.index.find_any(keys)
        numbers = (keys >> np.uint64(64 - self.index.bits)).tolist()
        return [
            np.asarray(self.index.array(r, 3, np.uint64)[a : a + n])
            for r, a, n in zip(numbers, start.tolist(), size.tolist(), strict=True)
        ]


def store_sets(sets: DataFrame, folder: str, bits: int) -> SetStore:
    """Stores rows of ``set_id`` (a digest) and ``shingles`` (sorted, as bytes); repeated ids count once."""

    def write(_key: tuple, table: pa.Table) -> pa.Table:
        keys, first = np.unique(table["set_id"].to_numpy().view(np.uint64), return_index=True)
        data = [np.frombuffer(table["shingles"][int(i)].as_py(), np.uint64) for i in first]
        sizes = np.array([len(x) for x in data], np.int64)
        number = table["range"][0].as_py()
        save_arrays(folder, number, (keys, np.cumsum(sizes) - sizes, sizes, np.concatenate(data)))
        return pa.table({"range": pa.array([number], pa.int32())})

    # Found by Spark: with a second Python operator in the stage, each task would hold two workers.
    rows = sets.select("set_id", "shingles", F.shiftrightunsigned("set_id", 64 - bits).cast("int").alias("range"))
    ranges = rows.groupBy("range").applyInArrow(write, "range int").collect()
    return SetStore(folder, bits, sorted(r["range"] for r in ranges))


def store_ids(ids: DataFrame, folder: str) -> KeyStore:
    """The distinct values of a column of longs, to be looked up as ``mixed`` keys."""
    bits = range_bits(ids)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield packed_rows(np.unique(mixed(batch.column(0).to_numpy().view(np.uint64))), None, bits)

    def merge(keys: np.ndarray, _values: np.ndarray) -> tuple[np.ndarray, ...]:
        return (combined(keys, None, np.add)[0],)

    ranges = merge_ranges(ids.mapInArrow(send, PACKED_SCHEMA), folder, np.uint8, merge)
    return KeyStore(folder, bits, [r for r, _ in ranges])


def store_least_ids(found: DataFrame, folder: str, bits: int) -> KeyStore:
    """The number beside each set id (two columns of longs), to be looked up by set id."""

    def least(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        return combined(keys, ids, np.minimum)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(np.stack([column.to_numpy() for column in batch.columns], 1) for batch in batches):
            yield packed_rows(*least(rows[:, 0].copy().view(np.uint64), rows[:, 1].copy()), bits)

    ranges = merge_ranges(found.mapInArrow(send, PACKED_SCHEMA), folder, np.int64, least)
    return KeyStore(folder, bits, [number for number, _ in ranges], (np.int64,))


def holds(store: KeyStore, ids: np.ndarray) -> np.ndarray:
    return store.find_any(mixed(ids.view(np.uint64)))[0]


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``; texts are not shuffled to find them.

    The ids lie in shared storage for as long as the session's checkpoints do.
    """
    store = store_ids(dropped.where("doc_id is not null"), Workspace(docs.sparkSession).path("dropped"))
    place = docs.columns.index("doc_id")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(place)
            gone = holds(store, ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(False)
            yield batch.filter(pa.array(~gone))

    return docs.mapInArrow(keep, docs.schema)


def buckets(sets: DataFrame) -> DataFrame:
    """Sets that share a band: ``bucket``, ``set_id``, and how many there are in the bucket.

    ``sets`` has each ``set_id`` once, with its ``bands``. Of buckets with the same members one stays.
    """
    rows = sets.select("set_id", F.explode("bands").alias("bucket"))
    several = (
        rows.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("set_id").alias("least"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
        .where("n > 1")
        .groupBy("n", "least", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "n")
    )
    return rows.join(several, "bucket")


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= SIMILAR_PERCENT * (len(both) - shared)


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links of similar sets that connect whatever similar pairs connect.

    The set most like the others comes first, so a group of copies is settled by one comparison per
    member; pairs that are connected already are not compared again.
    """
    n = len(ids)
    group = np.arange(n)
    links = []
    if n == 2:
        return [(int(ids[0]), int(ids[1]))] if _similar(*sets) else []
    sketches = np.array([_sketch(x) for x in sets])
    sizes = np.array([len(x) for x in sets])
    usual = np.array([np.bincount(column, minlength=256).argmax() for column in sketches.T], np.uint8)
    for hub in np.argsort(-(sketches == usual).sum(1), kind="stable"):
        rest = np.flatnonzero(group != group[hub])
        if not len(rest):
            break
        near = 100 * np.minimum(sizes[rest], sizes[hub]) >= SIMILAR_PERCENT * np.maximum(sizes[rest], sizes[hub])
        rest = rest[near]
        used = (sketches[rest] != 0) | (sketches[hub] != 0)
        same = ((sketches[rest] == sketches[hub]) & used).sum(1)
        rest = rest[same >= (SIMILAR_PERCENT / 100 - TOLERANCE) * used.sum(1)]
        for other in rest:
            if group[other] != group[hub] and _similar(sets[hub], sets[other]):
                links.append((int(ids[hub]), int(ids[other])))
                group[group == group[other]] = group[hub]
    return links


def links(members: DataFrame, store: SetStore) -> DataFrame:
    """Similar sets among those that share a bucket: ``a``, ``b``; enough links to connect each class."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    others = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    dealt = members.select("set_id", "bucket", F.explode(others).alias("blocks")).select(
        F.xxhash64("bucket", "blocks.i", "blocks.j").alias("task"), "set_id"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_task, held_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            held_task = np.r_[held_task, batch.column(0).to_numpy()]
            held_ids = np.r_[held_ids, batch.column(1).to_numpy()]
            if len(held_task):
                last = np.searchsorted(held_task, held_task[-1])
                yield _compared(held_task[:last], held_ids[:last], store)
                held_task, held_ids = held_task[last:], held_ids[last:]
        yield _compared(held_task, held_ids, store)

    # A number of its own: the rows are few bytes, but each stands for a set to compare.
    tasks = 1 << store.index.bits
    return dealt.repartition(tasks, "task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long").distinct()


def _compared(tasks: np.ndarray, ids: np.ndarray, store: SetStore) -> pa.RecordBatch:
    cuts = np.flatnonzero(np.r_[True, tasks[1:] != tasks[:-1], True]) if len(tasks) else np.zeros(1, int)
    found = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b - a > 1:
            found += linked_pairs(ids[a:b], store.get(ids[a:b]))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.record_batch([pairs[:, 0].copy(), pairs[:, 1].copy()], ["a", "b"])


def similar_classes(
    sets: DataFrame, shingles_of: Callable[[DataFrame], DataFrame], workspace: Workspace
) -> DataFrame:
    """Classes of sets connected by similarity: ``node`` (a set id) and ``component``.

    ``sets`` has ``set_id`` and ``bands``, each set once. ``shingles_of`` takes a table of ``set_id``
    and returns the ``shingles`` of those sets.
    """
    members = workspace.table(buckets(sets), "members")
    store = store_sets(shingles_of(members.select("set_id").distinct()), workspace.path("sets"), range_bits(sets))
    return components(links(members, store), workspace)


PROFILE = "doc_id long, n_shingles long, set_id long, bands array<long>"


def document_sets(batches: Iterator[pa.RecordBatch], wanted: KeyStore | None = None) -> Iterator[pa.RecordBatch]:
    """Each document's set as a profile with bands; with ``wanted``, the full sets of those documents."""
    for batch in batches:
        if wanted is not None:
            batch = batch.filter(pa.array(holds(wanted, batch.column(0).fill_null(0).to_numpy())))
        for texts in text_slices(batch.column(1), SMALL_SLICE_BYTES):
            shingles, cuts = distinct_sets(*ngrams_by_text(words_of(texts, BLANKS), SHINGLE_WORDS), len(texts))
            digests = set_digests(shingles, cuts)
            full = np.diff(cuts) > 0
            ends = cuts.tolist()
            if wanted is not None:
                own = [shingles[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.record_batch([pa.array(digests), pa.array(own, pa.binary())], ["set_id", "shingles"])
                continue
            bands = [band_keys(shingles[a:b]) for a, b in zip(ends, ends[1:], strict=False) if a < b]
            offsets = np.r_[0, np.cumsum(full) * BANDS].astype(np.int32)
            values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.record_batch(
                [
                    batch.column(0).slice(texts.first_row, len(texts)),
                    pa.array(np.diff(cuts)),
                    pa.array(digests, mask=~full),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )


def near_duplicates(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Each document with the least id among all that chains of similar documents connect it to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``. Documents are similar if their sets of five-word shingles (A-Z in lower case)
    have a Jaccard similarity of 0.75 or more; a shorter text is one shingle. Documents without words
    or text are linked with nothing. A document without an id keeps a null component and is left out
    of the choice of least ids.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = workspace.table(docs.mapInArrow(document_sets, PROFILE), "profiles")
    sets = (
        profiles.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.count("*").alias("copies"))
        .where("first_id is not null")
    )
    sets = workspace.table(sets, "distinct")

    def shingles_of(wanted: DataFrame) -> DataFrame:
        firsts = store_ids(sets.join(wanted, "set_id", "left_semi").select("first_id"), workspace.path("wanted"))
        return docs.where("doc_id is not null").mapInArrow(
            lambda batches: document_sets(batches, firsts), "set_id long, shingles binary"
        )

    classes = similar_classes(sets.select("set_id", "bands"), shingles_of, workspace)
    owned = sets.select("set_id", "first_id").join(classes.withColumnRenamed("node", "set_id"), "set_id")
    least = owned.groupBy("component").agg(F.min("first_id").alias("least_id"))
    changed = owned.join(least, "component").select("set_id", "least_id")
    found = sets.select("set_id", "first_id", "copies").join(changed, "set_id", "left")
    found = found.where("copies > 1 or least_id is not null").select("set_id", F.coalesce("least_id", "first_id"))
    least_ids = store_least_ids(found, workspace.path("least"), range_bits(profiles))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, sets = batch.columns
            known, (least,) = least_ids.find_any(sets.fill_null(0).to_numpy().view(np.uint64))
            least = np.where(known & sets.is_valid().to_numpy(False), least, ids.fill_null(0).to_numpy())
            least = pa.array(least, mask=ids.is_null().to_numpy(False))
            yield pa.record_batch([ids, sizes, least], ["doc_id", "n_shingles", "component_id"])

    # Looked up where the documents are read: in a join, all copies of one text would meet in one task.
    profiles = profiles.select("doc_id", "n_shingles", "set_id")
    return profiles.mapInArrow(classify, "doc_id long, n_shingles long, component_id long")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates, and whether it is the one to keep."""
    workspace = Workspace(spark)
    found = near_duplicates(read_table(spark, tables_dir, "documents"), workspace)
    return workspace.finish(found.withColumn("kept", F.col("doc_id") == F.col("component_id")))
