"""Removing passages that an earlier document already holds, found with suffix arrays.

A passage counts from ``MATCH`` bytes on. Every string of that length has a minimiser: the smallest
hash among its grams, which depends on the string alone. Only strings whose minimiser occurs more
than once in the corpus can repeat, so only they enter the suffix arrays:

1. find exact copies of an earlier text: they go as a whole, and no later step needs them;
2. count minimisers over the other documents and keep the repeated ones;
3. per shard (some megabytes of such text), sort suffixes by Larsson-Sadakane refinement, take
   common prefixes by Kasai's rule, and keep each distinct string with its first document; sorted
   runs of all shards are merged by key;
4. read the documents again and look each candidate string up by binary search: it goes if an
   earlier document has it.

Texts are never shuffled, and a string in a million documents is one row for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm.shared import (
    PACKED_SCHEMA,
    KeyStore,
    Workspace,
    merge_ranges,
    packed_rows,
    range_bits,
    repeated_keys,
)
from billsift.llm.words import Texts, text_slices, window_hashes
from billsift.sources.tables import read_table

MATCH = 50
GRAM = 24
#: Bytes of candidate text in one suffix array.
SHARD_BYTES = 2 << 20
#: Distinct strings that a task gathers from its shards before it sends them.
SENT_STRINGS = 3_000_000
#: Parts of the key space, a power of two, that are sorted one after another before sending, to save memory.
PARTS = 8
#: The place of documents without an id: after all others.
LAST = np.iinfo(np.int64).max


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the strings that start there, by at least ``depth`` bytes.

    Groups of equal prefixes are refined by the rank of what follows them, and the length that is
    sorted doubles each time; sorted positions are left alone (Larsson and Sadakane). Strings that are
    still equal then stay in the order of the text.
    """
    n = len(text)
    keys = np.zeros(n + 8, np.uint64)
    keys[:n] = text
    for width in (1, 2, 4):
        keys[:-width] = (keys[:-width] << np.uint64(8 * width)) | keys[width:]
    order = np.argsort(keys[:n]).astype(np.int32)
    keys = keys[order]
    new = np.ones(n, bool)
    new[1:] = keys[1:] != keys[:-1]
    del keys
    slots_all = np.arange(n, dtype=np.uint32)
    rank = np.zeros(n + 1, np.uint32)
    rank[order] = np.maximum.accumulate(np.where(new, slots_all, np.uint32(0))) + np.uint32(1)
    sorted_to = 8
    while sorted_to < depth:
        alone = new.copy()
        alone[:-1] &= new[1:]
        slots = np.flatnonzero(~alone).astype(np.int32)
        if not len(slots):
            break
        at = order[slots]
        both = _paired(rank[at], rank[np.minimum(at + sorted_to, n)])
        by = np.argsort(both).astype(np.int32)
        at, both = at[by], both[by]
        order[slots] = at
        new[slots[1:]] |= both[1:] != both[:-1]
        rank[at] = np.maximum.accumulate(np.where(new, slots_all, np.uint32(0)))[slots] + np.uint32(1)
        sorted_to *= 2
    tied = ~new
    tied[:-1] |= ~new[1:]
    at = order[tied]
    order[tied] = np.sort(_paired(rank[at], at)) & np.uint64(0xFFFFFFFF)
    return order


def _paired(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two arrays of small numbers as one, in the order of the first and then of the second."""
    both = high.astype(np.uint64)
    both <<= np.uint64(32)
    both |= low.astype(np.uint64)
    return both


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, lanes: int = 8192) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, up to ``most``.

    By Kasai's rule a suffix shares at least one byte less than the suffix one place earlier in the
    text, if those two keep their order without their first byte. As ``order`` leaves long equal strings
    unsorted, they may not; the count then begins anew. Stretches of the text are worked on side by side,
    each in its own lane.
    """
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int32)
    before = np.full(n, n, np.int32)
    before[order[1:]] = order[:-1]
    place = np.full(n + 2, n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    in_order = np.ones(n + 1, bool)
    in_order[1:] = place[before + 1] < place[1:-1]
    del place
    padded = np.concatenate([text.astype(np.int16), np.full(most + 1, -1, np.int16)])
    other = np.concatenate([text.astype(np.int16), np.full(most + 1, -2, np.int16)])
    cuts = np.linspace(0, n, min(lanes, n) + 1).astype(np.int64)
    at, ends, length = cuts[:-1].copy(), cuts[1:], np.zeros(len(cuts) - 1, np.int64)
    lengths_by_text = np.zeros(n, np.int32)
    while len(at):
        more = (length < most) & (padded[at + length] == other[before[at] + length])
        length += more
        done = ~more
        lengths_by_text[at[done]] = length[done]
        at += done
        length -= done & (length > 0)
        length[done & ~in_order[at]] = 0
        running = at < ends
        if not running.all():
            at, ends, length = at[running], ends[running], length[running]
    return lengths_by_text[order]


def _minimisers(texts: Texts, match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one minimiser: first start, end, minimiser; only strings within a text."""
    (least,) = window_hashes(texts.data, GRAM)
    width, span = 1, match - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: -(span - width)], least[span - width :])
    long = np.diff(texts.bounds) >= match
    opens, closes = texts.bounds[:-1][long], texts.bounds[1:][long] - match + 1
    if not len(opens):
        return opens, closes, np.zeros(0, np.uint64)
    change = np.zeros(len(least), bool)
    change[1:] = least[1:] != least[:-1]
    change[opens] = True
    change[closes[closes < len(least)]] = True
    starts = np.flatnonzero(change)
    ends = np.r_[starts[1:], len(least)]
    inside = starts < closes[np.maximum(0, np.searchsorted(opens, starts, "right") - 1)]
    inside &= starts >= opens[0]
    return starts[inside], ends[inside], least[starts[inside]]


def _within(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks the positions of some ranges that do not overlap."""
    steps = np.zeros(size + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8).astype(bool)


def _covered(starts: np.ndarray, match: int, size: int) -> np.ndarray:
    """Marks every byte of the strings of ``match`` bytes that begin at ``starts``."""
    if not len(starts):
        return np.zeros(size, bool)
    gaps = np.flatnonzero(np.diff(starts) > match)
    return _within(starts[np.r_[0, gaps + 1]], starts[np.r_[gaps, len(starts) - 1]] + match, size)


def _candidates(texts: Texts, repeated: KeyStore, match: int) -> np.ndarray:
    """Starts of the strings whose minimiser is a repeated one."""
    starts, ends, least = _minimisers(texts, match)
    found, _ = repeated.find_any(least)
    return np.flatnonzero(_within(starts[found], ends[found], len(texts.data)))


def _text_keys(texts: Texts) -> np.ndarray:
    """A 64-bit digest of each whole text."""
    cuts = texts.bounds.tolist()
    view = memoryview(texts.data)
    digests = (hashlib.blake2b(view[a:b], digest_size=8).digest() for a, b in zip(cuts, cuts[1:], strict=False))
    return np.frombuffer(b"".join(digests), np.uint64)


def _copies(texts: Texts, ids: np.ndarray, first_texts: KeyStore) -> np.ndarray:
    """Which texts an earlier document has in full."""
    found, (first,) = first_texts.find_any(_text_keys(texts))
    return found & (first < ids)


def _shards(
    batches: Iterator[pa.RecordBatch], repeated: KeyStore, first_texts: KeyStore, match: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Candidate text of whole documents, joined: bytes, string starts, and the document of each start."""
    data, starts, owners, size = [], [], [], 0
    for batch in batches:
        ids = batch.column(0).fill_null(LAST).to_numpy()
        for texts in text_slices(batch.column(1)):
            at = _candidates(texts, repeated, match)
            row = np.searchsorted(texts.bounds, at, "right") - 1
            copies = _copies(texts, ids[texts.first_row : texts.first_row + len(texts)], first_texts)
            at, row = at[~copies[row]], row[~copies[row]]
            if not len(at):
                continue
            own = _covered(at, match, len(texts.data))
            data.append(texts.data[own])
            starts.append(np.cumsum(own)[at] - 1 + size)
            owners.append(ids[texts.first_row + row])
            size += len(data[-1])
            if size >= SHARD_BYTES:
                yield _joined(data), _joined(starts), _joined(owners)
                size = 0
    if size:
        yield _joined(data), _joined(starts), _joined(owners)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """The parts as one array; the list is emptied, so that they do not take memory twice."""
    whole = np.concatenate(parts)
    parts.clear()
    return whole


def shard_strings(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, match: int) -> tuple[np.ndarray, ...]:
    """The distinct strings of ``match`` bytes at ``starts``: hash, smallest and largest owner."""
    order = suffix_array(data, match)
    group = np.empty(len(data), np.int32)
    group[order] = np.cumsum(common_prefixes(data, order, match) < match, dtype=np.int32)
    del order
    group = group[starts]
    by = np.argsort(group).astype(np.int32)
    first = np.flatnonzero(np.r_[True, np.diff(group[by]) > 0])
    del group
    (hashes,) = window_hashes(data, match)
    owners = owners[by]
    return hashes[starts[by[first]]], np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)


def without_repeats(docs: DataFrame, workspace: Workspace, match: int = MATCH) -> DataFrame:
    """Each document's bytes without those in a string of ``match`` bytes that an earlier one also has.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n_bytes``,
    ``kept`` (the bytes that stay; a cut may fall inside a character) and ``removed``, the removed
    byte ranges of the UTF-8 text. Earlier means a smaller id; documents without an id come last and
    do not cut each other. A null text is empty. The workspace must last until the result is used.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bits = range_bits(docs)

    def first_owners(name: str, send: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]]) -> KeyStore:
        """The first owner of each key that has several; ``send`` gives keys with their least and last owners."""

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # No loop, whose variables would keep the arrays while the next ones are made.
            return chain.from_iterable(starmap(packed_parts, send(batches)))

        def packed_parts(keys: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.arange(PARTS, dtype=np.uint64) << np.uint64(64 - PARTS.bit_length() + 1)
            for first, after in pairwise([*edges, None]):
                own = keys >= first if after is None else (keys >= first) & (keys < after)
                if own.any():
                    yield packed_rows(*_ends(keys[own], owners[own]), bits)

        def merge(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
            keys, low, high = _owned(keys, owners)
            return keys[low != high], low[low != high]

        folder = workspace.path(name)
        ranges = merge_ranges(docs.mapInArrow(packed, PACKED_SCHEMA), folder, np.int64, merge)
        return KeyStore(folder, bits, [number for number, _ in ranges], (np.int64,))

    def texts_with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            keys = [_text_keys(texts) for texts in text_slices(batch.column(1))]
            if keys:
                yield np.concatenate(keys), batch.column(0).fill_null(LAST).to_numpy()

    first_texts = first_owners("texts", texts_with_ids)

    def minimisers(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids = batch.column(0).fill_null(LAST).to_numpy()
        for texts in text_slices(batch.column(1)):
            starts, _, least = _minimisers(texts, match)
            copies = _copies(texts, ids[texts.first_row : texts.first_row + len(texts)], first_texts)
            yield least[~copies[np.searchsorted(texts.bounds, starts, "right") - 1]]

    repeated = repeated_keys(docs, minimisers, workspace.path("minimisers"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, owners = [], []
        for shard in _shards(batches, repeated, first_texts, match):
            distinct, low, high = shard_strings(*shard, match)
            several = low != high
            keys += [distinct, distinct[several]]
            owners += [low, high[several]]
            del distinct, low, high, several
            if sum(map(len, keys)) >= SENT_STRINGS:
                yield _joined(keys), _joined(owners)
        if keys:
            yield _joined(keys), _joined(owners)

    first_owner = first_owners("strings", strings)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(LAST).to_numpy()
            for texts in text_slices(batch.column(1)):
                at = _candidates(texts, repeated, match)
                own = ids[texts.first_row + np.searchsorted(texts.bounds, at, "right") - 1]
                (hashes,) = window_hashes(texts.data, match)
                found, (owner,) = first_owner.find_any(hashes[at]) if len(at) else (np.zeros(0, bool), (own,))
                gone = _covered(at[found & (owner < own)], match, len(texts.data))
                copies = _copies(texts, ids[texts.first_row : texts.first_row + len(texts)], first_texts)
                copies &= np.diff(texts.bounds) >= match
                gone |= np.repeat(copies, np.diff(texts.bounds))
                yield _cut_rows(batch.column(0).slice(texts.first_row, len(texts)), texts, gone)

    return docs.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")


def _owned(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, each with its least and its greatest owner."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
    return keys[first], *(how.reduceat(owners, first) if len(first) else owners for how in (np.minimum, np.maximum))


def _ends(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys in order with their least and their greatest owner: one row if these are the same, else two."""
    keys, low, high = _owned(keys, owners)
    times = 1 + (low != high)
    owners = np.repeat(low, times)
    owners[np.cumsum(times) - 1] = high
    return np.repeat(keys, times), owners


def _cut_rows(ids: pa.Array, texts: Texts, gone: np.ndarray) -> pa.RecordBatch:
    bounds = texts.bounds
    edge = np.zeros(len(gone) + 1, bool)
    edge[1:-1] = gone[1:] != gone[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    inside = gone[cuts[:-1]] if len(cuts) > 1 else np.zeros(0, bool)
    starts, ends = cuts[:-1][inside], cuts[1:][inside]
    spans = np.searchsorted(starts, bounds).astype(np.int32)
    shift = bounds[np.searchsorted(bounds, starts, "right") - 1] if len(starts) else starts
    kept_bounds = np.r_[0, np.cumsum(~gone)][bounds].astype(np.int32)
    kept = pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(kept_bounds), pa.py_buffer(np.ascontiguousarray(texts.data[~gone]))]
    )
    ranges = pa.StructArray.from_arrays([pa.array(starts - shift), pa.array(ends - shift)], ["start", "end"])
    return pa.record_batch(
        [ids, pa.array(np.diff(bounds)), kept, pa.ListArray.from_arrays(pa.array(spans), ranges)],
        ["doc_id", "n_bytes", "kept", "removed"],
    )


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it earlier documents already hold, and a digest of what stays."""
    workspace = Workspace(spark)
    cut = without_repeats(read_table(spark, tables_dir, "documents"), workspace)
    return workspace.finish(
        cut.select(
            "doc_id",
            "n_bytes",
            (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
            F.size("removed").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )
