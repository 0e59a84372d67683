"""Passages of over 50 words that repeat across documents word for word, wherever lines break.

Every window of ``MATCH`` words has a minimiser, the smallest hash among its shorter word grams. Only
windows whose minimiser occurs more than once can repeat, so only they are compared. Each repeated
window is known by the first place it has in the corpus; windows in a row that come from places in a
row are one passage. Texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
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
from billsift.llm.words import BLANKS, Texts, Words, long_ngram_hashes, mixed, text_slices, words_of

MATCH = 51
GRAM = 32
#: Windows that a task gathers before it sends them.
SENT_WINDOWS = 1_000_000
PLACE = np.dtype([("doc", np.int64), ("at", np.int64)])


class Windows(NamedTuple):
    """Windows that lie in one text: their first words, and the minimisers of runs of windows."""

    words: Words
    at: np.ndarray
    run: np.ndarray
    minimisers: np.ndarray


def _windows(texts: Texts) -> Windows:
    words = words_of(texts, BLANKS)
    text = np.repeat(np.arange(len(texts)), words.counts)
    size = max(0, len(text) - MATCH + 1)
    at = np.flatnonzero(text[:size] == text[len(text) - size :])
    if not len(at):
        return Windows(words, at, at, np.zeros(0, np.uint64))
    least = long_ngram_hashes(words.hashes, GRAM)
    width, span = 1, MATCH - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least = least[at]
    new = np.r_[True, (least[1:] != least[:-1]) | (np.diff(at) > 1)]
    return Windows(words, at, np.cumsum(new) - 1, mixed(least[new]))


def _candidates(texts: Texts, repeated: KeyStore) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Windows whose minimiser is a repeated one: the words, each window's first word, its text and its hash."""
    words, at, run, minimisers = _windows(texts)
    at = at[repeated.find_any(minimisers)[0][run]]
    hashes = long_ngram_hashes(words.hashes, MATCH)[at] if len(at) else np.zeros(0, np.uint64)
    return words, at, np.searchsorted(words.firsts, at, "right") - 1, hashes


def _first_places(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, each with its first and its last place."""
    order = np.lexsort((places["at"], places["doc"], keys))
    keys, places = keys[order], places[order]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    return keys[new[:-1]], places[new[:-1]], places[new[1:]]


def repeated_passages(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Every run of over 50 words that another document also has, blanks and the case of A-Z apart.

    Takes ``doc_id`` and ``text``; other columns and rows without an id or text are ignored. Returns
    a row for each passage: ``doc_id``, ``paragraph`` (number of the line it begins in, from 0), its
    byte range ``start`` and ``end`` in the UTF-8 text, ``n_words``, ``component_id`` (the same for all
    that come from one passage of the first document), ``first_doc_id``, and ``kept``, true for that
    first one. Passages of one document may overlap where they come from different ones.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id is not null and text is not null")
    bits = range_bits(docs)

    def minimisers(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in text_slices(batch.column(0)):
            yield _windows(texts).minimisers

    repeated = repeated_keys(docs.select("text"), minimisers, workspace.path("passage-minimisers"))

    def packed(keys: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
        distinct, first, last = _first_places(np.concatenate(keys), np.concatenate(places))
        times = 1 + (first["doc"] != last["doc"])
        both = np.repeat(first, times)
        both[np.cumsum(times) - 1] = np.where(times > 1, last, first)
        return packed_rows(np.repeat(distinct, times), both, bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places = [], []
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1)):
                words, at, text, hashes = _candidates(texts, repeated)
                own = np.empty(len(at), PLACE)
                own["doc"], own["at"] = ids[texts.first_row + text], at - words.firsts[text]
                keys.append(hashes)
                places.append(own)
                if sum(map(len, keys)) >= SENT_WINDOWS:
                    yield packed(keys, places)
                    keys, places = [], []
        if keys:
            yield packed(keys, places)

    def merge(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        keys, first, last = _first_places(keys, places)
        several = first["doc"] != last["doc"]
        return keys[several], first["doc"][several], first["at"][several]

    folder = workspace.path("passage-windows")
    ranges = merge_ranges(docs.mapInArrow(send, PACKED_SCHEMA), folder, PLACE, merge)
    firsts = KeyStore(folder, bits, [number for number, _ in ranges], (np.int64, np.int64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1)):
                yield _pieces(texts, ids[texts.first_row :], repeated, firsts)

    schema = "doc_id long, at long, last long, first_doc_id long, first_at long, paragraph long, start long, end long"
    pieces = workspace.table(docs.mapInArrow(rows, schema), "passage-pieces")
    return _joined(pieces.withColumn("kept", F.expr("doc_id = first_doc_id and at = first_at")))


def _pieces(texts: Texts, ids: np.ndarray, repeated: KeyStore, firsts: KeyStore) -> pa.RecordBatch:
    """Repeated windows in a row whose first places are in a row too."""
    words, at, text, hashes = _candidates(texts, repeated)
    found, (doc, place) = firsts.find_any(hashes)
    at, text, doc, place = at[found], text[found], doc[found], place[found]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(at) != 1) | (np.diff(place) != 1) | (doc[1:] != doc[:-1]) if len(at) else True
    a, b = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    if not len(at):
        a = b = np.zeros(0, np.int64)
    breaks = np.flatnonzero(texts.data == 10)
    opens, start = texts.bounds[text[a]], words.starts[at[a]]
    word = words.firsts[text[a]]
    columns = {
        "doc_id": ids[text[a]],
        "at": at[a] - word,
        "last": at[b] - word,
        "first_doc_id": doc[a],
        "first_at": place[a],
        "paragraph": np.searchsorted(breaks, start) - np.searchsorted(breaks, opens),
        "start": start - opens,
        "end": words.ends[at[b] + MATCH - 1] - opens,
    }
    return pa.record_batch([pa.array(x.astype(np.int64)) for x in columns.values()], list(columns))


def _joined(pieces: DataFrame) -> DataFrame:
    """Passages from pieces: those in a row that come from one passage of the first document are one."""
    places = pieces.groupBy("first_doc_id", "first_at").agg(F.max("kept").alias("opens"))
    before = Window.partitionBy("first_doc_id").orderBy("first_at")
    origin = F.last(F.when(F.col("opens"), F.col("first_at")), ignorenulls=True).over(before)
    places = places.select("first_doc_id", "first_at", F.xxhash64("first_doc_id", origin).alias("component_id"))
    inside = Window.partitionBy("doc_id", "component_id", "kept").orderBy("at")
    apart = F.coalesce(F.col("at") > F.lag("last").over(inside) + 1, F.lit(True))
    found = pieces.join(places, ["first_doc_id", "first_at"]).withColumn("apart", apart.cast("int"))
    found = found.withColumn("number", F.sum("apart").over(inside))
    return (
        found.groupBy("doc_id", "component_id", "kept", "first_doc_id", "number")
        .agg(
            F.min("paragraph").alias("paragraph"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("last") - F.min("at") + MATCH).alias("n_words"),
        )
        .select("doc_id", "paragraph", "start", "end", "n_words", "component_id", "first_doc_id", "kept")
    )
