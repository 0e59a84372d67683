"""Paragraphs that repeat across documents, word for word or nearly, by MinHash banding.

A paragraph is a line of at least ``MIN_WORDS`` words. Documents are read once for the band keys, which
are stored; only paragraphs that share a key with another one become rows, so unique text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm.minhash import (
    SHINGLE_WORDS,
    SIMILAR_PERCENT,
    band_keys,
    distinct_sets,
    holds,
    set_digests,
    similar_classes,
    store_ids,
)
from billsift.llm.passages import repeated_passages
from billsift.llm.shared import KeyStore, Workspace, repeated_keys
from billsift.llm.words import BLANKS, Texts, ngrams_by_text, text_slices, words_of
from billsift.sources.tables import read_table

MIN_WORDS = 20


def tuned_bands(similarity: float, missed: float, rows: int = 3) -> tuple[int, int]:
    """Bands of ``rows`` coordinates so that a pair of this similarity shares none with probability ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - similarity**rows)), rows


BANDS, ROWS = tuned_bands(SIMILAR_PERCENT / 100, 1e-5)


def _paragraphs(texts: Texts) -> tuple[np.ndarray, ...]:
    """Paragraphs of some texts: row, line number, start, end and word count; then their shingle sets."""
    breaks = np.flatnonzero(texts.data == 10) + 1
    lines = np.union1d(texts.bounds, breaks)
    words = words_of(Texts(0, texts.data, lines), BLANKS)
    shingles, owners = ngrams_by_text(words, SHINGLE_WORDS)
    long = words.counts >= MIN_WORDS
    kept = np.flatnonzero(long)
    inside = long[owners]
    number = np.cumsum(long) - 1
    shingles, cuts = distinct_sets(shingles[inside], number[owners[inside]], len(kept))
    row = np.searchsorted(texts.bounds, lines[kept], "right") - 1
    first = texts.bounds[row]
    line = kept - np.searchsorted(lines, first)
    ends = lines[kept + 1] if len(kept) else kept
    return row, line, lines[kept] - first, ends - first, words.counts[kept], shingles, cuts


def _keys(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    ends = cuts.tolist()
    keys = [band_keys(shingles[a:b], BANDS, ROWS) for a, b in zip(ends, ends[1:], strict=False)]
    return np.concatenate(keys).view(np.uint64) if keys else np.zeros(0, np.uint64)


def repeated_paragraphs(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Every paragraph that another document also has, word for word or with a Jaccard similarity of 0.75 or more.

    Takes ``doc_id`` and ``text``; other columns and rows without an id or text are ignored. Returns
    a row for each such paragraph: ``doc_id``, ``paragraph`` (line number from 0), its byte range
    ``start`` and ``end`` in the UTF-8 text, ``n_words``, ``component_id`` (the same for all that are
    linked), ``first_doc_id``, and ``kept``, true for the one occurrence in a class that a cleaned
    corpus keeps: the first in the document of least id. Repetition inside one document alone does
    not count.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id is not null and text is not null")

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each slice of text, its paragraphs' places and digests, and all their band keys, as bytes."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1)):
                row, *columns, shingles, cuts = _paragraphs(texts)
                places = np.array([ids[texts.first_row + row], *columns, set_digests(shingles, cuts)], np.int64)
                yield pa.record_batch([[places.tobytes()], [_keys(shingles, cuts).tobytes()]], ["places", "keys"])

    stored = workspace.table(docs.mapInArrow(profiles, "places binary, keys binary"), "profiles")
    repeated = repeated_keys(
        stored.select("keys"), lambda batch: (np.frombuffer(x.as_py(), np.uint64) for x in batch.column(0)), workspace.path("keys")
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, packed in (pair for batch in batches for pair in zip(*batch.columns, strict=True)):
            columns, keys = np.frombuffer(places.as_py(), np.int64).reshape(6, -1), np.frombuffer(packed.as_py(), np.uint64)
            found = repeated.find_any(keys)[0]
            each = found.reshape(-1, BANDS).sum(1)
            own = each > 0
            bands = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(each[own])].astype(np.int32)), pa.array(keys[found].view(np.int64)))
            yield pa.record_batch([*(pa.array(x[own]) for x in columns), bands], ["doc_id", "paragraph", "start", "end", "n_words", "set_id", "bands"])

    schema = "doc_id long, paragraph long, start long, end long, n_words long, set_id long, bands array<long>"
    found = workspace.table(stored.mapInArrow(rows, schema), "paragraphs")
    sets = found.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    sets = workspace.table(sets, "distinct")

    def shingles_of(wanted: DataFrame) -> DataFrame:
        of_sets = store_ids(wanted, workspace.path("wanted-sets"))
        of_docs = store_ids(sets.join(wanted, "set_id", "left_semi").select("first_id"), workspace.path("wanted-docs"))
        return docs.mapInArrow(lambda batches: _wanted_sets(batches, of_docs, of_sets), "set_id long, shingles binary")

    classes = similar_classes(sets.select("set_id", "bands"), shingles_of, workspace)
    member = found.drop("bands").join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
    member = member.withColumn("component_id", F.coalesce("component", "set_id")).drop("component", "set_id")
    first = (
        member.groupBy("component_id")
        .agg(F.min(F.struct("doc_id", "paragraph")).alias("first"), F.max("doc_id").alias("last_id"))
        .where("first.doc_id < last_id")
    )
    return member.join(first, "component_id").select(
        "doc_id", "paragraph", "start", "end", "n_words", "component_id",
        F.col("first.doc_id").alias("first_doc_id"),
        (F.struct("doc_id", "paragraph") == F.col("first")).alias("kept"),
    )


def _wanted_sets(batches: Iterator[pa.RecordBatch], of_docs: KeyStore, of_sets: KeyStore) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array(holds(of_docs, batch.column(0).to_numpy())))
        for texts in text_slices(batch.column(1)):
            *_, shingles, cuts = _paragraphs(texts)
            digests = set_digests(shingles, cuts)
            own = np.flatnonzero(holds(of_sets, digests))
            yield pa.record_batch(
                [pa.array(digests[own]), pa.array([shingles[cuts[k] : cuts[k + 1]].tobytes() for k in own], pa.binary())],
                ["set_id", "shingles"],
            )


def repeated_paragraphs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All paragraphs, and all passages of over 50 words, that repeat across documents, with the occurrence to keep.

    Passages are found wherever lines break, so one may cover paragraphs that have rows of their own.
    """
    workspace = Workspace(spark)
    docs = read_table(spark, tables_dir, "documents")
    return workspace.finish(repeated_paragraphs(docs, workspace).unionByName(repeated_passages(docs, workspace)))
