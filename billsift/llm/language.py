"""Languages of texts, also of mixed ones: expectation-maximisation over word likelihoods.

Spark counts character trigrams per labelled language. A word's likelihood in a language is the
product of its trigrams' shares there. For each text, expectation-maximisation finds the language
proportions under which its words are likeliest; then the set of languages is chosen for which the
likelihood, less a penalty for each further language, is highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from billsift.llm.kneser_ney import held_out
from billsift.llm.words import SMALL_SLICE_BYTES, Texts, byte_class, text_slices, words_of
from billsift.sources.tables import read_table

UNKNOWN = "und"
GRAM_BITS = 18
STEPS = 6
#: Bytes outside words: all ASCII but letters.
NOT_LETTERS = byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_lower = np.arange(256, dtype=np.uint32)
_lower[65:91] += 32
_lower[NOT_LETTERS] = 32


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each word's trigrams, the blank before and after it included, as bucket numbers; and where words begin."""
    words = words_of(texts, NOT_LETTERS)
    sizes = words.ends - words.starts
    firsts = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) + np.repeat(words.starts - firsts, sizes)
    plain = _lower[texts.data]
    here = plain[at]
    before, after = np.empty_like(here), np.empty_like(here)
    before[1:], after[:-1] = here[:-1], here[1:]
    before[firsts] = 32
    after[firsts + sizes - 1] = 32
    codes = (before << np.uint32(16)) | (here << np.uint32(8)) | after
    return ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64), firsts


@dataclass
class LanguageModel:
    """Log shares of trigram buckets: a row for each bucket, a column for each language."""

    languages: list[str]
    logs: np.ndarray

    def mixtures(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Language proportions of each text, 0 for languages outside its chosen set; and whether it has words."""
        n, k = len(texts), len(self.languages)
        grams, firsts = _trigrams(texts)
        if not len(firsts) or not k:
            return np.zeros((n, max(k, 1))), np.zeros(n, bool)
        counts = words_of(texts, NOT_LETTERS).counts
        full = np.flatnonzero(counts)
        counts = counts[full]
        starts = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(full)), counts)
        logs = np.add.reduceat(self.logs[grams], firsts, axis=0)
        top = logs.max(1, keepdims=True)
        like = np.exp(logs - top)

        def shares(now: np.ndarray, steps: int) -> np.ndarray:
            for _ in range(steps):
                part = like * now[owner]
                part /= part.sum(1, keepdims=True) + 1e-30
                now = np.add.reduceat(part, starts, axis=0) / counts[:, None]
            return now

        now = shares(np.full((len(full), k), 1 / k, np.float32), STEPS)
        ranked = np.argsort(-now, axis=1, kind="stable")
        best, chosen = np.full(len(full), -np.inf), now
        for size in range(1, k + 1):
            kept = np.zeros_like(now)
            np.put_along_axis(kept, ranked[:, :size], np.maximum(np.take_along_axis(now, ranked[:, :size], 1), 1e-6), 1)
            kept = shares(kept / kept.sum(1, keepdims=True), 1 if size > 1 else 0)
            fit = np.add.reduceat(np.log((like * kept[owner]).sum(1) + 1e-30), starts) - size * np.log(counts + 1.0)
            better = fit > best
            best, chosen = np.where(better, fit, best), np.where(better[:, None], kept, chosen)
        out = np.zeros((n, k))
        out[full] = chosen
        return out, np.isin(np.arange(n), full)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learns from all rows of ``docs`` (``text``, ``lang``); rows without either are passed over."""
    docs = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1).dictionary_encode()
            names, number = languages.dictionary.to_pylist(), languages.indices.to_numpy()
            for texts in text_slices(batch.column(0), SMALL_SLICE_BYTES):
                grams, firsts = _trigrams(texts)
                counts = words_of(texts, NOT_LETTERS).counts
                word_language = np.repeat(number[texts.first_row : texts.first_row + len(texts)], counts)
                language = np.repeat(word_language, np.diff(np.r_[firsts, len(grams)]))
                found = np.bincount((language << GRAM_BITS) + grams, minlength=len(names) << GRAM_BITS)
                for name, own in zip(names, found.reshape(len(names), -1), strict=True):
                    totals[name] = totals.get(name, 0) + own
        for name, own in totals.items():
            gram = np.flatnonzero(own)
            yield pa.record_batch([pa.array([name] * len(gram), pa.string()), pa.array(gram), pa.array(own[gram])], ["lang", "gram", "n"])

    rows = docs.where("text is not null and lang is not null").mapInArrow(count, "lang string, gram long, n long")
    summed = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    packed = summed.groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("grams"))  # 2 ** GRAM_BITS at most
    found = packed.select("lang", "grams.gram", "grams.n").orderBy("lang").toArrow()
    counts = np.full((1 << GRAM_BITS, len(found)), 0.5)
    for k in range(len(found)):
        counts[found["gram"][k].values.to_numpy(), k] += found["n"][k].values.to_numpy()
    return LanguageModel(found["lang"].to_pylist(), np.log(counts / counts.sum(0)).astype(np.float32))


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, the language most of the text is in, and ``score``, its proportion.

    Only ``text`` is looked at. A text that is null or has no letter is ``und`` with score 0, and so
    is every text if no language was learned. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages times 2 ** GRAM_BITS numbers
    place = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for texts in text_slices(batch.column(place).cast(pa.string()), SMALL_SLICE_BYTES):
                mixture, known = model.mixtures(texts)
                language = np.where(known, mixture.argmax(1), len(model.languages))
                own = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(names[language], pa.string()), pa.array(np.where(known, np.minimum(mixture.max(1), 1), 0.0))],
                    names=[*batch.schema.names, "lang_pred", "score"],
                )

    found = docs.mapInArrow(predict, schema)
    letters = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(letters, F.col("score")).otherwise(0.0)}
    )


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's main language, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out(4, 2)))
    found = with_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
