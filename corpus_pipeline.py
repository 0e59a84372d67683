"""Raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept, from storage, and returns a table that
is written as the next one's input. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm import decontaminate, language, minhash, packing, secrets
from billsift.llm.shared import Workspace
from billsift.sources.tables import read_table


def _set_aside(docs: DataFrame) -> DataFrame:
    """The texts, and all other columns in one, so that none has the name of a column to be added."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("document"))


def _restored(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that were set aside, some of them with new values."""
    old = {c: F.col("document").getField(c) for c in columns if c != "text"}
    values = {"text": F.col("text")} | old | changed
    return found.select(*(values[c].alias(c) for c in columns))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language (no letters, or no text) and sets ``lang`` to the one found.

    If no document has a language to learn from, the others keep the ``lang`` they have.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language.with_languages(_set_aside(docs), model)
    return _restored(found.where(F.col("lang_pred") != language.UNKNOWN), docs.columns, lang=F.col("lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of least id from each group of near duplicates.

    Documents are known by their ids: rows that share one stay or go together, and rows without one stay.
    """
    workspace = Workspace(spark)
    classes = minhash.near_duplicates(docs, workspace)
    dropped = workspace.finish(classes.where("doc_id != component_id").select("doc_id"))
    return minhash.without_ids(docs, dropped)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more of the words lie in benchmark passages."""
    workspace = Workspace(spark)
    hits = decontaminate.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), workspace)
    dropped = workspace.finish(hits.where(decontaminate.contaminated()).select("doc_id"))
    return minhash.without_ids(docs, dropped)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret in the texts by a mark; all documents stay."""
    found = secrets.with_secrets(_set_aside(docs))
    found = found.withColumn("text", secrets.masked(F.col("text"), F.col("secrets")))
    return _restored(found, docs.columns, n_chars=F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 1024."""
    workspace = Workspace(spark)
    return workspace.finish(packing.packed(docs, workspace, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("identify language", identify_language),
    ("drop near duplicates", drop_near_duplicates),
    ("drop contaminated documents", drop_contaminated),
    ("mask secrets", mask_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents, each from the stored result of the one before."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = workspace.table(stage(spark, docs, sf_dir), f"stage-{number}")
    return workspace.finish(docs)
