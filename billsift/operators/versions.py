"""Versions of invoice texts: redeliveries, corrections and the current copy of each document.

A supplier may deliver the same row twice (an exact repeat) or re-send a corrected text under the
same ``doc_id``. The current version is the row received last; among rows received at the same
instant with different texts the greatest text wins (binary order of UTF-8 equals code-point
order), NULL text lowest; rows equal in both are told apart by sender, then channel. All choices are aggregations with map-side partial results, so a
document or sender with a great many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_COLUMNS = ("doc_id", "sender", "received_at", "channel", "text")


def drop_redelivered(texts: DataFrame) -> DataFrame:
    """One row per distinct row of all five columns (NULL equal to NULL), with ``n_copies``."""
    return texts.groupBy(*TEXT_COLUMNS).agg(F.count("*").cast("int").alias("n_copies"))


def latest_versions(texts: DataFrame, count_versions: bool = True) -> DataFrame:
    """The current row of each ``doc_id``, with ``n_versions`` (its distinct (received_at, text)
    pairs) unless ``count_versions`` is false.

    The current row is the maximum of ``(received_at, text, sender, channel)`` per document, where a
    struct orders NULL fields first, so NULL text loses to any text received at the same time; each
    partition pre-aggregates, so only one text per document and partition is shuffled. Versions
    are counted on a 256-bit digest of the text instead of the text (NULL text is its own value).
    Both sides end hash-partitioned by ``doc_id``, so the join adds no shuffle.
    """
    current = texts.groupBy("doc_id").agg(
        F.max(F.struct("received_at", "text", "sender", "channel")).alias("_row")
    )
    rows = current.select(
        "doc_id",
        F.col("_row.sender").alias("sender"),
        F.col("_row.received_at").alias("received_at"),
        F.col("_row.channel").alias("channel"),
        F.col("_row.text").alias("text"),
    )
    if not count_versions:
        return rows
    digest = F.coalesce(F.sha2(F.col("text"), 256), F.lit(""))
    versions = (
        texts.select("doc_id", "received_at", digest.alias("_digest"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("*").cast("int").alias("n_versions"))
    )
    return rows.join(versions, "doc_id")
