"""Operators over the upload log: PDF documents, current versions of a path, duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.operators.groups import attach_group_stats
from billsift.plans.storage import checkpoint
from billsift.sources import pages as P
from billsift.sources.files import is_pdf_name, select_pdf_files


def pdf_documents(
    files: DataFrame, keys: Sequence[str] = ("file_id", "path"), fallback: bool = True
) -> DataFrame:
    """Document text of every PDF-named upload: ``keys``, ``text``, ``used_ocr``, ``error``."""
    return P.documents(P.with_pages(select_pdf_files(files)), keys, fallback)


def current_uploads(files: DataFrame) -> DataFrame:
    """Per path, the upload with the latest ``modification_time``, ties to the larger file_id.

    The choice is made on the metadata alone (a partial aggregation, safe for a path with very many
    uploads); the bytes of the winners only are then kept, by a semi-join on ``file_id``.
    """
    return files.join(current_ids(files), "file_id", "left_semi")


def current_ids(files: DataFrame) -> DataFrame:
    """``file_id`` of the current upload of each path."""
    latest = F.max(F.struct("modification_time", "file_id"))["file_id"].alias("file_id")
    return files.groupBy("path").agg(latest).select("file_id")


def quarantine_reasons(files: DataFrame) -> DataFrame:
    """Files that cannot enter extraction: ``not_pdf``, ``empty`` or ``unreadable``, in that order."""
    content = F.col("content")
    pages = P.page_array(content)
    error = P.decode_error(content, pages)
    reason = (
        F.when(~is_pdf_name(F.col("path")), F.lit("not_pdf"))
        .when(content.isNull() | (F.octet_length(content) == 0), F.lit("empty"))
        .when(error.isNotNull(), F.lit("unreadable"))
    )
    return files.select("file_id", "path", "length", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def duplicate_contents(files: DataFrame) -> DataFrame:
    """Uploads whose bytes equal another upload's: ``file_id``, ``path``, ``group_size``, ``first_file_id``.

    Every file's bytes are read and hashed once into a small checkpointed table of 256-bit
    digests and lengths; only that table is grouped and joined, never the bytes.
    """
    keyed = checkpoint(
        files.select(
            "file_id",
            "path",
            F.sha2(F.col("content"), 256).alias("_digest"),
            F.octet_length("content").alias("_len"),
        )
    )
    groups = (
        keyed.groupBy("_digest", "_len")
        .agg(F.count("*").cast("int").alias("group_size"), F.min("file_id").alias("first_file_id"))
        .where(F.col("group_size") >= 2)
    )
    joined = attach_group_stats(keyed, groups, ["_digest", "_len"])
    return joined.select("file_id", "path", "group_size", "first_file_id")


def upload_history(files: DataFrame) -> DataFrame:
    """Per path: uploads, distinct contents, first and last time, and the current upload."""
    per_content = files.groupBy("path", F.sha2("content", 256).alias("_digest")).agg(
        F.count("*").alias("_n"),
        F.min("modification_time").alias("_first"),
        F.max(F.struct("modification_time", "file_id", "length")).alias("_last"),
    )
    return per_content.groupBy("path").agg(
        F.sum("_n").cast("int").alias("n_uploads"),
        F.count("*").cast("int").alias("n_contents"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("_current"),
    ).select(
        "path",
        "n_uploads",
        "n_contents",
        "first_time",
        F.col("_current.modification_time").alias("last_time"),
        F.col("_current.file_id").alias("current_file_id"),
        F.col("_current.length").alias("current_length"),
    )


def folder_of(path_col: str = "path"):
    """The path up to, not including, its last ``/``."""
    return F.regexp_extract(F.col(path_col), r"(?s)^(.*)/", 1)
