"""Choosing the invoice PDFs among uploaded files, from a file log table or a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.functions import patterns


def is_pdf_name(path: Column) -> Column:
    """The last path component ends in ``.pdf`` in any ASCII letter case."""
    return F.coalesce(path.rlike(patterns.PDF_NAME), F.lit(False))


def select_pdf_files(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Rows whose path names a PDF; zero-length files are kept (they fail to decode later)."""
    return files.where(is_pdf_name(F.col(path_col)))


def scan_documents(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """PDF files under a folder as ``path, modification_time, length, content``.

    Uses Spark's binary file source, which lists and reads the files on the executors. Note that
    it skips empty files and names starting with ``_`` or ``.``, as all file sources do.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[pP][dD][fF]")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(root)
    )
