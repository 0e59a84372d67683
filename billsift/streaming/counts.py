"""Running counts kept by streams: invoice texts received per day and channel, upload problems
per day.

Distinct counts cannot be kept by Spark's streaming aggregation, so each micro-batch stores small
partial results keyed by (day, group, id) and the totals are aggregated from those partials. A
late row lands in the partials of its own day, so its day's totals update when they are next
read; nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.text import is_blank, utc_date
from billsift.operators import invoices as I
from billsift.operators import uploads as U
from billsift.operators.issues import extraction_issues
from billsift.operators.profiles import STANDARD
from billsift.sources.files import is_pdf_name

INTAKE_PARTIALS = "day DATE, channel STRING, doc_id BIGINT, n_rows BIGINT, n_empty BIGINT"
ISSUE_PARTIALS = "day DATE, issue STRING, file_id BIGINT"


def intake_partials(texts: DataFrame) -> DataFrame:
    """Rows and empty texts per UTC day of ``received_at``, channel and document."""
    return texts.groupBy(
        utc_date(F.col("received_at")).alias("day"), "channel", "doc_id"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_blank(F.col("text"))).alias("n_empty"),
    )


def intake_totals(partials: DataFrame) -> DataFrame:
    """Per day and channel: rows, distinct documents and empty texts."""
    return partials.groupBy("day", "channel").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count_distinct("doc_id").cast("bigint").alias("n_docs"),
        F.sum("n_empty").cast("bigint").alias("n_empty"),
    )


def upload_issues(files: DataFrame) -> DataFrame:
    """``day, issue, file_id`` for every problem of an upload, ``not_pdf`` for other names.

    PDF-named files get the issues of the standard extraction (decode_error, ocr_used, no_items,
    bad_number), each file once per issue.
    """
    dated = files.withColumn("day", utc_date(F.col("modification_time")))
    keys = ("file_id", "day")
    docs = U.pdf_documents(dated, keys)
    records = I.extract_invoices(docs, STANDARD, (*keys, "used_ocr", "error"))
    found = extraction_issues(records, list(keys), error_col="error", ocr_col="used_ocr")
    not_pdf = dated.where(~is_pdf_name(F.col("path"))).select(
        "day", F.lit("not_pdf").alias("issue"), "file_id"
    )
    return found.select("day", "issue", "file_id").distinct().unionByName(not_pdf)


def issue_totals(partials: DataFrame) -> DataFrame:
    """Per day and issue: distinct files with it."""
    return partials.groupBy("day", "issue").agg(
        F.count_distinct("file_id").cast("bigint").alias("n_files")
    )
