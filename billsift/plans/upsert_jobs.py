"""Line tables kept current as new versions of files and documents arrive; each job takes
``(spark, tables_dir)``.

The jobs replay the intake tables in arrival order, one batch per UTC calendar quarter, merging
each batch into the target table the way a scheduled job merges what arrived since its last run.
Targets accumulate per input table, in a folder named from the input's path; running a job again
merges nothing new and returns the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.functions.text import utc_date
from billsift.operators import invoices as I
from billsift.operators import uploads as U
from billsift.operators.profiles import STANDARD
from billsift.plans import duckdb_rules as R
from billsift.plans.storage import input_key, output_path
from billsift.sinks import upserts
from billsift.sources import tables

PATH_KEYS = ("path", "file_id")
DOC_KEYS = ("doc_id", "received_at")


def path_lines(files: DataFrame) -> DataFrame:
    """Standard lines of the PDF uploads among ``files``, keyed by path first."""
    return upload_doc_lines(U.pdf_documents(files, PATH_KEYS))


def upload_doc_lines(docs: DataFrame) -> DataFrame:
    """Standard lines of decoded uploads (``path``, ``file_id``, ``text``); unreadable files have
    NULL text and give none."""
    lines = I.extract_lines(docs, STANDARD, PATH_KEYS)
    return lines.select("path", "line_no", "file_id", *STANDARD.columns)


def doc_lines(texts: DataFrame) -> DataFrame:
    """Standard lines of invoice texts, keyed by document."""
    lines = I.extract_lines(texts, STANDARD, DOC_KEYS)
    return lines.select("doc_id", "line_no", "received_at", *STANDARD.columns)


def merge_uploads(spark: SparkSession, base: str, files: DataFrame) -> bool:
    """Merge a batch of uploads: per path, the latest modification_time wins, ties to the larger
    file_id. Only PDF names take part; a winner that is unreadable or has no items leaves its
    path without lines.

    Files are decoded where they lie, so the winners are picked among document texts and the file
    bytes are never shuffled.
    """
    docs = U.pdf_documents(files, (*PATH_KEYS, "modification_time"))
    return upserts.merge_versions(
        spark,
        base,
        docs,
        "path",
        ("modification_time", "file_id"),
        upload_doc_lines,
        path_lines(files.limit(0)),
    )


def merge_texts(spark: SparkSession, base: str, texts: DataFrame) -> bool:
    """Merge a batch of invoice texts: per doc_id, the latest received_at wins, then the greatest
    text (NULL lowest).

    Exact copies of a version (redeliveries, possibly a large share of a batch) are collapsed
    first, by an aggregation that combines them on each partition before anything is shuffled.
    """
    versions = texts.dropDuplicates(["doc_id", "received_at", "text"])
    return upserts.merge_versions(
        spark, base, versions, "doc_id", ("received_at", "text"), doc_lines, doc_lines(texts.limit(0))
    )


def quarter_batches(df: DataFrame, time_col: str) -> list[DataFrame]:
    """``df`` cut into UTC calendar quarters of ``time_col``, oldest first.

    Only the distinct quarter starts reach the driver; each batch is a range filter on the time
    column, which the Parquet scan evaluates against its row-group statistics.
    """
    start = F.trunc(utc_date(F.col(time_col)), "quarter")
    quarters = [r.q for r in df.select(start.alias("q")).distinct().orderBy("q").collect() if r.q]
    batches = []
    for q in quarters:
        nxt = dt.date(q.year + (q.month + 2) // 12, (q.month + 2) % 12 + 1, 1)
        lo = dt.datetime(q.year, q.month, 1, tzinfo=dt.timezone.utc)
        hi = dt.datetime(nxt.year, nxt.month, 1, tzinfo=dt.timezone.utc)
        batches.append(df.where((F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi))))
    return batches


def upsert_lines_by_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated lines where a re-uploaded file replaces the lines of its earlier version."""
    path = tables.table_path(tables_dir, tables.INVOICE_FILES)
    files = spark.read.parquet(path)
    base = output_path(spark, "upsert_lines_by_path", input_key(path))
    for batch in quarter_batches(files, "modification_time"):
        merge_uploads(spark, base, batch)
    return upserts.current_lines(spark, base, path_lines(files.limit(0)))


def upsert_lines_by_doc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current set of lines per invoice document as corrected texts are re-sent."""
    path = tables.table_path(tables_dir, tables.INVOICE_TEXTS)
    texts = spark.read.parquet(path)
    base = output_path(spark, "upsert_lines_by_doc", input_key(path))
    for batch in quarter_batches(texts, "received_at"):
        merge_texts(spark, base, batch)
    return upserts.current_lines(spark, base, doc_lines(texts.limit(0)))


# SQL (DuckDB, tables as views under their names) stating what the kept tables hold once every
# batch is merged.
CURRENT_UPLOAD_LINES_SQL = f"""WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, file_id DESC) AS rn
    FROM invoice_files WHERE regexp_matches(path, {R.q(R.PDF_NAME)})
  ) WHERE rn = 1
),
{R.file_documents_sql("latest")},
{R.invoice_records_sql("(SELECT * FROM fdocs WHERE readable)", "file_id, path")}
SELECT path, CAST(line_no AS INTEGER) AS line_no, file_id, {R.STANDARD_COLUMNS} FROM lin"""

CURRENT_DOCUMENT_LINES_SQL = f"""WITH {R.CURRENT_TEXTS},
{R.invoice_records_sql("cur", "doc_id, received_at")}
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, received_at, {R.STANDARD_COLUMNS} FROM lin"""
