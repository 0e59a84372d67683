"""The register of received invoices, over texts and uploads together; takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.operators import invoices as I
from billsift.operators.analytics import with_line_stats
from billsift.operators.profiles import STANDARD
from billsift.operators.uploads import pdf_documents
from billsift.plans import duckdb_rules as R
from billsift.plans.report_jobs import current_texts
from billsift.sources import tables

INVOICE = ("gstin_no", "invoice_no", "date_of_invoice")


def invoice_register(documents: DataFrame) -> DataFrame:
    """Each invoice once, known by supplier GSTIN, number and date; documents that lack one of them are left out.

    ``documents`` has ``text``, ``is_text`` (received as text, not as a file), ``id`` and ``received_at``.
    Company, lines and billed value are those of the document received last, on equal times of a text
    before a file, then of the larger id. Only these few values of a document are shuffled.
    """
    records = with_line_stats(I.extract_invoices(documents, STANDARD, ("is_text", "id", "received_at")))
    known = records.where(" and ".join(f"{c} <> ''" for c in INVOICE))
    last = F.max(F.struct("received_at", "is_text", "id", "company_name", "n_lines", "total_amount"))
    register = known.groupBy(*INVOICE).agg(
        F.count_if("is_text").cast("int").alias("n_texts"),
        F.count_if(~F.col("is_text")).cast("int").alias("n_files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        last.alias("_last"),
    )
    return register.select(
        *INVOICE, "_last.company_name", "n_texts", "n_files", "first_received", "last_received", "_last.n_lines", "_last.total_amount"
    )


def invoice_register_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One register of all received invoices: current texts and readable PDF uploads."""
    texts = current_texts(spark, tables_dir).select(F.lit(True).alias("is_text"), F.col("doc_id").alias("id"), "received_at", "text")
    files = pdf_documents(tables.invoice_files(spark, tables_dir), ("file_id", "modification_time")).where("error is null")
    files = files.select(F.lit(False).alias("is_text"), F.col("file_id").alias("id"), F.col("modification_time").alias("received_at"), "text")
    return invoice_register(texts.unionByName(files))


# SQL (DuckDB, tables as views under their names) stating what the job returns.
INVOICE_REGISTER_SQL = f"""WITH {R.CURRENT_TEXTS},
{R.FILE_DOCUMENTS},
docs AS (
  SELECT true AS is_text, doc_id AS id, received_at, text FROM cur
  UNION ALL SELECT false, file_id, modification_time, text FROM fdocs WHERE readable
),
{R.invoice_records_sql("docs", "is_text, id, received_at")},
st AS (
  SELECT r.is_text, r.id, r.received_at, r.gstin_no, r.invoice_no, r.date_of_invoice, r.company_name,
    count(l.line_no) AS n_lines, coalesce(sum(l.amount), 0.0) AS total
  FROM rec r LEFT JOIN lin l ON l.id = r.id AND l.is_text = r.is_text
  WHERE r.gstin_no <> '' AND r.invoice_no <> '' AND r.date_of_invoice <> ''
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY gstin_no, invoice_no, date_of_invoice ORDER BY received_at DESC, is_text DESC, id DESC
  ) AS rn
  FROM st
)
SELECT gstin_no, invoice_no, date_of_invoice, max(company_name) FILTER (WHERE rn = 1) AS company_name,
  CAST(count_if(is_text) AS INTEGER) AS n_texts, CAST(count_if(NOT is_text) AS INTEGER) AS n_files,
  min(received_at) AS first_received, max(received_at) AS last_received,
  CAST(max(n_lines) FILTER (WHERE rn = 1) AS INTEGER) AS n_lines, max(total) FILTER (WHERE rn = 1) AS total_amount
FROM ranked GROUP BY gstin_no, invoice_no, date_of_invoice"""
