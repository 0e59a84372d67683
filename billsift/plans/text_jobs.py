"""Jobs over invoices received as text; each takes ``(spark, tables_dir)``.

Every input row is its own document (a repeated delivery gives its lines again); NULL text is the
empty document. ``doc_id`` and ``received_at`` are carried as the key of every output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.functions import items as L
from billsift.functions.text import flatten_newlines, preview, text_or_empty
from billsift.operators import invoices as I
from billsift.operators.issues import extraction_issues
from billsift.operators.profiles import COMPACT, PRINTED, STANDARD
from billsift.plans import duckdb_rules as R
from billsift.plans.storage import output_path
from billsift.sinks import writers as W
from billsift.sources import tables

TEXT_KEYS = ("doc_id", "received_at")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.invoice_texts(spark, tables_dir)


def text_issues(texts: DataFrame, keys=TEXT_KEYS) -> DataFrame:
    """no_items, bad_number and length_mismatch for each invoice text row."""
    text = text_or_empty(F.col("text"))
    records = texts.select(
        *keys,
        L.STANDARD.items(text).alias("items"),
        (L.PRINTED.count(text) != F.size(L.hsn_codes(text))).alias("_mismatch"),
    ).withColumn("n_items", F.size("items"))
    return extraction_issues(records, list(keys), mismatch_col="_mismatch")


def consolidate_invoice_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digitised invoice texts to the consolidated standard line table, with issues alongside."""
    texts = _texts(spark, tables_dir)
    lines = I.extract_lines(texts, STANDARD, TEXT_KEYS)
    base = output_path(spark, "consolidate_invoice_texts")
    W.write_table(text_issues(texts), f"{base}/issues")
    return W.write_consolidated(lines, f"{base}/lines")


def consolidate_invoice_texts_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digitised invoice texts to lines with the 17 compact columns, no dash cleanup."""
    return I.extract_lines(_texts(spark, tables_dir), COMPACT, TEXT_KEYS)


def printed_lines_from_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digitised invoice texts under the printed layout, with station and positional HSN codes."""
    return I.extract_lines(_texts(spark, tables_dir), PRINTED, TEXT_KEYS)


def invoice_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per invoice text: the 15 standard header fields and the item count."""
    text = text_or_empty(F.col("text"))
    return _texts(spark, tables_dir).select(
        *TEXT_KEYS,
        *[rule.column(text) for rule in STANDARD.headers],
        L.STANDARD.count(text).alias("n_items"),
    )


def text_extraction_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems per invoice text row: no_items, bad_number (per item), length_mismatch."""
    return text_issues(_texts(spark, tables_dir))


def text_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First thousand characters of each invoice text, for inspection."""
    return _texts(spark, tables_dir).select(*TEXT_KEYS, preview(F.col("text"), 1000).alias("preview"))


def flatten_newlines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice texts with each line feed turned into a space; offsets do not move."""
    return _texts(spark, tables_dir).select(*TEXT_KEYS, flatten_newlines(F.col("text")).alias("text"))


def export_lines_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated standard lines as delimited text with display headers, read back."""
    lines = I.extract_lines(_texts(spark, tables_dir), STANDARD, TEXT_KEYS)
    return W.export_csv(lines, output_path(spark, "export_lines_csv"))


# SQL (DuckDB, tables as views under their names) stating what the jobs above return.
_TEXT_RECORDS = "WITH " + R.invoice_records_sql("invoice_texts", "doc_id, received_at")

STANDARD_TEXT_LINES_SQL = f"""{_TEXT_RECORDS}
SELECT doc_id, received_at, CAST(line_no AS INTEGER) AS line_no, {R.STANDARD_COLUMNS} FROM lin"""

TEXT_HEADERS_SQL = f"""{_TEXT_RECORDS}
SELECT doc_id, received_at, company_name, invoice_no, fssai, date_of_invoice, gstin_no, gstin,
  pan_no, tan_no, std, shipped_to, transport, place_of_supply, vehicle_no, licence_no, mobile_no,
  CAST(len(g_goods_description) AS INTEGER) AS n_items
FROM rec"""

TEXT_ISSUES_SQL = f"""WITH rec AS (
  SELECT doc_id, received_at,
    regexp_extract_all(coalesce(text, ''), {R.q(R.ITEM)}, 5) AS g_quintal,
    regexp_extract_all(coalesce(text, ''), {R.q(R.ITEM)}, 6) AS g_rate,
    len(regexp_extract_all(coalesce(text, ''), {R.q(R.HSN_CODE)}, 1)) AS n_codes,
    len(regexp_extract_all(coalesce(text, ''), {R.q(R.PRINTED_ITEM)}, 0)) AS n_printed
  FROM invoice_texts
)
{R.issues_sql("rec", "doc_id, received_at", "SELECT doc_id, received_at, 'length_mismatch', NULL FROM rec WHERE n_codes <> n_printed")}"""

TEXT_PREVIEW_SQL = """SELECT doc_id, received_at, coalesce(substring(text, 1, 1000), '') AS preview
FROM invoice_texts"""

FLATTEN_NEWLINES_SQL = """SELECT doc_id, received_at, replace(text, chr(10), ' ') AS text
FROM invoice_texts"""

COMPACT_TEXT_LINES_SQL = f"""WITH {R.invoice_records_sql("invoice_texts", "doc_id, received_at", "compact")}
SELECT doc_id, received_at, CAST(line_no AS INTEGER) AS line_no, {R.COMPACT_COLUMNS} FROM lin"""

PRINTED_TEXT_LINES_SQL = f"""WITH {R.invoice_records_sql("invoice_texts", "doc_id, received_at", "printed")}
SELECT doc_id, received_at, CAST(line_no AS INTEGER) AS line_no, {R.PRINTED_COLUMNS} FROM lin"""
