"""Jobs over the upload log of invoice files; each takes ``(spark, tables_dir)``.

Pages come from the stand-in JSON of each upload, decoded in the JVM. Jobs that write tables put
them under the output root (see ``billsift.plans.storage``) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.functions.text import utc_month
from billsift.operators import invoices as I
from billsift.operators import uploads as U
from billsift.operators.issues import extraction_issues
from billsift.operators.profiles import COMPACT, PRINTED, STANDARD
from billsift.plans import duckdb_rules as R
from billsift.plans.storage import checkpoint, output_path
from billsift.sinks import writers as W
from billsift.sources import pages as P
from billsift.sources import tables
from billsift.sources.files import scan_documents, select_pdf_files

FILE_KEYS = ("file_id", "path")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.invoice_files(spark, tables_dir)


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_pages(select_pdf_files(_files(spark, tables_dir)))


def select_pdf_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that are invoice PDFs by name: file_id, path, modification_time, length."""
    return select_pdf_files(_files(spark, tables_dir)).select(
        "file_id", "path", "modification_time", "length"
    )


def decode_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text layer of every page of every PDF upload; an unreadable file gives one error row."""
    return P.page_rows(_decoded(spark, tables_dir), ["file_id"], "text")


def recognise_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recognised text of every page image of the PDF uploads; unreadable files give an error row."""
    return P.page_rows(_decoded(spark, tables_dir), ["file_id"], "scan")


def assemble_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text per readable PDF upload: page text layers joined in order, no separator."""
    docs = P.documents(_decoded(spark, tables_dir), ["file_id"], fallback=False)
    return docs.where(F.col("error").isNull()).select("file_id", "text")


def documents_with_fallback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document text per PDF upload, from the scans only when the whole text layer is blank."""
    return P.documents(_decoded(spark, tables_dir), list(FILE_KEYS))


def page_stats_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, blank pages and characters of every readable PDF upload."""
    return P.page_stats(_decoded(spark, tables_dir), ["file_id"])


def _standard_records(spark: SparkSession, tables_dir: str, keys=FILE_KEYS) -> DataFrame:
    docs = U.pdf_documents(_files(spark, tables_dir), keys)
    return I.extract_invoices(docs, STANDARD, (*keys, "used_ocr", "error"))


def _write_lines_and_issues(records: DataFrame, base: str, keys: tuple[str, ...], issue_key: str) -> DataFrame:
    """Consolidated lines of stored records, replacing any earlier table, with their issues alongside."""
    W.write_table(extraction_issues(records, [issue_key], error_col="error", ocr_col="used_ocr"), f"{base}/issues")
    return W.write_consolidated(I.invoice_lines(records, STANDARD, keys), f"{base}/lines")


def pdf_folder_to_lines(
    spark: SparkSession,
    folder: str,
    target: str,
    decoder: Callable[[bytes], Sequence[str]],
    recogniser: Callable[[bytes], Sequence[str]],
    partitions: int | None = None,
) -> DataFrame:
    """Every PDF under ``folder`` to one table of billed lines under ``target``, with its issues alongside.

    ``decoder`` and ``recogniser`` give a file's page texts from its bytes, by whatever PDF and OCR
    libraries the cluster has; scans are recognised only where the whole text layer is blank, spread over
    ``partitions`` tasks. A file that cannot be read becomes an issue, and the others go on.
    """
    docs = P.documents_with_fallback_using(scan_documents(spark, folder), decoder, recogniser, ("path",), partitions=partitions)
    records = checkpoint(I.extract_invoices(docs, STANDARD, ("path", "used_ocr", "error")))
    return _write_lines_and_issues(records, target, ("path",), "path")


def consolidate_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: every uploaded invoice PDF to one table of billed lines, 22 standard columns.

    The per-file records are checkpointed once and feed both outputs: the consolidated lines
    (replacing any earlier table) and the per-file issues written alongside.
    """
    records = checkpoint(_standard_records(spark, tables_dir))
    return _write_lines_and_issues(records, output_path(spark, "consolidate_invoices"), FILE_KEYS, "file_id")


def consolidate_invoices_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older batch job: uploaded PDFs to the 17 compact columns, without dash cleanup."""
    docs = U.pdf_documents(_files(spark, tables_dir), FILE_KEYS)
    lines = I.extract_lines(docs, COMPACT, FILE_KEYS)
    return W.write_consolidated(lines, output_path(spark, "consolidate_invoices_compact", "lines"))


def file_invoice_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header record per PDF upload, including files without items and unreadable files."""
    records = _standard_records(spark, tables_dir)
    readable = F.col("error").isNull()
    return records.select(
        *FILE_KEYS,
        readable.alias("readable"),
        "used_ocr",
        *[F.when(readable, F.col(h)).alias(h) for h in STANDARD.header_names],
        F.when(readable, F.col("n_items")).otherwise(F.lit(0)).cast("int").alias("n_items"),
    )


def file_extraction_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems per PDF upload: decode_error, ocr_used, no_items, bad_number."""
    records = _standard_records(spark, tables_dir)
    return extraction_issues(records, ["file_id"], error_col="error", ocr_col="used_ocr")


def quarantine_unreadable_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads set aside with a reason (not_pdf, empty, unreadable), written to their own table."""
    quarantined = U.quarantine_reasons(_files(spark, tables_dir))
    return W.write_table(quarantined, output_path(spark, "quarantine", "files"))


def ocr_share_by_folder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload folder: PDFs, unreadable ones, ones that needed recognition, and the OCR share."""
    docs = P.documents(_decoded(spark, tables_dir), ["path"])
    return (
        docs.groupBy(U.folder_of("path").alias("folder"))
        .agg(
            F.count("*").cast("int").alias("n_files"),
            F.count_if(F.col("error").isNotNull()).cast("int").alias("n_unreadable"),
            F.count_if(F.col("used_ocr")).cast("int").alias("n_ocr"),
        )
        .withColumn("ocr_share", F.col("n_ocr") / F.col("n_files"))
    )


def ocr_field_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the scans reproduce each header field of PDFs that also have a text layer."""
    decoded = _decoded(spark, tables_dir).where(F.col("error").isNull())
    layer = P.joined(F.col("pages"), "text")
    scans = P.joined(F.col("pages"), "scan")
    both = decoded.select(layer.alias("layer"), scans.alias("scans")).where(
        ~P.is_blank(F.col("layer"))
    )
    names = STANDARD.header_names
    compared = both.select(
        *[
            (rule.column(F.col("layer")) == rule.column(F.col("scans"))).alias(rule.name)
            for rule in STANDARD.headers
        ]
    )
    totals = compared.agg(
        F.count("*").alias("n_files"), *[F.count_if(F.col(n)).alias(n) for n in names]
    )
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr("n_files", f"stack({len(names)}, {stacked}) as (field, n_equal)").select(
        "field",
        F.col("n_files").cast("int").alias("n_files"),
        F.col("n_equal").cast("int").alias("n_equal"),
        F.try_divide("n_equal", "n_files").alias("agreement"),
    )


def _output_name(path_col: str = "path"):
    """The spreadsheet name of a file: every lower-case ``.pdf`` becomes ``_details.xlsx``."""
    return F.replace(F.col(path_col), F.lit(".pdf"), F.lit("_details.xlsx"))


def workbook_per_file_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One output per uploaded PDF (latest upload of a path), compact columns."""
    files = _files(spark, tables_dir)
    # Lines are extracted where the files lie, so that no file bytes are shuffled to find the latest.
    lines = I.extract_lines(U.pdf_documents(files, FILE_KEYS), COMPACT, FILE_KEYS)
    lines = lines.join(U.current_ids(select_pdf_files(files)), "file_id", "left_semi")
    named = lines.select(_output_name().alias("output_name"), *lines.columns).drop("path")
    return W.write_per_document(named, output_path(spark, "workbooks_compact"), "output_name")


def workbook_per_file_printed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One output per uploaded PDF under the printed layout; length mismatches are reported."""
    files = _files(spark, tables_dir)
    records = I.extract_invoices(U.pdf_documents(files, FILE_KEYS), PRINTED, FILE_KEYS)
    records = checkpoint(records.join(U.current_ids(select_pdf_files(files)), "file_id", "left_semi"))
    mismatches = records.where(F.col("n_hsn") != F.col("n_items")).select(
        "file_id", F.lit("length_mismatch").alias("issue"), F.lit(None).cast("string").alias("detail")
    )
    base = output_path(spark, "workbooks_printed")
    W.write_table(mismatches, f"{base}/_issues")
    lines = I.invoice_lines(records, PRINTED, FILE_KEYS)
    named = lines.select(_output_name().alias("output_name"), *lines.columns).drop("path")
    return W.write_per_document(named, f"{base}/tables", "output_name")


def lines_by_upload_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard lines of uploaded PDFs written partitioned by upload month.

    Rewriting a month replaces only that month's folder (dynamic partition overwrite), so a month
    that receives late files can be recomputed alone with ``W.write_months``.
    """
    files = _files(spark, tables_dir)
    lines = upload_month_lines(files)
    return W.write_months(lines, output_path(spark, "lines_by_upload_month"))


def recompute_upload_month(spark: SparkSession, tables_dir: str, month: "datetime.date") -> DataFrame:
    """Rewrite one upload month of the ``lines_by_upload_month`` table, e.g. after late files landed.

    Only uploads whose UTC modification time falls in that month are read (a range filter the
    Parquet scan evaluates against row-group statistics), and only that month's folder is
    replaced; every other month is left as it was. Returns the whole table as stored.
    """
    import datetime as dt

    lo = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    files = _files(spark, tables_dir).where(
        (F.col("modification_time") >= F.lit(lo)) & (F.col("modification_time") < F.lit(hi))
    )
    path = output_path(spark, "lines_by_upload_month")
    return W.write_month(upload_month_lines(files), path, month.replace(day=1))


def upload_month_lines(files: DataFrame) -> DataFrame:
    """Standard lines of PDF uploads with ``upload_month`` (first day of the UTC month)."""
    keys = ("file_id", "path", "upload_month")
    with_month = files.withColumn("upload_month", utc_month(F.col("modification_time")))
    docs = U.pdf_documents(with_month, keys)
    lines = I.extract_lines(docs, STANDARD, keys)
    return lines.select("upload_month", "file_id", "path", *[c for c in lines.columns if c not in keys])


def upload_history_by_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path: uploads, distinct contents, first and last time, current file and its length."""
    return U.upload_history(_files(spark, tables_dir))


def duplicate_file_contents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads whose bytes are identical to another upload's, under any path."""
    return U.duplicate_contents(_files(spark, tables_dir))





# SQL (DuckDB, tables as views under their names) stating what the jobs above return.
_FILE_RECORDS = f"""WITH {R.FILE_DOCUMENTS},
{R.invoice_records_sql("(SELECT * FROM fdocs WHERE readable)", "file_id, path, modification_time, used_ocr")}"""

SELECT_PDF_FILES_SQL = f"""SELECT file_id, path, modification_time, length FROM invoice_files
WHERE regexp_matches(path, {R.q(R.PDF_NAME)})"""

UPLOAD_HISTORY_BY_PATH_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, file_id DESC) AS rn
  FROM invoice_files
)
SELECT path, CAST(count(*) AS INTEGER) AS n_uploads, CAST(count(DISTINCT content) AS INTEGER) AS n_contents,
  min(modification_time) AS first_time, max(modification_time) AS last_time,
  max(CASE WHEN rn = 1 THEN file_id END) AS current_file_id,
  max(CASE WHEN rn = 1 THEN length END) AS current_length
FROM r GROUP BY path"""

DUPLICATE_FILE_CONTENTS_SQL = """WITH g AS (
  SELECT content, count(*) AS n, min(file_id) AS f FROM invoice_files GROUP BY content HAVING count(*) >= 2
)
SELECT file_id, path, CAST(n AS INTEGER) AS group_size, f AS first_file_id
FROM invoice_files JOIN g USING (content)"""

ASSEMBLE_DOCUMENTS_SQL = f"""WITH {R.FILE_DOCUMENTS}
SELECT file_id, layer AS text FROM fdocs WHERE readable"""

PAGE_STATS_BY_FILE_SQL = f"""WITH {R.FILE_DOCUMENTS}
SELECT file_id, CAST(n_pages AS INTEGER) AS n_pages,
  CAST(len(list_filter(page_texts, lambda x: NOT regexp_matches(x, {R.q(f'[^{R.WS}]')}))) AS INTEGER) AS n_blank,
  CAST(length(layer) AS BIGINT) AS n_chars
FROM fdocs WHERE readable"""

OCR_SHARE_BY_FOLDER_SQL = f"""WITH {R.FILE_DOCUMENTS}
SELECT regexp_extract(path, '(?s)^(.*)/', 1) AS folder, CAST(count(*) AS INTEGER) AS n_files,
  CAST(count_if(NOT readable) AS INTEGER) AS n_unreadable, CAST(count_if(used_ocr) AS INTEGER) AS n_ocr,
  count_if(used_ocr) / count(*) AS ocr_share
FROM fdocs GROUP BY ALL"""

QUARANTINE_UNREADABLE_FILES_SQL = f"""WITH {R.FILE_DOCUMENTS}
SELECT f.file_id, f.path, f.length,
  CASE WHEN NOT regexp_matches(f.path, {R.q(R.PDF_NAME)}) THEN 'not_pdf'
    WHEN octet_length(f.content) = 0 THEN 'empty'
    WHEN NOT d.readable THEN 'unreadable' END AS reason
FROM invoice_files f LEFT JOIN fdocs d USING (file_id)
WHERE NOT regexp_matches(f.path, {R.q(R.PDF_NAME)}) OR octet_length(f.content) = 0 OR NOT d.readable"""

CONSOLIDATE_INVOICES_SQL = f"""{_FILE_RECORDS}
SELECT file_id, path, CAST(line_no AS INTEGER) AS line_no, {R.STANDARD_COLUMNS} FROM lin"""

LINES_BY_UPLOAD_MONTH_SQL = f"""{_FILE_RECORDS}
SELECT CAST(date_trunc('month', timezone('UTC', modification_time)) AS DATE) AS upload_month, file_id, path,
  CAST(line_no AS INTEGER) AS line_no, {R.STANDARD_COLUMNS}
FROM lin"""

FILE_INVOICE_HEADERS_SQL = f"""WITH {R.FILE_DOCUMENTS},
{R.invoice_records_sql("fdocs", "file_id, path, readable, used_ocr")}
SELECT file_id, path, readable, used_ocr,
  {", ".join(f"CASE WHEN readable THEN {c} END AS {c}" for c in (
      "company_name", "invoice_no", "fssai", "date_of_invoice", "gstin_no", "gstin", "pan_no", "tan_no", "std",
      "shipped_to", "transport", "place_of_supply", "vehicle_no", "licence_no", "mobile_no"))},
  CAST(CASE WHEN readable THEN len(g_goods_description) ELSE 0 END AS INTEGER) AS n_items
FROM rec"""

FILE_EXTRACTION_ISSUES_SQL = f"""{_FILE_RECORDS}
SELECT file_id, 'decode_error' AS issue, NULL AS detail FROM fdocs WHERE NOT readable
UNION ALL
SELECT file_id, 'ocr_used', NULL FROM fdocs WHERE used_ocr
UNION ALL
SELECT file_id, issue, detail FROM ({R.issues_sql("rec", "file_id")})"""

OCR_FIELD_AGREEMENT_SQL = f"""WITH {R.FILE_DOCUMENTS},
both_texts AS (
  SELECT file_id, layer, scans FROM fdocs WHERE readable AND regexp_matches(layer, {R.q(f'[^{R.WS}]')})
),
lay AS (SELECT file_id, {R.headers_sql("layer")} FROM both_texts),
sca AS (SELECT file_id, {R.headers_sql("scans")} FROM both_texts),
u AS (
  SELECT field, l.v = s.v AS same FROM
    (UNPIVOT lay ON COLUMNS(* EXCLUDE (file_id)) INTO NAME field VALUE v) l
    JOIN (UNPIVOT sca ON COLUMNS(* EXCLUDE (file_id)) INTO NAME field VALUE v) s USING (file_id, field)
)
SELECT field, CAST(count(*) AS INTEGER) AS n_files, CAST(count_if(same) AS INTEGER) AS n_equal,
  count_if(same) / count(*) AS agreement
FROM u GROUP BY field"""

CONSOLIDATE_INVOICES_COMPACT_SQL = f"""WITH {R.FILE_DOCUMENTS},
{R.invoice_records_sql("(SELECT * FROM fdocs WHERE readable)", "file_id, path", "compact")}
SELECT file_id, path, CAST(line_no AS INTEGER) AS line_no, {R.COMPACT_COLUMNS} FROM lin"""

_LATEST_UPLOADS = f"""latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, file_id DESC) AS rn
    FROM invoice_files WHERE regexp_matches(path, {R.q(R.PDF_NAME)})
  ) WHERE rn = 1
)"""

WORKBOOK_PER_FILE_COMPACT_SQL = f"""WITH {_LATEST_UPLOADS},
{R.file_documents_sql("latest")},
{R.invoice_records_sql("(SELECT * FROM fdocs WHERE readable)", "file_id, path", "compact")}
SELECT replace(path, '.pdf', '_details.xlsx') AS output_name, file_id, CAST(line_no AS INTEGER) AS line_no,
  {R.COMPACT_COLUMNS}
FROM lin"""

WORKBOOK_PER_FILE_PRINTED_SQL = f"""WITH {_LATEST_UPLOADS},
{R.file_documents_sql("latest")},
{R.invoice_records_sql("(SELECT * FROM fdocs WHERE readable)", "file_id, path", "printed")}
SELECT replace(path, '.pdf', '_details.xlsx') AS output_name, file_id, CAST(line_no AS INTEGER) AS line_no,
  {R.PRINTED_COLUMNS}
FROM lin"""

DECODE_PAGES_SQL = f"""WITH {R.FILE_DOCUMENTS}
SELECT file_id, CAST(i AS INTEGER) AS page_no, page_texts[i] AS text, NULL AS error
FROM fdocs, range(1, len(page_texts) + 1) AS r(i) WHERE readable
UNION ALL
SELECT file_id, NULL, NULL, error FROM fdocs WHERE NOT readable"""

RECOGNISE_PAGES_SQL = f"""WITH {R.FILE_DOCUMENTS}
SELECT file_id, CAST(i AS INTEGER) AS page_no, page_scans[i] AS text, NULL AS error
FROM fdocs, range(1, len(page_scans) + 1) AS r(i) WHERE readable
UNION ALL
SELECT file_id, NULL, NULL, error FROM fdocs WHERE NOT readable"""

DOCUMENTS_WITH_FALLBACK_SQL = f"""WITH {R.FILE_DOCUMENTS}
SELECT file_id, path, text, used_ocr, error FROM fdocs"""
