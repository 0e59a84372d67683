"""Jobs that read the intake tables as streams; each takes ``(spark, tables_dir)``.

Each job processes every row that has landed so far (``availableNow``) and returns its output
table as stored. Progress is kept in a checkpoint folder beside the output, so running a job again
picks up only new files and never processes a committed file twice. Outputs are kept apart per
input table, in a folder named from the input's path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsift.operators import invoices as I
from billsift.operators import uploads as U
from billsift.operators.issues import extraction_issues
from billsift.operators.profiles import STANDARD
from billsift.plans import duckdb_rules as R
from billsift.plans.storage import exists, output_path, version_key
from billsift.sources import tables
from billsift.streaming import counts as C
from billsift.streaming import feeds

FILE_KEYS = ("file_id", "path")
TEXT_KEYS = ("doc_id", "received_at")

# Landed files per micro-batch: a backlog is worked off in bounded batches, each committed on its
# own, rather than in one batch as large as the backlog.
MAX_FILES_PER_TRIGGER = 1000


def file_lines_stream(
    spark: SparkSession, files_path: str, base: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Standard lines of newly landed PDF uploads, appended exactly once, issues alongside.

    Every micro-batch decodes its files once (the records are cached for the batch) and writes
    its lines and its issues under ``base``.
    """
    stream = feeds.table_stream(spark, files_path, max_files_per_trigger)
    lines_dir, issues_dir = f"{base}/lines", f"{base}/issues"

    def records_of(files: DataFrame) -> DataFrame:
        docs = U.pdf_documents(files, FILE_KEYS)
        return I.extract_invoices(docs, STANDARD, (*FILE_KEYS, "used_ocr", "error"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = records_of(batch).persist()
        try:
            feeds.write_batch(I.invoice_lines(records, STANDARD, FILE_KEYS), lines_dir, batch_id)
            issues = extraction_issues(records, ["file_id"], error_col="error", ocr_col="used_ocr")
            feeds.write_batch(issues, issues_dir, batch_id)
        finally:
            records.unpersist()

    feeds.run_available(stream, handle, f"{base}/checkpoint")
    schema = I.invoice_lines(records_of(stream), STANDARD, FILE_KEYS).schema
    return feeds.read_batches(spark, lines_dir, schema)


def text_lines_stream(
    spark: SparkSession, texts_path: str, base: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Standard lines of newly received invoice texts, appended to a Parquet table by the file
    sink, whose commit log makes every micro-batch land exactly once."""
    stream = feeds.table_stream(spark, texts_path, max_files_per_trigger)
    lines = I.extract_lines(stream, STANDARD, TEXT_KEYS)
    query = (
        lines.writeStream.format("parquet")
        .option("path", f"{base}/lines")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not exists(spark, f"{base}/lines"):
        return spark.createDataFrame([], lines.schema)
    return spark.read.schema(lines.schema).parquet(f"{base}/lines")


def daily_intake(
    spark: SparkSession, texts_path: str, base: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Running rows, documents and empty texts per UTC day and channel of the text feed."""
    stream = feeds.table_stream(spark, texts_path, max_files_per_trigger)
    partials_dir = f"{base}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        feeds.write_batch(C.intake_partials(batch), partials_dir, batch_id)

    feeds.run_available(stream, handle, f"{base}/checkpoint")
    partials = feeds.read_batches(spark, partials_dir, _schema(spark, C.INTAKE_PARTIALS))
    return C.intake_totals(partials)


def issue_counts(
    spark: SparkSession, files_path: str, base: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Running count of files per UTC day of upload and problem, from the upload feed."""
    stream = feeds.table_stream(spark, files_path, max_files_per_trigger)
    partials_dir = f"{base}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        feeds.write_batch(C.upload_issues(batch), partials_dir, batch_id)

    feeds.run_available(stream, handle, f"{base}/checkpoint")
    partials = feeds.read_batches(spark, partials_dir, _schema(spark, C.ISSUE_PARTIALS))
    return C.issue_totals(partials)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def stream_file_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly landed invoice PDFs to standard lines, exactly once across stops and restarts."""
    path = tables.table_path(tables_dir, tables.INVOICE_FILES)
    return file_lines_stream(spark, path, output_path(spark, "stream_file_lines", version_key(spark, path)))


def stream_text_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice texts to standard lines as they are received, exactly once across restarts."""
    path = tables.table_path(tables_dir, tables.INVOICE_TEXTS)
    return text_lines_stream(spark, path, output_path(spark, "stream_text_lines", version_key(spark, path)))


def daily_intake_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of invoice texts received per day and channel."""
    path = tables.table_path(tables_dir, tables.INVOICE_TEXTS)
    return daily_intake(spark, path, output_path(spark, "daily_intake_stream", version_key(spark, path)))


def issue_counts_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of upload problems per day from the file feed."""
    path = tables.table_path(tables_dir, tables.INVOICE_FILES)
    return issue_counts(spark, path, output_path(spark, "issue_counts_stream", version_key(spark, path)))


# SQL (DuckDB, tables as views under their names) stating what the running counts hold once every
# row has arrived. The line streams end equal to the batch jobs' lines.
DAILY_INTAKE_SQL = f"""SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, channel,
  count(*) AS n_rows, count(DISTINCT doc_id) AS n_docs,
  count_if(text IS NULL OR NOT regexp_matches(text, {R.q(f'[^{R.WS}]')})) AS n_empty
FROM invoice_texts GROUP BY ALL"""

ISSUE_COUNTS_SQL = f"""WITH {R.FILE_DOCUMENTS},
{R.invoice_records_sql("(SELECT * FROM fdocs WHERE readable)", "file_id")},
iss AS (
  SELECT file_id, 'decode_error' AS issue FROM fdocs WHERE NOT readable
  UNION ALL SELECT file_id, 'ocr_used' FROM fdocs WHERE used_ocr
  UNION ALL SELECT file_id, issue FROM ({R.issues_sql("rec", "file_id")})
  UNION ALL SELECT file_id, 'not_pdf' FROM invoice_files WHERE NOT regexp_matches(path, {R.q(R.PDF_NAME)})
)
SELECT CAST(timezone('UTC', f.modification_time) AS DATE) AS day, i.issue,
  count(DISTINCT i.file_id) AS n_files
FROM iss i JOIN invoice_files f USING (file_id) GROUP BY ALL"""
