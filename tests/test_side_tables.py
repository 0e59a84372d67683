"""Jobs that write more than they return: issues alongside lines, quarantine tables, the split of
annotated examples."""

from collections import Counter
from pathlib import Path

from billsift.plans import file_jobs as FJ
from billsift.plans import text_jobs as TJ
from billsift.plans.storage import output_path
from billsift.sources import tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_file_issues_are_written_alongside_the_lines(spark, sf001):
    FJ.consolidate_invoices_job(spark, sf001)
    written = spark.read.parquet(output_path(spark, "consolidate_invoices", "issues"))
    assert bag(written) == bag(FJ.file_extraction_issues_job(spark, sf001))


def test_text_issues_are_written_alongside_the_lines(spark, sf001):
    TJ.consolidate_invoice_texts_job(spark, sf001)
    written = spark.read.parquet(output_path(spark, "consolidate_invoice_texts", "issues"))
    assert bag(written) == bag(TJ.text_extraction_issues_job(spark, sf001))


def test_quarantine_table_holds_every_set_aside_file(spark, sf001):
    returned = FJ.quarantine_unreadable_files_job(spark, sf001)
    written = spark.read.parquet(output_path(spark, "quarantine", "files"))
    assert bag(written) == bag(returned)
    files = tables.invoice_files(spark, sf001)
    kept = files.join(returned.select("file_id"), "file_id", "left_anti")
    assert kept.count() + returned.count() == files.count()


def test_per_file_outputs_and_printed_mismatches(spark, sf001):
    from pyspark.sql import functions as F

    from billsift.operators import invoices as I
    from billsift.operators import uploads as U
    from billsift.operators.profiles import PRINTED
    from billsift.sources.files import select_pdf_files

    compact = FJ.workbook_per_file_compact_job(spark, sf001)
    names = {r.output_name for r in compact.select("output_name").distinct().collect()}
    folders = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        output_path(spark, "workbooks_compact")
    ).select("path").collect()
    assert names and all(n.endswith("_details.xlsx") or ".pdf" not in n for n in names)
    assert len({p.path.split("output_name=")[1].split("/")[0] for p in folders}) == len(names)

    FJ.workbook_per_file_printed_job(spark, sf001)
    issues = spark.read.parquet(output_path(spark, "workbooks_printed", "_issues"))
    current = U.current_uploads(select_pdf_files(tables.invoice_files(spark, sf001)))
    records = I.extract_invoices(U.pdf_documents(current, ("file_id", "path")), PRINTED, ("file_id",))
    want = {r.file_id for r in records.where(F.col("n_hsn") != F.col("n_items")).collect()}
    assert {r.file_id for r in issues.collect()} == want
    assert {r.issue for r in issues.collect()} <= {"length_mismatch"}
