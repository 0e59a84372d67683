"""Sinks read back what they wrote; the extraction plan stays free of shuffles and Python."""

import datetime as dt
import os

from pyspark.sql import functions as F

from billsift.operators import invoices as I
from billsift.operators.profiles import STANDARD
from billsift.sources import tables


def test_text_to_lines_plan_has_no_shuffle_and_no_python(spark, sf001):
    texts = tables.invoice_texts(spark, sf001)
    lines = I.extract_lines(texts, STANDARD, ("doc_id",))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    texts = tables.invoice_texts(spark, sf001)
    lines = I.extract_lines(texts, STANDARD, ("doc_id",))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_header_regexes_run_once_per_document(spark, sf001):
    # The item array is exploded in a projection after the headers are computed.
    texts = tables.invoice_texts(spark, sf001)
    lines = I.extract_lines(texts, STANDARD, ("doc_id",))
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    generate = plan.index("Generate")
    assert "regexp_extract(" in plan[generate:] and "regexp_extract(" not in plan[:generate].split("Project")[1]


def test_filters_on_documents_reach_the_scan(spark, sf001):
    from billsift.operators import uploads as U

    docs = U.pdf_documents(tables.invoice_files(spark, sf001), ("file_id",))
    plan = docs.where(F.col("file_id") < 100)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(file_id,100)" in plan.split("PushedFilters:")[1].split("]")[0]


def test_consolidate_keeps_every_row(spark, sf001):
    from collections import Counter

    texts = tables.invoice_texts(spark, sf001)
    a = I.extract_lines(texts.where("channel = 'email'"), STANDARD)
    b = I.extract_lines(texts.where("channel <> 'email'"), STANDARD)
    both = I.consolidate(a, b, a)
    rows_a = Counter(tuple(r) for r in a.collect())
    want = rows_a + rows_a + Counter(tuple(r) for r in b.collect())
    assert Counter(tuple(r) for r in both.collect()) == want


def test_recomputing_one_upload_month_adds_late_files_only_there(spark, sf001, tmp_path):
    from collections import Counter

    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from billsift.plans import file_jobs as FJ

    full = Counter(tuple(r) for r in FJ.lines_by_upload_month_job(spark, sf001).collect())
    months = sorted({r[0] for r in full})
    month = months[len(months) // 2]
    # Made-up late arrivals: the chosen month's uploads with an odd file_id have not landed yet.
    table = pq.read_table(tables.table_path(sf001, "invoice_files"))
    in_month = pc.and_(
        pc.equal(pc.year(table["modification_time"]), month.year),
        pc.equal(pc.month(table["modification_time"]), month.month),
    )
    late = pc.and_(in_month, pc.equal(pc.bit_wise_and(table["file_id"], pa.scalar(1, pa.int64())), 1))
    early_dir = tmp_path / "early"
    early_dir.mkdir()
    pq.write_table(table.filter(pc.invert(late)), early_dir / "invoice_files.parquet")

    early = Counter(tuple(r) for r in FJ.lines_by_upload_month_job(spark, str(early_dir)).collect())
    assert early != full
    assert {k: v for k, v in early.items() if k[0] != month} == {k: v for k, v in full.items() if k[0] != month}
    after = Counter(tuple(r) for r in FJ.recompute_upload_month(spark, sf001, month).collect())
    assert after == full
