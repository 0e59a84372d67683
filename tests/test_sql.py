"""Each job against the DuckDB SQL beside it that states what it returns, on the sf0.01 tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from billsift.plans import file_jobs as FJ
from billsift.plans import register_jobs as GR
from billsift.plans import report_jobs as RJ
from billsift.plans import stream_jobs as SJ
from billsift.plans import tagger_jobs as GJ
from billsift.plans import text_jobs as TJ
from billsift.plans import upsert_jobs as UJ

CASES = {
    "standard_text_lines": (TJ.consolidate_invoice_texts_job, TJ.STANDARD_TEXT_LINES_SQL),
    "text_headers": (TJ.invoice_headers_job, TJ.TEXT_HEADERS_SQL),
    "text_issues": (TJ.text_extraction_issues_job, TJ.TEXT_ISSUES_SQL),
    "text_preview": (TJ.text_preview_job, TJ.TEXT_PREVIEW_SQL),
    "flatten_newlines": (TJ.flatten_newlines_job, TJ.FLATTEN_NEWLINES_SQL),
    "export_lines_csv": (TJ.export_lines_csv_job, TJ.STANDARD_TEXT_LINES_SQL),
    "compact_text_lines": (TJ.consolidate_invoice_texts_compact_job, TJ.COMPACT_TEXT_LINES_SQL),
    "printed_text_lines": (TJ.printed_lines_from_texts_job, TJ.PRINTED_TEXT_LINES_SQL),
    "stream_file_lines": (SJ.stream_file_lines_job, FJ.CONSOLIDATE_INVOICES_SQL),
    "stream_text_lines": (SJ.stream_text_lines_job, TJ.STANDARD_TEXT_LINES_SQL),
    "daily_intake": (SJ.daily_intake_stream_job, SJ.DAILY_INTAKE_SQL),
    "issue_counts": (SJ.issue_counts_stream_job, SJ.ISSUE_COUNTS_SQL),
    "invoice_register": (GR.invoice_register_job, GR.INVOICE_REGISTER_SQL),
    "current_upload_lines": (UJ.upsert_lines_by_path_job, UJ.CURRENT_UPLOAD_LINES_SQL),
    "current_document_lines": (UJ.upsert_lines_by_doc_job, UJ.CURRENT_DOCUMENT_LINES_SQL),
}
for _name in dir(RJ):
    if _name.endswith("_SQL"):
        CASES[_name.lower()] = (getattr(RJ, _name[: -len("_SQL")].lower() + "_job"), getattr(RJ, _name))
for _name in dir(GJ):
    if _name.endswith("_SQL"):
        CASES[_name.lower()] = (getattr(GJ, _name[: -len("_SQL")].lower() + "_job"), getattr(GJ, _name))
for _name in dir(FJ):
    if _name.endswith("_SQL"):
        CASES[_name.lower()] = (getattr(FJ, _name[: -len("_SQL")].lower() + "_job"), getattr(FJ, _name))

TABLES = ("invoice_texts", "invoice_files", "annotated_examples")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.11g}")
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_sql(spark, sf01, duck, case):
    job, sql = CASES[case]
    got_df = job(spark, sf01)
    got = Counter(tuple(norm(v) for v in r) for r in got_df.collect())
    rel = duck.execute(sql)
    names = [d[0] for d in rel.description]
    assert names == got_df.columns
    want = Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want


@pytest.mark.parametrize("case", ["standard_text_lines", "compact_text_lines", "text_issues"])
def test_job_matches_sql_on_odd_rows(spark, odd, case):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW invoice_texts AS SELECT * FROM read_parquet('{odd}/invoice_texts.parquet')")
    job, sql = CASES[case]
    got = Counter(tuple(norm(v) for v in r) for r in job(spark, odd).collect())
    assert got == Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())
