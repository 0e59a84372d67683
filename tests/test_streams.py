"""Streams resume after a stop without loss or duplicates; upserts do not depend on batch order."""

from collections import Counter

import regex

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from billsift.operators import invoices as I
from billsift.operators import uploads as U
from billsift.operators import versions as V
from billsift.operators.profiles import STANDARD
from billsift.plans import stream_jobs as S
from billsift.plans import upsert_jobs as UJ
from billsift.sources import tables
from billsift.sources.files import select_pdf_files
from billsift.streaming import counts as C

SPACE_ONLY = regex.compile(r"\p{White_Space}*")


def land(src, folder, parts):
    """Split a Parquet table into ``parts`` files; returns a function that lands file i."""
    table = pq.read_table(src)
    n = table.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]

    def put(i):
        folder.mkdir(exist_ok=True)
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), folder / f"part-{i}.parquet")

    return put


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_text_lines_stream_resumes(spark, sf001, tmp_path):
    put = land(tables.table_path(sf001, "invoice_texts"), tmp_path / "in", 4)
    put(0)
    put(1)
    base = str(tmp_path / "out")
    first = S.text_lines_stream(spark, str(tmp_path / "in"), base, max_files_per_trigger=1)
    assert first.count() > 0
    put(2)
    put(3)
    S.text_lines_stream(spark, str(tmp_path / "in"), base, max_files_per_trigger=1)
    again = S.text_lines_stream(spark, str(tmp_path / "in"), base)
    want = I.extract_lines(tables.invoice_texts(spark, sf001), STANDARD, S.TEXT_KEYS)
    assert bag(again) == bag(want)


def test_file_lines_stream_resumes(spark, sf001, tmp_path):
    put = land(tables.table_path(sf001, "invoice_files"), tmp_path / "in", 3)
    put(0)
    base = str(tmp_path / "out")
    S.file_lines_stream(spark, str(tmp_path / "in"), base, max_files_per_trigger=1)
    put(1)
    put(2)
    got = S.file_lines_stream(spark, str(tmp_path / "in"), base, max_files_per_trigger=1)
    files = tables.invoice_files(spark, sf001)
    want = I.extract_lines(U.pdf_documents(files, S.FILE_KEYS), STANDARD, S.FILE_KEYS)
    assert bag(got) == bag(want)
    issues = spark.read.parquet(f"{base}/issues").drop("batch")
    assert issues.where(F.col("issue") == "decode_error").count() > 0


def test_running_counts_resume(spark, sf001, tmp_path):
    put = land(tables.table_path(sf001, "invoice_texts"), tmp_path / "texts", 2)
    put(0)
    base = str(tmp_path / "intake")
    S.daily_intake(spark, str(tmp_path / "texts"), base)
    put(1)
    got = S.daily_intake(spark, str(tmp_path / "texts"), base)
    # Timestamps read by pyarrow carry their UTC zone, independent of any session setting.
    rows = pq.read_table(tables.table_path(sf001, "invoice_texts")).to_pylist()
    want = {}
    for r in rows:
        key = (r["received_at"].date(), r["channel"])
        n, docs, empty = want.get(key, (0, set(), 0))
        blank = r["text"] is None or SPACE_ONLY.fullmatch(r["text"]) is not None
        want[key] = (n + 1, docs | {r["doc_id"]}, empty + blank)
    got_rows = {(r.day, r.channel): (r.n_rows, r.n_docs, r.n_empty) for r in got.collect()}
    assert {k: (v[0], len(v[1]), v[2]) for k, v in want.items()} == got_rows

    put_files = land(tables.table_path(sf001, "invoice_files"), tmp_path / "files", 2)
    put_files(0)
    base = str(tmp_path / "issues")
    S.issue_counts(spark, str(tmp_path / "files"), base)
    put_files(1)
    got = bag(S.issue_counts(spark, str(tmp_path / "files"), base))
    want = bag(C.issue_totals(C.upload_issues(tables.invoice_files(spark, sf001))))
    assert got == want


@pytest.fixture()
def session_tz(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def test_upload_days_are_utc_whatever_the_session_zone(spark, sf001, session_tz):
    files = tables.invoice_files(spark, sf001)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = bag(C.issue_totals(C.upload_issues(files)))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert bag(C.issue_totals(C.upload_issues(files))) == utc


def test_upserts_by_path_ignore_batch_order(spark, sf001, tmp_path):
    files = tables.invoice_files(spark, sf001)
    batches = UJ.quarter_batches(files, "modification_time")
    forward, backward = str(tmp_path / "f"), str(tmp_path / "b")
    for b in batches:
        UJ.merge_uploads(spark, forward, b)
    for b in reversed(batches):
        UJ.merge_uploads(spark, backward, b)
    empty = UJ.path_lines(files.limit(0))
    a = bag(UJ.upserts.current_lines(spark, forward, empty))
    b = bag(UJ.upserts.current_lines(spark, backward, empty))
    want = bag(UJ.path_lines(U.current_uploads(select_pdf_files(files))))
    assert a == b == want
    # A batch that is already applied changes nothing.
    assert not UJ.merge_uploads(spark, forward, batches[0])


def test_upserts_by_doc_ignore_batch_order(spark, sf001, tmp_path):
    texts = tables.invoice_texts(spark, sf001)
    batches = UJ.quarter_batches(texts, "received_at")
    forward, backward = str(tmp_path / "f"), str(tmp_path / "b")
    for b in batches:
        UJ.merge_texts(spark, forward, b)
    for b in reversed(batches):
        UJ.merge_texts(spark, backward, b)
    empty = UJ.doc_lines(texts.limit(0))
    a = bag(UJ.upserts.current_lines(spark, forward, empty))
    b = bag(UJ.upserts.current_lines(spark, backward, empty))
    want = bag(UJ.doc_lines(V.latest_versions(texts)))
    assert a == b == want


def test_replayed_micro_batch_replaces_its_earlier_attempt(spark, tmp_path):
    from billsift.streaming import feeds

    base = str(tmp_path / "batches")
    schema = "k INT, v STRING"
    first = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    feeds.write_batch(first, base, 0)
    feeds.write_batch(spark.createDataFrame([(3, "c")], schema), base, 1)
    # Batch 0 runs again after a failure, with the same rows: nothing may be counted twice.
    feeds.write_batch(first, base, 0)
    got = sorted(tuple(r) for r in feeds.read_batches(spark, base, first.schema).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    assert feeds.read_batches(spark, str(tmp_path / "none"), first.schema).count() == 0


def test_a_rewritten_file_is_read_anew(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/invoice_texts.parquet")
    for rows in (table.num_rows // 2, table.num_rows):
        pq.write_table(table.slice(0, rows), tmp_path / "invoice_texts.parquet")
        texts = tables.invoice_texts(spark, str(tmp_path))
        want = bag(I.extract_lines(texts, STANDARD, ("doc_id", "received_at")))
        assert bag(S.stream_text_lines_job(spark, str(tmp_path))) == want


def test_a_merge_that_another_overtakes_keeps_both_batches(spark, tmp_path):
    base, schema = str(tmp_path / "lines"), "k string, t int"
    empty = spark.createDataFrame([], schema)
    overtaken = []

    def lines_of(winners):
        if not overtaken:
            overtaken.append(True)
            other = spark.createDataFrame([("b", 1), ("c", 5)], schema)
            assert UJ.upserts.merge_versions(spark, base, other, "k", ["t"], lambda w: w, empty)
        return winners

    batch = spark.createDataFrame([("a", 1), ("c", 2)], schema)
    assert UJ.upserts.merge_versions(spark, base, batch, "k", ["t"], lines_of, empty)
    assert bag(UJ.upserts.current_lines(spark, base, empty)) == bag(spark.createDataFrame([("a", 1), ("b", 1), ("c", 5)], schema))
    assert not UJ.upserts.merge_versions(spark, base, batch, "k", ["t"], lines_of, empty)


def test_a_merge_leaves_earlier_files_alone_and_may_come_twice(spark, tmp_path):
    base, schema = str(tmp_path / "lines"), "k string, t int"
    empty = spark.createDataFrame([], schema)

    def merge(*rows, lines_of=lambda winners: winners):
        return UJ.upserts.merge_versions(spark, base, spark.createDataFrame(rows, schema), "k", ["t"], lines_of, empty)

    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "lines" / "versions").glob("part-*")}

    assert merge(("a", 1), ("b", 1), (None, 3))
    before = files()
    assert merge(("a", 2))
    assert before.items() <= files().items()
    # The files of a merge whose success was never noticed are there twice.
    spark.read.parquet(f"{base}/versions").where("k = 'a'").write.mode("append").parquet(f"{base}/versions")
    assert bag(UJ.upserts.current_lines(spark, base, empty)) == bag(spark.createDataFrame([("a", 2), ("b", 1), (None, 3)], schema))
    assert merge(("b", 2), lines_of=lambda winners: winners.limit(0))
    assert bag(UJ.upserts.current_lines(spark, base, empty)) == bag(spark.createDataFrame([("a", 2), (None, 3)], schema))
