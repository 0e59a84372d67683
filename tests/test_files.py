"""Page decoding, the fallback to scans, quarantine, and the upload log operators."""

import hashlib
import json
import re

from pyspark.sql import functions as F

from billsift.operators import uploads as U
from billsift.sources import pages as P
from billsift.sources import tables
from billsift.sources.files import select_pdf_files

SCHEMA = "file_id BIGINT, path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"


def pages_json(*pages):
    return json.dumps([dict(p) for p in pages]).encode()


def made_up_files(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, "b/s/a.pdf", pages_json({"text": "AB", "scan": "xx"}, {"text": "CD\n", "scan": "yy"})),
        (2, "b/s/b.PDF", pages_json({"text": " \n", "scan": "S1"}, {"text": None, "scan": "S2"})),
        (3, "b/s/c.Pdf", pages_json({"text": "T", "scan": "s"}, {"text": "  ", "scan": "s2"})),
        (4, "b/s/d.pdf", b"\xff\xfe not json"),
        (5, "b/s/e.pdf", b""),
        (6, "b/s/f.pdf", b'{"text": "x"}'),
        (7, "b/s/g.pdf", b'[{"text": "x"}, 3]'),
        (8, "b/s/h.pdf", b"[]"),
        (9, "b/s/i.xlsx", pages_json({"text": "T"})),
        (10, "b/s/j.pdf", pages_json({"scan": "only scan"})),
        (11, "b/s/k.pdf", pages_json({"text": " ", "scan": "nbsp page"})),
        (12, "b/s/l", pages_json({"text": "T"})),
    ]
    return spark.createDataFrame([(i, p, t, len(c), c) for i, p, c in rows], SCHEMA)


def test_select_pdf_names(spark):
    ids = {r.file_id for r in select_pdf_files(made_up_files(spark)).collect()}
    assert ids == {1, 2, 3, 4, 5, 6, 7, 8, 10, 11}


def test_documents_and_fallback(spark):
    docs = {r.file_id: r for r in P.documents(P.with_pages(select_pdf_files(made_up_files(spark))), ["file_id"]).collect()}
    assert docs[1].text == "ABCD\n" and not docs[1].used_ocr and docs[1].error is None
    assert docs[2].text == "S1S2" and docs[2].used_ocr
    assert docs[3].text == "T  " and not docs[3].used_ocr  # partly scanned keeps its text layer
    for bad in (4, 5, 6, 7):
        assert docs[bad].text is None and docs[bad].error is not None and not docs[bad].used_ocr
    assert docs[8].text == "" and docs[8].error is None and docs[8].used_ocr
    assert docs[10].text == "only scan" and docs[10].used_ocr
    assert docs[11].text == "nbsp page" and docs[11].used_ocr


def test_page_rows(spark):
    decoded = P.with_pages(select_pdf_files(made_up_files(spark)))
    rows = sorted(
        (r.file_id, r.page_no, r.text, r.error is not None)
        for r in P.page_rows(decoded, ["file_id"]).collect()
    )
    assert (1, 1, "AB", False) in rows and (1, 2, "CD\n", False) in rows
    assert (2, 2, "", False) in rows
    assert (4, None, None, True) in rows and (5, None, None, True) in rows
    assert not any(r[0] == 8 for r in rows)


def test_quarantine_reasons(spark):
    got = {r.file_id: r.reason for r in U.quarantine_reasons(made_up_files(spark)).collect()}
    assert got == {4: "unreadable", 5: "empty", 6: "unreadable", 7: "unreadable", 9: "not_pdf", 12: "not_pdf"}


def test_page_stats(spark):
    decoded = P.with_pages(select_pdf_files(made_up_files(spark)))
    got = {r.file_id: (r.n_pages, r.n_blank, r.n_chars) for r in P.page_stats(decoded, ["file_id"]).collect()}
    assert got[1] == (2, 0, 5) and got[2] == (2, 2, 2) and got[8] == (0, 0, 0) and got[10] == (1, 1, 0)


def python_document(content: bytes):
    """Decode a stand-in file with Python's json module: (text, used_ocr) or None if unreadable."""
    if not content:
        return None
    try:
        pages = json.loads(content.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(pages, list) or not all(isinstance(p, dict) for p in pages):
        return None
    layer = "".join(p.get("text") or "" for p in pages)
    if re.search(r"\S", layer):
        return layer, False
    return "".join(p.get("scan") or "" for p in pages), True


def test_documents_match_python_decoder(spark, sf01):
    files = select_pdf_files(tables.invoice_files(spark, sf01))
    got = {
        r.file_id: (None if r.error is not None else (r.text, r.used_ocr))
        for r in P.documents(P.with_pages(files), ["file_id"]).collect()
    }
    want = {r.file_id: python_document(bytes(r.content)) for r in files.select("file_id", "content").collect()}
    assert got == want


def test_duplicate_contents_and_history_match_python(spark, sf001):
    files = tables.invoice_files(spark, sf001)
    rows = files.collect()
    by_digest = {}
    for r in rows:
        by_digest.setdefault(hashlib.sha256(bytes(r.content)).hexdigest(), []).append(r.file_id)
    want = {
        fid: (len(ids), min(ids))
        for ids in by_digest.values()
        if len(ids) >= 2
        for fid in ids
    }
    got = {r.file_id: (r.group_size, r.first_file_id) for r in U.duplicate_contents(files).collect()}
    assert got == want

    history = {r.path: r for r in U.upload_history(files).collect()}
    by_path = {}
    for r in rows:
        by_path.setdefault(r.path, []).append(r)
    assert set(history) == set(by_path)
    for path, ups in by_path.items():
        h = history[path]
        current = max(ups, key=lambda r: (r.modification_time, r.file_id))
        assert h.n_uploads == len(ups)
        assert h.n_contents == len({bytes(r.content) for r in ups})
        assert h.current_file_id == current.file_id and h.current_length == current.length
        assert h.first_time == min(r.modification_time for r in ups)


def test_current_uploads_pick_latest_then_larger_id(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    rows = [(1, "p.pdf", t, 1, b"a"), (2, "p.pdf", t, 1, b"b"), (3, "p.pdf", t - dt.timedelta(days=9), 1, b"c")]
    files = spark.createDataFrame(rows, SCHEMA)
    assert [r.file_id for r in U.current_uploads(files).collect()] == [2]
    assert files.where(F.col("file_id") > 0).count() == 3


def test_group_stats_reach_hot_and_cold_groups_alike(spark):
    from billsift.operators.groups import attach_group_stats

    rows = spark.createDataFrame([(i, "hot" if i < 50 else f"k{i % 7}") for i in range(80)], "id INT, k STRING")
    stats = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    want = sorted(tuple(r) for r in rows.join(stats, "k").select("id", "k", "n", "first").collect())
    got = attach_group_stats(rows, stats, ["k"]).select("id", "k", "n", "first")
    assert sorted(tuple(r) for r in got.collect()) == want


def test_files_of_any_size_are_read_and_other_content_is_not(spark):
    long_page, page = "x" * 21_000_000, '{"text":"a"}'
    contents = {
        "long page": json.dumps([{"text": long_page}]), "no pages": "[]", "repeated key": '[{"text":"a","text":"b"}]',
        "trailing text": f"[{page}] x]", "two arrays": f"[{page}],[{page}]", "second field": f'[{page}],"q":[1]',
        "numbers": "[1, 2]", "object": page, "null page": "[null]",
    }
    rows = [(name, text.encode()) for name, text in contents.items()]
    decoded = P.with_pages(spark.createDataFrame(rows, "name STRING, content BINARY"))
    found = {r["name"]: (r.error is None, r.n) for r in P.documents(decoded, ["name"]).selectExpr("name", "error", "length(text) n").collect()}
    assert {name for name, (readable, _) in found.items() if readable} == {"long page", "no pages", "repeated key"}
    assert found["long page"][1] == len(long_page)


def test_workbooks_shuffle_no_file_bytes(spark, sf001):
    from billsift.operators import invoices as I
    from billsift.operators.profiles import COMPACT

    files = tables.invoice_files(spark, sf001)
    lines = I.extract_lines(U.pdf_documents(files, ["file_id", "path"]), COMPACT, ["file_id", "path"])
    current = lines.join(U.current_ids(select_pdf_files(files)).hint("merge"), "file_id", "left_semi")
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("LeftSemi") :].splitlines()[1]
    assert "content" not in below
