"""Versions and reports over current documents, against plain-Python computations."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from standard_lines import lines_by_text
from billsift.plans import report_jobs as R
from billsift.sources import tables


@pytest.fixture(scope="module")
def feed(spark, sf01):
    return [r.asDict() for r in tables.invoice_texts(spark, sf01).collect()]


@pytest.fixture(scope="module")
def current(feed):
    best = {}
    for r in feed:
        k = (r["received_at"], r["text"] is not None, r["text"] or "")
        if r["doc_id"] not in best or k > best[r["doc_id"]][0]:
            best[r["doc_id"]] = (k, r)
    return {d: v[1] for d, v in best.items()}


@pytest.fixture(scope="module")
def lines(spark, sf01):
    return lines_by_text(tables.invoice_texts(spark, sf01))


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6))


def test_latest_versions(spark, sf01, feed, current):
    got = {r.doc_id: r for r in R.latest_invoice_texts_job(spark, sf01).collect()}
    assert set(got) == set(current)
    versions = defaultdict(set)
    for r in feed:
        versions[r["doc_id"]].add((r["received_at"], r["text"]))
    for d, r in current.items():
        assert got[d].received_at == r["received_at"] and got[d].text == r["text"]
        assert got[d].n_versions == len(versions[d])


def test_drop_redelivered(spark, sf01, feed):
    want = Counter(tuple(r[c] for c in ("doc_id", "sender", "received_at", "channel", "text")) for r in feed)
    got = {
        (r.doc_id, r.sender, r.received_at, r.channel, r.text): r.n_copies
        for r in R.drop_redelivered_texts_job(spark, sf01).collect()
    }
    assert got == dict(want)


def _mode(values):
    counts = Counter(values)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


def month_of(date_text):
    if not re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", date_text):
        return None
    d, m, y = (int(x) for x in date_text.split("-"))
    try:
        return dt.date(y, m, d).replace(day=1)
    except ValueError:
        return None


def test_no_documents_give_no_ratio(spark, sf001):
    from billsift.operators import analytics

    none = R.current_records(spark, sf001).where("false")
    assert {(r.n_docs, r.fill_rate) for r in analytics.field_fill_rates(none).collect()} == {(0, None)}
