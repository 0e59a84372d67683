"""Tokens, span status, tags and their inverse against plain Python; tagger quality and reload."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from billsift.sources import tables
from billsift.tagger import tokens as TK

TOKEN = regex.compile(r"(?s)[\p{L}\p{M}\p{N}]+(?:[.,][0-9]+)*|.")
SPACE = regex.compile(r"\p{White_Space}")


def py_tokens(text):
    if text is None:
        return []
    return [
        (m.group(), m.start(), m.end())
        for m in TOKEN.finditer(text)
        if not SPACE.fullmatch(m.group())
    ]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def examples(request, spark):
    return tables.annotated_examples(spark, request.getfixturevalue(request.param))


def test_tokens_match_python(spark, examples):
    got = defaultdict(list)
    for r in TK.tokenize(examples, "example_id").collect():
        got[r.example_id].append((r.token_no, r.token, r.start_char, r.end_char))
    for r in examples.select("example_id", "text").collect():
        want = [(i + 1, t, s, e) for i, (t, s, e) in enumerate(py_tokens(r.text))]
        assert sorted(got.get(r.example_id, [])) == want
        for _, t, s, e in want:
            assert r.text[s:e] == t


def test_token_features(spark):
    docs = spark.createDataFrame([(1, "Rate: 5,500.75 ABCDEFG x")], "example_id BIGINT, text STRING")
    rows = TK.token_features(docs, "example_id").orderBy("token_no").collect()
    assert [r.token for r in rows] == ["Rate", ":", "5,500.75", "ABCDEFG", "x"]
    assert rows[0].shape == "Xxxx" and rows[2].shape == "d,ddd.dd" and rows[3].shape == "XXXX"
    assert rows[3].suffix == "EFG" and rows[4].suffix == "x" and rows[0].prefix == "R"
    assert rows[0].prev_norm is None and rows[0].next_norm == ":" and rows[4].next_norm is None


def test_context_features_by_hand(spark):
    docs = spark.createDataFrame([(1, "Sold To: Asha Rao")], "example_id BIGINT, text STRING")
    feats = TK.with_context(TK.with_tokens(docs)).first().feats
    assert {"w=asha", "p=A", "s=sha", "sh=Xxxx", "w-1=:", "w-4=<end>", "w+1=rao", "key=sold to", "kd=sold to|1"} <= set(feats[3])
    assert {"key=<none>", "kd=<none>|none", "kw=<none>|:"} <= set(feats[2])
