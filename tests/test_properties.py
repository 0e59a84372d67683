"""Properties: rendered invoices extract back to their values; results ignore partitioning; the
dash cleanup is idempotent."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from billsift.operators import invoices as I
from billsift.operators.profiles import STANDARD
from billsift.sources import tables

# Generated values use capitals without S and N, so no value contains a label word (FSSAI,
# GSTIN, STD, NO, PAN, TAN, INVOICE): the rules take the leftmost match with no word boundary, so
# a value such as 00FSSAI0000A0Z0 would rightly be read as an FSSAI number.
UPPER = "ABCDEFGHIJKLMOPQRTUVWXYZ"
DIGITS = "0123456789"


def word(alphabet, lo, hi):
    return st.text(alphabet, min_size=lo, max_size=hi)


gstins = st.builds(
    lambda a, b, c, d, e, f: f"{a}{b}{c}{d}{e}Z{f}",
    word(DIGITS, 2, 2), word(UPPER, 5, 5), word(DIGITS, 4, 4), word(UPPER, 1, 1),
    word(UPPER + DIGITS, 1, 1), word(UPPER + DIGITS, 1, 1),
)
names = st.lists(word(UPPER, 2, 8), min_size=1, max_size=3).map(" ".join)
items = st.lists(
    st.tuples(
        names,
        word("123456789", 1, 1).flatmap(lambda d: word(DIGITS, 7, 7).map(lambda r: d + r)),
        st.integers(1, 999).map(str),
        st.integers(1, 99).map(lambda x: f"{x / 100:.2f}"),
        st.integers(1, 99999).map(lambda x: f"{x / 1000:.3f}"),
        st.integers(1, 99999).map(lambda x: f"{x:,}"),
    ),
    min_size=0,
    max_size=4,
)
invoices = st.fixed_dictionaries(
    dict(
        gstin_no=gstins, gstin=gstins, company_name=names, invoice_no=word(DIGITS, 1, 6),
        date_of_invoice=st.dates().map(lambda d: d.strftime("%d-%m-%Y")), pan_no=word(UPPER + DIGITS, 10, 10),
        tan_no=word(UPPER, 4, 4).map(lambda w: w + "-12345"), std=word(DIGITS, 3, 5).map(lambda w: w + "-2612"),
        place_of_supply=names, shipped_to=names, fssai=word(DIGITS, 8, 14), transport=names,
        vehicle_no=word(UPPER + DIGITS, 6, 10), licence_no=word(UPPER + DIGITS, 3, 8), mobile_no=word(DIGITS, 10, 10),
        items=items,
    )
)


def render(v):
    """An invoice in the standard layout, made up from generated values."""
    lines = [
        f"GSTIN NO : {v['gstin_no']}",
        "TAX INVOICE",
        v["company_name"],
        "At. NAGPUR",
        f"PAN NO : {v['pan_no']}    TAN NO : {v['tan_no']}    STD : {v['std']}",
        f"Invoice No. : {v['invoice_no']}",
        f"Place of Supply : {v['place_of_supply']}   Date of Invoice : {v['date_of_invoice']}",
        f"Shipped to : {v['shipped_to']}",
        f"FSSAI NO. {v['fssai']}",
        f"GSTIN : {v['gstin']}",
        f"Transport : {v['transport']}",
        "Despatch Date : 01-01-2025",
        f"Vehicle No. : {v['vehicle_no']}",
        f"Licence No : {v['licence_no']}",
        f"Mobile No : {v['mobile_no']}",
    ]
    for n, (goods, hsn, bags, pack, quintal, rate) in enumerate(v["items"], start=1):
        lines.append(f"{n}. {goods} {hsn} {bags} {pack} {quintal} {rate} 0.00")
    lines.append("Total")
    return "\n".join(lines)


def expected_lines(doc_id, v):
    out = []
    for n, (goods, hsn, bags, pack, quintal, rate) in enumerate(v["items"], start=1):
        rate = rate.replace(",", "")
        row = {k: v[k] for k in STANDARD.header_names}
        row.update(
            doc_id=doc_id, line_no=n, goods_description=goods, hsn_sac=hsn, bags=bags, pack=pack,
            quintal=quintal, rate=rate, amount=round(float(quintal) * float(rate), 2),
        )
        out.append(tuple(row[c] for c in ("doc_id", "line_no", *STANDARD.columns)))
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(invoices, min_size=10, max_size=10))
def test_rendered_invoices_extract_back(spark, batch):
    docs = spark.createDataFrame([(i, render(v)) for i, v in enumerate(batch)], "doc_id BIGINT, text STRING")
    got = Counter(tuple(r) for r in I.extract_lines(docs, STANDARD).collect())
    want = Counter(row for i, v in enumerate(batch) for row in expected_lines(i, v))
    assert got == want


def test_results_ignore_partitioning(spark, sf001):
    texts = tables.invoice_texts(spark, sf001)
    one = Counter(tuple(r) for r in I.extract_lines(texts.coalesce(1), STANDARD).collect())
    many = Counter(tuple(r) for r in I.extract_lines(texts.repartition(7), STANDARD).collect())
    assert one == many


def test_dash_cleanup_is_idempotent(spark, sf001):
    lines = I.extract_lines(tables.invoice_texts(spark, sf001), STANDARD)
    once = Counter(tuple(r) for r in lines.collect())
    twice = Counter(tuple(r) for r in I.dash_placeholders(lines, STANDARD.dash_columns).collect())
    assert once == twice


@settings(max_examples=2000, deadline=None)
@given(st.text(alphabet="ab AB\n\t\xa00129.,()xé-", max_size=60))
def test_printed_layout_guard_keeps_the_matches(text):
    import re

    from billsift.functions import items as L
    from billsift.functions import patterns as P

    guarded = L.PRINTED.pattern
    assert guarded != P.LINE_ITEMS_PRINTED
    assert re.findall(guarded, text) == re.findall(P.LINE_ITEMS_PRINTED, text)


def test_printed_layout_guard_in_spark(spark, sf01):
    from pyspark.sql import functions as F

    from billsift.functions import items as L
    from billsift.functions import patterns as P

    plain = L.ItemLayout("plain", P.LINE_ITEMS_PRINTED, L.PRINTED.groups)
    texts = tables.invoice_texts(spark, sf01).select(F.coalesce("text", F.lit("")).alias("t"))
    differ = texts.where(F.to_json(L.PRINTED.items(F.col("t"))) != F.to_json(plain.items(F.col("t"))))
    assert differ.count() == 0
