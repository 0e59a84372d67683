"""Header and item rules: hand-traced edge cases, and whole tables against the Python model."""

import math

import pytest
from pyspark.sql import functions as F
from billsift.functions.fields import BY_NAME
from billsift.operators import invoices as I
from billsift.operators.profiles import STANDARD
from billsift.sources import tables


def one(spark, text, col):
    return spark.createDataFrame([(text,)], "text STRING").select(col.alias("v")).first().v


@pytest.mark.parametrize(
    "rule,text,expected",
    [
        ("gstin", "27ABCDE1234F1Z5 x 29ABCDE1234F1Z5", "29ABCDE1234F1Z5"),
        ("gstin", "no code here", ""),
        ("gstin", "27ABCDE1234F1Z5X", ""),
        ("gstin_no", "GSTIN NO : 27ABCDE1234F1Z5", "27ABCDE1234F1Z5"),
        ("company_name", "TAX INVOICE\nM/s SHREE TRADERS & CO.\nAt. Pune", "M/s SHREE TRADERS & CO."),
        ("company_name", "INVOICE\nSHREE TRADERS", "N/A"),
        ("company_name", "BILL OF SUPPLY RAM (AGENCY)", "RAM"),
        ("invoice_no", "Invoice No.: 00123/A", "00123"),
        ("invoice_no", "Invoice No: 123", ""),
        ("date_of_invoice", "Date of Invoice : 14/07/2023", "14"),
        ("date_of_invoice", "Date of Invoice - 14-07-2023", "14-07-2023"),
        ("shipped_to", "Shipped to : A B\nC Road\nFSSAI NO 123", "A B\nC Road"),
        ("shipped_to", "Shipped to : A B\nC Road", ""),
        ("fssai", "FSSAI NO. 11223344", "11223344"),
        ("fssai", "FSSAI-11223344", "11223344"),
        ("fssai", "FSSAI: 11223344", ""),
        ("transport", "Transport : ABC Roadways\nDespatch Date", "ABC Roadways"),
        ("transport", "Transport :\nDespatch Date", ":"),
        ("vehicle_no", "Vehicle No. : MH12AB1234", "MH12AB1234"),
        ("vehicle_no", "Vehicle No. :\nLicence No 77", "Licence"),
        ("vehicle_no", "Vehicle No : MH12", ""),
        ("licence_no", "Licence No. 55", ""),
        ("mobile_no", "Mobile No : +91 98", ""),
        ("mobile_no", "Mobile No : 9822012345", "9822012345"),
        ("pan_no", "PAN NO : ABCDE1234F", "ABCDE1234F"),
        ("tan_no", "TAN NO : PNEA-12345", "PNEA-12345"),
        ("std", "STD : 020-2612", "020-2612"),
        ("place_of_supply", "Place of Supply : Pune (MH) Date of Invoice", "Pune (MH)"),
        ("place_of_supply", "Place of Supply : Pune, MH Date of Invoice", ""),
        ("company_name_at", "SHREE TRADERS Ltd.\nAt. Pune", "SHREE TRADERS Ltd."),
        ("company_name_at", "SHREE 2 TRADERS\nAt. Pune", ""),
        ("fssai_colon", "FSSAI: 998877", "998877"),
        ("fssai_colon", "FSSAI NO 998877", ""),
        ("station", "Station : Nagpur City\nBilled to", "Nagpur City"),
    ],
)
def test_header_rule(spark, rule, text, expected):
    assert one(spark, text, BY_NAME[rule].column(F.col("text"))) == expected


def test_no_break_space_and_carriage_return(spark):
    #   is white space for the separator; \r is an ordinary character for '.', not a line end.
    assert one(spark, "Invoice No. : 42", BY_NAME["invoice_no"].column(F.col("text"))) == "42"
    assert one(spark, "Transport : A\r\nDespatch Date", BY_NAME["transport"].column(F.col("text"))) == "A"


def items_of(spark, text):
    recs = I.extract_invoices(
        spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING"), STANDARD
    )
    return [r.asDict() for r in I.invoice_lines(recs, STANDARD).orderBy("line_no").collect()]


def test_item_line_amount_and_truncated_rate(spark):
    text = "1. BASMATI RICE 10063020 12 0.50 6.000 5,500.75 33004.50\n2. WHEAT 10019910 3 1.0 2.675 1.00 2.67"
    rows = items_of(spark, text)
    assert [r["goods_description"] for r in rows] == ["BASMATI RICE", "WHEAT"]
    assert rows[0]["rate"] == "5500" and rows[0]["amount"] == 33000.0
    assert rows[1]["amount"] == 2.67
    assert [r["line_no"] for r in rows] == [1, 2]
    assert rows[0]["transport"] == "-" and rows[0]["company_name"] == "N/A"


def test_bad_numbers_give_null_amount(spark):
    # A rate of only commas and Devanagari digits in the quintal.
    text = "1. GRAM 07132000 5 0.50 2.500 ,,, 1\n2. DAL 07133100 5 0.50 २.०० 100 1"
    rows = items_of(spark, text)
    assert len(rows) == 2
    assert rows[0]["rate"] == "" and rows[0]["amount"] is None
    assert rows[1]["quintal"] == "२.००" and rows[1]["amount"] is None


def test_no_items_no_lines(spark):
    assert items_of(spark, "TAX INVOICE\nNOTHING BILLED") == []
    assert items_of(spark, None) == []


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v
