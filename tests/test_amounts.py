"""Printed against computed amounts, the layout that fits, and the invoice register, with answers written by hand.

All invoices are made up for the tests.
"""

import datetime as dt

from billsift.operators.amounts import lines_by_fitting_layout, printed_amount_differences
from billsift.plans.register_jobs import invoice_register


def differences(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    return sorted(tuple(r) for r in printed_amount_differences(docs).collect())


def test_amount_at_the_end_of_the_line(spark):
    text = "1. TOOR DAL 07136000 10 0.50 5.00 5,500.75 27,503.75\n2. CHANA 07132000 4 0.50 2.00 6,000 12,000.00  \r\nTotal 39,503.75"
    assert differences(spark, text) == [(0, 1, 27500.0, 27503.75, 3.75), (0, 2, 12000.0, 12000.0, 0.0)]


def test_missing_and_unreadable_amounts(spark):
    found = differences(
        spark,
        "1. TOOR DAL 07136000 10 0.50 5.00 5,500",
        "1. TOOR DAL 07136000 10 0.50 5.00 5,500\n27,500",
        "1. TOOR DAL 07136000 10 0.50 5.00 5,500.50",
        "1. TOOR DAL 07136000 10 0.50 5.00 5,500 27,500 only",
        "1. TOOR DAL 07136000 10 0.50 5.00 , 27,500",
        "1. TOOR DAL 07136000 10 0.50 5.00 5,500 \u0968\u096d",
        "no items",
        None,
    )
    assert found == [
        (0, 1, 27500.0, 5500.0, -22000.0),
        (1, 1, 27500.0, 5500.0, -22000.0),
        (2, 1, 27500.0, 5500.5, -21999.5),
        (3, 1, 27500.0, None, None),
        (4, 1, None, 27500.0, None),
        (5, 1, 27500.0, None, None),
    ]


def test_several_items_on_one_line_share_its_last_word(spark):
    text = "1. DAL 07136000 1 0.50 1.00 100 100 2. CHANA 07132000 1 0.50 1.00 300 300"
    assert differences(spark, text) == [(0, 1, 100.0, 300.0, 200.0), (0, 2, 300.0, 300.0, 0.0)]


def test_layout_in_which_the_amounts_add_up(spark):
    standard = "Transport : . Despatch Date\n1. TOOR DAL 07136000 10 0.50 5.00 5,500.75 27,503.75"
    printed = "HSN 07136000\nRED CHILLI 1 12 6.00 7500.50 45,003"
    docs = spark.createDataFrame([(1, standard), (2, printed), (3, "nothing"), (4, None)], "doc_id BIGINT, text STRING")
    rows = sorted(lines_by_fitting_layout(docs).collect())
    columns = ("doc_id", "layout", "line_no", "hsn_sac", "bags", "pack", "quintal", "rate", "amount", "transport")
    assert [tuple(r[c] for c in columns) for r in rows] == [
        (1, "standard", 1, "07136000", "10", "0.50", "5.00", "5500", 27500.0, "-"),
        (2, "printed", 1, "07136000", "12", None, "6.00", "7500.50", 45003.0, "-"),
    ]
    assert rows[1].goods_description.strip() == "RED CHILLI"


def invoice(number, rate, company="ASHA TRADERS"):
    return f"TAX INVOICE {company}\nGSTIN NO 29ABCDE1234F1Z5\nInvoice No. {number}\nDate of Invoice 01-05-2025\n1. DAL 07136000 1 0.50 2.00 {rate} 0"


def test_register_lists_an_invoice_of_both_feeds_once(spark):
    early, late = dt.datetime(2025, 5, 2), dt.datetime(2025, 5, 9)
    rows = [
        (True, 1, early, invoice(7, 100)), (False, 9, late, invoice(7, 200, "ASHA AND SONS")),
        (True, 2, late, invoice(8, 10)), (False, 5, late, invoice(8, 20)), (True, 1, late, invoice(8, 30)),
        (False, 3, early, invoice(9, 1)), (False, 4, early, invoice(9, 2).replace("1. DAL", "DAL")),
        (True, 6, early, invoice("", 1)), (True, 7, early, None),
    ]
    docs = spark.createDataFrame(rows, "is_text BOOLEAN, id BIGINT, received_at TIMESTAMP, text STRING")
    found = {r.invoice_no: tuple(r)[3:] for r in invoice_register(docs).collect()}
    assert found == {
        "7": ("ASHA AND SONS", 1, 1, early, late, 1, 400.0),
        "8": ("ASHA TRADERS", 2, 1, late, late, 1, 20.0),
        "9": ("ASHA TRADERS", 0, 2, early, early, 0, 0.0),
    }
