"""Billed lines of short invoices in each layout, with the expected rows written by hand."""

import pytest

from billsift.operators import invoices as I

STANDARD_COLUMNS = ("line_no", "goods_description", "hsn_sac", "bags", "pack", "quintal", "rate", "amount")
PRINTED_COLUMNS = ("line_no", "goods_description", "hsn_sac", "bags", "quintal", "rate", "amount")


def rows(spark, text, profile, columns):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return [tuple(r) for r in I.extract_lines(docs, profile).orderBy("line_no").select(*columns).collect()]


@pytest.mark.parametrize("profile", ["standard", "compact"])
@pytest.mark.parametrize(
    "text,expected",
    [
        (
            "1. TOOR DAL 07136000 40 0.500 20.000 9,150.00 183000.00",
            [(1, "TOOR DAL", "07136000", "40", "0.500", "20.000", "9150", 183000.0)],
        ),
        (
            "7. CHANA\n07132000\n12.5 0.300 3.750 6000\n8. RICE (SONA) 10063020 1 0.25 0.250 4,001 1",
            [
                (1, "CHANA", "07132000", "12.5", "0.300", "3.750", "6000", 22500.0),
                (2, "RICE (SONA)", "10063020", "1", "0.25", "0.250", "4001", 1000.25),
            ],
        ),
        ("1. MOONG\nDAL 07133100 5 0.5 2.5 100", []),
        ("1. WHEAT 1001991 5 0.5 2.5 100", []),
        ("1. WHEAT 10019910 5 0.5 2.5", []),
        ("WHEAT 10019910 5 0.5 2.5 100", []),
        ("", []),
    ],
)
def test_numbered_items(spark, profile, text, expected):
    assert rows(spark, text, profile, STANDARD_COLUMNS) == expected


PRINTED = "TOOR DAL 1 40 20.000 9150.00 183,000.00\nRICE (SONA MASOORI) 2 10 5.000 4000.00 20,000.00\nCodes: 07136000"


def test_printed_items_take_codes_by_position_if_there_is_one_for_each(spark):
    first = ("TOOR DAL", "40", "20.000", "9150.00", "183,000")
    second = ("\nRICE (SONA MASOORI)", "10", "5.000", "4000.00", "20,000")
    for text, codes in ((PRINTED, (None, None)), (PRINTED + ", 10063020", ("07136000", "10063020"))):
        expected = [(n, item[0], code, *item[1:]) for n, item, code in zip((1, 2), (first, second), codes, strict=True)]
        assert rows(spark, text, "printed", PRINTED_COLUMNS) == expected


def test_only_the_standard_layout_marks_blank_cells(spark):
    text = "1. TOOR DAL 07136000 40 0.500 20.000 9150"
    assert rows(spark, text, "standard", ["transport", "vehicle_no"]) == [("-", "-")]
    assert rows(spark, text, "compact", ["transport", "vehicle_no"]) == [("", "")]
