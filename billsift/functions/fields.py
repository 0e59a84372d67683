"""Header field rules: one regular expression per field, evaluated as a Spark column.

A rule is data (name, display header, pattern, which match counts, whether to strip, default), so a
new invoice layout is a new list of rules rather than new code. Matching is case-sensitive and the
leftmost match wins unless the rule takes the last one; a miss gives the rule's default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from billsift.functions import patterns
from billsift.functions.text import strip


@dataclass(frozen=True)
class FieldRule:
    name: str
    header: str
    pattern: str
    last: bool = False
    strip: bool = False
    default: str = ""

    def column(self, text: Column) -> Column:
        regex = patterns.java(self.pattern)
        if self.last:
            found = F.try_element_at(F.regexp_extract_all(text, F.lit(regex), F.lit(1)), F.lit(-1))
            return F.coalesce(found, F.lit(self.default)).alias(self.name)
        value = F.regexp_extract(text, regex, 1)
        if self.strip:
            value = strip(value)
        if self.default:
            value = F.coalesce(F.nullif(value, F.lit("")), F.lit(self.default))
        return value.alias(self.name)


# The header rules of the GST trade invoice layout.
GSTIN = FieldRule("gstin", "GSTIN", patterns.GSTIN, last=True)
GSTIN_NO = FieldRule("gstin_no", "GSTIN NO", patterns.GSTIN_NO)
COMPANY_NAME = FieldRule(
    "company_name", "Company Name", patterns.COMPANY_NAME, strip=True, default="N/A"
)
INVOICE_NO = FieldRule("invoice_no", "Invoice No", patterns.INVOICE_NO)
DATE_OF_INVOICE = FieldRule("date_of_invoice", "Date of Invoice", patterns.DATE_OF_INVOICE)
SHIPPED_TO = FieldRule("shipped_to", "Shipped to", patterns.SHIPPED_TO, strip=True)
FSSAI = FieldRule("fssai", "FSSAI", patterns.FSSAI)
TRANSPORT = FieldRule("transport", "Transport", patterns.TRANSPORT, strip=True)
VEHICLE_NO = FieldRule("vehicle_no", "Vehicle No", patterns.VEHICLE_NO)
LICENCE_NO = FieldRule("licence_no", "Licence No", patterns.LICENCE_NO)
MOBILE_NO = FieldRule("mobile_no", "Mobile No", patterns.MOBILE_NO)
PAN_NO = FieldRule("pan_no", "PAN NO", patterns.PAN_NO)
TAN_NO = FieldRule("tan_no", "TAN NO", patterns.TAN_NO)
STD = FieldRule("std", "STD", patterns.STD)
PLACE_OF_SUPPLY = FieldRule(
    "place_of_supply", "Place of Supply", patterns.PLACE_OF_SUPPLY, strip=True
)
# Variants of older layouts: the company printed just before the "At." town line, an FSSAI
# number after a colon, and the despatch station.
COMPANY_NAME_AT = FieldRule("company_name", "Company Name", patterns.COMPANY_NAME_AT, strip=True)
FSSAI_COLON = FieldRule("fssai", "FSSAI", patterns.FSSAI_COLON)
STATION = FieldRule("station", "Station", patterns.STATION, strip=True)

# The fifteen standard header fields, in the order of the standard output table.
STANDARD_HEADERS = (
    COMPANY_NAME,
    INVOICE_NO,
    FSSAI,
    DATE_OF_INVOICE,
    GSTIN_NO,
    GSTIN,
    PAN_NO,
    TAN_NO,
    STD,
    SHIPPED_TO,
    TRANSPORT,
    PLACE_OF_SUPPLY,
    VEHICLE_NO,
    LICENCE_NO,
    MOBILE_NO,
)

BY_NAME = {
    "gstin": GSTIN,
    "gstin_no": GSTIN_NO,
    "company_name": COMPANY_NAME,
    "invoice_no": INVOICE_NO,
    "date_of_invoice": DATE_OF_INVOICE,
    "shipped_to": SHIPPED_TO,
    "fssai": FSSAI,
    "transport": TRANSPORT,
    "vehicle_no": VEHICLE_NO,
    "licence_no": LICENCE_NO,
    "mobile_no": MOBILE_NO,
    "pan_no": PAN_NO,
    "tan_no": TAN_NO,
    "std": STD,
    "place_of_supply": PLACE_OF_SUPPLY,
    "company_name_at": COMPANY_NAME_AT,
    "fssai_colon": FSSAI_COLON,
    "station": STATION,
}


def extract(rule_name: str, text: Column) -> Column:
    """Apply one named rule to a text column."""
    return BY_NAME[rule_name].column(text)
