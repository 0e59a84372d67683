"""Regular expressions behind the extraction rules.

Spark evaluates them with ``java.util.regex``. Every pattern is used with the ``(?Ud)`` prefix:
``U`` gives Unicode meanings to ``\\d``, ``\\w``, ``\\s`` and ``\\b`` (a Devanagari digit is a digit,
a no-break space is white space) and ``d`` makes ``\\n`` the only line terminator, so ``.``, ``^``
and ``$`` treat ``\\r`` as an ordinary character. A trailing look-ahead of a rule is written as a
consumed suffix, which yields the same first match and the same captured group.
"""

from __future__ import annotations

FLAGS = "(?Ud)"

# Header fields of the GST trade invoice layout (capture group 1 is the value).
GSTIN = r"\b([0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][A-Z0-9]Z[A-Z0-9])\b"
GSTIN_NO = r"GSTIN\s*NO\s*[:\-]?\s*(\w+)"
COMPANY_NAME = r"(?m)^(?:BILL OF SUPPLY|TAX INVOICE)\s*((?:M/s\s+)?[A-Z][A-Z0-9 &,.\-]+)"
INVOICE_NO = r"Invoice No\.\s*[:\-]?\s*(\d+)"
DATE_OF_INVOICE = r"Date of Invoice\s*[:\-]?\s*([\d\-]+)"
SHIPPED_TO = r"(?s)Shipped to\s*[:\-]?\s*(.+?)\s*FSSAI"
FSSAI = r"FSSAI\s*(?:NO\.?\s*)?-?\s*(\d+)"
TRANSPORT = r"(?s)Transport\s*[:\-]?\s*(.+?)\s+Despatch Date"
VEHICLE_NO = r"Vehicle No\.\s*[:\-]?\s*(\w+)"
LICENCE_NO = r"Licence No\s*[:\-]?\s*(\w+)"
MOBILE_NO = r"Mobile No\s*[:\-]?\s*(\d+)"
PAN_NO = r"PAN NO\s*[:\-]?\s*(\w+)"
TAN_NO = r"TAN NO\s*[:\-]?\s*([\w\-]+)"
STD = r"STD\s*[:\-]?\s*([\d\-]+)"
PLACE_OF_SUPPLY = r"Place of Supply\s*[:\-]?\s*([\w\s()]+)\s+Date of Invoice"
COMPANY_NAME_AT = r"(?m)^([A-Z][A-Z &,.\-]+(?:\s+Ltd.*)?)\s+At\."
FSSAI_COLON = r"FSSAI\s*[:\-]?\s*(\d+)"
STATION = r"Station\s*[:\-]?\s*([\w\s]+)\s+Billed to"

# Item lines. Standard layout, groups: description, HSN code, bags, pack, quintal, rate.
LINE_ITEMS = r"\d+\.\s+(.*?)\s+(\d{8})\s+([\d.]+)\s+(\d+\.\d+)\s+(\d+\.\d+)\s+([\d,]+)"
# What a standard item's text line ends with, after the item's rate: the last run without white space,
# as the second to last group. It is looked up ahead of the rate, so the items found are the same.
_RATE = LINE_ITEMS.rindex("(")
LINE_ENDS = LINE_ITEMS[:_RATE] + r"(?=[^\n]*(?<=\s)(\S+))" + LINE_ITEMS[_RATE:]
# Printed layout without a pack column, groups: description, bags, quintal, rate, printed amount.
LINE_ITEMS_PRINTED = (
    r"([A-Za-z\s]+(?:\s+\([A-Za-z\s]+\))?)\s+\d+\s+(\d+)\s+(\d+\.\d+)\s+(\d+\.\d+)\s+([\d,]+)"
)
# Every standalone 8-digit number (commodity codes printed apart from the items).
HSN_CODES = r"\b([0-9]{8})\b"

# Tokens for the entity tagger: a run of letters, marks and digits with optional groups of '.' or
# ',' followed by ASCII digits (so 2,256.50 and 0.260 stay whole), else any single character.
TOKEN = r"(?s)[\p{L}\p{M}\p{N}]+(?:[.,][0-9]+)*|."

# A number whose digits are all ASCII: what the amount computation accepts.
ASCII_NUMBER = r"^[0-9]+(?:\.[0-9]+)?$"

# A path whose last component ends in .pdf, ASCII letters in any case.
PDF_NAME = r"(?i)\.pdf\z"

# A character that is not Unicode white space; a text without one is blank.
NON_BLANK = r"(?U)\S"


def java(pattern: str) -> str:
    """The pattern as Spark should compile it."""
    return FLAGS + pattern
