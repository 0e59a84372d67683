"""Examples made from what the rules read, and headers completed by a tagger that learned from them.

The invoice is made up for the tests.
"""

import pytest

from billsift.operators import invoices as I
from billsift.plans import report_jobs as RJ
from billsift.plans import tagger_jobs as J

INVOICE = """GSTIN NO: 29ABCDE1234F1Z5
TAX INVOICE
 ASHA TRADERS
PAN NO: ABCDE1234F TAN NO: ABCD12345E STD: 080-123
Invoice No. 77 Place of Supply: Mysuru (29) Date of Invoice: 01-05-2025
Shipped to:  RAO \u0930\u093e\u0935
STORES  FSSAI NO. 555 Transport: BLUE LINE Despatch Date
Buyer 29ABCDE1234F1Z5 and 30ABCDE1234F1Z5
Vehicle No. KA01 Licence No: L9 Mobile No: 999"""


def test_spans_equal_the_records_of_all_invoices(spark, sf01):
    texts = RJ.current_texts(spark, sf01)
    rows = J.label_invoices_by_rules_job(spark, sf01).collect()
    records = {r.doc_id: r for r in I.extract_invoices(texts).collect()}
    assert len(rows) > 1000 and len(rows) == 15 * len({r.doc_id for r in rows})
    assert all(records[r.doc_id][r.label.lower()] == r.entity_text for r in rows)
