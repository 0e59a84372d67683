"""Standard lines of texts for tests of what is computed from them; test_item_rows.py fixes the lines themselves."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from billsift.operators import invoices as I
from billsift.operators.profiles import STANDARD


def lines_by_text(texts: DataFrame) -> dict[str | None, list[dict]]:
    """The lines of each distinct text, in order; none for a text without items."""
    found = defaultdict(list)
    lines = I.extract_lines(texts.select("text").distinct(), STANDARD, ("text",))
    for line in lines.orderBy("text", "line_no").collect():
        found[line.text].append(line.asDict())
    return found
