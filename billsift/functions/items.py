"""Item-line rules: every non-overlapping match of an item pattern, in text order.

Items are kept as an ``array<struct>``: the document is scanned once for whole matches, and the
capture groups are then read from each match alone, which is a short line. Matching the same
pattern against its own match gives the same groups (the item patterns have no boundary or end
anchors), so the long text is scanned once instead of once per group. Cleaning and the amount are
plain column expressions applied after the array is exploded, so they stay inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from billsift.functions import patterns


@dataclass(frozen=True)
class ItemLayout:
    name: str
    pattern: str
    groups: tuple[str, ...]

    def items(self, text: Column) -> Column:
        regex = patterns.java(self.pattern)
        matches = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
        return F.transform(
            matches,
            lambda m: F.struct(
                *[F.regexp_extract(m, regex, i + 1).alias(group) for i, group in enumerate(self.groups)]
            ),
        )

    def count(self, text: Column) -> Column:
        """Number of items, without building them."""
        regex = F.lit(patterns.java(self.pattern))
        return F.size(F.regexp_extract_all(text, regex, F.lit(0))).cast("int")


# n. DESCRIPTION HSN8 bags pack quintal rate (amount printed but recomputed).
STANDARD = ItemLayout(
    "standard",
    patterns.LINE_ITEMS,
    ("goods_description", "hsn_sac", "bags", "pack", "quintal", "rate"),
)
# DESCRIPTION serial bags quintal rate amount: no pack, amount copied as printed.
#
# The description class mixes letters and white space, so a search that starts inside a long run of
# them backtracks through the rest of the run, and trying every start of a run costs the square of
# its length. Whether a start succeeds depends only on what follows the run, and a later start has
# fewer characters to work with, so when a run's first character fails as a start every later one
# fails too. The look-behind skips those later starts: the matches are the same, found in linear time.
PRINTED = ItemLayout(
    "printed",
    r"(?<![A-Za-z\s])" + patterns.LINE_ITEMS_PRINTED,
    ("goods_description", "bags", "quintal", "rate", "amount"),
)


def hsn_codes(text: Column) -> Column:
    """Every standalone 8-digit number of the text, in order, repeats kept."""
    return F.regexp_extract_all(text, F.lit(patterns.java(patterns.HSN_CODES)), F.lit(1))


def line_ends(text: Column) -> Column:
    """For each standard item, in order, the last word of the text line that its rate stands on.

    This is where the amount is printed. The item pattern ends with the rate, so this reads the text anew.
    """
    return F.regexp_extract_all(text, F.lit(patterns.java(patterns.LINE_ENDS)), F.lit(6))


def number_value(c: Column) -> Column:
    """The value of a number in ASCII digits, grouping commas aside; NULL for anything else."""
    plain = clean_number(c)
    return F.when(is_ascii_number(plain), plain.try_cast("double"))


def clean_number(c: Column) -> Column:
    """Drop grouping commas: ``5,500`` becomes ``5500``."""
    return F.replace(c, F.lit(","), F.lit(""))


def is_ascii_number(c: Column) -> Column:
    return F.coalesce(c.rlike(patterns.ASCII_NUMBER), F.lit(False))


def line_amount(quintal: Column, rate: Column) -> Column:
    """Quintal times rate as doubles, rounded to two places from the exact binary product.

    ``format_number`` rounds the exact binary value half-even, which is how Python's ``round``
    behaves (2.675 gives 2.67, 0.125 gives 0.12); ``round`` and ``bround`` do not. NULL unless both
    inputs are numbers written in ASCII digits.
    """
    product = quintal.try_cast("double") * rate.try_cast("double")
    rounded = F.regexp_replace(F.format_number(product, 2), ",", "").try_cast("double")
    return F.when(is_ascii_number(quintal) & is_ascii_number(rate), rounded)
