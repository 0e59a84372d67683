"""Per-document problems found while reading and extracting, as a table.

Issues, one row each: ``decode_error`` (the file could not be read; it suppresses the others),
``ocr_used`` (the text layer was blank and recognised scans were used), ``no_items`` (the item rule
found nothing), ``bad_number`` (one per item whose quintal or rate is not an ASCII-digit number;
``detail`` is the item's ``line_no``) and ``length_mismatch`` (the standalone commodity codes and
the printed-layout items differ in number, so codes cannot be attached by position).

Everything is computed from the document's own row: an array of issue structs is built and
exploded, with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsift.functions import items as L

ISSUE_TYPE = "struct<issue:string,detail:string>"


def _issue(name: str, when: Column) -> Column:
    return F.when(when, F.struct(F.lit(name).alias("issue"), F.lit(None).cast("string").alias("detail")))


def bad_number_lines(items: Column) -> Column:
    """``line_no`` (as text) of every item whose quintal or rate is not an ASCII-digit number."""
    flagged = F.transform(
        items,
        lambda x, i: F.when(
            ~(
                L.is_ascii_number(L.clean_number(x["quintal"]))
                & L.is_ascii_number(L.clean_number(x["rate"]))
            ),
            (i + 1).cast("string"),
        ),
    )
    return F.filter(flagged, lambda d: d.isNotNull())


def extraction_issues(
    records: DataFrame,
    keys: Sequence[str],
    error_col: str | None = None,
    ocr_col: str | None = None,
    mismatch_col: str | None = None,
) -> DataFrame:
    """``keys``, ``issue``, ``detail`` for records of ``extract_invoices`` with the standard items.

    ``error_col`` names a decode error column, ``ocr_col`` a boolean for scans used and
    ``mismatch_col`` a boolean for a commodity-code count that differs from the item count.
    """
    flags: list[Column] = []
    if ocr_col:
        flags.append(_issue("ocr_used", F.col(ocr_col)))
    flags.append(_issue("no_items", F.col("n_items") == 0))
    if mismatch_col:
        flags.append(_issue("length_mismatch", F.col(mismatch_col)))
    found = F.concat(
        F.array_compact(F.array(*flags)),
        F.transform(
            bad_number_lines(F.col("items")),
            lambda d: F.struct(F.lit("bad_number").alias("issue"), d.alias("detail")),
        ),
    )
    if error_col:
        failed = F.array(_issue("decode_error", F.lit(True)))
        found = F.when(F.col(error_col).isNotNull(), failed).otherwise(found)
    return records.select(*keys, F.explode(found).alias("_issue")).select(
        *keys, F.col("_issue.issue").alias("issue"), F.col("_issue.detail").alias("detail")
    )
