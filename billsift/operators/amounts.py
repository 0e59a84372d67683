"""Amounts as computed from an invoice's items against those printed on it, and the layout that they fit.

The standard item rule drops the fraction of a rate, and an item read under the wrong layout has its
numbers in the wrong columns. Both show when the amount printed at the end of the item's line is
compared with quintal times rate. All items of a document stay in its row until the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsift.functions import items as L
from billsift.functions.text import text_or_empty
from billsift.operators.invoices import dash_placeholders
from billsift.operators.profiles import STANDARD

ITEM_COLUMNS = ("goods_description", "hsn_sac", "bags", "pack", "quintal", "rate", "amount")


def _computed(item: Column) -> Column:
    return L.line_amount(L.clean_number(item["quintal"]), L.clean_number(item["rate"]))


def printed_amount_differences(texts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per standard line: ``amount`` as computed, ``printed_amount``, and how much more is printed.

    The printed amount is the last word on the text line where the item's rate ends; NULL unless it is a
    number. Where nothing follows the rate, that word is the rate itself, as printed.
    """
    text = text_or_empty(F.col("text"))
    read = texts.select(key, L.STANDARD.items(text).alias("items"), L.line_ends(text).alias("ends"))
    lines = read.select(key, F.posexplode_outer(F.arrays_zip("items", "ends")).alias("_pos", "_line")).where(F.col("_pos").isNotNull())
    lines = lines.select(
        key,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        _computed(F.col("_line.items")).alias("amount"),
        L.number_value(F.col("_line.ends")).alias("printed_amount"),
    )
    return lines.withColumn("difference", F.col("printed_amount") - F.col("amount"))


def _count(items: Column, adds_up) -> Column:
    return F.size(F.filter(items, lambda x: F.coalesce(adds_up(x), F.lit(False))))


def lines_by_fitting_layout(texts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each invoice's lines under the item layout in which more of its amounts add up.

    A standard item adds up if its amount is at most its quintal away from the printed one, as the rate
    lacks its fraction; a printed item if quintal times rate is less than 1 away from its amount. The
    layout is ``printed`` if more printed than standard items add up, else ``standard``. Lines have the
    standard columns; a printed line has no pack, and its commodity code by position, if the text has as
    many codes as items.
    """
    text = text_or_empty(F.col("text"))
    headers = [rule.column(text) for rule in STANDARD.headers]
    read = texts.select(
        key, *headers, L.STANDARD.items(text).alias("standard"), L.line_ends(text).alias("ends"), L.PRINTED.items(text).alias("printed"), L.hsn_codes(text).alias("codes")
    )

    def standard(item: Column, i: Column) -> Column:
        values = {"quintal": L.clean_number(item["quintal"]), "rate": L.clean_number(item["rate"]), "amount": _computed(item)}
        columns = [(values[c] if c in values else item[c]).alias(c) for c in ITEM_COLUMNS]
        return F.struct(*columns, L.number_value(F.get("ends", i)).alias("stated"))

    def printed(item: Column, i: Column) -> Column:
        code = F.when(F.size("codes") == F.size("printed"), F.get("codes", i))
        values = {"hsn_sac": code, "pack": F.lit(None).cast("string"), "amount": L.number_value(item["amount"])}
        columns = [(values[c] if c in values else item[c]).alias(c) for c in ITEM_COLUMNS]
        return F.struct(*columns, (L.number_value(item["quintal"]) * L.number_value(item["rate"])).alias("stated"))

    read = read.withColumns({"standard": F.transform("standard", standard), "printed": F.transform("printed", printed)})
    n_standard = _count(F.col("standard"), lambda x: F.abs(x["amount"] - x["stated"]) <= L.number_value(x["quintal"]))
    n_printed = _count(F.col("printed"), lambda x: F.abs(x["amount"] - x["stated"]) < 1)
    read = read.withColumn("layout", F.when(n_printed > n_standard, "printed").otherwise("standard"))
    chosen = F.when(F.col("layout") == "printed", F.col("printed")).otherwise(F.col("standard"))
    names = STANDARD.header_names
    lines = read.select(key, "layout", *names, F.posexplode_outer(chosen).alias("_pos", "_line")).where(F.col("_pos").isNotNull())
    lines = lines.select(
        key, "layout", (F.col("_pos") + 1).cast("int").alias("line_no"), *(F.col("_line")[c].alias(c) for c in ITEM_COLUMNS),
        *(c for c in STANDARD.columns if c in names),
    )
    return dash_placeholders(lines, STANDARD.dash_columns)
