"""From document text to invoice records and to one row per billed line.

``extract_invoices`` is a single projection: every header rule and the item array are computed once
per document. ``invoice_lines`` explodes the items in a second projection, so the header regexes do
not run once per item, and uses ``posexplode_outer`` plus a null filter, which keeps Catalyst from
inferring a ``size(items) > 0`` filter that would evaluate the item regexes again. Neither step
shuffles or leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsift.functions import items as L
from billsift.functions.text import text_or_empty
from billsift.operators.profiles import DASH_VALUES, Profile, get


def extract_invoices(
    docs: DataFrame,
    profile: str | Profile = "standard",
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """One record per document: the key columns, every header field of the profile and ``items``.

    NULL text is read as the empty document. With the printed profile the record also carries
    ``hsn_codes`` (every standalone 8-digit number) and ``n_hsn``.
    """
    p = get(profile)
    text = text_or_empty(F.col(text_col))
    cols: list[Column] = [F.col(k) for k in keys]
    cols += [rule.column(text) for rule in p.headers]
    cols.append(p.layout.items(text).alias("items"))
    if p.positional_hsn:
        cols.append(L.hsn_codes(text).alias("hsn_codes"))
    out = docs.select(*cols).withColumn("n_items", F.size("items").cast("int"))
    if p.positional_hsn:
        out = out.withColumn("n_hsn", F.size("hsn_codes").cast("int"))
    return out


def invoice_lines(
    invoices: DataFrame,
    profile: str | Profile = "standard",
    keys: Sequence[str] = ("doc_id",),
    dash: bool | None = None,
) -> DataFrame:
    """One row per item: the keys, ``line_no`` from 1 in text order, then the profile's columns.

    Header values repeat on every line of their invoice; an invoice without items has no rows.
    ``dash`` (default: the profile's choice) replaces placeholder cells with ``-``.
    """
    p = get(profile)
    carry = [F.col(k) for k in keys] + [F.col(h) for h in p.header_names]
    if p.positional_hsn:
        carry.append(F.when(F.col("n_hsn") == F.col("n_items"), F.col("hsn_codes")).alias("_codes"))
    exploded = invoices.select(*carry, F.posexplode_outer("items").alias("_pos", "_item")).where(
        F.col("_pos").isNotNull()
    )
    item = F.col("_item")
    values: dict[str, Column] = {}
    if p.computed_amount:
        quintal = L.clean_number(item["quintal"])
        rate = L.clean_number(item["rate"])
        values.update(
            goods_description=item["goods_description"],
            hsn_sac=item["hsn_sac"],
            bags=item["bags"],
            pack=item["pack"],
            quintal=quintal,
            rate=rate,
            amount=L.line_amount(quintal, rate),
        )
    else:
        values.update(
            goods_description=item["goods_description"],
            bags=item["bags"],
            quintal=item["quintal"],
            rate=item["rate"],
            amount=item["amount"],
        )
    if p.positional_hsn:
        values["hsn_sac"] = F.get(F.col("_codes"), F.col("_pos"))
    for h in p.header_names:
        values[h] = F.col(h)
    lines = exploded.select(
        *[F.col(k) for k in keys],
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        *[values[c].alias(c) for c in p.columns],
    )
    if dash if dash is not None else bool(p.dash_columns):
        lines = dash_placeholders(lines, p.dash_columns)
    return lines


def dash_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A whole cell equal to ``''``, ``.``, ``Total`` or ``Advance`` becomes ``-``."""
    replaced = {
        c: F.when(F.col(c).isin(*DASH_VALUES), F.lit("-")).otherwise(F.col(c)) for c in columns
    }
    return df.withColumns(replaced)


def extract_lines(
    docs: DataFrame,
    profile: str | Profile = "standard",
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    dash: bool | None = None,
) -> DataFrame:
    """Documents straight to lines: ``extract_invoices`` followed by ``invoice_lines``."""
    p = get(profile)
    return invoice_lines(extract_invoices(docs, p, keys, text_col), p, keys, dash)


def consolidate(*line_tables: DataFrame) -> DataFrame:
    """Bag union of line tables with the same columns; nothing is de-duplicated."""
    first, *rest = line_tables
    for t in rest:
        first = first.unionByName(t)
    return first
