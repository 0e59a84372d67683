"""Reports over extracted invoices: totals per buyer, supplier, commodity code and month.

Per-document line statistics are computed on the item array of each invoice record with array
functions (no explode, no shuffle); reports then aggregate documents or lines with partial
aggregation, so a hot supplier or code is pre-combined on every partition before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsift.functions import items as L
from billsift.operators.groups import attach_group_stats
from billsift.plans.storage import checkpoint
from billsift.operators.profiles import STANDARD

DAY_MONTH_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def invoice_month(date_text: Column) -> Column:
    """First day of the month of a ``d-M-yyyy`` date with hyphens; NULL unless a real date."""
    parsed = F.try_to_date(date_text, "d-M-yyyy")
    return F.when(date_text.rlike(DAY_MONTH_YEAR), F.trunc(parsed, "month"))


def _item_amount(x: Column) -> Column:
    return L.line_amount(L.clean_number(x["quintal"]), L.clean_number(x["rate"]))


def with_line_stats(records: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``total_amount`` (sum of non-null amounts, 0 when none) and ``n_bad``
    (lines with NULL amount) to standard invoice records."""
    items = F.col("items")
    amounts = F.transform(items, _item_amount)
    return records.withColumns(
        {
            "n_lines": F.size(items).cast("int"),
            "total_amount": F.aggregate(
                amounts, F.lit(0.0), lambda acc, a: acc + F.coalesce(a, F.lit(0.0))
            ),
            "n_bad": F.size(F.filter(amounts, lambda a: a.isNull())).cast("int"),
        }
    )


def _mode(
    df: DataFrame, key: str, value: str, name: str, where: Column | None = None, n: Column | None = None
) -> DataFrame:
    """Most frequent ``value`` per ``key``, ties to the smallest value by code points; ``n`` counts documents."""
    src = df if where is None else df.where(where)
    counted = src.groupBy(key, value).agg((F.count("*") if n is None else n).alias("_n"))
    return counted.groupBy(key).agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v")))["_v"].alias(name)
    )


def buyer_totals(records: DataFrame) -> DataFrame:
    """Per buyer GSTIN (the last GSTIN-shaped word, ``''`` its own group): docs, lines, value."""
    stats = with_line_stats(records)
    return stats.groupBy("gstin").agg(
        F.count("*").cast("int").alias("n_docs"),
        F.sum("n_lines").cast("int").alias("n_lines"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("n_bad").cast("int").alias("n_bad"),
    )


def invoice_totals(records: DataFrame) -> DataFrame:
    """Per document: supplier GSTIN, invoice number, lines, billed value and bad lines."""
    return with_line_stats(records).select(
        "doc_id", "gstin_no", "invoice_no", "n_lines", "total_amount", "n_bad"
    )


def hsn_totals(lines: DataFrame) -> DataFrame:
    """Per commodity code: lines, distinct documents, quintals (ASCII numbers) and value."""
    quintal = F.when(L.is_ascii_number(F.col("quintal")), F.col("quintal").try_cast("double"))
    return lines.groupBy("hsn_sac").agg(
        F.count("*").cast("int").alias("n_lines"),
        F.count_distinct("doc_id").cast("int").alias("n_docs"),
        F.coalesce(F.sum(quintal), F.lit(0.0)).alias("total_quintal"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
    )


def monthly_amount_by_supplier(records: DataFrame) -> DataFrame:
    """Per supplier GSTIN and invoice month, over documents with at least one line."""
    stats = with_line_stats(records).where(F.col("n_lines") > 0)
    return stats.groupBy("gstin_no", invoice_month(F.col("date_of_invoice")).alias("month")).agg(
        F.count("*").cast("int").alias("n_docs"),
        F.sum("n_lines").cast("int").alias("n_lines"),
        F.sum("total_amount").alias("total_amount"),
    )


def field_fill_rates(records: DataFrame, fields=STANDARD.header_names) -> DataFrame:
    """Per header field: documents, documents where the field was found, and the ratio."""
    def found(name: str) -> Column:
        miss = "N/A" if name == "company_name" else ""
        return F.count_if(F.col(name) != F.lit(miss)).alias(name)

    totals = records.agg(F.count("*").alias("n_docs"), *[found(n) for n in fields])
    stacked = ", ".join(f"'{n}', `{n}`" for n in fields)
    return totals.selectExpr("n_docs", f"stack({len(fields)}, {stacked}) as (field, n_filled)").select(
        "field",
        F.col("n_docs").cast("int").alias("n_docs"),
        F.col("n_filled").cast("int").alias("n_filled"),
        F.try_divide("n_filled", "n_docs").alias("fill_rate"),
    )


def duplicate_invoice_numbers(records: DataFrame) -> DataFrame:
    """Documents sharing supplier GSTIN, invoice number and date with another document.

    ``records`` hold one row per document (current versions), so a group's size is its count. The
    small table of keys per document is checkpointed once, since the group sizes and the join with
    them both read it and would otherwise extract it again.
    """
    key = ["gstin_no", "invoice_no", "date_of_invoice"]
    filled = checkpoint(
        records.where(
            (F.col("gstin_no") != "") & (F.col("invoice_no") != "") & (F.col("date_of_invoice") != "")
        ).select("doc_id", *key)
    )
    groups = (
        filled.groupBy(*key)
        .agg(F.count("*").cast("int").alias("n_docs"))
        .where(F.col("n_docs") >= 2)
    )
    return attach_group_stats(filled, groups, key).select("doc_id", *key, "n_docs")


def supplier_directory(records: DataFrame) -> DataFrame:
    """Per supplier GSTIN: documents, usual company name and PAN, first and last receipt."""
    # The documents are extracted once, into a row for each spelling of a supplier.
    spellings = checkpoint(
        records.where(F.col("gstin_no") != "")
        .groupBy("gstin_no", "company_name", "pan_no")
        .agg(F.count("*").alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    )
    base = spellings.groupBy("gstin_no").agg(
        F.sum("n").cast("int").alias("n_docs"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )
    names = _mode(spellings, "gstin_no", "company_name", "company_name", n=F.sum("n"))
    pans = _mode(spellings, "gstin_no", "pan_no", "pan_no", F.col("pan_no") != "", n=F.sum("n"))
    return (
        base.join(names, "gstin_no", "left")
        .join(pans, "gstin_no", "left")
        .select(
            "gstin_no",
            "n_docs",
            "company_name",
            F.coalesce("pan_no", F.lit("")).alias("pan_no"),
            "first_received",
            "last_received",
        )
    )


def gstins_per_sender(records: DataFrame, sender_key: Column) -> DataFrame:
    """Sending addresses whose current documents carry two or more supplier GSTINs."""
    keyed = records.select(sender_key.alias("sender_key"), "gstin_no").where(
        F.col("sender_key").isNotNull()
    )
    per_gstin = keyed.groupBy("sender_key", "gstin_no").agg(F.count("*").alias("_n"))
    filled = F.col("gstin_no") != ""
    return (
        per_gstin.groupBy("sender_key")
        .agg(
            F.count_if(filled).cast("int").alias("n_gstins"),
            F.sum("_n").cast("int").alias("n_docs"),
            F.min(
                F.when(filled, F.struct((-F.col("_n")).alias("_neg"), F.col("gstin_no").alias("_v")))
            )["_v"].alias("top_gstin"),
        )
        .where(F.col("n_gstins") >= 2)
    )


def top_goods_by_amount(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` goods descriptions with the largest billed value, ties to the smaller name."""
    totals = lines.groupBy("goods_description").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.count("*").cast("int").alias("n_lines"),
    )
    top = totals.orderBy(F.desc("total_amount"), F.asc("goods_description")).limit(k)
    return _ranked(top, [F.desc("total_amount"), F.asc("goods_description")]).select(
        "rank", "goods_description", "total_amount", "n_lines"
    )


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already limited top-k table from 1 (a window over k rows)."""
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def layout_comparison(texts: DataFrame) -> DataFrame:
    """Per document, items found by the standard and the printed layouts, and which fits."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = texts.select(
        "doc_id",
        L.STANDARD.count(text).alias("n_standard"),
        L.PRINTED.count(text).alias("n_printed"),
    )
    best = (
        F.when((F.col("n_standard") > 0) & (F.col("n_standard") >= F.col("n_printed")), "standard")
        .when(F.col("n_printed") > F.col("n_standard"), "printed")
        .otherwise("none")
    )
    return counted.withColumn("best", best)


def approx_buyers_by_month(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per invoice month, the distinct buyer GSTINs estimated by HyperLogLog++ and exact docs."""
    filled = records.where(F.col("gstin") != "")
    return filled.groupBy(invoice_month(F.col("date_of_invoice")).alias("month")).agg(
        F.approx_count_distinct("gstin", rsd).alias("n_buyers"),
        F.count("*").alias("n_docs"),
    )


def approx_amount_quantiles_by_hsn(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per commodity code, median and 90th percentile of line amounts from a quantile sketch.

    ``percentile_approx`` returns values of the group whose rank error is at most
    ``n / accuracy``; the sketch is merged across partitions, never gathered whole.
    """
    valued = lines.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return valued.groupBy("hsn_sac").agg(F.count("*").alias("n_lines"), q.alias("_q")).select(
        "hsn_sac", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def top_hsn_codes(lines: DataFrame, k: int = 20, share: float = 0.05) -> DataFrame:
    """The commodity codes billed on more than ``share`` of all lines, at most ``k``, by count.

    Counts per code are exact: each partition pre-aggregates before the shuffle, so a hot code
    costs one partial row per partition. The per-code table is cached for the two steps that read
    it; only the total line count and the at most ``k`` result rows reach the driver.
    """
    counts = lines.groupBy("hsn_sac").agg(F.count("*").alias("n_lines_estimate")).persist()
    try:
        total = counts.agg(F.sum("n_lines_estimate").alias("n")).first().n or 0
        heavy = counts.where(F.col("n_lines_estimate") > F.lit(total * share))
        top = heavy.orderBy(F.desc("n_lines_estimate"), F.asc("hsn_sac")).limit(k)
        ranked = _ranked(top, [F.desc("n_lines_estimate"), F.asc("hsn_sac")]).select(
            "rank", "hsn_sac", "n_lines_estimate"
        )
        return lines.sparkSession.createDataFrame(ranked.collect(), ranked.schema)
    finally:
        counts.unpersist()
