"""Reports over the current version of each invoice text; each takes ``(spark, tables_dir)``.

The current version of a document is chosen first (``latest_versions``); its standard record
(headers and item array) is then computed once, and lines are exploded from it only where a report
groups by a line column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.functions.text import sender_key
from billsift.operators import amounts as M
from billsift.operators import analytics as A
from billsift.operators import invoices as I
from billsift.operators import versions as V
from billsift.operators.profiles import STANDARD
from billsift.plans import duckdb_rules as R
from billsift.plans.storage import output_path
from billsift.plans.text_jobs import text_issues
from billsift.sinks.writers import write_consolidated
from billsift.sources import tables

CURRENT_KEYS = ("doc_id", "sender", "received_at")


def current_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.latest_versions(tables.invoice_texts(spark, tables_dir), count_versions=False)


def current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard records (15 headers and items) of the current version of every document."""
    return I.extract_invoices(current_texts(spark, tables_dir), STANDARD, CURRENT_KEYS)


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard lines (dash cleanup applied) of the current version of every document."""
    return I.invoice_lines(current_records(spark, tables_dir), STANDARD, ("doc_id",))


def latest_invoice_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each invoice document, with its number of distinct versions."""
    return V.latest_versions(tables.invoice_texts(spark, tables_dir))


def drop_redelivered_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text feed without exact repeats, with how often each row was delivered."""
    return V.drop_redelivered(tables.invoice_texts(spark, tables_dir))


def duplicate_invoice_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different documents billed with the same supplier GSTIN, invoice number and date."""
    return A.duplicate_invoice_numbers(current_records(spark, tables_dir))


def supplier_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers by GSTIN with their usual company name, PAN and span of activity."""
    return A.supplier_directory(current_records(spark, tables_dir))


def buyer_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed totals per buyer GSTIN over current documents."""
    return A.buyer_totals(current_records(spark, tables_dir))


def hsn_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and value billed per commodity code."""
    return A.hsn_totals(current_lines(spark, tables_dir))


def monthly_amount_by_supplier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed value per supplier GSTIN and invoice month."""
    return A.monthly_amount_by_supplier(current_records(spark, tables_dir))


def field_fill_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each standard header field is found in current documents."""
    return A.field_fill_rates(current_records(spark, tables_dir))


def layout_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items found by each item layout per current document, and the layout that fits."""
    return A.layout_comparison(current_texts(spark, tables_dir))


def issues_by_sender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extraction problems per sending address over all received rows."""
    texts = tables.invoice_texts(spark, tables_dir).withColumn(
        "sender_key", sender_key(F.col("sender"))
    )
    found = text_issues(texts, ("doc_id", "sender_key"))
    return found.groupBy("sender_key", "issue").agg(
        F.count("*").cast("int").alias("n_rows"),
        F.count_distinct("doc_id").cast("int").alias("n_docs"),
    )


def top_goods_by_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten goods descriptions with the largest billed value."""
    return A.top_goods_by_amount(current_lines(spark, tables_dir), 10)


def gstins_per_sender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sending addresses that bill under more than one supplier GSTIN."""
    return A.gstins_per_sender(current_records(spark, tables_dir), sender_key(F.col("sender")))


def invoice_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed value and line count of each current document."""
    return A.invoice_totals(current_records(spark, tables_dir))


def approx_buyers_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyer GSTINs per invoice month."""
    return A.approx_buyers_by_month(current_records(spark, tables_dir))


def approx_amount_quantiles_by_hsn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per commodity code."""
    return A.approx_amount_quantiles_by_hsn(current_lines(spark, tables_dir))


def approx_top_hsn_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequently billed commodity codes."""
    return A.top_hsn_codes(current_lines(spark, tables_dir), 20)


def printed_amount_differences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computed against printed amounts of every current line, to find cut-off rates and misread layouts."""
    return M.printed_amount_differences(current_texts(spark, tables_dir))


def lines_by_fitting_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current invoices of mixed layouts to one line table, each read with the layout in which its amounts add up."""
    lines = M.lines_by_fitting_layout(current_texts(spark, tables_dir))
    return write_consolidated(lines, output_path(spark, "lines_by_fitting_layout", "lines"))


# SQL (DuckDB, tables as views under their names) stating what the jobs above return.
_CURRENT = f"WITH {R.CURRENT_TEXTS},\n{R.invoice_records_sql('cur', 'doc_id, sender, received_at')}"
_DOC_STATS = f"""{_CURRENT},
st AS (
  SELECT r.doc_id, r.sender, r.received_at, r.gstin, r.gstin_no, r.invoice_no, r.date_of_invoice,
    count(l.line_no) AS n_lines, coalesce(sum(l.amount), 0.0) AS total,
    count(l.line_no) - count(l.amount) AS n_bad
  FROM rec r LEFT JOIN lin l ON l.doc_id = r.doc_id
  GROUP BY ALL
)"""
_MONTH = (
    "CASE WHEN regexp_full_match(date_of_invoice, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
    "THEN CAST(date_trunc('month', try_strptime(date_of_invoice, '%d-%m-%Y')) AS DATE) END"
)

LATEST_INVOICE_TEXTS_SQL = f"""WITH {R.CURRENT_TEXTS},
nv AS (SELECT doc_id, count(DISTINCT (received_at, text)) AS n FROM invoice_texts GROUP BY doc_id)
SELECT doc_id, sender, received_at, channel, text, CAST(n AS INTEGER) AS n_versions
FROM cur JOIN nv USING (doc_id)"""

DROP_REDELIVERED_TEXTS_SQL = """SELECT doc_id, sender, received_at, channel, text,
  CAST(count(*) AS INTEGER) AS n_copies
FROM invoice_texts GROUP BY ALL"""

DUPLICATE_INVOICE_NUMBERS_SQL = f"""{_CURRENT},
f AS (
  SELECT doc_id, gstin_no, invoice_no, date_of_invoice FROM rec
  WHERE gstin_no <> '' AND invoice_no <> '' AND date_of_invoice <> ''
),
g AS (SELECT gstin_no, invoice_no, date_of_invoice, count(*) AS n FROM f GROUP BY ALL HAVING count(*) >= 2)
SELECT doc_id, gstin_no, invoice_no, date_of_invoice, CAST(n AS INTEGER) AS n_docs
FROM f JOIN g USING (gstin_no, invoice_no, date_of_invoice)"""

SUPPLIER_DIRECTORY_SQL = f"""{_CURRENT},
d AS (SELECT * FROM rec WHERE gstin_no <> ''),
b AS (SELECT gstin_no, count(*) AS n, min(received_at) AS f, max(received_at) AS l FROM d GROUP BY gstin_no),
cn AS (
  SELECT gstin_no, company_name,
    row_number() OVER (PARTITION BY gstin_no ORDER BY count(*) DESC, company_name) AS rn
  FROM d GROUP BY gstin_no, company_name
),
pn AS (
  SELECT gstin_no, pan_no,
    row_number() OVER (PARTITION BY gstin_no ORDER BY count(*) DESC, pan_no) AS rn
  FROM d WHERE pan_no <> '' GROUP BY gstin_no, pan_no
)
SELECT b.gstin_no, CAST(b.n AS INTEGER) AS n_docs, cn.company_name, coalesce(pn.pan_no, '') AS pan_no,
  b.f AS first_received, b.l AS last_received
FROM b JOIN cn ON cn.gstin_no = b.gstin_no AND cn.rn = 1
LEFT JOIN pn ON pn.gstin_no = b.gstin_no AND pn.rn = 1"""

BUYER_TOTALS_SQL = f"""{_DOC_STATS}
SELECT gstin, CAST(count(*) AS INTEGER) AS n_docs, CAST(sum(n_lines) AS INTEGER) AS n_lines,
  sum(total) AS total_amount, CAST(sum(n_bad) AS INTEGER) AS n_bad
FROM st GROUP BY gstin"""

INVOICE_TOTALS_SQL = f"""{_DOC_STATS}
SELECT doc_id, gstin_no, invoice_no, CAST(n_lines AS INTEGER) AS n_lines, total AS total_amount,
  CAST(n_bad AS INTEGER) AS n_bad
FROM st"""

HSN_TOTALS_SQL = f"""{_CURRENT}
SELECT hsn_sac, CAST(count(*) AS INTEGER) AS n_lines, CAST(count(DISTINCT doc_id) AS INTEGER) AS n_docs,
  coalesce(sum(CASE WHEN regexp_full_match(quintal, {R.q(R.ASCII_NUMBER)}) THEN CAST(quintal AS DOUBLE) END), 0.0)
    AS total_quintal,
  coalesce(sum(amount), 0.0) AS total_amount
FROM lin GROUP BY hsn_sac"""

MONTHLY_AMOUNT_BY_SUPPLIER_SQL = f"""{_DOC_STATS}
SELECT gstin_no, {_MONTH} AS month, CAST(count(*) AS INTEGER) AS n_docs,
  CAST(sum(n_lines) AS INTEGER) AS n_lines, sum(total) AS total_amount
FROM st WHERE n_lines > 0 GROUP BY ALL"""

FIELD_FILL_RATES_SQL = f"""{_CURRENT},
u AS (
  UNPIVOT (SELECT company_name, invoice_no, fssai, date_of_invoice, gstin_no, gstin, pan_no, tan_no,
    std, shipped_to, transport, place_of_supply, vehicle_no, licence_no, mobile_no FROM rec)
  ON COLUMNS(*) INTO NAME field VALUE v
)
SELECT field, CAST(count(*) AS INTEGER) AS n_docs,
  CAST(count_if(v <> CASE WHEN field = 'company_name' THEN 'N/A' ELSE '' END) AS INTEGER) AS n_filled,
  count_if(v <> CASE WHEN field = 'company_name' THEN 'N/A' ELSE '' END) / count(*) AS fill_rate
FROM u GROUP BY field"""

LAYOUT_COMPARISON_SQL = f"""WITH {R.CURRENT_TEXTS},
c AS (
  SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), {R.q(R.ITEM)}, 0)) AS ns,
    len(regexp_extract_all(coalesce(text, ''), {R.q(R.PRINTED_ITEM)}, 0)) AS np
  FROM cur
)
SELECT doc_id, CAST(ns AS INTEGER) AS n_standard, CAST(np AS INTEGER) AS n_printed,
  CASE WHEN ns > 0 AND ns >= np THEN 'standard' WHEN np > ns THEN 'printed' ELSE 'none' END AS best
FROM c"""

ISSUES_BY_SENDER_SQL = f"""WITH rec AS (
  SELECT doc_id, lower({R.strip_sql('sender')}) AS sender_key,
    regexp_extract_all(coalesce(text, ''), {R.q(R.ITEM)}, 5) AS g_quintal,
    regexp_extract_all(coalesce(text, ''), {R.q(R.ITEM)}, 6) AS g_rate,
    len(regexp_extract_all(coalesce(text, ''), {R.q(R.HSN_CODE)}, 1)) AS n_codes,
    len(regexp_extract_all(coalesce(text, ''), {R.q(R.PRINTED_ITEM)}, 0)) AS n_printed
  FROM invoice_texts
),
iss AS (
{R.issues_sql("rec", "doc_id, sender_key", "SELECT doc_id, sender_key, 'length_mismatch', NULL FROM rec WHERE n_codes <> n_printed")}
)
SELECT sender_key, issue, CAST(count(*) AS INTEGER) AS n_rows, CAST(count(DISTINCT doc_id) AS INTEGER) AS n_docs
FROM iss GROUP BY ALL"""

TOP_GOODS_BY_AMOUNT_SQL = f"""{_CURRENT},
g AS (SELECT goods_description, coalesce(sum(amount), 0.0) AS total_amount, count(*) AS n FROM lin GROUP BY goods_description)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, goods_description) AS INTEGER) AS rank,
  goods_description, total_amount, CAST(n AS INTEGER) AS n_lines
FROM g ORDER BY rank LIMIT 10"""

GSTINS_PER_SENDER_SQL = f"""{_CURRENT},
k AS (SELECT lower({R.strip_sql('sender')}) AS sender_key, gstin_no FROM rec WHERE sender IS NOT NULL),
pg AS (SELECT sender_key, gstin_no, count(*) AS n FROM k GROUP BY ALL),
agg AS (SELECT sender_key, count_if(gstin_no <> '') AS n_gstins, sum(n) AS n_docs FROM pg GROUP BY sender_key),
top AS (
  SELECT sender_key, gstin_no, row_number() OVER (PARTITION BY sender_key ORDER BY n DESC, gstin_no) AS rn
  FROM pg WHERE gstin_no <> ''
)
SELECT a.sender_key, CAST(a.n_gstins AS INTEGER) AS n_gstins, CAST(a.n_docs AS INTEGER) AS n_docs,
  t.gstin_no AS top_gstin
FROM agg a JOIN top t ON t.sender_key = a.sender_key AND t.rn = 1
WHERE a.n_gstins >= 2"""

APPROX_TOP_HSN_CODES_SQL = f"""{_CURRENT},
c AS (SELECT hsn_sac, count(*) AS n FROM lin GROUP BY hsn_sac),
t AS (SELECT sum(n) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY n DESC, hsn_sac) AS INTEGER) AS rank, hsn_sac, n AS n_lines_estimate
FROM c, t WHERE n > total * 0.05
ORDER BY rank LIMIT 20"""

# Items are told apart here by consuming the rest of their text line, which holds for texts with one item a line.
_PRINTED_AMOUNTS = f"""{_CURRENT},
ends AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), {R.q(R.ITEM + "([^" + chr(92) + "n]*)")}, 6) AS rates,
    regexp_extract_all(coalesce(text, ''), {R.q(R.ITEM + "([^" + chr(92) + "n]*)")}, 7) AS rests
  FROM cur
),
pa AS (
  SELECT l.*, replace(regexp_extract(e.rates[line_no] || e.rests[line_no], {R.q(f"([^{R.WS}]+)[{R.WS}]*$")}, 1), ',', '') AS last_word
  FROM lin l JOIN ends e USING (doc_id)
),
pd AS (
  SELECT *, CASE WHEN regexp_full_match(last_word, {R.q(R.ASCII_NUMBER)}) THEN CAST(last_word AS DOUBLE) END AS printed_amount
  FROM pa
)"""

PRINTED_AMOUNT_DIFFERENCES_SQL = f"""{_PRINTED_AMOUNTS}
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, amount, printed_amount, printed_amount - amount AS difference FROM pd"""
