"""The extraction rules spelled for DuckDB, for SQL that states what the jobs return.

DuckDB matches with RE2, whose ``\\s``, ``\\d`` and ``\\w`` are ASCII-only, so the Unicode classes
that the Spark rules use are written out: white space as the Unicode White_Space property, digits
as ``\\p{Nd}``, word characters as letters, marks, decimal and letter numbers, connector
punctuation and the two joiners. The patterns restate the rules by hand rather than being derived
from the Spark spellings, so a wrong pattern on one side does not agree with itself.

``invoice_records_sql(source)`` is a chain of common table expressions over a relation ``source``
with columns ``text`` and any keys: ``rec`` holds the 15 standard header fields and the six item
capture lists; ``lin`` one row per item with ``line_no``, the cleaned numbers, the amount and the
dash placeholders applied.
"""

from __future__ import annotations

# Unicode white space (the White_Space property), as the body of a character class.
WS = r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# Word characters of Unicode mode, as the body of a character class.
WORD = r"\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}"
S = f"[{WS}]"
SEP = f"{S}*[:\\-]?{S}*"
D = r"\p{Nd}"

# Standard header fields: (column, pattern, strip, default). Group 1 is the value.
HEADERS = [
    ("company_name", f"(?m)^(?:BILL OF SUPPLY|TAX INVOICE){S}*((?:M/s{S}+)?[A-Z][A-Z0-9 &,.\\-]+)", True, "N/A"),
    ("invoice_no", f"Invoice No\\.{SEP}({D}+)", False, ""),
    ("fssai", f"FSSAI{S}*(?:NO\\.?{S}*)?-?{S}*({D}+)", False, ""),
    ("date_of_invoice", f"Date of Invoice{SEP}([{D}\\-]+)", False, ""),
    ("gstin_no", f"GSTIN{S}*NO{SEP}([{WORD}]+)", False, ""),
    ("pan_no", f"PAN NO{SEP}([{WORD}]+)", False, ""),
    ("tan_no", f"TAN NO{SEP}([{WORD}\\-]+)", False, ""),
    ("std", f"STD{SEP}([{D}\\-]+)", False, ""),
    ("shipped_to", f"(?s)Shipped to{SEP}(.+?){S}*FSSAI", True, ""),
    ("transport", f"(?s)Transport{SEP}(.+?){S}+Despatch Date", True, ""),
    ("place_of_supply", f"Place of Supply{SEP}([{WORD}{WS}()]+){S}+Date of Invoice", True, ""),
    ("vehicle_no", f"Vehicle No\\.{SEP}([{WORD}]+)", False, ""),
    ("licence_no", f"Licence No{SEP}([{WORD}]+)", False, ""),
    ("mobile_no", f"Mobile No{SEP}({D}+)", False, ""),
]
# Older layouts: the company on the line before the "At." town line, FSSAI after a colon, and the
# despatch station.
COMPANY_NAME_AT = ("company_name", f"(?m)^([A-Z][A-Z &,.\\-]+(?:{S}+Ltd.*)?){S}+At\\.", True, "")
FSSAI_COLON = ("fssai", f"FSSAI{SEP}({D}+)", False, "")
STATION = ("station", f"Station{SEP}([{WORD}{WS}]+){S}+Billed to", True, "")
# The buyer: the last GSTIN-shaped word anywhere.
GSTIN = r"\b([0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][A-Z0-9]Z[A-Z0-9])\b"
# Standard item line: description, HSN code, bags, pack, quintal, rate.
ITEM = (
    f"{D}+\\.{S}+(.*?){S}+({D}{{8}}){S}+([{D}.]+){S}+({D}+\\.{D}+){S}+({D}+\\.{D}+){S}+([{D},]+)"
)
# Printed item line: description, (serial skipped), bags, quintal, rate, amount.
PRINTED_ITEM = (
    f"([A-Za-z{WS}]+(?:{S}+\\([A-Za-z{WS}]+\\))?){S}+{D}+{S}+({D}+){S}+({D}+\\.{D}+){S}+"
    f"({D}+\\.{D}+){S}+([{D},]+)"
)
HSN_CODE = r"\b([0-9]{8})\b"
ITEM_GROUPS = ("goods_description", "hsn_sac", "bags", "pack", "quintal", "rate")
DASHED = ("transport", "place_of_supply", "vehicle_no", "licence_no", "mobile_no")
ASCII_NUMBER = r"[0-9]+(\.[0-9]+)?"


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {q(f'^{S}+|{S}+$')}, '', 'g')"


def header_sql(column: str, pattern: str, strip: bool, default: str, text: str = "t") -> str:
    value = f"regexp_extract({text}, {q(pattern)}, 1)"
    if strip:
        value = strip_sql(value)
    if default:
        value = f"coalesce(nullif({value}, ''), {q(default)})"
    return f"{value} AS {column}"


def profile_headers(profile: str = "standard") -> list[tuple[str, str, bool, str]]:
    rules = {c: (c, p, s, d) for c, p, s, d in HEADERS}
    if profile == "compact":
        keep = ("invoice_no", "date_of_invoice", "gstin_no", "shipped_to", "transport", "vehicle_no",
                "licence_no", "mobile_no")
        return [COMPANY_NAME_AT] + [rules[c] for c in keep]
    if profile == "printed":
        rules.update(company_name=COMPANY_NAME_AT, fssai=FSSAI_COLON)
        return list(rules.values()) + [STATION]
    return HEADERS


def headers_sql(text: str = "t", profile: str = "standard") -> str:
    cols = [header_sql(c, p, s, d, text) for c, p, s, d in profile_headers(profile)]
    cols.append(f"coalesce(regexp_extract_all({text}, {q(GSTIN)}, 1)[-1], '') AS gstin")
    return ",\n    ".join(cols)


def amount_sql(quintal: str, rate: str) -> str:
    ok = f"regexp_full_match({quintal}, {q(ASCII_NUMBER)}) AND regexp_full_match({rate}, {q(ASCII_NUMBER)})"
    product = f"CAST({quintal} AS DOUBLE) * CAST({rate} AS DOUBLE)"
    return f"CASE WHEN {ok} THEN CAST(printf('%.2f', {product}) AS DOUBLE) END"


def invoice_records_sql(source: str, keys: str, profile: str = "standard") -> str:
    """CTEs ``rec`` (keys, headers, item capture lists) and ``lin`` (one row per item)."""
    if profile == "printed":
        return _printed_records_sql(source, keys)
    groups = ",\n    ".join(
        f"regexp_extract_all(t, {q(ITEM)}, {i + 1}) AS g_{name}" for i, name in enumerate(ITEM_GROUPS)
    )
    dashed = ",\n    ".join(
        f"CASE WHEN {c} IN ('', '.', 'Total', 'Advance') THEN '-' ELSE {c} END AS {c}" for c in DASHED
    )
    replace = f"REPLACE ({dashed})" if profile == "standard" else ""
    return f"""rec AS (
  SELECT {keys},
    {headers_sql(profile=profile)},
    {groups}
  FROM (SELECT *, coalesce(text, '') AS t FROM {source})
),
items AS (
  SELECT rec.*, i AS line_no,
    g_goods_description[i] AS goods_description, g_hsn_sac[i] AS hsn_sac, g_bags[i] AS bags,
    g_pack[i] AS pack, replace(g_quintal[i], ',', '') AS quintal, replace(g_rate[i], ',', '') AS rate
  FROM rec, range(1, len(g_goods_description) + 1) AS r(i)
),
lin AS (
  SELECT * {replace}, {amount_sql('quintal', 'rate')} AS amount
  FROM items
)"""


def _printed_records_sql(source: str, keys: str) -> str:
    names = ("goods_description", "bags", "quintal", "rate", "amount")
    groups = ",\n    ".join(
        f"regexp_extract_all(t, {q(PRINTED_ITEM)}, {i + 1}) AS g_{name}" for i, name in enumerate(names)
    )
    return f"""rec AS (
  SELECT {keys},
    {headers_sql(profile="printed")},
    {groups},
    regexp_extract_all(t, {q(HSN_CODE)}, 1) AS g_codes
  FROM (SELECT *, coalesce(text, '') AS t FROM {source})
),
lin AS (
  SELECT rec.*, i AS line_no,
    g_goods_description[i] AS goods_description, g_bags[i] AS bags, g_quintal[i] AS quintal,
    g_rate[i] AS rate, g_amount[i] AS amount,
    CASE WHEN len(g_codes) = len(g_goods_description) THEN g_codes[i] END AS hsn_sac
  FROM rec, range(1, len(g_goods_description) + 1) AS r(i)
)"""


STANDARD_COLUMNS = (
    "goods_description, hsn_sac, bags, pack, quintal, rate, amount, company_name, invoice_no, fssai, "
    "date_of_invoice, gstin_no, gstin, pan_no, tan_no, std, shipped_to, transport, place_of_supply, "
    "vehicle_no, licence_no, mobile_no"
)

COMPACT_COLUMNS = (
    "goods_description, hsn_sac, bags, pack, quintal, rate, amount, company_name, invoice_no, "
    "date_of_invoice, gstin_no, gstin, shipped_to, transport, vehicle_no, licence_no, mobile_no"
)

PRINTED_COLUMNS = (
    "goods_description, bags, quintal, rate, amount, company_name, invoice_no, date_of_invoice, gstin_no, "
    "fssai, pan_no, tan_no, place_of_supply, station, gstin, hsn_sac, shipped_to, transport, vehicle_no, "
    "licence_no, mobile_no, std"
)

# The current version of each document: latest received_at, then greatest text (NULL lowest);
# rows equal in both are told apart by sender and channel, greatest first.
CURRENT_TEXTS = """cur AS (
  SELECT doc_id, sender, received_at, channel, text FROM (
    SELECT *, row_number() OVER (
      PARTITION BY doc_id
      ORDER BY received_at DESC, text DESC NULLS LAST, sender DESC NULLS LAST, channel DESC NULLS LAST
    ) AS rn
    FROM invoice_texts
  ) WHERE rn = 1
)"""

# A PDF name: the path ends in .pdf in any letter case.
PDF_NAME = r"(?i)\.pdf$"

# Document text of every PDF upload: ``fdocs(file_id, path, modification_time, readable, text,
# used_ocr, error)`` with the page lists. Readable content is UTF-8 holding a JSON array of objects; the page 'text' values
# (absent or null as '') are joined without separator, and the 'scan' values replace them when the
# joined text layer has no character outside Unicode white space.
def file_documents_sql(source: str = "invoice_files") -> str:
    return f"""pdf AS (
  SELECT file_id, path, modification_time, content FROM {source}
  WHERE regexp_matches(path, {q(PDF_NAME)})
),
dec AS (
  SELECT file_id, path, modification_time, octet_length(content) AS n_bytes,
    CASE WHEN octet_length(content) > 0 THEN try(decode(content)) END AS s
  FROM pdf
),
val AS (
  SELECT *, CASE
    WHEN s IS NOT NULL AND json_valid(s) THEN CASE
      WHEN json_type(s::JSON) = 'ARRAY' THEN coalesce(
        list_bool_and(list_transform(json_extract(s, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
      ELSE false END
    ELSE false END AS readable
  FROM dec
),
pages AS (
  SELECT file_id, path, modification_time, readable,
    CASE WHEN readable THEN array_to_string(
      list_transform(json_extract_string(s, '$[*].text'), lambda x: coalesce(x, '')), '') END AS layer,
    CASE WHEN readable THEN array_to_string(
      list_transform(json_extract_string(s, '$[*].scan'), lambda x: coalesce(x, '')), '') END AS scans,
    CASE WHEN readable THEN len(json_extract(s, '$[*]')) END AS n_pages,
    CASE WHEN readable THEN list_transform(json_extract_string(s, '$[*].text'), lambda x: coalesce(x, ''))
      END AS page_texts,
    CASE WHEN readable THEN list_transform(json_extract_string(s, '$[*].scan'), lambda x: coalesce(x, ''))
      END AS page_scans,
    CASE WHEN n_bytes IS NULL OR n_bytes = 0 THEN 'empty content'
      WHEN s IS NULL THEN 'content is not UTF-8 text'
      WHEN NOT readable THEN 'content is not a JSON array of page objects' END AS error
  FROM val
),
fdocs AS (
  SELECT file_id, path, modification_time, readable, page_texts, page_scans, n_pages, layer, scans, error,
    coalesce(readable AND NOT regexp_matches(layer, {q(f'[^{WS}]')}), false) AS used_ocr,
    CASE WHEN readable AND NOT regexp_matches(layer, {q(f'[^{WS}]')}) THEN scans
      WHEN readable THEN layer END AS text
  FROM pages
)"""


FILE_DOCUMENTS = file_documents_sql()


def issues_sql(source: str, keys: str, extra: str = "") -> str:
    """Issue rows ``keys, issue, detail`` of the records ``source`` (``rec`` columns), as the
    union of no_items, bad_number per item and the ``extra`` selects."""
    bad = f"""SELECT {keys}, 'bad_number' AS issue, CAST(i AS VARCHAR) AS detail
  FROM {source}, range(1, len(g_quintal) + 1) AS r(i)
  WHERE NOT (regexp_full_match(replace(g_quintal[i], ',', ''), {q(ASCII_NUMBER)})
    AND regexp_full_match(replace(g_rate[i], ',', ''), {q(ASCII_NUMBER)}))"""
    none = f"SELECT {keys}, 'no_items' AS issue, NULL AS detail FROM {source} WHERE len(g_quintal) = 0"
    return "\nUNION ALL\n".join([none, bad] + ([extra] if extra else []))
