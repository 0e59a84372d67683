"""Jobs of the entity tagger; each takes ``(spark, tables_dir)``.

Annotated examples are ``Header: value`` rows with labelled character spans. Examples with
``example_id % 23 < 5`` are held out for scoring; the rest train the tagger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.functions import items as L
from billsift.operators.profiles import STANDARD
from billsift.plans import duckdb_rules as DR
from billsift.plans import report_jobs
from billsift.plans.storage import checkpoint, output_path
from billsift.sinks import writers as W
from billsift.sources import tables
from billsift.sources.files import select_pdf_files
from billsift.sources import pages as P
from billsift.tagger import annotations as A
from billsift.tagger import model as M
from billsift.tagger import registry as R
from billsift.tagger import rule_examples as X
from billsift.tagger import tokens as TK

KEY = "example_id"


def _examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.annotated_examples(spark, tables_dir)


def _examples_path(tables_dir: str) -> str:
    return tables.table_path(tables_dir, tables.ANNOTATED_EXAMPLES)


def span_table(examples: DataFrame) -> DataFrame:
    """Spans of the examples with their status and text slice."""
    return A.span_status(examples, KEY)


def entity_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels used in the annotations, how often, and whether they are known."""
    return A.entity_labels(_examples(spark, tables_dir))


def load_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested examples split into an example table and a span table with each span's status.

    Spans that are not aligned are also written to a quarantine table with their status.
    """
    examples = _examples(spark, tables_dir)
    base = output_path(spark, "annotations")
    W.write_table(examples.drop("entities"), f"{base}/examples")
    spans = W.write_table(span_table(examples), f"{base}/spans")
    W.write_table(spans.where(F.col("status") != A.ALIGNED), f"{base}/quarantined_spans")
    return spans


def tokenize_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with code-point offsets of each annotated example."""
    return TK.tokenize(_examples(spark, tables_dir), KEY)


def align_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-token B-/I-/O tags from the character spans of each example (NULL where unusable)."""
    return A.token_tags(_examples(spark, tables_dir), KEY)


def decode_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token tags merged back into labelled character spans."""
    return A.decode_tags(A.with_tags(_examples(spark, tables_dir)), KEY)


def span_alignment_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per annotator and span status: spans and distinct examples."""
    spans = A.span_status(_examples(spark, tables_dir), KEY, "annotator")
    return spans.groupBy("annotator", "status").agg(
        F.count("*").cast("int").alias("n_spans"),
        F.count_distinct(KEY).cast("int").alias("n_examples"),
    )


def token_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexical features of each token and its neighbours."""
    return TK.token_features(_examples(spark, tables_dir), KEY).select(
        KEY, "token_no", "norm", "prefix", "suffix", "shape", "prev_norm", "next_norm"
    )


def build_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct token forms, affixes and shapes of the training examples, with token counts."""
    return TK.vocabulary(TK.token_features(R.training_examples(_examples(spark, tables_dir)), KEY))


def train_tagger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the tagger, publish it with its loss history and vocabulary, and return the loss of each pass."""
    path = R.model_dir(spark, _examples_path(tables_dir))
    return M.loss_table(spark, R.train_and_save(spark, _examples(spark, tables_dir), path))


def _heldout(examples: DataFrame) -> DataFrame:
    return examples.where(M.holdout(F.col(KEY)))


def tagger_holdout_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-span precision, recall and F1 on held-out examples, per label and overall."""
    examples = _examples(spark, tables_dir)
    tagger = R.saved_tagger(spark, _examples_path(tables_dir))
    held = _heldout(examples)
    gold = span_table(held).where(F.col("status") == A.ALIGNED)
    predicted = M.extract_entities(tagger, held, KEY, flatten=False)
    return M.score(predicted, gold, KEY).select(
        "label", "n_gold", "n_predicted", "tp", "precision", "recall", "f1"
    )


def tag_invoice_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities the tagger finds in the current version of every invoice text."""
    tagger = R.saved_tagger(spark, _examples_path(tables_dir))
    current = report_jobs.current_texts(spark, tables_dir)
    return M.extract_entities(tagger, current, "doc_id", flatten=True)


def save_and_reload_tagger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a tagger, save it, load it back, and compare both copies' entities on held-out examples."""
    tagger = M.train(R.training_examples(_examples(spark, tables_dir)))
    path = output_path(spark, "saved_tagger")
    M.save(spark, tagger, path)
    reloaded = M.load(spark, path)
    held = _heldout(_examples(spark, tables_dir))
    cols = [KEY, "start_char", "end_char", "label"]

    def entity_sets(t: M.Tagger, name: str) -> DataFrame:
        found = M.extract_entities(t, held, KEY, flatten=False)
        sets = found.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct(*cols[1:]))).alias(name))
        return held.select(KEY).join(sets, KEY, "left").select(
            KEY, F.coalesce(F.col(name), F.array().cast(sets.schema[name].dataType)).alias(name)
        )

    first = entity_sets(tagger, "_a")
    second = entity_sets(reloaded, "_b")
    return first.join(second, KEY).select(
        KEY,
        F.size("_a").cast("int").alias("n_entities"),
        (F.col("_a") == F.col("_b")).alias("same"),
    )


def _pdf_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text layers of the PDF uploads joined without separator, with no fallback to scans."""
    decoded = P.with_pages(select_pdf_files(tables.invoice_files(spark, tables_dir)))
    docs = P.documents(decoded, ["file_id"], fallback=False)
    return docs.where(F.col("error").isNull()).select("file_id", "text")


def train_and_tag_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the tagger, publish it, reload it from its folder, and tag each PDF's flattened text."""
    path = R.model_dir(spark, _examples_path(tables_dir))
    R.train_and_save(spark, _examples(spark, tables_dir), path)
    tagger = M.load(spark, path)
    return M.extract_entities(tagger, _pdf_texts(spark, tables_dir), "file_id", flatten=True)


def train_and_tag_raw_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the tagger without saving it and tag each PDF's text with its newlines kept."""
    tagger = M.train(R.training_examples(_examples(spark, tables_dir)))
    return M.extract_entities(tagger, _pdf_texts(spark, tables_dir), "file_id", flatten=False)


def rule_values(records: DataFrame) -> DataFrame:
    """Per current document, the rule value of each of the 22 labels (first item for items)."""
    first = F.try_element_at(F.col("items"), F.lit(1))
    quintal = L.clean_number(first["quintal"])
    rate = L.clean_number(first["rate"])
    amount = L.line_amount(quintal, rate)
    item_values = {
        "goods_description": first["goods_description"],
        "hsn_sac": first["hsn_sac"],
        "bags": first["bags"],
        "pack": first["pack"],
        "quintal": quintal,
        "rate": rate,
        "amount": F.when(amount.isNotNull(), F.format_string("%.2f", amount)),
    }
    values = {**item_values, **{h: F.col(h) for h in STANDARD.header_names}}
    stacked = F.array(
        *[
            F.struct(F.lit(c.upper()).alias("label"), F.coalesce(values[c], F.lit("")).alias("rule_value"))
            for c in STANDARD.columns
        ]
    )
    return records.select("doc_id", F.inline(stacked))


def rules_vs_tagger_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label, how often the tagger finds the same value as the rules on current texts."""
    records = report_jobs.current_records(spark, tables_dir)
    rules = rule_values(records).where(~F.col("rule_value").isin("", "N/A"))
    entities = tag_invoice_texts_job(spark, tables_dir)
    first_found = entities.groupBy("doc_id", "label").agg(
        F.min(F.struct("start_char", "entity_text"))["entity_text"].alias("tagger_value")
    )
    joined = rules.join(first_found, ["doc_id", "label"], "left")
    counts = joined.groupBy("label").agg(
        F.count("*").cast("int").alias("n_docs"),
        F.count_if(F.col("tagger_value").isNotNull()).cast("int").alias("n_found"),
        F.count_if(F.col("tagger_value") == F.col("rule_value")).cast("int").alias("n_equal"),
    )
    labels = spark.createDataFrame([(lab,) for lab in A.LABELS], "label STRING")
    return labels.join(counts, "label", "left").select(
        "label",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("n_docs", "n_found", "n_equal")],
    )


def tagger_confusion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out tokens counted by gold tag and predicted tag, to show which labels are confused.

    Gold tags are those of ``align_spans`` (tokens touching an unusable span are left out); the
    prediction is the saved tagger's on the same texts. One row per (gold_tag, predicted_tag) pair
    that occurs.
    """
    examples = _examples(spark, tables_dir)
    tagger = R.saved_tagger(spark, _examples_path(tables_dir))
    held = _heldout(examples)
    gold = A.token_tags(held, KEY).where(F.col("tag").isNotNull())
    predicted = M.predict_tags(tagger, held, KEY).select(KEY, "token_no", F.col("tag").alias("predicted_tag"))
    return (
        gold.join(predicted, [KEY, "token_no"])
        .groupBy(F.col("tag").alias("gold_tag"), "predicted_tag")
        .agg(F.count("*").cast("int").alias("n_tokens"))
    )


def label_invoices_by_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated examples from current invoices that the rules read completely, written as a table; their spans."""
    examples = X.rule_examples(report_jobs.current_texts(spark, tables_dir))
    return X.example_spans(W.write_table(examples, output_path(spark, "label_invoices_by_rules", "examples")))


def complete_invoice_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of every current invoice: the rules' value, else that of a tagger which learned from invoices the rules read well."""
    base = output_path(spark, "complete_invoice_headers")
    texts = checkpoint(report_jobs.current_texts(spark, tables_dir))
    examples = W.write_table(X.rule_examples(texts), f"{base}/examples")
    M.save(spark, M.train(R.training_examples(examples)), f"{base}/tagger")
    values = checkpoint(X.header_values(texts))
    lacking = values.where(F.exists("fields", lambda f: f["value"].isNull()))
    return X.completed_headers(values, M.extract_entities(M.load(spark, f"{base}/tagger"), lacking, "doc_id"))


# SQL (DuckDB, tables as views under their names) stating what the annotation jobs return. Spans
# are compared pairwise within their example, which holds a few dozen at most.
_LABELS = ", ".join(DR.q(label) for label in A.LABELS)
_TOKENS = f"""pieces AS (
  SELECT example_id, regexp_extract_all(text, {DR.q(r"(?s)[\p{L}\p{M}\p{N}]+(?:[.,][0-9]+)*|.")}, 0) AS p
  FROM annotated_examples WHERE text IS NOT NULL
),
runs AS (
  SELECT example_id, pos, token,
    sum(length(token)) OVER (PARTITION BY example_id ORDER BY pos) AS end_char
  FROM (SELECT example_id, unnest(p) AS token, unnest(range(1, len(p) + 1)) AS pos FROM pieces)
),
tok AS (
  SELECT example_id, CAST(row_number() OVER (PARTITION BY example_id ORDER BY pos) AS INTEGER) AS token_no,
    token, CAST(end_char - length(token) AS INTEGER) AS start_char, CAST(end_char AS INTEGER) AS end_char
  FROM runs WHERE NOT regexp_full_match(token, {DR.q(DR.S)})
)"""
_SPANS = f"""{_TOKENS},
sp AS (
  SELECT example_id, annotator, text, generate_subscripts(entities, 1) AS span_no, unnest(entities) AS e
  FROM annotated_examples
),
b AS (
  SELECT example_id, annotator, text, span_no, e.start_char AS s, e.end_char AS en, e.label AS label,
    coalesce(e.start_char >= 0 AND e.end_char <= length(text) AND e.start_char < e.end_char, false) AS in_range,
    coalesce(e.label IN ({_LABELS}), false) AS known
  FROM sp
),
ov AS (
  SELECT a.example_id, a.span_no FROM b a JOIN b o
    ON a.example_id = o.example_id AND a.span_no <> o.span_no AND o.s < a.en AND a.s < o.en
  WHERE a.in_range AND a.known AND o.in_range AND o.known
  GROUP BY ALL
),
st AS (
  SELECT b.*, CASE
      WHEN NOT in_range THEN 'out_of_range'
      WHEN NOT known THEN 'unknown_label'
      WHEN ov.span_no IS NOT NULL THEN 'overlapping'
      WHEN NOT EXISTS (SELECT 1 FROM tok t WHERE t.example_id = b.example_id AND t.start_char = b.s)
        OR NOT EXISTS (SELECT 1 FROM tok t WHERE t.example_id = b.example_id AND t.end_char = b.en)
        THEN 'misaligned'
      ELSE 'aligned' END AS status,
    CASE WHEN in_range THEN substring(text, s + 1, en - s) END AS entity_text
  FROM b LEFT JOIN ov USING (example_id, span_no)
),
tags AS (
  SELECT t.*, CASE
      WHEN EXISTS (SELECT 1 FROM st WHERE st.example_id = t.example_id AND st.status NOT IN ('aligned', 'out_of_range')
        AND st.s < t.end_char AND t.start_char < st.en) THEN NULL
      ELSE coalesce((SELECT CASE WHEN st.s = t.start_char THEN 'B-' ELSE 'I-' END || st.label FROM st
        WHERE st.example_id = t.example_id AND st.status = 'aligned' AND st.s <= t.start_char AND t.end_char <= st.en), 'O')
    END AS tag
  FROM tok t
)"""

ENTITY_LABELS_SQL = f"""SELECT e.label AS label, CAST(count(*) AS INTEGER) AS n_spans,
  CAST(count(DISTINCT example_id) AS INTEGER) AS n_examples, coalesce(e.label IN ({_LABELS}), false) AS known
FROM (SELECT example_id, unnest(entities) AS e FROM annotated_examples)
GROUP BY e.label"""

TOKENIZE_EXAMPLES_SQL = f"""WITH {_TOKENS}
SELECT example_id, token_no, token, start_char, end_char FROM tok"""

LOAD_ANNOTATIONS_SQL = f"""WITH {_SPANS}
SELECT example_id, CAST(span_no AS INTEGER) AS span_no, s AS start_char, en AS end_char, label, entity_text, status
FROM st"""

SPAN_ALIGNMENT_REPORT_SQL = f"""WITH {_SPANS}
SELECT annotator, status, CAST(count(*) AS INTEGER) AS n_spans, CAST(count(DISTINCT example_id) AS INTEGER) AS n_examples
FROM st GROUP BY ALL"""

ALIGN_SPANS_SQL = f"""WITH {_SPANS}
SELECT example_id, token_no, token, start_char, end_char, tag FROM tags"""

DECODE_SPANS_SQL = f"""WITH {_SPANS}
SELECT example_id, s AS start_char, en AS end_char, label, entity_text FROM st
WHERE status = 'aligned' AND NOT EXISTS (
  SELECT 1 FROM tags WHERE tags.example_id = st.example_id AND tags.tag IS NULL
    AND tags.start_char < st.en AND st.s < tags.end_char
)"""


_FEATURES = f"""{_TOKENS},
f AS (
  SELECT example_id, token_no, token, lower(token) AS norm, left(token, 1) AS prefix, right(token, 3) AS suffix,
    list_transform(string_split(token, ''), lambda c: CASE
      WHEN regexp_full_match(c, '\\p{{Lu}}') THEN 'X'
      WHEN regexp_full_match(c, '\\p{{Ll}}') THEN 'x'
      WHEN regexp_full_match(c, '\\p{{Nd}}') THEN 'd'
      ELSE c END) AS m
  FROM tok
),
g AS (
  SELECT *, array_to_string(list_filter(m, lambda c, i: i < 5
      OR NOT (c = m[i - 1] AND c = m[i - 2] AND c = m[i - 3] AND c = m[i - 4])), '') AS shape
  FROM f
)"""

TOKEN_FEATURES_SQL = f"""WITH {_FEATURES}
SELECT example_id, token_no, norm, prefix, suffix, shape,
  lag(norm) OVER w AS prev_norm, lead(norm) OVER w AS next_norm
FROM g WINDOW w AS (PARTITION BY example_id ORDER BY token_no)"""

BUILD_VOCABULARY_SQL = f"""WITH {_FEATURES},
roles AS (
  SELECT DISTINCT example_id, token_no, s FROM g, unnest([token, norm, prefix, suffix, shape]) AS u(s)
  WHERE ((example_id % 23) + 23) % 23 >= 5
)
SELECT s AS string, CAST(count(*) AS INTEGER) AS n_tokens FROM roles GROUP BY s"""
