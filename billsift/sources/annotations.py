"""Annotated examples from JSON lines, in the layout of hand-written training data.

Each line is either ``["text", {"entities": [[start, end, "LABEL"], ...]}]`` (a training tuple
written out with ``json.dumps``) or an object ``{"example_id": ..., "annotator": ..., "text": ...,
"entities": [[start, end, "LABEL"], ...]}``. Lines are parsed in the JVM into the columns of the
annotated examples table, so every tagger job can run on them. Lines of any other form are set aside
with their number and a reason, so that whoever wrote them can mend them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPAN = "struct<start_char:int,end_char:int,label:string>"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files under ``path``: ``file``, ``line_no`` from 1 in each file, and ``value``.

    A large file is read in blocks by different tasks. Lines are in order within a block, so a block's
    first number follows from the counts of the blocks before it; only these counts are gathered.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = lines.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("file").orderBy("_block")) - F.col("_n")
    blocks = blocks.select("file", "_block", (before - F.col("_first") + 1).alias("_shift"))
    return lines.join(blocks, ["file", "_block"]).select("file", (F.col("_id") + F.col("_shift")).alias("line_no"), "value")


def parsed_annotation_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with the columns of annotated examples, and ``reason``: why a line is none, else NULL.

    ``example_id`` is taken from the line when given, else numbered by Spark (unique within one read);
    ``annotated_at`` is NULL.
    """
    v = F.try_parse_json(F.col("value"))
    is_tuple = F.schema_of_variant(v).startswith("ARRAY")
    body = F.when(is_tuple, F.try_variant_get(v, "$[1]", "variant")).otherwise(v)
    text = F.when(is_tuple, F.try_variant_get(v, "$[0]", "string")).otherwise(
        F.try_variant_get(v, "$.text", "string")
    )
    spans = F.try_variant_get(body, "$.entities", "array<variant>")
    entities = F.transform(
        spans,
        lambda e: F.struct(
            F.try_variant_get(e, "$[0]", "int").alias("start_char"),
            F.try_variant_get(e, "$[1]", "int").alias("end_char"),
            F.try_variant_get(e, "$[2]", "string").alias("label"),
        ),
    )
    given_id = F.when(~is_tuple, F.try_variant_get(v, "$.example_id", "bigint"))
    parsed = lines.withColumns(
        {
            "example_id": F.coalesce(given_id, F.monotonically_increasing_id()),
            "annotator": F.when(~is_tuple, F.try_variant_get(v, "$.annotator", "string")),
            "annotated_at": F.lit(None).cast("timestamp"),
            "text": text,
            "entities": entities.cast(f"array<{SPAN}>"),
            "_json": v.isNotNull(),
        }
    )
    unreadable = F.exists("entities", lambda e: e["start_char"].isNull() | e["end_char"].isNull() | e["label"].isNull())
    reason = (
        F.when(F.trim("value") == "", "blank line")
        .when(~F.col("_json"), "not JSON")
        .when(F.col("text").isNull(), "no text")
        .when(F.col("entities").isNull(), "no list of entities")
        .when(unreadable, "an entity is not [start, end, label]")
    )
    return parsed.withColumn("reason", reason).drop("_json")


def read_annotation_lines(spark: SparkSession, path: str) -> DataFrame:
    """``example_id, annotator, annotated_at, text, entities`` from the well-formed JSON lines under ``path``."""
    parsed = parsed_annotation_lines(spark.read.text(path))
    return parsed.where(F.col("reason").isNull()).drop("value", "reason")


def malformed_annotation_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines under ``path`` that are no annotated example: ``file, line_no, reason, value``."""
    parsed = parsed_annotation_lines(numbered_lines(spark, path))
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "value")
