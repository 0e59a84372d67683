"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_TEXTS = "invoice_texts"
INVOICE_FILES = "invoice_files"
ANNOTATED_EXAMPLES = "annotated_examples"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def invoice_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices received as text: doc_id, sender, received_at, channel, text."""
    return read_table(spark, tables_dir, INVOICE_TEXTS)


def invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log of uploaded files: file_id, path, modification_time, length, content."""
    return read_table(spark, tables_dir, INVOICE_FILES)


def annotated_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples with labelled spans: example_id, annotator, annotated_at, text, entities."""
    return read_table(spark, tables_dir, ANNOTATED_EXAMPLES)
