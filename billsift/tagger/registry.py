"""A saved tagger per training input, so that jobs tagging documents do not refit it.

The model folder is named from a fingerprint of the training table's files (path, size and
modification time, listed by Spark's binary file source without reading the bytes) and of the
training settings. A job asks for the tagger of its input: the saved one is loaded if present,
otherwise it is trained and saved first. Fitting is deterministic, so a refit would give the
same model.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.plans.storage import output_path
from billsift.sources.annotations import malformed_annotation_lines, read_annotation_lines
from billsift.tagger import tokens as TK


def fingerprint(spark: SparkSession, path: str, **settings) -> str:
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", F.col("modificationTime").cast("string").alias("t"))
        .orderBy("path")
        .collect()
    )
    text = "|".join(f"{r.path}:{r.length}:{r.t}" for r in files)
    text += "|" + ",".join(f"{k}={v}" for k, v in sorted(settings.items()))
    return hashlib.sha1(text.encode()).hexdigest()[:16]
