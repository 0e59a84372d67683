"""A line table kept current per key: each batch of new versions replaces the lines of the keys it
changes, and only those.

The table is plain Parquet with a row for each version that was the newest of its key when it came:
the key, the columns that order its versions, and the version's ``lines`` as an array. A merge only
adds rows, and whoever reads takes the newest version of each key. So nothing that was written is
ever touched again, a batch that was cut short or comes twice gives the same lines, and batches may
come in any order or at the same time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.plans.storage import checkpoint, exists

VERSIONS = "versions"


def current_lines(spark: SparkSession, base: str, empty: DataFrame) -> DataFrame:
    """The lines of each key's newest version, with the columns of ``empty``; none before the first merge."""
    if not exists(spark, f"{base}/{VERSIONS}"):
        return empty.limit(0)
    versions = spark.read.parquet(f"{base}/{VERSIONS}")
    key, *rest = versions.columns
    newest = versions.groupBy(key).agg(F.max(F.struct(*rest))["lines"].alias("lines"))
    return newest.select(F.inline("lines")).select(*empty.columns)


def merge_versions(
    spark: SparkSession,
    base: str,
    batch_versions: DataFrame,
    key: str,
    order: Sequence[str],
    lines_of: Callable[[DataFrame], DataFrame],
    empty_lines: DataFrame,
) -> bool:
    """Merge one batch into the table under ``base``; True when a key changed.

    ``batch_versions`` holds at least ``key`` and ``order`` columns, possibly several rows per key;
    the greatest ``order`` per key is that key's candidate, and the stored version wins ties.
    ``lines_of`` turns the winning rows into their lines (it receives every column of
    ``batch_versions``); a winner without lines removes the key's earlier lines.
    """
    versions = batch_versions.select(key, F.struct(*order, F.lit(0).alias("stored")).alias("_v"))
    if exists(spark, f"{base}/{VERSIONS}"):
        stored = spark.read.parquet(f"{base}/{VERSIONS}")
        versions = versions.unionByName(stored.select(key, F.struct(*order, F.lit(1).alias("stored")).alias("_v")))
    newest = versions.groupBy(key).agg(F.max("_v").alias("_v")).where("_v.stored = 0")
    # Names of their own, as these columns meet the batch's again.
    changed = checkpoint(newest.select(F.col(key).alias(f"_new_{key}"), *(F.col("_v")[c].alias(f"_new_{c}") for c in order)))
    if changed.isEmpty():
        return False
    # Rows equal in key and order give the same lines; one of them is kept. NULL order values
    # (a NULL text) match NULL.
    same = [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in (key, *order)]
    winners = batch_versions.join(changed, same, "left_semi").dropDuplicates([key])
    lines = lines_of(winners).select(F.col(key).alias("_key"), F.struct(*empty_lines.columns).alias("_line"))
    lines = lines.groupBy("_key").agg(F.collect_list("_line").alias("lines"))
    merged = changed.join(lines, F.col(f"_new_{key}").eqNullSafe(F.col("_key")), "left")
    merged.select(*(F.col(f"_new_{c}").alias(c) for c in (key, *order)), "lines").write.mode("append").parquet(f"{base}/{VERSIONS}")
    return True
