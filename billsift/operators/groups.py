"""Attaching per-group statistics back to the rows of each group, safe for very large groups.

The rows come from a checkpoint and meet the statistics in an ordinary join, so Spark sees both
sizes when it runs: it broadcasts a small table of statistics, and where it shuffles, it splits the
partition of a group that holds many rows (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def attach_group_stats(rows: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of ``rows`` with ``stats`` (one row per group)."""
    return rows.join(stats, list(keys))
