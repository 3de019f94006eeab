"""Grouped rankings over play-by-play records.

Every leaderboard is one ``leaderboard`` call: filter, group (NULL keys form their
own group), aggregate with partial aggregation before the shuffle, keep groups
above a support threshold and order. A limit after an order becomes a top-k
(``TakeOrderedAndProject``), which never sorts the whole result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def leaderboard(df: DataFrame, keys: Sequence[str], metrics: dict[str, Column],
                where: Column | None = None, support: Column | None = None,
                order: Sequence[Column] | None = None, limit: int | None = None) -> DataFrame:
    """Filter, group by ``keys``, compute ``metrics`` (name -> aggregate), keep rows
    passing ``support``, then order and optionally keep the first ``limit`` rows."""
    rows = df.where(where) if where is not None else df
    out = rows.groupBy(*keys).agg(*[agg.alias(name) for name, agg in metrics.items()])
    if support is not None:
        out = out.where(support)
    if order:
        out = out.orderBy(*order)
    if limit is not None:
        out = out.limit(limit)
    return out


def is_pass(play_type: str = "PlayType") -> Column:
    return F.col(play_type) == "Pass"


def completion(outcome: str = "PassOutcome") -> Column:
    """1.0 for 'Complete', 0.0 for any other outcome, NULL when the outcome is NULL."""
    return F.when(F.col(outcome).isNotNull(),
                  F.when(F.col(outcome) == "Complete", 1.0).otherwise(0.0))
