"""Profiling: distinct values, keyword searches, token audits and non-null counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import is_missing_text
from tickerpulse.functions.text import has_token


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` compared exactly; NULL is one value when present."""
    return df.select(col).distinct()


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """One row ``n``: distinct values of ``col``, NULL counted as one value."""
    return distinct_values(df, col).agg(F.count("*").alias("n"))


def matching_values(spark: SparkSession, df: DataFrame, col: str, needles: Sequence[str]) -> DataFrame:
    """Per needle, the distinct non-NULL values whose lower-cased form contains it.

    Columns needle, sections (sorted), n. Every needle gives a row, with an empty
    array and 0 when nothing matches. Distinct values are found first, so only
    they meet the needles.
    """
    wanted = spark.createDataFrame([(n,) for n in needles], "needle string")
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    hits = values.join(F.broadcast(wanted), F.lower(F.col(col)).contains(F.col("needle")))
    grouped = hits.groupBy("needle").agg(F.sort_array(F.collect_list(col)).alias("sections"))
    out = wanted.join(grouped, "needle", "left")
    sections = F.coalesce("sections", F.array().cast("array<string>"))
    return out.select("needle", sections.alias("sections"), F.size(sections).cast("long").alias("n"))


def token_audit(df: DataFrame, col: str = "name", token: str = "Limited") -> DataFrame:
    """One row: n_with and n_without the exact token among the '_'-separated pieces."""
    has = has_token(col, token)
    return df.agg(F.count_if(has).alias("n_with"), F.count_if(~has | has.isNull()).alias("n_without"))


def rows_without_token(df: DataFrame, col: str = "name", token: str = "Limited") -> DataFrame:
    has = has_token(col, token)
    return df.where(~has | has.isNull())


def present_value_counts(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Per ``by`` value and column: how many rows hold a present value (counted as text)."""
    wide = df.groupBy(by).agg(*[F.count_if(~is_missing_text(F.col(c).cast("string"))).alias(c)
                                for c in columns])
    return wide.unpivot([by], list(columns), "column", "n").select(
        by, "column", F.col("n").cast("long").alias("n"))


def search_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose lower-cased ``col`` contains ``needle``."""
    return df.where(F.lower(F.col(col)).contains(needle.lower()))


def search_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose lower-cased ``col`` equals ``value`` lower-cased."""
    return df.where(F.lower(F.col(col)) == value.lower())
