"""Mention volume around a key date: a fixed calendar window, zero-filled per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def window_bounds(pivot: str, days: int = 7) -> tuple[str, str]:
    p = dt.date.fromisoformat(pivot)
    return ((p - dt.timedelta(days=days)).isoformat(), (p + dt.timedelta(days=days)).isoformat())


def period_of(offset_col: str = "day_offset") -> F.Column:
    """'before' for offsets up to and including the pivot day, 'after' past it."""
    return F.when(F.col(offset_col) <= 0, "before").otherwise("after")


def date_spine(spark: SparkSession, pivot: str, days: int = 7) -> DataFrame:
    """One row per calendar date from pivot - days to pivot + days, with its offset."""
    offsets = spark.range(-days, days + 1).select(F.col("id").cast("int").alias("day_offset"))
    return offsets.select(F.date_add(F.lit(pivot).cast("date"), F.col("day_offset")).alias("date"),
                          "day_offset")


def daily_window_counts(spark: SparkSession, mentions: DataFrame, pivot: str, days: int = 7,
                        date: str = "publish_date") -> DataFrame:
    """date, day_offset, period, n for every day of the window, 0 when no mention."""
    lo, hi = window_bounds(pivot, days)
    counts = (mentions.where(F.col(date).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
              .groupBy(F.col(date).alias("date")).agg(F.count("*").alias("n")))
    spine = date_spine(spark, pivot, days)
    joined = spine.join(counts, "date", "left")
    return joined.select("date", "day_offset", period_of().alias("period"),
                         F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def before_after_counts(mentions: DataFrame, pivot: str, days: int = 7, by: list[str] | None = None,
                        date: str = "publish_date") -> DataFrame:
    """n_before (pivot - days .. pivot) and n_after (pivot + 1 .. pivot + days), optionally per key."""
    offset = F.datediff(F.col(date), F.lit(pivot).cast("date"))
    before = F.count_if(offset.between(-days, 0)).alias("n_before")
    after = F.count_if(offset.between(1, days)).alias("n_after")
    windowed = mentions.where(offset.between(-days, days))
    if by:
        return windowed.groupBy(*by).agg(before, after)
    return windowed.agg(before, after)


def category_day_volume(headlines: DataFrame, pivot: str, days: int = 7) -> DataFrame:
    """Headlines per (section, day) in the window with each section's share of the day."""
    lo, hi = window_bounds(pivot, days)
    inside = headlines.where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    counts = inside.groupBy("headline_category", "date").agg(F.count("*").alias("n"))
    day_total = F.sum("n").over(Window.partitionBy("date"))
    offset = F.datediff(F.col("date"), F.lit(pivot).cast("date")).cast("int")
    return counts.select(
        "headline_category", "date", offset.alias("day_offset"),
        F.when(offset <= 0, "before").otherwise("after").alias("period"), "n",
        (F.col("n").cast("double") * 100 / day_total).alias("share_pct"))
