"""Approximate versions of the counting jobs, for feeds and dictionaries too large
to count exactly in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import market, matching, sketches
from tickerpulse.plans.study import NewsStudy


def approx_distinct_headline_texts(spark: SparkSession, data_dir: str, rsd: float = 0.004) -> DataFrame:
    """Estimated number of distinct normalised headline texts over the whole feed.

    A relative standard deviation of 0.4% puts 2% at five standard deviations.
    """
    study = NewsStudy(spark, data_dir)
    texts = matching.normalized_headlines(study.raw.headlines()).select("norm_text")
    return sketches.approx_distinct(texts, "norm_text", rsd)


def approx_mention_counts(spark: SparkSession, data_dir: str, eps: float = 0.001,
                          report_share: float = 0.002, delta: float = 0.01) -> DataFrame:
    """Per-company mention counts from a count-min sketch of the tagged mentions.

    Every dictionary key is estimated (the dictionary bounds the keys asked
    about); keys whose estimate reaches ``report_share`` of all mentions are
    returned, which includes every key whose true count does.
    """
    study = NewsStudy(spark, data_dir)
    tags = study.tags().select("entity")
    keys = study.dictionary().select("entity")
    shape = sketches.CountMinShape.for_bounds(eps, delta, keys.count())
    sketch = study.store.save(sketches.count_min_sketch(tags, "entity", shape), "mention_sketch")
    est = sketches.sketch_estimates(keys, "entity", sketch, shape)
    total = tags.agg(F.count("*").alias("_n")).scalar()
    return est.where(F.col("n_est") >= total * report_share)


def approx_price_change_quantiles(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Per symbol: exact count of daily changes and KLL-sketch median, 90th and 99th percentiles."""
    changes = market.daily_changes(NewsStudy(spark, data_dir).quotes())
    return sketches.approx_quantiles(changes, "symbol", "pct_change",
                                     {"p50": 0.5, "p90": 0.9, "p99": 0.99}, k)
