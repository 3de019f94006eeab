"""Streaming jobs run over a data folder until every present file has been read.

With a ``store`` of a fixed namespace, a later call goes on from the progress saved there and
reads only files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.plans.study import NewsStudy
from tickerpulse.sources.raw import HEADLINE_SCHEMA, REVIEW_SCHEMA
from tickerpulse.sources.store import TableStore
from tickerpulse.streaming import jobs


def _headline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_table_stream(spark, data_dir, "headlines", HEADLINE_SCHEMA)


def mention_counts_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per-company mention counts kept current by a streaming aggregation."""
    study = NewsStudy(spark, data_dir, store)
    query, table = jobs.start_mention_counts(_headline_stream(spark, data_dir), study.dictionary(),
                                             study.store, study.after, study.before)
    query.awaitTermination()
    return table.current(spark)


def daily_mentions_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per-company daily mention counts from a stream; late rows update their day."""
    study = NewsStudy(spark, data_dir, store)
    query, table = jobs.start_daily_mentions(_headline_stream(spark, data_dir), study.dictionary(),
                                             study.store, study.after, study.before)
    query.awaitTermination()
    return table.current(spark)


def reaction_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One price reaction per streamed mention, joined to a static price lookup."""
    study = NewsStudy(spark, data_dir, store)
    lookup = study.store.save(jobs.day_price_lookup(study.quotes(), study.after, study.before),
                              "day_price_lookup")
    query, path = jobs.start_reactions(_headline_stream(spark, data_dir), study.dictionary(), lookup,
                                       study.store, study.after, study.before, study.threshold)
    query.awaitTermination()
    return spark.read.schema(jobs.REACTION_SCHEMA).parquet(path)


def review_word_counts_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Word counts overall and per polarity, kept current while reviews stream in."""
    study = NewsStudy(spark, data_dir, store)
    reviews = jobs.read_table_stream(spark, data_dir, "reviews", REVIEW_SCHEMA)
    query, table = jobs.start_word_counts(reviews, study.store)
    query.awaitTermination()
    return table.current(spark)
