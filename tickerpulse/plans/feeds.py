"""The whole study, from the files as they are delivered to its key figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import events, polarity
from tickerpulse.operators.leaderboards import is_pass
from tickerpulse.plans import news, prices
from tickerpulse.plans.reviews import FREQUENT_MORE_THAN
from tickerpulse.plans.study import EVENT_PIVOT, NewsStudy
from tickerpulse.sources.raw import FileTables, RawTables
from tickerpulse.sources.sinks import write_feeds
from tickerpulse.sources.store import TableStore


def study_figures(study: NewsStudy) -> DataFrame:
    """One row per key figure: ``figure`` and ``value``. Counts of nothing are 0.

    Tags, reactions and word counts are made once and serve all figures.
    """
    rates = study.store.save(prices.impact_table(study), "impact")
    around = events.before_after_counts(study.tags(), EVENT_PIVOT)
    words = polarity.frequent_words(polarity.word_counts(study.raw.reviews()), FREQUENT_MORE_THAN)

    def figures(rows: DataFrame, **values: Column) -> DataFrame:
        """One row per value, all from one pass over ``rows``."""
        row = rows.agg(*[value.cast("double").alias(name) for name, value in values.items()])
        return row.unpivot([], list(values), "figure", "value")

    return reduce(DataFrame.unionByName, [
        figures(news.count_in_range(study), headlines_in_range=F.max("n")),
        figures(study.tags(), mentions=F.count("*")),
        figures(news.rank_unrepeated(study.tags()), ranked_companies=F.count("*")),
        figures(prices.mean_of_rates(rates), scored_companies=F.max("entities"), mean_hit_pct=F.max("mean_pct")),
        figures(around, mentions_before=F.max("n_before"), mentions_after=F.max("n_after")),
        figures(words, frequent_words=F.count("*")),
        figures(study.raw.plays().where(is_pass()), passes=F.count("*")),
    ])


def study_from_files(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the raw tables as CSV and JSON feeds, then run the whole study on these files alone."""
    store = store or TableStore(spark)
    paths = write_feeds(RawTables(spark, data_dir), store.path("feeds"))
    return study_figures(NewsStudy(spark, data_dir, store, raw=FileTables(spark, paths, data_dir)))
