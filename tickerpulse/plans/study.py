"""The mention study: stages shared by the news and price jobs.

Each stage is built once per study and written to the table store, so the jobs
that follow read a table instead of repeating the fold and the match, and a lost
executor never sends a stage back to the raw feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators.entities import build_dictionary, explain_company_names
from tickerpulse.operators.market import daily_quotes, price_reactions
from tickerpulse.operators.matching import in_range_headlines, tag_first_entity
from tickerpulse.sources.raw import RawTables
from tickerpulse.sources.store import TableStore

STUDY_AFTER = "2008-01-01"
STUDY_BEFORE = "2009-01-01"
EVENT_PIVOT = "2008-11-26"
# Bounds, themselves excluded, of all days that the event jobs look at.
EVENT_AFTER, EVENT_BEFORE = "2008-11-18", "2008-12-04"
RISE_THRESHOLD = 5.0
MIN_MENTIONS = 15


class NewsStudy:
    """Headlines, the company register and prices of one data folder, with cached stages."""

    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore | None = None,
                 after: str = STUDY_AFTER, before: str = STUDY_BEFORE,
                 threshold: float = RISE_THRESHOLD,
                 raw: RawTables | None = None):
        self.spark = spark
        self.raw = raw or RawTables(spark, data_dir)
        self.store = store or TableStore(spark)
        self.after, self.before = after, before
        self.threshold = threshold
        self._stages: dict[str, DataFrame] = {}

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._stages:
            self._stages[name] = self.store.save(build(), name)
        return self._stages[name]

    def explained_companies(self) -> DataFrame:
        return self._stage("company_names", lambda: explain_company_names(
            self.raw.companies(), self.raw.stoplist()))

    def dictionary(self) -> DataFrame:
        """ordinal, symbol, clean_name, entity."""
        return self._stage("entity_dictionary", lambda: build_dictionary(
            self.raw.companies(), self.raw.stoplist()))

    def in_range(self) -> DataFrame:
        """In-range headline rows with norm_text (not stored: one scan feeds each use)."""
        return in_range_headlines(self.raw.headlines(), self.after, self.before,
                                  self.spark.sparkContext.defaultParallelism)

    def tags(self) -> DataFrame:
        """First-entity tags: publish_date, headline_category, headline_text, norm_text,
        entity, symbol, ordinal."""
        return self._stage("first_entity_tags", lambda: tag_first_entity(
            self.in_range(), self.dictionary()))

    def quotes(self) -> DataFrame:
        """One typed quote per (symbol, trade_date)."""
        return self._stage("daily_quotes", lambda: daily_quotes(self.raw.prices()))

    def reactions(self) -> DataFrame:
        """Tags with close, base_close, pct_change, flag and status, one row per mention."""
        return self._stage("mention_reactions", lambda: price_reactions(
            self.tags(), self.quotes(), self.threshold))
