"""Ingest jobs over a data folder, writing their tables to the table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.sources import ingest
from tickerpulse.sources.raw import RawTables
from tickerpulse.sources.store import TableStore


def _run(spark: SparkSession, name: str, pair, store: TableStore | None,
         sort_by: list[str] | None = None) -> DataFrame:
    store = store or TableStore(spark)
    clean, quarantine = pair
    return ingest.write_ingest(spark, clean, quarantine, store.path(name),
                               store.path(f"{name}_quarantine"), sort_by)


def headline_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean headline table; rows with a bad date or no text go to the quarantine."""
    return _run(spark, "headlines", ingest.headline_ingest(RawTables(spark, data_dir).headlines()), store)


def company_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Company table keyed by row_no; missing fields and repeated keys are quarantined."""
    return _run(spark, "companies", ingest.company_ingest(RawTables(spark, data_dir).companies()), store)


def price_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed daily quotes, stored in order of symbol and day so that one symbol reads alone."""
    return _run(spark, "prices", ingest.price_ingest(RawTables(spark, data_dir).prices()), store,
                sort_by=["symbol", "trade_date"])


def review_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row per review with rating and text; reviews lacking either are quarantined."""
    return _run(spark, "reviews", ingest.review_ingest(RawTables(spark, data_dir).reviews()), store)


def play_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Play table with its declared schema."""
    store = store or TableStore(spark)
    plays = ingest.play_ingest(RawTables(spark, data_dir).plays())
    return ingest.write_ingest(spark, plays, None, store.path("plays"))


# Reference statements in DuckDB SQL for the clean tables.
HEADLINE_INGEST_SQL = """SELECT CAST(try_strptime(publish_date, '%Y%m%d') AS DATE) AS publish_date,
  CASE WHEN headline_category <> '' THEN headline_category END AS headline_category,
  replace(headline_text, '"', '') AS headline_text FROM headlines
WHERE regexp_full_match(publish_date, '[0-9]{8}') AND try_strptime(publish_date, '%Y%m%d') IS NOT NULL
  AND headline_text IS NOT NULL AND trim(headline_text) <> ''"""
COMPANY_INGEST_SQL = """WITH c AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS a,
  count(*) OVER (PARTITION BY symbol) AS b FROM companies)
SELECT row_no, symbol, name FROM c WHERE row_no IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL
  AND trim(symbol) <> '' AND trim(name) <> '' AND a = 1 AND b = 1"""
REVIEW_INGEST_SQL = """SELECT review_id, any_value(business_id) AS business_id, any_value(user_id) AS user_id,
  any_value(stars) AS stars, CAST(any_value(review_time) AS TIMESTAMP) AS review_time, any_value(text) AS text
FROM reviews GROUP BY review_id HAVING any_value(text) IS NOT NULL AND any_value(stars) IS NOT NULL"""
