"""Profiling jobs over the headline sections, the company register and price files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators import profiling
from tickerpulse.sources.raw import RawTables

SECTION_KEYWORDS = ("business", "delhi", "kelampur")
PRICE_COLUMNS = ("trade_date", "open", "high", "low", "close", "adj_close", "volume")


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct headline sections, compared exactly; NULL is one more value."""
    return profiling.distinct_values(RawTables(spark, data_dir).headlines(), "headline_category")


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct headline sections there are, NULL counted as one."""
    return profiling.distinct_count(RawTables(spark, data_dir).headlines(), "headline_category")


def matching_categories(spark: SparkSession, data_dir: str,
                        needles: tuple[str, ...] = SECTION_KEYWORDS) -> DataFrame:
    """For each keyword, the sections whose lower-cased name contains it, and how many."""
    return profiling.matching_values(spark, RawTables(spark, data_dir).headlines(),
                                     "headline_category", needles)


def limited_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names with and without the exact 'Limited' token."""
    return profiling.token_audit(RawTables(spark, data_dir).companies(), "name", "Limited")


def names_without_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose legal name lacks the 'Limited' token and so never become match keys."""
    companies = RawTables(spark, data_dir).companies()
    return profiling.rows_without_token(companies, "name", "Limited").select("row_no", "symbol", "name")


def price_non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price file and column, the rows holding a present value."""
    return profiling.present_value_counts(RawTables(spark, data_dir).prices(), "file_name",
                                          PRICE_COLUMNS)


def company_name_search(spark: SparkSession, data_dir: str, phrase: str = "orvin") -> DataFrame:
    """Companies whose legal name contains the phrase, ignoring case."""
    companies = RawTables(spark, data_dir).companies()
    return profiling.search_contains(companies, "name", phrase).select("row_no", "symbol", "name")


def symbol_lookup(spark: SparkSession, data_dir: str, value: str = "keltra") -> DataFrame:
    """Companies whose symbol equals the value, ignoring case."""
    companies = RawTables(spark, data_dir).companies()
    return profiling.search_equals(companies, "symbol", value).select("row_no", "symbol", "name")


# Reference statements in DuckDB SQL over the raw tables.
CATEGORY_VALUES_SQL = "SELECT DISTINCT headline_category FROM headlines"
CATEGORY_COUNT_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT headline_category FROM headlines)"
MATCHING_CATEGORIES_SQL = """WITH needles AS (SELECT * FROM (VALUES ('business'), ('delhi'), ('kelampur')) v(needle)),
cats AS (SELECT DISTINCT headline_category FROM headlines WHERE headline_category IS NOT NULL),
hits AS (SELECT needle, list(headline_category ORDER BY headline_category) AS sections FROM needles
         JOIN cats ON contains(lower(headline_category), needle) GROUP BY needle)
SELECT n.needle, coalesce(h.sections, []) AS sections, CAST(len(coalesce(h.sections, [])) AS BIGINT) AS n
FROM needles n LEFT JOIN hits h USING (needle)"""
LIMITED_TOKEN_AUDIT_SQL = ("SELECT count(*) FILTER (WHERE list_contains(string_split(name, '_'), 'Limited')) AS n_with, "
                           "count(*) FILTER (WHERE NOT coalesce(list_contains(string_split(name, '_'), 'Limited'), "
                           "false)) AS n_without FROM companies")
NAMES_WITHOUT_LIMITED_SQL = ("SELECT row_no, symbol, name FROM companies WHERE NOT "
                             "coalesce(list_contains(string_split(name, '_'), 'Limited'), false)")
PRICE_NON_NULL_COUNTS_SQL = """UNPIVOT (SELECT file_name,
  count(*) FILTER (WHERE NOT (trade_date IS NULL OR trim(trade_date) = '' OR lower(trim(trade_date)) = 'null')) AS trade_date,
  count(*) FILTER (WHERE NOT (open IS NULL OR trim(open) = '' OR lower(trim(open)) = 'null')) AS open,
  count(*) FILTER (WHERE NOT (high IS NULL OR trim(high) = '' OR lower(trim(high)) = 'null')) AS high,
  count(*) FILTER (WHERE NOT (low IS NULL OR trim(low) = '' OR lower(trim(low)) = 'null')) AS low,
  count(*) FILTER (WHERE NOT (close IS NULL OR trim(close) = '' OR lower(trim(close)) = 'null')) AS close,
  count(*) FILTER (WHERE NOT (adj_close IS NULL OR trim(adj_close) = '' OR lower(trim(adj_close)) = 'null')) AS adj_close,
  count(*) FILTER (WHERE NOT (volume IS NULL OR trim(volume) = '' OR lower(trim(volume)) = 'null')) AS volume
  FROM prices GROUP BY file_name)
ON trade_date, open, high, low, close, adj_close, volume INTO NAME "column" VALUE n"""
COMPANY_NAME_SEARCH_SQL = "SELECT row_no, symbol, name FROM companies WHERE contains(lower(name), 'orvin')"
SYMBOL_LOOKUP_SQL = "SELECT row_no, symbol, name FROM companies WHERE lower(symbol) = 'keltra'"
