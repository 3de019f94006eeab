"""Ingest jobs: type the raw feeds, quarantine unusable rows, write clean tables.

Each job returns (clean, quarantine) DataFrames; ``write_ingest`` writes both with
overwrite semantics, so rerunning after an interrupted run replaces whatever a
partial run left and never appends a second copy. Quarantine rows carry a
``reason``; clean plus quarantined rows account for every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.dates import parse_compact_date, parse_iso_date
from tickerpulse.operators.market import daily_quotes
from tickerpulse.sources.raw import PLAY_SCHEMA


def headline_ingest(headlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows have a valid compact date and text that is not empty after trimming
    spaces. Clean text loses its double quotes; an empty section becomes NULL."""
    d = parse_compact_date("publish_date")
    has_text = F.col("headline_text").isNotNull() & (F.trim("headline_text") != "")
    reason = F.when(d.isNull(), "bad_date").when(~has_text, "no_text")
    staged = headlines.withColumn("_reason", reason)
    clean = staged.where(F.col("_reason").isNull()).select(
        parse_compact_date("publish_date").alias("publish_date"),
        F.when(F.col("headline_category") != "", F.col("headline_category")).alias("headline_category"),
        F.replace("headline_text", F.lit('"'), F.lit("")).alias("headline_text"))
    quarantine = staged.where(F.col("_reason").isNotNull()).select(
        *headlines.columns, F.col("_reason").alias("reason"))
    return clean, quarantine


def company_ingest(companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows have all fields, non-blank symbol and name, and a row_no and symbol
    that no other row shares; sharing rows are all quarantined as 'repeated_key'."""
    by_no = companies.where(F.col("row_no").isNotNull()).groupBy("row_no").agg(
        F.count("*").alias("_no_rows"))
    by_sym = companies.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count("*").alias("_sym_rows"))
    joined = companies.join(by_no, "row_no", "left").join(by_sym, "symbol", "left")
    missing = (F.col("row_no").isNull() | F.col("symbol").isNull() | F.col("name").isNull()
               | (F.trim("symbol") == "") | (F.trim("name") == ""))
    repeated = (F.col("_no_rows") > 1) | (F.col("_sym_rows") > 1)
    staged = joined.withColumn("_reason", F.when(missing, "missing_field")
                               .when(repeated, "repeated_key"))
    clean = staged.where(F.col("_reason").isNull()).select("row_no", "symbol", "name")
    quarantine = staged.where(F.col("_reason").isNotNull()).select(
        "row_no", "symbol", "name", F.col("_reason").alias("reason"))
    return clean, quarantine


def price_ingest(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed quote per (symbol, trade_date); lines with a file name lacking
    '_data.csv' or an invalid ISO date are quarantined."""
    raw_reason = (F.when(~F.col("file_name").endswith("_data.csv") | F.col("file_name").isNull(),
                         "bad_file_name")
                  .when(parse_iso_date("trade_date").isNull(), "bad_date"))
    quarantine = prices.withColumn("reason", raw_reason).where(F.col("reason").isNotNull())
    return daily_quotes(prices), quarantine


def review_ingest(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per review_id with text and stars; reviews missing either are quarantined.
    Rows sharing a review_id are repeated deliveries of one review."""
    cols = ["review_id", "business_id", "user_id", "stars", "review_time", "text"]
    once = reviews.select(*cols).dropDuplicates(["review_id"])
    reason = F.when(F.col("text").isNull(), "no_text").when(F.col("stars").isNull(), "no_stars")
    staged = once.withColumn("_reason", reason)
    clean = staged.where(F.col("_reason").isNull()).select(*cols)
    quarantine = staged.where(F.col("_reason").isNotNull()).select(
        *cols, F.col("_reason").alias("reason"))
    return clean, quarantine


def play_ingest(plays: DataFrame) -> DataFrame:
    """Every play row with the declared column types; nothing trimmed, re-cased or dropped."""
    return plays.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PLAY_SCHEMA.fields])


def write_ingest(spark: SparkSession, clean: DataFrame, quarantine: DataFrame | None,
                 clean_path: str, quarantine_path: str | None = None,
                 sort_by: list[str] | None = None) -> DataFrame:
    """Write the clean table (and quarantine) with overwrite and return the written table.

    With ``sort_by`` each file holds a range of these columns in order, so a reader that wants one
    value skips all other files and row groups by their statistics.
    """
    schema = clean.schema
    if sort_by:
        clean = clean.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    clean.write.mode("overwrite").parquet(clean_path)
    if quarantine is not None and quarantine_path:
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(schema).parquet(clean_path)
