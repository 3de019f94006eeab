"""Company match keys ("entities") from the company register.

A legal name such as ``The_Tamsar_Hotels_Limited`` becomes the clean name
``the tamsar hotels`` and the entity ``the tamsar``: the first two words, which
is how headlines name companies. Register order (``row_no``) decides which
company owns a key that several names share. The stop lists join in by equality;
the planner broadcasts them after measuring their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.text import ascii_fold, clean_company_name, has_token, short_alias

EXCLUDE_NAME = "exclude_name"
IGNORE_ALIAS = "ignore_alias"


def stop_terms(stoplist: DataFrame, list_name: str) -> DataFrame:
    """Distinct terms of one stop list, as a one-column ``term`` table."""
    return stoplist.where(F.col("list_name") == list_name).select("term").distinct()


def explain_company_names(companies: DataFrame, stoplist: DataFrame) -> DataFrame:
    """One row per company: row_no, symbol, clean_name, entity and why it is kept or not.

    Reasons, first that applies: no_limited, too_short, excluded_name,
    empty_alias, ignored_alias, alias_taken, kept.
    """
    folded = companies.select(
        "row_no", "symbol", ascii_fold(F.col("name")).alias("folded"))
    named = folded.select(
        "row_no", "symbol",
        F.when(has_token("folded", "Limited"), clean_company_name("folded")).alias("clean_name"))
    keyed = named.withColumn("entity", short_alias("clean_name"))
    excluded = stop_terms(stoplist, EXCLUDE_NAME).select(
        F.col("term").alias("clean_name"), F.lit(True).alias("_excluded"))
    ignored = stop_terms(stoplist, IGNORE_ALIAS).select(
        F.col("term").alias("entity"), F.lit(True).alias("_ignored"))
    flagged = keyed.join(excluded, "clean_name", "left").join(ignored, "entity", "left")
    early = (F.when(F.col("clean_name").isNull(), "no_limited")
             .when(F.length("clean_name") <= 3, "too_short")
             .when(F.col("_excluded").isNotNull(), "excluded_name")
             .when(F.trim("entity") == "", "empty_alias")
             .when(F.col("_ignored").isNotNull(), "ignored_alias"))
    staged = flagged.withColumn("_early", early)
    owner = Window.partitionBy("entity", F.col("_early").isNull()).orderBy("row_no")
    ranked = staged.withColumn("_rank", F.row_number().over(owner))
    reason = F.coalesce(
        F.col("_early"), F.when(F.col("_rank") > 1, "alias_taken").otherwise("kept"))
    return ranked.select("row_no", "symbol", "clean_name", "entity", reason.alias("reason"))


def build_dictionary(companies: DataFrame, stoplist: DataFrame) -> DataFrame:
    """The ordered match keys: ordinal (the owner's row_no), symbol, clean_name, entity."""
    explained = explain_company_names(companies, stoplist)
    return (explained.where(F.col("reason") == "kept")
            .select(F.col("row_no").alias("ordinal"), "symbol", "clean_name", "entity"))


def alias_collisions(explained: DataFrame) -> DataFrame:
    """Keys wanted by two or more companies, with the winner and every holder in row order."""
    holders = explained.where(F.col("reason").isin("kept", "alias_taken"))
    grouped = holders.groupBy("entity").agg(
        F.count("*").alias("n_companies"),
        F.min_by("symbol", "row_no").alias("winner_symbol"),
        F.sort_array(F.collect_list(F.struct("row_no", "symbol"))).alias("_holders"))
    return (grouped.where(F.col("n_companies") >= 2)
            .select("entity", "n_companies", "winner_symbol",
                    F.transform("_holders", lambda h: h["symbol"]).alias("symbols")))
