"""Small invented raw tables written as a data folder, so jobs run on them unchanged."""

from __future__ import annotations

import os

from tickerpulse.sources.raw import (
    ALIAS_FILE_SCHEMA, COMPANY_SCHEMA, HEADLINE_SCHEMA, PLAY_SCHEMA, REVIEW_SCHEMA, STOPLIST_SCHEMA,
)
from pyspark.sql import types as T

PRICE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                             ["file_name", "trade_date", "open", "high", "low", "close", "adj_close",
                              "volume"]])

SCHEMAS = {
    "headlines": HEADLINE_SCHEMA, "companies": COMPANY_SCHEMA, "prices": PRICE_SCHEMA,
    "reviews": REVIEW_SCHEMA, "plays": PLAY_SCHEMA, "alias_files": ALIAS_FILE_SCHEMA,
    "match_stoplist": STOPLIST_SCHEMA,
}

# Invented register rows covering each dictionary rule.
COMPANIES = [
    (0, "ACMEN", "The_Acmen_Hotels_Limited"),
    (1, "ACME", "The_Acme_Cements_Limited"),
    (2, "ZORB", "Zorb_Limited"),
    (3, "QXA", "Qxa_Limited"),
    (4, "NOVA", "Nova_Steel_Ltd"),
    (5, "ORBIT", "Orbit_Limited_DVR"),
    (6, "KITEN", "Kite_Power_North_Limited"),
    (7, "KITES", "Kite_Power_South_Limited"),
]

# Invented headlines covering each matching rule, bounds 2008-01-01 .. 2009-01-01.
HEADLINES = [
    ("20080101", "business", "Zorb opens the year"),
    ("20080311", "business", "Zorb wins order"),
    ("20080312", "city", "ZORB wins order"),
    ("20080310", "business", "Kite Power bids for Zorb"),
    ("20080315", "business", "Zorbing craze grows"),
    ("20080311", "business", "Kité Power expands"),
    ("20080311", "business", "The Acmen reopens"),
    ("20080311", "business", "Nova Steel falls"),
    ("20080230", "business", "Zorb on a bad date"),
    ("20090101", "business", "Zorb starts again"),
]


def price_rows(symbol: str, closes: dict[str, str | None]) -> list[tuple]:
    return [(f"{symbol}_data.csv", d, c, c, c, c, c, "100" if c else None) for d, c in closes.items()]


def write_folder(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table (missing ones empty) as <folder>/<name>.parquet; return the folder."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
