"""Column functions on small invented values, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from tickerpulse.functions import (
    ascii_fold, clean_company_name, has_token, normalize_headline, parse_compact_date, parse_double,
    parse_iso_date, parse_long, pct_change, rise_flag, short_alias, signed_move, tokenize,
)
from tickerpulse.functions.text import fold_text
from tickerpulse.operators.market import symbol_from_file
from tickerpulse.operators.matching import spread


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_compact_dates_are_strict(spark):
    got = one_col(spark, ["20080311", "20080230", "2008-03-11", "2008031", "", None, "2008031a"],
                  parse_compact_date)
    assert got == [dt.date(2008, 3, 11), None, None, None, None, None, None]


def test_iso_dates_are_strict(spark):
    got = one_col(spark, ["2008-03-11", "2008-02-30", "20080311", "2008-3-11", None], parse_iso_date)
    assert got == [dt.date(2008, 3, 11), None, None, None, None]


def test_price_text_parsing(spark):
    assert one_col(spark, [" 12.50 ", "null", "NULL", "", None, "abc", "7"], parse_double) == \
        [12.5, None, None, None, None, None, 7.0]
    assert one_col(spark, ["100", " 42 ", "null", "1.5", None], parse_long) == [100, 42, None, None, None]


def test_pct_change_order_and_flags(spark):
    df = spark.createDataFrame([(3.15, 3.00), (105.0, 100.0), (99.0, 105.0), (1.0, 0.0), (None, 1.0)],
                               "cur double, base double")
    rows = df.select(pct_change("cur", "base").alias("p")).select(
        "p", rise_flag("p").alias("f"), signed_move("p").alias("m")).collect()
    assert rows[0]["p"] == 4.999999999999997 and rows[0]["f"] == 0 and rows[0]["m"] == 0
    assert rows[1]["p"] == 5.0 and rows[1]["f"] == 1 and rows[1]["m"] == 1
    assert rows[2]["f"] == 0 and rows[2]["m"] == -1
    assert rows[3]["p"] is None and rows[3]["f"] == 0 and rows[3]["m"] == 100
    assert rows[4]["p"] is None and rows[4]["m"] == 100


def test_company_name_pieces(spark):
    df = spark.createDataFrame([("The_Tamsar_Hotels_Limited",), ("Orbit_Limited_DVR",), ("Nova_Steel_Ltd",),
                                ("Limited",)], "n string")
    rows = df.select(has_token("n").alias("h"), clean_company_name("n").alias("c")) \
        .withColumn("a", short_alias("c")).collect()
    assert [(r["h"], r["c"], r["a"]) for r in rows] == [
        (True, "the tamsar hotels", "the tamsar"), (True, "orbit limited", "orbit limited"),
        (False, "nova steel", "nova steel"), (True, "", "")]


def test_fold_matches_python(spark):
    # Invented strings with accents, ligatures, symbols and non-Latin letters.
    samples = ["Café", "ﬁnance™", "Straße", "naïve co", "Ωmega", "plain", None, ""]
    folded = one_col(spark, samples, ascii_fold)
    assert folded == [fold_text(s) for s in samples]
    assert one_col(spark, ['"Café" ™'], normalize_headline) == ["cafe tm"]


def test_tokens_and_symbols(spark):
    assert one_col(spark, ["café naïve x_1, Good!", None], tokenize) == [["caf", "na", "ve", "x_1", "Good"], []]
    assert one_col(spark, ["ZORB_data.csv", "ZORB_DATA.csv", "zorb.csv", "_data.csv"], symbol_from_file) == \
        ["ZORB", None, None, ""]


def test_spread_only_when_too_few_splits(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(6)
    assert spread(many, 4).rdd.getNumPartitions() == 6
    assert spread(one, None).rdd.getNumPartitions() == 1


def test_prices_that_are_not_numbers_are_missing(spark):
    assert one_col(spark, ["NaN", "Infinity", "-Infinity", "1e3"], parse_double) == [None, None, None, 1000.0]
