"""Raw readers and writers round-trip through files in a fresh folder."""

import json
import os

from pyspark.sql import functions as F

from tickerpulse.operators.sqlviews import sql_over_views
from tickerpulse.plans import prices, reviews
from tickerpulse.sources import raw
from tickerpulse.sources.store import TableStore


def test_headline_csv_keeps_quoted_commas(spark, workdir):
    path = os.path.join(workdir, "headlines.csv")
    with open(path, "w") as f:
        f.write("publish_date,headline_category,headline_text\n")
        f.write('20080311,business,"Zorb, Kite Power sign deal"\n')
        f.write('20080312,city,"He said ""yes"" to Zorb"\n')
        f.write("20080313,,Plain text\n")
    rows = raw.read_headline_csv(spark, path).collect()
    assert [r["headline_text"] for r in rows] == ["Zorb, Kite Power sign deal", 'He said "yes" to Zorb',
                                                  "Plain text"]
    assert rows[2]["headline_category"] is None


def test_price_files_by_glob(spark, workdir):
    folder = os.path.join(workdir, "prices")
    os.makedirs(folder)
    with open(os.path.join(folder, "ZORB_data.csv"), "w") as f:
        f.write("Date,open,high,low,close,adj_close,volume\n")
        f.write("2008-03-07,1,1,1,100,100,10\n2008-03-10,1,1,1,105,105,11\n2008-03-11,null,null,null,null,null,null\n")
    with open(os.path.join(folder, "EMPTY_data.csv"), "w") as f:
        f.write("Date,open,high,low,close,adj_close,volume\n")
    lines = raw.read_price_files(spark, os.path.join(folder, "*_data.csv"))
    assert lines.count() == 3
    assert {r["file_name"] for r in lines.collect()} == {"ZORB_data.csv"}
    from tickerpulse.operators.market import daily_quotes
    quotes = daily_quotes(lines).orderBy("trade_date").collect()
    assert [(q["symbol"], q["close"]) for q in quotes] == [("ZORB", 100.0), ("ZORB", 105.0), ("ZORB", None)]


def test_json_lines_readers(spark, workdir):
    path = os.path.join(workdir, "plays.json")
    with open(path, "w") as f:
        f.write(json.dumps({"GameID": 1, "GameDate": "2010-01-01", "qtr": 1, "time": "15:00",
                            "PlayType": "Pass", "Passer": "A.B", "Reception": 1, "Touchdown": 0,
                            "YardsGained": 7, "Description": "x", "extra": "ignored"}) + "\n")
    plays = raw.read_play_json(spark, path).collect()
    assert plays[0]["Passer"] == "A.B" and plays[0]["down"] is None and plays[0]["YardsGained"] == 7
    inferred = raw.read_json_lines(spark, path)
    assert "extra" in inferred.columns
    text = spark.createDataFrame([('{"text": "good food", "stars": 5}',)], "value string")
    parsed = raw.parse_json_column(text, "value", raw.REVIEW_SCHEMA).first()
    assert (parsed["text"], parsed["stars"]) == ("good food", 5.0)


def test_sql_over_views(spark, sf001):
    impact = prices.headline_impact(spark, sf001)
    out = sql_over_views(spark, "SELECT count(*) AS k FROM impact WHERE hit_pct >= 0", impact=impact)
    assert out.first()["k"] == impact.count()


def test_store_round_trip(spark):
    store = TableStore(spark)
    df = spark.range(5).withColumn("d", F.current_date())
    back = store.save(df, "round_trip")
    assert sorted(back.collect()) == sorted(df.collect())
    assert store.exists("round_trip") and not store.exists("missing")


def test_word_counts_from_raw_files(spark, sf001, workdir):
    path = os.path.join(workdir, "reviews_json")
    spark.read.parquet(f"{sf001}/reviews.parquet").write.json(path)
    from tickerpulse.operators.polarity import word_counts
    from_json = word_counts(raw.read_review_json(spark, path))
    from_parquet = reviews.review_word_counts(spark, sf001)
    assert sorted(from_json.collect()) == sorted(from_parquet.collect())


def test_flagship_from_original_files(spark, sf001, workdir):
    """Write the inputs in their original formats and run the flagship job on them."""
    paths = {}
    for name in ("headlines", "companies", "match_stoplist"):
        out = os.path.join(workdir, name)
        spark.read.parquet(f"{sf001}/{name}.parquet").write.option("header", True) \
            .option("escape", '"').csv(out)
        paths[name] = out
    price_dir = os.path.join(workdir, "prices")
    os.makedirs(price_dir)
    for r in spark.read.parquet(f"{sf001}/prices.parquet").select("file_name").distinct().collect():
        rows = spark.read.parquet(f"{sf001}/prices.parquet").where(F.col("file_name") == r["file_name"])
        with open(os.path.join(price_dir, r["file_name"]), "w") as f:
            f.write("Date,open,high,low,close,adj_close,volume\n")
            for p in rows.drop("file_name").collect():
                f.write(",".join("" if v is None else v for v in p) + "\n")
    paths["prices"] = os.path.join(price_dir, "*_data.csv")
    files = raw.FileTables(spark, paths)
    from_files = prices.headline_impact(spark, "", raw=files).collect()
    from_parquet = prices.headline_impact(spark, sf001).collect()
    assert from_files == from_parquet and from_files
