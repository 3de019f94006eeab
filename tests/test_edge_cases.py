"""Hand-checked cases for the dictionary, matching, baselines, polarity, events and thresholds."""

import datetime as dt
import math
from collections import Counter

import pytest

from builders import COMPANIES, HEADLINES, price_rows, write_folder
from tickerpulse.operators import market
from tickerpulse.plans import news, plays, prices, reviews


@pytest.fixture(scope="module")
def news_dir(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return write_folder(spark, folder, {"companies": COMPANIES, "headlines": HEADLINES})


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_dictionary_rules(spark, news_dir):
    explained = {r["symbol"]: (r["entity"], r["reason"])
                 for r in news.clean_company_names(spark, news_dir).collect()}
    assert explained["ACMEN"] == ("the acmen", "kept")
    assert explained["ACME"] == ("the acme", "kept")
    assert explained["ZORB"] == ("zorb", "kept")
    assert explained["QXA"][1] == "too_short"
    assert explained["NOVA"][1] == "no_limited"
    assert explained["ORBIT"] == ("orbit limited", "kept")
    assert explained["KITEN"] == ("kite power", "kept")
    assert explained["KITES"] == ("kite power", "alias_taken")
    entities = as_dict(news.entity_dictionary(spark, news_dir), "entity", "symbol")
    assert entities == {"the acmen": "ACMEN", "the acme": "ACME", "zorb": "ZORB",
                        "orbit limited": "ORBIT", "kite power": "KITEN"}


def test_matching_rules(spark, news_dir):
    tags = news.first_entity_tags(spark, news_dir).collect()
    by_text = {r["headline_text"]: r["entity"] for r in tags}
    assert by_text == {
        "Zorb wins order": "zorb", "ZORB wins order": "zorb",
        "Kite Power bids for Zorb": "zorb", "Zorbing craze grows": "zorb",
        "Kité Power expands": "kite power", "The Acmen reopens": "the acmen",
    }
    assert as_dict(news.mention_counts(spark, news_dir), "entity", "n")["zorb"] == 4
    assert as_dict(news.mention_ranking(spark, news_dir), "entity", "n")["zorb"] == 2
    assert as_dict(news.distinct_text_mention_counts(spark, news_dir), "entity", "n")["zorb"] == 3
    ranks = {(r["headline_text"], r["entity"]): r["rank"]
             for r in news.all_entity_tags(spark, news_dir).collect()}
    assert ranks[("Kite Power bids for Zorb", "zorb")] == 1
    assert ranks[("Kite Power bids for Zorb", "kite power")] == 2
    assert ranks[("The Acmen reopens", "the acme")] == 2
    partial = as_dict(news.partial_word_matches(spark, news_dir), "entity", "n_partial")
    assert partial["zorb"] == 1


def test_alias_exclusion_moves_match(spark, workdir):
    folder = write_folder(spark, workdir, {
        "companies": COMPANIES, "headlines": HEADLINES,
        "match_stoplist": [("ignore_alias", "the acmen"), ("exclude_name", "no such company")]})
    by_text = {r["headline_text"]: r["entity"] for r in news.first_entity_tags(spark, folder).collect()}
    assert by_text["The Acmen reopens"] == "the acme"


CLOSES = {"2008-01-31": "100", "2008-02-01": "110", "2008-03-07": "100", "2008-03-10": "105",
          "2008-03-11": "99", "2008-03-12": "null", "2008-03-13": "110", "2008-03-19": "100",
          "2008-03-24": "106", "2008-06-10": "3.00", "2008-06-11": "3.15", "2008-07-31": "100",
          "2008-08-01": "100", "2008-08-28": "90"}
# mention date -> (calendar probe flag, previous close flag, status)
BASELINE_CASES = {
    "2008-02-01": (0, 1, "ok"), "2008-03-10": (1, 1, "ok"), "2008-03-11": (0, 0, "ok"),
    "2008-03-12": (0, 0, "no_price"), "2008-03-13": (0, 1, "ok"), "2008-03-15": (0, 0, "no_price"),
    "2008-03-24": (0, 1, "ok"), "2008-06-11": (0, 0, "ok"), "2008-08-01": (1, 0, "ok"),
}


def test_price_baselines(spark):
    raw = spark.createDataFrame(price_rows("ZORB", CLOSES) + [("ZORB_data.csv", "2008-03-11", "120", "1",
                                                               "1", "120", "1", "1")],
                                "file_name string, trade_date string, open string, high string, "
                                "low string, close string, adj_close string, volume string")
    mentions = spark.createDataFrame(
        [("zorb", "ZORB", dt.date.fromisoformat(d)) for d in BASELINE_CASES],
        "entity string, symbol string, publish_date date")
    quotes = market.daily_quotes(raw)
    reacted = {r["publish_date"].isoformat(): r for r in market.price_reactions(mentions, quotes).collect()}
    aliases = spark.createDataFrame([("zorb", "ZORB_data.csv")], "alias string, file_name string")
    probed = {r["publish_date"].isoformat(): r["flag"]
              for r in market.calendar_probe_flags(mentions, aliases, raw).collect()}
    for day, (probe_flag, prev_flag, status) in BASELINE_CASES.items():
        assert reacted[day]["flag"] == prev_flag, day
        assert reacted[day]["status"] == status, day
        assert probed[day] == probe_flag, day
    assert reacted["2008-06-11"]["pct_change"] == pytest.approx(4.999999999999997, abs=0)
    assert reacted["2008-03-11"]["close"] == 99.0
    assert reacted["2008-03-15"]["base_close"] == 110.0


def test_closes_of_repeated_and_partly_null_mentions(spark):
    day = dt.date.fromisoformat
    quotes = spark.createDataFrame(
        [("ZORB", day("2008-03-10"), 100.0), ("ZORB", day("2008-03-11"), 106.0), ("ZORB", day("2008-03-12"), None),
         ("QXA", day("2008-03-11"), 7.0)], "symbol string, trade_date date, close double")
    mentions = spark.createDataFrame(
        [("ZORB", day("2008-03-11"))] * 2 + [("ZORB", day("2008-03-12")), ("ZORB", None), (None, day("2008-03-11")),
                                             ("QXA", day("2008-03-10")), ("NOVA", day("2008-03-11"))],
        "symbol string, publish_date date")
    got = Counter((r.symbol, r.publish_date and r.publish_date.day, r.close, r.base_close, r.status)
                  for r in market.price_reactions(mentions, quotes).collect())
    assert got == {("ZORB", 11, 106.0, 100.0, "ok"): 2, ("ZORB", 12, None, 106.0, "no_price"): 1,
                   ("ZORB", None, None, None, "no_price"): 1, (None, 11, None, None, "no_price"): 1,
                   ("QXA", 10, None, None, "no_price"): 1, ("NOVA", 11, None, None, "no_price"): 1}


def test_unmapped_and_empty_price_files(spark):
    mentions = spark.createDataFrame([("zorb", "ZORB", dt.date(2008, 3, 10))],
                                     "entity string, symbol string, publish_date date")
    empty = spark.createDataFrame([], "file_name string, trade_date string, open string, high string, "
                                      "low string, close string, adj_close string, volume string")
    r = market.price_reactions(mentions, market.daily_quotes(empty)).collect()
    assert [(x["status"], x["flag"]) for x in r] == [("no_price", 0)]
    none = spark.createDataFrame([], "alias string, file_name string")
    p = market.calendar_probe_flags(mentions, none, empty).collect()
    assert [(x["file_name"], x["flag"]) for x in p] == [(None, 0)]


def test_word_polarity_small(spark, workdir):
    rows = [("r1", "u", "b", 5.0, None, "good good food", 0),
            ("r2", "u", "b", 1.0, None, "bad food", 0),
            ("r3", "u", "b", 3.0, None, "Good food bad", 0)]
    folder = write_folder(spark, workdir, {"reviews": rows})
    scores = {(r["polarity"], r["word"]): r["score"]
              for r in reviews.word_polarity(spark, folder, more_than=1).collect()}
    assert set(scores) == {("positive", "good"), ("positive", "food"), ("negative", "bad"),
                           ("negative", "food")}
    assert scores[("positive", "good")] == pytest.approx(0.980829, abs=1e-6)
    assert scores[("positive", "food")] == pytest.approx(-0.117783, abs=1e-6)
    assert scores[("negative", "bad")] == pytest.approx(0.693147, abs=1e-6)
    assert scores[("negative", "food")] == pytest.approx(0.287682, abs=1e-6)
    totals = reviews.corpus_token_totals(spark, folder).first()
    assert (totals["t_all"], totals["t_pos"], totals["t_neg"]) == (8, 3, 2)


def test_event_window(spark, workdir):
    days = ["20081118", "20081119", "20081126", "20081127", "20081203", "20081204"]
    folder = write_folder(spark, workdir, {
        "companies": COMPANIES, "headlines": [(d, "business", "Zorb news") for d in days]})
    study = news.event_study(spark, folder).collect()
    assert len(study) == 15
    assert sum(1 for r in study if r["n"] == 0) == 11
    totals = news.before_after_totals(spark, folder).first()
    assert (totals["n_before"], totals["n_after"]) == (2, 2)
    assert sum(r["n"] for r in study if r["period"] == "before") == 2
    assert sum(r["n"] for r in study if r["period"] == "after") == 2


def test_mention_thresholds(spark, workdir):
    heads = ([(f"200803{d:02d}", "b", "Zorb item") for d in range(1, 16)]
             + [(f"200804{d:02d}", "b", "Kite Power item") for d in range(1, 15)]
             + [(f"200805{d:02d}", "b", "The Acme item") for d in range(1, 7)]
             + [(f"200806{d:02d}", "b", "Orbit Limited item") for d in range(1, 6)])
    folder = write_folder(spark, workdir, {"companies": COMPANIES, "headlines": heads})
    covered = as_dict(news.well_covered_entities(spark, folder), "entity", "n")
    assert covered == {"zorb": 15}
    cloud = as_dict(news.word_cloud_weights(spark, folder), "term", "weight")
    assert cloud == {"zorb": 15, "kite_power": 14, "the_acme": 6}


def test_passer_nulls(spark, workdir):
    def play(passer, outcome, td=0, ptype="Pass"):
        return (1, "2010-01-01", 1, "15:00", 1, "AAA", "BBB", ptype, passer, outcome, None, 0, td, 0,
                None, None, "x")
    rows = ([play("A", "Complete"), play("A", "Incomplete Pass"), play("A", None),
             play(None, None, 1, "Run"), play(None, None, 1, "Run")]
            + [play("B", "Complete")] * 201 + [play("C", "Complete")] * 200)
    folder = write_folder(spark, workdir, {"plays": rows})
    acc = {r["Passer"]: (r["accuracy"], r["attempts"])
           for r in plays.passer_accuracy_attempts(spark, folder).collect()}
    assert acc["A"] == (0.5, 3)
    touchdowns = as_dict(plays.passer_touchdowns(spark, folder), "Passer", "value")
    assert touchdowns[None] == 2
    assert [r["Passer"] for r in plays.accurate_passers(spark, folder).collect()] == ["B"]


def test_normalized_text_laws(spark, workdir):
    # Invented headlines with the compatibility characters the feed carries.
    rows = [("20080102", "a", "Café ™ ﬁnance Straße Co \"Q\""),
            ("20080102", "a", None), ("bad", None, "ASCII Only")]
    folder = write_folder(spark, workdir, {"headlines": rows})
    out = [r["norm_text"] for r in news.normalized_headlines(spark, folder).collect()]
    assert "cafe tm finance strae co q" in out
    assert None in out and "ascii only" in out
    for text in out:
        if text is not None:
            assert text.isascii() and text == text.lower()


def test_impact_mean_rates(spark, sf001):
    rates = prices.headline_impact(spark, sf001).collect()
    mean = prices.mean_hit_rate(spark, sf001).first()
    assert mean["entities"] == len(rates)
    assert math.isclose(mean["mean_pct"], sum(r["hit_pct"] for r in rates) / len(rates))
    assert mean["mentions"] == sum(r["n"] for r in rates)
    assert all(r["n"] >= 15 for r in rates)
