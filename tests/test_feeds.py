"""Raw tables written as feed files and read back; all rows are invented, some with odd characters."""

import datetime as dt
import os
from collections import Counter

import pytest

from builders import price_rows, write_folder
from tickerpulse.plans import feeds, news, plays, prices, reviews
from tickerpulse.sources.raw import FileTables, RawTables
from tickerpulse.sources.sinks import write_feeds

ODD = [None, "", " ", " outer ", "a,b", 'say "x"', '"', '""', "two\nlines", "old\r\nlines", "\r", "back\\slash\\", "Größe™ ﬁ", "null", "#1", " ", "tab\t"]


def test_every_value_survives(spark, workdir):
    when = dt.datetime(2015, 3, 4, 5, 6, 7, 890123)
    folder = write_folder(spark, workdir, {
        "headlines": [(a, b, c) for a in ODD for b in ODD for c in ODD[:4]],
        "companies": [(i, f"S{i}", t) for i, t in enumerate(ODD)] + [(None, None, None)],
        "prices": [("A_data.csv", "2008-01-02", *ODD[i:i + 6]) for i in range(len(ODD) - 5)] + [("M&M_data.csv", None, *[None] * 6), ("odd name", "", *[""] * 6)],
        "reviews": [(f"r{i}", t, t, [None, 0.0, 4.5][i % 3], when, t, i) for i, t in enumerate(ODD)],
        "plays": [(i, t, 1, t, None, *[t] * 6, 0, 1, -3, None, t, t) for i, t in enumerate(ODD)]})
    raw = RawTables(spark, folder)
    files = FileTables(spark, write_feeds(raw, os.path.join(workdir, "feeds")))
    assert os.path.isfile(os.path.join(workdir, "feeds", "prices", "A_data.csv"))
    for name in ("headlines", "companies", "prices", "reviews", "plays"):
        assert Counter(map(tuple, files.table(name).select(*raw.table(name).columns).collect())) == Counter(map(tuple, raw.table(name).collect())), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_figures_equal_the_jobs_on_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.figure: r.value for r in feeds.study_from_files(spark, path).collect()}
    around = news.before_after_totals(spark, path).first()
    assert got == {
        "headlines_in_range": news.headlines_in_range_count(spark, path).first().n,
        "mentions": news.first_entity_tags(spark, path).count(), "ranked_companies": news.mention_ranking(spark, path).count(),
        "scored_companies": prices.headline_impact(spark, path).count(),
        "mean_hit_pct": pytest.approx(prices.mean_hit_rate(spark, path).first().mean_pct),
        "mentions_before": around.n_before, "mentions_after": around.n_after,
        "frequent_words": reviews.frequent_words(spark, path).count(),
        "passes": sum(r.attempts for r in plays.passer_attempts(spark, path).collect())}


def test_nothing_gives_nine_figures(spark, workdir):
    folder = write_folder(spark, workdir, {"prices": price_rows("ZORB", {})})
    got = {r.figure: r.value for r in feeds.study_from_files(spark, folder).collect()}
    assert len(got) == 9 and got.pop("mean_hit_pct") is None and set(got.values()) == {0.0}


def test_figures_of_one_row_share_its_pass(spark, sf0001):
    plan = feeds.study_from_files(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # Headlines, reviews, plays and rates once; mentions for their number, the ranking and the event.
    assert plan.count("FileScan") == 7
