"""Small invented markets with results worked out by hand."""

import datetime as dt
import os

import pytest

from builders import price_rows, write_folder
from tickerpulse.plans import reactions, reviews


@pytest.fixture()
def market_folder(spark, workdir):
    """Zorb is named on Monday 10 March 2008, rises 10% on the 11th, has no close on the 12th and
    13th, and closes unchanged on the 14th. The index gains 1% on the 11th only."""
    folder = write_folder(spark, workdir, {
        "companies": [(2, "ZORB", "Zorb_Limited")],
        "headlines": [("20080310", "city", "Zorb wins"), ("20080310", "city", "Zorb wins"), ("20080312", "city", "Zorb waits")],
        "prices": price_rows("ZORB", {"2008-03-07": "100", "2008-03-10": "100", "2008-03-11": "110", "2008-03-12": "null",
                                      "2008-03-14": "110"})})
    index = [("2008-03-07", "100"), ("2008-03-10", "100"), ("2008-03-11", "101"), ("2008-03-12", "101"),
             ("2008-03-13", "101"), ("2008-03-14", "101")]
    spark.createDataFrame(index, "trade_date string, close string").write.parquet(os.path.join(folder, "market_index.parquet"))
    spark.createDataFrame([("OTHER", "Metals")], "symbol string, sector string").write.parquet(
        os.path.join(folder, "company_sectors.parquet"))
    return folder


def test_gap_spans_both_missing_days(spark, market_folder):
    rows = [tuple(r) for r in reactions.price_gaps(spark, market_folder).collect()]
    assert rows == [("ZORB", dt.date(2008, 3, 12), dt.date(2008, 3, 13), 2, 1)]


def test_backtest_buys_after_the_news(spark, market_folder):
    rows = {r.trade_date.day: r for r in reactions.headline_backtest(spark, market_folder).collect()}
    assert sorted(rows) == [11, 12, 13, 14]  # the first two days have no day before the purchase
    assert (rows[11].n_held, rows[11].strategy_pct) == (1, 10.0)
    assert (rows[13].n_held, rows[13].strategy_pct) == (0, None)  # named on the 12th, but without closes
    assert rows[14].strategy_value == pytest.approx(1.1)
    assert rows[14].market_value == pytest.approx(1.01)


def test_return_path_counts_repeated_mentions_once(spark, market_folder):
    rows = {r.day_offset: r for r in reactions.mention_return_path(spark, market_folder).collect()}
    assert sorted(rows) == list(range(-7, 8))
    # Events on the 10th and, for the mention without a close, on the 14th.
    assert (rows[0].n, rows[0].mean_pct) == (2, 0.0)
    assert (rows[1].n, rows[1].mean_pct) == (1, pytest.approx(9.0))
    assert (rows[-1].n, rows[-1].mean_pct) == (1, pytest.approx(9.0))
    assert (rows[7].n, rows[7].mean_pct, rows[7].cumulative_pct) == (0, None, pytest.approx(18.0))


def test_companies_without_a_sector_stay(spark, market_folder):
    row, = reactions.sector_reaction(spark, market_folder).collect()
    assert tuple(row) == (None, 1, 3, 2, 0, 0.0, 3, 1, pytest.approx(100 / 3))


def test_complaints_rank_overused_words(spark, workdir):
    when = dt.datetime(2015, 1, 1)
    review = lambda i, business, stars, text: (f"r{i}", "u", business, stars, when, text, 0)
    rows = [review(1, "a", 1.0, "cold cold food"), review(1, "a", 1.0, "cold cold food"), review(2, "b", 0.0, "slow food food"),
            review(3, "b", 5.0, "cold"), review(4, "c", 2.0, None), review(5, "c", None, "cold")]
    found = reviews.business_complaints(spark, write_folder(spark, workdir, {"reviews": rows})).collect()
    assert sorted((r.business_id, r["rank"], r.word, r.n, r.expected) for r in found) == [
        ("a", 1, "cold", 2, 1.0), ("b", 1, "slow", 1, 0.5), ("b", 2, "food", 2, 1.5)]
