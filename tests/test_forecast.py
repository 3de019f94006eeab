"""The next-day forecast on an invented market in which one word announces rises."""

import datetime as dt
import os

import pytest

from builders import price_rows, write_folder
from tickerpulse.plans import forecast
from tickerpulse.plans.study import NewsStudy
from tickerpulse.sources.store import TableStore


def market(spark, folder, after_november=1.0, hint="order"):
    """Zorb has a headline every other day; its price rises by 8% after those with ``hint``."""
    day, close, closes, headlines = dt.date(2007, 12, 1), 100.0, {}, []
    for i in range(395):
        closes[day.isoformat()] = f"{close * (after_november if day >= dt.date(2008, 11, 1) else 1):.2f}"
        named = i % 2 == 0 and day >= dt.date(2008, 1, 2)
        wins = i % 6 == 0
        if named:
            headlines.append((day.strftime("%Y%m%d"), "city", f"Zorb {hint if wins else 'picnic'} number {i}"))
        close *= 1.08 if named and wins else 0.98
        day += dt.timedelta(1)
    return write_folder(spark, folder, {"companies": [(2, "ZORB", "Zorb_Limited")], "headlines": headlines,
                                        "prices": price_rows("ZORB", closes)})


def forecasts(spark, folder, store=None):
    return {r.publish_date: (r.rose, r.p_rise) for r in forecast.next_day_forecast(spark, folder, store).collect()}


def test_forecast_learns_saves_its_model_and_never_looks_ahead(spark, workdir):
    folder, store = market(spark, os.path.join(workdir, "a")), TableStore(spark)
    rows = forecasts(spark, folder, store)
    assert min(rows) >= dt.date(2008, 10, 1) and len(rows) >= 40
    errors = store.load(forecast.ERRORS).first()
    assert errors.model_error < errors.constant_error and errors.n == len(rows)
    means = [sum(p for r, p in rows.values() if r == rose) / sum(r == rose for r, _ in rows.values()) for rose in (0, 1)]
    assert means[1] > means[0] + 0.1

    changed = forecasts(spark, market(spark, os.path.join(workdir, "b"), after_november=3.0))
    before = [d for d in rows if d < dt.date(2008, 11, 1)]
    assert before and all(changed[d][1] == pytest.approx(rows[d][1], abs=1e-12) for d in before)

    study = NewsStudy(spark, folder)
    again = forecast.score_headlines(store, study.tags().where("publish_date >= '2008-10-01'"), study.quotes())
    assert {r.publish_date: r.p_rise for r in again.collect() if r.publish_date in rows} == pytest.approx({d: p for d, (_, p) in rows.items()})


def test_without_rises_to_learn_from_the_share_is_the_forecast(spark, workdir):
    data = {"companies": [(2, "ZORB", "Zorb_Limited")], "headlines": [("20081006", "city", "Zorb waits")],
            "prices": price_rows("ZORB", {"2008-10-06": "100", "2008-10-07": "110"})}
    assert list(forecasts(spark, write_folder(spark, workdir, data)).values()) == [(1, 0.0)]
    assert forecasts(spark, write_folder(spark, os.path.join(workdir, "empty"), {})) == {}
