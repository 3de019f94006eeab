"""Every job with a reference SQL statement matches DuckDB on the same raw tables."""

import os

import pytest

from oracle import diff, duck_rows
from registry import JOBS
from tickerpulse.plans.reference_sql import REFERENCE_SQL

ORDERED = {
    "mention_counts": ["n"], "mention_ranking": ["n"], "headline_impact": ["hit_pct"],
    "passer_attempts": ["attempts"], "passer_accuracy": ["accuracy"],
    "passer_touchdowns": ["value"], "top_receivers": ["avg_yards"], "receiver_value": ["avg_yards"],
    "accurate_passers": ["accuracy"], "penalized_players": ["count"],
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    rows = df.collect()
    cols, expected = duck_rows(sf001, REFERENCE_SQL[name])
    assert df.columns == cols
    assert rows, "an empty result would agree trivially"
    extra, missing = diff(rows, expected)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
    for col in ORDERED.get(name, []):
        values = [r[col] for r in rows if r[col] is not None]
        assert values == sorted(values, reverse=True), f"{name} not ordered by {col}"


@pytest.mark.parametrize("name", ["mention_reactions", "price_ingest", "first_entity_tags",
                                  "clean_company_names", "company_ingest", "review_ingest",
                                  "headline_ingest", "penalized_players", "passer_accuracy_attempts",
                                  "sector_reaction", "price_gaps", "headline_backtest",
                                  "mention_return_path", "headline_move_words"])
def test_matches_reference_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    df = JOBS[name](spark, odd)
    rows = df.collect()
    _, expected = duck_rows(odd, REFERENCE_SQL[name])
    extra, missing = diff(rows, expected)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
