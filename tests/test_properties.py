"""Laws that hold between jobs and across physical strategies."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickerpulse.operators import market, matching
from tickerpulse.plans import news, prices
from tickerpulse.plans.study import NewsStudy


def rows_of(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("automaton_bytes, waiting_bytes", [(64 << 20, 64 << 20), (500, 64 << 20), (500, 1)])
def test_matching_equals_a_substring_search(monkeypatch, spark, automaton_bytes, waiting_bytes):
    """Over 400 keys, many inside each other; made up for the test."""
    monkeypatch.setattr(matching, "AUTOMATON_BYTES", automaton_bytes)
    monkeypatch.setattr(matching, "WAITING_BYTES", waiting_bytes)
    keys = [(i, f"{'ab' * (i % 4)}x{i // 4}", f"S{i}") for i in range(420)]
    texts = ["", None, "nothing here", *(f"say {keys[i][1]} and {keys[(7 * i) % 420][1]}s" for i in range(0, 420, 3))]
    dictionary = spark.createDataFrame(keys, "ordinal long, entity string, symbol string")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, norm_text string").repartition(3)
    found = {i: [k for k in keys if t and k[1] in t] for i, t in enumerate(texts)}
    everything = matching.tag_all_entities(rows, dictionary)
    assert rows_of(everything, ["id", "entity", "symbol", "rank"]) == Counter(
        (i, k[1], k[2], n + 1) for i, own in found.items() for n, k in enumerate(own))
    assert rows_of(matching.tag_first_entity(rows, dictionary), ["id", "ordinal"]) == Counter(
        (i, own[0][0]) for i, own in found.items() if own)
    assert rows_of(matching.flag_mentions(rows, dictionary), ["id", "mentioned"]) == Counter(
        (i, int(bool(own))) for i, own in found.items())
    pairs = Counter(tuple(sorted((a[1], b[1]))) for own in found.values() for n, a in enumerate(own) for b in own[:n])
    assert rows_of(matching.count_pairs(rows, dictionary), ["entity_a", "entity_b", "n"]) == Counter(
        (*pair, n) for pair, n in pairs.items())


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 4])
def test_registers_may_be_empty_or_lack_symbols(monkeypatch, spark, automaton_bytes):
    """Two companies made up for the test."""
    monkeypatch.setattr(matching, "AUTOMATON_BYTES", automaton_bytes)
    rows = spark.createDataFrame([("acme and bolt",), ("none",), (None,), ("",)], "norm_text string")
    for register in ([], [(2, "bolt", "B"), (1, "acme", None)]):
        dictionary = spark.createDataFrame(register, "ordinal long, entity string, symbol string")
        found = rows.select(F.explode(matching.key_finder(dictionary)("norm_text")).alias("m")).select("m.*").collect()
        assert [tuple(r) for r in found] == sorted(register)


def test_changes_are_net_of_the_market(spark):
    index = spark.createDataFrame([("2008-01-02", "100.0"), ("2008-01-03", "null"), ("2008-01-04", " 110.0"), ("2008-01-07", "NaN"),
                                   ("2008-02-30", "50.0"), ("2008-01-08", "99.0")], "trade_date string, close string")
    got = [(str(r.trade_date), r.market_pct) for r in market.index_changes(index).orderBy("trade_date").collect()]
    assert got == [("2008-01-02", None), ("2008-01-04", 10.0), ("2008-01-08", -10.0)]


def test_rank_one_rows_are_first_tags(spark, sf001):
    first = news.first_entity_tags(spark, sf001)
    ranked = news.all_entity_tags(spark, sf001).where(F.col("rank") == 1)
    cols = ["publish_date", "headline_text", "entity"]
    assert rows_of(first, cols) == rows_of(ranked, cols)


def test_result_ignores_input_partitioning(spark, sf001):
    study = NewsStudy(spark, sf001)
    rows = study.in_range()
    a = matching.tag_first_entity(rows, study.dictionary())
    b = matching.tag_first_entity(rows.repartition(7).orderBy(F.rand(3)), study.dictionary())
    assert rows_of(a, ["headline_text", "entity"]) == rows_of(b, ["headline_text", "entity"])


def test_count_laws(spark, sf001):
    tags = news.first_entity_tags(spark, sf001).count()
    counts = {r["entity"]: r["n"] for r in news.mention_counts(spark, sf001).collect()}
    assert sum(counts.values()) == tags
    ranking = {r["entity"]: r["n"] for r in news.mention_ranking(spark, sf001).collect()}
    distinct = {r["entity"]: r["n"] for r in news.distinct_text_mention_counts(spark, sf001).collect()}
    for entity, n in counts.items():
        assert ranking.get(entity, 0) <= distinct[entity] <= n
    monthly = Counter()
    for r in news.monthly_mentions(spark, sf001).collect():
        monthly[r["entity"]] += r["n"]
    assert dict(monthly) == counts
    timelines = {r["entity"]: r["dates"] for r in news.mention_timelines(spark, sf001).collect()}
    assert {e: len(d) for e, d in timelines.items()} == counts
    assert all(d == sorted(d) for d in timelines.values())
    unnested = rows_of(news.timeline_rows(spark, sf001), ["entity", "publish_date"])
    assert unnested == rows_of(news.first_entity_tags(spark, sf001), ["entity", "publish_date"])
    flags = news.headline_mention_flags(spark, sf001)
    assert flags.where(F.col("mentioned") == 1).count() == tags


def test_reaction_laws(spark, sf001):
    tags = news.first_entity_tags(spark, sf001).count()
    reactions = prices.mention_reactions(spark, sf001)
    assert reactions.count() == tags
    statuses = prices.impact_status_counts(spark, sf001).collect()
    assert sum(r["n"] for r in statuses) == tags
    assert all(r["flags"] == 0 for r in statuses if r["status"] != "ok")
    moves = prices.signed_moves(spark, sf001).collect()
    counts = {r["entity"]: r["n"] for r in news.mention_counts(spark, sf001).collect()}
    for r in moves:
        assert r["n_rise"] + r["n_fall"] + r["n_flat"] + r["n_unpriced"] == counts[r["entity"]]
    flags = {r["entity"]: r["flags"] for r in prices.reaction_flags(spark, sf001).collect()}
    probe = {r["entity"]: (r["n"], r["hits"])
             for r in prices.headline_impact_calendar_probe(spark, sf001).collect()}
    assert {e: (len(f), sum(f)) for e, f in flags.items()} == probe


def test_asof_never_looks_ahead(spark):
    series = spark.createDataFrame(
        [("S", "2008-01-02", 1.0), ("S", "2008-01-04", None), ("S", "2008-01-05", 3.0)],
        "symbol string, trade_date string, close double").withColumn(
        "trade_date", F.to_date("trade_date"))
    keys = spark.createDataFrame([("S", d) for d in ["2008-01-01", "2008-01-02", "2008-01-04",
                                                     "2008-01-06"]],
                                 "symbol string, d string").withColumn("d", F.to_date("d"))
    back = {r["d"].isoformat(): r["prev"] for r in market.asof_lookup(
        keys, series, "symbol", "d", "close", series_date="trade_date", out="prev").collect()}
    assert back == {"2008-01-01": None, "2008-01-02": None, "2008-01-04": 1.0, "2008-01-06": 3.0}
    fwd = {r["d"].isoformat(): r["nxt"] for r in market.asof_lookup(
        keys, series, "symbol", "d", "close", series_date="trade_date", direction="forward",
        out="nxt").collect()}
    assert fwd == {"2008-01-01": 1.0, "2008-01-02": 3.0, "2008-01-04": 3.0, "2008-01-06": None}


def test_event_laws(spark, sf001):
    study = news.event_study(spark, sf001).collect()
    totals = news.before_after_totals(spark, sf001).first()
    assert len(study) == 15
    assert sum(r["n"] for r in study if r["period"] == "before") == totals["n_before"]
    assert sum(r["n"] for r in study if r["period"] == "after") == totals["n_after"]
    by_entity = news.event_window_by_entity(spark, sf001).collect()
    assert sum(r["n_before"] for r in by_entity) == totals["n_before"]
    assert sum(r["n_after"] for r in by_entity) == totals["n_after"]


def test_section_shares_and_price_profiles(spark, sf001):
    from collections import defaultdict
    from tickerpulse.plans import profiles
    shares = defaultdict(float)
    for r in news.event_category_volume(spark, sf001).collect():
        shares[r["date"]] += r["share_pct"]
        assert r["period"] == ("before" if r["day_offset"] <= 0 else "after")
    assert shares and all(abs(v - 100.0) < 1e-9 for v in shares.values())
    lines = {r["file_name"]: r["count"] for r in
             spark.read.parquet(f"{sf001}/prices.parquet").groupBy("file_name").count().collect()}
    profile = profiles.price_non_null_counts(spark, sf001).collect()
    assert {r["file_name"] for r in profile} == set(lines)
    assert all(0 <= r["n"] <= lines[r["file_name"]] for r in profile)
    assert len(profile) == 7 * len(lines)
    count = profiles.category_count(spark, sf001).first()["n"]
    assert count == profiles.category_values(spark, sf001).count()
    audit = profiles.limited_token_audit(spark, sf001).first()
    assert audit["n_without"] == profiles.names_without_limited(spark, sf001).count()


def test_dictionary_laws(spark, data_root):
    import os
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        explained = news.clean_company_names(spark, d)
        kept = rows_of(explained.where(F.col("reason") == "kept").withColumnRenamed("row_no", "ordinal"),
                       ["ordinal", "symbol", "clean_name", "entity"])
        assert kept == rows_of(news.entity_dictionary(spark, d), ["ordinal", "symbol", "clean_name", "entity"])
        for r in news.alias_collisions(spark, d).collect():
            assert r["n_companies"] == len(r["symbols"]) >= 2
            assert r["winner_symbol"] == r["symbols"][0]
