"""Writers, ingest reruns, saved timelines, sketches, the classifier and plan shapes."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickerpulse.operators import polarity, sketches
from tickerpulse.plans import approx, ingest, news, plays, reviews
from tickerpulse.plans.study import NewsStudy
from tickerpulse.sources.sinks import tsv_lines, write_tsv
from tickerpulse.sources.store import TableStore


def test_tsv_format(spark, workdir):
    df = spark.createDataFrame([("A", 0.1 + 0.2, 3), (None, None, None), ("B", 1e-05, 201)],
                               "p string, acc double, n long")
    lines = [r["value"] for r in tsv_lines(df).collect()]
    assert lines == ["A\t0.30000000000000004\t3", "None\tNone\tNone", "B\t1e-05\t201"]
    out = os.path.join(workdir, "tsv")
    write_tsv(df.orderBy("n"), out)
    written = [line.rstrip("\n") for f in sorted(glob.glob(f"{out}/part-*")) for line in open(f)]
    assert sorted(written) == sorted(lines)


def test_leaderboard_text_files(spark, sf001):
    store = TableStore(spark)
    top = plays.penalized_players(spark, sf001, store=store).collect()
    files = sorted(glob.glob(store.path("penalized_players_tsv") + "/part-*"))
    written = [line.rstrip("\n") for f in files for line in open(f)]
    assert written == ["\t".join("None" if v is None else str(v) for v in r) for r in top]
    assert len(top) == 10
    keys = [(-r["count"], r["PenalizedTeam"] or "", r["PenalizedPlayer"]) for r in top]
    assert keys == sorted(keys)


def test_word_scores_folders(spark, sf001):
    store = TableStore(spark)
    scores = reviews.word_polarity(spark, sf001, store=store)
    folders = sorted(os.path.basename(p) for p in glob.glob(store.path("word_polarity_by_class") + "/polarity=*"))
    assert folders == ["polarity=negative", "polarity=positive"]
    for pol in ("positive", "negative"):
        part = spark.read.csv(store.path(f"word_polarity_by_class/polarity={pol}"), header=True)
        assert part.count() == scores.where(F.col("polarity") == pol).count()


def test_ingest_rerun_and_quarantine(spark, data_root, workdir):
    odd = os.path.join(data_root, "odd")
    store = TableStore(spark, namespace=f"ingest-{os.path.basename(workdir)}")
    raw = spark.read.parquet(f"{odd}/headlines.parquet").count()
    first = ingest.headline_ingest(spark, odd, store=store).count()
    again = ingest.headline_ingest(spark, odd, store=store).count()
    quarantined = store.load("headlines_quarantine")
    assert first == again
    assert first + quarantined.count() == raw
    assert set(r["reason"] for r in quarantined.select("reason").distinct().collect()) <= {"bad_date", "no_text"}
    reviews_once = ingest.review_ingest(spark, odd, store=store)
    assert reviews_once.count() == reviews_once.select("review_id").distinct().count()
    prices_table = ingest.price_ingest(spark, odd, store=store)
    one = spark.read.parquet(store.path("prices")).where(F.col("symbol") == "KELTRA")
    assert one.count() == prices_table.where(F.col("symbol") == "KELTRA").count() > 0
    companies = ingest.company_ingest(spark, odd, store=store)
    assert companies.count() == companies.select("row_no").distinct().count()


def test_timelines_reload_in_new_session(spark, sf001, workdir):
    name = f"timelines-{os.path.basename(workdir)}"
    saved = news.mention_timelines(spark, sf001, TableStore(spark, name)).collect()
    other = spark.newSession()
    # The folder of headlines doesn't exist, so nothing can be matched again.
    assert sorted(saved) == sorted(news.mention_timelines(other, "/nowhere", TableStore(other, name)).collect())
    assert news.timeline_rows(other, "/nowhere", TableStore(other, name)).count() == sum(len(r["dates"]) for r in saved)


def test_monthly_upsert_is_idempotent(spark, sf001, workdir):
    from tickerpulse.plans.monthly import MonthlyMentionTable
    study = NewsStudy(spark, sf001, store=TableStore(spark, namespace=f"month-{os.path.basename(workdir)}"))
    table = MonthlyMentionTable(study)
    for month in ["2008-03-01", "2008-01-01", "2008-03-01"]:
        table.merge_month(month)
    after_three = sorted(table.current().collect())
    expected = sorted(r for r in news.monthly_mentions(spark, sf001).collect()
                      if r["month"].month in (1, 3))
    assert after_three == expected
    table.merge_month("2008-03-01")
    assert sorted(table.current().collect()) == after_three


def test_approx_distinct_within_bound(spark, sf001):
    est = approx.approx_distinct_headline_texts(spark, sf001).first()["n_est"]
    exact = news.normalized_headlines(spark, sf001).where(F.col("norm_text").isNotNull()) \
        .select("norm_text").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_approx_mention_counts_within_bound(spark, sf001):
    exact = {r["entity"]: r["n"] for r in news.mention_counts(spark, sf001).collect()}
    total = sum(exact.values())
    est = {r["entity"]: r["n_est"] for r in approx.approx_mention_counts(spark, sf001).collect()}
    for entity, n in exact.items():
        if n >= 0.002 * total:
            assert entity in est
    for entity, n_est in est.items():
        assert abs(n_est - exact.get(entity, 0)) <= 0.001 * total


def test_approx_frequent_words_within_bound(spark, sf001):
    counts = {r["word"]: r["n_all"] for r in reviews.review_word_counts(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in reviews.approx_frequent_words(spark, sf001).collect()}
    assert {w for w, n in counts.items() if n > 1000} <= set(got)
    for word, n_est in got.items():
        assert counts[word] > 1000 - 0.0001 * total
        assert abs(n_est - counts[word]) <= 0.0001 * total


@pytest.mark.parametrize("more_than", [40, 2])
def test_frequent_keys_keep_their_bound(spark, more_than):
    """Common words among many rare ones; with a low threshold the error is larger than it."""
    words = [f"common{i % 7}" for i in range(700)] + [f"rare{i}" for i in range(3000)] + [None, ""]
    words = [words[(i * 1009) % len(words)] for i in range(len(words))]
    true = Counter(w for w in words if w is not None)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        items = spark.createDataFrame([(w,) for w in words], "w string").repartition(2)
        got = {r.w: r.n_est for r in sketches.frequent_keys(items, "w", 0.02, more_than, TableStore(spark)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    error = 0.02 * len(words)
    assert all(true[w] <= n <= true[w] + error for w, n in got.items())
    assert {w for w, n in true.items() if n > more_than} <= set(got)
    assert all(true[w] > more_than - error for w in got)
    assert sketches.frequent_keys(items.limit(0), "w", 0.02, more_than, TableStore(spark)).collect() == []


def test_count_min_sketch_small(spark):
    items = spark.createDataFrame([("a",)] * 50 + [("b",)] * 5 + [(f"x{i}",) for i in range(40)], "k string")
    shape = sketches.CountMinShape.for_bounds(0.01, 0.01, 100)
    sketch = sketches.count_min_sketch(items, "k", shape)
    est = {r["k"]: r["n_est"] for r in sketches.sketch_estimates(items, "k", sketch, shape).collect()}
    assert 50 <= est["a"] <= 51 and 5 <= est["b"] <= 6
    heavy = sketches.sketch_heavy_hitters(items, "k", sketch, shape, 10).collect()
    assert [r["k"] for r in heavy] == ["a"]


def test_price_quantiles_rank_bound(spark, sf001):
    from tickerpulse.operators.market import daily_changes
    out = approx.approx_price_change_quantiles(spark, sf001).collect()
    changes = daily_changes(NewsStudy(spark, sf001).quotes()).where(F.col("pct_change").isNotNull())
    by_symbol = {}
    for r in changes.collect():
        by_symbol.setdefault(r["symbol"], []).append(r["pct_change"])
    for r in out:
        xs = sorted(by_symbol[r["symbol"]])
        n = len(xs)
        assert r["n"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_classifier_held_out_accuracy(spark, sf001):
    store = TableStore(spark)
    preds = reviews.review_polarity_classifier(spark, sf001, store=store)
    accuracy = spark.read.parquet(store.path("polarity_model_metrics")).first()["held_out_accuracy"]
    assert accuracy >= 0.85
    rows = preds.collect()
    distinct = spark.read.parquet(f"{sf001}/reviews.parquet").where(F.col("text").isNotNull()) \
        .select("review_id").distinct().count()
    assert len(rows) == distinct
    assert all((r["predicted"] == "positive") == (r["p_positive"] >= 0.5) for r in rows)
    assert all(0 <= r["p_positive"] <= 1 for r in rows)


def test_plans_stay_distributed(spark, sf001):
    study = NewsStudy(spark, sf001)
    tagged = study.tags()
    for df in (news.mention_counts(spark, sf001), news.first_entity_tags(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan
    scan = study.in_range()._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(publish_date,20080101)" in scan and "LessThan(publish_date,20090101)" in scan
    assert tagged.count() > 0


def test_reviews_tokens_law(spark, sf001):
    totals = reviews.corpus_token_totals(spark, sf001).first()
    counts = reviews.review_word_counts(spark, sf001).agg(F.sum("n_all"), F.sum("n_pos"), F.sum("n_neg")).first()
    assert (totals["t_all"], totals["t_pos"], totals["t_neg"]) == tuple(counts)
    assert reviews.review_tokens(spark, sf001).count() == totals["t_all"]


def test_fold_and_match_run_once_each(spark, sf001):
    for df in (news.mention_counts(spark, sf001), news.first_entity_tags(spark, sf001),
               reviews.review_word_counts(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan
    study = NewsStudy(spark, sf001)
    from tickerpulse.operators.matching import tag_first_entity
    plan = tag_first_entity(study.in_range(), study.dictionary())._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2
    assert plan.count("Scan parquet") == 1


def test_reactions_read_the_quotes_once(spark, sf001):
    from tickerpulse.operators.market import price_reactions
    study = NewsStudy(spark, sf001)
    plan = price_reactions(study.tags(), study.quotes())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<symbol:string,trade_date:date,close:double>") == 1


def test_headline_sentiment_brute_force(spark, sf001):
    import re
    from collections import defaultdict
    from tickerpulse.plans import sentiment
    out = {r["tone"]: r for r in sentiment.headline_sentiment(spark, sf001).collect()}
    scores = defaultdict(float)
    study = NewsStudy(spark, sf001)
    lowered = study.raw.reviews().withColumn("text", F.lower("text"))
    for r in polarity.word_scores(polarity.word_counts(lowered)).collect():
        scores[r["word"]] += r["score"] if r["polarity"] == "positive" else -r["score"]
    groups = defaultdict(list)
    for r in study.reactions().select("headline_text", "status", "flag", "pct_change").collect():
        tone_score = sum(scores.get(w, 0.0) for w in re.findall("[A-Za-z0-9_]+", r["headline_text"].lower()))
        tone = "positive" if tone_score > 0 else "negative" if tone_score < 0 else "neutral"
        groups[tone].append((r, tone_score))
    assert set(out) == set(groups)
    for tone, rows in groups.items():
        got = out[tone]
        assert got["n"] == len(rows)
        assert got["hits"] == sum(1 for r, _ in rows if r["flag"] == 1)
        assert got["n_priced"] == sum(1 for r, _ in rows if r["status"] == "ok")
        assert abs(got["mean_tone_score"] - sum(s for _, s in rows) / len(rows)) < 1e-9
