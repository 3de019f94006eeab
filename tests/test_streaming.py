"""Streaming jobs: exactly-once counts across a stop and a restart, late rows included."""

import os

from pyspark.sql import functions as F

from tickerpulse.plans import news, prices, reviews
from tickerpulse.plans.study import NewsStudy
from tickerpulse.sources.raw import HEADLINE_SCHEMA, REVIEW_SCHEMA
from tickerpulse.sources.store import TableStore
from tickerpulse.streaming import jobs


def split_copy(spark, src, name, dest, parts):
    """Copy a table as several files, so a stream reads it in several micro-batches."""
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    df.repartition(parts).write.mode("overwrite").parquet(dest)
    return dest


def counts(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_mention_counts_restart(spark, sf001, workdir):
    source = split_copy(spark, sf001, "headlines", os.path.join(workdir, "in"), 6)
    study = NewsStudy(spark, sf001, store=TableStore(spark, namespace=f"stream-{os.path.basename(workdir)}"))
    stream = jobs.read_stream(spark, source, HEADLINE_SCHEMA, max_files_per_trigger=2)
    query, table = jobs.start_mention_counts(stream, study.dictionary(), study.store, study.after,
                                             study.before, available_now=False)
    while query.lastProgress is None or query.lastProgress["numInputRows"] == 0:
        query.awaitTermination(1)
    query.stop()
    stream = jobs.read_stream(spark, source, HEADLINE_SCHEMA, max_files_per_trigger=2)
    query, table = jobs.start_mention_counts(stream, study.dictionary(), study.store, study.after,
                                             study.before)
    query.awaitTermination()
    expected = counts(news.mention_counts(spark, sf001), ["entity"], "n")
    assert counts(table.current(spark), ["entity"], "n") == expected


def test_daily_and_reaction_streams_equal_batch(spark, sf001):
    from tickerpulse.plans import streams
    daily = counts(streams.daily_mentions_stream(spark, sf001), ["entity", "publish_date"], "n")
    tags = news.first_entity_tags(spark, sf001).groupBy("entity", "publish_date").count()
    assert daily == counts(tags, ["entity", "publish_date"], "count")
    cols = ["entity", "publish_date", "close", "base_close", "flag", "status"]
    streamed = sorted(tuple(r[c] for c in cols) for r in streams.reaction_stream(spark, sf001).collect())
    batch = sorted(tuple(r[c] for c in cols) for r in prices.mention_reactions(spark, sf001).collect())
    assert streamed == batch


def test_word_count_stream_restart(spark, sf001, workdir):
    source = split_copy(spark, sf001, "reviews", os.path.join(workdir, "rin"), 4)
    store = TableStore(spark, namespace=f"words-{os.path.basename(workdir)}")
    first = jobs.read_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger=1)
    query, table = jobs.start_word_counts(first, store, available_now=False)
    while query.lastProgress is None or query.lastProgress["numInputRows"] == 0:
        query.awaitTermination(1)
    query.stop()
    again = jobs.read_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger=1)
    query, table = jobs.start_word_counts(again, store)
    query.awaitTermination()
    got = {r["word"]: (r["n_all"], r["n_pos"], r["n_neg"]) for r in table.current(spark).collect()}
    want = {r["word"]: (r["n_all"], r["n_pos"], r["n_neg"])
            for r in reviews.review_word_counts(spark, sf001).collect()}
    assert got == want


def test_late_rows_update_their_day(spark, sf001, workdir):
    source = os.path.join(workdir, "late")
    heads = spark.read.parquet(os.path.join(sf001, "headlines.parquet"))
    # Newest rows arrive first and the oldest last, each group in its own files.
    newer = heads.where(F.col("publish_date") >= "20080701")
    older = heads.where(~(F.col("publish_date") >= "20080701") | F.col("publish_date").isNull())
    newer.repartition(2).write.mode("overwrite").parquet(os.path.join(source, "a"))
    older.repartition(2).write.mode("append").parquet(os.path.join(source, "a"))
    study = NewsStudy(spark, sf001, store=TableStore(spark, namespace=f"late-{os.path.basename(workdir)}"))
    stream = jobs.read_stream(spark, os.path.join(source, "a"), HEADLINE_SCHEMA, max_files_per_trigger=1)
    query, table = jobs.start_daily_mentions(stream, study.dictionary(), study.store, study.after,
                                             study.before)
    query.awaitTermination()
    tags = news.first_entity_tags(spark, sf001).groupBy("entity", "publish_date").count()
    assert counts(table.current(spark), ["entity", "publish_date"], "n") == \
        counts(tags, ["entity", "publish_date"], "count")


def test_streams_read_folders_and_go_on_from_saved_progress(spark, sf0001, workdir):
    from tickerpulse.plans import streams
    folder = os.path.join(workdir, "tables")
    for name in ("companies", "match_stoplist", "prices"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    headlines = spark.read.parquet(f"{sf0001}/headlines.parquet")
    store = TableStore(spark, namespace=f"go-on-{os.path.basename(workdir)}")
    for part in headlines.randomSplit([0.5, 0.5], seed=1):
        part.repartition(2).write.mode("append").parquet(f"{folder}/headlines.parquet")
        mentions = counts(streams.mention_counts_stream(spark, folder, store), ["entity"], "n")
        reactions = streams.reaction_stream(spark, folder, store)
        assert mentions == counts(news.mention_counts(spark, folder), ["entity"], "n")
        assert sorted(map(str, reactions.collect())) == sorted(map(str, prices.mention_reactions(spark, folder).collect()))
    assert sum(mentions.values()) > 0
