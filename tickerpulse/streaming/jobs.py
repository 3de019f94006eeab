"""Streaming versions of the mention, reaction and word-count jobs.

Sources are file streams over a folder of Parquet files, read in arrival order.
No watermark is set: a headline dated long ago still updates its day, and the
state this keeps is bounded by keys (companies x days, or words), not by rows.
Progress lives in a checkpoint folder under the table store, so a restarted job
resumes after the last committed micro-batch and counts every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.functions.numbers import pct_change, rise_flag
from tickerpulse.operators.market import asof_lookup
from tickerpulse.operators.matching import in_range_headlines, tag_first_entity
from tickerpulse.operators.polarity import polarity_label
from tickerpulse.functions.text import tokenize
from tickerpulse.sources.parted import KeyedTable
from tickerpulse.sources.raw import HEADLINE_SCHEMA, REVIEW_SCHEMA
from tickerpulse.sources.store import TableStore


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of the Parquet files in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A file stream of table ``name`` in ``data_dir``, be it a single file or a folder of files.

    A stream can't start from the plain path of a file, but from a pattern that only this path fits.
    """
    return read_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema)


def streamed_tags(headlines: DataFrame, dictionary: DataFrame, after: str, before: str) -> DataFrame:
    """Tagging applied to a stream; the dictionary is a static table."""
    return tag_first_entity(in_range_headlines(headlines, after, before), dictionary)


def _start_upsert(agg: DataFrame, table: KeyedTable, checkpoint: str,
                  available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(table.upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


MENTION_COUNT_SCHEMA = T.StructType([T.StructField("entity", T.StringType()),
                                     T.StructField("n", T.LongType())])
REACTION_SCHEMA = ("entity string, symbol string, publish_date date, close double, base_close double, "
                   "pct_change double, flag int, status string")
DAILY_COUNT_SCHEMA = T.StructType([T.StructField("entity", T.StringType()),
                                   T.StructField("publish_date", T.DateType()),
                                   T.StructField("n", T.LongType())])
WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("n_all", T.LongType()),
                                  T.StructField("n_pos", T.LongType()),
                                  T.StructField("n_neg", T.LongType())])


def start_mention_counts(headlines: DataFrame, dictionary: DataFrame, store: TableStore,
                         after: str, before: str, available_now: bool = True
                         ) -> tuple[StreamingQuery, KeyedTable]:
    """Running mention count per company."""
    table = KeyedTable(store, "mention_counts_stream", ["entity"], MENTION_COUNT_SCHEMA)
    agg = streamed_tags(headlines, dictionary, after, before).groupBy("entity").agg(
        F.count("*").alias("n"))
    return _start_upsert(agg, table, store.path("mention_counts_stream_checkpoint"), available_now), table


def start_daily_mentions(headlines: DataFrame, dictionary: DataFrame, store: TableStore,
                         after: str, before: str, available_now: bool = True
                         ) -> tuple[StreamingQuery, KeyedTable]:
    """Running mention count per company and day; late rows update their own day."""
    table = KeyedTable(store, "daily_mentions_stream", ["entity", "publish_date"],
                                DAILY_COUNT_SCHEMA)
    agg = streamed_tags(headlines, dictionary, after, before).groupBy(
        "entity", "publish_date").agg(F.count("*").alias("n"))
    return _start_upsert(agg, table, store.path("daily_mentions_stream_checkpoint"), available_now), table


def start_word_counts(reviews: DataFrame, store: TableStore, available_now: bool = True
                      ) -> tuple[StreamingQuery, KeyedTable]:
    """Running word counts overall and per polarity."""
    table = KeyedTable(store, "review_word_counts_stream", ["word"], WORD_COUNT_SCHEMA)
    occ = reviews.select(polarity_label().alias("_label"), F.explode(tokenize("text")).alias("word"))
    agg = occ.groupBy("word").agg(
        F.count("*").alias("n_all"),
        F.count_if(F.col("_label") == "positive").alias("n_pos"),
        F.count_if(F.col("_label") == "negative").alias("n_neg"))
    return _start_upsert(agg, table, store.path("review_word_counts_stream_checkpoint"), available_now), table


def day_price_lookup(quotes: DataFrame, after: str, before: str) -> DataFrame:
    """Per symbol and every calendar day strictly inside the range: the close that day
    and the previous present close. Bounded by symbols x days; built once, static."""
    spine = quotes.select("symbol").distinct().select(
        "symbol", F.explode(F.sequence(F.date_add(F.lit(after).cast("date"), 1),
                                       F.date_sub(F.lit(before).cast("date"), 1))).alias("publish_date"))
    closes = quotes.select("symbol", F.col("trade_date").alias("publish_date"), "close")
    base = asof_lookup(spine, quotes, "symbol", "publish_date", "close", series_date="trade_date",
                       out="base_close")
    return spine.join(closes, ["symbol", "publish_date"], "left").join(
        base, ["symbol", "publish_date"], "left")


def start_reactions(headlines: DataFrame, dictionary: DataFrame, lookup: DataFrame,
                    store: TableStore, after: str, before: str, threshold: float = 5.0,
                    available_now: bool = True) -> tuple[StreamingQuery, str]:
    """Append one reaction row per arriving mention (stream-static join on symbol and day)."""
    tags = streamed_tags(headlines, dictionary, after, before)
    joined = tags.join(lookup, ["symbol", "publish_date"], "left")
    status = (F.when(F.col("close").isNull(), "no_price")
              .when(F.col("base_close").isNull() | (F.col("base_close") == 0), "no_baseline")
              .otherwise("ok"))
    out = joined.withColumn("status", status).withColumn(
        "pct_change", F.when(F.col("status") == "ok", pct_change("close", "base_close")))
    out = out.withColumn("flag", rise_flag("pct_change", threshold)).select(
        "entity", "symbol", "publish_date", "close", "base_close", "pct_change", "flag", "status")
    path = store.path("reaction_stream")
    writer = (out.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", store.path("reaction_stream_checkpoint"))
              .option("path", path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(), path


__all__ = ["read_stream", "read_table_stream", "start_mention_counts", "start_daily_mentions", "start_word_counts",
           "start_reactions", "day_price_lookup", "HEADLINE_SCHEMA", "REVIEW_SCHEMA"]
