"""Headline tone against price reactions.

Word scores learned from star-rated reviews (``word_polarity``) score each
distinct mention headline: the sum of its words' positive scores minus their
negative scores. Mentions are then grouped by tone to compare how often each
tone coincided with a rise of 5% or more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.text import tokenize
from tickerpulse.operators import polarity
from tickerpulse.plans.study import NewsStudy


def headline_tone(texts: DataFrame, scores: DataFrame, text_col: str = "headline_text") -> DataFrame:
    """Distinct texts with n_words, tone_score and tone ('positive', 'negative', 'neutral')."""
    wide = scores.groupBy("word").agg(
        F.sum(F.when(F.col("polarity") == "positive", F.col("score"))).alias("_p"),
        F.sum(F.when(F.col("polarity") == "negative", F.col("score"))).alias("_n"))
    distinct = texts.select(text_col).distinct()
    occ = distinct.select(text_col, F.explode(tokenize(F.lower(F.col(text_col)))).alias("word"))
    summed = occ.join(wide, "word", "left").groupBy(text_col).agg(
        F.count("*").alias("n_words"),
        (F.coalesce(F.sum("_p"), F.lit(0.0)) - F.coalesce(F.sum("_n"), F.lit(0.0))).alias("tone_score"))
    scored = distinct.join(summed, text_col, "left").select(
        text_col, F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.coalesce("tone_score", F.lit(0.0)).alias("tone_score"))
    tone = (F.when(F.col("tone_score") > 0, "positive").when(F.col("tone_score") < 0, "negative")
            .otherwise("neutral"))
    return scored.withColumn("tone", tone)


def headline_sentiment(spark: SparkSession, data_dir: str, more_than: int = 1000) -> DataFrame:
    """Per headline tone: mentions, priced mentions, hits, hit_pct, mean tone score and the
    mean price change of priced mentions."""
    study = NewsStudy(spark, data_dir)
    reviews = study.raw.reviews().withColumn("text", F.lower("text"))  # headline words are compared in lower case
    counts = study.store.save(polarity.word_counts(reviews), "review_word_counts")
    scores = study.store.save(polarity.word_scores(counts, more_than), "word_scores")
    reactions = study.reactions()
    tones = headline_tone(reactions.select("headline_text"), scores)
    joined = reactions.join(tones, "headline_text", "left")
    ok = F.col("status") == "ok"
    agg = joined.groupBy("tone").agg(
        F.count("*").alias("n"), F.count_if(ok).alias("n_priced"),
        F.count_if(F.col("flag") == 1).alias("hits"),
        F.avg("tone_score").alias("mean_tone_score"),
        F.avg(F.when(ok, F.col("pct_change"))).alias("mean_pct_change"))
    return agg.select("tone", "n", "n_priced", "hits",
                      (F.col("hits").cast("double") * 100 / F.col("n")).alias("hit_pct"),
                      "mean_tone_score", "mean_pct_change")
