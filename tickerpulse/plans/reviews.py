"""Review word jobs: token counts by rating, word polarity scores, lexicon scoring,
a learned polarity classifier and approximate frequent words."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import classifier, polarity, sketches
from tickerpulse.sources.raw import RawTables
from tickerpulse.sources.sinks import write_word_scores
from tickerpulse.sources.store import TableStore

FREQUENT_MORE_THAN = 1000


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).reviews()


def _counts(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """The word count table, written once; totals and scores both read it."""
    return store.save(polarity.word_counts(_reviews(spark, data_dir)), "review_word_counts")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its review id, position and rating."""
    return polarity.review_tokens(_reviews(spark, data_dir))


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word overall and in positive and negative reviews."""
    return polarity.word_counts(_reviews(spark, data_dir))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences overall, in positive and in negative reviews."""
    return polarity.token_totals(polarity.word_counts(_reviews(spark, data_dir)))


def frequent_words(spark: SparkSession, data_dir: str, more_than: int = FREQUENT_MORE_THAN) -> DataFrame:
    """Words used more than ``more_than`` times across all reviews."""
    counts = polarity.word_counts(_reviews(spark, data_dir))
    return polarity.frequent_words(counts, more_than).select("word", "n_all")


def word_polarity(spark: SparkSession, data_dir: str, more_than: int = FREQUENT_MORE_THAN,
                  store: TableStore | None = None) -> DataFrame:
    """Frequent words scored for over-representation in positive and in negative reviews;
    also written as one folder per polarity, words by score descending."""
    store = store or TableStore(spark)
    scores = store.save(polarity.word_scores(_counts(spark, data_dir, store), more_than),
                        "word_scores")
    write_word_scores(scores, store.path("word_polarity_by_class"))
    return scores


def review_lexicon_scores(spark: SparkSession, data_dir: str,
                          more_than: int = FREQUENT_MORE_THAN) -> DataFrame:
    """Each review scored with the learned word scores: positive minus negative evidence."""
    store = TableStore(spark)
    scores = store.save(polarity.word_scores(_counts(spark, data_dir, store), more_than),
                        "word_scores")
    words = store.save(polarity.scores_by_word(scores), "scores_by_word")
    return polarity.lexicon_scores(_reviews(spark, data_dir), words)


def business_complaints(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per business, the words its negative reviews overuse most against all negative reviews."""
    reviews = _reviews(spark, data_dir).where(polarity.polarity_label() == "negative").dropDuplicates(["review_id"])
    store = TableStore(spark)
    counts = store.save(reviews.select("business_id", F.explode(polarity.tokenize("text")).alias("word"))
                        .groupBy("business_id", "word").agg(F.count("*").alias("n")), "complaint_counts")
    words = store.save(polarity.uses_by_word(counts), "complaint_words")
    return polarity.overused_words(counts, words, "business_id", top)


def review_polarity_classifier(spark: SparkSession, data_dir: str,
                               store: TableStore | None = None) -> DataFrame:
    """Polarity predicted from text for every distinct review; the model and its held-out
    accuracy are saved beside the predictions."""
    store = store or TableStore(spark)
    labelled = store.save(classifier.labelled_reviews(_reviews(spark, data_dir)), "labelled_reviews")
    model, accuracy = classifier.train_polarity(labelled)
    model.write().overwrite().save(store.path("polarity_model"))
    spark.createDataFrame([(accuracy,)], "held_out_accuracy double").write.mode("overwrite") \
        .parquet(store.path("polarity_model_metrics"))
    reloaded = PipelineModel.load(store.path("polarity_model"))
    return classifier.predict_polarity(reloaded, labelled)


def approx_frequent_words(spark: SparkSession, data_dir: str, more_than: int = FREQUENT_MORE_THAN,
                          eps: float = 0.0001) -> DataFrame:
    """Words used more than ``more_than`` times, found without a count of every word.

    Estimates exceed true counts by at most eps * T (T = all token occurrences), however many
    different words there are; so every frequent word is returned and none below the
    threshold minus eps * T is.
    """
    words = _reviews(spark, data_dir).select(F.explode(polarity.tokenize("text")).alias("word"))
    return sketches.frequent_keys(words, "word", eps, more_than, TableStore(spark))


# Reference statements in DuckDB SQL over the raw reviews table.
_OCC = """occ AS (SELECT CASE WHEN stars >= 5 THEN 'positive' WHEN stars <= 2 THEN 'negative' END AS label,
                  unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS word FROM reviews WHERE text IS NOT NULL),
counts AS (SELECT word, count(*) AS n_all, count(*) FILTER (WHERE label = 'positive') AS n_pos,
                  count(*) FILTER (WHERE label = 'negative') AS n_neg FROM occ GROUP BY word)"""
REVIEW_WORD_COUNTS_SQL = f"WITH {_OCC} SELECT word, n_all, n_pos, n_neg FROM counts"
CORPUS_TOKEN_TOTALS_SQL = (f"WITH {_OCC} SELECT CAST(coalesce(sum(n_all), 0) AS BIGINT) AS t_all, "
                           "CAST(coalesce(sum(n_pos), 0) AS BIGINT) AS t_pos, "
                           "CAST(coalesce(sum(n_neg), 0) AS BIGINT) AS t_neg FROM counts")
FREQUENT_WORDS_SQL = f"WITH {_OCC} SELECT word, n_all FROM counts WHERE n_all > 1000"
WORD_POLARITY_SQL = f"""WITH {_OCC},
t AS (SELECT sum(n_all) AS t_all, sum(n_pos) AS t_pos, sum(n_neg) AS t_neg FROM counts),
f AS (SELECT * FROM counts, t WHERE n_all > 1000)
SELECT 'positive' AS polarity, word, ln(n_pos / t_pos) - ln(n_all / t_all) AS score FROM f WHERE n_pos > 0
UNION ALL
SELECT 'negative' AS polarity, word, ln(n_neg / t_neg) - ln(n_all / t_all) AS score FROM f WHERE n_neg > 0"""
BUSINESS_COMPLAINTS_SQL = """
WITH one AS (SELECT DISTINCT ON (review_id) business_id, text FROM reviews WHERE stars <= 2),
c AS (SELECT business_id, word, count(*) AS n FROM (
        SELECT business_id, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS word FROM one) GROUP BY ALL),
s AS (SELECT *, CAST(sum(n) OVER (PARTITION BY business_id) AS DOUBLE) * CAST(sum(n) OVER (PARTITION BY word) AS DOUBLE)
        / CAST(sum(n) OVER () AS DOUBLE) AS expected FROM c),
r AS (SELECT *, 2 * (n * ln(n / expected) - (n - expected)) AS score FROM s WHERE n > expected)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n, expected, score FROM r QUALIFY rank <= 10"""
REVIEW_TOKENS_SQL = """WITH t AS (SELECT review_id, stars, regexp_extract_all(text, '[A-Za-z0-9_]+') AS w
  FROM reviews WHERE text IS NOT NULL)
SELECT review_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, stars, unnest(w) AS word FROM t"""
REVIEW_LEXICON_SCORES_SQL = f"""WITH {_OCC},
t AS (SELECT sum(n_all) AS t_all, sum(n_pos) AS t_pos, sum(n_neg) AS t_neg FROM counts),
f AS (SELECT * FROM counts, t WHERE n_all > 1000),
sc AS (SELECT word, CASE WHEN n_pos > 0 THEN ln(n_pos / t_pos) - ln(n_all / t_all) END AS p,
              CASE WHEN n_neg > 0 THEN ln(n_neg / t_neg) - ln(n_all / t_all) END AS q FROM f),
one AS (SELECT DISTINCT ON (review_id) review_id, text FROM reviews WHERE text IS NOT NULL),
tok AS (SELECT review_id, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS word FROM one),
per AS (SELECT review_id, count(*) AS k, coalesce(sum(sc.p), 0) AS ps, coalesce(sum(sc.q), 0) AS ns
        FROM tok LEFT JOIN sc USING (word) GROUP BY review_id)
SELECT r.review_id, r.stars, coalesce(per.k, 0) AS n_tokens, coalesce(per.ps, 0.0) AS pos_score,
       coalesce(per.ns, 0.0) AS neg_score, coalesce(per.ps, 0.0) - coalesce(per.ns, 0.0) AS net
FROM reviews r LEFT JOIN per USING (review_id) WHERE r.text IS NOT NULL"""
