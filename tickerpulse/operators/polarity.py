"""Word polarity from star ratings.

Reviews are tokenised once into (word, label) occurrences, and one aggregate
counts every word overall, in positive and in negative reviews. Corpus totals
are sums over that count table, and the scores are log ratios of a word's share
of a class against its share of the whole corpus. Partial aggregation keeps the
shuffle to one row per (task, word), so very common words are not a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.text import WORD_PATTERN, tokenize


def polarity_label(stars: Column | str = "stars", pos_min: float = 5, neg_max: float = 2) -> Column:
    """'positive' for stars >= pos_min, 'negative' for stars <= neg_max, NULL otherwise."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.when(s >= pos_min, "positive").when(s <= neg_max, "negative")


def review_tokens(reviews: DataFrame, pattern: str = WORD_PATTERN,
                  keep: tuple[str, ...] = ("review_id", "stars")) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, pos (1-based) and word."""
    exploded = reviews.select(*keep, F.posexplode(tokenize("text", pattern)).alias("pos", "word"))
    return exploded.select(keep[0], (F.col("pos") + 1).cast("int").alias("pos"), *keep[1:], "word")


def word_counts(reviews: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """word, n_all, n_pos, n_neg: occurrences overall and per polarity."""
    labelled = reviews.select(polarity_label().alias("_label"),
                              F.explode(tokenize("text", pattern)).alias("word"))
    return labelled.groupBy("word").agg(
        F.count("*").alias("n_all"),
        F.count_if(F.col("_label") == "positive").alias("n_pos"),
        F.count_if(F.col("_label") == "negative").alias("n_neg"))


def token_totals(counts: DataFrame) -> DataFrame:
    """One row t_all, t_pos, t_neg: corpus sizes before any frequency cut."""
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(t)
                        for c, t in (("n_all", "t_all"), ("n_pos", "t_pos"), ("n_neg", "t_neg"))])


def frequent_words(counts: DataFrame, more_than: int = 1000) -> DataFrame:
    return counts.where(F.col("n_all") > more_than)


def word_scores(counts: DataFrame, more_than: int = 1000) -> DataFrame:
    """polarity, word, score for frequent words: ln(n_class/t_class) - ln(n_all/t_all).

    The totals enter as scalar subqueries over the count table, evaluated once.
    A word absent from a class gets no row for it.
    """
    totals = token_totals(counts)
    t_all = totals.select("t_all").scalar()
    t_pos = totals.select("t_pos").scalar()
    t_neg = totals.select("t_neg").scalar()
    freq = frequent_words(counts, more_than).select(
        "word", "n_all", "n_pos", "n_neg",
        t_all.alias("_t_all"), t_pos.alias("_t_pos"), t_neg.alias("_t_neg"))
    overall = F.log(F.col("n_all") / F.col("_t_all"))
    pos = freq.where(F.col("n_pos") > 0).select(
        F.lit("positive").alias("polarity"), "word",
        (F.log(F.col("n_pos") / F.col("_t_pos")) - overall).alias("score"))
    neg = freq.where(F.col("n_neg") > 0).select(
        F.lit("negative").alias("polarity"), "word",
        (F.log(F.col("n_neg") / F.col("_t_neg")) - overall).alias("score"))
    return pos.unionByName(neg)


def uses_by_word(counts: DataFrame) -> DataFrame:
    """``word`` and ``n_all``, its uses in all groups."""
    return counts.groupBy("word").agg(F.sum("n").alias("n_all"))


def overused_words(counts: DataFrame, words: DataFrame, by: str, top: int = 10) -> DataFrame:
    """The ``top`` words that each group uses most beyond its share of all their uses.

    ``counts`` has ``by``, ``word`` and ``n``; ``words`` is ``uses_by_word`` of it, as a saved table, so
    that the join with a word that every group uses can be split. The score is the log-likelihood ratio of the count
    against the expected one, which allows for chance; ties go to the first word.
    """
    groups = counts.groupBy(by).agg(F.sum("n").alias("_t"))
    total = counts.agg(F.sum("n").cast("double")).scalar()
    expected = F.col("_t").cast("double") * F.col("n_all") / total
    n = F.col("n")
    scored = (counts.join(words, "word").join(groups, by).withColumn("expected", expected).where(n > F.col("expected"))
              .withColumn("score", 2 * (n * F.log(n / F.col("expected")) - (n - F.col("expected")))))
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select(by, "rank", "word", "n", "expected", "score")


def scores_by_word(scores: DataFrame) -> DataFrame:
    """``word`` with its ``positive`` and its ``negative`` score side by side."""
    score_of = lambda name: F.sum(F.when(F.col("polarity") == name, F.col("score"))).alias(name)
    return scores.groupBy("word").agg(score_of("positive"), score_of("negative"))


def lexicon_scores(reviews: DataFrame, words: DataFrame, pattern: str = WORD_PATTERN,
                   key: str = "review_id") -> DataFrame:
    """Per review row with text: n_tokens, pos_score, neg_score and net.

    Rows sharing ``key`` are copies of one review, so each distinct review is
    scored once: its token occurrences join the score table by word and sum back
    per key, and every copy then picks up its review's figures. ``words`` is
    ``scores_by_word`` as a saved table, so that the join with a very common word can be split.
    """
    rows = reviews.where(F.col("text").isNotNull())
    distinct = rows.select(key, "text").dropDuplicates([key])
    occ = distinct.select(key, F.explode(tokenize("text", pattern)).alias("word"))
    summed = occ.join(words, "word", "left").groupBy(key).agg(
        F.count("*").alias("_k"), F.coalesce(F.sum("positive"), F.lit(0.0)).alias("_ps"),
        F.coalesce(F.sum("negative"), F.lit(0.0)).alias("_ns"))
    out = rows.select(key, "stars").join(summed, key, "left")
    pos = F.coalesce("_ps", F.lit(0.0))
    neg = F.coalesce("_ns", F.lit(0.0))
    return out.select(key, "stars", F.coalesce("_k", F.lit(0)).cast("long").alias("n_tokens"),
                      pos.alias("pos_score"), neg.alias("neg_score"), (pos - neg).alias("net"))
