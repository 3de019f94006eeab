"""Forecast of a price rise on the next trading day from what is known when the market closes.

A logistic regression learns from earlier mentions. Its inputs are the headline's words, its section,
the company, and how the price behaved up to that day; every window over prices looks back only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.text import WORD_PATTERN
from tickerpulse.operators.market import daily_changes

#: Trading days that describe how restless a price is now, and how often it jumps at all.
MONTH, YEAR = 20, 250
PRICE_FEATURES = ["day_move", "restless", "jumpy", "trend"]


def price_features(quotes: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Per symbol and day with a close, figures from this and earlier days, scaled to about -1 to 1.

    ``day_move``: the day's change; ``restless``: mean size of the changes of the last month;
    ``jumpy``: share of days with a rise of ``threshold`` percent in the last year; ``trend``: mean
    change of the last month.
    """
    back = lambda days: Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(1 - days, 0)
    within = lambda c: F.greatest(F.lit(-3.0), F.least(F.lit(3.0), F.coalesce(c, F.lit(0.0))))
    pct = F.col("pct_change")
    return daily_changes(quotes).select(
        "symbol", "trade_date", within(pct / threshold).alias("day_move"),
        within(F.avg(F.abs(pct)).over(back(MONTH)) / threshold).alias("restless"),
        within(10 * F.avg((pct >= threshold).cast("double")).over(back(YEAR))).alias("jumpy"),
        within(F.avg(pct).over(back(MONTH))).alias("trend"))


def with_price_features(mentions: DataFrame, quotes: DataFrame, date: str = "publish_date") -> DataFrame:
    """Mentions with the price features of their day; a day without a close has none and counts as calm."""
    days = price_features(quotes).withColumnRenamed("trade_date", date)
    return mentions.join(days, ["symbol", date], "left").fillna(0.0, PRICE_FEATURES)


def rise_pipeline(text_col: str = "headline_text") -> Pipeline:
    """Words and names are hashed, so the model's size doesn't grow with the feed."""
    words = RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=WORD_PATTERN, gaps=False)
    counts = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=1 << 14, binary=True)
    names = FeatureHasher(inputCols=["entity", "headline_category"], outputCol="_names", numFeatures=1 << 12)
    together = VectorAssembler(inputCols=["_counts", "_names", *PRICE_FEATURES], outputCol="_features")
    # Without standardization a rare word, of which little is known, moves the forecast little.
    model = LogisticRegression(featuresCol="_features", labelCol="rose", regParam=0.02, standardization=False, maxIter=50)
    return Pipeline(stages=[words, counts, names, together, model])


def train_rise_model(known: DataFrame) -> tuple[PipelineModel | None, float]:
    """Fit on mentions with ``rose`` (0 or 1); also returns the share of rises.

    Without both outcomes there is nothing to learn, and the model is None.
    """
    share = known.agg(F.avg("rose")).first()[0] or 0.0
    return (rise_pipeline().fit(known) if 0 < share < 1 else None), share


def forecast_rise(model: PipelineModel | None, mentions: DataFrame, share: float) -> DataFrame:
    """Mentions with ``p_rise``, the probability of a rise; without a model that is ``share``."""
    if model is None:
        return mentions.withColumn("p_rise", F.lit(float(share)))
    return model.transform(mentions).select(*mentions.columns, vector_to_array("probability")[1].alias("p_rise"))


def mean_squared_error(p: Column | float, outcome: Column) -> Column:
    return F.avg((p - outcome) ** 2)
