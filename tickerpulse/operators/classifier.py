"""A review polarity classifier learned from star-derived labels with Spark ML.

Text is tokenised into lower-cased words and counted over a vocabulary of at
most ``vocab_size`` words seen in at least two reviews (so the model size does
not grow with the corpus); a multinomial naive Bayes model learns from the
counts. Only the text reaches the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import WORD_PATTERN
from tickerpulse.operators.polarity import polarity_label


def labelled_reviews(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """Distinct reviews with text, a 'label' of 1.0 (positive), 0.0 (negative) or NULL."""
    distinct = reviews.where(F.col("text").isNotNull()).dropDuplicates([key])
    lab = polarity_label("stars")
    return distinct.select(key, "text", F.when(lab == "positive", 1.0)
                           .when(lab == "negative", 0.0).alias("label"))


def polarity_pipeline(vocab_size: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="_words", pattern=WORD_PATTERN,
                           gaps=False, toLowercase=True)
    counts = CountVectorizer(inputCol="_words", outputCol="features", vocabSize=vocab_size, minDF=2)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                       modelType="multinomial")
    return Pipeline(stages=[words, counts, bayes])


def train_polarity(labelled: DataFrame, seed: int = 7, train_share: float = 0.8
                   ) -> tuple[PipelineModel, float]:
    """Fit on a random share of the labelled reviews; return the model and held-out accuracy."""
    known = labelled.where(F.col("label").isNotNull())
    train, test = known.randomSplit([train_share, 1 - train_share], seed=seed)
    model = polarity_pipeline().fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return model, float(acc) if acc is not None else float("nan")


def predict_polarity(model: PipelineModel, reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """key, predicted ('positive' when p_positive >= 0.5) and p_positive."""
    scored = model.transform(reviews.select(key, "text"))
    p = vector_to_array("probability")[1]
    return scored.select(key, F.when(p >= 0.5, "positive").otherwise("negative").alias("predicted"),
                         p.alias("p_positive"))
