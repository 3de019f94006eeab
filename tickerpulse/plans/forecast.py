"""Which headlines come before a rise? Learned from the past, tried on what came later."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import forecast, market
from tickerpulse.plans.study import NewsStudy
from tickerpulse.sources.store import TableStore

FORECAST_FROM = "2008-10-01"
MODEL, ERRORS = "next_day_model", "next_day_errors"


def next_day_forecast(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                      split: str = FORECAST_FROM) -> DataFrame:
    """For each mention from ``split`` on, the chance that the next close is 5% higher or more.

    The model learns from earlier mentions and is saved, with its error on the forecast mentions
    beside that of always naming the earlier share of rises (``next_day_errors``).
    """
    study = NewsStudy(spark, data_dir, store)
    priced = market.next_day_changes(study.tags(), study.quotes()).where(F.col("next_pct").isNotNull())
    outcome = (F.col("next_pct") >= study.threshold).cast("int").alias("rose")
    mentions = study.store.save(forecast.with_price_features(
        priced.select("entity", "symbol", "publish_date", "headline_category", "headline_text", outcome), study.quotes()),
        "next_day_mentions")
    model, share = forecast.train_rise_model(mentions.where(F.col("publish_date") < split))
    if model is not None:
        model.write().overwrite().save(study.store.path(MODEL))
    later = mentions.where(F.col("publish_date") >= split)
    out = study.store.save(forecast.forecast_rise(model, later, share).select("entity", "publish_date", "rose", "p_rise"),
                           "next_day_forecast")
    rose = F.col("rose")
    study.store.save(out.agg(F.count("*").alias("n"), forecast.mean_squared_error(F.col("p_rise"), rose).alias("model_error"),
                             forecast.mean_squared_error(F.lit(share), rose).alias("constant_error"),
                             F.lit(float(share)).alias("constant")), ERRORS)
    return out


def score_headlines(store: TableStore, mentions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Forecast new mentions (as tagged headlines) with the model that ``next_day_forecast`` saved in ``store``.

    If it had nothing to learn from, every mention gets the share of rises it knew.
    """
    model = PipelineModel.load(store.path(MODEL)) if store.exists(MODEL) else None
    return forecast.forecast_rise(model, forecast.with_price_features(mentions, quotes), store.load(ERRORS).first()["constant"])
