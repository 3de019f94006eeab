"""Session construction with settings suited to the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tickerpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with AQE, skew-join handling and a UTC clock.

    ``conf`` overrides or extends the defaults, for example
    ``{"spark.sql.shuffle.partitions": "2000", "spark.checkpoint.dir": "hdfs:///..."}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
