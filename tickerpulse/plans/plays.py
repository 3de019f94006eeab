"""Play-by-play leaderboards: passers, receivers and penalties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.leaderboards import completion, is_pass, leaderboard
from tickerpulse.sources.raw import RawTables
from tickerpulse.sources.sinks import write_tsv
from tickerpulse.sources.store import TableStore


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).plays()


def play_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct play types, NULL included when present."""
    return _plays(spark, data_dir).select("PlayType").distinct()


def passer_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass attempts per passer, most first."""
    return leaderboard(_plays(spark, data_dir), ["Passer"], {"attempts": F.count("*")},
                       where=is_pass(), order=[F.desc("attempts"), F.asc("Passer")])


def passer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate per passer; passes with no recorded outcome are left out of the mean."""
    return leaderboard(_plays(spark, data_dir), ["Passer"], {"accuracy": F.avg(completion())},
                       where=is_pass(), order=[F.desc("accuracy"), F.asc("Passer")])


def accuracy_with_attempts(plays: DataFrame) -> DataFrame:
    return leaderboard(plays, ["Passer"], {"accuracy": F.avg(completion()), "attempts": F.count("*")},
                       where=is_pass(), order=[F.desc("accuracy"), F.asc("Passer")])


def passer_accuracy_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate and attempts per passer, kept as the view ``passer_accuracy_attempts``."""
    out = accuracy_with_attempts(_plays(spark, data_dir))
    out.createOrReplaceTempView("passer_accuracy_attempts")
    return out


def passer_touchdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touchdowns per passer over all plays; plays without a passer form the NULL group."""
    return leaderboard(_plays(spark, data_dir), ["Passer"], {"value": F.sum("Touchdown")},
                       order=[F.desc("value"), F.asc("Passer")])


def accurate_passers(spark: SparkSession, data_dir: str, more_than: int = 200,
                     store: TableStore | None = None) -> DataFrame:
    """Passers with more than ``more_than`` attempts by accuracy, also written as TSV lines."""
    passer_accuracy_attempts(spark, data_dir)
    out = spark.table("passer_accuracy_attempts").where(F.col("attempts") > more_than) \
        .orderBy(F.desc("accuracy"), F.asc("Passer"))
    store = store or TableStore(spark)
    write_tsv(out, store.path("accurate_passers_tsv"))
    return out


def receiver_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yards and catches per (receiver, team), kept as the view ``receiver_value``."""
    out = leaderboard(
        _plays(spark, data_dir), ["Receiver", "posteam"],
        {"avg_yards": F.avg("YardsGained"), "num_plays": F.count("*")},
        where=F.col("Receiver").isNotNull() & (F.col("Reception") == 1),
        order=[F.desc("avg_yards"), F.desc("num_plays"), F.asc("posteam"), F.asc("Receiver")])
    out.createOrReplaceTempView("receiver_value")
    return out


def top_receivers(spark: SparkSession, data_dir: str, more_than: int = 80) -> DataFrame:
    """(receiver, team) pairs with more than ``more_than`` receptions, by mean yards."""
    receiver_value(spark, data_dir)
    return spark.table("receiver_value").where(F.col("num_plays") > more_than).orderBy(
        F.desc("avg_yards"), F.desc("num_plays"), F.asc("posteam"), F.asc("Receiver"))


def penalty_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalties per (team, named player)."""
    return leaderboard(_plays(spark, data_dir), ["PenalizedTeam", "PenalizedPlayer"],
                       {"count": F.count("*")}, where=F.col("PenalizedPlayer").isNotNull())


def penalized_players(spark: SparkSession, data_dir: str, k: int = 10,
                      store: TableStore | None = None) -> DataFrame:
    """The ``k`` most penalized players with their teams, also written as TSV lines."""
    top = leaderboard(_plays(spark, data_dir), ["PenalizedTeam", "PenalizedPlayer"],
                      {"count": F.count("*")}, where=F.col("PenalizedPlayer").isNotNull(),
                      order=[F.desc("count"), F.asc_nulls_first("PenalizedTeam"),
                             F.asc("PenalizedPlayer")], limit=k)
    out = top.select("PenalizedPlayer", "PenalizedTeam", "count")
    store = store or TableStore(spark)
    write_tsv(out, store.path("penalized_players_tsv"))
    return out


# Reference statements in DuckDB SQL over the raw plays table.
_ACC = "avg(CASE WHEN PassOutcome IS NULL THEN NULL WHEN PassOutcome = 'Complete' THEN 1.0 ELSE 0.0 END)"
PLAY_TYPE_VALUES_SQL = "SELECT DISTINCT PlayType FROM plays"
PASSER_ATTEMPTS_SQL = ("SELECT Passer, count(*) AS attempts FROM plays WHERE PlayType = 'Pass' "
                       "GROUP BY Passer ORDER BY attempts DESC, Passer")
PASSER_ACCURACY_SQL = (f"SELECT Passer, CAST({_ACC} AS DOUBLE) AS accuracy FROM plays WHERE PlayType = 'Pass' "
                       "GROUP BY Passer ORDER BY accuracy DESC NULLS LAST, Passer")
PASSER_ACCURACY_ATTEMPTS_SQL = (f"SELECT Passer, CAST({_ACC} AS DOUBLE) AS accuracy, count(*) AS attempts "
                                "FROM plays WHERE PlayType = 'Pass' GROUP BY Passer "
                                "ORDER BY accuracy DESC NULLS LAST, Passer")
ACCURATE_PASSERS_SQL = (f"SELECT * FROM ({PASSER_ACCURACY_ATTEMPTS_SQL}) WHERE attempts > 200 "
                        "ORDER BY accuracy DESC NULLS LAST, Passer")
PASSER_TOUCHDOWNS_SQL = ("SELECT Passer, CAST(sum(Touchdown) AS BIGINT) AS value FROM plays GROUP BY Passer "
                         "ORDER BY value DESC NULLS LAST, Passer")
RECEIVER_VALUE_SQL = ("SELECT Receiver, posteam, avg(YardsGained) AS avg_yards, count(*) AS num_plays FROM plays "
                      "WHERE Receiver IS NOT NULL AND Reception = 1 GROUP BY Receiver, posteam "
                      "ORDER BY avg_yards DESC NULLS LAST, num_plays DESC, posteam, Receiver")
TOP_RECEIVERS_SQL = (f"SELECT * FROM ({RECEIVER_VALUE_SQL}) WHERE num_plays > 80 "
                     "ORDER BY avg_yards DESC NULLS LAST, num_plays DESC, posteam, Receiver")
PENALTY_PAIR_COUNTS_SQL = ("SELECT PenalizedTeam, PenalizedPlayer, count(*) AS count FROM plays "
                           "WHERE PenalizedPlayer IS NOT NULL GROUP BY PenalizedTeam, PenalizedPlayer")
PENALIZED_PLAYERS_SQL = ("SELECT PenalizedPlayer, PenalizedTeam, count(*) AS count FROM plays "
                         "WHERE PenalizedPlayer IS NOT NULL GROUP BY PenalizedTeam, PenalizedPlayer "
                         "ORDER BY count DESC, PenalizedTeam ASC NULLS FIRST, PenalizedPlayer LIMIT 10")
PLAY_INGEST_SQL = "SELECT * FROM plays"
