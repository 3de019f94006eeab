"""Price-reaction jobs: did a company's close move on the days the headlines named it?

The per-mention reactions are one plan for all mentions: tagged mentions join the
daily quotes on (symbol, date), and the baseline comes from an as-of lookup of
the previous present close. Nothing loops over companies or mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.dates import in_open_range
from tickerpulse.functions.numbers import signed_move
from tickerpulse.operators import market
from tickerpulse.plans.news import TAGS_CTE, timelines_from
from tickerpulse.plans.study import MIN_MENTIONS, NewsStudy
from tickerpulse.sources.raw import RawTables

REACTION_COLUMNS = ["entity", "symbol", "publish_date", "close", "base_close", "pct_change",
                    "flag", "status"]


def mention_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every study-year mention with its close, previous present close, change and flag."""
    return NewsStudy(spark, data_dir).reactions().select(*REACTION_COLUMNS)


def abnormal_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mention's price change less the market's change that day, so that moves of the whole
    market aren't credited to the headline."""
    study = NewsStudy(spark, data_dir)
    market_days = market.index_changes(study.raw.table("market_index")).withColumnRenamed("trade_date", "publish_date")
    return study.reactions().join(market_days, "publish_date", "left").select(
        "entity", "symbol", "publish_date", "pct_change", "market_pct",
        (F.col("pct_change") - F.col("market_pct")).alias("abnormal_pct"))


def impact_table(study: NewsStudy, min_mentions: int = MIN_MENTIONS) -> DataFrame:
    rates = market.hit_rates(study.reactions(), min_mentions=min_mentions)
    return rates.select("entity", "n", "n_priced", "hits", "hit_pct")


def headline_impact(spark: SparkSession, data_dir: str, min_mentions: int = MIN_MENTIONS,
                    raw: RawTables | None = None) -> DataFrame:
    """Per well-covered company, the share of its mentions on a day its close rose 5% or more.
    ``raw`` reads the inputs from their original files instead of ``data_dir``."""
    study = NewsStudy(spark, data_dir, raw=raw)
    return impact_table(study, min_mentions).orderBy(F.desc("hit_pct"), "entity")


def _probe_flags(study: NewsStudy, min_mentions: int) -> DataFrame:
    tags = study.tags()
    covered = tags.groupBy("entity").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_mentions)
    scored = tags.join(covered.select("entity"), "entity", "left_semi")
    return market.calendar_probe_flags(scored, study.raw.alias_files(), study.raw.prices(),
                                       study.threshold)


def headline_impact_calendar_probe(spark: SparkSession, data_dir: str,
                                   min_mentions: int = MIN_MENTIONS) -> DataFrame:
    """The hand-made alias-to-file lookup and calendar look-back rule, per well-covered company."""
    flags = _probe_flags(NewsStudy(spark, data_dir), min_mentions)
    agg = flags.groupBy("entity").agg(F.first("file_name", ignorenulls=True).alias("file_name"),
                                      F.count("*").alias("n"),
                                      F.count_if(F.col("flag") == 1).alias("hits"))
    return agg.withColumn("hit_pct", F.col("hits").cast("double") * 100 / F.col("n"))


def reaction_flags(spark: SparkSession, data_dir: str, min_mentions: int = MIN_MENTIONS) -> DataFrame:
    """Per well-covered company, the look-back flag of each mention in date order."""
    flags = _probe_flags(NewsStudy(spark, data_dir), min_mentions)
    return timelines_from(flags, value="flag", out="flags")


def mean_hit_rate(spark: SparkSession, data_dir: str, min_mentions: int = MIN_MENTIONS) -> DataFrame:
    """Unweighted mean of per-company hit rates, with the pooled rate beside it."""
    return mean_of_rates(impact_table(NewsStudy(spark, data_dir), min_mentions))


def mean_of_rates(rates: DataFrame) -> DataFrame:
    agg = rates.agg(F.count("*").alias("entities"),
                    F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("mentions"),
                    F.coalesce(F.sum("hits"), F.lit(0)).cast("long").alias("hits"),
                    F.avg("hit_pct").alias("mean_pct"))
    return agg.withColumn("pooled_pct", F.when(
        F.col("mentions") > 0, F.col("hits").cast("double") * 100 / F.col("mentions")))


def signed_moves(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Per company: mention-day rises, falls, flat days and unpriced mentions."""
    r = NewsStudy(spark, data_dir).reactions()
    move = signed_move("pct_change", threshold)
    return r.groupBy("entity").agg(
        F.count_if(move == 1).alias("n_rise"), F.count_if(move == -1).alias("n_fall"),
        F.count_if(move == 0).alias("n_flat"), F.count_if(move == 100).alias("n_unpriced"))


def next_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention-day close against the next present close."""
    study = NewsStudy(spark, data_dir)
    out = market.next_day_changes(study.tags(), study.quotes())
    return out.select("entity", "publish_date", "close", "next_close", "next_pct")


def impact_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per pricing status, with how many of them are flagged."""
    r = NewsStudy(spark, data_dir).reactions()
    return r.groupBy("status").agg(F.count("*").alias("n"),
                                   F.count_if(F.col("flag") == 1).alias("flags"))


def price_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's close against its previous present close, day by day."""
    return market.daily_changes(NewsStudy(spark, data_dir).quotes())


def _study_year(study: NewsStudy, col: str) -> F.Column:
    return in_open_range(col, study.after, study.before)


def big_move_coverage(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Of each company's 5% rise days in the study year, how many had a mention that day."""
    study = NewsStudy(spark, data_dir)
    changes = market.daily_changes(study.quotes())
    rises = changes.where((F.col("pct_change") >= threshold) & _study_year(study, "trade_date"))
    keyed = study.dictionary().select("entity", "symbol").join(
        rises.select("symbol", "trade_date"), "symbol")
    mentioned = study.tags().select("entity", F.col("publish_date").alias("trade_date"),
                                    F.lit(1).alias("_m")).distinct()
    joined = keyed.join(mentioned, ["entity", "trade_date"], "left")
    agg = joined.groupBy("entity", "symbol").agg(F.count("*").alias("rise_days"),
                                                 F.count("_m").alias("mentioned_days"))
    return agg.withColumn("share_pct",
                          F.col("mentioned_days").cast("double") * 100 / F.col("rise_days"))


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per mentioned company: coverage span and price-reaction figures."""
    r = NewsStudy(spark, data_dir).reactions()
    ok = F.col("status") == "ok"
    agg = r.groupBy("entity").agg(
        F.first("symbol").alias("symbol"),
        F.count("*").alias("n"),
        F.count_distinct("publish_date").alias("n_days"),
        F.min("publish_date").alias("first_date"),
        F.max("publish_date").alias("last_date"),
        F.count_if(ok).alias("n_priced"),
        F.count_if(F.col("flag") == 1).alias("hits"),
        F.avg(F.when(ok, F.col("pct_change"))).alias("mean_pct"))
    return agg.select("entity", "symbol", "n", "n_days", "first_date", "last_date", "n_priced",
                      "hits", (F.col("hits").cast("double") * 100 / F.col("n")).alias("hit_pct"),
                      "mean_pct")


def mention_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention-day volume against the previous present volume of the symbol."""
    study = NewsStudy(spark, data_dir)
    out = market.volume_changes(study.tags(), study.quotes())
    return out.select("entity", "publish_date", "volume", "prev_volume", "volume_ratio")


def reaction_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per newspaper section: mentions, priced mentions, rises of 5% or more and the hit rate,
    to see whose coverage tends to coincide with moves."""
    r = NewsStudy(spark, data_dir).reactions()
    agg = r.groupBy("headline_category").agg(
        F.count("*").alias("n"), F.count_if(F.col("status") == "ok").alias("n_priced"),
        F.count_if(F.col("flag") == 1).alias("hits"))
    return agg.withColumn("hit_pct", F.col("hits").cast("double") * 100 / F.col("n"))


def hit_rate_vs_base_rate(spark: SparkSession, data_dir: str, threshold: float = 5.0,
                          min_mentions: int = MIN_MENTIONS) -> DataFrame:
    """Each well-covered company's mention-day hit rate against its any-day rise rate."""
    study = NewsStudy(spark, data_dir)
    rates = impact_table(study, min_mentions).join(study.dictionary().select("entity", "symbol"),
                                                    "entity", "left")
    changes = market.daily_changes(study.quotes()).where(
        _study_year(study, "trade_date") & F.col("pct_change").isNotNull())
    base = changes.groupBy("symbol").agg(
        F.count("*").alias("base_days"),
        F.count_if(F.col("pct_change") >= threshold).alias("base_hits"))
    joined = rates.join(base, "symbol", "left")
    days = F.coalesce("base_days", F.lit(0)).cast("long")
    hits = F.coalesce("base_hits", F.lit(0)).cast("long")
    out = joined.select("entity", "hit_pct", days.alias("base_days"), hits.alias("base_hits"))
    out = out.withColumn("base_pct", F.when(F.col("base_days") > 0,
                                            F.col("base_hits").cast("double") * 100 / F.col("base_days")))
    return out.withColumn("lift", F.col("hit_pct") - F.col("base_pct"))


# Reference statements in DuckDB SQL (see ``tickerpulse.plans.news`` for the fold).
QUOTES_CTE = """
typed AS (SELECT file_name, CASE WHEN suffix(file_name, '_data.csv')
            THEN left(file_name, length(file_name) - 9) END AS symbol,
          CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS d,
          TRY_CAST(trim(open) AS DOUBLE) AS open, TRY_CAST(trim(high) AS DOUBLE) AS high,
          TRY_CAST(trim(low) AS DOUBLE) AS low, TRY_CAST(trim(close) AS DOUBLE) AS close,
          TRY_CAST(trim(adj_close) AS DOUBLE) AS adj_close, TRY_CAST(trim(volume) AS BIGINT) AS volume
          FROM prices),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, d ORDER BY close NULLS LAST, open NULLS LAST,
             high NULLS LAST, low NULLS LAST, adj_close NULLS LAST, volume NULLS LAST) AS rk
           FROM typed WHERE symbol IS NOT NULL AND d IS NOT NULL),
quotes AS (SELECT symbol, d AS trade_date, open, high, low, close, adj_close, volume FROM ranked WHERE rk = 1),
present AS (SELECT symbol, trade_date, close FROM quotes WHERE close IS NOT NULL),
changes AS (SELECT symbol, trade_date, close,
              lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM present),
daily AS (SELECT symbol, trade_date, close, prev_close,
            CASE WHEN prev_close <> 0 THEN (close - prev_close) * 100 / prev_close END AS pct_change FROM changes)"""

REACTIONS_CTE = """,
mkeys AS (SELECT DISTINCT symbol, publish_date FROM tags),
based AS (SELECT k.symbol, k.publish_date, p.close AS base_close FROM mkeys k
          ASOF LEFT JOIN present p ON k.symbol = p.symbol AND k.publish_date > p.trade_date),
res AS (SELECT b.symbol, b.publish_date, q.close, b.base_close FROM based b
        LEFT JOIN quotes q ON q.symbol = b.symbol AND q.trade_date = b.publish_date),
rx0 AS (SELECT t.*, r.close, r.base_close,
          CASE WHEN r.close IS NULL THEN 'no_price' WHEN r.base_close IS NULL OR r.base_close = 0
               THEN 'no_baseline' ELSE 'ok' END AS status
        FROM tags t LEFT JOIN res r ON r.symbol = t.symbol AND r.publish_date = t.publish_date),
rx AS (SELECT *, CASE WHEN status = 'ok' THEN (close - base_close) * 100 / base_close END AS pct_change FROM rx0),
rxf AS (SELECT *, CAST(CASE WHEN pct_change >= 5 THEN 1 ELSE 0 END AS INTEGER) AS flag FROM rx),
impact AS (SELECT entity, count(*) AS n, count(*) FILTER (WHERE status = 'ok') AS n_priced,
             count(*) FILTER (WHERE flag = 1) AS hits,
             CAST(count(*) FILTER (WHERE flag = 1) AS DOUBLE) * 100 / count(*) AS hit_pct
           FROM rxf GROUP BY entity HAVING count(*) >= 15)"""

_RX = f"WITH {TAGS_CTE}, {QUOTES_CTE}{REACTIONS_CTE}"

MENTION_REACTIONS_SQL = (f"{_RX} SELECT entity, symbol, publish_date, close, base_close, pct_change, flag, status "
                         "FROM rxf")
HEADLINE_IMPACT_SQL = f"{_RX} SELECT * FROM impact ORDER BY hit_pct DESC, entity"
MEAN_HIT_RATE_SQL = f"""{_RX}
SELECT count(*) AS entities, CAST(coalesce(sum(n), 0) AS BIGINT) AS mentions,
       CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits, avg(hit_pct) AS mean_pct,
       CASE WHEN sum(n) > 0 THEN CAST(sum(hits) AS DOUBLE) * 100 / sum(n) END AS pooled_pct FROM impact"""
SIGNED_MOVES_SQL = f"""{_RX}
SELECT entity, count(*) FILTER (WHERE status = 'ok' AND pct_change >= 5) AS n_rise,
       count(*) FILTER (WHERE status = 'ok' AND pct_change <= -5) AS n_fall,
       count(*) FILTER (WHERE status = 'ok' AND pct_change > -5 AND pct_change < 5) AS n_flat,
       count(*) FILTER (WHERE status <> 'ok') AS n_unpriced FROM rxf GROUP BY entity"""
IMPACT_STATUS_COUNTS_SQL = (f"{_RX} SELECT status, count(*) AS n, count(*) FILTER (WHERE flag = 1) AS flags "
                            "FROM rxf GROUP BY status")
NEXT_DAY_CHANGE_SQL = f"""{_RX},
nxt AS (SELECT k.symbol, k.publish_date, p.close AS next_close FROM mkeys k
        ASOF LEFT JOIN present p ON k.symbol = p.symbol AND k.publish_date < p.trade_date)
SELECT t.entity, t.publish_date, q.close, n.next_close,
       CASE WHEN q.close <> 0 THEN (n.next_close - q.close) * 100 / q.close END AS next_pct
FROM tags t JOIN present q ON q.symbol = t.symbol AND q.trade_date = t.publish_date
LEFT JOIN nxt n ON n.symbol = t.symbol AND n.publish_date = t.publish_date"""
PRICE_DAILY_CHANGES_SQL = f"WITH {QUOTES_CTE} SELECT symbol, trade_date, close, prev_close, pct_change FROM daily"
BIG_MOVE_COVERAGE_SQL = f"""{_RX},
rises AS (SELECT symbol, trade_date FROM daily WHERE pct_change >= 5
          AND trade_date > DATE '2008-01-01' AND trade_date < DATE '2009-01-01'),
md AS (SELECT DISTINCT entity, publish_date FROM tags)
SELECT d.entity, d.symbol, count(*) AS rise_days, count(md.entity) AS mentioned_days,
       CAST(count(md.entity) AS DOUBLE) * 100 / count(*) AS share_pct
FROM dict d JOIN rises r ON r.symbol = d.symbol
LEFT JOIN md ON md.entity = d.entity AND md.publish_date = r.trade_date GROUP BY d.entity, d.symbol"""
ENTITY_PROFILE_SQL = f"""{_RX}
SELECT entity, any_value(symbol) AS symbol, count(*) AS n, count(DISTINCT publish_date) AS n_days,
       min(publish_date) AS first_date, max(publish_date) AS last_date,
       count(*) FILTER (WHERE status = 'ok') AS n_priced, count(*) FILTER (WHERE flag = 1) AS hits,
       CAST(count(*) FILTER (WHERE flag = 1) AS DOUBLE) * 100 / count(*) AS hit_pct,
       avg(pct_change) FILTER (WHERE status = 'ok') AS mean_pct FROM rxf GROUP BY entity"""
MENTION_VOLUME_CHANGE_SQL = f"""{_RX},
vols AS (SELECT symbol, trade_date, volume FROM quotes WHERE volume IS NOT NULL),
pv AS (SELECT k.symbol, k.publish_date, v.volume AS prev_volume FROM mkeys k
       ASOF LEFT JOIN vols v ON k.symbol = v.symbol AND k.publish_date > v.trade_date)
SELECT t.entity, t.publish_date, v.volume, pv.prev_volume,
       CASE WHEN pv.prev_volume <> 0 THEN CAST(v.volume AS DOUBLE) / CAST(pv.prev_volume AS DOUBLE) END
       AS volume_ratio
FROM tags t JOIN vols v ON v.symbol = t.symbol AND v.trade_date = t.publish_date
LEFT JOIN pv ON pv.symbol = t.symbol AND pv.publish_date = t.publish_date"""
HIT_RATE_VS_BASE_RATE_SQL = f"""{_RX},
base AS (SELECT symbol, count(*) AS base_days, count(*) FILTER (WHERE pct_change >= 5) AS base_hits FROM daily
         WHERE pct_change IS NOT NULL AND trade_date > DATE '2008-01-01' AND trade_date < DATE '2009-01-01'
         GROUP BY symbol),
j AS (SELECT i.entity, i.hit_pct, coalesce(b.base_days, 0) AS base_days, coalesce(b.base_hits, 0) AS base_hits
      FROM impact i LEFT JOIN dict d USING (entity) LEFT JOIN base b ON b.symbol = d.symbol)
SELECT entity, hit_pct, base_days, base_hits,
       CASE WHEN base_days > 0 THEN CAST(base_hits AS DOUBLE) * 100 / base_days END AS base_pct,
       hit_pct - CASE WHEN base_days > 0 THEN CAST(base_hits AS DOUBLE) * 100 / base_days END AS lift FROM j"""
PROBE_CTE = """,
covered AS (SELECT entity FROM tags GROUP BY entity HAVING count(*) >= 15),
ct AS (SELECT t.entity, t.publish_date, a.file_name FROM tags t JOIN covered USING (entity)
       LEFT JOIN alias_files a ON a.alias = t.entity),
fd AS (SELECT file_name, d AS day, min(close) AS close FROM typed WHERE d IS NOT NULL GROUP BY file_name, d),
pk AS (SELECT DISTINCT file_name, publish_date,
         CASE WHEN (CASE WHEN day(publish_date) = 1 THEN 30 ELSE day(publish_date) - 1 END)
                   <= day(last_day(publish_date))
              THEN CAST(date_trunc('month', publish_date) AS DATE)
                   + CAST((CASE WHEN day(publish_date) = 1 THEN 30 ELSE day(publish_date) - 1 END) - 1 AS INTEGER) END AS p1,
         CASE WHEN (CASE WHEN day(publish_date) < 4 THEN day(publish_date) + 27 ELSE day(publish_date) - 3 END)
                   <= day(last_day(publish_date))
              THEN CAST(date_trunc('month', publish_date) AS DATE)
                   + CAST((CASE WHEN day(publish_date) < 4 THEN day(publish_date) + 27 ELSE day(publish_date) - 3 END) - 1
                   AS INTEGER) END AS p2
       FROM ct WHERE file_name IS NOT NULL),
pr AS (SELECT pk.*, f0.close AS c0, f1.day IS NOT NULL AS r1, f1.close AS c1, f2.close AS c2 FROM pk
       LEFT JOIN fd f0 ON f0.file_name = pk.file_name AND f0.day = pk.publish_date
       LEFT JOIN fd f1 ON f1.file_name = pk.file_name AND f1.day = pk.p1
       LEFT JOIN fd f2 ON f2.file_name = pk.file_name AND f2.day = pk.p2),
pb AS (SELECT file_name, publish_date, c0,
         CASE WHEN p1 IS NULL THEN NULL WHEN r1 THEN c1 WHEN p2 IS NULL THEN NULL ELSE c2 END AS base FROM pr),
pf AS (SELECT file_name, publish_date, CASE WHEN base <> 0 AND (c0 - base) * 100 / base >= 5 THEN 1 ELSE 0 END
       AS flag FROM pb),
probe AS (SELECT ct.entity, ct.publish_date, ct.file_name, CAST(coalesce(pf.flag, 0) AS INTEGER) AS flag FROM ct
          LEFT JOIN pf ON pf.file_name = ct.file_name AND pf.publish_date = ct.publish_date)"""
HEADLINE_IMPACT_CALENDAR_PROBE_SQL = f"""{_RX}{PROBE_CTE}
SELECT entity, any_value(file_name) AS file_name, count(*) AS n, count(*) FILTER (WHERE flag = 1) AS hits,
       CAST(count(*) FILTER (WHERE flag = 1) AS DOUBLE) * 100 / count(*) AS hit_pct FROM probe GROUP BY entity"""
REACTION_FLAGS_SQL = f"""{_RX}{PROBE_CTE}
SELECT entity, list(flag ORDER BY publish_date, flag) AS flags FROM probe GROUP BY entity"""
PRICE_INGEST_SQL = (f"WITH {QUOTES_CTE} SELECT symbol, trade_date, open, high, low, close, adj_close, volume "
                    "FROM quotes")
REACTION_BY_CATEGORY_SQL = f"""{_RX}
SELECT headline_category, count(*) AS n, count(*) FILTER (WHERE status = 'ok') AS n_priced,
       count(*) FILTER (WHERE flag = 1) AS hits,
       CAST(count(*) FILTER (WHERE flag = 1) AS DOUBLE) * 100 / count(*) AS hit_pct
FROM rxf GROUP BY headline_category"""
