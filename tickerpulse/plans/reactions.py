"""Studies built on the price reactions to mentions: by sector, by day around the mention, by word,
as a trading rule, and where prices are missing.

Calendars are bounded: an index or a symbol has a row per trading day, so windows over one of them
stay small, and mentions are counted per symbol and day before they meet a calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.dates import in_open_range, parse_iso_date
from tickerpulse.functions.numbers import pct_change
from tickerpulse.functions.text import tokenize
from tickerpulse.operators import market
from tickerpulse.plans.news import TAGS_CTE
from tickerpulse.plans.prices import QUOTES_CTE, REACTIONS_CTE
from tickerpulse.plans.study import RISE_THRESHOLD, NewsStudy

PATH_DAYS = 7
MIN_WORD_USES = 15


def sector_reaction(spark: SparkSession, data_dir: str, threshold: float = RISE_THRESHOLD) -> DataFrame:
    """Per industry, how often mentioned companies rose on the day, against any day of the study year.
    Companies without a sector form the sector NULL."""
    study = NewsStudy(spark, data_dir, threshold=threshold)
    sectors = study.raw.table("company_sectors").select("symbol", "sector")
    mentions = study.reactions().join(sectors, "symbol", "left")
    by_sector = mentions.groupBy("sector").agg(
        F.count_distinct("entity").alias("companies"), F.count("*").alias("n"),
        F.count_if(F.col("status") == "ok").alias("n_priced"), F.count_if(F.col("flag") == 1).alias("hits"))
    mentioned = study.reactions().select("symbol").distinct().join(sectors, "symbol", "left")
    changes = market.daily_changes(study.quotes()).where(
        in_open_range("trade_date", study.after, study.before) & F.col("pct_change").isNotNull())
    base = changes.join(mentioned, "symbol").groupBy(F.col("sector").alias("base_sector")).agg(
        F.count("*").alias("days"), F.count_if(F.col("pct_change") >= threshold).alias("rises"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part).cast("double") * 100 / F.col(whole))
    return (by_sector.join(base, F.col("sector").eqNullSafe(F.col("base_sector")), "left")
            .withColumns({"base_days": count("days"), "base_hits": count("rises")})
            .select("sector", "companies", "n", "n_priced", "hits", share("hits", "n").alias("hit_pct"),
                    "base_days", "base_hits", share("base_hits", "base_days").alias("base_pct")))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trading days without a close inside each symbol's price history, and the mentions on them."""
    study = NewsStudy(spark, data_dir)
    days = (study.raw.table("market_index").select(parse_iso_date("trade_date").alias("day"))
            .where(F.col("day").isNotNull()).distinct()
            .withColumn("day_no", F.row_number().over(Window.orderBy("day"))))
    calendar = days.agg(F.sort_array(F.collect_list("day"))).scalar()
    priced = (study.quotes().where(F.col("close").isNotNull()).groupBy("symbol")
              .agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"),
                   F.collect_set("trade_date").alias("priced"))
              .withColumn("calendar", calendar))
    inside = F.filter("calendar", lambda d: (d > F.col("first")) & (d < F.col("last")))
    missing = priced.select("symbol", F.explode(F.array_except(inside, "priced")).alias("day")).join(days, "day")
    mentions = study.tags().groupBy("symbol", F.col("publish_date").alias("day")).agg(F.count("*").alias("mentions"))
    # Days of one run have the same distance between their number and their rank.
    run = F.col("day_no") - F.row_number().over(Window.partitionBy("symbol").orderBy("day"))
    return (missing.withColumn("run", run).join(mentions, ["symbol", "day"], "left").groupBy("symbol", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("n_days"),
                 F.coalesce(F.sum("mentions"), F.lit(0)).cast("long").alias("n_mentions")).drop("run"))


def headline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buying each company at the close after its headlines and selling a trading day later would
    have earned, day by day, beside the market. Only headlines up to the day of purchase count."""
    study = NewsStudy(spark, data_dir)
    by_day = Window.orderBy("trade_date")
    days = (market.index_closes(study.raw.table("market_index"))
            .select("trade_date", F.lag("trade_date").over(by_day).alias("bought"),
                    F.lag("trade_date", 2).over(by_day).alias("before"),
                    pct_change(F.col("close"), F.lag("close").over(by_day)).alias("market_pct"))
            .where(F.col("before").isNotNull() & in_open_range("trade_date", study.after, study.before)))
    named = study.tags().select("symbol", "publish_date").distinct()
    news_days = days.select("trade_date", "bought", F.explode(F.sequence(F.date_add("before", 1), "bought")).alias("publish_date"))
    held = named.join(news_days, "publish_date").select("symbol", "trade_date", "bought").distinct()
    closes = study.quotes().where(F.col("close").isNotNull())
    returns = (held.join(closes.select("symbol", "trade_date", "close"), ["symbol", "trade_date"])
               .join(closes.select("symbol", F.col("trade_date").alias("bought"), F.col("close").alias("paid")), ["symbol", "bought"])
               .where(F.col("paid") != 0).groupBy("trade_date")
               .agg(F.count("*").alias("n_held"), F.avg(pct_change("close", "paid")).alias("strategy_pct")))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    value = lambda pct: F.product(1 + F.coalesce(pct, F.lit(0.0)) / 100).over(so_far)
    return days.join(returns, "trade_date", "left").select(
        "trade_date", F.coalesce("n_held", F.lit(0)).cast("long").alias("n_held"), "strategy_pct", "market_pct",
        value("strategy_pct").alias("strategy_value"), value("market_pct").alias("market_value"))


def mention_return_path(spark: SparkSession, data_dir: str, days: int = PATH_DAYS) -> DataFrame:
    """Average change less the market's on each trading day around a mention, and its running sum.
    All mentions that lead to one trading day of a company are one event."""
    study = NewsStudy(spark, data_dir)
    changes = market.daily_changes(study.quotes()).withColumn(
        "day_no", F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date")))
    changes = study.store.save(changes.select("symbol", "trade_date", "day_no", "pct_change"), "numbered_changes")
    eve = study.tags().select("symbol", F.date_sub("publish_date", 1).alias("eve")).where(F.col("symbol").isNotNull())
    events = (market.asof_lookup(eve, changes, "symbol", "eve", "day_no", series_date="trade_date", direction="forward", out="event_no")
              .where(F.col("event_no").isNotNull()).select("symbol", "event_no").distinct())
    around = events.select("symbol", "event_no", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("day_offset"))
    abnormal = (changes.join(market.index_changes(study.raw.table("market_index")), "trade_date")
                .select("symbol", "day_no", (F.col("pct_change") - F.col("market_pct")).alias("abnormal_pct")))
    means = (around.withColumn("day_no", F.col("event_no") + F.col("day_offset")).join(abnormal, ["symbol", "day_no"])
             .groupBy("day_offset").agg(F.count("abnormal_pct").alias("count"), F.avg("abnormal_pct").alias("mean_pct")))
    offsets = spark.range(-days, days + 1).select(F.col("id").cast("int").alias("day_offset"))
    upto = Window.orderBy("day_offset").rowsBetween(Window.unboundedPreceding, 0)
    return offsets.join(means, "day_offset", "left").select(
        "day_offset", F.coalesce("count", F.lit(0)).cast("long").alias("n"), "mean_pct",
        F.sum(F.coalesce("mean_pct", F.lit(0.0))).over(upto).alias("cumulative_pct"))


def headline_move_words(spark: SparkSession, data_dir: str, min_uses: int = MIN_WORD_USES) -> DataFrame:
    """Words over-represented in headlines of days on which the named company rose, or fell, 5% or more.
    The company's own name doesn't count."""
    study = NewsStudy(spark, data_dir)
    own = tokenize("entity")
    words = F.filter(tokenize("norm_text"), lambda w: ~F.array_contains(own, w))
    used = study.reactions().where(F.col("status") == "ok").select("pct_change", F.explode(words).alias("word"))
    counts = study.store.save(used.groupBy("word").agg(
        F.count("*").alias("n_all"), F.count_if(F.col("pct_change") >= study.threshold).alias("n_rise"),
        F.count_if(F.col("pct_change") <= -study.threshold).alias("n_fall")), "move_word_counts")
    total = lambda c: counts.agg(F.sum(c)).scalar()
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("direction"), F.col(f"n_{d}").alias("n"), total(f"n_{d}").alias("t"))
                               for d in ("rise", "fall")]))
    return (counts.where(F.col("n_all") >= min_uses).select("word", "n_all", total("n_all").alias("t_all"), each.alias("class"))
            .where(F.col("class.n") > 0)
            .select("class.direction", "word", "class.n",
                    (F.log(F.col("class.n") / F.col("class.t")) - F.log(F.col("n_all") / F.col("t_all"))).alias("score")))


# Reference statements in DuckDB SQL (see ``tickerpulse.plans.news`` for the fold).
_RX = f"WITH {TAGS_CTE}, {QUOTES_CTE}{REACTIONS_CTE}"
INDEX_CTE = """,
ix AS (SELECT d AS trade_date, close, lag(d) OVER (ORDER BY d) AS p, lag(d, 2) OVER (ORDER BY d) AS o,
         lag(close) OVER (ORDER BY d) AS prev FROM (
         SELECT CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS d, TRY_CAST(trim(close) AS DOUBLE) AS close
         FROM market_index) WHERE d IS NOT NULL AND close IS NOT NULL),
mkt AS (SELECT trade_date, p, o, CASE WHEN prev <> 0 THEN (close - prev) * 100 / prev END AS market_pct FROM ix)"""
SECTOR_REACTION_SQL = f"""{_RX},
m AS (SELECT s.sector, r.* FROM rxf r LEFT JOIN company_sectors s USING (symbol)),
b AS (SELECT s.sector, count(*) AS days, count(*) FILTER (WHERE d.pct_change >= 5) AS rises
      FROM (SELECT DISTINCT symbol FROM rxf) k JOIN daily d USING (symbol) LEFT JOIN company_sectors s USING (symbol)
      WHERE d.pct_change IS NOT NULL AND d.trade_date > DATE '2008-01-01' AND d.trade_date < DATE '2009-01-01' GROUP BY 1),
a AS (SELECT sector, count(DISTINCT entity) AS companies, count(*) AS n, count(*) FILTER (WHERE status = 'ok') AS n_priced,
      count(*) FILTER (WHERE flag = 1) AS hits FROM m GROUP BY sector)
SELECT a.*, CAST(hits AS DOUBLE) * 100 / n AS hit_pct, coalesce(days, 0) AS base_days, coalesce(rises, 0) AS base_hits,
       CASE WHEN days > 0 THEN CAST(rises AS DOUBLE) * 100 / days END AS base_pct
FROM a LEFT JOIN b ON a.sector IS NOT DISTINCT FROM b.sector"""
PRICE_GAPS_SQL = f"""{_RX},
cal AS (SELECT d, row_number() OVER (ORDER BY d) AS k FROM (
          SELECT DISTINCT CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS d FROM market_index) WHERE d IS NOT NULL),
span AS (SELECT symbol, min(trade_date) AS a, max(trade_date) AS z FROM present GROUP BY symbol),
gone AS (SELECT s.symbol, cal.d, k - row_number() OVER (PARTITION BY s.symbol ORDER BY d) AS run
         FROM span s JOIN cal ON cal.d BETWEEN s.a AND s.z ANTI JOIN present p ON p.symbol = s.symbol AND p.trade_date = cal.d),
cited AS (SELECT symbol, publish_date AS d, count(*) AS c FROM tags GROUP BY ALL)
SELECT symbol, min(d) AS first_day, max(d) AS last_day, count(*) AS n_days, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_mentions
FROM gone LEFT JOIN cited USING (symbol, d) GROUP BY symbol, run"""
HEADLINE_BACKTEST_SQL = f"""{_RX}{INDEX_CTE},
t AS (SELECT * FROM mkt WHERE o IS NOT NULL AND trade_date > DATE '2008-01-01' AND trade_date < DATE '2009-01-01'),
h AS (SELECT DISTINCT t.trade_date, t.p, g.symbol FROM t JOIN tags g ON g.publish_date > t.o AND g.publish_date <= t.p),
r AS (SELECT h.trade_date, count(*) AS n_held, avg((c.close - b.close) * 100 / b.close) AS pct FROM h
      JOIN present c ON c.symbol = h.symbol AND c.trade_date = h.trade_date
      JOIN present b ON b.symbol = h.symbol AND b.trade_date = h.p WHERE b.close <> 0 GROUP BY h.trade_date)
SELECT t.trade_date, coalesce(n_held, 0) AS n_held, pct AS strategy_pct, market_pct,
       product(1 + coalesce(pct, 0) / 100) OVER (ORDER BY t.trade_date) AS strategy_value,
       product(1 + coalesce(market_pct, 0) / 100) OVER (ORDER BY t.trade_date) AS market_value
FROM t LEFT JOIN r USING (trade_date)"""
MENTION_RETURN_PATH_SQL = f"""{_RX}{INDEX_CTE},
num AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS k FROM daily),
ev AS (SELECT DISTINCT m.symbol, n.k FROM mkeys m ASOF JOIN num n ON m.symbol = n.symbol AND m.publish_date <= n.trade_date),
x AS (SELECT f.off, n.pct_change - mkt.market_pct AS ab FROM ev CROSS JOIN range(-7, 8) f(off)
      JOIN num n ON n.symbol = ev.symbol AND n.k = ev.k + f.off JOIN mkt ON mkt.trade_date = n.trade_date),
a AS (SELECT off, count(ab) AS n, avg(ab) AS mean_pct FROM x GROUP BY off)
SELECT CAST(f.off AS INTEGER) AS day_offset, coalesce(n, 0) AS n, mean_pct,
       sum(coalesce(mean_pct, 0)) OVER (ORDER BY f.off) AS cumulative_pct
FROM range(-7, 8) f(off) LEFT JOIN a USING (off)"""
HEADLINE_MOVE_WORDS_SQL = f"""{_RX},
u AS (SELECT entity, pct_change, unnest(regexp_extract_all(norm_text, '[A-Za-z0-9_]+')) AS word FROM rxf WHERE status = 'ok'),
c AS (SELECT word, count(*) AS n_all, count(*) FILTER (WHERE pct_change >= 5) AS n_rise,
        count(*) FILTER (WHERE pct_change <= -5) AS n_fall FROM u
      WHERE NOT list_contains(regexp_extract_all(entity, '[A-Za-z0-9_]+'), word) GROUP BY word),
t AS (SELECT sum(n_all) AS t_all, sum(n_rise) AS t_rise, sum(n_fall) AS t_fall FROM c)
SELECT 'rise' AS direction, word, n_rise AS n, ln(n_rise / t_rise) - ln(n_all / t_all) AS score FROM c, t
WHERE n_all >= 15 AND n_rise > 0
UNION ALL
SELECT 'fall', word, n_fall, ln(n_fall / t_fall) - ln(n_all / t_all) FROM c, t WHERE n_all >= 15 AND n_fall > 0"""
