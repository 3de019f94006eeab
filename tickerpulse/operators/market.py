"""Typed daily quotes, as-of lookups and the price reaction to a headline mention.

Prices are one long table keyed by (symbol, trade_date). Every lookup is a join
on that key or an as-of lookup: the mention keys are unioned with the quotes,
and a running window per symbol carries the nearest earlier (or later) present
value forward. A window partition holds one symbol's trading days plus its
distinct mention days, so its size is bounded by the calendar, not by how much
coverage a company gets; raw mentions join back on (symbol, date) afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.dates import parse_iso_date
from tickerpulse.functions.numbers import parse_double, parse_long, pct_change, rise_flag

PRICE_SUFFIX = "_data.csv"
QUOTE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]
# Tie-break order among a day's lines: lowest close, then open, high, low, adj_close, volume.
QUOTE_PRIORITY = ["close", "open", "high", "low", "adj_close", "volume"]


def symbol_from_file(file_name: Column | str) -> Column:
    """The file name before its trailing '_data.csv' (case-sensitive); NULL without it."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(c.endswith(PRICE_SUFFIX),
                  F.substring(c, F.lit(1), F.length(c) - len(PRICE_SUFFIX)))


def typed_price_rows(prices: DataFrame) -> DataFrame:
    """Raw price lines with symbol, parsed date and parsed numbers (invalid parts NULL)."""
    return prices.select(
        "file_name",
        symbol_from_file("file_name").alias("symbol"),
        "trade_date",
        parse_iso_date("trade_date").alias("_date"),
        *[parse_double(c).alias(c) for c in QUOTE_FIELDS if c != "volume"],
        parse_long("volume").alias("volume"))


def daily_quotes(prices: DataFrame) -> DataFrame:
    """One typed quote per (symbol, trade_date); the lowest close wins, then open, high,
    low, adj_close, volume, NULLs last in each. Rows with a bad file name or date are left out.

    The choice is a ``min`` over a struct, so it aggregates partially before the shuffle.
    """
    typed = typed_price_rows(prices).where(F.col("symbol").isNotNull() & F.col("_date").isNotNull())
    order = []
    for c in QUOTE_PRIORITY:
        order += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]
    best = typed.groupBy("symbol", F.col("_date").alias("trade_date")).agg(
        F.min(F.struct(*order)).alias("_q"))
    return best.select("symbol", "trade_date", *[F.col(f"_q.{c}").alias(c) for c in QUOTE_FIELDS])


def asof_lookup(keys: DataFrame, series: DataFrame, by: str, date: str, value: str,
                series_date: str | None = None, direction: str = "backward",
                out: str | None = None, same_day: str | None = None) -> DataFrame:
    """For each distinct (by, date) of ``keys``, the ``value`` of ``series`` on the latest
    date strictly before it (``backward``) or the earliest date strictly after it
    (``forward``), skipping NULL values. Returns by, date, out.

    ``same_day`` names a further column for the value on the date itself, from the same pass;
    ``series`` then has at most one row per (by, date)."""
    out = out or f"{direction}_{value}"
    series_date = series_date or date
    key_rows = keys.select(by, date).distinct().select(
        by, date, F.lit(0).alias("_side"), F.lit(None).cast(series.schema[value].dataType).alias("_v"))
    series_rows = series.where(F.col(value).isNotNull()).select(
        by, F.col(series_date).alias(date), F.lit(1).alias("_side"), F.col(value).alias("_v"))
    both = key_rows.unionByName(series_rows)
    order = F.col(date).asc() if direction == "backward" else F.col(date).desc()
    window = Window.partitionBy(by).orderBy(order, F.col("_side").asc())
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    found = [F.last("_v", ignorenulls=True).over(before).alias(out)]
    if same_day:  # a date's value comes right after its key
        found.append(F.when(F.lead(date).over(window) == F.col(date), F.lead("_v").over(window)).alias(same_day))
    carried = both.select(by, date, "_side", *found)
    return carried.where(F.col("_side") == 0).drop("_side")


def daily_changes(quotes: DataFrame, value: str = "close") -> DataFrame:
    """Each present close with the previous present close of its symbol and the change."""
    present = quotes.where(F.col(value).isNotNull()).select("symbol", "trade_date", value)
    w = Window.partitionBy("symbol").orderBy("trade_date")
    with_prev = present.withColumn("prev_close", F.lag(value).over(w))
    return with_prev.select(
        "symbol", "trade_date", F.col(value).alias("close"), "prev_close",
        pct_change(value, "prev_close").alias("pct_change"))


def index_closes(index: DataFrame) -> DataFrame:
    """The days on which an index has a close, with it: ``trade_date``, ``close``."""
    return index.select(parse_iso_date("trade_date").alias("trade_date"), parse_double("close").alias("close")).where(
        F.col("trade_date").isNotNull() & F.col("close").isNotNull())


def index_changes(index: DataFrame) -> DataFrame:
    """Each day's change of an index against its previous present close: ``trade_date``, ``market_pct``.

    An index has one close a day, so the single window over all of them stays small.
    """
    closes = index_closes(index)
    previous = F.lag("close").over(Window.orderBy("trade_date"))
    return closes.select("trade_date", pct_change(F.col("close"), previous).alias("market_pct"))


def resolve_mention_days(mentions: DataFrame, quotes: DataFrame,
                         date: str = "publish_date") -> DataFrame:
    """Per distinct (symbol, mention date): close that day and the previous present close."""
    keys = mentions.select("symbol", date).where(F.col("symbol").isNotNull())
    days = asof_lookup(keys, quotes, "symbol", date, "close", series_date="trade_date",
                       out="base_close", same_day="close")
    return days.select("symbol", date, "close", "base_close")


def price_reactions(mentions: DataFrame, quotes: DataFrame, threshold: float = 5.0,
                    date: str = "publish_date") -> DataFrame:
    """Mentions with close, base_close, pct_change, flag and status.

    status: 'no_price' when the mention-day close is missing, 'no_baseline' when no
    earlier present close exists or it is 0, else 'ok'. pct_change is set only for
    'ok'; flag is 1 for a rise of at least ``threshold`` percent.
    """
    days = resolve_mention_days(mentions, quotes, date)
    joined = mentions.join(days, ["symbol", date], "left")
    status = (F.when(F.col("close").isNull(), "no_price")
              .when(F.col("base_close").isNull() | (F.col("base_close") == 0), "no_baseline")
              .otherwise("ok"))
    staged = joined.withColumn("status", status)
    pct = F.when(F.col("status") == "ok", pct_change("close", "base_close"))
    return (staged.withColumn("pct_change", pct)
            .withColumn("flag", rise_flag("pct_change", threshold)))


def next_day_changes(mentions: DataFrame, quotes: DataFrame, date: str = "publish_date") -> DataFrame:
    """Mentions whose day has a present close, with the next present close and its change."""
    keys = mentions.select("symbol", date).where(F.col("symbol").isNotNull()).distinct()
    closes = quotes.where(F.col("close").isNotNull()).select(
        "symbol", F.col("trade_date").alias(date), "close")
    nxt = asof_lookup(keys, quotes, "symbol", date, "close", series_date="trade_date",
                      direction="forward", out="next_close")
    days = keys.join(closes, ["symbol", date]).join(nxt, ["symbol", date], "left")
    return mentions.join(days, ["symbol", date]).withColumn(
        "next_pct", pct_change("next_close", "close"))


def volume_changes(mentions: DataFrame, quotes: DataFrame, date: str = "publish_date") -> DataFrame:
    """Mentions whose day has a present volume, with the previous present volume and ratio."""
    keys = mentions.select("symbol", date).where(F.col("symbol").isNotNull()).distinct()
    vols = quotes.where(F.col("volume").isNotNull()).select(
        "symbol", F.col("trade_date").alias(date), "volume")
    prev = asof_lookup(keys, quotes, "symbol", date, "volume", series_date="trade_date",
                       out="prev_volume")
    days = keys.join(vols, ["symbol", date]).join(prev, ["symbol", date], "left")
    ratio = F.when(F.col("prev_volume") != 0,
                   F.col("volume").cast("double") / F.col("prev_volume").cast("double"))
    return mentions.join(days, ["symbol", date]).withColumn("volume_ratio", ratio)


def file_day_closes(prices: DataFrame) -> DataFrame:
    """Per (file_name, date) present in any price line: the lowest parsed close, or NULL."""
    typed = typed_price_rows(prices).where(F.col("_date").isNotNull())
    return typed.groupBy("file_name", F.col("_date").alias("day")).agg(F.min("close").alias("close"))


def _month_day(d: Column, day: Column) -> Column:
    """Day ``day`` of d's month, NULL when the month has no such day."""
    return F.when((day >= 1) & (day <= F.dayofmonth(F.last_day(d))),
                  F.date_add(F.trunc(d, "month"), day - 1))


def calendar_probe_flags(mentions: DataFrame, alias_files: DataFrame, prices: DataFrame,
                         threshold: float = 5.0, date: str = "publish_date") -> DataFrame:
    """Mentions with ``file_name`` and ``flag`` under the fixed look-back rule.

    The baseline is day d-1 of the same month (day 30 when d = 1); when that date has
    no price row, day d-3 (d+27 when d < 4). A date the month lacks, a missing row or
    a missing or zero close gives flag 0. This can look ahead in the first days of a
    month, which is the rule being reproduced.
    """
    files = alias_files.select(F.col("alias").alias("entity"), "file_name")
    tagged = mentions.join(files, "entity", "left")
    keys = tagged.select("file_name", date).where(F.col("file_name").isNotNull()).distinct()
    d, day = F.col(date), F.dayofmonth(F.col(date))
    probes = keys.select(
        "file_name", date,
        _month_day(d, F.when(day == 1, F.lit(30)).otherwise(day - 1)).alias("_p1"),
        _month_day(d, F.when(day < 4, day + 27).otherwise(day - 3)).alias("_p2"))
    closes = file_day_closes(prices)

    def at(alias: str) -> DataFrame:
        return closes.select("file_name", F.col("day").alias(alias),
                             F.lit(True).alias(f"{alias}_row"), F.col("close").alias(f"{alias}_close"))

    looked = (probes.join(at("_d").withColumnRenamed("_d", date), ["file_name", date], "left")
              .join(at("_p1"), ["file_name", "_p1"], "left")
              .join(at("_p2"), ["file_name", "_p2"], "left"))
    base = (F.when(F.col("_p1").isNull(), F.lit(None))
            .when(F.col("_p1_row").isNotNull(), F.col("_p1_close"))
            .when(F.col("_p2").isNull(), F.lit(None))
            .otherwise(F.col("_p2_close")))
    scored = looked.select(
        "file_name", date, F.col("_d_close").alias("close"), base.alias("base_close"))
    flagged = scored.withColumn("flag", rise_flag(pct_change("close", "base_close"), threshold))
    out = tagged.join(flagged.select("file_name", date, "flag"), ["file_name", date], "left")
    return out.withColumn("flag", F.coalesce("flag", F.lit(0)).cast("int"))


def hit_rates(reactions: DataFrame, by: str = "entity", min_mentions: int = 15) -> DataFrame:
    """Per entity with at least ``min_mentions`` rows: n, n_priced, hits, hit_pct."""
    agg = reactions.groupBy(by).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("status") == "ok").alias("n_priced"),
        F.count_if(F.col("flag") == 1).alias("hits"))
    return (agg.where(F.col("n") >= min_mentions)
            .withColumn("hit_pct", F.col("hits").cast("double") * 100 / F.col("n")))
