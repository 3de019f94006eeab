"""Mention jobs: which companies the headlines name, how often, when and where.

Every function takes (spark, data_dir) and returns a DataFrame over the whole
feed. Matching uses the rules in ``tickerpulse.operators.matching``: headlines
dated strictly inside the study year, folded text, lowest register ordinal wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.operators import entities, events, matching
from tickerpulse.functions.dates import in_compact_range, in_open_range, parse_compact_date
from tickerpulse.plans.study import EVENT_AFTER, EVENT_BEFORE, EVENT_PIVOT, MIN_MENTIONS, NewsStudy
from tickerpulse.sources.store import TableStore

TAG_COLUMNS = ["publish_date", "headline_category", "headline_text", "entity", "symbol"]


def entity_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered match keys from legal names, after the exclusion and alias stop lists."""
    return NewsStudy(spark, data_dir).dictionary()


def clean_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company with its clean name, key, and the reason it is kept or dropped."""
    return NewsStudy(spark, data_dir).explained_companies()


def alias_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys claimed by several companies, the winner, and every holder in register order."""
    return entities.alias_collisions(NewsStudy(spark, data_dir).explained_companies())


def normalized_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline row with parsed date and folded, lower-cased text."""
    study = NewsStudy(spark, data_dir)
    return matching.normalized_headlines(study.raw.headlines()).select(
        "publish_date", "headline_category", "norm_text")


def headlines_in_range_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated strictly inside the study year, NULL and empty texts included."""
    return count_in_range(NewsStudy(spark, data_dir))


def count_in_range(study: NewsStudy) -> DataFrame:
    d = parse_compact_date("publish_date")
    compact = in_compact_range("publish_date", study.after, study.before)
    return study.raw.headlines().where(compact & in_open_range(d, study.after, study.before)).agg(
        F.count("*").alias("n"))


def co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many headlines of the study year name each pair of companies together."""
    study = NewsStudy(spark, data_dir)
    return matching.count_pairs(study.in_range(), study.dictionary())


def first_entity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-range headline with the one company it names, by register priority."""
    return NewsStudy(spark, data_dir).tags().select(*TAG_COLUMNS)


def all_entity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-range headline with every key it contains, ranked by register order."""
    study = NewsStudy(spark, data_dir)
    tagged = matching.tag_all_entities(study.in_range(), study.dictionary())
    return tagged.select("publish_date", "headline_text", "entity", "rank")


def headline_mention_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-range headline flagged 1 when it names any company, else 0."""
    study = NewsStudy(spark, data_dir)
    flagged = matching.flag_mentions(study.in_range(), study.dictionary())
    return flagged.select("publish_date", "headline_text", "mentioned")


def singleton_matched_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched normalised texts that occur on exactly one in-range row."""
    return matching.singleton_matched_texts(NewsStudy(spark, data_dir).tags())


def mention_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per company counting only unrepeated headlines, most first."""
    return rank_unrepeated(NewsStudy(spark, data_dir).tags())


def rank_unrepeated(tags: DataFrame) -> DataFrame:
    # Every copy of a text has the same match, so one aggregate per text gives both its
    # copy count and its entity; no join back to the (possibly hot) repeated texts.
    texts = tags.groupBy("norm_text").agg(F.count("*").alias("_copies"),
                                          F.min("entity").alias("entity"))
    single = texts.where(F.col("_copies") == 1)
    return single.groupBy("entity").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "entity")


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tagged mention per company, repeats included, most first."""
    tags = NewsStudy(spark, data_dir).tags()
    return tags.groupBy("entity").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "entity")


def distinct_text_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per company with each normalised text counted once."""
    tags = NewsStudy(spark, data_dir).tags()
    pairs = tags.select("entity", "norm_text").distinct()
    return pairs.groupBy("entity").agg(F.count("*").alias("n"))


def timelines_from(rows: DataFrame, value: str | None = None, out: str = "dates") -> DataFrame:
    """Per entity, each mention's ``value`` (its date when None) in date order, repeats kept.

    Rows are first counted per (entity, date, value), so a task collects at most a
    few elements per calendar day however heavily a company is covered; the counts
    are expanded back into repeats inside the final array.
    """
    keys = ["entity", "publish_date"] + ([value] if value else [])
    per_day = rows.groupBy(*keys).agg(F.count("*").alias("_k"))
    item = F.col(value) if value else F.col("publish_date")
    grouped = per_day.groupBy("entity").agg(F.sort_array(F.collect_list(
        F.struct("publish_date", item.alias("_v"), "_k"))).alias("_days"))
    return grouped.select("entity", F.flatten(F.transform(
        "_days", lambda d: F.array_repeat(d["_v"], d["_k"].cast("int")))).alias(out))


def mention_timelines(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every mention date per company, saved as a table.

    With a ``store`` of a fixed namespace, a later session finds the table there and reads it
    instead of matching headlines again.
    """
    store = store or TableStore(spark)
    if store.exists("mention_timelines/_SUCCESS"):
        return store.load("mention_timelines")
    return store.save(timelines_from(NewsStudy(spark, data_dir, store).tags()), "mention_timelines")


def timeline_rows(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Saved timelines unnested into one row per mention date with its position."""
    timelines = mention_timelines(spark, data_dir, store)
    return timelines.select("entity", F.posexplode("dates").alias("pos", "publish_date")).select(
        "entity", (F.col("pos") + 1).cast("int").alias("pos"), "publish_date")


def well_covered_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with at least fifteen tagged mentions, repeats counted."""
    tags = NewsStudy(spark, data_dir).tags()
    return (tags.groupBy("entity").agg(F.count("*").alias("n"))
            .where(F.col("n") >= MIN_MENTIONS))


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies mentioned more than five times, spaces in the key turned into '_'."""
    tags = NewsStudy(spark, data_dir).tags()
    counts = tags.groupBy("entity").agg(F.count("*").alias("weight")).where(F.col("weight") > 5)
    return counts.select(F.replace("entity", F.lit(" "), F.lit("_")).alias("term"), "weight")


def partial_word_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, the share of its tagged rows where the key only occurs inside a longer word."""
    tags = NewsStudy(spark, data_dir).tags()
    whole = matching.whole_word_occurrence(F.col("norm_text"), F.col("entity"))
    agg = tags.groupBy("entity").agg(F.count("*").alias("n"),
                                     F.count_if(~whole).alias("n_partial"))
    return agg.withColumn("partial_pct", F.col("n_partial").cast("double") * 100 / F.col("n"))


def monthly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per company and calendar month."""
    tags = NewsStudy(spark, data_dir).tags()
    return monthly_counts(tags)


def monthly_counts(tags: DataFrame) -> DataFrame:
    month = F.trunc("publish_date", "month").alias("month")
    return tags.groupBy("entity", month).agg(F.count("*").alias("n"))


def category_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per (section, company), sections compared exactly."""
    tags = NewsStudy(spark, data_dir).tags()
    return tags.groupBy("headline_category", "entity").agg(F.count("*").alias("n"))


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mentions for the fortnight around the event, zero-filled, labelled by period."""
    tags = NewsStudy(spark, data_dir, after=EVENT_AFTER, before=EVENT_BEFORE).tags()
    return events.daily_window_counts(spark, tags, EVENT_PIVOT)


def before_after_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions in the eight days up to the event and the seven days after it."""
    tags = NewsStudy(spark, data_dir, after=EVENT_AFTER, before=EVENT_BEFORE).tags()
    return events.before_after_counts(tags, EVENT_PIVOT)


def event_window_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, mentions before and after the event and the change."""
    tags = NewsStudy(spark, data_dir, after=EVENT_AFTER, before=EVENT_BEFORE).tags()
    counts = events.before_after_counts(tags, EVENT_PIVOT, by=["entity"])
    return counts.withColumn("change", F.col("n_after") - F.col("n_before"))


def event_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines per section and day around the event, with the section's share of the day."""
    study = NewsStudy(spark, data_dir)
    dated = study.raw.headlines().select(
        "headline_category", parse_compact_date("publish_date").alias("date"))
    return events.category_day_volume(dated.where(F.col("date").isNotNull()), EVENT_PIVOT)


def rolling_mentions(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per company and every day of the study year: that day's mentions and the trailing
    ``days``-day total (the day itself included).

    The spine has one row per company and calendar day, so each window partition is
    bounded by the calendar however much coverage a company draws.
    """
    study = NewsStudy(spark, data_dir)
    daily = study.tags().groupBy("entity", "publish_date").agg(F.count("*").alias("n"))
    first = F.date_add(F.lit(study.after).cast("date"), 1)
    last = F.date_sub(F.lit(study.before).cast("date"), 1)
    spine = daily.select("entity").distinct().select(
        "entity", F.explode(F.sequence(first, last)).alias("publish_date"))
    filled = spine.join(daily, ["entity", "publish_date"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("long"))
    trailing = Window.partitionBy("entity").orderBy("publish_date").rowsBetween(-(days - 1), 0)
    return filled.select("entity", F.col("publish_date").alias("date"), "n",
                         F.sum("n").over(trailing).cast("long").alias(f"n_{days}d"))


def mention_month_upsert(spark: SparkSession, data_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Monthly counts kept in a stored table, merged one month of headlines at a time."""
    from tickerpulse.plans.monthly import MonthlyMentionTable

    study = NewsStudy(spark, data_dir, store=store)
    table = MonthlyMentionTable(study)
    for month in range(1, 13):
        table.merge_month(f"2008-{month:02d}-01")
    return table.current()


# Reference statements of these jobs in DuckDB SQL over the raw tables, used by
# the tests as an independent check. DuckDB has no NFKD fold; FOLD_SQL spells out
# the decompositions of the compatibility characters the feeds carry (ligature fi,
# trade mark, no-break space), strips accents, then deletes what is left outside ASCII.
FOLD_SQL = ("regexp_replace(strip_accents(replace(replace(replace({x}, 'ﬁ', 'fi'), '™', 'TM'), "
            "chr(160), ' ')), '[^\\x00-\\x7F]', '', 'g')")
NORM_SQL = "lower(" + FOLD_SQL.format(x="replace({x}, '\"', '')") + ")"
COMPACT_DATE_SQL = ("CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') "
                    "THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END")

EXPLAINED_COMPANIES_CTE = f"""
stop AS (SELECT DISTINCT list_name, term FROM match_stoplist),
folded AS (SELECT row_no, symbol, string_split({FOLD_SQL.format(x='name')}, '_') AS t FROM companies),
named AS (SELECT row_no, symbol, CASE WHEN list_contains(t, 'Limited')
          THEN lower(array_to_string(t[1:len(t) - 1], ' ')) END AS clean_name FROM folded),
keyed AS (SELECT *, CASE WHEN clean_name IS NOT NULL
          THEN array_to_string(string_split(clean_name, ' ')[1:2], ' ') END AS entity FROM named),
early AS (SELECT k.*, CASE WHEN clean_name IS NULL THEN 'no_limited'
            WHEN length(clean_name) <= 3 THEN 'too_short'
            WHEN clean_name IN (SELECT term FROM stop WHERE list_name = 'exclude_name') THEN 'excluded_name'
            WHEN trim(entity) = '' THEN 'empty_alias'
            WHEN entity IN (SELECT term FROM stop WHERE list_name = 'ignore_alias') THEN 'ignored_alias'
          END AS early FROM keyed k),
explained AS (SELECT row_no, symbol, clean_name, entity, coalesce(early, CASE WHEN row_number() OVER
          (PARTITION BY entity, early IS NULL ORDER BY row_no) > 1 THEN 'alias_taken' ELSE 'kept' END) AS reason
          FROM early),
dict AS (SELECT row_no AS ordinal, symbol, clean_name, entity FROM explained WHERE reason = 'kept')"""

TAGS_CTE = EXPLAINED_COMPANIES_CTE + f""",
hl AS (SELECT row_number() OVER () AS rid, {COMPACT_DATE_SQL.format(x='publish_date')} AS publish_date,
       headline_category, headline_text FROM headlines),
inr AS (SELECT *, {NORM_SQL.format(x='headline_text')} AS norm_text FROM hl
        WHERE publish_date > DATE '2008-01-01' AND publish_date < DATE '2009-01-01'
        AND headline_text IS NOT NULL),
pairs AS (SELECT i.rid, d.ordinal, d.entity, d.symbol FROM inr i JOIN dict d ON contains(i.norm_text, d.entity)),
firsts AS (SELECT rid, min(ordinal) AS ordinal FROM pairs GROUP BY rid),
tags AS (SELECT i.rid, i.publish_date, i.headline_category, i.headline_text, i.norm_text, d.entity, d.symbol,
         d.ordinal FROM inr i JOIN firsts f USING (rid) JOIN dict d ON d.ordinal = f.ordinal)"""

ENTITY_DICTIONARY_SQL = f"WITH {EXPLAINED_COMPANIES_CTE} SELECT ordinal, symbol, clean_name, entity FROM dict"
CLEAN_COMPANY_NAMES_SQL = (f"WITH {EXPLAINED_COMPANIES_CTE} "
                           "SELECT row_no, symbol, clean_name, entity, reason FROM explained")
ALIAS_COLLISIONS_SQL = f"""WITH {EXPLAINED_COMPANIES_CTE}
SELECT entity, count(*) AS n_companies, arg_min(symbol, row_no) AS winner_symbol,
       list(symbol ORDER BY row_no) AS symbols
FROM explained WHERE reason IN ('kept', 'alias_taken') GROUP BY entity HAVING count(*) >= 2"""
NORMALIZED_HEADLINES_SQL = (f"SELECT {COMPACT_DATE_SQL.format(x='publish_date')} AS publish_date, "
                            f"headline_category, {NORM_SQL.format(x='headline_text')} AS norm_text FROM headlines")
HEADLINES_IN_RANGE_COUNT_SQL = (f"SELECT count(*) AS n FROM headlines WHERE "
                                f"{COMPACT_DATE_SQL.format(x='publish_date')} > DATE '2008-01-01' AND "
                                f"{COMPACT_DATE_SQL.format(x='publish_date')} < DATE '2009-01-01'")
FIRST_ENTITY_TAGS_SQL = (f"WITH {TAGS_CTE} SELECT publish_date, headline_category, headline_text, entity, "
                         "symbol FROM tags")
ALL_ENTITY_TAGS_SQL = f"""WITH {TAGS_CTE}
SELECT i.publish_date, i.headline_text, p.entity,
       CAST(row_number() OVER (PARTITION BY p.rid ORDER BY p.ordinal) AS INTEGER) AS rank
FROM pairs p JOIN inr i USING (rid)"""
HEADLINE_MENTION_FLAGS_SQL = f"""WITH {TAGS_CTE}
SELECT i.publish_date, i.headline_text, CAST(CASE WHEN f.rid IS NULL THEN 0 ELSE 1 END AS INTEGER) AS mentioned
FROM inr i LEFT JOIN firsts f USING (rid)"""
SINGLETON_MATCHED_HEADLINES_SQL = (f"WITH {TAGS_CTE} SELECT norm_text FROM tags GROUP BY norm_text "
                                   "HAVING count(*) = 1")
MENTION_RANKING_SQL = f"""WITH {TAGS_CTE},
single AS (SELECT norm_text FROM tags GROUP BY norm_text HAVING count(*) = 1)
SELECT entity, count(*) AS n FROM tags WHERE norm_text IN (SELECT norm_text FROM single)
GROUP BY entity ORDER BY n DESC, entity"""
MENTION_COUNTS_SQL = f"WITH {TAGS_CTE} SELECT entity, count(*) AS n FROM tags GROUP BY entity ORDER BY n DESC, entity"
DISTINCT_TEXT_MENTION_COUNTS_SQL = (f"WITH {TAGS_CTE} SELECT entity, count(DISTINCT norm_text) AS n "
                                    "FROM tags GROUP BY entity")
MENTION_TIMELINES_SQL = (f"WITH {TAGS_CTE} SELECT entity, list(publish_date ORDER BY publish_date) AS dates "
                         "FROM tags GROUP BY entity")
TIMELINE_ROWS_SQL = f"""WITH {TAGS_CTE}
SELECT entity, CAST(row_number() OVER (PARTITION BY entity ORDER BY publish_date) AS INTEGER) AS pos,
       publish_date FROM tags"""
WELL_COVERED_ENTITIES_SQL = (f"WITH {TAGS_CTE} SELECT entity, count(*) AS n FROM tags GROUP BY entity "
                             "HAVING count(*) >= 15")
WORD_CLOUD_WEIGHTS_SQL = (f"WITH {TAGS_CTE} SELECT replace(entity, ' ', '_') AS term, count(*) AS weight "
                          "FROM tags GROUP BY entity HAVING count(*) > 5")
PARTIAL_WORD_MATCHES_SQL = f"""WITH {TAGS_CTE}
SELECT entity, count(*) AS n,
       count(*) FILTER (WHERE NOT regexp_matches(norm_text,
           '(^|[^A-Za-z0-9])' || regexp_escape(entity) || '([^A-Za-z0-9]|$)')) AS n_partial,
       CAST(count(*) FILTER (WHERE NOT regexp_matches(norm_text,
           '(^|[^A-Za-z0-9])' || regexp_escape(entity) || '([^A-Za-z0-9]|$)')) AS DOUBLE) * 100 / count(*)
           AS partial_pct
FROM tags GROUP BY entity"""
MONTHLY_MENTIONS_SQL = (f"WITH {TAGS_CTE} SELECT entity, CAST(date_trunc('month', publish_date) AS DATE) AS month, "
                        "count(*) AS n FROM tags GROUP BY ALL")
CATEGORY_MENTIONS_SQL = (f"WITH {TAGS_CTE} SELECT headline_category, entity, count(*) AS n FROM tags "
                         "GROUP BY headline_category, entity")
EVENT_STUDY_SQL = f"""WITH {TAGS_CTE},
spine AS (SELECT CAST(DATE '2008-11-26' + CAST(o AS INTEGER) AS DATE) AS date, CAST(o AS INTEGER) AS day_offset
          FROM range(-7, 8) r(o))
SELECT s.date, s.day_offset, CASE WHEN s.day_offset <= 0 THEN 'before' ELSE 'after' END AS period,
       count(t.rid) AS n FROM spine s LEFT JOIN tags t ON t.publish_date = s.date
GROUP BY s.date, s.day_offset"""
BEFORE_AFTER_TOTALS_SQL = f"""WITH {TAGS_CTE}
SELECT count(*) FILTER (WHERE publish_date BETWEEN DATE '2008-11-19' AND DATE '2008-11-26') AS n_before,
       count(*) FILTER (WHERE publish_date BETWEEN DATE '2008-11-27' AND DATE '2008-12-03') AS n_after FROM tags"""
EVENT_WINDOW_BY_ENTITY_SQL = f"""WITH {TAGS_CTE},
c AS (SELECT entity,
       count(*) FILTER (WHERE publish_date BETWEEN DATE '2008-11-19' AND DATE '2008-11-26') AS n_before,
       count(*) FILTER (WHERE publish_date BETWEEN DATE '2008-11-27' AND DATE '2008-12-03') AS n_after
      FROM tags WHERE publish_date BETWEEN DATE '2008-11-19' AND DATE '2008-12-03' GROUP BY entity)
SELECT entity, n_before, n_after, n_after - n_before AS change FROM c"""
EVENT_CATEGORY_VOLUME_SQL = f"""WITH d AS (SELECT headline_category, {COMPACT_DATE_SQL.format(x='publish_date')} AS date
  FROM headlines),
c AS (SELECT headline_category, date, count(*) AS n FROM d
      WHERE date BETWEEN DATE '2008-11-19' AND DATE '2008-12-03' GROUP BY ALL)
SELECT headline_category, date, CAST(date - DATE '2008-11-26' AS INTEGER) AS day_offset,
       CASE WHEN date - DATE '2008-11-26' <= 0 THEN 'before' ELSE 'after' END AS period, n,
       CAST(n AS DOUBLE) * 100 / sum(n) OVER (PARTITION BY date) AS share_pct FROM c"""
DAILY_MENTIONS_SQL = (f"WITH {TAGS_CTE} SELECT entity, publish_date, count(*) AS n FROM tags "
                      "GROUP BY entity, publish_date")
ROLLING_MENTIONS_SQL = f"""WITH {TAGS_CTE},
daily AS (SELECT entity, publish_date, count(*) AS n FROM tags GROUP BY entity, publish_date),
spine AS (SELECT e.entity, CAST(d.day AS DATE) AS publish_date FROM (SELECT DISTINCT entity FROM daily) e,
          generate_series(DATE '2008-01-02', DATE '2008-12-31', INTERVAL 1 DAY) d(day)),
filled AS (SELECT s.entity, s.publish_date, coalesce(d.n, 0) AS n FROM spine s
           LEFT JOIN daily d USING (entity, publish_date))
SELECT entity, publish_date AS date, n, CAST(sum(n) OVER (PARTITION BY entity ORDER BY publish_date
       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7d FROM filled"""
