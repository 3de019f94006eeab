"""Stored tables of which an update writes only the parts that change."""

import datetime as dt
import os

from builders import COMPANIES, price_rows, write_folder
from tickerpulse.plans import ingest
from tickerpulse.plans.monthly import MonthlyMentionTable
from tickerpulse.plans.study import NewsStudy
from tickerpulse.sources.parted import KeyedTable
from tickerpulse.sources.store import TableStore
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def files(store, name):
    base = store.path(name)
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(base) for f in fs if f.endswith(".parquet")}


def test_merging_a_month_leaves_the_others_files(spark, workdir):
    folder = write_folder(spark, workdir, {"companies": COMPANIES, "headlines": [
        ("20080115", "a", "Zorb wins"), ("20080116", "a", "Zorb wins"), ("20080211", "a", "Zorb waits")]})
    study = NewsStudy(spark, folder)
    table = MonthlyMentionTable(study)
    table.merge_month("2008-01-01")
    first = files(study.store, table.name)
    for _ in range(2):
        rows = table.merge_month("2008-02-01").collect()
        assert sorted(map(tuple, rows)) == [("zorb", dt.date(2008, 1, 1), 2), ("zorb", dt.date(2008, 2, 1), 1)]
    assert first and first.items() <= files(study.store, table.name).items()
    # Headlines that are gone take the month's keys with them.
    later = MonthlyMentionTable(NewsStudy(spark, write_folder(spark, os.path.join(workdir, "b"), {"companies": COMPANIES}), study.store))
    later.study.store = TableStore(spark)
    assert [tuple(r) for r in later.merge_month("2008-01-01").collect()] == [("zorb", dt.date(2008, 2, 1), 1)]


def test_upserts_write_changed_parts_once_and_remove_old_ones(spark):
    store = TableStore(spark)
    table = KeyedTable(store, "counts", ["k"], SCHEMA, parts=8)
    batch = lambda rows: spark.createDataFrame([(*r, "more") for r in rows], "k string, n long, other string")
    table.upsert(batch([(f"k{i}", i) for i in range(40)] + [(None, 7)]), 0)
    before = files(store, "counts")
    table.upsert(batch([("k1", 100), ("new", 5)]), 1)
    assert len(before.keys() - files(store, "counts").keys()) == 0
    kept = table.manifest()
    assert 1 <= sum(v == 1 for v in kept.values()) <= 2
    table.upsert(batch([("k1", 999)]), 1)  # the same batch again
    table.upsert(batch([]), 2)
    expected = {f"k{i}": i for i in range(40)} | {None: 7, "k1": 100, "new": 5}
    assert {r.k: r.n for r in KeyedTable(store, "counts", ["k"], SCHEMA, parts=8).current(spark).collect()} == expected
    for i in range(3, 8):
        table.upsert(batch([(f"k{j}", i) for j in range(40)] + [(None, i), ("new", i)]), i)
    assert {r.n for r in table.current(spark).collect()} == {7}
    assert sorted(store.children("counts/data")) == ["v=6", "v=7"]


def test_one_symbol_reads_alone_and_an_empty_one_stays_empty(spark, workdir):
    prices = [row for s in ("", "ACME", "ZORB") for row in price_rows(s, {"2008-01-02": "12.5", "2008-01-03": "12.5d"})]
    out = ingest.price_ingest(spark, write_folder(spark, workdir, {"prices": prices}))
    assert sorted((r.symbol, r.trade_date.day, r.close) for r in out.collect()) == sorted(
        (s, day, close) for s in ("", "ACME", "ZORB") for day, close in ((2, 12.5), (3, None)))
