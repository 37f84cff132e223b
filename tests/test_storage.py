"""Versioned tables: date-partitioned upserts rewrite only touched dates."""

import datetime as dt
import tempfile

from comparing import assert_same_bag
from eventloom.plans.models import EVENTS_SCHEMA
from eventloom.storage import DatePartitionedTable, TableStore


def _rows(spark, rows):
    return spark.createDataFrame(
        [(e, "a", "d", "a-d", None if day is None else dt.datetime(2024, 1, day, 12)) for e, day in rows],
        EVENTS_SCHEMA)


def test_upsert_rewrites_only_touched_dates(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="dates-"))
    t = DatePartitionedTable(store, "events", EVENTS_SCHEMA)
    t.write_full(_rows(spark, [("e1", 1), ("e2", 2), ("e3", 3), ("e4", None)]), 0)
    before = t.manifest()
    assert set(before) == {"2024-01-01", "2024-01-02", "2024-01-03", "none"}
    # e2 moves from day 2 to day 5; e9 is new on day 5.
    t.upsert(_rows(spark, [("e2", 5), ("e9", 5)]), "event_id", 1)
    after = t.manifest()
    assert set(after) == {"2024-01-01", "2024-01-03", "2024-01-05", "none"}
    for d in ("2024-01-01", "2024-01-03", "none"):
        assert after[d] == before[d]
    got = [(r["event_id"], r["created_at"].day if r["created_at"] else None) for r in t.read().collect()]
    assert_same_bag(got, [("e1", 1), ("e3", 3), ("e4", None), ("e2", 5), ("e9", 5)])
    assert {r["event_id"] for r in t.read(since="2024-01-03").collect()} == {"e3", "e2", "e9"}
    # Writing version 1 again replaces it: a retried upsert lands once.
    t.upsert(_rows(spark, [("e2", 5), ("e9", 5)]), "event_id", 1)
    assert t.read().count() == 5
    assert t.read(before=1).count() == 4


def test_store_versions_and_idempotent_rewrite(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert store.write("t", df) == 0
    assert store.write("t", df.union(df)) == 1
    store.write("t", df, version=1)
    assert store.read("t", df.schema).count() == 2
    assert store.read("t", df.schema, before=1).count() == 2
    assert store.versions("t") == [0, 1]


def test_mark_reads_the_newest_date_only(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="mark-"))
    t = DatePartitionedTable(store, "events", EVENTS_SCHEMA)
    assert t.max_time() is None
    t.write_full(_rows(spark, [("e1", 3), ("e2", 9), ("e3", None)]), 0)
    assert t.max_time() == dt.datetime(2024, 1, 9, 12)
    t.write_full(_rows(spark, [("e3", None)]), 1)
    assert t.max_time() is None
