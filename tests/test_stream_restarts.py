"""Stopping a stream and restarting it from its checkpoint with more input
landed gives the result of one uninterrupted run."""

import tempfile

from pyspark.sql import functions as F

from comparing import assert_same_bag, duck
from eventloom import catalog as c
from eventloom.sources.raw import RAW_SCHEMA, RawTable
from eventloom.storage import TableStore
from eventloom.streaming import monitors as m
from eventloom.streaming.feed import feed_ingest_stream, ingested_records
from eventloom.streaming.sources import stream_table


def _land_in_two(spark, df, order_col, folder):
    """Write the first third (by ``order_col``) now and return a function
    that lands the rest."""
    cut = df.approxQuantile(order_col, [0.33], 0.0)[0] if order_col == "batch_id" else None
    if cut is None:
        first = df.orderBy(order_col).limit(df.count() // 3)
        rest = df.exceptAll(first)
    else:
        first, rest = df.where(F.col(order_col) <= cut), df.where(F.col(order_col) > cut)
    first.coalesce(1).write.parquet(f"{folder}/part1")
    return lambda: rest.coalesce(1).write.parquet(f"{folder}/part2")


def test_dedup_and_daily_counts_survive_restart(spark, sf001):
    raw = c.raw_events(spark, sf001)
    work = tempfile.mkdtemp(prefix="restart-monitors-")
    land_rest = _land_in_two(spark, raw, "batch_id", f"{work}/landing")
    src = f"{work}/landing/*"
    m.dedup_stream(stream_table(spark, src, RAW_SCHEMA), f"{work}/dedup", f"{work}/ck_dedup")
    m.daily_counts_stream(stream_table(spark, src, RAW_SCHEMA), f"{work}/daily", f"{work}/ck_daily")
    land_rest()
    m.dedup_stream(stream_table(spark, src, RAW_SCHEMA), f"{work}/dedup", f"{work}/ck_dedup")
    m.daily_counts_stream(stream_table(spark, src, RAW_SCHEMA), f"{work}/daily", f"{work}/ck_daily")
    con = duck(sf001)
    assert_same_bag(m.dedup_result(spark, f"{work}/dedup").collect(),
                    con.execute(c.STREAM_EVENT_DEDUP_SQL).fetchall())
    assert_same_bag(m.daily_counts_result(spark, f"{work}/daily").collect(),
                    con.execute(c.STREAM_DAILY_COUNTS_SQL).fetchall())


def test_late_split_survives_restart(spark, sf001):
    raw = c.raw_events(spark, sf001)
    work = tempfile.mkdtemp(prefix="restart-late-")
    land_rest = _land_in_two(spark, raw, "batch_id", f"{work}/landing")
    src = f"{work}/landing/*"
    state = TableStore(spark, f"{work}/state")
    m.late_split_stream(stream_table(spark, src, RAW_SCHEMA), state, f"{work}/out", f"{work}/ck")
    land_rest()
    m.late_split_stream(stream_table(spark, src, RAW_SCHEMA), state, f"{work}/out", f"{work}/ck")
    got = spark.read.parquet(f"{work}/out").select("event_id", "batch_id", "created_at", "status").collect()
    assert_same_bag(got, duck(sf001).execute(c.STREAM_LATE_SPLIT_SQL).fetchall())


def test_feed_ingest_survives_restart(spark, sf001):
    pages = c.read(spark, sf001, "feed_pages")
    work = tempfile.mkdtemp(prefix="restart-feed-")
    land_rest = _land_in_two(spark, pages, "fetched_at", f"{work}/landing")
    src = f"{work}/landing/*"
    store = TableStore(spark, f"{work}/state")
    raw = RawTable(spark, c.table_path(sf001, "raw_events"), f"{work}/raw")
    feed_ingest_stream(stream_table(spark, src, pages.schema), store, raw, f"{work}/ck")
    land_rest()
    feed_ingest_stream(stream_table(spark, src, pages.schema), store, raw, f"{work}/ck")
    assert_same_bag(ingested_records(store).collect(), c.feed_poll_append(spark, sf001).collect())


def test_a_crash_appends_no_poll_twice(spark, sf0001, monkeypatch):
    """The first micro-batch fails right after its load has landed."""
    work = tempfile.mkdtemp(prefix="restart-feed-crash-")
    source = c.table_path(sf0001, "feed_pages")
    schema = spark.read.parquet(source).schema
    raw, store = RawTable(spark, None, f"{work}/raw"), TableStore(spark, f"{work}/store")
    append = raw.append

    def failing(*args, **kwargs):
        append(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(raw, "append", failing)
    try:
        feed_ingest_stream(stream_table(spark, source, schema), store, raw, f"{work}/ck")
    except Exception:
        pass
    assert raw.read().count() > 0
    monkeypatch.setattr(raw, "append", append)
    feed_ingest_stream(stream_table(spark, source, schema), store, raw, f"{work}/ck")
    assert_same_bag(raw.read().select("raw_events").collect(), ingested_records(store).select("raw_events").collect())
    assert raw.read().select("batch_id").distinct().count() == 1
