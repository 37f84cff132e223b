"""Compacting the raw table, exporting chosen columns, and the backfill."""

import csv
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_bag, data_dir
from eventloom import catalog as c
from eventloom.plans.models import core_events


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compaction_keeps_every_row_under_its_event_date(spark, scale):
    tables = os.path.join(data_dir(), scale)
    got, raw = c.raw_load_compaction(spark, tables), c.raw_events(spark, tables)
    assert_same_bag(got.drop("event_date").collect(), raw.collect())
    dates = core_events(raw).select(F.to_date("created_at").alias("d")).where("d is not null")
    assert_same_bag(got.select("event_date").where("event_date is not null").collect(), dates.collect())
    assert len(got.inputFiles()) <= 8 * (1 + got.select("event_date").distinct().count())


def test_chosen_columns_keep_every_record(spark, sf001):
    lines = sorted(tuple(r) for r in c.column_list_csv_export(spark, sf001).collect())
    records = c.api_time_range_scan(spark, sf001).collect()
    assert {x[2] for x in lines if x[1] == 0} == {"event_id,device_id,account_id,created_at"}
    body = [x for x in lines if x[1] > 0]
    ids = Counter((label, next(csv.reader([line]))[0]) for label, _, line in body)
    assert ids == Counter((r["label"], r["event_id"] or "") for r in records)
    for label, n in Counter(x[0] for x in body).items():
        assert [x[1] for x in body if x[0] == label] == list(range(1, n + 1))


def test_backfill_holds_raw_history_and_polls(spark, sf001):
    events = c.backfill_rebuild(spark, sf001).where(F.col("table") == "events").select("id")
    history = spark.read.parquet(f"{sf001}/event_history.parquet").select("event_id")
    polls = c.feed_poll_append(spark, sf001).select(F.get_json_object("raw_events", "$.event_id"))
    raw = core_events(c.raw_events(spark, sf001)).select("event_id")
    assert_same_bag(events.collect(), raw.union(history).union(polls).collect())
