"""Physical plan shapes of the models."""

import datetime as dt

from eventloom import catalog as c
from eventloom.plans.models import account_to_person_dim, core_events, persons_dim
from eventloom.sources.raw import RAW_SCHEMA


def _raw(spark, tables):
    return spark.read.schema(RAW_SCHEMA).parquet(c.table_path(tables, "raw_events"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_events_needs_no_shuffle_and_no_python(spark, sf001):
    plan = _plan(core_events(_raw(spark, sf001)))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_dimensions_shuffle_once(spark, sf001):
    ev = core_events(_raw(spark, sf001))
    for df in (persons_dim(ev), account_to_person_dim(ev)):
        plan = _plan(df)
        assert plan.count("Exchange hashpartitioning") == 1
        assert "Python" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(core_events(_raw(spark, sf001)).select("event_id"))
    assert "ReadSchema: struct<raw_events:string>" in plan


def test_load_profile_sends_loads_not_events_to_the_tasks(spark, tmp_path):
    """Made-up loads of an event each, the second with one older than the first's."""
    rows = [(f'{{"event_id": "e{i}", "created_at": {(1704067200 + t) * 10**9}}}', batch, "feed", dt.datetime(2024, 1, batch))
            for i, (batch, t) in enumerate([(1, 50), (2, 10), (2, 70), (3, 60)])]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{tmp_path}/raw_events.parquet")
    df = c.load_batch_profile(spark, str(tmp_path))
    assert [(r["batch_id"], r["rows"], r["late_rows"]) for r in df.orderBy("batch_id").collect()] == [(1, 1, 0), (2, 2, 1), (3, 1, 1)]
    plan = _plan(df)
    assert plan.count("BroadcastExchange") == 1 and "BuildRight" in plan
