"""Incremental refresh on a small made-up history of two batches: ties, late
rows, a correction, duplicates and missing ids."""

import datetime as dt
import json
import tempfile

import pytest

from comparing import assert_same_bag
from eventloom.plans.refresh import full_refresh, incremental_refresh, read_models
from eventloom.storage import TableStore

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

# Made-up events for the test: (event_id, account_id, device_id, seconds after T0).

BATCH1 = [("e1", "a1", "d1", 10), ("e2", "a1", "d2", 20), ("e3", "a1", "d3", 20), ("e4", None, "d1", 30),
          ("e5", "a2", None, 40), ("e6", "a3", "d4", 50), ("e6", "a3", "d4", 50)]
BATCH2 = [("e7", "a4", "d5", 45), ("e8", "a4", "d5", 50), ("e5", "a5", "d6", 60), ("e9", "a1", "d1", 70)]


def _raw(spark, rows, batch):
    texts = [json.dumps({"event_id": e, "account_id": a, "device_id": d, "created_at": (T0 + t) * 10**9})
             for e, a, d, t in rows]
    return spark.createDataFrame([(x, batch, "feed", dt.datetime(2024, 2, batch)) for x in texts],
                                 "raw_events string, batch_id bigint, source string, loaded_at timestamp_ntz")


def _state(store):
    t = read_models(store)
    return {name: {r[0]: r for r in df.collect()} for name, df in t.items()}, {n: df.count() for n, df in t.items()}


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="incr-"))


def test_two_batches_incrementally(spark, store):
    incremental_refresh(_raw(spark, BATCH1, 1), store)
    state, counts = _state(store)
    assert counts == {"events": 7, "persons": 6, "accounts": 4, "devices": 5}
    assert state["accounts"]["a1"]["person_id"] == "a1-d3"
    assert state["devices"]["d1"]["person_id"] == "DEAFULT-e4-d1"
    incremental_refresh(_raw(spark, BATCH2, 2), store)
    state, counts = _state(store)
    assert counts == {"events": 8, "persons": 7, "accounts": 5, "devices": 6}
    assert state["accounts"]["a1"]["person_id"] == "a1-d1"
    assert state["devices"]["d1"]["person_id"] == "a1-d1"
    assert "a2" in state["accounts"]
    before = {n: sorted(map(tuple, df.collect()), key=str) for n, df in read_models(store).items()}
    incremental_refresh(_raw(spark, BATCH2, 2), store)
    after = {n: sorted(map(tuple, df.collect()), key=str) for n, df in read_models(store).items()}
    assert before == after


def test_full_refresh_of_both(spark, store):
    raw = _raw(spark, BATCH1, 1).unionByName(_raw(spark, BATCH2, 2))
    res = full_refresh(raw, store)
    state, counts = _state(store)
    assert counts == {"events": 11, "persons": 8, "accounts": 6, "devices": 7}
    assert state["accounts"]["a1"]["person_id"] == "a1-d1"
    failing = {(r["model"], r["column"], r["check"]): r["failures"] for r in res.report.collect() if r["failures"]}
    assert failing == {("events", "event_id", "unique"): 2}


def test_rerun_after_failure_between_writes(spark, store):
    """The fact was written, the identity tables were not: running again
    gives the tables of one clean run."""
    from eventloom.plans.refresh import refresh_fact

    clean = TableStore(spark, tempfile.mkdtemp(prefix="incr-clean-"))
    incremental_refresh(_raw(spark, BATCH1, 1), clean)
    refresh_fact(_raw(spark, BATCH1, 1), store)
    incremental_refresh(_raw(spark, BATCH1, 1), store)
    for name, df in read_models(store).items():
        assert_same_bag(df.collect(), read_models(clean)[name].collect())


def test_empty_target_loads_everything_and_null_times_pass(spark, store):
    rows = [("n1", "a", "d", None)]
    raw = spark.createDataFrame([(json.dumps({"event_id": "n1", "account_id": "a", "device_id": "d"}), 1, "feed",
                                  dt.datetime(2024, 2, 1))],
                                "raw_events string, batch_id bigint, source string, loaded_at timestamp_ntz")
    assert rows
    incremental_refresh(raw, store)
    _, counts = _state(store)
    assert counts == {"events": 1, "persons": 1, "accounts": 1, "devices": 1}
