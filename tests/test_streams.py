"""Streaming jobs against brute-force replays and their batch equivalents."""

import datetime as dt
import os
import tempfile

import pytest

from comparing import assert_same_bag, data_dir, duck
from eventloom import catalog as c
from eventloom.plans.models import core_events
from eventloom.sources.raw import RAW_SCHEMA


def _latest(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        rank = (r["created_at"] is not None, r["created_at"] or 0, r["person_id"].encode())
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def _mark(values):
    times = [v for v in values if v is not None]
    return max(times) if times else None


def _passes(t, mark):
    return mark is None or (t is not None and t > mark)


def replay_loads(events):
    """Apply loads one by one with the incremental-refresh rules, in plain
    Python: the slow, obvious version of the streamed models."""
    loads = {}
    for r in events:
        loads.setdefault((r["loaded_at"], r["batch_id"]), []).append(r)
    fact, persons, accounts, devices = [], {}, {}, {}
    for key in sorted(loads):
        m = _mark(r["created_at"] for r in fact)
        new = [r for r in loads[key] if _passes(r["created_at"], m)]
        ids = {r["event_id"] for r in new if r["event_id"] is not None}
        fact = [r for r in fact if r["event_id"] is None or r["event_id"] not in ids] + new
        d = _mark(v["created_at"] for v in persons.values())
        passing = [r for r in fact if _passes(r["created_at"], d)]
        per = {}
        for r in passing:
            per.setdefault(r["person_id"], []).append(r["created_at"])
        for p, ts in per.items():
            persons[p] = {"person_id": p, "created_at": _mark(ts)}
        for table, col in ((accounts, "cov_account_id"), (devices, "con_device_id")):
            d = _mark(v["created_at"] for v in table.values())
            passing = [r for r in fact if _passes(r["created_at"], d)]
            table.update(_latest(passing, col))
    out = [("events", r["event_id"], r["person_id"], r["created_at"], r["cov_account_id"], r["con_device_id"])
           for r in fact]
    out += [("persons", p, p, v["created_at"], None, None) for p, v in persons.items()]
    out += [("accounts", k, v["person_id"], v["created_at"], None, None) for k, v in accounts.items()]
    out += [("devices", k, v["person_id"], v["created_at"], None, None) for k, v in devices.items()]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_models_equal_load_by_load_replay(spark, scale):
    tables = os.path.join(data_dir(), scale)
    got = c.incremental_models_stream(spark, tables).collect()
    events = [r.asDict() for r in core_events(c.raw_events(spark, tables), keep=["batch_id", "loaded_at"]).collect()]
    assert_same_bag(got, replay_loads(events))


STREAM_CASES = {
    "late_split": (c.late_event_split_stream, c.STREAM_LATE_SPLIT_SQL),
    "dedup": (c.event_dedup_stream, c.STREAM_EVENT_DEDUP_SQL),
    "daily_counts": (c.daily_counts_stream, c.STREAM_DAILY_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_monitor_matches_reference_sql(spark, sf001, name):
    job, sql = STREAM_CASES[name]
    assert_same_bag(job(spark, sf001).collect(), duck(sf001).execute(sql).fetchall())


def test_feed_stream_ends_with_the_batch_append(spark, sf001):
    streamed = c.feed_ingest_stream(spark, sf001).collect()
    batch = c.feed_poll_append(spark, sf001).collect()
    assert_same_bag(streamed, batch)


def _classify(inc_rows, full_rows):
    sides = {}
    for side, rows in (("i", inc_rows), ("f", full_rows)):
        for r in rows:
            sides.setdefault((r[0], r[1]), {"i": [], "f": []})[side].append(tuple(r))
    out = {t: [0, 0, 0, 0, 0] for t in ("events", "persons", "accounts", "devices")}
    for (table, _), v in sides.items():
        if len(v["i"]) > 1 or len(v["f"]) > 1:
            out[table][4] += 1
        elif not v["f"]:
            out[table][0] += 1
        elif not v["i"]:
            out[table][1] += 1
        elif v["i"] == v["f"]:
            out[table][3] += 1
        else:
            out[table][2] += 1
    return out


def test_incremental_vs_full_matches_brute_force(spark, sf0001):
    got = {r["table"]: [r["only_incremental"], r["only_full"], r["changed"], r["same"], r["duplicated"]]
           for r in c.incremental_vs_full_diff(spark, sf0001).collect()}
    inc = c.incremental_models_stream(spark, sf0001).collect()
    full = c.full_refresh_all(spark, sf0001).collect()
    assert got == _classify(inc, full)


def test_streamed_models_keep_records_with_a_repeated_key(spark, tmp_path):
    """Made-up loads: one record names a key twice, and one load holds no record."""
    texts = ['{"event_id": "e1", "created_at": 1704067200000000000, "note": 1, "note": 2}', "no record",
             '{"event_id": "e2", "created_at": 1704067260000000000}']
    rows = [(text, i, "feed", dt.datetime(2024, 1, 1 + i)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/raw_events.parquet")
    fresh = spark.newSession()  # no earlier job has changed its settings
    got = c.incremental_models_stream(fresh, str(tmp_path)).where("table = 'events'").collect()
    assert sorted(r["id"] for r in got) == ["e1", "e2"]


def test_streamed_and_rebuilt_tables_agree_on_a_repeated_key(spark, tmp_path):
    """A made-up load with one record that names a key twice."""
    text = '{"event_id": "e1", "account_id": "a", "device_id": "d", "created_at": 1704067200000000000, "note": 1, "note": 2}'
    spark.createDataFrame([(text, 1, "feed", dt.datetime(2024, 1, 1))], RAW_SCHEMA).write.parquet(f"{tmp_path}/raw_events.parquet")
    got = c.incremental_vs_full_diff(spark.newSession(), str(tmp_path)).collect()
    assert {(r["table"], r["same"], r["only_full"]) for r in got} == {(t, 1, 0) for t in ("events", "persons", "accounts", "devices")}
