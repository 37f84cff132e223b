"""Polling growing sessions, and loading damaged history files."""

import datetime as dt
import io
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from comparing import assert_same_bag, data_dir, duck

from eventloom import catalog as c
from eventloom.plans import activity
from eventloom.plans.models import MODEL_TABLES, core_events, long_form
from eventloom.plans.recovery import model_group
from eventloom.plans.refresh import DIMENSION_BUILDERS
from eventloom.sources.history_files import load_report, read_history_files
from eventloom.sources.raw import RawTable
from eventloom.storage import TableStore
from eventloom.streaming.live_models import add_events
from eventloom.streaming.polls import delivered_records, poll_stream
from eventloom.streaming.sources import stream_table

PAGES = "label string, page_number long, row_count int, status int, body string, fetched_at timestamp_ntz"


def polls_made_up(lists):
    """Hourly polls of sessions that grow, with failures and two page sizes.  Returns the rows of
    each poll and what is known of each session without a gap at the end."""
    r, time, polls, seen = random.Random(4), dt.datetime(2024, 2, 2), [], {label: {} for label in lists}
    for poll in range(5):
        rows = []
        for label, records in lists.items():
            size, exists = (4 if poll < 3 else 3), len(records) * (poll + 1) // 5
            for page in range(max(0, len(seen[label]) // size - 1), exists // size + 1):
                shown = records[page * size : min(exists, (page + 1) * size)]
                failed = r.random() < 0.3 or (label == "stuck" and page == 1)
                body = "gone" if failed else json.dumps({"data": json.dumps(shown)})
                time += dt.timedelta(seconds=1)
                rows.append((label, page, size, 502 if failed and r.random() < 0.5 else 200, body, time))
                if not failed:
                    for i, record in enumerate(shown):
                        seen[label].setdefault(page * size + i, record)
        polls.append(rows)
    return polls, {(label, i): held[i] for label, held in seen.items() for i in held if all(k in held for k in range(i))}


def test_models_follow_the_polls_wherever_the_stream_stops(spark, tmp_path, monkeypatch):
    r = random.Random(8)
    lists = {label: [{"event_id": f"{label}{i // 2}", "account_id": r.choice([None, "x", "y", "z"]), "device_id": f"d{r.randrange(4)}",
                      "created_at": r.randrange(50) * 10**9} for i in range(20)] for label in "ab"}
    polls, expected = polls_made_up(lists)
    source, store = str(tmp_path / "pages"), TableStore(spark, str(tmp_path / "state"))
    raw, group = RawTable(spark, None, str(tmp_path / "raw")), model_group(spark, str(tmp_path / "models"))
    write, tried = store.write, []

    def dies_once(name, *args):
        if name == "offsets" and not tried:
            tried.append(name)
            raise OSError("made up for the test")
        return write(name, *args)

    for at, rows in enumerate(polls[i] + polls[i + 1] if i < 4 else polls[i] for i in (0, 2, 4)):
        spark.createDataFrame(rows, PAGES).coalesce(1).write.mode("append").parquet(source)

        def run():
            pages = stream_table(spark, source, spark.read.parquet(source).schema)
            poll_stream(pages, store, raw, str(tmp_path / "checkpoint"), lambda df, version: add_events(group, df, version))

        if at == 1:  # after the models have changed
            monkeypatch.setattr(store, "write", dies_once)
            with pytest.raises(Exception, match="made up for the test"):
                run()
        run()
    records = spark.createDataFrame([(json.dumps(record),) for record in expected.values()], "raw_events string")
    events = core_events(records)
    full = {"events": events} | {name: build(events) for name, build in DIMENSION_BUILDERS.items()}
    assert_same_bag(long_form({name: group.read(name) for name in MODEL_TABLES}).collect(), long_form(full).collect())


def test_each_record_once_though_the_stream_stops_after_every_poll(spark, tmp_path, monkeypatch):
    lists = {label: [{"event_id": f"{label}{i // 2}", "n": i // 2} for i in range(n)] for label, n in
             {"a": 23, "b": 40, "stuck": 30, "empty": 0}.items()}
    polls, expected = polls_made_up(lists)
    source, store = str(tmp_path / "pages"), TableStore(spark, str(tmp_path / "state"))
    raw = RawTable(spark, None, str(tmp_path / "raw"))
    write, tried = store.write, []

    def dies_once(name, *args):
        if name == "offsets" and not tried:
            tried.append(name)
            raise OSError("made up for the test")
        return write(name, *args)

    for at, rows in enumerate(polls):
        spark.createDataFrame(rows, PAGES).coalesce(1).write.mode("append").parquet(source)
        pages = stream_table(spark, source, spark.read.parquet(source).schema)
        if at == 2:  # after the records have landed in the raw table
            monkeypatch.setattr(store, "write", dies_once)
            with pytest.raises(Exception, match="made up for the test"):
                poll_stream(pages, store, raw, str(tmp_path / "checkpoint"))
        poll_stream(pages, store, raw, str(tmp_path / "checkpoint"))
    got = delivered_records(store).collect()
    assert len(got) == len(expected) == raw.read().count()
    assert {(row.label, row.position): json.loads(row.raw_events) for row in got} == expected
    assert sorted(row.raw_events for row in got) == sorted(row.raw_events for row in raw.read().collect())


def history_file(groups, damaged=()):
    """A Parquet file with row groups of so many rows, some overwritten by zeros."""
    out, table = io.BytesIO(), lambda n: pa.table({
        "event_id": pa.array([f"e{i}" for i in range(n)], pa.string()), "account_id": pa.array([None] * n, pa.string()),
        "device_id": pa.array(["d"] * n, pa.string()), "created_at": pa.array(range(100, 100 + n), pa.int64())})
    with pq.ParquetWriter(out, table(0).schema) as writer:
        for n in groups:
            writer.write_table(table(n))
    content = bytearray(out.getvalue())
    meta = pq.ParquetFile(io.BytesIO(content)).metadata
    for g in damaged:
        for k in range(4):
            column = meta.row_group(g).column(k)
            start = column.dictionary_page_offset or column.data_page_offset
            content[start : start + column.total_compressed_size] = bytes(column.total_compressed_size)
    return bytes(content)


def test_damaged_files_lose_only_their_broken_row_groups(spark):
    other = io.BytesIO()
    pq.write_table(pa.table({"x": [1]}), other)
    contents = [history_file([3, 2, 4]), history_file([3, 2, 4], [1]), history_file([5], [0]), history_file([]),
                history_file([3])[:-20], b"", None, b"<error>", other.getvalue()]
    files = spark.createDataFrame(list(enumerate(contents)), "file_id long, content binary").selectExpr("*", "'f' AS file_name")
    report = {r.file_id: tuple(r)[2:] for r in load_report(files, read_history_files(files)).collect()}
    failed = ("load_failed", None, 0, None, None)
    assert report == {0: ("loaded", 9, 9, 100, 103), 1: ("partially_loaded", 9, 7, 100, 103), 2: ("load_failed", 5, 0, None, None),
                      3: ("loaded", 0, 0, None, None), 4: failed, 5: failed, 6: failed, 7: failed, 8: ("load_failed", 1, 0, None, None)}


def test_history_load_and_retention_on_whole_tables(spark):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_dir(), folder)
        rows = c.history_files_load(spark, tables).collect()
        assert len(rows) == spark.read.parquet(f"{tables}/history_files.parquet").count()
        assert all(r.rows_loaded == r.rows_declared for r in rows if r.status == "loaded")
        assert_same_bag(c.account_retention(spark, tables).collect(), duck(tables).execute(activity.ACCOUNT_RETENTION_SQL).fetchall())
        assert c.api_poll_stream(spark, tables).groupBy("label", "position").count().where("count > 1").isEmpty()
