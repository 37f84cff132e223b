"""Recovering late events, numbering missing ids, and commits of several tables."""

import json
import os

import pytest
from comparing import assert_same_bag, bag, data_dir, duck

from eventloom import catalog as c
from eventloom.plans import recovery
from eventloom.plans.models import EVENT_COLUMNS, MODEL_TABLES, long_form
from eventloom.sources.raw import RAW_SCHEMA
from eventloom.table_group import TableGroup


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_equal_the_reference(spark, folder):
    tables = os.path.join(data_dir(), folder)
    assert_same_bag(c.late_event_recovery(spark, tables).collect(), duck(tables).execute(recovery.LATE_RECOVERY_SQL).fetchall())
    assert_same_bag(c.numbered_fact_refresh(spark, tables).collect(), duck(tables).execute(recovery.NUMBERED_FACT_SQL).fetchall())


def raw_rows(spark, *events):
    """Records made up for the test: id, account, device, second."""
    rows = [(json.dumps({"event_id": e, "account_id": a, "device_id": d, "created_at": t * 10**9}), 1, "feed", None)
            for e, a, d, t in events]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def state(group):
    return bag(long_form({name: group.read(name) for name in MODEL_TABLES}).collect())


def test_numbers_go_on_over_runs_and_crashes(spark, tmp_path, monkeypatch):
    group = recovery.model_group(spark, str(tmp_path))
    first = [("a", None, "d", 1), ("b", None, None, 2), ("b", None, None, 2)]
    assert recovery.refresh_numbered_fact(raw_rows(spark, *first), group)
    assert group.values() == {"next_numbers": [4, 3]}
    more = raw_rows(spark, *first, ("b", None, "d", 9), ("c", "x", None, 8))
    with monkeypatch.context() as broken:  # the fact is written, but not committed
        broken.setattr(TableGroup, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            recovery.refresh_numbered_fact(more, group)
    assert group.read("events").count() == 3
    assert recovery.refresh_numbered_fact(more, group)
    assert sorted((r.event_id, r.cov_account_id, r.con_device_id) for r in group.read("events").collect()) == [
        ("a", "DEAFULT-1", "d"), ("b", "DEAFULT-4", "d"), ("c", "x", "DEAFULT-3")]
    assert not recovery.refresh_numbered_fact(more, group)
    recovery.refresh_numbered_fact(raw_rows(spark, ("d", None, None, 10)), group)
    assert group.values() == {"next_numbers": [6, 5]}


def test_recovery_is_one_commit_and_rewrites_only_what_it_touches(spark, tmp_path, monkeypatch):
    group = recovery.model_group(spark, str(tmp_path))
    events = [(f"e{i}", f"a{i}", f"d{i}", 1000 + i) for i in range(40)]
    recovery.refresh_numbered_fact(raw_rows(spark, *events), group)
    group.commit({name: group.replaced(name, MODEL_TABLES[name][0], rows, rows) for name, rows in (
        (name, build(group.read("events").select(*EVENT_COLUMNS))) for name, build in recovery.DIMENSION_BUILDERS.items())})
    raw = raw_rows(spark, *events, ("late", "a3", "d9", 500), ("late", "a3", "d9", 500), (None, "a1", "d1", 400), ("new", "a", "d", 9000))
    before, accounts, fact = state(group), group.parts("accounts"), group.read("events").inputFiles()
    write = TableGroup._write

    def fails(self, name, *args):
        made = write(self, name, *args)
        return made if name != "accounts" else 1 / 0

    with monkeypatch.context() as broken:
        broken.setattr(TableGroup, "_write", fails)
        with pytest.raises(ZeroDivisionError):
            recovery.recover_late_events(raw, group)
    assert state(group) == before
    assert recovery.recover_late_events(raw, group)
    after = state(group)
    assert sorted(row[:3] for row in (after - before).elements()) == [
        ("events", "late", "a3-d9"), ("events", "late", "a3-d9"), ("persons", "a3-d9", "a3-d9")]
    assert not before - after  # a3 and d9 keep the persons of their later events
    assert set(fact) < set(group.read("events").inputFiles())
    assert sum(group.parts("accounts")[part] != held for part, held in accounts.items()) == 1
    assert not recovery.recover_late_events(raw, group) and state(group) == after
