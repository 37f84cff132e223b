"""Corrections of loaded events, and erased accounts."""

import json
import os

import pytest
from comparing import assert_same_bag, bag, data_dir, duck

from eventloom import catalog as c
from eventloom.plans import corrections as cn
from eventloom.plans.models import MODEL_TABLES, long_form
from eventloom.plans.recovery import model_group, refresh_numbered_fact, repaired
from eventloom.sources.raw import RAW_SCHEMA
from eventloom.table_group import TableGroup


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_equal_the_reference(spark, folder):
    tables = os.path.join(data_dir(), folder)
    assert_same_bag(c.event_corrections_apply(spark, tables).collect(), duck(tables).execute(cn.CORRECTIONS_SQL).fetchall())
    assert_same_bag(c.erase_accounts(spark, tables).collect(), duck(tables).execute(cn.ERASURE_SQL).fetchall())


def raw_rows(spark, *events, load=1):
    """Records made up for the test: id, account, device, second."""
    rows = [(json.dumps({"event_id": e, "account_id": a, "device_id": d, "created_at": t * 10**9}), load, "feed", None)
            for e, a, d, t in events]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def state(group):
    return bag(long_form({name: group.read(name) for name in MODEL_TABLES}).collect())


def loaded(spark, root, raw, more):
    group = model_group(spark, root, more=more)
    refresh_numbered_fact(raw, group)
    fact = group.read("events")
    group.commit(repaired(group, fact, {"persons": fact.select("person_id"), "accounts": fact.select("cov_account_id"),
                                        "devices": fact.select("con_device_id")}))
    return group


def test_corrections_change_old_events_and_their_identities_once(spark, tmp_path, monkeypatch):
    old = [("a", "x", "d1", 10), ("a", "x", "d1", 10), ("b", None, "d2", 20), ("c", "y", "d3", 30)]
    group = loaded(spark, str(tmp_path), raw_rows(spark, *old), {"corrections": cn.corrections_part()})
    raw = raw_rows(spark, *old).union(raw_rows(spark, ("a", "z", "d1", 5), ("b", None, "d2", 20), ("new", "n", "n", 7), load=2))
    before = state(group)
    with monkeypatch.context() as broken:  # everything is written, but not committed
        broken.setattr(TableGroup, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cn.apply_corrections(raw, group)
    assert state(group) == before
    assert cn.apply_corrections(raw, group)
    rows = {(r["table"], r["id"]): r["person_id"] for r in long_form({n: group.read(n) for n in MODEL_TABLES}).collect()}
    assert rows == {
        ("events", "a"): "z-d1", ("events", "b"): "DEAFULT-1-d2", ("events", "c"): "y-d3",
        ("persons", "z-d1"): "z-d1", ("persons", "DEAFULT-1-d2"): "DEAFULT-1-d2", ("persons", "y-d3"): "y-d3",
        ("accounts", "z"): "z-d1", ("accounts", "DEAFULT-1"): "DEAFULT-1-d2", ("accounts", "y"): "y-d3",
        ("devices", "d1"): "z-d1", ("devices", "d2"): "DEAFULT-1-d2", ("devices", "d3"): "y-d3"}
    assert [(r.event_id, r.old_cov_account_id, r.cov_account_id) for r in group.read("corrections").collect()] == [("a", "x", "z")] * 2
    after = state(group)
    assert not cn.apply_corrections(raw, group) and state(group) == after


def test_erased_accounts_are_gone_from_every_table(spark, tmp_path):
    events = [("a", " Ann\t", "d1", 30), ("b", "bob", "d1", 20), ("c", "bob", "d2", 10), ("d", "ann", "d3", 5)]
    raw = raw_rows(spark, *events).union(spark.createDataFrame([("no record", 1, "feed", None)], RAW_SCHEMA))
    base = str(tmp_path / "raw")
    raw.write.parquet(base)
    group = loaded(spark, str(tmp_path / "tables"), raw, {"raw": cn.raw_part(base)})
    accounts = spark.createDataFrame([("ANN",), (" ",), (None,), ("unknown",)], "account_id string")
    for _ in range(2):
        cn.erase_accounts(group, accounts)
        assert "nn" not in str(group.read("raw").collect()) and group.read("raw").count() == 3
        assert sorted((r["table"], r["id"], r["person_id"]) for r in long_form({n: group.read(n) for n in MODEL_TABLES}).collect()) == [
            ("accounts", "bob", "bob-d1"), ("devices", "d1", "bob-d1"), ("devices", "d2", "bob-d2"), ("events", "b", "bob-d1"),
            ("events", "c", "bob-d2"), ("persons", "bob-d1", "bob-d1"), ("persons", "bob-d2", "bob-d2")]
