"""Patches with column changes, and patches of tables that were edited since."""

import os
from collections import defaultdict

import pytest
from comparing import assert_same_bag, data_dir

from eventloom import catalog as c
from eventloom.operators import patches
from eventloom.operators.reconcile import apply_patch, diff_rows
from eventloom.storage import TableStore

VALUES = c.MAP_VALUES


def by_key(df):
    out = defaultdict(list)
    for row in df.collect():
        out[row["account_id"]].append(row.asDict())
    return out


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_dir(), request.param)


def test_a_stored_schema_patch_needs_no_second_table(spark, tables):
    got = c.apply_schema_patch(spark, tables)
    local, drift = by_key(c.map_version(spark, tables, "local")), by_key(c.read(spark, tables, "map_drift"))
    expected = []
    for key in {*local, *drift}:
        a, b = local.get(key, []), drift.get(key, [])
        rows = b if len(a) <= 1 and len(b) <= 1 else [{**row, "tier": None} for row in a]
        expected += [tuple(row[x] for x in got.columns) for row in rows]
    assert got.columns == ["account_id", "person_id", "created_at", "device_count", "confidence", "tier"]
    assert_same_bag(got.collect(), expected)


def brute_force(table, diff):
    entries, out = {row["account_id"]: row for row in diff if row["op"] != "dup"}, []
    for row in table:
        entry = entries.get(row["account_id"])
        if entry is None:
            out.append({**row, "conflicts": []})
        elif entry["op"] == "->":
            old, new = entry["before"], entry["after"]
            changed = [x for x in VALUES if old[x] != new[x]]
            out.append({**row, **{x: new[x] for x in changed if row[x] == old[x]},
                        "conflicts": [x for x in changed if row[x] not in (old[x], new[x])]})
        else:
            expected = entry["before"] if entry["op"] == "---" else entry["after"]
            conflicts = [x for x in VALUES if row[x] != expected[x]]
            if entry["op"] == "+++" or conflicts:
                out.append({**row, "conflicts": conflicts})
    there = {row["account_id"] for row in table}
    return out + [{"account_id": k, **e["after"].asDict(), "conflicts": []} for k, e in entries.items()
                  if e["op"] == "+++" and k not in there]


def test_edits_since_the_patch_are_kept(spark, tables, tmp_path):
    parent, local, remote = (c.map_version(spark, tables, v) for v in ("parent", "local", "remote"))
    diff = diff_rows(parent, local, "account_id", VALUES)
    got = c.apply_patch_checked(spark, tables)
    expected = brute_force([row.asDict() for row in remote.collect()], diff.collect())
    assert_same_bag(got.collect(), [tuple(row[x] for x in got.columns) for row in expected])
    listed = patches.patch_conflicts(remote, diff, "account_id").collect()
    assert len(listed) == sum(len(row["conflicts"]) for row in expected)

    once = patches.apply_patch_checked(parent, diff, "account_id")
    assert_same_bag(once.drop("conflicts").collect(), apply_patch(parent, diff, "account_id").collect())
    assert once.where("size(conflicts) > 0").isEmpty()
    store = TableStore(spark, str(tmp_path))
    store.write("once", got.drop("conflicts"))
    again = patches.apply_patch_checked(store.read("once", remote.schema), diff, "account_id")
    assert_same_bag(again.collect(), got.collect())
