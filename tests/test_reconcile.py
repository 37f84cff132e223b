"""Snapshot diffs, patches and merges against brute-force Python versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_bag, data_dir
from eventloom import catalog as c
from eventloom.operators import reconcile as rc

VALUES = ["person_id", "created_at", "device_count", "confidence", "note"]


def _versions(spark, tables):
    rows = c.read(spark, tables, "map_versions").collect()
    out = {"parent": [], "local": [], "remote": []}
    for r in rows:
        out[r["version"]].append(r.asDict())
    return out


def _by_key(rows, key="account_id", norm=None):
    d = {}
    for r in rows:
        k = norm(r[key]) if norm else r[key]
        d.setdefault(k, []).append(r)
    return d


def _vals(r):
    return tuple(r[c] for c in VALUES)


def _brute_diff(a, b):
    da, db = _by_key(a), _by_key(b)
    out = []
    for k in set(da) | set(db):
        ra, rb = da.get(k, []), db.get(k, [])
        vals = _vals
        if len(ra) > 1 or len(rb) > 1:
            out.append((k, "dup", None, None))
        elif not ra:
            out.append((k, "+++", None, vals(rb[0])))
        elif not rb:
            out.append((k, "---", vals(ra[0]), None))
        elif vals(ra[0]) != vals(rb[0]):
            out.append((k, "->", vals(ra[0]), vals(rb[0])))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_dir(), request.param)


def test_diff_rows(spark, tables):
    v = _versions(spark, tables)
    got = [(r[0], r[1], tuple(r[2]) if r[2] else None, tuple(r[3]) if r[3] else None)
           for r in c.diff_rows(spark, tables).collect()]
    assert_same_bag(got, _brute_diff(v["parent"], v["local"]))


def _parse_text(col, text):
    if text is None:
        return None
    if col == "created_at":
        return dt.datetime.fromisoformat(text)
    if col == "device_count":
        return int(text)
    if col == "confidence":
        return float(text)
    return text


def test_diff_cells(spark, tables):
    v = _versions(spark, tables)
    exp = []
    for k, op, before, after in _brute_diff(v["parent"], v["local"]):
        if op == "->":
            for col, x, y in zip(VALUES, before, after):
                if x != y:
                    exp.append((k, col, x, y))
    got = [(r[0], r[1], _parse_text(r[1], r[2]), _parse_text(r[1], r[3])) for r in c.diff_cells(spark, tables).collect()]
    assert_same_bag(got, exp)


def _norm_text(s):
    return s.strip().lower() if isinstance(s, str) else s


def test_diff_tolerant(spark, tables):
    v = _versions(spark, tables)
    da = _by_key(v["parent"], norm=_norm_text)
    db = _by_key(v["local"], norm=_norm_text)
    exp = []
    for k in set(da) | set(db):
        ra, rb = da.get(k, []), db.get(k, [])
        if len(ra) > 1 or len(rb) > 1:
            exp.append((k, "dup", ()))
        elif not ra:
            exp.append((k, "+++", ()))
        elif not rb:
            exp.append((k, "---", ()))
        else:
            changed = []
            for col in VALUES:
                x, y = ra[0][col], rb[0][col]
                if col == "confidence" and x is not None and y is not None:
                    same = abs(x - y) < 1e-6
                else:
                    same = _norm_text(x) == _norm_text(y)
                if not same:
                    changed.append(col)
            if changed:
                exp.append((k, "->", tuple(changed)))
    got = [(r[0], r[1], tuple(r[2])) for r in c.diff_tolerant(spark, tables).collect()]
    assert_same_bag(got, exp)


def test_diff_summary(spark, tables):
    v = _versions(spark, tables)
    d = _brute_diff(v["parent"], v["local"])
    ops = [op for _, op, _, _ in d]
    updated_cols = {col for _, op, b, a in d if op == "->" for col, x, y in zip(VALUES, b, a) if x != y}
    keys_a, keys_b = _by_key(v["parent"]), _by_key(v["local"])
    same = sum(1 for k in set(keys_a) & set(keys_b) if len(keys_a[k]) == 1 and len(keys_b[k]) == 1) - ops.count("->")
    r = c.diff_summary(spark, tables).collect()[0].asDict()
    assert r == {
        "rows_before": len(v["parent"]), "rows_after": len(v["local"]), "dup_keys": ops.count("dup"),
        "rows_inserted": ops.count("+++"), "rows_deleted": ops.count("---"), "rows_updated": ops.count("->"),
        "rows_same": same, "cols_before": 6, "cols_after": 6, "cols_inserted": 0, "cols_deleted": 0,
        "cols_updated": len(updated_cols),
        "different": bool(ops.count("+++") + ops.count("---") + ops.count("->") + ops.count("dup")),
    }


def test_patch_reproduces_local(spark, tables):
    """Every key once in local and at most once in parent, or once in
    parent and not in local, ends exactly as in local."""
    v = _versions(spark, tables)
    patched = _by_key([r.asDict() for r in c.apply_patch(spark, tables).collect()])
    pa, lo = _by_key(v["parent"]), _by_key(v["local"])
    cols = ["account_id"] + VALUES
    for k in set(pa) | set(lo):
        if len(lo.get(k, [])) == 1 and len(pa.get(k, [])) <= 1:
            assert [tuple(r[x] for x in cols) for r in patched.get(k, [])] == [tuple(lo[k][0][x] for x in cols)]
        elif len(pa.get(k, [])) == 1 and k not in lo:
            assert k not in patched


def _brute_merge(p, lo, re_):
    dp, dl, dr = _by_key(p), _by_key(lo), _by_key(re_)
    out, conflicts = [], []
    for k in set(dp) | set(dl) | set(dr):
        if any(len(d.get(k, [])) > 1 for d in (dp, dl, dr)):
            continue
        if k in dp and (k not in dl or k not in dr):
            continue
        pr = dp[k][0] if k in dp else {c: None for c in VALUES}
        lr = dl[k][0] if k in dl else {c: None for c in VALUES}
        rr = dr[k][0] if k in dr else {c: None for c in VALUES}
        vals, conf = [], []
        for col in VALUES:
            x, y, z = pr[col], lr[col], rr[col]
            if y == z:
                vals.append(y)
            elif y == x:
                vals.append(z)
            elif z == x:
                vals.append(y)
            else:
                vals.append(y)
                conf.append(col)
                conflicts.append((k, col, x, y, z))
        out.append((k, *vals, tuple(conf)))
    return out, conflicts


def test_merge_three_way_and_conflicts(spark, tables):
    v = _versions(spark, tables)
    merged, conflicts = _brute_merge(v["parent"], v["local"], v["remote"])
    got = [tuple(r[:6]) + (tuple(r[6]),) for r in c.merge_three_way(spark, tables).collect()]
    assert_same_bag(got, merged)
    got_c = [(r[0], r[1], _parse_text(r[1], r[2]), _parse_text(r[1], r[3]), _parse_text(r[1], r[4]))
             for r in c.merge_conflicts(spark, tables).collect()]
    assert_same_bag(got_c, conflicts)


def test_merge_rules_on_small_rows(spark):
    """The six merge cases: one side changed, both the same, a conflict, a
    delete against an edit, and an insert (made-up rows)."""
    schema = "k string, v string"
    parent = spark.createDataFrame([("1", "x"), ("2", "x"), ("3", "x"), ("4", "x"), ("5", "x")], schema)
    local = spark.createDataFrame([("1", "x"), ("2", "y"), ("3", "y"), ("4", "y")], schema)
    remote = spark.createDataFrame([("1", "y"), ("2", "x"), ("3", "y"), ("4", "z"), ("5", "y"), ("6", "y")], schema)
    got = {r["k"]: (r["v"], list(r["conflicts"])) for r in rc.merge_three_way(parent, local, remote, "k").collect()}
    assert got == {"1": ("y", []), "2": ("y", []), "3": ("y", []), "4": ("y", ["v"]), "6": ("y", [])}


def test_schema_drift_reports_columns(spark, tables):
    a = c.map_version(spark, tables, "local")
    b = c.read(spark, tables, "map_drift")
    assert rc.schema_changes(a, b) == [("note", "dropped"), ("tier", "added")]
    rows = c.diff_schema_drift(spark, tables).collect()
    la = _by_key([r.asDict() for r in a.collect()])
    lb = _by_key([r.asDict() for r in b.collect()])
    common = ["person_id", "created_at", "device_count", "confidence"]
    exp = []
    for k in set(la) | set(lb):
        ra, rb = la.get(k, []), lb.get(k, [])
        if len(ra) > 1 or len(rb) > 1:
            exp.append((k, "dup", ()))
        elif not ra:
            exp.append((k, "+++", ()))
        elif not rb:
            exp.append((k, "---", ()))
        else:
            ch = [col for col in common if ra[0][col] != rb[0][col]]
            if rb[0]["tier"] is not None:
                ch.append("tier")
            if ch:
                exp.append((k, "->", tuple(ch)))
    assert_same_bag([(r[0], r[1], tuple(r[2])) for r in rows], exp)


def test_upsert_keeps_null_keys_and_repeats(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    batch = spark.createDataFrame([("a", 10), ("a", 11), (None, 12), (" b", 13)], "k string, v int")
    from eventloom.operators.upsert import upsert_delete_insert

    got = upsert_delete_insert(target, batch, "k").collect()
    assert_same_bag(got, [("b", 2), (None, 3), ("a", 10), ("a", 11), (None, 12), (" b", 13)])


def test_keyless_matching(spark):
    """Rows that differ only in their sixth column, one edited cell, a repeated
    row and a row without a partner."""
    from eventloom.operators.keyless import match_rows_keyless

    columns = "a string, b string, c string, d string, e int, f string"
    same = ("x", "x", "x", "x", 1)
    left = [(*same, "one"), (*same, "two"), ("p", "q", "r", "s", 2, "t"), ("r", "r", "r", "r", 3, "r"),
            ("r", "r", "r", "r", 3, "r"), ("only", "here", None, None, None, None)]
    right = [(*same, "two"), (*same, "one"), ("p", "q", "changed", "s", 2, "t"), ("r", "r", "r", "r", 3, "r")]
    found = match_rows_keyless(spark.createDataFrame(left, columns), spark.createDataFrame(right, columns)).collect()
    assert {(tuple(r["a_row"]), tuple(r["b_row"])) for r in found} == {
        (left[0], right[1]), (left[1], right[0]), (left[2], right[2])}
    assert len(found) == 3


def test_keyless_matching_of_snapshots_agrees_with_their_key(spark, sf001):
    found = c.match_rows_keyless(spark, sf001)
    assert found.count() > 0.8 * c.map_version(spark, sf001, "parent").count()
    wrong = found.where("lower(trim(a_row.account_id)) <> lower(trim(b_row.account_id))").count()
    assert wrong <= 0.01 * found.count()


def test_compare_by_group_counts_keys_without_sorting_rows(spark):
    schema = "table string, id string, x string, y long"
    a = spark.createDataFrame([("t", "same", "x", 1), ("t", "null", None, None), ("t", "changed", "x", None), ("t", "gone", "x", 1),
                               ("t", "twice", "x", 1), ("t", "twice", "x", 1), ("t", None, "x", 1), ("u", "same", "x", 1)], schema)
    b = spark.createDataFrame([("t", "same", "x", 1), ("t", "null", None, None), ("t", "changed", "x", 1), ("t", "new", "x", 1),
                               ("t", "twice", "x", 1), ("t", None, "x", 1), ("u", "twice", "x", 1), ("u", "twice", "y", 1)], schema)
    got = rc.compare_by_group(a, b, "table", "id", groups=["t", "u", "v"])
    assert sorted(map(tuple, got.collect())) == [("t", 1, 1, 1, 3, 1), ("u", 1, 0, 0, 0, 1), ("v", 0, 0, 0, 0, 0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan
