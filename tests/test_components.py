"""Connected identities against a union-find over the same events."""

import os

import pytest

from comparing import assert_same_bag, data_dir
from eventloom import catalog as c
from eventloom.operators.components import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv, key=str.encode)] = min(ru, rv, key=str.encode)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = []
    for members in groups.values():
        root = min(members, key=str.encode)
        out += [(n, root, len(members)) for n in members]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_components_equal_union_find(spark, scale):
    tables = os.path.join(data_dir(), scale)
    ev = c.events_of(spark, tables, keep=()).collect()
    nodes, edges = set(), set()
    for r in ev:
        a = f"a:{r['account_id']}" if r["account_id"] else None
        d = f"d:{r['device_id']}" if r["device_id"] else None
        nodes.update(x for x in (a, d) if x)
        if a and d:
            edges.add((a, d))
    exp = [("account" if n.startswith("a:") else "device", n[2:], root, size)
           for n, root, size in _union_find(nodes, edges)]
    assert_same_bag(c.identity_components(spark, tables).collect(), exp)


def test_long_chain_converges(spark):
    """A path of 200 nodes given in shuffled order: one component."""
    import random

    ids = [f"n{i:04d}" for i in range(200)]
    pairs = [(ids[i], ids[i + 1]) for i in range(199)]
    random.Random(7).shuffle(pairs)
    edges = spark.createDataFrame(pairs, "u string, v string")
    nodes = spark.createDataFrame([(i,) for i in ids], "node string")
    got = {r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"n0000"}
