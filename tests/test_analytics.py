"""Reports without reference SQL, checked against brute force, exact answers or their error bounds."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from palletry.plans import picking
from palletry.sources.tables import load_warehouse
from tests.builders import pick, warehouse


@pytest.fixture(scope="module")
def wh01(spark, data_dir):
    return load_warehouse(spark, os.path.join(data_dir, "sf0.01"))


def _norm(v):
    return None if v is None else v.rstrip().upper()


def test_tote_groups_match_union_find(spark, data_dir):
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "wh_pick.parquet")).to_pylist()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners: dict[str, str] = {}
    for row in table:
        tote, label = _norm(row["container_id"]), _norm(row["ilpn"])
        if tote is None and label is None:
            continue
        node = _norm(row["order_number"])
        parent.setdefault(node, node)
        for k in (("T", tote), ("L", label)):
            if k[1] is None:
                continue
            if k in owners:
                union(node, owners[k])
            else:
                owners[k] = node
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = picking.order_tote_groups(load_warehouse(spark, os.path.join(data_dir, "sf0.001"))).collect()
    assert {r["order_number"]: (r["group_id"], r["group_size"]) for r in got} == expected


def test_tote_groups_are_transitive(spark):
    # made-up chain: O1 and O2 share a tote, O2 and O3 share a label, O4 shares nothing
    wh = warehouse(spark, pick=[
        pick(1, "O1", 1, "I1", container_id="T1", ilpn="L1"),
        pick(2, "O2", 1, "I1", container_id="T1", ilpn="L2"),
        pick(3, "O3", 1, "I1", container_id="T3", ilpn="l2 "),
        pick(4, "O4", 1, "I1", container_id="T4", ilpn=None),
    ])
    got = {r["order_number"]: (r["group_id"], r["group_size"]) for r in picking.order_tote_groups(wh).collect()}
    assert got == {"O1": ("O1", 3), "O2": ("O1", 3), "O3": ("O1", 3), "O4": ("O4", 1)}


def test_components_of_a_long_chain_with_shuffled_ids(spark):
    import random

    from palletry.operators.graph import connected_components

    rng = random.Random(7)
    ids = [f"O{k:04d}" for k in range(120)]
    rng.shuffle(ids)
    # two chains (orders linked through consecutive shared totes), a lone order and a repeated link
    edges = [(ids[k], f"T{k}") for k in range(59)] + [(ids[k + 1], f"T{k}") for k in range(59)]
    edges += [(ids[k], f"U{k}") for k in range(60, 119)] + [(ids[k + 1], f"U{k}") for k in range(60, 119)]
    edges += [("LONE", None), (ids[3], "T3")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for node, key in edges:
        find(node)
        if key is not None:
            by_key[key].append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = {node: min(group) for group in members.values() for node in group}
    got = connected_components(spark.createDataFrame(edges, "node string, key string"))
    assert {r["node"]: r["component"] for r in got.collect()} == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_import_quarantine_keeps_every_orphan_and_error_row(spark, duck, duck_odd, data_dir, folder):
    from palletry.plans import orders

    con = duck_odd if folder == "odd" else duck
    expected = con.execute(
        """
        SELECT upper(rtrim(i.order_number)) order_number,
               concat_ws(', ', CASE WHEN o.order_number IS NULL THEN 'orphan' END,
                         CASE WHEN upper(trim(i.import_status)) = 'E' THEN 'error' END) reason
        FROM wh_import i
        LEFT JOIN (SELECT DISTINCT upper(rtrim(order_number)) order_number FROM wh_order) o
          ON o.order_number = upper(rtrim(i.order_number))
        WHERE o.order_number IS NULL OR upper(trim(i.import_status)) = 'E'
        """
    ).fetchall()
    got = orders.import_quarantine(load_warehouse(spark, os.path.join(data_dir, folder)))
    assert sorted(map(tuple, got.select("order_number", "reason").collect()), key=str) == sorted(expected, key=str)
