"""Identity clusters equal a union-find over the same rows; attribution through them
equals the plain SQL with the clusters as a lookup table."""

from __future__ import annotations

import pandas as pd


def _union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e, p in rows:
        vs = [v for v in (("email", e), ("phone", p)) if v[1] not in (None, "")]
        for v in vs:
            find(v)
        if len(vs) == 2:
            a, b = find(vs[0]), find(vs[1])
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in list(parent)}


def _comps(con):
    rows = con.execute(
        "SELECT e_mail, telephone1 FROM quote_options UNION ALL SELECT email, phone FROM web_appointments"
    ).fetchall()
    return _union_find(rows)


def _graph_union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_components_on_built_graphs(spark):
    from touchline.operators.components import connected_components

    # A long chain numbered against its order, a star whose hub is its largest
    # vertex, a star joined to a cycle, isolated vertices, a self-loop and
    # repeated edges in both directions.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(0, 60, 2)] + [
        (f"c{i + 1:03d}", f"c{i + 2:03d}") for i in range(0, 59, 2)
    ]
    star = [("s9", f"s{i}") for i in range(9)]
    cycle = [(f"y{i}", f"y{(i + 1) % 7}") for i in range(7)] + [("y3", "s4")]
    odd = [("i1", "i1"), ("c010", "c009"), ("c009", "c010"), ("s9", "s0")]
    edges = chain + star + cycle + odd
    vertices = sorted({v for e in edges for v in e} | {"i0", "i2"})
    v_df = spark.createDataFrame([(v,) for v in vertices], "id string")
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {tuple(r) for r in connected_components(v_df, e_df).collect()}
    want = set(_graph_union_find(vertices, edges).items())
    assert got == want
