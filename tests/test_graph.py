"""Hierarchy walks and identity clusters against plain Python walks and union-find."""

from __future__ import annotations

from orderclean.operators import graph
from orderclean.operators.graph import category_ancestry, identity_clusters
from orderclean.schema import SPECS


def _walk(parents: dict[int, int | None], start: int):
    seen, cur, steps = {start}, start, 0
    while True:
        p = parents[cur]
        if p is None:
            return cur, steps, "ok"
        if p not in parents:
            return None, None, "missing_parent"
        if p in seen:
            return None, None, "cycle"
        seen.add(p)
        cur, steps = p, steps + 1


def test_ancestry_long_chain_cycles_and_missing_parents(spark):
    parents: dict[int, int | None] = {1: None}
    for i in range(2, 41):
        parents[i] = i - 1
    parents.update({50: 51, 51: 52, 52: 50, 53: 52, 60: 60, 70: 999, 71: 70, 80: None})
    rows = [(k, f"c{k}", v) for k, v in parents.items()] + [(5, "c5", 4)]
    df = spark.createDataFrame(rows, SPECS["categories"].schema)
    got = {r["category_id"]: (r["root_category_id"], r["depth"], r["status"]) for r in category_ancestry(df).collect()}
    assert got == {k: _walk(parents, k) for k in parents}


def _clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for cid, email, phone in rows:
        find(cid)
        for key in ((("e", email.casefold()) if email else None), (("p", phone) if phone else None)):
            if key:
                by_key.setdefault(key, []).append(cid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid in {r[0] for r in rows}:
        groups.setdefault(find(cid), set()).add(cid)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_identity_clusters_follow_links_transitively(spark):
    rows = [
        (1, "a@x.test", "111"),
        (2, "A@X.test", None),
        (3, "c@x.test", "111"),
        (4, "d@x.test", "222"),
        (5, "e@x.test", "222"),
        (6, "e@x.test", None),
        (7, "solo@x.test", None),
        (7, "solo@x.test", None),
        (8, "h@x.test", "333"),
        (9, "i@x.test", "333 "),
    ]
    schema = "customer_id bigint, email string, phone_number string"
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(spark.createDataFrame(rows, schema)).collect()}
    assert got == _clusters(rows)


def test_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    order = [i * 73 % 200 for i in range(200)]
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 500), (501, None)], "node long, other long")
    rounds = []
    star = graph._star
    monkeypatch.setattr(graph, "_star", lambda edges, larger: rounds.append(larger) or star(edges, larger))
    labels = {r["node"]: r["label"] for r in graph.connected_components(links).collect()}
    assert labels == dict.fromkeys(range(200), 0) | {500: 500}
    assert len(rounds) < 40
