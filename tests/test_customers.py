"""Customer history against SQL, identity groups against a union-find, segments by shape."""

from __future__ import annotations

import hashlib

import pytest

from silverline.config import Bronze
from silverline.plans import customers as K
from silverline.plans import customers_sql as Q
from silverline.operators.graph import connected_components, text_components
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_history_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(K.customer_history_scd2(spark, folder), Q.CUSTOMER_HISTORY_SCD2_SQL, folder)


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_a_long_chain_and_a_star(spark):
    # A 40-node chain, a star of 30 leaves and an isolated node.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    star = [("s000", f"s{i:03d}") for i in range(1, 31)]
    nodes = sorted({x for e in chain + star for x in e} | {"z"})
    n_df = spark.createDataFrame([(n,) for n in nodes], "node STRING")
    e_df = spark.createDataFrame(chain + star, "u STRING, v STRING")
    got = {r["node"]: r["component"] for r in connected_components(n_df, e_df).collect()}
    want = _components(nodes, chain + star)
    assert got == {n: c for n, (c, _) in want.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_identity_graph_matches_union_find(spark, scale):
    folder = data_dir(scale)
    nodes, edges = K.identity_links(Bronze(spark, folder))
    want = _components([r[0] for r in nodes.collect()], [(r[0], r[1]) for r in edges.collect()])
    got = {r["identifier"]: (r["entity"], r["size"]) for r in K.customer_identity_graph(spark, folder).collect()}
    assert got == want
    raw = Bronze(spark, folder).store_customer_feed.where("email is not null").first()["email"]
    assert not any(raw in k for k in got)
    box = raw.strip().lower()
    assert "e:" + hashlib.sha256(box.encode()).hexdigest() in got


def test_segments_cover_every_customer(spark):
    folder = data_dir("sf0.01")
    seg = K.customer_segments_kmeans(spark, folder)
    feats = K.customer_features(Bronze(spark, folder))
    assert seg.count() == feats.count()
    assert seg.select("segment").distinct().count() <= 4


def test_components_of_texts_are_named_by_their_least_text(spark):
    """A long chain, a pair and a single node; the rounds see numbers only."""
    chain = [f"n{(i * 37) % 50:02}" for i in range(50)]
    nodes = [(n,) for n in [*chain, "x", "y", "z"]]
    edges = [*zip(chain, chain[1:]), ("y", "x")]
    found = text_components(spark.createDataFrame(nodes, "node STRING"), spark.createDataFrame(edges, "u STRING, v STRING"))
    assert {r.node: r.component for r in found.collect()} == {**{n: "n00" for n in chain}, "x": "x", "y": "x", "z": "z"}
