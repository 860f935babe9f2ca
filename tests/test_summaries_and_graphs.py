"""Stored summaries and network graphs against brute force over all rows. Small rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from tidewater.operators import graph
from tidewater.operators.graph import link_importance, linked_groups, round_trip_groups
from tidewater.plans import sqlparts as _q


def reachable(nodes, edges):
    onward = defaultdict(set)
    for a, b in edges:
        onward[a].add(b)
    out = {}
    for node in nodes:
        seen, todo = {node}, [node]
        while todo:
            more = onward[todo.pop()] - seen
            seen |= more
            todo += more
        out[node] = seen
    return out


def groups(nodes, edges):
    ways = reachable(nodes, edges)
    return {a: min(b for b in ways[a] if a in ways[b]) for a in nodes}


def importance(nodes, edges):
    nodes = sorted(nodes)
    at, n = {a: i for i, a in enumerate(nodes)}, len(nodes)
    step = np.zeros((n, n))
    for a, b in {(a, b) for a, b in edges if a != b}:
        step[at[b], at[a]] = 1
    out = step.sum(0)
    step = np.where(out > 0, 0.85 * step / np.maximum(out, 1) + 0.15 / n, 1 / n)
    score = np.linalg.solve(np.eye(n) - step + 1 / n, np.full(n, 1 / n))
    return dict(zip(nodes, score))


@pytest.mark.parametrize("seed", range(3))
def test_graphs_against_brute_force(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:02}" for i in range(40)]
    edges = [(rng.choice(nodes[:30]), rng.choice(nodes[:35])) for _ in range(45)]
    table = spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(edges, "src string, dst string")
    assert dict(round_trip_groups(*table).collect()) == groups(nodes, edges)
    assert dict(link_importance(*table).collect()) == pytest.approx(importance(nodes, edges), rel=0.001)
    both = edges + [(b, a) for a, b in edges]
    ends = {a for e in edges for a in e}
    assert dict(linked_groups(table[1].toDF("a", "b")).collect()) == groups(ends, both)


def test_graphs_without_nodes(spark):
    table = spark.createDataFrame([], "node string"), spark.createDataFrame([], "src string, dst string")
    assert round_trip_groups(*table).count() == link_importance(*table).count() == 0
    assert linked_groups(table[1].toDF("a", "b")).count() == 0


def hub_graph(spark):
    """A made-up hub with ways to and from 30 other nodes."""
    ids = spark.range(1, 31).selectExpr("concat('n', id) a")
    edges = ids.selectExpr("'hub' src", "a dst").union(ids.selectExpr("a", "'hub'")).union(ids.selectExpr("a", "concat('n', 1 + (substr(a, 2) * 7) % 30)"))
    return ids.toDF("node").union(spark.createDataFrame([("hub",)], "node string")), edges


def test_importance_takes_few_steps_where_all_is_near(spark, monkeypatch):
    written, kept = [], graph._kept
    monkeypatch.setattr(graph, "_kept", lambda df, label: written.append(label) or kept(df, label))
    nodes, edges = hub_graph(spark)
    got = dict(graph.link_importance(nodes, edges, within=0.001).collect())
    want = importance([r[0] for r in nodes.collect()], [tuple(r) for r in edges.collect()])
    assert got == pytest.approx(want, rel=0.01) and len(written) < 14


def test_largest_round_trip_needs_no_labels(spark, monkeypatch):
    monkeypatch.setattr(graph, "least_reaching", None)
    assert {r.least for r in graph.round_trip_groups(*hub_graph(spark)).collect()} == {"hub"}
