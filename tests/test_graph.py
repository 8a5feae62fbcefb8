"""Graph jobs on the follow edges against plain-Python models."""

import os
import random

import pyarrow as pa
import pytest

from shoplens.plans import social
from tests import models


def _edges(spark, root):
    return [(r[0], r[1]) for r in social.follow_graph(spark, root).collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_components(spark, root):
    edges = _edges(spark, root)
    got = {r[0]: r[1] for r in social.follow_components(spark, root).collect()}
    assert got == models.components(edges)


def test_reachable_users(spark, root):
    edges = _edges(spark, root)
    edge_set = set(edges)
    src = social.default_source(social._edges(spark, root))
    rows = social.reachable_users(spark, root).collect()
    hops = models.bfs_hops(edges, src)
    assert {r[0]: r[1] for r in rows} == hops
    for v, h, path in rows:
        assert len(path) == h + 1 and path[0] == src and path[-1] == v
        assert all((a, b) in edge_set for a, b in zip(path, path[1:]))


def test_weighted_shortest_paths(spark, root):
    wedges = [(a, b, ((a * 31 + b) % 97 + 1) / 100) for a, b in _edges(spark, root)]
    weight = {}
    for a, b, w in wedges:
        weight[(a, b)] = min(w, weight.get((a, b), w))
    src = social.default_source(social._edges(spark, root))
    exp = models.dijkstra(wedges, src)
    rows = social.weighted_shortest_paths(spark, root).collect()
    assert set(r[0] for r in rows) == set(exp)
    for v, dist, path in rows:
        assert abs(dist - exp[v]) < 1e-9
        assert abs(sum(weight[(a, b)] for a, b in zip(path, path[1:])) - dist) < 1e-9


def test_cycle_and_levels(spark, root):
    edges = _edges(spark, root)
    assert social.follow_has_cycle(spark, root).first()[0] == models.has_cycle(edges)
    acyclic = [(a, b) for a, b in edges if a < b]
    got = {r[0]: r[1] for r in social.topological_levels(spark, root).collect()}
    assert got == models.longest_levels(acyclic)


def test_minimum_spanning_forest(spark, root):
    wedges = [(a, b, ((a * 31 + b) % 97 + 1) / 100) for a, b in _edges(spark, root)]
    total, count = models.mst_weight(wedges)
    rows = social.minimum_spanning_forest(spark, root).collect()
    assert len(rows) == count
    assert abs(sum(r[2] for r in rows) - total) < 1e-9
    assert all(r[0] < r[1] for r in rows)
    # the chosen edges form a forest with the same components
    comp = models.components([(r[0], r[1]) for r in rows])
    full = models.components([(a, b) for a, b, _ in wedges if a != b])
    assert {v: full[v] for v in comp} == comp


def test_common_friends_with_tiny_blocks(spark, root):
    from tests.helpers import assert_same, duck
    assert_same(social.common_friends(spark, root, block=2), duck(root), social.COMMON_FRIENDS_SQL)


def test_pairs_of_fans_are_not_shuffled(spark, tmp_path):
    # made-up fans of one followee, every third of whom follows a second one
    rows = [(u, "follow", t, None, u) for u in range(300) for t in ((1000, 1001) if u % 3 == 0 else (1000,))]
    spark.createDataFrame(rows, "user_id bigint, action string, target_id bigint, content string, ts bigint").write.parquet(str(tmp_path / "social_actions.parquet"))
    found = social.common_friends(spark, str(tmp_path), block=70)
    both = {(a, b): [1000, 1001] if a % 3 == b % 3 == 0 else [1000] for a in range(300) for b in range(a + 1, 300)}
    got = found.collect()
    assert {(r.user_a, r.user_b): r.common for r in got} == both and len(got) == len(both)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("FlatMapGroupsInArrow") < plan.index("RepartitionByExpression") and "Join Inner, (" not in plan


def test_pairs_of_fans_made_a_few_at_a_time(monkeypatch):
    follows = [(u, t) for u in range(12) for t in range(20, 26) if (u * t) % 5]
    monkeypatch.setattr(social, "PAIRS", 7)
    for i, j in ((0, 0), (0, 1)):
        rows = [(i, j, u % 2, u, t) for u, t in follows if u % 2 in (i, j)]
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["i", "j", "own", "fan_id", "followee_id"])
        batches = list(social._pairs_of_fans(iter([batch])))
        got = [tuple(r.values()) for b in batches for r in b.to_pylist()]
        sets = {u: {t for v, t in follows if v == u} for u, _ in follows}
        expected = [(a, b, sorted(sets[a] & sets[b])) for a in sets for b in sets if a < b and {a % 2, b % 2} == {i, j} and sets[a] & sets[b]]
        assert len(batches) > 2 and sorted(got) == sorted(expected)


def test_components_of_a_long_chain(spark):
    from shoplens.operators.graph import connected_components
    vertices = spark.range(3005)
    edges = spark.range(1, 3000).selectExpr("id as src", "id - 1 as dst")
    got = {r[0]: r[1] for r in connected_components(vertices, edges).collect()}
    assert got == {i: 0 if i < 3000 else i for i in range(3005)}


def test_levels_and_cycles_of_long_chains(spark):
    """A chain of 4,000 vertices with a side branch at every third, an entry half way and a far shortcut."""
    from shoplens.operators.graph import has_cycle, topological_levels
    chain = [(i, i + 1) for i in range(4000)]
    edges = chain + [(10_000 + i, i) for i in range(3, 4000, 3)] + [(20_000, 20_001), (20_001, 2000), (5, 3900), (4000, 30_000)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    assert {r.vertex: r.level for r in topological_levels(df).collect()} == models.longest_levels(edges)
    assert not has_cycle(df)
    assert has_cycle(spark.createDataFrame([*edges, (4000, 1500)], "src bigint, dst bigint"))
    assert has_cycle(spark.createDataFrame([(1, 2), (3, 3)], "src bigint, dst bigint"))
    nothing = spark.createDataFrame([], "src bigint, dst bigint")
    assert not has_cycle(nothing) and topological_levels(nothing).count() == 0


def test_levels_of_random_graphs(spark):
    from shoplens.operators.graph import has_cycle, topological_levels
    for seed, size in enumerate((8, 30, 120)):
        made = random.Random(seed)
        edges = [tuple(sorted(made.sample(range(size), 2))) for _ in range(2 * size)]
        df = spark.createDataFrame(edges, "src bigint, dst bigint")
        assert {r.vertex: r.level for r in topological_levels(df).collect()} == models.longest_levels(list(set(edges)))
        back = [*edges, (edges[0][1], edges[0][0])]
        assert has_cycle(spark.createDataFrame(back, "src bigint, dst bigint"))
