"""Graph analytics on edge tables by iterated joins.

Each algorithm runs in rounds of DataFrame joins and aggregations; every round's state is
written to the shared checkpoint folder (the lineage would otherwise grow with the round count) and
the loop runs until a round changes nothing.
Hot vertices (a celebrity with millions of fans) appear only as join or aggregation keys, where
adaptive skew-join splitting and partial aggregation spread them.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import Scratch, checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self-loops and duplicates."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct()


def vertices_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct vertex ids ``id`` at either end of the edges."""
    return edges.select(F.col(src).alias("id")).union(edges.select(F.col(dst).alias("id"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest vertex id of each vertex's undirected component.

    Each round contracts the graph: every vertex joins its neighbour with the smallest random
    priority.  The only loops this can make are two vertices that join each other, of which the
    smaller stays.  Pointers then jump, and the edges are renamed to the vertices that remain.  A
    star ends after one round; random priorities keep pointer chains short whatever the numbering, so
    a long chain shrinks by a constant factor a round, like any other graph.  The vertex mappings of
    the rounds are then composed from the last to the first."""
    spark = edges.sparkSession
    rounds = Scratch(spark, "component-rounds")
    e = rounds.store(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                     .where(F.col("a") != F.col("b")).distinct())
    merged = []
    while not _is_empty(e):
        def priority(c, seed=len(merged)):
            return F.struct(F.xxhash64(F.col(c), F.lit(seed)).alias("p"), F.col(c).alias("id"))
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min(priority("b"))["id"].alias("into")).withColumnRenamed("a", "id")
        for loops in (True, False):
            ahead = step.join(step.select(F.col("id").alias("into"), F.col("into").alias("next")), "into")
            pair = F.when(F.col("next") == F.col("id"), F.least("id", "into")).otherwise(F.col("into"))
            step = ahead.select("id", (pair if loops else F.col("next")).alias("into"))
        step = rounds.store(step)
        e = rounds.store(e.join(step.select(F.col("id").alias("a"), F.col("into").alias("x")), "a")
                         .join(step.select(F.col("id").alias("b"), F.col("into").alias("y")), "b")
                         .where(F.col("x") != F.col("y"))
                         .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        merged.append(step)
    if not merged:
        rounds.remove()
        return vertices.select("id").distinct().withColumn("component", F.col("id"))
    roots = merged.pop()
    for step in reversed(merged):
        roots = step.join(roots.select(F.col("id").alias("into"), F.col("into").alias("root")), "into", "left") \
            .select("id", F.coalesce("root", "into").alias("into"))
    roots = rounds.store(roots)
    smallest = roots.groupBy("into").agg(F.min("id").alias("component"))
    labels = Scratch(spark, "components").store(roots.join(smallest, "into").select("id", "component"))
    rounds.remove()
    return vertices.select("id").distinct().join(labels, "id", "left") \
        .select("id", F.coalesce("component", "id").alias("component"))


def breadth_first(edges: DataFrame, source: int) -> DataFrame:
    """``(vertex, hops, path)`` for every vertex reachable from ``source`` along directed edges
    ``(src, dst)``: the fewest hops and one shortest path (the smallest path array)."""
    spark = edges.sparkSession
    e = _cut(edges.select("src", "dst").distinct())
    frontier = spark.createDataFrame([(int(source), 0, [int(source)])], "vertex bigint, hops int, path array<bigint>")
    visited = frontier
    for hop in count(1):
        cand = (frontier.select(F.col("vertex").alias("src"), F.col("path").alias("p0")).join(e, "src")
                .select(F.col("dst").alias("vertex"), F.concat("p0", F.array("dst")).alias("path")))
        cand = cand.join(visited.select("vertex"), "vertex", "left_anti")
        new = _cut(cand.groupBy("vertex").agg(F.min("path").alias("path"))
                   .select("vertex", F.lit(hop).alias("hops"), "path"))
        if _is_empty(new):
            return visited
        visited = _cut(visited.unionByName(new))
        frontier = new


def shortest_paths(edges: DataFrame, source: int) -> DataFrame:
    """``(vertex, distance, path)`` from ``source`` over directed edges ``(src, dst, weight)`` with
    non-negative weights: Bellman-Ford rounds that relax only the edges leaving vertices improved
    in the previous round."""
    spark = edges.sparkSession
    e = _cut(edges.groupBy("src", "dst").agg(F.min("weight").alias("weight")))
    dist = spark.createDataFrame([(int(source), 0.0, [int(source)])], "vertex bigint, distance double, path array<bigint>")
    frontier = dist
    while True:
        cand = (frontier.select(F.col("vertex").alias("src"), F.col("distance").alias("d0"), F.col("path").alias("p0"))
                .join(e, "src")
                .select(F.col("dst").alias("vertex"), (F.col("d0") + F.col("weight")).alias("distance"),
                        F.concat("p0", F.array("dst")).alias("path")))
        best = cand.groupBy("vertex").agg(F.min(F.struct("distance", "path")).alias("b")) \
            .select("vertex", F.col("b.distance").alias("nd"), F.col("b.path").alias("np"))
        old = dist.select("vertex", F.col("distance").alias("od"))
        improved = (best.join(old, "vertex", "left")
                    .where(F.col("od").isNull() | (F.col("nd") < F.col("od") - F.lit(1e-12)))
                    .select("vertex", F.col("nd").alias("distance"), F.col("np").alias("path")))
        improved = _cut(improved)
        if _is_empty(improved):
            return dist
        dist = _cut(dist.join(improved.select("vertex"), "vertex", "left_anti").unionByName(improved))
        frontier = improved


def has_cycle(edges: DataFrame) -> bool:
    """Whether the directed graph ``(src, dst)`` has a cycle.  Edges both ways between two vertices, the commonest
    cycle, are looked for first."""
    e = edges.select("src", "dst").distinct()
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return not _is_empty(e.join(back, ["src", "dst"], "left_semi")) or _levels(e) is None


def topological_levels(edges: DataFrame) -> DataFrame:
    """``(vertex, level)`` of an acyclic graph ``(src, dst)``: level 0 for vertices without
    incoming edges, else one more than the largest level of a predecessor."""
    levels = _levels(edges)
    if levels is None:
        raise ValueError("topological_levels: the graph has a cycle")
    return levels


def _levels(edges: DataFrame) -> DataFrame | None:
    """``(vertex, level)``, or None if the graph has a cycle.

    An edge says that ``dst`` has at least the level ``least``, and at least that of ``src`` plus ``length``; without a ``src``
    it gives the level only.  Each round looks at where the edges come from.  If nothing leads to ``src``, its level is
    known (since so many ``rounds``) and the edge needs it no longer.  If one edge leads there, both are joined into one longer edge.  So chains halve each
    round, also those that appear once their side branches are gone, and a chain of n vertices takes about log2(n) rounds.
    A round that solves no further vertex, or an edge from a vertex to itself, shows a cycle."""
    rounds = Scratch(edges.sparkSession, "levels")
    e = edges.select("src", "dst", F.lit(1).alias("length"), F.lit(0).alias("least"), F.lit(0).alias("rounds")).distinct()
    e = e.unionByName(vertices_of(edges).selectExpr("null as src", "id as dst", "0 as length", "0 as least", "0 as rounds"))
    while True:
        before = e.groupBy("dst").agg(
            F.count("src").alias("n"), F.max("rounds").alias("rounds"), F.max(F.when(F.col("src").isNull(), F.col("least"))).alias("base"),
            F.min(F.when(F.col("src").isNotNull(), F.struct("src", "length", "least"))).alias("only"))
        own = before.select(F.lit(None).alias("src"), "dst", F.lit(0).alias("length"), F.col("base").alias("least"),
                            F.when(F.col("n") == 0, F.col("rounds") + 1).otherwise(0).alias("rounds"))
        longer = F.greatest("least", F.col("length") + F.greatest("base", F.coalesce("only.least", F.lit(0))))
        moved = e.where("src is not null").drop("rounds").join(before.withColumnRenamed("dst", "src"), "src").select(
            F.when(F.col("n") > 1, F.col("src")).otherwise(F.col("only.src")).alias("src"), "dst",
            F.when(F.col("n") == 1, F.col("length") + F.col("only.length")).when(F.col("n") > 1, F.col("length")).otherwise(0).alias("length"),
            F.when(F.col("n") > 1, F.col("least")).otherwise(longer).alias("least"), F.lit(0).alias("rounds"))
        e = rounds.store(own.unionByName(moved).groupBy("src", "dst").agg(*[F.max(c).alias(c) for c in ("length", "least", "rounds")]))
        left, solved, loops = e.agg(F.count("src"), F.count_if(F.col("rounds") == 1), F.count_if(F.col("src") == F.col("dst"))).first()
        if not left:
            return e.select(F.col("dst").alias("vertex"), F.col("least").alias("level"))
        if loops or not solved:
            return None


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` with ``src < dst``: a minimum spanning forest of the undirected graph.

    Borůvka rounds: every component picks its lightest outgoing edge (ties by endpoints, so the
    choice is consistent and never closes a cycle), the picked edges join the forest, and the
    components they connect merge through ``connected_components``."""
    spark = edges.sparkSession
    und = (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight")
           .where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.min("weight").alias("w")))
    und = _cut(und)
    comp = _cut(vertices_of(und, "a", "b").select("id", F.col("id").alias("comp")))
    forest = spark.createDataFrame([], "src bigint, dst bigint, weight double")
    while True:
        labelled = (und.join(comp.select(F.col("id").alias("a"), F.col("comp").alias("ca")), "a")
                    .join(comp.select(F.col("id").alias("b"), F.col("comp").alias("cb")), "b")
                    .where(F.col("ca") != F.col("cb")))
        labelled = _cut(labelled)
        if _is_empty(labelled):
            return forest
        sides = labelled.select(F.col("ca").alias("c"), "w", "a", "b", "ca", "cb").unionByName(
            labelled.select(F.col("cb").alias("c"), "w", "a", "b", "ca", "cb"))
        best = sides.groupBy("c").agg(F.min(F.struct("w", "a", "b", "ca", "cb")).alias("e")).select("e.*").distinct()
        best = _cut(best)
        forest = _cut(forest.unionByName(best.select(F.col("a").alias("src"), F.col("b").alias("dst"),
                                                     F.col("w").alias("weight"))))
        merged = connected_components(comp.select(F.col("comp").alias("id")).distinct(),
                                      best.select(F.col("ca").alias("src"), F.col("cb").alias("dst")))
        comp = _cut(comp.join(merged.select(F.col("id").alias("comp"), F.col("component")), "comp")
                    .select("id", F.col("component").alias("comp")))
