"""Micro-blog jobs over ``social_actions (user_id, action, target_id, content, ts)`` where action is
``post``, ``follow`` or ``unfollow`` and ``ts`` is in epoch milliseconds: the current follow
graph, inboxes and timelines, word statistics, a versioned cell store built from the actions, and
graph analytics on the follow edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import jvm_split, zero_padded
from shoplens.operators import cells as cellops
from shoplens.operators import graph
from shoplens.operators.ranking import top_k, top_n_per_group
from shoplens.operators.sequences import number_rows
from shoplens.session import ship_package, work_path
from shoplens.sources.tables import read_table

#: Pairs of fans that are made at once.
PAIRS = 1 << 20


def social(spark, root) -> DataFrame:
    """The raw micro-blog actions."""
    return read_table(spark, root, "social_actions")


def posts(spark, root) -> DataFrame:
    """Micro-blog actions that are posts."""
    return social(spark, root).where(F.col("action") == "post")


def follow_graph(spark: SparkSession, root: str) -> DataFrame:
    """Current ``(fan_id, followee_id)`` pairs: per pair the latest follow or unfollow decides
    (an unfollow wins a tie).  Actions without a target name no relation and are ignored."""
    d = social(spark, root).where(F.col("action").isin("follow", "unfollow") & F.col("target_id").isNotNull())
    decided = d.groupBy("user_id", "target_id").agg(
        F.max(F.struct("ts", (F.col("action") == "unfollow").alias("unf"))).alias("last"))
    return decided.where(~F.col("last.unf")).select(F.col("user_id").alias("fan_id"),
                                                    F.col("target_id").alias("followee_id"))


def _edges(spark, root) -> DataFrame:
    return follow_graph(spark, root).select(F.col("fan_id").alias("src"), F.col("followee_id").alias("dst"))


def follow_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Per vertex of the follow graph: followees (ascending), out-degree and in-degree."""
    e = _edges(spark, root)
    out = e.groupBy(F.col("src").alias("vertex")).agg(F.sort_array(F.collect_list("dst")).alias("out_neighbours"))
    inn = e.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("in_degree"))
    v = graph.vertices_of(e).withColumnRenamed("id", "vertex")
    return (v.join(out, "vertex", "left").join(inn, "vertex", "left")
            .select("vertex", F.coalesce("out_neighbours", F.array().cast("array<bigint>")).alias("out_neighbours"),
                    F.size(F.coalesce("out_neighbours", F.array().cast("array<bigint>"))).cast("long").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree")))


def follow_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the follow graph ignoring direction: ``(vertex, component)`` with
    the smallest vertex id of the component."""
    e = _edges(spark, root)
    comps = graph.connected_components(graph.vertices_of(e), e)
    return comps.select(F.col("id").alias("vertex"), "component")


def default_source(edges: DataFrame) -> int:
    """The vertex with most out-edges, ties by the smaller id (one scalar to the driver)."""
    row = (edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("src")).select("src").first())
    return None if row is None else int(row[0])


def reachable_users(spark: SparkSession, root: str, source: int | None = None) -> DataFrame:
    """Users reachable from ``source`` along follow edges with the fewest hops and one shortest path."""
    e = _edges(spark, root)
    source = default_source(e) if source is None else source
    if source is None:
        return spark.createDataFrame([], "vertex bigint, hops int, path array<bigint>")
    return graph.breadth_first(e, source)


def edge_weight(src, dst):
    """Weight of a follow edge: ``(((fan * 31 + followee) mod 97) + 1) / 100``."""
    return (F.pmod(src * 31 + dst, F.lit(97)) + 1) / F.lit(100.0)


def weighted_edges(spark, root) -> DataFrame:
    """Current follow edges ``(src, dst, weight)`` with the follow-link weight."""
    e = _edges(spark, root)
    return e.withColumn("weight", edge_weight(F.col("src"), F.col("dst")))


def weighted_shortest_paths(spark: SparkSession, root: str, source: int | None = None) -> DataFrame:
    """Least total weight and one such path from ``source`` to every reachable user."""
    e = weighted_edges(spark, root)
    source = default_source(e) if source is None else source
    if source is None:
        return spark.createDataFrame([], "vertex bigint, distance double, path array<bigint>")
    return graph.shortest_paths(e, source)


def follow_has_cycle(spark: SparkSession, root: str) -> DataFrame:
    """One row: whether the directed follow graph has a cycle."""
    return spark.createDataFrame([(graph.has_cycle(_edges(spark, root)),)], "has_cycle boolean")


def topological_levels(spark: SparkSession, root: str) -> DataFrame:
    """Dependency levels of the acyclic part of the follow graph (edges from the smaller id to the
    larger)."""
    e = _edges(spark, root).where(F.col("src") < F.col("dst"))
    return graph.topological_levels(e).select("vertex", F.col("level").cast("int").alias("level"))


def minimum_spanning_forest(spark: SparkSession, root: str) -> DataFrame:
    """The lightest undirected link set connecting every component of the follow graph."""
    return graph.minimum_spanning_forest(weighted_edges(spark, root))


def _pairs_of_fans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs between the fans of block ``i`` and those of block ``j`` that share followees.  A few fans at a time are
    paired, so that memory holds the follows of two blocks and no more than about PAIRS pairs."""
    rows = pa.Table.from_batches(batches)
    i, j, own, fan, followee = (rows[c].to_numpy() for c in ("i", "j", "own", "fan_id", "followee_id"))
    left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
    left, right = left[np.lexsort((followee[left], fan[left]))], right[np.lexsort((fan[right], followee[right]))]
    first = np.searchsorted(followee[right], followee[left])
    counts = np.searchsorted(followee[right], followee[left], "right") - first
    others, code = np.unique(fan[right], return_inverse=True)
    ends = np.append(np.flatnonzero(np.diff(fan[left])) + 1, len(left))
    done = np.concatenate([[0], np.cumsum(counts)])
    start = 0
    while start < len(left):
        end = ends[max(np.searchsorted(done[ends], done[start] + PAIRS, "right") - 1, np.searchsorted(ends, start, "right"))]
        n = counts[start:end]
        a = np.repeat(np.arange(start, end), n)
        b = np.arange(len(a)) + np.repeat(first[start:end] - done[start:end] + done[start], n)
        if i[0] == j[0]:
            once = fan[left[a]] < fan[right[b]]
            a, b = a[once], b[once]
        pair = np.searchsorted(ends, a, "right") * len(others) + code[b]
        order = np.argsort(pair, kind="stable")
        heads = np.flatnonzero(np.diff(pair[order], prepend=-1))
        one, other = fan[left[a[order[heads]]]], others[code[b[order[heads]]]]
        common = pa.ListArray.from_arrays(pa.array(np.append(heads, len(order)), pa.int32()), pa.array(followee[left[a[order]]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other)), common], ["user_a", "user_b", "common"])
        start = end


def common_friends(spark: SparkSession, root: str, block: int = 4000) -> DataFrame:
    """For every pair ``a < b`` sharing followees: the shared followees, ascending.

    The fans are dealt into blocks of about ``block`` fans by a hash, and the follows of every two blocks meet in one
    group, which makes all pairs between them.  So follows are shuffled, once for each block, and pairs never are,
    however many fans a followee has."""
    ship_package(spark)
    g = follow_graph(spark, root)
    blocks = g.agg(F.greatest(F.lit(1), F.ceil(F.countDistinct("fan_id") / F.lit(block))).cast("int")).scalar()
    dealt = g.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("fan_id"), F.col("blocks")).cast("int")) \
        .select("fan_id", "followee_id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = dealt.select(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "fan_id", "followee_id")
    # a fixed number of partitions: few follows can make many pairs
    count = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return met.repartition(count, "i", "j").groupBy("i", "j").applyInArrow(_pairs_of_fans, "user_a bigint, user_b bigint, common array<bigint>")


def kept_posts(spark: SparkSession, root: str, per_author: int = 2) -> DataFrame:
    """Each author's ``per_author`` newest distinct posts (ties by content), rank 1 newest."""
    p = posts(spark, root).select(F.col("user_id").alias("author_id"), "ts", "content").distinct()
    ranked = top_n_per_group(p, ["author_id"], [F.desc("ts"), F.asc("content")], per_author)
    return ranked.select("author_id", F.col("rank").cast("int").alias("rank"), "ts", "content")


def home_feed(spark: SparkSession, root: str, per_author: int = 2) -> DataFrame:
    """Inboxes: for every current follow, the followee's kept posts.  The per-author cut happens
    before the join, so a celebrity contributes two rows per fan."""
    g = follow_graph(spark, root)
    k = kept_posts(spark, root, per_author)
    return (g.join(k, g["followee_id"] == k["author_id"])
            .select("fan_id", "author_id", "rank", "ts", "content"))


def author_timeline(spark: SparkSession, root: str, authors: list | None = None) -> DataFrame:
    """All distinct posts of the given authors (all authors when ``authors`` is None), newest first,
    numbered per author (ties by content)."""
    p = posts(spark, root)
    if authors is not None:
        p = p.where(F.col("user_id").isin([int(a) for a in authors]))
    p = p.select(F.col("user_id").alias("author_id"), "ts", "content").distinct()
    # numbered per author in (hour bucket) partitions plus bucket offsets, so a prolific author is
    # not numbered in one task; the bucket runs backwards with the newest-first order
    numbered = number_rows(p, ["author_id"], [F.desc("ts"), F.asc("content")],
                           -F.floor(F.col("ts") / F.lit(3_600_000)), "seq")
    return numbered.select("author_id", F.col("seq").cast("int").alias("seq"), "ts", "content")


def words(spark, root) -> DataFrame:
    """One row per word occurrence: content split at single spaces, empty pieces dropped."""
    p = posts(spark, root)
    return p.select("user_id", F.explode(F.split(F.col("content"), " ", -1)).alias("word")).where(F.col("word") != "")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive word counts over all posts."""
    return words(spark, root).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def top_post_words(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    ranked = top_k(word_count(spark, root), [F.desc("word_count"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "word_count")


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Per word: the authors using it with their occurrence counts, most frequent first."""
    per = words(spark, root).groupBy("word", F.col("user_id").alias("author_id")).agg(
        F.count(F.lit(1)).alias("occurrences"))
    lists = per.groupBy("word").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("occurrences")).alias("neg"), "author_id", "occurrences"))).alias("l"))
    return lists.select("word", F.transform("l", lambda x: F.struct(x["author_id"].alias("author_id"),
                                                                     x["occurrences"].alias("occurrences")))
                        .alias("postings"))


def split_to_rows(spark: SparkSession, root: str, sep: str = " ") -> DataFrame:
    """One row per token of every post (JVM split semantics: trailing empty tokens dropped) with its
    position and length in code points."""
    p = posts(spark, root)
    return (p.select("user_id", "ts", F.posexplode(jvm_split(F.col("content"), sep)).alias("pos", "token"))
            .select("user_id", "ts", F.col("pos").cast("int").alias("pos"), "token",
                    F.length("token").cast("int").alias("token_length")))


def cell_mutations(spark, root) -> DataFrame:
    """Versioned-store mutations from the actions: a post puts ``posts:content``; a follow puts
    ``attends:<target>``; an unfollow deletes that column."""
    d = social(spark, root)
    target = F.col("target_id").cast("string")
    return d.select(
        F.col("user_id").cast("string").alias("row_key"),
        F.when(F.col("action") == "post", "posts").otherwise("attends").alias("family"),
        F.when(F.col("action") == "post", "content").otherwise(target).alias("qualifier"),
        "ts",
        F.when(F.col("action") == "post", F.col("content")).when(F.col("action") == "follow", target).alias("value"),
        F.when(F.col("action") == "unfollow", "delete_column").otherwise("put").alias("op"),
    ).where(F.col("action").isin("post", "follow", "unfollow"))


def latest_cell_versions(spark: SparkSession, root: str, versions: int = 2) -> DataFrame:
    """The newest ``versions`` visible versions of every cell of the store."""
    return cellops.latest_versions(cell_mutations(spark, root), versions)


def scan_cells(spark: SparkSession, root: str, start: str | None = None, stop: str | None = None,
               family: str | None = None) -> DataFrame:
    """Current cells (version 1) in a row-key range and optional family."""
    cur = latest_cell_versions(spark, root, 1).select("row_key", "family", "qualifier", "ts", "value")
    return cellops.scan_cells(cur, start, stop, family)


def copy_post_cells(spark: SparkSession, root: str, family: str = "posts", qualifier: str = "content",
                    target_family: str = "copied", out: str | None = None) -> DataFrame:
    """Copy the current ``family:qualifier`` cells into a target table under ``target_family``;
    returns the written cells read back."""
    cur = cellops.scan_cells(latest_cell_versions(spark, root, 1), family=family, qualifiers=[qualifier])
    copied = cur.select("row_key", F.lit(target_family).alias("family"), "qualifier", "value")
    out = out or work_path(spark, "copied-cells")
    copied.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def range_bucket_keys(spark: SparkSession, root: str, splits: list | None = None, buckets: int = 10) -> DataFrame:
    """Bucket-prefixed row keys ``NN-u<id of 14 digits or more>`` for every user, the bucket being the number of
    split points not above the id.  Without ``splits`` the split points are ``buckets - 1``
    approximate quantiles of the ids, so buckets hold similar numbers of users."""
    users = social(spark, root).select("user_id").distinct()
    if splits is None:
        probs = [i / buckets for i in range(1, buckets)]
        splits = sorted(set(int(x) for x in users.approxQuantile("user_id", probs, 0.001)))
    bucket = F.lit(0)
    for s in splits:
        bucket = bucket + F.when(F.col("user_id") >= F.lit(int(s)), 1).otherwise(0)
    return users.select("user_id", bucket.cast("int").alias("bucket"),
                        F.concat(zero_padded(bucket, 2), F.lit("-u"),
                                 zero_padded(F.col("user_id"), 14)).alias("row_key"))


def write_range_buckets(spark: SparkSession, root: str, out: str, splits: list | None = None) -> None:
    """Lay the keyed users out by range: one folder per bucket, rows sorted by key within it."""
    keys = range_bucket_keys(spark, root, splits)
    keys.repartition("bucket").sortWithinPartitions("row_key").write.mode("overwrite").partitionBy("bucket").parquet(out)


# --- expected-result SQL (DuckDB) for the tests --------------------------------------------------------------

_FOLLOWS = """
with d as (select user_id, target_id,
                  arg_max(action, (ts, case when action = 'unfollow' then 1 else 0 end)) as a
           from social_actions where action in ('follow', 'unfollow') and target_id is not null group by all),
g as (select user_id as fan_id, target_id as followee_id from d where a = 'follow')
"""

FOLLOW_GRAPH_SQL = _FOLLOWS + "select * from g"

FOLLOW_ADJACENCY_SQL = _FOLLOWS + """,
v as (select fan_id as vertex from g union select followee_id from g)
select v.vertex,
       coalesce((select list_sort(list(followee_id)) from g where g.fan_id = v.vertex), []) as out_neighbours,
       (select count(*) from g where g.fan_id = v.vertex) as out_degree,
       (select count(*) from g where g.followee_id = v.vertex) as in_degree
from v
"""

COMMON_FRIENDS_SQL = _FOLLOWS + """
select a.fan_id as user_a, b.fan_id as user_b, list_sort(list(distinct a.followee_id)) as common
from g a join g b on a.followee_id = b.followee_id and a.fan_id < b.fan_id group by all
"""

_KEPT_POSTS = """
k as (select user_id as author_id, ts, content,
             row_number() over (partition by user_id order by ts desc, content) as rank
      from (select distinct user_id, ts, content from social_actions where action = 'post'))
"""

HOME_FEED_SQL = _FOLLOWS + "," + _KEPT_POSTS + """
select g.fan_id, k.author_id, k.rank::int as rank, k.ts, k.content from g join k on g.followee_id = k.author_id
where k.rank <= 2
"""

AUTHOR_TIMELINE_SQL = "with " + _KEPT_POSTS + "select author_id, rank::int as seq, ts, content from k"

_WORDS = """
with w as (select user_id, unnest(string_split(content, ' ')) as word from social_actions where action = 'post')
"""

WORD_COUNT_SQL = _WORDS + "select word, count(*) as word_count from w where word <> '' group by word"

TOP_POST_WORDS_SQL = _WORDS + """
select row_number() over (order by count(*) desc, word)::int as rank, word, count(*) as word_count
from w where word <> '' group by word order by rank limit 3
"""

INVERTED_INDEX_SQL = _WORDS + """,
c as (select word, user_id as author_id, count(*) as occurrences from w where word <> '' group by all)
select word, list({'author_id': author_id, 'occurrences': occurrences} order by occurrences desc, author_id)
       as postings
from c group by word
"""

SPLIT_TO_ROWS_SQL = """
with p as (select user_id, ts,
                  case when content <> '' and rtrim(content, ' ') = '' then []
                       else string_split(rtrim(content, ' '), ' ') end as toks
           from social_actions where action = 'post'),
u as (select user_id, ts, unnest(toks) as token, unnest(range(len(toks))) as pos from p)
select user_id, ts, pos::int as pos, token, length(token)::int as token_length from u
"""

LATEST_CELL_VERSIONS_SQL = """
with m as (
  select user_id::varchar as row_key, case when action = 'post' then 'posts' else 'attends' end as family,
         case when action = 'post' then 'content' else target_id::varchar end as qualifier, ts,
         case when action = 'post' then content when action = 'follow' then target_id::varchar end as value, action
  from social_actions where action in ('post', 'follow', 'unfollow')),
p as (select row_key, family, qualifier, ts, max(value) as value from m where action <> 'unfollow' group by all),
d as (select row_key, family, qualifier, max(ts) as dts from m where action = 'unfollow' group by all),
v as (select p.*, row_number() over (partition by p.row_key, p.family, p.qualifier order by p.ts desc) as version
      from p left join d using (row_key, family, qualifier) where d.dts is null or p.ts > d.dts)
select row_key, family, qualifier, version::int as version, ts, value from v where version <= 2
"""

