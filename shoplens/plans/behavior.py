"""Reports over the shop behaviour log: hot items, traffic per hour, visitor counts.

The log has ``user_id, item_id, category_id, behavior, ts`` with ``ts`` in epoch seconds and
``behavior`` one of ``pv`` (view), ``cart``, ``fav`` and ``buy``.  One item can hold a large share
of all rows, so every count is a partial-then-final aggregation and every ranking a
``WindowGroupLimit``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import bitmap_bit, floor_to
from shoplens.operators.ranking import top_k, top_n_per_group
from shoplens.operators.windows import cluster_panes, pane_size, window_starts_for_pane
from shoplens.sources.tables import read_table


#: Expected-result SQL (DuckDB) for ``hot_items``: counts per one-hour window sliding by five minutes,
#: top five per window.
HOT_ITEMS_SQL = """
with pv as (select item_id, ts from behavior_log where behavior = 'pv'),
w as (select item_id, (ts // 300 - k) * 300 + 3600 as we from pv, range(0, 12) t(k)),
c as (select we, item_id, count(*) as cnt from w group by all),
r as (select *, row_number() over (partition by we order by cnt desc, item_id) as rk from c)
select make_timestamp(we * 1000000) as window_end, rk::int as rank, item_id, cnt as view_count
from r where rk <= 5
"""

PAGE_VIEWS_SQL = """
select make_timestamp((ts // 3600) * 3600 * 1000000) as window_start,
       make_timestamp(((ts // 3600) * 3600 + 3600) * 1000000) as window_end, count(*) as pv_count
from behavior_log where behavior = 'pv' group by all
"""

UNIQUE_VISITORS_SQL = """
select make_timestamp((ts // 3600) * 3600 * 1000000) as window_start,
       make_timestamp(((ts // 3600) * 3600 + 3600) * 1000000) as window_end, count(distinct user_id) as uv_count
from behavior_log where behavior = 'pv' group by all
"""

TOP_ITEMS_SQL = """
select row_number() over (order by count(*) desc, item_id)::int as rank, item_id, count(*) as view_count
from behavior_log where behavior = 'pv' group by item_id
order by rank limit 10
"""

BEHAVIOR_COUNTS_SQL = "select behavior, count(*) as row_count from behavior_log group by behavior"

DISTINCT_BEHAVIOR_ROWS_SQL = "select distinct * from behavior_log"

RUNNING_VIEW_TOTALS_SQL = """
select behavior, count(*) as event_count, max(ts) as last_ts from behavior_log group by behavior
"""


def views(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour rows that are page views (``pv``)."""
    return read_table(spark, root, "behavior_log").where(F.col("behavior") == "pv")


def hot_items_from(pv: DataFrame, size: int = 3600, slide: int = 300, n: int = 5) -> DataFrame:
    """Top ``n`` items by view count per sliding window (``size``/``slide`` in seconds), ties by
    the smaller item id.  Views are first counted per (pane, item) with map-side combining; the
    pane counts are clustered by item and expanded into the ``size / gcd`` windows that contain
    them, so the expansion never crosses the network."""
    pane = pane_size(size, slide)
    per_pane = (pv.select(floor_to(F.col("ts"), pane).alias("pane"), "item_id")
                .groupBy("pane", "item_id").agg(F.count(F.lit(1)).alias("c")))
    # Pane counts are already combined (a hot item is one row per pane), so clustering them by item
    # lets every task expand and sum its items' windows locally instead of shuffling the expansion.
    per_window = (cluster_panes(per_pane, ["item_id"])
                  .select(F.explode(window_starts_for_pane(F.col("pane"), size, slide)).alias("ws"), "item_id", "c")
                  .groupBy("ws", "item_id").agg(F.sum("c").alias("view_count")))
    ranked = top_n_per_group(per_window, ["ws"], [F.desc("view_count"), F.asc("item_id")], n)
    return ranked.select(F.timestamp_seconds(F.col("ws") + size).alias("window_end"),
                         F.col("rank").cast("int").alias("rank"), "item_id",
                         F.col("view_count").cast("long").alias("view_count"))


def hot_items(spark: SparkSession, root: str, size: int = 3600, slide: int = 300, n: int = 5) -> DataFrame:
    """Top five most viewed items per one-hour window sliding every five minutes."""
    return hot_items_from(views(spark, root), size, slide, n)


def page_views(spark: SparkSession, root: str, size: int = 3600) -> DataFrame:
    """Views per tumbling window of ``size`` seconds."""
    pv = views(spark, root)
    return (pv.groupBy(floor_to(F.col("ts"), size).alias("ws")).agg(F.count(F.lit(1)).alias("pv_count"))
            .select(F.timestamp_seconds("ws").alias("window_start"),
                    F.timestamp_seconds(F.col("ws") + size).alias("window_end"), "pv_count"))


def unique_visitors(spark: SparkSession, root: str, size: int = 3600) -> DataFrame:
    """Exact distinct viewing users per tumbling window; Spark plans the distinct count as a
    de-duplication of (window, user) pairs followed by a count, both partially aggregated."""
    pv = views(spark, root)
    return (pv.groupBy(floor_to(F.col("ts"), size).alias("ws"))
            .agg(F.countDistinct("user_id").alias("uv_count"))
            .select(F.timestamp_seconds("ws").alias("window_start"),
                    F.timestamp_seconds(F.col("ws") + size).alias("window_end"), "uv_count"))


def bitmap_unique_visitors(spark: SparkSession, root: str, size: int = 3600, bits_log2: int = 29) -> DataFrame:
    """Per tumbling window, the number of distinct bitmap positions of the viewing users under the
    one-hash bitmap (``h = h * 61 + char`` over the decimal id, modulo ``2 ** bits_log2``).  Hash
    collisions can only merge users, so the figure never exceeds the exact count."""
    pv = views(spark, root)
    return (pv.select(floor_to(F.col("ts"), size).alias("ws"), bitmap_bit(F.col("user_id"), bits_log2).alias("bit"))
            .groupBy("ws").agg(F.countDistinct("bit").alias("bit_count"))
            .select(F.timestamp_seconds(F.col("ws") + size).alias("window_end"), "bit_count"))


def approx_unique_visitors(spark: SparkSession, root: str, size: int = 3600, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct viewing users per tumbling window from a HyperLogLog++ sketch of fixed
    size (relative standard deviation ``rsd``); sketches merge across tasks, so no task holds the
    users of a window."""
    pv = views(spark, root)
    return (pv.groupBy(floor_to(F.col("ts"), size).alias("ws"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("uv_estimate"))
            .select(F.timestamp_seconds("ws").alias("window_start"),
                    F.greatest(F.col("uv_estimate"), F.lit(1)).cast("long").alias("uv_estimate")))


def top_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed items of the whole log, ties by the smaller item id."""
    counts = views(spark, root).groupBy("item_id").agg(F.count(F.lit(1)).alias("view_count"))
    ranked = top_k(counts, [F.desc("view_count"), F.asc("item_id")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "item_id", "view_count")


def behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per behaviour value."""
    return (read_table(spark, root, "behavior_log").groupBy("behavior")
            .agg(F.count(F.lit(1)).alias("row_count")))


def distinct_behavior_rows(spark: SparkSession, root: str) -> DataFrame:
    """The behaviour log without exact repeated rows."""
    return read_table(spark, root, "behavior_log").distinct()


def sample_behavior(spark: SparkSession, root: str, fraction: float = 0.1, with_replacement: bool = False,
                    seed: int = 42) -> DataFrame:
    """A random sample: Bernoulli(``fraction``) per row without replacement, Poisson(``fraction``)
    copies per row with replacement.  Each row draws its own number from the seed, its file's name and
    its position there, so the same input gives the same rows however it is split into tasks."""
    log = read_table(spark, root, "behavior_log")
    drawn = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index").bitwiseAND(F.lit(2**53 - 1)) / float(2**53)
    if not with_replacement:
        return log.where(drawn < fraction)
    chance = below = math.exp(-fraction)  # that a row has no copy, then at most one, two, ...
    bounds = [below]
    while chance > 1e-17 or len(bounds) <= fraction:
        chance *= fraction / len(bounds)
        below += chance
        bounds.append(below)
    copies = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= drawn))
    return log.select("*", F.explode(F.array_repeat(F.lit(0), copies)).alias("__copy")).drop("__copy")


def running_view_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final per-behaviour event counts and latest event time; the streaming job
    ``shoplens.streaming.jobs.running_view_totals_stream`` maintains the same table incrementally."""
    return (read_table(spark, root, "behavior_log").groupBy("behavior")
            .agg(F.count(F.lit(1)).alias("event_count"), F.max("ts").alias("last_ts")))
