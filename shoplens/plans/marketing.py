"""App marketing statistics: sliding hourly counts of promotion events per channel and behaviour.

Uninstalls are left out.  Counts are computed per pane and expanded into the windows containing the
pane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import floor_to
from shoplens.operators.windows import cluster_panes, pane_size, window_starts_for_pane
from shoplens.sources.tables import read_table

EXCLUDED_BEHAVIOR = "uninstall"


def marketing_events(spark: SparkSession, root: str) -> DataFrame:
    """``(channel, behavior, ts)`` with ``ts`` in epoch seconds."""
    return read_table(spark, root, "marketing_events").select("channel", "behavior", F.floor(F.col("ts") / 1000).alias("ts"))


def sliding_counts(events: DataFrame, keys: list, size: int, slide: int) -> DataFrame:
    """Events per sliding window and ``keys`` from per-pane counts, uninstalls left out."""
    pane = pane_size(size, slide)
    e = events.where(F.lower(F.col("behavior")) != EXCLUDED_BEHAVIOR)
    per_pane = e.groupBy(*keys, floor_to(F.col("ts"), pane).alias("pane")).agg(F.count(F.lit(1)).alias("c"))
    clustered = cluster_panes(per_pane, keys) if keys else per_pane
    return (clustered.select(*keys, F.explode(window_starts_for_pane(F.col("pane"), size, slide)).alias("ws"), "c")
            .groupBy("ws", *keys).agg(F.sum("c").alias("event_count"))
            .select(F.timestamp_seconds("ws").alias("window_start"),
                    F.timestamp_seconds(F.col("ws") + size).alias("window_end"), *keys, "event_count"))


def channel_counts(spark: SparkSession, root: str, size: int = 3600, slide: int = 60) -> DataFrame:
    """Events per channel and behaviour in one-hour windows sliding by ``slide`` seconds."""
    return sliding_counts(marketing_events(spark, root), ["channel", "behavior"], size, slide)


def marketing_totals(spark: SparkSession, root: str, size: int = 3600, slide: int = 60) -> DataFrame:
    """Events across all channels in one-hour windows sliding by ``slide`` seconds."""
    return sliding_counts(marketing_events(spark, root), [], size, slide)


# --- expected-result SQL (DuckDB) for the tests --------------------------------------------------------------

_WINDOWS = """
with w as (select channel, behavior, unnest(range(ts // 60000 * 60 - 3540, ts // 60000 * 60 + 1, 60)) as s
           from marketing_events where lower(behavior) <> 'uninstall')
select make_timestamp(s * 1000000) as window_start, make_timestamp((s + 3600) * 1000000) as window_end, {keys}count(*) as event_count
from w group by all
"""

CHANNEL_COUNTS_SQL = _WINDOWS.format(keys="channel, behavior, ")

MARKETING_TOTALS_SQL = _WINDOWS.format(keys="")
