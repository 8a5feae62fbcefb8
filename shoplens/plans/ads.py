"""Advertisement click analytics over ``ad_clicks (user_id, ad_id, area, province, city, ts)``:
per-day click caps and blacklists, rankings per province, sliding counts and the click trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import floor_to
from shoplens.operators.ranking import top_n_per_group
from shoplens.operators.windows import cluster_panes, pane_size, window_starts_for_pane
from shoplens.sources.tables import read_table

CLICK_COLUMNS = ["user_id", "ad_id", "area", "province", "city", "ts"]


def clicks(spark, root) -> DataFrame:
    """The raw ad clicks."""
    return read_table(spark, root, "ad_clicks")


def _day(ts="ts"):
    return F.to_date(F.timestamp_seconds(F.col(ts)))


def cap_clicks(df: DataFrame, cap: int = 50) -> DataFrame:
    """The first ``cap`` clicks per (user, ad, UTC day) in (ts, province, city) order.  The filter
    on ``row_number`` becomes a ``WindowGroupLimit``, so each task forwards at most ``cap`` rows
    of a group to the shuffle."""
    ranked = top_n_per_group(df.withColumn("__day", _day()), ["user_id", "ad_id", "__day"],
                             [F.col("ts"), F.col("province"), F.col("city").asc_nulls_first()], cap, "__n")
    return ranked.select(*CLICK_COLUMNS)


def cap_ad_clicks(spark: SparkSession, root: str, cap: int = 50) -> DataFrame:
    """Clicks that pass the per-day cap, columns unchanged."""
    return cap_clicks(clicks(spark, root), cap)


def cap_warnings(spark: SparkSession, root: str, cap: int = 50) -> DataFrame:
    """The side output of ``cap_ad_clicks``: one warning per (user, ad, day) above the cap."""
    d = clicks(spark, root).withColumn("day", _day())
    return (d.groupBy("user_id", "ad_id", "day").agg(F.count(F.lit(1)).alias("clicks"))
            .where(F.col("clicks") > cap)
            .select("user_id", "ad_id", "day", F.concat(F.lit("user clicked ad over "), F.lit(str(cap)),
                                                          F.lit(" times today")).alias("warning")))


def ad_clicks_by_province(spark: SparkSession, root: str, cap: int = 50, size: int = 3600,
                          slide: int = 300) -> DataFrame:
    """Sliding click counts per province over the capped clicks, from per-pane partial counts."""
    passed = cap_ad_clicks(spark, root, cap)
    pane = pane_size(size, slide)
    per_pane = passed.groupBy("province", floor_to(F.col("ts"), pane).alias("pane")).agg(F.count(F.lit(1)).alias("c"))
    return (cluster_panes(per_pane, ["province"])
            .select("province", F.explode(window_starts_for_pane(F.col("pane"), size, slide)).alias("ws"), "c")
            .groupBy("ws", "province").agg(F.sum("c").alias("click_count"))
            .select(F.timestamp_seconds(F.col("ws") + size).alias("window_end"), "province", "click_count"))


def top_ads_per_province(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads per province, ties by the smaller ad id."""
    counts = clicks(spark, root).groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    ranked = top_n_per_group(counts, ["province"], [F.desc("click_count"), F.asc("ad_id")], n)
    return ranked.select("province", F.col("rank").cast("int").alias("rank"), "ad_id", "click_count")


def ad_click_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table totals: clicks, distinct users, distinct ads, clicks without a city."""
    d = clicks(spark, root)
    return d.agg(F.count(F.lit(1)).alias("click_count"), F.countDistinct("user_id").alias("user_count"),
                 F.countDistinct("ad_id").alias("ad_count"),
                 F.sum(F.col("city").isNull().cast("long")).alias("null_city_count")) \
        .select("click_count", "user_count", "ad_count",
                F.coalesce("null_city_count", F.lit(0).cast("long")).alias("null_city_count"))


def daily_ad_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per UTC day, area, city (NULL its own group) and ad; the streaming job
    ``shoplens.streaming.jobs.daily_ad_counts_stream`` keeps the same totals in a stored table."""
    d = clicks(spark, root)
    return d.groupBy(_day().alias("day"), "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def blacklist_from(df: DataFrame, threshold: int = 30) -> DataFrame:
    """Users with some (user, ad, day) group reaching ``threshold`` clicks, with the earliest ts
    of such a ``threshold``-th click.  Only the first ``threshold`` clicks of a group leave each
    task (``WindowGroupLimit``)."""
    ranked = top_n_per_group(df.withColumn("__day", _day()), ["user_id", "ad_id", "__day"],
                             [F.col("ts")], threshold, "__n")
    return ranked.where(F.col("__n") == threshold).groupBy("user_id").agg(F.min("ts").alias("blocked_from"))


def dynamic_blacklist(spark: SparkSession, root: str, threshold: int = 30) -> DataFrame:
    """Users blocked for all ads from the first moment one of their (ad, day) counts reaches
    ``threshold``; ``shoplens.streaming.jobs.blacklist_stream`` maintains it batch by batch."""
    return blacklist_from(clicks(spark, root), threshold)


def click_trend(spark: SparkSession, root: str, bucket: int = 10, horizon: int = 60) -> DataFrame:
    """For every step end ``E`` (a multiple of ``bucket``) with clicks in ``[E - horizon, E)``: the
    per-bucket counts of that range as a time-ordered JSON series of
    ``{"xtime":"mm:ss", "yval":"n"}`` items.  Each bucket count feeds ``horizon / bucket`` ends,
    so a series never holds more than that many items."""
    d = clicks(spark, root)
    counts = d.groupBy(floor_to(F.col("ts"), bucket).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    steps = horizon // bucket
    ends = counts.select("b", "n", F.explode(F.sequence(F.col("b") + bucket, F.col("b") + steps * bucket,
                                                        F.lit(bucket))).alias("e"))
    item = F.concat(F.lit('{"xtime":"'), F.date_format(F.timestamp_seconds("b"), "mm:ss"),
                    F.lit('", "yval":"'), F.col("n").cast("string"), F.lit('"}'))
    series = (ends.groupBy("e").agg(F.sort_array(F.collect_list(F.struct("b", item.alias("s")))).alias("items"))
              .select(F.timestamp_seconds("e").alias("window_end"),
                      F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["s"]), ","),
                               F.lit("]")).alias("series")))
    return series


# --- expected-result SQL (DuckDB) for the tests --------------------------------------------------------------

_NUMBERED_CLICKS = """
with n as (select *, row_number() over (partition by user_id, ad_id, ts // 86400
                                        order by ts, province, city nulls first) as k from ad_clicks)
"""

CAP_AD_CLICKS_SQL = _NUMBERED_CLICKS + "select user_id, ad_id, area, province, city, ts from n where k <= 50"

AD_CLICKS_BY_PROVINCE_SQL = _NUMBERED_CLICKS + """
select make_timestamp(((ts // 300) * 300 - j * 300 + 3600) * 1000000) as window_end, province, count(*) as click_count
from n, range(0, 12) t(j) where k <= 50 group by all
"""

TOP_ADS_PER_PROVINCE_SQL = """
with c as (select province, ad_id, count(*) as click_count from ad_clicks group by all),
r as (select *, row_number() over (partition by province order by click_count desc, ad_id) as rank from c)
select province, rank::int as rank, ad_id, click_count from r where rank <= 3
"""

AD_CLICK_TOTALS_SQL = """
select count(*) as click_count, count(distinct user_id) as user_count, count(distinct ad_id) as ad_count,
       count(*) filter (where city is null) as null_city_count from ad_clicks
"""

DAILY_AD_COUNTS_SQL = """
select make_date(1970, 1, 1) + (ts // 86400)::int as day, area, city, ad_id, count(*) as click_count
from ad_clicks group by all
"""

DYNAMIC_BLACKLIST_SQL = """
with n as (select user_id, ts, row_number() over (partition by user_id, ad_id, ts // 86400 order by ts) as k
           from ad_clicks)
select user_id, min(ts) as blocked_from from n where k = 30 group by user_id
"""

CLICK_TREND_SQL = """
with b as (select (ts // 10) * 10 as b, count(*) as n from ad_clicks group by all),
e as (select b.b + j * 10 as e, b.b, b.n from b, range(1, 7) t(j))
select make_timestamp(e * 1000000) as window_end,
       '[' || string_agg('{"xtime":"' || strftime(make_timestamp(b * 1000000), '%M:%S') || '", "yval":"' || n::varchar || '"}',
                         ',' order by b) || ']' as series
from e group by e
"""

CAP_WARNINGS_SQL = """
select user_id, ad_id, make_date(1970, 1, 1) + (ts // 86400)::int as day, 'user clicked ad over 50 times today' as warning
from ad_clicks group by user_id, ad_id, ts // 86400 having count(*) > 50
"""
