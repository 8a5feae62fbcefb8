"""Shop-site reports over ``visit_actions`` (one search, click, order or pay action per row; absent
values are the text ``null`` or ``-1``; id lists are comma-separated) and the ``city_info``
dimension: top categories and sessions, page conversion, top products per area, and the catalog,
key-value file and partitioning jobs over the same tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import share_remark
from shoplens.operators.ranking import top_k, top_n_per_group
from shoplens.operators.sequences import DEFAULT_BLOCK_ROWS, with_lookback
from shoplens.sources.tables import read_table


def actions(spark, root) -> DataFrame:
    """The raw site actions."""
    return read_table(spark, root, "visit_actions")


def cities(spark, root) -> DataFrame:
    """The city dimension."""
    return read_table(spark, root, "city_info")


def _id_list(c: str):
    """The ids of a comma-separated list; the text ``null`` (or empty) means no ids."""
    parts = F.split(F.col(c), ",", -1)
    return F.when(F.col(c).isin("null", "") | F.col(c).isNull(), F.array().cast("array<bigint>")).otherwise(
        F.transform(F.filter(parts, lambda p: F.trim(p) != ""), lambda p: F.trim(p).try_cast("bigint")))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per category: click, order and pay counts from one scan (orders and payments explode their
    id lists; a category listed twice in a row counts twice)."""
    d = actions(spark, root)
    click = F.when(F.col("click_category_id") != -1,
                   F.array(F.struct(F.col("click_category_id").alias("cat"), F.lit(0).alias("kind"))))
    orders = F.transform(_id_list("order_category_ids"), lambda x: F.struct(x.alias("cat"), F.lit(1).alias("kind")))
    pays = F.transform(_id_list("pay_category_ids"), lambda x: F.struct(x.alias("cat"), F.lit(2).alias("kind")))
    tagged = d.select(F.explode(F.concat(F.coalesce(click, F.array().cast("array<struct<cat:bigint,kind:int>>")),
                                         orders, pays)).alias("e")).select("e.cat", "e.kind")
    return (tagged.where(F.col("cat").isNotNull()).groupBy(F.col("cat").alias("category_id"))
            .agg(F.sum((F.col("kind") == 0).cast("long")).alias("click_count"),
                 F.sum((F.col("kind") == 1).cast("long")).alias("order_count"),
                 F.sum((F.col("kind") == 2).cast("long")).alias("pay_count")))


def top_categories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with most clicks, then orders, then payments."""
    ranked = top_k(category_counts(spark, root),
                   [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "category_id", "click_count", "order_count",
                         "pay_count")


def category_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per category, side by side: its click, order and pay count as one-element lists, empty where
    the kind never mentions the category."""
    c = category_counts(spark, root)

    def one(col):
        return F.when(F.col(col) > 0, F.array(F.col(col))).otherwise(F.array().cast("array<bigint>"))
    return c.select("category_id", one("click_count").alias("clicks"), one("order_count").alias("orders"),
                    one("pay_count").alias("pays"))


def top_sessions_per_category(spark: SparkSession, root: str, k: int = 10, n: int = 10) -> DataFrame:
    """For each of the ``k`` top categories, the ``n`` sessions with most clicks on it."""
    top = top_categories(spark, root, k).select(F.col("category_id").alias("click_category_id"))
    d = actions(spark, root)
    # ``top`` holds at most k rows, so broadcasting it is bounded.
    hits = d.join(F.broadcast(top), "click_category_id", "left_semi")
    counts = hits.groupBy("click_category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    ranked = top_n_per_group(counts, ["click_category_id"], [F.desc("click_count"), F.asc("session_id")], n)
    return ranked.select(F.col("click_category_id").alias("category_id"), F.col("rank").cast("int").alias("rank"),
                         "session_id", "click_count")


def page_conversion(spark: SparkSession, root: str, path: tuple = (1, 2, 3, 4, 5, 6, 7),
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Single-step conversion along ``path``: moves from page a to the next page b within sessions
    (rows ordered by action time, then page) divided by all views of a."""
    d = actions(spark, root)
    hour = F.substring("action_time", 1, 13)  # of the text, as the order goes by text
    moves = with_lookback(d, ["session_id"], [F.col("action_time"), F.col("page_id")], hour, ["page_id"], 1, block_rows)
    pairs = [(int(a), int(b)) for a, b in zip(path[:-1], path[1:])]
    spark_ = d.sparkSession
    wanted = spark_.createDataFrame(pairs, "from_page bigint, to_page bigint")
    move_counts = (moves.where(F.col("page_id_prev1").isNotNull())
                   .groupBy(F.col("page_id_prev1").alias("from_page"), F.col("page_id").alias("to_page"))
                   .agg(F.count(F.lit(1)).alias("moves")))
    views = d.groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("views"))
    # ``wanted`` has len(path) - 1 rows: a bounded broadcast.
    return (move_counts.join(F.broadcast(wanted), ["from_page", "to_page"]).join(views, "from_page")
            .select("from_page", "to_page", (F.col("moves") / F.col("views")).alias("rate")))


def area_top_products(spark: SparkSession, root: str, n: int = 3, top_cities: int = 2) -> DataFrame:
    """Top ``n`` clicked products per area, ties kept (standard rank), with a remark naming the two
    leading cities of the product in that area and their click shares."""
    d = actions(spark, root).where(F.col("click_product_id") > -1)
    c = cities(spark, root)
    clicks = d.join(c, "city_id").select("area", F.col("click_product_id").alias("product_id"), "city_name")
    per_city = clicks.groupBy("area", "product_id", "city_name").agg(F.count(F.lit(1)).alias("cnt"))
    per_product = per_city.groupBy("area", "product_id").agg(F.sum("cnt").alias("click_count"),
                                                             F.count(F.lit(1)).alias("n_cities"))
    ranked = top_n_per_group(per_product, ["area"], [F.desc("click_count")], n, method="rank")
    # at most ``top_cities`` rows per product reach the collect
    lead = top_n_per_group(per_city, ["area", "product_id"], [F.desc("cnt"), F.asc("city_name")], top_cities, "k")
    leads = lead.groupBy("area", "product_id").agg(
        F.sort_array(F.collect_list(F.struct("k", F.col("cnt"), F.col("city_name").alias("name")))).alias("cities"))
    entries = F.transform("cities", lambda e: F.struct(e["cnt"].alias("cnt"), e["name"].alias("name")))
    return ranked.join(leads, ["area", "product_id"]).select(
        "area", "product_id", F.col("click_count").cast("long").alias("click_count"),
        F.col("rank").cast("int").alias("rank"),
        share_remark(entries, F.col("click_count"), top_cities, F.col("n_cities")).alias("city_remark"))


def city_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per city of the dimension, zero for cities without clicks."""
    d = actions(spark, root).where(F.col("click_product_id") > -1)
    counts = d.groupBy("city_id").agg(F.count(F.lit(1)).alias("click_count"))
    return (cities(spark, root).join(counts, "city_id", "left")
            .select("city_id", "city_name", "area", F.coalesce("click_count", F.lit(0)).cast("long").alias("click_count")))


def session_page_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per session: its smallest user id, all its page ids sorted ascending with repeats, and the
    number of actions."""
    d = actions(spark, root)
    return d.groupBy("session_id").agg(F.min("user_id").alias("user_id"),
                                       F.sort_array(F.collect_list("page_id")).alias("pages"),
                                       F.count(F.lit(1)).alias("action_count"))


# --- expected-result SQL (DuckDB) for the tests --------------------------------------------------------------

_CATEGORY_COUNTS = """
with k as (
  select click_category_id as cat, 0 as kind from visit_actions where click_category_id <> -1
  union all select unnest(string_split(order_category_ids, ','))::bigint, 1 from visit_actions
    where order_category_ids not in ('null', '')
  union all select unnest(string_split(pay_category_ids, ','))::bigint, 2 from visit_actions
    where pay_category_ids not in ('null', '')),
c as (select cat as category_id, count(*) filter (where kind = 0) as click_count,
             count(*) filter (where kind = 1) as order_count, count(*) filter (where kind = 2) as pay_count
      from k group by cat)
"""

TOP_CATEGORIES_SQL = _CATEGORY_COUNTS + """
select row_number() over (order by click_count desc, order_count desc, pay_count desc, category_id)::int as rank,
       category_id, click_count, order_count, pay_count from c order by rank limit 10
"""

CATEGORY_COGROUP_SQL = _CATEGORY_COUNTS + """
select category_id, case when click_count > 0 then [click_count] else [] end as clicks,
       case when order_count > 0 then [order_count] else [] end as orders,
       case when pay_count > 0 then [pay_count] else [] end as pays from c
"""

TOP_SESSIONS_PER_CATEGORY_SQL = _CATEGORY_COUNTS + """,
t as (select category_id from c order by click_count desc, order_count desc, pay_count desc, category_id limit 10),
s as (select click_category_id as category_id, session_id, count(*) as click_count from visit_actions
      where click_category_id in (select category_id from t) group by all),
r as (select *, row_number() over (partition by category_id order by click_count desc, session_id) as rank from s)
select category_id, rank::int as rank, session_id, click_count from r where rank <= 10
"""

PAGE_CONVERSION_SQL = """
with m as (select page_id, lead(page_id) over (partition by session_id order by action_time, page_id) as nxt
           from visit_actions),
mv as (select page_id as from_page, nxt as to_page, count(*) as moves from m where nxt is not null group by all),
v as (select page_id as from_page, count(*) as views from visit_actions group by all)
select from_page, to_page, moves / views as rate from mv join v using (from_page)
where (from_page, to_page) in (select (i, i + 1) from range(1, 7) t(i))
"""

AREA_TOP_PRODUCTS_SQL = """
with c as (select c.area, a.click_product_id as product_id, c.city_name from visit_actions a
           join city_info c using (city_id) where a.click_product_id > -1),
pc as (select area, product_id, city_name, count(*) as cnt from c group by all),
p as (select area, product_id, sum(cnt) as click_count, count(*) as ncity from pc group by all),
r as (select *, rank() over (partition by area order by click_count desc) as rank from p),
top2 as (select pc.area, pc.product_id, pc.city_name, pc.cnt,
                row_number() over (partition by pc.area, pc.product_id order by pc.cnt desc, pc.city_name) as k
         from pc),
rem as (select t.area, t.product_id,
               string_agg(t.city_name || ' ' || floor(100 * t.cnt / p.click_count)::bigint::varchar || '%', ', ' order by t.k)
                 as shown,
               sum(floor(100 * t.cnt / p.click_count)::bigint) as pct, max(p.ncity) as ncity
        from top2 t join p using (area, product_id) where t.k <= 2 group by all)
select r.area, r.product_id, r.click_count::bigint as click_count, r.rank::int as rank,
       case when rem.ncity > 2 then rem.shown || ', other ' || (100 - rem.pct)::varchar || '%' else rem.shown end
         as city_remark
from r join rem using (area, product_id) where r.rank <= 3
"""

CITY_CLICK_COUNTS_SQL = """
select c.city_id, c.city_name, c.area, count(a.city_id) as click_count
from city_info c left join visit_actions a on a.city_id = c.city_id and a.click_product_id > -1
group by all
"""

SESSION_PAGE_LISTS_SQL = """
select session_id, min(user_id) as user_id, list_sort(list(page_id)) as pages, count(*) as action_count
from visit_actions group by session_id
"""

LOAD_CATALOG_TABLES_SQL = """
select 'visit_actions' as table_name, count(*) as row_count from visit_actions
union all select 'city_info', count(*) from city_info
"""

SEQUENCE_FILE_ROUND_TRIP_SQL = "select session_id, page_id from visit_actions"
