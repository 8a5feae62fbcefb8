"""The layered real-time warehouse, in batch form.

Database changes flow: normalise -> route by rules -> dimension tables (current values) and fact
topics -> order-wide and payment-wide rows -> ten-second product and province summaries.  App logs
flow: quarantine bad lines -> repair the new-visitor flag -> split into start, page and display
rows -> first visits and bounces -> visitor and keyword summaries.  The streaming forms in
``shoplens.streaming`` run the same functions per micro-batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import floor_to, letter_digit_tokens
from shoplens.operators.joins import interval_join
from shoplens.operators.sequences import DEFAULT_BLOCK_ROWS, with_lookahead
from shoplens.session import Scratch, checkpoint_root, work_path
from shoplens.sources import app_log, changes
from shoplens.sources.changes import MONEY, field, utc_time
from shoplens.sources.files import serialise_topics
from shoplens.sources.tables import read_table

#: Comment appraisal code of a good comment.
GOOD_COMMENT = "1201"

#: Default date for user ages in ``order_wide``: the end of the covered fortnight.
DEFAULT_AS_OF = "2026-03-15"


# --- change feed -----------------------------------------------------------------------------

def raw_changes(spark, root) -> DataFrame:
    """The raw captured database changes."""
    return read_table(spark, root, "db_changes")


def normalize_changes(spark: SparkSession, root: str) -> DataFrame:
    """Uniform change table ``(database, table_name, type, before, after, ts_ms)``."""
    return changes.normalize(raw_changes(spark, root))


def routing_rules(spark: SparkSession, root: str, config_db: str = "shop_config",
                  rule_table: str = "table_process") -> DataFrame:
    """Current rules: per (source_table, operate_type) the rule image with the largest ts_ms."""
    return routing_rules_from(normalize_changes(spark, root), config_db, rule_table)


def routing_rules_from(normalized: DataFrame, config_db: str = "shop_config", rule_table: str = "table_process") -> DataFrame:
    """``routing_rules`` over given normalised changes."""
    n = normalized.where((F.col("database") == config_db) & (F.col("table_name") == rule_table))
    r = n.select(field("source_table").alias("source_table"), field("operate_type").alias("operate_type"),
                 F.struct("ts_ms", F.to_json("after").alias("img")).alias("o"), "after")
    latest = r.groupBy("source_table", "operate_type").agg(F.max_by("after", "o").alias("after"))
    a = F.col("after")
    return latest.select(
        "source_table", "operate_type", a["sink_type"].alias("sink_type"), a["sink_table"].alias("sink_table"),
        F.transform(F.split(F.coalesce(a["sink_columns"], F.lit("")), ",", -1), lambda c: F.trim(c)).alias("sink_columns"),
        F.coalesce(a["sink_pk"], F.lit("id")).alias("sink_pk"), a["sink_extend"].alias("sink_extend"))


def routed_changes(spark: SparkSession, root: str, database: str = "shop") -> DataFrame:
    """Every non-delete change of ``database`` that has a rule, with the rule's sink and the after
    image cut to the rule's columns (``data``); keeps the source table, key and options."""
    return routed_changes_from(normalize_changes(spark, root), routing_rules(spark, root), database)


def routed_changes_from(normalized: DataFrame, rules: DataFrame, database: str = "shop") -> DataFrame:
    """``routed_changes`` over given normalised changes and rules."""
    n = normalized.where((F.col("database") == database) & (F.col("type") != "delete"))
    # The rule table has one row per (table, operation) of the source database; adaptive execution
    # broadcasts it after measuring it.
    j = n.join(rules, (n["table_name"] == rules["source_table"]) & (n["type"] == rules["operate_type"]))
    data = F.map_filter("after", lambda k, v: F.array_contains(F.col("sink_columns"), k))
    return j.select("sink_type", "sink_table", "type", "ts_ms", data.alias("data"), "table_name", "sink_pk",
                    "sink_extend")


def route_changes(spark: SparkSession, root: str) -> DataFrame:
    """Routed changes ``(sink_type, sink_table, type, ts_ms, data)``: ``kafka`` rows go to one fact
    topic per sink table, ``hbase`` rows to the dimension tables."""
    return routed_changes(spark, root).select("sink_type", "sink_table", "type", "ts_ms", "data")


def write_fact_topics(spark: SparkSession, root: str, out: str) -> None:
    """Serialise the fact rows as JSON values with one folder per topic (sink table)."""
    r = routed_changes(spark, root).where(F.col("sink_type") == "kafka")
    (r.select(F.col("sink_table").alias("topic"), F.to_json("data").alias("value"))
     .write.mode("overwrite").partitionBy("topic").json(out))


def maintain_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Current dimension values ``(sink_table, id, column_name, value)``: per table, row key (the
    rule's key field) and column, the value of the newest change (ties by the larger text); a
    column missing from a later change keeps its earlier value."""
    return dimensions_from(routed_changes(spark, root))


def dimensions_from(routed: DataFrame) -> DataFrame:
    """``maintain_dimensions`` over given routed changes."""
    r = routed.where(F.col("sink_type") == "hbase")
    keyed = r.select("sink_table", F.col("data")[F.col("sink_pk")].alias("id"), "ts_ms", "data") \
        .where(F.col("id").isNotNull())
    cells = keyed.select("sink_table", "id", "ts_ms", F.explode("data").alias("column_name", "value"))
    latest = cells.groupBy("sink_table", "id", "column_name").agg(F.max(F.struct("ts_ms", "value")).alias("s"))
    return latest.select("sink_table", "id", "column_name", F.col("s.value").alias("value"))


def write_dimension_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Materialise every dimension as its own table (one folder per sink table, created on first
    use) holding the current values in long form; returns the table list with its options."""
    dims = maintain_dimensions(spark, root)
    dims.write.mode("overwrite").partitionBy("sink_table").parquet(out)
    rules = routing_rules(spark, root).where(F.col("sink_type") == "hbase")
    return rules.select("sink_table", "sink_pk", "sink_extend").distinct()


def dimension(dims: DataFrame, sink_table: str, columns: list) -> DataFrame:
    """One dimension as a wide table keyed by ``id`` with the given columns."""
    d = dims.where(F.col("sink_table") == sink_table)
    return d.groupBy("id").agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns])


def _dim_tables(spark, root) -> dict:
    # The current dimension values are materialised once (a lineage cut in the checkpoint folder,
    # as a stored dimension layer would be) and then read by every lookup.
    checkpoint_root(spark)
    return dim_tables_from(maintain_dimensions(spark, root).checkpoint(eager=True))


def dim_tables_from(dims: DataFrame) -> dict:
    """The dimension tables the wide rows and summaries look up, from current long-form values."""
    return {
        "user": dimension(dims, "dim_user_info", ["birthday", "gender"]),
        "province": dimension(dims, "dim_base_province", ["name"]),
        "sku": dimension(dims, "dim_sku_info", ["sku_name", "spu_id", "tm_id", "category3_id"]),
        "spu": dimension(dims, "dim_spu_info", ["spu_name"]),
        "trademark": dimension(dims, "dim_base_trademark", ["tm_name"]),
        "category3": dimension(dims, "dim_base_category3", ["name"]),
    }


def latest_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Newest user image per id from inserts and updates (ties by login name, then gender)."""
    n = normalize_changes(spark, root).where(
        (F.col("database") == "shop") & (F.col("table_name") == "user_info") & F.col("type").isin("insert", "update"))
    s = n.select(field("id", "bigint").alias("id"),
                 F.struct("ts_ms", field("login_name").alias("login_name"), field("gender").alias("gender"),
                          field("birthday").alias("birthday")).alias("s")).where(F.col("id").isNotNull())
    latest = s.groupBy("id").agg(F.max("s").alias("s"))
    return latest.select("id", F.col("s.login_name").alias("login_name"), F.col("s.birthday").alias("birthday"),
                         F.col("s.gender").alias("gender"))


# --- facts ----------------------------------------------------------------------------------------

#: Fact tables of the shop database read by the summaries.
FACT_TABLES = ["order_info", "order_detail", "payment_info", "favor_info", "cart_info", "order_refund_info",
               "comment_info"]


def fact_inserts(spark: SparkSession, root: str, tables=None, materialize: bool = False) -> DataFrame:
    """Distinct insert after-images ``(table_name, after)`` of shop fact tables from one scan of
    the change feed; with ``materialize`` the layer is cut into the checkpoint folder, so a job
    reading several fact tables scans the feed once."""
    tables = list(tables or FACT_TABLES)
    raw = raw_changes(spark, root)
    d = raw.where((F.col("op") == "create") & F.col("topic").isin([f"cdc.shop.{t}" for t in tables]))
    d = d.select("topic", "after").distinct().select(
        F.try_element_at(F.split("topic", r"\.", -1), F.lit(3)).alias("table_name"),
        changes.image("after").alias("after"))
    if materialize:
        checkpoint_root(spark)
        d = d.checkpoint(eager=True)
    return d


def _images(spark, root, table, inserts):
    src = inserts if inserts is not None else fact_inserts(spark, root, [table])
    return src.where(F.col("table_name") == table)


def orders(spark, root, inserts: DataFrame | None = None) -> DataFrame:
    """Typed order headers from the distinct inserted order images."""
    d = _images(spark, root, "order_info", inserts)
    return d.select(field("id", "bigint").alias("order_id"), field("user_id", "bigint").alias("user_id"),
                    field("province_id", "bigint").alias("province_id"),
                    field("total_amount", MONEY).alias("total_amount"), field("feight_fee", MONEY).alias("feight_fee"),
                    utc_time("create_time").alias("create_time"))


def details(spark, root, inserts: DataFrame | None = None) -> DataFrame:
    """Typed order detail lines from the distinct inserted detail images."""
    d = _images(spark, root, "order_detail", inserts)
    return d.select(field("id", "bigint").alias("detail_id"), field("order_id", "bigint").alias("order_id"),
                    field("sku_id", "bigint").alias("sku_id"), field("sku_num", "bigint").alias("sku_num"),
                    field("order_price", MONEY).alias("order_price"),
                    field("split_total_amount", MONEY).alias("split_total_amount"),
                    utc_time("create_time").alias("detail_time"))


def dearest_line_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the detail line with the highest unit price (ties by the smaller detail id)."""
    d = details(spark, root)
    best = d.groupBy("order_id").agg(F.max(F.struct("order_price", (-F.col("detail_id")).alias("neg"),
                                                    "detail_id", "sku_id")).alias("b"))
    return best.select("order_id", F.col("b.detail_id").alias("detail_id"), F.col("b.sku_id").alias("sku_id"),
                       F.col("b.order_price").alias("order_price"))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every two products that some order holds, with the number of orders holding both and each, and
    ``lift``, how many times as many hold both as would by chance."""
    held = details(spark, root).where("order_id is not null and sku_id is not null").select("order_id", "sku_id").distinct()
    orders = held.agg(F.countDistinct("order_id")).scalar()
    each = held.groupBy("sku_id").agg(F.count("*").alias("orders"))
    pairs = held.withColumnRenamed("sku_id", "sku_a").join(held.withColumnRenamed("sku_id", "sku_b"), "order_id") \
        .where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("pair_orders"))
    return pairs.join(each.toDF("sku_a", "orders_a"), "sku_a").join(each.toDF("sku_b", "orders_b"), "sku_b") \
        .select("sku_a", "sku_b", "pair_orders", "orders_a", "orders_b",
                (F.col("pair_orders").cast("double") * orders / F.col("orders_a") / F.col("orders_b")).alias("lift"))


def detail_sku_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every detail line with the current product name (NULL for unknown products)."""
    d = details(spark, root)
    sku = dimension(maintain_dimensions(spark, root), "dim_sku_info", ["sku_name"])
    return (d.join(sku, d["sku_id"].cast("string") == sku["id"], "left")
            .select("detail_id", "order_id", "sku_id", "sku_name"))


def order_wide(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, within: int = 5) -> DataFrame:
    """Detail lines joined to their order when created within ``within`` seconds of it, enriched
    with the current user, province and product (SKU, SPU, brand, category) dimensions."""
    return order_wide_from(orders(spark, root), details(spark, root), _dim_tables(spark, root), as_of, within)


def order_wide_from(o: DataFrame, d: DataFrame, dims: dict, as_of: str = DEFAULT_AS_OF, within: int = 5) -> DataFrame:
    """``order_wide`` over given order and detail rows and dimension tables."""
    return enrich_order_pairs(order_lines(o, d, within), dims, as_of)


def order_lines(o: DataFrame, d: DataFrame, within: int = 5) -> DataFrame:
    """Detail lines with the header of their order, when created within ``within`` seconds of it."""
    o = o.withColumn("order_sec", F.unix_seconds("create_time"))
    d = d.withColumn("detail_sec", F.unix_seconds("detail_time"))
    return interval_join(o, d, ["order_id"], "order_sec", "detail_sec", -within, within)


def enrich_order_pairs(pairs: DataFrame, dims: dict, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order-detail pairs enriched with user, province, SKU, SPU, brand and category dimensions."""
    user, prov, sku = dims["user"], dims["province"], dims["sku"]
    spu, tm, cat = dims["spu"], dims["trademark"], dims["category3"]
    w = (pairs
         .join(user.select(F.col("id").alias("__uid"), "birthday", F.col("gender").alias("user_gender")),
               F.col("user_id").cast("string") == F.col("__uid"), "left")
         .join(prov.select(F.col("id").alias("__pid"), F.col("name").alias("province_name")),
               F.col("province_id").cast("string") == F.col("__pid"), "left")
         .join(sku.select(F.col("id").alias("__sid"), "sku_name", "spu_id", "tm_id", "category3_id"),
               F.col("sku_id").cast("string") == F.col("__sid"), "left")
         .join(spu.select(F.col("id").alias("spu_id"), "spu_name"), "spu_id", "left")
         .join(tm.select(F.col("id").alias("tm_id"), "tm_name"), "tm_id", "left")
         .join(cat.select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name")), "category3_id", "left"))
    age = F.floor(F.datediff(F.to_date(F.lit(as_of)), F.try_to_date("birthday")) / 365).cast("int")
    return w.select("detail_id", "order_id", "sku_id", "sku_num", "order_price", "split_total_amount",
                    "total_amount", "feight_fee", "create_time", F.to_date("create_time").alias("create_date"),
                    F.hour("create_time").cast("int").alias("create_hour"), "user_id", age.alias("user_age"),
                    "user_gender", "province_id", "province_name", "sku_name", "spu_name", "tm_name", "category3_name")


def payments(spark, root, inserts: DataFrame | None = None) -> DataFrame:
    """Typed payments from the distinct inserted payment images."""
    d = _images(spark, root, "payment_info", inserts)
    return d.select(field("id", "bigint").alias("payment_id"), field("order_id", "bigint").alias("order_id"),
                    field("user_id", "bigint").alias("pay_user_id"), field("total_amount", MONEY).alias("pay_total"),
                    field("payment_type").alias("payment_type"), utc_time("create_time").alias("payment_time"))


def payment_wide(spark: SparkSession, root: str, lower: int = -15, upper: int = 5,
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Payments joined to order-wide rows of their order created from ``-lower`` seconds before to
    ``upper`` seconds after the payment; the payment's amount and user replace the order's."""
    return payment_wide_from(payments(spark, root), order_wide(spark, root, as_of), lower, upper)


def payment_wide_from(p: DataFrame, ow: DataFrame, lower: int = -15, upper: int = 5) -> DataFrame:
    """``payment_wide`` over given payments and order-wide rows."""
    p = p.withColumn("pay_sec", F.unix_seconds("payment_time"))
    ow = ow.select("detail_id", "order_id", "sku_id", "split_total_amount", "province_id",
                   F.unix_seconds("create_time").alias("order_sec"))
    j = interval_join(p, ow, ["order_id"], "pay_sec", "order_sec", lower, upper)
    return j.select("payment_id", "payment_time", "payment_type", F.col("pay_total").alias("total_amount"),
                    F.col("pay_user_id").alias("user_id"), "detail_id", "order_id", "sku_id", "split_total_amount",
                    "province_id")


def write_wide_topics(spark: SparkSession, root: str, out: str, as_of: str = DEFAULT_AS_OF) -> None:
    """Write the order-wide and payment-wide rows as JSON messages, one folder below ``out`` for each topic.  The order rows are worked out
    once, and the payments are joined with the stored ones."""
    wide = Scratch(spark, "order-wide").store(order_wide(spark, root, as_of))
    for topic, rows in (("order_wide", wide), ("payment_wide", payment_wide_from(payments(spark, root), wide))):
        serialise_topics(rows, topic).drop("topic").write.mode("overwrite").json(f"{out}/topic={topic}")


def _window_start(ts: Column, size: int) -> Column:
    sec = F.unix_seconds(ts)
    return F.timestamp_seconds(floor_to(sec, size))


def province_stats(spark: SparkSession, root: str, size: int = 10, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per ten-second window of order time and province: orders, order totals and freight counted
    once per order, and the sum of line amounts."""
    return province_stats_from(order_wide(spark, root, as_of), size)


def province_stats_from(ow: DataFrame, size: int = 10) -> DataFrame:
    """``province_stats`` over given order-wide rows."""
    ow = ow.withColumn("window_start", _window_start(F.col("create_time"), size))
    per_order = ow.groupBy("window_start", "province_id", "order_id").agg(
        F.max("total_amount").alias("total_amount"), F.max("feight_fee").alias("feight_fee"),
        F.sum("split_total_amount").alias("detail_amount"), F.max("province_name").alias("province_name"))
    return per_order.groupBy("window_start", "province_id").agg(
        F.max("province_name").alias("province_name"), F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(MONEY).alias("order_amount"), F.sum("feight_fee").cast(MONEY).alias("freight_amount"),
        F.sum("detail_amount").cast(MONEY).alias("detail_amount"))


# --- app logs ----------------------------------------------------------------------------------------

def app_lines(spark, root) -> DataFrame:
    """The raw app log lines."""
    return read_table(spark, root, "app_log_lines")


def quarantine_app_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every line with ``is_dirty``: true unless the whole text is one valid JSON object."""
    return app_log.tag_dirty(app_lines(spark, root)).select("value", "is_dirty")


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the devices first seen on a day, the number and share seen again each number of days later."""
    log = app_log.parsed(app_lines(spark, root)).select("j.common.mid", F.to_date(F.timestamp_millis("j.ts")).alias("day"))
    days = log.where("mid is not null and day is not null").distinct()
    seen = days.join(days.groupBy("mid").agg(F.min("day").alias("first_day")), "mid")
    active = seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("active_count"))
    devices = active.where("days_later = 0").select("first_day", F.col("active_count").alias("device_count"))
    return active.join(devices, "first_day").select("first_day", "days_later", "device_count", "active_count",
                                                    (F.col("active_count") / F.col("device_count")).alias("retention"))


def repair_new_visitor(spark: SparkSession, root: str) -> DataFrame:
    """Good lines with the repaired new-visitor flag (only a device's first claim keeps '1')."""
    d = app_log.with_repaired_new_flag(app_log.parsed(app_lines(spark, root)))
    return d.select("mid", "ts", F.col("is_new_fixed").alias("is_new"), F.col("value").alias("line"))


def log_rows(spark, root) -> DataFrame:
    """Start, page and display rows of the good app log lines."""
    return app_log.log_rows(app_lines(spark, root))


def split_app_logs(spark: SparkSession, root: str) -> DataFrame:
    """Start, page and display rows of the good lines (see ``write_split_logs`` for the outputs)."""
    return log_rows(spark, root).select(*app_log.SPLIT_COLUMNS)


def write_split_logs(spark: SparkSession, root: str, out: str) -> None:
    """Write dirty lines unchanged and the start, page and display rows as separate outputs."""
    quarantine_app_logs(spark, root).where("is_dirty").select("value").write.mode("overwrite").json(f"{out}/dirty")
    split_app_logs(spark, root).write.mode("overwrite").partitionBy("route").parquet(f"{out}/rows")


def page_rows(spark, root) -> DataFrame:
    """Page rows of the app logs, repeated lines included."""
    return log_rows(spark, root).where(F.col("route") == "page")


def _is_entry(c="last_page_id") -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def distinct_page_rows(spark, root) -> DataFrame:
    """Page rows with identical repeated lines counted once (a copy keeping the new-visitor claim
    wins)."""
    return _distinct_pages(page_rows(spark, root))


def _distinct_pages(p: DataFrame) -> DataFrame:
    return p.groupBy("line").agg(F.max(F.struct("is_new", "mid", "ts", "page_id", "last_page_id", "item",
                                                "item_type", "during_time", "vc", "ch", "ar", "uid")).alias("r")) \
        .select("line", "r.*")


def daily_first_visits(spark: SparkSession, root: str) -> DataFrame:
    """The first entry page of every device and UTC day (smallest ts, ties by page id)."""
    return _first_visits(spark, root).select("mid", "day", "ts", "page_id")


def _first_visits(spark, root) -> DataFrame:
    return _first_visits_from(distinct_page_rows(spark, root))


def _first_visits_from(distinct_pages: DataFrame) -> DataFrame:
    p = distinct_pages.where(_is_entry())
    p = p.withColumn("day", F.to_date(F.timestamp_millis("ts")))
    first = p.groupBy("mid", "day").agg(F.min(F.struct("ts", "page_id", (-F.col("is_new").cast("int")).alias("n"),
                                                       "is_new", "vc", "ch", "ar")).alias("f"))
    return first.select("mid", "day", F.col("f.ts").alias("ts"), F.col("f.page_id").alias("page_id"),
                        F.col("f.is_new").alias("is_new"), F.col("f.vc").alias("vc"), F.col("f.ch").alias("ch"),
                        F.col("f.ar").alias("ar"))


def _bounce_rows(spark, root, within: int = 10_000, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    return _bounces_from(distinct_page_rows(spark, root), within, block_rows)


def _bounces_from(distinct_pages: DataFrame, within: int = 10_000, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    p = distinct_pages.withColumn("__entry", _is_entry())
    nxt = with_lookahead(p, ["mid"], [F.col("ts"), F.col("page_id")], F.floor(F.col("ts") / F.lit(3_600_000)),
                         ["ts", "__entry"], block_rows)
    bounce = F.col("__entry") & (F.col("ts_next").isNull() | F.col("__entry_next") |
                                 ((F.col("ts_next") - F.col("ts")) >= within))
    return nxt.where(bounce)


def bounces(spark: SparkSession, root: str, within: int = 10_000) -> DataFrame:
    """Entry pages after which the device's next page is another entry, comes ``within`` ms or
    more later, or never comes."""
    return _bounce_rows(spark, root, within).select("mid", "ts", "page_id")


def visitor_stats(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Ten-second visitor summary per app version, channel, area and new flag: first visits, page
    views, sessions (entry pages), bounces, time spent and latest time counted."""
    checkpoint_root(spark)
    return visitor_stats_from(page_rows(spark, root).checkpoint(eager=True), size)


def visitor_stats_from(pages: DataFrame, size: int = 10) -> DataFrame:
    """``visitor_stats`` over given page rows (repeated lines included)."""
    keys = ["vc", "ch", "ar", "is_new"]
    p = pages.select(*keys, "ts", F.lit(0).alias("uv"), F.lit(1).alias("pv"),
                                      F.when(_is_entry(), 1).otherwise(0).alias("sv"), F.lit(0).alias("bc"),
                                      F.coalesce("during_time", F.lit(0)).alias("dur"))
    uv = _first_visits_from(_distinct_pages(pages)).select(*keys, "ts", F.lit(1).alias("uv"), F.lit(0).alias("pv"),
                                           F.lit(0).alias("sv"), F.lit(0).alias("bc"), F.lit(0).cast("long").alias("dur"))
    b = _bounces_from(_distinct_pages(pages)).select(*keys, "ts", F.lit(0).alias("uv"), F.lit(0).alias("pv"), F.lit(0).alias("sv"),
                                         F.lit(1).alias("bc"), F.lit(0).cast("long").alias("dur"))
    u = p.unionByName(uv).unionByName(b)
    ws = floor_to(F.col("ts"), size * 1000)
    agg = u.groupBy(ws.alias("ws"), *keys).agg(
        F.sum("uv").cast("long").alias("uv_count"), F.sum("pv").cast("long").alias("pv_count"),
        F.sum("sv").cast("long").alias("session_count"), F.sum("bc").cast("long").alias("bounce_count"),
        F.sum("dur").cast("long").alias("dur_sum"), F.max("ts").alias("latest_ts"))
    return agg.select(F.timestamp_millis("ws").alias("window_start"),
                      F.timestamp_millis(F.col("ws") + size * 1000).alias("window_end"), *keys, "uv_count", "pv_count",
                      "session_count", "bounce_count", "dur_sum", "latest_ts")


def page_duration_means(spark: SparkSession, root: str) -> DataFrame:
    """Per page type: rows with a duration, the truncated integer mean and the exact mean."""
    p = page_rows(spark, root).where(F.col("during_time").isNotNull())
    a = p.groupBy("page_id").agg(F.count(F.lit(1)).alias("row_count"), F.sum("during_time").alias("s"))
    return a.select("page_id", "row_count", F.expr("s div row_count").cast("long").alias("mean_trunc"),
                    (F.col("s") / F.col("row_count")).alias("mean"))


def merge_page_count_maps(spark: SparkSession, root: str, split_at: str = "2026-03-08 00:00:00") -> DataFrame:
    """Per device: page-count maps of the two weeks around ``split_at`` (UTC) and their merge, which
    adds the counts of pages present in both."""
    cut = int(_dt.datetime.fromisoformat(split_at).replace(tzinfo=_dt.timezone.utc).timestamp() * 1000)
    p = page_rows(spark, root).withColumn("wk", F.when(F.col("ts") < cut, 1).otherwise(2))
    counts = p.groupBy("mid", "wk", "page_id").agg(F.count(F.lit(1)).alias("n"))
    empty = F.create_map().cast("map<string,bigint>")

    def week(k):
        return F.coalesce(F.map_from_entries(F.filter(F.collect_list(F.struct(
            F.when(F.col("wk") == k, F.col("page_id")).alias("k"), F.col("n").alias("v"))),
            lambda e: e["k"].isNotNull())), empty)
    maps = counts.where(F.col("page_id").isNotNull()).groupBy("mid").agg(week(1).alias("week1"), week(2).alias("week2"))
    merged = F.map_zip_with("week1", "week2", lambda k, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    return maps.select("mid", "week1", "week2", merged.cast("map<string,bigint>").alias("merged"))


def search_items(spark, root) -> DataFrame:
    """Search page rows (``last_page_id = 'search'`` with an item), identical lines once."""
    return distinct_page_rows(spark, root).where((F.col("last_page_id") == "search") & F.col("item").isNotNull())


def keyword_stats(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Ten-second keyword counts of searches: tokens are maximal runs of letters and digits,
    lower-cased."""
    return keyword_stats_from(distinct_page_rows(spark, root), size)


def keyword_stats_from(distinct_pages: DataFrame, size: int = 10) -> DataFrame:
    """``keyword_stats`` over given page rows with identical lines counted once."""
    items = distinct_pages.where((F.col("last_page_id") == "search") & F.col("item").isNotNull())
    s = items.select("ts", F.explode(letter_digit_tokens(F.col("item"))).alias("keyword"))
    ws = floor_to(F.col("ts"), size * 1000)
    a = s.groupBy(ws.alias("ws"), "keyword").agg(F.count(F.lit(1)).alias("keyword_count"))
    return a.select(F.timestamp_millis("ws").alias("window_start"),
                    F.timestamp_millis(F.col("ws") + size * 1000).alias("window_end"), "keyword", "keyword_count",
                    F.lit("search").alias("source"))


def dictionary_tokens_from(items: DataFrame, dictionary: DataFrame, item_col: str = "item") -> DataFrame:
    """Dictionary segmentation of text without spaces: every substring of a letter-digit run of the
    lower-cased item that is a dictionary word, overlapping matches included, with its 0-based
    start.

    A word is filed under its longest beginning of 1, 2, 4, 8, ... characters.  Each place of an item looks up its own
    beginnings of those lengths, and what is filed there is compared in full, so rows grow with the logarithm of the
    longest word only."""
    word = F.lower("word")
    words = dictionary.select(word.alias("token"), F.length(word).alias("size")).where((F.col("size") > 0) & word.rlike(r"^[\p{L}\p{Nd}]+$")) \
        .distinct().withColumn("head", F.expr("substring(token, 1, shiftleft(1, cast(floor(log2(size)) as int)))"))
    longest = words.agg(F.max("size").alias("longest")).scalar()
    low, s = F.col("low"), F.col("s")
    places = items.select(F.col(item_col).alias("item"), F.lower(item_col).alias("low")).where(F.length("low") > 0) \
        .withColumn("s", F.explode(F.sequence(F.lit(1), F.length("low"))))
    lengths = F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda n: n <= F.length("low") - s + 1)
    heads = places.withColumn("n", F.explode(lengths)).where(F.col("n") <= longest).withColumn("head", low.substr(s, F.col("n")))
    return heads.join(words, "head").where(low.substr(s, F.col("size")) == F.col("token")).select("item", "token", (s - 1).cast("int").alias("start"))


def keyword_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """A dictionary derived from the logs: every keyword token of the searches."""
    s = search_items(spark, root)
    return s.select(F.explode(letter_digit_tokens(F.col("item"))).alias("word")).distinct()


def dictionary_tokens(spark: SparkSession, root: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Dictionary tokens of every search item (identical lines once); the default dictionary is
    ``keyword_dictionary``."""
    items = search_items(spark, root).select("item")
    return dictionary_tokens_from(items, keyword_dictionary(spark, root) if dictionary is None else dictionary)


# --- product summary --------------------------------------------------------------------------------------

def product_stats(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Ten-second product summary per SKU from clicks, displays, favourites, carts, orders,
    payments, refunds and comments, with product dimension names.  Order lines are counted before any dimension is looked up."""
    inserts = fact_inserts(spark, root, materialize=True)
    dims = _dim_tables(spark, root)
    ow = order_lines(orders(spark, root, inserts), details(spark, root, inserts))
    pw = payment_wide_from(payments(spark, root, inserts), ow)
    return product_stats_from(log_rows(spark, root), inserts, dims, ow, pw, size)


def product_stats_from(rows: DataFrame, inserts: DataFrame, dims: dict, ow: DataFrame, pw: DataFrame,
                       size: int = 10) -> DataFrame:
    """``product_stats`` over given log rows, fact inserts, dimension tables and wide rows."""
    zero_m = F.lit(0).cast(MONEY)

    def frame(df, ts_sec, **vals):
        cols = {"click": 0, "display": 0, "favor": 0, "cart": 0, "sku_num": 0, "comment": 0, "good": 0}
        out = [F.timestamp_seconds(floor_to(ts_sec, size)).alias("window_start"), F.col("sku_id")]
        for k, dflt in cols.items():
            out.append((vals.get(k, F.lit(dflt))).cast("long").alias(k))
        for k in ["order_amount", "payment_amount", "refund_amount"]:
            out.append(vals.get(k, zero_m).cast(MONEY).alias(k))
        for k in ["order_oid", "paid_oid", "refund_oid"]:
            out.append(vals.get(k, F.lit(None).cast("long")).alias(k))
        return df.select(*out)

    ms = F.floor(F.col("ts") / 1000)
    is_click = (F.col("route") == "page") & (F.col("page_id") == "good_detail")
    is_display = F.col("route") == "display"
    seen = rows.where((F.col("item_type") == "sku_id") & (is_click | is_display)) \
        .withColumn("sku_id", F.col("item").try_cast("bigint"))
    def facts(table, *cols):
        d = inserts.where(F.col("table_name") == table)
        return d.select(*cols, F.unix_seconds(utc_time("create_time")).alias("sec"))
    favors = facts("favor_info", field("sku_id", "bigint").alias("sku_id"))
    carts = facts("cart_info", field("sku_id", "bigint").alias("sku_id"))
    refunds = facts("order_refund_info", field("sku_id", "bigint").alias("sku_id"),
                    field("order_id", "bigint").alias("oid"), field("refund_amount", MONEY).alias("amt"))
    comments = facts("comment_info", field("sku_id", "bigint").alias("sku_id"), field("appraise").alias("appraise"))
    parts = [
        frame(seen, ms, click=is_click.cast("int"), display=is_display.cast("int")),
        frame(favors, F.col("sec"), favor=F.lit(1)),
        frame(carts, F.col("sec"), cart=F.lit(1)),
        frame(ow, F.unix_seconds("create_time"), sku_num=F.col("sku_num"), order_amount=F.col("split_total_amount"),
              order_oid=F.col("order_id")),
        frame(pw, F.unix_seconds("payment_time"), payment_amount=F.col("split_total_amount"),
              paid_oid=F.col("order_id")),
        frame(refunds, F.col("sec"), refund_amount=F.col("amt"), refund_oid=F.col("oid")),
        frame(comments, F.col("sec"), comment=F.lit(1),
              good=F.when(F.col("appraise") == GOOD_COMMENT, 1).otherwise(0)),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    # a row has one order id at most, so once the rows of each order are one, its orders are counted like rows
    oids = ["order_oid", "paid_oid", "refund_oid"]
    values = [c for c in u.columns if c not in ("window_start", "sku_id", *oids)]
    per_order = u.where(F.col("sku_id").isNotNull()).groupBy("window_start", "sku_id", *oids).agg(*[F.sum(c).alias(c) for c in values])
    agg = per_order.groupBy("window_start", "sku_id").agg(
        F.sum("click").alias("click_count"), F.sum("display").alias("display_count"),
        F.sum("favor").alias("favor_count"), F.sum("cart").alias("cart_count"),
        F.sum("sku_num").alias("order_sku_num"), F.sum("order_amount").cast(MONEY).alias("order_amount"),
        F.count("order_oid").alias("order_count"), F.sum("payment_amount").cast(MONEY).alias("payment_amount"),
        F.count("paid_oid").alias("paid_order_count"), F.sum("refund_amount").cast(MONEY).alias("refund_amount"),
        F.count("refund_oid").alias("refund_order_count"), F.sum("comment").alias("comment_count"),
        F.sum("good").alias("good_comment_count"))
    named = (agg.join(dims["sku"].select(F.col("id").alias("__sid"), "sku_name", "spu_id", "tm_id", "category3_id"),
                      F.col("sku_id").cast("string") == F.col("__sid"), "left")
             .join(dims["spu"].select(F.col("id").alias("spu_id"), "spu_name"), "spu_id", "left")
             .join(dims["trademark"].select(F.col("id").alias("tm_id"), "tm_name"), "tm_id", "left")
             .join(dims["category3"].select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name")),
                   "category3_id", "left"))
    return named.select("window_start", "sku_id", "sku_name", "spu_name", "tm_name", "category3_name",
                        *[F.col(c).cast("long").alias(c) for c in ["click_count", "display_count", "favor_count",
                                                                   "cart_count", "order_sku_num"]],
                        "order_amount", F.col("order_count").cast("long").alias("order_count"), "payment_amount",
                        F.col("paid_order_count").cast("long").alias("paid_order_count"), "refund_amount",
                        F.col("refund_order_count").cast("long").alias("refund_order_count"),
                        F.col("comment_count").cast("long").alias("comment_count"),
                        F.col("good_comment_count").cast("long").alias("good_comment_count"))


def append_product_stats(spark: SparkSession, root: str, table_path: str | None = None) -> str:
    """Append the product summary to a stored table (Parquet folder); returns its path."""
    path = table_path or work_path(spark, "product-stats")
    product_stats(spark, root).write.mode("append").parquet(path)
    return path


# --- expected-result SQL (DuckDB) for the tests --------------------------------------------------------------

_DETAILS = """
with d as (select distinct after from db_changes where topic = 'cdc.shop.order_detail' and op = 'create'),
x as (select (after->>'id')::bigint as detail_id, (after->>'order_id')::bigint as order_id,
             (after->>'sku_id')::bigint as sku_id, (after->>'order_price')::decimal(18,2) as order_price from d)
"""

DEAREST_LINE_PER_ORDER_SQL = _DETAILS + """
select order_id, detail_id, sku_id, order_price from (
  select *, row_number() over (partition by order_id order by order_price desc nulls last, detail_id) as k from x)
where k = 1
"""

LATEST_USER_PROFILES_SQL = """
with u as (select (after->>'id')::bigint as id, after->>'login_name' as login_name, after->>'birthday' as birthday,
                  after->>'gender' as gender, ts_ms
           from db_changes where topic = 'cdc.shop.user_info' and op in ('create', 'update') and after is not null)
select id, arg_max(login_name, (ts_ms, login_name, gender)) as login_name,
       arg_max(birthday, (ts_ms, login_name, gender)) as birthday, arg_max(gender, (ts_ms, login_name, gender)) as gender
from u where id is not null group by id
"""

QUARANTINE_APP_LOGS_SQL = """
select value, not (case when json_valid(value) then json_type(value) = 'OBJECT' else false end) as is_dirty
from app_log_lines
"""

_PAGE_LINES = """
with g as (select value from app_log_lines
           where case when json_valid(value) then json_type(value) = 'OBJECT' else false end),
pg as (select value, value->'common'->>'mid' as mid, (value->>'ts')::bigint as ts,
              value->'page'->>'page_id' as page_id, value->'page'->>'last_page_id' as last_page_id,
              value->'page'->>'item' as item, (value->'page'->>'during_time')::bigint as during_time
       from g where json_type(value, '$.page') = 'OBJECT'
         and coalesce(json_type(value, '$.start'), 'NULL') = 'NULL')
"""

PAGE_DURATION_MEANS_SQL = _PAGE_LINES + """
select page_id, count(*) as row_count, (sum(during_time) // count(*))::bigint as mean_trunc,
       sum(during_time) / count(*) as mean
from pg where during_time is not null group by page_id
"""

DAILY_FIRST_VISITS_SQL = _PAGE_LINES + """,
e as (select distinct * from pg where last_page_id is null or last_page_id = '')
select mid, make_date(1970, 1, 1) + (ts // 86400000)::int as day, min(ts) as ts, arg_min(page_id, (ts, page_id)) as page_id
from e group by mid, ts // 86400000
"""

BOUNCES_SQL = _PAGE_LINES + """,
u as (select distinct * from pg),
n as (select mid, ts, page_id, (last_page_id is null or last_page_id = '') as entry,
             lead(ts) over w as nts, lead(last_page_id is null or last_page_id = '') over w as nentry
      from u window w as (partition by mid order by ts, page_id))
select mid, ts, page_id from n where entry and (nts is null or nentry or nts - ts >= 10000)
"""

KEYWORD_STATS_SQL = _PAGE_LINES + """,
s as (select ts, unnest(regexp_extract_all(item, '[\\p{L}\\p{Nd}]+')) as tok
      from (select distinct * from pg) where last_page_id = 'search' and item is not null)
select make_timestamp((ts // 10000) * 10000 * 1000) as window_start,
       make_timestamp(((ts // 10000) * 10000 + 10000) * 1000) as window_end, lower(tok) as keyword,
       count(*) as keyword_count, 'search' as source
from s group by all
"""

MERGE_PAGE_COUNT_MAPS_SQL = _PAGE_LINES + """,
c as (select mid, case when ts < 1772928000000 then 1 else 2 end as wk, page_id, count(*) as n
      from pg where page_id is not null group by all),
t as (select mid, page_id, sum(n)::bigint as n from c group by all),
m as (select mid, map_from_entries(list((page_id, n))) as merged from t group by mid)
select c.mid,
       coalesce(map_from_entries(list((page_id, n)) filter (where wk = 1)), MAP {}) as week1,
       coalesce(map_from_entries(list((page_id, n)) filter (where wk = 2)), MAP {}) as week2,
       max(m.merged) as merged
from c join m on c.mid is not distinct from m.mid group by c.mid
"""

BOUGHT_TOGETHER_SQL = _DETAILS + """
, h as (select distinct order_id, sku_id from x where order_id is not null and sku_id is not null),
e as (select sku_id, count(*) as n from h group by all)
select a.sku_id as sku_a, b.sku_id as sku_b, count(*) as pair_orders, any_value(ea.n) as orders_a, any_value(eb.n) as orders_b,
       count(*)::double * (select count(distinct order_id) from h) / any_value(ea.n) / any_value(eb.n) as lift
from h a join h b on a.order_id = b.order_id and a.sku_id < b.sku_id
join e ea on ea.sku_id = a.sku_id join e eb on eb.sku_id = b.sku_id group by all
"""

DEVICE_RETENTION_SQL = """
with d as (select distinct value->'common'->>'mid' as mid, make_timestamp((value->>'ts')::bigint * 1000)::date as day
           from (select case when json_valid(value) then value end as value from app_log_lines) where json_type(value) = 'OBJECT'),
f as (select mid, day, min(day) over (partition by mid) as first_day from d where mid is not null and day is not null),
a as (select first_day, (day - first_day)::int as days_later, count(*) as active_count from f group by all)
select first_day, days_later, n as device_count, active_count, active_count / n as retention
from a join (select first_day, active_count as n from a where days_later = 0) using (first_day)
"""
