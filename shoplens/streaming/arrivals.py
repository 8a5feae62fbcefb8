"""Order lines enriched with the dimension values that held when they arrived.

Every dimension keeps its history: which values a row had from when to when.  An order line is looked up at the time it arrived, so a
price group renamed later shows in later lines only, and a line that is worked out again gets the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import work_path
from shoplens.sources.changes import field, image, utc_time
from shoplens.sources.files import serialise_topics
from shoplens.sources.tables import read_table_stream
from shoplens.streaming.tables import StoredTable, newest

#: What is looked up: the line's column that holds the row's id, the dimension table, and its columns with their names in the line.
#: The last three follow the ids that the product has at that time.
LOOKUPS = [
    ("user_id", "dim_user_info", {"birthday": "birthday", "gender": "user_gender"}),
    ("province_id", "dim_base_province", {"name": "province_name"}),
    ("sku_id", "dim_sku_info", {"sku_name": "sku_name", "spu_id": "spu_id", "tm_id": "tm_id", "category3_id": "category3_id"}),
    ("spu_id", "dim_spu_info", {"spu_name": "spu_name"}),
    ("tm_id", "dim_base_trademark", {"tm_name": "tm_name"}),
    ("category3_id", "dim_base_category3", {"name": "category3_name"}),
]

COLUMNS = ("detail_id bigint, order_id bigint, arrived_ms bigint, user_id bigint, user_age int, user_gender string, province_id bigint, "
           "province_name string, sku_id bigint, sku_name string, spu_name string, tm_name string, category3_name string")


def history(cells: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row for each time at which a row of the dimension changed: ``id``, ``since``, ``until`` (null for the last) and the values
    that held.  ``cells`` has a row for each changed column (``sink_table``, ``id``, ``column_name``, ``ts_ms``, ``value``)."""
    own = cells.where((F.col("sink_table") == table) & F.col("column_name").isin(columns))
    steps = own.groupBy("id", "ts_ms").agg(*(F.max(F.when(F.col("column_name") == c, F.struct("ts_ms", "value"))).alias(c) for c in columns))
    order = Window.partitionBy("id").orderBy("ts_ms")
    return steps.select("id", F.col("ts_ms").alias("since"), F.lead("ts_ms").over(order).alias("until"),
                        *(F.max(c).over(order)["value"].alias(c) for c in columns))


def look_up(lines: DataFrame, cells: DataFrame, key: str, table: str, columns: dict[str, str]) -> DataFrame:
    """Add the ``columns`` of a dimension as they were at ``arrived_ms``; null where the row wasn't known by then."""
    values = history(cells, table, list(columns)).select("id", "since", "until", *(F.col(c).alias(f"__{name}") for c, name in columns.items()))
    held = (F.col(key).cast("string") == F.col("id")) & (F.col("since") <= F.col("arrived_ms")) & (F.col("until").isNull() | (F.col("arrived_ms") < F.col("until")))
    return lines.join(values, held, "left").select(*lines.columns, *(F.col(f"__{name}").alias(name) for name in columns.values()))


def order_lines(orders: DataFrame, details: DataFrame, within: int = 5) -> DataFrame:
    """The details joined with their order, if created within some seconds of it, with ``arrived_ms``, when the later of both came, and
    ``batch``, the one with which the line became complete.  Both inputs have ``order_id``, ``ts_ms``, ``batch`` and the ``after``
    image as text, details also ``detail_id``."""
    o = orders.select("order_id", "ts_ms", "batch", image("after").alias("after")).select(
        "order_id", F.struct("ts_ms", "batch").alias("o"), field("user_id", "bigint").alias("user_id"), field("province_id", "bigint").alias("province_id"),
        F.unix_seconds(utc_time("create_time")).alias("ordered"))
    d = details.select("order_id", "detail_id", "ts_ms", "batch", image("after").alias("after")).select(
        "order_id", "detail_id", F.struct("ts_ms", "batch").alias("d"), field("sku_id", "bigint").alias("sku_id"), F.unix_seconds(utc_time("create_time")).alias("created"))
    return o.join(d, "order_id").where(F.abs(F.col("ordered") - F.col("created")) <= within).select(
        "order_id", "detail_id", "user_id", "province_id", "sku_id", F.greatest("o.ts_ms", "d.ts_ms").alias("arrived_ms"), F.greatest("o.batch", "d.batch").alias("batch"))


def enriched(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Order lines with the dimension values that held at their arrival."""
    for lookup in LOOKUPS:
        lines = look_up(lines, cells, *lookup)
    days = F.datediff(F.to_date(F.timestamp_millis("arrived_ms")), F.try_to_date("birthday"))
    return lines.withColumn("user_age", (days / 365).cast("int")).select(*(c.split()[0] for c in COLUMNS.split(", ")))


class Arrivals:
    """What the job knows after each batch, in stored tables below ``path``: the routing rules, the history of all dimensions, and the first insert of
    each order and order line.  A change is routed by the newest rules known when it comes.  An order line belongs to the order that its
    first insert names."""

    def __init__(self, spark: SparkSession, path: str, topic: str):
        self.topic = topic
        self.rules = StoredTable(spark, f"{path}/rules", "source_table string, operate_type string, ts_ms bigint, rule string", ["source_table"], buckets=1)
        self.cells = StoredTable(spark, f"{path}/history", "sink_table string, id string, column_name string, ts_ms bigint, value string", ["id"], parts="sink_table")
        self.orders = StoredTable(spark, f"{path}/orders", "order_id bigint, ts_ms bigint, after string, batch bigint", ["order_id"])
        self.details = StoredTable(spark, f"{path}/details", "order_id bigint, detail_id bigint, ts_ms bigint, after string, batch bigint", ["order_id"])

    def _dimension_cells(self, changes: DataFrame) -> DataFrame:
        """The dimension columns that a batch of changes sets."""
        rules = self.rules.read().select("source_table", "operate_type", image("rule").alias("r")).where("r.sink_type = 'hbase'")
        kept = F.transform(F.split(F.coalesce("r.sink_columns", F.lit("")), ",", -1), lambda c: F.trim(c))
        routed = changes.join(rules, (F.col("table_name") == F.col("source_table")) & (F.col("type") == F.col("operate_type"))) \
            .select(F.col("r.sink_table").alias("sink_table"), F.coalesce("r.sink_pk", F.lit("id")).alias("key"), "ts_ms", kept.alias("kept"), image("after").alias("after"))
        data = F.map_filter("after", lambda name, _: F.array_contains("kept", name))
        return routed.withColumn("data", data).select("sink_table", F.expr("data[key]").alias("id"), F.explode("data").alias("column_name", "value"), "ts_ms").where("id is not null")

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        """Take in a batch of raw changes and write the order lines that became complete with it to the topic's folder of the batch."""
        names = F.split("topic", r"\.", -1)
        rows = raw.select(F.try_element_at(names, F.lit(2)).alias("database"), F.try_element_at(names, F.lit(3)).alias("table_name"),
                          F.when(F.col("op") == "create", "insert").otherwise(F.col("op")).alias("type"), "after", "ts_ms")
        rules = rows.where("database = 'shop_config' and table_name = 'table_process'").withColumn("r", image("after"))
        self.rules.merge(rules.select("r.source_table", "r.operate_type", "ts_ms", F.col("after").alias("rule")), newest(["source_table", "operate_type"], ["ts_ms", "rule"]))
        changes = rows.where("database = 'shop' and type != 'delete'")
        self.cells.merge(self._dimension_cells(changes), lambda stored, batch: stored.unionByName(batch).distinct())

        def first(*keys: str):
            def combine(stored: DataFrame, batch: DataFrame) -> DataFrame:
                return stored.unionByName(batch).groupBy(*keys).agg(F.min(F.struct("ts_ms", "after", "batch")).alias("f")).select(*keys, "f.*")
            return combine

        def inserted(table: str, **ids: str) -> DataFrame:
            found = changes.where((F.col("table_name") == table) & (F.col("type") == "insert")).withColumn("own", image("after"))
            return found.select(*(F.col("own")[name].try_cast("bigint").alias(column) for column, name in ids.items()), "ts_ms", "after", F.lit(batch_id).cast("bigint").alias("batch")).where(" and ".join(f"{c} is not null" for c in ids))

        orders, details = inserted("order_info", order_id="id"), inserted("order_detail", order_id="order_id", detail_id="id")
        self.orders.merge(orders, first("order_id"))
        self.details.merge(details, first("order_id", "detail_id"))
        touched = orders.select("order_id").union(details.select("order_id")).distinct()
        lines = order_lines(self.orders.near(touched), self.details.near(touched)).where(F.col("batch") == batch_id)
        serialise_topics(enriched(lines, self.cells.read()), "order_wide").write.mode("overwrite").json(f"{self.topic}/batch_id={batch_id}")


def read_lines(spark: SparkSession, topic: str) -> DataFrame:
    """The order lines in the topic."""
    values = spark.read.schema("value string").json(topic)
    return values.select(F.from_json("value", COLUMNS).alias("line")).select("line.*")


def arrivals_stream(spark: SparkSession, root: str, path: str, topic: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Follow the change feed and write order lines to the topic until all that is there has been read."""
    state = Arrivals(spark, path, topic)
    read_table_stream(spark, root, "db_changes", max_files_per_trigger).writeStream.foreachBatch(state.apply) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def order_wide_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Follow the change feed and return the order lines written to the topic."""
    path = work_path(spark, "arrivals")
    arrivals_stream(spark, root, f"{path}/state", f"{path}/topic", f"{path}/checkpoint")
    return read_lines(spark, f"{path}/topic")
