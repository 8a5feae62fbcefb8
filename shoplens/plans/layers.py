"""The layered warehouse run as one batch job.

Each layer is computed once and stored as a table under ``out``, and every later layer reads the
stored one, so the change feed and the app logs are parsed once however many summaries use them:

* ``changes``       normalised change rows, by database and table;
* ``routed``        changes with a rule, by kind of sink and table, so each fact has a table of its own;
* ``dimensions``    current dimension values, by dimension table, and ``dimension_options``, each table's key and options;
* ``fact_inserts``  distinct inserted fact images, by table;
* ``log_rows``      start, page and display rows of the app logs, by kind; ``dirty`` lines apart;
* ``order_wide`` and ``payment_wide``;
* ``first_visits`` and ``bounces``;
* ``summaries/<name>`` for the visitor, product, province and keyword summaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import warehouse as wh
from shoplens.session import work_path
from shoplens.sources import app_log, changes

#: The stored layers by the names of the queries whose rows they hold.
LAYERS = {"split_app_logs": "log_rows", "daily_first_visits": "first_visits", "bounces": "bounces", "normalize_changes": "changes", "route_changes": "routed",
          "maintain_dimensions": "dimensions", "order_wide": "order_wide", "payment_wide": "payment_wide"}

#: Key columns of the summaries, with their types.
KEYS = {"window_start": "timestamp", "vc": "string", "ch": "string", "ar": "string", "is_new": "string", "sku_id": "bigint", "province_id": "bigint", "keyword": "string"}

NUMBERS = ("int", "bigint", "double", "decimal")


def _store(df: DataFrame, path: str, partition_by: list | None = None) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_warehouse_layers(spark: SparkSession, root: str, out: str, as_of: str = wh.DEFAULT_AS_OF,
                           size: int = 10) -> dict:
    """Build every warehouse layer from the raw tables in ``root`` into ``out``; returns the path
    of each stored layer."""
    paths = {name: f"{out.rstrip('/')}/{name}" for name in [
        "changes", "routed", "dimensions", "dimension_options", "fact_inserts", "log_rows", "dirty", "order_wide", "payment_wide",
        "first_visits", "bounces"]}
    raw = wh.raw_changes(spark, root)
    normalized = _store(changes.normalize(raw), paths["changes"], ["database", "table_name"])
    rules = wh.routing_rules_from(normalized)
    routed = _store(wh.routed_changes_from(normalized, rules), paths["routed"], ["sink_type", "sink_table"])
    dims_long = _store(wh.dimensions_from(routed), paths["dimensions"], ["sink_table"])
    _store(rules.where("sink_type = 'hbase'").select("sink_table", "sink_pk", "sink_extend").distinct(), paths["dimension_options"])
    dims = wh.dim_tables_from(dims_long)
    inserts = _store(wh.fact_inserts(spark, root), paths["fact_inserts"], ["table_name"])
    lines = wh.app_lines(spark, root)
    _store(app_log.tag_dirty(lines).where("is_dirty").select("value"), paths["dirty"])
    rows = _store(app_log.log_rows(lines), paths["log_rows"], ["route"])
    ow = _store(wh.order_wide_from(wh.orders(spark, root, inserts), wh.details(spark, root, inserts), dims, as_of),
                paths["order_wide"])
    pw = _store(wh.payment_wide_from(wh.payments(spark, root, inserts), ow), paths["payment_wide"])
    pages = rows.where(F.col("route") == "page")
    distinct_pages = wh._distinct_pages(pages)
    _store(wh._first_visits_from(distinct_pages), paths["first_visits"])
    _store(wh._bounces_from(distinct_pages), paths["bounces"])
    summaries = {
        "visitor_stats": wh.visitor_stats_from(pages, size),
        "product_stats": wh.product_stats_from(rows, inserts, dims, ow, pw, size),
        "province_stats": wh.province_stats_from(ow, size),
        "keyword_stats": wh.keyword_stats_from(distinct_pages, size),
    }
    for name, df in summaries.items():
        paths[name] = f"{out.rstrip('/')}/summaries/{name}"
        _store(df, paths[name])
    return paths


def warehouse_layers(spark: SparkSession, root: str) -> DataFrame:
    """Build all layers and summaries, and return the summaries in long form with the size of each layer: ``name``, the summary's key
    columns, ``measure`` and ``value``.  Values that are null or zero are left out."""
    paths = build_warehouse_layers(spark, root, work_path(spark, "warehouse"))

    def in_long_form(df: DataFrame, name: str) -> DataFrame:
        measures = [c for c, kind in df.dtypes if c not in KEYS and kind.startswith(NUMBERS)]
        values = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(38,2)").alias("value")) for c in measures)))
        keys = [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in KEYS.items()]
        return df.select(F.lit(name).alias("name"), *keys, values.alias("m")).select("name", *KEYS, "m.*").where("value != 0")

    rows = [in_long_form(spark.read.parquet(paths[name]), name) for name in ("visitor_stats", "product_stats", "province_stats", "keyword_stats")]
    rows += [in_long_form(spark.read.parquet(paths[layer]).agg(F.count("*").alias("rows")), name) for name, layer in LAYERS.items()]
    return reduce(DataFrame.unionByName, rows)
