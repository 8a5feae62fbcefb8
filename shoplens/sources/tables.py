"""Declared schemas of the raw tables and readers for batch and streaming use.

Every table is read with an explicit schema, so a reader never infers types and a streaming
reader is possible on the same folder.  The tables are the raw feeds of a shop: behaviour events,
web-server lines, logins, order and receipt events, ad clicks, app log lines, captured database
changes, sensor readings, site actions, micro-blog actions and a small city dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.session import apply_job_conf

SCHEMAS: dict[str, T.StructType] = {
    "behavior_log": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()), T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType())]),
    "access_lines": T.StructType([T.StructField("line", T.StringType())]),
    "login_events": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("ip", T.StringType()),
        T.StructField("state", T.StringType()), T.StructField("ts", T.LongType())]),
    "order_events": T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()), T.StructField("ts", T.LongType())]),
    "receipt_events": T.StructType([
        T.StructField("tx_id", T.StringType()), T.StructField("channel", T.StringType()),
        T.StructField("ts", T.LongType())]),
    "ad_clicks": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("ad_id", T.LongType()),
        T.StructField("area", T.StringType()), T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("ts", T.LongType())]),
    "app_log_lines": T.StructType([T.StructField("value", T.StringType())]),
    "db_changes": T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("op", T.StringType()),
        T.StructField("before", T.StringType()), T.StructField("after", T.StringType()),
        T.StructField("ts_ms", T.LongType())]),
    "sensor_readings": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
        T.StructField("temperature", T.DoubleType())]),
    "visit_actions": T.StructType([
        T.StructField("date", T.StringType()), T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()), T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()), T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()), T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()), T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()), T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType())]),
    "social_actions": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("action", T.StringType()),
        T.StructField("target_id", T.LongType()), T.StructField("content", T.StringType()),
        T.StructField("ts", T.LongType())]),
    "marketing_events": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()), T.StructField("ts", T.LongType())]),
    "city_info": T.StructType([
        T.StructField("city_id", T.LongType()), T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType())]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below the input folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema (column pruning and filter pushdown
    reach the Parquet scan because only declared columns are requested).  All event times of the
    feeds are UTC, so the session clock is pinned to UTC."""
    apply_job_conf(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw table with its declared schema.  A table stored as a folder is
    watched as is; a table stored as a single file is watched through its parent folder with a
    file-name filter (file-stream sources need a folder)."""
    apply_job_conf(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
