"""Generic file sources and sinks: text lines, whole files, delimited text, JSON lines, key-value
lines, serialised topics, rule-routed outputs and search-index documents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, paths, line_sep: str = "\n") -> DataFrame:
    """Lines of a file, folder or glob with the name of the file each came from."""
    df = spark.read.option("lineSep", line_sep).text(paths)
    return df.select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``(path, content)`` row per file."""
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Typed rows of delimited text (comma, tab, space, underscore ...).  Extra trailing fields are
    ignored; rows that do not convert get NULLs in the failing fields."""
    return spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE").csv(path)


def ddl(schema: T.StructType) -> str:
    """The schema as text, which functions that parse a column ask for."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",", col: str = "value") -> DataFrame:
    """The streaming-friendly form of ``read_delimited``: ``from_csv`` on a text column."""
    return lines.select(F.from_csv(F.col(col), ddl(schema), {"sep": sep}).alias("r")).select("r.*")


def read_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON lines as a table with a declared schema."""
    return spark.read.schema(schema).json(path)


def key_value(lines: DataFrame, sep: str = " ", col: str = "line") -> DataFrame:
    """Split each line at the first ``sep``: ``(key, value)``; a line without it is all key."""
    parts = F.split(F.col(col), _regex_quote(sep), 2)
    return lines.select(parts[0].alias("key"), F.try_element_at(parts, F.lit(2)).alias("value"))


def lines_per_key(lines: DataFrame, sep: str = " ", col: str = "line") -> DataFrame:
    """Lines counted per key of ``key_value``."""
    return key_value(lines, sep, col).groupBy("key").agg(F.count(F.lit(1)).alias("line_count"))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\/" else ch for ch in text)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False, mode: str = "overwrite") -> None:
    """Write a result as delimited text."""
    df.write.mode(mode).option("sep", sep).option("header", header).csv(path)


def serialise_topics(df: DataFrame, topic: Column | str, key: Column | None = None) -> DataFrame:
    """Rows as ``(topic, key, value)`` message records: the value is the row as JSON; ``topic`` is
    a fixed name or a per-row column."""
    t = F.lit(topic) if isinstance(topic, str) else topic
    payload = [c for c in df.columns]
    return df.select(t.alias("topic"), (key if key is not None else F.lit(None).cast("string")).alias("key"),
                     F.to_json(F.struct(*payload)).alias("value"))


def write_topics(df: DataFrame, path: str, topic: Column | str, key: Column | None = None) -> None:
    """Write message records as JSON lines with one folder per topic (the file stand-in for a
    message-queue sink; a Kafka sink takes the same ``topic, key, value`` columns)."""
    serialise_topics(df, topic, key).write.mode("append").partitionBy("topic").json(path)


def route_column(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """A bucket column from ordered ``(predicate, bucket)`` rules; the first match wins."""
    out = None
    for pred, bucket in rules:
        out = F.when(pred, bucket) if out is None else out.when(pred, bucket)
    return F.lit(default) if out is None else out.otherwise(default)


def write_by_rule(df: DataFrame, path: str, rules: Sequence[tuple[Column, str]], default: str,
                  fmt: str = "parquet") -> DataFrame:
    """Route rows to outputs by rule, one folder per bucket; returns the routed rows."""
    routed = df.withColumn("bucket", route_column(rules, default))
    routed.write.mode("overwrite").partitionBy("bucket").format(fmt).save(path)
    return routed


def phone_prefix_rules(col: str = "phone") -> list:
    """The phone-prefix routing of the traffic reports: prefixes 136, 137, 138 and 139 go to
    outputs 0 to 3, all others to 4."""
    return [(F.col(col).startswith("136"), "0"), (F.col(col).startswith("137"), "1"),
            (F.col(col).startswith("138"), "2"), (F.col(col).startswith("139"), "3")]


def export_documents(df: DataFrame, index: str, fields: Sequence[str]) -> DataFrame:
    """One search-index document per row, all values as strings: ``(index_name, doc)``."""
    doc = F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in fields]))
    return df.select(F.lit(index).alias("index_name"), doc.alias("doc"))


def newest_file(spark: SparkSession, path: str) -> datetime | None:
    """When the newest file of a folder was last modified; None if there is none."""
    return spark.read.format("binaryFile").load(path).agg(F.max("modificationTime")).first()[0]


def read_topic(spark: SparkSession, path: str, schema: T.StructType | str | None = None, fmt: str = "text",
               sep: str = ",", starting: str | datetime = "earliest") -> DataFrame:
    """A stream of message values landed as text files (one record per line): raw ``value``
    text, or records parsed from CSV or JSON with ``schema``.  ``starting='latest'`` skips the
    files present now; a time skips those last modified up to then.  A job that may be restarted
    should pass the time of its first start (``newest_file``), or it misses what landed while it was
    down.  A Kafka source yields the same ``value`` column."""
    lines = spark.readStream.format("text").load(path)
    since = None if starting == "earliest" else newest_file(spark, path) if starting == "latest" else starting
    if since:
        lines = lines.where(F.col("_metadata.file_modification_time") > F.lit(since))
    if fmt == "text":
        return lines
    fields = schema if isinstance(schema, str) else ddl(schema)
    if fmt == "csv":
        return lines.select(F.from_csv("value", fields, {"sep": sep}).alias("r")).select("r.*")
    if fmt == "json":
        return lines.select(F.from_json("value", fields).alias("r")).select("r.*")
    raise ValueError(f"unknown format {fmt!r}")
