"""Reports over raw web-server access lines: parsing and quarantine, hot pages with late-row
revisions, traffic per client and hour, routing by status, compaction and search export."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import floor_to, jvm_split
from shoplens.operators.ranking import top_k, top_n_per_group
from shoplens.operators.sequences import in_arrival_order, with_earlier_max
from shoplens.operators.windows import cluster_panes
from shoplens.session import work_path
from shoplens.sources import access_log
from shoplens.sources.tables import read_table

#: Static files left out of page rankings (whole-url, case-sensitive suffixes).
STATIC_SUFFIX_PATTERN = r"\.(css|js|png|ico)$"


def lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw access lines."""
    return read_table(spark, root, "access_lines")


def requests(spark: SparkSession, root: str, keep_fields: bool = False) -> DataFrame:
    """Typed request rows of the valid lines."""
    return access_log.parse_requests(lines(spark, root), keep_fields=keep_fields)


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows of the valid lines (see ``write_parsed_log`` for the stored form)."""
    return requests(spark, root)


def write_parsed_log(spark: SparkSession, root: str, out: str | None = None) -> dict:
    """Write parsed rows as a Parquet table and invalid lines unchanged to a quarantine folder;
    return the paths and the valid / invalid line counts (observed while writing)."""
    from pyspark.sql import Observation

    out = out or work_path(spark, "access-log")
    tagged = access_log.tag_valid(lines(spark, root))
    obs = Observation("access_log_counts")
    tagged = tagged.observe(obs, F.sum(F.col("is_valid").cast("long")).alias("valid"),
                            F.sum((~F.col("is_valid")).cast("long")).alias("invalid"))
    tagged.write.mode("overwrite").partitionBy("is_valid").parquet(f"{out}/tagged")
    stored = spark.read.parquet(f"{out}/tagged")
    f = F.col("fields")
    (stored.where("cast(is_valid as boolean)").select(f[0].alias("ip"), f[1].alias("user_name"), "ts", f[5].alias("method"),
                                     f[6].alias("url")).write.mode("overwrite").parquet(f"{out}/requests"))
    stored.where("not cast(is_valid as boolean)").select("line").write.mode("overwrite").json(f"{out}/quarantine")
    counts = obs.get
    return {"requests": f"{out}/requests", "quarantine": f"{out}/quarantine",
            "valid": counts.get("valid") or 0, "invalid": counts.get("invalid") or 0}


def hits_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per UTC hour of day across all dates."""
    return (requests(spark, root).groupBy(F.hour("ts").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("hits")))


def clean_log_lines(spark: SparkSession, root: str, min_fields: int = 12) -> DataFrame:
    """Lines with at least ``min_fields`` single-space separated fields (trailing empty fields do
    not count), text unchanged; ``clean_log_counts`` reports kept and dropped lines."""
    d = lines(spark, root)
    return d.where(F.size(jvm_split(F.col("line"), " ")) >= min_fields).select("line")


def clean_log_counts(spark: SparkSession, root: str, min_fields: int = 12) -> DataFrame:
    """One row: the numbers of kept and dropped lines of ``clean_log_lines``."""
    kept = F.size(jvm_split(F.col("line"), " ")) >= min_fields
    return lines(spark, root).agg(F.coalesce(F.sum(kept.cast("long")), F.lit(0).cast("long")).alias("kept"),
                                  F.coalesce(F.sum((~kept).cast("long")), F.lit(0).cast("long")).alias("dropped"))


def lines_per_ip(spark: SparkSession, root: str) -> DataFrame:
    """Lines per key, the key being the text before the first space (the whole line if none)."""
    d = lines(spark, root)
    return (d.groupBy(F.split(F.col("line"), " ", 2)[0].alias("line_key"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def ip_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per client address: valid requests and bytes served (field 9 when it is a non-negative
    decimal integer, else 0)."""
    r = requests(spark, root, keep_fields=True)
    raw = F.try_element_at(F.col("fields"), F.lit(10))
    nbytes = F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("bigint"))
    return (r.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"),
                                F.sum(F.coalesce(nbytes, F.lit(0).cast("long"))).cast("long").alias("total_bytes")))


def top_traffic_ips(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` client addresses with most bytes served, ties by address."""
    ranked = top_k(ip_traffic_totals(spark, root), [F.desc("total_bytes"), F.asc("ip")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "ip", "requests", "total_bytes")


def status_bucket(status):
    """Output bucket of a status field: ok, client_error, server_error or other."""
    code = F.when(status.rlike(r"^[0-9]{1,9}$"), status.try_cast("int"))
    return (F.when(code.between(200, 299), "ok").when(code.between(400, 499), "client_error")
            .when(code.between(500, 599), "server_error").otherwise("other"))


def route_by_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid lines with a bucket from their status (field 8): ``ok`` 2xx, ``client_error`` 4xx,
    ``server_error`` 5xx, else ``other``.  Written as text, one folder per bucket, and read back."""
    r = requests(spark, root, keep_fields=True)
    routed = r.select("line", status_bucket(F.try_element_at(F.col("fields"), F.lit(9))).alias("bucket"))
    out = out or work_path(spark, "routed-requests")
    routed.write.mode("overwrite").partitionBy("bucket").option("lineSep", "\n").text(out)
    back = spark.read.option("lineSep", "\n").text(out)
    return back.select(F.col("value").alias("line"), "bucket")


def compact_files(df: DataFrame, out: str, codec: str = "gzip", max_rows: int = 1_000_000,
                  target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite ``df`` as JSON lines into few files: partitions are merged to about ``target_bytes``
    of input each (no shuffle), files hold at most ``max_rows`` rows, compressed with ``codec``
    (``none``, ``gzip``, ``bzip2`` or ``deflate``).  JSON lines keep every string exactly, empty
    and repeated lines included."""
    files = df.inputFiles()  # listed with their lengths by Spark, in parallel; the contents aren't read
    size = df.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if files else 0
    parts = max(1, min(df.rdd.getNumPartitions(), math.ceil(size / target_bytes)))
    (df.coalesce(parts).write.mode("overwrite").option("compression", codec)
     .option("maxRecordsPerFile", max_rows).json(out))
    return df.sparkSession.read.schema(df.schema).json(out)


def compact_log_files(spark: SparkSession, root: str, codec: str = "gzip", max_rows: int = 1_000_000) -> DataFrame:
    """The access log rewritten into fewer compressed files, read back."""
    return compact_files(lines(spark, root), work_path(spark, "compacted-log"), codec, max_rows)


def request_documents(spark: SparkSession, root: str, index_name: str = "requests") -> DataFrame:
    """One JSON document per valid request, every value a string, ``ts`` as
    ``yyyy-MM-dd HH:mm:ss`` UTC."""
    r = requests(spark, root)
    doc = F.to_json(F.struct("ip", "user_name", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("ts"),
                             "method", "url"))
    return r.select(F.lit(index_name).alias("index_name"), doc.alias("doc"))


def export_request_documents(spark: SparkSession, root: str, index_name: str = "requests") -> DataFrame:
    """Bulk-load documents written as JSON lines (index name and document), read back."""
    out = work_path(spark, "request-documents")
    request_documents(spark, root, index_name).write.mode("overwrite").json(out)
    return spark.read.schema("index_name string, doc string").json(out)


def hot_pages(spark: SparkSession, root: str, size: int = 600, slide: int = 5, n: int = 3,
              delay: int = 1, lateness: int = 60) -> DataFrame:
    """Top ``n`` GET page urls per window of ``size`` seconds sliding by ``slide``, with late rows
    revising the rankings for ``lateness`` seconds.

    Arrival order is the table order.  On a row's arrival the watermark is the largest earlier
    event time minus ``delay``; the row counts only in its windows whose end plus ``lateness`` is
    after that watermark (``late_requests`` lists rows that count nowhere).  The running maximum is
    computed per input partition plus a prefix over partitions, never in one task."""
    counted = _hot_page_rows(spark, root, size, slide, delay, lateness).where(F.col("lo") <= F.col("hi"))
    per_pane = counted.groupBy("lo", "hi", "url").agg(F.count(F.lit(1)).alias("c"))
    per_window = (cluster_panes(per_pane, ["url"])
                  .select(F.explode(F.sequence("lo", "hi", F.lit(slide))).alias("ws"), "url", "c")
                  .groupBy("ws", "url").agg(F.sum("c").alias("view_count")))
    ranked = top_n_per_group(per_window, ["ws"], [F.desc("view_count"), F.asc("url")], n)
    return ranked.select(F.timestamp_seconds(F.col("ws") + size).alias("window_end"),
                         F.col("rank").cast("int").alias("rank"), "url", F.col("view_count").cast("long").alias("view_count"))


def late_requests(spark: SparkSession, root: str, size: int = 600, slide: int = 5,
                  delay: int = 1, lateness: int = 60) -> DataFrame:
    """Page requests too late for every one of their windows (the late side output)."""
    rows = _hot_page_rows(spark, root, size, slide, delay, lateness)
    return rows.where(F.col("lo") > F.col("hi")).select("ip", "user_name", "ts", "method", "url")


def _hot_page_rows(spark, root, size, slide, delay, lateness) -> DataFrame:
    return hot_page_rows_from(in_arrival_order(lines(spark, root)), size, slide, delay, lateness)


def hot_page_rows_from(raw: DataFrame, size: int = 600, slide: int = 5, delay: int = 1, lateness: int = 60,
                       earlier_max: int | None = None) -> DataFrame:
    """Page requests of ``raw`` lines (with the columns of ``in_arrival_order``) with the range ``[lo, hi]`` of window
    starts they count in; ``earlier_max`` is the largest event time of rows that arrived before
    ``raw`` (for a stream, the earlier micro-batches)."""
    f = F.col("fields")
    valid = access_log.tag_valid(raw).where("is_valid").select(
        f[0].alias("ip"), f[1].alias("user_name"), "ts", f[5].alias("method"), f[6].alias("url"),
        F.unix_seconds("ts").alias("sec"), "__file", "__start")
    # largest event time of earlier rows in arrival order, without reshuffling the rows
    valid = with_earlier_max(valid, "sec", "__prev_max")
    start = F.lit(earlier_max).cast("long") if earlier_max is not None else F.lit(None).cast("long")
    wm = F.greatest(F.col("__prev_max"), start) - F.lit(delay)
    pages = valid.select("ip", "user_name", "ts", "method", "url", "sec", wm.alias("wm"))
    pages = pages.where((F.col("method") == "GET") & ~F.col("url").rlike(STATIC_SUFFIX_PATTERN))
    last = floor_to(F.col("sec"), slide)
    first = last - F.lit(size - slide)
    # windows counted: end + lateness > wm, i.e. start > wm - lateness - size
    bound = F.col("wm") - F.lit(lateness + size)
    min_ok = floor_to(bound, slide) + F.lit(slide)
    lo = F.when(F.col("wm").isNull(), first).otherwise(F.greatest(first, min_ok))
    return pages.withColumn("lo", lo).withColumn("hi", last)


# --- expected-result SQL (DuckDB) for the tests --------------------------------------------------------------

_VALID_LINES = """
with f as (select line, string_split(line, ' ') as p from access_lines),
v as (select line, p, strptime(p[4], '%d/%m/%Y:%H:%M:%S') as ts from f
      where len(p) >= 7 and regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
        and try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') is not null)
"""

PARSE_ACCESS_LOG_SQL = _VALID_LINES + "select p[1] as ip, p[2] as user_name, ts, p[6] as method, p[7] as url from v"

HITS_BY_HOUR_SQL = _VALID_LINES + "select hour(ts)::int as hour, count(*) as hits from v group by all"

CLEAN_LOG_LINES_SQL = "select line from access_lines where len(string_split(rtrim(line, ' '), ' ')) >= 12"

LINES_PER_IP_SQL = "select split_part(line, ' ', 1) as line_key, count(*) as line_count from access_lines group by all"

IP_TRAFFIC_TOTALS_SQL = _VALID_LINES + """
select p[1] as ip, count(*) as requests,
       sum(case when regexp_full_match(p[10], '[0-9]+') then p[10]::hugeint else 0 end)::bigint as total_bytes
from v group by all
"""

TOP_TRAFFIC_IPS_SQL = "with t as (" + IP_TRAFFIC_TOTALS_SQL + """)
select row_number() over (order by total_bytes desc, ip)::int as rank, ip, requests, total_bytes
from t order by rank limit 10
"""

ROUTE_BY_STATUS_SQL = _VALID_LINES + """
select line, case when not regexp_full_match(p[9], '[0-9]{1,9}') then 'other'
                  when p[9]::int between 200 and 299 then 'ok'
                  when p[9]::int between 400 and 499 then 'client_error'
                  when p[9]::int between 500 and 599 then 'server_error' else 'other' end as bucket
from v
"""

CLEAN_LOG_COUNTS_SQL = """
select count(*) filter (where len(string_split(rtrim(line, ' '), ' ')) >= 12) as kept,
       count(*) filter (where len(string_split(rtrim(line, ' '), ' ')) < 12) as dropped from access_lines
"""
