"""Streaming jobs.

Every job reads a table as a file stream with its declared schema, keeps its progress in a
checkpoint folder (Spark's own offset and commit logs) and writes to a sink that tolerates replays:
the file sink's manifest, or the versioned snapshots of ``shoplens.streaming.snapshots``.  Runs use
``trigger(availableNow=True)``: process what is there, then stop cleanly; the next run resumes from
the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import work_path
from shoplens.sources.tables import read_table_stream
from shoplens.streaming import snapshots
from shoplens.streaming.tables import StoredTable, added, newest

DAILY_KEYS = ["day", "area", "city", "ad_id"]
DAILY_COUNTS_SCHEMA = "day date, area string, city string, ad_id bigint, click_count bigint, before bigint, batch bigint"
LATEST_TEMP_SCHEMA = "id string, ts bigint, temperature double"
BLACKLIST_SCHEMA = "user_id bigint, blocked_from bigint"
GROUP_COUNTS_SCHEMA = "user_id bigint, ad_id bigint, day date, clicks bigint"


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# --- resumable copy ------------------------------------------------------------------------------------

def copy_stream(spark: SparkSession, root: str, table: str, sink: str, checkpoint: str,
                max_files_per_trigger: int | None = None):
    """Copy a table's stream into a Parquet sink; the file sink's manifest and the checkpoint make
    stops and restarts lose and repeat nothing."""
    s = read_table_stream(spark, root, table, max_files_per_trigger)
    return _run(s.writeStream.format("parquet").option("path", sink), checkpoint)


def resumable_stream_copy(spark: SparkSession, root: str, restarts: int = 1) -> DataFrame:
    """Copy the sensor readings stream into a stored table, stopping after each run and resuming
    ``restarts`` more times from the same checkpoint; returns the stored table."""
    sink = work_path(spark, "readings-copy")
    ck = work_path(spark, "readings-copy-checkpoint")
    for _ in range(restarts + 1):
        copy_stream(spark, root, "sensor_readings", sink, ck)
    return spark.read.parquet(sink).select("id", "ts", "temperature")


# --- stored tables updated per batch ------------------------------------------------------------------

def _add_counts(keys, value):
    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        return previous.unionByName(batch).groupBy(*keys).agg(F.sum(value).cast("long").alias(value))
    return merge


def daily_counts(spark: SparkSession, path: str) -> StoredTable:
    """The stored clicks per day, area, city and ad."""
    return StoredTable(spark, path, DAILY_COUNTS_SCHEMA, DAILY_KEYS)


def latest_temperatures(spark: SparkSession, path: str) -> StoredTable:
    """The stored newest temperature of each sensor."""
    return StoredTable(spark, path, LATEST_TEMP_SCHEMA, ["id"])


def daily_ad_counts_stream(spark: SparkSession, root: str, table: str, checkpoint: str):
    """Cumulative clicks per day, area, city and ad in a stored table (``daily_counts``): each batch's counts are
    added to the stored totals, once however often it is replayed."""
    stored = daily_counts(spark, table)
    clicks = read_table_stream(spark, root, "ad_clicks")

    def per_batch(df: DataFrame, batch_id: int):
        counts = (df.groupBy(F.to_date(F.timestamp_seconds("ts")).alias("day"), "area", "city", "ad_id")
                  .agg(F.count(F.lit(1)).alias("click_count")))
        stored.merge(counts.withColumn("before", F.lit(0)).withColumn("batch", F.lit(batch_id)), added(DAILY_KEYS, "click_count", batch_id))
    return _run(clicks.writeStream.foreachBatch(per_batch), checkpoint)


def latest_value_stream(spark: SparkSession, root: str, table: str, checkpoint: str):
    """Newest temperature per sensor (largest ts, ties by larger temperature) kept in a
    stored table (``latest_temperatures``)."""
    stored = latest_temperatures(spark, table)
    readings = read_table_stream(spark, root, "sensor_readings").where(F.col("temperature").isNotNull())

    def per_batch(df: DataFrame, batch_id: int):
        stored.merge(df, newest(["id"], ["ts", "temperature"]))
    return _run(readings.writeStream.foreachBatch(per_batch), checkpoint)


def latest_sensor_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Run the current-value stream over the readings and return the final stored table."""
    table = work_path(spark, "latest-temperature")
    latest_value_stream(spark, root, table, work_path(spark, "latest-temperature-checkpoint"))
    return latest_temperatures(spark, table).read()


def blacklist_stream(spark: SparkSession, root: str, table: str, counts_table: str, checkpoint: str,
                     threshold: int = 30):
    """Dynamic blacklist: each batch re-reads the stored list, drops clicks of listed users, adds
    the rest to the stored (user, ad, day) counts and lists users whose count reaches
    ``threshold``, with the time of that click.  Both tables commit once per batch id."""
    clicks = read_table_stream(spark, root, "ad_clicks")

    def per_batch(df: DataFrame, batch_id: int):
        s = df.sparkSession
        listed = snapshots.read_latest(s, table, BLACKLIST_SCHEMA, before=batch_id)
        stored = snapshots.read_latest(s, counts_table, GROUP_COUNTS_SCHEMA, before=batch_id)
        fresh = df.join(listed.select("user_id"), "user_id", "left_anti") \
            .withColumn("day", F.to_date(F.timestamp_seconds("ts")))
        # clicks still needed per group to reach the threshold, given the stored counts
        need = fresh.join(stored, ["user_id", "ad_id", "day"], "left") \
            .withColumn("__need", F.lit(threshold) - F.coalesce("clicks", F.lit(0)))
        w = Window.partitionBy("user_id", "ad_id", "day").orderBy("ts")
        ranked = need.where(F.col("__need") > 0).withColumn("__n", F.row_number().over(w))
        reached = ranked.where(F.col("__n") == F.col("__need")).groupBy("user_id").agg(F.min("ts").alias("blocked_from"))
        batch_counts = fresh.groupBy("user_id", "ad_id", "day").agg(F.count(F.lit(1)).alias("clicks"))
        snapshots.commit_batch(batch_counts, batch_id, counts_table, GROUP_COUNTS_SCHEMA,
                               _add_counts(["user_id", "ad_id", "day"], "clicks"))

        def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
            return previous.unionByName(batch).groupBy("user_id").agg(F.min("blocked_from").alias("blocked_from"))
        snapshots.commit_batch(reached, batch_id, table, BLACKLIST_SCHEMA, merge)
    return _run(clicks.writeStream.foreachBatch(per_batch), checkpoint)


# --- running totals ---------------------------------------------------------------------------------

def running_totals_stream(spark: SparkSession, root: str, table_name: str, keys: list, aggs: list,
                          table: str, checkpoint: str, schema: str):
    """Unbounded running aggregates per key in update mode; every batch's updated rows are merged
    into a versioned table (newer rows replace older ones of the same key)."""
    s = read_table_stream(spark, root, table_name)
    totals = s.groupBy(*keys).agg(*aggs)
    value_cols = [c for c in totals.columns if c not in keys]

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        tagged = previous.withColumn("__new", F.lit(0)).unionByName(batch.withColumn("__new", F.lit(1)))
        best = tagged.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "__new").alias("v"))
        return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])

    def per_batch(df: DataFrame, batch_id: int):
        snapshots.commit_batch(df, batch_id, table, schema, merge)
    return _run(totals.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)


def running_view_totals_stream(spark: SparkSession, root: str, table: str, checkpoint: str):
    """Running event count and latest time per behaviour value."""
    return running_totals_stream(spark, root, "behavior_log", ["behavior"],
                                 [F.count(F.lit(1)).alias("event_count"), F.max("ts").alias("last_ts")],
                                 table, checkpoint, "behavior string, event_count bigint, last_ts bigint")


def running_sensor_totals_stream(spark: SparkSession, root: str, table: str, checkpoint: str):
    """Running reading count and temperature sum per sensor."""
    return running_totals_stream(spark, root, "sensor_readings", ["id"],
                                 [F.count(F.lit(1)).alias("reading_count"), F.sum("temperature").alias("temp_sum")],
                                 table, checkpoint, "id string, reading_count bigint, temp_sum double")


# --- per-batch jobs --------------------------------------------------------------------------------------

def per_batch_word_count(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts of the posts stream computed separately for every micro-batch, appended with the
    batch id to a stored table; returns that table."""
    out = work_path(spark, "per-batch-words")
    posts = read_table_stream(spark, root, "social_actions", max_files_per_trigger).where(F.col("action") == "post")

    def per_batch(df: DataFrame, batch_id: int):
        words = df.select(F.explode(F.split("content", " ", -1)).alias("word")).where(F.col("word") != "")
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
        # one folder per batch id: a replayed batch overwrites its own folder only
        counts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    _run(posts.writeStream.foreachBatch(per_batch), work_path(spark, "per-batch-words-checkpoint"))
    return spark.read.parquet(out).select(F.col("batch_id").cast("long").alias("batch_id"), "word", "word_count")


def hot_items_stream(spark: SparkSession, root: str, sink: str, checkpoint: str, size: int = 3600,
                     slide: int = 300, n: int = 5, delay: str = "10 minutes"):
    """Hot items over the behaviour stream, read with its declared schema and ``delay`` of
    lateness.  Views are counted per pane (gcd of size and slide), the pane counts are summed into
    the sliding windows containing them by a second, chained window aggregation on the pane's
    event time, and a window's counts are emitted once the watermark passes its end, all items of a
    window in the same micro-batch.  Each batch ranks the windows it completes and appends the top
    ``n`` per window to ``sink`` (one folder per batch id, so a replayed batch rewrites only its
    own output)."""
    from math import gcd

    from shoplens.operators.ranking import top_n_per_group
    pane = gcd(size, slide)
    pv = read_table_stream(spark, root, "behavior_log").where(F.col("behavior") == "pv") \
        .withColumn("t", F.timestamp_seconds("ts")).withWatermark("t", delay)
    panes = pv.groupBy(F.window("t", f"{pane} seconds").alias("p"), "item_id").agg(F.count(F.lit(1)).alias("c"))
    windows = panes.groupBy(F.window(F.window_time("p"), f"{size} seconds", f"{slide} seconds").alias("w"), "item_id") \
        .agg(F.sum("c").alias("view_count"))

    def per_batch(df: DataFrame, batch_id: int):
        ranked = top_n_per_group(df.select(F.col("w.end").alias("window_end"), "item_id", "view_count"),
                                 ["window_end"], [F.desc("view_count"), F.asc("item_id")], n)
        ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "item_id",
                      F.col("view_count").cast("long").alias("view_count")) \
            .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return _run(windows.writeStream.outputMode("append").foreachBatch(per_batch), checkpoint)


def hot_item_rankings(spark: SparkSession, sink: str) -> DataFrame:
    """The rankings written by ``hot_items_stream``."""
    return spark.read.parquet(sink).select("window_end", "rank", "item_id", "view_count")


# --- warehouse streams --------------------------------------------------------------------------------

def normalized_changes_stream(spark: SparkSession, root: str, sink: str, checkpoint: str):
    """Read the change feed as a stream with its declared schema and append the normalised
    changes to a change table (Parquet sink)."""
    from shoplens.sources import changes
    raw = read_table_stream(spark, root, "db_changes")
    return _run(changes.normalize(raw).writeStream.format("parquet").option("path", sink), checkpoint)


def route_changes_stream(spark: SparkSession, root: str, changes_table: str, facts: str, dims: str, checkpoint: str):
    """Route each micro-batch of the change feed with the rules as they stand at that batch: the
    rules are re-read from the stored change table every batch, fact rows are appended as JSON
    with one folder per topic and dimension rows are appended for the dimension job."""
    from shoplens.sources import changes as ch
    raw = read_table_stream(spark, root, "db_changes")

    def per_batch(df: DataFrame, batch_id: int):
        s = df.sparkSession
        normalized = ch.normalize(df)
        # each batch has folders of its own, so a replay writes the same rows again in their place
        normalized.write.mode("overwrite").partitionBy("database").parquet(f"{changes_table}/batch_id={batch_id}")
        stored = s.read.parquet(changes_table)
        rules = stored.where((F.col("database") == "shop_config") & (F.col("table_name") == "table_process")) \
            .select(F.col("after")["source_table"].alias("source_table"),
                    F.col("after")["operate_type"].alias("operate_type"), "after",
                    F.struct("ts_ms", F.to_json("after").alias("img")).alias("o")) \
            .groupBy("source_table", "operate_type").agg(F.max_by("after", "o").alias("rule"))
        n = normalized.where((F.col("database") == "shop") & (F.col("type") != "delete"))
        j = n.join(rules, (n["table_name"] == rules["source_table"]) & (n["type"] == rules["operate_type"]))
        cols = F.transform(F.split(F.coalesce(F.col("rule")["sink_columns"], F.lit("")), ",", -1), lambda c: F.trim(c))
        routed = j.select(F.col("rule")["sink_type"].alias("sink_type"), F.col("rule")["sink_table"].alias("sink_table"),
                          "type", "ts_ms", F.map_filter("after", lambda k, v: F.array_contains(cols, k)).alias("data"))
        routed.where(F.col("sink_type") == "kafka").select(F.col("sink_table").alias("topic"), F.to_json("data").alias("value")) \
            .write.mode("overwrite").partitionBy("topic").json(f"{facts}/batch_id={batch_id}")
        routed.where(F.col("sink_type") == "hbase").write.mode("overwrite").parquet(f"{dims}/batch_id={batch_id}")
    return _run(raw.writeStream.foreachBatch(per_batch), checkpoint)


def daily_first_visits_stream(pages: DataFrame, delay: str = "10 seconds", carry: tuple = ()) -> DataFrame:
    """First entry page per device and UTC day over a page-row stream ``(mid, ts ms, page_id,
    last_page_id, *carry)``.  State is kept per device and day window and dropped once the
    watermark passes the day's end, so no device state lives longer than a day plus the delay."""
    p = pages.where(F.col("last_page_id").isNull() | (F.col("last_page_id") == "")) \
        .withColumn("t", F.timestamp_millis("ts")).withWatermark("t", delay)
    # among identical first rows, the copy keeping the new-visitor claim wins
    order = [F.col("ts"), F.col("page_id")] + ([(-F.col("is_new").cast("int")).alias("n")] if "is_new" in carry else [])
    first = p.groupBy("mid", F.window("t", "1 day").alias("w")).agg(F.min(F.struct(*order, *carry)).alias("f"))
    return first.select("mid", F.to_date(F.col("w.start")).alias("day"), F.col("f.ts").alias("ts"),
                        F.col("f.page_id").alias("page_id"), *[F.col(f"f.{c}").alias(c) for c in carry])


VISITOR_KEYS = ("vc", "ch", "ar", "is_new")


def visitor_stats_stream(pages: DataFrame, first_visits: DataFrame, bounces: DataFrame, size: str = "10 seconds",
                         page_delay: str = "2 seconds", visit_delay: str = "2 seconds",
                         bounce_delay: str = "11 seconds") -> DataFrame:
    """Ten-second visitor summary over three streams, each with its own event-time delay: page
    rows (views, sessions, time spent), first visits and bounces (bounces are known up to ten
    seconds after their page, hence the longer delay).  The union is aggregated per window and
    group in append mode: a window is written once every input's watermark has passed it."""
    keys = list(VISITOR_KEYS)
    entry = F.col("last_page_id").isNull() | (F.col("last_page_id") == "")

    def part(df, delay, uv, pv, sv, bc, dur):
        return df.select(*keys, "ts", F.lit(uv).alias("uv"), F.lit(pv).alias("pv"), sv.alias("sv"), F.lit(bc).alias("bc"),
                         dur.cast("long").alias("dur")) \
            .withColumn("t", F.timestamp_millis("ts")).withWatermark("t", delay)
    p = part(pages, page_delay, 0, 1, F.when(entry, 1).otherwise(0), 0, F.coalesce("during_time", F.lit(0)))
    v = part(first_visits, visit_delay, 1, 0, F.lit(0), 0, F.lit(0))
    b = part(bounces, bounce_delay, 0, 0, F.lit(0), 1, F.lit(0))
    u = p.unionByName(v).unionByName(b)
    agg = u.groupBy(F.window("t", size).alias("w"), *keys).agg(
        F.sum("uv").cast("long").alias("uv_count"), F.sum("pv").cast("long").alias("pv_count"),
        F.sum("sv").cast("long").alias("session_count"), F.sum("bc").cast("long").alias("bounce_count"),
        F.sum("dur").cast("long").alias("dur_sum"), F.max("ts").alias("latest_ts"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "uv_count",
                      "pv_count", "session_count", "bounce_count", "dur_sum", "latest_ts")


# --- capped clicks and hot pages as streams ------------------------------------------------------------

def cap_ad_clicks_stream(spark: SparkSession, root: str, out: str, checkpoint: str, cap: int = 50):
    """Per-day click cap across micro-batches: stored counts per (user, ad, day) decide how many of
    a batch's clicks may still pass; passed clicks and one warning per group crossing the cap are
    written per batch id (``passed/batch_id=N``, ``warnings/batch_id=N``), so a replayed batch
    rewrites only its own folders; the counts commit once per batch id."""
    from shoplens.operators.ranking import top_n_per_group
    clicks = read_table_stream(spark, root, "ad_clicks")
    keys = ["user_id", "ad_id", "day"]
    counts_table = f"{out}/counts"

    def per_batch(df: DataFrame, batch_id: int):
        s = df.sparkSession
        stored = snapshots.read_latest(s, counts_table, GROUP_COUNTS_SCHEMA, before=batch_id)
        d = df.withColumn("day", F.to_date(F.timestamp_seconds("ts")))
        ranked = top_n_per_group(d, keys, [F.col("ts"), F.col("province"), F.col("city").asc_nulls_first()], cap, "__n")
        passed = ranked.join(stored, keys, "left").where(F.col("__n") + F.coalesce("clicks", F.lit(0)) <= cap)
        passed.select("user_id", "ad_id", "area", "province", "city", "ts") \
            .write.mode("overwrite").parquet(f"{out}/passed/batch_id={batch_id}")
        batch_counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"))
        crossing = batch_counts.join(stored.withColumnRenamed("clicks", "before"), keys, "left") \
            .withColumn("before", F.coalesce("before", F.lit(0))) \
            .where((F.col("before") <= cap) & (F.col("before") + F.col("clicks") > cap))
        crossing.select(*keys).write.mode("overwrite").parquet(f"{out}/warnings/batch_id={batch_id}")
        snapshots.upsert_additive(batch_counts, batch_id, counts_table, GROUP_COUNTS_SCHEMA, keys, ["clicks"])
    return _run(clicks.writeStream.foreachBatch(per_batch), checkpoint)


HOT_PAGE_COUNTS_SCHEMA = "ws bigint, url string, view_count bigint"


def hot_pages_stream(spark: SparkSession, root: str, out: str, checkpoint: str, size: int = 600, slide: int = 5,
                     n: int = 3, delay: int = 1, lateness: int = 60):
    """Hot pages over the access-line stream with late rows revising rankings.

    Each micro-batch applies the per-arrival watermark rule, continuing from the largest event
    time of earlier batches (kept in a versioned one-row table): rows count only in windows whose
    end plus ``lateness`` is still after their watermark, rows counting nowhere go to
    ``late/batch_id=N``.  Window counts are added to a versioned table, and the rankings of every
    window the batch touched are rewritten in ``rankings/batch_id=N`` (newest batch wins)."""
    from shoplens.operators.ranking import top_n_per_group
    from shoplens.operators.sequences import in_arrival_order
    from shoplens.plans.access import hot_page_rows_from
    from shoplens.sources.access_log import tag_valid
    # one file per trigger: inside a batch the arrival order is the order of a single file
    lines = in_arrival_order(read_table_stream(spark, root, "access_lines", max_files_per_trigger=1))
    counts_table, max_table = f"{out}/counts", f"{out}/max_ts"

    def per_batch(df: DataFrame, batch_id: int):
        s = df.sparkSession
        prev = snapshots.read_latest(s, max_table, "max_ts bigint", before=batch_id).first()
        earlier = prev[0] if prev is not None else None
        rows = hot_page_rows_from(df, size, slide, delay, lateness, earlier)
        rows.where(F.col("lo") > F.col("hi")).select("ip", "user_name", "ts", "method", "url") \
            .write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")
        counted = rows.where(F.col("lo") <= F.col("hi"))
        per_window = (counted.groupBy("lo", "hi", "url").agg(F.count(F.lit(1)).alias("c"))
                      .select(F.explode(F.sequence("lo", "hi", F.lit(slide))).alias("ws"), "url", "c")
                      .groupBy("ws", "url").agg(F.sum("c").alias("view_count")))
        snapshots.upsert_additive(per_window, batch_id, counts_table, HOT_PAGE_COUNTS_SCHEMA, ["ws", "url"],
                                  ["view_count"])
        totals = snapshots.read_latest(s, counts_table, HOT_PAGE_COUNTS_SCHEMA)
        touched = per_window.select("ws").distinct()
        ranked = top_n_per_group(totals.join(touched, "ws", "left_semi"), ["ws"],
                                 [F.desc("view_count"), F.asc("url")], n)
        ranked.select(F.timestamp_seconds(F.col("ws") + size).alias("window_end"), F.col("rank").cast("int").alias("rank"),
                      "url", "view_count").write.mode("overwrite").parquet(f"{out}/rankings/batch_id={batch_id}")
        new_max = tag_valid(df).agg(F.unix_seconds(F.max("ts")).alias("max_ts"))
        snapshots.commit_batch(new_max, batch_id, max_table, "max_ts bigint",
                               lambda previous, b: previous.unionByName(b).agg(F.max("max_ts").alias("max_ts")))
    return _run(lines.writeStream.foreachBatch(per_batch), checkpoint)


def latest_rankings(spark: SparkSession, out: str) -> DataFrame:
    """The current ranking of every window from ``hot_pages_stream``: for each window, the rows of
    the newest batch that rewrote it."""
    r = spark.read.parquet(f"{out}/rankings")
    newest = r.groupBy("window_end").agg(F.max("batch_id").alias("batch_id"))
    return r.join(newest, ["window_end", "batch_id"]).select("window_end", "rank", "url", "view_count")


# --- warehouse joins and province counts as streams ----------------------------------------------------------

def _insert_stream(raw: DataFrame, table: str, time_col: str, delay: str) -> DataFrame:
    """Inserted after-images of one shop table from the change stream with their create time as
    event time (``time_col``, watermarked by ``delay``); repeated images are dropped within the
    watermark."""
    from shoplens.sources import changes as ch
    d = raw.where((F.col("topic") == f"cdc.shop.{table}") & (F.col("op") == "create"))
    d = d.select("after", ch.image("after").alias("img"))
    d = d.withColumn(time_col, F.try_to_timestamp(F.col("img")["create_time"], F.lit("yyyy-MM-dd HH:mm:ss")))
    d = d.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(["after"])
    return d.select(F.col("img").alias("after"), time_col)


def order_wide_stream(spark: SparkSession, root: str, as_of: str | None = None, within: int = 5,
                      delay: str = "1 hour") -> DataFrame:
    """Order-wide rows as a stream: order and detail inserts are joined stream-to-stream on
    order id with the detail created within ``within`` seconds of its order (both sides carry a
    watermark, so join state is dropped once no match can arrive), then enriched by a stream-static
    join with the current dimension tables."""
    from shoplens.plans import warehouse as wh
    from shoplens.sources.changes import MONEY, field
    raw = read_table_stream(spark, root, "db_changes")
    o = _insert_stream(raw, "order_info", "create_time", delay).select(
        field("id", "bigint").alias("order_id"), field("user_id", "bigint").alias("user_id"),
        field("province_id", "bigint").alias("province_id"), field("total_amount", MONEY).alias("total_amount"),
        field("feight_fee", MONEY).alias("feight_fee"), "create_time")
    d = _insert_stream(raw, "order_detail", "detail_time", delay).select(
        field("id", "bigint").alias("detail_id"), field("order_id", "bigint").alias("d_order_id"),
        field("sku_id", "bigint").alias("sku_id"), field("sku_num", "bigint").alias("sku_num"),
        field("order_price", MONEY).alias("order_price"), field("split_total_amount", MONEY).alias("split_total_amount"),
        "detail_time")
    pairs = o.join(d, (o["order_id"] == d["d_order_id"]) &
                   (d["detail_time"] >= o["create_time"] - F.expr(f"INTERVAL {within} SECONDS")) &
                   (d["detail_time"] <= o["create_time"] + F.expr(f"INTERVAL {within} SECONDS"))).drop("d_order_id")
    dims = wh._dim_tables(spark, root)
    return wh.enrich_order_pairs(pairs, dims, as_of or wh.DEFAULT_AS_OF)


def ad_clicks_by_province_stream(spark: SparkSession, passed: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                                 delay: str = "30 seconds") -> DataFrame:
    """Sliding click counts per province over a stream of passed clicks (for example the folder
    written by ``cap_ad_clicks_stream``), emitted once the watermark closes each window."""
    p = passed.withColumn("t", F.timestamp_seconds("ts")).withWatermark("t", delay)
    counts = p.groupBy(F.window("t", size, slide).alias("w"), "province").agg(F.count(F.lit(1)).alias("click_count"))
    return counts.select(F.col("w.end").alias("window_end"), "province", "click_count")


def reconcile_payments_stream(spark: SparkSession, root: str, before: int = 3, after: int = 5,
                              delay: str = "1 minute") -> DataFrame:
    """Payment and receipt reconciliation as a full outer stream-stream join: a pair matches on
    transaction id with the receipt from ``before`` s before to ``after`` s after the payment.
    Matches are emitted as they are found; a payment or receipt is emitted as unmatched once the
    watermarks rule out any later partner.  Repeated rows are dropped within the watermark."""
    pays = read_table_stream(spark, root, "order_events").where((F.col("event_type") == "pay") & (F.col("tx_id") != "")) \
        .select("order_id", F.col("tx_id").alias("p_tx"), F.col("ts").alias("pay_ts")) \
        .withColumn("pt", F.timestamp_seconds("pay_ts")).withWatermark("pt", delay) \
        .dropDuplicatesWithinWatermark(["order_id", "p_tx", "pay_ts"])
    recs = read_table_stream(spark, root, "receipt_events") \
        .select(F.col("tx_id").alias("r_tx"), "channel", F.col("ts").alias("receipt_ts")) \
        .withColumn("rt", F.timestamp_seconds("receipt_ts")).withWatermark("rt", delay) \
        .dropDuplicatesWithinWatermark(["r_tx", "channel", "receipt_ts"])
    cond = (pays["p_tx"] == recs["r_tx"]) & (recs["rt"] >= pays["pt"] - F.expr(f"INTERVAL {before} SECONDS")) & \
        (recs["rt"] <= pays["pt"] + F.expr(f"INTERVAL {after} SECONDS"))
    j = pays.join(recs, cond, "full_outer")
    route = F.when(F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull(), "matched") \
        .when(F.col("pay_ts").isNotNull(), "unmatched_pay").otherwise("unmatched_receipt")
    return j.select(route.alias("route"), F.coalesce("p_tx", "r_tx").alias("tx_id"), "order_id", "pay_ts", "channel",
                    "receipt_ts")


def route_late_readings_stream(spark: SparkSession, root: str, out: str, checkpoint: str, size: int = 15,
                               delay: int = 2, lateness: int = 60):
    """Late-reading routing per micro-batch: the watermark rule continues from the largest event
    time of earlier batches (a versioned one-row table); every batch writes its routed readings,
    with ``late`` rows as the side output, under ``batch_id=N``."""
    from shoplens.operators.sequences import in_arrival_order, with_earlier_max
    from shoplens.functions.columns import floor_to
    readings = in_arrival_order(read_table_stream(spark, root, "sensor_readings", max_files_per_trigger=1))
    max_table = f"{out}/max_ts"

    def per_batch(df: DataFrame, batch_id: int):
        s = df.sparkSession
        prev = snapshots.read_latest(s, max_table, "max_ts bigint", before=batch_id).first()
        earlier = F.lit(prev[0] if prev is not None else None).cast("long")
        d = with_earlier_max(df, "ts", "__prev_max")
        wm = F.greatest("__prev_max", earlier) - F.lit(delay)
        end = floor_to(F.col("ts"), size) + F.lit(size)
        route = (F.when(wm.isNull() | (end > wm), "on_time").when(end + F.lit(lateness) > wm, "revision")
                 .otherwise("late"))
        d.select("id", "ts", "temperature", route.alias("route")).write.mode("overwrite") \
            .partitionBy("route").parquet(f"{out}/routed/batch_id={batch_id}")
        snapshots.commit_batch(df.agg(F.max("ts").alias("max_ts")), batch_id, max_table, "max_ts bigint",
                               lambda previous, b: previous.unionByName(b).agg(F.max("max_ts").alias("max_ts")))
    return _run(readings.writeStream.foreachBatch(per_batch), checkpoint)


def keyword_stats_stream(spark: SparkSession, root: str, size: str = "10 seconds", delay: str = "2 seconds") -> DataFrame:
    """Ten-second search keyword counts over the app log stream: identical lines are dropped
    within the watermark, search pages are tokenised into lower-cased letter-digit runs, and each
    window is emitted once the watermark passes its end."""
    from shoplens.functions.columns import letter_digit_tokens
    from shoplens.sources import app_log
    lines = read_table_stream(spark, root, "app_log_lines")
    good = app_log.tag_dirty(lines).where(~F.col("is_dirty"))
    docs = good.select("value", F.from_json("value", app_log.LOG_SCHEMA).alias("j"))
    search = docs.where(F.col("j.start").isNull() & (F.col("j.page.last_page_id") == "search") &
                        F.col("j.page.item").isNotNull()) \
        .select("value", F.timestamp_millis(F.col("j.ts")).alias("t"), F.col("j.page.item").alias("item")) \
        .withWatermark("t", delay).dropDuplicatesWithinWatermark(["value"])
    words = search.select("t", F.explode(letter_digit_tokens(F.col("item"))).alias("keyword"))
    counts = words.groupBy(F.window("t", size).alias("w"), "keyword").agg(F.count(F.lit(1)).alias("keyword_count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "keyword",
                         "keyword_count", F.lit("search").alias("source"))


def payment_wide_stream(spark: SparkSession, root: str, lower: int = -15, upper: int = 5,
                        delay: str = "1 hour") -> DataFrame:
    """Payment-wide rows as a stream: payment inserts joined stream-to-stream with the order-wide
    stream (itself a stream-stream join), the order created from ``-lower`` s before to ``upper``
    s after the payment; the payment's amount and user replace the order's."""
    from shoplens.sources.changes import MONEY, field
    raw = read_table_stream(spark, root, "db_changes")
    p = _insert_stream(raw, "payment_info", "payment_time", delay).select(
        field("id", "bigint").alias("payment_id"), field("order_id", "bigint").alias("p_order_id"),
        field("user_id", "bigint").alias("pay_user_id"), field("total_amount", MONEY).alias("pay_total"),
        field("payment_type").alias("payment_type"), "payment_time")
    ow = order_wide_stream(spark, root, delay=delay).select(
        "detail_id", "order_id", "sku_id", "split_total_amount", "province_id", "create_time")
    j = p.join(ow, (p["p_order_id"] == ow["order_id"]) &
               (ow["create_time"] >= p["payment_time"] + F.expr(f"INTERVAL {lower} SECONDS")) &
               (ow["create_time"] <= p["payment_time"] + F.expr(f"INTERVAL {upper} SECONDS")))
    return j.select("payment_id", "payment_time", "payment_type", F.col("pay_total").alias("total_amount"),
                    F.col("pay_user_id").alias("user_id"), "detail_id", "order_id", "sku_id", "split_total_amount",
                    "province_id")


def province_stats_stream(spark: SparkSession, root: str, size: str = "10 seconds", delay: str = "1 hour") -> DataFrame:
    """Ten-second province summary over the order-wide stream: a first windowed aggregation per
    (window, province, order) takes each order's total and freight once; a second, chained on the
    first window's event time (``window_time``), sums them per (window, province).  Both are
    emitted in append mode once the watermark passes the window."""
    ow = order_wide_stream(spark, root, delay=delay)
    per_order = ow.groupBy(F.window("create_time", size).alias("w"), "province_id", "order_id").agg(
        F.max("total_amount").alias("total_amount"), F.max("feight_fee").alias("feight_fee"),
        F.sum("split_total_amount").alias("detail_amount"), F.max("province_name").alias("province_name"))
    per_order = per_order.select(F.window_time("w").alias("t"), F.col("w.start").alias("window_start"),
                                 "province_id", "order_id", "total_amount", "feight_fee", "detail_amount", "province_name")
    out = per_order.groupBy(F.window("t", size).alias("w2"), "window_start", "province_id").agg(
        F.max("province_name").alias("province_name"), F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(18,2)").alias("order_amount"),
        F.sum("feight_fee").cast("decimal(18,2)").alias("freight_amount"),
        F.sum("detail_amount").cast("decimal(18,2)").alias("detail_amount"))
    return out.select("window_start", "province_id", "province_name", "order_count", "order_amount", "freight_amount",
                      "detail_amount")


def product_stats_stream(spark: SparkSession, root: str, size: str = "10 seconds", delay: str = "1 hour") -> DataFrame:
    """Ten-second product summary over the app log and change streams: clicks and displays, the
    favourite, cart, refund and comment inserts, and the order-wide and payment-wide join streams
    are unioned; a first window aggregation per (window, sku, order) lets the second, chained one
    count distinct orders per (window, sku) (streams have no distinct count); product names come
    from a stream-static join with the current dimensions."""
    from shoplens.plans import warehouse as wh
    from shoplens.sources import app_log
    from shoplens.sources.changes import MONEY, field
    zero = F.lit(0).cast(MONEY)
    nul = F.lit(None).cast("long")

    def frame(df, t, sku, click=0, display=0, favor=0, cart=0, sku_num=None, comment=0, good=None,
              order_amount=None, payment_amount=None, refund_amount=None, oid=None, kind=F.lit("none")):
        return df.select(t.alias("t"), sku.alias("sku_id"), F.lit(click).cast("long").alias("click"),
                         F.lit(display).cast("long").alias("display"), F.lit(favor).cast("long").alias("favor"),
                         F.lit(cart).cast("long").alias("cart"),
                         (sku_num if sku_num is not None else F.lit(0)).cast("long").alias("sku_num"),
                         F.lit(comment).cast("long").alias("comment"),
                         (good if good is not None else F.lit(0)).cast("long").alias("good"),
                         (order_amount if order_amount is not None else zero).cast(MONEY).alias("order_amount"),
                         (payment_amount if payment_amount is not None else zero).cast(MONEY).alias("payment_amount"),
                         (refund_amount if refund_amount is not None else zero).cast(MONEY).alias("refund_amount"),
                         (oid if oid is not None else nul).alias("oid"), kind.alias("kind"))

    logs = app_log.tag_dirty(read_table_stream(spark, root, "app_log_lines")).where(~F.col("is_dirty")) \
        .select(F.from_json("value", app_log.LOG_SCHEMA).alias("j"))
    pages = logs.where(F.col("j.start").isNull() & F.col("j.page").isNotNull()) \
        .withColumn("lt", F.timestamp_millis(F.col("j.ts"))).withWatermark("lt", delay)
    lt = F.col("lt")
    clicks = pages.where((F.col("j.page.page_id") == "good_detail") & (F.col("j.page.item_type") == "sku_id"))
    clicks = frame(clicks, lt, F.col("j.page.item").try_cast("bigint"), click=1)
    shows = pages.select("lt", F.explode("j.displays").alias("d")).where(F.col("d.item_type") == "sku_id")
    shows = frame(shows, F.col("lt"), F.col("d.item").try_cast("bigint"), display=1)
    raw = read_table_stream(spark, root, "db_changes")
    favors = frame(_insert_stream(raw, "favor_info", "ct", delay), F.col("ct"), field("sku_id", "bigint"), favor=1)
    carts = frame(_insert_stream(raw, "cart_info", "ct", delay), F.col("ct"), field("sku_id", "bigint"), cart=1)
    refunds = frame(_insert_stream(raw, "order_refund_info", "ct", delay), F.col("ct"), field("sku_id", "bigint"),
                    refund_amount=field("refund_amount", MONEY), oid=field("order_id", "bigint"), kind=F.lit("refund"))
    comments = frame(_insert_stream(raw, "comment_info", "ct", delay), F.col("ct"), field("sku_id", "bigint"), comment=1,
                     good=F.when(field("appraise") == wh.GOOD_COMMENT, 1).otherwise(0))
    ow = order_wide_stream(spark, root, delay=delay)
    orders = frame(ow, F.col("create_time"), F.col("sku_id"), sku_num=F.col("sku_num"),
                   order_amount=F.col("split_total_amount"), oid=F.col("order_id"), kind=F.lit("order"))
    pw = payment_wide_stream(spark, root, delay=delay)
    paid = frame(pw, F.col("payment_time"), F.col("sku_id"), payment_amount=F.col("split_total_amount"),
                 oid=F.col("order_id"), kind=F.lit("pay"))
    u = clicks.unionByName(shows).unionByName(favors).unionByName(carts).unionByName(refunds) \
        .unionByName(comments).unionByName(orders).unionByName(paid).where(F.col("sku_id").isNotNull())
    sums = ["click", "display", "favor", "cart", "sku_num", "comment", "good", "order_amount", "payment_amount",
            "refund_amount"]
    level1 = u.groupBy(F.window("t", size).alias("w"), "sku_id", "kind", "oid").agg(*[F.sum(c).alias(c) for c in sums])
    level1 = level1.select(F.window_time("w").alias("t2"), F.col("w.start").alias("window_start"), "sku_id", "kind",
                           "oid", *sums)
    counted = [F.count(F.when((F.col("kind") == k) & F.col("oid").isNotNull(), 1)).alias(n)
               for k, n in [("order", "order_count"), ("pay", "paid_order_count"), ("refund", "refund_order_count")]]
    level2 = level1.groupBy(F.window("t2", size).alias("w2"), "window_start", "sku_id").agg(
        *[F.sum(c).alias(c) for c in sums], *counted)
    dims = wh._dim_tables(spark, root)
    named = (level2.join(dims["sku"].select(F.col("id").alias("__sid"), "sku_name", "spu_id", "tm_id", "category3_id"),
                         F.col("sku_id").cast("string") == F.col("__sid"), "left")
             .join(dims["spu"].select(F.col("id").alias("spu_id"), "spu_name"), "spu_id", "left")
             .join(dims["trademark"].select(F.col("id").alias("tm_id"), "tm_name"), "tm_id", "left")
             .join(dims["category3"].select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name")),
                   "category3_id", "left"))
    longs = ["click", "display", "favor", "cart", "sku_num"]
    names = ["click_count", "display_count", "favor_count", "cart_count", "order_sku_num"]
    return named.select("window_start", "sku_id", "sku_name", "spu_name", "tm_name", "category3_name",
                        *[F.col(c).cast("long").alias(n) for c, n in zip(longs, names)],
                        F.col("order_amount").cast(MONEY).alias("order_amount"), F.col("order_count").cast("long").alias("order_count"),
                        F.col("payment_amount").cast(MONEY).alias("payment_amount"),
                        F.col("paid_order_count").cast("long").alias("paid_order_count"),
                        F.col("refund_amount").cast(MONEY).alias("refund_amount"),
                        F.col("refund_order_count").cast("long").alias("refund_order_count"),
                        F.col("comment").cast("long").alias("comment_count"), F.col("good").cast("long").alias("good_comment_count"))
