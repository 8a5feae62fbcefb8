"""Temperature sensor jobs: windowed statistics, sessions, ordered scans and alerts.

Readings are ``(id, ts, temperature)`` with ``ts`` in epoch seconds.  Ordered operators number each
sensor's readings by ``(ts, temperature)`` with the skew-safe helpers of
``shoplens.operators.sequences``, so a sensor holding a large share of all rows is processed in
bounded partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import floor_to, java_string_hash, times_int32
from shoplens.operators.sequences import (
    DEFAULT_BLOCK_ROWS,
    cumulative,
    first_come_periods,
    in_arrival_order,
    segment_starts,
    with_earlier_max,
    with_lookback,
)
from shoplens.sources.tables import read_table

#: Time bucket (seconds) used to number a sensor's readings in parallel.
BUCKET_SECONDS = 3600


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The raw sensor readings."""
    return read_table(spark, root, "sensor_readings")


def valued(spark: SparkSession, root: str) -> DataFrame:
    """Sensor readings that carry a temperature."""
    return readings(spark, root).where(F.col("temperature").isNotNull())


def _order():
    return [F.col("ts"), F.col("temperature")]


def _bucket():
    return F.floor(F.col("ts") / F.lit(BUCKET_SECONDS))


def split_by_threshold(spark: SparkSession, root: str, threshold: float = 30.0) -> DataFrame:
    """Every reading with ``route`` 'high' above ``threshold``, 'low' at or below, NULL without a
    temperature."""
    t = F.col("temperature")
    return readings(spark, root).withColumn(
        "route", F.when(t > threshold, "high").when(t <= threshold, "low"))


def write_threshold_branches(spark: SparkSession, root: str, out: str, threshold: float = 30.0) -> None:
    """Write the high and low branches as separate folders (``route=high`` / ``route=low``)."""
    (split_by_threshold(spark, root, threshold).where(F.col("route").isNotNull())
     .write.mode("overwrite").partitionBy("route").parquet(out))


def sensor_window_stats(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Per sensor and tumbling window: reading count and mean temperature."""
    d = valued(spark, root)
    return (d.groupBy("id", floor_to(F.col("ts"), size).alias("ws"))
            .agg(F.count(F.lit(1)).alias("reading_count"), F.avg("temperature").alias("avg_temp"))
            .select("id", F.timestamp_seconds("ws").alias("window_start"),
                    F.timestamp_seconds(F.col("ws") + size).alias("window_end"), "reading_count", "avg_temp"))


def sensor_sliding_stats(spark: SparkSession, root: str, size: int = 30, slide: int = 10) -> DataFrame:
    """Per sensor and sliding window: reading count and maximum temperature, from per-pane partial
    aggregates expanded into the windows containing each pane."""
    from shoplens.operators.windows import cluster_panes, pane_size, window_starts_for_pane
    pane = pane_size(size, slide)
    d = valued(spark, root)
    panes = (d.groupBy("id", floor_to(F.col("ts"), pane).alias("pane"))
             .agg(F.count(F.lit(1)).alias("c"), F.max("temperature").alias("m")))
    return (cluster_panes(panes, ["id"])
            .select("id", F.explode(window_starts_for_pane(F.col("pane"), size, slide)).alias("ws"), "c", "m")
            .groupBy("id", "ws").agg(F.sum("c").alias("reading_count"), F.max("m").alias("max_temp"))
            .select("id", F.timestamp_seconds(F.col("ws") + size).alias("window_end"), "reading_count", "max_temp"))


def sensor_sessions(spark: SparkSession, root: str, gap: int = 60) -> DataFrame:
    """Activity sessions per sensor closed by ``gap`` seconds without readings (a gap of exactly
    ``gap`` stays in the session).  Readings are numbered in hours and blocks, so a busy sensor's history is
    spread over many tasks."""
    d = segment_starts(readings(spark, root).where("ts is not null"), ["id"], [F.col("ts")], F.floor(F.col("ts") / 3600), "ts", lambda ts, before: ts - before > gap)
    s = d.groupBy("id", "_seg").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("reading_count"))
    return s.select("id", F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds(F.col("last") + gap).alias("session_end"), "reading_count")


def moving_average(spark: SparkSession, root: str, preceding: int = 2,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per reading: count and mean over it and up to ``preceding`` readings before it."""
    d = with_lookback(valued(spark, root), ["id"], _order(), _bucket(), ["temperature"], preceding, block_rows)
    prev = [F.col(f"temperature_prev{i}") for i in range(1, preceding + 1)]
    count = F.lit(1)
    total = F.col("temperature")
    for p in prev:
        count = count + F.when(p.isNotNull(), 1).otherwise(0)
        total = total + F.coalesce(p, F.lit(0.0))
    return d.select("id", "ts", "temperature", count.cast("int").alias("frame_count"),
                    (total / count).alias("avg_temp"))


def count_window_means(spark: SparkSession, root: str, size: int = 10, every: int = 2,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """On every ``every``-th reading of a sensor, the mean of its last ``size`` readings."""
    d = with_lookback(valued(spark, root), ["id"], _order(), _bucket(), ["temperature"], size - 1, block_rows)
    d = d.where(F.pmod(F.col("_rn"), F.lit(every)) == 0)
    prev = [F.col(f"temperature_prev{i}") for i in range(1, size)]
    count = F.lit(1)
    total = F.col("temperature")
    for p in prev:
        count = count + F.when(p.isNotNull(), 1).otherwise(0)
        total = total + F.coalesce(p, F.lit(0.0))
    return d.select("id", F.col("_rn").cast("long").alias("reading_no"), (total / count).alias("avg_temp"))


def sensor_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Running count and mean per sensor as a change log: reading k retracts the aggregate after
    k - 1 readings (``is_add`` false, when k > 1) and adds the aggregate after k readings."""
    d = cumulative(valued(spark, root), ["id"], _order(), _bucket(),
                   {"n": F.lit(1).cast("long"), "s": F.col("temperature")})
    add = d.select("id", F.col("n").alias("seq"), F.lit(True).alias("is_add"), F.col("n").alias("reading_count"),
                   (F.col("s") / F.col("n")).alias("avg_temp"))
    last = d.groupBy("id").agg(F.max("n").alias("last"))
    retract = d.join(last, "id").where(F.col("n") < F.col("last")).select(
        "id", (F.col("n") + 1).alias("seq"), F.lit(False).alias("is_add"), F.col("n").alias("reading_count"),
        (F.col("s") / F.col("n")).alias("avg_temp"))
    return add.unionByName(retract)


def value_jumps(spark: SparkSession, root: str, threshold: float = 10.0,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Readings whose temperature differs from the sensor's previous reading by ``threshold`` or more."""
    d = with_lookback(valued(spark, root), ["id"], _order(), _bucket(), ["temperature"], 1, block_rows)
    prev = F.col("temperature_prev1")
    return d.where(prev.isNotNull() & (F.abs(F.col("temperature") - prev) >= threshold)).select(
        "id", "ts", prev.alias("prev_temp"), F.col("temperature").alias("temp"))


def window_min_reading(spark: SparkSession, root: str, size: int = 15) -> DataFrame:
    """Per sensor and tumbling window, the whole reading with the lowest temperature (ties by the
    earlier ts), chosen by a partial ``min`` over ``struct(temperature, ts)``."""
    d = valued(spark, root)
    return (d.groupBy("id", floor_to(F.col("ts"), size).alias("ws"))
            .agg(F.min(F.struct("temperature", "ts")).alias("m"))
            .select("id", F.timestamp_seconds("ws").alias("window_start"), F.col("m.ts").alias("ts"),
                    F.col("m.temperature").alias("temperature")))


def running_sensor_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final running totals per sensor: readings (null temperatures included) and temperature sum."""
    return readings(spark, root).groupBy("id").agg(F.count(F.lit(1)).alias("reading_count"),
                                                    F.sum("temperature").alias("temp_sum"))


def running_max_reading(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: the highest temperature, the earliest ts holding it, and the latest ts seen."""
    d = valued(spark, root)
    return d.groupBy("id").agg(F.max(F.struct("temperature", (-F.col("ts")).alias("nts"))).alias("m"),
                               F.max("ts").alias("latest_ts")).select(
        "id", F.col("m.temperature").alias("max_temp"), (-F.col("m.nts")).alias("max_ts"), "latest_ts")


def first_seen_deadline(spark: SparkSession, root: str, after: int = 5) -> DataFrame:
    """One row per sensor whose first reading plus ``after`` seconds is reached by event time (the
    largest ts of the whole table)."""
    d = readings(spark, root)
    # event time of the whole table: one scalar
    horizon = d.agg(F.max("ts")).first()[0]
    firsts = d.groupBy("id").agg(F.min("ts").alias("first_ts"))
    if horizon is None:
        return firsts.select("id", "first_ts", (F.col("first_ts") + after).alias("fire_ts")).limit(0)
    return (firsts.where(F.col("first_ts") + after <= F.lit(horizon))
            .select("id", "first_ts", (F.col("first_ts") + after).alias("fire_ts")))


def sensor_hash_keys(spark: SparkSession, root: str, factor: int = 23) -> DataFrame:
    """Per distinct sensor id: the JVM string hash times ``factor``, wrapped to 32 bits."""
    ids = readings(spark, root).select("id").distinct()
    return ids.select("id", times_int32(java_string_hash(F.col("id")), factor).alias("hash_key"))


def sum_of_daily_max(spark: SparkSession, root: str, zero: float = 0.0) -> DataFrame:
    """Per sensor, the sum over UTC days of ``max(zero, that day's temperatures)``: one aggregate
    inside buckets, another across them."""
    d = valued(spark, root)
    daily = d.groupBy("id", F.floor(F.col("ts") / 86400).alias("day")).agg(F.max("temperature").alias("m"))
    return daily.groupBy("id").agg(F.sum(F.greatest(F.col("m"), F.lit(zero))).alias("max_sum"))


def route_late_readings(spark: SparkSession, root: str, size: int = 15, delay: int = 2,
                        lateness: int = 60) -> DataFrame:
    """Classify readings by lateness in table (arrival) order: on a row's arrival the watermark is
    the largest earlier ts minus ``delay``.  ``on_time`` when its window end is after the
    watermark, ``revision`` when only the end plus ``lateness`` is, else ``late``.  The running
    maximum runs per input partition plus a prefix across partitions."""
    d = with_earlier_max(in_arrival_order(readings(spark, root)), "ts", "__prev_max")
    wm = F.col("__prev_max") - F.lit(delay)
    end = floor_to(F.col("ts"), size) + F.lit(size)
    route = (F.when(wm.isNull() | (end > wm), "on_time").when(end + F.lit(lateness) > wm, "revision")
             .otherwise("late"))
    return d.select("id", "ts", "temperature", route.alias("route"))


# --- sustained rise -------------------------------------------------------------------------

def sustained_rise(spark: SparkSession, root: str, duration: int = 5,
                   block_rows: int = DEFAULT_BLOCK_ROWS, bucket: int = 3600) -> DataFrame:
    """Alert when a sensor's temperature keeps from falling for ``duration`` seconds.

    A first reading, or one not below its predecessor, arms the timer when unarmed; a fall
    disarms it; an armed timer fires at ``armed + duration`` unless a reading before then falls,
    provided event time (the table's largest ts) reaches it.

    Readings of one second are taken from the lowest to the highest, so only the first of them can be a fall, and any
    other arms the timer again: the lowest, the highest and the number of readings tell all about a second."""
    seconds = valued(spark, root).groupBy("id", "ts").agg(F.min("temperature").alias("low"), F.max("temperature").alias("high"),
                                                          F.count("*").alias("n"))
    seconds = with_lookback(seconds, ["id"], [F.col("ts")], _bucket(), ["high"], 1, block_rows) \
        .withColumn("falls", F.coalesce(F.col("low") < F.col("high_prev1"), F.lit(False))) \
        .withColumn("rises", ~F.col("falls") | (F.col("n") > 1)).select("id", "ts", "falls", "rises")
    armed = first_come_periods(seconds, ["id"], "ts", "rises", "falls", duration, bucket=bucket)
    fires, latest = F.col("start") + duration, readings(spark, root).agg(F.max("ts").alias("latest"))
    return armed.where((F.col("broken_at").isNull() | (F.col("broken_at") == fires)) & (fires <= latest.scalar())) \
        .select("id", F.col("start").alias("armed_ts"), fires.alias("alert_ts"))


# --- expected-result SQL (DuckDB) for the tests --------------------------------------------------------------

SENSOR_WINDOW_STATS_SQL = """
select id, make_timestamp((ts // 10) * 10 * 1000000) as window_start,
       make_timestamp(((ts // 10) * 10 + 10) * 1000000) as window_end, count(*) as reading_count,
       avg(temperature) as avg_temp
from sensor_readings where temperature is not null group by all
"""

SENSOR_SLIDING_STATS_SQL = """
select id, make_timestamp(((ts // 10) * 10 - k * 10 + 30) * 1000000) as window_end, count(*) as reading_count,
       max(temperature) as max_temp
from sensor_readings, range(0, 3) t(k) where temperature is not null group by all
"""

SENSOR_SESSIONS_SQL = """
with o as (select id, ts, lag(ts) over (partition by id order by ts) as prev from sensor_readings),
s as (select id, ts, sum(case when prev is null or ts - prev > 60 then 1 else 0 end)
        over (partition by id order by ts rows between unbounded preceding and current row) as sid from o)
select id, make_timestamp(min(ts) * 1000000) as session_start, make_timestamp((max(ts) + 60) * 1000000) as session_end,
       count(*) as reading_count
from s group by id, sid
"""

MOVING_AVERAGE_SQL = """
select id, ts, temperature,
       count(*) over w::int as frame_count, avg(temperature) over w as avg_temp
from sensor_readings where temperature is not null
window w as (partition by id order by ts, temperature rows between 2 preceding and current row)
"""

COUNT_WINDOW_MEANS_SQL = """
with n as (select id, row_number() over w as k,
                  avg(temperature) over (w rows between 9 preceding and current row) as avg_temp
           from sensor_readings where temperature is not null
           window w as (partition by id order by ts, temperature))
select id, k as reading_no, avg_temp from n where k % 2 = 0
"""

SENSOR_CHANGELOG_SQL = """
with n as (select id, row_number() over w as k, temperature,
                  avg(temperature) over (w rows between unbounded preceding and current row) as a
           from sensor_readings where temperature is not null
           window w as (partition by id order by ts, temperature)),
p as (select *, lag(a) over (partition by id order by k) as prev_a from n)
select id, k as seq, true as is_add, k as reading_count, a as avg_temp from p
union all
select id, k as seq, false as is_add, k - 1 as reading_count, prev_a as avg_temp from p where k > 1
"""

VALUE_JUMPS_SQL = """
with o as (select id, ts, temperature,
                  lag(temperature) over (partition by id order by ts, temperature) as prev_temp
           from sensor_readings where temperature is not null)
select id, ts, prev_temp, temperature as temp from o where prev_temp is not null and abs(temperature - prev_temp) >= 10.0
"""

WINDOW_MIN_READING_SQL = """
select id, make_timestamp((ts // 15) * 15 * 1000000) as window_start,
       arg_min(ts, (temperature, ts)) as ts, min(temperature) as temperature
from sensor_readings where temperature is not null group by id, ts // 15
"""

RUNNING_SENSOR_TOTALS_SQL = "select id, count(*) as reading_count, sum(temperature) as temp_sum from sensor_readings group by id"

RUNNING_MAX_READING_SQL = """
with m as (select id, max(temperature) as max_temp, max(ts) as latest_ts from sensor_readings
           where temperature is not null group by id)
select m.id, m.max_temp, min(r.ts) as max_ts, m.latest_ts from m join sensor_readings r
  on r.id = m.id and r.temperature = m.max_temp group by all
"""

FIRST_SEEN_DEADLINE_SQL = """
select id, min(ts) as first_ts, min(ts) + 5 as fire_ts from sensor_readings group by id
having min(ts) + 5 <= (select max(ts) from sensor_readings)
"""

SUM_OF_DAILY_MAX_SQL = """
with d as (select id, greatest(0.0, max(temperature)) as m from sensor_readings
           where temperature is not null group by id, ts // 86400)
select id, sum(m) as max_sum from d group by id
"""

SPLIT_BY_THRESHOLD_SQL = """
select id, ts, temperature, case when temperature > 30.0 then 'high' when temperature <= 30.0 then 'low' end as route
from sensor_readings
"""

LATEST_SENSOR_TEMPERATURE_SQL = """
select id, arg_max(ts, (ts, temperature)) as ts, arg_max(temperature, (ts, temperature)) as temperature
from sensor_readings where temperature is not null group by id
"""

RESUMABLE_STREAM_COPY_SQL = "select id, ts, temperature from sensor_readings"
