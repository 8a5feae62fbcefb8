"""Login fraud alerts over ``login_events (user_id, ip, state, ts)``.

Each user's events are ordered by ``ts`` with failures before successes at equal times; repeated
rows are separate events.  The ordered scans use the skew-safe helpers, so one user with a large
share of all attempts still runs in bounded partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.sequences import DEFAULT_BLOCK_ROWS, first_come_periods, with_lookback
from shoplens.sources.tables import read_table

BUCKET_SECONDS = 3600


def _events(spark, root) -> DataFrame:
    d = read_table(spark, root, "login_events")
    return d.withColumn("__rank", F.when(F.col("state") == "fail", 0).when(F.col("state") == "success", 1)
                        .otherwise(2))


def _order():
    return [F.col("ts"), F.col("__rank")]


def _bucket():
    return F.floor(F.col("ts") / F.lit(BUCKET_SECONDS))


def login_failure_pairs(spark: SparkSession, root: str, within: int = 2,
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every failure directly preceded by a failure of the same user at most ``within`` seconds
    earlier (inclusive)."""
    d = with_lookback(_events(spark, root), ["user_id"], _order(), _bucket(), ["state", "ts"], 1, block_rows)
    gap = F.col("ts") - F.col("ts_prev1")
    return d.where((F.col("state") == "fail") & (F.col("state_prev1") == "fail") & gap.between(0, within)) \
        .select("user_id", F.col("ts_prev1").alias("first_ts"), F.col("ts").alias("second_ts"))


def login_fail_runs(spark: SparkSession, root: str, n: int = 3, within: int = 5,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every ``n`` adjacent events of a user that are all failures and span less than ``within``
    seconds; overlapping runs all count."""
    d = with_lookback(_events(spark, root), ["user_id"], _order(), _bucket(), ["state", "ts"], n - 1, block_rows)
    cond = F.col("state") == "fail"
    for i in range(1, n):
        cond = cond & (F.col(f"state_prev{i}") == "fail")
    first = F.col(f"ts_prev{n - 1}")
    return d.where(cond & ((F.col("ts") - first) < within)).select(
        "user_id", first.alias("first_ts"), F.col("ts").alias("last_ts"))


def login_failure_bursts(spark: SparkSession, root: str, within: int = 2, min_count: int = 2,
                         bucket: int = BUCKET_SECONDS) -> DataFrame:
    """Failure bursts: a failure opens a burst, failures up to ``within`` seconds after its first
    failure join it, a success in that span cancels it; a closed burst with at least
    ``min_count`` failures alerts with its first and last time and count.

    Events are counted per user and second first.  A success cancels after the failures of its own second, so it
    breaks from the next second on."""
    d, failed = _events(spark, root).where(F.col("__rank") < 2), F.col("state") == "fail"
    seconds = d.groupBy("user_id", F.when(failed, F.col("ts")).otherwise(F.col("ts") + 1).alias("ts")).agg(
        F.count_if(failed).alias("fails"), (F.count_if(~failed) > 0).alias("breaks")).withColumn("opens", F.col("fails") > 0)
    bursts = first_come_periods(seconds, ["user_id"], "ts", "opens", "breaks", within + 1, {
        "last_ts": F.max(F.when(F.col("opens"), F.col("ts"))), "fail_count": F.sum("fails")}, bucket)
    return bursts.where(F.col("broken_at").isNull() & (F.col("fail_count") >= min_count)) \
        .select("user_id", F.col("start").alias("first_ts"), "last_ts", "fail_count")


# --- expected-result SQL (DuckDB) for the tests --------------------------------------------------------------

_ORDERED_LOGINS = """
with o as (select user_id, state, ts,
                  lag(state, 1) over w as s1, lag(ts, 1) over w as t1,
                  lag(state, 2) over w as s2, lag(ts, 2) over w as t2
           from login_events
           window w as (partition by user_id order by ts,
                        case state when 'fail' then 0 when 'success' then 1 else 2 end))
"""

LOGIN_FAILURE_PAIRS_SQL = _ORDERED_LOGINS + """
select user_id, t1 as first_ts, ts as second_ts from o
where state = 'fail' and s1 = 'fail' and ts - t1 between 0 and 2
"""

LOGIN_FAIL_RUNS_SQL = _ORDERED_LOGINS + """
select user_id, t2 as first_ts, ts as last_ts from o
where state = 'fail' and s1 = 'fail' and s2 = 'fail' and ts - t2 < 5
"""
