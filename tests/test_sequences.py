"""Ordered-scan jobs against plain-Python models, with tiny row blocks so that every block
boundary of the skew-safe helpers is exercised."""

import os
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shoplens.plans import access, logins, sensors
from tests import models
from tests.helpers import assert_same, duck, rows_of

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("which", ROOTS)
@pytest.mark.parametrize("bucket", [1, 3600])
def test_login_bursts_match_model(spark, data_dir, which, bucket):
    root = os.path.join(data_dir, which)
    got = sorted(tuple(r) for r in logins.login_failure_bursts(spark, root, bucket=bucket).collect())
    assert got == models.login_bursts(models.table(root, "login_events"))


@pytest.mark.parametrize("which", ROOTS)
@pytest.mark.parametrize("block_rows, bucket", [(4, 1), (2_000_000, 3600)])
def test_sustained_rise_matches_model(spark, data_dir, which, block_rows, bucket):
    root = os.path.join(data_dir, which)
    got = sorted(tuple(r) for r in sensors.sustained_rise(spark, root, block_rows=block_rows, bucket=bucket).collect())
    assert got == models.sustained_rise(models.table(root, "sensor_readings"))


def test_alerts_of_keys_that_never_pause(spark, tmp_path):
    """One user fails and one sensor reports every second or two for hours, with rare successes and falls."""
    gaps = random.Random(5)
    times = list(accumulate(gaps.choice((0, 1, 1, 2)) for _ in range(6000)))
    events = [(7, "ip", "success" if gaps.random() < 0.002 else "fail", t) for t in times]
    values = [("s", t, float(t // 2 - (50 if gaps.random() < 0.002 else 0))) for t in times]
    spark.createDataFrame(events, "user_id bigint, ip string, state string, ts bigint").write.parquet(str(tmp_path / "login_events.parquet"))
    spark.createDataFrame(values, "id string, ts bigint, temperature double").write.parquet(str(tmp_path / "sensor_readings.parquet"))
    bursts = sorted(tuple(r) for r in logins.login_failure_bursts(spark, str(tmp_path), bucket=60).collect())
    assert bursts == models.login_bursts([{"user_id": u, "state": s, "ts": t} for u, _, s, t in events]) and len(bursts) > 1000
    rises = sorted(tuple(r) for r in sensors.sustained_rise(spark, str(tmp_path), block_rows=100, bucket=60).collect())
    assert rises == models.sustained_rise([{"id": i, "ts": t, "temperature": v} for i, t, v in values]) and len(rises) > 800


@pytest.mark.parametrize("which", ROOTS)
def test_small_blocks_keep_lookback_exact(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    con = duck(root)
    assert_same(sensors.count_window_means(spark, root, block_rows=11), con, sensors.COUNT_WINDOW_MEANS_SQL)
    assert_same(sensors.moving_average(spark, root, block_rows=3), con, sensors.MOVING_AVERAGE_SQL)
    assert_same(sensors.value_jumps(spark, root, block_rows=2), con, sensors.VALUE_JUMPS_SQL)
    assert_same(logins.login_fail_runs(spark, root, block_rows=3), con, logins.LOGIN_FAIL_RUNS_SQL)


@pytest.mark.parametrize("which", ROOTS)
def test_route_late_readings_matches_arrival_model(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    got = sorted(rows_of(sensors.route_late_readings(spark, root)), key=repr)
    exp = sorted(models.late_routes(models.table(root, "sensor_readings")), key=repr)
    assert got == exp


@pytest.mark.parametrize("which", ROOTS)
def test_hot_pages_match_arrival_model(spark, data_dir, which):
    import calendar
    import datetime as dt

    root = os.path.join(data_dir, which)
    parsed = [(calendar.timegm(r[2].timetuple()), r[3], r[4]) for r in
              access.parse_access_log(spark, root).collect()]
    # the parse keeps table order within the single input file
    exp = models.hot_pages(parsed)
    got = sorted((calendar.timegm(r[0].timetuple()), r[1], r[2], r[3]) for r in access.hot_pages(spark, root).collect())
    assert got == exp
    assert isinstance(dt.datetime.now(), dt.datetime)


def test_sensor_hash_keys_match_model(spark, sf001):
    got = {r[0]: r[1] for r in sensors.sensor_hash_keys(spark, sf001).collect()}
    assert got and all(v == models.java_hash_times(k, 23) for k, v in got.items())


def test_hash_of_non_ascii_and_single_char(spark):
    from shoplens.functions.columns import java_string_hash, times_int32
    df = spark.createDataFrame([("a",), ("é€",), ("x\U0001F600y",), ("",)], "id string")
    got = {r[0]: r[1] for r in df.select("id", times_int32(java_string_hash(F.col("id")), 23)).collect()}
    assert got["a"] == 2231
    for k, v in got.items():
        assert v == models.java_hash_times(k, 23)


def test_jvm_split_edge_cases(spark):
    from shoplens.functions.columns import jvm_split
    # Texts chosen for the edge cases of the JVM split rules.
    df = spark.createDataFrame([("a b  ",), ("",), ("   ",), (" a",), ("a  b",)], "t string")
    got = [r[0] for r in df.select(jvm_split(F.col("t"), " ")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a"], ["a", "", "b"]]
