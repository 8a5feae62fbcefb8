"""Jobs that depend on the order or place of rows give the same rows however a table is cut into files;
writing steps are read back."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shoplens.functions import derive
from shoplens.plans import access, behavior, sensors


def _cut(src, name, out, shares):
    """The table as files of unequal size, the largest last, in table order."""
    rows = pq.read_table(os.path.join(src, f"{name}.parquet"))
    os.makedirs(folder := os.path.join(out, f"{name}.parquet"))
    at = 0
    for i, share in enumerate(shares):
        n = int(rows.num_rows * share) if i < len(shares) - 1 else rows.num_rows - at
        pq.write_table(rows.slice(at, n), os.path.join(folder, f"part-{i}.parquet"))
        at += n


@pytest.mark.parametrize(("name", "job"), [
    ("access_lines", access.hot_pages), ("access_lines", access.late_requests), ("sensor_readings", sensors.route_late_readings)])
def test_arrival_order_is_table_order(spark, sf001, tmp_path, name, job):
    _cut(sf001, name, str(tmp_path), (0.1, 0.3, 0.6))
    assert Counter(map(tuple, job(spark, str(tmp_path)).collect())) == Counter(map(tuple, job(spark, sf001).collect()))


@pytest.mark.parametrize("again", [False, True])
def test_sample_does_not_depend_on_splits(spark, sf001, again):
    expected = Counter(map(tuple, behavior.sample_behavior(spark, sf001, 0.3, again).collect()))
    total = behavior.read_table(spark, sf001, "behavior_log").count()
    assert abs(sum(expected.values()) / total - 0.3) < 0.02
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        assert Counter(map(tuple, behavior.sample_behavior(spark, sf001, 0.3, again).collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_parsed_log_is_written(spark, sf001, tmp_path):
    paths = access.write_parsed_log(spark, sf001, str(tmp_path / "log"))
    stored = Counter(map(tuple, spark.read.parquet(paths["requests"]).collect()))
    assert stored == Counter(map(tuple, access.parse_access_log(spark, sf001).collect()))
    bad = [json.loads(r.value).get("line") for r in spark.read.text(paths["quarantine"]).collect()]
    assert paths["valid"] == sum(stored.values()) and paths["invalid"] == len(bad) > 0
    assert paths["valid"] + paths["invalid"] == access.lines(spark, sf001).count()


def test_negative_numbers_and_long_text(spark):
    row = derive.derive_numbers(spark.createDataFrame([(-7, 3)], "a bigint, b bigint"), "a", "b").first()
    assert (row.modulo, row.percent) == (-1, -233)
    row = derive.derive_strings(spark.createDataFrame([("123456789012345",)], "s string"), "s").first()
    assert row.s_padded == "123456789012345"
