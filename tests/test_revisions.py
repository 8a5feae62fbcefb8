"""Results of windows and their revisions, against a model that takes one reading after another."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table
from shoplens.streaming import revisions


def plain_minima(rows):
    newest, windows, late = None, {}, []
    for r in rows:
        start = r.ts // 15 * 15
        behind = -1 if newest is None else newest - 2 - start - 15
        newest = r.ts if newest is None else max(newest, r.ts)
        if behind >= 60:
            late.append(tuple(r))
        elif r.temperature is not None:
            first, later = windows.setdefault((r.id, start), ([], []))
            (later if behind >= 0 else first).append((r.temperature, r.ts))
    found = {}
    for (sensor, start), (first, later) in windows.items():
        for k in range(0 if first else 1, len(later) + 1):
            temperature, ts = min(first + later[:k])
            found[sensor, dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None), k] = (ts, temperature)
    return found, sorted(late, key=repr)


@pytest.mark.parametrize("files", [1, 3])
def test_every_late_reading_gives_one_revision(spark, odd, tmp_path, files):
    readings = read_table(spark, odd, "sensor_readings")
    rows = readings.collect()
    # made-up readings that come after the newest one
    last = max(r.ts for r in rows)
    rows += [Row(id="made up", ts=last - 31 - 3 * i, temperature=20.0 - i % 5) for i in range(40)]
    folder = tmp_path / "in" / "sensor_readings.parquet"
    for i in range(files):
        spark.createDataFrame(rows[i * len(rows) // files:(i + 1) * len(rows) // files], readings.schema).coalesce(1).write.mode("append").parquet(str(folder))
    minima = revisions.minima_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1)
    expected, late = plain_minima(rows)
    results = minima.read().collect()
    assert {(r.id, r.window_start, r.revision): (r.ts, r.temperature) for r in results} == expected and len(results) == len(expected)
    assert any(k[2] > 1 for k in expected) and late
    out = spark.read.parquet(str(tmp_path / "out" / "late")).select("id", "ts", "temperature")
    assert sorted(map(tuple, out.collect()), key=repr) == late


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    rows = [("a", ts, t) for ts, t in ((10, 5.0), (40, 9.0), (12, 4.0), (13, 6.0), (200, 1.0), (11, 0.0))]
    spark.createDataFrame(rows, "id string, ts bigint, temperature double").coalesce(1).write.parquet(str(tmp_path / "in"))
    scan = revisions.in_arrival_order(spark.read.parquet(str(tmp_path / "in")).select("*", F.lit("f").alias("file"), F.col("_metadata.row_index").alias("place")))
    minima = revisions.WindowMinima(spark, str(tmp_path / "out"))
    for batch_id in (0, 0):
        minima.apply(scan, batch_id)
        found = minima.read().where("window_start < timestamp '1970-01-01 00:00:15'").orderBy("revision").collect()
        assert [(r.revision, r.ts, r.temperature) for r in found] == [(0, 10, 5.0), (1, 12, 4.0), (2, 12, 4.0)]


def test_many_small_files_are_one_batch(spark, tmp_path):
    rows = [("a", ts, t) for ts, t in ((10, 5.0), (40, 9.0), (12, 4.0), (13, 6.0), (200, 1.0), (11, 0.0))]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], "id string, ts bigint, temperature double").coalesce(1).write.parquet(str(tmp_path / "one" / str(i)))
        (part,) = (tmp_path / "one" / str(i)).glob("part-*.parquet")
        (tmp_path / "in" / "sensor_readings.parquet").mkdir(parents=True, exist_ok=True)
        shutil.copy(part, tmp_path / "in" / "sensor_readings.parquet" / f"part-{i}.parquet")
    minima = revisions.minima_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert [p.name for p in (tmp_path / "out" / "late").glob("batch_id=*")] == ["batch_id=0"]
    found = minima.read().where("window_start < timestamp '1970-01-01 00:00:15'").orderBy("revision").collect()
    assert [(r.revision, r.ts, r.temperature) for r in found] == [(0, 10, 5.0), (1, 12, 4.0), (2, 12, 4.0)]
