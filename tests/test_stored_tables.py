"""Stored tables kept current by batches: shuffled, repeated, late and replayed batches leave the same rows."""

import json
import os
import random

from pyspark.sql import functions as F

from shoplens.sources.tables import read_table
from shoplens.streaming import feeds, replicas
from tests.helpers import assert_same, bucket_files, duck, rows_of


def in_files(df, path, batches=3):
    """The table as files of mixed rows, some of which stand in two of them."""
    for i in range(batches):
        part = F.pmod(F.xxhash64(*df.columns), F.lit(batches + 1))
        df.where((part == i) | (part == batches)).orderBy(F.rand(i)).coalesce(1).write.mode("append").parquet(str(path))


def test_feed_tables_from_mixed_batches(spark, odd, tmp_path):
    in_files(read_table(spark, odd, "social_actions"), tmp_path / "in" / "social_actions.parquet")
    stored = feeds.feed_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1)
    assert_same(stored.cells(), duck(odd), feeds.FEED_TABLES_SQL)
    before = rows_of(stored.cells())
    stored.apply(read_table(spark, odd, "social_actions").limit(300))
    assert rows_of(stored.cells()) == before


def test_unfollow_takes_posts_out_of_the_inbox(spark, tmp_path):
    stored = feeds.Feeds(spark, str(tmp_path))

    def inbox(*actions):
        stored.apply(spark.createDataFrame(actions, "user_id bigint, action string, target_id bigint, content string, ts bigint"))
        return [(r.row_key, r.version, r.value) for r in stored.cells().where("table_name = 'inbox'").orderBy("row_key", "version").collect()]

    # made-up actions of two fans and one author
    assert inbox((1, "post", None, "a", 10), (1, "post", None, "b", 20), (1, "post", None, "c", 30)) == []
    assert inbox((2, "follow", 1, None, 5), (3, "follow", 1, None, 40)) == [("2", 1, "1_30"), ("2", 2, "1_20"), ("3", 1, "1_30"), ("3", 2, "1_20")]
    assert inbox((2, "unfollow", 1, None, 50)) == [("3", 1, "1_30"), ("3", 2, "1_20")]
    assert inbox((1, "post", None, "d", 60), (2, "follow", 1, None, 45)) == [("3", 1, "1_60"), ("3", 2, "1_30")]


def plain_replica(rows):
    best = {}
    for r in rows:
        _, database, table = r.topic.split(".")
        held = json.loads((r.before if r.op == "delete" else r.after) or "{}", parse_float=str, parse_int=str)
        if database == "shop" and held.get("id") is not None:
            own = (r.ts_ms, replicas.KINDS.index(r.op), (r.after or "").encode())
            best[table, held["id"]] = max(best.get((table, held["id"]), own), own)
    return {k: (ms, json.loads(after, parse_float=str, parse_int=str)) for k, (ms, kind, after) in best.items() if kind < replicas.DELETED}


def test_replicas_from_mixed_batches(spark, odd, tmp_path):
    changes = read_table(spark, odd, "db_changes")
    in_files(changes, tmp_path / "in" / "db_changes.parquet")
    replicas.replicate_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "bad"), str(tmp_path / "ck"), 1)
    stored = replicas.replica(spark, str(tmp_path / "out"))
    expected = plain_replica(changes.collect())
    assert {(r.table_name, r.id): (r.changed_ms, r.data) for r in replicas.current_rows(stored).collect()} == expected
    assert {d for d in os.listdir(tmp_path / "out") if d.startswith("table_name=")} >= {f"table_name={t}" for t, _ in expected}


def test_deleted_rows_stay_deleted_and_one_bucket_is_written(spark, tmp_path):
    stored = replicas.replica(spark, str(tmp_path / "out"))

    def apply(batch_id, *rows):
        df = spark.createDataFrame([("cdc.shop.cart_info", *r) for r in rows], "topic string, op string, before string, after string, ts_ms bigint")
        replicas.apply_changes(df, batch_id, stored, str(tmp_path / "bad"))
        return {r.id: r.data.get("n") for r in replicas.current_rows(stored).collect()}

    draw = random.Random(1)
    many = [("create", None, f'{{"id": {i}, "n": {draw.randrange(9)}.50}}', 5) for i in range(200)]
    assert len(apply(0, *many, ("update", None, '{"n": 1}', 9))) == 200
    files = bucket_files(tmp_path / "out")
    gone = ("delete", '{"id": 7}', None, 20)
    assert "7" not in apply(1, gone) and len(files - bucket_files(tmp_path / "out")) == 1
    assert "7" not in apply(2, ("update", None, '{"id": 7, "n": 2}', 19), ("update", None, '{"id": 7, "n": 3}', 20))
    assert apply(3, ("create", None, '{"id": 7, "n": 4.00}', 21))["7"] == "4.00"
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 1
