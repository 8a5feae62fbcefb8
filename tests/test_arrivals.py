"""Order lines with the dimension values at their arrival."""

import datetime as dt
import json

from shoplens.plans import warehouse
from shoplens.sources.tables import read_table
from shoplens.streaming import arrivals
from tests.test_stored_tables import in_files


def plain_lines(spark, root):
    """The same lines from routed changes and raw rows, one after another."""
    cells = {}
    for r in warehouse.routed_changes(spark, root).where("sink_type = 'hbase'").collect():
        for column, value in r.data.items():
            cells.setdefault((r.sink_table, r.data.get(r.sink_pk), column), []).append((r.ts_ms, value or "", value))
    firsts = {}
    for r in read_table(spark, root, "db_changes").where("op = 'create' and after is not null").collect():
        if r.topic in ("cdc.shop.order_info", "cdc.shop.order_detail"):
            own = json.loads(r.after)
            key = r.topic, own["id"]
            firsts[key] = min(firsts.get(key, (r.ts_ms, r.after)), (r.ts_ms, r.after))

    def at(table, key, column, ms):
        known = [c for c in cells.get((table, None if key is None else str(key), column), []) if c[0] <= ms]
        return max(known)[2] if known else None

    def seconds(row):
        return dt.datetime.strptime(row["create_time"], "%Y-%m-%d %H:%M:%S").timestamp()

    for (topic, detail_id), (detail_ms, after) in firsts.items():
        detail = json.loads(after)
        order_ms, order = firsts.get(("cdc.shop.order_info", detail.get("order_id")), (None, None))
        if topic.endswith("order_detail") and order and abs(seconds(json.loads(order)) - seconds(detail)) <= 5:
            order, ms = json.loads(order), max(order_ms, detail_ms)
            sku, birthday = detail["sku_id"], at("dim_user_info", order["user_id"], "birthday", ms)
            age = birthday and int((dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date() - dt.date.fromisoformat(birthday)).days / 365)
            yield (detail_id, order["id"], ms, order["user_id"], age, at("dim_user_info", order["user_id"], "gender", ms), order["province_id"],
                   at("dim_base_province", order["province_id"], "name", ms), sku, at("dim_sku_info", sku, "sku_name", ms),
                   *(at(table, at("dim_sku_info", sku, key, ms), name, ms) for key, table, name in (
                       ("spu_id", "dim_spu_info", "spu_name"), ("tm_id", "dim_base_trademark", "tm_name"), ("category3_id", "dim_base_category3", "name"))))


def test_lines_equal_a_plain_model(spark, odd):
    rows = arrivals.order_wide_on_arrival(spark, odd).collect()
    assert len(rows) > 100 and sorted(map(tuple, rows), key=repr) == sorted(plain_lines(spark, odd), key=repr)


def test_mixed_batches_complete_the_same_lines(spark, odd, tmp_path):
    changes = read_table(spark, odd, "db_changes")
    known = "op = 'read' or topic not like '%.order%'"
    changes.where(known).coalesce(1).write.parquet(str(tmp_path / "in" / "db_changes.parquet"))
    in_files(changes.where(f"not ({known})"), tmp_path / "in" / "db_changes.parquet", 2)
    arrivals.arrivals_stream(spark, str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "topic"), str(tmp_path / "ck"), 1)
    rows = arrivals.read_lines(spark, str(tmp_path / "topic")).collect()
    assert sorted(r[0] for r in rows) == sorted(r[0] for r in plain_lines(spark, odd))


def test_a_new_name_shows_in_later_lines_only(spark, tmp_path):
    state = arrivals.Arrivals(spark, str(tmp_path / "state"), str(tmp_path / "topic"))

    def apply(batch_id, *rows):
        state.apply(spark.createDataFrame([(t, o, None, json.dumps(a), ms) for t, o, a, ms in rows], "topic string, op string, before string, after string, ts_ms bigint"), batch_id)
        return {(r.detail_id, r.province_name) for r in arrivals.read_lines(spark, str(tmp_path / "topic")).collect()}

    def bought(n, ms):
        time = "2026-03-01 00:00:00"
        return [("cdc.shop.order_info", "create", {"id": n, "province_id": 3, "create_time": time}, ms),
                ("cdc.shop.order_detail", "create", {"id": 10 * n, "order_id": n, "create_time": time}, ms + 1)]

    rules = [("cdc.shop_config.table_process", "read", {"source_table": "base_province", "operate_type": kind, "sink_type": "hbase", "sink_table": "dim_base_province",
                                                        "sink_columns": "id, name"}, 1) for kind in ("insert", "update")]
    named = [("cdc.shop.base_province", op, {"id": 3, "name": name}, ms) for op, name, ms in (("create", "Old", 5), ("update", "New", 50))]
    first = apply(0, *rules, named[0], *bought(1, 10))
    assert first == {(10, "Old")}
    assert apply(1, named[1], *bought(2, 60)) == apply(1, named[1], *bought(2, 60)) == {(10, "Old"), (20, "New")}
