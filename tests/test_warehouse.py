"""Warehouse jobs against plain-Python models of the change feed and the app logs."""

import os
from collections import Counter

import pytest

from shoplens.plans import warehouse as wh
from tests import warehouse_models as wm
from tests.models import table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _freeze(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def test_normalize_changes(spark, root):
    exp = Counter(tuple(_freeze(v) for v in n.values()) for n in wm.normalize(table(root, "db_changes")))
    got = Counter(tuple(_freeze(v) for v in r) for r in wh.normalize_changes(spark, root).collect())
    assert got == exp


def test_route_changes(spark, root):
    norm = wm.normalize(table(root, "db_changes"))
    exp = Counter((a, b, c, d, _freeze(e)) for a, b, c, d, e, _ in wm.routed(norm))
    got = Counter((r[0], r[1], r[2], r[3], _freeze(r[4])) for r in wh.route_changes(spark, root).collect())
    assert got == exp


def test_maintain_dimensions(spark, root):
    exp = wm.dimensions(wm.normalize(table(root, "db_changes")))
    got = {(r[0], r[1], r[2]): r[3] for r in wh.maintain_dimensions(spark, root).collect()}
    assert got == exp


def test_repair_new_visitor(spark, root):
    lines = [r["value"] for r in table(root, "app_log_lines")]
    exp = Counter(wm.repaired(lines))
    got = Counter(tuple(r) for r in wh.repair_new_visitor(spark, root).collect())
    assert got == exp
    # only one copy of a repeated first claim keeps the flag
    per_mid = Counter(m for m, _, f, _ in exp.elements() if f == "1")
    assert all(v == 1 for v in per_mid.values())


def test_split_app_logs(spark, root):
    lines = [r["value"] for r in table(root, "app_log_lines")]
    exp = Counter(wm.split_rows(lines))
    got = Counter(tuple(r) for r in wh.split_app_logs(spark, root).collect())
    assert got == exp


def test_dictionary_tokens(spark, root):
    items = [r[0] for r in wh.search_items(spark, root).select("item").collect()]
    dictionary = [r[0] for r in wh.keyword_dictionary(spark, root).collect()]
    got = sorted(tuple(r) for r in wh.dictionary_tokens(spark, root).collect())
    assert got == wm.tokens(items, dictionary)


def test_dictionary_tokens_overlap_and_cjk(spark):
    # Made-up search texts and dictionary for the segmentation rules.
    items = spark.createDataFrame([("苹果手机壳",), ("RedPhone 12",)], "item string")
    dictionary = spark.createDataFrame([("苹果",), ("手机",), ("手机壳",), ("phone",), ("red",), ("12",)], "word string")
    got = sorted(tuple(r) for r in wh.dictionary_tokens_from(items, dictionary).collect())
    assert got == wm.tokens(["苹果手机壳", "RedPhone 12"], ["苹果", "手机", "手机壳", "phone", "red", "12"])
    assert ("苹果手机壳", "手机", 2) in got and ("苹果手机壳", "手机壳", 2) in got


def test_order_and_payment_wide(spark, root):
    norm = wm.normalize(table(root, "db_changes"))
    orders, details, pays = {}, [], []
    for n, raw in zip(norm, table(root, "db_changes")):
        if n["database"] != "shop" or n["type"] != "insert":
            continue
        if n["table_name"] == "order_info":
            orders.setdefault(raw["after"], n["after"])
        elif n["table_name"] == "order_detail":
            details.append((raw["after"], n["after"]))
        elif n["table_name"] == "payment_info":
            pays.append((raw["after"], n["after"]))
    details = list(dict(details).values())
    pays = list(dict(pays).values())
    by_order = {}
    for o in orders.values():
        by_order.setdefault(o.get("id"), []).append(o)
    exp = Counter()
    ow_times = {}
    for d in details:
        for o in by_order.get(d.get("order_id"), []):
            if d.get("create_time") and o.get("create_time"):
                gap = (wm.utc(d["create_time"]) - wm.utc(o["create_time"])).total_seconds()
                if abs(gap) <= 5:
                    exp[(int(d["id"]), int(d["order_id"]))] += 1
                    ow_times.setdefault(int(d["order_id"]), []).append((int(d["id"]), wm.utc(o["create_time"])))
    wide = wh.order_wide(spark, root).collect()
    got = Counter((r["detail_id"], r["order_id"]) for r in wide)
    assert got == exp
    dims = wm.dimensions(norm)

    def dim(table, key, col):
        return None if key is None else dims.get((table, str(key), col))
    import datetime as dt
    for r in wide:
        assert r["province_name"] == dim("dim_base_province", r["province_id"], "name")
        assert r["sku_name"] == dim("dim_sku_info", r["sku_id"], "sku_name")
        assert r["user_gender"] == dim("dim_user_info", r["user_id"], "gender")
        spu = dim("dim_sku_info", r["sku_id"], "spu_id")
        assert r["spu_name"] == dim("dim_spu_info", spu, "spu_name")
        assert r["tm_name"] == dim("dim_base_trademark", dim("dim_sku_info", r["sku_id"], "tm_id"), "tm_name")
        assert r["category3_name"] == dim("dim_base_category3", dim("dim_sku_info", r["sku_id"], "category3_id"), "name")
        birthday = dim("dim_user_info", r["user_id"], "birthday")
        if birthday:
            days = (dt.date(2026, 3, 15) - dt.date.fromisoformat(birthday)).days
            assert r["user_age"] == days // 365
    pexp = Counter()
    for p in pays:
        if p.get("order_id") is None or p.get("create_time") is None or p.get("id") is None:
            continue
        pt = wm.utc(p["create_time"])
        for det, ot in ow_times.get(int(p["order_id"]), []):
            if -15 <= (ot - pt).total_seconds() <= 5:
                pexp[(int(p["id"]), det)] += 1
    pgot = Counter((r["payment_id"], r["detail_id"]) for r in wh.payment_wide(spark, root).collect())
    assert pgot == pexp


def _win(ts_seconds, size=10):
    import datetime as dt
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts_seconds - ts_seconds % size)


def test_province_stats(spark, root):
    from collections import defaultdict
    rows = wh.order_wide(spark, root).collect()
    per_order = {}
    detail = defaultdict(int)
    for r in rows:
        sec = int(r["create_time"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp())
        k = (_win(sec), r["province_id"])
        per_order[(k, r["order_id"])] = (r["total_amount"], r["feight_fee"])
        detail[k] += r["split_total_amount"] or 0
    exp = defaultdict(lambda: [0, 0, 0])
    for (k, _), (tot, fee) in per_order.items():
        exp[k][0] += 1
        exp[k][1] += tot or 0
        exp[k][2] += fee or 0
    got = {(r["window_start"], r["province_id"]): (r["order_count"], r["order_amount"], r["freight_amount"],
                                                   r["detail_amount"]) for r in wh.province_stats(spark, root).collect()}
    assert got == {k: (v[0], v[1], v[2], detail[k]) for k, v in exp.items()}


def test_product_stats_counts(spark, root):
    from collections import defaultdict
    exp = defaultdict(lambda: defaultdict(int))
    for r in wh.split_app_logs(spark, root).collect():
        if r["item_type"] != "sku_id" or r["item"] is None or not r["item"].isdigit():
            continue
        k = (_win(r["ts"] // 1000), int(r["item"]))
        if r["route"] == "page" and r["page_id"] == "good_detail":
            exp[k]["click_count"] += 1
        elif r["route"] == "display":
            exp[k]["display_count"] += 1
    orders = defaultdict(set)
    for r in wh.order_wide(spark, root).collect():
        sec = int(r["create_time"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp())
        k = (_win(sec), r["sku_id"])
        exp[k]["order_sku_num"] += r["sku_num"] or 0
        orders[k].add(r["order_id"])
    for k, v in orders.items():
        exp[k]["order_count"] = len(v)
    got = {(r["window_start"], r["sku_id"]): r for r in wh.product_stats(spark, root).collect()}
    for k, counts in exp.items():
        for col, v in counts.items():
            assert got[k][col] == v, (k, col)
    assert sum(r["click_count"] for r in got.values()) == sum(c["click_count"] for c in exp.values())
    assert sum(r["display_count"] for r in got.values()) == sum(c["display_count"] for c in exp.values())


def test_visitor_stats(spark, root):
    from collections import defaultdict
    rows = wh.log_rows(spark, root).where("route = 'page'").collect()
    exp = defaultdict(lambda: [0, 0, 0, 0, 0, 0, None])
    for r in rows:
        k = (_win(r["ts"] // 1000), r["vc"], r["ch"], r["ar"], r["is_new"])
        e = exp[k]
        e[1] += 1
        e[2] += 1 if (r["last_page_id"] is None or r["last_page_id"] == "") else 0
        e[4] += r["during_time"] or 0
        e[6] = r["ts"] if e[6] is None else max(e[6], r["ts"])
    n_uv = wh.daily_first_visits(spark, root).count()
    n_bounce = wh.bounces(spark, root).count()
    got = wh.visitor_stats(spark, root).collect()
    assert sum(r["uv_count"] for r in got) == n_uv
    assert sum(r["bounce_count"] for r in got) == n_bounce
    by_key = {(r["window_start"], r["vc"], r["ch"], r["ar"], r["is_new"]): r for r in got}
    for k, e in exp.items():
        r = by_key[k]
        assert (r["pv_count"], r["session_count"], r["dur_sum"]) == (e[1], e[2], e[4])
        assert r["latest_ts"] >= e[6]


def test_layers_build_the_same_summaries(spark, sf001, tmp_path):
    from shoplens.plans.layers import build_warehouse_layers
    paths = build_warehouse_layers(spark, sf001, str(tmp_path / "wh"))
    for name, fn in [("visitor_stats", wh.visitor_stats), ("product_stats", wh.product_stats),
                     ("province_stats", wh.province_stats), ("keyword_stats", wh.keyword_stats)]:
        stored = spark.read.parquet(paths[name])
        direct = fn(spark, sf001)
        assert sorted(map(tuple, stored.select(*direct.columns).collect()), key=repr) == \
            sorted(map(tuple, direct.collect()), key=repr), name
    assert spark.read.parquet(paths["order_wide"]).count() == wh.order_wide(spark, sf001).count()
    assert spark.read.parquet(paths["bounces"]).count() == wh.bounces(spark, sf001).count()


def test_layers_in_long_form(spark, odd):
    from shoplens.plans.layers import LAYERS, warehouse_layers
    rows = warehouse_layers(spark, odd).collect()
    sizes = {r.name: int(r.value) for r in rows if r.measure == "rows"}
    assert sizes == {name: n for name in LAYERS if (n := getattr(wh, name)(spark, odd).count())}
    keys = {"visitor_stats": ["window_start", "vc", "ch", "ar", "is_new"], "product_stats": ["window_start", "sku_id"],
            "province_stats": ["window_start", "province_id"], "keyword_stats": ["window_start", "keyword"]}
    for name, own in keys.items():
        expected = {(*(r[k] for k in own), c): v for r in getattr(wh, name)(spark, odd).collect() for c, v in r.asDict().items()
                    if c not in own and not isinstance(v, (str, type(r[own[0]]))) and v}
        assert {(*(r[k] for k in own), r.measure): r.value for r in rows if r.name == name} == expected, name
