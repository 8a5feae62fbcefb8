"""Streaming forms agree with the batch jobs, and replays or restarts change nothing."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.plans import ads, behavior, sensors
from shoplens.streaming import jobs, snapshots
from shoplens.streaming.tables import added
from tests.helpers import bucket_files, rows_of


def _split_table(src_root, name, dst_root, parts):
    """Copy a table into ``parts`` files of a folder, in order, so a stream sees several batches."""
    t = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    os.makedirs(os.path.join(dst_root, f"{name}.parquet"), exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(dst_root, f"{name}.parquet", f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # a stream reads older files first
    return t


def test_daily_ad_counts_stream_restarts_without_double_counting(spark, sf001, tmp_path):
    root = str(tmp_path / "in")
    _split_table(sf001, "ad_clicks", root, 4)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    jobs.daily_ad_counts_stream(spark, root, table, ck)
    first = bucket_files(table)
    jobs.daily_ad_counts_stream(spark, root, table, ck)  # restart: nothing new
    assert bucket_files(table) == first
    stored = jobs.daily_counts(spark, table)
    assert rows_of(stored.read().drop("before", "batch")) == rows_of(ads.daily_ad_counts(spark, sf001))
    last = stored.read().agg(F.max("batch")).first()[0]
    clicks = spark.createDataFrame([(None, "a", None, 1, 5, 0, 0)], jobs.DAILY_COUNTS_SCHEMA)
    for batch_id, total in ((last + 1, 5), (last + 1, 5), (last + 2, 10), (last + 2, 10)):
        stored.merge(clicks, added(jobs.DAILY_KEYS, "click_count", batch_id))
        assert stored.read().where("day is null").first().click_count == total


def test_replayed_batch_is_ignored(spark, tmp_path):
    table = str(tmp_path / "t")
    schema = "k string, n bigint"
    batch = spark.createDataFrame([("a", 1), ("b", 2)], schema)

    def add(prev, b):
        return prev.unionByName(b).groupBy("k").agg(F.sum("n").alias("n"))
    assert snapshots.commit_batch(batch, 0, table, schema, add)
    assert not snapshots.commit_batch(batch, 0, table, schema, add)
    assert snapshots.commit_batch(batch, 1, table, schema, add)
    assert sorted(rows_of(snapshots.read_latest(spark, table, schema))) == [("a", 2), ("b", 4)]


def test_latest_temperature_and_running_totals_streams(spark, sf001, tmp_path):
    root = str(tmp_path / "in")
    _split_table(sf001, "sensor_readings", root, 3)
    t1, t2 = str(tmp_path / "latest"), str(tmp_path / "totals")
    jobs.latest_value_stream(spark, root, t1, str(tmp_path / "ck1"))
    got = rows_of(jobs.latest_temperatures(spark, t1).read())
    exp = rows_of(sensors.valued(spark, sf001).groupBy("id").agg(F.max(F.struct("ts", "temperature")).alias("b"))
                  .select("id", "b.ts", "b.temperature"))
    assert got == exp
    jobs.running_sensor_totals_stream(spark, root, t2, str(tmp_path / "ck2"))
    got = rows_of(snapshots.read_latest(spark, t2, "id string, reading_count bigint, temp_sum double"))
    assert [g[:2] for g in got] == [e[:2] for e in rows_of(sensors.running_sensor_totals(spark, sf001))]


def test_blacklist_stream_matches_batch(spark, sf001, tmp_path):
    root = str(tmp_path / "in")
    _split_table(sf001, "ad_clicks", root, 1)
    table, counts = str(tmp_path / "bl"), str(tmp_path / "counts")
    jobs.blacklist_stream(spark, root, table, counts, str(tmp_path / "ck"))
    got = rows_of(snapshots.read_latest(spark, table, jobs.BLACKLIST_SCHEMA))
    assert got == rows_of(ads.dynamic_blacklist(spark, sf001))


def test_hot_items_stream_matches_batch(spark, sf001, tmp_path):
    root = str(tmp_path / "in")
    t = _split_table(sf001, "behavior_log", root, 4)
    # A far-future view (made up for the test) advances the watermark past every real window.
    last_ts = max(t.column("ts").to_pylist())
    future = pa.table({"user_id": [1], "item_id": [1], "category_id": pa.array([1], pa.int32()),
                       "behavior": ["pv"], "ts": [last_ts + 100_000]})
    pq.write_table(future, os.path.join(root, "behavior_log.parquet", "part-999.parquet"))
    sink = str(tmp_path / "rankings")
    jobs.hot_items_stream(spark, root, sink, str(tmp_path / "ck"))
    got = rows_of(jobs.hot_item_rankings(spark, sink))
    assert got == rows_of(behavior.hot_items(spark, sf001))


def _run_to_table(spark, df, path, ck):
    q = (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", ck)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(path)


def test_login_bursts_stream_matches_batch(spark, sf001, tmp_path):
    from shoplens.plans import logins
    from shoplens.sources.tables import read_table_stream
    from shoplens.streaming.stateful import login_failure_bursts_stream
    root = str(tmp_path / "in")
    t = _split_table(sf001, "login_events", root, 4)
    # A far-future event (made up for the test) moves event time past every burst.
    last = max(t.column("ts").to_pylist())
    pq.write_table(pa.table({"user_id": [-1], "ip": ["0.0.0.0"], "state": ["fail"], "ts": [last + 100_000]}),
                   os.path.join(root, "login_events.parquet", "part-999.parquet"))
    out = _run_to_table(spark, login_failure_bursts_stream(read_table_stream(spark, root, "login_events", 1)),
                        str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in logins.login_failure_bursts(spark, sf001).collect())


def test_order_timeout_stream_matches_batch(spark, sf001, tmp_path):
    from shoplens.plans import payments
    from shoplens.sources.tables import read_table_stream
    from shoplens.streaming.stateful import order_pay_timeout_stream
    root = str(tmp_path / "in")
    t = _split_table(sf001, "order_events", root, 4)
    last = max(t.column("ts").to_pylist())
    # A far-future create (made up for the test) moves event time past every deadline.
    pq.write_table(pa.table({"order_id": [-1], "event_type": ["create"], "tx_id": [""], "ts": [last + 100_000]}),
                   os.path.join(root, "order_events.parquet", "part-999.parquet"))
    out = _run_to_table(spark, order_pay_timeout_stream(read_table_stream(spark, root, "order_events", 1)),
                        str(tmp_path / "out"), str(tmp_path / "ck"))
    got = sorted(tuple(r) for r in out.collect() if r[0] != -1)
    assert got == sorted(tuple(r) for r in payments.order_pay_timeout(spark, sf001).collect())


def _page_stream_input(spark, sf001, tmp_path, future_ts):
    """Distinct page rows written as a few files, plus one far-future entry page (made up for the
    test) that moves event time past every deadline."""
    from shoplens.plans import warehouse
    pages = warehouse.distinct_page_rows(spark, sf001).select("mid", "ts", "page_id", "last_page_id").orderBy("ts")
    root = str(tmp_path / "pages")
    import time
    # the file source takes files in modification-time order: write the time ranges one by one
    bounds = pages.approxQuantile("ts", [1 / 3, 2 / 3], 0.0)
    ranges = [F.col("ts") < bounds[0], (F.col("ts") >= bounds[0]) & (F.col("ts") < bounds[1]), F.col("ts") >= bounds[1]]
    for cond in ranges:
        pages.where(cond).coalesce(1).write.mode("append").parquet(root)
        time.sleep(1.1)
    fut = spark.createDataFrame([("~future", future_ts, "home", None)], "mid string, ts long, page_id string, last_page_id string")
    fut.write.mode("append").parquet(root)
    return spark.readStream.schema("mid string, ts long, page_id string, last_page_id string") \
        .option("maxFilesPerTrigger", 1).parquet(root)


def test_bounces_and_first_visits_streams_match_batch(spark, sf001, tmp_path):
    from shoplens.plans import warehouse
    from shoplens.streaming.jobs import daily_first_visits_stream
    from shoplens.streaming.stateful import bounces_stream
    last = warehouse.page_rows(spark, sf001).agg(F.max("ts")).first()[0]
    stream = _page_stream_input(spark, sf001, tmp_path, last + 10 * 86_400_000)
    b = _run_to_table(spark, bounces_stream(stream), str(tmp_path / "b"), str(tmp_path / "ckb"))
    got = sorted(tuple(r) for r in b.collect() if r[0] != "~future")
    assert got == sorted(tuple(r) for r in warehouse.bounces(spark, sf001).collect())
    stream = _page_stream_input(spark, sf001, tmp_path / "x", last + 10 * 86_400_000)
    f = _run_to_table(spark, daily_first_visits_stream(stream), str(tmp_path / "f"), str(tmp_path / "ckf"))
    got = sorted(tuple(r) for r in f.collect() if r[0] != "~future")
    assert got == sorted(tuple(r) for r in warehouse.daily_first_visits(spark, sf001).collect())


def test_change_streams(spark, sf001, tmp_path):
    from shoplens.plans import warehouse
    sink = str(tmp_path / "changes")
    jobs.normalized_changes_stream(spark, sf001, sink, str(tmp_path / "ck1"))
    assert spark.read.parquet(sink).count() == warehouse.normalize_changes(spark, sf001).count()
    jobs.route_changes_stream(spark, sf001, str(tmp_path / "store"), str(tmp_path / "facts"), str(tmp_path / "dims"),
                              str(tmp_path / "ck2"))
    facts = spark.read.json(str(tmp_path / "facts")).count()
    dims = spark.read.parquet(str(tmp_path / "dims")).count()
    routed = warehouse.route_changes(spark, sf001)
    assert facts == routed.where("sink_type = 'kafka'").count()
    assert dims == routed.where("sink_type = 'hbase'").count()


def test_sensor_and_login_alert_streams_match_batch(spark, sf001, tmp_path):
    from shoplens.plans import logins
    from shoplens.sources.tables import read_table_stream
    from shoplens.streaming import stateful
    root = str(tmp_path / "in")
    t = _split_table(sf001, "sensor_readings", root, 4)
    last = max(t.column("ts").to_pylist())
    # A far-future reading (made up for the test) moves event time past every timer.
    pq.write_table(pa.table({"id": ["~future"], "ts": [last + 100_000], "temperature": [0.0]}),
                   os.path.join(root, "sensor_readings.parquet", "part-999.parquet"))
    for name, fn, batch in [("rise", stateful.sustained_rise_stream, sensors.sustained_rise),
                            ("jumps", stateful.value_jumps_stream, sensors.value_jumps)]:
        out = _run_to_table(spark, fn(read_table_stream(spark, root, "sensor_readings", 1)),
                            str(tmp_path / name), str(tmp_path / f"ck-{name}"))
        got = sorted(tuple(r) for r in out.collect() if r[0] != "~future")
        assert got == sorted(tuple(r) for r in batch(spark, sf001).collect()), name
    lroot = str(tmp_path / "lin")
    _split_table(sf001, "login_events", lroot, 3)
    for name, fn, batch in [("pairs", stateful.login_failure_pairs_stream, logins.login_failure_pairs),
                            ("runs", stateful.login_fail_runs_stream, logins.login_fail_runs)]:
        out = _run_to_table(spark, fn(read_table_stream(spark, lroot, "login_events", 1)),
                            str(tmp_path / name), str(tmp_path / f"ck-{name}"))
        assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in batch(spark, sf001).collect()), name


def test_cap_and_hot_pages_streams_match_batch(spark, sf001, tmp_path):
    from shoplens.plans import access
    root = str(tmp_path / "in")
    _split_table(sf001, "ad_clicks", root, 3)
    out = str(tmp_path / "cap")
    jobs.cap_ad_clicks_stream(spark, root, out, str(tmp_path / "ck1"))
    passed = spark.read.parquet(f"{out}/passed").drop("batch_id")
    from collections import Counter
    assert Counter(tuple(r) for r in passed.collect()) == Counter(tuple(r) for r in ads.cap_ad_clicks(spark, sf001).collect())
    warned = spark.read.parquet(f"{out}/warnings").drop("batch_id")
    assert sorted(tuple(r) for r in warned.collect()) == sorted(
        tuple(r[:3]) for r in ads.cap_warnings(spark, sf001).collect())
    root2 = str(tmp_path / "in2")
    _split_table(sf001, "access_lines", root2, 3)
    out2 = str(tmp_path / "hp")
    jobs.hot_pages_stream(spark, root2, out2, str(tmp_path / "ck2"))
    assert sorted(tuple(r) for r in jobs.latest_rankings(spark, out2).collect()) == sorted(
        tuple(r) for r in access.hot_pages(spark, sf001).collect())
    late = spark.read.parquet(f"{out2}/late").drop("batch_id")
    assert late.count() == access.late_requests(spark, sf001).count()


def test_order_wide_stream_matches_batch(spark, sf001, tmp_path):
    from shoplens.plans import warehouse
    root = str(tmp_path / "in")
    _split_table(sf001, "db_changes", root, 3)
    out = _run_to_table(spark, jobs.order_wide_stream(spark, root), str(tmp_path / "ow"), str(tmp_path / "ck"))
    cols = ["detail_id", "order_id", "sku_id", "user_age", "province_name", "sku_name", "category3_name"]
    assert sorted(tuple(r) for r in out.select(*cols).collect()) == sorted(
        tuple(r) for r in warehouse.order_wide(spark, sf001).select(*cols).collect())


def test_province_click_stream_matches_batch(spark, sf001, tmp_path):
    from shoplens.plans import ads
    root = str(tmp_path / "in")
    t = _split_table(sf001, "ad_clicks", root, 3)
    passed_dir = str(tmp_path / "passed")
    ads.cap_ad_clicks(spark, sf001).write.parquet(passed_dir)
    # A far-future click (made up for the test) closes every real window.
    last = max(t.column("ts").to_pylist())
    spark.createDataFrame([(0, 0, "x", "~future", None, last + 100_000)], ads.clicks(spark, sf001).schema) \
        .write.mode("append").parquet(passed_dir)
    stream = spark.readStream.schema(ads.clicks(spark, sf001).schema).parquet(passed_dir)
    out = _run_to_table(spark, jobs.ad_clicks_by_province_stream(spark, stream), str(tmp_path / "p"), str(tmp_path / "ck"))
    got = sorted(tuple(r) for r in out.collect() if r[1] != "~future")
    assert got == sorted(tuple(r) for r in ads.ad_clicks_by_province(spark, sf001).collect())


def test_reconcile_and_late_routing_streams_match_batch(spark, sf001, tmp_path):
    from shoplens.plans import payments
    root = str(tmp_path / "in")
    o = _split_table(sf001, "order_events", root, 2)
    _split_table(sf001, "receipt_events", root, 2)
    # Far-future rows (made up for the test) move both watermarks past every real row.
    far = max(o.column("ts").to_pylist()) + 100_000
    pq.write_table(pa.table({"order_id": [-1], "event_type": ["pay"], "tx_id": ["~future"], "ts": [far]}),
                   os.path.join(root, "order_events.parquet", "part-999.parquet"))
    pq.write_table(pa.table({"tx_id": ["~future"], "channel": ["card"], "ts": [far]}),
                   os.path.join(root, "receipt_events.parquet", "part-999.parquet"))
    out = _run_to_table(spark, jobs.reconcile_payments_stream(spark, root), str(tmp_path / "r"), str(tmp_path / "ck"))
    got = sorted((tuple(r) for r in out.collect() if r[1] != "~future"), key=repr)
    assert got == sorted((tuple(r) for r in payments.reconcile_payments(spark, sf001).collect()), key=repr)
    sroot = str(tmp_path / "s")
    _split_table(sf001, "sensor_readings", sroot, 3)
    jobs.route_late_readings_stream(spark, sroot, str(tmp_path / "late"), str(tmp_path / "ck2"))
    routed = spark.read.parquet(str(tmp_path / "late" / "routed")).select("id", "ts", "temperature", "route")
    assert sorted((tuple(r) for r in routed.collect()), key=repr) == sorted(
        (tuple(r) for r in sensors.route_late_readings(spark, sf001).collect()), key=repr)


def test_keyword_stream_matches_batch(spark, sf001, tmp_path):
    from shoplens.plans import warehouse
    root = str(tmp_path / "in")
    t = _split_table(sf001, "app_log_lines", root, 1)
    # A far-future search line (made up for the test) closes every real window.
    future = '{"common":{"mid":"~f"},"page":{"page_id":"good_list","last_page_id":"search","item":"zzfuture"},' \
             '"ts":4102444800000}'
    pq.write_table(pa.table({"value": [future]}), os.path.join(root, "app_log_lines.parquet", "part-999.parquet"))
    out = _run_to_table(spark, jobs.keyword_stats_stream(spark, root), str(tmp_path / "k"), str(tmp_path / "ck"))
    got = sorted(tuple(r) for r in out.collect() if r[2] != "zzfuture")
    assert got == sorted(tuple(r) for r in warehouse.keyword_stats(spark, sf001).collect())
    assert t.num_rows > 0


def test_visitor_stats_pipeline_matches_batch(spark, sf001, tmp_path):
    import time
    from shoplens.plans import warehouse
    from shoplens.streaming.stateful import bounces_stream
    keys = ("vc", "ch", "ar", "is_new")
    cols = ["mid", "ts", "page_id", "last_page_id", "during_time", *keys]
    schema = "mid string, ts long, page_id string, last_page_id string, during_time long, " + \
             ", ".join(f"{k} string" for k in keys)
    last = warehouse.page_rows(spark, sf001).agg(F.max("ts")).first()[0]
    # A far-future page row (made up for the test) closes every real window in each stream.
    future = spark.createDataFrame([("~f", last + 10 * 86_400_000, "home", None, 0, "v", "c", "a", "0")], schema)

    def write_in_order(df, path):
        bounds = df.approxQuantile("ts", [0.5], 0.0)
        for cond in [F.col("ts") < bounds[0], F.col("ts") >= bounds[0]]:
            df.where(cond).coalesce(1).write.mode("append").parquet(path)
            time.sleep(1.1)
        future.write.mode("append").parquet(path)

    def stream(path):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)
    all_pages, distinct_pages = str(tmp_path / "pages"), str(tmp_path / "distinct")
    write_in_order(warehouse.page_rows(spark, sf001).select(*cols), all_pages)
    write_in_order(warehouse.distinct_page_rows(spark, sf001).select(*cols), distinct_pages)
    b = _run_to_table(spark, bounces_stream(stream(distinct_pages), carry=keys), str(tmp_path / "b"), str(tmp_path / "ckb"))
    v = _run_to_table(spark, jobs.daily_first_visits_stream(stream(distinct_pages), carry=keys), str(tmp_path / "v"),
                      str(tmp_path / "ckv"))
    assert b.where("mid <> '~f'").count() == warehouse.bounces(spark, sf001).count()
    assert v.where("mid <> '~f'").count() == warehouse.daily_first_visits(spark, sf001).count()
    # copy both outputs with a far-future row (a file-sink folder is read through its own log)
    for src, dst, row in [(b, str(tmp_path / "b2"), ("~f", last + 10 * 86_400_000, "home", "v", "c", "a", "0")),
                          (v, str(tmp_path / "v2"), ("~f", None, last + 10 * 86_400_000, "home", "v", "c", "a", "0"))]:
        src.write.parquet(dst)
        spark.createDataFrame([row], src.schema).write.mode("append").parquet(dst)
    bs = spark.readStream.schema(b.schema).parquet(str(tmp_path / "b2"))
    vs = spark.readStream.schema(v.schema).parquet(str(tmp_path / "v2"))
    out = _run_to_table(spark, jobs.visitor_stats_stream(stream(all_pages), vs, bs), str(tmp_path / "s"),
                        str(tmp_path / "cks"))
    got = sorted((tuple(r) for r in out.collect() if r[2] != "v"), key=repr)
    exp = sorted((tuple(r) for r in warehouse.visitor_stats(spark, sf001).collect()), key=repr)
    missing = [r for r in exp if r not in got]
    extra = [r for r in got if r not in exp]
    assert not missing and not extra, (missing[:4], extra[:4], len(missing), len(extra))


def test_payment_wide_stream_matches_batch(spark, sf001, tmp_path):
    from shoplens.plans import warehouse
    root = str(tmp_path / "in")
    _split_table(sf001, "db_changes", root, 3)
    out = _run_to_table(spark, jobs.payment_wide_stream(spark, root), str(tmp_path / "pw"), str(tmp_path / "ck"))
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted(
        (tuple(r) for r in warehouse.payment_wide(spark, sf001).collect()), key=repr)


def test_province_stats_stream_matches_batch(spark, sf001, tmp_path):
    from shoplens.plans import warehouse
    root = str(tmp_path / "in")
    t = _split_table(sf001, "db_changes", root, 2)
    # A far-future order and detail (made up for the test) close every real window.
    order = '{"id":-1,"user_id":-1,"province_id":-1,"total_amount":1.0,"feight_fee":0.0,"create_time":"2031-01-01 00:00:00"}'
    detail = '{"id":-1,"order_id":-1,"sku_id":-1,"sku_num":1,"order_price":1.0,"split_total_amount":1.0,' \
             '"create_time":"2031-01-01 00:00:00"}'
    pq.write_table(pa.table({"topic": ["cdc.shop.order_info", "cdc.shop.order_detail"], "op": ["create", "create"],
                             "before": pa.array([None, None], pa.string()), "after": [order, detail],
                             "ts_ms": [1924992000000, 1924992000000]}),
                   os.path.join(root, "db_changes.parquet", "part-999.parquet"))
    out = _run_to_table(spark, jobs.province_stats_stream(spark, root), str(tmp_path / "ps"), str(tmp_path / "ck"))
    got = sorted((tuple(r) for r in out.collect() if r[1] != -1), key=repr)
    assert got == sorted((tuple(r) for r in warehouse.province_stats(spark, sf001).collect()), key=repr)
    assert t.num_rows > 0


def test_payment_status_stream_matches_batch_with_long_grace(spark, sf001, tmp_path):
    from shoplens.plans import payments
    from shoplens.sources.tables import read_table_stream
    from shoplens.streaming.stateful import order_payment_status_stream
    root = str(tmp_path / "in")
    t = _split_table(sf001, "order_events", root, 3)
    far = max(t.column("ts").to_pylist()) + 40 * 86_400
    # A far-future create (made up for the test) moves event time past every grace period.
    pq.write_table(pa.table({"order_id": [-1], "event_type": ["create"], "tx_id": [""], "ts": [far]}),
                   os.path.join(root, "order_events.parquet", "part-999.parquet"))
    stream = order_payment_status_stream(read_table_stream(spark, root, "order_events", 1), grace=30 * 86_400)
    out = _run_to_table(spark, stream, str(tmp_path / "o"), str(tmp_path / "ck"))
    got = sorted((tuple(r) for r in out.collect() if r[0] != -1), key=repr)
    assert got == sorted((tuple(r) for r in payments.order_payment_status(spark, sf001).collect()), key=repr)


def test_product_stats_stream_matches_batch(spark, sf001, tmp_path):
    from shoplens.plans import warehouse
    root = str(tmp_path / "in")
    _split_table(sf001, "db_changes", root, 1)
    _split_table(sf001, "app_log_lines", root, 1)
    # Far-future rows (made up for the test) in both feeds close every real window.
    # every feed of the union needs one, since the smallest watermark decides
    when = '"create_time":"2031-01-01 00:00:00"'
    images = {
        "order_info": '{"id":-1,"user_id":-1,"province_id":-1,"total_amount":1.0,"feight_fee":0.0,' + when + '}',
        "order_detail": '{"id":-1,"order_id":-1,"sku_id":-1,"sku_num":1,"order_price":1.0,"split_total_amount":1.0,'
                        + when + '}',
        "payment_info": '{"id":-1,"order_id":-1,"user_id":-1,"total_amount":1.0,"payment_type":"x",' + when + '}',
        "favor_info": '{"id":-1,"sku_id":-1,' + when + '}',
        "cart_info": '{"id":-1,"sku_id":-1,' + when + '}',
        "order_refund_info": '{"id":-1,"sku_id":-1,"order_id":-1,"refund_amount":1.0,' + when + '}',
        "comment_info": '{"id":-1,"sku_id":-1,"appraise":"1201",' + when + '}',
    }
    pq.write_table(pa.table({"topic": [f"cdc.shop.{k}" for k in images], "op": ["create"] * len(images),
                             "before": pa.array([None] * len(images), pa.string()), "after": list(images.values()),
                             "ts_ms": [1924992000000] * len(images)}),
                   os.path.join(root, "db_changes.parquet", "part-999.parquet"))
    line = '{"common":{"mid":"~f"},"page":{"page_id":"good_detail","item_type":"sku_id","item":"-1"},"ts":1924992000000}'
    pq.write_table(pa.table({"value": [line]}), os.path.join(root, "app_log_lines.parquet", "part-999.parquet"))
    out = _run_to_table(spark, jobs.product_stats_stream(spark, root), str(tmp_path / "p"), str(tmp_path / "ck"))
    got = sorted((tuple(r) for r in out.collect() if r[1] != -1), key=repr)
    exp = sorted((tuple(r) for r in warehouse.product_stats(spark, sf001).collect()), key=repr)
    missing = [r for r in exp if r not in got]
    extra = [r for r in got if r not in exp]
    assert not missing and not extra, (len(missing), len(extra), missing[:2], extra[:2])
