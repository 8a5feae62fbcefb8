"""Library surface on small rows built by the tests: file sources and sinks, derived columns,
registered functions and the general operators."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import derive, registered
from shoplens.operators import relational as rel
from shoplens.sources import files


def test_lines_whole_files_delimited_json_and_key_value(spark, tmp_path):
    d = tmp_path / "txt"
    d.mkdir()
    (d / "a.txt").write_text("k1 v one\nk2\n\n")
    (d / "b.txt").write_text("k1 x\n")
    lines = files.read_lines(spark, str(d))
    assert sorted((r.line, r.file_name) for r in lines.collect()) == [
        ("", "a.txt"), ("k1 v one", "a.txt"), ("k1 x", "b.txt"), ("k2", "a.txt")]
    whole = {os.path.basename(r.path): r.content for r in files.read_whole_files(spark, str(d)).collect()}
    assert whole["b.txt"] == "k1 x\n"
    counts = {r.key: r.line_count for r in files.lines_per_key(lines).collect()}
    assert counts == {"k1": 2, "k2": 1, "": 1}
    kv = {r.key: r.value for r in files.key_value(lines).collect()}
    assert kv["k2"] is None
    csv = tmp_path / "c.csv"
    csv.write_text("1_a_3.5_extra\n2_b_x\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("v", T.DoubleType())])
    rows = sorted(tuple(r) for r in files.read_delimited(spark, str(csv), schema, "_").collect())
    assert rows == [(1, "a", 3.5), (2, "b", None)]
    js = tmp_path / "j.json"
    js.write_text('{"a": 1, "b": "x"}\n{"a": 2}\n')
    assert sorted(tuple(r) for r in files.read_json(spark, str(js), "a long, b string").collect()) == [(1, "x"), (2, None)]


def test_topics_rules_and_documents(spark, tmp_path):
    df = spark.createDataFrame([("13612345678", 5), ("13912345678", 7), ("15000000000", 1)], "phone string, up long")
    routed = files.write_by_rule(df, str(tmp_path / "r"), files.phone_prefix_rules(), "4")
    assert sorted((r.phone, r.bucket) for r in routed.collect()) == [
        ("13612345678", "0"), ("13912345678", "3"), ("15000000000", "4")]
    assert sorted(n for n in os.listdir(tmp_path / "r") if n.startswith("bucket=")) == [
        "bucket=0", "bucket=3", "bucket=4"]
    files.write_topics(df, str(tmp_path / "t"), F.when(F.col("up") > 2, "big").otherwise("small"))
    back = spark.read.json(str(tmp_path / "t"))
    assert sorted((r.topic, r.value) for r in back.collect())[0] == ("big", '{"phone":"13612345678","up":5}')
    docs = files.export_documents(df, "phones", ["phone", "up"]).collect()
    assert docs[0].doc == '{"phone":"13612345678","up":"5"}'


def test_derived_columns(spark):
    df = spark.createDataFrame([("order_detail_id", "2026-03-01 10:00:07", 7, 3, [3, 1, 2])],
                               "s string, t string, a long, b long, arr array<long>")
    s = derive.derive_strings(df, "s").first()
    assert s.s_camel == "orderDetailId" and s.s_length == 15 and s.s_padded == "order_detail_id"
    t = derive.derive_times(df, "t", "2027-03-01").first()
    assert t.t_hour == 10 and t.t_ms == 1772359207000 and str(t.t_10s) == "2026-03-01 10:00:00"
    n = derive.derive_numbers(df, "a", "b").first()
    assert (n.modulo, n.abs_difference, n.larger, n.percent) == (1, 4, 7, 233)
    a = derive.derive_arrays(df, "arr").first()
    assert (a.sorted, a.total, a.product, a.windows) == ([1, 2, 3], 6, 6, [[3, 1], [1, 2]])
    m = spark.createDataFrame([({"x": 1, "y": 2}, {"y": 3, "z": 4})], "a map<string,long>, b map<string,long>")
    assert m.select(derive.merge_count_maps(F.col("a"), F.col("b"))).first()[0] == {"x": 1, "y": 5, "z": 4}
    j = spark.createDataFrame([('{"common":{"mid":"m1"},"ts":5}',)], "v string")
    out = derive.reshape_json(j, "v", "common struct<mid:string>, ts long", "ts", F.lit(9).cast("long")).first().json
    assert out == '{"common":{"mid":"m1"},"ts":9}'
    left = spark.createDataFrame([(1, None, "b")], "k int, x string, y string")
    right = spark.createDataFrame([(1, "a", "z")], "k int, x string, y string")
    assert tuple(derive.fill_from(left, right, "k", ["x", "y"]).first()) == (1, "a", "b")


def test_registered_functions(spark):
    registered.register_all(spark)
    df = spark.createDataFrame([("ann",), (None,)], "n string")
    df.createOrReplaceTempView("people")
    got = sorted(spark.sql("select name_label(n), safe_length(n) from people").collect(), key=repr)
    assert [tuple(r) for r in got] == [("Name: ann", 3), (None, 0)]
    assert sorted(tuple(r) for r in registered.apply_scalar_functions(df, "n").select("label", "length").collect()
                  if r[0]) == [("Name: ann", 3)]
    rows = spark.sql("select t.token, t.token_length from split_tokens('a bb  ') t").collect()
    assert [tuple(r) for r in rows] == [("a", 1), ("bb", 2)]
    nums = spark.createDataFrame([("k", 1), ("k", 2), ("j", -3), ("j", -4)], "g string, v long")
    assert sorted(tuple(r) for r in registered.custom_mean(nums, ["g"], "v", True).collect()) == [("j", -3), ("k", 1)]
    assert sorted(tuple(r) for r in nums.groupBy("g").agg(registered.vectorised()[2]("v")).collect()) == [("j", -3.5), ("k", 1.5)]


def test_general_operators(spark):
    df = spark.createDataFrame([("a", "b1", 1), ("a", "b1", 5), ("b", "b2", 2), ("c", "b3", 7)], "k string, bkt string, v long")
    assert sorted(tuple(r) for r in rel.two_level_aggregate(df, "k", "bkt", "v", "max", "sum", 3).collect()) == [
        ("a", 5), ("b", 3), ("c", 7)]
    cg = {r.key: (r.l, r.r) for r in rel.cogroup({"l": df.where("v < 5"), "r": df.where("v >= 5")}, "k", "v").collect()}
    assert cg == {"a": ([1], [5]), "b": ([2], []), "c": ([], [7])}
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(1,), (None,)], "x int")
    assert sorted(r.x for r in rel.subtract_rows(a, b).collect()) == [2]
    assert sorted(r.x for r in rel.subtract_rows(a, b, True).collect()) == [1, 2]
    assert sorted((r.x for r in rel.intersect_rows(a, b, True).collect()), key=repr) == [1, None]
    assert [r.v for r in rel.first_rows(df, [F.col("v")], 2, 1).collect()] == [2, 5]
    s1 = rel.repeatable_sample(df, 0.5, ["k", "v"], 1).collect()
    assert s1 == rel.repeatable_sample(df.repartition(3), 0.5, ["k", "v"], 1).orderBy("v").collect() or \
        sorted(s1) == sorted(rel.repeatable_sample(df.repartition(3), 0.5, ["k", "v"], 1).collect())
    flat = rel.flatten_rows(spark.createDataFrame([("a,b",)], "s string"), "s", ",")
    assert [r.s for r in flat.collect()] == ["a", "b"]
    w = rel.weighted_word_count(spark.createDataFrame([("x y", 3), ("y z", 2)], "t string, n long"), "t", "n", 2)
    assert [tuple(r) for r in w.collect()] == [("y", 5), ("x", 3)]
    routed = rel.split_routes(df, [(F.col("v") > 4, "high")])
    assert sorted((r.v, r.route) for r in routed.collect())[-1] == (7, "high")
    obs_df, obs = rel.observed_totals(df, "totals", n=F.count(F.lit(1)), s=F.sum("v"))
    obs_df.collect()
    assert obs.get == {"n": 4, "s": 15}


def test_lookup_topics_traffic_and_upserts(spark, tmp_path):
    from shoplens.operators.joins import lookup
    from shoplens.streaming import snapshots
    facts = spark.createDataFrame([(1, "p1"), (2, "p9"), (3, "p2")], "id int, pid string")
    dim = spark.createDataFrame([("p1", "old", 1), ("p1", "new", 2), ("p2", "two", 1)], "pid string, name string, v int")
    got = sorted(tuple(r) for r in lookup(facts, dim, "pid", ["name"], {"name": "?"}, F.col("v")).collect())
    assert got == [("p1", 1, "new"), ("p2", 3, "two"), ("p9", 2, "?")]
    got2 = sorted(tuple(r) for r in lookup(facts, dim.where("v = 1"), "pid", ["name"], broadcast_max_rows=0).collect())
    assert got2 == [("p1", 1, "old"), ("p2", 3, "two"), ("p9", 2, None)]
    # Made-up ragged traffic lines for the test: id, phone, ip, [host], up, down, status.
    lines = spark.createDataFrame([("1\t137\t1.1.1.1\tx.com\t10\t20\t200",), ("2\t137\t1.1.1.2\t5\t6\t200",),
                                   ("3\t138\t1.1.1.3\t1\t2\t404",)], "line string")
    t = sorted(tuple(r) for r in rel.traffic_totals(lines).collect())
    assert t == [("137", 15, 26, 41), ("138", 1, 2, 3)]
    d = tmp_path / "topic"
    d.mkdir()
    (d / "m1.txt").write_text('{"a": 1}\n{"a": 2}\n')
    stream = files.read_topic(spark, str(d), "a long", "json")
    q = stream.writeStream.format("memory").queryName("topic_test").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.a for r in spark.table("topic_test").collect()) == [1, 2]
    table = str(tmp_path / "latest")
    b0 = spark.createDataFrame([("k", 1, 5.0), ("j", 1, 1.0)], "id string, ts long, v double")
    b1 = spark.createDataFrame([("k", 0, 9.0), ("k", 3, 2.0)], "id string, ts long, v double")
    snapshots.upsert_latest(b0, 0, table, "id string, ts long, v double", ["id"], ["ts"])
    snapshots.upsert_latest(b1, 1, table, "id string, ts long, v double", ["id"], ["ts"])
    snapshots.upsert_latest(b1, 1, table, "id string, ts long, v double", ["id"], ["ts"])
    assert sorted(tuple(r) for r in snapshots.read_latest(spark, table, "id string, ts long, v double").collect()) == [
        ("j", 1, 1.0), ("k", 3, 2.0)]


def test_topic_from_latest_skips_files_present_at_the_start(spark, tmp_path):
    topic = tmp_path / "topic"
    topic.mkdir()
    for name, age in (("old", 100), ("older", 200)):
        (topic / name).write_text(name)
        os.utime(topic / name, (1_700_000_000 - age,) * 2)
    since = files.newest_file(spark, str(topic))
    streams = {"latest": files.read_topic(spark, str(topic), starting="latest"),
               "since": files.read_topic(spark, str(topic), starting=since), "all": files.read_topic(spark, str(topic))}
    (topic / "new").write_text("new")
    for name, stream in streams.items():
        stream.writeStream.format("memory").queryName(f"topic_{name}").trigger(availableNow=True).start().awaitTermination()
    got = {name: sorted(r.value for r in spark.table(f"topic_{name}").collect()) for name in streams}
    assert got == {"latest": ["new"], "since": ["new"], "all": ["new", "old", "older"]}
