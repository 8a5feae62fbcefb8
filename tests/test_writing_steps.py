"""Each writing step is read back and compared with the rows that it should hold."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.relational import sort_within_buckets
from shoplens.plans import payments, sensors, social, warehouse
from shoplens.sources import files
from shoplens.streaming import jobs, snapshots


def counted(df):
    return Counter(tuple(map(repr, r)) for r in df.collect())


def test_routes_are_folders(spark, odd, tmp_path):
    for write, rows in ((sensors.write_threshold_branches, sensors.split_by_threshold(spark, odd).where("route is not null")),
                        (payments.write_reconciliation, payments.reconcile_payments(spark, odd))):
        out = str(tmp_path / write.__name__)
        write(spark, odd, out)
        for (route,) in rows.select("route").distinct().collect():
            own = [c for c in rows.columns if c != "route"]
            assert counted(spark.read.parquet(f"{out}/route={route}").select(own)) == counted(rows.where(F.col("route") == route).select(own))


def test_split_logs(spark, odd, tmp_path):
    warehouse.write_split_logs(spark, odd, str(tmp_path))
    rows = warehouse.split_app_logs(spark, odd)
    assert counted(spark.read.parquet(str(tmp_path / "rows")).select(rows.columns)) == counted(rows)
    dirty = warehouse.quarantine_app_logs(spark, odd).where("is_dirty").select("value")
    assert counted(spark.read.schema("value string").json(str(tmp_path / "dirty"))) == counted(dirty)


def test_facts_and_dimensions(spark, odd, tmp_path):
    warehouse.write_fact_topics(spark, odd, str(tmp_path / "facts"))
    facts = warehouse.routed_changes(spark, odd).where("sink_type = 'kafka'").select("sink_table", F.to_json("data"))
    assert counted(spark.read.json(str(tmp_path / "facts")).select("topic", "value")) == counted(facts)
    options = warehouse.write_dimension_tables(spark, odd, str(tmp_path / "dimensions"))
    dimensions = warehouse.maintain_dimensions(spark, odd)
    assert counted(spark.read.parquet(str(tmp_path / "dimensions")).select(dimensions.columns)) == counted(dimensions)
    assert {r.sink_table for r in options.collect()} >= {r.sink_table for r in dimensions.select("sink_table").distinct().collect()}


def test_wide_topics(spark, odd, tmp_path):
    warehouse.write_wide_topics(spark, odd, str(tmp_path))
    for name in ("order_wide", "payment_wide"):
        rows = getattr(warehouse, name)(spark, odd)
        values = spark.read.schema("value string").json(str(tmp_path / f"topic={name}"))
        assert counted(values.select(F.from_json("value", rows.schema).alias("r")).select("r.*")) == counted(rows) != Counter()


def test_users_lie_in_ranges(spark, odd, tmp_path):
    social.write_range_buckets(spark, odd, str(tmp_path))
    keys = social.range_bucket_keys(spark, odd)
    assert counted(spark.read.parquet(str(tmp_path)).select(keys.columns)) == counted(keys)


def test_delimited_text(spark, tmp_path):
    schema = T.StructType.fromDDL("a bigint, b string, c double")
    rows = spark.createDataFrame([(1, "x y", 0.5), (None, "tab\tand \"quote\"", None)], schema)
    files.write_delimited(rows, str(tmp_path / "text"), sep="|")
    assert counted(files.read_delimited(spark, str(tmp_path / "text"), schema, "|")) == counted(rows)
    lines = spark.createDataFrame([("1|x y|0.5",), ("no|number|1",)], "value string")
    assert [tuple(r) for r in files.parse_delimited(lines, schema, "|").collect()] == [(1, "x y", 0.5), (None, "number", 1.0)]


def test_sorted_buckets_and_running_totals(spark, odd, tmp_path):
    rows = spark.range(200).select((F.col("id") % 7).alias("bucket"), F.xxhash64("id").alias("key"))
    for part in sort_within_buckets(rows, "bucket", [F.col("key")]).withColumn("part", F.spark_partition_id()).groupBy("bucket").agg(
            F.collect_list("key").alias("keys"), F.countDistinct("part").alias("parts")).collect():
        assert part["keys"] == sorted(part["keys"])
        assert part.parts == 1
    jobs.running_view_totals_stream(spark, odd, str(tmp_path / "totals"), str(tmp_path / "ck"))
    stored = snapshots.read_latest(spark, str(tmp_path / "totals"), "behavior string, event_count bigint, last_ts bigint")
    expected = spark.read.parquet(f"{odd}/behavior_log.parquet").groupBy("behavior").agg(F.count("*"), F.max("ts"))
    assert counted(stored) == counted(expected)
