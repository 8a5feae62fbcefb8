"""Queries without expected-result SQL, checked by brute force, exact round trips or invariants."""

import datetime as dt
import glob
import json
import os
from collections import Counter, defaultdict

import pytest

from shoplens.plans import access, behavior, social, warehouse
from shoplens.streaming import jobs
from tests import models


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_bitmap_visitors_brute_force(spark, root):
    bits = defaultdict(set)
    for r in models.table(root, "behavior_log"):
        if r["behavior"] == "pv":
            h = 0
            for ch in str(r["user_id"]):
                h = (h * 61 + ord(ch)) % (1 << 29)
            bits[r["ts"] - r["ts"] % 3600 + 3600].add(h)
    epoch = dt.datetime(1970, 1, 1)
    exp = {epoch + dt.timedelta(seconds=k): len(v) for k, v in bits.items()}
    assert {r[0]: r[1] for r in behavior.bitmap_unique_visitors(spark, root).collect()} == exp


def test_compaction_round_trip(spark, root):
    d = access.lines(spark, root)
    out = f"{spark.conf.get('spark.checkpoint.dir')}/compact-test-{os.path.basename(root)}"
    back = access.compact_files(d, out, "gzip", max_rows=400)
    assert Counter(r[0] for r in back.collect()) == Counter(r[0] for r in d.collect())
    files = [f for f in glob.glob(out.replace("file:", "") + "/part-*")]
    assert files and all(f.endswith(".gz") for f in files)
    for f in files:
        assert spark.read.json(f).count() <= 400


def test_export_documents_parse_back(spark, root):
    docs = [json.loads(r.doc) for r in access.export_request_documents(spark, root).collect()]
    parsed = [(r.ip, r.user_name, r.ts.strftime("%Y-%m-%d %H:%M:%S"), r.method, r.url)
              for r in access.parse_access_log(spark, root).collect()]
    assert Counter(tuple(d.values()) for d in docs) == Counter(parsed)
    assert all(isinstance(v, str) for d in docs for v in d.values())


def test_late_requests_are_the_uncounted_pages(spark, root):
    import calendar
    parsed = [(calendar.timegm(r[2].timetuple()), r[3], r[4]) for r in access.parse_access_log(spark, root).collect()]
    late, mx = 0, None
    for ts, method, url in parsed:
        wm = None if mx is None else mx - 1
        if method == "GET" and not url.endswith((".css", ".js", ".png", ".ico")):
            last_end = ts - ts % 5 + 600
            if wm is not None and last_end + 60 <= wm:
                late += 1
        mx = ts if mx is None else max(mx, ts)
    assert access.late_requests(spark, root).count() == late


def test_per_batch_word_count_single_batch(spark, root):
    got = Counter({(r.word): r.word_count for r in jobs.per_batch_word_count(spark, root).collect()})
    exp = Counter({r.word: r.word_count for r in social.word_count(spark, root).collect()})
    assert got == exp


def test_range_bucket_keys(spark, root):
    splits = [111000000020, 111000000050, 111000000080]
    rows = social.range_bucket_keys(spark, root, splits).collect()
    users = {r["user_id"] for r in models.table(root, "social_actions")}
    assert {r.user_id for r in rows} == users
    for r in rows:
        b = sum(1 for s in splits if s <= r.user_id)
        assert r.bucket == b and r.row_key == f"{b:02d}-u{r.user_id:014d}"


def test_cells_scan_and_copy(spark, root):
    cur = [r for r in social.latest_cell_versions(spark, root).collect() if r.version == 1]
    rng = sorted(r.row_key for r in cur if r.row_key is not None)
    start, stop = rng[len(rng) // 4], rng[3 * len(rng) // 4]
    got = sorted((tuple(r) for r in social.scan_cells(spark, root, start, stop, "attends").collect()), key=repr)
    exp = sorted(((r.row_key, r.family, r.qualifier, r.ts, r.value) for r in cur
                  if start <= r.row_key < stop and r.family == "attends"), key=repr)
    assert got == exp
    copied = sorted((tuple(r) for r in social.copy_post_cells(spark, root).collect()), key=repr)
    assert copied == sorted(((r.row_key, "copied", r.qualifier, r.value) for r in cur
                             if r.family == "posts" and r.qualifier == "content"), key=repr)


def test_detail_sku_lookup(spark, root):
    dims = {(r.id): r.value for r in warehouse.maintain_dimensions(spark, root).collect()
            if r.sink_table == "dim_sku_info" and r.column_name == "sku_name"}
    details = warehouse.details(spark, root).collect()
    got = sorted(((r.detail_id, r.sku_name) for r in warehouse.detail_sku_lookup(spark, root).collect()), key=repr)
    assert got == sorted(((d.detail_id, dims.get(None if d.sku_id is None else str(d.sku_id))) for d in details), key=repr)


@pytest.mark.parametrize("codec,suffix", [("none", ".json"), ("bzip2", ".bz2"), ("deflate", ".deflate")])
def test_compaction_codecs(spark, sf001, tmp_path, codec, suffix):
    d = access.lines(spark, sf001)
    back = access.compact_files(d, str(tmp_path / codec), codec, max_rows=1000)
    assert Counter(r[0] for r in back.collect()) == Counter(r[0] for r in d.collect())
    files = glob.glob(str(tmp_path / codec / "part-*"))
    assert files and all(f.endswith(suffix) for f in files)


def test_route_by_status_writes_a_folder_per_bucket(spark, sf001):
    routed = access.route_by_status(spark, sf001)
    buckets = {r.bucket for r in routed.select("bucket").distinct().collect()}
    assert buckets <= {"ok", "client_error", "server_error", "other"} and "ok" in buckets
    out = f"{spark.conf.get('spark.checkpoint.dir')}/status-folders"
    access.route_by_status(spark, sf001, out)
    folders = {n for n in os.listdir(out.replace("file:", "")) if n.startswith("bucket=")}
    assert folders == {f"bucket={b}" for b in buckets}
