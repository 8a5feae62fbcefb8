from pyspark.sql import functions as F

from shoplens.plans import behavior as b
from tests.helpers import assert_same, duck, rows_of


def test_hot_items_matches_sql(spark, sf001):
    assert_same(b.hot_items(spark, sf001), duck(sf001), b.HOT_ITEMS_SQL)


def test_window_counts_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(b.page_views(spark, sf001), con, b.PAGE_VIEWS_SQL)
    assert_same(b.unique_visitors(spark, sf001), con, b.UNIQUE_VISITORS_SQL)
    assert_same(b.top_items(spark, sf001), con, b.TOP_ITEMS_SQL)
    assert_same(b.behavior_counts(spark, sf001), con, b.BEHAVIOR_COUNTS_SQL)
    assert_same(b.running_view_totals(spark, sf001), con, b.RUNNING_VIEW_TOTALS_SQL)


def test_distinct_rows_on_odd_table(spark, odd):
    assert_same(b.distinct_behavior_rows(spark, odd), duck(odd), b.DISTINCT_BEHAVIOR_ROWS_SQL)


def test_bitmap_bit_of_known_user(spark):
    from shoplens.functions.columns import bitmap_bit
    row = spark.range(1).select(bitmap_bit(F.lit(543462)).alias("b")).first()
    assert row.b == 398203944


def test_bitmap_and_approx_bounds(spark, sf001):
    exact = {r[0]: r[2] for r in rows_of(b.unique_visitors(spark, sf001))}
    for window_end, bits in rows_of(b.bitmap_unique_visitors(spark, sf001)):
        import datetime as dt
        start = window_end - dt.timedelta(hours=1)
        assert 1 <= bits <= exact[start]
    for start, est in rows_of(b.approx_unique_visitors(spark, sf001)):
        assert est >= 1 and abs(est - exact[start]) <= 0.1 * exact[start]


def test_sample_is_repeatable_and_sized(spark, sf001):
    total = b.behavior_counts(spark, sf001).agg(F.sum("row_count")).first()[0]
    s1 = b.sample_behavior(spark, sf001, 0.1, False, 7)
    s2 = b.sample_behavior(spark, sf001, 0.1, False, 7)
    n = s1.count()
    assert rows_of(s1) == rows_of(s2)
    sd = (total * 0.1 * 0.9) ** 0.5
    assert abs(n - total * 0.1) <= 4 * sd
    n2 = b.sample_behavior(spark, sf001, 1.5, True, 3).count()
    assert abs(n2 - total * 1.5) <= 4 * (total * 1.5) ** 0.5
