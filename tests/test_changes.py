"""Row images and malformed values that decide an order."""

from shoplens.plans import site


def test_malformed_times_keep_their_place_in_the_session(spark, tmp_path):
    columns = "date string, user_id bigint, session_id string, page_id bigint, action_time string, search_keyword string, click_category_id bigint, " \
              "click_product_id bigint, order_category_ids string, order_product_ids string, pay_category_ids string, pay_product_ids string, city_id bigint"
    times = [(1, "2026-03-01 05:00:00"), (2, "2026-03-01 06:99:00"), (3, "2026-03-01 07:00:00")]
    rows = [("2026-03-01", 1, "s", page, time, *[None] * 8) for page, time in times]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "visit_actions.parquet"))
    assert {tuple(r) for r in site.page_conversion(spark, str(tmp_path)).collect()} == {(1, 2, 1.0), (2, 3, 1.0)}
