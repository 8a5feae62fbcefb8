"""Joins the SQL planner has no single operator for.

``interval_join`` is a band join on a key plus a time range.  Besides the key it equi-joins on a
coarse time bucket, copying each right row into the (at most two) left buckets its range can
reach, so a hot key only pairs rows that are close in time instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import floor_to


def interval_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_ts: str, right_ts: str,
                  lower: int, upper: int) -> DataFrame:
    """Inner join of rows with equal ``on`` keys and ``left_ts + lower <= right_ts <= left_ts + upper``
    (bounds inclusive, same unit for both time columns).  Column names other than the keys must be
    distinct between the inputs; the keys appear once."""
    width = max(1, int(upper) - int(lower))
    lb = F.floor(F.col(left_ts) / F.lit(width))
    l2 = left.withColumn("__bkt", lb)
    rt = F.col(right_ts)
    first = F.floor((rt - F.lit(upper)) / F.lit(width))
    last = F.floor((rt - F.lit(lower)) / F.lit(width))
    r2 = right.withColumn("__bkt", F.explode(F.sequence(first, last)))
    cond = [l2[k] == r2[k] for k in on] + [l2["__bkt"] == r2["__bkt"],
                                          r2[right_ts] >= l2[left_ts] + F.lit(lower),
                                          r2[right_ts] <= l2[left_ts] + F.lit(upper)]
    joined = l2.join(r2, cond, "inner")
    keep = [l2[k] for k in on] + [l2[c] for c in left.columns if c not in on] + \
           [r2[c] for c in right.columns if c not in on]
    return joined.select(*keep)


def window_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_ts: str, right_ts: str,
                size: int, start_col: str = "window_start") -> DataFrame:
    """Join rows with equal keys whose timestamps (epoch seconds) fall in the same tumbling window
    ``[start, start + size)``; adds the window start as a timestamp."""
    l2 = left.withColumn("__w", floor_to(F.col(left_ts), size))
    r2 = right.withColumn("__w", floor_to(F.col(right_ts), size))
    joined = l2.join(r2, [*on, "__w"], "inner")
    return joined.withColumn(start_col, F.timestamp_seconds(F.col("__w"))).drop("__w")


def with_position(df: DataFrame, order_cols: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Number rows 0, 1, ... in a total order without gathering them in one task: the sort
    range-partitions the rows, each partition numbers its rows locally, and the offsets of earlier
    partitions come from a table of per-partition counts (one row per partition)."""
    # The checkpoint pins the range partitions, so both uses below see the same partition ids.
    sorted_df = df.orderBy(*order_cols).checkpoint(eager=True).withColumn("__pid", F.spark_partition_id())
    local = sorted_df.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order_cols)) - 1)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    return (local.join(F.broadcast(offsets), "__pid")
            .withColumn(pos_col, (F.col("__off") + F.col("__local")).cast("long"))
            .drop("__pid", "__local", "__off"))


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[Column],
                    right_order: Sequence[Column]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (both ordered).  Column names
    must be distinct.  Raises when the inputs differ in length, as a zip of unequal inputs has no
    meaning."""
    lp = with_position(left, left_order, "__pos")
    rp = with_position(right, right_order, "__pos")
    check = F.when(F.col("__l_present").isNull() | F.col("__r_present").isNull(),
                   F.raise_error(F.lit("zip_by_position: inputs differ in length")))
    lp2 = lp.withColumn("__l_present", F.lit(True))
    rp2 = rp.withColumn("__r_present", F.lit(True))
    out = lp2.join(rp2, "__pos", "full_outer").withColumn("__check", check)
    return (out.where(F.col("__check").isNull()).withColumnRenamed("__pos", "pos")
            .drop("__l_present", "__r_present", "__check"))


def lookup(facts: DataFrame, dim: DataFrame, on: str, columns: Sequence[str], defaults: dict | None = None,
           order: Column | None = None, broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Left lookup of dimension ``columns`` by key ``on``, with defaults for facts without a match.

    When a key repeats in the dimension, the row with the largest ``order`` wins (the last loaded
    one).  The dimension is broadcast only after counting it: at most ``broadcast_max_rows`` keys
    go to every task; a larger dimension is joined by shuffling both sides."""
    d = dim.select(on, *columns)
    if order is not None:
        d = dim.groupBy(on).agg(F.max_by(F.struct(*columns), order).alias("__v")).select(on, "__v.*")
    n_keys = d.count()
    side = F.broadcast(d) if n_keys <= broadcast_max_rows else d.hint("merge")
    out = facts.join(side, on, "left")
    for c, v in (defaults or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out
