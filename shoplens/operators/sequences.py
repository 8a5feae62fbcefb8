"""Skew-safe ordered scans over keyed event sequences.

Spark's window functions partition by key, so a key holding a third of all rows would run in one
task.  The helpers here never partition raw rows by the key alone:

* rows are numbered per key with ``row_number`` inside (key, time bucket) partitions plus the
  running total of earlier buckets, computed from a small per-(key, bucket) count table;
* look-back over the previous ``k`` rows runs inside (key, block) partitions, where a block is a
  fixed number of consecutive rows; the last ``k`` rows of each block are copied into the next
  block as read-only context, so every partition is bounded by the block size whatever the skew;
* running sums and segment starts carry their state across buckets and blocks through small
  per-(key, bucket) / per-(key, block) tables.

Alerts that block each other for a while (``first_come_periods``) are found by pointers from each possible
start to the next, so that a key without pauses spreads over many tasks too.

Arrival-order jobs (``with_earlier_max``) need the largest value of all earlier rows of the input;
it runs in place on every input partition (vectorised, no shuffle) plus a prefix over a table with
one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import Scratch

#: Rows per look-back block; bounds the size of one window partition.
DEFAULT_BLOCK_ROWS = 2_000_000


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL equals NULL; the right copies of ``cols`` are dropped."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{c}" for c in cols])


def cumulative(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], bucket: Column,
               sums: Mapping[str, Column]) -> DataFrame:
    """Add inclusive running sums per key, in ``order_cols`` order.

    ``bucket`` must not decrease along the order (for example ``floor(ts / 3600)`` when the order
    starts with ``ts``).  Within a (key, bucket) partition the sums run as a window; the totals of
    all earlier buckets of the key come from a per-(key, bucket) aggregate."""
    b = "__bucket"
    d = df.withColumn(b, bucket)
    wb = (Window.partitionBy(*keys, b).orderBy(*order_cols)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name, expr in sums.items():
        d = d.withColumn(f"__loc_{name}", F.sum(expr).over(wb))
    totals = d.groupBy(*keys, b).agg(*[F.sum(expr).alias(f"__tot_{name}") for name, expr in sums.items()])
    wk = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, b, *[
        F.coalesce(F.sum(f"__tot_{name}").over(wk), F.lit(0)).alias(f"__off_{name}") for name in sums])
    out = join_null_safe(d, offsets, [*keys, b])
    for name in sums:
        out = out.withColumn(name, F.col(f"__off_{name}") + F.col(f"__loc_{name}"))
    return out.drop(b, *[f"__loc_{n}" for n in sums], *[f"__off_{n}" for n in sums])


def number_rows(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], bucket: Column,
                rn_col: str = "_rn") -> DataFrame:
    """Number rows 1, 2, ... per key in ``order_cols`` order (see ``cumulative``)."""
    return cumulative(df, keys, order_cols, bucket, {rn_col: F.lit(1).cast("long")})


def with_lookback(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], bucket: Column,
                  cols: Sequence[str], lookback: int, block_rows: int = DEFAULT_BLOCK_ROWS,
                  rn_col: str = "_rn") -> DataFrame:
    """Add ``{c}_prev{i}`` for every column ``c`` and ``i`` in 1..lookback: the value ``i`` rows
    earlier in the key's order, NULL when there is no such row.  Also adds the row number."""
    if lookback >= block_rows:
        raise ValueError("lookback must be smaller than block_rows")
    numbered = number_rows(df, keys, order_cols, bucket, rn_col)
    rn = F.col(rn_col)
    blk = F.floor((rn - 1) / F.lit(block_rows))
    base = numbered.withColumn("__blk", blk).withColumn("__ctx", F.lit(False))
    ctx = (base.where(F.pmod(rn - 1, F.lit(block_rows)) >= block_rows - lookback)
           .withColumn("__blk", F.col("__blk") + 1).withColumn("__ctx", F.lit(True)))
    u = base.unionByName(ctx)
    w = Window.partitionBy(*keys, "__blk").orderBy(rn_col)
    for c in cols:
        for i in range(1, lookback + 1):
            u = u.withColumn(f"{c}_prev{i}", F.lag(c, i).over(w))
    return u.where(~F.col("__ctx")).drop("__blk", "__ctx")


def with_lookahead(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], bucket: Column,
                   cols: Sequence[str], block_rows: int = DEFAULT_BLOCK_ROWS, rn_col: str = "_rn") -> DataFrame:
    """Add ``{c}_next``: the value one row later in the key's order (NULL for the last row)."""
    numbered = number_rows(df, keys, order_cols, bucket, rn_col)
    rn = F.col(rn_col)
    blk = F.floor((rn - 1) / F.lit(block_rows))
    base = numbered.withColumn("__blk", blk).withColumn("__ctx", F.lit(False))
    # the first row of every block is copied into the previous block as context
    ctx = (base.where(F.pmod(rn - 1, F.lit(block_rows)) == 0)
           .withColumn("__blk", F.col("__blk") - 1).withColumn("__ctx", F.lit(True)))
    u = base.unionByName(ctx)
    w = Window.partitionBy(*keys, "__blk").orderBy(rn_col)
    for c in cols:
        u = u.withColumn(f"{c}_next", F.lead(c, 1).over(w))
    return u.where(~F.col("__ctx")).drop("__blk", "__ctx")


def segment_starts(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], bucket: Column,
                   ts_col: str, starts_segment: Callable[[Column, Column], Column],
                   carry: Sequence[str] = (), block_rows: int = DEFAULT_BLOCK_ROWS,
                   rn_col: str = "_rn", seg_col: str = "_seg") -> DataFrame:
    """Split every key's ordered sequence into segments and label rows with ``seg_col``, the row
    number of their segment's first row.

    ``starts_segment(ts, prev_ts)`` tells whether a row opens a new segment; the first row of a key
    always does.  ``carry`` names extra columns whose previous-row value (``{c}_prev1``) is kept."""
    cols = list(dict.fromkeys([ts_col, *carry]))
    d = with_lookback(df, keys, order_cols, bucket, cols, 1, block_rows, rn_col)
    prev = F.col(f"{ts_col}_prev1")
    is_start = F.col(rn_col) == 1
    d = d.withColumn("__start", F.when(is_start | starts_segment(F.col(ts_col), prev), F.col(rn_col)))
    d = d.withColumn("__blk", F.floor((F.col(rn_col) - 1) / F.lit(block_rows)))
    w = (Window.partitionBy(*keys, "__blk").orderBy(rn_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("__seg_local", F.max("__start").over(w))
    block_max = d.groupBy(*keys, "__blk").agg(F.max("__start").alias("__bmax"))
    wk = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select(*keys, "__blk", F.max("__bmax").over(wk).alias("__prior"))
    out = join_null_safe(d, prior, [*keys, "__blk"])
    out = out.withColumn(seg_col, F.coalesce(F.col("__seg_local"), F.col("__prior")))
    return out.drop("__start", "__blk", "__seg_local", "__prior")


def first_come_periods(events: DataFrame, keys: Sequence[str], time: str, opens: str, breaks: str, span: int,
                       measures: Mapping[str, Column] | None = None, bucket: int = 3600) -> DataFrame:
    """The periods of every key: an opening begins a period when none is running, and a period runs until the first
    later break, for ``span`` at most.

    ``events`` has one row per key and whole-numbered ``time``, with the booleans ``opens`` and ``breaks``; a break comes
    before an opening of the same time.  Returns the keys, ``start``, ``broken_at`` (the first break up to ``span``
    after the start, or NULL) and the ``measures``, aggregates over the rows from the start to just before
    ``start + span``.

    An opening after a break, or ``span`` or more after the one before it, always begins a period.  Of the others,
    each opening points to the one that would follow if it began a period; the pointers are doubled round by round, so a key
    that never pauses takes as many rounds as the logarithm of its periods.  Rows are spread by key and ``bucket`` of
    time, with the few rows around a bucket copied into it."""
    keys, t = list(keys), F.col(time)
    bucket = max(bucket, 2 * span)
    own = F.floor(t / F.lit(bucket))
    reach = F.sequence(F.floor((t - 2 * span) / F.lit(bucket)), F.floor((t + span) / F.lit(bucket)))
    rows = events.withColumn("__own", own).withColumn("__bucket", F.explode(reach))
    near = Window.partitionBy(*keys, "__bucket").orderBy(time)
    later = Window.partitionBy(*keys, "__bucket").orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, -1)
    opened, broken = F.when(F.col(opens), t), F.when(F.col(breaks), t)
    before = F.last(opened, True).over(near.rowsBetween(Window.unboundedPreceding, -1))
    broke = F.last(broken, True).over(near.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("__before", before).withColumn("__sure", F.col("__before").isNull() | (t - F.col("__before") >= span)
                                                          | F.coalesce(broke > F.col("__before"), F.lit(False)))
    following = F.min(F.when(F.col(opens), F.struct(t.alias("at"), F.col("__sure").alias("sure")))).over(near.rangeBetween(span, 2 * span - 1))
    rows = rows.withColumn("broken_at", F.last(broken, True).over(later)).withColumn("__following", following)
    for name, measure in (measures or {}).items():
        rows = rows.withColumn(name, measure.over(near.rangeBetween(0, span - 1)))
    held = F.col("broken_at") <= t + span
    scratch = Scratch(events.sparkSession, "periods")
    found = scratch.store(rows.where(F.col(opens) & (F.col("__bucket") == F.col("__own"))).select(
        *keys, t.alias("start"), F.when(held, F.col("broken_at")).alias("broken_at"), *(measures or {}), "__sure",
        F.when(~F.coalesce(held, F.lit(False)) & ~F.col("__following.sure"), F.col("__following.at")).alias("__next")))
    steps = [found.where("__next is not null").select(*keys, "start", "__next")]
    while steps[-1].limit(1).count():
        ahead = steps[-1].select(*keys, F.col("start").alias("__next"), F.col("__next").alias("__far"))
        steps.append(scratch.store(join_null_safe(steps[-1], ahead, [*keys, "__next"]).select(*keys, "start", F.col("__far").alias("__next"))))
    begun = found.where("__sure").select(*keys, "start")
    for step in reversed(steps[:-1]):  # from the farthest pointers to the nearest, each start leads to one more
        begun = join_null_safe(begun, step, [*keys, "start"], "left") \
            .select(*keys, F.explode(F.array_compact(F.array("start", "__next"))).alias("start"))
    return join_null_safe(found, begun, [*keys, "start"], "left_semi").drop("__sure", "__next")


def in_arrival_order(df: DataFrame) -> DataFrame:
    """Add where each row was read from, ``__file`` and ``__start`` of its block, by which
    ``with_earlier_max`` tells the order of arrival.  ``df`` must come straight from a file scan."""
    return df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__start"))


def with_earlier_max(df: DataFrame, value_col: str, out_col: str = "earlier_max") -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` (a long) among the rows before each row in arrival
    order, NULL for the first row.

    Arrival order is the order of file names, of the blocks in a file and of the rows in a block,
    however the scan spreads blocks over tasks.  ``df`` needs the columns of ``in_arrival_order``
    and only narrow transformations since.  Inside a block the running maximum is computed in
    place, vectorised over Arrow batches (no shuffle); the maxima of earlier blocks come from a
    table with one row per block, broadcast back."""
    from pyspark.sql import types as T

    schema = T.StructType(df.schema.fields + [T.StructField("__local", T.LongType())])

    def run(batches):
        import numpy as np
        import pandas as pd

        least = np.iinfo(np.int64).min
        block, current = None, least
        for pdf in batches:
            if pdf.empty:
                continue
            filled = pd.array(pdf[value_col], dtype="Int64").fillna(least).to_numpy(dtype=np.int64)
            before = np.empty_like(filled)
            files, starts = pdf["__file"].to_numpy(), pdf["__start"].to_numpy()
            cuts = np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1])) + 1
            for part in np.split(np.arange(len(filled)), cuts):
                if (files[part[0]], starts[part[0]]) != block:
                    block, current = (files[part[0]], starts[part[0]]), least
                running = np.maximum(np.maximum.accumulate(filled[part]), current)
                before[part] = np.concatenate([[current], running[:-1]])
                current = int(running[-1])
            out = pd.array(before, dtype="Int64")
            out[before == least] = pd.NA
            pdf["__local"] = out
            yield pdf

    block_max = df.groupBy("__file", "__start").agg(F.max(value_col).alias("__max"))
    prior = block_max.select("__file", "__start", F.max("__max").over(
        Window.orderBy("__file", "__start").rowsBetween(Window.unboundedPreceding, -1)).alias("__before"))
    out = df.mapInPandas(run, schema).join(F.broadcast(prior), ["__file", "__start"], "left")
    return out.withColumn(out_col, F.greatest("__local", "__before")).drop("__file", "__start", "__local", "__before")
