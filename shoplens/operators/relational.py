"""General table operators the reports are built from: flattening, routing, repeatable sampling,
co-grouping, two-level aggregation, weighted word counts, offsets, bucketed sorts and multiset set
operations.  Thin compositions of Spark operators with the semantics fixed (ties, NULLs, repeats)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def flatten_rows(df: DataFrame, col: str, sep: str | None = None) -> DataFrame:
    """One row per element of an array column, or of a text split at ``sep``; a scalar counts as a
    one-element list."""
    c = F.col(col)
    dtype = dict(df.dtypes)[col]
    arr = F.split(c, sep, -1) if sep is not None else (c if dtype.startswith("array") else F.array(c))
    return df.withColumn(col, F.explode(arr))


def split_routes(df: DataFrame, routes: Sequence[tuple[Column, str]], col: str = "route") -> DataFrame:
    """Named branches by predicate in a ``route`` column (first match; NULL when none)."""
    out = None
    for pred, name in routes:
        out = F.when(pred, name) if out is None else out.when(pred, name)
    return df.withColumn(col, out)


def repeatable_sample(df: DataFrame, fraction: float, key_cols: Sequence[str], seed: int = 0) -> DataFrame:
    """Rows kept when a hash of their key falls below ``fraction``: the same rows are chosen on
    every run and every layout."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(1 << 30)) / float(1 << 30)
    return df.where(h < fraction)


def cogroup(frames: Mapping[str, DataFrame], key: str, value: str) -> DataFrame:
    """Per key, one sorted value list per input, empty where that input lacks the key."""
    tagged = None
    for name, f in frames.items():
        t = f.select(F.col(key).alias("key"), F.lit(name).alias("src"), F.col(value).alias("v"))
        tagged = t if tagged is None else tagged.unionByName(t)
    aggs = [F.sort_array(F.collect_list(F.when(F.col("src") == n, F.col("v")))).alias(n) for n in frames]
    return tagged.groupBy("key").agg(*aggs)


def two_level_aggregate(df: DataFrame, key: str, bucket: str, value: str, inner: str = "max",
                        outer: str = "sum", zero=None) -> DataFrame:
    """One aggregate inside (key, bucket) groups, seeded with ``zero``, and another across buckets
    (e.g. the sum of per-bucket maxima).  The bucket is an explicit column, so the physical layout
    cannot change the result."""
    fn = {"max": F.max, "min": F.min, "sum": F.sum}
    inner_v = fn[inner](value)
    if zero is not None:
        inner_v = (F.greatest if inner == "max" else F.least if inner == "min" else (lambda a, b: a + b))(
            inner_v, F.lit(zero))
    per = df.groupBy(key, bucket).agg(inner_v.alias("__inner"))
    return per.groupBy(key).agg(fn[outer]("__inner").alias("value"))


def weighted_word_count(df: DataFrame, col: str, weight: str, k: int = 3, sep: str = " ") -> DataFrame:
    """Each token of ``col`` counts with its row's ``weight``; the ``k`` heaviest tokens."""
    w = df.select(F.explode(F.split(F.col(col), sep, -1)).alias("word"), F.col(weight).alias("w")) \
        .where(F.col("word") != "")
    return w.groupBy("word").agg(F.sum("w").alias("weight")).orderBy(F.desc("weight"), F.asc("word")).limit(k)


def first_rows(df: DataFrame, order: Sequence[Column], n: int, offset: int = 0) -> DataFrame:
    """The first ``n`` rows in ``order`` after skipping ``offset``."""
    return df.orderBy(*order).offset(offset).limit(n)


def sort_within_buckets(df: DataFrame, bucket: str, keys: Sequence[Column]) -> DataFrame:
    """Rows clustered by bucket and sorted inside each bucket (one sorted output per bucket)."""
    return df.repartition(bucket).sortWithinPartitions(bucket, *keys)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenation by column name, repeats kept; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def subtract_rows(a: DataFrame, b: DataFrame, multiset: bool = False) -> DataFrame:
    """Rows of ``a`` absent from ``b`` keeping ``a``'s repeats (NULL equals NULL), or with
    ``multiset`` one copy removed per match."""
    if multiset:
        return a.exceptAll(b)
    cond = [a[c].eqNullSafe(b[c]) for c in a.columns]
    return a.join(b.distinct(), cond, "left_anti")


def intersect_rows(a: DataFrame, b: DataFrame, multiset: bool = False) -> DataFrame:
    """Common rows, distinct or with the smaller multiplicity."""
    return a.intersectAll(b) if multiset else a.intersect(b)


def group_values(df: DataFrame, key: Column | str, value: str) -> DataFrame:
    """All values per key (or key expression), sorted."""
    return df.groupBy(F.col(key) if isinstance(key, str) else key).agg(
        F.sort_array(F.collect_list(value)).alias("values"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct combination of ``cols``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))


def observed_totals(df: DataFrame, name: str, **aggs: Column) -> tuple[DataFrame, Observation]:
    """Attach whole-table aggregates (accumulator-style) computed while ``df`` is consumed;
    read them from the returned observation after an action."""
    obs = Observation(name)
    return df.observe(obs, *[v.alias(k) for k, v in aggs.items()]), obs


def top_lines_per_group(df: DataFrame, group: str, order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows of every group (secondary sort, then cut)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= n).drop("__n")


def traffic_totals(df: DataFrame, line: str = "line", key_index: int = 1, sep: str = "\t") -> DataFrame:
    """Per key field: upload and download byte sums and their total, the byte fields taken third
    and second from the end of each ragged line."""
    f = F.split(F.col(line), sep, -1)
    up = F.try_element_at(f, F.lit(-3)).try_cast("long")
    down = F.try_element_at(f, F.lit(-2)).try_cast("long")
    rows = df.select(F.try_element_at(f, F.lit(key_index + 1)).alias("key"), up.alias("up"), down.alias("down"))
    return rows.groupBy("key").agg(F.sum("up").alias("up"), F.sum("down").alias("down")) \
        .withColumn("total", F.col("up") + F.col("down"))
