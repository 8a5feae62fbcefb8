"""Column-deriving jobs that bundle the scalar helpers the reports use inline: strings, times,
numbers, arrays, maps, JSON documents and record filling.  All are Spark built-ins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import zero_padded


def snake_to_camel(c: Column) -> Column:
    """``order_detail_id`` -> ``orderDetailId``."""
    parts = F.split(c, "_", -1)
    head = F.element_at(parts, 1)
    tail = F.slice(parts, F.lit(2), F.size(parts))
    return F.concat(head, F.array_join(F.transform(tail, lambda p: F.initcap(p)), ""))


def derive_strings(df: DataFrame, col: str) -> DataFrame:
    """Split, prefix, length, concatenation, replacement, zero-padding and camel case of ``col``."""
    c = F.col(col)
    return df.select(
        "*", F.split(c, "_", -1).alias(f"{col}_parts"), F.substring(c, 1, 3).alias(f"{col}_prefix"),
        F.length(c).alias(f"{col}_length"), F.concat_ws("-", c, F.lit("x")).alias(f"{col}_concat"),
        F.replace(c, F.lit("_"), F.lit("-")).alias(f"{col}_replaced"), zero_padded(c, 14).alias(f"{col}_padded"),
        snake_to_camel(c).alias(f"{col}_camel"))


def age_in_years(birthday: Column, as_of: Column) -> Column:
    """Whole 365-day periods between two dates."""
    return F.floor(F.datediff(as_of, birthday) / 365).cast("int")


def derive_times(df: DataFrame, col: str, as_of: str, fmt: str = "yyyy-MM-dd HH:mm:ss",
                 tz: str = "UTC") -> DataFrame:
    """From a time text in zone ``tz``: timestamp, epoch milliseconds, formatted text, date, hour,
    the 10-second floor and the age in whole years at ``as_of``."""
    ts = F.to_utc_timestamp(F.try_to_timestamp(F.col(col), F.lit(fmt)), tz)
    ms = F.unix_millis(ts)
    return df.select(
        "*", ts.alias(f"{col}_ts"), ms.alias(f"{col}_ms"), F.date_format(ts, fmt).alias(f"{col}_text"),
        F.to_date(ts).alias(f"{col}_date"), F.hour(ts).alias(f"{col}_hour"),
        F.timestamp_millis(ms - F.pmod(ms, F.lit(10_000))).alias(f"{col}_10s"),
        age_in_years(F.to_date(ts), F.to_date(F.lit(as_of))).alias(f"{col}_age"))


def derive_numbers(df: DataFrame, a: str, b: str) -> DataFrame:
    """Arithmetic, modulo, absolute difference, the larger value, a truncating percentage and
    exact decimal addition of two numeric columns."""
    x, y = F.col(a), F.col(b)
    return df.select(
        "*", (x + y).alias("sum"), (x - y).alias("difference"), (x % y).alias("modulo"),
        F.abs(x - y).alias("abs_difference"), F.greatest(x, y).alias("larger"),
        (x * 100 / y).cast("long").alias("percent"),
        (x.cast("decimal(18,2)") + y.cast("decimal(18,2)")).alias("decimal_sum"))


def derive_arrays(df: DataFrame, col: str, chunk: int = 2) -> DataFrame:
    """Slices, reversal, sorting, extremes, sum, product, filter, map, folds and sliding chunks of
    an array of numbers."""
    c = F.col(col)
    n = F.size(c)
    chunks = F.transform(F.sequence(F.lit(1), F.greatest(n - chunk + 1, F.lit(1))), lambda i: F.slice(c, i, chunk))
    return df.select(
        "*", F.slice(c, 1, 3).alias("head3"), F.reverse(c).alias("reversed"), F.array_sort(c).alias("sorted"),
        F.array_min(c).alias("min"), F.array_max(c).alias("max"),
        F.aggregate(c, F.lit(0).cast("long"), lambda acc, v: acc + v).alias("total"),
        F.aggregate(c, F.lit(1).cast("long"), lambda acc, v: acc * v).alias("product"),
        F.filter(c, lambda v: v % 2 == 0).alias("evens"), F.transform(c, lambda v: v * 2).alias("doubled"),
        F.aggregate(c, F.lit(0).cast("long"), lambda acc, v: acc - v).alias("fold_left"),
        F.aggregate(F.reverse(c), F.lit(0).cast("long"), lambda acc, v: v - acc).alias("fold_right"),
        chunks.alias("windows"))


def zip_trimmed(a: Column, b: Column) -> Column:
    """Pairs of two arrays, cut to the shorter one."""
    n = F.least(F.size(a), F.size(b))
    return F.arrays_zip(F.slice(a, 1, n), F.slice(b, 1, n))


def merge_count_maps(a: Column, b: Column) -> Column:
    """Two count maps merged, adding the counts of keys present in both."""
    return F.map_zip_with(a, b, lambda k, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def keep_keys(m: Column, keys: Sequence[str]) -> Column:
    """A map cut to a key whitelist."""
    return F.map_filter(m, lambda k, v: k.isin(list(keys)))


def reshape_json(df: DataFrame, col: str, schema: str, field: str, value: Column) -> DataFrame:
    """Parse a JSON document, set ``field`` to ``value`` and serialise again (``json`` column)."""
    parsed = F.from_json(F.col(col), schema)
    return df.select("*", F.to_json(parsed.withField(field, value)).alias("json"))


def fill_from(df: DataFrame, other: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Fill NULL fields of ``df`` from the row of ``other`` with the same key."""
    o = other.select(key, *[F.col(c).alias(f"__o_{c}") for c in cols])
    j = df.join(o, key, "left")
    for c in cols:
        j = j.withColumn(c, F.coalesce(F.col(c), F.col(f"__o_{c}")))
    return j.drop(*[f"__o_{c}" for c in cols])
