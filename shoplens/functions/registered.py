"""User functions registered for the DataFrame API and SQL: scalar functions, an aggregate and a
table function.  Each also has a built-in expression, which is the default in the jobs; the
registered forms show the route for user code and run vectorised (Arrow) where Python is used."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from shoplens.functions.columns import java_string_hash, times_int32


def name_label(c: Column) -> Column:
    """``'Name: ' + value``."""
    return F.concat(F.lit("Name: "), c)


def safe_length(c: Column) -> Column:
    """Length in code points; NULL gives 0."""
    return F.coalesce(F.length(c), F.lit(0))


def _name_label(s: pd.Series) -> pd.Series:
    return "Name: " + s


def _safe_length(s: pd.Series) -> pd.Series:
    return s.str.len().fillna(0).astype("int32")


def _mean(v: pd.Series) -> float:
    return float(v.mean())


class SplitTokens:
    """Lateral table function: one row per space-separated token with its length (JVM split
    semantics: trailing empty tokens dropped)."""

    def eval(self, text: str, sep: str = " "):
        if text is None:
            return
        parts = text.split(sep)
        while parts and parts[-1] == "" and len(parts) > 1:
            parts.pop()
        if parts == [""] and text != "":
            return
        for p in parts:
            yield p, len(p)


def vectorised():
    """The Arrow-vectorised forms: ``(name_label, safe_length, mean)``."""
    return (pandas_udf(_name_label, "string"), pandas_udf(_safe_length, "int"), pandas_udf(_mean, "double"))


def register_all(spark: SparkSession) -> None:
    """Register the functions for SQL: ``name_label``, ``safe_length``, ``mean_of`` (aggregate)
    and ``split_tokens`` (table function, usable with ``LATERAL``)."""
    label, length, mean = vectorised()
    spark.udf.register("name_label", label)
    spark.udf.register("safe_length", length)
    spark.udf.register("mean_of", mean)
    spark.udtf.register("split_tokens", udtf(SplitTokens, returnType="token: string, token_length: int"))


def apply_scalar_functions(df: DataFrame, col: str) -> DataFrame:
    """The label and null-safe length of a column, by built-ins."""
    return df.select("*", name_label(F.col(col)).alias("label"), safe_length(F.col(col)).alias("length"))


def hash_keys(df: DataFrame, col: str, factor: int = 23) -> DataFrame:
    """A 32-bit key column: the JVM string hash of ``col`` times ``factor``, wrapping."""
    return df.withColumn("hash_key", times_int32(java_string_hash(F.col(col)), factor))


def custom_mean(df: DataFrame, keys: list, col: str, integer: bool = False) -> DataFrame:
    """Sum-and-count mean per key: truncated toward zero for integer input when ``integer``,
    fractional otherwise."""
    s, n = F.sum(col), F.count(col)
    mean = F.when(n > 0, F.expr(f"sum(`{col}`) div count(`{col}`)")) if integer else (s / n)
    return df.groupBy(*keys).agg(mean.alias("mean"))
