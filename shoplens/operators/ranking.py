"""Top-n rankings.

``top_n_per_group`` filters a ``row_number``/``rank`` window, which Spark turns into a
``WindowGroupLimit``: every map task keeps only its local top n per group before the shuffle, so a
hot group never ships more than n rows per task.  ``top_k`` is a global ``orderBy().limit()``,
planned as ``TakeOrderedAndProject`` (a per-task heap of k rows, then one merge).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int,
                    rank_col: str = "rank", method: str = "row_number") -> DataFrame:
    """Keep the first ``n`` rows of every group under ``order_cols``.

    ``method='row_number'`` cuts at exactly n rows; ``'rank'`` keeps ties (standard competition rank)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table under ``order_cols``, numbered 1..k."""
    limited = df.orderBy(*order_cols).limit(k)
    # The window runs over at most k rows after the limit.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
