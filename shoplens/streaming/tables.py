"""Stored tables that micro-batches keep current.

A table is a folder of Parquet files, cut into buckets by a hash of its key.  A batch is merged only with the buckets that its keys
fall into, and only those are written again, by Spark's dynamic partition overwrite.  The merges used here give the same
rows when a batch comes twice, so a replayed batch changes nothing.  Merged rows are stored in the shared checkpoint folder before
they take their place, so the buckets of a job that ended in between can be restored from there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import Scratch


class StoredTable:
    """Rows of ``schema`` below ``path``, in ``buckets`` by the ``key`` columns, and in a folder of its own for each value of the
    ``parts`` column if there is one."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str], parts: str | None = None, buckets: int = 32):
        self.spark, self.path, self.key, self.parts, self.buckets = spark, path, key, parts, buckets
        self.schema = T.StructType.fromDDL(schema)
        self.places = [*([parts] if parts else []), "bucket"]

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))

    def _stored(self) -> DataFrame:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        schema = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        if folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.read.schema(schema).parquet(self.path)
        return self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """All rows."""
        return self._stored().select(self.schema.names)

    def near(self, keys: DataFrame) -> DataFrame:
        """The rows with any of the ``keys`` (a table of the key columns); only their buckets are read."""
        return self._touched(self._placed(keys)).join(keys.select(self.key).distinct(), self.key, "left_semi")

    def _touched(self, placed: DataFrame) -> DataFrame:
        """The stored rows of the buckets, at most ``buckets`` a part, in which the given rows lie."""
        part = F.col(self.parts) if self.parts in placed.columns else F.lit(0)
        found = placed.groupBy(part.alias("part")).agg(F.collect_set("bucket").alias("buckets")).collect()
        inside: Column = reduce(Column.__or__, (part.eqNullSafe(r.part) & F.col("bucket").isin(r.buckets) for r in found), F.lit(False))
        return self._stored().where(inside).select(self.schema.names)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Put ``combine(stored, batch)`` in the place of the stored rows of all buckets that the batch touches.  It must keep at
        least one row of each bucket, such as a mark of what is gone."""
        work = Scratch(self.spark, "merge")
        new = work.store(self._placed(batch.select(self.schema.names)))
        merged = work.store(self._placed(combine(self._touched(new), new.select(self.schema.names)).select(self.schema.names)))
        merged.hint("rebalance", *self.places).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*self.places).parquet(self.path)


def newest(keys: list[str], order: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge that keeps of each key the row that is largest by the ``order`` columns, which are all others."""
    def combine(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return stored.unionByName(batch).groupBy(*keys).agg(F.max(F.struct(*order)).alias("last")).select(*keys, "last.*")

    return combine


def added(keys: list[str], value: str, batch_id: int) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge that adds up ``value`` for each key, once per batch: ``before`` holds the total without the last batch, and ``batch``
    tells which that was."""
    def combine(stored: DataFrame, batch: DataFrame) -> DataFrame:
        known = stored.withColumn("before", F.when(F.col("batch") == batch_id, F.col("before")).otherwise(F.col(value))).withColumn(value, F.lit(0))
        sums = known.unionByName(batch.withColumn("before", F.lit(0))).groupBy(*keys).agg(F.sum("before").alias("before"), F.sum(value).alias("new"))
        return sums.select(*keys, (F.col("before") + F.col("new")).alias(value), "before", F.lit(batch_id).alias("batch"))

    return combine
