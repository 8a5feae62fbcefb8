"""Versioned snapshot tables for idempotent per-batch upserts.

A table is a folder of versions ``v=<batch id>``; a version is committed when its ``_SUCCESS``
marker exists.  Writing batch ``b`` reads the newest committed version before ``b``, merges the
batch into it and writes version ``b``.  A replayed batch finds its version committed and does
nothing, so re-running a micro-batch after a failure never counts twice, and readers never see a
half-written version.  This is a thin writer for ``foreachBatch``, not a table format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table: str) -> list:
    """Batch ids with a committed version of ``table``, ascending."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(table: str, version: int) -> str:
    """Folder of version ``version`` of ``table``."""
    return f"{table.rstrip('/')}/v={version:012d}"


def read_latest(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed version (optionally older than ``before``), or an empty table."""
    versions = [v for v in committed_versions(spark, table) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, versions[-1]))


def commit_batch(batch: DataFrame, batch_id: int, table: str, schema: str,
                 merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
    """Write version ``batch_id`` as ``merge(previous, batch)`` unless it is already committed.
    Returns whether anything was written."""
    spark = batch.sparkSession
    if batch_id in committed_versions(spark, table):
        return False
    previous = read_latest(spark, table, schema, before=batch_id)
    merged = merge(previous, batch)
    merged.write.mode("overwrite").parquet(version_path(table, batch_id))
    return True


def upsert_latest(batch: DataFrame, batch_id: int, table: str, schema: str, keys: list, order_cols: list) -> bool:
    """Keep the newest row per key (largest ``order_cols``) in a versioned table; once per batch."""
    from pyspark.sql import functions as F

    def merge(previous: DataFrame, b: DataFrame) -> DataFrame:
        u = previous.unionByName(b)
        values = [c for c in u.columns if c not in keys]
        best = u.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order_cols)).alias("__v"))
        return best.select(*keys, "__v.*")
    return commit_batch(batch, batch_id, table, schema, merge)


def upsert_additive(batch: DataFrame, batch_id: int, table: str, schema: str, keys: list, values: list) -> bool:
    """Add each batch's values to the stored totals per key; once per batch."""
    from pyspark.sql import functions as F

    def merge(previous: DataFrame, b: DataFrame) -> DataFrame:
        return previous.unionByName(b).groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    return commit_batch(batch, batch_id, table, schema, merge)
