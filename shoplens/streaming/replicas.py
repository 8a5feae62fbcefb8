"""Copies of all tables of the shop database, kept current from its change feed.

Of each row the newest change decides, wherever it stands in the feed.  A deleted row leaves a mark with the time of its
deletion, so that an older update that comes later can't bring it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import work_path
from shoplens.sources.changes import image
from shoplens.sources.tables import read_table_stream
from shoplens.streaming.tables import StoredTable, newest

#: Of changes at the same time, those of a later kind win.
KINDS = ["read", "create", "update", "delete"]
DELETED = KINDS.index("delete")


def replica(spark: SparkSession, path: str) -> StoredTable:
    """The stored tables, one folder per source table: per row the time and kind of its newest change and the image after it."""
    return StoredTable(spark, path, "table_name string, id string, changed_ms bigint, kind int, after string", ["id"], parts="table_name")


def row_changes(raw: DataFrame, database: str = "shop") -> DataFrame:
    """The changes of one database as rows of the stored tables; ``id`` is null where the image has none."""
    names = F.split("topic", r"\.", -1)
    rows = raw.where(F.try_element_at(names, F.lit(2)) == database)
    held = F.when(F.col("op") == "delete", F.col("before")).otherwise(F.col("after"))
    return rows.select(F.try_element_at(names, F.lit(3)).alias("table_name"), image(held)["id"].alias("id"), F.col("ts_ms").alias("changed_ms"),
                       (F.array_position(F.array(*map(F.lit, KINDS)), F.col("op")) - 1).cast("int").alias("kind"), "after", "before")


def apply_changes(raw: DataFrame, batch_id: int, tables: StoredTable, quarantine: str) -> None:
    """Bring the stored tables up to a batch of raw changes.  Changes without an id go to the quarantine folder of the batch."""
    changes = row_changes(raw)
    changes.where("id is null").write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
    tables.merge(changes.where("id is not null"), newest(["table_name", "id"], ["changed_ms", "kind", "after"]))


def replicate_stream(spark: SparkSession, root: str, tables: str, quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Follow the change feed until all that is there has been applied; the next run goes on from the checkpoint."""
    stored = replica(spark, tables)
    feed = read_table_stream(spark, root, "db_changes", max_files_per_trigger)
    feed.writeStream.foreachBatch(lambda df, batch_id: apply_changes(df, batch_id, stored, quarantine)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def current_rows(tables: StoredTable) -> DataFrame:
    """``table_name``, ``id``, ``changed_ms`` and ``data`` (the whole image) of every row that still exists."""
    return tables.read().where(F.col("kind") != DELETED).select("table_name", "id", "changed_ms", image("after").alias("data"))


def replicate_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Follow the change feed into stored tables and return what they hold."""
    path = work_path(spark, "replica")
    replicate_stream(spark, root, f"{path}/tables", f"{path}/quarantine", f"{path}/checkpoint")
    return current_rows(replica(spark, f"{path}/tables"))
