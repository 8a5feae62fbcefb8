"""The lowest reading of each sensor and window, and every revision of it by a late reading.

A window's first result covers the readings that came in time.  Each later reading within the time allowed gives one more result, also where it
changes nothing.  Readings later than that go to an output of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import floor_to
from shoplens.operators.sequences import in_arrival_order, with_earlier_max
from shoplens.session import Scratch, work_path
from shoplens.sources.tables import read_table_stream
from shoplens.streaming import snapshots
from shoplens.streaming.tables import StoredTable


class WindowMinima:
    """All results so far in a stored table below ``path``, and the late readings by batch.  Windows are ``size`` seconds long; the clock of the
    stream is ``delay`` seconds behind the newest reading, and a window takes readings for ``lateness`` seconds after its end."""

    def __init__(self, spark: SparkSession, path: str, size: int = 15, delay: int = 2, lateness: int = 60):
        self.path, self.size, self.delay, self.lateness = path, size, delay, lateness
        self.results = StoredTable(spark, f"{path}/results", "id string, start bigint, revision int, ts bigint, temperature double, batch bigint", ["id"])

    def _routed(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """The readings with their window and whether they are ``late``, a ``revision`` or ``on_time``, by the newest reading before them."""
        clock = f"{self.path}/clock"
        last = snapshots.read_latest(readings.sparkSession, clock, "ts bigint", before=batch_id).first()
        snapshots.commit_batch(readings.agg(F.max("ts").alias("ts")), batch_id, clock, "ts bigint", lambda stored, batch: stored.unionByName(batch).agg(F.max("ts").alias("ts")))
        rows = with_earlier_max(readings, "ts", "newest").withColumn("start", floor_to(F.col("ts"), self.size))
        closed = F.greatest("newest", F.lit(last and last.ts).cast("bigint")) - self.delay - F.col("start") - self.size
        return rows.withColumn("route", F.when(closed >= self.lateness, "late").when(closed >= 0, "revision").otherwise("on_time"))

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Take in a batch of readings, which come straight from a file scan with their ``place`` in the file."""
        rows = Scratch(readings.sparkSession, "routed").store(self._routed(readings, batch_id))
        rows.where("route = 'late'").select("id", "ts", "temperature").write.mode("overwrite").parquet(f"{self.path}/late/batch_id={batch_id}")
        used = rows.where("route != 'late' and temperature is not null")
        reading = F.struct("temperature", "ts")
        first = used.where("route = 'on_time'").groupBy("id", "start").agg(F.min(reading).alias("r")).withColumn("revision", F.lit(0))
        so_far = Window.partitionBy("id", "start").orderBy("file", "place")
        late = used.where("route = 'revision'").select("id", "start", F.min(reading).over(so_far).alias("r"), F.row_number().over(so_far).alias("revision"))
        new = first.unionByName(late).select("id", "start", "revision", "r.ts", "r.temperature", F.lit(batch_id).cast("bigint").alias("batch"))
        self.results.merge(new, lambda stored, batch: self._revised(stored.where((F.col("batch") != batch_id) | (F.col("revision") == 0)), batch))

    @staticmethod
    def _revised(stored: DataFrame, batch: DataFrame) -> DataFrame:
        """The stored results, first results brought up to date, and those of the batch numbered on from there."""
        columns, reading = stored.columns, F.struct("temperature", "ts", "batch")
        first = stored.unionByName(batch).where("revision = 0").groupBy("id", "start", "revision").agg(F.min(reading).alias("r")) \
            .select("id", "start", "revision", "r.ts", "r.temperature", "r.batch")
        known = first.unionByName(stored.where("revision > 0"))
        before = known.groupBy("id", "start").agg(F.max("revision").alias("last"), F.min(F.struct("temperature", "ts")).alias("best"))
        later = batch.where("revision > 0").join(before, ["id", "start"], "left").withColumn("best", F.least("best", F.struct("temperature", "ts"))) \
            .select("id", "start", (F.col("revision") + F.coalesce("last", F.lit(0))).alias("revision"), "best.ts", "best.temperature", "batch")
        return known.unionByName(later).select(columns)

    def read(self) -> DataFrame:
        """Every result: ``id``, ``window_start``, ``revision`` (0 for readings in time), and the reading's ``ts`` and ``temperature``."""
        return self.results.read().select("id", F.timestamp_seconds("start").alias("window_start"), "revision", "ts", "temperature")


def minima_stream(spark: SparkSession, root: str, path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> WindowMinima:
    """Follow the readings until all that is there has been read, in one batch unless told to take fewer files at once: each batch
    writes the stored results again."""
    minima = WindowMinima(spark, path)
    readings = read_table_stream(spark, root, "sensor_readings", max_files_per_trigger)
    placed = in_arrival_order(readings.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")))
    placed.writeStream.foreachBatch(minima.apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return minima


def revised_window_minima(spark: SparkSession, root: str) -> DataFrame:
    """Follow all readings and return each window's first result and all revisions."""
    path = work_path(spark, "minima")
    return minima_stream(spark, root, path, f"{path}-checkpoint").read()
