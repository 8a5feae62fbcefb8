"""Lengths of documents in flat token files, which hold nothing but ids one after another.

A document ends at an end-of-document id, and where those are is known to no index.  The files are cut
into blocks that are searched independently; a prefix scan over the blocks of a file then tells each
block how many documents ended before it and where the last of them did, which stitches documents that
cross blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import open_folder, use_python
from shoplens.session import Scratch


def document_lengths(files: DataFrame, end: int, kind: str = "uint16", block_bytes: int = 1 << 25) -> DataFrame:
    """``path``, ``document`` (its number in the file, from 0), ``start`` and ``n_tokens`` (without the end id)
    of every document in the files named by ``path``, of ``bytes`` each.  Ids are little-endian numbers of
    the numpy type ``kind``.  What follows the last end id is a document too, unless empty; between two
    neighbouring end ids lies an empty one.  Bytes that don't make up a whole id end the job."""
    spark = files.sparkSession
    use_python(spark)
    width = np.dtype(kind).itemsize
    step = block_bytes // width

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["bytes"] % width:
                raise ValueError(f"{row['path']} doesn't consist of whole ids")
            system, name = open_folder(row["path"])
            first, total = row["block"] * step, row["bytes"] // width
            with system.open_input_file(name) as file:
                ids = np.frombuffer(file.read_at(min(step, total - first) * width, first * width), np.dtype(kind).newbyteorder("<"))
            stops = np.flatnonzero(ids == end) + first
            if first + len(ids) == total and ids[-1] != end:
                stops = np.append(stops, total)
            for some in np.array_split(np.arange(len(stops)), len(stops) // 100_000 + 1):
                yield pa.record_batch([pa.array([row["path"]] * len(some), pa.string()), pa.array(np.full(len(some), row["block"])),
                                       pa.array(some), pa.array(stops[some])], ["path", "block", "nth", "stop"])

    blocks = files.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("bytes") - 1) / (step * width)))).alias("block"))
    stops = Scratch(spark, "token-stops").store(
        blocks.repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path", "block")
        .mapInArrow(search, "path string, block bigint, nth bigint, stop bigint"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = stops.groupBy("path", "block").agg(F.count("*").alias("n"), F.max("stop").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ended"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last"))
    within = Window.partitionBy("path", "block").orderBy("nth")
    start = F.coalesce(F.lag("stop").over(within), F.col("last")) + 1
    return stops.join(carried, ["path", "block"]).withColumn("start", start).select(
        "path", (F.col("ended") + F.col("nth")).alias("document"), "start", (F.col("stop") - F.col("start")).alias("n_tokens"))
