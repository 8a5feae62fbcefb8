"""Exact top-k search by inner product over integer vectors, with block-at-a-time pruning.

Vectors are laid out in blocks of neighbouring rows, each with the largest and smallest value of every
component (its terms).  Those bound what any vector of the block can score.  A query visits the blocks
from the highest bound down, scores the vectors of a block through their forward index, and stops
when no bound reaches the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import read, use_python
from shoplens.session import Scratch

#: Vectors in a block, blocks in a stored group, and queries that visit a group together.
BLOCK_ROWS, GROUP_BLOCKS, QUERY_ROWS = 256, 32, 512

#: Whole numbers up to here are exact in floating point.
EXACT = 2.0 ** 53


def scaled(vector: str, factor: int = 256) -> Column:
    """Each component times ``factor``, rounded down; null unless all are finite numbers."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(values, lambda x: F.floor(x * factor)))


def _grouped(rows: DataFrame, most: int) -> DataFrame:
    """Rows of ``id`` and ``vector`` as matrices of at most ``most`` rows; shorter vectors are filled up
    with zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            ids += batch["id"].to_pylist()
            vectors += batch["vector"].to_pylist()
            while len(ids) >= most:
                yield matrix(ids[:most], vectors[:most])
                ids, vectors = ids[most:], vectors[most:]
        if ids:
            yield matrix(ids, vectors)

    def matrix(ids: list[int], vectors: list[list[int]]) -> pa.RecordBatch:
        width = max(map(len, vectors))
        full = np.array([v + [0] * (width - len(v)) for v in vectors], np.int64).reshape(len(ids), width)
        return pa.record_batch([pa.array([np.array(ids, np.int64).tobytes()]), pa.array([full.tobytes()])], ["ids", "vectors"])

    return rows.mapInArrow(pack, "ids binary, vectors binary")


def _matrix(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, np.int64)
    return own, np.frombuffer(vectors, np.int64).reshape(len(own), -1)


def best_of_group(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Of each query, its ``k`` best scores in a group of vectors, ties to smaller ids: places of the
    queries, ids, scores, and how many blocks were scored."""
    width = max(vectors.shape[1], queries.shape[1])
    vectors, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, queries))
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(width, 1)
    kind = np.float64 if largest < EXACT else object if largest >= 2.0 ** 63 else np.int64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    rows, found, scores, visited = [], [], [], 0
    for row, (own, query, blocks) in enumerate(zip(query_ids, queries, order)):
        best_ids, best = np.empty(0, np.int64), np.empty(0, kind)
        for block in blocks:
            if len(best) == k and bounds[row, block] < best[-1]:
                break
            visited += 1
            some = slice(starts[block], starts[block] + BLOCK_ROWS)
            score, candidates = vectors[some] @ query, ids[some]
            use = candidates != own
            if len(best) == k:
                use &= score >= best[-1]
            if use.any():
                best, best_ids = np.concatenate([best, score[use]]), np.concatenate([best_ids, candidates[use]])
                keep = np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[keep], best_ids[keep]
        rows += [row] * len(best)
        found.append(best_ids)
        scores.append(best)
    return rows, np.concatenate(found), np.concatenate(scores).astype(np.int64), visited


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` highest inner products
    with all vectors whose id isn't its own; both tables have ``id`` and ``vector`` (whole numbers).  Ties
    go to smaller ids.  Null vectors take no part; without vectors or queries there are no rows.  Query rows with the same id are one query, with the smallest of their
    vectors; vectors that repeat an id are candidates each.  Scores must fit in a long."""
    spark = vectors.sparkSession
    use_python(spark)
    scratch = Scratch(spark, "search")
    sizes = F.transform("vector", lambda x: F.abs(x))
    known = vectors.where("vector is not null").select("id", "vector", F.array_position(sizes, F.array_max(sizes)).alias("leading"))
    ranges = known.repartitionByRange("leading", "id").sortWithinPartitions("leading", "id")  # alike vectors bound each other better
    groups = scratch.store(_grouped(ranges.select("id", "vector"), BLOCK_ROWS * GROUP_BLOCKS))
    once = queries.where("vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    asked = scratch.store(_grouped(once, QUERY_ROWS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                query_ids, own = _matrix(pair["query_ids"], pair["queries"])
                rows, ids, scores, _ = best_of_group(*_matrix(pair["ids"], pair["vectors"]), query_ids, own, k)
                yield pa.record_batch([pa.array(query_ids[rows]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    # a stated set of queries meets all groups: rows of whole matrices, not pairs of vectors
    pairs = groups.crossJoin(asked.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")  # rows of a few MB
    best = scratch.store(pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    use_python(spark)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, among all."""
    vectors = read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), scaled("embedding").alias("vector"))
    return top_k(vectors, vectors.where("id % 50 = 0"))
