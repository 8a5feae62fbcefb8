"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two 64-bit fingerprints that differ in at most d bits differ in at most d // 2 bits of one half.  The
anchors of a half are the words of a covering code: the perfect Golay code of length 23 (radius 3), the
perfect Hamming code of length 7 (radius 1) and the last two bits as they are.  Every fingerprint
has one home anchor, within the covering radius, and is replicated to each anchor that is home to
something within d // 2 bits of it, so linked fingerprints always meet at a home anchor.  There they are
compared, and the links of an anchor are reduced to a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import majorities, ragged, read, use_python, whole
from shoplens.operators.graph import connected_components, vertices_of
from shoplens.session import Scratch

#: Generator polynomials of the Golay code of length 23 and the Hamming code of length 7.
GOLAY, HAMMING = 0b110001110101, 0b1011

#: Fingerprints of one anchor that are compared in one piece of work.
BLOCK_ROWS = 2048


def shingle_hashes(text: str, words: int, seed: int) -> np.ndarray:
    """Unsigned XXH64 of every run of ``words`` words, repeats included: A-Z lower-cased, words parted
    by ASCII white space and joined by single spaces.  A shorter text is one shingle."""
    own = text.encode().lower().split()
    if not own:
        return np.empty(0, np.uint64)
    if len(own) <= words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(own), seed)], np.uint64)
    joined = b" ".join(own)
    ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1) - 1
    starts = [0, *(ends[:-words] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[words - 1:].tolist())], np.uint64)


def fingerprints(df: DataFrame, words: int = 3, seed: int = 42, text: str = "text") -> DataFrame:
    """Add ``fp``, the SimHash fingerprint of each whole text as a signed long; a null text counts
    as empty, and its fingerprint is zero."""
    use_python(df.sparkSession)

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = [shingle_hashes(t, words, seed) for t in texts.to_pylist()]
        return pa.array(majorities(np.concatenate(hashes), np.fromiter(map(len, hashes), np.int64, len(hashes))))

    return df.withColumn("fp", simhash(whole(text)))


def _corrections(length: int, generator: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Of a cyclic code: the remainder of every word of ``length`` bits, and for each remainder the bits
    that lead to the nearest code word."""
    degree = generator.bit_length() - 1
    bits = []
    for i in range(length):
        rest = 1 << i
        while rest.bit_length() > degree:
            rest ^= generator << (rest.bit_length() - degree - 1)
        bits.append(rest)
    remainders = np.zeros(1, np.int32)
    for rest in bits:
        remainders = np.concatenate([remainders, remainders ^ rest])
    errors = np.zeros(1 << degree, np.int64)
    for n in range(1, radius + 1):
        for some in combinations(range(length), n):
            word = sum(1 << i for i in some)
            errors[remainders[word]] = word
    return remainders, errors


_CODES: list = []


def home(halves: np.ndarray) -> np.ndarray:
    """The anchor nearest to each 32-bit half."""
    if not _CODES:
        _CODES.extend((_corrections(23, GOLAY, 3), _corrections(7, HAMMING, 1)))
    (golay, errors), (hamming, error) = _CODES
    return halves ^ errors[golay[halves & 0x7FFFFF]] ^ error[hamming[halves >> 23 & 0x7F]] << 23


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each fingerprint and half, its home anchor and all others it must be replicated to: which
    fingerprint, the anchor (the half's number above its 32 bits), whether it is the home."""
    flips = np.array([sum(1 << i for i in some) for n in range(distance // 2 + 1) for some in combinations(range(32), n)])
    rows, found, homes = [], [], []
    for half in (0, 1):
        own = (prints.view(np.uint64) >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        near = home(own[:, None] ^ flips)
        first = near[:, 0]
        near = np.sort(near, axis=1)
        once = np.ones(near.shape, bool)
        once[:, 1:] = near[:, 1:] != near[:, :-1]
        row, _ = np.nonzero(once)
        rows.append(row)
        found.append(near[once] | half << 32)
        homes.append(near[once] == first[row])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(homes)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a[i] - b[i]`` connect it with."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    return label


def compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints within ``distance`` bits, from rows sorted by ``place``: those at home
    there against all that are there."""
    kept = None
    for batch in _ended(batches):
        if batch is not None:
            rows = [batch[c].to_numpy(zero_copy_only=False) for c in ("place", "fp", "home")]
            kept = rows if kept is None else [np.concatenate(x) for x in zip(kept, rows)]
            whole_places = np.searchsorted(kept[0], kept[0][-1])
        elif kept is None:
            return
        else:
            whole_places = len(kept[0])
        if whole_places:
            yield _links(*(x[:whole_places] for x in kept), distance)
            kept = [x[whole_places:] for x in kept]


def _ended(batches: Iterator) -> Iterator:
    yield from (b for b in batches if b.num_rows)
    yield None


def _links(place: np.ndarray, prints: np.ndarray, at_home: np.ndarray, distance: int) -> pa.RecordBatch:
    distinct, node = np.unique(prints, return_inverse=True)
    hosts = np.flatnonzero(at_home)
    start = np.searchsorted(place, place[hosts])
    size = np.searchsorted(place, place[hosts], "right") - start
    label = np.arange(len(distinct))
    for some in np.split(np.arange(len(hosts)), np.flatnonzero(np.diff(np.cumsum(size) // 4_000_000)) + 1):
        x, y = np.repeat(node[hosts[some]], size[some]), node[ragged(start[some], size[some])]
        near = np.bitwise_count((distinct[x] ^ distinct[y]).view(np.uint64)) <= distance
        x, y = x[near], y[near]
        label = label[smallest_linked(len(distinct), label[x], label[y])] if len(x) else label
        label = smallest_linked(len(distinct), np.arange(len(distinct)), label)
    linked = np.flatnonzero(label != np.arange(len(distinct)))
    return pa.record_batch([pa.array(distinct[linked]), pa.array(distinct[label[linked]])], ["src", "dst"])


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(src, dst)`` between the distinct values of ``fp`` that connect all those within
    ``distance`` bits of each other, directly or through others."""
    use_python(prints.sparkSession)

    @F.arrow_udf("array<struct<anchor: bigint, home: boolean>>")
    def reached(values: pa.Array) -> pa.Array:
        own = values.to_numpy(zero_copy_only=False)
        row, anchor, at_home = anchors(own, distance)
        order = np.argsort(row, kind="stable")
        ends = np.searchsorted(row[order], np.arange(len(own) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(anchor[order]), pa.array(at_home[order])], ["anchor", "home"]))

    return links_within(prints.select("fp", F.explode(reached("fp")).alias("a")).select("fp", "a.*"), distance)


def links_within(rows: DataFrame, distance: int) -> DataFrame:
    """Links ``(src, dst)`` that connect the fingerprints ``fp`` within ``distance`` bits of each other that meet
    at an ``anchor``, where one of them must be at ``home``.  The fingerprints of a crowded anchor are cut
    into blocks, and every two blocks are compared on their own.  The list of crowded anchors is stored first, so
    that the join with it, mostly short, needs no shuffle of all rows."""
    use_python(rows.sparkSession)
    crowded = Scratch(rows.sparkSession, "crowded").store(
        rows.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1"))
    rows = rows.join(crowded, "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("own", F.pmod(F.xxhash64("fp"), "blocks").cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    hosts = F.transform(others, lambda k: F.struct(F.col("own").alias("i"), k.alias("j"), F.lit(True).alias("home")))
    guests = F.transform(F.filter(others, lambda k: ~F.col("home") | (k != F.col("own"))),
                         lambda k: F.struct(k.alias("i"), F.col("own").alias("j"), F.lit(False).alias("home")))
    placed = rows.select("anchor", "fp", F.explode(F.when(F.col("home"), F.concat(guests, hosts)).otherwise(guests)).alias("p")) \
        .select(F.xxhash64("anchor", "p.i", "p.j").alias("place"), "fp", "p.home")
    # a place holds two blocks at most; most hold one row, which has nothing to be compared with
    return placed.withColumn("n", F.count("*").over(Window.partitionBy("place"))).where("n > 1").select("place", "fp", "home") \
        .mapInArrow(lambda batches: compare(batches, distance), "src bigint, dst bigint").distinct()


def near_duplicates(df: DataFrame, words: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest doc_id that
    links of at most ``distance`` differing bits lead to.  Each row has one; a text without words has
    fingerprint zero and links like any other."""
    scratch = Scratch(df.sparkSession, "simhash")
    rows = scratch.store(fingerprints(df.select("doc_id", "text"), words, seed).select("doc_id", "fp"))
    prints = scratch.store(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    found = scratch.store(links(prints, distance))
    joined = connected_components(vertices_of(found), found).withColumnRenamed("id", "fp").join(prints, "fp")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = prints.join(joined.join(smallest, "component").select("fp", "component_id"), "fp", "left") \
        .select("fp", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(classes, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read(spark, root, "documents"))
