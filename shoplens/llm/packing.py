"""Packing of tokenised documents into training sequences of fixed length.

Only how many pieces there are of each length decides how well they pack, and that table has at most
one row per length, however many documents there are.  The plan is made on it: first sets of pieces
that provably belong to some best packing are fixed (dominance reduction after Martello and Toth),
then best-fit decreasing packs the rest.  Spark numbers the pieces of each length and looks up every
piece's place in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.bpe import load_vocabulary, loaded, vocabulary_file
from shoplens.llm.texts import ragged, read, use_python, whole
from shoplens.session import Scratch

#: Pieces of one length that one task numbers.
GROUP_ROWS = 200_000

Pattern = tuple[tuple[int, int], ...]


def cut_documents(df: DataFrame, path: str, capacity: int = 2048, end: int = 0, text: str = "text") -> DataFrame:
    """One row per piece of each document, with all columns but the text and ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length`` and ``tokens`` (little-endian 32-bit
    ids).  A document is its ids and the id ``end``, so even a null text has one piece; only
    documents longer than ``capacity`` are cut.  Columns named like the new ones are replaced."""
    content = load_vocabulary(df.sparkSession, path)

    @F.arrow_udf("array<struct<start: bigint, length: bigint, tokens: binary>>")
    def pieces(texts: pa.Array) -> pa.Array:
        ids, sizes = loaded(content).encode(texts.to_pylist())
        full = np.full(len(ids) + len(sizes), end, "<u4")
        totals = sizes + 1
        starts = np.cumsum(totals) - totals
        full[ragged(starts, sizes)] = ids
        counts = -(-totals // capacity)
        piece = ragged(np.zeros_like(counts), counts)
        start = piece * capacity
        length = np.minimum(np.repeat(totals, counts) - start, capacity)
        data = pa.py_buffer(full.tobytes())
        ends = pa.py_buffer(np.cumsum([0, *length * 4]).astype(np.int32).tobytes())
        tokens = pa.Array.from_buffers(pa.binary(), len(length), [None, ends, data])
        rows = pa.StructArray.from_arrays([pa.array(start), pa.array(length), tokens], ["start", "length", "tokens"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), rows)

    own = [c for c in df.columns if c not in (text, "piece", "start", "length", "tokens")]
    return df.select(*own, F.posexplode(pieces(whole(text))).alias("piece", "__cut")) \
        .select(*own, "piece", "__cut.start", "__cut.length", "__cut.tokens")


def fix_dominating(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Take out of ``counts`` (pieces by length) the sets that dominate all others holding the same
    largest piece: the piece alone if nothing fits beside it, or with the largest partner that
    fits if no other pieces that fit beside it add up to more than the partner."""
    fixed = []
    again = True
    while again:
        again = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size]:
                counts[size] -= 1
                room = capacity - size
                fitting = np.flatnonzero(counts[:room + 1])
                counts[size] += 1
                if not len(fitting):
                    fixed.append((((size, 1),), times := int(counts[size]) if room < size else 1))
                    counts[size] -= times
                    again = True
                    continue
                partner = int(fitting[-1])
                if partner < room and _fuller(counts, fitting, partner, room):
                    break
                times = int(counts[size]) // 2 if partner == size else int(min(counts[size], counts[partner]))
                fixed.append((((size, 1), (partner, 1)), times))
                counts[size] -= times
                counts[partner] -= times
                again = True
    return fixed


def _fuller(counts: np.ndarray, fitting: np.ndarray, partner: int, room: int) -> bool:
    """Whether two or more pieces may fill more of the room than the partner alone; three or more
    that fit are taken to do so."""
    smallest = np.repeat(fitting[:3], np.minimum(counts[fitting[:3]], 3))[:3]
    if len(smallest) < 2 or smallest[:2].sum() > room:
        return False
    if len(smallest) == 3 and smallest.sum() <= room:
        return True
    mates = fitting[np.searchsorted(fitting, room - fitting, "right") - 1]
    sums = np.where((room - fitting >= fitting[0]) & ((mates != fitting) | (counts[fitting] > 1)), fitting + mates, room)
    return bool((sums > partner).any())


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing: longest pieces first, each into the fullest sequence with room.  Equal
    pieces and equal sequences are handled together."""
    open_: dict[int, list[tuple[Pattern, int]]] = {}
    rooms: list[int] = []

    def put(room: int, pattern: Pattern, times: int) -> None:
        if times:
            if room not in open_:
                open_[room] = []
                insort(rooms, room)
            open_[room].append((pattern, times))

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            i = bisect_left(rooms, size)
            if i == len(rooms):
                each = min(capacity // size, left)
                put(capacity - each * size, ((size, each),), left // each)
                left %= each
                continue
            room = rooms[i]
            pattern, times = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[i]
            each = min(room // size, left)
            used = min(times, left // each)
            put(room, pattern, times - used)
            put(room - each * size, (*pattern, (size, each)), used)
            left -= used * each
    return [row for rows in open_.values() for row in rows]


def plan(lengths: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Sequences as ``(((length, pieces), ...), times)`` that hold the given number of pieces of
    each length."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    return fix_dominating(counts, capacity) + best_fit(counts, capacity)


def places(patterns: list[tuple[Pattern, int]]) -> np.ndarray:
    """Rows ``(length, first, pieces a sequence, sequence, offset)`` by length and ``first``: from
    which number on the pieces of a length lie in which sequences, and where."""
    rows, taken, sequence = [], {}, 0
    for pattern, times in patterns:
        offset = 0
        for size, each in pattern:
            rows.append((size, taken.get(size, 0), each, sequence, offset))
            taken[size] = taken.get(size, 0) + each * times
            offset += size * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, key: list[str], capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``, so that the
    rows of a sequence fill it from 0 without gaps.  ``key`` names columns that tell rows of equal
    length apart; rows that agree in them too are interchangeable.  No rows give no sequences."""
    spark = pieces.sparkSession
    use_python(spark)
    stored = Scratch(spark, "packing").store(pieces)
    groups = stored.count() // GROUP_ROWS + 1
    grouped = stored.withColumn("__group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    sizes = grouped.groupBy("length", "__group").agg(F.count("*").alias("__n"))
    lengths = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("__n")).collect()}  # at most capacity rows
    table = places(plan(lengths, capacity))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__group").orderBy(*key)
    numbered = grouped.withColumn("__at", F.row_number().over(within) - 1).join(sizes, ["length", "__group"])

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        size, n = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        row = np.searchsorted(table[:, 0] << 44 | table[:, 1], size << 44 | n, "right") - 1
        _, first, each, sequence, offset = table[row].T
        return pa.StructArray.from_arrays([pa.array(sequence + (n - first) // each), pa.array(offset + (n - first) % each * size)],
                                          ["sequence_id", "offset"])

    return numbered.withColumn("__place", place(F.col("length").cast("long"), (F.col("__at") + F.col("__before")).cast("long"))) \
        .select(*pieces.columns, "__place.sequence_id", "__place.offset")


def pack_documents(df: DataFrame, path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document (``doc_id``, ``text``) goes, with a CRC-32 of its ids."""
    pieces = cut_documents(df.select("doc_id", "text"), path or vocabulary_file("word_bpe_49k.json"), capacity)
    return pack(pieces.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length",
                              F.crc32("tokens").alias("ids_crc32")), ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(read(spark, root, "documents"))
