"""Phrases whose words stand together more often than apart, by language, from a prefix-free parse of all texts.

Where three words in a row have a hash that is a multiple of ``step``, one chunk ends and the next begins with the same three words.
So equal passages give equal chunks wherever they stand, and each distinct chunk is read once, however often it occurs.  A
phrase belongs to the chunk that holds its first word, but for the three words at the end, which the next chunk begins with.

Phrases of more words are counted only where all pairs of words in them are frequent enough.  The frequent ones are marked in a bit
map of fixed size; a bit that several share lets too many through, never too few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import ragged, read, use_python, whole
from shoplens.session import Scratch

#: Most words of a phrase; chunks share one less.
LONGEST = 4
SHARED = LONGEST - 1

#: A chunk ends at one in so many places, on average.
STEP = 16

#: Bytes of chunks that are counted at once.
PIECE = 1 << 23

#: Bits of the map of frequent phrases: 8 MB, whatever the corpus.
MAP_BITS = 26

#: A-Z in lower case; whatever ends a piece becomes a line break, a tab a space.
_FORMS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def mixed(hashes: np.ndarray, size: int, seed: np.ndarray | int = 0) -> np.ndarray:
    """A hash of every ``size`` hashes in a row."""
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64) + np.asarray(seed, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i:i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def parse(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """The distinct chunks of each batch of texts (``lang``, ``text``), and how often they occur there.  A text ends with as many
    line breaks as chunks share."""
    for batch in batches:
        own = [t.translate(_FORMS).replace(b"\n", b" \n ") + b" \n" * SHARED for t in batch["text"].cast(pa.binary()).to_pylist()]
        parts = pc.split_pattern(pa.array(own, pa.binary()).cast(pa.string()), " ")
        filled = pc.not_equal(parts.flatten(), "")
        tokens, text = parts.flatten().filter(filled).dictionary_encode(), pc.list_parent_indices(parts).filter(filled).to_numpy()
        sizes = np.bincount(text, minlength=len(own))
        ends = np.cumsum(sizes)
        hashes = mixed(word_hashes(tokens.dictionary.cast(pa.binary()).to_pylist())[tokens.indices.to_numpy()], SHARED)
        begins = np.zeros(len(text), bool)
        begins[:len(hashes)] = hashes % np.uint64(step) == 0
        begins[ends - sizes] = True
        start = np.flatnonzero(begins & (ends[text] - np.arange(len(text)) > SHARED))
        if not len(start):
            continue
        last = np.append(text[start[1:]] != text[start[:-1]], True)
        size = np.where(last, ends[text[start]] - start, np.append(start[1:], 0) - start + SHARED)
        words = tokens.dictionary.take(tokens.indices.take(pa.array(ragged(start, size))))
        chunks = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *size]), pa.int32()), words), " ")
        found = pa.table([batch["lang"].take(pa.array(text[start])), chunks], ["lang", "chunk"]).group_by(["lang", "chunk"]).aggregate([([], "count_all")])
        yield from found.rename_columns(["lang", "chunk", "n"]).to_batches()


def joined(batches: Iterator[pa.RecordBatch], piece: int) -> Iterator[pa.RecordBatch]:
    """The batches put together until their chunks have about ``piece`` bytes."""
    own, size = [], 0
    for batch in batches:
        own.append(batch)
        size += batch["chunk"].nbytes
        if size >= piece:
            yield pa.concat_batches(own)
            own, size = [], 0
    if size:
        yield pa.concat_batches(own)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def count_in_chunks(batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...], frequent: np.ndarray | None, piece: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Phrases of each of the ``lengths``, and how often they occur in the corpus by the chunks read.  ``frequent`` is the bit map
    of the phrases that have to be frequent within them: of single words for pairs, else of pairs."""
    for batch in joined(batches, piece):
        parts, kinds, times = pc.split_pattern(batch["chunk"], " "), batch["lang"].dictionary_encode(), batch["n"].to_numpy()
        words, sizes = parts.flatten().dictionary_encode(), pc.list_value_length(parts).to_numpy()
        flat, lang, names = words.indices.to_numpy().astype(np.int64), kinds.indices.to_numpy().astype(np.int64), words.dictionary
        chunk = np.repeat(np.arange(len(sizes)), sizes)
        left = np.cumsum(sizes)[chunk] - np.arange(len(flat))
        usable = flat != pc.index(names, "\n").as_py()
        if frequent is not None:
            inner = min(lengths) - 1
            seeds = word_hashes(kinds.dictionary.cast(pa.binary()).to_pylist())[lang][chunk]
            hashes = mixed(word_hashes(names.cast(pa.binary()).to_pylist())[flat], inner, seeds[:len(flat) - inner + 1])
            found = slots(hashes)
            marked = np.zeros(len(flat), bool)
            marked[:len(found)] = frequent[found >> 3] >> (found & 7).astype(np.uint8) & 1
        for length in lengths:
            good = usable & (left > SHARED)
            for i in range(1, length):
                good[:len(flat) - i] &= usable[i:]
            for i in range(length - inner + 1 if frequent is not None else 0):
                good[:len(flat) - i] &= marked[i:]
            starts = np.flatnonzero(good)
            if not len(starts):
                continue
            code = lang[chunk[starts]]
            for i in range(length):
                code = code * len(names) + flat[starts + i]
                if 0 < i < length - 1:
                    code = np.unique(code, return_inverse=True)[1]
            order = np.argsort(code)
            first = np.flatnonzero(np.diff(code[order], prepend=-1))
            at = starts[order[first]]
            texts = [names.take(pa.array(flat[at + i])) for i in range(length)]
            yield pa.record_batch([
                kinds.dictionary.take(pa.array(lang[chunk[at]])), pa.array(np.full(len(at), length, np.int32)), pc.binary_join_element_wise(*texts, " "),
                pa.array(np.add.reduceat(times[chunk[starts[order]]], first))], ["lang", "words", "phrase", "n"])


def bit_map(phrases: DataFrame) -> np.ndarray:
    """Marks of all ``phrase``s by ``lang``.  They are put together by Spark; at most 2**MAP_BITS / 64 numbers come to the driver."""
    @F.arrow_udf("bigint")
    def slot(langs: pa.Array, texts: pa.Array) -> pa.Array:
        hashes = [mixed(word_hashes(t.split(b" ")), t.count(b" ") + 1, seed)[0] for seed, t in
                  zip(word_hashes(langs.cast(pa.binary()).to_pylist()), texts.cast(pa.binary()).to_pylist())]
        return pa.array(slots(np.array(hashes, np.uint64)))

    place = phrases.select(slot("lang", "phrase").alias("slot"))
    bits = place.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas()
    marks = np.zeros(1 << MAP_BITS - 6, np.int64)
    marks[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return marks.view(np.uint8)


def dictionary(df: DataFrame, step: int = STEP) -> DataFrame:
    """The distinct chunks of all texts: ``lang``, ``chunk`` and ``n``, how often each occurs.  Null languages are ``und``."""
    use_python(df.sparkSession)
    return df.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole("text").alias("text")) \
        .mapInArrow(lambda batches: parse(batches, step), "lang string, chunk string, n bigint").groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def counted(chunks: DataFrame, lengths: tuple[int, ...], frequent: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``words`` (their number), ``phrase`` and ``a``, its occurrences in all texts."""
    marks = None if frequent is None else chunks.sparkSession.sparkContext.broadcast(frequent)
    return chunks.mapInArrow(lambda batches: count_in_chunks(batches, lengths, marks and marks.value), "lang string, words int, phrase string, n bigint") \
        .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("a"))


def wide(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(20,0)")


def collocations(df: DataFrame, least: int = 30, most: int = 2000, covered: int = 80, step: int = STEP) -> DataFrame:
    """The ``most`` best phrases of 2 to 4 words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are read in lower case (A-Z) and cut at punctuation and line breaks.  A phrase counts from ``least`` occurrences ``a``.
    It is cut in two where its score, 2,000,000 a / (l + r) for parts that occur ``l`` and ``r`` times, is lowest, and
    at the first such place.  It goes if a longer phrase that contains it has at least ``covered`` percent of its occurrences.  ``n``
    is the number of words of the language.  Null texts are empty, null languages ``und``; repeated rows count again."""
    scratch = Scratch(df.sparkSession, "phrases")
    chunks = scratch.store(dictionary(df, step))
    words = scratch.store(counted(chunks, (1,)))
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    known = words.where(F.col("a") >= least)
    pairs = scratch.store(counted(chunks, (2,), bit_map(known)).where(F.col("a") >= least))
    longer = scratch.store(counted(chunks, tuple(range(3, LONGEST + 1)), bit_map(pairs)).where(F.col("a") >= least))
    candidates = pairs.unionByName(longer)
    known = known.unionByName(candidates)

    own = F.split("phrase", " ", -1)
    cuts = candidates.withColumn("own", own).select("lang", "phrase", "a", "own", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", F.array_join(F.slice("own", F.lit(1), F.col("k")), " ").alias("left"),
                F.array_join(F.slice("own", F.col("k") + 1, F.size("own") - F.col("k")), " ").alias("right"))
    for side, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(times)), ["lang", side])
    score = F.expr("cast(2000000 * cast(a as decimal(20,0)) as decimal(30,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("c"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice("own", at, size), " "))))
    containing = longer.withColumn("own", own).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(containing, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * wide("longer") < covered * wide("a")))

    # a language's best are among the best of its parts
    best = [F.desc("c.score"), F.desc("a"), F.asc("phrase")]
    part = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = part.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "c.l", "c.r", "n", F.col("c.score").alias("score"))


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read(spark, root, "documents").select("text", "lang"))
