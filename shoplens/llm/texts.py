"""What the text operators share: reading tables, Arrow batches of bounded size, word caches."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import ship_package
from shoplens.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below the input folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def use_python(spark: SparkSession) -> None:
    """Let Python workers import this package, and hand them few whole texts at a time."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def whole(column: str | Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


class Vocabulary(dict):
    """Numbers words in order of appearance, so that work on a word is done once for all its
    occurrences.  ``new`` holds the words numbered since it was last emptied."""

    def __init__(self):
        super().__init__()
        self.new: list = []
        self.seen = np.zeros(0, np.int64)

    def __missing__(self, word) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n

    def numbers(self, lists: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The word numbers of all lists in one array, and how many each list has."""
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.empty(int(sizes.sum()), np.int64)
        at = 0
        for own in lists:
            flat[at:at + len(own)] = list(map(self.__getitem__, own))
            at += len(own)
        seen = np.bincount(flat, minlength=len(self))
        seen[:len(self.seen)] += self.seen
        self.seen = seen
        return flat, sizes

    def forget_rare(self, limit: int) -> np.ndarray | None:
        """Above ``limit`` words, keep the more frequent half and number it anew: the old numbers of
        the words kept, or None."""
        if len(self) <= limit:
            return None
        kept = np.sort(np.argsort(-self.seen, kind="stable")[:limit // 2])
        words = list(self)
        words = [words[i] for i in kept]
        self.clear()
        self.update(zip(words, range(len(words))))
        self.seen = self.seen[kept]
        return kept


class Lookup:
    """Array look-up of 64-bit keys: ``rows(keys)`` gives each key's place in the array it was built
    from, or -1."""

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.uint64)
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.places = np.full(1 << self.bits, -1, np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        slots = self._slots(keys)
        while len(left):
            free = self.places[slots] < 0
            self.places[slots[free]] = left[free]
            self.keys[slots[free]] = keys[left[free]]
            placed = self.places[slots] == left
            self.keys[slots[placed]] = keys[left[placed]]
            left, slots = left[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = self.places[slots]
        left = np.flatnonzero((found >= 0) & (self.keys[slots] != keys))
        while len(left):
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)
            found[left] = self.places[slots[left]]
            left = left[(found[left] >= 0) & (self.keys[slots[left]] != keys[left])]
        return found


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of the runs ``starts[i] .. starts[i] + sizes[i] - 1``, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class WordValues:
    """One row of numbers for each distinct word: ``compute`` gets the words not seen before and
    returns their rows.  Rare words are forgotten above ``limit``, which bounds its memory."""

    def __init__(self, compute, limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.words, self.rows, self.used = Vocabulary(), None, 0

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words of the texts, and the number of words of each text."""
        flat, sizes = self.numbers([text.split() for text in texts])
        return self.rows[flat], sizes

    def numbers(self, lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``rows`` of the words of all lists, and the number of words of each list."""
        kept = self.words.forget_rare(self.limit)
        if kept is not None:
            self.rows, self.used = self.rows[kept], len(kept)
        flat, sizes = self.words.numbers(lists)
        if new := self.words.new:
            found = self.compute(new)
            if self.rows is None:
                self.rows = np.empty((0, *found.shape[1:]), found.dtype)
            if len(self.rows) < self.used + len(new):
                larger = np.empty((2 * (self.used + len(new)), *found.shape[1:]), found.dtype)
                larger[:self.used] = self.rows[:self.used]
                self.rows = larger
            self.rows[self.used:self.used + len(new)] = found
            self.used += len(new)
            new.clear()
        if self.rows is None:
            self.rows = self.compute([])
        return flat, sizes


#: For each byte, its eight bits as the bytes of a long.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def majorities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Of consecutive runs of ``sizes[i]`` 64-bit hashes, the number whose bits are set in over half of the run;
    0 for an empty run.  Eight counts of up to 255 are added at once, as the bytes of a long."""
    prints = np.zeros((len(sizes), 8), np.uint8)
    some = np.flatnonzero(sizes)
    if len(some):
        pieces = -(-sizes[some] // 255)
        starts = np.repeat((np.cumsum(sizes) - sizes)[some], pieces) + 255 * ragged(np.zeros_like(pieces), pieces)
        for i, octet in enumerate(np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)):
            counts = np.add.reduceat(_SPREAD[octet], starts).view(np.uint8).reshape(-1, 8)
            if len(some) < len(starts):
                counts = np.add.reduceat(counts, np.cumsum(pieces) - pieces, axis=0, dtype=np.int64)
            prints[some, i] = np.packbits(counts > sizes[some, None] // 2, axis=1, bitorder="little").ravel()
    return prints.view("<i8").ravel()


#: Characters of a document that a sample for fitting takes; of a longer one, a passage somewhere in it.
LONGEST_SAMPLE = 20_000

#: Parts of a label's documents that are ranked apart before their best are ranked together.
PARTS = 64


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int) -> list[tuple]:
    """``(label, text)`` of at most ``most`` documents of each label of ``labels`` (``doc_id``,
    ``label``), chosen and ordered by a hash of the id: a bounded sample that a classifier can be fitted to on one machine."""
    code = F.xxhash64("doc_id")
    chosen = labels.where(F.col("label").isNotNull()).join(documents.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    for keys in (["label", F.pmod(code, F.lit(PARTS))], ["label"]):
        chosen = chosen.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy(code, "doc_id"))).where(F.col("n") <= most)
    start = 1 + F.pmod(code, F.greatest(F.length("text") - LONGEST_SAMPLE, F.lit(0)) + 1).cast("int")
    rows = documents.where("text is not null").select("doc_id", F.substring("text", start, F.lit(LONGEST_SAMPLE)).alias("text")) \
        .join(F.broadcast(chosen.select("doc_id", "label", "n")), "doc_id").collect()
    return [(r.label, r.text) for r in sorted(rows, key=lambda r: (r.n, str(r.label), r.text))]


def grams(words: list[str], orders: range) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashes of the character n-grams of words, each word between two spaces.  For every character
    and every order: the run of at most that many characters that ends there.  Returns the number
    of each character's word, its place in that word, and the hashes of each order."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    codes = np.frombuffer(("".join(f" {w} " for w in words)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    at = ragged(np.zeros_like(sizes), sizes)
    found, total, factor = [], np.zeros(len(codes), np.uint64), 1
    for back in range(max(orders)):
        inside = at >= back
        total = total.copy()
        total[inside] += (codes[np.flatnonzero(inside) - back] + np.uint64(1)) * np.uint64(factor)
        factor = factor * 0x9E3779B97F4A7C15 % 2**64
        if back + 1 in orders:
            found.append(total)
    return word, at, found


def open_folder(uri: str):
    """The file system and path of a shared folder, for tasks that write or read plain files."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)
