"""Quality rules for documents, kept as a ledger.

Every rule looks once at the measurements of a text, and sets one bit of the ledger's ``failed`` where a text fails it.  A policy is a
set of bits: applying another version of it, or finding out what one of its rules costs, reads the ledger and never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.texts import WordValues, read, use_python, whole
from shoplens.session import Scratch

#: Characters that are rare in prose and common in markup and code.
SYMBOLS = frozenset("#*$%&|<>")

#: Measurements of the words of a text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_capital_words", "n_letter_words", "n_repeat_words")

#: Name and condition of failing, over the measurements.  The place in this list is the rule's bit in stored ledgers, so new
#: rules go to the end and none is ever removed or changed.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("capitals", "2 * n_capital_words > n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("no_letters", "2 * n_letter_words < n_words"),
]


@dataclass(frozen=True)
class Policy:
    """A version of a set of rules: a document that fails any of them goes."""

    version: int
    rules: tuple[str, ...]

    @property
    def bits(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


#: Length and repetition only; and with it all that marks text as junk.
BASE = Policy(1, ("few_words", "repeated_words"))
PROSE = Policy(2, (*BASE.rules, "symbols", "repeated_lines", "capitals", "word_length", "no_letters"))


def word_traits(words: list[bytes]) -> np.ndarray:
    """Of each word: its code points, those that are symbols, whether it is in capitals, and whether it has a letter."""
    own = [w.decode("utf-8", "replace") for w in words]
    return np.array([(len(w), sum(c in SYMBOLS for c in w), w.isupper() and len(w) > 1, w.upper() != w.lower() or any(map(str.isalpha, w)))
                     for w in own], np.int64).reshape(-1, 4)


def repeated_words(words: np.ndarray, sizes: np.ndarray, window: int = 3) -> np.ndarray:
    """Of consecutive texts of ``sizes[i]`` numbered words: whether each word lies in a run of ``window`` words that occurs
    twice or more in its text."""
    text, inside = np.repeat(np.arange(len(sizes)), sizes), np.zeros(len(words), bool)
    starts = np.flatnonzero(text[:max(0, len(text) - window + 1)] == text[window - 1:])
    if len(starts):
        code = text[starts]
        for i in range(window):
            _, code, times = np.unique(code * (words.max() + 1) + words[starts + i], return_inverse=True, return_counts=True)
        for i in range(window):
            inside[starts[times[code] > 1] + i] = True
    return inside


def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``sizes[i]`` rows."""
    sums = np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def measure(df: DataFrame) -> DataFrame:
    """Add ``measured``, a structure of the COUNTS, ``n_lines`` (lines with a word) and ``n_dup_lines`` (those equal to an
    earlier line).  Words are parted by ASCII white space; a null text has none."""
    use_python(df.sparkSession)
    known: list[WordValues] = []

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>")
    def counts(texts: pa.Array) -> pa.Array:
        if not known:
            known.append(WordValues(word_traits))
        places, sizes = known[0].numbers([t.split() for t in texts.cast(pa.binary()).to_pylist()])
        traits = np.column_stack([known[0].rows[places], repeated_words(places, sizes)])
        return pa.StructArray.from_arrays([pa.array(column) for column in (sizes, *totals(traits, sizes).T)], list(COUNTS))

    lines = F.filter(F.split(whole("text"), "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return df.withColumn("__counts", counts(whole("text"))).withColumn("__lines", lines).withColumn("measured", F.struct(
        "__counts.*", F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"))).drop("__counts", "__lines")


def ledger(df: DataFrame) -> DataFrame:
    """``doc_id``, ``measured`` and ``failed`` of every document: the bits of all RULES that it fails.  Rows that repeat a doc_id
    have a row each."""
    rows = measure(df.select("doc_id", "text")).select("doc_id", "measured", "measured.*")
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, condition) in enumerate(RULES)]
    return rows.select("doc_id", "measured", reduce(Column.bitwiseOR, bits).alias("failed"))


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a document of the ledger stays under the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy.bits)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of the policy does, from a ledger: ``rule``, ``failing`` documents, those failing it ``alone``, which would
    stay without it, and the documents ``kept`` by the whole policy.  Equal sets of bits are counted first."""
    sets = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy.bits)).alias("bits")).agg(F.count("*").alias("n"))
    own = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(Policy(0, (name,)).bits).cast("long").alias("bit")) for name in policy.rules)))
    return sets.select("bits", "n", own.alias("r")).groupBy("r.rule").agg(*(
        F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias(name) for name, condition in (
            ("failing", F.col("bits").bitwiseAND(F.col("r.bit")) != 0), ("alone", F.col("bits") == F.col("r.bit")), ("kept", F.col("bits") == 0))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of all documents, the rules they fail, and whether they stay."""
    entries = Scratch(spark, "quality").store(ledger(read(spark, root, "documents")))
    return entries.select("doc_id", "measured.*", "failed", (~passes(BASE)).alias("base_failed"), passes(PROSE).alias("kept"))
