"""Passages that repeat one after another: all runs of the words of a text, from its enhanced suffix array.

A run of period q ends where a square of two equal halves of q words can't be moved on by a word.  The two halves begin
suffixes with exactly q words in common, so they lie in different parts of one interval of the LCP array.  Of each interval, all
parts but the largest are searched for such suffixes; the squares found are then moved back as far as they go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import Vocabulary, ragged, use_python, whole

#: Words that are worked on at once, but for a longer text.
PIECE = 300_000


def equal_runs(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... codes, equal where those are equal, until all differ.  The last code
    occurs once."""
    order = np.argsort(codes, kind="stable")
    new = np.diff(codes[order], prepend=-1) != 0
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels, width = [rank], 1
    shared = order[~(new & np.append(new[1:], True))]
    while len(shared):
        keys = rank[shared] << 32 | rank[shared + width]
        order = np.argsort(keys, kind="stable")
        shared, keys = shared[order], keys[order]
        new, first = np.diff(keys, prepend=-1) != 0, np.diff(keys >> 32, prepend=-1) != 0
        groups, own = np.flatnonzero(first)[np.cumsum(first) - 1], np.flatnonzero(new)[np.cumsum(new) - 1]
        rank = rank.copy()
        rank[shared] = (keys >> 32) + own - groups
        levels.append(rank)
        shared, width = shared[~(new & np.append(new[1:], True))], 2 * width
    return levels


def common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many codes from ``a`` and from ``b`` on are equal; with ``back``, how many before them."""
    found = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = -found - (1 << k) if back else found
        x, y = a + step, b + step
        inside = (x >= 0) & (y >= 0)
        found += (inside & (levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)])).astype(np.int64) << k
    return found


def interval_parts(depths: np.ndarray) -> tuple[np.ndarray, ...]:
    """All parts but the largest of every interval of an LCP array (with 0 at both ends) whose depth is over 0: where the part
    begins and ends, and where its interval does, and the depth."""
    values = depths.tolist()
    before, after, first, following = [0] * len(values), [0] * len(values), list(range(len(values))), [0] * len(values)
    open_ = [0]
    for at in range(1, len(values)):
        value = values[at]
        while values[open_[-1]] > value:
            after[open_.pop()] = at
        last = before[at] = open_[-1]
        if value:
            if values[last] == value:
                first[at], following[last] = first[last], at
            open_.append(at)
        else:
            open_ = [at]
    before, after, first, following = map(np.array, (before, after, first, following))
    inner = np.flatnonzero(depths)
    heads = inner[first[inner] == inner]
    ends = np.where(following[inner] > 0, following[inner], after[inner])
    start, end, of = np.concatenate([before[heads], inner]), np.concatenate([heads, ends]), np.concatenate([heads, first[inner]])
    order = np.lexsort((start - end, of))
    small = order[np.diff(of[order], prepend=-1) == 0]
    of = of[small]
    return start[small], end[small], before[of], after[of], depths[of]


def find(words: np.ndarray, sizes: np.ndarray, exponent: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in consecutive texts of ``sizes[i]`` numbered words, sorted by start and period."""
    # after each text comes a code of its own, and no code occurs in two texts
    at = np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)
    codes = np.repeat(np.arange(len(sizes)), sizes + 1) * (words.max(initial=0) + 2)
    codes[at] += words + 1
    levels = equal_runs(codes)
    place = levels[-1]
    suffixes = np.empty(len(place), np.int64)
    suffixes[place] = np.arange(len(place))
    depths = np.zeros(len(place) + 1, np.int64)
    near = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    depths[near] = common(levels, suffixes[near - 1], suffixes[near])
    start, end, left, right, depth = interval_parts(depths)
    part = np.repeat(np.arange(len(start)), end - start)
    own, depth = suffixes[ragged(start, end - start)], depth[part]
    squares, periods = [], []
    for other, square in ((own + depth, own), (own - depth, own - depth)):
        there = place[np.clip(other, 0, len(place) - 1)]
        held = (other >= 0) & (other < len(place)) & (there >= left[part]) & (there < right[part]) & ((there < start[part]) | (there >= end[part]))
        squares.append(square[held])
        periods.append(depth[held])
    square, period = np.concatenate(squares), np.concatenate(periods)
    moved = common(levels, square, square + period, back=True)
    begin, stop = square - moved, square + 2 * period
    kept = stop - begin >= np.maximum(shortest, exponent * period)
    begin, stop, period = begin[kept], stop[kept], period[kept]
    # a run also shows with multiples of its period
    order = np.lexsort((period, stop, begin))
    begin, stop, period = begin[order], stop[order], period[order]
    once = (np.diff(begin, prepend=-1) != 0) | (np.diff(stop, prepend=-1) != 0)
    begin, length, period = begin[once], (stop - begin)[once], period[once]
    order = np.lexsort((period, begin))
    begin = begin - np.searchsorted(np.cumsum(sizes + 1), begin, "right")
    return begin[order], length[order], period[order]


def pieces(texts: list[list[bytes]], most: int) -> Iterator[list[list[bytes]]]:
    """Consecutive texts of about ``most`` words in all."""
    own, n = [], 0
    for text in texts:
        own.append(text)
        n += len(text)
        if n >= most:
            yield own
            own, n = [], 0
    yield own


def with_runs(df: DataFrame, exponent: int = 4, shortest: int = 6, piece: int = PIECE) -> DataFrame:
    """Add ``repeats``: ``n_words``, ``runs`` and ``collapsed`` of every text.

    A run is a stretch of words, ``start`` (from 0) and ``length``, in which words a smallest ``period`` apart are equal and which
    can't be made longer; it has ``shortest`` words and ``exponent`` periods at least.  Runs are sorted by start and period.
    ``collapsed`` has the words outside of runs and the first period of each run, parted by single spaces.  A null text has no
    words.  Words are parted by ASCII white space."""
    use_python(df.sparkSession)
    run = "array<struct<start: bigint, length: bigint, period: bigint>>"

    @F.arrow_udf(f"struct<n_words: bigint, runs: {run}, collapsed: string>")
    def repeats(texts: pa.Array) -> pa.Array:
        found = []
        for own in pieces([t.split() for t in texts.cast(pa.binary()).to_pylist()], piece):
            words, sizes = Vocabulary().numbers(own)
            start, length, period = find(words, sizes, exponent, shortest)
            ends = np.cumsum(sizes)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            gone, text = np.cumsum(change)[:-1] > 0, np.searchsorted(ends, start, "right")
            short = set(text.tolist())
            kept = [[w for w, x in zip(t, gone[e - len(t):e].tolist()) if not x] if i in short else t for i, (t, e) in enumerate(zip(own, ends.tolist()))]
            rows = pa.StructArray.from_arrays([pa.array(start - (ends - sizes)[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(text, np.arange(len(own) + 1)), pa.int32())
            found.append(pa.StructArray.from_arrays([pa.array(sizes), pa.ListArray.from_arrays(offsets, rows), pa.array([b" ".join(t).decode() for t in kept], pa.string())],
                                                    ["n_words", "runs", "collapsed"]))
        return pa.concat_arrays(found)

    return df.withColumn("repeats", repeats(whole("text")))
