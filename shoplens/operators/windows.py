"""Event-time windows over epoch-second columns.

Sliding windows are computed from *panes*: rows are first aggregated per (key, pane) where the
pane is the greatest common divisor of size and slide, and only the pre-aggregated panes are
expanded into the windows that contain them.  A one-hour window sliding every five seconds thus
expands one row per pane and key instead of 720 copies of every input row.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.columns import floor_to


def pane_size(size: int, slide: int) -> int:
    """Pane length: the greatest common divisor of window size and slide."""
    return gcd(int(size), int(slide))


def pane_start(ts_seconds: Column, size: int, slide: int) -> Column:
    """Start (epoch seconds) of the pane holding ``ts_seconds``."""
    return floor_to(ts_seconds, pane_size(size, slide))


def window_starts_for_pane(pane: Column, size: int, slide: int) -> Column:
    """Array of the starts of all windows ``[s, s + size)``, ``s`` a multiple of ``slide``, that
    contain the whole pane starting at ``pane``."""
    p = pane_size(size, slide)
    lo = pane + F.lit(p - size)
    # smallest multiple of slide >= lo
    first = lo + F.pmod(-lo, F.lit(slide))
    last = floor_to(pane, slide)
    return F.sequence(first, last, F.lit(slide))


def tumbling_start(ts_seconds: Column, size: int) -> Column:
    """Start of the tumbling window of ``size`` seconds holding ``ts_seconds``."""
    return floor_to(ts_seconds, size)


def cluster_panes(panes, keys):
    """Cluster pre-aggregated pane rows by ``keys`` into the session's shuffle-partition count.

    The explicit count keeps adaptive execution from merging these (small) partitions: each pane
    row is about to expand into every window containing it, so the expansion must stay spread
    over many tasks."""
    n = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return panes.repartition(n, *keys)
