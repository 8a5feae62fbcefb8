"""Ordered keyed state for streams.

Spark hands a key's rows to a stateful function unsorted and spread over micro-batches.  The
helper here keeps, per key, a buffer of rows not yet behind the watermark and the state of a small
state machine.  Rows behind the watermark are released in order to the machine; the machine can
also fire on event time alone (a deadline).  The state timeout is set to the next buffered row or
deadline, so a key with no new rows still fires.  Batch and stream share the same machines, so
their results agree whenever rows are at most ``delay`` out of order.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shoplens.session import ship_package


class BurstMachine:
    """Login failure bursts (see ``shoplens.plans.logins.login_failure_bursts``)."""

    def __init__(self, within: int = 2, min_count: int = 2):
        self.within, self.min_count = within, min_count

    def initial(self):
        return [None, None, 0]

    def deadline(self, st):
        return None if st[0] is None else st[0] + self.within + 1

    def on_time(self, key, st, now):
        """Close the burst once event time ``now`` passed ``first + within``."""
        if st[0] is not None and now > st[0] + self.within:
            out = [(key, st[0], st[1], st[2])] if st[2] >= self.min_count else []
            return self.initial(), out
        return st, []

    def feed(self, key, st, row):
        ts, state = row
        st, out = self.on_time(key, st, ts)
        if state == "fail":
            st = [ts, ts, 1] if st[0] is None else [st[0], ts, st[2] + 1]
        elif state == "success" and st[0] is not None:
            st = self.initial()
        return st, out


class PayTimeoutMachine:
    """Order payment within ``within`` seconds of creation (see
    ``shoplens.plans.payments.order_pay_timeout``)."""

    def __init__(self, within: int = 900):
        self.within = within

    def initial(self):
        return [None, False]

    def deadline(self, st):
        return None if st[0] is None or st[1] else st[0] + self.within

    def on_time(self, key, st, now):
        if st[0] is not None and not st[1] and now >= st[0] + self.within:
            return [st[0], True], [(key, "timeout", st[0] + self.within)]
        return st, []

    def feed(self, key, st, row):
        ts, event = row
        st, out = self.on_time(key, st, ts)
        if event == "create" and st[0] is None:
            st = [ts, False]
        elif event == "pay" and st[0] is not None and not st[1] and st[0] <= ts < st[0] + self.within:
            st = [st[0], True]
            out = out + [(key, "paid", ts)]
        return st, out


class BounceMachine:
    """Entry pages after which the device leaves (see ``shoplens.plans.warehouse.bounces``): an
    entry page is pending until the next page of the device arrives or ``within`` ms pass.  Rows
    are ``(ts, page_id, last_page_id, *carried)``; a bounce is ``(key, ts, page_id, *carried)``."""

    def __init__(self, within: int = 10_000):
        self.within = within

    def initial(self):
        return None

    def deadline(self, st):
        return None if st is None else st[0] + self.within

    def on_time(self, key, st, now):
        if st is not None and now >= st[0] + self.within:
            return None, [(key, *st)]
        return st, []

    def feed(self, key, st, row):
        ts, page_id, last_page_id, *carried = row
        entry = last_page_id is None or last_page_id == ""
        st, out = self.on_time(key, st, ts)
        if st is not None:
            if entry:
                out = out + [(key, *st)]
            st = None
        if entry:
            st = [ts, page_id, *carried]
        return st, out


class RiseMachine:
    """Sustained temperature rise (see ``shoplens.plans.sensors.sustained_rise``)."""

    def __init__(self, duration: int = 5):
        self.duration = duration

    def initial(self):
        return [None, None]          # armed time, previous temperature

    def deadline(self, st):
        return None if st[0] is None else st[0] + self.duration

    def on_time(self, key, st, now):
        if st[0] is not None and now >= st[0] + self.duration:
            return [None, st[1]], [(key, st[0], st[0] + self.duration)]
        return st, []

    def feed(self, key, st, row):
        ts, temp = row
        st, out = self.on_time(key, st, ts)
        armed, prev = st
        if prev is None or temp >= prev:
            armed = ts if armed is None else armed
        else:
            armed = None
        return [armed, temp], out


class JumpMachine:
    """Temperature jumps between consecutive readings (see ``shoplens.plans.sensors.value_jumps``)."""

    def __init__(self, threshold: float = 10.0):
        self.threshold = threshold

    def initial(self):
        return None

    def deadline(self, st):
        return None

    def on_time(self, key, st, now):
        return st, []

    def feed(self, key, st, row):
        ts, temp = row
        out = [(key, ts, st, temp)] if st is not None and abs(temp - st) >= self.threshold else []
        return temp, out


class FailRunMachine:
    """``n`` adjacent failures within ``within`` seconds (pairs with ``n=2``, ``within`` inclusive;
    runs with ``n=3``, strict)."""

    def __init__(self, n: int, within: int, inclusive: bool):
        self.n, self.within, self.inclusive = n, within, inclusive

    def initial(self):
        return []

    def deadline(self, st):
        return None

    def on_time(self, key, st, now):
        return st, []

    def feed(self, key, st, row):
        ts, state = row
        last = (st + [[ts, state]])[-self.n:]
        out = []
        if len(last) == self.n and all(s == "fail" for _, s in last):
            span = ts - last[0][0]
            ok = (0 <= span <= self.within) if self.inclusive else (span < self.within)
            if ok:
                out = [(key, last[0][0], ts)]
        return (last[-(self.n - 1):] if self.n > 1 else []), out


class PaymentStatusMachine:
    """One payment outcome per order (see ``shoplens.plans.payments.order_payment_status``) decided
    on event time: ``paid`` / ``paid_late`` when the first payment is seen after a create,
    ``timeout`` when ``within + grace`` seconds pass after the create without a payment, and
    ``no_create`` when ``grace`` seconds pass after a payment without a create.  A payment later
    than the grace leaves the order timed out."""

    def __init__(self, within: int = 900, grace: int = 3600):
        self.within, self.grace = within, grace

    def initial(self):
        return [None, None, False]           # create ts, pay ts, emitted

    def deadline(self, st):
        create, pay, done = st
        if done:
            return None
        if create is not None:
            return create + self.within + self.grace
        if pay is not None:
            return pay + self.grace
        return None

    def _status(self, key, create, pay):
        if create is not None and pay is not None:
            return (key, "paid" if pay < create + self.within else "paid_late", create, pay)
        if create is not None:
            return (key, "timeout", create, None)
        return (key, "no_create", None, pay)

    def on_time(self, key, st, now):
        create, pay, done = st
        dl = self.deadline(st)
        if dl is not None and now >= dl:
            return [create, pay, True], [self._status(key, create, pay)]
        return st, []

    def feed(self, key, st, row):
        ts, event = row
        st, out = self.on_time(key, st, ts)
        create, pay, done = st
        if done:
            return st, out
        if event == "create" and create is None:
            create = ts
        elif event == "pay" and pay is None:
            pay = ts
        if create is not None and pay is not None:
            return [create, pay, True], out + [self._status(key, create, pay)]
        return [create, pay, False], out


def ordered_state_stream(stream: DataFrame, key: str, ts: str, order: Callable, columns: list, machine,
                         out_schema: str, delay: str, unit_ms: int = 1000) -> DataFrame:
    """Run ``machine`` per ``key`` over rows released in ``order`` once the watermark passes them.

    ``ts`` counts units of ``unit_ms`` milliseconds (1000 for epoch seconds, 1 for milliseconds);
    ``order(row)`` gives the sort key of a released row tuple ``(ts, *columns)``; ``delay`` is the
    watermark delay."""
    ship_package(stream.sparkSession)
    names = [s.strip().split(" ")[0] for s in out_schema.split(",")]
    s = stream.withColumn("__t", F.timestamp_millis(F.col(ts) * unit_ms)).withWatermark("__t", delay)

    def run(k, pdfs, state):
        key_value = k[0]
        if state.exists:
            buf_json, mst_json = state.get
            buffer = [tuple(r) for r in json.loads(buf_json)]
            mst = json.loads(mst_json)
        else:
            buffer, mst = [], machine.initial()
        for pdf in pdfs:
            buffer.extend(zip(*(pdf[c].tolist() for c in [ts, *columns])))
        wm_ms = state.getCurrentWatermarkMs()
        now = wm_ms // unit_ms if wm_ms > 0 else None
        out = []
        if now is not None:
            buffer.sort(key=order)
            ready = [r for r in buffer if r[0] <= now]
            buffer = [r for r in buffer if r[0] > now]
            for r in ready:
                mst, o = machine.feed(key_value, mst, r)
                out.extend(o)
            mst, o = machine.on_time(key_value, mst, now)
            out.extend(o)
        nxt = [t for t in ([min(r[0] for r in buffer)] if buffer else []) + [machine.deadline(mst)] if t is not None]
        # the state stays while rows are buffered, a deadline is pending or the machine remembers
        # something (a previous reading); one small state per key
        if nxt or buffer or mst != machine.initial():
            state.update((json.dumps(buffer), json.dumps(mst)))
            if nxt:
                state.setTimeoutTimestamp(max(min(nxt) * unit_ms + 1, (wm_ms if wm_ms > 0 else 0) + 1))
        else:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=names)

    return s.groupBy(key).applyInPandasWithState(
        run, out_schema, "buffer string, machine string", "append", GroupStateTimeout.EventTimeTimeout)


def login_failure_bursts_stream(logins: DataFrame, within: int = 2, min_count: int = 2,
                                delay: str = "5 seconds") -> DataFrame:
    """Streaming login failure bursts: an alert is emitted when event time passes first + within."""
    rank = {"fail": 0, "success": 1}
    d = logins.where(F.col("state").isin("fail", "success"))
    return ordered_state_stream(d, "user_id", "ts", lambda r: (r[0], rank.get(r[1], 2)), ["state"],
                                BurstMachine(within, min_count),
                                "user_id long, first_ts long, last_ts long, fail_count long", delay)


def order_pay_timeout_stream(orders: DataFrame, within: int = 900, delay: str = "5 seconds") -> DataFrame:
    """Streaming payment timeouts: ``paid`` when a payment arrives in time, ``timeout`` when event
    time passes create + within."""
    d = orders.where(F.col("event_type").isin("create", "pay"))
    return ordered_state_stream(d, "order_id", "ts", lambda r: (r[0], 0 if r[1] == "create" else 1), ["event_type"],
                                PayTimeoutMachine(within), "order_id long, result string, result_ts long", delay)


def bounces_stream(pages: DataFrame, within: int = 10_000, delay: str = "11 seconds",
                   carry: tuple = ()) -> DataFrame:
    """Streaming bounces over page rows ``(mid, ts ms, page_id, last_page_id, *carry)``: a bounce
    is emitted when the next page of the device is an entry page or when ``within`` ms of event
    time pass without one; ``carry`` names string columns passed through to the output."""
    schema = "mid string, ts long, page_id string" + "".join(f", {c} string" for c in carry)
    return ordered_state_stream(pages, "mid", "ts", lambda r: (r[0], r[1] or ""),
                                ["page_id", "last_page_id", *carry], BounceMachine(within), schema, delay, unit_ms=1)


def _rank_state(r):
    return (r[0], 0 if r[1] == "fail" else 1 if r[1] == "success" else 2)


def sustained_rise_stream(readings: DataFrame, duration: int = 5, delay: str = "10 seconds") -> DataFrame:
    """Streaming sustained-rise alerts, fired when event time passes armed + duration."""
    d = readings.where(F.col("temperature").isNotNull())
    return ordered_state_stream(d, "id", "ts", lambda r: (r[0], r[1]), ["temperature"], RiseMachine(duration),
                                "id string, armed_ts long, alert_ts long", delay)


def value_jumps_stream(readings: DataFrame, threshold: float = 10.0, delay: str = "10 seconds") -> DataFrame:
    """Streaming temperature jumps between consecutive readings of a sensor."""
    d = readings.where(F.col("temperature").isNotNull())
    return ordered_state_stream(d, "id", "ts", lambda r: (r[0], r[1]), ["temperature"], JumpMachine(threshold),
                                "id string, ts long, prev_temp double, temp double", delay)


def login_failure_pairs_stream(logins: DataFrame, within: int = 2, delay: str = "5 seconds") -> DataFrame:
    """Streaming failure pairs at most ``within`` seconds apart."""
    return ordered_state_stream(logins, "user_id", "ts", _rank_state, ["state"], FailRunMachine(2, within, True),
                                "user_id long, first_ts long, second_ts long", delay)


def login_fail_runs_stream(logins: DataFrame, n: int = 3, within: int = 5, delay: str = "5 seconds") -> DataFrame:
    """Streaming runs of ``n`` adjacent failures spanning less than ``within`` seconds."""
    return ordered_state_stream(logins, "user_id", "ts", _rank_state, ["state"], FailRunMachine(n, within, False),
                                "user_id long, first_ts long, last_ts long", delay)


def order_payment_status_stream(orders: DataFrame, within: int = 900, grace: int = 3600,
                                delay: str = "5 seconds") -> DataFrame:
    """Streaming payment outcomes per order with a ``grace`` period for late events."""
    d = orders.where(F.col("event_type").isin("create", "pay"))
    return ordered_state_stream(d, "order_id", "ts", lambda r: (r[0], 0 if r[1] == "create" else 1), ["event_type"],
                                PaymentStatusMachine(within, grace),
                                "order_id long, status string, create_ts long, pay_ts long", delay)
