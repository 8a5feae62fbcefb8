"""Order payment monitoring over ``order_events (order_id, event_type, tx_id, ts)`` and provider
``receipt_events (tx_id, channel, ts)``: timeouts, payment status, reconciliation and the
set-style comparisons of transaction ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.joins import interval_join, window_join
from shoplens.sources.tables import read_table


def order_events(spark, root) -> DataFrame:
    """The raw order life-cycle events."""
    return read_table(spark, root, "order_events")


def payments(spark, root) -> DataFrame:
    """``pay`` events that carry a transaction id."""
    return order_events(spark, root).where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))


def receipts(spark, root) -> DataFrame:
    """The raw payment-provider receipts."""
    return read_table(spark, root, "receipt_events")


def order_pay_timeout(spark: SparkSession, root: str, within: int = 900) -> DataFrame:
    """Per created order: ``paid`` with the earliest payment in ``[create, create + within)``,
    else ``timeout`` at ``create + within``."""
    ev = order_events(spark, root)
    created = ev.where(F.col("event_type") == "create").groupBy("order_id").agg(F.min("ts").alias("c"))
    pays = ev.where(F.col("event_type") == "pay").select("order_id", F.col("ts").alias("p")).distinct()
    paid = (created.join(pays, "order_id")
            .where((F.col("p") >= F.col("c")) & (F.col("p") < F.col("c") + within))
            .groupBy("order_id").agg(F.min("p").alias("p")))
    out = created.join(paid, "order_id", "left")
    return out.select("order_id", F.when(F.col("p").isNotNull(), "paid").otherwise("timeout").alias("result"),
                      F.coalesce(F.col("p"), F.col("c") + within).alias("result_ts"))


def order_payment_status(spark: SparkSession, root: str, within: int = 900) -> DataFrame:
    """One outcome per order from its earliest create and earliest pay: ``paid``, ``paid_late``,
    ``timeout`` or ``no_create``."""
    ev = order_events(spark, root)
    agg = ev.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("pay_ts"))
    c, p = F.col("create_ts"), F.col("pay_ts")
    status = (F.when(c.isNotNull() & p.isNotNull() & (p < c + within), "paid")
              .when(c.isNotNull() & p.isNotNull(), "paid_late")
              .when(c.isNotNull(), "timeout").when(p.isNotNull(), "no_create"))
    return agg.where(c.isNotNull() | p.isNotNull()).select("order_id", status.alias("status"), "create_ts", "pay_ts")


def _pay_cols(df):
    return df.select("order_id", "tx_id", F.col("ts").alias("pay_ts"))


def _receipt_cols(df):
    return df.select("tx_id", "channel", F.col("ts").alias("receipt_ts"))


def payment_receipt_join(spark: SparkSession, root: str, before: int = 3, after: int = 5) -> DataFrame:
    """Every payment and receipt pair with equal transaction id and the receipt from ``before``
    seconds before to ``after`` seconds after the payment (inclusive); repeats multiply."""
    j = interval_join(_pay_cols(payments(spark, root)), _receipt_cols(receipts(spark, root)), ["tx_id"],
                      "pay_ts", "receipt_ts", -before, after)
    return j.select("order_id", "tx_id", "pay_ts", "channel", "receipt_ts")


def reconcile_payments(spark: SparkSession, root: str, before: int = 3, after: int = 5) -> DataFrame:
    """Distinct payments against distinct receipts: ``matched`` pairs, ``unmatched_pay`` and
    ``unmatched_receipt`` rows (columns of the absent side NULL), all from one join."""
    pays = _pay_cols(payments(spark, root)).distinct()
    recs = _receipt_cols(receipts(spark, root)).distinct()
    near = (pays.tx_id == recs.tx_id) & (recs.receipt_ts - pays.pay_ts).between(-before, after)
    route = F.when(recs.receipt_ts.isNull(), "unmatched_pay").when(pays.pay_ts.isNull(), "unmatched_receipt").otherwise("matched")
    return pays.join(recs, near, "full").select(route.alias("route"), F.coalesce(pays.tx_id, recs.tx_id).alias("tx_id"),
                                                "order_id", "pay_ts", "channel", "receipt_ts")


def write_reconciliation(spark: SparkSession, root: str, out: str) -> None:
    """Write matches and both kinds of unmatched rows as separate folders by route."""
    reconcile_payments(spark, root).write.mode("overwrite").partitionBy("route").parquet(out)


def pay_receipt_window_join(spark: SparkSession, root: str, size: int = 5) -> DataFrame:
    """Payment and receipt pairs with equal transaction id in the same tumbling window."""
    j = window_join(_pay_cols(payments(spark, root)), _receipt_cols(receipts(spark, root)), ["tx_id"],
                    "pay_ts", "receipt_ts", size)
    return j.select("window_start", "tx_id", "order_id", "pay_ts", "channel", "receipt_ts")


def payments_without_receipt(spark: SparkSession, root: str, multiset: bool = False) -> DataFrame:
    """Payment transaction ids absent from the receipts (payment repeats kept), or with
    ``multiset`` one copy removed per receipt."""
    a = payments(spark, root).select("tx_id")
    b = receipts(spark, root).select("tx_id")
    return a.exceptAll(b) if multiset else a.join(b.distinct(), "tx_id", "left_anti")


def payments_with_receipt(spark: SparkSession, root: str, multiset: bool = False) -> DataFrame:
    """Transaction ids among both payments and receipts: distinct, or with ``multiset`` the
    smaller multiplicity."""
    a = payments(spark, root).select("tx_id")
    b = receipts(spark, root).select("tx_id")
    return a.intersectAll(b) if multiset else a.intersect(b)


def merged_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Login and order events in one schema ``(source, entity_id, event, ts)``."""
    logins = read_table(spark, root, "login_events").select(
        F.lit("login").alias("source"), F.col("user_id").alias("entity_id"), F.col("state").alias("event"), "ts")
    orders = order_events(spark, root).select(
        F.lit("order").alias("source"), F.col("order_id").alias("entity_id"), F.col("event_type").alias("event"), "ts")
    return logins.unionByName(orders)


# --- expected-result SQL (DuckDB) for the tests --------------------------------------------------------------

ORDER_PAY_TIMEOUT_SQL = """
with c as (select order_id, min(ts) as c from order_events where event_type = 'create' group by all),
p as (select c.order_id, min(e.ts) as p from c join order_events e
        on e.order_id = c.order_id and e.event_type = 'pay' and e.ts >= c.c and e.ts < c.c + 900 group by all)
select c.order_id, case when p.p is not null then 'paid' else 'timeout' end as result,
       coalesce(p.p, c.c + 900) as result_ts
from c left join p using (order_id)
"""

ORDER_PAYMENT_STATUS_SQL = """
with a as (select order_id, min(ts) filter (where event_type = 'create') as create_ts,
                  min(ts) filter (where event_type = 'pay') as pay_ts from order_events group by all)
select order_id, case when create_ts is not null and pay_ts is not null and pay_ts < create_ts + 900 then 'paid'
                      when create_ts is not null and pay_ts is not null then 'paid_late'
                      when create_ts is not null then 'timeout' else 'no_create' end as status, create_ts, pay_ts
from a where create_ts is not null or pay_ts is not null
"""

_PAYS = "(select order_id, tx_id, ts from order_events where event_type = 'pay' and tx_id <> '')"

PAYMENT_RECEIPT_JOIN_SQL = f"""
select p.order_id, p.tx_id, p.ts as pay_ts, r.channel, r.ts as receipt_ts
from {_PAYS} p join receipt_events r on p.tx_id = r.tx_id and r.ts between p.ts - 3 and p.ts + 5
"""

RECONCILE_PAYMENTS_SQL = f"""
with p as (select distinct * from {_PAYS}), r as (select distinct * from receipt_events),
m as (select p.tx_id, p.order_id, p.ts as pay_ts, r.channel, r.ts as receipt_ts
      from p join r on p.tx_id = r.tx_id and r.ts between p.ts - 3 and p.ts + 5)
select 'matched' as route, * from m
union all
select 'unmatched_pay', p.tx_id, p.order_id, p.ts, null, null from p
where not exists (select 1 from m where m.tx_id = p.tx_id and m.order_id = p.order_id and m.pay_ts = p.ts)
union all
select 'unmatched_receipt', r.tx_id, null, null, r.channel, r.ts from r
where not exists (select 1 from m where m.tx_id = r.tx_id and m.channel = r.channel and m.receipt_ts = r.ts)
"""

PAY_RECEIPT_WINDOW_JOIN_SQL = f"""
select make_timestamp((p.ts // 5) * 5 * 1000000) as window_start, p.tx_id, p.order_id, p.ts as pay_ts,
       r.channel, r.ts as receipt_ts
from {_PAYS} p join receipt_events r on p.tx_id = r.tx_id and p.ts // 5 = r.ts // 5
"""

PAYMENTS_WITHOUT_RECEIPT_SQL = f"""
select tx_id from {_PAYS} p where not exists (select 1 from receipt_events r where r.tx_id = p.tx_id)
"""

PAYMENTS_WITH_RECEIPT_SQL = f"select distinct tx_id from {_PAYS} p where tx_id in (select tx_id from receipt_events)"

MERGED_EVENT_STREAM_SQL = """
select 'login' as source, user_id as entity_id, state as event, ts from login_events
union all select 'order', order_id, event_type, ts from order_events
"""
