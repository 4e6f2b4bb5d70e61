"""Orders that arrive in the raw feed well after newer purchases were already seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import hours_between, parse_timestamp
from mercato.operators.ordering import running_max_before
from mercato.plans import sqltext as q
from mercato.sources.bronze import FILE_ORDER


def late_arriving_orders(orders: DataFrame, tolerance_hours: float = 24.0) -> DataFrame:
    """Orders whose purchase time is more than ``tolerance_hours`` before the newest purchase
    among all earlier rows in file order. ``orders`` is the raw table with its file-order
    column; rows with no valid purchase time neither qualify nor move the maximum."""
    df = orders.select("order_id", parse_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"),
                       FILE_ORDER)
    df = running_max_before(df, FILE_ORDER, "order_purchase_timestamp", "max_seen")
    late = hours_between("order_purchase_timestamp", "max_seen")
    return df.where(late > tolerance_hours).select("order_id", "order_purchase_timestamp", "max_seen",
                                                   late.alias("lateness_hours"))


LATE_ARRIVING_ORDERS_SQL = f"""
SELECT order_id, order_purchase_timestamp, max_seen, {q.frac_hours('order_purchase_timestamp', 'max_seen')}
       AS lateness_hours
FROM (SELECT order_id, ts AS order_purchase_timestamp,
             max(ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
      FROM (SELECT order_id, {q.ts('order_purchase_timestamp')} AS ts, row_number() OVER () AS pos FROM orders_info))
WHERE {q.frac_hours('order_purchase_timestamp', 'max_seen')} > 24"""
