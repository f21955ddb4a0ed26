"""How long orders take to be paid, open orders included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_paid, ts_lit
from .timelines import micros

AS_OF = "2025-01-01 00:00:00"


def time_to_payment(shop_orders: DataFrame, as_of=AS_OF) -> DataFrame:
    """days, waiting, paid, still_unpaid: the survival curve of unpaid orders.

    An open order is known to have waited until ``as_of`` and no longer; it
    counts among the waiting up to then, so recent orders don't make payment
    look faster than it is.  ``still_unpaid`` is the share of orders expected
    to be unpaid after that many days.  Orders are reduced to counts per day
    first; the windows see one row per day.
    """
    end = ts_lit(as_of)
    orders = (shop_orders.where(F.col("updated_at") < end).groupBy("order_id")
              .agg(F.max_by(F.struct("ordered_at"), "updated_at")["ordered_at"].alias("ordered_at"),
                   F.min(F.when(is_paid(F.col("status_id")), F.col("updated_at"))).alias("paid_at"))
              .where(F.col("ordered_at") < end))
    waited = micros(F.coalesce("paid_at", end)) - micros("ordered_at")
    days = F.greatest(F.floor(waited / F.lit(86_400_000_000)), F.lit(0)).cast("bigint")
    per_day = orders.groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("orders"),
                                                     F.count("paid_at").alias("paid"))
    at_least = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    up_to = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    rates = per_day.withColumn("waiting", F.sum("orders").over(at_least)).where("paid > 0")
    staying = F.collect_list(1 - F.col("paid") / F.col("waiting")).over(up_to)
    return rates.select("days", "waiting", "paid",
                        F.aggregate(staying, F.lit(1.0), lambda share, rate: share * rate).alias("still_unpaid"))


TIME_TO_PAYMENT_SQL = """
WITH rows AS (SELECT * FROM shop_orders WHERE updated_at < TIMESTAMP '2025-01-01'),
orders AS (
  SELECT order_id, arg_max(struct_pack(o := ordered_at), updated_at).o AS ordered_at,
         min(updated_at) FILTER (WHERE status_id IN (1, 3, 4, 5)) AS paid_at
  FROM rows GROUP BY order_id),
waits AS (
  SELECT greatest(0, CAST(floor((epoch_us(coalesce(paid_at, TIMESTAMP '2025-01-01')) - epoch_us(ordered_at))
                                / 86400e6) AS BIGINT)) AS days, paid_at IS NOT NULL AS is_paid
  FROM orders WHERE ordered_at < TIMESTAMP '2025-01-01'),
rates AS (
  SELECT w.days, (SELECT count(*) FROM waits o WHERE o.days >= w.days) AS waiting, count(*) AS paid
  FROM waits w WHERE is_paid GROUP BY w.days)
SELECT days, waiting, paid, product(1 - paid / waiting) OVER (ORDER BY days) AS still_unpaid FROM rates
"""
