"""Monthly books that stay as they are once a month is closed.

A month closes some days after its end.  A line that becomes known later is
booked in the next month that is still open, so published figures never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import line_value, month_start
from ..session import cut_lineage
from .feeds import SQL_PRELUDE, current_headers, distinct_lines
from .prices import PRICE_LOG_SQL, capture_price_changes, price_in_force

# A month closes at the start of this day of the following month.
CLOSING_DAY = 6


def month_books(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame,
                price_updates: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """booked_month, sold_month, lines, revenue over everything known.

    A line is known once both the line and its order have arrived.  Revenue
    uses the price in force at order time.  Lines of one order, product and
    booking are summed before their price is looked up.
    """
    placed = shop_orders.groupBy("order_id").agg(F.min("ingested_at").alias("placed_at"))
    headers = current_headers(shop_orders, ["ordered_at"]).where("ordered_at IS NOT NULL").join(placed, "order_id")
    sold = month_start(F.col("ordered_at"))
    known = F.greatest("ingested_at", "placed_at") - F.expr(f"INTERVAL {closing_day - 1} DAYS")
    lines = (distinct_lines(order_lines).join(headers, "order_id")
             .groupBy("order_id", "product_id", "ordered_at", sold.alias("sold_month"),
                      F.greatest(sold, month_start(known)).alias("booked_month"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
             .join(products.select("product_id"), "product_id", "left_semi"))
    log = capture_price_changes(products, price_updates).log
    return (price_in_force(cut_lineage(lines), log, products, at="ordered_at")
            .groupBy("booked_month", "sold_month")
            .agg(F.sum("lines").alias("lines"),
                 F.sum(line_value(F.col("price"), F.col("quantity"))).cast("decimal(38,0)").alias("revenue")))


CLOSE_MONTHS_SQL = SQL_PRELUDE + ", log AS (" + PRICE_LOG_SQL + """),
placed AS (SELECT order_id, min(ingested_at) AS placed_at FROM shop_orders GROUP BY order_id),
months AS (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-01-01', INTERVAL 1 MONTH)) AS m),
sold AS (
  SELECT l.*, date_trunc('month', h.ordered_at) AS sold_month, greatest(l.ingested_at, placed_at) AS known_at,
         coalesce((SELECT struct_pack(p := g.selling_price) FROM log g
                   WHERE g.product_id = l.product_id AND g.changed_at <= h.ordered_at
                   ORDER BY g.changed_at DESC, g.seq DESC LIMIT 1), struct_pack(p := p.selling_price)).p AS price
  FROM lines l JOIN hdr h USING (order_id) JOIN placed USING (order_id) JOIN products p USING (product_id)
  WHERE h.ordered_at IS NOT NULL),
booked AS (
  SELECT s.item_id, min(m) AS booked_month FROM sold s JOIN months
    ON m >= sold_month AND m + INTERVAL 1 MONTH + INTERVAL 5 DAY > known_at GROUP BY s.item_id)
SELECT CAST(booked_month AS DATE) AS booked_month, CAST(sold_month AS DATE) AS sold_month, count(*) AS lines,
       CAST(sum(price * quantity) AS DECIMAL(38,0)) AS revenue
FROM sold JOIN booked USING (item_id) GROUP BY ALL
"""
