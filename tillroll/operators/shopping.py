"""What shoppers do over time: buyers in any period, purchases in sequence, baskets left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ts_lit
from ..session import broadcast_small, cut_lineage
from .feeds import SQL_PRELUDE, current_headers, distinct_lines

# 2**14 registers keep the standard error of a count below one per cent.
SKETCH_SIZE = 14


def daily_buyers(shop_orders: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """day, buyers: a mergeable sketch of the shoppers who ordered on each day."""
    return (current_headers(shop_orders, ["shopper_id", "ordered_at"])
            .where("shopper_id IS NOT NULL AND ordered_at IS NOT NULL")
            .groupBy(F.to_date("ordered_at").alias("day"))
            .agg(F.hll_sketch_agg("shopper_id", size).alias("buyers")))


def buyers_in_period(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` with ``buyers``, about how many different shoppers ordered in each.

    ``periods`` has ``from_day`` and ``to_day``, both included.  Only the
    sketches of :func:`daily_buyers` are read, never the orders.
    """
    days = periods.withColumn("day", F.explode(F.expr(
        "if(from_day <= to_day, sequence(from_day, to_day), array())")))
    merged = (days.join(daily, "day").groupBy("from_day", "to_day")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers")))
    return (periods.join(merged, ["from_day", "to_day"], "left")
            .select(*periods.columns, F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers")))


def month_pairs(spark, first: str = "2023-01-01", last: str = "2024-12-01") -> DataFrame:
    """from_month, to_month, from_day, to_day for all periods of whole months."""
    months = f"explode(sequence(DATE'{first}', DATE'{last}', INTERVAL 1 MONTH))"
    return (spark.range(1).selectExpr(f"{months} AS from_month")
            .selectExpr("from_month", f"explode(sequence(from_month, DATE'{last}', INTERVAL 1 MONTH)) AS to_month")
            .selectExpr("*", "from_month AS from_day", "last_day(to_month) AS to_day"))


def next_purchases(order_lines: DataFrame, shop_orders: DataFrame, one_in: int = 200) -> DataFrame:
    """items, shoppers, next_share: products that many shoppers order one after another.

    A shopper follows (a, b) if their first order with a is earlier than their
    last one with b, so one row per shopper and product decides all pairs.  For
    (a, b, c), the first b after the first a must come before the last c.
    Every part of a frequent pattern is frequent itself: rare products and
    pairs leave before anything longer is looked at.  At most ``one_in`` times
    the products of an average shopper can be frequent, which bounds the pairs
    of the busiest one.
    """
    headers = (current_headers(shop_orders, ["shopper_id", "ordered_at"])
               .where("shopper_id IS NOT NULL AND ordered_at IS NOT NULL"))
    bought = cut_lineage(order_lines.select("order_id", "product_id").distinct().join(headers, "order_id")
                         .select("shopper_id", "product_id", F.col("ordered_at").alias("at")).distinct())
    everyone = bought.select("shopper_id").distinct().count()

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.where(F.col("shoppers") * one_in >= everyone)

    def in_sequence(rows: DataFrame, *columns: str) -> DataFrame:
        return frequent(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("shoppers")))

    spans = bought.groupBy("shopper_id", "product_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    single = in_sequence(spans, "product_id")
    common = broadcast_small(single.select("product_id"))
    spans, bought = cut_lineage(spans.join(common, "product_id")), bought.join(common, "product_id")
    a = spans.select("shopper_id", F.col("product_id").alias("a"), "first")
    b = bought.select("shopper_id", F.col("product_id").alias("b"), "at")
    c = spans.select("shopper_id", F.col("product_id").alias("c"), "last")
    pairs = cut_lineage(in_sequence(a.join(c.withColumnRenamed("c", "b"), "shopper_id").where("first < last"),
                                    "a", "b"))
    known = broadcast_small(pairs.select("a", "b"))
    reached = (a.join(b, "shopper_id").where("first < at").join(known, ["a", "b"])
               .groupBy("shopper_id", "a", "b").agg(F.min("at").alias("reached")))
    triples = in_sequence(reached.join(c, "shopper_id").where("reached < last")
                          .join(known.toDF("b", "c"), ["b", "c"]), "a", "b", "c")
    share = F.col("shoppers") / F.col("before")
    return (pairs.join(single.select(F.col("product_id").alias("a"), F.col("shoppers").alias("before")), "a")
            .select(F.array("a", "b").alias("items"), "shoppers", share.alias("next_share"))
            .unionByName(triples.join(pairs.withColumnRenamed("shoppers", "before"), ["a", "b"])
                         .select(F.array("a", "b", "c").alias("items"), "shoppers", share.alias("next_share"))))


def abandoned_baskets(basket_events: DataFrame, products: DataFrame, shop_orders: DataFrame,
                      order_lines: DataFrame, until="2024-12-31 00:00:00", days: int = 30) -> DataFrame:
    """Baskets left without a checkout, what was in them, and how much was bought later.

    ``bought_later`` counts the products that the shopper ordered within
    ``days`` after leaving.  Everything about a basket is a maximum over its
    events, so repeated events change nothing.
    """
    moment = F.struct("happened_at", "event_id")
    left = (basket_events.groupBy("basket_id")
            .agg(F.max("happened_at").alias("left_at"),
                 F.max_by("shopper_id", F.when(F.col("shopper_id").isNotNull(), moment)).alias("shopper_id"),
                 F.max(F.col("action") == "checkout").alias("ordered"))
            .where(~F.col("ordered") & (F.col("left_at") <= ts_lit(until))).drop("ordered"))
    inside = (basket_events.where("product_id IS NOT NULL").groupBy("basket_id", "product_id")
              .agg(F.max_by("action", moment).alias("action")).where("action = 'add'")
              .select("basket_id", "product_id").join(left, "basket_id"))
    orders = current_headers(shop_orders, ["shopper_id", "ordered_at"])
    bought = (order_lines.select("order_id", "product_id").distinct().join(orders, "order_id")
              .select("shopper_id", "product_id", "ordered_at").distinct())
    later = (inside.join(bought, ["shopper_id", "product_id"])
             .where(F.col("ordered_at") > F.col("left_at"))
             .where(F.col("ordered_at") <= F.col("left_at") + F.expr(f"INTERVAL {24 * days} HOURS"))
             .select("basket_id", "product_id").distinct().withColumn("later", F.lit(1)))
    return (inside.join(products.select("product_id", "selling_price"), "product_id", "left")
            .join(later, ["basket_id", "product_id"], "left")
            .groupBy("basket_id", "shopper_id", "left_at")
            .agg(F.count(F.lit(1)).alias("products"), F.sum("selling_price").cast("decimal(38,0)").alias("value"),
                 F.count("later").alias("bought_later")))


# ------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) over the landed tables.

BUYERS_IN_PERIOD_SQL = SQL_PRELUDE + """
, months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS m)
SELECT a.m AS from_month, b.m AS to_month, count(DISTINCT h.shopper_id) AS buyers
FROM months a JOIN months b ON a.m <= b.m
LEFT JOIN hdr h ON h.ordered_at >= a.m AND h.ordered_at < b.m + INTERVAL 1 MONTH GROUP BY ALL
"""

NEXT_PURCHASES_SQL = SQL_PRELUDE + """
, p AS (SELECT DISTINCT shopper_id AS s, product_id AS p, ordered_at AS t
        FROM order_lines JOIN hdr USING (order_id) WHERE shopper_id IS NOT NULL AND ordered_at IS NOT NULL),
one AS (SELECT p, count(DISTINCT s) AS n FROM p GROUP BY p),
two AS (SELECT a.p AS a, b.p AS b, count(DISTINCT s) AS n FROM p a JOIN p b USING (s) WHERE a.t < b.t GROUP BY ALL
        HAVING 200 * n >= (SELECT count(DISTINCT s) FROM p)),
three AS (SELECT a.p AS a, b.p AS b, c.p AS c, count(DISTINCT s) AS n
          FROM p a JOIN p b USING (s) JOIN two ON two.a = a.p AND two.b = b.p JOIN p c USING (s)
          WHERE a.t < b.t AND b.t < c.t GROUP BY ALL HAVING 200 * count(DISTINCT s) >= (SELECT count(DISTINCT s) FROM p))
SELECT [a, b] AS items, two.n AS shoppers, two.n / one.n AS next_share FROM two JOIN one ON one.p = a
UNION ALL SELECT [a, b, c], three.n, three.n / two.n FROM three JOIN two USING (a, b)
"""

ABANDONED_BASKETS_SQL = SQL_PRELUDE + """
, e AS (SELECT DISTINCT * FROM basket_events),
held AS (SELECT basket_id, product_id FROM e WHERE product_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY basket_id, product_id ORDER BY happened_at DESC, event_id DESC) = 1
           AND action = 'add'),
b AS (SELECT basket_id, max(happened_at) AS left_at,
             arg_max(shopper_id, (happened_at, event_id)) FILTER (WHERE shopper_id IS NOT NULL) AS shopper_id
      FROM e GROUP BY basket_id HAVING count(*) FILTER (WHERE action = 'checkout') = 0)
SELECT basket_id, b.shopper_id, b.left_at, count(*) AS products,
       CAST(sum(p.selling_price) AS DECIMAL(38,0)) AS value,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM hdr o JOIN order_lines l USING (order_id)
         WHERE o.shopper_id = b.shopper_id AND l.product_id = h.product_id AND o.ordered_at > b.left_at
           AND o.ordered_at <= b.left_at + INTERVAL 720 HOUR)) AS bought_later
FROM b JOIN held h USING (basket_id) LEFT JOIN products p ON p.product_id = h.product_id
WHERE b.left_at <= TIMESTAMP '2024-12-31' GROUP BY ALL
"""
