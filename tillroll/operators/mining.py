"""Approximate statistics, sampling and frequent itemsets over the order feed.

The sketches are Spark's own distributed aggregates: HyperLogLog++ for
distinct buyers and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles.  Both are merged from per-task partial
sketches, so memory per task is bounded by the sketch size, not the group
size.  Frequent itemsets use MLlib's parallel FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .feeds import current_headers, distinct_lines
from .orders import recompute_order_totals

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


# Products with more order lines than this get a sketch.
SKETCHED_LINES = 10_000


def approx_distinct_buyers(order_lines: DataFrame, shop_orders: DataFrame, rsd: float = 0.02,
                           sketched_lines: int = SKETCHED_LINES) -> DataFrame:
    """product_id, buyers: approximate distinct shoppers per product (HyperLogLog++).

    A sketch takes several kilobytes however few shoppers it has seen, so only
    popular products get one.  The buyers of the others are counted exactly.
    """
    buyers = (current_headers(shop_orders, ["shopper_id"]).where(F.col("shopper_id").isNotNull())
              .select("order_id", "shopper_id"))
    popular = (order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
               .where(F.col("_lines") > sketched_lines)
               .select("product_id", F.lit(True).alias("_popular")))
    bought = (order_lines.select("order_id", "product_id").join(buyers, "order_id")
              .join(F.broadcast(popular), "product_id", "left"))
    sketched = (bought.where("_popular").groupBy("product_id")
                .agg(F.approx_count_distinct("shopper_id", rsd).alias("buyers")))
    counted = (bought.where("_popular IS NULL").select("product_id", "shopper_id").distinct()
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")))
    return sketched.union(counted)


def approx_order_value_quantiles(shop_orders: DataFrame, order_lines: DataFrame,
                                 products: DataFrame, quantiles=QUANTILES,
                                 accuracy: int = 100_000) -> DataFrame:
    """p, total: approximate quantiles of the non-NULL order totals.

    ``accuracy`` bounds the rank error at 1/accuracy of the row count; the
    returned totals are values that occur in the data.
    """
    totals = (recompute_order_totals(shop_orders, order_lines, products)
              .where(F.col("total_price").isNotNull()))
    qs = totals.agg(F.percentile_approx("total_price", list(quantiles), accuracy).alias("_q"))
    return qs.select(F.posexplode("_q").alias("_i", "total")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("_i") + 1)
        .alias("p"), F.col("total").cast("decimal(38,0)").alias("total"))


def heavy_hitter_products(order_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """product_id, line_count for products holding at least ``share`` of all lines.

    Counts are exact: a hash aggregate with a map-side partial step keeps one
    counter per product per task (spilling if needed), and the threshold is a
    scalar subquery over the same lines.
    """
    lines = distinct_lines(order_lines).select("product_id")
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.where(F.col("line_count") >= F.ceil(total * F.lit(share)))


def sample_key(order_id, rate: float = 0.01) -> F.Column:
    """True for about ``rate`` of order ids, decided by a hash of the id alone."""
    buckets = 1_000_000
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)) < F.lit(int(round(rate * buckets)))


def order_sample_by_month(shop_orders: DataFrame, rate: float = 0.01) -> DataFrame:
    """order_id, month: a repeatable ~1% sample of orders, every month a stratum.

    Each order is kept or not by a hash of its id, so the sample is the same
    on every run and for any partitioning, and each month gets its share.
    """
    hdr = current_headers(shop_orders, ["ordered_at"])
    return hdr.where(sample_key(F.col("order_id"), rate)).select(
        "order_id", F.trunc(F.to_date("ordered_at"), "month").alias("month"))


def baskets(order_lines: DataFrame) -> DataFrame:
    """order_id, items: the set of distinct products on each order's lines."""
    return (order_lines.select("order_id", "product_id").distinct()
            .groupBy("order_id").agg(F.collect_set("product_id").alias("items")))


def _fp_model(order_lines: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support,
                    minConfidence=min_confidence).fit(baskets(order_lines))


def frequent_itemsets(order_lines: DataFrame, min_support: float = 0.002) -> DataFrame:
    """items (ascending ids), size, freq for every set in at least min_support of baskets."""
    sets = _fp_model(order_lines, min_support, 0.0).freqItemsets
    return sets.select(F.array_sort("items").alias("items"),
                       F.size("items").cast("int").alias("size"), "freq")


def association_rules(order_lines: DataFrame, min_support: float = 0.002,
                      min_confidence: float = 0.05) -> DataFrame:
    """antecedent, consequent, support, confidence, lift of the rules above the thresholds."""
    rules = _fp_model(order_lines, min_support, min_confidence).associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"),
                        F.col("consequent")[0].alias("consequent"),
                        "support", "confidence", "lift")


# ------------------------------------------------------------------------
# Exact statements in plain SQL (DuckDB dialect) for the exact results.

HEAVY_HITTER_PRODUCTS_SQL = """
WITH lines AS (SELECT item_id, any_value(product_id) AS product_id FROM order_lines GROUP BY item_id)
SELECT product_id, count(*) AS line_count FROM lines GROUP BY product_id
HAVING count(*) >= ceil((SELECT count(*) FROM lines) * 0.01)
"""

# Frequent sets of up to three products, counted over distinct baskets.
FREQUENT_ITEMSETS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
nb AS (SELECT ceil(count(DISTINCT order_id) * 0.002) AS m FROM b),
s1 AS (SELECT product_id AS a, count(*) AS f FROM b GROUP BY 1 HAVING count(*) >= (SELECT m FROM nb)),
s2 AS (SELECT x.product_id AS a, y.product_id AS c, count(*) AS f
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
       WHERE x.product_id IN (SELECT a FROM s1) AND y.product_id IN (SELECT a FROM s1)
       GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM nb)),
s3 AS (SELECT x.product_id AS a, y.product_id AS c, z.product_id AS d, count(*) AS f
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
       JOIN b z ON z.order_id = x.order_id AND y.product_id < z.product_id
       WHERE (x.product_id, y.product_id) IN (SELECT (a, c) FROM s2)
         AND (y.product_id, z.product_id) IN (SELECT (a, c) FROM s2)
       GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT m FROM nb))
SELECT [a] AS items, 1 AS size, f AS freq FROM s1
UNION ALL SELECT [a, c], 2, f FROM s2
UNION ALL SELECT [a, c, d], 3, f FROM s3
"""

ASSOCIATION_RULES_SQL = """
WITH fs AS (""" + FREQUENT_ITEMSETS_SQL + """),
nb AS (SELECT count(DISTINCT order_id) AS n FROM order_lines),
r AS (SELECT s.items, s.freq, c.consequent,
             list_filter(s.items, lambda x: x <> c.consequent) AS antecedent
      FROM fs s, unnest(s.items) AS c(consequent) WHERE s.size >= 2)
SELECT r.antecedent, r.consequent, r.freq / nb.n AS support, r.freq / a.freq AS confidence,
       (r.freq / a.freq) / (one.freq / nb.n) AS lift
FROM r JOIN fs a ON a.items = r.antecedent JOIN fs one ON one.items = [r.consequent], nb
WHERE r.freq / a.freq >= 0.05
"""
