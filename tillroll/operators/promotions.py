"""What price changes do: cuts that compete with each other, and how sales react.

Both start from the price log as a time line with one selling price per product
and moment; of several changes at the same moment, the last one applied counts.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ts_lit
from ..session import cut_lineage
from .feeds import SQL_PRELUDE, current_headers, distinct_lines
from .prices import PRICE_LOG_SQL, capture_price_changes, prices_in_force
from .timelines import micros, with_neighbours

# The count of rivals is pickled by value, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNTIL = "2025-01-01 00:00:00"
PRIOR_WEIGHT = 30.0


def price_line(log: DataFrame) -> DataFrame:
    """product_id, changed_at, selling_price: one row per product and moment of change."""
    return (log.groupBy("product_id", "changed_at")
            .agg(F.max(F.struct("seq", "selling_price")).alias("_last"))
            .select("product_id", "changed_at", F.col("_last.selling_price").alias("selling_price")))


def price_cuts(products: DataFrame, price_updates: DataFrame, until=UNTIL) -> DataFrame:
    """product_id, category_id, cut_from, cut_to, selling_price: every fall of a selling price.

    A cut lasts until the price changes again in any way, or until ``until``.
    """
    listed = products.select("product_id", "category_id", F.col("selling_price").alias("listed"))
    line = price_line(capture_price_changes(products, price_updates).log)
    moves = (with_neighbours(line, "product_id", "changed_at", "selling_price")
             .join(listed, "product_id")
             .withColumn("old", F.when(F.col("before").isNull(), F.col("listed"))
                         .otherwise(F.col("before.selling_price")))
             .where(~F.col("old").eqNullSafe(F.col("selling_price")))
             .drop("before", "after", "listed"))
    end = ts_lit(until)
    return (with_neighbours(moves, "product_id", "changed_at")
            .where(F.col("old") > F.col("selling_price")).where(F.col("changed_at") < end)
            .select("product_id", "category_id", F.col("changed_at").alias("cut_from"),
                    F.least("after.changed_at", end).alias("cut_to"), "selling_price"))


def below(ranks: np.ndarray, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many of ``ranks[start:]`` are below ``limit``, for each start and limit.

    ``ranks`` holds 0, 1, ... in any order.  They are dealt out by one binary digit
    after the other, the highest first, which takes n log n steps for n questions.
    """
    end, found = np.full(len(start), len(ranks)), np.zeros(len(start), np.int64)
    for digit in reversed(range(len(ranks).bit_length())):
        high = (ranks >> digit & 1).astype(bool)
        low_before = np.concatenate([[0], np.cumsum(~high)])
        low_start, low_end = low_before[start], low_before[end]
        passed = (limit >> digit & 1).astype(bool)
        found += np.where(passed, low_end - low_start, 0)
        start = np.where(passed, low_before[-1] + start - low_start, low_start)
        end = np.where(passed, low_before[-1] + end - low_end, low_end)
        ranks = np.concatenate([ranks[~high], ranks[high]])
    return found


def rivals_of(cuts: pa.Table) -> pa.Table:
    """The cuts of one category with ``rivals``, the other products cut at the same time.

    Cuts of one product don't overlap.  So a rival with several cuts during this
    one has all breaks between them during it as well, and the number of rivals
    is that of overlapping cuts less that of such breaks.
    """
    product, start, end = (cuts[c].to_numpy() for c in ("product_id", "cut_from", "cut_to"))
    overlapping = np.searchsorted(np.sort(start), end) - np.searchsorted(np.sort(end), start, "right")
    order = np.lexsort((start, product))
    same = product[order][1:] == product[order][:-1]
    break_from, break_to = end[order][:-1][same], start[order][1:][same]
    by_start = np.argsort(break_from)
    ranks = np.empty(len(by_start), np.int64)
    ranks[np.argsort(break_to[by_start])] = np.arange(len(by_start))
    breaks = below(ranks, np.searchsorted(break_from[by_start], start, "right"),
                   np.searchsorted(np.sort(break_to), end))
    return cuts.drop_columns("cut_to").append_column("rivals", pa.array(overlapping - breaks - 1, pa.int64()))


def overlapping_price_cuts(products: DataFrame, price_updates: DataFrame, until=UNTIL) -> DataFrame:
    """Every price cut with ``rivals``: other products of its category cut at the same time.

    The rivals are counted per category without listing pairs of cuts, whose
    number grows with the square of the cuts.
    """
    cuts = cut_lineage(price_cuts(products, price_updates, until))
    key = ["category_id", "product_id", "cut_from"]
    rivals = (cuts.where("category_id IS NOT NULL").select(*key, "cut_to").distinct().groupBy("category_id")
              .applyInArrow(rivals_of, "category_id long, product_id long, cut_from timestamp_ntz, rivals long"))
    return (cuts.join(rivals, key, "left")
            .select("product_id", "category_id", "cut_from", "cut_to", "selling_price",
                    F.coalesce("rivals", F.lit(0)).cast("bigint").alias("rivals")))


def price_elasticity(products: DataFrame, price_updates: DataFrame, order_lines: DataFrame,
                     shop_orders: DataFrame, until=UNTIL, prior: float = PRIOR_WEIGHT) -> DataFrame:
    """product_id, prices, elasticity: the slope of log daily sales over log price.

    Every price of a product is one observation, weighted by the days it was in
    force.  The regressions are sums, so no product needs a task of its own.
    A product's slope is drawn towards that of its category with the weight
    ``prior``; one that never changed its price gets the category's.
    """
    end = ts_lit(until)
    log = capture_price_changes(products, price_updates).log
    usable = F.col("selling_price") >= 1
    stays = (with_neighbours(price_line(log), "product_id", "changed_at")
             .withColumn("days", (micros(F.least("after.changed_at", end)) - micros("changed_at"))
                         / F.lit(86_400_000_000))
             .where(usable & (F.col("days") > 0)).groupBy("product_id", "selling_price")
             .agg(F.sum("days").alias("days")))
    sold = (distinct_lines(order_lines).where("quantity >= 1")
            .join(current_headers(shop_orders, ["ordered_at"]).where(F.col("ordered_at") < end), "order_id")
            .groupBy("product_id", "ordered_at").agg(F.sum("quantity").alias("units")))
    # Sales before the first logged price belong to no observation.
    unlisted = products.select("product_id", F.lit(None).cast("decimal(18,0)").alias("selling_price"))
    units = (prices_in_force(sold, log, unlisted, "ordered_at", ("selling_price",))
             .groupBy("product_id", F.col("selling_price_in_force").alias("selling_price"))
             .agg(F.sum("units").alias("units")))
    x = F.ln(F.col("selling_price").cast("double"))
    y = F.ln((F.coalesce("units", F.lit(0)) + 0.5) / F.col("days"))
    d = F.col("days")
    sums = (stays.join(units, ["product_id", "selling_price"], "left")
            .withColumns({"x": x, "y": y}).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("prices"), F.sum(d).alias("d"), F.sum(d * F.col("x")).alias("dx"),
                 F.sum(d * F.col("y")).alias("dy"), F.sum(d * F.col("x") * F.col("x")).alias("dxx"),
                 F.sum(d * F.col("x") * F.col("y")).alias("dxy"))
            .selectExpr("product_id", "prices", "dxx - dx * dx / d AS sxx", "dxy - dx * dy / d AS sxy"))
    sums = cut_lineage(sums.join(products.select("product_id", "category_id"), "product_id"))
    slopes = sums.groupBy("category_id").agg((F.sum("sxy") / (prior + F.sum("sxx"))).alias("slope"))
    return (sums.join(slopes, "category_id")
            .select("product_id", "prices",
                    ((F.col("sxy") + prior * F.col("slope")) / (F.col("sxx") + prior)).alias("elasticity")))


# ------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) over the landed tables.

PRICE_LINE_SQL = """
SELECT product_id, changed_at, arg_max(struct_pack(p := selling_price), seq).p AS price
FROM log GROUP BY ALL"""

OVERLAPPING_PRICE_CUTS_SQL = "WITH log AS (" + PRICE_LOG_SQL + "), line AS (" + PRICE_LINE_SQL + """),
moves AS (
  SELECT l.*, p.category_id, CASE WHEN lag(changed_at) OVER w IS NULL THEN p.selling_price
                                  ELSE lag(price) OVER w END AS old
  FROM line l JOIN products p USING (product_id) WINDOW w AS (PARTITION BY product_id ORDER BY changed_at)),
cuts AS (
  SELECT *, least(coalesce(lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at),
                           TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS cut_to
  FROM moves WHERE old IS DISTINCT FROM price
  QUALIFY old > price AND changed_at < TIMESTAMP '2025-01-01')
SELECT a.product_id, a.category_id, a.changed_at AS cut_from, a.cut_to, a.price AS selling_price,
       count(DISTINCT b.product_id) AS rivals
FROM cuts a LEFT JOIN cuts b ON a.category_id = b.category_id AND a.product_id <> b.product_id
  AND a.changed_at < b.cut_to AND b.changed_at < a.cut_to
GROUP BY ALL
"""

PRICE_ELASTICITY_SQL = SQL_PRELUDE + ", log AS (" + PRICE_LOG_SQL + "), line AS (" + PRICE_LINE_SQL + """),
stays AS (
  SELECT *, least(coalesce(lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at),
                           TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS until FROM line),
sold AS (SELECT l.product_id, l.quantity, h.ordered_at FROM lines l JOIN hdr h USING (order_id)
         WHERE l.quantity >= 1),
units AS (
  SELECT s.product_id, s.price, s.changed_at, any_value(epoch_us(s.until) - epoch_us(s.changed_at)) / 86400e6 AS days,
         coalesce(sum(o.quantity), 0) AS units
  FROM stays s LEFT JOIN sold o ON o.product_id = s.product_id AND o.ordered_at >= s.changed_at AND o.ordered_at < s.until
  WHERE s.price >= 1 AND s.changed_at < s.until GROUP BY ALL),
seen AS (
  SELECT product_id, ln(price) AS x, sum(days) AS d, ln((sum(units) + 0.5) / sum(days)) AS y
  FROM units GROUP BY product_id, price),
means AS (SELECT *, sum(d * x) OVER w / sum(d) OVER w AS mx, sum(d * y) OVER w / sum(d) OVER w AS my
          FROM seen WINDOW w AS (PARTITION BY product_id)),
sums AS (
  SELECT m.product_id, p.category_id, count(*) AS prices, sum(d * (x - mx) ** 2) AS sxx,
         sum(d * (x - mx) * (y - my)) AS sxy
  FROM means m JOIN products p USING (product_id) GROUP BY ALL)
SELECT product_id, prices,
       (sxy + 30 * (sum(sxy) OVER c / (30 + sum(sxx) OVER c))) / (sxx + 30) AS elasticity
FROM sums WINDOW c AS (PARTITION BY category_id)
"""
