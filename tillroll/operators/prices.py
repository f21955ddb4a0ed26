"""Applying price updates to the catalogue and logging every assignment.

An update assigns the delivery price, the selling price or both; NULL means
"not assigned".  Updates apply per product in ``seq`` order, so the price in
force after an update is the last non-NULL value assigned so far, falling back
to the catalogue's value.

Computing that with one window per product would put all updates of a busy
product into a single task.  Instead the updates are cut into blocks of
``block_size`` consecutive seq numbers.  A window over (product, block) gives
the running value inside a block, and a much smaller window over one summary
row per (product, block) carries in the last value from earlier blocks.  No
window partition ever holds more than ``block_size`` updates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .timelines import BLOCK_DAYS, micros

DEFAULT_BLOCK = 1 << 16
LATE_BLOCKS = 12

LOG_COLUMNS = ("seq", "product_id", "old_delivery_price", "delivery_price",
               "old_selling_price", "selling_price", "changed_at")


@dataclass
class PriceChanges:
    """The outputs of one application of a price-update batch."""

    log: DataFrame       # one row per logged update, LOG_COLUMNS
    products: DataFrame  # the catalogue with final prices, all product columns
    rejects: DataFrame   # seq, product_id, reason


def _last_assigned(col: str) -> F.Column:
    """Aggregate: the struct (seq, value) of the highest seq that assigned ``col``."""
    return F.max(F.when(F.col(col).isNotNull(), F.struct(F.col("seq"), F.col(col).alias("v"))))


def capture_price_changes(products: DataFrame, price_updates: DataFrame,
                          block_size: int = DEFAULT_BLOCK) -> PriceChanges:
    catalogue = products.select("product_id",
                                F.col("delivery_price").alias("cat_delivery"),
                                F.col("selling_price").alias("cat_selling"))
    rejects = (price_updates.join(catalogue.select("product_id"), "product_id", "left_anti")
               .select("seq", "product_id", F.lit("unknown_product").alias("reason")))
    assigned = price_updates.where(F.col("delivery_price").isNotNull()
                                   | F.col("selling_price").isNotNull())
    upd = assigned.withColumn("_blk", F.floor(F.col("seq") / F.lit(block_size)))

    # Carry-in: the last value assigned in any earlier block of the product.
    blocks = (upd.groupBy("product_id", "_blk")
              .agg(_last_assigned("delivery_price").alias("_bd"),
                   _last_assigned("selling_price").alias("_bs")))
    before = (Window.partitionBy("product_id").orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = blocks.select(
        "product_id", "_blk",
        F.last("_bd", ignorenulls=True).over(before)["v"].alias("carry_delivery"),
        F.last("_bs", ignorenulls=True).over(before)["v"].alias("carry_selling"))

    within = Window.partitionBy("product_id", "_blk").orderBy("seq")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    prior = within.rowsBetween(Window.unboundedPreceding, -1)
    scanned = upd.join(carry, ["product_id", "_blk"]).select(
        "seq", "product_id", "changed_at",
        F.coalesce(F.last("delivery_price", ignorenulls=True).over(prior),
                   "carry_delivery").alias("old_delivery"),
        F.coalesce(F.last("delivery_price", ignorenulls=True).over(upto),
                   "carry_delivery").alias("new_delivery"),
        F.coalesce(F.last("selling_price", ignorenulls=True).over(prior),
                   "carry_selling").alias("old_selling"),
        F.coalesce(F.last("selling_price", ignorenulls=True).over(upto),
                   "carry_selling").alias("new_selling"))
    # The catalogue comes last: joined before the windows, its shuffle by
    # product would leave all updates of a busy product in one task.
    log = scanned.join(catalogue, "product_id").select(
        "seq", "product_id",
        F.coalesce("old_delivery", "cat_delivery").alias("old_delivery_price"),
        F.coalesce("new_delivery", "cat_delivery").alias("delivery_price"),
        F.coalesce("old_selling", "cat_selling").alias("old_selling_price"),
        F.coalesce("new_selling", "cat_selling").alias("selling_price"),
        "changed_at")

    final = (assigned.groupBy("product_id")
             .agg(_last_assigned("delivery_price").alias("_fd"),
                  _last_assigned("selling_price").alias("_fs")))
    new_products = (products.join(final, "product_id", "left")
                    .withColumn("delivery_price", F.coalesce(F.col("_fd")["v"], "delivery_price"))
                    .withColumn("selling_price", F.coalesce(F.col("_fs")["v"], "selling_price"))
                    .select(*products.columns))
    return PriceChanges(log=log, products=new_products, rejects=rejects)


# The log in plain SQL: running last assigned value per product in seq order.
PRICE_LOG_SQL = """
WITH upd AS (
  SELECT u.* FROM price_updates u
  WHERE u.product_id IN (SELECT product_id FROM products)
    AND (u.delivery_price IS NOT NULL OR u.selling_price IS NOT NULL)
), scan AS (
  SELECT u.seq, u.product_id, u.changed_at,
    coalesce(last_value(u.delivery_price IGNORE NULLS) OVER (PARTITION BY u.product_id ORDER BY u.seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), p.delivery_price) AS old_delivery_price,
    coalesce(last_value(u.delivery_price IGNORE NULLS) OVER (PARTITION BY u.product_id ORDER BY u.seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), p.delivery_price) AS delivery_price,
    coalesce(last_value(u.selling_price IGNORE NULLS) OVER (PARTITION BY u.product_id ORDER BY u.seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), p.selling_price) AS old_selling_price,
    coalesce(last_value(u.selling_price IGNORE NULLS) OVER (PARTITION BY u.product_id ORDER BY u.seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), p.selling_price) AS selling_price
  FROM upd u JOIN products p USING (product_id)
)
SELECT seq, product_id, old_delivery_price, delivery_price, old_selling_price, selling_price,
       changed_at FROM scan
"""


def final_prices(products: DataFrame, price_updates: DataFrame) -> DataFrame:
    """product_id, delivery_price, selling_price after all updates (catalogue if none)."""
    return capture_price_changes(products, price_updates).products.select(
        "product_id", "delivery_price", "selling_price")


def price_in_force(lookups: DataFrame, log: DataFrame, products: DataFrame,
                   at: str = "at", block_days: int = BLOCK_DAYS) -> DataFrame:
    """Selling price in force at time ``at`` for each lookup row, as column ``price``."""
    priced = prices_in_force(lookups, log, products, at, ("selling_price",), block_days)
    return priced.withColumnRenamed("selling_price_in_force", "price")


def prices_in_force(lookups: DataFrame, log: DataFrame, products: DataFrame,
                    at: str = "at", columns=("selling_price", "delivery_price"),
                    block_days: int = BLOCK_DAYS, attributes: tuple[str, ...] = ()) -> DataFrame:
    """The prices in force at time ``at`` for each (product_id, at) lookup row.

    The prices in force are those of the log row with the greatest
    changed_at not after ``at`` (ties to the higher seq), else the
    catalogue's prices before any update.  This is an as-of join, done
    without a per-product window: time is cut into blocks, and inside a
    block the lookups and log rows of one product are merged in time order.
    The last log row of a block is repeated in the blocks up to the next
    change, so the lookups are read and shuffled once.  After the last change
    of all, no block needs an order in time, so later lookups share LATE_BLOCKS.
    Adds ``<column>_in_force`` for each of ``columns``, and the product's
    ``attributes`` from the same join with the catalogue.
    """
    cols = list(columns)

    def block(c):
        return F.floor(micros(c) / F.lit(block_days * 86_400_000_000))

    changes = (log.select("product_id", F.col("changed_at").alias(at), F.col("seq").alias("_seq"),
                          F.struct(*cols).alias("_prices"))
               .where(F.col(at).isNotNull()).withColumn("_block", block(at)))
    end = changes.select(F.max("_block")).scalar()
    following = F.lead("_block").over(Window.partitionBy("product_id").orderBy("_block"))
    carried = (changes.groupBy("product_id", "_block").agg(F.max(F.struct(at, "_seq", "_prices")).alias("_last"))
               .withColumn("_until", F.coalesce(following, end + LATE_BLOCKS))
               .select("product_id", "_last.*", F.explode(F.sequence(F.col("_block") + 1, "_until")).alias("_block")))

    # A log row sorts before a lookup at the same instant, so it is in force.
    late = end + 1 + F.pmod(block(at), F.lit(LATE_BLOCKS))
    merged = (lookups.where(F.col("product_id").isNotNull() & F.col(at).isNotNull())
              .withColumn("_block", F.when(block(at) > end, late).otherwise(block(at)))
              .unionByName(changes.unionByName(carried), allowMissingColumns=True))
    so_far = (Window.partitionBy("product_id", "_block").orderBy(at, F.col("_seq").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, 0))
    priced = (merged.withColumn("_set", F.last("_prices", ignorenulls=True).over(so_far))
              .where("_prices IS NULL"))
    listed = products.select("product_id", F.struct(*cols).alias("_listed"), *attributes)
    chosen = {f"{c}_in_force": F.when(F.col("_set").isNotNull(), F.col("_set")[c]).otherwise(F.col("_listed")[c])
              for c in cols}
    return (priced.join(listed, "product_id", "left").withColumns(chosen)
            .select(*lookups.columns, *chosen, *attributes))
