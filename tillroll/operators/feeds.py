"""Collapsing the two change feeds, order headers and order lines.

``shop_orders`` holds one row per status change of an order, and
``order_lines`` may deliver a line more than once.  Every report first reduces
them to one row per order and one row per line.  Both reductions are hash
aggregations with a map-side partial step, so a group of copies, however
large, is collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The two reductions in plain SQL (current headers, distinct lines), as a
# WITH prelude for the statements that check the reports.
SQL_PRELUDE = """
WITH hdr AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (
  SELECT item_id, any_value(order_id) AS order_id, any_value(product_id) AS product_id,
         any_value(quantity) AS quantity, min(ingested_at) AS ingested_at
  FROM order_lines GROUP BY item_id
)
"""

HEADER_COLUMNS = ("order_uuid", "shopper_id", "ordered_at", "status_id", "updated_at")


def current_headers(shop_orders: DataFrame, columns=None) -> DataFrame:
    """One row per order_id: the change row with the greatest ``updated_at``.

    Rows equal in (order_id, updated_at) are copies, so which one wins a tie
    does not matter.  ``max_by`` is a declarative aggregate: it runs partially
    before the shuffle on ``order_id``.  ``columns`` limits the header columns
    carried (the scan then reads only those), since the optimiser cannot
    prune fields inside the aggregated struct.
    """
    wanted = HEADER_COLUMNS if columns is None else columns
    cols = [c for c in wanted if c in shop_orders.columns]
    return (shop_orders.groupBy("order_id")
            .agg(F.max_by(F.struct(*cols), F.col("updated_at")).alias("_h"))
            .select("order_id", *[F.col(f"_h.{c}").alias(c) for c in cols]))


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One row per item_id, keeping the earliest ``ingested_at`` and the copy count.

    Lines that carry their copy count are distinct already and stay as they
    are, so reports that read stored distinct lines don't shuffle them again.
    """
    if "copies" in order_lines.columns:
        return order_lines
    return (order_lines.groupBy("item_id")
            .agg(F.any_value("order_id").alias("order_id"),
                 F.any_value("product_id").alias("product_id"),
                 F.any_value("quantity").alias("quantity"),
                 F.min("ingested_at").alias("ingested_at"),
                 F.count(F.lit(1)).alias("copies")))


def distinct_changes(shop_orders: DataFrame) -> DataFrame:
    """The change feed with exact repeats collapsed: one row per (order_id, updated_at)."""
    return (shop_orders.groupBy("order_id", "updated_at")
            .agg(F.any_value("order_uuid").alias("order_uuid"),
                 F.any_value("shopper_id").alias("shopper_id"),
                 F.any_value("ordered_at").alias("ordered_at"),
                 F.any_value("status_id").alias("status_id"),
                 F.min("ingested_at").alias("ingested_at")))


def current_order_state(shop_orders: DataFrame) -> DataFrame:
    """Merge the change feed into one current row per order.

    ``change_count`` is the number of distinct ``updated_at`` values of the
    order, so resent rows do not add.  Arrival order plays no part: the
    result depends only on the set of distinct changes, which makes merging
    the feed in any split and any order give the same state.
    """
    changes = distinct_changes(shop_orders)
    return (changes.groupBy("order_id")
            .agg(F.max_by(F.struct(*HEADER_COLUMNS), F.col("updated_at")).alias("_h"),
                 F.count(F.lit(1)).alias("change_count"))
            .select("order_id", *[F.col(f"_h.{c}").alias(c) for c in HEADER_COLUMNS],
                    "change_count"))


def merge_order_changes(state_changes: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Fold newly arrived feed rows into a stored set of distinct changes.

    The stored state is the distinct-change table (see :func:`distinct_changes`);
    re-delivered rows collapse into it, so a restart that replays a batch
    cannot double count.
    """
    cols = ["order_id", "updated_at", "order_uuid", "shopper_id", "ordered_at", "status_id",
            "ingested_at"]
    return distinct_changes(state_changes.select(*cols).unionByName(new_rows.select(*cols)))


def classify_lines(order_lines: DataFrame, shop_orders: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Every distinct line with ``status`` (clean or quarantined) and ``reason``.

    Reasons in order of precedence: unknown_order, unknown_product,
    bad_quantity (NULL or below 1).  Both existence tests are joins against
    the distinct key sets of the parent tables, which are at most as large as
    the parents and free of repeats.
    """
    lines = distinct_lines(order_lines)
    orders = shop_orders.select("order_id").distinct().withColumn("_o", F.lit(True))
    prods = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    flagged = lines.join(orders, "order_id", "left").join(prods, "product_id", "left")
    reason = (F.when(F.col("_o").isNull(), "unknown_order")
              .when(F.col("_p").isNull(), "unknown_product")
              .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity"))
    return flagged.select(
        "item_id", "order_id", "product_id", "quantity", "ingested_at",
        F.when(reason.isNull(), "clean").otherwise("quarantined").alias("status"),
        reason.alias("reason"), "copies")


def dedupe_order_lines(order_lines: DataFrame, shop_orders: DataFrame,
                       products: DataFrame) -> DataFrame:
    """item_id, order_id, product_id, quantity, status, reason, copies per distinct line."""
    return classify_lines(order_lines, shop_orders, products).select(
        "item_id", "order_id", "product_id", "quantity", "status", "reason", "copies")


# The merged order state in plain SQL.
CURRENT_ORDER_STATE_SQL = """
SELECT order_id, order_uuid, shopper_id, ordered_at, status_id, updated_at, change_count FROM (
  SELECT *, count(DISTINCT updated_at) OVER (PARTITION BY order_id) AS change_count,
         row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
  FROM shop_orders) WHERE rn = 1
"""

# The line feed classification in plain SQL.
DEDUPE_ORDER_LINES_SQL = """
SELECT item_id, order_id, product_id, quantity,
  CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantined' END AS status, reason, copies
FROM (
  SELECT l.*,
    CASE WHEN l.order_id NOT IN (SELECT order_id FROM shop_orders) OR l.order_id IS NULL
           THEN 'unknown_order'
         WHEN l.product_id NOT IN (SELECT product_id FROM products) OR l.product_id IS NULL
           THEN 'unknown_product'
         WHEN l.quantity IS NULL OR l.quantity < 1 THEN 'bad_quantity' END AS reason
  FROM (SELECT item_id, any_value(order_id) AS order_id, any_value(product_id) AS product_id,
               any_value(quantity) AS quantity, count(*) AS copies
        FROM order_lines GROUP BY item_id) l)
"""


def clean_order_lines(order_lines: DataFrame, shop_orders: DataFrame,
                      products: DataFrame) -> DataFrame:
    """The distinct lines classified clean, in the landed order_lines columns."""
    return (classify_lines(order_lines, shop_orders, products)
            .where(F.col("status") == "clean")
            .select("item_id", "order_id", "product_id", "quantity", "ingested_at"))
