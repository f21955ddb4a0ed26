"""The shop's reports as SQL objects: a named view and a table function.

SQL users query ``active_shoppers`` as a view and call
``ordered_products_by_category(category_id, since)`` as a table function.
Both are registered in the session over the current table states, so they
reflect the tables at query time and inline into the calling query's plan
(filters and joins of the caller are optimised together with the body).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.feeds import current_headers, distinct_lines
from ..sources.tables import Shop
from . import reports as R

ACTIVE_SHOPPERS_VIEW = "active_shoppers"
ORDERED_PRODUCTS_FUNCTION = "ordered_products_by_category"

# Session views the table function's body reads: the reduced feeds and products.
LINES_VIEW = "shop_distinct_lines"
HEADERS_VIEW = "shop_current_headers"
PRODUCTS_VIEW = "shop_products"


def register_active_shoppers_view(shop: Shop) -> str:
    """Register ``active_shoppers`` as a temporary view; returns its name."""
    R.active_shoppers(shop).createOrReplaceTempView(ACTIVE_SHOPPERS_VIEW)
    return ACTIVE_SHOPPERS_VIEW


def register_ordered_products_function(shop: Shop) -> str:
    """Register the ``ordered_products_by_category`` SQL table function.

    The body is a plain SELECT over session views of the distinct lines, the
    current order headers and the products; a NULL argument gives no rows.
    """
    spark = shop.spark
    distinct_lines(shop.order_lines).createOrReplaceTempView(LINES_VIEW)
    current_headers(shop.shop_orders).createOrReplaceTempView(HEADERS_VIEW)
    shop.products.createOrReplaceTempView(PRODUCTS_VIEW)
    spark.sql(f"""
      CREATE OR REPLACE TEMPORARY FUNCTION {ORDERED_PRODUCTS_FUNCTION}(
          wanted_category BIGINT, since TIMESTAMP_NTZ)
      RETURNS TABLE (category_id BIGINT, order_id BIGINT, product_id BIGINT, name STRING,
                     ordered_at TIMESTAMP_NTZ)
      RETURN
        SELECT p.category_id, l.order_id, l.product_id, p.name, h.ordered_at
        FROM {LINES_VIEW} l
        JOIN {PRODUCTS_VIEW} p ON p.product_id = l.product_id
        JOIN {HEADERS_VIEW} h ON h.order_id = l.order_id
        WHERE p.category_id = wanted_category AND h.ordered_at >= since
    """)
    return ORDERED_PRODUCTS_FUNCTION


def query_active_shoppers_view(spark: SparkSession) -> DataFrame:
    return spark.sql(f"SELECT * FROM {ACTIVE_SHOPPERS_VIEW}")


def call_ordered_products(spark: SparkSession, product_id: int = 7,
                          order_id: int = 3) -> DataFrame:
    """Call the table function with subquery arguments.

    The category is that of ``product_id``; ``since`` is the order date of
    ``order_id``'s current header (NULL when the order is unknown).
    """
    return spark.sql(f"""
      SELECT * FROM {ORDERED_PRODUCTS_FUNCTION}(
        (SELECT category_id FROM {PRODUCTS_VIEW} WHERE product_id = {int(product_id)}),
        (SELECT ordered_at FROM {HEADERS_VIEW} WHERE order_id = {int(order_id)}))
    """)


ORDERED_PRODUCTS_FUNCTION_SQL = R.SQL_PRELUDE + """
SELECT p.category_id, l.order_id, l.product_id, p.name, h.ordered_at
FROM lines l JOIN products p USING (product_id) JOIN hdr h USING (order_id)
WHERE p.category_id = (SELECT category_id FROM products WHERE product_id = 7)
  AND h.ordered_at >= (SELECT ordered_at FROM hdr WHERE order_id = 3)
"""
