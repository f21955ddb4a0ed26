"""Order-level derivations: totals, status history, labels and order facts.

Everything starts from the two feed reductions in :mod:`.feeds` (one current
header per order, one row per distinct line).  Sums over lines are taken per
(order, product) or per product before meeting the catalogue, so the product
join sees far fewer rows than there are lines; the catalogue join is left to
adaptive execution, which broadcasts it while small and otherwise splits the
skewed partition of a best-selling product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_paid, line_margin, line_value, month_start, ts_lit
from ..schema import READY_TO_SHIP, SHIPPED, UNPAID_STATUS
from ..session import broadcast_small
from .addresses import add_addresses, reelect_primary_addresses
from .feeds import SQL_PRELUDE, current_headers, distinct_lines
from .keys import update_where
from .prices import PRICE_LOG_SQL, capture_price_changes, prices_in_force


def _sum_money(expr) -> F.Column:
    return F.sum(expr).cast("decimal(38,0)")


def order_product_quantities(order_lines: DataFrame, products: DataFrame,
                             prices: tuple[str, ...] = ()) -> DataFrame:
    """order_id, product_id, quantity summed over the distinct lines of known products.

    ``prices`` names columns of the products to add.  They come with the one
    join that drops unknown products: adaptive execution can split a best
    seller in a single join, but not in two on the same key.

    The sum skips NULL quantities and is NULL when all are NULL, so a price
    times it equals the sum of the per-line terms with NULL terms skipped.
    Lines are summed before they meet the products: the shuffle by order and
    product spreads a best seller, one by product alone would not.
    """
    return (distinct_lines(order_lines)
            .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
            .join(products.select("product_id", *prices), "product_id")
            .select("order_id", "product_id", "quantity", *prices))


def recompute_order_totals(shop_orders: DataFrame, order_lines: DataFrame,
                           products: DataFrame) -> DataFrame:
    """order_id, total_price: Σ current selling price × quantity over the order's lines.

    One row per distinct order in the feed; orders without a priced line
    get NULL.  Lines of unknown orders are ignored.
    """
    totals = (order_product_quantities(order_lines, products, ("selling_price",))
              .groupBy("order_id")
              .agg(_sum_money(line_value(F.col("selling_price"), F.col("quantity")))
                   .alias("total_price")))
    orders = shop_orders.select("order_id").distinct()
    return orders.join(totals, "order_id", "left")


def orders_with_totals(shop_orders: DataFrame, order_lines: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Current order headers with ``total_price`` filled in."""
    totals = recompute_order_totals(shop_orders, order_lines, products)
    return current_headers(shop_orders).join(totals, "order_id", "left")


def line_amounts(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """item_id, line_value, line_margin for every distinct line of a known product."""
    prices = products.select("product_id", "selling_price", "delivery_price")
    return (distinct_lines(order_lines).join(prices, "product_id")
            .select("item_id",
                    line_value(F.col("selling_price"), F.col("quantity")).alias("line_value"),
                    line_margin(F.col("selling_price"), F.col("delivery_price"),
                                F.col("quantity")).alias("line_margin")))


def last_order_per_shopper(shop_orders: DataFrame) -> DataFrame:
    """Each shopper's latest order by ordered_at, ties to the higher order id.

    ``max_by`` over a (ordered_at, order_id) struct is a plain aggregate, so
    a shopper with a large share of all orders is reduced inside each task
    before the shuffle.
    """
    hdr = (current_headers(shop_orders, ["shopper_id", "ordered_at", "status_id"])
           .where(F.col("shopper_id").isNotNull() & F.col("ordered_at").isNotNull()))
    last = hdr.groupBy("shopper_id").agg(
        F.max(F.struct("ordered_at", "order_id", "status_id")).alias("_l"))
    return last.select("shopper_id", F.col("_l.order_id").alias("order_id"),
                       F.col("_l.ordered_at").alias("ordered_at"),
                       F.col("_l.status_id").alias("status_id"))


def update_order_status(shop_orders: DataFrame, before="2024-12-01 00:00:00",
                        from_status: int = READY_TO_SHIP, to_status: int = SHIPPED) -> DataFrame:
    """order_id, old_status_id, status_id after moving matching orders to a new status.

    Orders whose current status is ``from_status`` and that were placed
    before ``before`` get ``to_status``; a NULL condition part leaves the row.
    """
    hdr = current_headers(shop_orders, ["status_id", "ordered_at"]).select(
        "order_id", "status_id", "ordered_at")
    cond = (F.col("status_id") == from_status) & (F.col("ordered_at") < ts_lit(before))
    updated = update_where(hdr.withColumn("old_status_id", F.col("status_id")), cond,
                           {"status_id": F.lit(to_status).cast("bigint")})
    return updated.select("order_id", "old_status_id", "status_id")


def shoppers_with_orders_full(shoppers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Full outer pairing of shoppers and current order headers on shopper_id.

    Written as the orders with their shoppers plus the shoppers without any
    order: adaptive execution can split a shopper with very many orders in a
    left join, but not in a full one.
    """
    s = shoppers.select("shopper_id")
    h = current_headers(shop_orders, ["shopper_id"]).select(
        "order_id", F.col("shopper_id").alias("order_shopper_id"))
    paired = (h.join(s, s["shopper_id"] == h["order_shopper_id"], "left")
              .select("shopper_id", "order_id", "order_shopper_id"))
    buyers = h.select(F.col("order_shopper_id").alias("shopper_id")).distinct()
    return paired.unionByName(s.join(buyers, "shopper_id", "left_anti"), allowMissingColumns=True)


def order_status_durations(shop_orders: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """One row per status transition of an order, with the hours spent before it.

    Runs of equal consecutive statuses merge into their first row.  An
    order's changes are cut into time buckets of ``bucket_seconds``; windows
    run per (order, bucket), and two small per-bucket summaries carry the
    last status of the previous bucket in, and the first run start of the
    next bucket back, so no window partition holds all changes of an order.
    """
    width = bucket_seconds * 1_000_000
    changes = (shop_orders.groupBy("order_id", "updated_at")
               .agg(F.any_value("status_id").alias("status_id"))
               .withColumn("_b", F.floor(F.unix_micros(F.col("updated_at").cast("timestamp"))
                                         / F.lit(width))))
    by_bucket = Window.partitionBy("order_id").orderBy("_b")
    inside = Window.partitionBy("order_id", "_b").orderBy("updated_at")

    # The last status of the nearest earlier bucket, if any.
    summary = changes.groupBy("order_id", "_b").agg(
        F.max_by("status_id", "updated_at").alias("_last"))
    carry = summary.select("order_id", "_b", F.lag("_last").over(by_bucket).alias("_carry"),
                           F.lag("_b").over(by_bucket).isNotNull().alias("_has_carry"))
    flagged = (changes.join(carry, ["order_id", "_b"])
               .withColumn("_first_in", F.row_number().over(inside) == 1)
               .withColumn("_prev_in", F.lag("status_id").over(inside)))
    prev = F.when(F.col("_first_in"), F.col("_carry")).otherwise(F.col("_prev_in"))
    has_prev = ~F.col("_first_in") | F.col("_has_carry")
    starts = (flagged.where(~has_prev | ~prev.eqNullSafe(F.col("status_id")))
              .select("order_id", "_b", "updated_at", "status_id"))

    # The next run start: later in the same bucket, else the first one of the
    # nearest later bucket that has one.
    firsts = starts.groupBy("order_id", "_b").agg(
        F.min_by(F.struct("updated_at", "status_id"), "updated_at").alias("_fs"))
    following = by_bucket.rowsBetween(1, Window.unboundedFollowing)
    ahead = firsts.select("order_id", "_b",
                          F.first("_fs", ignorenulls=True).over(following).alias("_next_b"))
    pairs = (starts.withColumn("_next_at", F.lead("updated_at").over(inside))
             .withColumn("_next_status", F.lead("status_id").over(inside))
             .join(ahead, ["order_id", "_b"]))
    last_in_bucket = F.col("_next_at").isNull()
    left_at = F.when(last_in_bucket, F.col("_next_b.updated_at")).otherwise(F.col("_next_at"))
    to_status = F.when(last_in_bucket, F.col("_next_b.status_id")).otherwise(
        F.col("_next_status"))
    out = pairs.select("order_id", F.col("status_id").alias("from_status"),
                       to_status.alias("to_status"), F.col("updated_at").alias("entered_at"),
                       left_at.alias("left_at"))
    return (out.where(F.col("left_at").isNotNull())
            .withColumn("hours", (F.unix_micros(F.col("left_at").cast("timestamp"))
                                  - F.unix_micros(F.col("entered_at").cast("timestamp")))
                        / F.lit(3_600_000_000.0)))


def primary_addresses(addresses: DataFrame, removals: DataFrame) -> DataFrame:
    """Each shopper's primary address after removals (one per shopper)."""
    flagged = add_addresses(addresses)
    book = reelect_primary_addresses(flagged, removals)
    return book.where(F.col("is_primary"))


def order_shipping_labels(shop_orders: DataFrame, shoppers: DataFrame, addresses: DataFrame,
                          removals: DataFrame) -> DataFrame:
    """Delivery name and primary address of every order that is ready to ship.

    Names and addresses meet first, one row per shopper, so the orders of a
    shopper with very many are joined once and can be split.
    """
    ready = (current_headers(shop_orders, ["shopper_id", "status_id"])
             .where(F.col("status_id") == READY_TO_SHIP)
             .select("order_id", "shopper_id"))
    people = shoppers.select("shopper_id", "first_name", "last_name")
    where_to = primary_addresses(addresses, removals).select(
        "shopper_id", "address_id", "street_name", "street_number")
    return (ready.join(people.join(where_to, "shopper_id", "full"), "shopper_id", "left")
            .select("order_id", "shopper_id", "first_name", "last_name", "address_id",
                    "street_name", "street_number"))


def priced_lines(headers: DataFrame, order_lines: DataFrame, products: DataFrame,
                 price_updates: DataFrame) -> DataFrame:
    """The distinct lines of known products in dated orders, at the prices in force at ``ordered_at``.

    ``headers`` has one row per order; its columns are added to the lines, as
    is the product's category.
    """
    lines = (distinct_lines(order_lines).select("item_id", "order_id", "product_id", "quantity")
             .join(headers.where("ordered_at IS NOT NULL"), "order_id"))
    # The join that finds a line's category also tells whether its product is known.
    known = products.withColumn("known", F.lit(True))
    return prices_in_force(lines, capture_price_changes(products, price_updates).log, known,
                           at="ordered_at", attributes=("category_id", "known")).where("known").drop("known")


def order_totals_at_order_time(shop_orders: DataFrame, order_lines: DataFrame,
                               products: DataFrame, price_updates: DataFrame,
                               priced: DataFrame | None = None) -> DataFrame:
    """order_id, total_at_order: lines priced at the selling price in force at ordered_at.

    Quantities are summed per (order, product) first; each such row is one
    as-of lookup into the price log (see :func:`.prices.prices_in_force`).
    ``priced`` are the :func:`priced_lines` of all orders if they are stored already.
    """
    hdr = (current_headers(shop_orders, ["ordered_at"]).where(F.col("ordered_at").isNotNull())
           .select("order_id", "ordered_at"))
    if priced is None:
        qty = order_product_quantities(order_lines, products).join(hdr, "order_id")
        log = capture_price_changes(products, price_updates).log
        priced = prices_in_force(qty, log, products, at="ordered_at", columns=("selling_price",))
    totals = priced.groupBy("order_id").agg(
        _sum_money(line_value(F.col("selling_price_in_force"), F.col("quantity"))).alias("total_at_order"))
    return hdr.select("order_id").join(totals, "order_id", "left")


def profit_by_month_at_order_time(shop_orders: DataFrame, order_lines: DataFrame,
                                  products: DataFrame, price_updates: DataFrame,
                                  priced: DataFrame | None = None) -> DataFrame:
    """month, paid, orders, revenue, profit with both prices as in force at order time.

    Like :func:`profit_by_month`, but each (order, product) quantity is priced
    by one as-of lookup into the price log for the selling and the delivery
    price in force when the order was placed, so later price changes do not
    rewrite past profit.  ``priced`` are the :func:`priced_lines` of all orders
    if they are stored already.
    """
    if priced is None:
        hdr = (current_headers(shop_orders, ["ordered_at", "status_id"])
               .where(F.col("ordered_at").isNotNull()))
        qty = order_product_quantities(order_lines, products).join(hdr, "order_id")
        log = capture_price_changes(products, price_updates).log
        priced = prices_in_force(qty, log, products, at="ordered_at")
    sell, buy = F.col("selling_price_in_force"), F.col("delivery_price_in_force")
    return priced.groupBy(month_start(F.col("ordered_at")).alias("month"),
                          is_paid(F.col("status_id")).alias("paid")).agg(
        F.count_distinct("order_id").alias("orders"),
        _sum_money(line_value(sell, F.col("quantity"))).alias("revenue"),
        _sum_money(line_margin(sell, buy, F.col("quantity"))).alias("profit"))


def basket_size_distribution(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """line_count, orders: how many orders have each number of distinct lines."""
    per_order = (distinct_lines(order_lines).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("line_count")))
    orders = shop_orders.select("order_id").distinct()
    sizes = (orders.join(per_order, "order_id", "left")
             .select(F.coalesce("line_count", F.lit(0)).alias("line_count")))
    return sizes.groupBy("line_count").agg(F.count(F.lit(1)).alias("orders"))


def unpaid_orders_aging(shop_orders: DataFrame, as_of="2025-01-01 00:00:00") -> DataFrame:
    """bucket, orders, oldest_ordered_at for orders still awaiting payment."""
    hdr = current_headers(shop_orders, ["status_id", "ordered_at"]).where(
        (F.col("status_id") == UNPAID_STATUS) & F.col("ordered_at").isNotNull())
    micros = (F.unix_micros(ts_lit(as_of).cast("timestamp"))
              - F.unix_micros(F.col("ordered_at").cast("timestamp")))
    age = F.floor(micros / F.lit(86_400_000_000))
    bucket = (F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90")
              .otherwise("90+"))
    return (hdr.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("orders"), F.min("ordered_at").alias("oldest_ordered_at")))


def status_funnel(shop_orders: DataFrame, order_statuses: DataFrame) -> DataFrame:
    """status_id, name, current_orders, ever_orders for every current status.

    ``ever_orders`` counts distinct (status, order) pairs, taken from the
    change feed with one aggregate; both counts are joined on the handful of
    status ids.
    """
    current = (current_headers(shop_orders, ["status_id"]).groupBy("status_id")
               .agg(F.count(F.lit(1)).alias("current_orders")))
    ever = (shop_orders.select("status_id", "order_id").distinct()
            .groupBy("status_id").agg(F.count(F.lit(1)).alias("ever_orders")))
    names = broadcast_small(order_statuses.select("status_id", "name"))
    return (current.join(ever, "status_id", "left").join(names, "status_id", "left")
            .select("status_id", "name", "current_orders", "ever_orders"))


def ingest_lateness(order_lines: DataFrame, shop_orders: DataFrame,
                    late_hours: int = 24) -> DataFrame:
    """day, lines, late_lines, max_late_hours by the day of each order's first change."""
    first = shop_orders.groupBy("order_id").agg(F.min("updated_at").alias("_first"))
    lines = distinct_lines(order_lines).select("order_id", "ingested_at").join(first, "order_id")
    late_micros = (F.unix_micros(F.col("ingested_at").cast("timestamp"))
                   - F.unix_micros(F.col("_first").cast("timestamp")))
    return (lines.groupBy(F.to_date("_first").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late_micros > F.lit(late_hours * 3_600_000_000)).alias("late_lines"),
                 F.floor(F.max(late_micros) / F.lit(3_600_000_000)).cast("bigint")
                 .alias("max_late_hours")))


def profit_by_month(shop_orders: DataFrame, order_lines: DataFrame,
                    products: DataFrame) -> DataFrame:
    """month, paid, orders, revenue, profit at catalogue prices."""
    hdr = (current_headers(shop_orders, ["ordered_at", "status_id"])
           .where(F.col("ordered_at").isNotNull())
           .select("order_id", F.trunc(F.to_date("ordered_at"), "month").alias("month"),
                   is_paid(F.col("status_id")).alias("paid")))
    terms = order_product_quantities(
        order_lines, products, ("selling_price", "delivery_price")).join(hdr, "order_id")
    return terms.groupBy("month", "paid").agg(
        F.count_distinct("order_id").alias("orders"),
        _sum_money(line_value(F.col("selling_price"), F.col("quantity"))).alias("revenue"),
        _sum_money(line_margin(F.col("selling_price"), F.col("delivery_price"),
                               F.col("quantity"))).alias("profit"))


def shopper_lifetime_value(shoppers: DataFrame, shop_orders: DataFrame,
                           order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """shopper_id, orders, first/last order time and paid revenue at catalogue prices."""
    hdr = current_headers(shop_orders, ["shopper_id", "ordered_at", "status_id"]).where(
        F.col("shopper_id").isNotNull())
    facts = hdr.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"))
    paid_orders = hdr.where(is_paid(F.col("status_id"))).select("order_id", "shopper_id")
    qty = order_product_quantities(order_lines, products, ("selling_price",))
    revenue = (qty.join(paid_orders, "order_id")
               .groupBy("shopper_id")
               .agg(_sum_money(line_value(F.col("selling_price"), F.col("quantity")))
                    .alias("_rev")))
    return (facts.join(shoppers.select("shopper_id"), "shopper_id", "left_semi")
            .join(revenue, "shopper_id", "left")
            .select("shopper_id", "orders", "first_order_at", "last_order_at",
                    F.coalesce("_rev", F.lit(0).cast("decimal(38,0)")).alias("paid_revenue")))


def repeat_purchase_by_cohort(shop_orders: DataFrame) -> DataFrame:
    """cohort, shoppers, repeaters, repeat_rate by month of each shopper's first order."""
    hdr = current_headers(shop_orders, ["shopper_id", "ordered_at"]).where(
        F.col("shopper_id").isNotNull() & F.col("ordered_at").isNotNull())
    per_shopper = hdr.groupBy("shopper_id").agg(
        F.trunc(F.to_date(F.min("ordered_at")), "month").alias("cohort"),
        F.count(F.lit(1)).alias("_orders"))
    return (per_shopper.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("shoppers"),
                 F.count_if(F.col("_orders") >= 2).alias("repeaters"))
            .withColumn("repeat_rate", F.col("repeaters") / F.col("shoppers")))


# ------------------------------------------------------------------------
# The same results in plain SQL over the landed tables, with the feed
# reductions of SQL_PRELUDE; the tests run them in DuckDB and compare.

RECOMPUTE_ORDER_TOTALS_SQL = SQL_PRELUDE + """
SELECT o.order_id, t.total_price FROM (SELECT DISTINCT order_id FROM shop_orders) o
LEFT JOIN (SELECT l.order_id, CAST(sum(p.selling_price * l.quantity) AS DECIMAL(38,0)) AS total_price
           FROM lines l JOIN products p USING (product_id) GROUP BY l.order_id) t USING (order_id)
"""

LINE_AMOUNTS_SQL = SQL_PRELUDE + """
SELECT l.item_id, p.selling_price * l.quantity AS line_value,
       (p.selling_price - p.delivery_price) * l.quantity AS line_margin
FROM lines l JOIN products p USING (product_id)
"""

LAST_ORDER_PER_SHOPPER_SQL = SQL_PRELUDE + """
SELECT shopper_id, order_id, ordered_at, status_id FROM hdr
WHERE shopper_id IS NOT NULL AND ordered_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY ordered_at DESC, order_id DESC) = 1
"""

UPDATE_ORDER_STATUS_SQL = SQL_PRELUDE + """
SELECT order_id, status_id AS old_status_id,
  CASE WHEN status_id = 4 AND ordered_at < TIMESTAMP '2024-12-01 00:00:00' THEN 1
       ELSE status_id END AS status_id
FROM hdr
"""

SHOPPERS_WITH_ORDERS_FULL_SQL = SQL_PRELUDE + """
SELECT s.shopper_id, h.order_id, h.shopper_id AS order_shopper_id
FROM shoppers s FULL JOIN hdr h ON s.shopper_id = h.shopper_id
"""

ORDER_STATUS_DURATIONS_SQL = """
WITH d AS (SELECT DISTINCT order_id, updated_at, status_id FROM shop_orders),
s AS (SELECT *, lag(status_id) OVER (PARTITION BY order_id ORDER BY updated_at) AS prev,
             row_number() OVER (PARTITION BY order_id ORDER BY updated_at) AS rn FROM d),
r AS (SELECT order_id, status_id AS from_status, updated_at AS entered_at,
             lead(status_id) OVER (PARTITION BY order_id ORDER BY updated_at) AS to_status,
             lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS left_at
      FROM s WHERE rn = 1 OR prev IS DISTINCT FROM status_id)
SELECT order_id, from_status, to_status, entered_at, left_at,
       (epoch_us(left_at) - epoch_us(entered_at)) / 3600000000.0 AS hours
FROM r WHERE left_at IS NOT NULL
"""

# Primary addresses after the insert rule and the re-election after removals.
PRIMARY_ADDRESSES_SQL = """
, book AS (
  SELECT a.*, a.address_id = min(a.address_id) OVER (PARTITION BY a.shopper_id) AS first_flag
  FROM addresses a
), kept AS (
  SELECT * FROM book WHERE address_id NOT IN (SELECT address_id FROM address_removals)
), touched AS (
  SELECT DISTINCT shopper_id FROM book
  WHERE address_id IN (SELECT address_id FROM address_removals)
), facts AS (
  SELECT shopper_id, bool_or(first_flag) AS has_primary, min(address_id) AS lowest
  FROM kept WHERE shopper_id IN (SELECT shopper_id FROM touched) GROUP BY shopper_id
), reelected AS (
  SELECT k.address_id, k.shopper_id, k.street_name, k.street_number,
    CASE WHEN f.shopper_id IS NULL THEN k.first_flag
         WHEN f.has_primary THEN k.first_flag
         ELSE k.address_id = f.lowest END AS is_primary
  FROM kept k LEFT JOIN facts f USING (shopper_id)
)
"""

ORDER_SHIPPING_LABELS_SQL = SQL_PRELUDE + PRIMARY_ADDRESSES_SQL + """
SELECT h.order_id, h.shopper_id, s.first_name, s.last_name, a.address_id, a.street_name,
       a.street_number
FROM hdr h LEFT JOIN shoppers s USING (shopper_id)
LEFT JOIN (SELECT * FROM reelected WHERE is_primary) a ON a.shopper_id = h.shopper_id
WHERE h.status_id = 4
"""

BASKET_SIZE_DISTRIBUTION_SQL = SQL_PRELUDE + """
SELECT line_count, count(*) AS orders FROM (
  SELECT o.order_id, coalesce(c.n, 0) AS line_count
  FROM (SELECT DISTINCT order_id FROM shop_orders) o
  LEFT JOIN (SELECT order_id, count(*) AS n FROM lines GROUP BY order_id) c USING (order_id))
GROUP BY line_count
"""

UNPAID_ORDERS_AGING_SQL = SQL_PRELUDE + """
SELECT bucket, count(*) AS orders, min(ordered_at) AS oldest_ordered_at FROM (
  SELECT ordered_at, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
                          WHEN age <= 90 THEN '31-90' ELSE '90+' END AS bucket
  FROM (SELECT ordered_at,
          floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(ordered_at)) / 86400000000)
          AS age
        FROM hdr WHERE status_id = 2 AND ordered_at IS NOT NULL))
GROUP BY bucket
"""

STATUS_FUNNEL_SQL = SQL_PRELUDE + """
SELECT c.status_id, st.name, c.current_orders, e.ever_orders
FROM (SELECT status_id, count(*) AS current_orders FROM hdr GROUP BY status_id) c
LEFT JOIN (SELECT status_id, count(DISTINCT order_id) AS ever_orders FROM shop_orders
           GROUP BY status_id) e USING (status_id)
LEFT JOIN order_statuses st USING (status_id)
"""

INGEST_LATENESS_SQL = SQL_PRELUDE + """
SELECT CAST(f.first_at AS DATE) AS day, count(*) AS lines,
  count(*) FILTER (WHERE epoch_us(l.ingested_at) - epoch_us(f.first_at) > 86400000000) AS late_lines,
  CAST(floor(max(epoch_us(l.ingested_at) - epoch_us(f.first_at)) / 3600000000) AS BIGINT)
    AS max_late_hours
FROM lines l JOIN (SELECT order_id, min(updated_at) AS first_at FROM shop_orders GROUP BY order_id) f
  USING (order_id)
GROUP BY day
"""

PROFIT_BY_MONTH_SQL = SQL_PRELUDE + """
SELECT CAST(date_trunc('month', h.ordered_at) AS DATE) AS month,
  coalesce(h.status_id IN (1, 3, 4, 5), false) AS paid,
  count(DISTINCT h.order_id) AS orders,
  CAST(sum(p.selling_price * l.quantity) AS DECIMAL(38,0)) AS revenue,
  CAST(sum((p.selling_price - p.delivery_price) * l.quantity) AS DECIMAL(38,0)) AS profit
FROM lines l JOIN hdr h USING (order_id) JOIN products p USING (product_id)
WHERE h.ordered_at IS NOT NULL GROUP BY ALL
"""

SHOPPER_LIFETIME_VALUE_SQL = SQL_PRELUDE + """
SELECT f.shopper_id, f.orders, f.first_order_at, f.last_order_at,
       coalesce(r.rev, 0) AS paid_revenue
FROM (SELECT shopper_id, count(*) AS orders, min(ordered_at) AS first_order_at,
             max(ordered_at) AS last_order_at
      FROM hdr WHERE shopper_id IN (SELECT shopper_id FROM shoppers) GROUP BY shopper_id) f
LEFT JOIN (SELECT h.shopper_id, CAST(sum(p.selling_price * l.quantity) AS DECIMAL(38,0)) AS rev
           FROM lines l JOIN hdr h USING (order_id) JOIN products p USING (product_id)
           WHERE h.status_id IN (1, 3, 4, 5) GROUP BY h.shopper_id) r USING (shopper_id)
"""

REPEAT_PURCHASE_BY_COHORT_SQL = SQL_PRELUDE + """
SELECT cohort, count(*) AS shoppers, count(*) FILTER (WHERE n >= 2) AS repeaters,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM (SELECT shopper_id, CAST(date_trunc('month', min(ordered_at)) AS DATE) AS cohort,
             count(*) AS n
      FROM hdr WHERE shopper_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY shopper_id)
GROUP BY cohort
"""

# The selling price in force at each order's time, by a correlated lookup into
# the price log (PRICE_LOG_SQL), falling back to the catalogue price.
ORDER_TOTALS_AT_ORDER_TIME_SQL_TEMPLATE = SQL_PRELUDE + """
, log AS ({log_sql})
SELECT h.order_id, t.total_at_order
FROM hdr h LEFT JOIN (
  SELECT l.order_id, CAST(sum(coalesce(
      (SELECT g.selling_price FROM log g WHERE g.product_id = l.product_id
         AND g.changed_at <= h2.ordered_at ORDER BY g.changed_at DESC, g.seq DESC LIMIT 1),
      p.selling_price) * l.quantity) AS DECIMAL(38,0)) AS total_at_order
  FROM lines l JOIN hdr h2 USING (order_id) JOIN products p USING (product_id)
  WHERE h2.ordered_at IS NOT NULL GROUP BY l.order_id) t USING (order_id)
WHERE h.ordered_at IS NOT NULL
"""

ORDER_TOTALS_AT_ORDER_TIME_SQL = ORDER_TOTALS_AT_ORDER_TIME_SQL_TEMPLATE.format(
    log_sql=PRICE_LOG_SQL)

PROFIT_BY_MONTH_AT_ORDER_TIME_SQL = SQL_PRELUDE + """
, log AS (""" + PRICE_LOG_SQL + """),
priced AS (
  SELECT h.order_id, CAST(date_trunc('month', h.ordered_at) AS DATE) AS month,
    coalesce(h.status_id IN (1, 3, 4, 5), false) AS paid, l.quantity,
    coalesce((SELECT g.selling_price FROM log g WHERE g.product_id = l.product_id
                AND g.changed_at <= h.ordered_at ORDER BY g.changed_at DESC, g.seq DESC LIMIT 1),
             CASE WHEN NOT EXISTS (SELECT 1 FROM log g WHERE g.product_id = l.product_id
                                     AND g.changed_at <= h.ordered_at)
                  THEN p.selling_price END) AS sp,
    coalesce((SELECT g.delivery_price FROM log g WHERE g.product_id = l.product_id
                AND g.changed_at <= h.ordered_at ORDER BY g.changed_at DESC, g.seq DESC LIMIT 1),
             CASE WHEN NOT EXISTS (SELECT 1 FROM log g WHERE g.product_id = l.product_id
                                     AND g.changed_at <= h.ordered_at)
                  THEN p.delivery_price END) AS dp
  FROM lines l JOIN hdr h USING (order_id) JOIN products p USING (product_id)
  WHERE h.ordered_at IS NOT NULL)
SELECT month, paid, count(DISTINCT order_id) AS orders,
  CAST(sum(sp * quantity) AS DECIMAL(38,0)) AS revenue,
  CAST(sum((sp - dp) * quantity) AS DECIMAL(38,0)) AS profit
FROM priced GROUP BY month, paid
"""
