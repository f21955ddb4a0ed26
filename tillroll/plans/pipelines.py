"""Batch entry points that write tables: persisting, publishing, the nightly run.

Each function takes the folder of landed tables and an output folder and
writes every result to a new table folder (see :mod:`..sources.sinks`); it
returns a small DataFrame listing what was written, with row counts read
back from the written tables.

What several outputs share is written once and read back: decisions on
requests, classified lines, the distinct order lines that reports start from.
In the nightly run each step works on what the one before has written, so a
rejected order is in no report.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import addresses as A
from ..operators import books as B
from ..operators import catalogue as C
from ..operators import categories as CT
from ..operators import feeds as FD
from ..operators import ingest as G
from ..operators import integrity as I
from ..operators import orders as O
from ..operators import prices as P
from ..operators import sales as S
from ..schema import ID, TABLES
from ..sources.sinks import table_exists, write_table, written_counts
from ..sources.tables import SchemaMismatch, load_shop, read_raw_tables
from . import reports as R

CURRENT_ORDERS_SCHEMA = T.StructType(
    [f for f in TABLES["shop_orders"].fields if f.name != "ingested_at"]
    + [T.StructField("change_count", ID, True)])


def _join(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def write_shop_tables(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Persist the cleaned shop tables with their declared types, one new folder each.

    shop_orders becomes the merged current state, order_lines the clean
    distinct lines, addresses carry the corrected primary flags; categories,
    shoppers, products and line_values are written as given.
    """
    shop = load_shop(spark, base_dir)
    tables = {
        "categories": (shop.categories, TABLES["categories"]),
        "shoppers": (shop.shoppers, TABLES["shoppers"]),
        "addresses": (A.add_addresses(shop.addresses), TABLES["addresses"]),
        "products": (shop.products, TABLES["products"]),
        "shop_orders": (FD.current_order_state(shop.shop_orders), CURRENT_ORDERS_SCHEMA),
        "order_lines": (FD.clean_order_lines(shop.order_lines, shop.shop_orders,
                                             shop.products), TABLES["order_lines"]),
        "line_values": (shop.line_values, TABLES["line_values"]),
    }
    written = {name: write_table(df, _join(out_dir, name), schema)
               for name, (df, schema) in tables.items()}
    return written_counts(spark, written)


WRITE_SHOP_TABLES_SQL = FD.SQL_PRELUDE + """
SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'addresses', count(*) FROM addresses
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM hdr
UNION ALL SELECT 'order_lines', count(*) FROM lines
  WHERE order_id IN (SELECT order_id FROM shop_orders)
    AND product_id IN (SELECT product_id FROM products) AND quantity >= 1
UNION ALL SELECT 'line_values', count(*) FROM line_values
"""


def sales_facts(shop, decisions: DataFrame | None = None, priced: DataFrame | None = None) -> DataFrame:
    """The sales facts of a shop as landed."""
    return S.sales_facts(shop.shop_orders, shop.order_lines, shop.line_values, shop.shoppers,
                         shop.products, shop.order_statuses, shop.category_features,
                         shop.price_updates, decisions, priced)


def priced_lines(shop) -> DataFrame:
    """The lines of all orders at the prices of their time, from which three reports start."""
    headers = FD.current_headers(shop.shop_orders, ["shopper_id", "ordered_at", "status_id"])
    return O.priced_lines(headers, shop.order_lines, shop.products, shop.price_updates)


def report_frames(shop, listed: DataFrame | None = None,
                  facts: DataFrame | None = None,
                  priced: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every shop report with its default parameters, by report name.

    ``listed`` is the catalogue before the price updates, where the price
    histories start; by default the shop's own.  ``facts`` are the sales facts
    and ``priced`` the :func:`priced_lines` if they are stored already.
    """
    listed = shop.products if listed is None else listed
    history = shop.replace(products=listed)
    facts = sales_facts(history) if facts is None else facts
    return {
        "category_paths": R.category_paths(shop),
        "order_item_features": R.order_item_features(shop, match="product"),
        "order_item_features_by_item": R.order_item_features(shop, match="item"),
        "active_shoppers": R.active_shoppers(shop),
        "ordered_products_by_category": R.ordered_products_by_category(shop),
        "best_sellers": R.best_sellers(shop),
        "bought_together": R.bought_together(shop),
        "top_bought_together": R.top_bought_together(shop),
        "recent_price_changes": R.recent_price_changes(history),
        "price_timeline": R.price_timeline(history),
        "period_profit": R.period_profit(shop),
        "paid_period_profit": R.paid_period_profit(shop),
        "profit_between_orders": R.profit_between_orders(shop),
        "profit_by_month": O.profit_by_month(shop.shop_orders, shop.order_lines, shop.products),
        "shopper_lifetime_value": O.shopper_lifetime_value(
            shop.shoppers, shop.shop_orders, shop.order_lines, shop.products),
        "margin_by_brand": C.margin_by_brand(shop.order_lines, shop.products),
        "best_sellers_by_category_subtree": CT.best_sellers_by_category_subtree(
            shop.categories, shop.order_lines, shop.products),
        "basket_size_distribution": O.basket_size_distribution(shop.shop_orders,
                                                               shop.order_lines),
        "status_funnel": O.status_funnel(shop.shop_orders, shop.order_statuses),
        "unpaid_orders_aging": O.unpaid_orders_aging(shop.shop_orders),
        "repeat_purchase_by_cohort": O.repeat_purchase_by_cohort(shop.shop_orders),
        "profit_by_month_at_order_time": O.profit_by_month_at_order_time(
            shop.shop_orders, shop.order_lines, listed, shop.price_updates, priced),
        "revenue_by_category_subtree": CT.revenue_by_category_subtree(
            shop.categories, shop.order_lines, shop.products),
        "feature_value_counts": C.feature_value_counts(shop.line_values, shop.features),
        "price_change_frequency": C.price_change_frequency(listed, shop.price_updates),
        "ingest_lateness": O.ingest_lateness(shop.order_lines, shop.shop_orders),
        "order_status_durations": O.order_status_durations(shop.shop_orders),
        "order_shipping_labels": O.order_shipping_labels(
            shop.shop_orders, shop.shoppers, shop.addresses, shop.address_removals),
        "sales_cube": S.sales_cube(facts, shop.products, shop.categories),
        "price_change_effect": S.price_change_effect(
            listed, shop.price_updates, shop.shop_orders, shop.order_lines),
        "order_book_by_month_end": S.order_book_by_month_end(
            shop.shop_orders, shop.order_statuses, shop.order_lines, listed, shop.price_updates,
            priced),
    }


def publish_reports(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Compute every report with its default parameters and write each to its own folder."""
    landed = load_shop(spark, base_dir)
    shop = landed.replace(order_lines=_stored(FD.distinct_lines(landed.order_lines),
                                              _join(out_dir, "inputs/order_lines")))
    priced = _stored(priced_lines(shop), _join(out_dir, "inputs/priced_lines"))
    facts = _stored(sales_facts(shop, priced=priced), _join(out_dir, "inputs/sales_facts"))
    return written_counts(spark, write_tables(out_dir, report_frames(shop, facts=facts, priced=priced)))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read back, for results with several uses."""
    return df.sparkSession.read.parquet(write_table(df, path))


def write_admission(shop, out_dir: str) -> dict[str, str]:
    """Decide the shop's orders, then write the decisions and the accepted rows."""
    decisions = _join(out_dir, "decisions")
    adm = G.admit_orders(
        _stored(G.decide_orders(shop.shop_orders, shop.order_lines, shop.line_values,
                                shop.shoppers, shop.products, shop.order_statuses,
                                shop.category_features), decisions),
        shop.shop_orders, shop.order_lines, shop.line_values, shop.products)
    return {"decisions": decisions, **write_tables(out_dir, {
        "headers": adm.headers, "lines": adm.lines, "values": adm.values})}


def write_validation(shop, out_dir: str) -> dict[str, str]:
    """Write each check's violations, then their summary from what was written."""
    details = write_tables(out_dir, I.validation_details(shop))
    found = {name: shop.spark.read.parquet(path) for name, path in details.items()}
    return {**details, **write_tables(out_dir, {"summary": I.validation_summary(found)})}


def nightly_shop_refresh(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The whole nightly batch: read, validate, admit orders, apply prices, derive, report.

    Returns step, table_name, row_count for every table written.  A landed
    table whose schema differs from the declared one stops the run before
    anything is written.
    """
    raw = read_raw_tables(spark, base_dir)
    bad = raw.where(~F.col("schema_ok")).select("table_name").collect()
    if bad:
        raise SchemaMismatch("landed tables differ from their declared schema: "
                             + ", ".join(r.table_name for r in bad))
    shop = load_shop(spark, base_dir)
    folder = partial(_join, out_dir)
    lines = _stored(FD.distinct_lines(shop.order_lines), folder("inputs/order_lines"))
    steps = {"validation": write_validation(shop, folder("validation")),
             "orders": write_admission(shop.replace(order_lines=lines), folder("orders"))}

    prices = P.capture_price_changes(shop.products, shop.price_updates)
    steps["prices"] = write_tables(folder("prices"), {
        "price_history": prices.log, "products": prices.products,
        "rejected_updates": prices.rejects})

    # From here on: accepted orders at the new prices.
    orders = {name: spark.read.parquet(path) for name, path in steps["orders"].items()}
    changes = _stored(shop.shop_orders.join(orders["decisions"].where("accepted"), "order_id",
                                            "left_semi"), folder("orders/changes"))
    admitted = shop.replace(
        shop_orders=changes, line_values=orders["values"],
        order_lines=orders["lines"].withColumn("copies", F.lit(1)),  # admitted lines are distinct
        products=spark.read.parquet(steps["prices"]["products"]))
    steps["derived"] = write_tables(folder("derived"), {
        "addresses": A.reelect_primary_addresses(A.add_addresses(shop.addresses),
                                                 shop.address_removals),
        "product_features": C.inherit_product_features(admitted.products,
                                                       shop.category_features),
        "current_orders": FD.current_order_state(changes),
    })
    history = admitted.replace(products=shop.products)
    priced = _stored(priced_lines(history), folder("inputs/priced_lines"))
    facts = _stored(sales_facts(history, orders["decisions"], priced), folder("inputs/sales_facts"))
    steps["reports"] = write_tables(folder("reports"),
                                    report_frames(admitted, shop.products, facts, priced))
    return reduce(DataFrame.unionByName, [
        written_counts(spark, written).select(F.lit(step).alias("step"), "table_name",
                                              "row_count")
        for step, written in steps.items()])


# ------------------------------------------------------------------------
# Persisting forms of single rules: each writes its tables to new folders
# under ``out_dir`` and returns the folder of every table it wrote.

def write_tables(out_dir: str, frames: dict[str, DataFrame]) -> dict[str, str]:
    """Write each DataFrame to ``out_dir/<name>``; returns name -> folder."""
    return {name: write_table(df, _join(out_dir, name)) for name, df in frames.items()}


def persist_validation(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Per-check violation details and the summary."""
    return write_validation(load_shop(spark, base_dir), out_dir)


def persist_registrations(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Clients, logins and the decision per request (rejected ones with the reason)."""
    reg = G.split_registrations(_stored(
        G.decide_registrations(load_shop(spark, base_dir).shoppers), _join(out_dir, "requests")))
    return write_tables(out_dir, {"clients": reg.clients, "logins": reg.logins,
                                  "decisions": reg.decisions})


def persist_category_load(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The category table after the load (the batch only if valid) and the violations."""
    load = G.load_categories(load_shop(spark, base_dir).categories)
    return write_tables(out_dir, {"categories": load.categories,
                                  "violations": load.violations})


def persist_order_admission(spark: SparkSession, base_dir: str,
                            out_dir: str) -> dict[str, str]:
    """Accepted headers (uuid filled, totals set), lines and values, and all decisions."""
    return write_admission(load_shop(spark, base_dir), out_dir)


def persist_price_changes(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The price history log, the products with final prices and the rejected updates."""
    shop = load_shop(spark, base_dir)
    ch = P.capture_price_changes(shop.products, shop.price_updates)
    return write_tables(out_dir, {"price_history": ch.log, "products": ch.products,
                                  "rejected_updates": ch.rejects})


def persist_addresses(spark: SparkSession, base_dir: str, out_dir: str,
                      apply_removals: bool = False) -> dict[str, str]:
    """The address table with corrected flags, optionally after the removals."""
    shop = load_shop(spark, base_dir)
    book = A.add_addresses(shop.addresses)
    if apply_removals:
        book = A.reelect_primary_addresses(book, shop.address_removals)
    return write_tables(out_dir, {"addresses": book})


def persist_product_features(spark: SparkSession, base_dir: str,
                             out_dir: str) -> dict[str, str]:
    shop = load_shop(spark, base_dir)
    return write_tables(out_dir, {"product_features": C.inherit_product_features(
        shop.products, shop.category_features)})


def persist_order_totals(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Current order headers with total_price."""
    shop = load_shop(spark, base_dir)
    return write_tables(out_dir, {"shop_orders": O.orders_with_totals(
        shop.shop_orders, shop.order_lines, shop.products)})


def persist_line_cleaning(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The clean lines table and the quarantine table with reasons."""
    shop = load_shop(spark, base_dir)
    classified = _stored(FD.classify_lines(shop.order_lines, shop.shop_orders, shop.products),
                         _join(out_dir, "classified"))
    return write_tables(out_dir, {
        "clean_lines": classified.where(F.col("status") == "clean").select(
            "item_id", "order_id", "product_id", "quantity", "ingested_at"),
        "quarantine": classified.where(F.col("status") == "quarantined"),
        "decisions": classified.select("item_id", "order_id", "product_id", "quantity",
                                       "status", "reason", "copies"),
    })


def upsert_current_orders(spark: SparkSession, new_rows: DataFrame, out_dir: str,
                          previous_state: str | None = None) -> dict[str, str]:
    """Fold newly landed order-feed rows into the stored state; write a new version.

    The state is the set of distinct (order_id, updated_at) changes; a
    replayed or re-delivered row collapses into it, so running the same rows
    again after a stop cannot double count.  Writes ``changes`` (the new
    state, to pass as ``previous_state`` next time) and ``current_orders``
    (one row per order, keyed by order_id).
    """
    if previous_state is None:
        state = FD.distinct_changes(new_rows)
    else:
        state = FD.merge_order_changes(spark.read.parquet(previous_state), new_rows)
    changes = write_table(state, _join(out_dir, "changes"))
    current = FD.current_order_state(spark.read.parquet(changes))
    return {"changes": changes,
            "current_orders": write_table(current, _join(out_dir, "current_orders"))}


KNOWN_UNTIL = "known_until"


def post_books(shop, books_dir: str, closing_day: int = B.CLOSING_DAY) -> DataFrame:
    """Write the monthly books, leave closed months as written, and return all of them.

    Every run adds a folder named after the latest arrival it knows of.  It
    holds the months that were still open at the run before; the others are not
    written again.  The rows of a month are those of the last run that wrote it.
    A run that knows nothing new writes nothing.
    """
    arrivals = shop.order_lines.select("ingested_at").union(shop.shop_orders.select("ingested_at"))
    clock = arrivals.agg(F.max(F.unix_micros(F.col("ingested_at").cast("timestamp")))).first()[0] or 0
    path = _join(books_dir, f"{KNOWN_UNTIL}={clock}")
    if not table_exists(shop.spark, path):
        books = B.month_books(shop.order_lines, shop.shop_orders, shop.products, shop.price_updates, closing_day)
        if table_exists(shop.spark, books_dir):
            before = shop.spark.read.parquet(books_dir).agg(F.max(KNOWN_UNTIL)).first()[0]
            closes = F.add_months("booked_month", 1) + F.expr(f"INTERVAL {closing_day - 1} DAYS")
            books = books.where(F.unix_micros(closes.cast("timestamp")) > F.lit(before))
        write_table(books, path, staging_dir=_join(books_dir, "_staging"))
    written = shop.spark.read.parquet(books_dir)
    last = written.groupBy("booked_month").agg(F.max(KNOWN_UNTIL).alias(KNOWN_UNTIL))
    return written.join(F.broadcast(last), ["booked_month", KNOWN_UNTIL]).select(
        "booked_month", "sold_month", "lines", "revenue")
