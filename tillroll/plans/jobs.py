"""Runnable jobs: each takes a Spark session and the folder of landed tables.

These are the entry points a scheduler calls.  Each reads the landed tables
lazily, applies one report, check or derivation with its default parameters
and returns the resulting DataFrame; no table data is collected.

Jobs whose rule maintains tables (validation, registrations, the category
load, order admission, prices, addresses, product features, order totals,
line cleaning, the order state, the batch pipelines) first write those
tables to a new folder under the session's output folder
(:func:`..sources.sinks.output_root`) and return their main result read
back from it.  Streaming jobs run their stream over the landed feed until it
is consumed, keeping progress in a checkpoint beside the output, and return
the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import addresses as A
from ..operators import catalogue as C
from ..operators import categories as CT
from ..operators import communities as CM
from ..operators import graph as GR
from ..operators import integrity as I
from ..operators import keys as K
from ..operators import logins as L
from ..operators import mining as M
from ..operators import models as MD
from ..operators import orders as O
from ..operators import payments as PY
from ..operators import people as PE
from ..operators import promotions as PR
from ..operators import sales as S
from ..operators import search as SE
from ..operators import shopping as SH
from ..operators.feeds import current_headers
from ..sources.sinks import new_run_dir, write_table
from ..sources.tables import load_shop, read_raw_tables
from ..streaming import feeds as ST
from ..streaming import orders as SO
from . import pipelines as PL
from . import reports as R
from . import sql_surface as SQ

# Offset of the stand-in key change that moves every shopper to a new id.
SHOPPER_ID_SHIFT = 1_000_000_000_000


def best_sellers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.best_sellers(load_shop(spark, base_dir))


def bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.bought_together(load_shop(spark, base_dir))


def top_bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_bought_together(load_shop(spark, base_dir))


def category_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.category_paths(load_shop(spark, base_dir))


def order_item_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.order_item_features(load_shop(spark, base_dir), match="product")


def order_item_features_by_item_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.order_item_features(load_shop(spark, base_dir), match="item")


def active_shoppers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.active_shoppers(load_shop(spark, base_dir))


def ordered_products_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.ordered_products_by_category(load_shop(spark, base_dir))


def recent_price_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.recent_price_changes(load_shop(spark, base_dir))


def price_timeline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.price_timeline(load_shop(spark, base_dir))


def period_profit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.period_profit(load_shop(spark, base_dir))


def paid_period_profit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.paid_period_profit(load_shop(spark, base_dir))


def profit_between_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.profit_between_orders(load_shop(spark, base_dir))


# ------------------------------------------------------------ integrity checks
def check_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.check_not_null(load_shop(spark, base_dir))


def check_primary_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.check_primary_keys(load_shop(spark, base_dir))


def check_foreign_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.check_foreign_keys(load_shop(spark, base_dir))


def check_allowed_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.check_allowed_features(load_shop(spark, base_dir))


def check_unique_primary_address_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.check_unique_primary_address(load_shop(spark, base_dir))


def check_column_limits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.check_column_limits(load_shop(spark, base_dir))


def check_delete_allowed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return I.check_delete_allowed(I.deletion_requests(shop), shop.shop_orders)


def validate_shop_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.persist_validation(spark, base_dir, new_run_dir(spark, prefix="validate_shop"))
    return spark.read.parquet(out["summary"])


# ------------------------------------------------------- keys and row changes
def cascade_delete_addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return K.cascade_delete(shop.addresses, I.deletion_requests(shop), "shopper_id")


def cascade_shopper_id_update_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    key_map = shop.shoppers.select(F.col("shopper_id").alias("old_id"),
                                   (F.col("shopper_id") + SHOPPER_ID_SHIFT).alias("new_id"))
    return K.cascade_key_update(shop.addresses, key_map, "shopper_id").select(
        "address_id", "shopper_id")


def assign_dense_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return K.assign_ids(shop.addresses, ["added_at", "address_id"], after=0).select(
        "address_id", "new_id")


def fill_order_uuid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.fill_order_uuid(current_headers(load_shop(spark, base_dir).shop_orders))


def append_status_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    new_rows = spark.createDataFrame([(6, "cancelled")], "status_id bigint, name string")
    without_name = spark.createDataFrame([(7,)], "status_id bigint")
    table = K.append_rows(shop.order_statuses, new_rows)
    return K.append_rows(table, without_name)


def update_order_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.update_order_status(load_shop(spark, base_dir).shop_orders)


def delete_removed_addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return A.remove_addresses(shop.addresses, shop.address_removals)


def product_price_change_images_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return C.product_price_change_images(shop.products, shop.price_updates)


def shoppers_with_orders_full_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return O.shoppers_with_orders_full(shop.shoppers, shop.shop_orders)


def login_hashes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.login_hashes(load_shop(spark, base_dir).shoppers)


# -------------------------------------------------------------- derived tables
def add_addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.persist_addresses(spark, base_dir, new_run_dir(spark, prefix="add_addresses"))
    return spark.read.parquet(out["addresses"]).select(*A.ADDRESS_FLAG_COLUMNS)


def reelect_primary_addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.persist_addresses(spark, base_dir, new_run_dir(spark, prefix="reelect_primary"),
                               apply_removals=True)
    return spark.read.parquet(out["addresses"]).select(*A.ADDRESS_FLAG_COLUMNS)


def capture_price_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.persist_price_changes(spark, base_dir, new_run_dir(spark, prefix="prices"))
    return spark.read.parquet(out["price_history"])


def inherit_product_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.persist_product_features(spark, base_dir,
                                      new_run_dir(spark, prefix="product_features"))
    return spark.read.parquet(out["product_features"])


def recompute_order_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.persist_order_totals(spark, base_dir, new_run_dir(spark, prefix="order_totals"))
    return spark.read.parquet(out["shop_orders"]).select("order_id", "total_price")


def current_order_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.upsert_current_orders(spark, load_shop(spark, base_dir).shop_orders,
                                   new_run_dir(spark, prefix="current_orders"))
    return spark.read.parquet(out["current_orders"])


def dedupe_order_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.persist_line_cleaning(spark, base_dir, new_run_dir(spark, prefix="line_cleaning"))
    return spark.read.parquet(out["decisions"])


def line_amounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return O.line_amounts(shop.order_lines, shop.products)


def last_order_per_shopper_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.last_order_per_shopper(load_shop(spark, base_dir).shop_orders)


def order_status_durations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.order_status_durations(load_shop(spark, base_dir).shop_orders)


def order_shipping_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return O.order_shipping_labels(shop.shop_orders, shop.shoppers, shop.addresses,
                                   shop.address_removals)


def product_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return C.product_dimension(shop.products, shop.categories, shop.category_features,
                               shop.features, shop.price_updates)


def order_totals_at_order_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return O.order_totals_at_order_time(shop.shop_orders, shop.order_lines, shop.products,
                                        shop.price_updates)


# ----------------------------------------------------------- analytic reports
def profit_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return O.profit_by_month(shop.shop_orders, shop.order_lines, shop.products)


def revenue_by_category_subtree_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return CT.revenue_by_category_subtree(shop.categories, shop.order_lines, shop.products)


def shopper_lifetime_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return O.shopper_lifetime_value(shop.shoppers, shop.shop_orders, shop.order_lines,
                                    shop.products)


def margin_by_brand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return C.margin_by_brand(shop.order_lines, shop.products)


def feature_value_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return C.feature_value_counts(shop.line_values, shop.features)


def repeat_purchase_by_cohort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.repeat_purchase_by_cohort(load_shop(spark, base_dir).shop_orders)


def basket_size_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return O.basket_size_distribution(shop.shop_orders, shop.order_lines)


def unpaid_orders_aging_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.unpaid_orders_aging(load_shop(spark, base_dir).shop_orders)


def status_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return O.status_funnel(shop.shop_orders, shop.order_statuses)


def ingest_lateness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return O.ingest_lateness(shop.order_lines, shop.shop_orders)


def price_change_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return C.price_change_frequency(shop.products, shop.price_updates)


def category_closure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.category_closure(load_shop(spark, base_dir).categories)


def category_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return CT.category_levels(load_shop(spark, base_dir).categories)


# ---------------------------------------------------------------------- ingest
def register_shoppers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.persist_registrations(spark, base_dir, new_run_dir(spark, prefix="registrations"))
    return spark.read.parquet(out["decisions"])


def load_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.persist_category_load(spark, base_dir, new_run_dir(spark, prefix="categories"))
    return spark.read.parquet(out["violations"])


def place_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = PL.persist_order_admission(spark, base_dir, new_run_dir(spark, prefix="orders"))
    return spark.read.parquet(out["decisions"])


# ----------------------------------------------------------------- sales facts
def sales_facts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    facts = S.sales_facts(shop.shop_orders, shop.order_lines, shop.line_values, shop.shoppers,
                          shop.products, shop.order_statuses, shop.category_features,
                          shop.price_updates)
    return spark.read.parquet(write_table(facts, new_run_dir(spark, prefix="sales_facts")))


def sales_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return S.sales_cube(sales_facts_job(spark, base_dir), shop.products, shop.categories)


def price_change_effect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return S.price_change_effect(shop.products, shop.price_updates, shop.shop_orders,
                                 shop.order_lines)


def order_book_by_month_end_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return S.order_book_by_month_end(shop.shop_orders, shop.order_statuses, shop.order_lines,
                                     shop.products, shop.price_updates)


def address_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return A.address_history(shop.addresses, shop.address_removals)


def churn_prediction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return MD.churn_prediction(shop.shop_orders, shop.order_lines)


# ------------------------------------------------------------ the SQL surface
def active_shoppers_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    SQ.register_active_shoppers_view(load_shop(spark, base_dir))
    return SQ.query_active_shoppers_view(spark)


def ordered_products_function_job(spark: SparkSession, base_dir: str) -> DataFrame:
    SQ.register_ordered_products_function(load_shop(spark, base_dir))
    return SQ.call_ordered_products(spark)


# --------------------------------------------------------- table-level batch
def read_raw_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_tables(spark, base_dir)


def write_shop_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.write_shop_tables(spark, base_dir, new_run_dir(spark, prefix="shop_tables"))


def publish_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.publish_reports(spark, base_dir, new_run_dir(spark, prefix="reports"))


def nightly_shop_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.nightly_shop_refresh(spark, base_dir, new_run_dir(spark, prefix="nightly"))


# ------------------------------------------------------------------ streaming
def _replay(spark: SparkSession, prefix: str) -> ST.StreamSettings:
    run = new_run_dir(spark, prefix=prefix)
    return ST.StreamSettings(out_dir=f"{run}/out", checkpoint_dir=f"{run}/checkpoint")


def stream_order_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _replay(spark, "stream_order_lines")
    ST.run_to_end(ST.start_order_lines(ST.stream_table(spark, base_dir, "order_lines"),
                                       settings))
    return ST.read_stream_lines(spark, settings.out_dir)


def stream_order_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _replay(spark, "stream_order_status")
    ST.run_to_end(ST.start_order_status(ST.stream_table(spark, base_dir, "shop_orders"),
                                        settings))
    return ST.read_order_status(spark, settings.out_dir)


def stream_first_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _replay(spark, "stream_first_orders")
    ST.run_to_end(ST.start_first_orders(ST.stream_table(spark, base_dir, "shop_orders"),
                                        settings))
    return ST.read_first_orders(spark, settings.out_dir)


def stream_running_best_sellers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _replay(spark, "stream_best_sellers")
    ST.run_to_end(ST.start_running_best_sellers(
        ST.stream_table(spark, base_dir, "order_lines"), settings))
    return ST.read_running_best_sellers(spark, settings.out_dir)


def stream_price_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _replay(spark, "stream_price_history")
    shop = load_shop(spark, base_dir)
    ST.run_to_end(ST.start_price_history(ST.stream_table(spark, base_dir, "price_updates"),
                                         shop.products, settings))
    return ST.read_price_history(spark, settings.out_dir)


def stream_hourly_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _replay(spark, "stream_hourly_revenue")
    shop = load_shop(spark, base_dir)
    ST.run_to_end(ST.start_hourly_revenue(ST.stream_table(spark, base_dir, "order_lines"),
                                          shop.shop_orders, shop.products, settings))
    return ST.read_hourly_revenue(spark, settings.out_dir)


# ----------------------------------------------------- sketches and itemsets
def approx_distinct_buyers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return M.approx_distinct_buyers(shop.order_lines, shop.shop_orders)


def approx_order_value_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return M.approx_order_value_quantiles(shop.shop_orders, shop.order_lines, shop.products)


def heavy_hitter_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.heavy_hitter_products(load_shop(spark, base_dir).order_lines)


def order_sample_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.order_sample_by_month(load_shop(spark, base_dir).shop_orders)


def frequent_itemsets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.frequent_itemsets(load_shop(spark, base_dir).order_lines)


def association_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.association_rules(load_shop(spark, base_dir).order_lines)


# ---------------------------------------------------------------------- graph
def co_purchase_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return GR.co_purchase_components(load_shop(spark, base_dir).order_lines)


def co_purchase_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return GR.co_purchase_rank(load_shop(spark, base_dir).order_lines)


def product_communities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return CM.product_communities(load_shop(spark, base_dir).order_lines)


def similar_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return GR.similar_products(load_shop(spark, base_dir).order_lines)


# --------------------------------------------------------------------- models
def product_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return MD.product_recommendations(shop.shop_orders, shop.order_lines)


def shopper_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return MD.shopper_segments(shop.shoppers, shop.shop_orders, shop.order_lines, shop.products,
                               shop.categories)


def demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return MD.demand_forecast(shop.shop_orders, shop.order_lines, shop.products)


def basket_completion_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return MD.basket_completion_model(load_shop(spark, base_dir).order_lines)


def stream_place_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _replay(spark, "stream_place_orders")
    shop = load_shop(spark, base_dir)
    ST.run_to_end(ST.start_place_orders(
        *(ST.stream_table(spark, base_dir, name)
          for name in ("shop_orders", "order_lines", "line_values")),
        shop.shoppers, shop.products, shop.order_statuses, shop.category_features, settings))
    return ST.read_order_decisions(spark, settings.out_dir)


def profit_by_month_at_order_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return O.profit_by_month_at_order_time(shop.shop_orders, shop.order_lines, shop.products,
                                           shop.price_updates)


def best_sellers_by_category_subtree_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return CT.best_sellers_by_category_subtree(shop.categories, shop.order_lines, shop.products)


# ------------------------------------------------- prices, payments, shopping
def overlapping_price_cuts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return PR.overlapping_price_cuts(shop.products, shop.price_updates)


def price_elasticity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return PR.price_elasticity(shop.products, shop.price_updates, shop.order_lines, shop.shop_orders)


def time_to_payment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PY.time_to_payment(load_shop(spark, base_dir).shop_orders)


def buyers_in_period_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the daily summaries, then answer every period of whole months from them."""
    daily = write_table(SH.daily_buyers(load_shop(spark, base_dir).shop_orders),
                        new_run_dir(spark, prefix="daily_buyers"))
    return SH.buyers_in_period(spark.read.parquet(daily), SH.month_pairs(spark)).select(
        "from_month", "to_month", "buyers")


def next_purchases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return SH.next_purchases(shop.order_lines, shop.shop_orders)


def abandoned_baskets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return SH.abandoned_baskets(shop.basket_events, shop.products, shop.shop_orders, shop.order_lines)


# Searches that the shop's front page offers as examples.
EXAMPLE_SEARCHES = ["norvale hoodie", "light water repellent anorak", "légère cardigan"]


def product_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the word index of the catalogue, then answer the example searches from it."""
    out = PL.write_tables(new_run_dir(spark, prefix="word_index"),
                          vars(SE.word_index(load_shop(spark, base_dir).products)))
    index = SE.WordIndex(**{name: spark.read.parquet(path) for name, path in out.items()})
    return SE.search_products(index, EXAMPLE_SEARCHES)


def duplicate_shoppers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return PE.duplicate_shoppers(shop.shoppers, shop.addresses, shop.counter_signups)


def close_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.post_books(load_shop(spark, base_dir), new_run_dir(spark, prefix="books"))


def stream_order_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = _replay(spark, "stream_order_totals")
    ST.run_to_end(SO.start_order_totals(
        ST.stream_table(spark, base_dir, "shop_orders"), ST.stream_table(spark, base_dir, "order_lines"),
        load_shop(spark, base_dir).products, settings))
    return SO.read_order_totals(spark, settings.out_dir)


def stream_payment_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    settings, late = _replay(spark, "stream_payment_alerts"), _replay(spark, "late_order_changes")
    headers = ST.stream_table(spark, base_dir, "shop_orders")
    for query in (SO.start_late_changes(headers, late), SO.start_payment_alerts(headers, settings)):
        ST.run_to_end(query)
    return SO.read_payment_alerts(spark, settings.out_dir)
