"""Physical plans: no cartesian products, pruned scans, filters at the scan, partial aggregates."""

from __future__ import annotations

import re

import pytest

from tillroll.plans import jobs as J
from tillroll.sources.tables import load_shop

from conftest import data_dir

# Jobs that return a lazy plan over the landed tables (no eager writes or streams).
LAZY_JOBS = [
    "best_sellers", "bought_together", "top_bought_together", "category_paths",
    "order_item_features", "order_item_features_by_item", "active_shoppers",
    "ordered_products_by_category", "recent_price_changes", "price_timeline", "period_profit",
    "paid_period_profit", "profit_between_orders", "check_not_null", "check_primary_keys",
    "check_foreign_keys", "check_allowed_features", "check_unique_primary_address",
    "check_column_limits", "check_delete_allowed", "cascade_delete_addresses",
    "cascade_shopper_id_update", "assign_dense_ids", "fill_order_uuid", "update_order_status",
    "delete_removed_addresses", "product_price_change_images", "shoppers_with_orders_full",
    "login_hashes", "line_amounts", "last_order_per_shopper", "order_status_durations",
    "order_shipping_labels", "product_dimension", "order_totals_at_order_time",
    "profit_by_month", "revenue_by_category_subtree", "shopper_lifetime_value",
    "margin_by_brand", "feature_value_counts", "repeat_purchase_by_cohort",
    "basket_size_distribution", "unpaid_orders_aging", "status_funnel", "ingest_lateness",
    "price_change_frequency", "category_closure", "category_levels", "approx_distinct_buyers",
    "approx_order_value_quantiles", "heavy_hitter_products", "order_sample_by_month",
    "similar_products",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cartesian_product_or_nested_loop_join(name, spark):
    plan = physical_plan(getattr(J, f"{name}_job")(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_profit_reads_only_needed_columns_and_aggregates_partially(spark):
    plan = physical_plan(J.period_profit_job(spark, data_dir("sf0.01")))
    assert "order_uuid" not in plan and "shopper_id" not in plan
    assert "partial_sum" in plan and "partial_max_by" in plan


def test_price_report_filter_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = physical_plan(J.price_timeline_job(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    update_scans = [s for s in re.findall(r"FileScan parquet [^\n]*", plan)
                    if "price_updates" in s]
    assert update_scans and all("EqualTo(product_id,7)" in s for s in update_scans)


def test_best_sellers_is_a_top_k_not_a_full_sort(spark):
    plan = physical_plan(J.best_sellers_job(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_broadcast_hint_only_when_the_count_proves_the_side_small(spark):
    from tillroll.session import broadcast_derived, broadcast_small
    side = spark.range(5)
    assert broadcast_small(side, max_rows=4) is side
    assert broadcast_small(side, max_rows=5) is not side
    assert broadcast_derived(side, spark.range(10), max_rows=9) is side
    joined = spark.range(100).join(broadcast_small(side, max_rows=5), "id")
    assert "BroadcastHashJoin" in physical_plan(joined)


def test_hot_products_and_shoppers_can_be_split(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        from tillroll.operators.prices import capture_price_changes
        shop = load_shop(spark, data_dir("sf0.01"))
        log = physical_plan(capture_price_changes(shop.products, shop.price_updates).log)
        pairs = physical_plan(J.shoppers_with_orders_full_job(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
    # The catalogue joins above the windows, whose exchange is by product and block.
    assert log.index("Join [product_id") < log.index("Window")
    assert re.search(r"hashpartitioning\(product_id#\d+L?, _blk", log)
    assert "FullOuter" not in pairs


def test_sales_facts_reduce_the_headers_once(shop01):
    from tillroll.plans.pipelines import sales_facts
    plan = sales_facts(shop01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max_by(") == 1 and "FullOuter" not in plan
    # Order numbers and the texts of feature values stay out of joins and shuffles.
    joined = [line for line in plan.splitlines() if "Join" in line or "Aggregate" in line]
    assert joined and not any(re.search(r"order_uuid#|\bvalue#", line) for line in joined)
