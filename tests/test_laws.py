"""Laws the rules promise: order of arrival, splits and partitioning do not change results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tillroll.operators import feeds as FD

from conftest import DATA_ROOT, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    base = os.path.join(DATA_ROOT, request.param)
    return {n: spark.read.parquet(os.path.join(base, f"{n}.parquet"))
            for n in ("shop_orders", "addresses")}


def test_order_feed_merged_in_two_splits_in_either_order_equals_whole(tables):
    feed = tables["shop_orders"]
    cut = feed.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    early, late = feed.where(F.col("ingested_at") <= cut), feed.where(F.col("ingested_at") > cut)
    whole = rows_of(FD.current_order_state(feed))
    for first, second in ((early, late), (late, early)):
        state = FD.merge_order_changes(FD.distinct_changes(first), second)
        assert rows_of(FD.current_order_state(state)) == whole


def test_upserting_the_feed_twice_in_halves_equals_the_whole(tables, spark):
    from tillroll.plans.pipelines import upsert_current_orders
    from tillroll.sources.sinks import new_run_dir
    feed = tables["shop_orders"]
    cut = feed.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    first = upsert_current_orders(spark, feed.where(F.col("ingested_at") <= cut),
                                  new_run_dir(spark, prefix="upsert"))
    second = upsert_current_orders(spark, feed.where(F.col("ingested_at") > cut),
                                   new_run_dir(spark, prefix="upsert"), first["changes"])
    replay = upsert_current_orders(spark, feed.where(F.col("ingested_at") > cut),
                                   new_run_dir(spark, prefix="upsert"), second["changes"])
    whole = rows_of(FD.current_order_state(feed))
    assert rows_of(spark.read.parquet(second["current_orders"])) == whole
    assert rows_of(spark.read.parquet(replay["current_orders"])) == whole


@pytest.mark.parametrize("bucket_seconds", [1, 3_600, 86_400 * 365])
def test_status_durations_do_not_depend_on_the_bucket_width(bucket_seconds, tables):
    from tillroll.operators.orders import order_status_durations
    feed = tables["shop_orders"]
    assert (rows_of(order_status_durations(feed, bucket_seconds))
            == rows_of(order_status_durations(feed)))
