"""Price updates: the log, the final catalogue and the block-wise scan."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.prices import PRICE_LOG_SQL, capture_price_changes, prices_in_force

from conftest import assert_same_rows, rows_of


@pytest.mark.parametrize("block", [1 << 16, 7, 1])
def test_log_matches_sql_for_any_block_size(block, shop01, duck01):
    log = capture_price_changes(shop01.products, shop01.price_updates, block_size=block).log
    assert_same_rows(log, duck01, PRICE_LOG_SQL)


def test_log_matches_sql_on_odd_rows(shop_odd, duck_odd):
    log = capture_price_changes(shop_odd.products, shop_odd.price_updates, block_size=5).log
    assert_same_rows(log, duck_odd, PRICE_LOG_SQL)


def test_old_prices_chain_to_previous_new_prices(shop01):
    log = capture_price_changes(shop01.products, shop01.price_updates, block_size=11).log
    w = Window.partitionBy("product_id").orderBy("seq")
    broken = (log.withColumn("_pd", F.lag("delivery_price").over(w))
              .withColumn("_ps", F.lag("selling_price").over(w))
              .where(F.col("_pd").isNotNull()
                     & (~F.col("_pd").eqNullSafe(F.col("old_delivery_price"))
                        | ~F.col("_ps").eqNullSafe(F.col("old_selling_price")))))
    assert broken.count() == 0


def test_final_prices_are_last_log_prices(shop01):
    ch = capture_price_changes(shop01.products, shop01.price_updates)
    last = ch.log.groupBy("product_id").agg(
        F.max_by("delivery_price", "seq").alias("d"), F.max_by("selling_price", "seq").alias("s"))
    bad = (ch.products.join(last, "product_id")
           .where(~F.col("d").eqNullSafe(F.col("delivery_price"))
                  | ~F.col("s").eqNullSafe(F.col("selling_price"))))
    assert bad.count() == 0
    assert ch.products.count() == shop01.products.count()


def test_unknown_and_empty_updates(spark):
    from decimal import Decimal as D
    # A tiny catalogue and update feed made up for this test.
    prods = spark.createDataFrame(
        [(1, 10, D(5), None)],
        "product_id bigint, category_id bigint, delivery_price decimal(18,0), "
        "selling_price decimal(18,0)")
    upd = spark.createDataFrame(
        [(1, 1, None, None), (2, 9, D(1), D(2)), (3, 1, None, D(8)), (4, 1, D(6), None),
         (5, 1, D(6), None)],
        "seq bigint, product_id bigint, delivery_price decimal(18,0), selling_price decimal(18,0)"
    ).withColumn("changed_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    ch = capture_price_changes(prods, upd, block_size=2)
    assert rows_of(ch.log.select("seq", "old_delivery_price", "delivery_price",
                                 "old_selling_price", "selling_price")) == [
        (3, 5, 5, None, 8), (4, 5, 6, 8, 8), (5, 6, 6, 8, 8)]
    assert rows_of(ch.rejects.select("seq", "reason")) == [(2, "unknown_product")]
    assert rows_of(ch.products.select("delivery_price", "selling_price")) == [(6, 8)]


@pytest.fixture(scope="module")
def price_tables(spark):
    """A small made-up log, and a catalogue that lists product 2 twice."""
    log = spark.createDataFrame(
        [(1, 1, "2024-01-10 12:00:00", 11), (2, 1, "2024-01-10 12:00:00", 12), (3, 1, "2024-09-01 00:00:00", None),
         (4, 1, None, 99), (5, 2, "2024-03-05 00:00:00", 25)],
        "seq bigint, product_id bigint, changed_at string, selling_price int").withColumn(
            "changed_at", F.col("changed_at").cast("timestamp_ntz"))
    products = spark.createDataFrame([(1, 10), (2, 20), (2, 20), (3, None)], "product_id bigint, selling_price int")
    return log, products


@pytest.mark.parametrize("days", [1, 30, 3650])
def test_prices_in_force_for_any_block_length(days, spark, price_tables):
    asked = [(1, "2024-01-10 11:59:59", 10), (1, "2024-01-10 12:00:00", 12), (1, "2024-01-11 00:00:00", 12),
             (1, "2024-08-31 23:59:59", 12), (1, "2024-09-01 00:00:00", None), (1, "2030-01-01 00:00:00", None),
             (2, "1999-01-01 00:00:00", 20), (2, "2024-06-01 00:00:00", 25), (3, "2024-06-01 00:00:00", None),
             (4, "2024-06-01 00:00:00", None), (None, "2024-06-01 00:00:00", None), (1, None, None)]
    lookups = spark.createDataFrame([row[:2] for row in asked], "product_id bigint, at string").withColumn(
        "at", F.col("at").cast("timestamp_ntz"))
    found = prices_in_force(lookups, *price_tables, columns=("selling_price",), block_days=days)
    # Rows without a product or a time have no price; a product listed twice answers twice.
    wanted = [row for row in asked if row[0] and row[1] for _ in range(2 if row[0] == 2 else 1)]
    assert rows_of(found.withColumn("at", F.col("at").cast("string"))) == rows_of(
        spark.createDataFrame(wanted, "product_id bigint, at string, price int"))


def test_lookups_are_read_once(spark, price_tables):
    lookups = spark.range(9).select(F.col("id").alias("product_id"), F.lit("2024-06-01").cast("timestamp_ntz").alias("at"))
    plan = prices_in_force(lookups, *price_tables, columns=("selling_price",))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("Range (0, 9") == 1
