"""Streaming jobs: replays in several files, stopped and restarted, equal the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tillroll.plans import jobs as J
from tillroll.schema import TABLES
from tillroll.sources.tables import load_shop
from tillroll.streaming import feeds as ST

from conftest import DATA_ROOT, assert_same_rows, data_dir, duck_for

PARTS = 4


def land_in_parts(spark, base_dir: str, name: str, order_col: str, landing: str,
                  parts: range) -> None:
    """Append the given arrival slices of a landed table as new files, in order."""
    df = spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
    sliced = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order_col, df.columns[0])))
    for k in parts:
        (sliced.where(F.col("_part") == k + 1).drop("_part").coalesce(1)
         .write.mode("append").parquet(os.path.join(landing, f"{name}.parquet")))


def replay_twice(spark, scale, name, order_col, start, read):
    """Land half the slices, run, land the rest, run again from the same checkpoint."""
    base = os.path.join(DATA_ROOT, scale)
    run = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(run, "landing")
    settings = ST.StreamSettings(out_dir=os.path.join(run, "out"),
                                 checkpoint_dir=os.path.join(run, "checkpoint"))
    for parts in (range(0, PARTS // 2), range(PARTS // 2, PARTS)):
        land_in_parts(spark, base, name, order_col, landing, parts)
        stream = ST.stream_table(spark, landing, name, files_per_batch=1)
        ST.run_to_end(start(stream, load_shop(spark, base), settings))
    return read(spark, settings.out_dir)


CASES = [
    ("order_lines", "order_lines", "ingested_at",
     lambda s, shop, st: ST.start_order_lines(s, st), ST.read_stream_lines,
     ST.STREAM_ORDER_LINES_SQL),
    ("order_status", "shop_orders", "ingested_at",
     lambda s, shop, st: ST.start_order_status(s, st), ST.read_order_status,
     ST.STREAM_ORDER_STATUS_SQL),
    ("first_orders", "shop_orders", "ingested_at",
     lambda s, shop, st: ST.start_first_orders(s, st), ST.read_first_orders,
     ST.STREAM_FIRST_ORDERS_SQL),
    ("running_best_sellers", "order_lines", "ingested_at",
     lambda s, shop, st: ST.start_running_best_sellers(s, st), ST.read_running_best_sellers,
     ST.STREAM_RUNNING_BEST_SELLERS_SQL),
    ("price_history", "price_updates", "seq",
     lambda s, shop, st: ST.start_price_history(s, shop.products, st), ST.read_price_history,
     ST.STREAM_PRICE_HISTORY_SQL),
    ("hourly_revenue", "order_lines", "ingested_at",
     lambda s, shop, st: ST.start_hourly_revenue(s, shop.shop_orders, shop.products, st),
     ST.read_hourly_revenue, ST.STREAM_HOURLY_REVENUE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,table,order_col,start,read,sql", CASES,
                         ids=[c[0] for c in CASES])
def test_stream_with_restart_equals_batch(name, table, order_col, start, read, sql, scale,
                                          spark):
    got = replay_twice(spark, scale, table, order_col, start, read)
    assert_same_rows(got, duck_for(os.path.join(DATA_ROOT, scale)), sql)


def test_hourly_revenue_emits_each_final_hour_once(spark):
    run = tempfile.mkdtemp(prefix="stream-hours-")
    base = data_dir("sf0.001")
    landing = os.path.join(run, "landing")
    land_in_parts(spark, base, "order_lines", "ingested_at", landing, range(PARTS))
    settings = ST.StreamSettings(out_dir=os.path.join(run, "out"),
                                 checkpoint_dir=os.path.join(run, "checkpoint"))
    shop = load_shop(spark, base)
    ST.run_to_end(ST.start_hourly_revenue(
        ST.stream_table(spark, landing, "order_lines", files_per_batch=1),
        shop.shop_orders, shop.products, settings))
    final = spark.read.parquet(os.path.join(settings.out_dir, "final_hours"))
    assert final.count() > 0
    assert final.groupBy("hour").count().where("count > 1").count() == 0
    whole = ST.read_hourly_revenue(spark, settings.out_dir).withColumnsRenamed(
        {"lines": "all_lines", "revenue": "all_revenue"})
    mismatched = (final.join(whole, "hour")
                  .where(~F.col("revenue").eqNullSafe(F.col("all_revenue"))
                         | (F.col("lines") != F.col("all_lines"))))
    assert mismatched.count() == 0


def test_registered_replay_jobs_run_on_the_landed_tables(spark, duck01):
    assert_same_rows(J.stream_order_status_job(spark, data_dir("sf0.01")), duck01,
                     ST.STREAM_ORDER_STATUS_SQL)


def land(spark, landing: str, name: str, rows: list[tuple]) -> None:
    """One more file of a landed table, with rows made up for the test."""
    (spark.createDataFrame(rows, TABLES[name]).coalesce(1)
     .write.mode("append").parquet(os.path.join(landing, f"{name}.parquet")))


def test_late_lines_and_later_changes_decide_an_order_again(spark):
    run = tempfile.mkdtemp(prefix="stream-again-")
    landing, settings = os.path.join(run, "landing"), ST.StreamSettings(
        out_dir=os.path.join(run, "out"), checkpoint_dir=os.path.join(run, "checkpoint"))
    shop = load_shop(spark, data_dir("sf0.001"))
    buyer = shop.shoppers.where("shopper_id IS NOT NULL").first().shopper_id
    product = shop.products.where("selling_price IS NOT NULL").first().product_id
    day = dt.datetime(2024, 1, 1)

    def header(order, status, hours):
        return (order, f"u{order}", buyer, day, status, day + dt.timedelta(hours=hours), day)

    def step(headers=(), lines=()):
        for name, rows in (("shop_orders", headers), ("order_lines", lines), ("line_values", ())):
            land(spark, landing, name, list(rows))
        ST.run_to_end(ST.start_place_orders(
            *(ST.stream_table(spark, landing, n) for n in ("shop_orders", "order_lines",
                                                           "line_values")),
            shop.shoppers, shop.products, shop.order_statuses, shop.category_features, settings))
        decided = {r.order_id: r.reason for r in
                   ST.read_order_decisions(spark, settings.out_dir).collect()}
        placed = sorted(r.item_id for r in
                        ST.read_placed_orders(spark, settings.out_dir, "lines").collect())
        heads = sorted(r.order_id for r in
                       ST.read_placed_orders(spark, settings.out_dir, "headers").collect())
        return decided, heads, placed

    assert step([header(1, 2, 0), header(2, 2, 0)], [(20, 2, product, 1, day)]) == (
        {1: "no_lines", 2: None}, [2], [20])
    # The line of order 1 lands after its header; order 2 changes its status.
    assert step([header(2, 3, 1)], [(10, 1, product, 1, day)]) == (
        {1: None, 2: None}, [1, 2], [10, 20])
    # Order 2 moves to a status that does not exist.
    assert step([header(2, 9, 2)]) == ({1: None, 2: "bad_header"}, [1], [10])


def test_hours_close_once_with_lines_at_their_deadline(spark):
    run = tempfile.mkdtemp(prefix="stream-deadline-")
    landing, settings = os.path.join(run, "landing"), ST.StreamSettings(
        out_dir=os.path.join(run, "out"), checkpoint_dir=os.path.join(run, "checkpoint"))
    day = dt.datetime(2024, 1, 1)
    headers = spark.createDataFrame(
        [(o, f"u{o}", 1, day + dt.timedelta(hours=h), 2, day, day) for o, h in ((1, 0), (2, 1))],
        TABLES["shop_orders"])
    products = spark.createDataFrame([(5, Decimal(10))], "product_id long, selling_price decimal(18,0)")

    def step(*lines):
        land(spark, landing, "order_lines", [(i, o, 5, 1, day + dt.timedelta(minutes=m))
                                             for i, o, m in lines])
        ST.run_to_end(ST.start_hourly_revenue(ST.stream_table(spark, landing, "order_lines"),
                                              headers, products, settings))
        final = os.path.join(settings.out_dir, "final_hours")
        return sorted((r.hour.hour, r.lines) for r in spark.read.parquet(final).collect())

    assert step((1, 1, 30), (2, 1, 420)) == []              # exactly at the deadline of hour 0
    assert step((3, 1, 420)) == []                          # once more, still counted
    assert step((4, 1, 425)) == [(0, 3)]                    # late, and moves the clock
    assert step((5, 2, 430)) == [(0, 3)]
    assert step((6, 2, 490)) == [(0, 3), (1, 1)]            # late for hour 1
    total = ST.read_hourly_revenue(spark, settings.out_dir).orderBy("hour").collect()
    assert [(r.lines, r.dropped_late) for r in total] == [(3, 1), (1, 1)]


def test_a_replayed_batch_is_written_once(spark):
    from tillroll.streaming.feeds import _batch_writer
    out = os.path.join(tempfile.mkdtemp(prefix="replay-"), "log")
    write = _batch_writer(out)
    batch = spark.range(5).withColumnRenamed("id", "item_id")
    write(batch, 0)
    write(batch, 0)
    write(batch.where("item_id < 2"), 1)
    log = ST.read_change_log(spark, out)
    assert log.count() == 7
    assert sorted(r.batch_id for r in log.select("batch_id").distinct().collect()) == [0, 1]


def test_current_prices_after_the_stream_equal_the_batch_catalogue(spark):
    from tillroll.operators.prices import capture_price_changes
    path = os.path.join(DATA_ROOT, "odd")
    shop = load_shop(spark, path)
    out = replay_twice(spark, "odd", "price_updates", "seq",
                       lambda s, sh, st: ST.start_price_history(s, sh.products, st),
                       lambda sp, o: o)
    streamed = ST.read_current_prices(spark, out, shop.products)
    batch = capture_price_changes(shop.products, shop.price_updates).products
    cols = ["product_id", "delivery_price", "selling_price"]
    assert sorted(map(tuple, streamed.select(*cols).collect()), key=repr) == sorted(
        map(tuple, batch.select(*cols).collect()), key=repr)


def test_a_new_stream_keeps_its_state_on_disk_in_any_session(spark):
    setting = "spark.sql.streaming.stateStore.providerClass"
    run = tempfile.mkdtemp(prefix="stream-state-")
    settings = ST.StreamSettings(out_dir=os.path.join(run, "out"), checkpoint_dir=os.path.join(run, "checkpoint"))
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    ST.run_to_end(ST.start_order_lines(ST.stream_table(spark, data_dir("sf0.001"), "order_lines"), settings))
    with open(os.path.join(settings.checkpoint_dir, "offsets", "0")) as log:
        assert "RocksDBStateStoreProvider" in log.read()
