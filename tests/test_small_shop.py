"""Reports over a small shop, made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from tillroll.operators.feeds import distinct_lines
from tillroll.operators.prices import capture_price_changes
from tillroll.plans import pipelines as PL
from tillroll.schema import TABLES
from tillroll.sources.tables import Shop, read_raw_tables, read_table, require_landed, SchemaMismatch

DAY = [dt.datetime(2024, 1, 1) + dt.timedelta(days=d) for d in range(31)]


def product(pid, category, cost, price):
    return (pid, category, f"p{pid}", "brand", "text", Decimal(cost), Decimal(price), DAY[0])


def header(order, shopper, status):
    day = DAY[order - 1]
    return (order, f"uuid-{order}", shopper, day, status, day, day)


ROWS = {
    "categories": [(1, "Outerwear", None), (2, "Shirts", 1), (3, "Footwear", None),
                   (4, "Sandals", 3), (5, "Trainers", 3)],
    "features": [(1, "price"), (2, "size"), (3, "colour"), (4, "season"), (5, "sole")],
    "category_features": [(c, f) for c in (2, 4, 5) for f in range(1, 5 if c == 2 else 6)],
    "order_statuses": [(1, "shipped"), (2, "awaiting payment"), (3, "payment approved"),
                       (4, "ready to ship"), (5, "delivered")],
    "shoppers": [(s, f"First{s}", f"Last{s}", s != 3, None, None, DAY[0]) for s in range(1, 6)],
    "addresses": [(1, 4, "a", 344, True, DAY[0]), (2, 4, "b", 4, False, DAY[1])],
    "address_removals": [],
    "products": [product(1, 2, 50, 100), product(2, 2, 30, 60), product(3, 4, 60, 110),
                 product(4, 5, 100, 150)],
    "price_updates": [(1, 4, DAY[9], Decimal(1), Decimal(2))],
    "shop_orders": [header(1, 1, 4), header(2, 2, 2), header(3, 3, 3), header(4, 1, 5)],
    "order_lines": [(1, 1, 1, 3, DAY[0]), (2, 2, 1, 1, DAY[1]), (3, 2, 2, 2, DAY[1]),
                    (4, 2, 3, 1, DAY[1]), (5, 3, 1, 1, DAY[2]), (6, 3, 2, 1, DAY[2]),
                    (7, 4, 4, 10, DAY[3])],
    "line_values": [(1, 1, 1, 1, 2, 3, "yellow")],
}


def small_shop(spark) -> Shop:
    return Shop.of(spark, **{n: spark.createDataFrame(r, TABLES[n]) for n, r in ROWS.items()})


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_nightly_reports_know_only_accepted_orders_and_new_prices(spark, tmp_path):
    landed = {**ROWS,
              "shop_orders": ROWS["shop_orders"] + [header(5, 1, 3)],
              # Order 5 asks for no pieces of product 3, four times.
              "order_lines": ROWS["order_lines"] + [(i, 5, 3, 0, DAY[4]) for i in range(10, 14)]}
    for name, content in landed.items():
        spark.createDataFrame(content, TABLES[name]).coalesce(1).write.parquet(
            str(tmp_path / "landed" / f"{name}.parquet"))
    out = str(tmp_path / "out")
    listed = PL.nightly_shop_refresh(spark, str(tmp_path / "landed"), out).collect()
    published = {r.table_name for r in listed if r.step == "reports"}
    assert published == set(PL.report_frames(small_shop(spark)))

    def report(name):
        return rows(spark.read.parquet(os.path.join(out, "reports", name)))

    assert sorted(report("best_sellers")) == [(1, "p1", 3), (2, "p2", 2), (3, "p3", 1)]
    assert report("period_profit") == [(400,)]
    assert [r for r in report("price_change_frequency") if r[0] == 4]
    assert {r["order_id"] for r in spark.read.parquet(
        os.path.join(out, "derived", "current_orders")).collect()} == {1, 2, 3, 4}
    by_item = spark.read.parquet(os.path.join(out, "reports", "order_item_features_by_item"))
    assert by_item.count() == 1
    # The lines are priced once, for accepted orders only, at the prices from before the updates.
    priced = spark.read.parquet(os.path.join(out, "inputs", "priced_lines")).collect()
    assert sorted((r.item_id, int(r.selling_price_in_force)) for r in priced) == [
        (1, 100), (2, 100), (3, 60), (4, 110), (5, 100), (6, 60), (7, 150)]


def test_reports_read_lines_that_are_priced_once(spark):
    shop = small_shop(spark)
    # Made up: a line sent twice, one without a quantity, an unknown product, an order without a date.
    more = [ROWS["order_lines"][0], (20, 4, 1, None, DAY[3]), (21, 4, 99, 1, DAY[3]), (22, 6, 1, 1, DAY[5])]
    changes = [(1, 1, DAY[2], Decimal(55), Decimal(120)), (2, 4, DAY[9], Decimal(1), Decimal(2))]
    undated = (6, "uuid-6", 1, None, 5, DAY[5], DAY[5])
    shop = shop.replace(
        order_lines=spark.createDataFrame(ROWS["order_lines"] + more, TABLES["order_lines"]),
        shop_orders=spark.createDataFrame(ROWS["shop_orders"] + [undated], TABLES["shop_orders"]),
        price_updates=spark.createDataFrame(changes, TABLES["price_updates"]))
    stored = shop.replace(order_lines=distinct_lines(shop.order_lines).localCheckpoint())
    priced = PL.priced_lines(stored).localCheckpoint()
    assert sorted((r.item_id, int(r.selling_price_in_force)) for r in priced.collect()) == [
        (1, 100), (2, 100), (3, 60), (4, 110), (5, 120), (6, 60), (7, 150), (20, 120)]

    shared = PL.report_frames(stored, facts=PL.sales_facts(stored, priced=priced), priced=priced)
    for name, report in PL.report_frames(shop).items():
        if name in ("sales_cube", "profit_by_month_at_order_time", "order_book_by_month_end", "profit_by_month"):
            assert sorted(map(str, rows(shared[name]))) == sorted(map(str, rows(report))) != []


def test_stored_distinct_lines_are_not_shuffled_again(spark):
    stored = distinct_lines(small_shop(spark).order_lines).localCheckpoint()
    plan = distinct_lines(stored)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


@pytest.mark.parametrize("narrow", ["a", "b"])
def test_every_file_of_a_table_is_checked(spark, tmp_path, narrow):
    folder = tmp_path / "features.parquet"
    folder.mkdir()
    whole = spark.createDataFrame(ROWS["features"], TABLES["features"])
    for part in "ab":
        df = whole.drop("name") if part == narrow else whole
        df.toPandas().to_parquet(folder / f"{part}.parquet", index=False)
    assert [(r.row_count, r.schema_ok) for r in
            read_raw_tables(spark, str(tmp_path), ["features"]).collect()] == [(10, False)]
    with pytest.raises(SchemaMismatch, match="missing column name"):
        require_landed(spark, str(tmp_path), "features")


def test_tables_are_read_from_stores_that_only_spark_knows(spark, tmp_path):
    # A mount table stands in for a remote store: no other library can resolve its paths.
    spark.conf.set("fs.viewfs.mounttable.shelf.link./landed", tmp_path.as_uri())
    base = "viewfs://shelf/landed"
    whole = spark.createDataFrame(ROWS["features"], TABLES["features"])
    whole.repartition(2).write.parquet(f"{base}/features.parquet")
    assert [(r.row_count, r.schema_ok) for r in
            read_raw_tables(spark, base, ["features"]).collect()] == [(whole.count(), True)]
    tracker = spark.sparkContext.statusTracker()
    started = len(tracker.getJobIdsForGroup(None))
    assert read_table(spark, base, "features").schema == TABLES["features"]
    assert len(tracker.getJobIdsForGroup(None)) - started <= 1  # Spark's own look at one file
    whole.drop("name").coalesce(1).write.mode("append").parquet(f"{base}/features.parquet")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        require_landed(spark, base, "features")
