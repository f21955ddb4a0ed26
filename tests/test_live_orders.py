"""Streamed order totals and payment alerts, monthly books and the product search."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.operators import books as B
from tillroll.operators import search as SE
from tillroll.operators.orders import recompute_order_totals
from tillroll.plans import jobs as J
from tillroll.plans import pipelines as PL
from tillroll.sources.tables import Shop, load_shop
from tillroll.streaming import feeds as ST
from tillroll.streaming import orders as SO

from conftest import DATA_ROOT, assert_same_rows, duck_for, rows_of

CUTS = ["2023-05-01", "2024-02-10 13:00:00", "2024-11-20", "2030-01-01"]


def land(spark, base, landing, name, since, until):
    """Append the rows that arrive in a period as one more file; returns all rows landed so far."""
    rows = spark.read.parquet(f"{base}/{name}.parquet")
    path = f"{landing}/{name}.parquet"
    (rows.where(F.col("ingested_at") >= since).where(F.col("ingested_at") < until)
     .coalesce(1).write.mode("append").parquet(path))
    return spark.read.parquet(path)


def stretches():
    return zip(["2000-01-01", *CUTS], CUTS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_totals_equal_a_fresh_computation_after_every_batch(spark, scale):
    base, run = os.path.join(DATA_ROOT, scale), tempfile.mkdtemp(prefix="totals-")
    products = load_shop(spark, base).products
    settings = ST.StreamSettings(f"{run}/out", f"{run}/checkpoint")
    for since, until in stretches():
        headers, lines = (land(spark, base, f"{run}/in", name, since, until)
                          for name in ("shop_orders", "order_lines"))
        ST.run_to_end(SO.start_order_totals(
            ST.stream_table(spark, f"{run}/in", "shop_orders"), ST.stream_table(spark, f"{run}/in", "order_lines"),
            products, settings))
        assert rows_of(SO.read_order_totals(spark, settings.out_dir)) == rows_of(
            recompute_order_totals(headers, lines, products))
    # The last run rewrote the orders that its rows belong to, and no others.
    log = ST.read_change_log(spark, settings.out_dir)
    touched = headers.where(F.col("ingested_at") >= CUTS[-2]).select("order_id").union(
        lines.where(F.col("ingested_at") >= CUTS[-2]).select("order_id"))
    last = log.where(F.col("batch_id") == log.agg(F.max("batch_id")).first()[0])
    assert last.count() and last.join(touched, "order_id", "left_anti").count() == 0
    assert last.count() < log.select("order_id").distinct().count() / 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_are_final_and_do_not_depend_on_the_batches(spark, scale):
    base, run = os.path.join(DATA_ROOT, scale), tempfile.mkdtemp(prefix="alerts-")
    settings = ST.StreamSettings(f"{run}/out", f"{run}/checkpoint")
    before = set()
    for since, until in stretches():
        land(spark, base, f"{run}/in", "shop_orders", since, until)
        ST.run_to_end(SO.start_payment_alerts(ST.stream_table(spark, f"{run}/in", "shop_orders"), settings))
        now = rows_of(SO.read_payment_alerts(spark, settings.out_dir))
        assert len(set(now)) == len(now) and before <= set(now)
        before = set(now)
    duck = duck_for(base)
    assert before
    assert_same_rows(SO.read_payment_alerts(spark, settings.out_dir), duck, SO.STREAM_PAYMENT_ALERTS_SQL)
    assert_same_rows(J.stream_payment_alerts_job(spark, base), duck, SO.STREAM_PAYMENT_ALERTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_books_match_sql_and_closed_months_stay(spark, scale):
    base, run = os.path.join(DATA_ROOT, scale), tempfile.mkdtemp(prefix="books-")
    shop = load_shop(spark, base)
    assert_same_rows(J.close_months_job(spark, base), duck_for(base), B.CLOSE_MONTHS_SQL)
    early = {name: shop.table(name).where(F.col("ingested_at") < "2024-03-10") for name in ("shop_orders", "order_lines")}
    first = rows_of(PL.post_books(shop.replace(**early), f"{run}/books"))
    again = rows_of(PL.post_books(shop.replace(**early), f"{run}/books"))
    later = rows_of(PL.post_books(shop, f"{run}/books"))
    closed = [r for r in first if str(r[0]) < "2024-03-01"]
    assert first == again and closed and [r for r in later if str(r[0]) < "2024-03-01"] == closed
    assert os.listdir(f"{run}/books/_staging") == [] and len(later) > len(first)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_matches_sql(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same_rows(J.product_search_job(spark, base), duck_for(base), SE.PRODUCT_SEARCH_SQL, float_tol=1e-9)


def test_search_reads_only_its_words(spark):
    index = SE.word_index(load_shop(spark, os.path.join(DATA_ROOT, "sf0.01")).products)
    path = tempfile.mkdtemp(prefix="index-") + "/entries"
    index.entries.write.parquet(path)
    stored = SE.WordIndex(spark.read.parquet(path), index.catalogue)
    plan = SE.search_products(stored, ["Hoodie, HOODIE"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,hoodie)" in plan or "In(word, [hoodie" in plan
    assert SE.search_products(stored, ["qqqq", "?!"]).count() == 0


def test_streams_look_up_each_key_once(spark):
    base, run = os.path.join(DATA_ROOT, "sf0.01"), tempfile.mkdtemp(prefix="lookups-")
    headers, lines = (ST.stream_table(spark, base, name) for name in ("shop_orders", "order_lines"))
    shop = load_shop(spark, base)
    query = SO.start_order_totals(headers, lines, shop.products, ST.StreamSettings(f"{run}/out", f"{run}/checkpoint"))
    ST.run_to_end(query)
    looked_up = sum(state.customMetrics["rocksdbGetCount"] for batch in query.recentProgress
                    for state in batch.stateOperators)
    orders = shop.shop_orders.select("order_id").union(shop.order_lines.select("order_id")).distinct()
    assert 0 < looked_up <= shop.order_lines.count() + orders.count()
