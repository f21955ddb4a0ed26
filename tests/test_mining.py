"""Sketches, sampling and itemsets: error bounds against exact counts, and exact SQL."""

from __future__ import annotations

import os

import pytest

from tillroll.operators import mining as M
from tillroll.plans import jobs as J

from conftest import DATA_ROOT, assert_same_rows, data_dir, duck_for, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_bounds(scale, spark):
    path = os.path.join(DATA_ROOT, scale)
    got = dict(rows_of(J.approx_distinct_buyers_job(spark, path)))
    exact = dict(duck_for(path).execute("""
        WITH h AS (SELECT * FROM shop_orders QUALIFY row_number() OVER
                   (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
        SELECT l.product_id, count(DISTINCT h.shopper_id) FROM order_lines l
        JOIN h USING (order_id) WHERE h.shopper_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= max(2, 0.1 * n), (p, got[p], n)


def test_quantiles_have_rank_within_one_percent(spark, duck01):
    from tillroll.operators.orders import RECOMPUTE_ORDER_TOTALS_SQL
    totals = sorted(r[0] for r in duck01.execute(
        f"SELECT total_price FROM ({RECOMPUTE_ORDER_TOTALS_SQL}) WHERE total_price IS NOT NULL"
    ).fetchall())
    n = len(totals)
    for p, total in rows_of(J.approx_order_value_quantiles_job(spark, data_dir("sf0.01"))):
        lo = sum(1 for t in totals if t < total)
        hi = sum(1 for t in totals if t <= total)
        target = n * p
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (p, total, lo, hi, target)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_exact(scale, spark):
    path = os.path.join(DATA_ROOT, scale)
    assert_same_rows(J.heavy_hitter_products_job(spark, path), duck_for(path),
                     M.HEAVY_HITTER_PRODUCTS_SQL)


def test_order_sample_is_repeatable_and_stratified(spark, duck01):
    path = data_dir("sf0.01")
    first = rows_of(J.order_sample_by_month_job(spark, path))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = rows_of(J.order_sample_by_month_job(spark, path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == again
    orders = duck01.execute("SELECT count(DISTINCT order_id) FROM shop_orders").fetchone()[0]
    assert abs(len(first) - 0.01 * orders) <= 0.2 * 0.01 * orders


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_itemsets_and_rules_match_sql(scale, spark):
    path = os.path.join(DATA_ROOT, scale)
    sets = J.frequent_itemsets_job(spark, path)
    assert sets.where("size > 3").count() == 0
    con = duck_for(path)
    assert_same_rows(sets, con, M.FREQUENT_ITEMSETS_SQL)
    assert_same_rows(J.association_rules_job(spark, path), con, M.ASSOCIATION_RULES_SQL,
                     float_tol=1e-9)


def test_only_popular_products_get_a_sketch(spark):
    lines = spark.range(20_000).selectExpr("id AS order_id", "id % 20 AS product_id")
    orders = spark.range(20_000).selectExpr("id AS order_id", "id AS shopper_id", "timestamp_ntz'2024-01-01' AS updated_at")
    assert {r.buyers for r in M.approx_distinct_buyers(lines, orders).collect()} == {1000}
    sketched = M.approx_distinct_buyers(lines, orders, sketched_lines=500).collect()
    assert len(sketched) == 20 and all(abs(r.buyers - 1000) <= 100 for r in sketched)
