"""Price cuts, elasticity, payment times, purchase sequences and baskets against plain SQL."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from tillroll.operators import payments as PY
from tillroll.operators import promotions as PR
from tillroll.operators import shopping as SH
from tillroll.plans import jobs as J

from conftest import DATA_ROOT, assert_same_rows, duck_for, duck_rows

CASES = [
    ("overlapping_price_cuts", J.overlapping_price_cuts_job, PR.OVERLAPPING_PRICE_CUTS_SQL),
    ("price_elasticity", J.price_elasticity_job, PR.PRICE_ELASTICITY_SQL),
    ("time_to_payment", J.time_to_payment_job, PY.TIME_TO_PAYMENT_SQL),
    ("next_purchases", J.next_purchases_job, SH.NEXT_PURCHASES_SQL),
    ("abandoned_baskets", J.abandoned_baskets_job, SH.ABANDONED_BASKETS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(name, job, sql, scale, spark):
    path = os.path.join(DATA_ROOT, scale)
    assert_same_rows(job(spark, path), duck_for(path), sql, float_tol=1e-7)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_buyers_are_within_the_stated_error(scale, spark):
    path = os.path.join(DATA_ROOT, scale)
    want = {r[:2]: r[2] for r in duck_rows(duck_for(path), SH.BUYERS_IN_PERIOD_SQL)}
    got = {tuple(r)[:2]: r["buyers"] for r in J.buyers_in_period_job(spark, path).collect()}
    assert len(got) == 300 and got.keys() == want.keys()
    off = [abs(got[k] - n) / max(n, 60) for k, n in want.items()]
    assert max(off) <= 0.05 and sum(x <= 0.02 for x in off) >= 270


def test_any_range_of_days_is_answered_and_an_empty_one_has_no_buyers(spark):
    orders = spark.createDataFrame(
        [(i, i % 3, f"2024-01-0{1 + i % 4} 10:00:00") for i in range(24)],
        "order_id long, shopper_id long, at string").selectExpr(
        "*", "cast(at as timestamp_ntz) AS ordered_at", "cast(at as timestamp_ntz) AS updated_at")
    periods = spark.sql("""SELECT * FROM VALUES (DATE'2024-01-02', DATE'2024-01-03'), (DATE'2024-01-09', DATE'2024-02-01'),
                           (DATE'2024-01-03', DATE'2024-01-02') AS t(from_day, to_day)""")
    found = SH.buyers_in_period(SH.daily_buyers(orders), periods).orderBy("from_day").collect()
    assert [r["buyers"] for r in found] == [3, 0, 0]


def test_rivals_are_counted_without_listing_pairs():
    rng = np.random.default_rng(5)
    rows = []
    for product in range(40):
        times = np.sort(rng.choice(60, 2 * rng.integers(1, 8), replace=False))
        ends = times[1::2] if product % 2 else np.append(times[2::2], 60)  # cuts that touch the next one
        rows += [(1, product, int(a), int(b)) for a, b in zip(times[::2], ends)]
    table = pa.Table.from_pylist([dict(zip(("category_id", "product_id", "cut_from", "cut_to"), row)) for row in rows])
    want = [len({q for _, q, c, d in rows if q != p and a < d and c < b}) for _, p, a, b in rows]
    assert PR.rivals_of(table)["rivals"].to_pylist() == want
