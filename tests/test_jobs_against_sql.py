"""Every job with a SQL statement of its result, compared on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest
from tillroll.plans import jobs as J

from conftest import  data_dir

FLOAT_TOL = 1e-9


def test_table_function_with_unknown_order_gives_no_rows(spark):
    from tillroll.plans import sql_surface as SQ
    J.ordered_products_function_job(spark, data_dir("sf0.01"))
    assert SQ.call_ordered_products(spark, order_id=-1).count() == 0
