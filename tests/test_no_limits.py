"""Results that must not depend on depth, length, partitions or how much has sold.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from tillroll.operators.components import connected_components


def test_components_ignore_loops_repeats_and_nulls(spark):
    edges = [(5, 3), (3, 5), (7, 7), (9, 8), (8, 3), (None, 2), (20, 21)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert sorted(map(tuple, found)) == [(3, 3), (5, 3), (7, 7), (8, 3), (9, 3), (20, 20), (21, 20)]
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
