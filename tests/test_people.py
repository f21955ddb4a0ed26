"""People registered twice: the sf0.01 and odd tables, and crowded houses, by brute force.

The names in this file are made up.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict

import duckdb
import pytest

from tillroll.operators import people as PE
from tillroll.plans import jobs as J
from tillroll.schema import SIDE_FEEDS, TABLES

from conftest import DATA_ROOT


def errors(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def groups_of(entries):
    """{shopper_id: (smallest id, number of ids)} of everyone with several ids."""
    owner = {}

    def find(x):
        while owner.setdefault(x, x) != x:
            x = owner[x]
        return x

    houses = defaultdict(set)
    for shopper, first, last, street, number in entries:
        find(shopper)
        street = " ".join((street or "").lower().split())
        if street and number is not None:
            houses[street, number].add((" ".join(f"{first} {last}".lower().split()), shopper))
    for people in houses.values():
        people = sorted(people)
        for i, (name, shopper) in enumerate(people):
            for other, twin in people[:i]:
                if abs(len(name) - len(other)) <= 2 and find(shopper) != find(twin) and errors(name, other) <= 2:
                    low, high = sorted((find(shopper), find(twin)))
                    owner[high] = low
    members = defaultdict(list)
    for x in list(owner):
        members[find(x)].append(x)
    return {x: (min(m), len(m)) for m in members.values() if len(m) > 1 for x in m}


def found(df):
    return {r["shopper_id"]: (r["person_id"], r["registrations"]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicates_match_brute_force(spark, scale):
    path = os.path.join(DATA_ROOT, scale)
    entries = duckdb.sql(f"""
        SELECT shopper_id, first_name, last_name, street_name, street_number
        FROM '{path}/addresses.parquet' JOIN '{path}/shoppers.parquet' USING (shopper_id)
        UNION ALL SELECT shopper_id, first_name, last_name, street_name, street_number
        FROM '{path}/counter_signups.parquet'""").fetchall()
    want = groups_of(entries)
    assert want and found(J.duplicate_shoppers_job(spark, path)) == want


def test_crowded_houses_match_brute_force(spark):
    rng = random.Random(3)
    firsts, lasts = ["Ana", "Bo", "Čeda", "Ivan", "I", ""], ["Li", "Petrova", "Petrov", "", "Ng"]

    def typo(name):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "x", "é"]) + name[at + rng.randrange(2):]
        return name

    long = ["".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (18, 19, 20, 21, 22, 45, 90)]
    cards = [(i, typo(rng.choice(firsts + long)), typo(rng.choice(lasts) + str(rng.randrange(40))), " High  Road ", 1, None)
             for i in range(400)]
    cards += [(900, "Ana", "Li", None, 1, None), (901, "Ana", "Li", " ", 1, None), (902, "Ana", "Li", "x", None, None)]
    signups = spark.createDataFrame(cards, SIDE_FEEDS["counter_signups"])
    nobody = (spark.createDataFrame([], TABLES[t]) for t in ("shoppers", "addresses"))
    want = groups_of([c[:5] for c in cards])
    assert len({person for person, _ in want.values()}) > 10
    assert found(PE.duplicate_shoppers(*nobody, signups, crowded=5, long_name=20)) == want


def test_a_crowded_house_is_dealt_out_once(spark):
    rows = [("mill row", 1, name, i) for i, name in enumerate(["anna berg", "ana berg", "otto stein", "olga wolf"])]
    met = PE.similar_names(spark.createDataFrame(rows, "street string, number int, name string, id long"), crowded=1)
    assert {frozenset(row) for row in met.collect()} == {frozenset((0, 1))}
    assert "ReusedExchange" in met._jdf.queryExecution().executedPlan().toString()
