"""Products bought together and price corrections on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

from starloom.plans.order_lines import bought_together, price_changes

HOUR = [dt.datetime(2024, 1, 1, h) for h in range(6)]


def test_pairs_of_products(spark):
    orders = {"a": "xyz", "A": "xy", "b": "x", "c": "xX", "d": "yzz", "e": ""}
    rows = [(order, product) for order, products in orders.items() for product in products or [None]]
    got = bought_together(spark.createDataFrame([*rows, (None, "x"), (None, "q"), ("a", "x")], "order_id string, product_id string"))
    sets = [set(products) for products in orders.values() if products]
    expected = {}
    for a, b in combinations(sorted(set("xyzX")), 2):
        both, one, two = (sum(need <= own for own in sets) for need in ({a, b}, {a}, {b}))
        if both:
            expected[a, b] = (both, one, two, both * len(sets) / (one * two))
    assert {tuple(r[:2]): tuple(r[2:]) for r in got.collect()} == expected
    assert ("X", "x") in expected


def test_lines_do_not_join_lines(spark):
    lines = spark.range(100).selectExpr("cast(id % 9 as string) order_id", "cast(id % 7 as string) product_id")
    plan = bought_together(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "order_id" not in "".join(line for line in plan.splitlines() if "Join" in line)


def line(key, hour, price, quantity=1, product="p"):
    return (key, "o", product, quantity, Decimal(price), HOUR[0], HOUR[0], HOUR[hour])


def test_price_changes_across_gaps_and_repeats(spark):
    rows = [
        line(1, 0, "1.00"), line(1, 1, "2.00", 3), line(1, 2, "1.00", 3),  # changed and changed back
        line(2, 0, "5.00"), line(2, 3, "6.00"),  # missing in between
        line(3, 0, "1.00"), line(3, 1, "1.00", 9),  # only the quantity
        line(4, 0, "1.00"), line(4, 1, "2.00"), line(4, 1, "3.00"), line(4, 2, "1.00"), line(4, 3, "4.00"),  # one extract disagrees
        line(5, 0, "1.00"), line(5, 1, "2.00"), line(5, 1, "2.00"),  # exact repeats
        line(6, 0, "1.00", 1, None), line(6, 1, "2.00", 1, None), line(6, 1, "2.00", 1, None),
        line(7, 0, "1.00"), line(7, 1, "2.00"), line(7, 1, "2.00", 1, None),  # NULL against a value disagrees
    ]
    schema = "order_detail_id long, order_id string, product_id string, quantity int, price decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz, extract_ts timestamp_ntz"
    got = price_changes(spark.createDataFrame(rows, schema)).collect()
    brief = sorted((r.order_detail_id, HOUR.index(r.previous_extract_ts), HOUR.index(r.extract_ts), str(r.old_amount), str(r.new_amount)) for r in got)
    assert brief == [
        (1, 0, 1, "1.00", "6.00"), (1, 1, 2, "6.00", "3.00"), (2, 0, 3, "5.00", "6.00"), (4, 2, 3, "1.00", "4.00"),
        (5, 0, 1, "1.00", "2.00"), (6, 0, 1, "1.00", "2.00"),
    ]
