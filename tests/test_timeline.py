"""What was known when: rows that land later never change earlier results.

The orders, labels and arrival times are made up for the test.
"""

import datetime as dt

import pytest

from regulars.operators import timeline
from regulars.schemas import ORDER_FIELDS, ORDER_SCHEMA


def at(day, hour=0):
    return dt.datetime(2017, 4, day, hour)


def order(customer, date, restaurant=1, hour=12, paid=5.0):
    values = {"customer_id": customer, "order_date": dt.date.fromisoformat(date), "order_hour": hour, "restaurant_id": restaurant, "amount_paid": paid, "is_failed": 0}
    return tuple(values.get(name) for name, _ in ORDER_FIELDS)


@pytest.fixture(scope="module")
def tables(spark):
    def landed(rows):
        return spark.createDataFrame(rows, f"{ORDER_SCHEMA.simpleString()[7:-1].replace(':', ' ')}, file_name string, line_no bigint, arrived_at timestamp")

    def labels(rows):
        return spark.createDataFrame(rows, "file_name string, line_no long, customer_id string, is_returning_customer int, arrived_at timestamp")

    return landed, labels


def test_label_in_force_at_equal_and_later_times(spark, tables):
    landed, labels = tables
    orders = landed([(*order(c, "2017-04-01"), f"{c}{d}", d, at(d)) for c in "ab" for d in (1, 3, 5)])
    revisions = labels([("x", 1, "a", 1, at(3)), ("x", 2, "a", 0, at(3)), ("y", 1, "a", 1, at(3)), ("w", 9, "a", 0, at(5, 1))])
    base = spark.createDataFrame([("a", 0), ("a", 0)], "customer_id string, is_returning_customer int")
    found = {(r.customer_id, r.line_no): (r.label_in_force, r.labelled_at) for r in timeline.labels_in_force(orders, revisions, base).collect()}
    assert found == {("a", 1): (0, None), ("a", 3): (1, at(3)), ("a", 5): (1, at(3)), ("b", 1): (None, None), ("b", 3): (None, None), ("b", 5): (None, None)}


def test_copies_cancel_out_only_once_they_have_landed(spark, tables):
    landed, labels = tables
    same, other = order("a", "2017-02-01", restaurant=7), order("a", "2017-03-01")
    history = spark.createDataFrame([same, order("b", "2017-01-01"), order("b", "2017-01-01")], ORDER_SCHEMA)
    arrived = landed([(*same, "f", 2, at(5)), (*same, "g", 2, at(7)), (*other, "f", 3, at(5))])
    lines = labels([("l", day, c, 1, at(day)) for c in "abc" for day in (1, 5, 9)])
    found = {(r.customer_id, r.line_no): (r.order_count, r.restaurant_id_nunique, str(r.first_order_date), r.days_since_last_order) for r in timeline.features_when_labelled(history, arrived, lines).collect()}
    assert found == {("a", 1): (1, 1, "2017-02-01", 59), ("a", 5): (1, 1, "2017-03-01", 35), ("a", 9): (1, 1, "2017-03-01", 39)}


def test_similar_orders_at_the_limits(spark):
    rows = [
        order("a", "2017-02-01", hour=10, paid=10.0), order("a", "2017-02-02", hour=10, paid=10.5),  # 24 hours, 0.50
        order("b", "2017-02-01", hour=10, paid=10.0), order("b", "2017-02-02", hour=11, paid=10.0),  # 25 hours
        order("c", "2017-02-01", hour=10, paid=10.0), order("c", "2017-02-01", hour=10, paid=10.5001),
        *(order("guest", "2017-02-03", hour=h, paid=20.0 + h / 100) for h in range(24) for _ in range(50)),
    ]
    found = timeline.similar_orders(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()
    assert sorted(r.similar_orders for r in found if r.customer_id == "a") == [1, 1]
    assert {r.customer_id for r in found} == {"a", "guest"}
    assert [r.similar_orders for r in found if r.customer_id == "guest"] == [24 * 50 - 1] * 1200
