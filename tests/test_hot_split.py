"""Hot customers (value-count path) and ordinary ones (direct path) must get
identical aggregates; a low threshold forces the large customers, including
the guest account, through the value-count path."""

import math

from regulars.operators import cleaning, customers
from regulars.operators.orders import enrich_orders
from regulars.plans import customer_jobs
from regulars.sources.tables import read_orders
from tests.frames import assert_same, scale_dir


def _rows(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_hot_path_equals_direct_path(spark):
    clean = cleaning.clean_orders(read_orders(spark, scale_dir("sf0.01")))
    hot = customers.hot_customers(clean, rows=30)
    assert 1 <= hot.count() < clean.select("customer_id").distinct().count()
    split = _rows(customers.customer_aggregates(clean, hot))
    direct = _rows(customers.customer_aggregates(clean, hot.limit(0)))
    assert split.keys() == direct.keys()
    for key, a in split.items():
        b = direct[key]
        for col, va in a.items():
            vb = b[col]
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9), (key, col, va, vb)
            else:
                assert va == vb, (key, col, va, vb)


def test_labels_meet_the_orders_of_hot_customers(spark, monkeypatch, duck_small, sf_small):
    monkeypatch.setattr(customers, "HOT_ROWS", 5)
    assert customers.hot_customers(read_orders(spark, sf_small)).count() > 1
    assert_same(customer_jobs.labelled_orders(spark, sf_small), duck_small, customer_jobs.LABELLED_ORDERS_SQL)


def test_unused_aggregates_are_not_computed(spark, sf_small):
    plan = customer_jobs.order_day_flags(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "median" not in plan and "count(" in plan


def test_orders_of_ordinary_customers_are_shuffled_once(spark, sf_small):
    """Neither dropping repeated rows nor aggregating by customer moves them again."""
    orders = read_orders(spark, sf_small)
    ordinary, _ = customers.clean_by_size(orders, customers.hot_customers(orders))
    plan = customers.direct_aggregates(enrich_orders(ordinary))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1
