"""Hand-computed feature values for small orders built in the test.

Customers: a (hours 7 and 8, even-count median), b (only null ranks, failed,
hour 15), c (its two rows are identical, so both are removed), d (orders in
2015 and 2017, two on one day), e (a 2014 order only), f (no label, later
date that must not move recency bounds), g (label, no orders).
"""

import datetime as dt

import pandas as pd
import pytest

from regulars.operators import customers, profile
from regulars.schemas import LABEL_SCHEMA, ORDER_SCHEMA

D = dt.date


def _orders():
    rows = [
        ("a", D(2016, 1, 1), 7, 1.0, 0, 0.0, 10.0),
        ("a", D(2016, 1, 1), 8, 2.0, 0, 2.5, 20.0),
        ("b", D(2015, 3, 1), 15, None, 1, 0.0, 8.0),
        ("c", D(2016, 5, 5), 12, None, 1, 0.0, 9.0),
        ("c", D(2016, 5, 5), 12, None, 1, 0.0, 9.0),
        ("d", D(2015, 12, 31), 16, 1.0, 0, 0.0, 5.0),
        ("d", D(2017, 1, 1), 0, 2.0, 0, 0.0, 7.0),
        ("d", D(2017, 1, 1), 23, 3.0, 0, 0.0, 30.0),
        ("e", D(2014, 6, 1), 12, 1.0, 0, 0.0, 6.0),
        ("f", D(2017, 2, 27), 12, 1.0, 0, 0.0, 4.0),
    ]
    return [(c, d, h, r, f, v, 0.0, p, 1, 1, 1, 1, 1) for c, d, h, r, f, v, p in rows]


@pytest.fixture(scope="module")
def feats(spark):
    orders = spark.createDataFrame(_orders(), ORDER_SCHEMA)
    labels = spark.createDataFrame([("a", 1), ("d", 1), ("b", 0), ("c", 0), ("e", 0), ("g", 0)], LABEL_SCHEMA)
    return {r["customer_id"]: r for r in customers.customer_features(orders, labels).collect()}


def test_only_customers_with_orders_and_labels(feats):
    assert sorted(feats) == ["a", "b", "d", "e"]


def test_hour_classes_and_counts(feats):
    a, b, d = feats["a"], feats["b"], feats["d"]
    assert (a.hour_class_night_sum, a.hour_class_day_sum, a.hour_class_evening_sum) == (1, 1, 0)
    assert (b.hour_class_night_sum, b.hour_class_day_sum, b.hour_class_evening_sum) == (0, 1, 0)
    assert (d.hour_class_night_sum, d.hour_class_day_sum, d.hour_class_evening_sum) == (1, 0, 2)
    assert all(r.hour_class_night_sum + r.hour_class_day_sum + r.hour_class_evening_sum == r.order_count for r in feats.values())


def test_medians_and_ranks(feats):
    assert feats["a"].amount_paid_median == 15.0
    assert feats["d"].amount_paid_median == 7.0
    assert (feats["a"].customer_order_rank_min, feats["a"].customer_order_rank_sum) == (1.0, 3.0)
    # Only null ranks: min, max and median become 0, the sum is 0.
    b = feats["b"]
    assert (b.customer_order_rank_min, b.customer_order_rank_median, b.customer_order_rank_sum) == (0.0, 0.0, 0.0)
    assert b.is_failed_sum == 1


def test_day_flags(feats):
    a, d, e = feats["a"], feats["d"], feats["e"]
    assert (a.tenure_days, a.all_orders_same_day, a.has_multi_order_day) == (0, 1, 1)
    assert (d.tenure_days, d.all_orders_same_day, d.has_multi_order_day) == (367, 0, 1)
    assert (e.all_orders_same_day, e.has_multi_order_day, e.is_repeat_buyer) == (0, 0, 0)


def test_active_years(feats):
    assert feats["a"].active_years == "Is2016binary"
    assert feats["d"].active_years == "Is2015binary;Is2017binary"
    assert feats["e"].active_years == ""
    assert (feats["d"].first_order_year, feats["d"].last_order_year) == (2015, 2017)


def test_recency_bounds_ignore_unlabelled(feats):
    # lo = 2014-06-01 (e), hi = 2017-01-01 (d); f's later date is unlabelled.
    span = (D(2017, 1, 1) - D(2014, 6, 1)).days
    assert feats["d"].recency_score == 1.0
    assert feats["e"].recency_score == 0.0
    assert feats["a"].recency_score == pytest.approx(1 - (D(2017, 1, 1) - D(2016, 1, 1)).days / span)
    assert 0.0 <= feats["b"].recency_score <= 1.0


def test_constant_columns_have_no_shape(spark):
    df = spark.createDataFrame([(0.1, float(i)) for i in range(5)], "a double, b double")
    found = {r["column_name"]: r for r in profile.profile_columns(df).collect()}
    assert found["a"]["skewness"] is None and found["a"]["kurtosis"] is None and found["b"]["skewness"] is not None
    pair = profile.correlations(df, ["a", "b"]).first()
    assert pair["pearson"] is None and pair["spearman"] is None


def test_correlations_use_the_rows_that_have_both(spark):
    rows = [(1.0, 2.0, None), (2.0, None, 5.0), (2.0, 1.0, 4.0), (float("nan"), 3.0, 1.0), (7.0, 9.0, 4.0), (3.0, 9.0, 0.5), (None, None, None)]
    found = profile.correlations(spark.createDataFrame(rows, "a double, b double, c double"), ["c", "a", "b"]).collect()
    frame = pd.DataFrame(rows, columns=["a", "b", "c"], dtype=float)
    assert [(r.column_a, r.column_b) for r in sorted(found)] == [("a", "b"), ("a", "c"), ("b", "c")]
    for r in found:
        both = frame[[r.column_a, r.column_b]].dropna()
        assert r.pearson == pytest.approx(both.corr().iloc[0, 1]) and r.spearman == pytest.approx(both.rank().corr().iloc[0, 1])
    empty = profile.correlations(spark.createDataFrame([], "a double, b double"), ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [("a", "b", None, None)]
