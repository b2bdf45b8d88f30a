"""Metrics against brute-force counts on rows built in the test."""

from regulars.operators import metrics


def test_metrics_match_brute_force(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1), (1, 1), (0, 0)]
    df = spark.createDataFrame(rows, "is_returning_customer int, prediction int")
    acc = metrics.accuracy(df).first()
    assert (acc.customers, acc.correct) == (7, sum(a == b for a, b in rows))
    auc = metrics.hard_roc_auc(df).first()
    tpr = sum(1 for a, b in rows if a == 1 and b == 1) / sum(1 for a, _ in rows if a == 1)
    tnr = sum(1 for a, b in rows if a == 0 and b == 0) / sum(1 for a, _ in rows if a == 0)
    assert (auc.tpr, auc.tnr, auc.auc) == (tpr, tnr, (tpr + tnr) / 2)
    cm = {r.prediction: (r.actual_0, r.actual_1) for r in metrics.confusion_matrix(df).collect()}
    assert cm == {0: (3, 1), 1: (1, 2)}


def test_rank_candidates_ties(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.7), (3, 0.7), (4, 0.6)], "candidate int, score double")
    r = {x.candidate: (x["rank"], x.chosen) for x in metrics.rank_candidates(df, "score").collect()}
    assert r == {2: (1, True), 3: (1, False), 4: (3, False), 1: (4, False)}


def test_best_tree_count_rounds(spark):
    df = spark.createDataFrame([(25, 0.81231), (50, 0.81234), (75, 0.8)], "n_trees int, accuracy double")
    row = metrics.best_tree_count(df).first()
    assert (row.n_trees, row.accuracy) == (25, 0.8123)


def test_prediction_changes(spark):
    before = spark.createDataFrame([("a", 0), ("b", 1), ("c", 1), ("d", 0), ("e", 1)], "customer_id string, prediction int")
    after = spark.createDataFrame([("a", 1), ("b", 0), ("c", 1), ("d", 1), ("f", 1), ("g", 0)], "customer_id string, prediction int")
    assert tuple(metrics.prediction_changes(before, after).first()) == (4, 1, 2, 2, 1, 3, 0.75)
    assert tuple(metrics.prediction_changes(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0, 0, 0, None)
