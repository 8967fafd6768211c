"""Metrics against known answers and brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from kestrel.functions.stats import chi2_sf_value
from kestrel.operators import evaluate


def confusion_rows(cells):
    rows = []
    for (actual, predicted), n in cells.items():
        rows += [(actual, predicted)] * n
    return rows


def test_weighted_metrics_known_case(spark):
    rows = confusion_rows({(-1, -1): 223, (-1, 1): 76, (1, -1): 71, (1, 1): 490})
    df = spark.createDataFrame(rows, "actual int, predicted int").withColumn("g", F.lit(0))
    m = evaluate.classification_metrics(df, ["g"], "actual", "predicted").first()
    assert m["accuracy"] == pytest.approx(0.829070, abs=1e-6)
    assert m["precision_weighted"] == pytest.approx(0.828446, abs=1e-6)
    assert m["f1_weighted"] == pytest.approx(0.828728, abs=1e-6)


def test_zero_division_is_zero(spark):
    # Class 1 is never predicted: its precision is 0/0 and reads as 0.
    df = spark.createDataFrame([(1, -1), (-1, -1)], "actual int, predicted int")
    rep = {r["class"]: r for r in evaluate.classification_report(df, [], "actual", "predicted", [-1, 1]).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["f1"] == 0.0 and rep["1"]["support"] == 1


def test_fold_summary_known_case(spark):
    scores = [0.7879661, 0.8230644, 0.8022484, 0.8148967, 0.7838883]
    df = spark.createDataFrame(list(enumerate(scores)), "fold int, s double").withColumn("m", F.lit("x"))
    r = evaluate.fold_summary(df, ["m"], "s").first()
    assert r["mean_score"] == pytest.approx(0.802413, abs=1e-6)
    assert r["std_score"] == pytest.approx(0.015061, abs=1e-6)
    assert r["scores"] == scores


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y != 1]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(7)
    rows = [(rng.choice([-1, 1]), round(rng.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "actual int, score double").withColumn("g", F.lit(0))
    auc = evaluate.roc_auc(df, ["g"], "actual", "score").first()["auc"]
    assert auc == pytest.approx(brute_auc(rows), abs=1e-12)


def test_auc_constant_scorer_and_single_class(spark):
    df = spark.createDataFrame([(1, 0.3), (-1, 0.3), (1, 0.3)], "actual int, score double").withColumn("g", F.lit(0))
    assert evaluate.roc_auc(df, ["g"], "actual", "score").first()["auc"] == 0.5
    one_class = spark.createDataFrame([(1, 0.3), (1, 0.4)], "actual int, score double").withColumn("g", F.lit(0))
    assert evaluate.roc_auc(one_class, ["g"], "actual", "score").first()["auc"] is None


def test_roc_curve_monotone(spark):
    rng = random.Random(3)
    rows = [(rng.choice([-1, 1]), round(rng.random(), 2)) for _ in range(200)]
    df = spark.createDataFrame(rows, "actual int, score double").withColumn("g", F.lit(0))
    pts = sorted(evaluate.roc_curve(df, ["g"], "actual", "score").collect(), key=lambda r: -r["threshold"])
    assert all(a["tpr"] <= b["tpr"] and a["fpr"] <= b["fpr"] for a, b in zip(pts, pts[1:]))
    assert pts[-1]["tpr"] == 1.0 and pts[-1]["fpr"] == 1.0


def test_chi_square_tail():
    assert chi2_sf_value(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf_value(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf_value(0.0, 3) == 1.0
