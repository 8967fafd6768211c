"""Cross-validated search records: fold scores, failures, and the refine stage's law."""

import random

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from kestrel.operators.split import stratified_folds
from kestrel.plans.campaign_models import cross_validate, refine_search


def synthetic(spark, n=300):
    # Made-up rows with a planted linear signal and label noise.
    rng = random.Random(1)
    rows = []
    for i in range(n):
        a, b = rng.gauss(0, 1), rng.gauss(0, 1)
        label = 1.0 if a + 0.5 * b + rng.gauss(0, 0.7) > 0 else 0.0
        rows.append((i, a, b, label))
    df = spark.createDataFrame(rows, "row_id long, a double, b double, label double")
    return stratified_folds(df, "label", "row_id", 5, 42).persist()


def build(p):
    if p["reg"] < 0:
        raise ValueError("negative regularisation")
    return Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"),
                            LogisticRegression(regParam=p["reg"], maxIter=20)])


def test_cross_validate_records_failures(spark):
    folded = synthetic(spark)
    trials = cross_validate(folded, [{"reg": 0.01}, {"reg": -1.0}], build)
    ok, bad = trials
    assert ok["status"] == "ok" and len(ok["scores"]) == 5 and ok["mean_score"] > 0.75
    assert bad["status"] == "failed" and bad["scores"] is None and bad["error"]


def test_refine_keeps_the_winner(spark):
    folded = synthetic(spark)
    trials = refine_search(folded, build, lambda rng: {"reg": round(rng.uniform(0.0, 2.0), 3)},
                           lambda best: [{"reg": max(0.0, round(best["reg"] + d, 3))} for d in (-0.1, 0.0, 0.1)],
                           n_random=4)
    rand = [t["mean_score"] for t in trials if t["stage"] == "random"]
    refine = [t["mean_score"] for t in trials if t["stage"] == "refine"]
    assert len(rand) == 4 and len(refine) == 3
    assert max(refine) >= max(rand) - 0.005
    assert sorted(t["candidate"] for t in trials) == list(range(7))
    folded.unpersist()
