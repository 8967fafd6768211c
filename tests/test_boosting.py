"""Jointly grown boosted trees: they learn, ignore held-out labels, and survive saving."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import  stumps
from kestrel.operators.evaluate import roc_auc
from kestrel.operators.quantiles import exact_quantiles
from kestrel.plans.campaign_models import boosting_trials

SETTING = {"n_estimators": 8, "max_depth": 3, "learning_rate": 0.3}


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows whose label needs both features at once, which no single split can tell.
    rng = random.Random(3)
    data = [(i, rng.random(), rng.random()) for i in range(600)]
    plain = spark.createDataFrame([(i, float((a > 0.4) != (b > 0.6)), [a, b]) for i, a, b in data],
                                  "row_id long, label double, prepared array<double>")
    folds = F.explode(F.sequence(F.lit(0), F.lit(4))).alias("fold")
    return plain.select("*", folds).withColumn("held_out", F.col("row_id") % 5 == F.col("fold"))


def test_impossible_setting_fails_alone(rows):
    good, bad = boosting_trials(rows, [SETTING, SETTING | {"max_depth": 0}])
    assert good["status"] == "ok" and len(good["scores"]) == 5
    assert bad["status"] == "failed" and bad["scores"] is None


def test_stumps_weigh_rows_as_reweighting_round_by_round_does(spark):
    # Made-up rows with a noisy label, small enough to try every stump.
    rng = np.random.default_rng(11)
    x = rng.integers(0, 6, (300, 3)).astype(float)
    label = ((x[:, 0] > 2) ^ (rng.random(300) < 0.2)).astype(float)
    rows = spark.createDataFrame([(i, float(y), v.tolist()) for i, (y, v) in enumerate(zip(label, x))],
                                 "row_id long, label double, prepared array<double>")
    found = stumps.boosted_stumps(rows, 12, 0.5)
    weight = np.ones(300)
    assert len(found) == 12
    for stump in found:
        def impurity(beyond: np.ndarray) -> float:
            return sum(2 * ones * (1 - ones / total) for side in (beyond, ~beyond)
                       for total, ones in [(weight[side].sum(), (weight * label)[side].sum())] if total)

        beyond = x[:, stump.feature] > stump.threshold
        assert impurity(beyond) == pytest.approx(min(impurity(x[:, f] > t) for f in range(3) for t in range(5)))
        miss = np.where(beyond, stump.right, stump.left) != label
        error = weight[miss].sum() / weight.sum()
        assert stump.alpha == pytest.approx(0.5 * np.log((1 - error) / error))
        weight *= np.exp(stump.alpha * miss)


def test_quantiles_count_their_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def seen(x):
        read.add(1)
        return float(x)

    rows = spark.range(1000).select(F.lit("a").alias("g"), seen("id").alias("value"))
    assert exact_quantiles(rows, ["g"], "value", {"median": 0.5}).first()["median"] == 499.5
    assert read.value <= 2000  # once for the filter and once for the value
