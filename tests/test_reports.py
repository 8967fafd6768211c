"""CSV exports, feature selection, metrics per fold and score bands on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import quantiles
from kestrel.operators.evaluate import auc_metric, cross_validated, threshold_metrics
from kestrel.plans.campaign_models import score_bands
from kestrel.sources.files import read_csv


@pytest.fixture
def export(tmp_path):
    (tmp_path / "a.csv").write_text(
        ',emp.rate,name,age,mixed,empty\n1,-1.5,"Smith, ""Jo""\nJr",30,5,\n2,inf, unknown ,NA,x,None\n3,N/A,nan,41,7,""\n', encoding="utf-8")
    return str(tmp_path)


def test_csv_types_are_inferred_and_missing_marks_are_null(spark, export):
    table = read_csv(spark, export)
    assert [(f.name, f.dataType.simpleString()) for f in table.schema] == [
        ("row_id", "bigint"), ("emp_rate", "double"), ("name", "string"), ("age", "bigint"), ("mixed", "string"), ("empty", "string")]
    assert sorted(map(tuple, table.collect())) == [
        (1, -1.5, 'Smith, "Jo"\nJr', 30, "5", None), (2, math.inf, " unknown ", None, "x", None), (3, None, None, 41, "7", None)]


def test_csv_columns_are_found_by_name(spark, export):
    schema = T.StructType([T.StructField("age", T.DoubleType()), T.StructField("absent", T.StringType()), T.StructField("row_id", T.LongType())])
    table = read_csv(spark, export, schema)
    assert table.schema == schema
    assert sorted(map(tuple, table.collect()), key=lambda r: r[2]) == [(30.0, None, 1), (None, None, 2), (41.0, None, 3)]


@pytest.mark.parametrize("ranges", [64, 3])
def test_quantiles_equal_sorting(spark, monkeypatch, ranges):
    monkeypatch.setattr(quantiles, "RANGES", ranges)
    r = np.random.default_rng(1)
    groups = {"a": r.integers(0, 9, 400).astype(float), "b": r.lognormal(0, 9, 301), "c": np.array([5.0]), "d": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("e", None), (None, 1.0)]
    table = spark.createDataFrame(rows, "g string, v double")
    found = {row["g"]: tuple(row)[1:] for row in quantiles.exact_quantiles(table, ["g"], "v", {"low": 0.0, "q": 0.3, "m": 0.5, "top": 1.0}).collect()}
    assert found == {g: pytest.approx(tuple(np.quantile(v, [0, 0.3, 0.5, 1]))) for g, v in groups.items()}


def test_metrics_of_each_fold(spark):
    rows = [(0, 1, 0.9), (0, 1, 0.4), (0, 0, 0.5), (0, 0, 0.1), (1, 1, 0.2), (1, 0, 0.2), (1, 0, 0.1)]
    scored = spark.createDataFrame(rows, "fold int, label int, score double")
    found = {r["metric"]: r for r in cross_validated(scored, [auc_metric, threshold_metrics]).collect()}
    wanted = {"roc_auc": [0.75, 0.75], "f1": [0.5, 0], "precision": [0.5, 0], "recall": [0.5, 0], "accuracy": [0.5, 2 / 3]}
    assert {name: row["scores"] for name, row in found.items()} == {name: pytest.approx(scores) for name, scores in wanted.items()}
    assert found["accuracy"]["mean_score"] == pytest.approx(7 / 12) and found["accuracy"]["std_score"] == pytest.approx(1 / 12)


def test_score_bands_add_up(spark):
    train = spark.createDataFrame([(1, 1.0), (1, 0.95), (0, 0.91), (1, 0.05), (0, 0.0), (0, 0.01)], "label int, score double")
    test = spark.createDataFrame([(0.1,), (0.3,)], "score double")
    rows = {r["band"]: r for r in score_bands(train, test).collect()}
    assert len(rows) == 10 and rows[9]["train_rows"] == 3 and rows[9]["response_rate"] == pytest.approx(2 / 3)
    assert (rows[0]["contacted"], rows[0]["captured"], rows[0]["lift"]) == (1, 1, 1)
    assert rows[9]["lift"] == pytest.approx((2 / 3) / 0.5) and rows[5]["mean_score"] is None
    assert rows[1]["test_rows"] == rows[3]["test_rows"] == 1


def test_a_mark_after_a_negated_word_keeps_the_negation(spark, small_dir):
    from kestrel.plans.headline_text import financial_clean
    from kestrel.sources.lexicon import load_lexicon
    titles = spark.createDataFrame([("not good, shares",), ("profit not strong.",)], "t string")
    found = titles.select(F.array_join(financial_clean(F.col("t"), load_lexicon(spark, small_dir)), " ")).collect()
    assert [r[0] for r in found] == ["good_negated share", "profit strong_negated"]
