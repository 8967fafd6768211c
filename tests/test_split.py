"""Fold and holdout assignment: balance, determinism, independence of partitioning."""

import math
from collections import Counter

from pyspark.sql import functions as F

from kestrel.operators.split import stratified_folds, stratified_holdout


def sample_rows(spark, n=2003):
    # Three classes of very different sizes, including a class smaller than the fold count.
    rows = [(i, "a" if i % 10 else "b") for i in range(n)] + [(n + 1, "c"), (n + 2, "c")]
    return spark.createDataFrame(rows, "key long, cls string")


def test_fold_sizes_differ_by_at_most_one(spark):
    folds = stratified_folds(sample_rows(spark), "cls", "key", k=5, seed=42).collect()
    by_class = {}
    for r in folds:
        by_class.setdefault(r["cls"], Counter())[r["fold"]] += 1
    for counts in by_class.values():
        sizes = [counts.get(f, 0) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    assert len(folds) == 2005 and len({r["key"] for r in folds}) == 2005


def test_folds_do_not_depend_on_partitioning(spark):
    df = sample_rows(spark)
    a = {r["key"]: r["fold"] for r in stratified_folds(df, "cls", "key").collect()}
    b = {r["key"]: r["fold"] for r in stratified_folds(df.repartition(7, "key"), "cls", "key").collect()}
    assert a == b
    c = {r["key"]: r["fold"] for r in stratified_folds(df, "cls", "key", seed=43).collect()}
    assert a != c


def test_folds_look_random_in_key_order(spark):
    folds = stratified_folds(sample_rows(spark), "cls", "key").where(F.col("cls") == "a").orderBy("key").collect()
    runs = sum(1 for x, y in zip(folds, folds[1:]) if x["fold"] == y["fold"])
    assert runs < len(folds) * 0.4


def test_holdout_quotas_exact(spark):
    df = sample_rows(spark)
    out = stratified_holdout(df, "cls", "key", 0.2, 42).collect()
    n = len(out)
    test = Counter(r["cls"] for r in out if r["split"] == "test")
    assert sum(test.values()) == math.ceil(0.2 * n)
    counts = Counter(r["cls"] for r in out)
    for cls, c in counts.items():
        assert abs(test.get(cls, 0) - 0.2 * n * c / n) < 1.0
