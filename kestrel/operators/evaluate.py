"""Classification metrics as grouped aggregates.

Every metric starts from one partial-aggregated ``groupBy`` of
(group, actual, predicted) counts, so a billion predictions shrink to a
handful of rows per group before anything is shuffled; the per-class and
averaged metrics are then computed on that small table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def confusion_counts(df: DataFrame, by: list[str], actual: str, predicted: str,
                     weight: str | None = None) -> DataFrame:
    """Rows (or summed ``weight``, for pre-aggregated input) per (group, actual, predicted)."""
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return df.groupBy(*by, actual, predicted).agg(n.alias("count"))


def per_class_stats(df: DataFrame, by: list[str], actual: str, predicted: str,
                    classes: list | None = None, weight: str | None = None) -> DataFrame:
    """Per (group, class): support, predicted count, true positives, precision, recall, F1."""
    cells = confusion_counts(df, by, actual, predicted, weight)
    roles = F.explode(F.array(
        F.struct(F.col(actual).alias("class"), F.col("count").alias("s"), F.lit(0).cast("long").alias("p"),
                 F.when(F.col(actual) == F.col(predicted), F.col("count")).otherwise(0).alias("tp")),
        F.struct(F.col(predicted).alias("class"), F.lit(0).cast("long").alias("s"), F.col("count").alias("p"),
                 F.lit(0).cast("long").alias("tp"))))
    stats = (cells.select(*by, roles.alias("r"))
             .groupBy(*by, F.col("r.class").alias("class"))
             .agg(F.sum("r.s").alias("support"), F.sum("r.p").alias("n_predicted"),
                  F.sum("r.tp").alias("tp")))
    if classes is not None:
        groups = cells.select(*by).distinct() if by else None
        grid = F.explode(F.array(*[F.lit(c) for c in classes])).alias("class")
        full = groups.select(*by, grid) if groups is not None else \
            cells.sparkSession.range(1).select(grid)
        stats = (full.join(stats, [*by, "class"], "left")
                 .na.fill(0, ["support", "n_predicted", "tp"]))
    precision = _safe_div(F.col("tp"), F.col("n_predicted"))
    recall = _safe_div(F.col("tp"), F.col("support"))
    return (stats.withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall"))))


def classification_metrics(df: DataFrame, by: list[str], actual: str, predicted: str,
                           positive=1, weight: str | None = None) -> DataFrame:
    """Accuracy, support-weighted precision/recall/F1 and the positive class's F1 per group."""
    stats = per_class_stats(df, by, actual, predicted, weight=weight)
    agg = stats.groupBy(*by).agg(
        F.sum("support").alias("n_rows"),
        F.sum("tp").alias("_correct"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
        F.coalesce(F.max(F.when(F.col("class") == F.lit(positive), F.col("f1"))), F.lit(0.0))
         .alias("f1_positive"))
    n = F.col("n_rows")
    return agg.select(
        *by, n.alias("n_rows"),
        _safe_div(F.col("_correct"), n).alias("accuracy"),
        _safe_div(F.col("_wp"), n).alias("precision_weighted"),
        _safe_div(F.col("_wr"), n).alias("recall_weighted"),
        _safe_div(F.col("_wf"), n).alias("f1_weighted"),
        F.col("f1_positive"))


def classification_report(df: DataFrame, by: list[str], actual: str, predicted: str,
                          classes: list) -> DataFrame:
    """Per-class rows plus 'macro avg' and 'weighted avg' rows (both carrying total support)."""
    stats = per_class_stats(df, by, actual, predicted, classes=classes)
    stats = stats.where(F.col("class").isin(classes))
    per_class = stats.select(*by, F.col("class").cast("string").alias("class"),
                             "precision", "recall", "f1", F.col("support").cast("long").alias("support"))
    total = F.sum("support")
    macro = stats.groupBy(*by).agg(
        F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support"))
    weighted = stats.groupBy(*by).agg(
        F.lit("weighted avg").alias("class"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.alias("support"))
    return reduce(DataFrame.unionByName, [per_class, macro, weighted])


def fold_summary(df: DataFrame, by: list[str], score: str) -> DataFrame:
    """Mean, population std, the ±2 std band and the ordered list of fold scores."""
    return df.groupBy(*by).agg(
        F.avg(score).alias("mean_score"),
        F.stddev_pop(score).alias("std_score"),
        F.array_sort(F.collect_list(F.struct("fold", score))).alias("_scores")) \
        .withColumn("scores", F.transform("_scores", lambda s: s[score])).drop("_scores") \
        .withColumn("lower", F.col("mean_score") - 2 * F.col("std_score")) \
        .withColumn("upper", F.col("mean_score") + 2 * F.col("std_score"))


def score_counts(df: DataFrame, by: list[str], actual: str, score: str, positive=1) -> DataFrame:
    """Positive and negative counts per (group, distinct score)."""
    return df.groupBy(*by, score).agg(
        F.count_if(F.col(actual) == F.lit(positive)).alias("pos"),
        F.count_if(F.col(actual) != F.lit(positive)).alias("neg"))


ROC_BUCKETS = 1024


def _grouped(df: DataFrame, by: list[str]):
    """Group columns to use, adding a constant group when none is given."""
    if by:
        return df, list(by), list(by)
    return df.withColumn("_all", F.lit(0)), ["_all"], []


def below_sums(counts: DataFrame, by: list[str], score: str, cols: list[str],
               buckets: int = ROC_BUCKETS) -> DataFrame:
    """Add ``<col>_below``: the sum of ``col`` over strictly smaller scores of the same group.

    A single ordered window over all distinct scores of a group would run
    in one task.  Scores are instead cut into ``buckets`` equal ranges per
    group; sums over earlier buckets come from the small (group, bucket)
    table, and only the running sum inside a bucket needs an ordered window,
    partitioned by (group, bucket).
    """
    bounds = counts.groupBy(*by).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    bucket = F.when(span > 0, F.least(F.floor((F.col(score) - F.col("_lo")) / span * buckets),
                                      F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int")
    # One row per group, so the bounds are broadcast.
    keyed = counts.join(F.broadcast(bounds), by, "inner").withColumn("_b", bucket).drop("_lo", "_hi")
    per_bucket = keyed.groupBy(*by, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*by, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}")
                                             for c in cols])
    inside = Window.partitionBy(*by, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    out = keyed.join(offsets, [*by, "_b"], "inner")
    for c in cols:
        out = out.withColumn(f"{c}_below", F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)))
    return out.drop("_b", *[f"_o_{c}" for c in cols])


def roc_curve(df: DataFrame, by: list[str], actual: str, score: str, positive=1) -> DataFrame:
    """TPR and FPR at every distinct score threshold (score >= threshold is positive)."""
    df, by, keep = _grouped(df, by)
    counts = score_counts(df, by, actual, score, positive)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    below = below_sums(counts, by, score, ["pos", "neg"])
    # One row per group, so the totals are broadcast.
    joined = below.join(F.broadcast(totals), by, "inner")
    return joined.select(
        *keep, F.col(score).alias("threshold"),
        F.try_divide(F.col("_N") - F.col("neg_below"), F.col("_N")).alias("fpr"),
        F.try_divide(F.col("_P") - F.col("pos_below"), F.col("_P")).alias("tpr"))


def roc_auc(df: DataFrame, by: list[str], actual: str, score: str, positive=1) -> DataFrame:
    """Area under the ROC curve per group; a tied (positive, negative) pair counts one half.

    Equal to the Mann-Whitney statistic: for each distinct score, positives
    there beat every negative with a lower score and tie with the negatives
    at that score.
    """
    df, by, keep = _grouped(df, by)
    counts = score_counts(df, by, actual, score, positive)
    pairs = below_sums(counts, by, score, ["neg"])
    agg = pairs.groupBy(*by).agg(
        F.sum(F.col("pos") * F.col("neg_below") + 0.5 * F.col("pos") * F.col("neg")).alias("_u"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n")))
    return agg.select(*keep, auc.alias("auc"))


def threshold_metrics(df: DataFrame, by: list[str], actual: str, score: str, least: float = 0.5) -> DataFrame:
    """F1, precision, recall and accuracy of predicting 1 from a score of ``least`` on; 0/0 counts as 0."""
    hit, said = F.col(actual) == 1, F.col(score) >= least
    sums = df.groupBy(*by).agg(F.count_if(hit & said).alias("tp"), F.count_if(said).alias("said"),
                               F.count_if(hit).alias("hits"), F.avg((hit == said).cast("double")).alias("accuracy"))
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return sums.select(*by, share(2 * F.col("tp"), F.col("said") + F.col("hits")).alias("f1"),
                       share(F.col("tp"), F.col("said")).alias("precision"), share(F.col("tp"), F.col("hits")).alias("recall"), "accuracy")


def auc_metric(df: DataFrame, by: list[str], actual: str, score: str) -> DataFrame:
    return roc_auc(df, by, actual, score).select(*by, F.col("auc").alias("roc_auc"))


def cross_validated(scored: DataFrame, metrics: list, actual: str = "label", score: str = "score", fold: str = "fold") -> DataFrame:
    """Every metric on every fold: ``metric``, ``scores`` in fold order, ``mean_score`` and population ``std_score``.

    A metric is a function of (rows, group columns, label column, score column) that returns one row per group and
    a column for each value it finds, such as `threshold_metrics` or `auc_metric`.
    """
    found = None
    for metric in metrics:
        table = metric(scored, [fold], actual, score)
        names = [c for c in table.columns if c != fold]
        rows = table.select(fold, F.explode(F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in names))).alias("m"))
        found = rows if found is None else found.unionByName(rows)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct(fold, F.col("m.value").alias("value")))), lambda x: x["value"])
    return found.groupBy("m.metric").agg(ordered.alias("scores"), F.avg("m.value").alias("mean_score"),
                                         F.stddev_pop("m.value").alias("std_score"))
