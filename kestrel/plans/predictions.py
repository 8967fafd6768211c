"""Evaluation of logged out-of-fold predictions: metrics, ROC, errors, votes and ensembles.

The log may hold a prediction twice; the unit of every job is a distinct
(model, doc_id).  Metrics reduce the log to a few counts per group with
partial aggregation before anything else happens.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import evaluate
from kestrel.operators.quantiles import exact_quantiles
from kestrel.plans.headline_text import length_columns
from kestrel.sources.tables import read_table

CLASSES = [-1, 1]
BASELINE_MODEL = "majority_baseline"
MAX_POOL = 24


def prediction_units(spark: SparkSession, data_dir: str, by_doc: bool = False) -> DataFrame:
    """The prediction log with copies removed: one row per (model, doc_id).

    With ``by_doc`` the log is hash-partitioned by document first; that one
    shuffle then serves both the de-duplication and any later per-document
    grouping or join (a document holds at most one row per model).
    """
    log = read_table(spark, data_dir, "prediction_log")
    if by_doc:
        log = log.repartition("doc_id")
    return log.dropDuplicates(["model", "doc_id"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of (actual, predicted) over the two classes, per model."""
    log = prediction_units(spark, data_dir)
    pairs = [(a, p) for a in CLASSES for p in CLASSES]
    wide = log.groupBy("model").agg(*[
        F.count_if((F.col("actual") == a) & (F.col("predicted") == p)).alias(f"c{i}")
        for i, (a, p) in enumerate(pairs)])
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                                         F.col(f"c{i}").alias("count")) for i, (a, p) in enumerate(pairs)]))
    return wide.select("model", cells.alias("c")).select("model", "c.actual", "c.predicted", "c.count")


_UNITS_SQL = "units as (select distinct on (model, doc_id) * from prediction_log)"

CONFUSION_MATRIX_SQL = f"""
with {_UNITS_SQL}, m as (select distinct model from units),
g as (select m.model, a.a as actual, p.p as predicted from m, (values (-1), (1)) a(a), (values (-1), (1)) p(p))
select g.model, g.actual, g.predicted,
       (select count(*) from units u where u.model = g.model and u.actual = g.actual and u.predicted = g.predicted) as count
from g
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model, with macro and weighted averages."""
    log = prediction_units(spark, data_dir)
    return evaluate.classification_report(log, ["model"], "actual", "predicted", CLASSES)


_PER_CLASS_SQL = f"""
{_UNITS_SQL}, m as (select distinct model from units),
pc as (select m.model, c.c as class,
         (select count(*) from units u where u.model = m.model and u.actual = c.c and u.predicted = c.c) as tp,
         (select count(*) from units u where u.model = m.model and u.predicted = c.c) as npred,
         (select count(*) from units u where u.model = m.model and u.actual = c.c) as support
       from m, (values (-1), (1)) c(c)),
st as (select model, class, support, coalesce(tp / nullif(npred, 0), 0) as precision,
              coalesce(tp / nullif(support, 0), 0) as recall from pc),
st2 as (select *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) as f1 from st)
"""

CLASSIFICATION_REPORT_SQL = f"""
with {_PER_CLASS_SQL}
select model, class::varchar as class, precision, recall, f1, support from st2
union all select model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) from st2 group by model
union all select model, 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
  coalesce(sum(recall * support) / nullif(sum(support), 0), 0), coalesce(sum(f1 * support) / nullif(sum(support), 0), 0),
  sum(support) from st2 group by model
"""


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision/recall/F1 and positive-class F1 per model and fold."""
    log = prediction_units(spark, data_dir)
    return evaluate.classification_metrics(log, ["model", "fold"], "actual", "predicted").select(
        "model", F.col("fold").cast("int"), "n_rows", "accuracy", "precision_weighted", "recall_weighted",
        "f1_weighted", "f1_positive")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPR and TPR at every distinct probability threshold, per model with probabilities."""
    log = prediction_units(spark, data_dir).where(F.col("prob_positive").isNotNull())
    return evaluate.roc_curve(log, ["model"], "actual", "prob_positive")


ROC_CURVE_SQL = f"""
with {_UNITS_SQL}, u as (select * from units where prob_positive is not null),
t as (select model, prob_positive as threshold, count(*) filter (where actual = 1) as pos,
             count(*) filter (where actual <> 1) as neg from u group by 1, 2)
select model, threshold,
  sum(neg) over (partition by model order by threshold desc) / nullif(sum(neg) over (partition by model), 0) as fpr,
  sum(pos) over (partition by model order by threshold desc) / nullif(sum(pos) over (partition by model), 0) as tpr
from t
"""


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model over all folds (fold = -1) and per fold; ties count one half."""
    log = prediction_units(spark, data_dir).where(F.col("prob_positive").isNotNull())
    overall = evaluate.roc_auc(log.withColumn("fold", F.lit(-1)), ["model", "fold"], "actual", "prob_positive")
    per_fold = evaluate.roc_auc(log, ["model", "fold"], "actual", "prob_positive")
    return overall.unionByName(per_fold).select("model", F.col("fold").cast("int"), "auc")


ROC_AUC_BY_MODEL_SQL = f"""
with {_UNITS_SQL}, u as (select * from units where prob_positive is not null),
g as (select model, -1 as fold, prob_positive, actual from u union all select model, fold, prob_positive, actual from u),
c as (select model, fold, prob_positive, count(*) filter (where actual = 1) as pos, count(*) filter (where actual <> 1) as neg
      from g group by 1, 2, 3),
r as (select *, coalesce(sum(neg) over (partition by model, fold order by prob_positive
                          rows between unbounded preceding and 1 preceding), 0) as nb from c)
select model, fold::int as fold,
  case when sum(pos) > 0 and sum(neg) > 0 then sum(pos * nb + 0.5 * pos * neg) / (sum(pos) * sum(neg)) end as auc
from r group by 1, 2
"""


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wrong prediction with its confidence and the headline's length."""
    log = prediction_units(spark, data_dir, by_doc=True).where(F.col("predicted") != F.col("actual"))
    h = read_table(spark, data_dir, "headlines")
    lens = h.select("doc_id", *length_columns(F.col("news_title"))).select("doc_id", "n_words", "n_chars")
    conf = F.greatest(F.col("prob_positive"), 1 - F.col("prob_positive"))
    return log.join(lens, "doc_id", "left").select(
        "model", "doc_id", "actual", "predicted", conf.alias("confidence"),
        F.coalesce("n_chars", F.lit(0)).alias("n_chars"), F.coalesce("n_words", F.lit(0)).alias("n_words"))


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error counts per model and (actual, predicted) pair, rates, and the two smallest doc_ids."""
    log = prediction_units(spark, data_dir)
    per_actual = log.groupBy("model", "actual").agg(F.count(F.lit(1)).alias("_n_actual"))
    wrong = log.where(F.col("predicted") != F.col("actual"))
    counts = wrong.groupBy("model", "actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    first_two = (wrong.withColumn("_r", F.row_number().over(
        Window.partitionBy("model", "actual", "predicted").orderBy("doc_id"))).where(F.col("_r") <= 2)
        .groupBy("model", "actual", "predicted")
        .agg(F.array_sort(F.collect_list("doc_id")).alias("examples")))
    return (counts.join(per_actual, ["model", "actual"]).join(first_two, ["model", "actual", "predicted"])
            .select("model", "actual", "predicted", "count", (F.col("count") / F.col("_n_actual")).alias("error_rate"),
                    "examples"))


ERROR_PATTERNS_SQL = f"""
with {_UNITS_SQL},
pa as (select model, actual, count(*) as na from units group by 1, 2),
w as (select * from units where predicted <> actual),
c as (select model, actual, predicted, count(*) as count, list(doc_id order by doc_id)[1:2] as examples from w group by 1, 2, 3)
select c.model, c.actual, c.predicted, c.count, c.count / pa.na as error_rate, c.examples from c join pa using (model, actual)
"""


def sample_errors(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A seeded sample without replacement of n wrong predictions per model.

    Candidates are ordered by a seeded hash of (model, doc_id), which is
    uniform over candidates and independent of partitioning; the per-model
    top n is cut before the shuffle.
    """
    wrong = prediction_units(spark, data_dir).where(F.col("predicted") != F.col("actual"))
    key = F.xxhash64(F.lit(seed), F.col("model"), F.col("doc_id"))
    ranked = wrong.withColumn("_k", key).withColumn("_r", F.row_number().over(
        Window.partitionBy("model").orderBy("_k", "doc_id")))
    return ranked.where(F.col("_r") <= n).select("model", "doc_id", "actual", "predicted")


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents scored, positive predictions and probability range per model."""
    log = prediction_units(spark, data_dir)
    return log.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("predicted") == 1).alias("n_positive"),
        (F.count_if(F.col("predicted") == 1) / F.count(F.lit(1))).alias("positive_share"),
        F.min("prob_positive").alias("min_prob"), F.max("prob_positive").alias("max_prob"),
        F.avg("prob_positive").alias("mean_prob"))


PREDICTION_SUMMARY_SQL = f"""
with {_UNITS_SQL}
select model, count(*) as n_rows, count(*) filter (where predicted = 1) as n_positive,
       count(*) filter (where predicted = 1) / count(*) as positive_share,
       min(prob_positive) as min_prob, max(prob_positive) as max_prob, avg(prob_positive) as mean_prob
from units group by model
"""


def hard_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label per document over all logged models (ties to -1), with the winning share."""
    log = prediction_units(spark, data_dir, by_doc=True)
    votes = log.groupBy("doc_id").agg(
        F.max("actual").alias("actual"),
        F.count_if(F.col("predicted") == 1).alias("_pos"),
        F.count_if(F.col("predicted") == -1).alias("_neg"),
        F.count(F.lit(1)).cast("int").alias("voters"))
    win = F.when(F.col("_pos") > F.col("_neg"), F.lit(1)).otherwise(F.lit(-1))
    share = F.greatest("_pos", "_neg") / F.col("voters")
    return votes.select("doc_id", "actual", win.alias("predicted"), "voters", share.alias("vote_share"))


HARD_VOTE_SQL = f"""
with {_UNITS_SQL},
v as (select doc_id, max(actual) as actual, count(*) filter (where predicted = 1) as pos,
             count(*) filter (where predicted = -1) as neg, count(*) as voters from units group by 1)
select doc_id, actual, case when pos > neg then 1 else -1 end as predicted, voters::int as voters,
       greatest(pos, neg) / voters as vote_share from v
"""


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive probability per document over models that give one; label 1 above 0.5."""
    log = prediction_units(spark, data_dir, by_doc=True).where(F.col("prob_positive").isNotNull())
    agg = log.groupBy("doc_id").agg(F.avg("prob_positive").alias("mean_prob"),
                                    F.count(F.lit(1)).cast("int").alias("members"))
    return agg.select("doc_id", "mean_prob",
                      F.when(F.col("mean_prob") > 0.5, 1).otherwise(-1).alias("predicted"), "members")


SOFT_VOTE_SQL = f"""
with {_UNITS_SQL}
select doc_id, avg(prob_positive) as mean_prob, case when avg(prob_positive) > 0.5 then 1 else -1 end as predicted,
       count(*)::int as members from units where prob_positive is not null group by doc_id
"""


def ensemble_subset_search(spark: SparkSession, data_dir: str, sizes=(7, 9)) -> DataFrame:
    """Weighted F1 of hard voting for every 7- and 9-member subset of the trained models.

    Saved predictions are reduced to vote patterns first: per document a
    bitmask of the models that logged it and of those that voted 1, then the
    number of documents per (actual, pattern).  Patterns are bounded by the
    pool size, not the data, so every subset is scored on that small table
    without refitting or re-reading the log per subset.
    """
    log = prediction_units(spark, data_dir, by_doc=True).where(F.col("model") != BASELINE_MODEL)
    models = sorted(r["model"] for r in log.select("model").distinct().limit(MAX_POOL + 1).collect())
    if len(models) > MAX_POOL:
        raise ValueError(f"more than {MAX_POOL} models in the pool")
    bit = F.pow(F.lit(2.0), F.array_position(F.array(*map(F.lit, models)), F.col("model")) - 1).cast("long")
    per_doc = log.groupBy("doc_id").agg(
        F.max("actual").alias("actual"),
        F.sum(bit).alias("logged"),
        F.sum(F.when(F.col("predicted") == 1, bit).otherwise(0)).alias("pos"))
    patterns = per_doc.groupBy("actual", "logged", "pos").agg(F.count(F.lit(1)).alias("n"))
    subsets = []
    for size in sizes:
        for combo in combinations(range(len(models)), size):
            mask = sum(1 << i for i in combo)
            subsets.append(F.struct(F.lit(mask).cast("long").alias("mask"), F.lit(size).alias("size"),
                                    F.array(*[F.lit(models[i]) for i in combo]).alias("members")))
    expanded = patterns.select("*", F.explode(F.array(*subsets)).alias("s"))
    voters = F.bit_count(F.col("logged").bitwiseAND(F.col("s.mask")))
    pos = F.bit_count(F.col("pos").bitwiseAND(F.col("s.mask")))
    scored = (expanded.where(voters > 0)
              .select(F.col("s.size").alias("size"), F.col("s.members").alias("members"), "actual", "n",
                      F.when(pos > voters - pos, F.lit(1)).otherwise(F.lit(-1)).alias("label")))
    metrics = evaluate.classification_metrics(scored, ["members", "size"], "actual", "label", weight="n")
    out = metrics.select("members", F.col("size").cast("int"), "accuracy", F.col("f1_weighted").alias("weighted_f1"))
    rank = F.row_number().over(Window.orderBy(F.desc("weighted_f1"), F.asc("members")))
    return out.withColumn("rank", rank.cast("int"))


def prediction_log_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model accuracy and latency distribution, and pairwise accuracy gaps and time ratios."""
    log = prediction_units(spark, data_dir)
    per_model = log.groupBy("model").agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"),
        F.sum("latency_ms").alias("total_ms"), F.avg("latency_ms").alias("mean_ms"),
        F.min("latency_ms").alias("min_ms"), F.max("latency_ms").alias("max_ms"))
    # One row per model on both sides.
    per_model = per_model.join(exact_quantiles(log, ["model"], "latency_ms", {"median_ms": 0.5}), "model", "left")
    singles = per_model.select(F.col("model").alias("model_a"), F.lit(None).cast("string").alias("model_b"),
                               "accuracy", "total_ms", "mean_ms", "min_ms", "max_ms", "median_ms",
                               F.lit(None).cast("double").alias("accuracy_gap"),
                               F.lit(None).cast("double").alias("time_ratio"))
    a = per_model.alias("a")
    b = per_model.select(F.col("model").alias("b_model"), F.col("accuracy").alias("b_acc"),
                         F.col("mean_ms").alias("b_mean"))
    # Both sides hold one row per model, so the pairing is over the model list only.
    pairs = a.join(F.broadcast(b), F.col("a.model") < F.col("b_model")).select(
        F.col("a.model").alias("model_a"), F.col("b_model").alias("model_b"), "accuracy", "total_ms", "mean_ms",
        "min_ms", "max_ms", "median_ms", (F.col("accuracy") - F.col("b_acc")).alias("accuracy_gap"),
        F.try_divide(F.col("mean_ms"), F.col("b_mean")).alias("time_ratio"))
    return singles.unionByName(pairs)


PREDICTION_LOG_COMPARISON_SQL = f"""
with {_UNITS_SQL},
m as (select model, avg((predicted = actual)::int::double) as accuracy, sum(latency_ms) as total_ms, avg(latency_ms) as mean_ms,
             min(latency_ms) as min_ms, max(latency_ms) as max_ms, quantile_cont(latency_ms, 0.5) as median_ms
      from units group by 1)
select model as model_a, null::varchar as model_b, accuracy, total_ms, mean_ms, min_ms, max_ms, median_ms,
       null::double as accuracy_gap, null::double as time_ratio from m
union all
select a.model, b.model, a.accuracy, a.total_ms, a.mean_ms, a.min_ms, a.max_ms, a.median_ms,
       a.accuracy - b.accuracy, a.mean_ms / b.mean_ms from m a join m b on a.model < b.model
"""


FOLD_METRICS_SQL = f"""
with {_UNITS_SQL},
cells as (select model, fold, actual, predicted, count(*) as n from units group by all),
cls as (select model, fold, v.c as class,
               coalesce(sum(n) filter (where actual = v.c), 0) as support,
               coalesce(sum(n) filter (where predicted = v.c), 0) as npred,
               coalesce(sum(n) filter (where actual = v.c and predicted = v.c), 0) as tp
        from cells, (values (-1), (1)) v(c) group by all),
st as (select *, coalesce(tp / nullif(npred, 0), 0) as p, coalesce(tp / nullif(support, 0), 0) as r from cls),
st2 as (select *, coalesce(2 * p * r / nullif(p + r, 0), 0) as f1 from st)
select model, fold::int as fold, sum(support) as n_rows, sum(tp) / sum(support) as accuracy,
       sum(p * support) / sum(support) as precision_weighted, sum(r * support) / sum(support) as recall_weighted,
       sum(f1 * support) / sum(support) as f1_weighted, max(case when class = 1 then f1 end) as f1_positive
from st2 group by model, fold
"""

__all__ = [n for n in dir() if not n.startswith("_")]
