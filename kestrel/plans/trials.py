"""Hyper-parameter trial records: summaries, merging, leaderboards and what is left to run.

A trial's ``params`` is a flat JSON object.  Its signature ignores key
order and white space and compares numbers by value; raw values are kept
for display.  Parsing uses regular expressions over the flat object, so it
stays a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import run_dir
from kestrel.sources.sinks import flatten_trials, write_csv, write_json
from kestrel.sources.tables import read_table

_KEY = r'"((?:[^"\\]|\\.)*)"\s*:\s*(?:"(?:[^"\\]|\\.)*"|[^,}\s]+)'
_VALUE = r'"(?:[^"\\]|\\.)*"\s*:\s*("(?:[^"\\]|\\.)*"|[^,}\s]+)'
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def param_entries(params: Column) -> Column:
    """Sorted array of struct(key, raw JSON value) of a flat JSON object."""
    keys = F.regexp_extract_all(params, F.lit(_KEY), 1)
    values = F.regexp_extract_all(params, F.lit(_VALUE), 1)
    return F.array_sort(F.arrays_zip(keys.alias("key"), values.alias("raw")))


def value_text(raw: Column) -> Column:
    """A raw JSON value as text: strings unquoted and unescaped, null as 'null', numbers as written."""
    decoded = F.get_json_object(F.concat(F.lit('{"v":'), raw, F.lit("}")), "$.v")
    return F.when(raw.startswith('"'), decoded).otherwise(raw)


def compare_value(raw: Column) -> Column:
    """Value used in signatures: numbers by value, everything else as its JSON text."""
    return F.when(raw.rlike(_NUMBER), raw.cast("double").cast("string")).otherwise(raw)


def canonical_params(params: Column) -> Column:
    """Keys sorted, no white space, values unchanged."""
    e = param_entries(params)
    body = F.array_join(F.transform(e, lambda s: F.concat(F.lit('"'), s["key"], F.lit('":'), s["raw"])), ",")
    return F.concat(F.lit("{"), body, F.lit("}"))


def signature_params(params: Column) -> Column:
    e = param_entries(params)
    return F.array_join(F.transform(e, lambda s: F.concat(s["key"], F.lit("\u0001"), compare_value(s["raw"]))),
                        "\u0002")


def distinct_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial records with copies loaded twice removed."""
    return read_table(spark, data_dir, "trial_results").dropDuplicates(["trial_id"])


def with_score_stats(df: DataFrame) -> DataFrame:
    n = F.coalesce(F.size("scores"), F.lit(0))
    n = F.when(F.col("scores").isNull(), F.lit(0)).otherwise(n)
    total = F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x)
    mean = F.when(n > 0, total / n)
    sq = F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    std = F.when(n > 0, F.sqrt(sq / n))
    return (df.withColumn("n_scores", n.cast("int")).withColumn("mean_score", mean)
            .withColumn("std_score", std)
            .withColumn("lower", F.col("mean_score") - 2 * F.col("std_score"))
            .withColumn("upper", F.col("mean_score") + 2 * F.col("std_score")))


def trial_fold_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count, mean, population std and the ±2 std band of each trial's fold scores.

    Also writes the trials as nested JSON and as a wide CSV with
    ``fold_1_score``..``fold_5_score`` and one ``param_<name>`` column per
    parameter, real names and values kept.
    """
    trials = with_score_stats(distinct_trials(spark, data_dir))
    out = trials.select("trial_id", "model", "scores", "n_scores", "mean_score", "std_score", "lower", "upper")
    base = out_dir or run_dir(spark, "trial_fold_summary")
    nested = trials.select("trial_id", "task", "model", "search", "feature_set", "status",
                           F.from_json("params", "map<string,string>").alias("params"),
                           F.struct("mean_score", "std_score", "scores").alias("metrics"))
    write_json(nested, base + "/trials_json", single_file=False)
    names = [r["k"] for r in trials.select(F.explode(F.json_object_keys("params")).alias("k")).distinct()
             .orderBy("k").collect()]
    as_map = trials.withColumn("params", F.map_from_entries(F.transform(
        param_entries(F.col("params")), lambda s: F.struct(s["key"], value_text(s["raw"])))))
    wide = flatten_trials(as_map.select("trial_id", "task", "model", "search", "feature_set", "status", "params",
                                        "scores", "mean_score", "std_score"), names)
    write_csv(wide, base + "/trials_csv")
    return out


def merge_trials(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert by signature: the latest record (then largest trial_id) wins; written to a new location."""
    t = distinct_trials(spark, data_dir).withColumn("_sig", signature_params(F.col("params")))
    keys = ["task", "model", "feature_set", "_sig"]
    w = Window.partitionBy(*keys)
    order = Window.partitionBy(*keys).orderBy(F.desc("finished_at"), F.desc("trial_id"))
    merged = (t.withColumn("records", F.count(F.lit(1)).over(w))
              .withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
              .select("task", "model", "feature_set", "trial_id", "finished_at", "status", "scores", "records"))
    path = (out_dir or run_dir(spark, "merge_trials")) + "/merged_trials"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def scored_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful trials with a non-empty, NaN-free score list; score is the mean."""
    t = distinct_trials(spark, data_dir).where(
        (F.col("status") == "ok") & (F.size("scores") > 0) & ~F.exists("scores", lambda x: F.isnan(x)))
    return t.withColumn("score", F.aggregate("scores", F.lit(0.0), lambda a, x: a + x) / F.size("scores"))


def tuning_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best trial per task and model, its rank in the task, and its gain over the best logistic trial."""
    t = scored_trials(spark, data_dir)
    best = (t.withColumn("_r", F.row_number().over(Window.partitionBy("task", "model").orderBy(
        F.desc("score"), F.asc("finished_at"), F.asc("trial_id")))).where(F.col("_r") == 1)
        .select("task", "model", "trial_id", F.col("score").alias("best_score")))
    task = Window.partitionBy("task")
    ranked = best.withColumn("rank", F.rank().over(task.orderBy(F.desc("best_score"))).cast("int"))
    baseline = F.max(F.when(F.col("model") == "logistic", F.col("best_score"))).over(task)
    return ranked.withColumn("baseline", baseline).withColumn("gain", F.col("best_score") - F.col("baseline"))


_SCORED_SQL = """
t as (select distinct on (trial_id) * from trial_results),
s as (select *, list_avg(scores) as score from t
      where status = 'ok' and len(scores) > 0 and not list_bool_or(list_transform(scores, lambda x: isnan(x))))
"""

TUNING_LEADERBOARD_SQL = f"""
with {_SCORED_SQL},
b as (select task, model, arg_max(trial_id, (score, -epoch_us(finished_at), -trial_id)) as trial_id, max(score) as best_score
      from s group by 1, 2)
select task, model, trial_id, best_score, (rank() over (partition by task order by best_score desc))::int as rank,
       max(case when model = 'logistic' then best_score end) over (partition by task) as baseline,
       best_score - max(case when model = 'logistic' then best_score end) over (partition by task) as gain
from b
"""


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentiment model: best score with handcrafted features minus best with TF-IDF alone."""
    t = scored_trials(spark, data_dir).where(F.col("task") == "sentiment")
    agg = t.groupBy("model").agg(
        F.max(F.when(F.col("feature_set") == "tfidf+handcrafted", F.col("score"))).alias("best_with"),
        F.max(F.when(F.col("feature_set") == "tfidf", F.col("score"))).alias("best_without"))
    return agg.withColumn("delta", F.col("best_with") - F.col("best_without"))


FEATURE_ABLATION_SQL = f"""
with {_SCORED_SQL}
select model, max(score) filter (where feature_set = 'tfidf+handcrafted') as best_with,
       max(score) filter (where feature_set = 'tfidf') as best_without,
       max(score) filter (where feature_set = 'tfidf+handcrafted') - max(score) filter (where feature_set = 'tfidf') as delta
from s where task = 'sentiment' group by model
"""


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trial score for each value of each parameter, per task and model."""
    t = scored_trials(spark, data_dir)
    e = t.select("task", "model", "score", F.explode(param_entries(F.col("params"))).alias("e"))
    e = e.select("task", "model", "score", F.col("e.key").alias("param"), value_text(F.col("e.raw")).alias("value"))
    return e.groupBy("task", "model", "param", "value").agg(
        F.count(F.lit(1)).alias("n_trials"), F.avg("score").alias("mean_score"))


def pending_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures tried only with failures: count of failed trials and the latest error."""
    t = distinct_trials(spark, data_dir).withColumn("_sig", signature_params(F.col("params"))) \
        .withColumn("params_canonical", canonical_params(F.col("params")))
    keys = ["task", "model", "feature_set", "_sig"]
    failed = F.col("status") != "ok"
    agg = t.groupBy(*keys).agg(
        F.count_if(F.col("status") == "ok").alias("_ok"),
        F.count_distinct(F.when(failed, F.col("trial_id"))).alias("failures"),
        F.max_by(F.when(failed, F.col("error")), F.when(failed, F.struct("finished_at", "trial_id"))).alias("last_error"),
        F.min("params_canonical").alias("params_canonical"))
    return agg.where(F.col("_ok") == 0).select("task", "model", "feature_set", "params_canonical", "failures",
                                               "last_error")


__all__ = [n for n in dir() if not n.startswith("_")]


TRIAL_FOLD_SUMMARY_SQL = """
with t as (select distinct on (trial_id) * from trial_results),
s as (select trial_id, model, scores, coalesce(len(scores), 0)::int as n_scores,
             case when len(scores) > 0 then list_sum(scores) / len(scores) end as mean_score from t)
select trial_id, model, scores, n_scores, mean_score,
       case when n_scores > 0 then sqrt(list_sum(list_transform(scores, lambda x: (x - mean_score) * (x - mean_score))) / n_scores) end as std_score,
       mean_score - 2 * (case when n_scores > 0 then sqrt(list_sum(list_transform(scores, lambda x: (x - mean_score) * (x - mean_score))) / n_scores) end) as lower,
       mean_score + 2 * (case when n_scores > 0 then sqrt(list_sum(list_transform(scores, lambda x: (x - mean_score) * (x - mean_score))) / n_scores) end) as upper
from s
"""
