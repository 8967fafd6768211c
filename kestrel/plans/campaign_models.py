"""Campaign response models: preparation, tuned boosted trees, forests, AdaBoost, kernel SVM, naive Bayes.

Every learned step is refitted inside each cross-validation fold.  Folds of
one search share the same stratified assignment; (candidate, fold) fits are
independent Spark jobs, so they run concurrently from a thread pool and
keep the cluster busy while each job is small.
"""

from __future__ import annotations

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from kestrel.operators import extra_trees
from kestrel.operators.boosting import BoostedTrees, held_out_scores
from kestrel.operators.clean import long_form
from kestrel.operators.evaluate import auc_metric, cross_validated, roc_auc, threshold_metrics
from kestrel.operators.knn import knn_scores, nearest_neighbours, weighted_scores
from kestrel.operators.prep import OneHotPreparation, OrdinalPreparation, features_by_type
from kestrel.operators.split import stratified_folds, stratified_holdout
from kestrel.operators.stages import ToVector
from kestrel.operators.stumps import boosted_stumps
from kestrel.plans.campaign_prep import response_label
from kestrel.session import checkpoint, model_path, run_dir
from kestrel.sources.sinks import flatten_trials, write_csv, write_json, write_scores
from kestrel.sources.tables import CAMPAIGN_CATEGORICAL, CAMPAIGN_NUMERIC, read_table

K_FOLDS = 5
SEED = 42
PARALLEL_FITS = 8


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with y 'yes' (1.0) or 'no' (0.0)."""
    t = read_table(spark, data_dir, "campaign_train")
    return t.withColumn("label", response_label().cast("double")).where(F.col("label").isNotNull())


def ordinal_stages() -> list:
    return [OrdinalPreparation(numericCols=CAMPAIGN_NUMERIC, categoricalCols=CAMPAIGN_CATEGORICAL,
                               outputCol="prepared"), ToVector(inputCol="prepared", outputCol="features")]


def one_hot_stages() -> list:
    return [OneHotPreparation(numericCols=CAMPAIGN_NUMERIC, categoricalCols=CAMPAIGN_CATEGORICAL,
                              outputCol="prepared"), ToVector(inputCol="prepared", outputCol="features")]


def probability_yes(df: DataFrame) -> DataFrame:
    return df.withColumn("probability_yes", vector_to_array(F.col("probability"))[1])


def fold_auc(folded: DataFrame, f: int, pipeline: Pipeline) -> float:
    """Fit on every fold but f, return ROC AUC on fold f."""
    model = pipeline.fit(folded.where(F.col("fold") != f))
    scored = probability_yes(model.transform(folded.where(F.col("fold") == f)))
    row = roc_auc(scored.withColumn("_g", F.lit(0)), ["_g"], "label", "probability_yes", positive=1.0).collect()
    return float(row[0]["auc"]) if row and row[0]["auc"] is not None else float("nan")


def trial(candidate: int, params: dict, scores: list, error: str | None) -> dict:
    """Record of one candidate of a search; scores are kept only where no fold failed."""
    ok = error is None
    return {"candidate": candidate, "params": {k: str(v) for k, v in params.items()},
            "status": "ok" if ok else "failed", "error": error, "scores": scores if ok else None,
            "mean_score": float(np.mean(scores)) if ok else None, "std_score": float(np.std(scores)) if ok else None}


def cross_validate(folded: DataFrame, candidates: list[dict], build) -> list[dict]:
    """Five-fold AUC of each candidate; a candidate whose fit fails is recorded as failed."""
    jobs = [(i, f) for i in range(len(candidates)) for f in range(K_FOLDS)]

    def run(job):
        i, f = job
        try:
            return i, f, fold_auc(folded, f, build(candidates[i])), None
        except Exception as exc:  # a failed trial is a result, not an abort
            return i, f, None, f"{type(exc).__name__}: {exc}"[:500]

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        results = list(pool.map(run, jobs))
    return [trial(i, params, [r[2] for r in sorted(results, key=lambda r: r[1]) if r[0] == i],
                  next((r[3] for r in results if r[0] == i and r[3]), None))
            for i, params in enumerate(candidates)]


def prepared_folds(folded: DataFrame, preparation: Estimator) -> DataFrame:
    """All rows once per fold, prepared as that fold's training rows say; ``held_out`` marks the fold itself."""
    def prepared(f: int) -> DataFrame:
        return preparation.fit(folded.where(F.col("fold") != f)).transform(folded).select(
            F.lit(f).alias("fold"), "row_id", "label", (F.col("fold") == f).alias("held_out"), "prepared")

    with ThreadPoolExecutor(max_workers=K_FOLDS) as pool:
        return checkpoint(reduce(DataFrame.unionByName, pool.map(prepared, range(K_FOLDS))))


def boosting_trials(prepared: DataFrame, candidates: list[dict]) -> list[dict]:
    """Five-fold AUC of boosted trees with each setting, all grown together; impossible settings fail."""
    possible = [i for i, c in enumerate(candidates)
                if c["n_estimators"] >= 1 and c["max_depth"] >= 1 and c["learning_rate"] > 0]
    scored = checkpoint(held_out_scores(prepared, [candidates[i] for i in possible])) if possible else None
    return auc_trials(scored, candidates, possible)


def auc_trials(scored: DataFrame | None, candidates: list[dict], order: list[int] | None = None) -> list[dict]:
    """Records of all candidates from the held-out scores of those that could be fitted, numbered in ``order``."""
    aucs: dict[int, dict[int, float]] = {}
    for row in roc_auc(scored, ["candidate", "fold"], "label", "score", positive=1.0).collect() if scored else []:
        aucs.setdefault(order[row["candidate"]] if order else row["candidate"], {})[row["fold"]] = row["auc"]
    return [trial(i, c, [aucs.get(i, {}).get(f) for f in range(K_FOLDS)],
                  None if all(aucs.get(i, {}).get(f) is not None for f in range(K_FOLDS)) else "a fold has no AUC")
            for i, c in enumerate(candidates)]


TRIAL_SCHEMA = ("candidate int, params map<string,string>, status string, error string, "
                "scores array<double>, mean_score double, std_score double")


def trials_frame(spark: SparkSession, trials: list[dict]) -> DataFrame:
    """Search records (one per candidate) with the rank of the mean score; ties keep grid order."""
    df = spark.createDataFrame([(t["candidate"], t["params"], t["status"], t["error"], t["scores"],
                                 t["mean_score"], t["std_score"]) for t in trials], TRIAL_SCHEMA)
    return df.withColumn("rank", F.when(F.col("mean_score").isNotNull(), F.rank().over(
        Window.orderBy(F.desc_nulls_last("mean_score"))).cast("int")))


def write_trials(trials: DataFrame, base: str, param_names: list[str]) -> None:
    write_json(trials, base + "/trials_json")
    write_csv(flatten_trials(trials, param_names), base + "/trials_csv", single_file=True)


def gbt(params: dict) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=int(params["n_estimators"]),
                         maxDepth=int(params["max_depth"]), stepSize=float(params["learning_rate"]),
                         subsamplingRate=float(params.get("subsample", 1.0)), seed=SEED, maxBins=128)


def _best(trials: list[dict]) -> dict:
    ok = [t for t in trials if t["status"] == "ok"]
    return max(ok, key=lambda t: (t["mean_score"], -t["candidate"]))


# ------------------------------------------------------------------ preparation jobs

def prepare_ordinal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ordinal preparation on training rows, save it, and apply it to the test rows (long form)."""
    train = read_table(spark, data_dir, "campaign_train")
    test = read_table(spark, data_dir, "campaign_test")
    prep = OrdinalPreparation(numericCols=CAMPAIGN_NUMERIC, categoricalCols=CAMPAIGN_CATEGORICAL,
                              outputCol="prepared").fit(train)
    prep.write().overwrite().save(model_path(spark, data_dir, "ordinal_preparation"))
    return long_features(test, prep)


def prepare_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted preparation: fit on cleaned training rows, apply to every test row (long form)."""
    train = submission_training_rows(spark, data_dir)
    test = read_table(spark, data_dir, "campaign_test")
    prep = OneHotPreparation(numericCols=CAMPAIGN_NUMERIC, categoricalCols=CAMPAIGN_CATEGORICAL,
                             outputCol="prepared").fit(train)
    prep.write().overwrite().save(model_path(spark, data_dir, "one_hot_preparation"))
    return long_features(test, prep)


def long_features(df: DataFrame, prep) -> DataFrame:
    """``(row_id, feature, value)`` for every prepared feature, named by the fitted stage."""
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), c.alias("value"))
                                for n, c in zip(prep.feature_names(), prep.feature_columns())]))
    return df.select("row_id", cells.alias("c")).select("row_id", "c.feature", "c.value")


def submission_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows without any null feature, one per distinct (features, y), smallest row_id kept."""
    rows = labelled_rows(spark, data_dir)
    feats = CAMPAIGN_NUMERIC + CAMPAIGN_CATEGORICAL
    rows = rows.na.drop("any", subset=feats)
    keep = rows.groupBy(*feats, "y").agg(F.min("row_id").alias("row_id")).select("row_id")
    return rows.join(keep, "row_id", "left_semi")


# ------------------------------------------------------------------ boosted trees with search

RESPONSE_GRID = [{"n_estimators": n, "max_depth": d, "learning_rate": r, "subsample": 1.0}
                 for n in (20, 40) for d in (3, 5) for r in (0.1, 0.2)]


def tune_response(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[dict], dict]:
    """Search the response grid; returns the winner's held-out scores (fold, row_id, label, score), all trials and the winner.

    Features are all numeric and text columns but the key and the response.
    """
    rows = labelled_rows(spark, data_dir)
    numeric, categorical = features_by_type(rows, ["row_id", "y", "label"])
    stage = OrdinalPreparation(numericCols=numeric, categoricalCols=categorical, outputCol="prepared")
    folded = stratified_folds(rows, "label", "row_id", K_FOLDS, SEED).persist()
    scored = checkpoint(held_out_scores(prepared_folds(folded, stage), RESPONSE_GRID))
    folded.unpersist()
    trials = auc_trials(scored, RESPONSE_GRID)
    best = _best(trials)["candidate"]
    return scored.where(F.col("candidate") == best).drop("candidate"), trials, RESPONSE_GRID[best]


def campaign_response_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None, tuned: tuple | None = None) -> DataFrame:
    """Grid-searched boosted trees on the ordinal preparation; one probability per test row.

    Writes the search trials, the fitted preparation and model as one
    pipeline, and the scores as CSV ordered by row_id.  ``tuned`` is the result of `tune_response`, if at hand.
    """
    base = out_dir or run_dir(spark, "campaign_response_scoring")
    _, trials, best = tuned or tune_response(spark, data_dir)
    write_trials(trials_frame(spark, trials), base, list(RESPONSE_GRID[0]))
    model = Pipeline(stages=[ordinal_stages()[0], BoostedTrees(settings=json.dumps(best))]).fit(labelled_rows(spark, data_dir))
    model.write().overwrite().save(base + "/model")
    test = read_table(spark, data_dir, "campaign_test")
    scored = PipelineModel.load(base + "/model").transform(test).select("row_id", "probability_yes")
    scored = checkpoint(scored)
    write_scores(scored, base + "/scores", "probability")
    return scored


def campaign_oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every labelled row by the tuned model fitted on the other four folds."""
    return tune_response(spark, data_dir)[0].select("row_id", "fold", F.col("label").cast("int").alias("label"), "score")


def campaign_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC, F1, precision, recall and accuracy of the tuned model on each fold."""
    return cross_validated(tune_response(spark, data_dir)[0], [auc_metric, threshold_metrics])


def score_bands(train: DataFrame, test: DataFrame, bands: int = 10) -> DataFrame:
    """Calibration and gains by band of equal width, from ``label`` and ``score`` of known rows and ``score`` of new ones."""
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).cast("int").alias("band")
    known = train.groupBy(band).agg(F.count("*").alias("train_rows"), F.avg("score").alias("mean_score"),
                                    F.avg("label").alias("response_rate"), F.sum("label").alias("hits"))
    new = test.groupBy(band).agg(F.count("*").alias("test_rows"), F.avg("score").alias("test_mean_score"))
    rows = train.sparkSession.range(bands).select(F.col("id").cast("int").alias("band")).join(known, "band", "left").join(new, "band", "left")
    rows = rows.na.fill(0, ["train_rows", "test_rows", "hits"])
    # One row per band, so the running sums need no parallel window.
    higher, whole = Window.orderBy(F.desc("band")), Window.partitionBy()
    contacted = F.try_divide(F.sum("train_rows").over(higher), F.sum("train_rows").over(whole))
    captured = F.try_divide(F.sum("hits").over(higher), F.sum("hits").over(whole))
    rows = rows.withColumns({"contacted": contacted, "captured": captured})
    return rows.select("band", "train_rows", "mean_score", "response_rate", "test_rows", "test_mean_score", "contacted", "captured",
                       F.try_divide("captured", "contacted").alias("lift"))


def campaign_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration, gains and test rows of the tuned response model by score band."""
    tuned = tune_response(spark, data_dir)
    test = campaign_response_scoring(spark, data_dir, tuned=tuned)
    return score_bands(tuned[0], test.withColumnRenamed("probability_yes", "score"))


GRID = [{"n_estimators": n, "max_depth": d, "learning_rate": r, "subsample": s}
        for n in (100, 200) for d in (3, 5) for r in (0.05, 0.1) for s in (0.8, 1.0)]


def campaign_grid_trials(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every candidate of the 16-point boosted-tree grid with its five fold AUCs, mean, std and rank."""
    base = out_dir or run_dir(spark, "campaign_grid_trials")
    rows = labelled_rows(spark, data_dir)
    folded = stratified_folds(rows, "label", "row_id", K_FOLDS, SEED).persist()
    trials = boosting_trials(prepared_folds(folded, ordinal_stages()[0]), GRID)
    folded.unpersist()
    df = checkpoint(trials_frame(spark, trials))
    write_trials(df, base, list(GRID[0]))
    return df.select("candidate", "params", "status", "scores", "mean_score", "std_score", "rank")


def random_candidates(n: int, seed: int = SEED) -> list[dict]:
    """Seeded draws of boosted-tree settings for the submitted random search."""
    rng = random.Random(seed)
    return [{"n_estimators": rng.randint(20, 60), "max_depth": rng.randint(2, 5),
             "learning_rate": round(rng.uniform(0.05, 0.3), 4), "subsample": round(rng.uniform(0.7, 1.0), 4)}
            for _ in range(n)]


def campaign_submission_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Submitted variant: one-hot preparation, random search of boosted trees, save, reload, score."""
    base = out_dir or run_dir(spark, "campaign_submission_scoring")
    rows = submission_training_rows(spark, data_dir)
    folded = stratified_folds(rows, "label", "row_id", K_FOLDS, SEED).persist()
    candidates = random_candidates(20)
    trials = boosting_trials(prepared_folds(folded, one_hot_stages()[0]), candidates)
    best = _best(trials)
    write_json(spark.createDataFrame([(json.dumps(candidates[best["candidate"]]), best["scores"],
                                       best["mean_score"], best["std_score"])],
                                     "params string, scores array<double>, mean_score double, std_score double"),
               base + "/best")
    model = Pipeline(stages=[one_hot_stages()[0], BoostedTrees(
        settings=json.dumps(candidates[best["candidate"]]))]).fit(rows)
    folded.unpersist()
    model.write().overwrite().save(base + "/model")
    reloaded = PipelineModel.load(base + "/model")
    test = read_table(spark, data_dir, "campaign_test")
    scored = reloaded.transform(test).select(
        "row_id", F.when(F.col("probability_yes") >= 0.5, 1).otherwise(0).alias("prediction"), "probability_yes")
    scored = checkpoint(scored)
    write_scores(scored, base + "/scores", "prediction")
    return scored


# ------------------------------------------------------------------ other learners

def leaf_limited_boosting(train: DataFrame, test: DataFrame, num_leaves: int = 31, n_trees: int = 300) -> DataFrame:
    """Score ``test`` with boosted trees that always split the leaf of most gain, up to ``num_leaves`` leaves."""
    settings = {"n_estimators": n_trees, "max_depth": 8, "num_leaves": num_leaves, "learning_rate": 0.05, "subsample": 0.8}
    return Pipeline(stages=[ordinal_stages()[0], BoostedTrees(settings=json.dumps(settings))]).fit(train).transform(test)


def leaf_limited_boosting_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response chance of every test contact from 300 boosted trees of at most 31 leaves."""
    return leaf_limited_boosting(labelled_rows(spark, data_dir), read_table(spark, data_dir, "campaign_test")).select(
        "row_id", "probability_yes")


def tree_ensembles_campaign(spark: SparkSession, data_dir: str, n_trees: int = 300) -> DataFrame:
    """Out-of-fold scores of a random forest and of extremely randomised trees on shared folds."""
    rows = labelled_rows(spark, data_dir)
    folded = stratified_folds(rows, "label", "row_id", K_FOLDS, SEED).persist()
    forest = RandomForestClassifier(numTrees=n_trees, featureSubsetStrategy="sqrt", maxDepth=10, seed=SEED)

    def run(f: int) -> DataFrame:
        model = Pipeline(stages=ordinal_stages() + [forest.copy()]).fit(folded.where(F.col("fold") != f))
        scored = probability_yes(model.transform(folded.where(F.col("fold") == f)))
        return checkpoint(scored.select(F.lit("random_forest").alias("model"), "row_id", "fold",
                                        F.col("probability_yes").alias("score")))

    with ThreadPoolExecutor(max_workers=K_FOLDS) as pool:
        parts = list(pool.map(run, range(K_FOLDS)))
    randomised = extra_trees.held_out_scores(prepared_folds(folded, ordinal_stages()[0]), n_trees, seed=SEED)
    parts.append(checkpoint(randomised.select(F.lit("extra_trees").alias("model"), "row_id", "fold", "score")))
    folded.unpersist()
    return reduce(DataFrame.unionByName, parts)


def adaboost_campaign(spark: SparkSession, data_dir: str, rounds: int = 200, rate: float = 0.5) -> DataFrame:
    """Boosted decision stumps by row reweighting (SAMME); stops early at zero or chance-level error."""
    rows = labelled_rows(spark, data_dir)
    preparation = ordinal_stages()[0].fit(rows)
    stumps = boosted_stumps(preparation.transform(rows), rounds, rate)
    test = preparation.transform(read_table(spark, data_dir, "campaign_test"))
    vote = reduce(lambda a, b: a + b, [
        F.when(F.col("prepared")[s.feature] <= s.threshold, s.alpha * (2 * s.left - 1)).otherwise(s.alpha * (2 * s.right - 1))
        for s in stumps])
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-2.0 * vote / F.lit(sum(s.alpha for s in stumps))))
    return test.select("row_id", prob.alias("probability_yes"), F.lit(len(stumps)).alias("rounds_used"))


# ------------------------------------------------------------------ kernel SVM (Nystroem features)

N_LANDMARKS = 200


def _rbf_features(landmarks: np.ndarray, gamma: float, spark: SparkSession):
    """RBF map k(x, L) K_LL^{-1/2} as an Arrow-batched function of the prepared feature array."""
    k_ll = np.exp(-gamma * ((landmarks[:, None, :] - landmarks[None, :, :]) ** 2).sum(-1))
    vals, vecs = np.linalg.eigh(k_ll)
    keep = vals > 1e-10
    proj = vecs[:, keep] / np.sqrt(vals[keep])
    bc = spark.sparkContext.broadcast((landmarks, proj, gamma))

    @F.pandas_udf(ArrayType(DoubleType()))
    def rbf(x: pd.Series) -> pd.Series:
        lm, pj, g = bc.value
        m = np.stack(x.to_numpy())
        d = ((m[:, None, :] - lm[None, :, :]) ** 2).sum(-1)
        z = np.exp(-g * d) @ pj
        return pd.Series(list(z))

    return rbf


def kernel_svm_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF SVM on Nystroem features of the ordinal preparation, tuned over C and gamma by 5-fold AUC.

    Only a fixed-size seeded landmark sample reaches the driver.
    """
    rows = labelled_rows(spark, data_dir)
    prep_model = Pipeline(stages=ordinal_stages()).fit(rows)
    data = prep_model.transform(rows).select("row_id", "label", "prepared")
    data = stratified_folds(data, "label", "row_id", K_FOLDS, SEED).persist()
    sample = (data.orderBy(F.xxhash64(F.lit(SEED), F.col("row_id"))).limit(N_LANDMARKS)
              .select("prepared").collect())
    landmarks = np.array([r["prepared"] for r in sample], dtype=float)
    stats = data.select(F.explode("prepared").alias("v")).agg(F.variance("v").alias("var")).collect()[0]
    n_features = landmarks.shape[1]
    gammas = {"scale": 1.0 / (n_features * float(stats["var"] or 1.0)), "0.01": 0.01, "0.1": 0.1}
    candidates = [{"C": c, "gamma": g} for c in (0.1, 1.0, 10.0) for g in gammas]
    maps = {g: _rbf_features(landmarks, v, spark) for g, v in gammas.items()}
    embedded = {g: checkpoint(data.withColumn("features", array_to_vector(maps[g](F.col("prepared")))))
                for g in gammas}
    n = data.count()

    def svm(c):
        return LinearSVC(featuresCol="features", labelCol="label", regParam=1.0 / (c * n), maxIter=50,
                         standardization=False)

    def run(job):
        i, f = job
        cand = candidates[i]
        d = embedded[cand["gamma"]]
        m = svm(cand["C"]).fit(d.where(F.col("fold") != f))
        scored = m.transform(d.where(F.col("fold") == f)).withColumn(
            "s", vector_to_array(F.col("rawPrediction"))[1]).withColumn("_g", F.lit(0))
        return i, roc_auc(scored, ["_g"], "label", "s", positive=1.0).collect()[0]["auc"]

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        aucs = list(pool.map(run, [(i, f) for i in range(len(candidates)) for f in range(K_FOLDS)]))
    means = [np.mean([a for j, a in aucs if j == i]) for i in range(len(candidates))]
    best = candidates[int(np.argmax(means))]
    final = svm(best["C"]).fit(embedded[best["gamma"]])
    data.unpersist()
    test = prep_model.transform(read_table(spark, data_dir, "campaign_test"))
    test = test.withColumn("features", array_to_vector(maps[best["gamma"]](F.col("prepared"))))
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return final.transform(test).select("row_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("score"))


# ------------------------------------------------------------------ categorical naive Bayes

def categorical_nb_campaign(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Smoothed per-level likelihoods of the 13 categorical columns, unsmoothed priors."""
    train = labelled_rows(spark, data_dir)
    t = long_form(train.select("row_id", "label", *CAMPAIGN_CATEGORICAL), "row_id", CAMPAIGN_CATEGORICAL,
                  "string", value_name="level")
    t = t.join(train.select("row_id", "label"), "row_id").withColumn("level", F.coalesce("level", F.lit("nan")))
    counts = t.groupBy("column", "level").agg(F.count_if(F.col("label") == 1).alias("n1"),
                                              F.count_if(F.col("label") == 0).alias("n0"))
    n_levels = counts.groupBy("column").agg(F.count(F.lit(1)).alias("L"))
    k = train.agg(F.count_if(F.col("label") == 1).alias("N1"), F.count_if(F.col("label") == 0).alias("N0")).collect()[0]
    n1, n0 = float(k["N1"]), float(k["N0"])
    test = read_table(spark, data_dir, "campaign_test")
    tl = long_form(test, "row_id", CAMPAIGN_CATEGORICAL, "string", value_name="level") \
        .withColumn("level", F.coalesce("level", F.lit("nan")))
    # The level-count table per column has one row per column, so it is broadcast.
    scored = tl.join(counts, ["column", "level"], "left").join(F.broadcast(n_levels), "column")
    a = F.lit(alpha)
    l1 = F.log((F.coalesce("n1", F.lit(0)) + a) / (F.lit(n1) + a * F.col("L")))
    l0 = F.log((F.coalesce("n0", F.lit(0)) + a) / (F.lit(n0) + a * F.col("L")))
    per_row = scored.groupBy("row_id").agg(
        (F.sum(l1) + F.lit(math.log(n1 / (n1 + n0)))).alias("s1"),
        (F.sum(l0) + F.lit(math.log(n0 / (n1 + n0)))).alias("s0"))
    return per_row.select("row_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("s0") - F.col("s1")))).alias(
        "probability_yes"))


def _cat_long(table, extra=""):
    return " union all ".join(
        f"select row_id{extra}, '{c}' as col, coalesce(\"{c}\", 'nan') as level from {table}"
        for c in CAMPAIGN_CATEGORICAL)


CATEGORICAL_NB_CAMPAIGN_SQL = f"""
with tr as (select *, case when y = 'yes' then 1 else 0 end as label from campaign_train where y in ('yes', 'no')),
tl as ({_cat_long('tr', ', label')}),
c as (select col, level, count(*) filter (where label = 1) as n1, count(*) filter (where label = 0) as n0 from tl group by 1, 2),
l as (select col, count(*) as L from c group by 1),
k as (select count(*) filter (where label = 1) as N1, count(*) filter (where label = 0) as N0 from tr),
t as ({_cat_long('campaign_test')}),
s as (select t.row_id, sum(ln((coalesce(c.n1, 0) + 1.0) / (k.N1 + l.L))) as l1, sum(ln((coalesce(c.n0, 0) + 1.0) / (k.N0 + l.L))) as l0
      from t left join c using (col, level) join l using (col), k group by t.row_id)
select row_id, 1.0 / (1.0 + exp((l0 + ln((select N0 from k) / (select N0 + N1 from k))) - (l1 + ln((select N1 from k) / (select N0 + N1 from k))))) as probability_yes from s
"""


def holdout_auc(spark: SparkSession, data_dir: str, fit_and_score) -> float:
    """ROC AUC on a stratified 20% holdout of labelled rows, for quality checks of a learner."""
    rows = stratified_holdout(labelled_rows(spark, data_dir), "label", "row_id", 0.2, SEED)
    scored = fit_and_score(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"))
    return roc_auc(scored.withColumn("_g", F.lit(0)), ["_g"], "label", "score", positive=1.0).collect()[0]["auc"]


__all__ = [n for n in dir() if not n.startswith("_")]


def _scaled_numeric_vectors(spark: SparkSession, data_dir: str):
    """Training rows with labels and test rows, as arrays of the 11 prepared numeric features."""
    from kestrel.operators.prep import OrdinalPreparation as Prep
    train_all = read_table(spark, data_dir, "campaign_train")
    prep = Prep(numericCols=CAMPAIGN_NUMERIC, categoricalCols=[], outputCol="vec").fit(train_all)
    train = prep.transform(labelled_rows(spark, data_dir)).select("row_id", F.col("label").cast("int"), "vec")
    test = prep.transform(read_table(spark, data_dir, "campaign_test")).select("row_id", "vec")
    return train, test


def knn_campaign_scores(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Exact k-nearest-neighbour response share (Euclidean, ties by training row_id) for every test row."""
    return knn_scores(*_scaled_numeric_vectors(spark, data_dir), k).select("row_id", "n_positive", "score")


def approx_knn_campaign_scores(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Approximate neighbours: the k nearest in the cells around each test row."""
    return knn_scores(*_scaled_numeric_vectors(spark, data_dir), k, exact=False).select("row_id", "score")


KNN_COUNTS = list(range(3, 40, 2))


def knn_response_tuning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-fold AUC of nearest-neighbour scores for every neighbour count, weighting and distance.

    One search per distance serves all counts and weightings of all folds.  The trials are
    written as JSON; the best setting is refitted on all labelled rows and scores the test rows.
    """
    base = out_dir or run_dir(spark, "knn_response_tuning")
    rows = labelled_rows(spark, data_dir)
    prepared = prepared_folds(stratified_folds(rows, "label", "row_id", K_FOLDS, SEED), ordinal_stages()[0]).select(
        F.col("fold").alias("space"), "row_id", "label", "held_out", F.col("prepared").alias("vec"))
    train, held_out = prepared.where("not held_out"), prepared.where("held_out")
    scored = reduce(DataFrame.unionByName, [
        weighted_scores(nearest_neighbours(train, held_out, max(KNN_COUNTS), p), KNN_COUNTS).withColumn("p", F.lit(p))
        for p in (1, 2)]).join(held_out.select("row_id", "label"), "row_id")
    setting = ["n_neighbors", "weights", "p"]
    aucs = roc_auc(scored, [*setting, "space"], "label", "score", positive=1.0)
    trials = aucs.groupBy(*setting).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("space", "auc"))), lambda x: x["auc"]).alias("scores"))
    mean = F.aggregate("scores", F.lit(0.0), lambda s, x: s + x) / F.size("scores")
    trials = trials.withColumn("mean_score", mean).withColumn("std_score", F.sqrt(F.aggregate(
        "scores", F.lit(0.0), lambda s, x: s + (x - F.col("mean_score")) * (x - F.col("mean_score"))) / F.size("scores")))
    # One row per setting, so the ranking needs no parallel window.
    trials = checkpoint(trials.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_score"), *setting)).cast("int")))
    write_json(trials, base + "/trials")
    best = trials.where("rank = 1").first()
    if best:
        stage = ordinal_stages()[0].fit(rows)
        near = nearest_neighbours(
            stage.transform(rows).select("row_id", "label", F.col("prepared").alias("vec")),
            stage.transform(read_table(spark, data_dir, "campaign_test")).select("row_id", F.col("prepared").alias("vec")),
            best["n_neighbors"], best["p"])
        scores = weighted_scores(near, [best["n_neighbors"]]).where(F.col("weights") == best["weights"])
        write_scores(scores.select("row_id", F.col("score").alias("probability_yes")), base + "/scores", "probability")
    return trials.select(*setting, "scores", "mean_score", "std_score", "rank")


# ------------------------------------------------------------------ two-stage search

def boosting_space(rng: random.Random) -> dict:
    """One draw of the random stage: trees 100..500, depth 3..8, rate uniform on [0.01, 0.3]."""
    return {"n_estimators": rng.randint(100, 500), "max_depth": rng.randint(3, 8),
            "learning_rate": round(rng.uniform(0.01, 0.3), 6)}


def boosting_neighbours(best: dict) -> list[dict]:
    """The refine grid around a winner, inside the random stage's bounds."""
    trees = [t for t in (best["n_estimators"], best["n_estimators"] + 100) if 100 <= t <= 500]
    depths = [d for d in (best["max_depth"] - 1, best["max_depth"], best["max_depth"] + 1) if 3 <= d <= 8]
    rates = [round(r, 6) for r in (best["learning_rate"] - 0.03, best["learning_rate"], best["learning_rate"] + 0.03)
             if 0.01 <= r <= 0.3]
    return [{"n_estimators": t, "max_depth": d, "learning_rate": r} for t in trees for d in depths for r in rates]


def refine_search(folded: DataFrame, build, sample, neighbours, n_random: int = 20, seed: int = SEED) -> list[dict]:
    """Random search, then a grid around the random winner, all on the same cached folds.

    A refine candidate equal to an already scored one reuses its scores,
    since folds and seeds are fixed.
    """
    rng = random.Random(seed)
    first = [sample(rng) for _ in range(n_random)]
    random_trials = cross_validate(folded, first, build)
    for t in random_trials:
        t["stage"] = "random"
    best = first[_best(random_trials)["candidate"]]
    seen = {json.dumps(c, sort_keys=True): t for c, t in zip(first, random_trials)}
    grid = neighbours(best)
    fresh = [c for c in grid if json.dumps(c, sort_keys=True) not in seen]
    fresh_trials = cross_validate(folded, fresh, build) if fresh else []
    scored = dict(zip((json.dumps(c, sort_keys=True) for c in fresh), fresh_trials))
    out = list(random_trials)
    for c in grid:
        key = json.dumps(c, sort_keys=True)
        t = dict(scored.get(key) or seen[key])
        t.update({"candidate": len(out), "stage": "refine", "params": {k: str(v) for k, v in c.items()}})
        out.append(t)
    return out


def refine_search_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random then refined search of boosted trees on the campaign table by 5-fold ROC AUC."""
    rows = labelled_rows(spark, data_dir)
    folded = stratified_folds(rows, "label", "row_id", K_FOLDS, SEED).persist()
    trials = refine_search(folded, lambda p: Pipeline(stages=ordinal_stages() + [gbt(p)]),
                           boosting_space, boosting_neighbours)
    folded.unpersist()
    return spark.createDataFrame([(t["candidate"], t["stage"], t["params"], t["mean_score"], t["std_score"])
                                  for t in trials],
                                 "candidate int, stage string, params map<string,string>, mean_auc double, std_auc double")
