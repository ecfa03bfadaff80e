"""The boosted-model training job and the jobs that use its saved model.

``training_run`` writes everything of a run under one folder of the model
registry (``<output>/models/boosted/<input key>/<run id>``): the feature
table, the split, the fitted model, the early-stopping curve, the metrics
record (JSON), the importances (CSV), and appends one row to the run log.
Jobs that score or explain with "the trained model" use the latest run of
the same input folder, training one first if there is none.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.config import run_dir, shared_dir
from fraudscope.functions.draws import hash_key
from fraudscope.operators.models import score_probability
from fraudscope.operators.sampling import class_weight, stratified_split
from fraudscope.operators.scores import collapsed_by_score, evaluation_record, ranking_metrics_of
from fraudscope.operators.training import (
    choose_rounds,
    fit_with_validation_loss,
    importance,
    shap_long,
    spread_over_cores,
    validation_curve,
)
from fraudscope.operators.trees import cut_to_rounds, load_ensemble
from fraudscope.plans.features import build_account_features, build_point_in_time_features
from fraudscope.plans.layered import data_key
from fraudscope.schemas import DEFAULT_SEED, FLAG_THRESHOLD, MODEL_FEATURES
from fraudscope.sources.sinks import read_csv, replace_parquet, write_csv, write_json_record
from fraudscope.sources.tables import is_written, read_if_written

EXPERIMENT = "fraud-risk-training"
EXPLAIN_ROWS = 500

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("true_negatives", T.LongType()),
        T.StructField("false_positives", T.LongType()),
        T.StructField("false_negatives", T.LongType()),
        T.StructField("true_positives", T.LongType()),
        T.StructField("model_path", T.StringType()),
    ]
)
IMPORTANCE_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean_shap", T.DoubleType()),
    ]
)


def registry_dir(spark: SparkSession, data_dir: str) -> str:
    return shared_dir(spark, f"models/boosted/{data_key(data_dir)}")


def run_log_path(spark: SparkSession) -> str:
    return shared_dir(spark, "run_log")


def explanation_sample(test_rows: DataFrame, seed: int = DEFAULT_SEED, size: int = EXPLAIN_ROWS) -> DataFrame:
    """The first ``size`` test rows of a seeded random order (all of them if fewer)."""
    key = hash_key(seed, "explain", *[F.col(c) for c in test_rows.columns])
    return test_rows.orderBy(key, *test_rows.columns).limit(size)


def fit_stopped(
    spark: SparkSession,
    root: str,
    train: DataFrame,
    valid: DataFrame,
    weight: float,
    max_rounds: int = 500,
    patience: int = 30,
    seed: int = DEFAULT_SEED,
    stopping: str = "average_precision",
) -> tuple[PipelineModel, list[tuple[int, float]]]:
    """Boosted trees cut at their best round on the validation rows, and the score after each round.

    ``stopping`` is "average_precision" (best validation average precision
    before a ``patience``-round stall) or "validation_loss" (MLlib's faster
    single-fit rule).
    """

    def as_ensemble(model: PipelineModel):
        path = f"{root}/candidates/{uuid.uuid4().hex}"
        model.write().save(path)
        return load_ensemble(spark, path)

    if stopping == "validation_loss":
        model = fit_with_validation_loss(train, valid, weight, max_rounds, seed=seed)
        return model, [(r["round"], r["validation_ap"]) for r in validation_curve(valid, as_ensemble(model)).collect()]
    best, curve, model, fitted = choose_rounds(
        train, valid, weight, as_ensemble, max_rounds=max_rounds, patience=patience, seed=seed
    )
    return (model if best == fitted else cut_to_rounds(spark, model, best, f"{root}/candidates/best")), curve


def training_run(
    spark: SparkSession,
    data_dir: str,
    max_rounds: int = 500,
    patience: int = 30,
    threshold: float = FLAG_THRESHOLD,
    seed: int = DEFAULT_SEED,
    stopping: str = "average_precision",
) -> DataFrame:
    """Features, split, weighted boosted trees with early stopping, test metrics, attributions."""
    started = datetime.datetime.now(datetime.timezone.utc)
    run_id = uuid.uuid4().hex
    root = f"{registry_dir(spark, data_dir)}/{run_id}"

    features = replace_parquet(build_account_features(spark, data_dir), f"{root}/account_features")
    split = replace_parquet(stratified_split(features, seed=seed), f"{root}/split")
    weight = class_weight(split).first()["positive_weight"] or 1.0
    train = spread_over_cores(split.where(F.col("split") == "train")).cache()
    valid = spread_over_cores(split.where(F.col("split") == "validation")).cache()

    model, curve = fit_stopped(spark, root, train, valid, weight, max_rounds, patience, seed, stopping)
    best = len(model.stages[-1].trees)
    fitted = score_probability(model, features, MODEL_FEATURES).withColumnRenamed("risk_score", "score_before")
    replace_parquet(fitted, f"{root}/fitted_scores")
    model_path = f"{root}/model"
    model.write().overwrite().save(model_path)
    curve_df = spark.createDataFrame(curve, "round int, validation_ap double").withColumn(
        "best_round", F.lit(best)
    )
    replace_parquet(curve_df, f"{root}/early_stopping")

    test = split.where(F.col("split") == "test")
    scored = score_probability(model, test, MODEL_FEATURES).withColumn("model_version", F.lit("all"))
    metrics = write_json_record(evaluation_record(scored, threshold), f"{root}/metrics")

    ensemble = load_ensemble(spark, model_path)
    explained = shap_long(explanation_sample(test), ensemble)
    write_csv(importance(explained), f"{root}/importance", single_file=True)

    record = metrics.select(
        F.lit(run_id).alias("run_id"),
        F.lit(EXPERIMENT).alias("experiment"),
        F.lit(started).cast("timestamp").alias("started_at"),
        F.create_map(
            F.lit("model"), F.lit("boosted_trees"),
            F.lit("n_estimators"), F.lit(str(max_rounds)),
            F.lit("max_depth"), F.lit("6"),
            F.lit("threshold"), F.lit(str(threshold)),
        ).alias("params"),
        "roc_auc", "pr_auc", "threshold", "true_negatives", "false_positives", "false_negatives", "true_positives",
        F.lit(model_path).alias("model_path"),
    )
    record.write.mode("append").parquet(run_log_path(spark))
    train.unpersist()
    valid.unpersist()
    return metrics


def forecast_training_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    validation: datetime.date = datetime.date(2024, 9, 1),
    max_rounds: int = 500,
    patience: int = 30,
    threshold: float = FLAG_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Trains on what was known at earlier months' cut-offs and measures each later month's forecast.

    Rows before the ``validation`` cut-off train, rows at it decide when to stop,
    and rows after it are only scored.  The model, the features and the metrics
    (JSON) are saved under ``root``.
    """
    root = root or run_dir(spark, "forecast_training")
    rows = replace_parquet(build_point_in_time_features(spark, data_dir), f"{root}/features")
    at, day = F.col("cutoff"), F.lit(validation)
    train, valid = (spread_over_cores(part).cache() for part in (rows.where(at < day), rows.where(at == day)))
    weight = class_weight(rows.where(at <= day).withColumn("split", F.lit("train"))).first()["positive_weight"] or 1.0
    model, _ = fit_stopped(spark, root, train, valid, weight, max_rounds, patience, seed)
    model.write().save(f"{root}/model")
    train.unpersist()
    valid.unpersist()

    scored = score_probability(model, rows.where(at > day), MODEL_FEATURES).select("cutoff", "label", "risk_score")
    scored = replace_parquet(scored, f"{root}/test_scores")
    ranking = ranking_metrics_of(collapsed_by_score(scored, group="cutoff", with_overall=False), group="cutoff")
    flagged, fraud = F.col("risk_score") >= threshold, F.col("label") == 1
    confusion = scored.groupBy("cutoff").agg(
        F.count_if(~fraud & ~flagged).alias("true_negatives"), F.count_if(~fraud & flagged).alias("false_positives"),
        F.count_if(fraud & ~flagged).alias("false_negatives"), F.count_if(fraud & flagged).alias("true_positives"),
    )
    metrics = ranking.join(confusion, "cutoff").select(
        "cutoff", "rows", "positives", "roc_auc", F.col("average_precision").alias("pr_auc"),
        F.lit(threshold).alias("threshold"), "true_negatives", "false_positives", "false_negatives", "true_positives",
    )
    return write_json_record(metrics, f"{root}/metrics")


def forecast_training_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts next month's fraud per account; returns the metrics of each test month."""
    return forecast_training_run(spark, data_dir)


def read_run_log(spark: SparkSession) -> DataFrame | None:
    return read_if_written(spark, run_log_path(spark), RUN_LOG_SCHEMA)


def latest_run_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the newest completed run for this input, training one if there is none."""
    prefix = registry_dir(spark, data_dir) + "/"
    log = read_run_log(spark)
    if log is not None:
        newest = (
            log.where(F.col("model_path").startswith(prefix))
            .orderBy(F.col("started_at").desc())
            .select("model_path")
            .first()
        )
        if newest is not None and is_written(spark, f"{newest['model_path']}/metadata"):
            return newest["model_path"].rsplit("/", 1)[0]
    training_run(spark, data_dir)
    return latest_run_dir(spark, data_dir)


def training_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole training job; returns the held-out metrics record."""
    return training_run(spark, data_dir)


def train_boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trees of the trained boosted model: round, weight, nodes, leaves and depth."""
    root = latest_run_dir(spark, data_dir)
    nodes = spark.read.parquet(f"{root}/model/stages/*GBTClassifier*/data")
    weights = PipelineModel.load(f"{root}/model").stages[-1].treeWeights
    per_tree = nodes.groupBy("treeID").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("nodeData.leftChild") < 0).alias("leaves"),
        F.max("nodeData.gain").alias("best_gain"),
    )
    w = spark.createDataFrame(list(enumerate(weights)), "treeID int, tree_weight double")
    return per_tree.join(w, "treeID").select(
        (F.col("treeID") + 1).alias("round"), "tree_weight", "nodes", "leaves", "best_gain"
    )


def early_stopping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation average precision per boosting round and the chosen round."""
    return spark.read.parquet(f"{latest_run_dir(spark, data_dir)}/early_stopping")


def predict_probability(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Fraud probability of every feature row from the saved model at ``model_path``."""
    model = PipelineModel.load(model_path)
    return score_probability(model, rows, MODEL_FEATURES).select("account_id", "risk_score")


def predict_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every account feature row from the trained model."""
    root = latest_run_dir(spark, data_dir)
    return predict_probability(spark, f"{root}/model", build_account_features(spark, data_dir))


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the fitted model, kept before it was saved, beside those of a copy of the saved model."""
    root = latest_run_dir(spark, data_dir)
    copy_path = run_dir(spark, "model_copy")
    PipelineModel.load(f"{root}/model").write().save(copy_path)
    loaded = PipelineModel.load(copy_path)
    before = spark.read.parquet(f"{root}/fitted_scores")
    both = score_probability(loaded, before, MODEL_FEATURES)
    return both.select("account_id", "score_before", F.col("risk_score").alias("score_after"))


def run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log's records of training runs on this input folder (one appended record per run)."""
    latest_run_dir(spark, data_dir)
    prefix = registry_dir(spark, data_dir) + "/"
    return read_run_log(spark).where(F.col("model_path").startswith(prefix))


def shap_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree Shapley contributions of every test row and feature, in log-odds."""
    root = latest_run_dir(spark, data_dir)
    test = spark.read.parquet(f"{root}/split").where(F.col("split") == "test")
    return shap_long(test, load_ensemble(spark, f"{root}/model"))


def shap_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution per feature over the explanation sample, ranked."""
    return read_csv(spark, f"{latest_run_dir(spark, data_dir)}/importance", IMPORTANCE_SCHEMA)


def top_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important model features."""
    return shap_importance_job(spark, data_dir).where(F.col("rank") <= 10).orderBy("rank")
