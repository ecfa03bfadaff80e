"""Model fitting and scoring on MLlib: the layered logistic scorer and the boosted trees.

Feature columns are zero-filled copies used only as model input; the scored
output keeps its NULLs.  Probabilities are read from MLlib's probability
vector, never from its ``prediction`` column, so the flag rule (score at or
above a threshold) is ours.
"""

from __future__ import annotations

import contextlib
import threading

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.schemas import DEFAULT_SEED, GOLD_MODEL_FEATURES, MODEL_FEATURES

FEATURES_VECTOR = "_features"
PROBABILITY = "_probability"


def zero_filled(features) -> dict:
    """Temporary model-input columns: each feature as double, NULL and NaN read as 0."""
    out = {}
    for name in features:
        value = F.col(name).cast("double")
        out[f"_in_{name}"] = F.when(value.isNull() | F.isnan(value), F.lit(0.0)).otherwise(value)
    return out


def with_model_inputs(df: DataFrame, features) -> DataFrame:
    return df.withColumns(zero_filled(features))


def assembler(features) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"_in_{n}" for n in features], outputCol=FEATURES_VECTOR)


def require_two_classes(df: DataFrame, label: str = "label") -> None:
    """Raises when the labelled rows hold only one class; a model cannot be fitted."""
    classes = df.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).first()
    if not classes["neg"] or not classes["pos"]:
        raise ValueError(
            f"training rows hold a single class ({classes['neg']} negative, {classes['pos']} positive)"
        )


def gold_training_rows(gold: DataFrame) -> DataFrame:
    """Gold rows with a known label: label 1 when fraud_label_sum > 0."""
    return gold.where(F.col("fraud_label_sum").isNotNull()).withColumn(
        "label", (F.col("fraud_label_sum") > 0).cast("double")
    )


def train_logistic(rows: DataFrame, features=GOLD_MODEL_FEATURES, label: str = "label") -> PipelineModel:
    """Unpenalised maximum-likelihood logistic regression with intercept."""
    require_two_classes(rows, label)
    lr = LogisticRegression(
        featuresCol=FEATURES_VECTOR,
        labelCol=label,
        probabilityCol=PROBABILITY,
        rawPredictionCol="_raw",
        predictionCol="_prediction",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        maxIter=200,
        tol=1e-10,
    )
    train = with_model_inputs(rows, features).withColumn(label, F.col(label).cast("double"))
    return Pipeline(stages=[assembler(features), lr]).fit(train)


def logistic_coefficients(spark, model: PipelineModel, features=GOLD_MODEL_FEATURES) -> DataFrame:
    """One row per feature plus '(intercept)' with the fitted coefficient."""
    lr = model.stages[-1]
    rows = [(name, float(c)) for name, c in zip(features, lr.coefficients.toArray())]
    rows.append(("(intercept)", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def score_probability(model: PipelineModel, df: DataFrame, features, out: str = "risk_score") -> DataFrame:
    """Appends the model's probability of class 1 as ``out``; input columns unchanged."""
    scored = model.transform(with_model_inputs(df, features))
    scored = scored.withColumn(out, vector_to_array(F.col(PROBABILITY)).getItem(1))
    return scored.select(*df.columns, out)


def boosted_classifier(
    max_rounds: int = 500,
    max_depth: int = 6,
    step_size: float = 0.05,
    subsampling_rate: float = 0.8,
    feature_subset: str = "0.8",
    seed: int = DEFAULT_SEED,
    weight_col: str | None = "weight",
    validation_col: str | None = None,
    validation_tol: float = 0.01,
) -> GBTClassifier:
    """MLlib gradient-boosted trees configured like the project's classifier.

    With ``validation_col`` MLlib's own stopping rule applies: boosting stops
    when the validation loss improves by less than ``validation_tol``.
    """
    params = dict(
        featuresCol=FEATURES_VECTOR,
        labelCol="label",
        predictionCol="_prediction",
        maxIter=max_rounds,
        maxDepth=max_depth,
        stepSize=step_size,
        subsamplingRate=subsampling_rate,
        featureSubsetStrategy=feature_subset,
        seed=seed,
        # Trees this shallow are walked again faster than each row's node is stored and read back.
        cacheNodeIds=False,
        checkpointInterval=10,
        maxBins=32,
    )
    if weight_col:
        params["weightCol"] = weight_col
    if validation_col:
        params["validationIndicatorCol"] = validation_col
        params["validationTol"] = validation_tol
    return GBTClassifier(**params).setProbabilityCol(PROBABILITY).setRawPredictionCol("_raw")


@contextlib.contextmanager
def released_regularly(spark: SparkSession, seconds: float = 20.0):
    """Has the driver's JVM collect its garbage every so often while the block runs.

    Spark drops the broadcasts, shuffles and checkpoints of finished jobs only when
    the driver collects what referred to them.  Boosting runs thousands of small jobs
    in one call, whose remains otherwise pile up until the heap has its full size.
    """
    collect = spark.sparkContext._jvm.System.gc
    ended = threading.Event()

    def run():
        while not ended.wait(seconds):
            collect()

    thread = threading.Thread(target=run, daemon=True)
    thread.start()
    try:
        yield
    finally:
        ended.set()
        thread.join()


def train_boosted(
    train: DataFrame,
    rounds: int,
    features=MODEL_FEATURES,
    positive_weight: float = 1.0,
    **params,
) -> PipelineModel:
    """Fits weighted boosted trees: positive rows weigh ``positive_weight``, others 1."""
    require_two_classes(train)
    rows = with_model_inputs(train, features).withColumns(
        {
            "label": F.col("label").cast("double"),
            "weight": F.when(F.col("label") == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)),
        }
    )
    gbt = boosted_classifier(max_rounds=rounds, **params)
    with released_regularly(train.sparkSession):
        return Pipeline(stages=[assembler(features), gbt]).fit(rows)
