"""Predict overload from the first seconds of a run, using operator-assigned labels for training.

Runs are assigned to folds by a hash of their id. Each fold is scored by a logistic regression
trained on the other folds, so a run's label never leaks into its score. New runs are scored the
same way.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.clock import second_of
from streamlens.operators.lookup import join_lookup
from streamlens.sinks.tables import create_local_df
from streamlens.sources.series import read_samples
from streamlens.sources.tables import read_table
from streamlens.storage import materialize, new_temp_path

FEATURE_WINDOW_S = 10
NUM_FOLDS = 5
REGULARIZATION = 0.02

# Engine and use case names are hashed into this many indicator features each.
NAME_BUCKETS = 16

# Finite substitute for the infinite log odds when a fold's training labels are all one class.
_CERTAIN_LOG_ODDS = 4.0

_MODEL_SCHEMA = "fold long, intercept double, weights array<double>"


def extract_early_features(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Assign each run a ``fold`` and build ``features`` from its settings and earliest samples."""

    def get_metric_value(metric: str) -> Column:
        return F.when(F.col("metric") == metric, F.col("amount"))

    elapsed = F.col("epoch_sec") - second_of("start_ts")
    queue_depth = get_metric_value("queued")
    queue_stats = (
        join_lookup(
            samples, runs.select("run_id", "start_ts"), "run_id", spread_by="epoch_sec"
        )
        .filter(elapsed < FEATURE_WINDOW_S)
        .groupBy("run_id", "host")
        .agg(
            F.max(queue_depth).alias("peak"),
            F.max_by(queue_depth, F.when(queue_depth.isNotNull(), elapsed)).alias(
                "last"
            ),
            F.regr_slope(queue_depth, elapsed).alias("growth"),
            (
                F.avg(get_metric_value("created")) - F.avg(get_metric_value("sent"))
            ).alias("shortfall"),
        )
        .groupBy("run_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("peak", "last", "growth", "shortfall")
            )
        )
    )
    numeric_features = [
        *(
            F.col(name)
            for name in ("peak", "last", "growth", "shortfall", "window_ms", "slide_ms")
        ),
        *(
            F.try_divide(F.col(name) * 100.0, "offered_rate")
            for name in ("last", "growth")
        ),
        F.try_divide("offered_rate", "workers"),
    ]
    features = F.array(
        *(F.zeroifnull(F.asinh(feature)) for feature in numeric_features),
        *(F.col(name).isNull().cast("double") for name in ("peak", "window_ms")),
        *_one_hot_encode("engine"),
        *_one_hot_encode("usecase"),
    )
    fold = F.pmod(F.xxhash64("run_id"), F.lit(NUM_FOLDS))
    return runs.join(queue_stats, "run_id", "left").select(
        "run_id", "overloaded", fold.alias("fold"), features.alias("features")
    )


def train(run_features: DataFrame, model_path: str) -> None:
    """Fit one model per fold and write them to ``model_path`` as Parquet, one row per model."""
    labeled_runs = run_features.filter(F.col("overloaded").isNotNull()).select(
        "fold",
        F.col("overloaded").cast("double").alias("label"),
        array_to_vector(F.col("features")).alias("features"),
    )
    # Safe to collect: at most two rows per fold.
    fold_labels = labeled_runs.select("fold", "label").distinct().collect()

    def fit_fold(fold: int) -> tuple:
        labels = {row.label for row in fold_labels if row.fold != fold}
        if len(labels) < 2:
            sign = sum(1 if label else -1 for label in labels)
            return fold, sign * _CERTAIN_LOG_ODDS, []
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARIZATION
        )
        model = estimator.fit(labeled_runs.filter(F.col("fold") != fold))
        return fold, model.intercept, model.coefficients.toArray()

    with ThreadPoolExecutor(NUM_FOLDS) as pool:
        models = list(pool.map(fit_fold, range(NUM_FOLDS)))
    create_local_df(run_features.sparkSession, models, _MODEL_SCHEMA).coalesce(
        1
    ).write.parquet(model_path)


def score(run_features: DataFrame, model_path: str) -> DataFrame:
    """Return each run's overload probability and prediction using the models at ``model_path``."""
    terms = F.zip_with(
        "weights", "features", lambda weight, value: F.zeroifnull(weight * value)
    )
    log_odds = F.aggregate(terms, "intercept", lambda acc, term: acc + term)
    # Round because the last digits depend on task completion order during training.
    probability = F.round(1 / (1 + F.exp(-log_odds)), 4)
    return (
        run_features.join(run_features.sparkSession.read.parquet(model_path), "fold")
        .select("run_id", "overloaded", probability.alias("score"))
        .withColumn("predicted", F.col("score") >= 0.5)
    )


@job
def overload_classifier(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on operator-labeled runs, save the models to ``model``, and score every run."""
    runs = read_table(spark, data_dir, "bench_runs")
    run_features = materialize(
        extract_early_features(runs, read_samples(spark, data_dir))
    )
    model_path = f"{folder or new_temp_path(spark, 'overload')}/model"
    train(run_features, model_path)
    return score(run_features, model_path)


def _one_hot_encode(col_name: str) -> list[Column]:
    bucket = F.pmod(F.xxhash64(col_name), F.lit(NAME_BUCKETS))
    return [(bucket == i).cast("double") for i in range(NAME_BUCKETS)]
