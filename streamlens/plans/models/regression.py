"""Least-squares regression models with two features, fitted from Spark aggregates."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.aggregates import bounded_mean
from streamlens.sources.results import read_results
from streamlens.sources.series import select_queue_sizes, read_samples
from streamlens.sources.tables import read_table
from streamlens.storage import materialize

HORIZON_S = 10

# Features are collinear if one leaves less than this fraction of the other's variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def predict_latencies(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Regress log latency on load per worker and log window length, per engine and use case.

    Returns each run's observed and expected geometric mean latency. All results in a run have the
    same features, so each run is a single observation weighted by its result count.
    """
    group_cols = ["engine", "usecase"]
    observed = (
        results.filter(F.col("latency_ms") > 0)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("result_count"),
            F.avg(F.ln("latency_ms")).alias("latency"),
        )
    )
    features = runs.filter(
        (F.col("workers") > 0) & (F.col("offered_rate") > 0) & (F.col("window_ms") > 0)
    ).select(
        "run_id",
        *group_cols,
        (F.col("offered_rate") / F.col("workers")).alias("load"),
        F.ln("window_ms").alias("window"),
    )
    training_data = materialize(observed.join(features, "run_id"))

    def group_mean(name: str) -> Column:
        return bounded_mean(name, "result_count").alias(f"mean_{name}")

    def deviation(name: str) -> Column:
        return F.col(name) - F.col(f"mean_{name}")

    def co_moment(a: str, b: str) -> Column:
        return F.sum(deviation(a) * deviation(b) * F.col("result_count"))

    def slope_on_load(name: str) -> Column:
        return F.zeroifnull(
            F.try_divide(co_moment("load", name), co_moment("load", "load"))
        )

    def residual_moment(name: str) -> Column:
        return co_moment("window", name) - slope_on_load("window") * co_moment(
            "load", name
        )

    is_independent = residual_moment("window") > _COLLINEARITY_TOLERANCE * co_moment(
        "window", "window"
    )
    window_coef = F.when(
        is_independent, residual_moment("latency") / residual_moment("window")
    ).otherwise(0)
    load_coef = slope_on_load("latency") - slope_on_load("window") * window_coef

    means = training_data.groupBy(*group_cols).agg(
        group_mean("load"), group_mean("window"), group_mean("latency")
    )
    with_means = training_data.join(means, group_cols)
    coefficients = with_means.groupBy(*group_cols).agg(
        load_coef.alias("per_load"), window_coef.alias("per_window")
    )
    fitted = (
        F.col("mean_latency")
        + F.col("per_load") * deviation("load")
        + F.col("per_window") * deviation("window")
    )
    return with_means.join(coefficients, group_cols).select(
        "run_id",
        *group_cols,
        "result_count",
        F.exp("latency").alias("observed_ms"),
        F.exp(fitted).alias("expected_ms"),
    )


@job
def latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model latency on load and window length, and report observed and expected latency per run."""
    return predict_latencies(
        read_results(spark, data_dir), read_table(spark, data_dir, "bench_runs")
    )


def forecast_queues(samples: DataFrame, horizon_s: int = HORIZON_S) -> DataFrame:
    """Forecast each queue's size ``horizon_s`` ahead from its size now and ``horizon_s`` ago.

    All queues share one model. Forecasts are clamped at zero, and null if the fit is not unique.
    """
    shifts = {"earlier": horizon_s, "queued": 0, "actual": -horizon_s}
    shift = F.col("shift")
    queue_size = F.col("queued")
    observations = materialize(
        select_queue_sizes(samples)
        .withColumn("shift", F.explode(F.lit(list(shifts.values()))))
        .groupBy("run_id", "host", (F.col("epoch_sec") + shift).alias("epoch_sec"))
        .agg(
            *(
                F.max(F.when(shift == lag, queue_size)).alias(name)
                for name, lag in shifts.items()
            )
        )
        .dropna(subset=["earlier", "queued"])
    )
    forecast = F.lit(None).cast("double")
    if coefficients := _fit_exact_regression(
        observations.dropna(subset="actual"), "queued", "earlier", "actual"
    ):
        intercept, current_coef, lag_coef = map(float, coefficients)
        prediction = (
            intercept + current_coef * F.col("queued") + lag_coef * F.col("earlier")
        )
        forecast = F.greatest(prediction, F.lit(0.0))
    return observations.withColumn("forecast", forecast).drop("earlier")


@job
def queue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoregressive model on all runs and forecast each sender queue ten seconds ahead."""
    return forecast_queues(read_samples(spark, data_dir))


def _fit_exact_regression(
    df: DataFrame, a: str, b: str, y: str
) -> tuple[Fraction, ...] | None:
    """Return the intercept and slopes of ``y`` on ``a`` and ``b``, or None if they are not unique.

    All three columns must hold integers. Exact sums distinguish collinear features from nearly
    collinear ones, which doubles cannot.
    """
    pairs = list(combinations_with_replacement(["one", a, b, y], 2))
    products = (
        F.col(u).cast("decimal(18,0)") * F.col(v).cast("decimal(18,0)")
        for u, v in pairs
    )
    totals = df.withColumn("one", F.lit(1)).agg(*map(F.sum, products)).first()
    sums = {pair: int(total or 0) for pair, total in zip(pairs, totals)}

    def co_moment(u: str, v: str) -> int:
        return sums["one", "one"] * sums[u, v] - sums["one", u] * sums["one", v]

    determinant = co_moment(a, a) * co_moment(b, b) - co_moment(a, b) ** 2
    if determinant == 0:
        return None
    a_coef = Fraction(
        co_moment(a, y) * co_moment(b, b) - co_moment(b, y) * co_moment(a, b),
        determinant,
    )
    b_coef = Fraction(
        co_moment(b, y) * co_moment(a, a) - co_moment(a, y) * co_moment(a, b),
        determinant,
    )
    scaled_intercept = (
        sums["one", y] - a_coef * sums["one", a] - b_coef * sums["one", b]
    )
    return scaled_intercept / sums["one", "one"], a_coef, b_coef
