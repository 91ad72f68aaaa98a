"""Exact and approximate per-group quantiles of integer values."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.aggregates import weighted_mean
from streamlens.functions.columns import ColumnLike, as_column
from streamlens.operators.running import (
    group_agg,
    cumulative_agg,
    with_running_aggregates,
)

STANDARD_PERCENTS = (5, 25, 50, 75, 95)
STANDARD_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
TAIL_QUANTILES = (*STANDARD_QUANTILES, 0.99, 0.999)

Percent = int | Decimal

_MAX_DECIMALS = 18


def as_percents(quantiles: Sequence[float]) -> list[Decimal]:
    """Convert quantiles to exact decimal percentages, deduplicated and in ascending order."""
    is_valid = (type(q) in (int, float) and 0 < q <= 1 for q in quantiles)
    if not quantiles or not all(is_valid):
        raise ValueError(
            f"quantiles must be numbers above 0 and up to 1, not {quantiles!r}"
        )
    return sorted({Decimal(str(q)) * 100 for q in quantiles})


def percent_name(percent: Percent) -> str:
    """Return a percentile's column name, such as ``p05`` for 5 or ``p99_9`` for 99.9."""
    integer_part, point, decimals = f"{Decimal(percent).normalize():f}".partition(".")
    return f"p{integer_part:0>2}{point and '_'}{decimals}"


def count_values(
    df: DataFrame, group_cols: Sequence[str], value: ColumnLike
) -> DataFrame:
    """Build the ``group_cols, value, weight`` histogram for :func:`compute_exact_summary`."""
    return df.groupBy(*group_cols, as_column(value).alias("value")).agg(
        F.count("*").alias("weight")
    )


def value_at_percent(percent: Percent, cumulative_col: str, total_col: str) -> Column:
    """Aggregate to the smallest ``value`` whose cumulative weight reaches ``percent`` of total."""
    numerator, denominator = round(
        Decimal(percent) / 100, _MAX_DECIMALS
    ).as_integer_ratio()
    cumulative, total = (
        F.col(name).cast("decimal(19,0)") for name in (cumulative_col, total_col)
    )
    return F.min(F.when(cumulative * denominator >= total * numerator, F.col("value")))


def compute_exact_summary(
    histogram: DataFrame,
    group_cols: Sequence[str],
    percents: Sequence[Percent],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``value_count``, ``min_ms``, ``mean_ms``, ``max_ms`` and percentiles per group.

    For ``n`` values, ``pK`` is the value at rank ``ceil(K * n / 100)`` (nearest-rank method).
    Unlike Spark's built-in exact percentile, this avoids collecting a whole group in one task.
    ``extra_aggs`` are additional aggregates to include.
    """
    cumulative_df = with_running_aggregates(
        histogram,
        group_cols,
        "value",
        seen=cumulative_agg(F.sum, "weight"),
        total=group_agg(F.sum, "weight"),
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("weight").alias("value_count"),
        F.min("value").alias("min_ms"),
        weighted_mean("value", "weight").alias("mean_ms"),
        F.max("value").alias("max_ms"),
        *(
            value_at_percent(p, "seen", "total").alias(percent_name(p))
            for p in percents
        ),
        *extra_aggs,
    )


def unpivot_quantiles(percents: Sequence[Percent]) -> Column:
    """Unpivot percentile columns such as ``p05`` into rows of ``quantile`` and ``latency_ms``."""

    def build_row(percent: Percent) -> Column:
        quantile = F.lit(float(Decimal(percent) / 100)).alias("quantile")
        return F.struct(quantile, F.col(percent_name(percent)).alias("latency_ms"))

    return F.inline(F.array(*map(build_row, percents)))


def estimate_quantiles(
    value: ColumnLike,
    rank_error: float,
    percents: Sequence[Percent] = STANDARD_PERCENTS,
) -> list[Column]:
    """Return approximate percentile aggregates from one mergeable sketch, for batch or streaming.

    Each estimate is a value from the group whose rank is off by at most ``rank_error`` times the
    group size.
    """
    quantiles = [float(percent / 100) for percent in percents]
    estimates = F.percentile_approx(as_column(value), quantiles, int(1 / rank_error))
    return [estimates[i].alias(percent_name(p)) for i, p in enumerate(percents)]
