"""Building blocks for aggregates that support partial aggregation and merging."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike, as_column


def _scale_first(first: ColumnLike) -> Column:
    return as_column(first).cast("decimal(19,0)") * F.lit(str(10**19)).cast(
        "decimal(20,0)"
    )


def encode_ordered_pair(first: ColumnLike, second: ColumnLike) -> Column:
    """Encode two longs as one decimal that sorts by ``first``, then by ``second``.

    Use with ``max`` to find a group's latest event with a tiebreaker. Unlike a struct, the decimal
    is fixed-width, so Spark uses hash aggregation, about three times as fast as sort aggregation.
    The values of ``second`` must differ by less than 10^19.
    """
    return _scale_first(first) + as_column(second)


def decode_pair_second(pair: ColumnLike, first: ColumnLike) -> Column:
    """Extract ``second`` from an :func:`encode_ordered_pair` value, given ``first``."""
    return (as_column(pair) - _scale_first(first)).cast("long")


def weighted_mean(value: ColumnLike, weight: ColumnLike) -> Column:
    """Return the mean of ``value`` weighted by ``weight``; null if total weight is 0 or null."""
    weight = as_column(weight).cast("double")
    return F.try_divide(F.sum(as_column(value) * weight), F.sum(weight))


def bounded_mean(value: str, weight: ColumnLike) -> Column:
    """Clamp :func:`weighted_mean` to [min, max], so rounding error cannot alter a constant."""
    return F.least(F.greatest(weighted_mean(value, weight), F.min(value)), F.max(value))


def sum_if(condition: Column, value: ColumnLike) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))
