"""Running sums, minima and maxima over groups of any size.

A plain window function sorts an entire group in one task. This module splits each group into
blocks by range of the ordering column. Each block gets boundary rows holding the aggregates of all
preceding and all following blocks, so the window can be partitioned by block. Only one summary row
per block is shuffled to the group-level window.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike, as_column

# A block spans 2^14 values: about 16 seconds at millisecond resolution, or 4.5 hours at second
# resolution.
BLOCK_BITS = 14

Aggregate = Callable[[Column | str], Column]

_EARLIER, _OWN, _LATER = -1, 0, 1


class WindowAggregate(NamedTuple):
    """An ``aggregate`` (``F.sum``, ``F.min`` or ``F.max``) of ``value`` over a window frame."""

    aggregate: Aggregate
    value: ColumnLike
    frame_end: int
    backwards: bool = False


def cumulative_agg(aggregate: Aggregate, value: ColumnLike) -> WindowAggregate:
    """Aggregate over the current row and all preceding rows."""
    return WindowAggregate(aggregate, value, Window.currentRow)


def before(aggregate: Aggregate, value: ColumnLike) -> WindowAggregate:
    """Aggregate over all preceding rows; null for the first row."""
    return WindowAggregate(aggregate, value, -1)


def after(aggregate: Aggregate, value: ColumnLike) -> WindowAggregate:
    """Aggregate over all following rows; null for the last row."""
    return WindowAggregate(aggregate, value, -1, backwards=True)


def group_agg(aggregate: Aggregate, value: ColumnLike) -> WindowAggregate:
    """Aggregate over the entire group."""
    return WindowAggregate(aggregate, value, Window.unboundedFollowing)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    ties: Sequence[str] = (),
    **aggs: WindowAggregate
) -> DataFrame:
    """Add ``aggs`` as columns, grouped by ``group_cols`` and ordered by the integer ``order_col``.

    Pre-aggregate ``df`` by ``order_col`` within each group to bound the block size. ``df`` is
    scanned twice, so materialize it if it is expensive and Spark cannot reuse its shuffle.
    """
    blocks_df = df.withColumns(
        {
            "_block": F.shiftright(order_col, BLOCK_BITS),
            "_place": F.lit(_OWN),
            **{name: as_column(agg.value) for name, agg in aggs.items()},
        }
    )
    sort_cols = ["_place", order_col, *ties]
    window_exprs = {
        name: agg.aggregate(name).over(
            _build_window_spec(
                [*group_cols, "_block"], sort_cols, agg.frame_end, agg.backwards
            )
        )
        for name, agg in aggs.items()
    }
    return (
        blocks_df.unionByName(
            _borders(blocks_df, group_cols, aggs), allowMissingColumns=True
        )
        .withColumns(window_exprs)
        .filter(F.col("_place") == _OWN)
        .drop("_block", "_place")
    )


def _borders(
    blocks_df: DataFrame, group_cols: Sequence[str], aggs: dict[str, WindowAggregate]
) -> DataFrame:
    def build_boundary_row(side: int) -> Column:
        window = _build_window_spec(
            group_cols, ["_block"], -1, backwards=side == _LATER
        )
        values = (
            agg.aggregate(name).over(window).alias(name) for name, agg in aggs.items()
        )
        return F.struct(F.lit(side).alias("_place"), *values)

    needs_following = any(agg.backwards or agg.frame_end > 0 for agg in aggs.values())
    sides = [_EARLIER, _LATER] if needs_following else [_EARLIER]
    return (
        blocks_df.groupBy(*group_cols, "_block")
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggs.items()))
        .withColumn("_borders", F.array(*map(build_boundary_row, sides)))
        .select(*group_cols, "_block", F.inline("_borders"))
        .dropna(how="all", subset=list(aggs))
    )


def _build_window_spec(
    partition_cols: Sequence[str],
    sort_cols: Sequence[str],
    frame_end: int,
    backwards: bool,
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, sort_cols))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
