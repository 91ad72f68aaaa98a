"""Windowed join of two event streams that counts pairs without materializing them.

A joined pair is fully described by its *later* event, the one with the greater ``ts`` (the left
event on ties). It is therefore enough to count, for each event, the preceding events on the other
side. This needs only a sort and a running sum, whereas enumerating pairs takes quadratic time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.numbers import floor_div, format_plain_decimal
from streamlens.operators.lookup import broadcast_if_small, join_lookup
from streamlens.operators.running import cumulative_agg, with_running_aggregates
from streamlens.operators.windows import SlidingWindows

TIMESTAMP_COLUMNS = ("max_ts", "ingest_ts")


@dataclass(frozen=True)
class PairSampling:
    """Sample the pairs whose later event has a ``clock`` timestamp divisible by ``factor``.

    An unsampled join writes far more than an engine reads, so benchmark runs downsample its output.
    """

    factor: int = 1000
    clock: str = "max_ts"

    def __post_init__(self):
        if self.factor < 1:
            raise ValueError(f"the filter factor ({self.factor}) must be at least 1")
        if self.clock not in TIMESTAMP_COLUMNS:
            raise ValueError(
                f"the clock must be one of {TIMESTAMP_COLUMNS}, not {self.clock!r}"
            )

    def keeps_event(self) -> Column:
        """Return whether the sample includes pairs that have this row as their later event."""
        return F.col("ts" if self.clock == "max_ts" else "ingest_ts") % self.factor == 0


def with_side(events: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Add ``is_left``: an even ``port_index`` maps to the left side, an odd one to the right.

    Events from unknown endpoints are dropped. Also supports streaming DataFrames.
    """
    sides = endpoints.select(
        "endpoint_id", (F.col("port_index") % 2 == 0).alias("is_left")
    )
    return join_lookup(events, sides, "endpoint_id", spread_by="ts")


def count_pairs(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``pairs``, the number of pairs in the group whose later event belongs to the cell.

    A cell is a count of ``events`` with the same ``group_cols``, ``is_left`` and ``ts``. Cells
    with no such pairs are dropped, and ``ts`` is renamed to ``max_ts``.
    """
    is_left = F.col("is_left")
    event_count = F.col("events")
    # The right side sorts first on equal timestamps, so the left event counts as the later one.
    running_counts = with_running_aggregates(
        cells,
        group_cols,
        "ts",
        ties=["is_left"],
        lefts=cumulative_agg(F.sum, F.when(is_left, event_count)),
        rights=cumulative_agg(F.sum, F.when(~is_left, event_count)),
    )
    other_side_count = F.when(is_left, F.col("rights")).otherwise(F.col("lefts"))
    return (
        running_counts.withColumn("pairs", event_count * other_side_count)
        .filter(F.col("pairs") > 0)
        .withColumnRenamed("ts", "max_ts")
        .drop("events", "lefts", "rights", "is_left")
    )


def assign_cells_to_groups(
    cells: DataFrame, groups: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Join each cell to the ``groups`` that match its keys and whose window contains its ``pane``.

    ``groups`` has one row per ``window_start`` and join keys (the columns shared with ``cells``).
    The range join uses time bins of one window length, so each cell is shuffled at most once,
    before it is replicated.
    """
    join_keys = [name for name in groups.columns if name in cells.columns]
    length_ms = windows.length_ms
    time_bins = F.sequence(
        floor_div("window_start", length_ms), floor_div(windows.end() - 1, length_ms)
    )
    return (
        cells.withColumn("_stretch", floor_div("pane", length_ms))
        .join(
            groups.withColumn("_stretch", F.explode(time_bins)),
            ["_stretch", *join_keys],
        )
        .filter(windows.holds("pane"))
        .drop("_stretch")
    )


def compact_cells(
    cells: DataFrame, groups: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Reduce each group's cells to those needed to count pairs from ``first_ts`` to ``last_ts``.

    Events after this range are in none of those pairs, and events before it are interchangeable
    within a side. Later events are therefore dropped and earlier ones pre-aggregated before the
    replicated rows are shuffled.
    """
    group_cells = (
        assign_cells_to_groups(cells, broadcast_if_small(groups), windows)
        .filter(F.col("ts") <= F.col("last_ts"))
        .withColumn("ts", F.greatest("ts", F.col("first_ts") - 1))
        .drop("pane", "first_ts", "last_ts")
    )
    return group_cells.groupBy(*group_cells.drop("events").columns).agg(
        F.sum("events").alias("events")
    )


def composite_key() -> Column:
    """Concatenate ``geo`` and ``price`` into a label like ``QX10.0``. Joins use the raw columns."""
    price = F.col("price")
    return F.concat(
        "geo",
        format_plain_decimal(price),
        F.when(price == F.rint(price), ".0").otherwise(""),
    )
