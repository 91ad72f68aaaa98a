"""Sliding time windows: ``[start, start + length)``, starting at every multiple of the slide."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike, as_column
from streamlens.functions.numbers import floor_to


@dataclass(frozen=True)
class SlidingWindows:
    length_ms: int
    slide_ms: int

    def __post_init__(self):
        if not 1 <= self.slide_ms <= self.length_ms:
            raise ValueError(
                f"the slide ({self.slide_ms} ms) must be at least 1 ms "
                f"and at most the window ({self.length_ms} ms)"
            )

    @classmethod
    def tumbling(cls, length_ms: int) -> "SlidingWindows":
        return cls(length_ms, length_ms)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that can contain a single timestamp."""
        return math.ceil(self.length_ms / self.slide_ms)

    def pane(self, time_col: ColumnLike) -> Column:
        """Return the start of the pane that contains ``time_col``.

        Panes are ``gcd(length, slide)`` long and never cross a window boundary. All rows in a pane
        belong to the same windows, so they can be pre-aggregated before being replicated.
        """
        return floor_to(time_col, math.gcd(self.length_ms, self.slide_ms))

    def starts_between(self, lower: Column, upper: Column) -> Column:
        """Return an array of the window starts in ``(lower, upper]``, or null if there are none."""
        first_start = floor_to(lower, self.slide_ms) + self.slide_ms
        return F.when(
            first_start <= upper, F.sequence(first_start, upper, F.lit(self.slide_ms))
        )

    def starts(self, time_col: ColumnLike) -> Column:
        """Return an array of the start times of all windows that contain ``time_col``."""
        return self.starts_between(
            as_column(time_col) - self.length_ms, as_column(time_col)
        )

    def assign(self, df: DataFrame, time_col: ColumnLike) -> DataFrame:
        """Explode each row into one per window containing ``time_col``, adding ``window_start``."""
        return df.withColumn("window_start", F.explode(self.starts(time_col)))

    def end(self) -> Column:
        """Return the exclusive end of the window starting at ``window_start``."""
        return F.col("window_start") + self.length_ms

    def holds(self, time_col: ColumnLike) -> Column:
        """Return whether the window starting at ``window_start`` contains ``time_col``."""
        return (F.col("window_start") <= as_column(time_col)) & (
            as_column(time_col) < self.end()
        )

    def over(self, timestamp_col: str) -> Column:
        """Return the equivalent native ``F.window`` grouping column, which supports watermarks."""
        length = f"{self.length_ms} milliseconds"
        slide = f"{self.slide_ms} milliseconds"
        return F.window(timestamp_col, length, slide)


STANDARD_WINDOWS = SlidingWindows(length_ms=8000, slide_ms=2000)
