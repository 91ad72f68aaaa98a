"""Time helpers. Timestamps are epoch milliseconds (long), regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike
from streamlens.functions.numbers import floor_div

SECOND_MS = 1000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Replays have no wall-clock time, so emit time is simulated as the window end plus this delay.
REPLAY_EMIT_DELAY_MS = 250


def second_of(epoch_ms: ColumnLike) -> Column:
    return floor_div(epoch_ms, SECOND_MS)


def hour_of(epoch_ms: ColumnLike) -> Column:
    return floor_div(epoch_ms, HOUR_MS)


def hour_label(epoch_ms: ColumnLike) -> Column:
    """Format the UTC hour as a directory name, such as ``2024-03-02--20``."""
    day = F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))
    return F.format_string(
        "%s--%02d", day.cast("string"), F.pmod(hour_of(epoch_ms), F.lit(24))
    )


def replay_emit_time(window_end: Column) -> Column:
    return window_end + REPLAY_EMIT_DELAY_MS


def batch_timestamp() -> Column:
    """Return the wall-clock start time of the query or micro-batch. Stable across retries."""
    return F.unix_millis(F.current_timestamp())


def row_timestamp() -> Column:
    """Return the executor's wall-clock time per row, which includes batch processing time."""
    return F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("long")
