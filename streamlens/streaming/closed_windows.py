"""Shared logic for window jobs: aggregate until a window closes, then publish its results once.

Windows use ingestion time, so a delayed event is never dropped as late: it shows up as latency.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.windows import SlidingWindows
from streamlens.sinks.tables import BatchTable
from streamlens.sinks.text import TextSink
from streamlens.sources.wire import valid_events
from streamlens.streaming.replay import Replay
from streamlens.streaming.runs import END_OF_TIME, LiveRun, TimedRun, get_max_timestamp


def create_timed_run(
    spark: SparkSession, data_dir: str, name: str, live: bool = False, **options
) -> TimedRun:
    """Create a replay of a table or, if ``live``, a run that streams it in wall-clock time."""
    return (LiveRun if live else Replay).of_table(spark, data_dir, name, **options)


def narrow_events(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse valid events from wire lines and select only the columns that window workloads use."""
    return valid_events(lines, strict).select(
        "endpoint_id", "ingest_ts", "geo", "price", "ts"
    )


def create_wire_event_stream(
    spark: SparkSession, data_dir: str, strict: bool = False, **options
) -> tuple[TimedRun, DataFrame]:
    """Return a run over all endpoints' wire lines, and its stream of valid events."""
    parse = partial(narrow_events, strict=strict)
    run = create_timed_run(spark, data_dir, "wire_lines", project=parse, **options)
    return run, run.rows


def publish_windows(
    run: TimedRun,
    df: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    finalize: Callable[[DataFrame, Column, int], DataFrame],
    sink: TextSink | None = None,
) -> DataFrame:
    """Aggregate ``df`` by pane and ``keys``, and publish each window when it closes.

    Spark's built-in sliding aggregation would first copy each row into every window containing it.
    Here the cost per row is independent of the window length. ``agg_exprs`` must be able to merge
    their own partial results, because each micro-batch updates the previous one's pane state.
    ``finalize`` receives the panes, a predicate on ``window_start`` that selects newly closed
    windows, and the batch id.
    """
    pane = F.col("pane")
    max_panes = {-1: -END_OF_TIME}

    def process_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        def aggregate(partials: DataFrame) -> DataFrame:
            return partials.groupBy("pane", "is_tick", *keys).agg(*agg_exprs)

        new_rows = batch.withColumn("pane", windows.pane("ingest_ts"))
        state = run.carried_into(batch_id, like=aggregate(new_rows))
        prev_watermark = (
            max_panes.pop(batch_id - 1, None) or get_max_timestamp(state, "pane")
        ) - run.disorder_ms
        open_panes = state.filter(pane + windows.length_ms > prev_watermark)
        panes = run.carry_over(
            aggregate(open_panes.union(new_rows.select(state.columns))), batch_id
        )
        max_panes[batch_id] = get_max_timestamp(panes, "pane")
        is_newly_closed = windows.end().between(
            prev_watermark + 1, max_panes[batch_id] - run.disorder_ms
        )
        return finalize(
            panes.filter(~F.col("is_tick")).drop("is_tick"), is_newly_closed, batch_id
        )

    return publish(run, run.with_ticks(df), process_batch, sink)


def publish(
    run: TimedRun,
    stream: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame] = lambda batch, _: batch,
    sink: TextSink | None = None,
) -> DataFrame:
    """Run the stream and return all results that the run has published.

    ``transform`` computes each micro-batch's results. They are appended to the ``results`` table in
    the run's folder and, if a ``sink`` is given, written as lines under ``text``.
    """
    table = BatchTable(run.folder / "results")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        results = table.append(transform(batch, batch_id), batch_id)
        if sink:
            sink.write(results, (run.folder / "text").path, batch_id)

    run.consume(stream, write_batch)
    return table.read()
