"""Streaming job runs, each with an input stream, a clock, and an output and checkpoint folder.

* :class:`Run` accepts rows in any order. Use it for jobs that never wait for a window to close.
* :class:`~streamlens.streaming.replay.Replay` replays a completed recording by ingestion time.
* :class:`LiveRun` assigns ingestion and emit timestamps from the wall clock.

A run in a new folder starts with empty output. Reusing a previous run's folder resumes that run.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from hashlib import sha256
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from streamlens.functions.clock import batch_timestamp, row_timestamp
from streamlens.session import defaults, parallelism
from streamlens.sinks.tables import create_local_df
from streamlens.sources.tables import Table
from streamlens.storage import Location, new_temp_path

BatchHandler = Callable[[DataFrame, int], None]
Projection = Callable[[DataFrame], DataFrame]
StopCondition = Callable[[list[StreamingQueryProgress]], bool]

# Sentinel later than any ingestion time. A replay's final tick uses it to close all windows.
END_OF_TIME = 10**15

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
# Caps the default number of micro-batches per stored table, even if a cluster starts with few cores.
MAX_DEFAULT_BATCHES = 500

POLL_SECONDS = 0.1

_RUN_MARKER = "_streamlens_run"
_STATE = "spark.sql.streaming.stateStore"
_STREAM_SETTINGS = {
    f"{_STATE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
    # Panes are small but fan out into windows and pairs, so avoid coalescing them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


class Run:
    """Processes the available data in ``stream_df``, or runs indefinitely if ``trigger_ms`` is set.

    ``batch_bytes``, the input size of a micro-batch, determines the number of state partitions.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str | None = None,
        trigger_ms: int | None = None,
        batch_bytes: int = 0,
    ):
        self.rows = stream_df
        self.spark = stream_df.sparkSession
        self.folder = claim_run_folder(self.spark, folder)
        self.trigger_ms = trigger_ms
        self._partitions = max(
            parallelism(self.spark), batch_bytes // BATCH_BYTES_PER_CORE
        )

    @classmethod
    def of_table(
        cls,
        spark: SparkSession,
        data_dir: str,
        name: str,
        project: Projection = lambda df: df,
        batch_bytes: int | None = None,
        **options,
    ) -> "Run":
        """Create a run that streams a table's unprocessed files and applies ``project``."""
        table = Table(spark, data_dir, name)
        table_bytes = table.location.size()
        max_batch_bytes = batch_bytes or default_batch_bytes(spark, table_bytes)
        stream_df = project(table.stream(maxBytesPerTrigger=max_batch_bytes))
        return cls(stream_df, batch_bytes=min(table_bytes, max_batch_bytes), **options)

    def consume(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler`` on each micro-batch of ``stream_df``, derived from this run's input."""
        query = self._start(stream_df, handler)
        try:
            self._wait(query)
        finally:
            query.stop()

    def fix_settings(self, *settings: object) -> None:
        """Record ``settings`` and raise ``ValueError`` if the run resumes with different ones.

        Different settings would silently change the meaning of the saved state.
        """
        message = f"the run in {self.folder.path} began with other settings"
        ensure_unchanged(self.folder / "settings", settings, message)

    def stage(self, batch_df: DataFrame, name: str = "staged") -> DataFrame:
        """Materialize a micro-batch as Parquet so it can be reused and the planner knows its size."""
        staging_path = (self.folder / "work" / name).path
        batch_df.write.mode("overwrite").parquet(staging_path)
        return self.spark.read.schema(batch_df.schema).parquet(staging_path)

    def carry_over(
        self, df: DataFrame, batch_id: int, name: str = "carried"
    ) -> DataFrame:
        """Stage ``df`` for this batch and the next. Alternating two folders makes retries safe."""
        return self.stage(df, f"{name}-{batch_id % 2}")

    def carried_into(
        self, batch_id: int, like: DataFrame, name: str = "carried"
    ) -> DataFrame:
        """Read the rows carried over from the previous micro-batch, using the schema of ``like``."""
        if batch_id == 0:
            return create_local_df(self.spark, [], like.schema)
        staging_dir = self.folder / "work" / f"{name}-{(batch_id - 1) % 2}"
        return self.spark.read.schema(like.schema).parquet(staging_dir.path)

    def _wait(self, query: StreamingQuery) -> None:
        query.awaitTermination()

    def _start(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        writer = stream_df.writeStream.foreachBatch(handler)
        if self.trigger_ms is None:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(processingTime=f"{self.trigger_ms} milliseconds")
        partition_conf = {"spark.sql.shuffle.partitions": str(self._partitions)}
        with defaults(self.spark, _STREAM_SETTINGS | partition_conf):
            return writer.start(checkpointLocation=(self.folder / "checkpoint").path)


class TimedRun(Run, ABC):
    """A run whose ``ingest_ts`` values are out of order by at most ``disorder_ms`` across batches.

    The watermark advances only when rows arrive. *Ticks*, heartbeat rows containing only a
    timestamp, keep it advancing when the input is idle or exhausted.
    """

    @property
    def disorder_ms(self) -> int:
        return 0

    @abstractmethod
    def emit_time(self, window_end: Column) -> Column:
        """Return the emit timestamp for the result of a window ending at ``window_end``."""

    @abstractmethod
    def _ticks(self) -> DataFrame:
        """Return the tick stream, which has a single ``ingest_ts`` column."""

    def with_ticks(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the tick stream, flagging tick rows with ``is_tick``."""
        ticks = self._ticks().withColumn("is_tick", F.lit(True))
        return df.withColumn("is_tick", F.lit(False)).unionByName(
            ticks, allowMissingColumns=True
        )

    def watermarked(self, df: DataFrame) -> DataFrame:
        """Add a watermarked ``arrival`` timestamp. Filter before this call and aggregate after it."""
        arrival = F.when(
            F.col("ingest_ts").between(0, END_OF_TIME), F.col("ingest_ts")
        ).otherwise(
            F.raise_error(
                F.format_string("arrival time %d is out of range", "ingest_ts")
            )
        )
        timestamped_df = self.with_ticks(df).withColumn(
            "arrival", F.timestamp_millis(arrival)
        )
        # Referencing ``arrival`` prevents predicate pushdown below the watermark.
        is_event = ~F.col("is_tick") | (F.unix_millis("arrival") < 0)
        delay = f"{self.disorder_ms + 1} milliseconds"
        return (
            timestamped_df.withWatermark("arrival", delay)
            .filter(is_event)
            .drop("is_tick")
        )


class LiveRun(TimedRun):
    """Runs on wall-clock time until stopped, or until ``stop`` returns true for recent progress.

    A row's ingestion time is the start of its micro-batch. Spark checkpoints that timestamp, so it
    is stable across retries.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str | None = None,
        trigger_ms: int = 1000,
        stop: StopCondition | None = None,
        batch_bytes: int = 0,
    ):
        timestamped_df = stream_df.withColumn("ingest_ts", batch_timestamp())
        super().__init__(timestamped_df, folder, trigger_ms, batch_bytes)
        self.stop = stop
        self._handling, self._is_stopping = Lock(), False

    def emit_time(self, window_end: Column) -> Column:
        return row_timestamp()

    def consume(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._handling:
                if self._is_stopping:
                    raise InterruptedError("the run stops before this batch")
                handler(batch_df, batch_id)

        super().consume(stream_df, process_batch)

    def _wait(self, query: StreamingQuery) -> None:
        """Block until the query terminates or the stop condition is met.

        Any in-flight batch finishes first, so no writes continue after the run ends.
        """
        while self.stop and not query.awaitTermination(POLL_SECONDS):
            if self.stop(query.recentProgress):
                self._is_stopping = True
                with self._handling:
                    return
        query.awaitTermination()

    def _ticks(self) -> DataFrame:
        reader = self.spark.readStream.format("rate-micro-batch")
        return reader.load(rowsPerBatch=1, numPartitions=1).select(
            batch_timestamp().alias("ingest_ts")
        )


def get_batch_start_ms(progress: StreamingQueryProgress) -> float:
    return datetime.fromisoformat(progress.timestamp).timestamp() * 1000


def stop_after_batches(num_batches: int) -> StopCondition:
    """Return a condition that stops a live run after ``num_batches`` micro-batches in total."""
    return lambda progress: bool(progress) and progress[-1].batchId + 1 >= num_batches


def stop_after_idle(idle_ms: int) -> StopCondition:
    """Return a condition that stops a live run after it processes an input gap over ``idle_ms``."""
    last_input_ms = 0.0

    def should_stop(progress: list[StreamingQueryProgress]) -> bool:
        nonlocal last_input_ms
        if len(progress) < 2:
            return False
        # Every batch contains one tick and closes the windows that ended before the previous batch.
        input_times = [
            get_batch_start_ms(batch) for batch in progress if batch.numInputRows > 1
        ]
        last_input_ms = max(
            input_times, default=last_input_ms or get_batch_start_ms(progress[0])
        )
        return get_batch_start_ms(progress[-2]) - last_input_ms > idle_ms

    return should_stop


def get_max_timestamp(df: DataFrame, timestamp_col: str) -> int:
    """Return the maximum of ``timestamp_col``, or ``-END_OF_TIME`` if ``df`` is empty."""
    return df.agg(F.coalesce(F.max(timestamp_col), F.lit(-END_OF_TIME))).first()[0]


def claim_run_folder(spark: SparkSession, folder: str | None) -> Location:
    """Initialize a new or empty run folder, or reuse a previous run's. Reject any other folder."""
    run_dir = Location(spark, folder or new_temp_path(spark, "run"))
    entries = run_dir.names()
    if not entries:
        (run_dir / _RUN_MARKER).write_text()
    elif _RUN_MARKER not in entries:
        raise ValueError(
            f"{run_dir.path} is neither empty nor the folder of an earlier run"
        )
    return run_dir


def ensure_unchanged(marker_dir: Location, value: object, message: str) -> None:
    """Store a hash of ``value`` in ``marker_dir``; raise ``ValueError`` if a different one exists."""
    digest = sha256(repr(value).encode()).hexdigest()
    if not (stored_digests := marker_dir.names()):
        (marker_dir / digest).write_text()
    elif stored_digests != [digest]:
        raise ValueError(message)


def default_batch_bytes(spark: SparkSession, table_bytes: int) -> int:
    return max(
        BATCH_BYTES_PER_CORE * parallelism(spark), table_bytes // MAX_DEFAULT_BATCHES
    )
