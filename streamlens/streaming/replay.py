"""Replay a completed recording through a streaming job using its recorded ingestion times.

A window can close only after all of its rows have been read, so read order matters:

* A recording that fits in one micro-batch is read as a single batch.
* If the files were written roughly in ingestion order, they are read in place, oldest first.
  Windows stay open for exactly the out-of-orderness measured across the files.
* Otherwise, only the data the job needs is written to a sorted copy that multiple runs can share.

In every case no row is late, and state is bounded to a few micro-batches of the recording.
"""

import math
from functools import cached_property

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.clock import SECOND_MS, replay_emit_time
from streamlens.operators.running import cumulative_agg, with_running_aggregates
from streamlens.session import parallelism
from streamlens.sources.files import create_file_stream_reader
from streamlens.sources.tables import Table
from streamlens.storage import Location, materialize
from streamlens.streaming.runs import (
    BATCH_BYTES_PER_CORE,
    END_OF_TIME,
    BatchHandler,
    Projection,
    TimedRun,
    claim_run_folder,
    default_batch_bytes,
    ensure_unchanged,
)

# Maximum out-of-orderness, in micro-batches, for a recording to be read in place.
MAX_DISORDER_BATCHES = 2


class ReplaySource:
    """Streams a static ``table`` in ingestion order, storing working files in ``folder``.

    ``project`` parses, filters and selects columns, and must preserve ``ingest_ts``.
    ``min_batches`` splits even a small table into that many micro-batches. The table must not
    change once a replay is initialized in a folder: new rows would be late for closed windows.
    """

    def __init__(
        self,
        table: Table,
        folder: Location,
        project: Projection = lambda df: df,
        batch_bytes: int | None = None,
        min_batches: int = 1,
    ):
        self.spark = table.spark
        self._table = table
        self._folder = folder
        self._project = project
        self._in_place = folder / "in-place"
        self._sorted = folder / "sorted"
        size = table.location.size()
        self.batch_bytes = max(
            1, min(size, batch_bytes or default_batch_bytes(self.spark, size))
        )
        self._batches = max(min_batches, math.ceil(size / self.batch_bytes))
        num_files = max(size / BATCH_BYTES_PER_CORE, parallelism(self.spark))
        self._files_per_batch = math.ceil(num_files / self._batches)

        # The read strategy is chosen once and persisted by creating the matching subfolder.
        if not folder.exists() and (min_batches > 1 or table.has_hidden_files()):
            self._sorted.make_folder()
        elif not folder.exists() and self._batches > 1:
            max_lag_ms, span_ms = self._disorder_and_span
            is_nearly_sorted = max_lag_ms < span_ms * min(
                MAX_DISORDER_BATCHES / self._batches, 0.5
            )
            (self._in_place if is_nearly_sorted else self._sorted).make_folder()
        self.check_unchanged()
        if self._sorted.exists() and not self._sorted.is_complete():
            self._write_sorted_copy()

    @property
    def is_read_at_once(self) -> bool:
        return not (self._in_place.exists() or self._sorted.exists())

    @cached_property
    def disorder_ms(self) -> int:
        return self._disorder_and_span[0] if self._in_place.exists() else 0

    def stream(self) -> DataFrame:
        if self._sorted.exists():
            reader = create_file_stream_reader(
                self.spark, maxFilesPerTrigger=self._files_per_batch
            )
            schema = self._projected(self._table.read()).schema
            return reader.schema(schema).parquet(self._sorted.path)
        read_options = (
            {} if self.is_read_at_once else {"maxBytesPerTrigger": self.batch_bytes}
        )
        return self._projected(self._table.stream(**read_options))

    def check_unchanged(self) -> None:
        source = self._table.location
        message = f"{source.path} has changed since its replay began; replay it in a new folder"
        ensure_unchanged(self._folder / "fingerprint", source.fingerprint(), message)

    def _projected(self, df: DataFrame) -> DataFrame:
        return self._project(df.select(*self._table.schema.names))

    @cached_property
    def _disorder_and_span(self) -> tuple[int, int]:
        """The maximum out-of-orderness and total duration of the recording, in milliseconds."""
        file_stats = (
            self._table.read()
            .groupBy(self._table.written_ts().alias("written_ts"))
            .agg(F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last"))
        )
        running_max_df = with_running_aggregates(
            materialize(file_stats),
            [],
            "written_ts",
            front=cumulative_agg(F.max, "last"),
        )
        max_lag_ms = F.max(F.col("front") - F.col("first"))
        span_ms = F.max("last") - F.min("first")
        return running_max_df.agg(
            F.zeroifnull(max_lag_ms), F.zeroifnull(span_ms)
        ).first()

    def _write_sorted_copy(self) -> None:
        """Write a copy of the projected table, range-partitioned by ingestion time.

        File streams read the oldest file first, so modification times are set in partition order.
        """
        staging_dir = self._folder / "undated"
        if not staging_dir.is_complete():
            df = self._projected(self._table.read())
            # The hash breaks ties to avoid skew when many rows arrive in the same millisecond.
            range_keys = ["ingest_ts", F.xxhash64(*df.columns)]
            partitioned = df.repartitionByRange(
                self._batches * self._files_per_batch, *range_keys
            )
            partitioned.write.option("maxRecordsPerFile", 0).parquet(
                staging_dir.path, "overwrite"
            )
            staging_dir.mark_complete()
        part_files = (name for name in staging_dir.names() if name.startswith("part-"))
        for partition_id, name in sorted(
            (int(name.split("-")[1]), name) for name in part_files
        ):
            # Object stores ignore an explicit modification time, but reset it when a file is moved.
            (staging_dir / name).set_written_ts((partition_id + 1) * SECOND_MS)
            (staging_dir / name).move_to(self._sorted / name)
        self._sorted.mark_complete()


class Replay(TimedRun):
    """Replays ``source``, with at least ``trigger_ms`` between micro-batches if set.

    If ``max_steps`` is set, the replay pauses after that many micro-batches.
    """

    def __init__(
        self,
        source: ReplaySource,
        folder: str | None = None,
        max_steps: int | None = None,
        trigger_ms: int | None = None,
    ):
        super().__init__(source.stream(), folder, trigger_ms, source.batch_bytes)
        self.recording, self.max_steps = source, max_steps
        self._ends = self.folder / "ends"

    @classmethod
    def of_table(
        cls,
        spark: SparkSession,
        data_dir: str,
        name: str,
        project: Projection = lambda df: df,
        batch_bytes: int | None = None,
        folder: str | None = None,
        **options,
    ) -> "Replay":
        run_dir = claim_run_folder(spark, folder)
        source = ReplaySource(
            Table(spark, data_dir, name), run_dir / "replay", project, batch_bytes
        )
        return cls(source, run_dir.path, **options)

    @property
    def disorder_ms(self) -> int:
        return self.recording.disorder_ms

    def emit_time(self, window_end: Column) -> Column:
        return replay_emit_time(window_end)

    def consume(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        remaining_batches = math.inf if self.max_steps is None else self.max_steps

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal remaining_batches
            remaining_batches -= 1
            if remaining_batches < 0:
                # Raising leaves this batch uncommitted, so Spark retries it after a restart.
                raise InterruptedError("the replay pauses before this batch")
            handler(batch_df, batch_id)

        try:
            if not self.recording.is_read_at_once:
                super().consume(stream_df, process_batch)
            # A restarted query needs new input to close windows, so every attempt sends a tick.
            (self._ends / f"{len(self._ends.names())}.txt").write_text(str(END_OF_TIME))
            super().consume(stream_df, process_batch)
        except StreamingQueryException:
            if remaining_batches >= 0:
                raise
        self.recording.check_unchanged()

    def _wait(self, query: StreamingQuery) -> None:
        if self.trigger_ms is None:
            query.awaitTermination()
        else:
            query.processAllAvailable()

    def _ticks(self) -> DataFrame:
        self._ends.make_folder()
        ticks = create_file_stream_reader(self.spark).text(self._ends.path)
        return ticks.select(F.col("value").cast("long").alias("ingest_ts"))
