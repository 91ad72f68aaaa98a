"""Entry point for the windowed workloads: validate a configuration and run its workload."""

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from streamlens.catalog import job
from streamlens.operators.window_joins import PairSampling, with_side
from streamlens.operators.windows import SlidingWindows
from streamlens.sinks.tables import create_local_df
from streamlens.sinks.text import (
    DEFAULT_FILE_BYTES,
    TextSink,
    create_batch_sink,
    create_interval_sink,
    create_hourly_rolling_sink,
    create_size_rolling_sink,
)
from streamlens.sources.results import (
    MEAN_CSV,
    MEAN_TUPLE,
    PAIR_CSV,
    PAIR_TUPLE,
    Layout,
)
from streamlens.sources.tables import Table, read_table
from streamlens.streaming.closed_windows import narrow_events
from streamlens.streaming.intake_jobs import run_drain
from streamlens.streaming.join_jobs import run_incremental_join, run_windowed_join
from streamlens.streaming.mean_jobs import (
    BATCH_MS,
    run_global_means,
    run_incremental_means,
    run_keyed_means,
)
from streamlens.streaming.replay import ReplaySource, Replay
from streamlens.streaming.runs import Run, TimedRun, claim_run_folder

KEYED_AGGREGATION = "KeyedWindowedAggregation"
GLOBAL_AGGREGATION = "GlobalWindowedAggregation"
JOIN = "WindowedJoin"
DRAIN = "DummyConsumer"
USECASES = (KEYED_AGGREGATION, GLOBAL_AGGREGATION, JOIN, DRAIN)

MICROBATCH, CONTINUOUS, TOPOLOGY = STYLES = ("microbatch", "continuous", "topology")

MAX_CONCURRENT_WORKLOADS = 4

_REPORT_SCHEMA = "config_id long, status string, result_rows long, reason string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workload:
    """A workload and its settings. Invalid settings raise ``ValueError`` on construction.

    Settings that the use case does not need are ignored. ``style`` selects the type of streaming
    engine to emulate, so that results can be compared with that engine's:

    * ``microbatch`` writes a folder per batch and samples join output by event time;
    * ``continuous`` writes rolling files and samples join output by ingestion time;
    * ``topology`` writes the incremental keyed mean or incremental join to files rolled by size.
    """

    usecase: str | None = None
    window_ms: int | None = None
    slide_ms: int | None = None
    batch_ms: int | None = None
    use_window: bool | None = None
    filter_factor: int | None = None
    style: str = MICROBATCH
    max_file_kb: int = DEFAULT_FILE_BYTES // 1024
    flush_ms: int | None = None
    strict: bool = False

    def __post_init__(self):
        if self.usecase not in USECASES:
            raise ValueError(
                f"the use case {self.usecase!r} is none of {', '.join(USECASES)}"
            )
        if self.style not in STYLES:
            raise ValueError(f"the style {self.style!r} is none of {', '.join(STYLES)}")
        for setting in ("max_file_kb", "flush_ms"):
            if getattr(self, setting) is not None and self._needed(setting) < 0:
                raise ValueError(f"{setting} must not be negative")
        if self.usecase != DRAIN:
            self.windows()
        if self.usecase == JOIN and self.style != TOPOLOGY:
            self.thinning()

    @classmethod
    def of(cls, config: Mapping) -> "Workload":
        """Create a workload from a mapping, ignoring unknown keys."""
        return cls(**{f.name: config[f.name] for f in fields(cls) if f.name in config})

    def windows(self) -> SlidingWindows:
        if self._is_per_batch():
            return SlidingWindows.tumbling(self._needed("batch_ms"))
        return SlidingWindows(self._needed("window_ms"), self._needed("slide_ms"))

    def thinning(self) -> PairSampling:
        timestamp_col = "ingest_ts" if self.style == CONTINUOUS else "max_ts"
        return PairSampling(self._needed("filter_factor"), timestamp_col)

    def trigger_ms(self) -> int:
        """Return the trigger interval of a live run, which is also its flush interval."""
        if self.flush_ms and (self.style != MICROBATCH or not self.batch_ms):
            return self.flush_ms
        return self.batch_ms if self.batch_ms and self.batch_ms > 0 else BATCH_MS

    def execute(self, run: TimedRun, endpoints: DataFrame) -> DataFrame:
        """Run the workload on the wire lines or parsed events of ``run`` and return its output."""
        if self.usecase == DRAIN:
            return run_drain(run).limit(0)
        events = (
            narrow_events(run.rows, self.strict)
            if "line" in run.rows.columns
            else run.rows
        )
        windows = self.windows()
        file_bytes = self.max_file_kb * 1024
        if self.usecase == GLOBAL_AGGREGATION:
            return run_global_means(
                run, events, windows, create_hourly_rolling_sink(MEAN_TUPLE, file_bytes)
            )
        if self.usecase == KEYED_AGGREGATION and self.style == TOPOLOGY:
            return run_incremental_means(
                run, events, windows, create_size_rolling_sink(MEAN_CSV, file_bytes)
            )
        if self.usecase == KEYED_AGGREGATION:
            return run_keyed_means(run, events, windows, self._tuple_sink(MEAN_TUPLE))
        join_input = with_side(events, endpoints)
        if self.style == TOPOLOGY:
            return run_incremental_join(
                run, join_input, windows, create_size_rolling_sink(PAIR_CSV, file_bytes)
            )
        return run_windowed_join(
            run, join_input, windows, self.thinning(), self._tuple_sink(PAIR_TUPLE)
        )

    def _tuple_sink(self, layout: Layout) -> TextSink:
        if self.style == CONTINUOUS:
            return create_hourly_rolling_sink(layout, self.max_file_kb * 1024)
        return (
            create_interval_sink(layout)
            if self._is_per_batch()
            else create_batch_sink(layout)
        )

    def _is_per_batch(self) -> bool:
        return (
            self.usecase == KEYED_AGGREGATION
            and self.style == MICROBATCH
            and not self._needed("use_window")
        )

    def _needed(self, setting: str) -> int | bool:
        value = getattr(self, setting)
        if not isinstance(value, int):
            raise ValueError(f"{self.usecase} needs {setting}, which is {value!r}")
        return value


@job
def configured_jobs(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
    **options,
) -> DataFrame:
    """Run each valid row of ``job_configs`` on the wire lines and report its output row count.

    All configurations are validated before any input is read. Each valid one runs in its own
    ``config=<id>`` folder. If the recording needs sorting, it is sorted once and shared.
    The ``report`` table also records why each invalid configuration was rejected.
    """
    run_dir = claim_run_folder(spark, folder)
    accepted, rejected = validate_configs(read_table(spark, data_dir, "job_configs"))
    endpoints = read_table(spark, data_dir, "endpoints")
    if any(workload.usecase != DRAIN for workload in accepted.values()):
        table = Table(spark, data_dir, "wire_lines")
        source = ReplaySource(table, run_dir / "replay", narrow_events, batch_bytes)

    def run_workload(config_id: int) -> tuple:
        workload = accepted[config_id]
        path = (run_dir / f"config={config_id}").path
        if workload.usecase == DRAIN:
            run = Run.of_table(
                spark, data_dir, "wire_lines", batch_bytes=batch_bytes, folder=path
            )
        else:
            run = Replay(source, path, **options)
        return config_id, "ok", workload.execute(run, endpoints).count(), None

    with ThreadPoolExecutor(MAX_CONCURRENT_WORKLOADS) as pool:
        report_rows = list(pool.map(run_workload, accepted))
    report_rows += [
        (config_id, "rejected", None, reason) for config_id, reason in rejected.items()
    ]
    report = create_local_df(spark, report_rows, _REPORT_SCHEMA)
    report.write.mode("overwrite").parquet((run_dir / "report").path)
    return report.drop("reason")


def validate_configs(configs: DataFrame) -> tuple[dict[int, Workload], dict[int, str]]:
    """Return the valid workloads and the rejection reasons, both keyed by ``config_id``.

    Rows are processed on the driver because each one launches its own job.
    """
    accepted, rejected = {}, {}
    for config in configs.toLocalIterator():
        try:
            accepted[config.config_id] = Workload.of(config.asDict())
        except ValueError as error:
            rejected[config.config_id] = str(error)
            log.warning("configuration %d is rejected: %s", config.config_id, error)
    return accepted, rejected
