"""Parse the settings of a benchmark run: its workload, sources and output location."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sources.live import read_line_stream, union_sources
from streamlens.streaming.runs import LiveRun, StopCondition
from streamlens.streaming.workloads import CONTINUOUS, MICROBATCH, TOPOLOGY, Workload

# Maps the keys used in labs' settings files to ``Workload`` fields.
WORKLOAD_KEYS = {
    "benchmarking.usecase": "usecase",
    "benchmarking.style": "style",
    "slidingwindow.length": "window_ms",
    "slidingwindow.slide": "slide_ms",
    "spark.batchtime": "batch_ms",
    "spark.window.use": "use_window",
    "join.filter.factor": "filter_factor",
    "output.batchsize.kb": "max_file_kb",
    "flush.rate": "flush_ms",
    "datasource.strict": "strict",
}
# Keys for each style's output folder and for the file system used for paths without a URI scheme.
OUTPUT_KEYS = {
    MICROBATCH: "spark.output",
    CONTINUOUS: "flink.output",
    TOPOLOGY: "storm.output",
}
FILE_SYSTEM_KEY = "output.hdfs.url"
SOURCE_KEYS = ("datasourcesocket.hosts", "datasourcesocket.ports", "datasource.folders")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """A workload, its optional ``output`` folder, and the unknown keys that were ``ignored``."""

    workload: Workload
    output: str | None
    ignored: tuple[str, ...]

    @classmethod
    def of(cls, settings: Mapping) -> "RunSettings":
        """Parse and validate ``settings``, logging a warning that lists any unknown keys.

        Use the output folder for the workload's style, falling back to the first one configured.
        """
        known = WORKLOAD_KEYS.keys() & settings.keys()
        workload = Workload(
            **{WORKLOAD_KEYS[key]: _coerce_setting(settings[key]) for key in known}
        )
        output_keys = OUTPUT_KEYS[workload.style], *OUTPUT_KEYS.values()
        output = next(
            (str(settings[key]) for key in output_keys if settings.get(key)), None
        )
        if output and ":" not in output and settings.get(FILE_SYSTEM_KEY):
            output = f"{settings[FILE_SYSTEM_KEY].removesuffix('/')}/{output.removeprefix('/')}"
        unknown = settings.keys() - {
            *WORKLOAD_KEYS,
            *output_keys,
            FILE_SYSTEM_KEY,
            *SOURCE_KEYS,
        }
        if ignored := tuple(sorted(map(str, unknown))):
            log.warning(
                "these settings are unknown and have no effect: %s", ", ".join(ignored)
            )
        return cls(workload, output, ignored)


@dataclass(frozen=True)
class LiveSettings(RunSettings):
    """Settings for a live run.

    ``sources`` holds ``(address, index)`` pairs. The index determines the source's join side.
    """

    sources: tuple[tuple[str, int], ...]

    @classmethod
    def of(cls, settings: Mapping) -> "LiveSettings":
        """Parse ``settings``, creating a source for each host/port combination and each folder."""
        base = RunSettings.of(settings)
        sockets = [
            (f"tcp://{host}:{port}", port_index)
            for host in settings.get("datasourcesocket.hosts", [])
            for port_index, port in enumerate(
                settings.get("datasourcesocket.ports", [])
            )
        ]
        folders = [
            (path, i) for i, path in enumerate(settings.get("datasource.folders", []))
        ]
        if not sockets + folders:
            raise ValueError(
                "the settings name neither hosts and ports nor folders to read"
            )
        return cls(base.workload, base.output, base.ignored, (*sockets, *folders))

    def execute(
        self, spark: SparkSession, stop: StopCondition | None = None
    ) -> DataFrame:
        addresses, indices = zip(*self.sources)
        lines = union_sources(
            [read_line_stream(spark, address) for address in addresses]
        )
        endpoints = spark.tvf.posexplode(F.lit(list(indices))).toDF(
            "endpoint_id", "port_index"
        )
        run = LiveRun(lines, self.output, self.workload.trigger_ms(), stop)
        return self.workload.execute(run, endpoints)


def _coerce_setting(value: object) -> object:
    """Convert integer and boolean strings to native types, since settings files may quote them."""
    text = str(value).lower()
    if text in ("true", "false"):
        return text == "true"
    return int(text) if text.removeprefix("-").isdecimal() else value
