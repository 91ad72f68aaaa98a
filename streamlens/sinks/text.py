"""Text sinks that write results in the directory layouts expected by the lab's tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.clock import hour_label
from streamlens.session import parallelism
from streamlens.sinks.tables import replacing
from streamlens.sources.results import Layout

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

# On local file systems Hadoop writes a checksum file next to each data file, which takes a third
# of the write time when there are many small files. Other file systems are not affected.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class TextSink:
    """A sink that writes each micro-batch to its own ``batch=N`` partition.

    With ``max_file_bytes``, files roll over before exceeding that size. With ``hourly``, batches
    are nested under ``hour=...`` partitions. The hour comes from ``ingest_ts`` rather than the
    wall clock, so a retried batch overwrites the same partitions. With ``per_interval``, each
    tumbling window gets a ``batch_start=...`` partition, regardless of micro-batch boundaries.
    """

    layout: Layout
    max_file_bytes: int | None = None
    hourly: bool = False
    per_interval: bool = False

    def write(self, results: DataFrame, output_dir: str, batch_id: int) -> None:
        partition_cols = {"batch": F.lit(batch_id)}
        if self.per_interval:
            partition_cols = {"batch_start": F.col("window_start")}
            results = results.repartition(
                parallelism(results.sparkSession), "window_start"
            )
        if self.hourly:
            partition_cols = {"hour": hour_label("ingest_ts"), **partition_cols}
        columns = {"line": self.layout.line(), **partition_cols}
        lines = results.withColumns(columns).select(*columns)
        writer = replacing(lines, *partition_cols)
        if self.per_interval:
            writer.options(**NO_CHECKSUM_FILES)
        if self.max_file_bytes is not None:
            max_line_bytes = lines.agg(F.max(F.octet_length("line"))).first()[0] or 0
            writer.option(
                "maxRecordsPerFile", max(self.max_file_bytes // (max_line_bytes + 1), 1)
            )
        writer.text(output_dir)


def create_batch_sink(layout: Layout) -> TextSink:
    return TextSink(layout)


def create_interval_sink(layout: Layout) -> TextSink:
    return TextSink(layout, per_interval=True)


def create_size_rolling_sink(
    layout: Layout, max_file_bytes: int = DEFAULT_FILE_BYTES
) -> TextSink:
    return TextSink(layout, max_file_bytes)


def create_hourly_rolling_sink(
    layout: Layout, max_file_bytes: int = DEFAULT_FILE_BYTES
) -> TextSink:
    return TextSink(layout, max_file_bytes, hourly=True)
