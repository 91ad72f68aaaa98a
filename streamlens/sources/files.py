"""Readers that map raw files from the lab's tools to the lab's table schemas.

A file's path identifies its run, endpoint or host. Its modification time is the ingestion time:

* ``wire_lines/<endpoint_id>/**`` and ``binary_captures/<endpoint_id>/**``
* ``result_lines/<run_id>/**`` and ``latency_lines/<run_id>/**``
* ``stat_lines/<run_id>/<host>/<metric>.csv``
* ``host_lines/<host>/<any name>``

Batch reads include hidden files (any path segment starts with an underscore or a dot). Streaming
reads skip them, because writers rename such files and they would be ingested twice.
"""

import logging
import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from streamlens.operators.running import cumulative_agg, with_running_aggregates
from streamlens.sources.hidden_files import read_hidden_contents
from streamlens.storage import Location

# Source metadata needed to number streamed lines later; see :func:`with_line_ids`.
ORIGIN_COLUMNS = ["path", "split_start"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_MAX_FILE_AGE = "3650000d"
_REQUIRED_ID_COLUMNS = {"run_id", "endpoint_id", "host"}

log = logging.getLogger(__name__)


def create_file_stream_reader(spark: SparkSession, **options) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **options)


def read_lines(folder: Location) -> DataFrame:
    """Read all files under ``folder`` as rows of ``file_path``, ``line_no`` and ``line``."""
    lines = _with_line_numbers(_read_all_contents(folder, as_lines=True))
    return lines.select(
        F.col("path").alias("file_path"), "line_no", F.col("content").alias("line")
    )


def read_raw(folder: Location, columns: list[str]) -> DataFrame:
    """Read ``folder`` with one row per line, or per file if ``columns`` includes ``payload``."""
    df = _read_all_contents(folder, as_lines="payload" not in columns)
    if {"line_no", "line_id"} & set(columns):
        df = _with_line_numbers(df)
    return _project_raw_columns(df, folder, columns)


def stream_raw(folder: Location, columns: list[str], **options) -> DataFrame:
    """Read raw files as a stream; see :func:`read_raw`.

    ``line_no`` and ``line_id`` are null, and ``ORIGIN_COLUMNS`` are appended.
    """
    if hidden := folder.hidden_files():
        log.warning(
            "%d files, such as %s, are not read until renamed", len(hidden), hidden[0]
        )
    df = _read_visible_contents(
        create_file_stream_reader(folder.spark, **options),
        folder,
        "payload" not in columns,
    )
    unnumbered = df.withColumns(
        dict.fromkeys(["line_no", "line_id"], F.lit(None).cast("long"))
    )
    return _project_raw_columns(unnumbered, folder, columns + ORIGIN_COLUMNS)


def with_line_ids(batch: DataFrame) -> DataFrame:
    """Assign a micro-batch the same line ids that a batch read would produce.

    The micro-batch must contain whole raw files, with rows still in read order.
    """
    if not set(ORIGIN_COLUMNS) <= set(batch.columns):
        return batch
    return _with_line_numbers(batch).select(*batch.drop(*ORIGIN_COLUMNS).columns)


def strays(folder: Location, columns: list[str]) -> list[str]:
    """List the entries in ``folder`` that are not valid run, endpoint or host directories."""
    requires_numeric_id = bool(set(columns) & (_REQUIRED_ID_COLUMNS - {"host"}))

    def is_valid_id(name: str) -> bool:
        return (
            not requires_numeric_id
            or bool(re.fullmatch("-?[0-9]+", name))
            and abs(int(name)) < 2**63
        )

    return [
        name
        for name, is_folder in folder.entries()
        if not (is_folder and is_valid_id(name))
    ]


def _read_all_contents(folder: Location, as_lines: bool) -> DataFrame:
    df = _read_visible_contents(folder.spark.read, folder, as_lines)
    hidden = folder.hidden_files()
    return df.union(read_hidden_contents(folder, hidden, as_lines)) if hidden else df


def _read_visible_contents(
    reader: DataFrameReader | DataStreamReader, folder: Location, as_lines: bool
) -> DataFrame:
    reader.option("recursiveFileLookup", True)
    df = reader.load(
        folder.path, *(["text"] if as_lines else ["binaryFile", _BINARY_FILE_SCHEMA])
    )
    return df.select(
        _relative_path(folder).alias("path"),
        F.unix_millis("_metadata.file_modification_time").alias("written_ts"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value" if as_lines else "content").alias("content"),
    )


def _project_raw_columns(
    df: DataFrame, folder: Location, columns: list[str]
) -> DataFrame:
    if invalid_entries := strays(folder, columns):
        log.warning(
            "%s holds what belongs to nobody and is not read: %s",
            folder.path,
            invalid_entries,
        )
    segments = F.split("path", "/")
    source_id = F.when(F.size(segments) > 1, segments[0].try_cast("long"))
    column_exprs = {
        "run_id": source_id,
        "endpoint_id": source_id,
        "file_path": F.regexp_replace("path", "^[^/]*/", ""),
        "host": F.try_element_at(segments, F.lit(-2)),
        "metric": F.substring_index(F.element_at(segments, -1), ".", 1),
        "capture_id": F.xxhash64("path"),
        "ingest_ts": F.col("written_ts"),
        "line": F.col("content"),
        "payload": F.col("content"),
    }
    projected = df.select(
        [column_exprs.get(name, F.col(name)).alias(name) for name in columns]
    )
    return projected.dropna(subset=list(_REQUIRED_ID_COLUMNS & set(columns)))


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add per-file ``line_no`` and ``line_id``, even when a file is split across tasks."""
    ordered = lines.withColumn("read_order", F.monotonically_increasing_id())
    running_count = cumulative_agg(F.sum, 1)
    numbered = with_running_aggregates(
        ordered, ["path"], "split_start", ["read_order"], line_no=running_count
    )
    return numbered.withColumn("line_id", F.xxhash64("path", "line_no"))


def _relative_path(folder: Location) -> Column:
    depth = urlsplit(folder.uri()).path.count("/")
    prefix_pattern = f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
