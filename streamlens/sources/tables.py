"""Fixed schemas and readers for the lab's source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.functions.numbers import is_finite
from streamlens.sources.files import (
    create_file_stream_reader,
    read_raw,
    strays,
    stream_raw,
)
from streamlens.storage import Location

SCHEMAS = {
    "ad_events": """
        event_id long, endpoint_id long, seq long, geo string, price double, ts long,
        ingest_ts long""",
    "wire_lines": "line_id long, endpoint_id long, ingest_ts long, line string",
    "binary_captures": "capture_id long, endpoint_id long, ingest_ts long, payload binary",
    "endpoints": """
        endpoint_id long, host string, port int, port_index int, profile string,
        key_fraction double, planned_count long, burst int, sleep_ms int, spike_interval int,
        spike_magnitude int, log_interval int, queue_limit int, start_ts long""",
    "geo_codes": "geo string, geo_index long",
    "job_configs": """
        config_id long, usecase string, window_ms int, slide_ms int, batch_ms int,
        use_window boolean, filter_factor int""",
    "join_legs": """
        leg_id long, match_id long, side string, ingest_ts long, geo string, price double,
        channel string""",
    "bench_runs": """
        run_id long, engine string, usecase string, window_ms int, slide_ms int, workers int,
        worker_hosts array<string>, offered_rate long, start_ts long, end_ts long,
        overloaded boolean""",
    "result_lines": "run_id long, file_path string, line_no long, line string",
    "latency_lines": "run_id long, ingest_ts long, line string",
    "stat_lines": """
        run_id long, host string, metric string, written_ts long, line_no long, line string""",
    "host_lines": "host string, line_no long, line string",
    "events": "event_id long, ts timestamp, user_id long, event_type string, value double",
}
RAW_TABLES = [name for name in SCHEMAS if name.endswith(("_lines", "_captures"))]


class Table:
    """A source table backed by the Parquet file or directory ``<data_dir>/<name>.parquet``.

    If it is missing, line and capture tables fall back to the raw files in ``<data_dir>/<name>``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.spark = spark
        self.schema = StructType.fromDDL(SCHEMAS[name])
        parquet_location = Location(spark, f"{data_dir}/{name}.parquet")
        self._is_raw = name in RAW_TABLES and not parquet_location.exists()
        self.location = (
            Location(spark, f"{data_dir}/{name}") if self._is_raw else parquet_location
        )

    def read(self) -> DataFrame:
        if self._is_raw:
            return read_raw(self.location, self.schema.names)
        return self.spark.read.schema(self.schema).parquet(self.location.path)

    def written_ts(self) -> Column:
        """Return the file modification time for rows from :meth:`read`.

        Streaming reads process files in this order.
        """
        if self._is_raw:
            return F.col("ingest_ts")
        return F.unix_millis("_metadata.file_modification_time")

    def stream(self, **options) -> DataFrame:
        """Read the table as a stream, passing ``options`` to Spark's file source."""
        if self._is_raw:
            return stream_raw(self.location, self.schema.names, **options)
        path = self.location.path
        if self.location.is_file():
            # The file source requires a directory or glob, so use a glob matching only this file.
            parent, _, filename = path.rpartition("/")
            path = f"{parent}/{{{filename}}}"
        return (
            create_file_stream_reader(self.spark, **options)
            .schema(self.schema)
            .parquet(path)
        )

    def has_hidden_files(self) -> bool:
        """Check for hidden raw files, which :meth:`read` includes but :meth:`stream` skips."""
        return self._is_raw and bool(self.location.hidden_files())

    def strays(self) -> list[str]:
        """List raw files and directories skipped for lacking a valid run, endpoint or host."""
        return strays(self.location, self.schema.names) if self._is_raw else []


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Table(spark, data_dir, name).read()


def complete(events: DataFrame) -> DataFrame:
    """Return the events valid for windowing: non-null ``geo`` and ``ts``, and finite ``price``."""
    return events.filter(
        F.col("geo").isNotNull() & F.col("ts").isNotNull() & is_finite("price")
    )


def read_complete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete(read_table(spark, data_dir, "ad_events"))


def read_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read business events with non-null ``user_id`` and ``ts`` (as UTC epoch milliseconds)."""
    events = read_table(spark, data_dir, "events")
    valid_events = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return valid_events.withColumn("ts", F.unix_millis("ts"))
