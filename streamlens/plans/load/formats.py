"""Convert stored events to and from the wire formats."""

from pyspark.sql import DataFrame, SparkSession

from streamlens.catalog import job
from streamlens.sources.binary import decode_records
from streamlens.sources.tables import read_complete_events, read_table
from streamlens.sources.wire import format_wire_line
from streamlens.storage import materialize, new_temp_path


@job
def encode_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Serialize complete events to the text wire format and write them to ``lines`` for replay."""
    events = read_complete_events(spark, data_dir)
    lines = materialize(
        events.select("event_id", "endpoint_id", format_wire_line().alias("line"))
    )
    lines.select("line").write.text(
        f"{folder or new_temp_path(spark, 'encoded')}/lines"
    )
    return lines


@job
def scan_binary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary wire format captures into typed events."""
    return decode_records(read_table(spark, data_dir, "binary_captures")).drop(
        "ingest_ts"
    )
