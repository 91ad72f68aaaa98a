"""The senders' per-second series files: ``second,count`` lines per run, host and metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.columns import evaluate_once
from streamlens.functions.numbers import INTEGER_PATTERN, matches
from streamlens.sources.tables import read_table

METRICS = ("created", "sent", "queued")
FILE_KEYS = ["run_id", "host", "metric"]


def parse_series_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``epoch_sec`` and ``amount``; both are null for malformed lines."""
    valid_line = F.when(
        matches("line", f"{INTEGER_PATTERN},{INTEGER_PATTERN}"), F.col("line")
    )
    fields = {
        "epoch_sec": F.substring_index("line", ",", 1).cast("long"),
        "amount": F.substring_index("line", ",", -1).cast("long"),
    }
    return (
        lines.withColumn("line", evaluate_once(valid_line))
        .withColumns(fields)
        .drop("line")
    )


def deduplicate_series(parsed: DataFrame) -> DataFrame:
    """Keep the last line for each second from the latest version of each file.

    Malformed lines collapse into one row with a null ``epoch_sec``, so that a version with no
    valid lines still supersedes older versions.
    """
    latest_versions = parsed.groupBy(*FILE_KEYS).agg(
        F.max("written_ts").alias("written_ts")
    )
    return (
        parsed.join(latest_versions, [*FILE_KEYS, "written_ts"], "left_semi")
        .groupBy(*FILE_KEYS, "epoch_sec")
        .agg(
            F.max("written_ts").alias("written_ts"),
            F.max("line_no").alias("line_no"),
            F.max_by("amount", "line_no").alias("amount"),
        )
    )


def current_samples(lines: DataFrame) -> DataFrame:
    """Return one ``amount`` per run, host, metric and second from each file's latest version."""
    samples = deduplicate_series(parse_series_lines(lines)).filter(
        F.col("epoch_sec").isNotNull()
    )
    return samples.select(*FILE_KEYS, "epoch_sec", "amount")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_samples(read_table(spark, data_dir, "stat_lines"))


def select_queue_sizes(samples: DataFrame) -> DataFrame:
    """Return the ``queued`` samples as ``run_id, host, epoch_sec, queued``."""
    queued = samples.filter(F.col("metric") == "queued")
    return queued.select("run_id", "host", "epoch_sec", F.col("amount").alias("queued"))
