"""Parsers for latency feeds: text with one integer millisecond value per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.numbers import parse_integer


def parse_latency_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``line`` into ``latency_ms``. Invalid values become null, or raise if ``strict``."""
    latency = parse_integer("line")
    if strict:
        latency = F.coalesce(
            latency, F.raise_error(F.format_string("not a latency: %s", "line"))
        )
    return lines.withColumn("latency_ms", latency).drop("line")


def latencies_of(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``lines`` and return only the rows with a valid latency."""
    return parse_latency_lines(lines, strict).filter(F.col("latency_ms").isNotNull())
