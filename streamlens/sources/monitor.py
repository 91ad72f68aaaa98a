"""Parser for worker resource logs: ``vmstat`` lines with a UTC date and time appended."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.columns import evaluate_once
from streamlens.functions.numbers import INTEGER_PATTERN, matches
from streamlens.sources.tables import read_table

# vmstat columns, in output order.
COUNTER_COLUMNS = "r b swpd free buff cache si so bi bo in cs us sy id wa st".split()

_DATE_PATTERN = "[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_SAMPLE_PATTERN = f" *+(?:{INTEGER_PATTERN} ++){{{len(COUNTER_COLUMNS)}}}{_DATE_PATTERN} ++{_TIME_PATTERN} *+"


def host_samples(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the vmstat counter columns and ``sample_ts``.

    Headers, truncated lines and lines with an invalid date are dropped.
    """
    parts = F.col("_parts")
    ts_text = F.concat_ws(" ", F.slice(parts, len(COUNTER_COLUMNS) + 1, 2), F.lit("Z"))
    counters = {
        name: parts[index].cast("long") for index, name in enumerate(COUNTER_COLUMNS)
    }
    return (
        lines.filter(matches("line", _SAMPLE_PATTERN))
        .withColumn("_parts", evaluate_once(F.array_remove(F.split("line", " "), "")))
        .withColumn(
            "_time",
            evaluate_once(F.try_to_timestamp(ts_text, F.lit("MM-dd-yyyy HH:mm:ss X"))),
        )
        .filter(F.col("_time").isNotNull())
        .withColumns({**counters, "sample_ts": F.unix_millis("_time")})
        .drop("line", "_parts", "_time")
    )


def read_host_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_samples(read_table(spark, data_dir, "host_lines"))
