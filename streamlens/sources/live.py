"""Streaming text sources backed by directories or sockets."""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sources.files import create_file_stream_reader


def read_line_stream(spark: SparkSession, uri: str) -> DataFrame:
    """Read an unbounded stream of ``line`` rows from a directory or ``tcp://host:port``.

    Spark reads a socket on a single node and cannot replay it after a failure, so use sockets for
    testing only. The jobs also accept any other streaming source with a ``line`` column.
    """
    parsed = urlsplit(uri)
    if parsed.scheme == "tcp":
        lines = spark.readStream.load(
            format="socket", host=parsed.hostname, port=parsed.port
        )
    else:
        lines = create_file_stream_reader(spark).text(uri, recursiveFileLookup=True)
    return lines.select(F.col("value").alias("line"))


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union ``sources``, setting ``endpoint_id`` to each source's index in the list."""
    if not sources:
        raise ValueError("at least one source is needed")
    tagged = (
        df.withColumn("endpoint_id", F.lit(index).cast("long"))
        for index, df in enumerate(sources)
    )
    return reduce(DataFrame.unionByName, tagged)
