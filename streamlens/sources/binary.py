"""The binary wire format: 16-byte big-endian records of key (int32), price (int32), ts (uint64)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.numbers import int_div

RECORD_BYTES = 16


def decode_records(captures: DataFrame) -> DataFrame:
    """Decode ``payload`` into one ``record_no, geo_index, price, ts`` row per complete record.

    A trailing partial record is ignored. ``ts`` is null if it overflows a signed long.
    Supports both batch and streaming DataFrames.
    """
    last_record_no = int_div(F.octet_length("payload"), RECORD_BYTES) - 1
    return (
        captures.filter(F.octet_length("payload") >= RECORD_BYTES)
        .withColumn(
            "record_no", F.explode(F.sequence(F.lit(0).cast("long"), last_record_no))
        )
        .withColumns(
            {
                "geo_index": _decode_int32(0),
                "price": _decode_int32(4),
                "ts": _decode_unsigned(8, 8),
            }
        )
        .drop("payload")
    )


def _decode_unsigned(offset: int, num_bytes: int) -> Column:
    start = (F.col("record_no") * RECORD_BYTES + offset + 1).cast("int")
    return F.conv(F.hex(F.substring("payload", start, num_bytes)), 16, 10).try_cast(
        "long"
    )


def _decode_int32(offset: int) -> Column:
    return F.shiftright(F.shiftleft(_decode_unsigned(offset, 4), 32), 32).cast("int")
