"""Many-to-one joins against a lookup table, such as joining events to their endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
SALT_BUCKETS = 16

_FIELD_BYTES = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a batch or streaming ``df`` to a ``lookup_df`` of numeric and string columns.

    The lookup table is scanned to estimate its size and broadcast if it is small. Otherwise the
    join key is salted with a hash of the ``spread_by`` column of ``df``. A plain join would leave a
    hot key in one task, because Spark does not split a skewed join that is followed by an
    aggregation on the same key.
    """
    if _estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), join_key, how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS)).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.lit(list(range(SALT_BUCKETS))))
    )
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"], how).drop(
        "_salt"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Scan a materialized ``df`` of numbers and strings and add a broadcast hint if it is small."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= MAX_BROADCAST_BYTES else df


def _estimate_size_bytes(df: DataFrame) -> int:
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return (
        df.agg(F.sum(sum(string_sizes, F.lit(_FIELD_BYTES * len(df.columns))))).first()[
            0
        ]
        or 0
    )
