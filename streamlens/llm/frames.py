"""DataFrame utilities shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
)

from streamlens.functions.columns import ColumnLike
from streamlens.llm.key_filter import USEFUL_KEYS, KeyFilter
from streamlens.session import SHUFFLE_CLEANUP_SETTINGS, defaults
from streamlens.storage import Location, new_temp_path, get_shared_folder

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

_FIELD_BYTES = 16
_SAMPLE_HASH_RANGE = 1 << 62

Store = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new table in shared storage and read it back. Survives executor loss."""
    return _written(rows, new_temp_path(rows.sparkSession, name))


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with Location(spark, f"{get_shared_folder(spark)}/streamlens").scratch(
        name
    ) as folder:
        table_ids = count()
        yield lambda rows: _written(rows, f"{folder.path}/{next(table_ids)}")


@contextmanager
def step_tables(spark: SparkSession, name: str) -> Iterator[Store]:
    """Like :func:`scratch_tables`, but also clean up shuffle files after each table is written."""
    with scratch_tables(spark, name) as write:

        def store(rows: DataFrame) -> DataFrame:
            with defaults(spark, SHUFFLE_CLEANUP_SETTINGS):
                return write(rows)

        yield store


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a join strategy hint to a materialized table for use on the right side of a join.

    Small tables are broadcast and larger ones use a sort-merge join. Neither side is then
    pre-partitioned, so adaptive query execution can split partitions skewed by a hot key.
    """
    return table.hint(choose_join_hint(table))


def choose_join_hint(table: DataFrame) -> str:
    estimated_bytes = (
        table.agg(F.sum(sum(map(_estimate_field_bytes, table.schema.fields)))).first()[
            0
        ]
        or 0
    )
    return "broadcast" if estimated_bytes <= MAX_BROADCAST_BYTES else "merge"


def sparse_join(
    rows: DataFrame, table: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or semi join with a materialized ``table`` when most ``rows`` have no match.

    If the table is too large to broadcast, a Bloom filter on ``join_keys`` drops nearly all
    unmatched rows before the shuffle. The join keys must have the same types on both sides.
    """
    hint = choose_join_hint(table)
    key_hash = F.xxhash64(*join_keys)
    if _should_prefilter(table, hint):
        rows = KeyFilter(table, key_hash).possible(
            rows, F.xxhash64(*(rows[key] for key in join_keys))
        )
    return rows.join(table.hint(hint), list(join_keys), how)


def _should_prefilter(table: DataFrame, hint: str) -> bool:
    return hint != "broadcast" and table.count() <= USEFUL_KEYS


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return F.lit(_FIELD_BYTES)
    is_string_or_binary = isinstance(field.dataType, (StringType, BinaryType))
    content = F.col(field.name) if is_string_or_binary else F.to_json(field.name)
    return F.zeroifnull(F.octet_length(content)) + _FIELD_BYTES


def bounded_sample(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample the ``limit`` rows with the smallest hash of ``keys``, regardless of partitioning.

    Rows are deduplicated by key. A prefilter on the hash keeps about twice the limit, so the
    shuffle size does not grow with the input.
    """
    sample_hash = F.pmod(F.xxhash64(*keys), F.lit(_SAMPLE_HASH_RANGE))
    n_distinct = rows.agg(F.approx_count_distinct(sample_hash)).first()[0]
    fraction = min(1.0, (2 * limit + 100) / max(n_distinct, 1))
    sampled = rows.withColumn("_draw", sample_hash).filter(
        F.col("_draw") < int(fraction * _SAMPLE_HASH_RANGE)
    )
    return sampled.dropDuplicates(["_draw"]).orderBy("_draw").limit(limit).drop("_draw")


def text_hash(text: ColumnLike = "text") -> Column:
    """Hash ``text`` to distinguish texts whose ``doc_id`` is the same or null."""
    return F.xxhash64(text).alias("text_hash")


def document_join_condition(documents: DataFrame, findings: DataFrame) -> Column:
    """Match documents to materialized findings on ``doc_id`` (null-safe) and ``text_hash``."""
    same_id = documents["doc_id"].eqNullSafe(findings["doc_id"])
    return same_id & (F.xxhash64(documents["text"]) == findings["text_hash"])


def only(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents present in the materialized ``findings``, preserving all columns."""
    finding_keys, bloom_filter = _prepare_findings_join(findings)
    if bloom_filter:
        documents = bloom_filter.possible(documents, F.xxhash64(documents["text"]))
    return documents.join(
        finding_keys, document_join_condition(documents, finding_keys), "left_semi"
    )


def exclude_documents(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents absent from the materialized ``findings``, preserving all columns.

    If the findings are too large to broadcast, the documents are scanned twice so that only those
    that pass the Bloom filter are shuffled.
    """
    finding_keys, bloom_filter = _prepare_findings_join(findings)
    if not bloom_filter:
        return documents.join(
            finding_keys, document_join_condition(documents, finding_keys), "left_anti"
        )
    key_hash = F.xxhash64(documents["text"])
    candidates = bloom_filter.possible(documents, key_hash)
    false_positives = candidates.join(
        finding_keys, document_join_condition(candidates, finding_keys), "left_anti"
    )
    return bloom_filter.ruled_out(documents, key_hash).union(false_positives)


def _prepare_findings_join(findings: DataFrame) -> tuple[DataFrame, KeyFilter | None]:
    """Return the findings' join keys with a join hint, and a text hash Bloom filter if useful."""
    finding_keys = findings.select("doc_id", "text_hash")
    hint = choose_join_hint(finding_keys)
    bloom_filter = (
        KeyFilter(finding_keys, F.col("text_hash"))
        if _should_prefilter(finding_keys, hint)
        else None
    )
    return finding_keys.hint(hint), bloom_filter
