"""Plain Parquet tables supporting append, merge and partition overwrite."""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamlens.session import defaults, parallelism
from streamlens.storage import Location, OwnedFolder

# Adjacent ids are active at about the same time, so a merge touches few id-range partitions.
IDS_PER_PARTITION = 4096
MAX_PARTITIONS = 4096
WRITERS_PER_PARTITION = 8
# Compact a part with all newer parts once their combined size reaches this multiple of its size.
MERGE_RATIO = 3.5

_VERSION_MARKER = "_version-"


def replacing(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_cols)


def clear_partitions(
    partitions: DataFrame, table: Location, template: DataFrame, format: str
) -> None:
    """Truncate the given partitions, since :func:`replacing` skips those with no new rows.

    ``partitions`` contains only the partition column. ``template`` supplies the table schema.
    """
    (partition_col,) = partitions.columns
    empty_df = create_local_df(table.spark, [], template.drop(partition_col).schema)
    for (value,) in partitions.toLocalIterator():
        empty_df.write.save(
            (table / f"{partition_col}={value}").path, format, "overwrite"
        )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples as a local relation, which needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_partitioned(
    location: Location, format: str, schema: str | None, **options
) -> DataFrame:
    """Read a partitioned table. If ``schema`` is given, a missing table is treated as empty."""
    spark = location.spark
    if schema and not location.exists():
        return create_local_df(spark, [], schema)
    # By default, partition discovery launches one task per directory.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }
    with defaults(spark, settings):
        return spark.read.load(location.path, format, schema, **options)


class BatchTable:
    """An append-only table with one partition per micro-batch."""

    def __init__(self, location: Location, schema: str | None = None):
        self.location = location
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored rows."""
        batch_path = (self.location / f"batch={batch_id}").path
        df.write.mode("overwrite").parquet(batch_path)
        return self.location.spark.read.schema(df.schema).parquet(batch_path)

    def read(self) -> DataFrame:
        return read_partitioned(self.location, "parquet", self.schema).drop("batch")


class _Part(NamedTuple):
    first_batch: int
    last_batch: int
    folder: Location


class CompactedTable:
    """A table holding the result of applying ``compact_fn`` to all added micro-batches.

    Each batch is compacted and stored as a part. Reads apply ``compact_fn`` across the parts, so
    it must be able to merge its own output. Small parts are merged once their combined size is
    large relative to the preceding part (see ``MERGE_RATIO``). This keeps write amplification
    logarithmic and the number of active parts low.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        compact_fn: Callable[[DataFrame], DataFrame],
    ):
        self.location = location
        self.schema = schema
        self.condense = compact_fn
        self._written: dict[str, OwnedFolder] = {}

    def read(self) -> DataFrame:
        parts = self._parts()
        return self.condense(self._rows(parts)) if len(parts) > 1 else self._rows(parts)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch and compact if needed. Replaying a batch is a no-op."""
        parts = self._parts()
        if parts and batch_id <= parts[-1].last_batch:
            return
        parts.append(self._write(df, batch_id, batch_id))
        sizes = [part.folder.size() for part in parts]
        for index, size in enumerate(sizes[:-1]):
            if sum(sizes[index:]) >= MERGE_RATIO * size:
                self._write(
                    self._rows(parts[index:]), parts[index].first_batch, batch_id
                )
                # Retain parts written before a restart, as they may still have active readers.
                for path in self._written.keys() & {
                    part.folder.path for part in parts[index:]
                }:
                    self._written.pop(path).remove()
                return

    def _parts(self) -> list[_Part]:
        """Return the committed parts not superseded by compaction, oldest first."""
        matches = (
            re.match(r"batches-(\d+)-(\d+)-.*", name) for name in self.location.names()
        )
        candidates = [
            _Part(int(m[1]), int(m[2]), self.location / m[0]) for m in matches if m
        ]
        parts: list[_Part] = []
        for part in sorted(
            candidates, key=lambda part: (part.first_batch, -part.last_batch)
        ):
            if (
                not parts or part.first_batch > parts[-1].last_batch
            ) and part.folder.is_complete():
                parts.append(part)
        return parts

    def _rows(self, parts: list[_Part]) -> DataFrame:
        spark = self.location.spark
        paths = [part.folder.path for part in parts]
        if not parts:
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, first_batch: int, last_batch: int) -> _Part:
        folder = OwnedFolder(self.location, f"batches-{first_batch}-{last_batch}")
        self.condense(df).write.parquet(folder.path, "append")
        folder.mark_complete()
        self._written[folder.path] = folder
        return _Part(first_batch, last_batch, folder)


class MergedTable:
    """A partitioned Parquet table, stored under ``rows``, that supports partition-level merges.

    Each merge is staged next to the table and then published. An interrupted merge is recovered
    by the next one, so existing rows are never lost. Concurrent writers are not supported.
    ``partition`` is taken modulo ``MAX_PARTITIONS``, so distant values may share a directory.
    """

    def __init__(self, location: Location, schema: str, partition: Column):
        self.location = location
        self.schema = schema
        self.partition = F.pmod(partition.cast("long"), F.lit(MAX_PARTITIONS))
        self._rows = location / "rows"

    def read(self) -> DataFrame:
        return self._partitions().drop("bucket")

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
        outdated: Column | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing rows, changes)``.

        Existing rows matching ``outdated`` are dropped first, across all partitions. The initial
        load writes ``changes`` as is. Replaying an already merged ``version`` is a no-op.
        """
        self.recover()
        current_version = self._version()
        version = current_version + 1 if version is None else version
        outdated = F.lit(False) if outdated is None else outdated
        if current_version < 0:
            self._copy_in(changes)
            self._set_version(version)
        elif version > current_version:
            with self.location.scratch(f"staged-{version}") as staging_dir:
                changes.write.parquet((staging_dir / "changes").path)
                changes = read_partitioned(
                    staging_dir / "changes", "parquet", self.schema
                )
                affected = changes.unionByName(self.read().where(outdated))
                bucket_rows = affected.select(self.partition).distinct().collect()
                existing = self._partitions().where(
                    F.col("bucket").isin([row[0] for row in bucket_rows])
                )
                merged = merge_fn(existing.where(~outdated).drop("bucket"), changes)
                merged.write.parquet((staging_dir / "merged").path)
                affected_buckets = create_local_df(
                    self.location.spark, bucket_rows, "bucket long"
                )
                affected_buckets.write.parquet((staging_dir / "buckets").path)
                staging_dir.mark_complete()
                self._publish(staging_dir, version)

    def recover(self) -> None:
        """Complete a staged merge that was interrupted during publishing."""
        next_version = self._version() + 1
        for name in self.location.names():
            if (
                name.startswith(f"staged-{next_version}-")
                and (self.location / name).is_complete()
            ):
                self._publish(self.location / name, next_version)

    def _partitions(self) -> DataFrame:
        return read_partitioned(self._rows, "parquet", f"{self.schema}, bucket long")

    def _publish(self, staging_dir: Location, version: int) -> None:
        merged = read_partitioned(staging_dir / "merged", "parquet", self.schema)
        affected_buckets = read_partitioned(
            staging_dir / "buckets", "parquet", "bucket long"
        )
        self._copy_in(merged)
        empty_buckets = affected_buckets.subtract(
            merged.select(self.partition).distinct()
        )
        clear_partitions(empty_buckets, self._rows, merged, "parquet")
        self._set_version(version)

    def _copy_in(self, df: DataFrame) -> None:
        """Overwrite partitions, salting each across writers. Spark splits large ones further."""
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(WRITERS_PER_PARTITION))
        salted = df.withColumns({"bucket": self.partition, "_writer": salt})
        rebalanced = salted.hint("rebalance", "bucket", "_writer").drop("_writer")
        replacing(rebalanced, "bucket").parquet(self._rows.path)

    def _version(self) -> int:
        markers = [
            name for name in self.location.names() if name.startswith(_VERSION_MARKER)
        ]
        return max(
            (int(name.removeprefix(_VERSION_MARKER)) for name in markers), default=-1
        )

    def _set_version(self, version: int) -> None:
        previous_version = self._version()
        marker = self.location / f"{_VERSION_MARKER}{version}"
        if previous_version < 0:
            marker.write_text()
        else:
            (self.location / f"{_VERSION_MARKER}{previous_version}").move_to(marker)
