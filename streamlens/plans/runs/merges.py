"""Consolidation of per-host run output files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.numbers import floor_div
from streamlens.session import parallelism
from streamlens.sinks.tables import (
    IDS_PER_PARTITION,
    MergedTable,
    read_partitioned,
    clear_partitions,
    replacing,
)
from streamlens.sinks.text import NO_CHECKSUM_FILES
from streamlens.sources.results import (
    FIELD_TYPES,
    PAIR_CSV,
    RESULT_LAYOUTS,
    Layout,
    parse_result_lines,
)
from streamlens.sources.series import METRICS, deduplicate_series, parse_series_lines
from streamlens.sources.tables import Table, read_table
from streamlens.storage import Location, materialize, new_temp_path

# Multiline CSV files are not splittable, so large runs are written as multiple files.
LINES_PER_FILE = 100_000
UNREADABLE_BUCKETS = 256
CSV_BYTES_PER_TASK = 64 * 1024 * 1024

_LINE_SCHEMA = {"run_id": "long", "file_path": "string", "line_no": "long"}
_RESULT_SCHEMA = {**_LINE_SCHEMA, "layout": "string", **FIELD_TYPES}
_SAMPLE_SCHEMA = """
    run_id long, host string, metric string, epoch_sec long, written_ts long, line_no long,
    amount long"""

# Strings must round-trip exactly, including whitespace, quotes and line breaks.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def merge_results(
    lines: DataFrame, folder: str, layouts: tuple[Layout, ...] = RESULT_LAYOUTS
) -> DataFrame:
    """Parse ``lines``, write the results as CSV partitioned by run, and return all stored results.

    Each input run's partition in ``results`` is overwritten. Committed lines that match none of the
    ``layouts`` replace that run's existing rows in the ``unreadable`` table.
    """
    spark = lines.sparkSession
    location = Location(spark, folder)
    is_result = F.col("layout").isNotNull()

    with location.scratch("parsed") as staging:
        parsed = parse_result_lines(lines, layouts)
        pruned = parsed.withColumn("line", F.when(~is_result, F.col("line")))
        pruned.write.parquet(staging.path, "append")
        staged_rows = spark.read.schema(pruned.schema).parquet(staging.path)
        run_ids = _distinct_run_ids(lines)
        _replace_unreadable(
            staged_rows.filter(~is_result), run_ids, location / "unreadable"
        )
        _replace_results(staged_rows.filter(is_result), run_ids, location / "results")
    return _read_results(location / "results")


@job
def merge_result_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    with_pairs: bool = False,
) -> DataFrame:
    """Merge each run's output files, in any of three layouts, into one typed CSV dataset.

    ``with_pairs`` adds a fourth layout, the ``latency_ms,max_ts`` lines of the incremental join.
    Raw files and directories that match no run are listed in ``strays.txt``.
    """
    table = Table(spark, data_dir, "result_lines")
    folder = folder or new_temp_path(spark, "merged")
    merged = merge_results(
        table.read(), folder, RESULT_LAYOUTS + (PAIR_CSV,) * with_pairs
    )
    unmatched_paths = "".join(f"{name}\n" for name in table.strays())
    (Location(spark, folder) / "strays.txt").write_text(unmatched_paths)
    return merged


def merge_series(lines: DataFrame, folder: str) -> DataFrame:
    """Upsert a batch of series files into the table at ``folder`` and return per-second metrics.

    A newer version of a file replaces all of its older values, so the merge is idempotent and
    batches may arrive in any order.
    """
    location = Location(lines.sparkSession, folder)
    table = MergedTable(
        location, _SAMPLE_SCHEMA, floor_div("run_id", IDS_PER_PARTITION)
    )
    batch = deduplicate_series(
        parse_series_lines(lines.filter(F.col("metric").isin(*METRICS)))
    )
    table.merge(
        batch,
        lambda existing, updates: deduplicate_series(existing.unionByName(updates)),
    )

    metric, amount = F.col("metric"), F.col("amount")
    pivoted_metrics = (
        F.max(F.when(metric == name, amount)).alias(name) for name in METRICS
    )
    samples = table.read().filter(F.col("epoch_sec").isNotNull())
    return samples.groupBy("run_id", "host", "epoch_sec").agg(*pivoted_metrics)


@job
def merge_stat_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the senders' per-second series files into one metrics table."""
    lines = read_table(spark, data_dir, "stat_lines")
    return merge_series(lines, folder or new_temp_path(spark, "metrics"))


def _replace_results(results: DataFrame, run_ids: DataFrame, table: Location) -> None:
    rows = results.select(*_RESULT_SCHEMA)
    if table.exists():
        stale_partitions = (
            _distinct_run_ids(_read_results(table))
            .intersect(run_ids)
            .subtract(_distinct_run_ids(rows))
        )
        clear_partitions(materialize(stale_partitions), table, rows, "csv")
    # Colocate a run's small files. Salt the later chunks of large files to spread them over tasks.
    chunk_index = floor_div("line_no", LINES_PER_FILE)
    salted = rows.withColumn(
        "_piece", F.when(chunk_index > 0, F.xxhash64("file_path", chunk_index))
    )
    writer = replacing(
        salted.hint("rebalance", "run_id", "_piece").drop("_piece"), "run_id"
    )
    writer.options(maxRecordsPerFile=LINES_PER_FILE, **NO_CHECKSUM_FILES)
    writer.save(table.path, "csv", **_LOSSLESS_CSV_OPTIONS)


def _replace_unreadable(lines: DataFrame, run_ids: DataFrame, table: Location) -> None:
    """Overwrite the stored unparseable lines for ``run_ids``.

    Most runs have only a few, so adjacent runs share a partition to avoid small files.
    """
    bucket = F.pmod(floor_div("run_id", IDS_PER_PARTITION), F.lit(UNREADABLE_BUCKETS))
    rows = lines.select(*_LINE_SCHEMA, "line", bucket.alias("bucket"))
    if table.exists():
        existing = read_partitioned(table, "parquet", rows.schema.toNullable().toDDL())
        affected = existing.join(
            run_ids.select(bucket.alias("bucket")).distinct(), "bucket", "left_semi"
        )
        rows = rows.unionByName(
            materialize(affected.join(run_ids, "run_id", "left_anti"))
        )
        stale_partitions = affected.select("bucket").subtract(
            rows.select("bucket").distinct()
        )
        clear_partitions(materialize(stale_partitions), table, rows, "parquet")
    replacing(rows.hint("rebalance", "bucket"), "bucket").parquet(table.path)


def _distinct_run_ids(df: DataFrame) -> DataFrame:
    return df.select("run_id").distinct()


def _read_results(location: Location) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_SCHEMA.items()
    )
    results = read_partitioned(location, "csv", schema, **_LOSSLESS_CSV_OPTIONS)
    if location.exists():
        results = results.coalesce(_estimate_read_tasks(location))
    # The CSV reader parses empty strings as null, so restore them.
    restored_strings = {
        "file_path": F.coalesce("file_path", F.lit("")),
        "geo": F.coalesce("geo", F.when(F.col("event_count").isNotNull(), "")),
    }
    return results.withColumns(restored_strings).select(*_RESULT_SCHEMA)


def _estimate_read_tasks(table: Location) -> int:
    """Estimate the number of read tasks, assuming every file is the size of the largest.

    By default, Spark starts a task for every few files.
    """
    cores = parallelism(table.spark)
    files = read_partitioned(table, "binaryFile", None).coalesce(cores)
    (estimated_bytes,) = files.agg(F.count("*") * F.zeroifnull(F.max("length"))).first()
    return max(cores, estimated_bytes // CSV_BYTES_PER_TASK)
