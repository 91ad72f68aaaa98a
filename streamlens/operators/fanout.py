"""High fan-out operators that distribute their output evenly across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.numbers import ceil_div
from streamlens.session import parallelism
from streamlens.storage import materialize

ROWS_PER_TASK = 4_000_000
CHUNKS_PER_TASK = 16
TILE_ROWS = 1024


def estimate_task_count(df: DataFrame, output_rows: int) -> int:
    """Return a task count that uses the whole cluster and limits the output rows per task."""
    return max(parallelism(df.sparkSession), output_rows // ROWS_PER_TASK)


def replicate_with_index(
    df: DataFrame, count_col: str, index_col: str, estimated_rows: int | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Large counts are split into chunks that are shuffled before being exploded, so tasks stay
    balanced even if one row dominates the output. ``estimated_rows`` is the approximate output
    size; without it, ``df`` is scanned twice.
    """
    df = df.filter(F.col(count_col) > 0)
    total_rows = estimated_rows or df.agg(F.sum(count_col)).first()[0] or 0
    n_tasks = estimate_task_count(df, total_rows)
    chunk_size = max(total_rows // (n_tasks * CHUNKS_PER_TASK), 1)
    chunk_start = F.col("_first")
    last_idx = F.col(count_col).cast("long") - 1
    return (
        df.withColumn(
            "_first", F.explode(F.sequence(F.lit(0), last_idx, F.lit(chunk_size)))
        )
        .repartition(n_tasks)
        .withColumn(
            index_col,
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + (chunk_size - 1), last_idx)
                )
            ),
        )
        .drop("_first")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column."""
    return replicate_with_index(df, count_col, "_copy").drop(count_col, "_copy")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a skew-resistant many-to-many inner join, for when every matching pair is needed.

    Spark detects join skew by input size, so it misses keys with few input rows but a very large
    output. Keys with more than ``tile_rows`` rows on either side are salted into a grid of tiles
    that are joined independently. All other keys use a regular join.
    """
    tagged_keys_df = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    hot_keys_df = materialize(
        tagged_keys_df.groupBy(*keys)
        .agg(
            ceil_div(F.count_if("_left"), tile_rows).alias("_height"),
            ceil_div(F.count_if(~F.col("_left")), tile_rows).alias("_width"),
        )
        .filter(F.col("_height") * F.col("_width") > 1)
    )
    n_tiles = hot_keys_df.agg(F.sum(F.col("_height") * F.col("_width"))).first()[0]
    if not n_tiles:
        return left.join(right, list(keys))

    tile_keys = [*keys, "_row", "_column"]
    n_tasks = estimate_task_count(left, n_tiles * tile_rows**2)

    def exclude_hot_keys(df: DataFrame) -> DataFrame:
        return df.join(hot_keys_df, list(keys), "left_anti")

    def assign_tiles(
        df: DataFrame,
        salt_col: str,
        salt_count_col: str,
        replica_col: str,
        replica_count_col: str,
    ) -> DataFrame:
        # Salt randomly to spread even identical rows, and materialize so retries see the same salt.
        salted_df = df.join(hot_keys_df, list(keys)).withColumn(
            salt_col, F.floor(F.rand() * F.col(salt_count_col))
        )
        return (
            materialize(salted_df)
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(replica_count_col) - 1)),
            )
            .drop("_height", "_width")
            .repartition(n_tasks, *tile_keys)
        )

    left_tiles_df = assign_tiles(left, "_row", "_height", "_column", "_width")
    right_tiles_df = assign_tiles(right, "_column", "_width", "_row", "_height")
    joined_tiles_df = left_tiles_df.join(right_tiles_df.hint("merge"), tile_keys).drop(
        "_row", "_column"
    )
    return (
        exclude_hot_keys(left)
        .join(exclude_hot_keys(right), list(keys))
        .unionByName(joined_tiles_df)
    )
