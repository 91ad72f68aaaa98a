"""End-to-end benchmark of the incremental join, evaluated from its output files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.operators.quantiles import (
    TAIL_QUANTILES,
    as_percents,
    compute_exact_summary,
    unpivot_quantiles,
    count_values,
)
from streamlens.operators.windows import STANDARD_WINDOWS
from streamlens.plans.runs.merges import merge_results
from streamlens.sources.files import read_lines
from streamlens.sources.results import PAIR_CSV
from streamlens.sources.tables import read_table
from streamlens.storage import Location
from streamlens.streaming.closed_windows import create_wire_event_stream
from streamlens.streaming.settings import RunSettings
from streamlens.streaming.workloads import JOIN, TOPOLOGY

_INCREMENTAL_JOIN_SETTINGS = {
    "benchmarking.usecase": JOIN,
    "benchmarking.style": TOPOLOGY,
}
_DEFAULTS = {
    "slidingwindow.length": STANDARD_WINDOWS.length_ms,
    "slidingwindow.slide": STANDARD_WINDOWS.slide_ms,
}


@job
def join_run_evaluation(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping | None = None,
    quantiles: Sequence[float] = TAIL_QUANTILES,
    **options,
) -> DataFrame:
    """Run the incremental join, merge its latency files, and report their exact quantiles.

    ``settings`` uses the keys of a settings file and may set the output folder, file size limit,
    flush interval and window. Invalid quantiles are rejected before the run starts.
    """
    as_percents(quantiles)
    config = RunSettings.of(
        {**_DEFAULTS, **(settings or {}), **_INCREMENTAL_JOIN_SETTINGS}
    )
    base_options = {"folder": config.output, "trigger_ms": config.workload.flush_ms}
    options = {
        name: value for name, value in base_options.items() if value is not None
    } | options
    run, _ = create_wire_event_stream(
        spark, data_dir, **{"strict": config.workload.strict, **options}
    )
    config.workload.execute(run, read_table(spark, data_dir, "endpoints"))
    return evaluate_join_run(spark, run.folder.path, quantiles)


def evaluate_join_run(
    spark: SparkSession, folder: str, quantiles: Sequence[float] = TAIL_QUANTILES
) -> DataFrame:
    """Return one row per quantile of the ``latency_ms,max_ts`` lines in a run's ``text`` folder.

    The lines are first merged into the run's ``merged`` folder as run 0. The join is not rerun.
    """
    percents = as_percents(quantiles)
    run_folder = Location(spark, folder)
    lines = read_lines(run_folder / "text").withColumn("run_id", F.lit(0).cast("long"))
    merged = merge_results(lines, (run_folder / "merged").path, (PAIR_CSV,))
    summary = compute_exact_summary(
        count_values(merged, [], "latency_ms"), [], percents
    )
    result_count = F.zeroifnull("value_count").alias("result_count")
    quantile_rows = summary.select(result_count, unpivot_quantiles(percents))
    return quantile_rows.select("quantile", "result_count", "latency_ms")
