"""Timestamps for planned events: one burst per sleep interval, at a steady rate or with spikes."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.numbers import ceil_div, floor_div, int_div
from streamlens.operators.fanout import replicate_with_index
from streamlens.sources.tables import read_table

# Spiky load is generated in chunks of at most this many events, each with its own initial state.
EVENTS_PER_CHUNK = 16_384


def scheduled_time() -> Column:
    """Return the creation timestamp of event ``seq`` for a steady-rate endpoint."""
    return F.col("start_ts") + floor_div("seq", "burst") * F.col("sleep_ms")


def has_spikes() -> Column:
    return (F.zeroifnull("spike_interval") != 0) & (
        F.zeroifnull("spike_magnitude") != 0
    )


def generate_steady_timestamps(endpoints: DataFrame) -> DataFrame:
    """Expand endpoints to one row per ``seq`` with its ``ts``, ignoring spikes."""
    events = replicate_with_index(
        endpoints.where(_has_valid_pacing()), "planned_count", "seq"
    )
    return events.withColumn("ts", scheduled_time())


@job
def paced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate steady-rate event timestamps for endpoints with valid burst and sleep settings."""
    return generate_steady_timestamps(read_table(spark, data_dir, "endpoints")).select(
        "endpoint_id", "seq", "ts"
    )


def generate_spike_timestamps(
    endpoints: DataFrame, piece_events: int = EVENTS_PER_CHUNK
) -> DataFrame:
    """Expand endpoints with spikes to one row per ``seq`` with its ``ts`` and ``in_spike``.

    A *cycle* is ``spike_interval`` events in bursts of ``spike_magnitude`` times the baseline size,
    followed by the same number in baseline bursts. A burst may span a phase boundary, so a cycle
    can start with pending events. Given that state, each timestamp is computed in closed form.
    """
    burst = F.col("burst").cast("long")
    interval = F.col("spike_interval").cast("long")
    spike_burst = burst * F.col("spike_magnitude")
    events_per_cycle = 2 * interval
    valid_endpoints = endpoints.where(
        _has_valid_pacing() & (interval >= 1) & (F.col("spike_magnitude") >= 1)
    )
    chunks = replicate_with_index(
        valid_endpoints.withColumn("pieces", ceil_div("planned_count", piece_events)),
        "pieces",
        "piece",
    )

    first_seq = F.col("piece") * piece_events
    last_seq = F.least(first_seq + piece_events, F.col("planned_count")) - 1
    cycle_starts = F.pandas_udf(
        _compute_cycle_starts, "array<struct<cycle: long, bursts: long, pending: long>>"
    )(
        burst,
        spike_burst,
        interval,
        int_div(first_seq, events_per_cycle),
        int_div(last_seq, events_per_cycle),
    )
    cycle_first_seq = F.col("cycle") * events_per_cycle
    seqs = F.sequence(
        F.greatest(first_seq, cycle_first_seq),
        F.least(last_seq, cycle_first_seq + events_per_cycle - 1),
    )

    cycle_offset = F.col("seq") - cycle_first_seq
    in_spike = cycle_offset < interval
    spike_events = F.col("pending") + F.least(cycle_offset, interval)
    baseline_events = (
        F.least(spike_events % spike_burst, burst - 1) + cycle_offset - interval
    )
    completed_bursts = (
        F.col("bursts")
        + int_div(spike_events, spike_burst)
        + F.when(in_spike, 0).otherwise(int_div(baseline_events, burst))
    )
    ts = F.col("start_ts") + completed_bursts * F.col("sleep_ms")
    return (
        chunks.select("*", F.inline(cycle_starts))
        .withColumn("seq", F.explode(seqs))
        .select(*endpoints.columns, "seq", ts.alias("ts"), in_spike.alias("in_spike"))
    )


@job
def spiky_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate timestamps that cycle from spike rate to baseline rate at fixed event counts."""
    events = generate_spike_timestamps(read_table(spark, data_dir, "endpoints"))
    return events.select("endpoint_id", "seq", "ts", "in_spike")


def _has_valid_pacing() -> Column:
    return (F.col("burst") >= 1) & (F.col("sleep_ms") >= 0)


def _compute_cycle_starts(
    burst: pd.Series,
    spike_burst: pd.Series,
    interval: pd.Series,
    first: pd.Series,
    last: pd.Series,
) -> pd.Series:
    return pd.Series(
        list(
            map(_compute_chunk_cycle_starts, burst, spike_burst, interval, first, last)
        )
    )


def _compute_chunk_cycle_starts(
    burst: int, spike_burst: int, interval: int, first: int, last: int
) -> list:
    """Return the completed bursts and pending events at the start of cycles ``first`` to ``last``.

    The pending count is always below ``burst``, so it soon becomes periodic and later cycles can be
    extrapolated instead of simulated.
    """
    first_seen = {}
    states = []
    completed_bursts = 0
    pending = 0
    while pending not in first_seen and len(states) <= last:
        first_seen[pending] = len(states)
        states.append((completed_bursts, pending))
        num_spike_bursts, pending = divmod(pending + interval, spike_burst)
        num_baseline_bursts, pending = divmod(min(pending, burst - 1) + interval, burst)
        completed_bursts += num_spike_bursts + num_baseline_bursts
    period_start = first_seen.get(pending, 0)
    bursts_per_period = completed_bursts - states[period_start][0]

    def get_start_state(cycle: int) -> dict:
        periods = max(cycle - period_start, 0) // (len(states) - period_start)
        bursts, pending_events = states[cycle - periods * (len(states) - period_start)]
        return {
            "cycle": cycle,
            "bursts": bursts + periods * bursts_per_period,
            "pending": pending_events,
        }

    return [get_start_state(cycle) for cycle in range(first, last + 1)]
