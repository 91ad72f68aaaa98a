"""Delivery checks on recorded events: schedule drift, completeness, ordering and delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.aggregates import (
    encode_ordered_pair,
    decode_pair_second,
    sum_if,
    weighted_mean,
)
from streamlens.functions.clock import SECOND_MS
from streamlens.functions.numbers import ceil_div, floor_div, floor_to
from streamlens.operators.lookup import join_lookup
from streamlens.operators.running import (
    before,
    group_agg,
    cumulative_agg,
    with_running_aggregates,
)
from streamlens.operators.windows import STANDARD_WINDOWS, SlidingWindows
from streamlens.plans.load.pacing import has_spikes, scheduled_time
from streamlens.sources.tables import read_table
from streamlens.storage import materialize

RECOVERED_DELAY_MS = 1000

_WORD_BITS = 64


def compute_spike_delays(
    events: DataFrame, endpoints: DataFrame, threshold_ms: int = RECOVERED_DELAY_MS
) -> DataFrame:
    """Compute each spike's peak delivery delay and the time to recover to ``threshold_ms``."""
    spike_endpoints = endpoints.filter(
        (F.col("spike_interval") >= 1) & (F.col("spike_magnitude") >= 2)
    )
    phase = floor_div("seq", "spike_interval")
    ts = F.col("ts")
    in_spike = phase % 2 == 0
    delay = F.col("ingest_ts") - ts
    last_ts = F.max(F.when(in_spike, ts))
    return (
        _with_endpoint_settings(
            _drop_null_timestamps(events), spike_endpoints, "spike_interval"
        )
        .groupBy("endpoint_id", floor_div(phase, 2).alias("spike_no"))
        .agg(
            F.count_if(in_spike).alias("event_count"),
            F.min(F.when(in_spike, ts)).alias("first_ts"),
            last_ts.alias("last_ts"),
            F.max(F.when(in_spike, delay)).alias("peak_delay_ms"),
            (F.min(F.when(~in_spike & (delay <= threshold_ms), ts)) - last_ts).alias(
                "recovery_ms"
            ),
        )
        .filter(F.col("event_count") > 0)
    )


@job
def spike_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak delivery delay and recovery time for each load spike."""
    return compute_spike_delays(*_read_events_and_endpoints(spark, data_dir))


def compute_schedule_drift(events: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute how far event creation lags the schedule for each endpoint without spikes."""
    steady_endpoints = endpoints.filter((F.col("burst") >= 1) & ~has_spikes())
    drift = F.col("ts") - scheduled_time()
    return (
        _with_endpoint_settings(
            _drop_null_timestamps(events),
            steady_endpoints,
            "start_ts",
            "burst",
            "sleep_ms",
        )
        .groupBy("endpoint_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min(drift).alias("min_drift_ms"),
            F.avg(drift).alias("mean_drift_ms"),
            F.max(drift).alias("max_drift_ms"),
            decode_pair_second(
                F.max(encode_ordered_pair("seq", drift)), F.max("seq")
            ).alias("final_drift_ms"),
        )
    )


@job
def pacing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schedule drift, to check that steady endpoints generated the planned load."""
    return compute_schedule_drift(*_read_events_and_endpoints(spark, data_dir))


def audit_deliveries(events: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Count each endpoint's planned ``seq`` values that were delivered, duplicated or missing.

    Received values are packed into 64-bit bitmap words before the shuffle. A gap is then either a
    run of zeros within a word or the distance between the nearest set bits of two words.
    """
    planned_counts = endpoints.select(
        "endpoint_id", F.greatest("planned_count", F.lit(0)).alias("planned")
    )
    seq = F.col("seq")
    planned = F.col("planned")
    bits = F.col("bits")
    word_start = F.when((seq >= 0) & (seq < planned), floor_to(seq, _WORD_BITS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (seq - word_start).cast("int")
    )
    bitmaps = materialize(
        _with_endpoint_settings(events, planned_counts, "planned")
        .groupBy("endpoint_id", word_start.alias("word_start"))
        .agg(F.count("*").alias("received"), F.bit_or(bit_mask).alias("bits"))
    )

    trimmed_bits = F.btrim(F.bin(bits), F.lit("0"))
    max_seq = F.col("word_start") + F.length(F.bin(bits)) - 1
    leading_gap = max_seq - F.length(trimmed_bits) - F.coalesce("previous", F.lit(-1))
    inner_gaps = F.transform(
        F.split(trimmed_bits, "1+"), lambda zeros: F.length(zeros).cast("long")
    )
    gaps = F.array_remove(F.array_append(inner_gaps, leading_gap), 0)
    delivery_stats = (
        with_running_aggregates(
            bitmaps, ["endpoint_id"], "word_start", previous=before(F.max, max_seq)
        )
        .groupBy("endpoint_id")
        .agg(
            F.sum("received").alias("received"),
            sum_if(bits.isNull(), "received").alias("unexpected"),
            F.sum(F.bit_count(bits)).alias("delivered"),
            F.sum(F.array_size(gaps)).alias("gaps"),
            F.max(F.array_max(gaps)).alias("longest_gap"),
            F.max(max_seq + 1).alias("reached"),
        )
    )
    trailing_gap = planned - F.col("reached")
    return (
        planned_counts.join(delivery_stats, "endpoint_id", "left")
        .fillna(0)
        .select(
            "endpoint_id",
            "received",
            "unexpected",
            "delivered",
            (F.col("received") - F.col("unexpected") - F.col("delivered")).alias(
                "repeats"
            ),
            (planned - F.col("delivered")).alias("missing"),
            (F.col("gaps") + (trailing_gap > 0).cast("long")).alias("gaps"),
            F.greatest("longest_gap", trailing_gap).alias("longest_gap"),
        )
    )


@job
def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile planned and received events per endpoint, reporting losses, gaps and duplicates."""
    return audit_deliveries(*_read_events_and_endpoints(spark, data_dir))


def count_events_by_lag(events: DataFrame) -> DataFrame:
    """Return rows of ``endpoint_id``, ``lag`` and a count of ``events`` with that lag.

    The lag is how far an event is behind the maximum ``ts`` of all earlier arrivals. A watermark
    tracks that maximum, so the lags show which events a given allowed lateness would drop.
    """
    valid_events = _drop_null_timestamps(events)
    arrivals = valid_events.groupBy("ingest_ts").agg(F.max("ts").alias("newest"))
    prior_max_ts = with_running_aggregates(
        arrivals, [], "ingest_ts", front=before(F.max, "newest")
    )
    event_counts = valid_events.groupBy("endpoint_id", "ingest_ts", "ts").agg(
        F.count("*").alias("events")
    )
    lag = F.greatest(F.col("front") - F.col("ts"), F.lit(0))
    return event_counts.join(prior_max_ts, "ingest_ts").select(
        "endpoint_id", lag.alias("lag"), "events"
    )


def count_out_of_order_events(
    events: DataFrame, windows: SlidingWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Count each endpoint's events whose lag exceeds zero, the slide, and the window length."""
    lag = F.col("lag")
    return (
        count_events_by_lag(events)
        .groupBy("endpoint_id")
        .agg(
            F.sum("events").alias("event_count"),
            sum_if(lag > 0, "events").alias("behind"),
            sum_if(lag > windows.slide_ms, "events").alias("behind_slide"),
            sum_if(lag > windows.length_ms, "events").alias("behind_window"),
            weighted_mean(lag, "events").alias("mean_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
        )
    )


@job
def event_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far out of order each endpoint's events are, to choose an allowed lateness."""
    return count_out_of_order_events(read_table(spark, data_dir, "ad_events"))


def count_drops_by_lateness(events: DataFrame) -> DataFrame:
    """Count the events still dropped at each whole-second lateness that retains more events."""
    required_lateness = ceil_div("lag", SECOND_MS).alias("lateness_s")
    histogram = (
        count_events_by_lag(events)
        .groupBy(required_lateness)
        .agg(F.sum("events").alias("saved"))
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        [],
        "lateness_s",
        kept=cumulative_agg(F.sum, "saved"),
        total=group_agg(F.sum, "saved"),
    )
    dropped = F.col("total") - F.col("kept")
    dropped_share = (dropped / F.col("total")).alias("dropped_share")
    return cumulative_counts.select(
        "lateness_s", "saved", dropped.alias("dropped"), dropped_share
    )


@job
def lateness_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of events a watermark would drop at each allowed lateness."""
    return count_drops_by_lateness(read_table(spark, data_dir, "ad_events"))


def _with_endpoint_settings(
    events: DataFrame, endpoints: DataFrame, *setting_cols: str
) -> DataFrame:
    return join_lookup(
        events, endpoints.select("endpoint_id", *setting_cols), "endpoint_id", "seq"
    )


def _drop_null_timestamps(events: DataFrame) -> DataFrame:
    return events.filter(F.col("ts").isNotNull())


def _read_events_and_endpoints(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ad_events"), read_table(
        spark, data_dir, "endpoints"
    )
