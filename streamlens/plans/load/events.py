"""Generate the endpoints' planned events. Each event depends only on its endpoint and ``seq``,
so any task can generate any part of the load, and the output is identical on every cluster.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.operators.fanout import replicate_with_index
from streamlens.plans.load.keys import KeyList, is_float_profile, get_valid_slices
from streamlens.plans.load.pacing import (
    has_spikes,
    generate_steady_timestamps,
    generate_spike_timestamps,
)
from streamlens.sources.tables import read_table

SEED = 42

# The float profile uses whole-cent prices from 5.00 to 100.00; all other profiles use integers.
MIN_CENTS, MAX_CENTS = 500, 10_000
INTEGER_PRICE_BOUND = 1000


def random_price(seed: int = SEED) -> Column:
    event_hash = F.xxhash64(F.lit(seed), "endpoint_id", "seq")
    cents = MIN_CENTS + F.pmod(event_hash, F.lit(MAX_CENTS - MIN_CENTS + 1))
    return F.when(is_float_profile(), cents / 100).otherwise(
        F.pmod(event_hash, F.lit(INTEGER_PRICE_BOUND))
    )


def with_geo_and_price(events: DataFrame, keys: KeyList, seed: int = SEED) -> DataFrame:
    """Add a round-robin ``geo`` and a uniform ``price`` to ``endpoint_id, profile, seq`` rows."""
    key_index = F.try_mod("seq", keys.length())
    return keys.with_geo(events, key_index).withColumn("price", random_price(seed))


@job
def generate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each endpoint's events with round-robin keys and reproducible uniform prices."""
    planned = replicate_with_index(
        read_table(spark, data_dir, "endpoints"), "planned_count", "seq"
    )
    events = with_geo_and_price(planned, KeyList.read(spark, data_dir))
    return events.select("endpoint_id", "seq", "geo", "price")


def generate_load_events(
    endpoints: DataFrame, keys: KeyList, seed: int = SEED
) -> DataFrame:
    """Generate timestamped events from each endpoint's key slice, pacing and spike settings."""
    slices = get_valid_slices(endpoints, keys)
    steady_events = generate_steady_timestamps(slices.filter(~has_spikes())).withColumn(
        "in_spike", F.lit(False)
    )
    events = steady_events.unionByName(generate_spike_timestamps(slices))
    keyed_events = keys.with_geo(
        events, F.col("slice_start") + F.col("seq") % F.col("slice_keys")
    )
    price = random_price(seed).alias("price")
    return keyed_events.select("endpoint_id", "seq", "geo", price, "ts", "in_spike")


@job
def planned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the full load defined by the endpoint settings, ready to be encoded and sent."""
    return generate_load_events(
        read_table(spark, data_dir, "endpoints"), KeyList.read(spark, data_dir)
    )
