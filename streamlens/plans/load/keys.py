"""Key assignment: each endpoint sends its profile's full key list or a slice of it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.numbers import ceil_div
from streamlens.operators.fanout import tiled_join
from streamlens.operators.lookup import join_lookup
from streamlens.operators.running import cumulative_agg, with_running_aggregates
from streamlens.sources.tables import read_table
from streamlens.storage import materialize, new_temp_path

FLOAT_PROFILE_KEYS = 100


def is_float_profile() -> Column:
    return F.col("profile") == "float"


class KeyList:
    """Zero-indexed lookup table of geo codes, ordered by ``geo_index``."""

    def __init__(self, geo_codes: DataFrame):
        ranked = with_running_aggregates(
            geo_codes, [], "geo_index", ties=["geo"], rank=cumulative_agg(F.sum, 1)
        )
        self._keys = materialize(
            ranked.select((F.col("rank") - 1).alias("_place"), "geo")
        )
        self.size = self._keys.count()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "KeyList":
        return cls(read_table(spark, data_dir, "geo_codes"))

    def length(self) -> Column:
        """Return the number of keys used by an endpoint's ``profile``."""
        return F.when(is_float_profile(), min(self.size, FLOAT_PROFILE_KEYS)).otherwise(
            self.size
        )

    def with_geo(
        self, df: DataFrame, key_index: Column, spread_by: str = "seq"
    ) -> DataFrame:
        """Add ``geo`` by looking up ``key_index`` in the key list."""
        indexed = df.withColumn("_place", key_index)
        return join_lookup(indexed, self._keys, "_place", spread_by).drop("_place")


def with_key_slices(endpoints: DataFrame, keys: KeyList) -> DataFrame:
    """Add the range ``[slice_start, slice_end)`` and its size ``slice_keys`` from ``key_fraction``.

    A positive fraction selects from the start of the list, a negative one from the end. Bounds are
    truncated in double precision. An invalid fraction yields nulls and a reason in ``slice_fault``.
    """
    fraction = F.coalesce("key_fraction", F.lit(1.0))
    num_keys = keys.length()
    in_range = (F.abs(fraction) <= 1) & (fraction != 0)
    start = F.when(fraction > 0, 0).otherwise(F.floor(num_keys * (1 + fraction)))
    end = F.when(fraction > 0, F.floor(num_keys * fraction)).otherwise(num_keys)
    rejection_reason = F.when(~in_range, "the fraction is 0 or outside [-1, 1]").when(
        end <= start, "the slice holds no key"
    )
    bounds = {"slice_start": start, "slice_end": end, "slice_keys": end - start}
    valid_bounds = {
        name: F.when(rejection_reason.isNull(), bound) for name, bound in bounds.items()
    }
    return endpoints.withColumns({**valid_bounds, "slice_fault": rejection_reason})


def get_valid_slices(endpoints: DataFrame, keys: KeyList) -> DataFrame:
    return with_key_slices(endpoints, keys).filter(F.col("slice_fault").isNull())


def get_rejected_slices(endpoints: DataFrame, keys: KeyList) -> DataFrame:
    rejected = with_key_slices(endpoints, keys).filter(F.col("slice_fault").isNotNull())
    return rejected.select(
        "endpoint_id", "key_fraction", F.col("slice_fault").alias("reason")
    )


def compute_planned_key_counts(endpoints: DataFrame, keys: KeyList) -> DataFrame:
    """Count the planned events per geo in each endpoint's slice under round-robin assignment."""
    slice_index = F.col("slice_index")
    exploded_slices = get_valid_slices(endpoints, keys).withColumn(
        "slice_index", F.explode(F.sequence(F.lit(0), F.col("slice_keys") - 1))
    )
    event_count = ceil_div(
        F.greatest("planned_count", F.lit(0)) - slice_index, "slice_keys"
    )
    return keys.with_geo(
        exploded_slices, F.col("slice_start") + slice_index, "endpoint_id"
    ).select("endpoint_id", "geo", "slice_index", event_count.alias("event_count"))


@job
def key_slice(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count planned events per endpoint and key, and write invalid slices to ``rejected``."""
    endpoints = read_table(spark, data_dir, "endpoints")
    keys = KeyList.read(spark, data_dir)
    folder = folder or new_temp_path(spark, "key-slice")
    get_rejected_slices(endpoints, keys).write.csv(f"{folder}/rejected", header=True)
    return compute_planned_key_counts(endpoints, keys)


def compute_slice_overlaps(endpoints: DataFrame, keys: KeyList) -> DataFrame:
    """Compute key overlap and join selectivity for each left/right endpoint pair on a host."""
    slices = get_valid_slices(endpoints, keys)

    def select_side(side: str, parity: int) -> DataFrame:
        return slices.filter(F.pmod("port_index", F.lit(2)) == parity).select(
            "host",
            F.col("endpoint_id").alias(f"{side}_id"),
            *(
                F.col(f"slice_{suffix}").alias(f"{side}_{suffix}")
                for suffix in ("start", "end", "keys")
            ),
        )

    overlap = F.least("left_end", "right_end") - F.greatest("left_start", "right_start")
    shared_keys = F.greatest(overlap, F.lit(0))
    return tiled_join(select_side("left", 0), select_side("right", 1), ["host"]).select(
        "left_id",
        "right_id",
        "left_keys",
        "right_keys",
        shared_keys.alias("shared_keys"),
        (shared_keys / (F.col("left_keys") * F.col("right_keys"))).alias("selectivity"),
    )


@job
def key_slice_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned join selectivity from the key slices of each host's left/right endpoints."""
    return compute_slice_overlaps(
        read_table(spark, data_dir, "endpoints"), KeyList.read(spark, data_dir)
    )
