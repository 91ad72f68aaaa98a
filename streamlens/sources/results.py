"""Line layouts and parsers for the text output of window jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.columns import evaluate_once
from streamlens.functions.numbers import (
    JSON_NUMBER_PATTERN,
    INTEGER_PATTERN,
    is_finite,
    matches,
)
from streamlens.sources.tables import read_table

UNCOMMITTED_MARKER = "_temporary"

# Values that jobs emit for the mean of an empty window.
NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

FIELD_TYPES = {
    "geo": "string",
    "latency_ms": "long",
    "avg_price": "double",
    "event_count": "long",
    "max_ts": "long",
    "ingest_ts": "long",
}
_FIELD_PATTERNS = {
    "geo": "[^,()]*+",
    "avg_price": f"(?:{'|'.join((JSON_NUMBER_PATTERN, *NON_FINITE_LITERALS))})",
}


@dataclass(frozen=True)
class Layout:
    """A line format of comma-separated ``fields``, optionally enclosed in parentheses."""

    name: str
    fields: tuple[str, ...]
    parenthesised: bool

    def pattern(self) -> str:
        body = ",".join(
            _FIELD_PATTERNS.get(field, INTEGER_PATTERN) for field in self.fields
        )
        return rf"\({body}\)" if self.parenthesised else body

    def line(self) -> Column:
        """Format a result as a line, percent-encoding ``geo`` if it has reserved characters."""
        geo = F.col("geo").cast("string")
        overrides = {
            "geo": F.when(geo.rlike(r"[,()%\r\n]"), F.url_encode(geo)).otherwise(geo),
            "avg_price": F.coalesce(
                F.col("avg_price").cast("string"), F.lit(NON_FINITE_LITERALS[0])
            ),
        }
        body = F.concat_ws(
            ",", *(overrides.get(field, F.col(field)) for field in self.fields)
        )
        return F.concat(F.lit("("), body, F.lit(")")) if self.parenthesised else body


MEAN_TUPLE = Layout(
    "tuple",
    ("geo", "latency_ms", "avg_price", "event_count", "max_ts", "ingest_ts"),
    True,
)
MEAN_CSV = Layout(
    "csv",
    ("geo", "latency_ms", "max_ts", "avg_price", "event_count", "ingest_ts"),
    False,
)
PAIR_TUPLE = Layout("join", ("latency_ms", "max_ts", "ingest_ts"), True)
PAIR_CSV = Layout("join_csv", ("latency_ms", "max_ts"), False)

# PAIR_CSV is opt-in because many truncated lines would match it.
RESULT_LAYOUTS = (MEAN_TUPLE, MEAN_CSV, PAIR_TUPLE)


def is_committed() -> Column:
    return ~F.col("file_path").contains(UNCOMMITTED_MARKER)


def parse_result_lines(
    lines: DataFrame, layouts: tuple[Layout, ...] = RESULT_LAYOUTS
) -> DataFrame:
    """Parse lines from committed files, adding ``layout`` and the typed result columns.

    These columns are null for lines that do not fully match a layout. Fields absent from the
    layout and the mean of an empty window are also null. Supports batch and streaming DataFrames.
    """
    line = F.col("line")
    matched_layout = F.coalesce(
        *(F.when(matches(line, fmt.pattern()), fmt.name) for fmt in layouts)
    )
    parts = F.split(F.btrim(line, F.lit("()")), ",")
    split_lines = lines.filter(is_committed()).withColumn(
        "_split",
        evaluate_once(F.struct(matched_layout.alias("layout"), parts.alias("parts"))),
    )

    layout = F.col("_split.layout")

    def extract_field(field: str) -> Column:
        positions = [
            (fmt.name, fmt.fields.index(field))
            for fmt in layouts
            if field in fmt.fields
        ]
        cases = (
            F.when(layout == name, F.get("_split.parts", index))
            for name, index in positions
        )
        return F.coalesce(*cases, F.lit(None).cast("string"))

    fields = {
        field: extract_field(field).try_cast(dtype)
        for field, dtype in FIELD_TYPES.items()
    }
    fields["avg_price"] = F.when(
        ~extract_field("avg_price").isin(*NON_FINITE_LITERALS), fields["avg_price"]
    )
    in_range = F.coalesce(is_finite(fields["avg_price"]), F.lit(True))
    return split_lines.withColumns({"layout": F.when(in_range, layout), **fields}).drop(
        "_split"
    )


def extract_valid_results(
    lines: DataFrame, layouts: tuple[Layout, ...] = RESULT_LAYOUTS
) -> DataFrame:
    """Return the valid, committed results in ``lines``, with their emit time as ``emit_ts``."""
    results = parse_result_lines(lines, layouts).filter(F.col("layout").isNotNull())
    return results.withColumn("emit_ts", F.col("max_ts") + F.col("latency_ms"))


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_valid_results(read_table(spark, data_dir, "result_lines"))
