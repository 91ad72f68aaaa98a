"""Exact integer arithmetic, and number parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike, as_column

INTEGER_PATTERN = r"-?[0-9]{1,15}"
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Any decimal of up to 15 digits round-trips through a double; 17 digits identify any double.
_SAFE_DIGITS = 15
_ROUND_TRIP_DIGITS = 17


def int_div(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def floor_to(value: ColumnLike, step: ColumnLike) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return as_column(value) - F.pmod(as_column(value), as_column(step))


def floor_div(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide integers, rounding down. The divisor must be positive."""
    return int_div(floor_to(dividend, divisor), divisor)


def ceil_div(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide integers, rounding up. The divisor must be positive."""
    return -floor_div(-as_column(dividend), divisor)


def is_finite(value: ColumnLike) -> Column:
    """Return false for NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.abs(as_column(value)) < float("inf")


def finite_or_null(value: ColumnLike) -> Column:
    return F.when(is_finite(value), as_column(value))


def matches(text: ColumnLike, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire string."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: ColumnLike) -> Column:
    """Parse an optional minus sign and 1 to 15 digits as a long; return null otherwise."""
    return F.when(matches(text, INTEGER_PATTERN), as_column(text).try_cast("long"))


def parse_json_number(text: ColumnLike) -> Column:
    """Parse a finite JSON number as a double; return null otherwise."""
    return F.when(
        matches(text, JSON_NUMBER_PATTERN),
        finite_or_null(as_column(text).try_cast("double")),
    )


def format_plain_decimal(value: ColumnLike) -> Column:
    """Format a finite double without an exponent, using the fewest digits that round-trip."""
    value = as_column(value) + 0.0
    text = value.cast("string")
    return (
        F.when(
            (F.abs(value) < 1e15) & (value == F.rint(value)),
            value.cast("long").cast("string"),
        )
        .when((F.length(text) <= _SAFE_DIGITS + 1) & ~text.contains("E"), text)
        .otherwise(
            F.concat(
                F.when(value < 0, "-").otherwise(""), _format_magnitude(F.abs(value))
            )
        )
    )


def _format_magnitude(magnitude: Column) -> Column:
    """Find the shortest scientific notation of a positive double and expand it to plain decimal."""

    def try_precision(shortest: Column, precision: Column) -> Column:
        text = F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit("e")), magnitude
        )
        return F.coalesce(shortest, F.when(text.try_cast("double") == magnitude, text))

    def to_plain_decimal(scientific: Column) -> Column:
        digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
        point_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
        return (
            F.when(
                point_pos <= 0,
                F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits),
            )
            .when(point_pos >= F.length(digits), F.rpad(digits, point_pos, "0"))
            .otherwise(F.overlay(digits, F.lit("."), point_pos + 1, 0))
        )

    precisions = F.sequence(F.lit(0), F.lit(_ROUND_TRIP_DIGITS - 1))
    return F.aggregate(
        precisions, F.lit(None).cast("string"), try_precision, to_plain_decimal
    )
