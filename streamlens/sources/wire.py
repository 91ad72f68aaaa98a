"""The text wire format, one event per line: ``{"key":"QX","value":"412","ts":"1709409600250"}``."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.columns import let, evaluate_once
from streamlens.functions.numbers import (
    parse_json_number,
    matches,
    format_plain_decimal,
)
from streamlens.sources.odd_json import parse_leading_object, decode_string_token

STATUS_OK = "ok"

_TIMESTAMP_PATTERN = "[0-9]{1,15}"

# Nearly all lines match this pattern. Splitting them on quotes is much cheaper than parsing JSON.
_FAST_PATH_PATTERN = (
    r'\A[^{"]*+\{ ?"key":"[^"\\\x00-\x1f]*+",'
    r'"value":"-?(?!0[0-9])[0-9]{1,15}+(?:\.[0-9]++)?",'
    rf'"ts": ?"{_TIMESTAMP_PATTERN}"\}}'
)

# Numbers may be quoted or unquoted, so they are read as strings. The key is read as a variant,
# which preserves whether it was a JSON string.
_OBJECT_SCHEMA = "key variant, value string, ts string, malformed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_wire_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``status``, ``geo``, ``price`` and ``ts`` to a table or stream with a ``line`` column.

    Producers pad their lines, so the event is the JSON object that starts at the first brace, and
    surrounding text is ignored. ``status`` is ``ok`` or the first validation error: ``no_object``,
    ``bad_key``, ``bad_value`` or ``bad_ts``. An invalid line has null fields, or fails the query if
    ``strict``.
    """
    line, event = F.col("line"), F.col("_event")
    error = (
        F.when(~event["readable"], "no_object")
        .when(event["geo"].isNull(), "bad_key")
        .when(event["price"].isNull(), "bad_value")
        .when(event["ts"].isNull(), "bad_ts")
    )
    failure = F.raise_error(F.format_string("invalid wire line (%s): %s", error, line))
    return (
        lines.withColumn(
            "_parts", F.when(line.rlike(_FAST_PATH_PATTERN), F.split(line, '"'))
        )
        .withColumn(
            "_object",
            F.from_json(_extract_fallback_json(), _OBJECT_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("_event", evaluate_once(_build_event_fields()))
        .withColumn(
            "status",
            F.when(error.isNull(), STATUS_OK).otherwise(failure if strict else error),
        )
        .withColumns(
            {
                name: F.when(error.isNull(), event[name])
                for name in ("geo", "price", "ts")
            }
        )
        .drop("_parts", "_object", "_event")
    )


def valid_events(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse wire lines into typed events. Drop invalid lines, or fail on them if ``strict``."""
    return (
        parse_wire_lines(lines, strict)
        .filter(F.col("status") == STATUS_OK)
        .drop("status", "line")
    )


def format_wire_line() -> Column:
    """Serialize ``geo``, ``price`` and ``ts`` as a line that parses back to the same values."""
    return F.to_json(
        F.struct(
            F.col("geo").alias("key"),
            format_plain_decimal("price").alias("value"),
            F.col("ts").cast("string").alias("ts"),
        )
    )


def _extract_fallback_json() -> Column:
    brace_pos = F.instr("line", "{")
    return F.when(
        F.col("_parts").isNull() & (brace_pos > 0), F.substr("line", brace_pos)
    )


@cache
def _build_event_fields() -> Column:
    """Build the event struct. Cached because constructing it takes about 250 ms in Python."""
    parts, parsed = F.col("_parts"), F.col("_object")
    return (
        F.when(parts.isNotNull(), _extract_fast_path_fields(parts))
        .when(
            _needs_reparse(F.col("line"), parsed),
            _reparse_fields(_extract_fallback_json()),
        )
        .otherwise(_extract_json_fields(parsed))
    )


def _needs_reparse(line: Column, parsed: Column) -> Column:
    """Check whether Spark's JSON parser may have misread the line.

    Spark rejects some valid objects, reads ``-0`` as 0, and accepts non-ASCII hex digits.
    """
    has_non_ascii_escape = line.rlike(r"\\u[0-9a-fA-F]{0,3}[^\x00-\x7f]")
    return (
        parsed["malformed"].isNotNull() | (parsed["ts"] == "0") | has_non_ascii_escape
    )


def _extract_fast_path_fields(parts: Column) -> Column:
    return F.struct(
        F.lit(True).alias("readable"),
        F.get(parts, 3).alias("geo"),
        F.get(parts, 7).try_cast("double").alias("price"),
        F.get(parts, 11).try_cast("long").alias("ts"),
    )


def _extract_json_fields(parsed: Column) -> Column:
    geo = F.when(
        F.schema_of_variant(parsed["key"]) == "STRING", parsed["key"].cast("string")
    )
    return _fields(parsed.isNotNull(), geo, parsed["value"], parsed["ts"])


def _reparse_fields(text: Column) -> Column:
    def decode_fields(tokens: Column) -> Column:
        value, ts = (
            F.coalesce(decode_string_token(tokens[name]), tokens[name])
            for name in ("value", "ts")
        )
        return _fields(
            tokens.isNotNull(), decode_string_token(tokens["key"]), value, ts
        )

    return let(parse_leading_object(text, ["key", "value", "ts"]), decode_fields)


def _fields(is_readable: Column, geo: Column, value: Column, ts: Column) -> Column:
    return F.struct(
        is_readable.alias("readable"),
        geo.alias("geo"),
        parse_json_number(value).alias("price"),
        F.when(matches(ts, _TIMESTAMP_PATTERN), ts.try_cast("long")).alias("ts"),
    )
