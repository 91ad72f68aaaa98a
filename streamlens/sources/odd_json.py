"""Fallback parser for the JSON edge cases that Spark handles incorrectly.

Spark's parser rejects deep nesting, very long numbers and duplicate keys in a variant, and accepts
some malformed input. This parser validates the grammar token by token using built-in functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.numbers import JSON_NUMBER_PATTERN

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN_PATTERN = rf"{_STRING_PATTERN}|{JSON_NUMBER_PATTERN}|true|false|null|[^ \t\r\n]"

# The parse stack holds one character per symbol, top first: punctuation, s for a string, v for any
# other value, ? for an invalid token, and A and O for an open array and object after a comma.
_REDUCTIONS = {
    "A": r"^,[sv][\[A]",
    "O": r"^,[sv]:s[{O]",
    "v": r"^(?:\]\[|\][sv][\[A]|\}\{|\}[sv]:s[{O])",
}


def parse_leading_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the JSON object at the start of ``text``.

    Returns a struct with the last token of the value for each of ``keys``, or null if the object
    is malformed. For duplicate keys, the last occurrence is used.
    """

    def consume_token(state: Column, token: Column) -> Column:
        symbol = (
            F.when(token.isin(*"{}[]:,"), token)
            .when(token.rlike('(?s)^".'), "s")
            .when(token.rlike("^(?:-?[0-9]|[tfn][a-z])"), "v")
            .otherwise("?")
        )
        stack = F.concat(symbol, state["stack"])
        for replacement, pattern in _REDUCTIONS.items():
            stack = F.regexp_replace(stack, pattern, replacement)
        is_key = stack.isin("s{", "sO")
        is_value = stack.rlike(r"^[sv]:s[{O]\z")
        current_key = F.when(is_key, decode_string_token(token)).otherwise(
            state["name"]
        )
        members = (
            F.when((state["name"] == key) & is_value, token)
            .otherwise(state[key])
            .alias(key)
            for key in keys
        )
        is_done = (state["stack"] == "v") | state["stack"].startswith("?")
        return F.when(is_done, state).otherwise(
            F.struct(stack.alias("stack"), current_key.alias("name"), *members)
        )

    initial_state = F.struct(
        *(F.lit("").alias(field) for field in ("stack", "name", *keys))
    )
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    return F.aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda state: F.when(state["stack"] == "v", state),
    )


def decode_string_token(token: Column) -> Column:
    """Return the unescaped value of a JSON string token, or null for any other token."""
    return F.when(token.startswith('"'), F.try_parse_json(token).cast("string"))
