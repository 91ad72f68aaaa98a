"""Column functions that detect and redact PII without a shuffle."""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike, as_column
from streamlens.llm.frames import bounded_sample
from streamlens.llm.privacy.examples import generate_synthetic_examples
from streamlens.llm.privacy.patterns import PATTERNS, Span, find_pattern_spans
from streamlens.llm.privacy.segments import ANCHOR
from streamlens.llm.privacy.semi_crf import SpanModel, train
from streamlens.llm.texts import map_texts, to_python_list

KINDS = (*PATTERNS, "name", "address", "account", "secret")
NUM_SYNTHETIC_EXAMPLES = 3000

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@cache
def default_model() -> SpanModel:
    """Return the default model, trained deterministically on synthetic sentences."""
    return train(generate_synthetic_examples(NUM_SYNTHETIC_EXAMPLES), KINDS)


def fit_span_model(annotated_df: DataFrame, max_examples: int = 20_000) -> SpanModel:
    """Train a span model on at most ``max_examples`` annotated sentences.

    The input needs a ``text`` column and a ``spans`` array of (kind, start, end) structs. Null
    texts and spans whose kind is not in ``KINDS`` are ignored.
    """
    valid_df = annotated_df.filter(F.col("text").isNotNull()).select("text", "spans")
    examples = [
        (text, [Span(*span) for span in spans or [] if span and span.kind in KINDS])
        for text, spans in bounded_sample(
            valid_df, max_examples, "text", "spans"
        ).collect()
    ]
    return train(examples, KINDS)


def detect_pii_spans(text: ColumnLike, model: SpanModel) -> Column:
    """Return PII spans as an array of (``kind``, ``start``, ``end``, ``by_pattern``) structs.

    The array contains every regex match and every model span not fully covered by regex matches,
    sorted in ``KINDS`` order and then by start. Offsets are in code points and ``end`` is
    exclusive. Null or empty text produces an empty array.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans = [
            _detect_spans(doc, has_anchor, model)
            for doc, has_anchor in _flag_anchored_texts(texts)
        ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    span_schema = "kind: string, start: long, end: long, by_pattern: boolean"
    return map_texts(text, detect_batch, f"array<struct<{span_schema}>>")


def redact(text: ColumnLike, model: SpanModel) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged and use the placeholder of the earliest span (longest on ties).
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        detections = (
            (doc, _detect_spans(doc, has_anchor, model))
            for doc, has_anchor in _flag_anchored_texts(texts)
        )
        masked = [
            _mask_spans(doc, spans) if spans else None for doc, spans in detections
        ]
        return pa.array(masked, pa.string())

    return F.coalesce(map_texts(text, redact_batch, "string"), as_column(text))


def _flag_anchored_texts(texts: pa.Array) -> Iterator[tuple[str, bool]]:
    """Return (text, has_anchor) pairs. None of the regex patterns can match without an anchor."""
    return zip(
        to_python_list(texts), pc.match_substring_regex(texts, ANCHOR).to_pylist()
    )


def _detect_spans(
    text: str, has_anchor: bool, model: SpanModel
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text) if has_anchor else []
    is_covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        is_covered[start:end] = b"\1" * (end - start)
    model_spans = model.spans(text, has_anchor)
    extra_spans = [
        span for span in model_spans if not all(is_covered[span.start : span.end])
    ]
    spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in extra_spans
    ]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
