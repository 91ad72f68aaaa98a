"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are fake."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from streamlens.llm import queries
from streamlens.llm.privacy.examples import generate_synthetic_examples
from streamlens.llm.privacy.patterns import Span, find_pattern_spans
from streamlens.llm.privacy.personal_data import (
    default_model,
    fit_span_model,
    detect_pii_spans,
    redact,
)
from streamlens.llm.privacy.segments import GIVEN_NAMES
from streamlens.llm.privacy.semi_crf import Lattice, SpanModel, train
from streamlens.sinks.tables import create_local_df
from tests.llm.corpora import (
    edge_case_texts,
    generate_text,
    read_texts,
    create_texts_df,
)
from tests.support import assert_same_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = re.findall("[0-9]", match)
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_pattern_spans_match_reference_implementation():
    rng = random.Random(7)
    fragments = [*"a_é🌐 .-+@()01٣", "a@b.c", "1.2.3.4", ".256", "0007", "+1 5550"]
    fragments += ["4111 1111 1111 1111"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        assert find_pattern_spans(text) == reference_spans(text), text


def test_pattern_matching_takes_linear_time_on_repeated_characters():
    start_time = time.process_time()
    assert find_pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("seed", range(10))
def test_best_path_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lattice = Lattice(
        sorted({tuple(sorted(rng.choice(7, 2, replace=False))) for _ in range(9)})
    )
    scores = lattice.arc_scores(rng.normal(size=(lattice.n_segments, 2)))
    transitions = rng.normal(size=(3, 3))

    def enumerate_paths(node: int) -> list[dict[int, int]]:
        arcs = [arc for arc in range(lattice.n_segments) if lattice.tails[arc] >= node]
        suffixes = (
            (arc, suffix)
            for arc in arcs
            for suffix in enumerate_paths(lattice.heads[arc])
        )
        return [
            {},
            *({arc: label, **suffix} for arc, suffix in suffixes for label in (1, 2)),
        ]

    paths = enumerate_paths(0)
    arc_counts, transition_counts = map(
        np.array, zip(*(lattice.counts(path, 3) for path in paths))
    )
    weights = np.exp(
        (arc_counts * scores).sum(axis=(1, 2))
        + (transition_counts * transitions).sum(axis=(1, 2))
    )
    assert dict(lattice.best_path(scores, transitions)) == paths[weights.argmax()]
    for actual, counts in zip(
        lattice.marginals(scores, transitions), (arc_counts, transition_counts)
    ):
        assert actual == pytest.approx(np.average(counts, axis=0, weights=weights))


def test_model_has_high_precision_and_recall_on_held_out_examples():
    held_out = generate_synthetic_examples(800, seed=1)
    pairs = [(set(default_model().spans(text)), set(spans)) for text, spans in held_out]
    true_positives = sum(len(predicted & expected) for predicted, expected in pairs)
    assert true_positives > 0.97 * sum(len(predicted) for predicted, _ in pairs)
    assert true_positives > 0.97 * sum(len(expected) for _, expected in pairs)


def test_detects_names_missing_from_given_names_list():
    first_names = (
        "Kevin Wei Ngozi Åsa Tariq Yuki Siobhán Dmitri Anne-Sophie Thandiwe".split()
    )
    last_names = [
        "Okafor",
        "Zhang",
        "O'Neil",
        "McAdam",
        "van der Berg",
        "J. Nowak",
        "Díaz Ruiz",
    ]
    assert not set(first_names) & set(GIVEN_NAMES)
    detected = [
        default_model().spans(f"{prefix}{name}{suffix}")
        == [("name", len(prefix), len(prefix + name))]
        for name in (f"{first} {last}" for first in first_names for last in last_names)
        for prefix, suffix in [
            ("Dear ", ", thanks"),
            ("Contact ", " today"),
            ("as written by ", "."),
        ]
    ]
    assert sum(detected) > 0.97 * len(detected)


def test_redacts_names_in_texts_without_digits(spark):
    df = create_texts_df(
        spark, enumerate(["Dear Kevin Okafor", "Contact Wei Zhang", "Contact Us"])
    )
    assert_same_rows(
        df.select("doc_id", redact("text", default_model())),
        list(enumerate(["Dear [NAME]", "Contact [NAME]", "Contact Us"])),
    )


def test_training_learns_custom_name_contexts():
    examples = []
    for name in (generate_text(seed, 2).title() for seed in range(40)):
        examples.append(
            (f"the patient {name} came", [Span("name", 12, 12 + len(name))])
        )
        examples.append((f"the ward {name} shut", []))
    model = train(examples, ["name"])
    assert model.spans("in ward Blue Wing the patient Wei Zhang slept") == [
        ("name", 30, 39)
    ]


def test_segment_pruning_does_not_change_predictions(monkeypatch):
    texts = [text for text, _ in generate_synthetic_examples(300, seed=2)]
    spans_with_pruning = list(map(default_model().spans, texts))
    monkeypatch.setattr(SpanModel, "_least_scores", lambda model: -np.inf)
    assert list(map(default_model().spans, texts)) == spans_with_pruning


def test_redacts_pii_without_false_positives(spark):
    pii_cases = {
        "Please ring Dr. Okafor on (202) 555-0143.": "Please ring Dr. [NAME] on [PHONE].",
        "Sent to Maria Lindqvist at 14 Alder Street today": "Sent to [NAME] at [ADDRESS] today",
        "Write to jo.b [at] example [dot] org or jo@example.org": "Write to [EMAIL] or [EMAIL]",
        "🌐 from 2001:db8::8a2e:7334 and 192.0.2.44.": "🌐 from [IP] and [IP].",
        "+1 (202) 555-0188 4111111111111111": "[PHONE] [CARD]",
        "Her SSN is 000-12-3456, password=tulip774": "Her SSN is [ACCOUNT], password=[SECRET]",
        f"{generate_text(1, 200_000)} x@example.com": f"{generate_text(1, 200_000)} [EMAIL]",
    }
    non_pii_texts = [
        "Version 3.11.4 came out on 2023-06-06 at 14:30 and costs $1,299.00.",
        "In 1969 Apollo 11 flew 384,400 km; see Table 2 and ISBN 978-0-306-40615-7.",
        "The New York Times and Main Street met in May.",
    ]
    non_pii_rows = edge_case_texts() + list(enumerate(non_pii_texts))
    df = create_texts_df(spark, non_pii_rows + list(enumerate(pii_cases)))
    assert_same_rows(
        df.select("doc_id", redact("text", default_model())),
        non_pii_rows + list(enumerate(pii_cases.values())),
    )
    spans_df = create_texts_df(spark, non_pii_rows).select(
        detect_pii_spans("text", default_model())
    )
    assert_same_rows(spans_df, [([],)] * len(non_pii_rows))


def test_fit_span_model_learns_custom_formats(spark):
    def make_example(number: int) -> tuple:
        if number % 2:
            return f"see part ZX-{number} here", None
        return f"patient no PT-{number} came", [
            {"kind": "account", "start": 11, "end": 18}
        ]

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    rows = [*map(make_example, range(1000, 1100)), (None, None)]
    model = fit_span_model(create_local_df(spark, rows, schema), max_examples=60)
    assert model.spans("a part ZX-7777 for patient no PT-4242") == [("account", 30, 37)]


def test_report_includes_all_pattern_matches_and_secrets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = read_texts(data_dir)
    report = queries.personal_data_report(spark, data_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        text = texts[row.doc_id]
        base_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(kind in span for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert set(base_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            base_spans or re.search("(?i)AKIA|password=|token = ", text)
        )
