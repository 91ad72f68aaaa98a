"""Tests for benchmark decontamination. The questions and the people in them are fictional."""

import re

import pytest

from streamlens.llm import queries
from streamlens.llm.dedup.decontamination import contamination, drop_contaminated
from streamlens.llm.dedup.templates import NAME, NUMBER, UNIT, with_template
from streamlens.sinks.tables import create_local_df
from tests.llm.corpora import (
    query_corpus,
    edge_case_texts,
    generate_text,
    read_texts,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

QUESTION_TEMPLATE = (
    "{} carries {} {} of flour to the mill and hands {} {} over to {}. Later {} asks {} for half "
    "of it back. How much flour does {} have when {} returns home?"
)
ITEM = QUESTION_TEMPLATE.format(
    "Tom", 12, "kg", 4, "kg", "Ann", "Tom", "Ann", "Ann", "Tom"
)
TABLE_ITEM = "Sort 31 7 19 4 88 23 5 61 Oslo Lima Bern"


def create_benchmark_df(spark, *rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


def test_template_assigns_slot_types(spark):
    text = "If Zoë walks 1,250.5 km, or two miles, miles matter"
    (row,) = with_template(create_local_df(spark, [(text,)], "text string")).collect()
    slots = [
        (value, slot_type)
        for value, slot_type in zip(row["values"], row.shapes)
        if slot_type > 0
    ]
    assert slots == [
        ("zoë", NAME),
        ("1,250.5", NUMBER),
        ("km", UNIT),
        ("two", NUMBER),
        ("miles", UNIT),
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
def test_detects_consistently_reparameterised_items(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("streamlens.llm.frames.MAX_BROADCAST_BYTES", broadcast_bytes)
    render = QUESTION_TEMPLATE.format
    literal = (True, False)
    reparameterised = (True, True)
    clean = (False, None)
    cases = {
        ITEM: literal,
        ITEM.upper(): literal,
        ITEM.lower().replace(" ", "\n "): literal,
        ITEM.replace("the mill", "the old mill"): literal,
        TABLE_ITEM: literal,
        render(
            "Ravi", 7.5, "tons", "three", "tons", "Mei", "Ravi", "Mei", "Mei", "Ravi"
        ): reparameterised,
        render(
            "Ann", 4, "g", 12, "g", "Tom", "Ann", "Tom", "Tom", "Ann"
        ): reparameterised,
        render(
            "Ravi", 7, "pounds", 3, "miles", "Mei", "Omar", "Lea", "Kai", "Ida"
        ): clean,
        render(
            "Ravi", 7, "pounds", 3, "pounds", "Ravi", "Ravi", "Ravi", "Ravi", "Ravi"
        ): clean,
        "She takes a sack of flour to the mill and hands it in.": clean,
        "Sort 1 2 3 4 5 6 7 8 Rome Kyiv Doha": clean,
    }
    rows = [
        (n, f"{generate_text(n, 40)} {text} {generate_text(-n, 40)}")
        for n, text in enumerate(cases)
    ]
    benchmark_df = create_benchmark_df(spark, (1, ITEM), (2, TABLE_ITEM))
    result_df = contamination(create_texts_df(spark, rows), benchmark_df)
    assert_same_rows(
        result_df.select("doc_id", "contaminated", "reparameterised"),
        [(doc_id, *flags) for doc_id, flags in enumerate(cases.values())],
    )


def test_detects_substituted_number_lists_after_matching_prefix(spark):
    render_mean = "What is the mean of {}, {}, {}, {}, {}, {}, {} and {}?".format
    render_total = "Add up the points that the home side scored in its games: {} {} {} {} {} {}".format
    benchmark_df = create_benchmark_df(
        spark,
        (1, render_mean(12, 15, 19, 22, 30, 41, 44, 50)),
        (None, render_total(1, 2, 3, 4, 4, 4)),
    )
    rows = [
        (1, f"{generate_text(1, 40)} {render_mean(*range(61, 69))}"),
        (None, render_mean(*range(8))),
        (2, "What is the mean of 1, 2, 3 or so? Pick from 1, 2, 3, 4, 5, 6, 7 and 8"),
        (3, render_total(5, 6, 7, 8, 9, 10)),
    ]
    assert_same_rows(
        contamination(create_texts_df(spark, rows), benchmark_df).select(
            "doc_id", "coverage"
        ),
        [(1, 1.0), (None, 1.0), (2, None), (3, 15 / 18)],
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_root):
    def normalise(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    data_dir = str(data_root / "sf0.01")
    items = list(
        map(normalise, query_corpus(data_dir, "FROM benchmark")["text"].to_pylist())
    )
    texts = {doc_id: normalise(text) for doc_id, text in read_texts(data_dir).items()}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 20
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)


def test_drops_only_contaminated_rows(spark):
    clean = edge_case_texts()
    contaminated = [
        (None, ITEM),
        (6, ITEM),
        (9, ITEM),
        (9, ITEM),
        (10, f"{generate_text(1, 200_000)} {ITEM}"),
    ]
    benchmark_df = create_benchmark_df(
        spark, (None, ITEM), (None, ITEM), (2, None), (3, ""), (4, "one")
    )
    documents_df = create_texts_df(spark, clean + contaminated)
    result_df = drop_contaminated(documents_df, benchmark_df)
    assert result_df.columns == documents_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), clean)
    assert_same_rows(
        contamination(documents_df, benchmark_df).select("doc_id", "n_items"),
        [(doc_id, 0) for doc_id, _ in clean]
        + [(doc_id, 1) for doc_id, _ in contaminated],
    )
