"""Tests for quality rules (SQL parity, risk bound) and classifier accuracy on held-out labels."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from streamlens.llm import definitions, queries
from streamlens.llm.frames import scratch_tables
from streamlens.llm.quality.classifier import fit_quality_network, quality_score
from streamlens.llm.quality.network import STRIDE, WIDTH, ByteNetwork, sample_chunks
from streamlens.llm.quality.risk_control import binomial_tail, certified_cutoffs
from streamlens.llm.quality.rules import apply_quality_rules
from streamlens.sinks.tables import create_local_df
from tests.llm.corpora import (
    query_corpus,
    edge_case_texts,
    generate_text,
    create_texts_df,
    write_corpus,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"


def random_network() -> ByteNetwork:
    rng = np.random.default_rng(0)
    return ByteNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in ByteNetwork.untrained(rng))
    )


def test_text_metrics_match_sql_definition(spark, small_lab, tmp_path):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x85",
        "a b c ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(500)]
    texts += [text for _, text in edge_case_texts(2000)]
    for data_dir in (small_lab, write_corpus(tmp_path, documents=enumerate(texts))):
        expected = query_corpus(data_dir, definitions.TEXT_MEASURES)
        verdicts_df = queries.quality_verdicts(spark, data_dir)
        assert_same_rows(verdicts_df.select(expected.column_names), expected)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 90), (3, 90), (20, 600), (130, 3000), (5, 5)]
    df = create_local_df(spark, cases, "k long, n long")

    def exact_cdf(k: int, n: int) -> float:
        return sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)) / 20**n

    tails_df = df.withColumn("tail", binomial_tail(F.col("k"), F.col("n"), 0.05))
    assert_same_rows(tails_df, [(k, n, exact_cdf(k, n)) for k, n in cases])


def test_certified_cutoffs_bound_true_risk_in_all_strata(spark):
    # Usable documents have noise scores uniform on 0..499 plus a per-stratum offset.
    # Low-quality documents overlap the top 40% of that range.
    rng = random.Random(4)
    offsets = {f"s{i}": 10 * i for i in range(40)}
    score_ranges = {1: range(500), 0: range(300, 600)}
    cases = [(stratum, label) for stratum in offsets for label in (0, 1) * 1200]
    cases += [("few", 0), ("few", 1)] * 30
    rows = [
        (
            doc_id,
            stratum,
            label,
            offsets.get(stratum, 0) + rng.choice(score_ranges[label]),
        )
        for doc_id, (stratum, label) in enumerate(cases)
    ]
    labelled_df = create_local_df(
        spark, rows, "doc_id long, stratum string, quality int, noise long"
    )
    with scratch_tables(spark, "test") as store:
        cutoffs = certified_cutoffs(labelled_df, ["noise"], 0.1, 0.05, store).collect()

    assert {row.stratum for row in cutoffs} == offsets.keys()
    for row in cutoffs:
        true_risk = (499 + offsets[row.stratum] - row.max_noise) / 500
        assert 0.03 < true_risk <= 0.1
        assert row.slack > 0 and row.p_value <= 0.05 / 41


def test_cutoffs_apply_per_stratum(spark):
    def make_text(doc_id: int) -> str:
        return generate_text(doc_id, 60).replace(" ", "** " if doc_id % 4 == 0 else " ")

    rows = [
        (doc_id, make_text(doc_id)) for doc_id in range(1000, 1700)
    ] + edge_case_texts()
    documents_df = create_texts_df(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") >= 1600, "xx")
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(1000, 1500)]
    labels += [(None, 1), (1001, 1), (1002, 0), (1003, None), (1600, 0), (1601, 1)]
    report = apply_quality_rules(
        documents_df, create_local_df(spark, labels, LABELS_SCHEMA)
    )

    assert [row.stratum for row in report.cutoffs.collect()] == [""]
    assert_same_rows(
        report.verdicts.select("doc_id", "n_repeat_words", "kept"),
        [
            (
                doc_id,
                0,
                len((text or "").split()) >= 50
                and ("**" not in text or doc_id >= 1600),
            )
            for doc_id, text in rows
        ],
    )


def test_network_probabilities_match_reference_implementation():
    network = random_network()
    texts = [
        "",
        "é",
        "x" * 121,
        "x" * 122,
        generate_text(1, 40),
        generate_text(2, 5000),
        "",
    ]

    def reference_score(text: str) -> float:
        n_strides = max(2, math.ceil((len(text.encode()) + WIDTH - 1) / STRIDE))
        padded_ids = [256] * (WIDTH - 1) + list(text.encode()) + [256] * 3 * STRIDE
        windows = network.embedding[sliding_window_view(padded_ids, WIDTH)]
        activations = windows.reshape(len(windows), -1) @ network.filters
        starts = range(0, (n_strides - 1) * STRIDE, STRIDE)
        pooled = np.array(
            [activations[start : start + 2 * STRIDE].max(axis=0) for start in starts]
        )
        logits = (
            np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
            @ network.output
        )
        return 1 / (1 + math.exp(-logits.mean() - network.output_bias[0]))

    assert network.probabilities(pa.array(texts)) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_gradients_match_finite_differences():
    network = random_network()
    texts = pa.array([generate_text(1, 12), generate_text(2, 9)])
    gradients = network.gradients(sample_chunks(texts, 1), np.array([0, 1]))

    def loss(weights) -> float:
        negative_score, positive_score = ByteNetwork(*weights).probabilities(texts)
        return -(math.log(1 - negative_score) + math.log(positive_score)) / 2

    for i, gradient in enumerate(gradients):
        step = np.random.default_rng(i).normal(0, 1e-7, gradient.shape)
        perturbed = [*network[:i], network[i] + step, *network[i + 1 :]]
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifier_has_high_per_class_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.quality_scores(spark, data_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        query_corpus(data_dir, "FROM labels").to_pandas()
    )
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    for label in (0, 1):
        assert (held_out[held_out.quality == label].predicted == label).mean() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(40)]
    data_dir = write_corpus(tmp_path, documents=documents)
    held_out_ids = [
        row.doc_id
        for row in queries.quality_scores(spark, data_dir).collect()
        if row.held_out
    ]
    write_corpus(
        tmp_path,
        documents=documents,
        labels=[(doc_id, doc_id % 2) for doc_id in held_out_ids],
    )
    assert len(held_out_ids) > 3
    assert {row.score for row in queries.quality_scores(spark, data_dir).collect()} == {
        0.5
    }


def test_training_ignores_row_order_and_scoring_handles_edge_cases(spark):
    rows = edge_case_texts()
    rows += [
        (n, generate_text(n, 30).upper() if n % 2 else generate_text(n, 30))
        for n in range(10, 60)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(70)] + [
        (None, 1),
        (3, None),
        (4, 0),
    ]
    labels_df = create_local_df(spark, labels, LABELS_SCHEMA)
    first_model, second_model = (
        fit_quality_network(
            create_texts_df(spark, train_rows), labels_df, max_documents=40, steps=60
        )
        for train_rows in (rows, rows[::-1])
    )
    assert all((left == right).all() for left, right in zip(first_model, second_model))

    text_with_noisy_suffix = generate_text(0, 300) + generate_text(1, 3000).upper()
    df = create_texts_df(
        spark, [*rows, (100, generate_text(0, 300)), (101, text_with_noisy_suffix)]
    )
    scores = df.select("doc_id", quality_score("text", first_model)).collect()
    assert len(scores) == len(rows) + 2 and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[101] < 0.3 < dict(scores)[100]
