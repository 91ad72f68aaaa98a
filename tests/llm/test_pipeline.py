"""End-to-end pipeline tests and invariants shared by all queries. The email address is fake."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from streamlens.llm import queries
from streamlens.llm.frames import bounded_sample, materialize
from streamlens.llm.tables import SCHEMAS
from streamlens.llm.tokens.bpe import decode
from streamlens.llm.tokens.vocabulary import RANKS_FILE, resolve_vocabulary_path
from streamlens.sinks.tables import create_local_df
from tests.llm.corpora import (
    edit_words,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_rows

JVM_ONLY_QUERIES = [
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.url_verdicts,
]
QUERIES = [
    *JVM_ONLY_QUERIES,
    queries.shared_passages,
    queries.quality_scores,
    queries.token_digests,
    queries.personal_data_report,
    queries.near_duplicate_components,
    queries.corpus_languages,
    queries.packed_token_index,
    corpus_pipeline.run,
]


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text("item", 20)
    original_text = generate_text("original", 100)
    texts = {
        1: original_text,
        2: edit_words(original_text, [50]),
        3: "12 34 -- 56",
        4: f"{generate_text(4, 60)} {benchmark_text}",
        5: f"{generate_text(5, 60)} someone@example.org",
    }
    documents = [
        (doc_id, text, "en", "crawl", len(text)) for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents, benchmark=[(0, benchmark_text)]
    )
    decoded_col = decode("ids", resolve_vocabulary_path(RANKS_FILE))
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select(
            "doc_id", decoded_col, "decodes_back"
        ),
        [(1, original_text, True), (5, f"{generate_text(5, 60)} [EMAIL]", True)],
    )


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("language_id", 9),
        ("near_dedup", 12),
        ("decontamination", 13),
        ("pii", 13),
        ("bpe", 13),
    ],
)
def test_stage_handles_edge_cases_in_isolation(
    spark, small_lab, ahead, request, name, n_kept
):
    def check(name, n_kept):
        rows = [
            (*row, None if row[0] == 6 else "en", None, None)
            for row in edge_case_texts(20_000)
        ]
        documents_df = with_conflicting_columns(
            create_local_df(spark, rows, SCHEMAS["documents"])
        )
        result_df = materialize(
            dict(corpus_pipeline.STAGES)[name](spark, documents_df, small_lab), name
        )
        assert result_df.count() == n_kept
        assert name == "bpe" or result_df.dtypes == documents_df.dtypes

    ahead(request.node, check)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_empty_result(spark, tmp_path, ahead, request, query):
    def check(query):
        (tmp_path / query.__name__).mkdir()
        assert query(spark, write_corpus(tmp_path / query.__name__)).collect() == []

    ahead(request.node, check)


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, small_lab, monkeypatch, capsys, query
):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, small_lab).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 2
    for node in ("Python", "Pandas", "Arrow", "RDD", "Cartesian", "NestedLoop"):
        assert node not in plans


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(20_000).select((F.col("id") % 5000).alias("key"))
    first, second = (
        to_sorted_rows(bounded_sample(df.repartition(n), 50, "key")) for n in (1, 7)
    )
    assert first == second and len(set(first)) == 50
    assert bounded_sample(df, 6000, "key").count() == 5000
