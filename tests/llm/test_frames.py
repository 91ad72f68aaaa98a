"""Tests that broadcast, prefiltered and sort-merge joins on materialized tables agree."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamlens.llm import frames, key_filter
from streamlens.llm.frames import (
    only,
    sparse_join,
    materialize,
    text_hash,
    exclude_documents,
)
from streamlens.llm.key_filter import KeyFilter, key_sieve
from streamlens.sinks.tables import create_local_df


@pytest.fixture(params=["broadcast", "filtered", "crowded filter", "sorted"])
def any_join(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    if request.param == "crowded filter":
        monkeypatch.setattr(key_filter, "BLOCKS", 1)
    if request.param == "sorted":
        monkeypatch.setattr(frames, "USEFUL_KEYS", -1)


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "BLOCKS", 256)
    n_keys = 48 * 256
    df = spark.range(200_000)
    key_hash = F.xxhash64("id")
    bloom_filter = KeyFilter(spark.range(n_keys), key_hash)
    candidates = {row.id for row in bloom_filter.possible(df, key_hash).collect()}
    assert candidates >= set(range(n_keys))
    assert len(candidates) - n_keys < 0.02 * 200_000
    assert bloom_filter.ruled_out(df, key_hash).count() == 200_000 - len(candidates)


@pytest.mark.parametrize("n_keys", [0, 1, 1000, 48 * 256])
def test_key_sieve_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, n_keys
):
    monkeypatch.setattr(key_filter, "BLOCKS", 256)
    key_hash = F.xxhash64("id").bitwiseOR(7).alias("key")
    hashes = spark.range(200_000).select(key_hash).toArrow()["key"].to_numpy()
    with key_sieve(spark.range(n_keys).select(key_hash), "key") as find_candidates:
        candidates = set(find_candidates(hashes).tolist())
    assert candidates >= set(range(n_keys))
    assert len(candidates) - n_keys < 0.02 * 200_000


def test_sparse_join_returns_all_matching_pairs(spark, any_join):
    left = [(key, f"row {key}") for key in (*range(500), 7, 7, None)]
    right = [(key, side) for key in (*range(0, 900, 7), None) for side in "ab"]
    left_df = create_local_df(spark, left, "key long, block string")
    right_df = materialize(
        create_local_df(spark, right, "key long, side string"), "table"
    )
    expected = [
        (*row, side) for row in left for key, side in right if row[0] == key is not None
    ]
    assert collect_row_counts(sparse_join(left_df, right_df, "key")) == Counter(
        expected
    )


def test_sparse_semi_join_filters_before_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    right_df = materialize(spark.range(10), "table")
    sparse_join(spark.range(1000), right_df, "id", how="left_semi").explain()
    plan = capsys.readouterr().out
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_semi_and_anti_joins_split_documents(spark, any_join):
    matched = [(doc_id, f"text {doc_id}", 1, "x") for doc_id in range(150)]
    matched += [(None, "no id", 1, None), (1000, None, 1, "x"), matched[0]]
    unmatched = [(doc_id, f"text {doc_id}", 0, "y") for doc_id in range(150, 400)]
    unmatched += [
        (0, "same id", 0, "y"),
        (1001, "text 0", 0, "y"),
        (None, None, 0, None),
        unmatched[0],
    ]
    schema = "doc_id long, text string, block int, word_0 string"
    documents_df = create_local_df(spark, matched + unmatched, schema)
    keys_df = materialize(
        documents_df.filter("block = 1").select("doc_id", text_hash()), "findings"
    )
    assert collect_row_counts(only(documents_df, keys_df)) == Counter(matched)
    assert collect_row_counts(exclude_documents(documents_df, keys_df)) == Counter(
        unmatched
    )
    assert collect_row_counts(
        exclude_documents(documents_df, keys_df.limit(0))
    ) == Counter(matched + unmatched)
    assert exclude_documents(documents_df, keys_df).columns == documents_df.columns
