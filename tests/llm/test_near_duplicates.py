"""Tests for near-duplicate grouping against an all-pairs reference, and for its individual steps."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import definitions, queries
from streamlens.llm.components import connected_components
from streamlens.llm.dedup import hyperminhash
from streamlens.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from streamlens.llm.frames import scratch_tables
from streamlens.llm.texts import Ragged
from streamlens.sinks.tables import create_local_df
from tests.llm.corpora import (
    query_corpus,
    edit_words,
    edge_case_texts,
    generate_text,
    create_texts_df,
    write_corpus,
)
from tests.support import assert_same_rows


def sketches(hash_sets: np.ndarray) -> np.ndarray:
    return hyperminhash.sketch(
        Ragged.of_sizes(hash_sets.ravel(), [hash_sets.shape[1]] * len(hash_sets))
    )


def random_hashes(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64)


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    smaller = 5 << 56 | 0b1_0000000011_1 << 37
    larger = 5 << 56 | 1 << 50
    (registers,) = sketches(np.array([[larger, smaller]], np.uint64))
    assert np.flatnonzero(registers).tolist() == [5]
    assert divmod(int(registers[5]), 1024) == (3 + 1, 1023 - 0b11)


@pytest.mark.parametrize("size", [20, 300, 5000])
def test_jaccard_estimate_is_unbiased_and_prefilters_keep_pairs_at_threshold(size):
    union = random_hashes(size, 400, size)
    sizes = np.full(400, size * 9 // 10)
    left = sketches(union[:, size // 10 :])
    right = sketches(union[:, : -size // 10])
    estimates, n_used_registers = hyperminhash.estimate_jaccard(
        left, right, sizes, sizes
    )
    banding = hyperminhash.Banding.for_similarity(0.8, 1e-5)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert hyperminhash.may_reach_threshold(0.8, estimates, n_used_registers).all()
    assert (banding.keys(left) == banding.keys(right)).any(axis=1).all()
    assert not (banding.keys(left)[1:] == banding.keys(right)[:-1]).any()


def test_expected_collisions_match_observed_for_disjoint_sets():
    left = sketches(random_hashes(1, 300, 900))
    right = sketches(random_hashes(2, 300, 2000))
    observed = ((left[:, None] == right) & (right > 0)).sum(axis=2).mean()
    (expected,) = hyperminhash.expected_collisions(np.array([900]), np.array([2000]))
    assert observed == pytest.approx(expected, rel=0.1)


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = [(node, node + 1) for node in range(100, 400)]
    star = [(999, node) for node in range(500, 700)]
    edges_df = create_local_df(
        spark, [*chain, *star, *star, (7, 7), (8, None)], "left long, right long"
    )
    with scratch_tables(spark, "test") as store:
        grouped = connected_components(edges_df, store).groupBy("component")
        assert_same_rows(
            grouped.agg(F.sort_array(F.collect_list("node"))).drop("component"),
            [([*range(100, 401)],), ([*range(500, 700), 999],)],
        )


def test_components_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = query_corpus(data_dir, definitions.NEAR_DUPLICATE_COMPONENTS)
    assert_same_rows(queries.near_duplicate_components(spark, data_dir), expected)


def test_large_cluster_near_threshold_matches_reference_with_small_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("streamlens.llm.dedup.near_duplicates.BLOCK_SETS", 40)
    monkeypatch.setattr("streamlens.llm.frames.MAX_BROADCAST_BYTES", -1)
    rng = random.Random(5)
    texts = [generate_text("origin", 150)]
    for seed in range(500):
        positions = rng.sample(range(150), rng.choice([0, 2, 3, 4, 5, 6]))
        texts.append(edit_words(rng.choice(texts[:60]), positions, seed))
    texts += [
        "a",
        "A",
        "a b",
        " a\tB ",
        "b a",
        "a b c",
        "a b c a b c",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    rng.shuffle(texts)
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    expected = query_corpus(data_dir, definitions.NEAR_DUPLICATE_COMPONENTS)
    assert 100 < sum(expected["kept"].to_pylist()) < 300
    assert_same_rows(queries.near_duplicate_components(spark, data_dir), expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_prefix(seed: str, n_shingles: int) -> str:
        return " ".join(generate_text(seed, 104).split()[: n_shingles + 4])

    rows = [
        (1, make_prefix("a", 100)),
        (2, make_prefix("a", 80)),
        (3, make_prefix("b", 100)),
        (4, make_prefix("b", 79)),
    ]
    groups_df = near_duplicate_groups(create_texts_df(spark, rows))
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = edge_case_texts()
    duplicates = [
        (8, edit_words(generate_text("twice", 80), [0])),
        (None, generate_text("twice", 80)),
        (None, generate_text("unnamed", 60)),
        (9, generate_text("second of two", 70).upper()),
    ]
    ties = [(10, edit_words(generate_text("tie", 90), [0], seed)) for seed in "abc"]
    documents_df = create_texts_df(spark, rows + duplicates + ties + [(11, "")])
    deduplicated_df = drop_near_duplicates(documents_df)

    assert deduplicated_df.schema.names == documents_df.schema.names
    actual = deduplicated_df.select("doc_id", "text").collect()
    assert_same_rows([row for row in actual if row.doc_id != 10], {*rows, (11, "")})
    assert len([row for row in actual if row.doc_id == 10]) == 1
    assert all(left != right for left, right in combinations(actual, 2))
