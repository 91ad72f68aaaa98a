"""Tests for repeated passage detection and match chaining against brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from streamlens.llm import frames, queries
from streamlens.llm.dedup.alignment import MAX_GAP_EDITS, align, edit_distance
from streamlens.llm.dedup.bracket_alignment import align_brackets
from streamlens.llm.dedup.brackets import _needed, find_shared_brackets
from streamlens.llm.dedup.chaining import GAP_COST, Match, score_chains, build_chains
from streamlens.llm.dedup.passages import (
    PassageSettings,
    _seeds,
    remove_passages,
    repeated_passages,
)
from streamlens.llm.frames import materialize
from streamlens.llm.texts import hashed_words, window_hashes
from streamlens.sinks.tables import create_local_df
from streamlens.storage import Location
from tests.llm.corpora import (
    edit_words,
    edge_case_texts,
    generate_text,
    read_texts,
    create_texts_df,
)
from tests.support import assert_same_rows

RANGE_COLUMNS = [
    "doc_id",
    "source_doc_id",
    "start",
    "end",
    "source_start",
    "source_end",
    "edits",
]


def levenshtein(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for pos, right_word in enumerate(right):
            substitution_cost = prev_row[pos] + (left_word != right_word)
            row.append(min(row[-1] + 1, prev_row[pos + 1] + 1, substitution_cost))
    return row[-1]


def make_doc_with_passage(
    doc_id: int, passage: str, before: int = 30
) -> tuple[int, str]:
    return (
        doc_id,
        f"{generate_text((doc_id, 'head'), before)} {passage} {generate_text((doc_id, 'tail'), 25)}",
    )


@pytest.mark.parametrize("seed", range(30))
def test_chain_scores_match_brute_force(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(*rng.sample(range(200), 2), rng.randint(1, 20)) for _ in range(40)
    )
    best_scores = []
    for match in matches:
        candidate_scores = (
            score
            - GAP_COST * (match.start - prev.end + match.source_start - prev.source_end)
            for prev, score in zip(matches, best_scores)
            if prev.end <= match.start and prev.source_end <= match.source_start
        )
        best_scores.append(match.length + max([0, *candidate_scores]))
    assert [score for score, _ in score_chains(matches)] == pytest.approx(best_scores)
    assert (
        sorted(match for chain in build_chains(matches) for match in chain) == matches
    )


def test_wavefront_edit_distance_matches_levenshtein():
    rng = random.Random(1)
    for _ in range(1000):
        left, right = (rng.choices(range(3), k=rng.randrange(28)) for _ in range(2))
        assert edit_distance(left, right) == min(
            levenshtein(left, right), MAX_GAP_EDITS + 1
        )


@pytest.mark.parametrize("min_identity", [0.5, 0.8, 1.0])
def test_pruning_extensions_does_not_change_passages(monkeypatch, min_identity):
    rng, pairs = random.Random(2), []
    for vocab_size in [3, 30, 1000] * 300:
        words = (source := rng.choices(range(vocab_size), k=rng.randint(7, 70))).copy()
        for pos in rng.choices(range(6, len(words)), k=rng.randrange(60)):
            words[pos : pos + 1] = rng.choices(range(vocab_size), k=rng.randrange(3))
        pairs.append((words, source))
    with_pruning = [
        list(align(*pair, [Match(0, 0, 6)], 6, min_identity)) for pair in pairs
    ]
    monkeypatch.setattr("streamlens.llm.dedup.alignment._is_hopeless", lambda *_: False)
    assert with_pruning == [
        list(align(*pair, [Match(0, 0, 6)], 6, min_identity)) for pair in pairs
    ]


@pytest.mark.parametrize("n_spellings", [2, 3, 1000])
def test_batched_bracket_alignment_matches_individual_alignment(n_spellings):
    rng = random.Random(n_spellings)
    rows = []
    expected = []
    for doc_id in range(300):
        word_ids = rng.choices(range(n_spellings), k=200)
        max_repeats = rng.choice([1, 1, 40])
        source = [word for word in word_ids for _ in range(rng.randint(1, max_repeats))]
        words = (source := source[: rng.randint(110, 200)]).copy()
        for pos in rng.sample(range(len(words)), rng.randrange(40)):
            words[pos : pos + 1] = rng.choices(range(n_spellings), k=rng.randrange(3))
        start = rng.randrange(50)
        end = start + rng.randint(50, 70)
        source_start = max(0, start - rng.randrange(2))
        words = words[: end + 50]
        source = source[: end + 50]
        ids = {"doc_id": doc_id, "text_hash": 0, "source_doc_id": -1}
        bracket = dict(zip(RANGE_COLUMNS[2:], (start, end, source_start, end)))
        codes = {
            "words": np.int32(words).tobytes(),
            "source_words": np.int32(source).tobytes(),
        }
        rows.append(
            {**ids, **codes, "start": 0, "source_start": 0, "brackets": [bracket] * 2}
        )
        if end <= min(len(words), len(source)):
            chain = [Match(start, source_start, 6), Match(end - 6, end - 6, 6)]
            max_end = 0
            alignments = align(words, source, chain, 50, 0.8)
            for alignment in sorted(
                alignments, key=lambda x: (x.start, -x.end, x.edits, x)
            ):
                if alignment.end > max_end:
                    expected.append((*ids.values(), *alignment))
                    max_end = alignment.end
    result_batches = align_brackets([pa.RecordBatch.from_pylist(rows)], 6, 50, 0.8)
    assert len(expected) > 50
    assert_same_rows(pa.Table.from_batches(result_batches), expected)


@pytest.mark.parametrize("runs_per_pass", [1000, 3])
def test_periodic_text_does_not_materialize_a_bracket_per_offset(
    spark, monkeypatch, runs_per_pass
):
    def store(df):
        tables.append(materialize(df, "step"))
        return tables[-1]

    monkeypatch.setattr("streamlens.llm.dedup.brackets.RUNS_PER_PASS", runs_per_pass)
    tables = []
    texts = [[7] * 3000, [7] * 25 + [8] + [7] * 25]
    rows = [
        (doc_id, 0, np.int32(words).tobytes()) for doc_id, words in enumerate(texts)
    ]
    encoded_df = create_local_df(
        spark, rows, "doc_id long, text_hash long, codes binary"
    )
    ranges_df = create_local_df(
        spark, [(1, 0, 0, 51)], "doc_id long, text_hash long, start int, end int"
    )
    brackets_df = find_shared_brackets(
        encoded_df, ranges_df, ranges_df.limit(0), 6, 50, 0.8, store
    )
    assert_same_rows(
        brackets_df, [(1, 0, 0, 50, 0, 50), (1, 0, 1, 51, 0, 50), (1, 0, 0, 51, 0, 51)]
    )
    assert max(table.count() for table in tables) <= sum(map(len, texts))


@pytest.mark.parametrize("is_forgetful", [False, True])
def test_resolved_duplicates_do_not_materialize_redundant_brackets(
    spark, monkeypatch, is_forgetful
):
    def store(df):
        tables.append(materialize(df, "step"))
        return tables[-1]

    if is_forgetful:
        monkeypatch.setattr(
            "streamlens.llm.dedup.brackets._needed",
            lambda batches: _needed(batches, n_slots=1),
        )
    tables = []
    texts = [[7] * 60] * 200 + [[7] * 25 + [8] + [7] * 24]
    rows = [
        (doc_id, 0, np.int32(words).tobytes()) for doc_id, words in enumerate(texts)
    ]
    encoded_df = create_local_df(
        spark, rows, "doc_id long, text_hash long, codes binary"
    )
    ranges_df = create_local_df(
        spark, [(200, 0, 0, 50)], "doc_id long, text_hash long, start int, end int"
    )
    brackets_df = find_shared_brackets(
        encoded_df, ranges_df, ranges_df.limit(0), 6, 50, 0.8, store
    )
    assert_same_rows(brackets_df, [(200, 0, 0, 50, 0, 50)])
    n_stored = max(table.count() for table in tables if "bracket" in table.columns)
    assert (n_stored > len(texts)) == is_forgetful


def test_word_codes_are_shuffled_once_across_passes(spark, monkeypatch, capsys):
    def explain_and_write(df, path):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write(df, path)

    rows = [(doc_id, 0, np.arange(50, dtype=np.int32).tobytes()) for doc_id in range(2)]
    encoded_df = materialize(
        create_local_df(spark, rows, "doc_id long, text_hash long, codes binary"),
        "codes",
    )
    ranges_df = create_local_df(
        spark, [(1, 0, 0, 50)], "doc_id long, text_hash long, start int, end int"
    )
    plans, original_write = [], frames._written
    monkeypatch.setattr(frames, "_written", explain_and_write)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("streamlens.llm.dedup.brackets.RUNS_PER_PASS", 30)
    brackets_df = find_shared_brackets(
        encoded_df,
        ranges_df,
        ranges_df.limit(0),
        6,
        50,
        0.8,
        lambda df: materialize(df, "step"),
    )
    assert_same_rows(brackets_df, [(1, 0, 0, 50, 0, 50)])
    assert sum("SortMergeJoin" in plan and "codes#" in plan for plan in plans) == 1


def test_intermediate_tables_are_deleted_after_each_search_step(spark, monkeypatch):
    def snapshot_and_write(df, path):
        remaining = (
            columns
            for table_path, columns in columns_by_path.items()
            if Location(spark, table_path).exists()
        )
        disk_snapshots.append(set().union(*remaining))
        columns_by_path[path] = df.columns
        return original_write(df, path)

    columns_by_path = {}
    disk_snapshots = []
    original_write = frames._written
    monkeypatch.setattr(frames, "_written", snapshot_and_write)
    rows = [
        make_doc_with_passage(doc_id, generate_text("licence", 60))
        for doc_id in range(2)
    ]
    passages_df = repeated_passages(create_texts_df(spark, rows)).select(RANGE_COLUMNS)
    assert_same_rows(passages_df, [(1, 0, 30, 90, 30, 90, 0)])
    assert {"seed", "window", "run", "bracket"} <= set().union(
        *disk_snapshots
    ) - disk_snapshots[-1]


@pytest.mark.parametrize("width", [1, 2, 7, 10])
def test_seeds_are_leftmost_window_minimizers(width):
    texts = [
        "",
        generate_text(1, 49),
        generate_text(2, 50),
        "la di " * 40,
        "two words",
        generate_text(3, 300),
        " ",
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    actual = _seeds(batch, PassageSettings(seed_window=width)).to_pylist()
    for text, row, ngram_hashes in zip(
        texts, actual, window_hashes(hashed_words(batch["text"]), 6).lists()
    ):
        starts = range(len(ngram_hashes) - width + 1) if len(text.split()) >= 50 else []
        positions = sorted(
            {start + ngram_hashes[start : start + width].argmin() for start in starts}
        )
        assert row["places"] == np.int32(positions).tobytes()
        assert row["seeds"] == ngram_hashes[positions].tobytes()


def test_seeds_are_computed_once_per_document(spark, monkeypatch):
    def seeds_spy(batch, settings):
        n_seeded.add(len(batch))
        return _seeds(batch, settings)

    n_seeded = spark.sparkContext.accumulator(0)
    monkeypatch.setattr("streamlens.llm.dedup.passages._seeds", seeds_spy)
    rows = [
        make_doc_with_passage(doc_id, generate_text("licence", 60))
        for doc_id in range(3)
    ]
    assert repeated_passages(create_texts_df(spark, rows)).count() == 2
    assert n_seeded.value == len(rows)


def test_words_far_from_shared_seeds_are_not_exploded_into_rows(spark, monkeypatch):
    def map_in_arrow_spy(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                n_rows.add(len(batch))
                yield batch

        return map_in_arrow(df, count_output_rows, schema)

    words = generate_text("hidden", 55).split()
    parts = [words[:49], words[-49:], words, words]
    documents_df = create_texts_df(
        spark,
        [
            make_doc_with_passage(i, " ".join(part), 5000)
            for i, part in enumerate(parts)
        ],
    )
    n_rows = spark.sparkContext.accumulator(0)
    map_in_arrow = type(documents_df).mapInArrow
    monkeypatch.setattr(type(documents_df), "mapInArrow", map_in_arrow_spy)
    assert_same_rows(
        repeated_passages(documents_df).select(RANGE_COLUMNS),
        [(3, 2, 5000, 5055, 5000, 5055, 0)],
    )
    assert 0 < n_rows.value < len(parts) * 5000 / 2


def test_covers_all_repeated_windows_without_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    words_by_doc = {
        i: text.encode().lower().split() for i, text in read_texts(data_dir).items()
    }
    first_doc_by_hash, repeated = {}, set()
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                != doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))

    passages = queries.shared_passages(spark, data_dir).collect()
    covered = {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.end)
    }
    assert len(repeated) > 10_000 and repeated <= covered
    for row in passages:
        words = words_by_doc[row.doc_id][row.start : row.end]
        source = words_by_doc[row.source_doc_id][row.source_start : row.source_end]
        assert row.source_doc_id < row.doc_id and 5 * row.edits <= len(words) >= 50
        assert (
            words == source
            or len(words) > 250
            or levenshtein(words, source) <= row.edits
        )


def test_detects_passages_with_substitutions_insertions_and_deletions(spark):
    passage = generate_text("passage", 120)
    words = passage.split()
    gapped = " ".join(
        [*words[:40], "an", "added", "remark", *words[40:80], *words[84:]]
    )
    rows = [
        make_doc_with_passage(1, passage, before=10),
        make_doc_with_passage(2, edit_words(passage, [20, 45, 70, 95])),
        make_doc_with_passage(3, gapped),
        make_doc_with_passage(4, " ".join(words[:50]).upper()),
        make_doc_with_passage(5, " ".join(words[:49])),
        make_doc_with_passage(
            6, " ".join(words[90:] + words[60:90] + words[30:60] + words[:30])
        ),
    ]
    assert_same_rows(
        repeated_passages(create_texts_df(spark, rows)).select(RANGE_COLUMNS),
        [
            (2, 1, 30, 150, 10, 130, 4),
            (3, 1, 30, 149, 10, 130, 7),
            (4, 1, 30, 80, 10, 60, 0),
        ],
    )


def test_detects_most_short_passages_with_random_edits(spark):
    rng, rows = random.Random(8), []
    for source_id in range(0, 800, 2):
        passage = generate_text(source_id, 80)
        n_edits = 4 if source_id < 400 else 8
        edited = edit_words(passage, rng.sample(range(80), n_edits), source_id)
        rows += [
            make_doc_with_passage(source_id, passage),
            make_doc_with_passage(source_id + 1, edited),
        ]
    detected_ids = {
        row.doc_id for row in repeated_passages(create_texts_df(spark, rows)).collect()
    }
    n_lightly_edited = sum(doc_id < 400 for doc_id in detected_ids)
    assert n_lightly_edited >= 198 and len(detected_ids) - n_lightly_edited >= 190


def test_detects_passage_despite_earlier_partial_matches(spark):
    rows, expected = [], []
    for base_id in range(0, 400, 10):
        words = generate_text(base_id, 50 + base_id // 50).split()
        parts = [words[:49], words[-49:]] if base_id % 20 else [words[5:45]]
        rows += [
            make_doc_with_passage(base_id + i, " ".join(part))
            for i, part in enumerate(parts)
        ]
        rows += [make_doc_with_passage(base_id + i, " ".join(words)) for i in (5, 6)]
        expected.append(
            (base_id + 6, base_id + 5, 30, 30 + len(words), 30, 30 + len(words), 0)
        )
        rows.append(
            make_doc_with_passage(
                base_id + 7, edit_words(" ".join(words), [25], base_id)
            )
        )
        expected.append(
            (base_id + 7, base_id + 5, 30, 30 + len(words), 30, 30 + len(words), 1)
        )
    assert_same_rows(
        repeated_passages(create_texts_df(spark, rows)).select(RANGE_COLUMNS), expected
    )


def test_detects_edited_copies_despite_many_earlier_partial_matches(spark):
    rows, expected = [], []
    for base_id in range(0, 2000, 200):
        words = generate_text(base_id, 70).split()
        fragments = [words[start : start + 10] for start in range(0, 65, 5)]
        parts = [words[:45], words[25:]] * 40 if base_id % 400 else fragments * 3
        rows += [
            make_doc_with_passage(base_id + i, " ".join(part))
            for i, part in enumerate(parts)
        ]
        rows.append(make_doc_with_passage(base_id + 100, " ".join(words)))
        for doc_id, replacement in enumerate(
            [["x1"], ["x2"], [], ["x3", words[35]]], base_id + 101
        ):
            edited = [*words[:35], *replacement, *words[36:]]
            rows.append(make_doc_with_passage(doc_id, " ".join(edited)))
            expected.append((doc_id, base_id + 100, 30, 30 + len(edited), 30, 100, 1))
    assert_same_rows(
        repeated_passages(create_texts_df(spark, rows)).select(RANGE_COLUMNS), expected
    )


def test_source_can_consist_of_repeated_passages(spark):
    words = generate_text("joined", 120).split()
    parts = [words[:60], words[60:], words[45:75], words]
    rows = [
        make_doc_with_passage(doc_id, " ".join(part))
        for doc_id, part in enumerate(parts)
    ]
    rows.append(make_doc_with_passage(4, edit_words(" ".join(words[25:95]), [35])))
    passages_df = repeated_passages(create_texts_df(spark, rows)).filter("doc_id = 4")
    assert_same_rows(passages_df.select(RANGE_COLUMNS), [(4, 3, 30, 100, 55, 125, 1)])


def test_shared_passage_links_every_copy_to_first_document(spark, monkeypatch):
    monkeypatch.setattr("streamlens.llm.frames.MAX_BROADCAST_BYTES", -1)
    rows = [
        make_doc_with_passage(doc_id, generate_text("licence", 60))
        for doc_id in range(600)
    ]
    passages_df = repeated_passages(create_texts_df(spark, rows)).select(RANGE_COLUMNS)
    assert_same_rows(
        passages_df, [(doc_id, 0, 30, 90, 30, 90, 0) for doc_id in range(1, 600)]
    )


def test_periodic_text_is_covered_by_few_passages(spark):
    passages = repeated_passages(
        create_texts_df(spark, [(1, "la " * 55), (2, "la " * 5000)])
    ).collect()
    assert {pos for row in passages for pos in range(row.start, row.end)} == set(
        range(5000)
    )
    assert len(passages) <= 200


def test_removes_later_copies_and_preserves_edge_case_rows(spark):
    passage = generate_text("twice", 80)
    periodic_text = "la " * 30_000
    unchanged_rows = [
        *edge_case_texts(),
        (None, passage),
        (20, generate_text("own", 60) * 3),
        (21, periodic_text),
    ]
    cases = {
        (
            22,
            f"\n Before.\n{passage}\tBetween {passage}\nafter",
        ): "\n Before.\nBetween after",
        (22, "another text under that id"): "another text under that id",
        (23, periodic_text): "",
        (24, re.sub(" ", "\n", passage)): "",
    }
    documents_df = create_texts_df(spark, [*unchanged_rows, *cases, *cases])
    result_df = remove_passages(documents_df, repeated_passages(documents_df))
    assert result_df.columns == documents_df.columns
    expected = unchanged_rows + 2 * [
        (doc_id, expected_text) for (doc_id, _), expected_text in cases.items()
    ]
    assert_same_rows(result_df.select("doc_id", "text"), expected)
