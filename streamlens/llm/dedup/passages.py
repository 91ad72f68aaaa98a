"""Detect and remove exact and near-duplicate passages across documents.

Seeds are minimisers of word k-mers. Each occurrence of a seed is joined only to the first document
that contains it, so a passage shared by a million documents produces a million matches rather than
all pairs. A document's matches are chained per source, and the words around each chain are fetched
and aligned. An exact-match pass at the boundaries ensures that no exact duplicate is missed. Where
shared seeds remain uncovered, their first documents may contain only fragments of an edited
passage, so its source is looked up by both endpoints.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.columns import let
from streamlens.llm.dedup.alignment import Passage, align
from streamlens.llm.dedup.bracket_alignment import align_brackets
from streamlens.llm.dedup.brackets import find_shared_brackets
from streamlens.llm.dedup.chaining import Match, build_chains
from streamlens.llm.dedup.exact_windows import (
    CODE_BYTES,
    find_missed_repeats,
    hash_word_runs,
)
from streamlens.llm.frames import (
    Store,
    with_join_hint,
    document_join_condition,
    sparse_join,
    step_tables,
    materialize,
    text_hash,
)
from streamlens.llm.key_filter import KeyPredicate, key_sieve
from streamlens.llm.texts import (
    Ragged,
    hashed_words,
    map_text_rows,
    map_texts,
    iter_slices,
    utf8_bytes,
    sanitize_text,
)

_RANGE_COLUMNS = (
    "start",
    "end",
    "source_start",
    "source_end",
    "seeds_start",
    "seeds_end",
)
_CHAIN_COLUMNS = ("doc_id", "source_doc_id", *_RANGE_COLUMNS)
_PASSAGE_COLUMNS = ("doc_id", "text_hash", "source_doc_id", *Passage._fields)
# Bucket width in words. Brackets that start in the same bucket share their excerpts.
_BUNDLE_WORDS = 128
_SEED_BYTES = 8


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds and seeding parameters for passage deduplication.

    A passage has at least ``min_words`` words, with at least a ``min_identity`` fraction unedited.
    A seed is the minimum hash of ``seed_window`` consecutive k-mers of ``seed_words`` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    seed_window: int = 10

    def __post_init__(self):
        if not (0 < self.min_identity <= 1 and self.seed_window >= 1):
            raise ValueError("min_identity must be a share, and seed_window at least 1")
        if not 1 <= self.seed_words <= self.sure_span:
            raise ValueError(
                "a passage must be long enough for a seed window at either end"
            )

    @property
    def sure_span(self) -> int:
        """Minimum number of words spanned by the seeds of an exact duplicate passage."""
        return self.min_words - 2 * (self.seed_window - 1)


def repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared with A to Z lowercased. ``start`` and ``end``
    are zero-based word offsets, end exclusive, as are ``source_start`` and ``source_end`` in
    ``source_doc_id``. ``edits`` counts the edits between the two ranges. Passages covered by others
    are dropped. Every exact duplicate is covered; a near-duplicate needs two intact seeds. Earlier
    documents with fragments of it mask it only if they also contain both of its endpoints the same
    distance apart.

    No rows are returned for the first document containing a passage, duplicates within a document,
    or texts that are null or shorter than a passage. Rows with a null id are ignored. Duplicate
    rows count once, and ``text_hash`` distinguishes different texts with the same id.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_hash(), sanitize_text("text").alias("text")
    )
    spark = documents.sparkSession
    with step_tables(spark, "passages") as store:

        def align_candidates(df: DataFrame, align_fn: Callable) -> DataFrame:
            return store(
                _with_excerpts(df, encoded_docs).mapInArrow(
                    align_fn, _long_fields_ddl(_PASSAGE_COLUMNS)
                )
            )

        chains = _find_seed_chains(texts.drop("text_hash"), settings, store)
        encoded_docs = _encode_words(chains, texts, store)
        candidate_chains = chains.filter(F.octet_length("matches") > 0)
        aligned = align_candidates(
            candidate_chains, lambda batches: _align_batches(batches, settings)
        )
        padding = settings.seed_window - 1
        candidate_ranges = candidate_chains.withColumns(
            {
                "start": F.col("seeds_start") - padding,
                "end": F.col("seeds_end") + padding,
            }
        )
        with step_tables(spark, "windows") as store_temp:
            exact_matches = find_missed_repeats(
                encoded_docs, candidate_ranges, aligned, settings.min_words, store_temp
            )
            passages = aligned.union(store(exact_matches))
        seed_ranges = chains.selectExpr(
            "doc_id", "seeds_start AS start", "seeds_end AS `end`"
        )
        match_params = settings.seed_words, settings.min_words, settings.min_identity
        with step_tables(spark, "brackets") as store_temp:
            brackets = find_shared_brackets(
                encoded_docs, seed_ranges, passages, *match_params, store_temp
            )
            bundles = store(_bundle_brackets(brackets, settings.min_words))
        bracket_passages = align_candidates(
            bundles, lambda batches: align_brackets(batches, *match_params)
        )
        return materialize(
            _drop_redundant_passages(
                passages.union(bracket_passages), settings.min_words
            ),
            "repeated-passages",
        )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages found by :func:`repeated_passages` from each document's ``text``.

    All rows and columns are preserved. Each word is removed along with its trailing whitespace.
    Null text stays null.
    """
    ranges = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")
    removals = with_join_hint(
        materialize(passages.groupBy("doc_id", "text_hash").agg(ranges), "passage-cuts")
    )
    text, ranges = documents["text"], removals["ranges"]

    def concat_remaining_words(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), ranges["end"])
        ends = F.concat(ranges["start"], F.array(F.size(words)))

        def slice_words(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.slice(words, (start + 1).cast("int"), length.cast("int"))

        return F.array_join(F.flatten(F.zip_with(starts, ends, slice_words)), "")

    remaining_text = let(
        F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), concat_remaining_words
    )
    indent = F.regexp_extract(text, r"^\s*", 0)
    cleaned_text = (
        F.when(ranges.isNull(), text)
        .otherwise(F.concat(indent, remaining_text))
        .alias("text")
    )
    return documents.join(
        removals, document_join_condition(documents, removals), "left"
    ).select(
        *(
            cleaned_text if name == "text" else documents[f"`{name}`"]
            for name in documents.columns
        )
    )


def _long_fields_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"`{name}` long" for name in names)


def _find_seed_chains(
    texts: DataFrame, settings: PassageSettings, store: Store
) -> DataFrame:
    """Find the seed chains each document shares with earlier ones, computing seeds only once."""
    with step_tables(texts.sparkSession, "seeds") as store_temp:
        packed_seeds = store_temp(_compute_packed_seeds(texts, settings))
        sources = store_temp(_find_seed_sources(packed_seeds))
        with key_sieve(sources, "seed") as bloom_filter:
            anchors = _find_anchors(packed_seeds, sources, bloom_filter, settings)
            schema = f"{_long_fields_ddl(_CHAIN_COLUMNS)}, matches binary"
            return store(
                anchors.mapInArrow(
                    lambda batches: _chain_batches(batches, settings), schema
                )
            )


def _find_anchors(
    packed_seeds: DataFrame,
    sources: DataFrame,
    bloom_filter: KeyPredicate,
    settings: PassageSettings,
) -> DataFrame:
    """Collect each document's anchors in text order.

    An anchor is a seed shared with an earlier document, given by its position in both.
    """
    span = F.max("place") - F.min("place") + settings.seed_words
    anchors = F.sort_array(F.collect_set(F.struct("place", "source", "source_place")))
    return (
        _explode_seeds(packed_seeds, lambda seeds: bloom_filter(seeds.values))
        .join(with_join_hint(sources), "seed")
        .filter(F.col("doc_id") > F.col("source"))
        .groupBy("doc_id")
        .agg(anchors.alias("anchors"), span.alias("span"))
        .filter(2 * F.col("span") >= settings.sure_span)
    )


def _find_seed_sources(packed_seeds: DataFrame) -> DataFrame:
    """Return the first document and position of each seed that occurs in multiple texts."""
    return (
        _explode_seeds(packed_seeds, _first_occurrences)
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source"),
            F.min_by("place", "doc_id").alias("source_place"),
            F.count("*").alias("holders"),
        )
        .filter(F.col("holders") > 1)
        .drop("holders")
    )


def _compute_packed_seeds(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return one row per text, with 64-bit ``seeds`` and 32-bit ``places`` packed as binary."""
    return map_text_rows(
        texts,
        lambda batches: (_seeds(batch, settings) for batch in batches),
        "doc_id long, seeds binary, places binary",
    )


def _seeds(batch: pa.RecordBatch, settings: PassageSettings) -> pa.RecordBatch:
    """Compute the minimisers of each text and their word positions."""
    words = hashed_words(batch["text"])
    hashes = hash_word_runs(words.values, settings.seed_words)
    word_counts = words.sizes()
    min_indices = _sliding_argmin(hashes, settings.seed_window)
    text_ends = np.repeat(
        words.offsets[1:] * (word_counts >= settings.min_words), word_counts
    )[: len(min_indices)]
    is_full_window = (
        np.arange(len(min_indices)) + (settings.seed_window + settings.seed_words - 1)
        <= text_ends
    )
    is_seed = np.zeros(len(hashes), bool)
    is_seed[min_indices[is_full_window]] = True

    seed_indices = np.flatnonzero(is_seed)
    seeds = Ragged(hashes[seed_indices], np.searchsorted(seed_indices, words.offsets))
    positions = Ragged(
        (seed_indices - words.offsets[seeds.owners()]).astype(np.int32), seeds.offsets
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "seeds": seeds.to_binary(),
            "places": positions.to_binary(),
        }
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width``, by doubling the span."""
    offsets, span = np.zeros(len(values), np.int32), 1
    while step := min(span, width - span):
        left, right = values[:-step], values[step:]
        offsets = np.maximum(offsets[:-step], (right < left) * (offsets[step:] + step))
        values = np.minimum(left, right)
        span = span + step
    return np.arange(len(values)) + offsets


def _explode_seeds(
    packed_seeds: DataFrame, select_indices: Callable[[Ragged], np.ndarray]
) -> DataFrame:
    """Explode ``packed_seeds`` into one row per seed that ``select_indices`` picks from a chunk."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_slices(utf8_bytes(batch["seeds"]).offsets)
            ):
                data, offsets = utf8_bytes(chunk["seeds"])
                seeds = Ragged(data.view(np.int64), offsets // _SEED_BYTES)
                indices = select_indices(seeds)
                yield pa.record_batch(
                    {
                        "seed": seeds.values[indices],
                        "doc_id": chunk["doc_id"].take(seeds.owners()[indices]),
                        "place": utf8_bytes(chunk["places"]).values.view(np.int32)[
                            indices
                        ],
                    }
                )

    return packed_seeds.mapInArrow(unpack_batches, "seed long, doc_id long, place int")


def _first_occurrences(seeds: Ragged) -> np.ndarray:
    """Return the index of the first occurrence of each seed hash within each text."""
    hash_ids = pa.array(seeds.values).dictionary_encode().indices.to_numpy()
    return np.unique((seeds.owners() << 32) + hash_ids, return_index=True)[1]


def _chain_batches(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, anchors in zip(batch["doc_id"].tolist(), batch["anchors"]):
            columns = (field.to_numpy().tolist() for field in anchors.values.flatten())
            rows += [
                (doc_id, *row)
                for row in _select_candidate_chains(list(zip(*columns)), settings)
            ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), [*_CHAIN_COLUMNS, "matches"])


def _select_candidate_chains(
    anchors: list[tuple[int, int, int]], settings: PassageSettings
) -> Iterator[tuple]:
    """Yield candidate chains with the word ranges to fetch and matches relative to those ranges.

    A chain qualifies if its own span is long enough. However, earlier documents with fragments of
    a passage become the source of those seeds instead of the document with the full passage. So in
    a contiguous region of shared seeds, the best chain of every source also qualifies, and the best
    overall is extended to cover the region. A chain whose span is only long enough together with
    nearby seeds from other sources is yielded without its matches.
    """
    positions = [pos for pos, _, _ in anchors]
    regions: list[list[int]] = []
    matches_by_source: dict[int, list[Match]] = defaultdict(list)
    max_gap = settings.seed_window - settings.seed_words
    for pos, source, source_pos in anchors:
        end, matches = pos + settings.seed_words, matches_by_source[source]
        if regions and pos <= regions[-1][1] + max_gap:
            regions[-1][1] = end
        else:
            regions.append([pos, end])
        last = matches[-1] if matches else None
        if (
            last
            and pos - last.start
            == source_pos - last.source_start
            <= last.length + max_gap
        ):
            matches[-1] = Match(last.start, last.source_start, end - last.start)
        else:
            matches.append(Match(pos, source_pos, settings.seed_words))

    chains = [
        (source, chain)
        for source, matches in matches_by_source.items()
        for chain in build_chains(matches)
    ]
    chains.sort(key=lambda entry: -sum(match.length for match in entry[1]))
    seen_sources: dict[int, set[int]] = defaultdict(set)
    for source, chain in chains:
        head, tail = chain[0], chain[-1]
        start, end = head.start, tail.end
        is_candidate = 2 * (end - start) >= settings.sure_span
        for match in chain:
            region_index = (
                bisect_right(regions, match.start, key=lambda region: region[0]) - 1
            )
            first, last = regions[region_index]
            if (
                last - first >= settings.sure_span
                and source not in seen_sources[region_index]
            ):
                if not seen_sources[region_index]:
                    start, end = min(start, first), max(end, last)
                seen_sources[region_index].add(source)
                is_candidate = True
        if is_candidate:
            left_margin = head.start - start + settings.min_words
            right_margin = end - tail.end + settings.min_words
            origin = max(0, head.start - left_margin), max(
                0, head.source_start - left_margin
            )
            relative_matches = np.array(chain, np.int32) - np.array(
                [*origin, 0], np.int32
            )
            ranges = (
                origin[0],
                tail.end + right_margin,
                origin[1],
                tail.source_end + right_margin,
            )
            yield source, *ranges, start, end, relative_matches.tobytes()
        else:
            first = positions[bisect_left(positions, start - settings.min_words)]
            last = positions[bisect_right(positions, end + settings.min_words) - 1]
            if 2 * (last + settings.seed_words - first) >= settings.sure_span:
                yield source, start, end, head.source_start, tail.source_end, start, end, b""


def _bundle_brackets(brackets: DataFrame, margin: int) -> DataFrame:
    """Group ``brackets`` by start bucket in both texts and compute the word ranges to fetch."""
    buckets = (
        F.floor(F.col(name) / _BUNDLE_WORDS) for name in ("start", "source_start")
    )
    return (
        brackets.groupBy(
            "doc_id", "source_doc_id", F.struct(*buckets).alias("stretches")
        )
        .agg(
            F.greatest(F.min("start") - margin, F.lit(0)).alias("start"),
            (F.max("end") + margin).alias("end"),
            F.greatest(F.min("source_start") - margin, F.lit(0)).alias("source_start"),
            (F.max("source_end") + margin).alias("source_end"),
            F.collect_list(F.struct(*_RANGE_COLUMNS[:4])).alias("brackets"),
        )
        .drop("stretches")
    )


def _encode_words(chains: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
    """Encode each word as a 32-bit hash for the documents on either side of a chain."""

    def encode(text_chunk: pa.Array) -> pa.Array:
        hashes, offsets = hashed_words(text_chunk)
        return Ragged(hashes.astype(np.uint32), offsets).to_binary()

    doc_ids = chains.select(
        F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")
    ).distinct()
    matched_texts = sparse_join(texts, store(doc_ids), "doc_id", how="left_semi")
    encoded_docs = store(
        matched_texts.withColumn("codes", map_texts("text", encode, "binary")).drop(
            "text"
        )
    )
    is_unique = (
        encoded_docs.groupBy("doc_id", "text_hash")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    return encoded_docs if is_unique else store(encoded_docs.distinct())


def _with_excerpts(chains: DataFrame, encoded_docs: DataFrame) -> DataFrame:
    """Add the word codes for each chain's two ranges, so later stages don't carry full documents.

    Both joins select the same columns of ``encoded_docs`` so that Spark can reuse one shuffle.
    """

    def join_excerpt(df: DataFrame, prefix: str) -> DataFrame:
        start_byte, end_byte = (
            F.col(prefix + name).cast("int") * CODE_BYTES for name in ("start", "end")
        )
        lookup = encoded_docs.toDF(*(f"held_{name}" for name in encoded_docs.columns))
        return (
            df.join(
                lookup.hint("merge"), F.col(f"{prefix}doc_id") == F.col("held_doc_id")
            )
            .withColumn(
                f"{prefix}words",
                F.substring("held_codes", start_byte + 1, end_byte - start_byte),
            )
            .withColumnRenamed("held_text_hash", f"{prefix}text_hash")
            .drop("held_doc_id", "held_codes")
        )

    return join_excerpt(join_excerpt(chains, "source_"), "")


def _align_batches(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scalar_columns = "doc_id", "text_hash", "source_doc_id", "start", "source_start"
        scalars = zip(*(batch[name].to_numpy().tolist() for name in scalar_columns))
        arrays = zip(
            *(
                utf8_bytes(batch[name]).lists()
                for name in ("words", "source_words", "matches")
            )
        )
        rows = []
        for (*ids, start, source_start), buffers in zip(scalars, arrays):
            words, source_words, flat_matches = (
                data.view(np.int32).tolist() for data in buffers
            )
            chain = list(
                map(Match, flat_matches[0::3], flat_matches[1::3], flat_matches[2::3])
            )
            # A different text with the same id may be too short for the chain.
            if chain[-1].end <= len(words) and chain[-1].source_end <= len(
                source_words
            ):
                offsets = start, start, source_start, source_start, 0
                passages = align(
                    words,
                    source_words,
                    chain,
                    settings.min_words,
                    settings.min_identity,
                )
                rows += [(*ids, *map(add, offsets, passage)) for passage in passages]
        if rows:
            yield pa.record_batch(list(zip(*rows)), list(_PASSAGE_COLUMNS))


def _drop_redundant_passages(passages: DataFrame, min_words: int) -> DataFrame:
    """Drop nested passages, then keep the first and last that start in each ``min_words`` bucket.

    Periodic text matches at every shift and would otherwise produce one passage per word.
    """
    doc_window = Window.partitionBy("doc_id", "text_hash")
    sort_keys = (
        "start",
        F.desc("end"),
        "edits",
        "source_doc_id",
        "source_start",
        "source_end",
    )
    preceding_window = doc_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket = F.floor(F.col("start") / min_words)
    start_window = doc_window.orderBy("start")
    is_between = F.lag(bucket).over(start_window) == F.lead(bucket).over(start_window)
    return (
        passages.withColumn(
            "reached", F.zeroifnull(F.max("end").over(preceding_window))
        )
        .filter(F.col("end") > F.col("reached"))
        .withColumn("is_between", F.coalesce(is_between, F.lit(False)))
        .filter(~F.col("is_between"))
        .select(*passages.columns)
    )
