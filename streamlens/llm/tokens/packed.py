"""Write and read a corpus as shards of bit-packed token ids.

Tasks write shards directly, using unique file names for each attempt. Only shards listed in the
folder's ``manifest`` table belong to the corpus. Spark commits that table, so failed or retried
tasks do not affect the result. The folder must be on a file system that PyArrow supports.
"""

import json
import os
import uuid
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlens.llm.frames import scratch_tables, text_hash
from streamlens.llm.texts import (
    Ragged,
    map_text_rows,
    to_python_list,
    cache_per_worker,
    iter_slices,
    sanitize_text,
)
from streamlens.llm.tokens.shard import ShardReader, ShardWriter, required_bits
from streamlens.llm.tokens.word_cache import WordCache
from streamlens.operators.running import before, with_running_aggregates
from streamlens.storage import Location

IDS_PER_SHARD = 1 << 27

_ENCODE_BATCH_SIZE = 512
_SLICE_BYTES = 4 << 20


def write_packed(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Encode each row's ``text``, append ``end_id``, and write all ids in ``doc_id`` order.

    ``folder`` must be new or empty. A task rolls over to a new shard once the current one has at
    least ``shard_ids`` ids. Every row is a document: null text is encoded as just ``end_id``, rows
    with the same ``doc_id`` are ordered by text hash, and rows with a null ``doc_id`` sort last.
    Special-token strings in the input are encoded as ordinary text.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bits = required_bits(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    )
    encoder = cache_per_worker(
        _build_encoder, definition, _follows_split_pattern(json.loads(definition))
    )
    target = Location(spark, folder)
    if target.names():
        raise ValueError(f"{folder} is not empty")
    target.make_folder()
    folder_uri = target.uri()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        partition_id = TaskContext.get().partitionId()
        for shard_index, first_batch in enumerate(batches):
            file_name = f"ids-{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.bin"
            with fs.open_output_stream(f"{path}/{file_name}") as file:
                writer = ShardWriter(file, bits)
                for batch in chain([first_batch], batches):
                    ids = encoder()(batch["text"])
                    terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
                    writer.append(
                        batch["doc_id"],
                        Ragged.of_sizes(terminated_ids, ids.sizes() + 1),
                    )
                    if writer.n_ids >= shard_ids:
                        break
                writer.finish()
            counts = {"n_documents": writer.n_documents, "n_ids": writer.n_ids}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "partition": partition_id,
                        "number": shard_index,
                        "file": file_name,
                        **counts,
                    }
                ]
            )

    sort_keys = F.asc_nulls_last("doc_id"), F.asc("text_hash")
    input_df = documents.select(
        F.col("doc_id").cast("long"), text_hash(), sanitize_text("text").alias("text")
    )
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "partition long, number long, file string, n_documents long, n_ids long"
    with scratch_tables(spark, "shards") as store:
        shards = store(
            map_text_rows(sorted_df, write_shards, schema, min(_SLICE_BYTES, shard_ids))
        )
        offsets_df = with_running_aggregates(
            shards, [], "partition", ["number"], start=before(F.sum, "n_ids")
        )
        manifest = offsets_df.withColumn("start", F.zeroifnull("start")).drop(
            "partition", "number"
        )
        manifest.write.parquet(f"{target.path}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``file``, ``n_documents``, ``n_ids`` and global token offset ``start``."""
    return spark.read.parquet(f"{folder}/manifest")


def read_packed(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian uint32s if ``as_bytes`` is set.
    """
    folder_uri = Location(spark, folder).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                reader = ShardReader(file)
                for rows in iter_slices(reader.bounds):
                    bounds = reader.bounds[rows.start : rows.stop + 1]
                    ids = Ragged(reader.ids(bounds[0], bounds[-1]), bounds - bounds[0])
                    signed_ids = Ragged(ids.values.view("<i4"), ids.offsets)
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[rows],
                            "start": entry["start"] + bounds[:-1],
                            "n_tokens": ids.sizes(),
                            "ids": (
                                ids.to_binary() if as_bytes else signed_ids.to_lists()
                            ),
                        }
                    )

    manifest = read_manifest(spark, folder)
    ids_type = "binary" if as_bytes else "array<int>"
    shards = manifest.repartitionByRange(max(1, manifest.count()), "start")
    return shards.mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _follows_split_pattern(definition: dict) -> bool:
    """Return whether the tokenizer applies the byte-level split pattern with no preprocessing."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _build_encoder(
    definition: str, use_word_cache: bool
) -> Callable[[pa.Array], Ragged]:
    # Each task has one core, so prevent the library from starting a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Ragged:
        ids, offsets = array("i"), array("q", [0])
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            for encoded in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
                ids.fromlist(encoded.ids)
                offsets.append(len(ids))
        return Ragged(np.asarray(ids), np.asarray(offsets))

    if use_word_cache:
        return WordCache(lambda words: encode(words).to_binary())
    return lambda texts: encode(to_python_list(texts))
