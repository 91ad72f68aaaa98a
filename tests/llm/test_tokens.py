"""Tests that byte-level BPE matches tiktoken and that packed token files round-trip."""

import hashlib
import io
import random
import zlib
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamlens.llm import queries
from streamlens.llm.texts import Ragged
from streamlens.llm.tokens import bpe
from streamlens.llm.tokens.packed import read_manifest, read_packed, write_packed
from streamlens.llm.tokens.shard import (
    IDS_PER_BLOCK,
    ShardReader,
    ShardWriter,
    required_bits,
    pack,
    unpack,
)
from streamlens.llm.tokens.transducer import MergeTransducer
from streamlens.llm.tokens.utf8_stream import Utf8Stream
from streamlens.llm.tokens.vocabulary import (
    RANKS_FILE,
    TOKENIZER_FILE,
    read_ranks,
    resolve_vocabulary_path,
)
from streamlens.llm.tokens.word_cache import SPLIT_PATTERN
from streamlens.sinks.tables import create_local_df
from tests.llm.corpora import (
    edge_case_texts,
    generate_text,
    read_texts,
    create_texts_df,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"ab'sltrevmd 19.,!_\t\n\r\x0b\x1c\x7f\0éß日🌐",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
FRAGMENTS += map(
    chr, (0x85, 0xA0, 0x301, 0x661, 0x1680, 0x2003, 0x2028, 0x205F, 0x3000)
)
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc3\xe0\xe6\xed\xf0\xf4\xff"


def reference_encoder(ranks: dict[bytes, int]):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("plain", **options).encode_ordinary


@cache
def library_tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_when_caches_overflow(name, monkeypatch):
    monkeypatch.setattr("streamlens.llm.tokens.transducer.MAX_TRANSITIONS", 500)
    monkeypatch.setattr("streamlens.llm.tokens.word_cache.CACHE_BYTES", 100_000)
    ranks = read_ranks(resolve_vocabulary_path(name))
    texts = generate_fuzz_texts(4000)
    encoder = bpe.text_encoder(ranks)
    reference = reference_encoder(ranks)
    for start in range(0, len(texts), 500):
        batch = pa.array(texts)[start : start + 500]
        assert encoder(batch).to_lists().to_pylist() == list(
            map(reference, batch.to_pylist())
        )


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    ngrams = [
        bytes(letters) for size in (2, 3, 4) for letters in product(b"abc", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(ngrams, 60)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = MergeTransducer(ranks)
    reference = reference_encoder(ranks)
    for _ in range(200):
        text = "".join(rng.choices("abc", k=rng.randint(1, 25)))
        assert np.frombuffer(
            transducer.encode(text.encode()), np.int32
        ).tolist() == reference(text)


def test_lookahead_does_not_grow_with_input_length():
    ranks = read_ranks(resolve_vocabulary_path(RANKS_FILE))
    transducer = MergeTransducer(ranks)
    for text in ("=" * 20_000, "ab" * 10_000, generate_text(1, 2000).replace(" ", "")):
        ids = np.frombuffer(transducer.encode(text.encode()), np.int32)
        assert ids.tolist() == reference_encoder(ranks)(text)
    assert transducer.lookahead() <= 2 * max(map(len, ranks))


@settings(max_examples=1000, database=None, deadline=None)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES))))
def test_utf8_stream_matches_one_shot_decoding(blocks):
    stream = Utf8Stream()
    blocks = list(map(bytes, blocks))
    text = "".join(map(stream.feed, blocks)) + stream.finish()
    assert text == b"".join(blocks).decode(errors="replace")


def test_streaming_decoder_emits_each_character_once_complete():
    ranks = {bytes([byte]): byte for byte in range(256)}
    chunks = bpe.TokenDecoder(ranks).stream([byte] for byte in "a🌐é".encode()[:-1])
    assert list(chunks) == ["a", "", "", "", "🌐", "", "\N{REPLACEMENT CHARACTER}"]


def test_encode_and_decode_columns_handle_edge_cases(spark):
    path = resolve_vocabulary_path(RANKS_FILE)
    rows = edge_case_texts(20_000)
    encoded_df = create_texts_df(spark, rows).select(
        "doc_id", bpe.encode("text", path).alias("ids")
    )
    reference = reference_encoder(read_ranks(path))
    assert_same_rows(
        encoded_df.withColumn("decoded", bpe.decode("ids", path)),
        [(doc_id, reference(text or ""), text or "") for doc_id, text in rows],
    )
    invalid_df = create_local_df(
        spark, [(None,), ([64, None, -5, 10**6],)], "ids array<int>"
    )
    expected_text = "a" + 3 * "\N{REPLACEMENT CHARACTER}"
    assert_same_rows(
        invalid_df.select(bpe.decode("ids", path)), [("",), (expected_text,)]
    )


def test_token_digests_match_tiktoken(spark, small_lab):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    reference = reference_encoder(read_ranks(resolve_vocabulary_path(RANKS_FILE)))
    expected = [
        (
            doc_id,
            len(ids := reference(text)),
            digest(" ".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in read_texts(small_lab).items()
    ]
    assert_same_rows(queries.token_digests(spark, small_lab), expected)


def test_required_bits_is_minimal_for_vocabulary_size():
    sizes = (1, 2, 3, 32_000, 65_536, 65_537)
    assert [required_bits(size) for size in sizes] == [1, 1, 2, 15, 16, 17]


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous(bits):
    ids = np.random.default_rng(bits).integers(1 << bits, size=37)
    packed_int = sum(int(token_id) << (bits * i) for i, token_id in enumerate(ids))
    assert pack(ids, bits) == packed_int.to_bytes(-(-37 * bits // 8), "little")
    assert unpack(pack(ids, bits), bits, 37).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([1 << bits]), bits)


def test_shard_range_read_loads_only_overlapping_blocks():
    class ReadTrackingBuffer(io.BytesIO):
        def read(self, size=-1):
            self.last_read = size
            return super().read(size)

    rng = np.random.default_rng(0)
    file = ReadTrackingBuffer()
    ids = rng.integers(1 << 17, size=10 * IDS_PER_BLOCK + 5)
    writer = ShardWriter(file, 17)
    writer.append(pa.array([7, None]), Ragged.of_sizes(ids[:5000], [3, 4997]))
    writer.append(pa.array([9]), Ragged.of_sizes(ids[5000:], [len(ids) - 5000]))
    writer.finish()

    reader = ShardReader(file)
    assert reader.doc_ids.to_pylist() == [7, None, 9]
    assert reader.document(2).tolist() == ids[5000:].tolist()
    for start in [
        0,
        IDS_PER_BLOCK - 1,
        len(ids) - 50,
        *rng.integers(len(ids) - 50, size=50),
    ]:
        assert (
            reader.ids(start, start + 50).tolist() == ids[start : start + 50].tolist()
        )
        assert file.last_read <= 2 * IDS_PER_BLOCK * 17 // 8
    with pytest.raises(ValueError, match="no complete shard"):
        ShardReader(io.BytesIO(file.getvalue()[:-1]))


def test_packed_index_lists_token_ids_in_document_order(spark, small_lab):
    ids_by_doc = {
        doc_id: [*library_token_ids(text), 0]
        for doc_id, text in read_texts(small_lab).items()
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    assert_same_rows(queries.packed_token_index(spark, small_lab), expected)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_cases_round_trip_across_shards_ignoring_orphan_files(
    spark, tmp_path, name
):
    rows = edge_case_texts(300_000) + list(enumerate(generate_fuzz_texts(300), 100))
    output_dir = tmp_path / "a b"
    write_packed(
        create_texts_df(spark, rows),
        str(output_dir),
        resolve_vocabulary_path(name),
        3,
        shard_ids=1000,
    )
    shards = read_manifest(spark, str(output_dir)).collect()
    (output_dir / "ids-of-a-lost-task.bin").write_bytes(
        (output_dir / shards[0].file).read_bytes()
    )

    actual = sorted(
        read_packed(spark, str(output_dir)).toArrow().to_pylist(),
        key=lambda x: x["start"],
    )
    assert len(shards) > 1
    assert [row["doc_id"] for row in actual] == sorted(i for i, _ in rows if i) + [
        None,
        None,
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(x["n_tokens"] for x in actual[:-1]),
    ]
    assert_same_rows(
        [(row["doc_id"], row["ids"]) for row in actual],
        [(doc_id, [*library_token_ids(text, name), 3]) for doc_id, text in rows],
    )
    with pytest.raises(ValueError, match="not empty"):
        write_packed(
            create_texts_df(spark, []),
            str(output_dir),
            resolve_vocabulary_path(name),
            3,
        )
