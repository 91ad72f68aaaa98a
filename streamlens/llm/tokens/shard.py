"""Shard file format for token ids: fixed-width bit packing with random access.

All numbers are little-endian. A shard contains, in order:

- blocks of ``IDS_PER_BLOCK`` ids (the last may be shorter), with ``bits`` bits per id, LSB first
- the byte offset of each block, followed by the end offset (int64)
- the token offset of each document, followed by the end offset (int64)
- each document's ``doc_id`` (int64), followed by a null mask (one byte per document)
- a footer: magic bytes, ``bits``, ids per block, id count and document count
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from streamlens.llm.texts import Ragged

IDS_PER_BLOCK = 4096

_MAGIC = b"PACKIDS1"
_FOOTER_FORMAT = "<8sIIQQ"
# A group of eight ids is byte-aligned at any bit width.
_GROUP_SIZE = 8


def required_bits(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to represent every id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"an id does not fit into {bits} bits")
    groups = np.pad(ids.astype(np.uint32), (0, -len(ids) % _GROUP_SIZE)).reshape(
        -1, _GROUP_SIZE
    )
    packed = np.zeros((len(groups), bits), np.uint8)
    for id_index, byte_index, shift in _iter_byte_overlaps(bits):
        shifted = (
            groups[:, id_index] >> shift
            if shift >= 0
            else groups[:, id_index] << -shift
        )
        packed[:, byte_index] |= shifted.astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    packed = np.frombuffer(data + bytes(-len(data) % bits), np.uint8).reshape(-1, bits)
    groups = np.zeros((len(packed), _GROUP_SIZE), "<u4")
    for id_index, byte_index, shift in _iter_byte_overlaps(bits):
        byte_values = packed[:, byte_index].astype(np.uint32)
        groups[:, id_index] |= (
            byte_values << shift if shift >= 0 else byte_values >> -shift
        )
    return groups.ravel()[:count] & np.uint32((1 << bits) - 1)


def _iter_byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(id_index, byte_index, shift)`` for every byte that each id in a group overlaps.

    ``shift`` is the byte's bit offset relative to the start of the id.
    """
    for id_index in range(_GROUP_SIZE):
        for byte_index in range(id_index * bits // 8, ((id_index + 1) * bits + 7) // 8):
            yield id_index, byte_index, 8 * byte_index - id_index * bits


class ShardWriter:
    """Appends documents to a new shard, buffering only the index and one partial block."""

    def __init__(self, file: BinaryIO, bits: int):
        self._file, self._bits = file, bits
        self._waiting = np.zeros(0, np.int32)
        self._doc_ids = [pa.array([], pa.int64())]
        self._bounds = [np.zeros(1, np.int64)]
        self.n_ids = self.n_documents = 0

    def append(self, doc_ids: pa.Array, ids: Ragged) -> None:
        # Copy the array, since a slice would keep all of its batch's texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._bounds.append(self.n_ids + ids.offsets[1:])
        self.n_ids += len(ids.values)
        self.n_documents += len(doc_ids)
        buffered_ids = np.concatenate([self._waiting, ids.values])
        n_to_flush = len(buffered_ids) - len(buffered_ids) % IDS_PER_BLOCK
        self._file.write(pack(buffered_ids[:n_to_flush], self._bits))
        self._waiting = buffered_ids[n_to_flush:]

    def finish(self) -> None:
        self._file.write(pack(self._waiting, self._bits))
        block_starts = np.append(np.arange(0, self.n_ids, IDS_PER_BLOCK), self.n_ids)
        doc_ids = pa.concat_arrays(self._doc_ids)
        index_arrays = [
            (block_starts * self._bits + 7) // 8,
            *self._bounds,
            doc_ids.fill_null(0),
        ]
        self._file.write(np.concatenate(index_arrays).astype("<i8").tobytes())
        self._file.write(np.asarray(doc_ids.is_null()).tobytes())
        footer_fields = self._bits, IDS_PER_BLOCK, self.n_ids, self.n_documents
        self._file.write(struct.pack(_FOOTER_FORMAT, _MAGIC, *footer_fields))


class ShardReader:
    """Reads any range of ids from an open shard, loading only the blocks that contain it.

    Document ``i`` has id ``doc_ids[i]`` and spans token offsets ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_start = max(0, file.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT))
        file.seek(footer_start)
        footer = file.read()
        if len(footer) != struct.calcsize(_FOOTER_FORMAT) or not footer.startswith(
            _MAGIC
        ):
            raise ValueError("this is no complete shard of token ids")
        _, self.bits, self._block_ids, self.n_ids, n_documents = struct.unpack(
            _FOOTER_FORMAT, footer
        )

        n_offsets = -(-self.n_ids // self._block_ids) + 1
        n_index_values = n_offsets + 2 * n_documents + 1
        file.seek(footer_start - 8 * n_index_values - n_documents)
        index_values = np.frombuffer(file.read(8 * n_index_values), "<i8")
        self._block_offsets, self.bounds, doc_ids = np.split(
            index_values, [n_offsets, n_offsets + n_documents + 1]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(file.read(n_documents), bool)
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"the shard has {self.n_ids} ids, not those from {start} to {end}"
            )
        first_block = start // self._block_ids
        end_block = -(-end // self._block_ids)
        first_byte, end_byte = self._block_offsets[[first_block, end_block]].tolist()
        self._file.seek(first_byte)
        base_offset = first_block * self._block_ids
        data = self._file.read(end_byte - first_byte)
        return unpack(data, self.bits, end - base_offset)[start - base_offset :]

    def document(self, index: int) -> np.ndarray:
        return self.ids(self.bounds[index], self.bounds[index + 1])
