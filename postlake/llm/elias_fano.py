"""Elias-Fano encoding of a non-decreasing sequence: about ``2 + log2(mean gap)`` bits per value, with random access.

Each value is split into low and high bits. The low bits are stored verbatim. The high part sets bit
``high + index`` of a bit vector, so locating the n-th set bit (select) recovers the high part of the n-th value.
A rank directory stores the number of set bits before each block of the vector, so a select scans only one block.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK_BITS = 256

# Header fields: value count, block count, and number of low bits per value.
_HEADER = "<IIB"
_SELECT_BATCH_SIZE = 8192


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2**32 unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not fall")
    count = len(values)
    low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    set_bit_positions = (values >> low_bits).astype(np.int64) + np.arange(count)
    num_blocks = int(set_bit_positions[-1]) // BLOCK_BITS + 1 if count else 0
    high = np.zeros(num_blocks * BLOCK_BITS, bool)
    high[set_bit_positions] = True
    directory = np.searchsorted(
        set_bit_positions, np.arange(num_blocks) * BLOCK_BITS
    ).astype("<u4")
    low = np.unpackbits(values.astype(">u8").view(np.uint8)).reshape(count, 64)[
        :, 64 - low_bits :
    ]
    sections = (directory, np.packbits(high), np.packbits(low))
    return struct.pack(_HEADER, count, num_blocks, low_bits) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """Random-access reader for the encoded sequence at the start of ``data``. Values are decoded on demand."""

    def __init__(self, data: bytes):
        self._count, num_blocks, self._low_bits = struct.unpack_from(_HEADER, data)
        sizes = [
            struct.calcsize(_HEADER),
            4 * num_blocks,
            num_blocks * BLOCK_BITS // 8,
            -(-self._count * self._low_bits // 8),
        ]
        _, directory, high, self._low, _ = np.split(
            np.frombuffer(data, np.uint8), np.cumsum(sizes)
        )
        self._directory = directory.view("<u4")
        self._high = high.reshape(num_blocks, BLOCK_BITS // 8)
        self.nbytes = sum(sizes)

    def __len__(self) -> int:
        return self._count

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` as unsigned 64-bit integers."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self._count)).any():
            raise IndexError(f"the sequence has {self._count} values")
        batches = np.split(
            indexes, range(_SELECT_BATCH_SIZE, len(indexes), _SELECT_BATCH_SIZE)
        )
        return np.concatenate(
            [
                self._high_parts(batch) << self._low_bits | self._low_parts(batch)
                for batch in batches
            ]
        )

    def _high_parts(self, indexes: np.ndarray) -> np.ndarray:
        block_ids = np.searchsorted(self._directory, indexes, "right") - 1
        prefix_popcounts = np.cumsum(
            np.unpackbits(self._high[block_ids], axis=1), axis=1, dtype=np.uint16
        )
        bit_offsets = (
            prefix_popcounts <= (indexes - self._directory[block_ids])[:, None]
        ).sum(axis=1)
        return (block_ids * BLOCK_BITS + bit_offsets - indexes).astype(np.uint64)

    def _low_parts(self, indexes: np.ndarray) -> np.ndarray:
        bit_positions = indexes[:, None] * self._low_bits + np.arange(self._low_bits)
        bits = self._low[bit_positions // 8] >> (7 - bit_positions % 8) & 1
        return (bits << np.arange(self._low_bits)[::-1]).sum(axis=1).astype(np.uint64)
