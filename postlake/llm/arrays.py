"""Vectorized byte, word and hash operations on batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Any odd number with well-mixed bits works; this is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
# The mask at index n keeps the first n bytes of a little-endian 64-bit integer.
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive ``offsets`` as a zero-copy binary array."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of Python bytes."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(values)), np.uint64, len(values)
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of every window of ``width`` unsigned values. Only the high bits are well mixed."""
    modulus = 1 << 8 * values.itemsize
    if width == 1 or len(values) < width:
        return values[width - 1 :] * values.dtype.type(_HASH_BASE % modulus)
    tail_width = 1 if width % 2 else width // 2
    head_hashes = rolling_hashes(values, width - tail_width)
    tail_hashes = rolling_hashes(values, 1) if width % 2 else head_hashes
    return (
        head_hashes[:-tail_width]
        * values.dtype.type(pow(_HASH_BASE, tail_width, modulus))
        + tail_hashes[width - tail_width :]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of every maximal run of true values, one run per row."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    lengths = np.diff(offsets)
    return np.bincount(
        np.repeat(np.arange(len(lengths)), lengths), values, len(lengths)
    )


def word_offsets(
    data: np.ndarray, text_offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, splitting on ASCII whitespace and at ``text_offsets``."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace."""

    distinct: pa.Array
    # Index into ``distinct`` for each word, concatenated across all texts.
    codes: np.ndarray
    # Offsets of each text's words in ``codes``.
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words. A null or blank text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.append(0, np.cumsum(lengths)),
        )


@dataclass(frozen=True)
class HashedWords:
    """Words of a batch of texts as 64-bit hashes. Much cheaper than :class:`Words`, which keeps the strings."""

    hashes: np.ndarray
    # Offsets of each text's words in ``hashes``.
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Split and hash texts. Words of up to 16 bytes are read as two integers; longer ones are hashed one by one."""
        data, offsets = flatten_bytes(texts)
        starts, ends = word_offsets(data, offsets)
        lengths = ends - starts
        padded = data.tobytes() + bytes(16)
        uint64_view = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))
        hashes = lengths.view(np.uint64) * np.uint64(_HASH_BASE)
        for byte_offset in (0, 8):
            hashes ^= uint64_view[starts + byte_offset] & _BYTE_MASKS.take(
                lengths - byte_offset, mode="clip"
            )
            _mix_bits(hashes)
        long_indices = np.flatnonzero(lengths > 16)
        spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
        hashes[long_indices] = np.fromiter(
            (xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans),
            np.uint64,
        )
        return cls(hashes, np.searchsorted(starts, offsets))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position in ``hashes`` of every window of ``width`` words within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position in ``hashes``."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def _mix_bits(values: np.ndarray) -> None:
    """Apply a bijective avalanche mix in place, so that every output bit depends on all input bits."""
    for _ in range(2):
        values ^= values >> 32
        values *= np.uint64(_HASH_BASE)
    values ^= values >> 29
