"""BPE encoding that encodes text shared between documents only once, and decoding of token ids back to text.

Content-defined chunking with a rolling hash splits a passage the same way wherever it appears. Duplicate
chunks are encoded for one of their documents and reused by the others. Chunk boundaries can fall anywhere,
even inside words, so adjacent encodings are merged by re-encoding the text around their boundary.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    min_by,
    struct,
    xxhash64,
)

from postlake.llm.arrays import as_bytes, rolling_hashes
from postlake.llm.corpus import (
    BATCH_BYTES,
    KEY,
    Workspace,
    limit_batch_size,
    document_key,
    persist_to_shared_dir,
    map_batches,
    map_partitions,
    sanitized_text,
)
from postlake.llm.tokenizer import ID_TYPE, Codec, BroadcastTokenizer
from postlake.operators.joins import join_lookup

HASH_WINDOW_BYTES = 16
MIN_CHUNK_BYTES = 32
# Initial number of bytes to re-encode on each side of a chunk boundary.
INITIAL_CONTEXT_BYTES = 8

_ID_BYTES = ID_TYPE.itemsize
# Prose rarely compresses by more than this factor.
_MAX_TYPICAL_COMPRESSION_RATIO = 3
# A space after a visible ASCII character. No token of a word-based vocabulary crosses this boundary.
_WORD_END = re.compile(rb"(?<=[!-~]) ")


def encode_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    chunk_bytes: int = 512,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row, identical to encoding its text unchunked.

    Token ids are packed as little-endian unsigned 32-bit integers, and ``chunk_bytes`` is the target chunk
    size. ``decode`` adds the output column of :func:`decode_documents` without a second Python worker per task.

    A null or empty text has no token ids. Every input row produces one output row, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(*document_key(), col("doc_id").cast("long"), sanitized_text())

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in _parts(batch)
        ):
            decompressed = map(
                zstandard.ZstdDecompressor().decompress, as_bytes(sub_batch["packed"])
            )
            ids_by_digest = dict(
                zip(*map(as_bytes, sub_batch["reused"].flatten().flatten()))
            )
            ids = pa.array(
                _encode_with_reuse(
                    tokenizer.codec(), list(decompressed), ids_by_digest, chunk_bytes
                ),
                pa.binary(),
            )
            yield (
                [sub_batch["doc_id"], ids, tokenizer.codec().decode(ids)]
                if decode
                else [sub_batch["doc_id"], ids]
            )

    joined = _compress_texts(texts).join(
        encode_shared_chunks(texts, tokenizer, chunk_bytes), KEY, "left"
    )
    schema_ddl = "doc_id long, token_ids binary" + ", decoded string" * decode
    encoded = map_partitions(
        joined.select("doc_id", "packed", "reused"), encode_partition, schema_ddl
    )
    n_tokens = (F.length("token_ids") / _ID_BYTES).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), *encoded.columns[1:])


def decode_documents(encoded: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Special tokens are included in the text. Null ids decode to an empty string.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.codec().decode(ids).cast(pa.string())

    limit_batch_size(encoded.sparkSession)
    return encoded.withColumn("decoded", decode("token_ids"))


def encode_shared_chunks(
    texts: DataFrame, tokenizer: BroadcastTokenizer, chunk_bytes: int
) -> DataFrame:
    """Return a ``reused`` list of chunk digests and token ids for each ``KEY`` whose text has shared chunks.

    Chunks are counted by a 64-bit hash, so counting shuffles hashes instead of text. Documents look up token ids
    by a 128-bit digest, so a 64-bit hash collision costs an extra encoding but does not change the result.
    """

    def hash_chunks(batch: pa.RecordBatch) -> tuple:
        hashes = [
            list(map(_short_hash, split_chunks(text, chunk_bytes)))
            for text in as_bytes(batch["text"])
        ]
        return batch["key_id"], batch["key_text"], hashes

    def encode_owned_chunks(batch: pa.RecordBatch) -> tuple:
        codec = tokenizer.codec()
        owned_hashes = set(batch["owned"].flatten().to_pylist())
        chunks = (
            chunk
            for text in as_bytes(batch["text"])
            for chunk in split_chunks(text, chunk_bytes)
        )
        chunks = list({chunk for chunk in chunks if _short_hash(chunk) in owned_hashes})
        ids = [
            _downcast_ids(codec, ids)
            for ids in as_bytes(codec.encode(pa.array(chunks, pa.binary())))
        ]
        return (
            list(map(_short_hash, chunks)),
            list(map(xxhash.xxh3_128_digest, chunks)),
            ids,
        )

    with Workspace(texts.sparkSession, "chunks") as scratch:
        chunk_hashes = map_batches(
            texts, hash_chunks, "key_id long, key_text long, chunks array<long>"
        )
        occurrences = scratch.save(
            chunk_hashes.distinct().select(
                *KEY, explode(array_distinct("chunks")).alias("chunk")
            )
        )
        counts = occurrences.groupBy("chunk").agg(
            count("*").alias("uses"),
            *[min_by(name, xxhash64(*KEY)).alias(name) for name in KEY],
        )
        shared_chunks = scratch.save(counts.filter(col("uses") > 1))
        owners = shared_chunks.groupBy(*KEY).agg(collect_list("chunk").alias("owned"))
        owner_texts = texts.join(owners, KEY).select("text", "owned")
        encodings = map_batches(
            owner_texts, encode_owned_chunks, "chunk long, digest binary, ids binary"
        )
        encodings = scratch.save(
            encodings.dropDuplicates(["chunk"]).join(
                shared_chunks.select("chunk", "uses"), "chunk"
            )
        )
        matched = join_lookup(
            occurrences, encodings, ["chunk"], weight="uses", spread_by=KEY
        ).filter(isnotnull("ids"))
        return persist_to_shared_dir(
            matched.groupBy(*KEY).agg(
                collect_list(struct("digest", "ids")).alias("reused")
            )
        )


def split_chunks(text: bytes, chunk_bytes: int) -> list[bytes]:
    """Split UTF-8 text at character boundaries where the rolling hash of the preceding bytes is below a threshold."""
    data = np.frombuffer(text, np.uint8)
    hashes = rolling_hashes(
        data[:-MIN_CHUNK_BYTES].astype(np.uint32), HASH_WINDOW_BYTES
    )
    candidates = (
        np.flatnonzero(hashes < 2**32 // chunk_bytes) + HASH_WINDOW_BYTES
    ).tolist()
    boundaries = [
        pos
        for prev, pos in pairwise([0, *candidates])
        if pos - prev >= MIN_CHUNK_BYTES and text[pos] & 0xC0 != 0x80
    ]
    return [
        text[start:end]
        for start, end in pairwise([0, *boundaries, len(text)])
        if start < end
    ]


def merge_encodings(
    codec: Codec, text: bytes, segments: Iterable[tuple[int, bytes]]
) -> bytes:
    """Build the token ids of ``text`` from the byte length and token ids of each of its segments.

    The words around each boundary are re-encoded: those before it, those after it, and both together. The new
    ids replace the old ones once they match at both ends. Until then the context is doubled, in the worst case
    to all the text so far.
    """
    ids, end = bytearray(), 0
    for length, next_ids in segments:
        boundary = end
        end = end + length
        context_bytes = INITIAL_CONTEXT_BYTES
        while boundary:
            left = _word_end_before(text, boundary - context_bytes)
            right = _word_end_after(text, boundary + context_bytes, end)
            spans = (text[left:boundary], text[boundary:right], text[left:right])
            left_ids, right_ids, merged_ids = codec.encode_each(
                [span.decode() for span in spans]
            )
            left_matches = (
                left == 0
                or left_ids
                and ids.endswith(left_ids)
                and merged_ids.startswith(left_ids[:_ID_BYTES])
            )
            right_matches = (
                right == end
                or right_ids
                and next_ids.startswith(right_ids)
                and merged_ids.endswith(right_ids[-_ID_BYTES:])
            )
            if left_matches and right_matches:
                ids[len(ids) - len(left_ids) :], next_ids = (
                    merged_ids,
                    next_ids[len(right_ids) :],
                )
                break
            context_bytes *= 2
        ids += next_ids
    return bytes(ids)


def _encode_with_reuse(
    codec: Codec,
    texts: list[bytes],
    ids_by_digest: dict[bytes, bytes],
    chunk_bytes: int,
) -> list[bytes]:
    """Encode the unshared segments of each text and merge them with the precomputed ids of its shared chunks."""
    segments_per_text = [
        list(_iter_segments(text, ids_by_digest, chunk_bytes)) for text in texts
    ]
    unshared = pa.array(
        [
            segment
            for segments in segments_per_text
            for segment, ids in segments
            if ids is None
        ],
        pa.large_binary(),
    )
    unshared_ids = iter(as_bytes(codec.encode(unshared)))

    def resolve_segment(segment: bytes, ids: bytes | None) -> tuple[int, bytes]:
        return len(segment), (
            next(unshared_ids) if ids is None else _upcast_ids(codec, ids)
        )

    return [
        merge_encodings(
            codec, text, [resolve_segment(*segment) for segment in segments]
        )
        for text, segments in zip(texts, segments_per_text)
    ]


def _iter_segments(
    text: bytes, ids_by_digest: dict[bytes, bytes], chunk_bytes: int
) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield each shared chunk with its token ids, and each run of unshared chunks as one segment with ``None``."""
    chunks = [
        (chunk, ids_by_digest.get(xxhash.xxh3_128_digest(chunk)))
        for chunk in split_chunks(text, chunk_bytes)
    ]
    for is_unshared, run in groupby(chunks, lambda chunk: chunk[1] is None):
        yield from [(b"".join(chunk for chunk, _ in run), None)] if is_unshared else run


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts before the shuffle. For prose, this is about two thirds the size of Spark's own codec output."""

    def compress_batch(batch: pa.RecordBatch) -> tuple:
        compressed = list(
            map(zstandard.ZstdCompressor(level=1).compress, as_bytes(batch["text"]))
        )
        return batch["key_id"], batch["key_text"], batch["doc_id"], compressed

    return map_batches(
        texts, compress_batch, "key_id long, key_text long, doc_id long, packed binary"
    )


def _parts(compressed: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a compressed batch into sub-batches sized to fit ``BATCH_BYTES`` after decompression."""
    num_batches = 1 + _MAX_TYPICAL_COMPRESSION_RATIO * compressed.nbytes // BATCH_BYTES
    return pa.table(compressed).to_batches(-(-len(compressed) // num_batches))


def _word_end_before(text: bytes, pos: int) -> int:
    while pos > 0 and not _WORD_END.match(text, pos):
        pos = text.rfind(b" ", 0, pos)
    return max(pos, 0)


def _word_end_after(text: bytes, pos: int, end: int) -> int:
    match = _WORD_END.search(text, pos, end)
    return match.start() if match else end


def _short_hash(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) - 2**63


def _downcast_ids(codec: Codec, ids: bytes) -> bytes:
    """Cast token ids to the smallest integer type that fits the vocabulary."""
    return (
        np.frombuffer(ids, ID_TYPE)
        .astype(np.min_scalar_type(codec.id_count - 1))
        .tobytes()
    )


def _upcast_ids(codec: Codec, ids: bytes) -> bytes:
    return (
        np.frombuffer(ids, np.min_scalar_type(codec.id_count - 1))
        .astype(ID_TYPE)
        .tobytes()
    )
