"""Binary token files for training: one concatenated array of token ids with Elias-Fano encoded document offsets.

The output directory contains:

- ``shards/<name>.ids``: the concatenated token ids of consecutive documents, as little-endian uint16, or uint32
  if the vocabulary requires it;
- ``shards/<name>.index``: a header, the encoded document offsets into that array, and the encoded document ids,
  relative to the first id in the shard;
- ``manifest``: a Parquet table listing each shard and its ``start`` offset in the corpus-wide token array.

Each task attempt writes uniquely named shards, and only shards in the manifest are read, so a lost executor leaves
at most orphaned files. Tasks open the files through pyarrow, which must support the directory's filesystem.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from postlake import storage
from postlake.llm.arrays import to_binary_array, flatten_bytes
from postlake.llm.corpus import (
    KEY,
    document_key,
    map_partitions,
    rows_of,
    sanitized_text,
)
from postlake.llm.elias_fano import EliasFano, encode
from postlake.llm.tokenizer import ID_TYPE, Codec, BroadcastTokenizer

# Header fields: magic bytes, token id width in bytes, and the first document id.
_HEADER_FORMAT = "<4sBq"
_MAGIC_BYTES = b"PLT1"
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    path: str,
    eos_id: int,
    shard_tokens: int = 1 << 26,
) -> None:
    """Tokenize the documents, append ``eos_id`` to each, and write them to ``path`` in ascending ``doc_id`` order.

    A shard is closed after the batch in which it reaches ``shard_tokens``. Fails if ``path`` already has a manifest.

    A null or empty text is written as just ``eos_id``. Every row is written: null ids sort last, and rows with the
    same id are ordered by text hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    shard_dir = storage.qualify_path(spark, f"{path}/shards")
    storage.make_folder(spark, shard_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard_index, first_batch in enumerate(batches):
            name = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}-{uuid.uuid4().hex}"
            counts = _write_shard(
                f"{shard_dir}/{name}",
                chain([first_batch], batches),
                tokenizer.codec(),
                eos_id,
                shard_tokens,
            )
            yield zip((name, *counts))

    # Identical rows can go in any order. Adding the input partition id lets range partitioning split a skewed key.
    input_partition = spark_partition_id().alias("origin")
    keyed_docs = docs.select(
        *document_key(), input_partition, col("doc_id").cast("long"), sanitized_text()
    )
    ordered = keyed_docs.orderBy(*KEY, "origin").select("doc_id", "text")
    shards = map_partitions(
        ordered, write_partition, "name string, n_docs long, n_tokens long"
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("name")) - col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian uint32 values and includes the EOS token.
    """
    shard_dir = storage.qualify_path(spark, f"{path}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, start in chain.from_iterable(map(rows_of, batches)):
            shard = TokenShard(f"{shard_dir}/{name}")
            bounds = shard.bounds(np.arange(len(shard) + 1))
            doc_ids = shard.doc_ids()
            chunk_starts = np.flatnonzero(
                np.diff(bounds[:-1] // _TOKENS_PER_READ, prepend=-1)
            ).tolist()
            for start_doc, end_doc in pairwise([*chunk_starts, len(shard)]):
                chunk_bounds = bounds[start_doc : end_doc + 1]
                token_ids = to_binary_array(
                    shard.read(start_doc, end_doc).astype(ID_TYPE),
                    chunk_bounds - chunk_bounds[0],
                )
                yield doc_ids[start_doc:end_doc], start + chunk_bounds[:-1], np.diff(
                    chunk_bounds
                ), token_ids

    shards = spark.read.parquet(f"{path}/manifest").select("name", "start")
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_partitions(
        shards.repartition(max(shards.count(), 1)), read_partition, schema
    )


class TokenShard:
    """Random-access reader for one shard, usable without Spark. ``path`` is the shard path without an extension."""

    def __init__(self, path: str):
        self._files, self._path = _resolve_filesystem(path)
        with self._files.open_input_file(f"{self._path}.index") as file:
            index = file.read()
        magic, width, self._first_id = struct.unpack_from(_HEADER_FORMAT, index)
        if magic != _MAGIC_BYTES:
            raise ValueError(f"{path}.index is not an index of token ids")
        self._id_type = np.dtype(f"<u{width}")
        self._bounds = EliasFano(index[struct.calcsize(_HEADER_FORMAT) :])
        self._id_steps = EliasFano(
            index[struct.calcsize(_HEADER_FORMAT) + self._bounds.nbytes :]
        )

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self.read(doc_index, doc_index + 1)

    def bounds(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the start offsets of the given documents in the shard's token array."""
        return self._bounds.select(doc_indices).astype(np.int64)

    def doc_ids(self) -> pa.Array:
        """Return all document ids in storage order."""
        non_null_ids = (
            self._id_steps.select(np.arange(len(self._id_steps))).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )

    def read(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of the documents at indices ``[start_doc, end_doc)`` using a single read."""
        start, end = (
            self.bounds([start_doc, end_doc]) * self._id_type.itemsize
        ).tolist()
        with self._files.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at(end - start, start)
        if len(data) != end - start:
            raise OSError(f"{self._path}.ids is shorter than its index says")
        return np.frombuffer(data, self._id_type)


def _write_shard(
    path: str,
    batches: Iterator[pa.RecordBatch],
    codec: Codec,
    eos_id: int,
    shard_tokens: int,
) -> tuple[int, int]:
    """Write batches until the shard is full, and return its document and token counts."""
    fs, path = _resolve_filesystem(path)
    id_type = np.dtype("<u2" if max(codec.id_count - 1, eos_id) < 1 << 16 else "<u4")
    bounds, doc_ids, tokens_written = [[0]], [], 0
    with fs.open_output_stream(f"{path}.ids") as file:
        for batch in batches:
            data, byte_bounds = flatten_bytes(codec.encode(batch["text"]))
            ends = byte_bounds[1:] // ID_TYPE.itemsize
            file.write(np.insert(data.view(ID_TYPE).astype(id_type), ends, eos_id))
            bounds.append(tokens_written + ends + np.arange(1, len(ends) + 1))
            doc_ids.append(batch["doc_id"].drop_null().to_numpy())
            tokens_written = int(bounds[-1][-1])
            if tokens_written >= shard_tokens:
                break
    bounds = np.concatenate(bounds)
    doc_ids = np.concatenate(doc_ids)
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    with fs.open_output_stream(f"{path}.index") as file:
        file.write(
            struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, id_type.itemsize, first_id)
        )
        file.write(encode(bounds) + encode((doc_ids - first_id).view(np.uint64)))
    return len(bounds) - 1, tokens_written


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )
