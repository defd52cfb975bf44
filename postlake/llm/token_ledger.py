"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch writes signed entries: a negative one reversing each changed document's previous counts, and a positive
one for its new text. These deltas are added to the totals, so unchanged text is never recounted.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from postlake import storage
from postlake.llm.corpus import limit_batch_size, sanitized_text
from postlake.llm.tokenizer import ID_TYPE, BroadcastTokenizer

GROUP_COLUMNS = ["source", "lang", "tokenizer_version"]

_TABLE_SCHEMAS = {
    "entries": "doc_id long, source string, lang string, tokenizer_version string, n_docs long, n_tokens long",
    "totals": "source string, lang string, tokenizer_version string, n_docs long, n_tokens long",
}


@dataclass(frozen=True)
class TokenLedger:
    """Single-writer ledger of token counts, stored under ``path``.

    Each batch attempt writes to its own directory and becomes visible only once an empty marker file is created in
    ``commits``. Commits are therefore atomic and idempotent: a partial write has no effect, and a replay is a no-op.
    """

    spark: SparkSession
    path: str

    def commit(
        self,
        batch_id: str | int,
        tokenizer: BroadcastTokenizer,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch and return whether it was new. This is a no-op if ``batch_id`` is already committed.

        ``upserts`` are new or updated documents with ``doc_id``, ``text``, ``source`` and ``lang``. They replace the
        counts recorded for their ids under this tokenizer. Each ``doc_id`` in ``deletes`` is removed from the totals
        of all tokenizers, and unknown ids are ignored. If an id is in both, the upsert is applied after the delete.

        A null text has zero tokens, and a null source or language forms its own group. Rows in a batch that share
        an id are all counted and are later replaced together. Rows with a null id are counted but can never be
        updated or deleted. Other columns are ignored, and an empty batch is committed like any other.
        """
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        commits = self._commits()
        if any(commit_name.split("-")[1] == batch_hash for commit_name in commits):
            return False

        existing_entries = self._read("entries", commits)
        new_entries = self._read("entries", [])
        if deletes is not None:
            deleted_ids = deletes.select("doc_id").distinct()
            new_entries = new_entries.union(
                _negate_entries(
                    existing_entries.join(deleted_ids, "doc_id", "left_semi")
                )
            )
            existing_entries = existing_entries.join(deleted_ids, "doc_id", "left_anti")
        if upserts is not None:
            tokenizer_entries = existing_entries.filter(
                col("tokenizer_version") == tokenizer.version
            )
            superseded = tokenizer_entries.join(
                upserts.select("doc_id").distinct(), "doc_id", "left_semi"
            )
            new_entries = new_entries.union(_negate_entries(superseded)).union(
                _build_entries(upserts, tokenizer)
            )

        commit_name = f"{len(commits):010d}-{batch_hash}-{uuid.uuid4().hex}"
        new_entries.write.parquet(self._table("entries", commit_name))
        totals_and_deltas = self._read("totals", commits[-1:]).union(
            self._read("entries", [commit_name]).drop("doc_id")
        )
        _compute_balances(totals_and_deltas, GROUP_COLUMNS).write.parquet(
            self._table("totals", commit_name)
        )
        if self._commits() != commits:
            raise RuntimeError(
                f"another writer has committed to {self.path}; send batch {batch_id!r} again"
            )
        storage.write_note(self.spark, f"{self.path}/commits/{commit_name}")
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty ``source``, ``lang`` and ``tokenizer_version`` group."""
        return self._read("totals", self._commits()[-1:])

    def entries(self) -> DataFrame:
        """Return all committed signed entries, which sum to the totals."""
        return self._read("entries", self._commits())

    def _commits(self) -> list[str]:
        return [
            name
            for name in storage.children(self.spark, f"{self.path}/commits")
            if not name.startswith(".")
        ]

    def _table(self, table: str, commit: str) -> str:
        return f"{self.path}/{table}/{commit}"

    def _read(self, table: str, commits: list[str]) -> DataFrame:
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            *[self._table(table, commit) for commit in commits]
        )


def _build_entries(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pc.divide(
            pc.binary_length(tokenizer.codec().encode(texts)), ID_TYPE.itemsize
        )

    limit_batch_size(docs.sparkSession)
    group_cols = [
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer.version),
    ]
    return docs.select(
        col("doc_id").cast("long"),
        *group_cols,
        lit(1).cast("long"),
        count_tokens(sanitized_text()),
    )


def _negate_entries(entries: DataFrame) -> DataFrame:
    """Return reversal entries that cancel out ``entries``."""
    return _compute_balances(entries, ["doc_id", *GROUP_COLUMNS]).select(
        "doc_id", *GROUP_COLUMNS, -col("n_docs"), -col("n_tokens")
    )


def _compute_balances(entries: DataFrame, keys: list[str]) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
    )
    return sums.filter(col("n_docs") != 0)
