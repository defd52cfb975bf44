"""Convert raw documents to token IDs: identify languages, deduplicate documents and substrings, decontaminate, encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, including any extra ones. Empty input produces empty output. Run on a data directory with

    spark-submit corpus_pipeline.py tables/ tokens/
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from postlake.llm.chunked_bpe import encode_documents
from postlake.llm.corpus import Workspace, repartition_single_file
from postlake.llm.decontamination import drop_contaminated
from postlake.llm.language_profiles import filter_by_language_score, learn_profiles
from postlake.llm.queries import default_tokenizer, read_table
from postlake.llm.simhash import drop_near_duplicates
from postlake.llm.substring_dedup import remove_duplicate_substrings
from postlake.session import build_session
from postlake.storage import clear_scratch


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn language profiles from the labelled documents and drop documents that match no profile.

    This removes texts that are null, contain no letters or are in an unrecognized language. A label is not
    required to pass the filter, and existing labels are preserved.
    """
    docs = repartition_single_file(docs, f"{data_dir}/documents.parquet")
    return filter_by_language_score(docs, learn_profiles(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the row with the lowest ID (nulls last) in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 20 or more words, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Documents that had no words pass through unchanged.
    """
    return remove_duplicate_substrings(docs, min_words=20).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the ``benchmark`` table. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as ``token_ids``, with SHA-256 hashes of the IDs and decoded text. Null text has no tokens."""
    decoded = encode_documents(docs, default_tokenizer(spark), decode=True)
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return decoded.select("doc_id", "n_tokens", *digests, "token_ids")


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        docs = workspace.save(stage(spark, docs, data_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args()
    spark = build_session(args.master)
    try:
        run(spark, args.input).write.parquet(args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
