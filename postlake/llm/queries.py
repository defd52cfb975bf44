"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from postlake.llm.chunked_bpe import encode_documents
from postlake.llm.corpus import Workspace, repartition_single_file
from postlake.llm.decontamination import measure_contamination
from postlake.llm.html_extraction import extract_main_text
from postlake.llm.language_profiles import identify_languages, learn_profiles
from postlake.llm.pivot_search import quantize, top_k
from postlake.llm.pseudo_likelihood import score_documents, train_model
from postlake.llm.simhash import near_duplicate_groups
from postlake.llm.substring_dedup import duplicate_substring_report
from postlake.llm.token_files import read_token_files, write_token_files
from postlake.llm.tokenizer import (
    BroadcastTokenizer,
    get_tokenizer_path,
    broadcast_tokenizer,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_single_file(spark.read.parquet(path), path)


def default_tokenizer(spark: SparkSession) -> BroadcastTokenizer:
    """Load the corpus tokenizer from ``TOKENIZER_DIR`` and broadcast it."""
    return broadcast_tokenizer(spark, get_tokenizer_path(TOKENIZER_FILE))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer(spark), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items match."""
    report = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to evaluate the profiles."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_documents(docs, train_model(docs))
    return scores.withColumns(
        {name: F.round(name, 4) for name in ("log_likelihood", "perplexity")}
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for each vector whose id is divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as duplicate substrings (20+ words), and hash the remaining text."""
    report = duplicate_substring_report(
        read_table(spark, data_dir, "documents"), min_words=20, keep_spacing=False
    )
    return report.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_file_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    path = Workspace(spark, "token-files").root
    write_token_files(
        read_table(spark, data_dir, "documents"), default_tokenizer(spark), path, END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
