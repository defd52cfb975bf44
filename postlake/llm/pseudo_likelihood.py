"""Score documents by masked pseudo-likelihood: the sum of log P(word | left and right context).

The probability is factored through word classes, which keeps the softmax small for any vocabulary. A window
network predicts the masked word's class from the surrounding classes, and P(word | class) is estimated
from corpus-wide counts. The most frequent words each get their own class. All other words are grouped
by frequency band and word shape (their first and last characters).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from postlake.llm.arrays import (
    Words,
    to_binary_array,
    flatten_bytes,
    hash_values,
    concat_ranges,
    segment_sums,
)
from postlake.llm.corpus import (
    Workspace,
    persist_to_shared_dir,
    map_batches,
    sanitized_text,
)
from postlake.llm.window_network import WindowNetwork

# Common words (relative frequency of at least 1 / MAX_COMMON_WORDS) are broadcast, so this bounds the broadcast size.
MAX_COMMON_WORDS = 1 << 21
SINGLE_WORD_CLASSES = 48
# Bands for common words, each ten times rarer than the previous one, plus a final band for all other words.
FREQUENCY_BANDS = 5
# First character (lowercase, uppercase, other) by last character (alphanumeric, one of ".!?", one of ",;:", other).
WORD_SHAPES = 3 * 4
# Padding class for both ends of a text.
BOUNDARY_CLASS = SINGLE_WORD_CLASSES + FREQUENCY_BANDS * WORD_SHAPES
CHUNK_WORDS = 4096

# A word's key is its hash, with its shape stored in these bits.
_SHAPE_MASK = 15


class WordClasses:
    """Word-to-class mapping and class sizes. Only the common words and their counts are broadcast."""

    def __init__(self, counts: DataFrame, total: int, max_common_words: int):
        self.least_common = max(math.ceil(total / max_common_words), 2)
        is_common = col("uses") >= self.least_common
        common = counts.filter(is_common).toArrow().sort_by("word")
        keys = common["word"].to_numpy()
        frequencies = common["uses"].to_numpy()
        bands = np.clip(
            np.log10(total / frequencies).astype(int) - 2, 0, FREQUENCY_BANDS - 2
        )
        classes = SINGLE_WORD_CLASSES + bands * WORD_SHAPES + (keys & _SHAPE_MASK)
        most_frequent = np.argsort(-frequencies, kind="stable")[:SINGLE_WORD_CLASSES]
        classes[most_frequent] = np.arange(len(most_frequent))

        # Add one to each class count to reserve probability mass for out-of-vocabulary words.
        sizes = np.bincount(classes, frequencies, BOUNDARY_CLASS + 1) + 1
        shape = col("word").bitwiseAND(_SHAPE_MASK)
        for rare_shape, rare_count in (
            counts.filter(~is_common).groupBy(shape).agg(F.sum("uses")).collect()
        ):
            sizes[BOUNDARY_CLASS - WORD_SHAPES + rare_shape] += rare_count
        self.log_sizes = np.log(sizes)
        # Append a sentinel so that the binary search always returns a valid index.
        columns = (
            np.append(keys, 2**63 - 1),
            np.append(classes, BOUNDARY_CLASS).astype(np.uint8),
            np.log(np.append(frequencies, 1)),
        )
        self._common = counts.sparkSession.sparkContext.broadcast(columns)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and log count. The log count is zero for words that are not common."""
        common_keys, classes, log_counts = self._common.value
        indices = np.searchsorted(common_keys, keys)
        is_common = common_keys[indices] == keys
        class_ids = np.where(
            is_common,
            classes[indices],
            BOUNDARY_CLASS - WORD_SHAPES + (keys & _SHAPE_MASK),
        )
        return class_ids.astype(np.uint8), np.where(is_common, log_counts[indices], 0)


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. ``counts`` holds the corpus frequency (``uses``) of every ``word`` and stays distributed."""

    counts: DataFrame
    classes: WordClasses
    network: WindowNetwork
    weights: np.ndarray


def train_model(
    docs: DataFrame,
    rounds: int = 4,
    replica_words: int = 250_000,
    max_common_words: int = MAX_COMMON_WORDS,
) -> MaskedModel:
    """Count words across all documents and train the network for one epoch on the deduplicated texts.

    Texts are partitioned into ``rounds`` and, within each, into replicas of about ``replica_words`` words. All
    replicas in a round start from the same weights, and Spark averages their trained weights. Assignment is by
    content hash, so the model does not depend on input order or partitioning. Only ``text`` is read; null and
    empty texts are ignored, and if there are no words the network keeps its initial weights.
    """
    texts = docs.select(sanitized_text())

    def count_words(batch: pa.RecordBatch) -> tuple:
        words = Words.of(batch["text"])
        return _word_keys(words.distinct), np.bincount(words.codes)

    word_counts = (
        map_batches(texts, count_words, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    counts, total = Workspace(docs.sparkSession, "word-counts").save_measured(
        word_counts, zeroifnull(F.sum("uses"))
    )
    classes = WordClasses(counts, total, max_common_words)
    network = WindowNetwork(BOUNDARY_CLASS + 1)

    def chunk_texts(batch: pa.RecordBatch) -> tuple:
        words = Words.of(batch["text"])
        class_ids = classes.look_up(_word_keys(words.distinct))[0][words.codes]
        sequences = to_binary_array(class_ids, words.bounds).to_pylist()
        return (
            [
                chunk
                for sequence in sequences
                for chunk in _chunk_with_context(sequence, network.reach)
            ],
        )

    num_replicas = max(math.ceil(total / rounds / replica_words), 1)
    weights = network.initial_weights()
    with Workspace(docs.sparkSession, "pieces") as workspace:
        chunks = workspace.save(
            map_batches(texts, chunk_texts, "piece binary").distinct()
        )
        chunks = chunks.withColumn(
            "replica", pmod(xxhash64("piece"), lit(rounds * num_replicas))
        )
        for round_index in range(rounds):
            round_chunks = chunks.filter(col("replica") % rounds == round_index)
            weights = _train_round(
                round_chunks, network, weights, rate=0.02 * (1 - round_index / rounds)
            )
    return MaskedModel(counts, classes, network, weights)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``log_likelihood`` and ``perplexity`` (lower for more typical text).

    Words are split on ASCII whitespace, and out-of-vocabulary words get a count of 1. Null or blank text has a
    log-likelihood of 0 and a null perplexity. Each input row produces one output row, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    classes = model.classes
    network = model.network
    weights = model.weights

    def score_batch(batch: pa.RecordBatch) -> tuple:
        words = Words.of(batch["text"])
        keys = _word_keys(words.distinct)
        class_ids, log_counts = (
            values[words.codes] for values in classes.look_up(keys)
        )
        lengths = np.diff(words.bounds)
        positions = concat_ranges(
            words.bounds[:-1] + network.reach * np.arange(1, len(batch) + 1), lengths
        )
        sequence = np.full(
            len(class_ids) + network.reach * (len(batch) + 1), BOUNDARY_CLASS, np.uint8
        )
        sequence[positions] = class_ids
        log_probs = (
            network.log_probabilities(weights, sequence, positions)
            + log_counts
            - classes.log_sizes[class_ids]
        )
        rare_indices = np.flatnonzero(log_counts == 0)
        rare_words = pa.LargeListArray.from_arrays(
            np.searchsorted(rare_indices, words.bounds), keys[words.codes[rare_indices]]
        )
        return (
            batch["doc_id"],
            lengths,
            segment_sums(log_probs, words.bounds),
            rare_words,
        )

    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    scored = map_batches(
        texts,
        score_batch,
        "doc_id long, n_words long, partial double, rare_words array<long>",
    )
    scored = persist_to_shared_dir(
        scored.withColumn("row", monotonically_increasing_id())
    )

    # Rare words were scored with a count of 1. Join in their true counts; the keys are rare, so there is no skew.
    rare_counts = model.counts.filter(col("uses").between(2, classes.least_common - 1))
    rare_occurrences = scored.select("row", explode("rare_words").alias("word")).join(
        rare_counts, "word"
    )
    corrected = scored.join(
        rare_occurrences.groupBy("row").agg(F.sum(log("uses")).alias("rest")),
        "row",
        "left",
    )
    log_likelihood = col("partial") + zeroifnull("rest")
    perplexity = exp(try_divide(-log_likelihood, col("n_words")))
    return corrected.select(
        "doc_id",
        "n_words",
        log_likelihood.alias("log_likelihood"),
        perplexity.alias("perplexity"),
    )


def _train_round(
    chunks: DataFrame, network: WindowNetwork, weights: np.ndarray, rate: float
) -> np.ndarray:
    """Train each replica and return the average of their parameters, weighted by word count."""

    def train_replica(replica: pa.Table) -> pa.Table:
        sequence, offsets = flatten_bytes(replica["piece"].combine_chunks().sort())
        positions = concat_ranges(
            offsets[:-1] + network.reach, np.diff(offsets) - 2 * network.reach
        )
        new_weights = network.trained(weights, sequence, positions, rate).astype(
            np.float64
        )
        word_counts = np.full(len(new_weights), len(positions))
        return pa.table(
            {
                "place": np.arange(len(new_weights)),
                "weight": new_weights,
                "words": word_counts,
            }
        )

    # Pin the partition count: AQE sizes partitions by bytes and would coalesce these small but CPU-heavy ones.
    repartitioned = chunks.repartition(
        int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), "replica"
    )
    replica_weights = repartitioned.groupBy("replica").applyInArrow(
        train_replica, "place long, weight double, words long"
    )
    weighted_mean = F.sum(col("weight") * col("words")) / F.sum("words")
    means = (
        replica_weights.groupBy("place")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return means["weight"].to_numpy().astype(np.float32) if len(means) else weights


def _chunk_with_context(class_ids: bytes, context_size: int) -> Iterator[bytes]:
    """Split a text's class ids into bounded chunks, each with ``context_size`` ids of context on both sides."""
    padded = (
        bytes([BOUNDARY_CLASS] * context_size)
        + class_ids
        + bytes([BOUNDARY_CLASS] * context_size)
    )
    return (
        padded[start : start + CHUNK_WORDS + 2 * context_size]
        for start in range(0, len(class_ids), CHUNK_WORDS)
    )


def _word_keys(words: pa.Array) -> np.ndarray:
    first = pc.utf8_slice_codeunits(words, 0, 1)
    last = pc.utf8_slice_codeunits(words, -1)
    start_masks = [pc.utf8_is_lower(first), pc.utf8_is_upper(first)]
    end_masks = [
        pc.utf8_is_alnum(last),
        pc.is_in(last, pa.array(list(".!?"))),
        pc.is_in(last, pa.array(list(",;:"))),
    ]
    start_shape, end_shape = (
        np.select(list(map(np.array, masks)), range(len(masks)), len(masks))
        for masks in (start_masks, end_masks)
    )
    return (
        hash_values(words).view(np.int64) & ~_SHAPE_MASK
        | start_shape * (len(end_masks) + 1) + end_shape
    )
