"""A naive Bayes text classifier over character n-grams, cross-fitted by aggregation.

The model consists only of counts, so each fold's model is the total counts minus that fold's counts. One
aggregation yields the models for all folds, whereas a generic estimator would be fitted once per fold.
Unlike whole words, character n-grams generalize to spellings absent from the training data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    log,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from postlake.operators.joins import MIN_HOT_KEY_ROWS, join_saved_lookup
from postlake.storage import materialize

FOLDS = 10
NGRAM_LENGTH = 4
# Feature selection threshold for the chi-square statistic of an n-gram's label distribution (p of about 0.001).
MIN_CHI_SQUARE = 11.0
# Pseudocount added to each n-gram, split across labels in proportion to their share of all n-grams.
SMOOTHING = 2.0

# Every text includes this empty token, whose weights are the label log priors.
_PRIOR_TOKEN = ""
# Unlabelled texts get their own fold, so they are scored by the model trained on all labelled data.
_UNLABELLED_FOLD = FOLDS
_LOG_ZERO = -1e6


def cross_fit(
    texts: DataFrame, label: Column, model_path: str, keys: Sequence[str]
) -> DataFrame:
    """Compute out-of-fold scores for each text's ``content`` and save the model trained on all labelled data.

    Returns the ``keys``, which uniquely identify a text, the ``label`` and ``scores``, a map from each label to its
    unnormalized log-probability. Texts that are identical after normalization share a fold to prevent label leakage.
    """
    fold = when(label.isNull(), _UNLABELLED_FOLD).otherwise(
        pmod(F.hash(_normalize_text(col("content"))), lit(FOLDS))
    )
    examples = materialize(
        texts.select(
            *keys,
            label.alias("label"),
            fold.alias("fold"),
            _char_ngrams(col("content")).alias("pieces"),
        )
    )
    labels, proportions = _label_proportions(examples)
    ngrams = examples.select(*keys, "label", "fold", explode("pieces").alias("piece"))
    fold_aggs = {
        f"in_fold_{index}": count_if(col("label") == name)
        for index, name in enumerate(labels)
    }
    counts = materialize(
        ngrams.groupBy("piece", "fold").agg(
            F.count("*").alias("uses"),
            *[c.alias(name) for name, c in fold_aggs.items()],
        )
    )

    label_totals = _long_array([F.sum(name) for name in fold_aggs])
    total_counts = counts.groupBy("piece").agg(
        F.sum("uses").alias("uses"), label_totals.alias("seen")
    )
    model = _with_feature_weights(total_counts, proportions[_UNLABELLED_FOLD]).select(
        "piece", "uses", "evidence", _labels_array(labels)
    )
    # Keep frequent n-grams even if they have no weights, so later joins can detect them as hot keys.
    is_needed = col("evidence").isNotNull() | (col("uses") >= MIN_HOT_KEY_ROWS)
    model.filter(is_needed).write.parquet(model_path)

    out_of_fold_counts = _long_array(
        [
            F.sum(name).over(Window.partitionBy("piece")) - col(name)
            for name in fold_aggs
        ]
    )
    fold_models = _with_feature_weights(
        counts.withColumn("seen", out_of_fold_counts), proportions[col("fold")]
    )
    return _score(ngrams, fold_models, ["piece", "fold"], [*keys, "label"], labels)


def apply_model(
    texts: DataFrame, model_path: str, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Score ``text_col`` with a saved model, returning each text's unique ``keys`` and its ``scores``."""
    model = texts.sparkSession.read.parquet(model_path)
    labels = [name for row in model.select("labels").take(1) for name in row.labels]
    return _score(
        texts.select(*keys, explode(_char_ngrams(col(text_col))).alias("piece")),
        model,
        ["piece"],
        keys,
        labels,
    )


def _label_proportions(examples: DataFrame) -> tuple[list[str], Column]:
    """Return the sorted labels and, for each fold, each label's proportion of the n-grams in all other folds."""
    fold_counts = (
        examples.dropna(subset="label")
        .groupBy("fold", "label")
        .agg(F.sum(size("pieces")))
        .collect()
    )
    labels = sorted({label for _, label, _ in fold_counts})

    def compute_proportions(holdout_fold: int) -> list[float]:
        ngram_counts = Counter()
        for fold, label, count in fold_counts:
            ngram_counts[label] += count * (fold != holdout_fold)
        return [ngram_counts[label] / (ngram_counts.total() or 1) for label in labels]

    return labels, lit([compute_proportions(fold) for fold in range(FOLDS + 1)]).cast(
        "array<array<double>>"
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase and space-pad the text, decode leetspeak vowels, and collapse non-letters to single spaces."""
    padded = concat_ws(" ", lit(""), translate(lower(text), "013@", "oiea"), lit(""))
    return regexp_replace(padded, r"\P{L}+", " ")


def _char_ngrams(text: Column) -> Column:
    ngram_pattern = f"(?=(.[^ ]{{{NGRAM_LENGTH - 2}}}.))"
    return array_append(
        array_distinct(
            regexp_extract_all(_normalize_text(text), lit(ngram_pattern), 1)
        ),
        _PRIOR_TOKEN,
    )


def _with_feature_weights(counts: DataFrame, proportions: Column) -> DataFrame:
    """Add per-label weights (``evidence``) from each n-gram's label counts (``seen``), or null if not significant."""
    total = col("total")

    def sum_array(values: Column) -> Column:
        return aggregate(
            values, lit(0.0), lambda acc, value: acc + coalesce(value, lit(0.0))
        )

    def chi_square_term(observed: Column, proportion: Column) -> Column:
        return try_divide(F.pow(observed - total * proportion, 2), total * proportion)

    def log_ratio(observed: Column, proportion: Column) -> Column:
        # Overlapping n-grams count each character several times; dividing by NGRAM_LENGTH compensates.
        ratio = try_divide(
            observed + SMOOTHING * proportion, (total + SMOOTHING) * proportion
        )
        return coalesce(log(ratio) / NGRAM_LENGTH, lit(0.0))

    log_prior = transform("seen", lambda count: coalesce(log(count), lit(_LOG_ZERO)))
    is_significant = (
        sum_array(zip_with("seen", "shares", chi_square_term)) >= MIN_CHI_SQUARE
    )
    return counts.withColumns(
        {"total": sum_array(col("seen")), "shares": proportions}
    ).withColumn(
        "evidence",
        when(col("piece") == _PRIOR_TOKEN, log_prior).when(
            is_significant, zip_with("seen", "shares", log_ratio)
        ),
    )


def _score(
    ngrams: DataFrame,
    model: DataFrame,
    join_keys: list[str],
    keys: Sequence[str],
    labels: Sequence[str],
) -> DataFrame:
    weights = join_saved_lookup(
        ngrams,
        model.select(*join_keys, "uses", "evidence"),
        join_keys,
        weight="uses",
        spread_by=keys,
    )
    scores = array(
        *[F.sum(col("evidence")[index]) for index in range(len(labels))]
    ).cast("array<double>")
    return weights.groupBy(*keys).agg(
        map_from_arrays(_labels_array(labels), scores).alias("scores")
    )


def _long_array(values: Sequence[Column]) -> Column:
    return array(*values).cast("array<long>")


def _labels_array(labels: Sequence[str]) -> Column:
    return lit(list(labels)).cast("array<string>").alias("labels")
