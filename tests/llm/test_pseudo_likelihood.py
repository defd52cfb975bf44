"""Tests for window network training and document scoring by the sum of per-word conditional log-probabilities."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from postlake.llm.pseudo_likelihood import score_documents, train_model
from postlake.llm.window_network import WindowNetwork
from tests.llm.corpora import DOC_SCHEMA, sort_rows, edge_case_documents
from tests.samples import collect_sorted_tuples


def generate_sentences(seed: int, count: int) -> str:
    """Generate synthetic sentences whose words are largely predictable from their left and right context."""
    rng = random.Random(seed)
    rare_words = [f"item{int(rng.paretovariate(0.5))}" for _ in range(count)]
    return " ".join(
        f"The {rng.choice(['cat meows', 'dog barks', 'cow moos'])} at {word} today."
        for word in rare_words
    )


CORPUS = [(doc_id, generate_sentences(doc_id, 50)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def model(table):
    return train_model(
        table(DOC_SCHEMA, *CORPUS), replica_words=12_000, max_common_words=2000
    )


def test_gradient_matches_finite_differences():
    network = WindowNetwork(5, embedding=3, hidden=4)
    rng = np.random.default_rng(1)
    weights = network.initial_weights().astype(float)
    sequence = rng.integers(0, 5, 40)
    positions = np.arange(2, 38)

    def loss(params: np.ndarray) -> float:
        return -network.log_probabilities(params, sequence, positions).mean()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(weights, sequence, positions) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


@pytest.mark.parametrize("side", [-1, 1])
def test_network_learns_from_either_neighbour_without_target_leakage(side):
    network = WindowNetwork(8)
    random_sequence = np.random.default_rng(2).integers(0, 8, 500_000)
    positions = np.arange(5, 499_990, 10)
    predictable_sequence = random_sequence.copy()
    predictable_sequence[positions] = predictable_sequence[positions + side]
    for symbols, expected in (
        (random_sequence, -math.log(8)),
        (predictable_sequence, 0),
    ):
        weights = network.trained(
            network.initial_weights(), symbols, positions[1000:], rate=0.02
        )
        assert network.log_probabilities(
            weights, symbols, positions[:1000]
        ).mean() == pytest.approx(expected, abs=0.05)


def test_held_out_text_has_lower_perplexity_than_shuffled_or_corrupted_text(
    table, model
):
    words = generate_sentences(999, 50).split()
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        "$$ ".join(words),
    ]
    scores_df = score_documents(table(DOC_SCHEMA, *enumerate(texts)), model)
    original_ppl, shuffled_ppl, corrupted_ppl = (
        perplexity
        for _, perplexity in collect_sorted_tuples(scores_df, "doc_id", "perplexity")
    )
    assert original_ppl < 2.5 and 10 * original_ppl < min(shuffled_ppl, corrupted_ppl)


def test_rare_words_are_scored_by_corpus_frequency(table, model):
    words = " ".join(text for _, text in CORPUS).split()
    docs_df = table(
        DOC_SCHEMA, *enumerate(f"at {word} today." for word in ("item60", "item0"))
    )
    (_, seen_score), (_, unseen_score) = collect_sorted_tuples(
        score_documents(docs_df, model), "doc_id", "log_likelihood"
    )
    assert 1 < words.count("item60") < model.classes.least_common
    assert seen_score - unseen_score == pytest.approx(
        math.log(words.count("item60")), abs=1e-4
    )


def test_model_is_independent_of_partitioning(table, model):
    retrained_model = train_model(
        table(DOC_SCHEMA, *CORPUS[::-1]).repartition(3),
        replica_words=12_000,
        max_common_words=2000,
    )
    assert retrained_model.weights == pytest.approx(model.weights, abs=1e-4)


def test_handles_edge_case_rows_and_empty_input(table, odd_docs):
    scores = collect_sorted_tuples(
        score_documents(odd_docs, train_model(odd_docs, rounds=1))
    )
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in edge_case_documents()
    ]
    assert [row[:2] for row in scores] == sort_rows(word_counts)
    for _, num_words, log_likelihood, perplexity in scores:
        assert (log_likelihood < 0, perplexity) == (
            (True, pytest.approx(math.exp(-log_likelihood / num_words)))
            if num_words
            else (False, None)
        )

    untrained_model = train_model(table(DOC_SCHEMA), rounds=1)
    assert score_documents(table(DOC_SCHEMA), untrained_model).count() == 0
    assert collect_sorted_tuples(
        score_documents(table(DOC_SCHEMA, (1, None)), untrained_model)
    ) == [(1, 0, 0.0, None)]
