import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowtrail.llm.network import fit_temperature, fit_network
from rowtrail.llm.quality_classifier import train_quality_classifier
from rowtrail.llm.queries import LABELS, quality_scores
from rowtrail.llm.random_indexing import learn_word_vectors, pool_word_vectors
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.samples import collect_multiset


def make_labels(rows):
    return make_documents(rows, LABELS.schema)


def test_words_with_identical_contexts_have_identical_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "cat", "dog", "prices rose sharply"]
    cat, dog, rose = pool_word_vectors(
        pa.array(["cat", "dog", "rose"]),
        learn_word_vectors(make_documents(enumerate(texts))),
    )[:, :64]
    assert cat @ dog == pytest.approx(1) and abs(cat @ rose) < 0.6


def test_pooling_uses_full_text_and_is_independent_of_adjacent_rows():
    vectors = np.random.default_rng(0).normal(size=(1000, 4)).astype(np.float32)
    texts = ["a " * 9000 + "b " * 1000, *EDGE_CASE_TEXTS, "a", "b"]
    pooled = pool_word_vectors(pa.array(texts), vectors)
    assert np.allclose(
        pooled,
        np.concatenate(
            [
                pool_word_vectors(pa.array([text], pa.string()), vectors)
                for text in texts
            ]
        ),
    )
    assert (
        np.allclose(pooled[0, :4], 0.9 * pooled[-2, :4] + 0.1 * pooled[-1, :4])
        and not pooled[1:5].any()
    )


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.choice([-1.0, 1.0], (6000, 2))
    true_probabilities = np.where(features[:, 0] == features[:, 1], 0.9, 0.2)
    network = fit_network(features, rng.random(6000) < true_probabilities)
    assert np.abs(network.probabilities(features) - true_probabilities).max() < 0.05


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-log_odds))
    assert fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.1)


def test_classifier_detects_unlabelled_spam_and_scores_edge_case_rows(spark):
    rng = random.Random(3)
    # Synthetic spam made of uppercase sales keywords.
    spam = [
        " ".join(rng.choices(["BUY!!", "FREE$$$", "|", "WIN###"], k=40))
        for _ in range(100)
    ]
    rows = [(n, generate_text(n, 40) if n % 2 else spam[n // 2]) for n in range(200)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "no id"),
        rows[1],
        (301, generate_text(1, 30_000)),
    ]
    label_rows = [
        *[(n, n % 2) for n in range(120)],
        (1, 1),
        (120, None),
        (None, 1),
        (999, 0),
        (121, 0),
        (121, 1),
    ]
    classifier = train_quality_classifier(
        make_documents(rows), make_labels(label_rows), max_examples=80
    )

    scored_rows = classifier.score(make_documents(rows)).collect()
    scores = dict(scored_rows)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= score <= 1 for score in scores.values()) and scores[
        200
    ] == pytest.approx(scores[201])
    assert [round(scores[n]) for n in range(120, 200)] == [
        n % 2 for n in range(120, 200)
    ]
    assert classifier.score(make_documents([])).isEmpty()


def test_empty_training_set_yields_scores_of_one_half(spark):
    classifier = train_quality_classifier(make_documents([]), make_labels([]))
    assert collect_multiset(
        classifier.score(make_documents([(1, "text"), (2, None)])), "score"
    ) == {(0.5,): 2}


def test_query_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(LABELS.read(spark, data_dir), "doc_id")
    )
    confusion_matrix = collect_multiset(held_out_df, "quality", "predicted")
    assert (
        confusion_matrix[0, 0] >= 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] >= 30 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0]
    )
