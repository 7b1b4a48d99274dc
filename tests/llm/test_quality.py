import math

import numpy as np
import pytest

from quayside.llm.quality import (
    estimate_prior,
    compute_mean_score_and_gradient,
    minimise_risk,
    compute_risk_gradient,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    corpus_table,
    make_documents,
    random_text,
    with_clashing_columns,
    random_words,
)
from tests.support import table, tuples


def text(seed):
    """Return good-quality text, or one of three kinds of synthetic junk for every fourth seed."""
    words = random_words(80 + seed % 50, seed)
    junk = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 20)),
    ]
    return junk[seed % 3] if seed % 4 == 0 else " ".join(words)


def make_trusted_ids(ids):
    return table("doc_id BIGINT", [(doc_id,) for doc_id in ids])


@pytest.fixture(scope="module")
def model():
    docs = with_clashing_columns(make_documents([*map(text, range(800)), None, ""]))
    trusted_ids = [n for n in range(300) if n % 4] + [1, 1, None, 800, 5000]
    return train_quality_model(docs.union(docs.limit(3)), make_trusted_ids(trusted_ids))


def test_rejects_unseen_junk_without_negative_labels(model):
    assert model.prior == pytest.approx(0.75, abs=0.05)
    unseen_docs = make_documents(map(text, range(1000, 1200)))
    scores = tuples(score_quality(unseen_docs, model), "doc_id", "score")
    assert [score >= 0.3 for _, score in scores] == [n % 4 > 0 for n in range(200)]


@pytest.mark.parametrize("prior", [0.2, 0.6, 0.9])
def test_recovers_prior_of_known_mixture(prior):
    positives, unlabelled = np.random.default_rng(0).standard_normal(
        (2, 20_000, 3), np.float32
    )
    unlabelled[int(prior * 20_000) :, 0] += 5
    positives[:, -1] = unlabelled[:, -1] = 1
    assert estimate_prior(positives, unlabelled) == pytest.approx(prior, abs=0.04)


def non_negative_pu_risk(weights, positives, unlabelled, prior):
    def loss(rows, label):
        return sum(1 / (1 + math.exp(label * (row @ weights))) for row in rows) / len(
            rows
        )

    return prior * loss(positives, 1) + max(
        loss(unlabelled, -1) - prior * loss(positives, -1), 0
    )


def make_pu_samples():
    positives, unlabelled = np.random.default_rng(0).standard_normal((2, 3000, 4))
    unlabelled[::2, 0] += 1.5
    positives[:, -1] = unlabelled[:, -1] = 1
    return positives, unlabelled


def test_risk_gradient_matches_finite_differences():
    samples = make_pu_samples()
    weights = np.array([-0.5, 0.2, 0.1, 0.3])
    gradient = compute_risk_gradient(
        *(compute_mean_score_and_gradient(rows, weights) for rows in samples), 0.5
    )
    perturbed_risks = [
        non_negative_pu_risk(weights + step, *samples, 0.5) for step in 1e-6 * np.eye(4)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_risks) - non_negative_pu_risk(weights, *samples, 0.5))
        / 1e-6,
        abs=1e-5,
    )


def test_full_data_passes_compensate_for_small_pilot_sample():
    positives, unlabelled = make_pu_samples()

    def compute_fitted_risk(n_pilot, n_passes):
        pilot_sample = unlabelled[:n_pilot]
        weights = minimise_risk(
            positives,
            pilot_sample,
            0.5,
            lambda aggregate: aggregate(unlabelled),
            n_passes,
        )
        return non_negative_pu_risk(weights, positives, unlabelled, 0.5)

    best_risk = compute_fitted_risk(3000, 0)
    assert (
        compute_fitted_risk(60, 30) - best_risk
        < (compute_fitted_risk(60, 0) - best_risk) / 2
    )


def test_prior_accounts_for_documents_outside_pilot_sample():
    texts = [text(4 * (n % 50) + (n < 1000)) for n in range(4000)]
    docs = make_documents(texts)
    trusted_ids = make_trusted_ids(range(200))
    assert train_quality_model(docs, trusted_ids, max_rows=100).prior == pytest.approx(
        0.25, abs=0.02
    )


def test_score_uses_full_text_and_is_zero_for_blank_text(model):
    spam_text = random_text(2000) + " spam" * 300_000
    rows = [(None, None), (1, ""), (1, ""), (2, " \n"), (3, spam_text)]
    docs = with_clashing_columns(corpus_table("documents", rows))
    *blank_scores, (_, spam_score) = tuples(
        score_quality(docs, model), "doc_id", "score"
    )
    assert (
        blank_scores == [(None, 0.0), (1, 0.0), (1, 0.0), (2, 0.0)]
        and 0 <= spam_score < 0.3
    )
    assert score_quality(docs.limit(0), model).count() == 0


def test_bounded_sample_is_independent_of_partitioning():
    docs = make_documents(map(text, range(200)))
    trusted_ids = make_trusted_ids(range(1, 200, 2))
    model_a, model_b = (
        train_quality_model(docs.repartition(n), trusted_ids, max_rows=40)
        for n in (1, 4)
    )
    assert model_a.weights.tolist() == model_b.weights.tolist()


@pytest.mark.parametrize("n_docs", [0, 5])
def test_score_defaults_to_half_without_positive_labels(n_docs):
    model = train_quality_model(
        make_documents(map(text, range(n_docs))), make_trusted_ids([])
    )
    assert tuples(score_quality(make_documents(["any text"]), model), "score") == [
        (0.5,)
    ]
