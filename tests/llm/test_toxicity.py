import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    corpus_table,
    make_documents,
    random_text,
    with_clashing_columns,
    random_words,
)
from tests.support import collect_records, tuples

# Made-up insults.
INSULTS = ["zork", "vurm", "quux"]


def best_segments(weights, low, high):
    """Brute-force the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(low, high) for b in range(a, high)]
    if not spans:
        return []
    first, last = max(spans, key=lambda s: (sum(weights[s[0] : s[1] + 1]), s[0] - s[1]))
    if (score := sum(weights[first : last + 1])) <= 0:
        return []
    before = best_segments(weights, low, first)
    after = best_segments(weights, last + 1, high)
    return [*before, (first, last, score), *after]


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(-5, 4), max_size=25)] * 2)
def test_maximal_segments_match_brute_force(first_doc, second_doc):
    weights = first_doc + second_doc
    bounds = [0, len(first_doc), len(first_doc) + len(second_doc)]
    actual = find_maximal_segments(np.array(weights, float), np.array(bounds))
    expected = best_segments(weights, *bounds[:2]) + best_segments(weights, *bounds[1:])
    assert list(zip(*actual)) == expected


def make_toxic_text(seed):
    words = random_words(120, seed)
    rng = random.Random(seed)
    for position in rng.sample(range(120), 4):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    texts = [
        make_toxic_text(n) if n % 5 == 0 else random_text(120, n) for n in range(300)
    ]
    near_duplicates = [f"{make_toxic_text(0)} harmless {n}" for n in range(100)]
    labels = [(n, None, int(n % 5 == 0 or n >= 300)) for n in range(400)]
    edge_case_labels = [
        (0, None, 0),
        (1, None, None),
        (None, None, 1),
        (999, None, 1),
        (400, None, 0),
    ]
    docs = with_clashing_columns(make_documents([*texts, *near_duplicates, None]))
    return train_toxicity_model(docs, corpus_table("labels", labels + edge_case_labels))


def test_classifies_unseen_texts(model):
    texts = [
        make_toxic_text(n) if n % 2 else random_text(120, n) for n in range(1000, 1040)
    ]
    texts.append(" ".join(f"harmless {random_text(9, n)}" for n in range(20)))
    scores = tuples(score_toxicity(make_documents(texts), model), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [n % 2 == 1 for n in range(41)]


def test_log_odds_calibration_and_scores_match_reference_implementation():
    texts = [list(dict.fromkeys(random_words(20, n, "abc"))) for n in range(100)]
    for n in (*range(0, 100, 5), 1):
        texts[n][3], texts[n][15] = INSULTS[n % 3], INSULTS[n % 3 - 1]
    is_toxic = [n % 5 == 0 for n in range(100)]
    clean_counts, toxic_counts = counts_by_label = [Counter(), Counter()]
    for text, label in zip(texts, is_toxic):
        counts_by_label[label].update(text)
    prior = toxic_counts.total() / (toxic_counts.total() + clean_counts.total())

    def score_segments(text, held_out_label=None):
        weights = []
        for word in text:
            n_toxic = toxic_counts[word] - (held_out_label is True) + 2 * prior
            n_clean = clean_counts[word] - (held_out_label is False) + 2 * (1 - prior)
            log_odds = math.log(n_toxic / prior / (n_clean / (1 - prior))) - math.sqrt(
                1 / n_toxic + 1 / n_clean
            )
            weights.append(max(log_odds - 1.5, 0) - 0.02)
        return sorted(
            (score for *_, score in best_segments(weights, 0, len(text))), reverse=True
        )

    clean_texts = [text for text, label in zip(texts, is_toxic) if not label]
    null_scores = [
        1,
        *(score for text in clean_texts for score in score_segments(text, False)),
    ]
    decay = len(null_scores) / sum(null_scores)
    rate = len(null_scores) / (sum(map(len, clean_texts)) + 1)
    docs = make_documents(map(" ".join, texts))
    labels = corpus_table(
        "labels", [(n, None, int(label)) for n, label in enumerate(is_toxic)]
    )
    model = train_toxicity_model(docs, labels, stem_bytes=())
    assert len(null_scores) > 1
    assert (model.chance.decay, model.chance.rate) == pytest.approx(
        (decay, rate), rel=1e-5
    )

    def compute_evidence_and_score(text, held_out_label=None):
        ranked = enumerate(score_segments(text, held_out_label), 1)
        gains = [
            decay * score + math.log(rank / (rate * len(text)))
            for rank, score in ranked
        ]
        evidence = math.log1p(
            math.log1p(math.exp(max(accumulate(gains), default=-math.inf)))
        )
        return evidence, 1 / (1 + math.exp(-model.slope * evidence - model.intercept))

    outcomes = [*is_toxic, False]
    evidence, scores = np.transpose(
        list(map(compute_evidence_and_score, [*texts, []], outcomes))
    )
    gradients = [(outcomes - scores) @ evidence, (outcomes - scores).sum()]
    assert gradients == pytest.approx(
        [0.1 * model.slope, 0.1 * model.intercept], abs=1e-4
    )
    actual = [
        score for _, score in tuples(score_toxicity(docs, model), "doc_id", "score")
    ]
    assert actual == pytest.approx(
        [compute_evidence_and_score(text)[1] for text in texts], abs=1e-5
    )


def test_unseen_inflections_are_scored_by_stem():
    # Each toxic example adds unique suffixes to the same made-up stem.
    texts = [
        random_text(120, n) + f" zorkvurm{n}a zorkvurm{n}b" * (n % 5 == 0)
        for n in range(200)
    ]
    labels = corpus_table("labels", [(n, None, int(n % 5 == 0)) for n in range(200)])
    unseen_df = make_documents([f"Zorkvurmish and zorkvurmed {random_text(120, 'c')}"])
    (row,) = collect_records(
        score_toxicity(unseen_df, train_toxicity_model(make_documents(texts), labels))
    )
    assert [(passage["start"], passage["stop"]) for passage in row["passages"]] == [
        (0, 26)
    ]
    assert row["score"] >= 0.5
    unstemmed_model = train_toxicity_model(make_documents(texts), labels, stem_bytes=())
    assert collect_records(score_toxicity(unseen_df, unstemmed_model))[0]["score"] < 0.5


def test_returns_character_offsets_for_all_passages_in_long_text(model):
    first = "Zork, é vurm and QUUX"
    second = "vurm a quux b zork"
    text = (
        f"é😀 {random_text(100_000, 'a')} {first} {random_text(100_000, 'b')} {second}!"
    )
    (row,) = collect_records(score_toxicity(make_documents([text]), model))
    assert [
        text[passage["start"] : passage["stop"]] for passage in row["passages"]
    ] == [first, second]
    assert row["score"] >= 0.5


def test_rows_without_words_get_low_scores(model):
    docs = corpus_table("documents", [(None, None), (1, ""), (1, ""), (2, "?!")])
    scored = tuples(
        score_toxicity(with_clashing_columns(docs), model), "score", "passages", "key"
    )
    assert scored == [(scored[0][0], [], "extra")] * 4 and 0 <= scored[0][0] < 0.1
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, None, 0)]])
def test_model_trained_without_both_classes_predicts_non_toxic(labels):
    docs = make_documents([make_toxic_text(1), None])
    model = train_toxicity_model(docs, corpus_table("labels", labels))
    assert all(score < 0.5 for (score,) in tuples(score_toxicity(docs, model), "score"))
