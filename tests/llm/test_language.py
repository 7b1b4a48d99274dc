import math

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.language import (
    LanguageModels,
    Vocabulary,
    identify_language,
    compute_log_likelihoods,
    train_language_models,
)
from tests.llm.corpus import (
    corpus_table,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import tuples

PIECES = [b"a", b"b", b"ab", b"ba", b"aab", b"abab", b" a", b"xy"]
# The alphabet that each synthetic language is sampled from.
LETTERS = {"aa": "aaabbc", "cc": "abcccé", "xx": "xyz日"}


def segmentations(word, pieces=PIECES):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary(PIECES)
    words = [b"aababab", b"b", b"babaab"]
    probs = np.random.default_rng(0).dirichlet(np.ones(vocabulary.size), 2)
    lattice = vocabulary.lattice(pa.array(words))
    likelihoods = [
        [sum(row[path].prod() for path in segmentations(w)) for w in words]
        for row in probs
    ]
    assert np.allclose(lattice.log_likelihoods(np.log(probs)), np.log(likelihoods))

    weights = np.array([1, 5, 2])
    expected = np.zeros(vocabulary.size)
    for word, weight, likelihood in zip(words, weights, likelihoods[0]):
        for path in segmentations(word):
            np.add.at(expected, path, weight * probs[0][path].prod() / likelihood)
    assert np.allclose(lattice.expected_counts(np.log(probs[0]), weights), expected)


def test_training_and_scores_match_brute_force():
    def score_segmentations(word, probs):
        pieces = [*PIECES, b" "]
        paths = segmentations(f" {word}".encode(), pieces)
        return [
            (path, math.prod(probs[piece_id] for piece_id in path)) for path in paths
        ]

    def train_unigram_model(words):
        probs = np.full(len(PIECES) + 1, 1 / vocabulary.size)
        for _ in range(3):
            counts = np.zeros_like(probs)
            for scored_paths in (score_segmentations(word, probs) for word in words):
                for path, prob in scored_paths:
                    np.add.at(counts, path, prob / sum(p for _, p in scored_paths))
            probs = 0.99 * counts / counts.sum() + 0.01 / vocabulary.size
        return probs

    def compute_joint_score(text, lang):
        training_texts = [doc_text for doc_text, doc_lang in rows if doc_lang == lang]
        probs = train_unigram_model(" ".join(training_texts).split())
        return len(training_texts) * math.prod(
            sum(p for _, p in score_segmentations(word, probs)) for word in text.split()
        )

    vocabulary = Vocabulary(PIECES)
    unseen_texts = ["ab", "ba a", "aab b", "b abab"]
    rows = [("aab ab a ba", "x"), ("abab b ab", "x"), ("ba b ab baa a", "y")]
    docs = corpus_table("documents", [(n, *row) for n, row in enumerate(rows)])
    predictions = identify_language(
        make_documents(unseen_texts), train_language_models(docs, vocabulary)
    )
    for doc_id, lang, score in tuples(predictions, "doc_id", "lang_pred", "score"):
        joint_scores = {
            candidate: compute_joint_score(unseen_texts[doc_id], candidate)
            for candidate in "xy"
        }
        assert lang == max(joint_scores, key=joint_scores.get)
        assert score == pytest.approx(
            joint_scores[lang] / sum(joint_scores.values()), rel=1e-4
        )


def test_long_word_likelihood_does_not_underflow():
    vocabulary = Vocabulary(PIECES)
    lattice = vocabulary.lattice(pa.array([b"z" * 3000]))
    (log_likelihood,) = lattice.log_likelihoods(np.full((1, vocabulary.size), -15.0))[0]
    assert math.isclose(log_likelihood, -45_000)


def test_chunked_scoring_of_long_words_matches_single_lattice():
    vocabulary = Vocabulary(PIECES)
    rng = np.random.default_rng(0)
    log_probs = np.log(rng.dirichlet(np.ones(vocabulary.size), 2))
    texts = [
        "".join(rng.choice(list("aabbxy日"), size))
        for size in (5, 900, 1000, 2000, 7000)
    ]
    expected = vocabulary.lattice(
        pa.array([f" {text}" for text in texts])
    ).log_likelihoods(log_probs)
    models = LanguageModels(vocabulary, ["x", "y"], np.zeros(2), log_probs)
    assert np.allclose(
        compute_log_likelihoods(pa.array(texts), models), expected, rtol=0, atol=0.01
    )


@pytest.fixture(scope="module")
def models():
    rows = [
        (n, random_text(100, n, LETTERS[lang]), lang)
        for lang in LETTERS
        for n in range(9)
    ]
    rows += [(None, None, "aa"), (50, "no language", None), rows[0]]
    docs = with_clashing_columns(corpus_table("documents", rows))
    return train_language_models(docs, Vocabulary(PIECES))


def test_identifies_language_of_unseen_documents_from_full_text(models):
    texts = [
        random_text(40, "unseen", alphabet).upper() for alphabet in LETTERS.values()
    ]
    texts.append(
        f"{random_text(2000, 0, LETTERS['aa'])} {random_text(200_000, 0, LETTERS['cc'])}"
    )
    texts.append("ab" * 3000 + "xyz日" * 200_000)
    predictions = tuples(
        identify_language(make_documents(texts), models), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == ["aa", "cc", "xx", "cc", "xx"]
    assert all(0.99 < score <= 1 for *_, score in predictions)


def test_text_without_letters_is_undetermined(models):
    docs = corpus_table(
        "documents", [(None, None), (1, ""), (1, ""), (2, "12 😀 ́"), (3, "日")]
    )
    predictions = tuples(
        identify_language(with_clashing_columns(docs), models), "lang_pred", "score"
    )
    assert predictions[:4] == [("und", 0.0)] * 4 and predictions[4][0] == "xx"
    assert identify_language(docs.limit(0), models).count() == 0


@pytest.mark.parametrize(
    ("langs", "expected"), [([], ("und", 0.0)), (["b", "a"], ("a", 0.5))]
)
def test_handles_empty_training_set_and_tied_scores(langs, expected):
    docs = corpus_table("documents", [(1, "ab", lang) for lang in langs])
    models = train_language_models(docs, Vocabulary(PIECES), n_rounds=1)
    assert tuples(
        identify_language(make_documents(["ab"]), models), "lang_pred", "score"
    ) == [expected]
