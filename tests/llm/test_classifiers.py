"""Test the language and quality classifiers on held-out synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest

from dipscope.llm.language_id import fit_language_model, identify_languages
from dipscope.llm.network import fit_network, fit_temperature
from dipscope.llm.quality_classifier import fit_quality_model, score_quality
from dipscope.llm.random_indexing import DIMENSIONS, fit_word_vectors
from dipscope.llm.string_kernel import Landmarks, spectra
from dipscope.sources.literals import literal_frame
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    table,
)

LANGUAGES = list(SYLLABLES) * 30
LABELLED_DOCS = [
    (seed, generate_text(seed, 5 + seed, lang), lang)
    for seed, lang in enumerate(LANGUAGES)
]


def test_kernel_counts_shared_ngrams_of_every_length():
    def extract_ngrams(text):
        padded = f" {text}   "
        return {
            padded[i : i + size] for i in range(len(text) + 1) for size in (1, 2, 3, 4)
        }

    texts = ["banana", "bandana band", "ананас", "a"]
    landmarks = Landmarks(spectra(pa.array(texts[:2])))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(extract_ngrams, texts[:2])]
        for a in map(extract_ngrams, texts)
    ]
    uppercase_spectra = spectra(
        pa.array([text.upper().replace(" ", "7") for text in texts])
    )
    assert landmarks.kernel(uppercase_spectra) == pytest.approx(np.array(expected))


def test_identifies_held_out_texts_and_scores_unknown_language_low(spark):
    model = fit_language_model(
        table(spark, [*LABELLED_DOCS, (900, "123", "digits"), (901, "a", None)])
    )
    held_out = [
        generate_text(1000 + seed, 8 + seed**2, lang)
        for seed, lang in enumerate(LANGUAGES)
    ]
    docs = create_documents_df(
        spark, [*held_out, "ελληνικό κείμενο εδώ", None, "", "12 + 3!"]
    )
    predictions = collect_sorted_by_id(
        identify_languages(docs, model), "lang_pred", "score"
    )
    *known, unknown, null, empty, digits = predictions
    assert model.languages == tuple(SYLLABLES)
    assert [lang for lang, _ in known] == LANGUAGES
    assert unknown[1] < 0.3 < min(score for _, score in known)
    assert null == empty == digits == ("und", 0)


def test_language_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    first, second = (
        fit_language_model(table(spark, rows), max_examples=12, landmarks=6).regression
        for rows in (LABELLED_DOCS, LABELLED_DOCS[::-1] + LABELLED_DOCS[:1] * 5000)
    )
    assert first.coefficients.shape == (6, 3)
    assert first.coefficients == pytest.approx(second.coefficients, abs=1e-5)
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(table(spark, LABELLED_DOCS), landmarks=2)


def test_models_return_default_predictions_without_labels(spark):
    docs = table(spark, [(1, "some words", None), (2, None, None)])
    assert (
        collect_sorted_by_id(
            identify_languages(docs, fit_language_model(docs)), "lang_pred"
        )
        == ["und"] * 2
    )
    labels = literal_frame(
        spark, [(1, None), (2, 1), (3, 1)], "doc_id bigint, quality int"
    )
    assert collect_sorted_by_id(
        score_quality(docs, fit_quality_model(docs, labels)), "score"
    ) == [0.5, 0]


def test_words_in_same_context_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "one stone sinks"]
    vectors = fit_word_vectors(create_documents_df(spark, texts))
    cat, dog, stone = vectors.pool(pa.array(["cat", "dog", "stone"]))[:, :DIMENSIONS]
    assert cat @ dog > cat @ stone + 0.4
    assert (
        vectors.table
        == fit_word_vectors(create_documents_df(spark, texts).coalesce(1)).table
    ).all()


def test_held_out_low_quality_texts_score_low(spark):
    # Generate three kinds of synthetic low-quality text.
    corruptions = [
        lambda text: text.upper().replace(" ", "?! "),
        lambda text: " ".join(text.split()[:3] * 30),
        lambda text: text.replace(" ", " >> "),
    ]
    texts = [generate_text(seed, 40 + seed) for seed in range(400)]
    texts = [
        text if i % 2 else corruptions[i % 3](text) for i, text in enumerate(texts)
    ]
    docs = create_documents_df(spark, texts)
    labels = docs.where("doc_id % 5 > 0").selectExpr("doc_id", "doc_id % 2 as quality")
    scores = collect_sorted_by_id(
        score_quality(docs, fit_quality_model(docs, labels, max_examples=200)), "score"
    )
    assert max(scores[0::10]) < 0.3 and min(scores[5::10]) > 0.7


def test_unmatched_labels_do_not_count_towards_sample_limit(spark):
    texts = [
        generate_text(seed, 40) if seed % 2 else generate_text(seed, 40).upper()
        for seed in range(40)
    ]
    docs, labels = create_documents_df(spark, texts), spark.range(50_000).toDF("doc_id")
    labels = labels.selectExpr("doc_id", "doc_id % 2 as quality")
    expected, actual = (
        collect_sorted_by_id(
            score_quality(docs, fit_quality_model(docs, train_labels, max_examples=40)),
            "score",
        )
        for train_labels in (labels.where("doc_id < 40"), labels)
    )
    assert actual == expected and max(expected[0::2]) < min(expected[1::2])


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs.prod(axis=1) > 0).astype(int)
    predicted = (
        fit_network(inputs[:2000], labels[:2000]).probabilities(inputs[2000:]) > 0.5
    )
    assert (predicted == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
