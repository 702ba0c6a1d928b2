"""Tests for the toxicity and quality classifiers. The labelled texts, including the insults, are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.learning import SampleLimits, sample_labelled_docs, sigmoid
from riskloom.llm.quality import Network, fit_quality
from riskloom.llm.random_indexing import BUCKETS, build_word_vectors
from riskloom.llm.toxicity import fit_toxicity
from riskloom.llm.words import split_words
from tests.helpers import make_df, to_sorted_tuples
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, random_text

LABEL_SCHEMA = "doc_id long, label int"


def make_training_inputs(spark, examples):
    texts, labels = zip(*examples)
    return (
        make_documents_df(spark, enumerate(texts)),
        make_df(spark, LABEL_SCHEMA, enumerate(labels)),
        "label",
    )


def scores(spark, model, texts):
    return [
        score
        for _, score in to_sorted_tuples(
            make_documents_df(spark, enumerate(texts)).select(
                "doc_id", model.score("text")
            )
        )
    ]


def test_pairing_prevents_identity_terms_from_scoring_as_toxic(spark):
    rng = random.Random(11)
    examples = [
        (
            f"{random_text(rng, 9, 200)}. They are {rng.choice(['tall', 'christian'])}.",
            0,
        )
        for _ in range(600)
    ]
    examples += [
        (f"{random_text(rng, 9, 200)}. They are a blockhead!", 1) for _ in range(60)
    ]
    examples += [
        (f"{random_text(rng, 9, 200)}. They are muslim slur{i}.", 1) for i in range(60)
    ]
    test_texts = [
        "They are Muslim.",
        "They are Christian.",
        "A Muslim blockhead",
        random_text(rng, 300_000, 200) + " BLOCKHEAD",
    ]

    baseline, paired = (
        scores(
            spark,
            fit_toxicity(
                *make_training_inputs(spark, examples), pairing_strength=strength
            ),
            [*test_texts, *BLANK_TEXTS],
        )
        for strength in (0.0, 1.0)
    )
    assert baseline[0] > 0.9 > 0.1 > baseline[1]
    assert paired[0] < 0.2 and abs(paired[0] - paired[1]) < 0.06
    assert min(paired[2:4]) > 0.9 and paired[4:] == [min(paired)] * 3


def test_ambiguous_word_is_scored_by_excess_frequency_over_clean_text(spark):
    rng = random.Random(16)

    def make_text(length, occurrences):
        return random_text(rng, length, 200) + " rat" * occurrences

    examples = [(make_text(100, int(i % 20 == 0)), 0) for i in range(600)]
    examples += [(make_text(100, rng.randrange(4, 8)), 1) for _ in range(80)]
    test_texts = [
        make_text(100, 1),
        make_text(100, 5),
        make_text(100_000, 50),
        make_text(100_000, 500),
    ]
    short_rare, short_frequent, long_rare, long_frequent = scores(
        spark, fit_toxicity(*make_training_inputs(spark, examples)), test_texts
    )
    assert max(short_rare, long_rare) < 0.3 and min(short_frequent, long_frequent) > 0.9


def test_quality_classifier_separates_prose_from_junk(spark):
    rng = random.Random(12)

    def make_example(length=None):
        text = random_text(rng, length or rng.randrange(30, 120), 400)
        junk = [text.replace(" ", "### "), text.upper(), f"{text.split()[0]} " * 50]
        return (text, 1) if length or rng.random() < 0.7 else (rng.choice(junk), 0)

    model = fit_quality(
        *make_training_inputs(
            spark, [make_example() for _ in range(500)] + [(None, 0), ("", 1)]
        )
    )
    texts, labels = zip(*(make_example() for _ in range(200)), make_example(300_000))
    actual = scores(spark, model, [*texts, texts[0], *BLANK_TEXTS])
    assert [score >= 0.5 for score in actual[:-4]] == list(labels)
    assert actual[-4:] == [pytest.approx(actual[0]), 0, 0, 0]


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, fit):
    empty_model = fit(
        make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, []), "label"
    )
    assert (
        scores(spark, empty_model, ["any text"]) == [0.5]
        and scores(spark, empty_model, []) == []
    )
    single_class_model = fit(
        *make_training_inputs(spark, [("a b", 1), ("a c", 1), ("a d", 1)])
    )
    assert scores(spark, single_class_model, ["any text"]) == [
        pytest.approx(3.5 / 4, abs=0.01)
    ]


def test_sample_deduplicates_ids_and_respects_limits_without_truncating_texts(spark):
    docs = make_documents_df(
        spark,
        [(doc_id, "ten bytes!") for doc_id in range(50)]
        + [(0, "a rival"), (None, "no id")],
    )
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, 0) for doc_id in range(40)]
        + [(0, 1), (40, None), (41, 7), (None, 1), (99, 1)],
    )

    def sample(**limits):
        return to_sorted_tuples(
            sample_labelled_docs(
                docs, labels, "label", "doc_id", "text", SampleLimits(**limits)
            ),
            "text",
            "label",
        )

    assert sample() == [("ten bytes!", 0)] * 39 + [("ten bytes!", 1)]
    assert (
        len(sample(rows=8)) in (7, 8)
        and len(sample(text_bytes=59)) == 5
        and sample(text_bytes=5) == []
    )


def test_words_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark,
        enumerate(["the cat purrs", "the kitten purrs", "a bond matures", None] * 5),
    )
    vectors = build_word_vectors(docs)
    cat, kitten, bond = vectors[
        split_words(pa.array(["cat kitten bond"])).names() % BUCKETS
    ]
    assert cat @ kitten > cat @ bond + 0.4
    assert np.array_equal(vectors, build_word_vectors(docs.repartition(7)))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(13)
    logits = rng.normal(0, 2, (20_000, 1))
    labels = (rng.random(len(logits)) < sigmoid(logits[:, 0])).astype(int)
    layers = [np.array([[1.0, -1.0]]), np.zeros(2), np.array([3.0, -3.0]), np.zeros(1)]
    overconfident_model = Network(np.zeros(1), np.ones(1), layers)
    assert overconfident_model.calibrated(logits, labels).temperature == pytest.approx(
        3, rel=0.1
    )
