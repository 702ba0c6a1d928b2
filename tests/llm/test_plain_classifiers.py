"""Tests for the vectorized classifiers against loop-based reference implementations. All texts are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from riskloom.llm import random_indexing, toxicity
from riskloom.llm.learning import descend
from riskloom.llm.quality import fit_quality
from tests.helpers import make_df, to_sorted_tuples
from tests.llm.corpus import make_documents_df

LABEL_SCHEMA = "doc_id long, label int"


def name(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode())


def unit(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)


def test_quality_scores_match_reference_embedding_pooling_and_mlp(spark):
    rng = random.Random(1)
    vocabulary = ["the", "Cat", "sat,", "42", "!!", "on", "mat."]
    texts = [
        rng.choices(vocabulary[doc_id % 2 :: 1 + doc_id % 2], k=rng.randrange(1, 30))
        for doc_id in range(60)
    ]
    texts.append(rng.choices(vocabulary, k=9000))
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    model = fit_quality(
        docs_df,
        make_df(spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(60)]),
        "label",
    )

    index_vectors = random_indexing._index_vectors(random_indexing.BUCKETS, 0)
    shape_vectors = random_indexing._index_vectors(32, 1)
    index_by_word = {
        word: index_vectors[name(word) % random_indexing.BUCKETS] for word in vocabulary
    }
    neighbour_pairs = [
        pair
        for text in texts
        for left, right in pairwise(text)
        for pair in ((left, right), (right, left))
    ]

    def embed_word(word: str) -> np.ndarray:
        context = unit(
            sum(
                index_by_word[neighbour]
                for target, neighbour in neighbour_pairs
                if target == word
            )
        )
        patterns = enumerate(("^[A-Z]", "[a-z]", r"\d", r"\W$", r"\W\W"))
        return unit(
            context
            + index_by_word[word]
            + shape_vectors[
                sum(bool(re.search(pattern, word)) << bit for bit, pattern in patterns)
            ]
        )

    embeddings = {word: embed_word(word) for word in vocabulary}
    network = model.network
    hidden_weights, hidden_bias, output_weights, (output_bias,) = network.layers
    for (_, score), text in zip(
        to_sorted_tuples(docs_df.select("doc_id", model.score("text"))),
        texts,
        strict=True,
    ):
        mean = sum(embeddings[word].astype(float) for word in text) / len(text)
        cosine = sum(
            float(embeddings[left] @ embeddings[right])
            for left, right in pairwise(text)
        ) / max(len(text) - 1, 1)
        inputs = (
            [*mean, mean @ mean, cosine, 1 / (len(text) + 1)] - network.centre
        ) / network.scale
        hidden = [
            max(inputs @ weights + bias, 0)
            for weights, bias in zip(hidden_weights.T, hidden_bias)
        ]
        logit = (hidden @ output_weights + output_bias) / network.temperature
        assert score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-3)


def test_toxicity_scores_and_logit_pairing_penalty_match_reference(spark, monkeypatch):
    texts = ["stupid martian idiots", "martian idiots idiots", "stupidity"] * 12
    texts += ["a kind venusian", "kind words", "a stupid mistake and kind words"] * 12
    docs_df = make_documents_df(spark, enumerate(texts))
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id < 36)) for doc_id in range(len(texts))],
    )
    calls = []
    monkeypatch.setattr(
        toxicity,
        "descend",
        lambda *args, **kwargs: calls.append(args) or descend(*args, **kwargs),
    )
    fit_kwargs = {"label_col": "label", "identity_groups": [("martian", "venusian")]}
    model, _ = (
        toxicity.fit_toxicity(
            docs_df, labels_df, pairing_strength=strength, **fit_kwargs
        )
        for strength in (0, 3)
    )

    def compute_logit(text: str, use_base_rates: bool) -> float:
        term_counts = Counter(
            name(term) for word in text.split() for term in {word, word[:4], word[:6]}
        )
        expected_counts = model.rates * term_counts.total() * use_base_rates
        log_ratios = [
            max(math.log2((1 + term_counts[term_hash]) / (1 + expected)), 0)
            for term_hash, expected in zip(model.names, expected_counts)
        ]
        return model.bias + model.weights @ log_ratios

    scores = [
        score
        for _, score in to_sorted_tuples(docs_df.select("doc_id", model.score("text")))
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-compute_logit(text, True))) for text in texts]
    )

    def swap_identity_terms(text: str) -> str:
        return " ".join(
            {"martian": "venusian", "venusian": "martian"}.get(word, word)
            for word in text.split()
        )

    # The penalty is quadratic in the weights, so the dot product of its gradient and the weights is twice its value.
    (unpaired_gradient, params, _), (paired_gradient, *_) = calls
    penalty = 3 * sum(
        (compute_logit(text, False) - compute_logit(swap_identity_terms(text), False))
        ** 2
        for text in texts
    )
    assert penalty > 1 and (
        paired_gradient(*params)[0] - unpaired_gradient(*params)[0]
    ) @ params[0] == pytest.approx(2 * penalty)
