"""Tests for collocations against a brute-force Python phrase count. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import pair_tiles
from riskloom.llm.collocations import (
    Candidates,
    collocations,
    top_collocations_per_language,
)
from riskloom.llm.phrases import frequent_phrases, word_chunks
from riskloom.session import materialize
from tests.helpers import make_df, to_sorted_tuples
from tests.llm.corpus import BLANK_TEXTS, CONFLICTING_COLUMNS

WORDS = [
    "the",
    "The",
    "of",
    "new",
    "york",
    "É",
    "é",
    "a\u00a0b",
    "nul\0a",
    "nul\0b",
    "📈",
    "w" * 100,
]


def make_corpus_df(spark, rows):
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "rank", "words", "chunk"], F.lit("extra")
    )
    return (
        make_df(spark, "lang string, text string", rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def reference_collocations(rows, rules: Candidates) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, (
            text or ""
        ).encode().lower().decode()
        for words in (
            re.findall("[^ \t]+", segment)
            for segment in re.split("[.,;:!?\n-\r]", text)
        ):
            totals[lang] += len(words)
            for size in range(1, rules.max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )

    candidates = {
        key: count
        for key, count in counts.items()
        if " " in key[1] and count >= rules.min_count
    }
    results = []
    for (lang, phrase), count in candidates.items():
        enclosing_counts = (
            n
            for (other_lang, other_phrase), n in candidates.items()
            if other_lang == lang and f" {phrase} " in f" {other_phrase} "
        )
        if sum(100 * n >= rules.nested_percent * count for n in enclosing_counts) == 1:
            split_points = [i for i, char in enumerate(phrase) if char == " "]
            split_counts = [
                (counts[lang, phrase[:i]], counts[lang, phrase[i + 1 :]])
                for i in split_points
            ]
            scores = [
                1000 * count * totals[lang] // (head * tail)
                for head, tail in split_counts
            ]
            results.append(
                (
                    lang,
                    phrase,
                    count,
                    *split_counts[scores.index(min(scores))],
                    totals[lang],
                    min(scores),
                )
            )
    return sorted(results)


@pytest.mark.parametrize(
    "size", [0, 100, 400_000], ids=["none", "sparse", "dense and sparse"]
)
def test_tiled_pair_counts_match_counter(size, monkeypatch):
    count_dense = pair_tiles._count_dense
    dense_inputs = []
    monkeypatch.setattr(
        pair_tiles,
        "_count_dense",
        lambda *args: dense_inputs.extend(args[2]) or count_dense(*args),
    )
    left, right = (
        np.random.default_rng(0)
        .zipf(1.1, (2, size))
        .clip(max=2**32 - 1)
        .astype(np.uint32)
    )
    left[::4] = 300 + left[::4] % 100
    keys, counts = pair_tiles.count_pairs(left, right)
    assert sorted(zip(keys.tolist(), counts.tolist())) == sorted(
        Counter(pair_tiles.pack_pair_keys(left, right).tolist()).items()
    )
    assert (len(set(dense_inputs)) > 1) == (size > 100) and len(
        dense_inputs
    ) <= size * 0.9


@pytest.mark.parametrize(
    "rules, broadcast_ranks",
    [
        (Candidates(min_count=4), 10**6),
        (Candidates(min_count=3, max_words=4, nested_percent=60), 5),
    ],
    ids=["broadcast", "joined"],
)
def test_collocations_match_reference(spark, rules, broadcast_ranks):
    rng = random.Random(2)
    separators = [" "] * 30 + ["\t", "  ", " . ", *",;:!?\n\r\x0b\x0c"]

    def make_text() -> str:
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(WORDS, range(len(WORDS), 0, -1), k=20)
        )

    rows = [
        (rng.choice(["en", "en", "de", "", "a b", "und", None]), make_text())
        for _ in range(150)
    ]
    rows += [("en", "one two three four five six seven")] * 5 + [
        ("xx", "ha " * 400_000),
        ("blank", ". ."),
    ]
    rows += [("cut", "left"), ("cut", "right")] * 9 + [
        (None, blank) for blank in BLANK_TEXTS
    ]
    scored = collocations(
        make_corpus_df(spark, rows), candidates=rules, broadcast_ranks=broadcast_ranks
    )
    expected = reference_collocations(rows, rules)
    assert to_sorted_tuples(scored) == expected and {
        row[1].count(" ") for row in expected
    } == set(range(1, rules.max_words))

    expected_ranking = sorted(
        (row for row in expected if row[0] == "en"),
        key=lambda row: (-row[-1], -row[2], row[1].encode()),
    )
    top_phrases = top_collocations_per_language(scored, 20).filter("lang = 'en'")
    assert to_sorted_tuples(top_phrases, "rank", "phrase") == [
        (rank, row[1]) for rank, row in enumerate(expected_ranking[:20], 1)
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    factor = 10**15 + 37

    def scaled_frequent_phrases(chunks, *limits):
        counts = {
            name: F.transform(name, lambda count: count * factor)
            for name in ("head_counts", "tail_counts")
        }
        return frequent_phrases(chunks, *limits).withColumns(
            counts | {"count": F.col("count") * factor - 1}
        )

    def scaled_word_chunks(texts):
        return materialize(
            word_chunks(texts).withColumn("n_words", F.col("n_words") * factor)
        )

    monkeypatch.setattr(
        "riskloom.llm.collocations.frequent_phrases", scaled_frequent_phrases
    )
    monkeypatch.setattr("riskloom.llm.collocations.word_chunks", scaled_word_chunks)
    scored = collocations(
        make_corpus_df(spark, [("en", "a b." * 50)]),
        candidates=Candidates(min_count=1, max_words=2),
    )
    assert to_sorted_tuples(scored, "count", "score") == [(50 * factor - 1, 1999)]


@pytest.mark.parametrize(
    "rows",
    [[], [("en", "only once")], [("en", "alone. " * 200)]],
    ids=["empty", "rare", "lone"],
)
def test_corpus_without_frequent_phrases_returns_no_rows(spark, rows):
    assert (
        top_collocations_per_language(
            collocations(make_corpus_df(spark, rows)), 5
        ).collect()
        == []
    )
