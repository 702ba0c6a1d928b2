"""Tests for substring deduplication against a brute-force scan of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import substring_dedup
from riskloom.llm.recompression import Grammar, estimate_rounds
from riskloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    words,
)


def brute_force_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    windows = [
        [tuple(tokens[pos : pos + window]) for pos in range(len(tokens) - window + 1)]
        for _, tokens in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), passages in zip(tokenized, windows):
        min_doc_ids |= {
            passage: min(doc_id, min_doc_ids.get(passage, doc_id))
            for passage in passages
            if doc_id is not None
        }
    for (doc_id, tokens), passages in zip(tokenized, windows):
        seen, removed = set(), set()
        for pos, passage in enumerate(passages):
            if passage in seen or (
                doc_id is not None and min_doc_ids[passage] < doc_id
            ):
                removed.update(range(pos, pos + window))
            seen.add(passage)
        deduped_text = b" ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        ).decode()
        yield doc_id, len(tokens), len(removed), sorted(removed), deduped_text


@pytest.mark.parametrize("window", [1, 6, 20, 50])
def test_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    source = words(rng, 400)
    long_text = words(rng, 250_000)
    texts = [
        " ".join(long_text),
        " ".join(long_text[-60:]),
        *BLANK_TEXTS,
        "Word",
        "word",
        "a\xa0b\x1cc",
    ]
    for _ in range(150):
        start, length = rng.randrange(300), window + rng.choice([-1, 0, 1, 30])
        texts.append(
            "\n".join(
                [
                    random_text(rng, rng.randrange(4)),
                    *source[start : start + length],
                    random_text(rng, 2),
                ]
            )
        )
    texts += [" ".join(apply_random_edits(rng, source, 8)) for _ in range(10)]
    texts += [random_text(rng, 300, vocabulary=2) for _ in range(20)]
    texts += [
        " ".join(words(rng, rng.randrange(1, 4), 3) * rng.randrange(70))
        for _ in range(40)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[20],
        (rows[21][0], texts[160]),
        (None, texts[160]),
        (None, "echo " * 99),
    ]

    actual = [
        (
            *row[:3],
            [
                pos
                for start, length in row.removed
                for pos in range(start, start + length)
            ],
            row.text,
        )
        for row in remove_repeated_passages(
            make_documents_df(spark, rows), window=window
        ).collect()
    ]
    assert sorted(actual, key=str) == sorted(brute_force_dedup(rows, window), key=str)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_removes_nothing_when_input_has_no_full_window(spark, rows):
    assert [
        row.n_removed
        for row in remove_repeated_passages(make_documents_df(spark, rows)).collect()
    ] == [0] * len(rows)


def test_sharded_comparison_finds_all_repeats(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_LEAST_SHARE_BYTES", 40_000)
    rng = random.Random(3)
    rows = [
        (2**63 - 1, random_text(rng, 200, vocabulary=2)),
        *((doc_id, random_text(rng, 200, vocabulary=2)) for doc_id in range(30)),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS chunk", "2 AS variant", "3 AS removed"
    )
    actual = (
        remove_repeated_passages(docs_df, window=12)
        .select("doc_id", "n_removed", "text")
        .collect()
    )
    assert sorted(actual) == sorted(
        (doc_id, n_removed, text)
        for doc_id, _, n_removed, _, text in brute_force_dedup(rows, 12)
    )


def reference_recompression(text, window, drop_unique):
    """Recompress with an in-memory symbol table, returning the grammar after each round and each symbol's expansion."""
    grammar = Grammar(window, np.arange(len(text) - window + 1), text[None])
    grammars = [grammar]
    expansions = {word: (word,) for word in text.tolist()}
    symbol_ids = {}
    for _ in range(estimate_rounds(window)):
        blocks = decode_sequences(grammar.new_blocks())
        for block in blocks:
            expansions[symbol_ids.setdefault(block, 10**6 + len(symbol_ids))] = sum(
                map(expansions.get, block), ()
            )
        counts = Counter(blocks)
        keep_mask = np.array(
            [counts[block] > 1 or not drop_unique for block in blocks], bool
        )
        grammars.append(
            grammar := grammar.with_blocks(
                np.array([*map(symbol_ids.get, blocks)], np.uint64), keep_mask
            )
        )
    return grammars, expansions


def decode_sequences(sequences):
    return [
        tuple(np.frombuffer(key, "<u4").tolist())
        for key in sequences.as_keys(4)[0].to_pylist()
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 2, 3, 8, 1000]),
    st.sampled_from([1, 3, 12, 20, 50]),
    st.booleans(),
)
def test_window_encoding_is_context_independent_and_retains_all_repeats(
    seed, vocab_size, window, drop_unique
):
    rng = np.random.default_rng(seed)

    def sample_tokens(count):
        return rng.integers(0, vocab_size, count, dtype=np.uint64)

    passage = sample_tokens(window)
    text = np.concatenate(
        [
            part
            for length in rng.integers(0, 60, 6)
            for part in (sample_tokens(length), passage)
        ]
    )
    grammars, expansions = reference_recompression(text, window, drop_unique)
    windows = [tuple(text[pos : pos + window].tolist()) for pos in grammars[0].places]
    encoding_by_window, counts = {}, Counter(windows)
    for pos, encoding in zip(
        grammars[-1].places, decode_sequences(grammars[-1].spellings()), strict=True
    ):
        assert sum(map(expansions.get, encoding), ()) == windows[pos]
        assert encoding_by_window.setdefault(windows[pos], encoding) == encoding
    assert {pos for pos, tokens in enumerate(windows) if counts[tokens] > 1} <= set(
        grammars[-1].places.tolist()
    )


def test_rounds_reduce_window_count_and_encoding_length():
    text = np.random.default_rng(0).integers(0, 60, 20_000, dtype=np.uint64)
    grammars, _ = reference_recompression(
        np.append(text, text[:300]), 20, drop_unique=True
    )
    window_counts = [len(grammar.places) for grammar in grammars]
    assert (
        all(after < before for before, after in zip(window_counts, window_counts[1:]))
        and 2 * 281 <= window_counts[-1] < window_counts[0] / 10
    )
    assert grammars[-1].spellings().lengths.sum(axis=1).mean() < 13
