"""Tests for benchmark decontamination against a reference edit distance. Items and edited copies are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.decontamination import drop_contaminated, find_benchmark_items
from riskloom.llm.edit_search import (
    MatchTolerance,
    Witnesses,
    build_index,
    closest_match,
)
from riskloom.llm.shuffles import step
from riskloom.llm.words import split_normalized_words
from tests.helpers import make_df, to_sorted_tuples
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    words,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "Which river runs through Zürich, and into which larger river does it flow?"


def reference_match(item, text):
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        previous, column = column, [0]
        for row, item_word in enumerate(item):
            column.append(
                min(
                    previous[row] + (item_word != word),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_parallel_distance_matches_dynamic_programming(item, text):
    assert closest_match(item, text) == reference_match(item, text)


def test_edited_copies_meet_target_recall_without_false_positives(spark):
    rng = random.Random(6)
    items = [words(rng, rng.randrange(10, 70), 300) for _ in range(60)]
    texts, expected = [], set()
    for doc_id in range(1500):
        item = items[doc_id % len(items)]
        num_edits = (0, len(item) // 10, len(item) // 10, len(item) // 10 + 2)[
            doc_id // len(items) % 4
        ]
        texts.append(
            words(rng, rng.randrange(20), 300)
            + apply_random_edits(rng, item, num_edits)
            + words(rng, rng.randrange(20))
        )
        distance, end = reference_match(item, texts[-1])
        if distance <= len(item) // 10:
            expected.add((doc_id, doc_id % len(items), distance, end))
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    result = find_benchmark_items(
        docs,
        make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
        block_bytes=5000,
    )
    actual = {(row.doc_id, *match) for row in result.collect() for match in row.matches}
    assert actual <= expected and all(
        distance > 0 for _, _, distance, _ in expected - actual
    )
    assert len(expected - actual) < 0.02 * sum(
        distance > 0 for _, _, distance, _ in expected
    )


def test_prefilter_drops_shared_template_hits_in_bounded_batches_and_keeps_true_matches():
    rng = random.Random(15)
    template = words(rng, 30)
    items = [template + words(rng, 20) for _ in range(1500)]
    copies = [apply_random_edits(rng, items[i], 5) for i in range(100)]
    texts = copies + [words(rng, 40) + template + words(rng, 40) for _ in range(100)]
    item_words, text_words = (
        split_normalized_words(pa.array(map(" ".join, word_lists)))
        for word_lists in (items, texts)
    )

    hits = list(
        build_index(item_words.names(), item_words.counts, MatchTolerance()).hits(
            text_words.names()
        )
    )
    batch_sizes = [len(positions) for _, positions, _ in hits]
    assert sum(batch_sizes) > len(items) * len(texts) > 4 * max(batch_sizes)
    hit_pairs = {
        pair
        for item_indices, positions, _ in hits
        for pair in zip(text_words.owners()[positions].tolist(), item_indices.tolist())
    }
    filtered_hits = Witnesses.of(
        item_words.names(), item_words.counts, MatchTolerance()
    ).screen(text_words.names(), text_words.owners(), hits)
    filtered_pairs = {
        (text, item) for text, item, _ in np.concatenate(list(filtered_hits)).tolist()
    }
    assert hit_pairs & {(i, i) for i in range(len(copies))} <= filtered_pairs
    assert 0.95 * len(copies) < len(filtered_pairs) < 1.2 * len(copies)


def test_reports_first_closest_match_when_item_repeats(spark):
    text = " ".join([QUESTION.replace("larger", "wider"), *[QUESTION] * 5000])
    result = find_benchmark_items(
        make_documents_df(spark, [(1, text)]),
        make_df(spark, BENCHMARK_SCHEMA, [(9, QUESTION)]),
    )
    assert to_sorted_tuples(result) == [(1, True, [(9, 0, 2 * len(QUESTION.split()))])]


def test_edge_case_documents_and_items(spark):
    first_half, second_half = QUESTION.split(",")
    clean = [
        *enumerate(BLANK_TEXTS),
        (3, "yes it was"),
        (4, first_half),
        (5, second_half),
        (None, "harmless"),
    ]
    reformatted = (
        "“WHICH river\nruns through ZÜRICH - and into which larger river does it flow”"
    )
    contaminated = [
        (7, reformatted),
        (7, reformatted),
        (None, QUESTION),
        (8, f"{random_text(random.Random(7), 300_000)} {QUESTION}"),
    ]
    contaminated += [(9, "Oh yes, it is!")]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (None, QUESTION),
        (3, None),
        (4, ""),
        (5, "yes it is"),
    ]
    docs = make_documents_df(spark, clean + contaminated)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)

    result = find_benchmark_items(docs, benchmark).filter("contaminated")
    assert to_sorted_tuples(result, "doc_id", "matches.item_id") == [
        *((doc_id, [None, 1, 2]) for doc_id in (None, 7, 7, 8)),
        (9, [5]),
    ]
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns and set(
        to_sorted_tuples(decontaminated, "doc_id", "text")
    ) == set(clean)


@pytest.mark.parametrize("edit_percent", [10, 40])
def test_short_item_search_matches_brute_force(spark, edit_percent):
    rng = random.Random(edit_percent)
    tolerance = MatchTolerance(edit_percent)
    items = [words(rng, size, 3) for size in range(1, 8) for _ in range(4)]
    texts = [words(rng, rng.randrange(40), 4) for _ in range(150)] + items
    closest = {
        (doc_id, item_id): reference_match(item, text)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    max_edits = [tolerance.edits(len(item)) for item in items]
    expected = {
        (doc_id, item_id, *match)
        for (doc_id, item_id), match in closest.items()
        if match[0] <= max_edits[item_id]
    }
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    result = find_benchmark_items(
        docs,
        make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
        tolerance=tolerance,
    )
    assert {
        (row.doc_id, *match) for row in result.collect() for match in row.matches
    } == expected


def test_scripts_without_spaces_are_compared_by_character(spark):
    question = "下列哪一条河流流经苏黎世？"
    texts = [
        f"第三题：{question}请选择答案。",
        question.replace("河流", "河"),
        "苏黎世有一条河流。",
    ]
    result = find_benchmark_items(
        make_documents_df(spark, enumerate(texts)),
        make_df(spark, BENCHMARK_SCHEMA, [(1, question)]),
    )
    assert to_sorted_tuples(result, "doc_id", "matches") == [
        (0, [(1, 0, 15)]),
        (1, [(1, 1, 11)]),
        (2, []),
    ]


def test_finds_ten_megabyte_item_and_other_blocks_materialize_only_matches(
    spark, monkeypatch
):
    rng, materialized = random.Random(3), []
    huge_item = random_text(rng, 1_750_000)
    long_item = words(rng, 3000)
    texts = [
        f"before {huge_item} after",
        huge_item[: len(huge_item) // 2],
        " ".join(apply_random_edits(rng, long_item, 200)),
        QUESTION,
    ]
    monkeypatch.setattr(
        "riskloom.llm.decontamination.step",
        lambda df: materialized.append(step(df)) or materialized[-1],
    )
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, enumerate([huge_item, " ".join(long_item), QUESTION])
    )
    result = find_benchmark_items(
        make_documents_df(spark, [*enumerate(texts), (3, QUESTION)]), benchmark
    )
    assert len(huge_item) > 10**7
    assert to_sorted_tuples(result, "doc_id", "matches.item_id") == [
        (0, [0]),
        (1, []),
        (2, [1]),
        (3, [2]),
        (3, [2]),
    ]
    assert materialized and all(len(str(df.collect())) < 1000 for df in materialized)


def test_empty_tables(spark):
    assert find_benchmark_items(
        make_documents_df(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    ).isEmpty()
    assert to_sorted_tuples(
        find_benchmark_items(
            make_documents_df(spark, [(1, QUESTION)]),
            make_df(spark, BENCHMARK_SCHEMA, []),
        )
    ) == [(1, False, [])]
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, None)]),
            make_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]),
        ).count()
        == 1
    )
