"""Tests for exact deduplication against a dictionary-based reference."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.helpers import configured, to_sorted_tuples
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: F.lit("collision")], ids=["sha256", "colliding"]
)
def test_groups_duplicates_by_content_with_skewed_data(spark, digest):
    rng, long_text = random.Random(1), "z" * 2_000_000
    texts = ["hot"] * 300 + [f"text {rng.randrange(300)}" for _ in range(600)]
    texts += [
        None,
        "",
        " ",
        "Hot",
        "hot ",
        "é",
        "é",
        long_text,
        long_text,
        long_text + "!",
    ]
    rows = list(zip(rng.sample(range(-50_000, 50_000), len(texts)), texts))
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    expected = sorted(
        (doc_id, max(group), len(group), doc_id == max(group))
        for group in groups.values()
        for doc_id in group
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        result = find_exact_duplicates(
            make_documents_df(spark, rows), salts=5, digest=digest
        )
        assert (
            to_sorted_tuples(result, "doc_id", "keep_id", "group_size", "kept")
            == expected
        )


def test_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (2, "b"),
            (None, "a"),
            (None, "c"),
            (None, "c"),
            (3, None),
        ],
    )
    result = find_exact_duplicates(docs)
    assert Counter(
        to_sorted_tuples(result, "doc_id", "keep_id", "group_size", "kept")
    ) == {
        (1, 1, 3, True): 2,
        (None, 1, 3, False): 1,
        (1, 2, 2, False): 1,
        (2, 2, 2, True): 1,
        (None, None, 2, True): 2,
        (3, 3, 1, True): 1,
    }
    assert result.filter("doc_id = 3").first().digest == hashlib.sha256(b"").hexdigest()
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        (2, "b"),
        (3, None),
    ]


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
