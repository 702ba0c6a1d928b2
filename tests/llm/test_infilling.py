"""Tests for fill-in-the-middle against a string-based reference implementation. All texts are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.byte_marks import (
    RankSelectIndex,
    to_uint64_words,
    character_ends,
    line_ends,
)
from riskloom.llm.infilling import (
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    restore_original_text,
)
from tests.helpers import assert_tables_equal, make_df
from tests.llm.corpus import BLANK_TEXTS, make_documents_df

RESULT_SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, text string, restored string"
UNIT_PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}
# Includes bytes that differ from a line feed by one bit, as well as partial sentinels.
TEXT_FRAGMENTS = [
    "\n",
    "\n",
    "\r\n",
    "\x0b",
    "\x00",
    "Ċ",
    "\x8a",
    "é",
    "日本",
    "📈",
    "word ",
    "<",
    "P>",
    "<S",
    "<M",
]


def reference_infill(
    doc_id: int | None, text: str | None, rules: InfillingConfig
) -> tuple:
    text, sentinels = text or "", rules.sentinels
    units = re.findall(UNIT_PATTERNS[rules.unit], text)
    digest = hashlib.sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or sample_hash % 100 >= rules.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    parts = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    form, parts = (
        ("spm", parts[::-1])
        if order_hash % 100 < rules.suffix_first_percent
        else ("psm", parts)
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(parts) + sentinels.middle + middle,
        text,
    )


@given(
    st.text(st.characters(codec="utf-8") | st.sampled_from("\n\x0b\x8a"), max_size=60)
)
def test_rank_and_select_are_correct_at_every_offset(text):
    data = text.encode()
    line_feeds = [offset for offset, byte in enumerate(data) if byte == ord("\n")]
    last_bytes = [len(text[:end].encode()) - 1 for end in range(1, len(text) + 1)]
    for mask_fn, expected in ((line_ends, line_feeds), (character_ends, last_bytes)):
        index, offsets = RankSelectIndex(
            mask_fn(to_uint64_words(np.frombuffer(data, np.uint8)))
        ), np.arange(len(data) + 1)
        assert index.rank(offsets).tolist() == [
            sum(boundary < offset for boundary in expected) for offset in offsets
        ]
        assert index.select(np.arange(len(expected)) + 1).tolist() == expected


@pytest.mark.parametrize(
    "rules",
    [
        InfillingConfig(),
        InfillingConfig(
            "character", 70, 20, 1, Sentinels("<|pre|>", "<|suf|>", "«mid»")
        ),
    ],
    ids=["lines", "characters"],
)
def test_infilling_matches_reference_and_round_trips(spark, rules):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(600)
    ]
    texts += [
        *BLANK_TEXTS,
        "\n" * 17,
        "a<P>b",
        "<|suf|>",
        "a long line é\n" * 150_000,
        "x" * 1_200_000,
    ]
    rows = [
        *enumerate(texts, -5),
        (None, "no\nid"),
        (2**63 - 1, "a\nb\n"),
        (9, "twice\n\n"),
        (9, "twice\n\n"),
    ]
    result = fill_in_middle(
        make_documents_df(spark, rows).withColumn("form", F.lit(0)), rules=rules
    )
    result = result.withColumn(
        "restored", restore_original_text(F.col("text"), F.col("form"), rules.sentinels)
    )
    expected = [reference_infill(*row, rules) for row in rows]
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    assert_tables_equal(result, make_df(spark, RESULT_SCHEMA, expected))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no bytes"]
)
def test_tables_without_text(spark, rows):
    expected = make_df(
        spark,
        RESULT_SCHEMA,
        [reference_infill(*row, InfillingConfig()) for row in rows],
    ).drop("restored")
    assert_tables_equal(fill_in_middle(make_documents_df(spark, rows)), expected)


def test_plan_has_one_python_udf_and_no_shuffle(spark, capsys):
    fill_in_middle(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == plan.count("measure(") == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "sentinels", [("p", "p", "m"), ("p", "s", ""), ("##", "s", "m"), ("ab", "bc", "m")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=Sentinels(*sentinels))
