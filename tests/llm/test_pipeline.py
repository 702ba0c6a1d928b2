"""Tests for the corpus pipeline, using synthetic documents that specific stages must filter out."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.session import materialize
from tests.helpers import make_arrow_table, to_sorted_tuples
from tests.llm.corpus import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    make_documents_df,
    random_text,
)

INPUT_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def write(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows), f"{data_dir}/{name}.parquet"
        )


def test_each_stage_removes_only_its_target_rows(spark, data_dir):
    rng = random.Random(14)
    clean_rows = [(doc_id, random_text(rng, 120, 400)) for doc_id in range(200)]
    low_quality_rows = [
        (doc_id, random_text(rng, 80, 400).replace(" ", "%%% "))
        for doc_id in range(200, 260)
    ]
    low_quality_rows += enumerate(BLANK_TEXTS, 260)
    benchmark_text = random_text(rng, 30, 400)
    duplicate = (-1, clean_rows[0][1])
    near_duplicate = (301, clean_rows[1][1] + " w1")
    contaminated = (302, f"{random_text(rng, 90, 400)} {benchmark_text}")
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(260)] + [(0, None)]
    write(data_dir, labels=labels, benchmark=[(1, benchmark_text), (2, None)])

    rows = [
        *clean_rows,
        (None, random_text(rng, 120, 400)),
        (300, random_text(rng, 200_000, 400)),
    ]
    rows += [*low_quality_rows, duplicate, clean_rows[2], near_duplicate, contaminated]
    docs_df = source_df = make_documents_df(spark, rows)
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, run_stage), removed_rows in zip(
        filter_stages,
        [
            low_quality_rows,
            [duplicate, clean_rows[2]],
            [near_duplicate],
            [contaminated],
        ],
        strict=True,
    ):
        docs_df = materialize(run_stage(spark, docs_df, data_dir))
        for row in removed_rows:
            rows.remove(row)
        assert docs_df.dtypes == source_df.dtypes and sorted(
            to_sorted_tuples(docs_df, "doc_id", "text"), key=str
        ) == sorted(rows, key=str)
    assert encode(spark, docs_df, data_dir).filter(
        "round_trip AND n_tokens = size(token_ids)"
    ).count() == len(rows)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("exact_dedup", [None, 1, 2, 3, 4, 5]),
        ("near_dedup", [None, 0, 1, 2, 3, 3, 5]),
        ("decontamination", [None, 0, 1, 2, 3, 3, 5]),
        ("byte_bpe", [None, 0, 1, 2, 3, 3, 4, 4, 5]),
    ],
)
def test_downstream_stage_alone_handles_null_blank_duplicate_tied_and_long_rows(
    spark, data_dir, name, kept
):
    # The longer text shares exactly 80% of its shingles with the shorter one and is one edit from the benchmark item.
    shorter = "a b c d e f g h"
    longer = "a b c d e f g h i"
    write(data_dir, benchmark=[(1, f"{longer} j")])
    rows = [*enumerate(BLANK_TEXTS), *[(3, shorter), (4, longer)] * 2, (None, "x")]
    rows += [(5, random_text(random.Random(1), 200_000))]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(spark, rows), data_dir
    )
    assert to_sorted_tuples(result_df, "doc_id") == [(doc_id,) for doc_id in kept]


def test_empty_inputs_produce_empty_output(spark, data_dir):
    write(data_dir, documents=[], labels=[], benchmark=[])
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
