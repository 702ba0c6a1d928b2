"""Tests for the size-limited sample used to train the classifiers."""

from pyspark.sql import functions as F

from riskloom.llm.learning import SampleLimits, sample_labelled_docs


def test_sample_skips_oversized_text_and_still_fills_byte_limit(spark):
    labels = spark.range(0, 20, 1, 1).selectExpr("id AS doc_id", "id % 2 AS toxic")
    ids_in_hash_order = [
        row.doc_id for row in labels.orderBy(F.xxhash64("doc_id")).collect()
    ]
    docs = labels.selectExpr(
        "doc_id",
        f"lpad(doc_id, if(doc_id = {ids_in_hash_order[0]}, 1000, 10), '0') AS text",
    )
    sample = sample_labelled_docs(
        docs, labels, "toxic", "doc_id", "text", SampleLimits(text_bytes=55)
    )
    assert {int(row.text) for row in sample.collect()} == set(ids_in_hash_order[1:6])
