"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous one. Filter stages preserve all input columns, regardless of their
names. Every stage accepts an empty DataFrame, and no stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import sanitize_text
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.queries import (
    QUALITY_EVALUATION,
    byte_pair_codec,
    quality_model,
    table,
)
from riskloom.llm.shingles import JaccardSimilarity
from riskloom.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels`` in ``sf_dir``. Null and blank texts are dropped.

    The threshold is inclusive. Duplicate rows are kept or dropped together, and long texts are not truncated.
    """
    return docs.filter(
        quality_model(spark, docs, sf_dir).score("text") >= QUALITY_EVALUATION.threshold
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping a single row with the largest id. Null text is treated as empty.

    Long texts are compared in full.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates. Rows with no words or a null id are always kept.

    Texts are linked when the Jaccard similarity of their five-word shingles is at least 80%. Rows that share an id are
    kept or dropped together, and long texts are not truncated.
    """
    return drop_near_duplicates(docs, similarity=JaccardSimilarity(width=5, percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from ``benchmark`` in ``sf_dir``. Null and empty texts are kept.

    The edit distance limit is inclusive. Duplicate rows are kept or dropped together, and long texts are not truncated.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and round-trip check. Null and empty texts yield no tokens.

    Rank ties merge leftmost first. Duplicate rows are preserved, texts are not truncated and other columns are dropped.
    """
    encoded_df = docs.select(
        "doc_id", "text", byte_pair_codec(spark).round_trip("text").alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == sanitize_text("text").cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
