"""Queries that run the operators on a data directory's ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.

Large outputs such as texts and token ids are reduced to digests, so that two runs can be compared cheaply.
"""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_bpe import BytePairCodec, read_ranks
from riskloom.llm.collocations import collocations, top_collocations_per_language
from riskloom.llm.decontamination import find_benchmark_items
from riskloom.llm.exact_dedup import find_exact_duplicates, sha256
from riskloom.llm.infilling import fill_in_middle, restore_original_text
from riskloom.llm.license_catalog import built_in_catalog
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.near_dedup import find_near_duplicates
from riskloom.llm.quality import QualityModel, fit_quality
from riskloom.llm.shingles import JaccardSimilarity
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.token_counts import read_word_pieces, token_counts
from riskloom.llm.toxicity import fit_toxicity
from riskloom.llm.url_filter import ALLOW, BLOCK, classify_urls, build_url_list
from riskloom.llm.url_rules import mine_rules, extract_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_PIECE_FILE = "piece_bpe_32k.model"

# Allowlist and blocklist entries for hosts and paths. These override the rules mined from labels.
URL_LIST = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


class EvaluationConfig(NamedTuple):
    """Splits ids into ``folds`` folds and excludes fold ``held_out`` from training. Scores >= ``threshold`` predict 1."""

    folds: int
    held_out: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether a row is in the held-out fold. Rows with a null id belong to no fold."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the labels outside the held-out fold."""
        return table(spark, data_dir, "labels").filter(~self.is_held_out())

    def report(self, docs: DataFrame, score: Column) -> DataFrame:
        """Return each document's held-out flag, score and predicted label."""
        scored = docs.select(
            "doc_id", self.is_held_out().alias("held_out"), score.alias("score")
        )
        return scored.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )


TOXICITY_EVALUATION = EvaluationConfig(folds=3, held_out=1, threshold=0.7)
QUALITY_EVALUATION = EvaluationConfig(folds=5, held_out=0, threshold=0.3)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on ``docs``, excluding the held-out labels."""
    return fit_quality(docs, QUALITY_EVALUATION.training_labels(spark, data_dir))


def byte_pair_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the multilingual byte-level BPE tokenizer."""
    return BytePairCodec(
        spark, read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigrams have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"),
        similarity=JaccardSimilarity(width=2, percent=80),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    return find_exact_duplicates(table(spark, data_dir, "documents")).withColumnRenamed(
        "digest", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = table(spark, data_dir, "documents")
    return TOXICITY_EVALUATION.report(
        docs,
        fit_toxicity(docs, TOXICITY_EVALUATION.training_labels(spark, data_dir)).score(
            "text"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being of good quality."""
    docs = table(spark, data_dir, "documents")
    return QUALITY_EVALUATION.report(
        docs, quality_model(spark, docs, data_dir).score("text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return scan_licenses(table(spark, data_dir, "documents"), built_in_catalog(spark))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    round_trip = byte_pair_codec(spark, tokenizer_dir).round_trip("text")
    return (
        table(spark, data_dir, "documents")
        .select("doc_id", round_trip.alias("coded"))
        .select(
            "doc_id",
            F.size("coded.ids").cast("long").alias("n_tokens"),
            sha256(F.array_join(F.col("coded.ids").cast("array<string>"), ",")).alias(
                "ids_sha256"
            ),
            sha256(F.col("coded.decoded")).alias("decoded_sha256"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, returning word counts and a digest of each document's remaining text."""
    deduplicated = remove_repeated_passages(
        table(spark, data_dir, "documents"), window=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain benchmark items and list the matching items."""
    return find_benchmark_items(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    counts = token_counts(
        spark,
        "text",
        read_word_pieces(resolve_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir)),
    )
    return (
        table(spark, data_dir, "documents")
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
    )


def top_collocations(
    spark: SparkSession, data_dir: str, *, per_language: int = 2000
) -> DataFrame:
    """Return the top collocations per language, with counts of the phrase (a), its parts (l, r) and all words (n)."""
    ranked = top_collocations_per_language(
        collocations(table(spark, data_dir, "documents")), per_language
    )
    return ranked.withColumnsRenamed(
        {"count": "a", "head_count": "l", "tail_count": "r", "n_words": "n"}
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the training and restored texts."""
    return fill_in_middle(table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            F.col("n_units").alias("n"),
            "form",
            "prefix_chars",
            "middle_chars",
        ),
        sha256(F.col("text")).alias("output_sha256"),
        sha256(restore_original_text(F.col("text"), F.col("form"))).alias(
            "restored_sha256"
        ),
    )


def labelled_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page URLs of labelled documents, marked ``blocked`` if the document is toxic or of poor quality.

    The join key is the document id at the end of the URL path. Pages without one are dropped.
    """
    doc_id = (
        F.regexp_extract(extract_path(F.col("url")), r"/([0-9]+)(?:/|\.html)?$", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    pages = table(spark, data_dir, "pages").select("url", doc_id).distinct()
    labelled = pages.join(table(spark, data_dir, "labels"), "doc_id")
    return labelled.selectExpr("url", "toxic = 1 OR quality = 0 AS blocked")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its ``URL_LIST`` entry (``rule``), falling back to mined rules."""
    rules = mine_rules(labelled_urls(spark, data_dir))
    verdicts = classify_urls(
        table(spark, data_dir, "pages"), build_url_list(spark, URL_LIST), rules
    )
    return verdicts.withColumnRenamed("entry", "rule")
