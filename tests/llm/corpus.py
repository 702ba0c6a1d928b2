"""Synthetic document generators for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c "]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "digest salt key row matches kept count anchor name variant score label draw component_id license".split()


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(rng: random.Random, count: int, vocabulary: int = 5000) -> str:
    return " ".join(words(rng, count, vocabulary))


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with ``num_edits`` random word insertions, deletions or substitutions."""
    edited = list(original)
    for position in sorted(rng.sample(range(len(edited)), num_edits), reverse=True):
        new_word = f"x{rng.randrange(10**9)}"
        edited[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, edited[position]]]
        )
    return edited


def make_templated_texts(
    rng: random.Random, count: int, length: int, num_slots: int, slot_words: int = 1
) -> list[str]:
    """Generate texts from one template with evenly spaced slots, each filled with one of two values."""
    template = words(rng, length, 10**9)
    variant = words(rng, length, 10**9)
    spacing = length // num_slots

    def fill_template() -> str:
        tokens = list(template)
        for start in range(0, num_slots * spacing, spacing):
            tokens[start : start + slot_words] = rng.choice([template, variant])[
                start : start + slot_words
            ]
        return " ".join(tokens)

    return [fill_template() for _ in range(count)]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, plus columns that collide with internal names."""
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )
