"""Column expressions for building and tokenizing article text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum input length of the sentiment models, in code points.
MODEL_TEXT_LENGTH = 500

WORD_PATTERN = "[a-z]+"
SYMBOL_PATTERN = "[a-z0-9]+"


def article_text(title: Column, description: Column) -> Column:
    """Return ``"title. description"``, or just the title if the description is null or empty. Null if the title is."""
    return F.when(
        description != "", F.concat(title, F.lit(". "), description)
    ).otherwise(title)


def model_text(title: Column, description: Column) -> Column:
    """Return the article text truncated to the sentiment models' input length."""
    return F.substring(article_text(title, description), 1, MODEL_TEXT_LENGTH)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` would also map some non-ASCII letters to ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokens(text: Column, pattern: str) -> Column:
    """Extract all maximal matches of ``pattern`` from the ASCII-lowercased text."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(pattern), 0)
