"""Licence detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: it ignores case, punctuation, whitespace, list numbers, copyright
statements and equivalent spellings. Any other difference counts as a different licence.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import select_id_and_text
from riskloom.session import materialize

# Broadcast catalogs of up to this many digests (tens of megabytes). Larger catalogs use a shuffle join.
MAX_BROADCAST_DIGESTS = 250_000

# Maps variant spellings, or their stems, to the canonical spelling.
EQUIVALENT_SPELLINGS = {
    " & ": " and ",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
# Require a symbol, year or placeholder after "copyright", since a wrapped line of licence text can also start with it.
_COPYRIGHT_MARKER = r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*+\d{4})"
# Opening phrases of licences and licence notices.
_LICENSE_TERMS_START = (
    r"\b(?:permission (?:is|to)|redistribution and|spdx-|(?:this \w+ is |content is |text is )?"
    r"(?:licen[cs]ed|released|distributed|published|available) under)"
)
_RIGHTS_RESERVED = "all rights reserved"
# A full stop after an initial or an abbreviation in a name does not end the sentence.
_SENTENCE_END = r"(?<!\b(?:\p{L}|al|co|dr|jr|sr|st|inc|llc|ltd|pty|corp|univ))\.(?=[ \t]++\p{L}++[ ,])"
# A copyright statement runs to the end of the line or sentence, or to the start of the licence terms. It includes
# "all rights reserved" if that phrase is alone on the next line or directly precedes the terms.
_COPYRIGHT_STATEMENT = (
    rf"{_COPYRIGHT_MARKER}.*?(?:$|{_SENTENCE_END}|(?={_LICENSE_TERMS_START}|{_RIGHTS_RESERVED}))"
    rf"(?:\n[^\p{{L}}\p{{N}}\n]*+{_RIGHTS_RESERVED}[^\p{{L}}\p{{N}}\n]*+$|\W*+{_RIGHTS_RESERVED}(?=\W*+{_LICENSE_TERMS_START}))?"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z])[.)](?=[ \t]+\p{L})"


def scan_licenses(
    docs: DataFrame, catalog: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Match each full text, and each of its paragraphs and lines, against a catalog of ``license`` and ``text``.

    Returns ``doc_id``, the ``canonical_sha256`` of the full text, ``text_license`` if the full text matches, the sorted
    ``licenses`` matched anywhere, and ``has_license``. A licence that is only mentioned in a sentence is not detected.
    A catalog row may provide ``canonical_sha256`` instead of a text.

    Null or empty texts match nothing, and long texts are scanned in full. If several licences have the same canonical
    text, all are listed and ``text_license`` is the first by name. Rows are deduplicated by id (including null) and
    canonical text. Catalog rows with a null licence, or with neither a digest nor alphanumeric text, are ignored, as
    are other columns. Empty input returns no rows, and an empty catalog yields no matches.
    """
    canonical_df = _canonicalize_lines(select_id_and_text(docs, id_col, text_col))
    canonical_df = canonical_df.withColumn("canonical_sha256", _digest(F.col("text")))
    # A null segment represents the full text, whose digest is already computed.
    paragraphs = F.when(
        F.col("text").contains("\n\n"), F.split("text", r"\n\n+")
    ).otherwise(F.array())
    segments = F.concat(
        F.array(F.lit(None).cast("string")), paragraphs, F.split("text", r"\n")
    )
    segments = canonical_df.select(
        "doc_id", "canonical_sha256", F.explode(segments).alias("unit")
    )
    segments = segments.select(
        "doc_id",
        "canonical_sha256",
        F.col("unit").isNull().alias("entire"),
        F.coalesce(_digest(F.col("unit")), "canonical_sha256").alias("digest"),
    )
    matches = segments.join(_catalog_digests(catalog), "digest", "left").filter(
        F.col("entire") | F.col("license").isNotNull()
    )
    return matches.groupBy("doc_id", "canonical_sha256").agg(
        F.min(F.when(F.col("entire"), F.col("license"))).alias("text_license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
        (F.count("license") > 0).alias("has_license"),
    )


def _catalog_digests(catalog: DataFrame) -> DataFrame:
    provided_digest = (
        F.col("canonical_sha256")
        if "canonical_sha256" in catalog.columns
        else F.lit(None).cast("string")
    )
    canonical_df = _canonicalize_lines(
        catalog.select("license", "text", provided_digest.alias("stated"))
    )
    digests = canonical_df.select(
        "license", F.coalesce(_digest(F.col("text")), "stated").alias("digest")
    )
    digests = materialize(digests.dropna().distinct())
    digests = digests.filter(F.col("digest") != _digest(F.lit("")))
    return F.broadcast(digests) if digests.count() <= MAX_BROADCAST_DIGESTS else digests


def _canonicalize_lines(df: DataFrame) -> DataFrame:
    """Canonicalize ``text``, keeping only line breaks and the letters and digits used for matching."""
    ignore_pattern = f"{_LINE_START}(?:{_COPYRIGHT_STATEMENT}|{_LIST_NUMBER})"
    df = df.withColumn("text", F.regexp_replace(F.lower("text"), ignore_pattern, ""))
    normalized = text = F.col("text")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    # A single regex check lets most texts skip the per-spelling replacements.
    normalized = F.when(
        text.rlike("|".join(map(re.escape, EQUIVALENT_SPELLINGS))), normalized
    ).otherwise(text)
    return df.withColumn("text", F.regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", ""))


def _digest(canonical_lines: Column) -> Column:
    """Hash canonical text without line breaks, ignoring "all rights reserved" unless it is the only content."""
    joined = F.replace(canonical_lines, F.lit("\n"))
    return F.sha2(
        F.coalesce(
            F.nullif(
                F.replace(joined, F.lit(_RIGHTS_RESERVED.replace(" ", ""))), F.lit("")
            ),
            joined,
        ),
        256,
    )
