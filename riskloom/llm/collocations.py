"""Collocation extraction: find phrases whose parts co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import sanitize_text
from riskloom.llm.phrases import frequent_phrases, word_chunks
from riskloom.llm.shuffles import MAX_BROADCAST_ROWS, step
from riskloom.operators.ordering import top_n_per_group

UNKNOWN_LANGUAGE = "und"

# Products of counts overflow 64 bits long before the counts do, and floating-point error could change the floored score.
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class Candidates:
    """Selection criteria: phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in one language.

    A phrase is subsumed, and excluded, if a longer candidate contains it and has at least ``nested_percent`` percent of
    its count.
    """

    min_count: int = 100
    max_words: int = 5
    nested_percent: int = 100


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    candidates: Candidates = Candidates(),
    broadcast_ranks: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Score non-subsumed candidate phrases, returning ``lang, phrase, count, head_count, tail_count, n_words, score``.

    Text is tokenized on blanks, sentence punctuation and line breaks, with A to Z lowercased. Phrases can only span
    blanks. Overlapping occurrences are all counted, and ``n_words`` is the total word count of the language. Each split
    of a phrase into a head and a tail scores 1000 * count * n_words / (head_count * tail_count), rounded down. The
    lowest-scoring split is reported, with ties going to the first.

    Null or empty texts contribute no words, long texts are not truncated, and duplicate rows are each counted. A null
    language becomes ``und``. Empty input returns no rows, and other columns are ignored.
    """
    lang = F.coalesce(
        F.make_valid_utf8(F.col(lang_col).cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    chunks = word_chunks(
        docs.select(lang.alias("lang"), sanitize_text(text_col).alias("text"))
    )
    word_totals = step(chunks.groupBy("lang").agg(F.sum("n_words").alias("n_words")))
    phrases = frequent_phrases(
        chunks, candidates.min_count, candidates.max_words, broadcast_ranks
    )
    phrases = phrases.withColumn("length", F.size("words")).filter("length > 1")

    retained_phrases = phrases.join(
        _find_subsumed_phrases(phrases, candidates.nested_percent),
        ["length", "rank"],
        "left_anti",
    )
    splits = F.zip_with(
        F.slice("head_counts", 1, F.col("length") - 1),
        F.slice("tail_counts", 2, F.col("length") - 1),
        lambda head, tail: F.struct(head.alias("head_count"), tail.alias("tail_count")),
    )
    numerator = F.col("count").cast(_EXACT_DECIMAL_TYPE) * F.col("n_words") * 1000
    scores = F.transform(
        "cuts",
        lambda split: F.call_function(
            "div",
            numerator,
            split["head_count"].cast(_EXACT_DECIMAL_TYPE) * split["tail_count"],
        ),
    )
    return (
        retained_phrases.join(word_totals, "lang")
        .withColumn("cuts", splits)
        .withColumn("score", F.array_min(scores))
        .withColumn(
            "cut",
            F.element_at("cuts", F.array_position(scores, F.col("score")).cast("int")),
        )
        .select(
            "lang",
            F.array_join("words", " ").alias("phrase"),
            "count",
            "cut.*",
            "n_words",
            "score",
        )
    )


def top_collocations_per_language(scored: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top collocations with their ``rank``, ordered by score, count, then phrase byte order."""
    order = [F.desc("score"), F.desc("count"), "phrase"]
    top_phrases = top_n_per_group(
        scored, "lang", order, per_language, spread_by="phrase"
    )
    return top_phrases.select(
        "lang",
        F.col("position").cast("long").alias("rank"),
        *scored.drop("lang").columns,
    )


def _find_subsumed_phrases(phrases: DataFrame, nested_percent: int) -> DataFrame:
    """Return the length and rank of each phrase that is subsumed by a longer one.

    Checking one-word extensions is enough, since any intermediate phrase is at least as frequent as the longer one.
    """
    prefix_and_suffix = F.array(
        F.struct(
            F.col("first").alias("rank"),
            F.element_at("head_counts", -2).alias("own_count"),
        ),
        F.struct(
            F.col("last").alias("rank"),
            F.element_at("tail_counts", 2).alias("own_count"),
        ),
    )
    subphrases = phrases.select(
        (F.col("length") - 1).alias("length"), "count", F.inline(prefix_and_suffix)
    )
    return subphrases.filter(
        F.col("count") * 100 >= F.col("own_count") * nested_percent
    ).select("length", "rank")
