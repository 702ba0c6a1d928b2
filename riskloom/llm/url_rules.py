"""Association rules that block URLs by token combination, mined from labelled URLs with Spark's FP-growth."""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import ascii_lower
from riskloom.llm.batches import sanitize_text
from riskloom.llm.shuffles import broadcast_if_small, step

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# The item that represents the label. Every token contains a colon, so none can collide with it.
_BLOCKED_ITEM = "blocked"


@dataclass(frozen=True)
class RuleThresholds:
    """Minimum thresholds for a rule. Of the labelled URLs with all its tokens, at least a ``confidence`` fraction must
    be blocked. Those blocked URLs must number at least ``count`` and at least a ``support`` fraction of labelled URLs.
    """

    confidence: float = 0.9
    support: float = 0.001
    count: int = 10


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, including any user or port. Empty if the URL has no ``://``."""
    return ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path verbatim, without the query or fragment. Empty if the URL has no ``://``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct alphanumeric tokens, each prefixed with its URL part, such as ``host:casino``."""

    def tokenize_part(group: int, part_name: str) -> Column:
        tokens = F.regexp_extract_all(
            ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, group)),
            F.lit(_TOKEN_PATTERN),
            0,
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{part_name}:"), token)
        )

    return F.array_distinct(
        F.concat(
            *(tokenize_part(*part) for part in enumerate(("host", "path", "query"), 1))
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    *,
    evidence: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Mine the most general blocking rules that meet the ``evidence`` thresholds.

    Returns ``tokens`` (rarest first), ``confidence`` and ``support``. Tokens that occur in exactly the same labelled
    URLs are merged into one item, so a rule has all of them or none. Otherwise, every subset of the tokens common to a
    site's URLs would be a frequent itemset.

    Labels are not sampled. Rows with a null label or a URL without tokens are dropped. A duplicate URL counts once, and
    is blocked if any of its labels is true. No rules are returned if too few URLs are blocked. Other columns are
    ignored.
    """
    examples = labelled_urls.select(
        sanitize_text(url_col).alias("url"),
        F.col(label_col).try_cast("boolean").alias("blocked"),
    )
    examples = (
        examples.dropna().groupBy("url").agg(F.bool_or("blocked").alias("blocked"))
    )
    url_tokens = step(
        examples.select(
            F.xxhash64("url").alias("example"), "blocked", _explode_tokens("url")
        )
    )
    num_urls = url_tokens.select("example").distinct().count()
    min_count = max(evidence.count, math.ceil(evidence.support * num_urls))

    items = step(_find_frequent_items(url_tokens, min_count))
    token_to_item = broadcast_if_small(
        items.select(F.explode("tokens").alias("token"), "item")
    )
    baskets = (
        url_tokens.join(token_to_item, "token")
        .groupBy("example", "blocked")
        .agg(F.collect_set("item").alias("items"))
    )
    labelled_items = F.when(
        F.col("blocked"), F.array_append("items", _BLOCKED_ITEM)
    ).otherwise(F.col("items"))
    baskets = step(baskets.select(labelled_items.alias("items")))

    # Set minSupport halfway between two counts so that rounding error cannot change the cutoff.
    num_baskets = max(baskets.count(), min_count)
    mined_rules = (
        FPGrowth(
            minSupport=(min_count - 0.5) / num_baskets,
            minConfidence=evidence.confidence,
        )
        .fit(baskets)
        .associationRules
    )
    support = (F.round(F.col("support") * num_baskets) / max(num_urls, 1)).alias(
        "support"
    )
    blocking_rules = mined_rules.filter(F.col("consequent")[0] == _BLOCKED_ITEM).select(
        "antecedent", "confidence", support
    )
    return _drop_redundant_rules(step(_expand_items_to_tokens(blocking_rules, items)))


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``df`` to every ``rule`` whose tokens are a subset of the row's ``tokens``.

    The inverted index keys each rule by its rarest token only, so common tokens generate few candidates.
    """
    rule = F.struct("confidence", "support", "tokens").alias("rule")
    index = broadcast_if_small(rules.select(F.get("tokens", 0).alias("token"), rule))
    candidates = (
        df.withColumn("token", F.explode("tokens")).join(index, "token").drop("token")
    )
    return candidates.filter(F.size(F.array_except("rule.tokens", "tokens")) == 0)


def _explode_tokens(url_col: str) -> Column:
    return F.explode(tokenize_url(F.col(url_col))).alias("token")


def _find_frequent_items(url_tokens: DataFrame, min_count: int) -> DataFrame:
    """Find the ``tokens`` in at least ``min_count`` blocked URLs, grouped by the set of URLs in which they occur."""
    token_stats = url_tokens.groupBy("token").agg(
        F.count("*").alias("urls"),
        F.bit_xor("example").alias("checksum"),
        F.count_if("blocked").alias("blocked"),
    )
    frequent_tokens = token_stats.filter(F.col("blocked") >= min_count).withColumn(
        "item", F.concat_ws(":", "urls", "checksum")
    )
    return frequent_tokens.groupBy("item", "urls").agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    )


def _expand_items_to_tokens(mined_rules: DataFrame, items: DataFrame) -> DataFrame:
    rule_items = mined_rules.withColumn("item", F.explode("antecedent")).join(
        items, "item"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("urls", "tokens")))["tokens"]
    rules = rule_items.groupBy(*mined_rules.columns).agg(
        F.flatten(rarest_first).alias("tokens")
    )
    return rules.select("tokens", "confidence", "support")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    redundant_rules = match_rules(rules.select("tokens"), rules).filter(
        F.size("rule.tokens") < F.size("tokens")
    )
    return step(rules.join(redundant_rules, "tokens", "left_anti"))
