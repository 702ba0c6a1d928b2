"""URL filtering with an allow/block list of hosts and paths, falling back to mined rules.

Uses only built-in Spark functions and reads only the page ID and URL columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import ascii_lower
from riskloom.llm.batches import sanitize_text
from riskloom.llm.shuffles import broadcast_if_small, aggregate_for_skew_join
from riskloom.llm.url_rules import extract_host, match_rules, extract_path, tokenize_url

ALLOW, BLOCK = "allow", "block"


def build_url_list(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Convert a small mapping such as ``{"example.com/ads/": "block"}`` to a DataFrame of ``host, path, verdict``."""
    entries = F.arrays_zip(
        *(
            F.lit(list(values)).cast("array<string>")
            for values in (verdicts, verdicts.values())
        )
    )
    entries_df = spark.range(0, 1, 1, 1).select(
        F.inline(entries).alias("entry", "verdict")
    )
    host = F.substring_index("entry", "/", 1)
    return entries_df.select(
        host.alias("host"),
        F.substr("entry", F.length(host) + 1).alias("path"),
        "verdict",
    )


def classify_urls(
    pages: DataFrame,
    url_list: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each input row's URL, returning ``page_id, host, path, entry, verdict, rule_tokens, confidence``.

    ``url_list`` is a DataFrame of ``host, path, verdict`` of any size. An entry matches URLs on its host or any
    subdomain whose path starts with the entry's path. The longest matching entry wins; ties go to the longer host, then
    to a blocking entry. A URL with no matching entry is blocked if it matches one of the ``rules`` from ``mine_rules``,
    and the matching rule with the highest confidence is reported.

    A null or empty URL, or one without ``://``, has an empty host and path and is allowed. Long URLs are not truncated.
    Duplicate rows produce duplicate results, and IDs may be null. An entry with a null path covers its whole host, and
    entries without a host or a valid verdict are skipped. Empty input returns no rows, and other columns are ignored.
    """
    urls_df = pages.select(
        F.col(id_col).alias("page_id"), sanitize_text(url_col).alias("url")
    )
    url = F.col("url")
    rule_matches = match_rules(
        urls_df.select(url, tokenize_url(url).alias("tokens")), rules
    ).select("url", "rule")
    all_matches = _match_list_entries(urls_df, url_list).unionByName(
        rule_matches, allowMissingColumns=True
    )
    best_matches = aggregate_for_skew_join(
        all_matches, ["url"], F.max("entry").alias("entry"), F.max("rule").alias("rule")
    )

    rule = F.when(F.isnull("entry"), F.col("rule"))
    return urls_df.join(best_matches, "url", "left").select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.col("entry.text").alias("entry"),
        F.coalesce(
            "entry.verdict", F.when(rule.isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.array_join(rule["tokens"], " ").alias("rule_tokens"),
        rule["confidence"].alias("confidence"),
    )


def _match_list_entries(urls_df: DataFrame, url_list: DataFrame) -> DataFrame:
    """Pair each ``url`` with every matching ``entry``, a struct that sorts the highest-precedence entry last."""
    host = ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    entry_text = F.concat(host, path)
    entry = F.struct(
        F.length(entry_text).alias("length"),
        F.length(host).alias("depth"),
        "verdict",
        entry_text.alias("text"),
    )
    valid_entries = url_list.filter(F.col("verdict").isin(ALLOW, BLOCK) & (host != ""))
    entries = valid_entries.select(
        host.alias("domain"), path.alias("prefix"), entry.alias("entry")
    )

    # Domain suffixes with more labels than any entry cannot match, which bounds the explode for long hosts.
    max_labels = entries.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    parsed_urls = urls_df.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    num_labels = F.explode(
        F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_labels)))
    )
    domains = parsed_urls.withColumn("labels", num_labels).withColumn(
        "domain", F.expr("substring_index(host, '.', -labels)")
    )
    matches = domains.join(broadcast_if_small(entries), "domain").filter(
        F.col("path").startswith(F.col("prefix"))
    )
    return matches.select("url", "entry")
