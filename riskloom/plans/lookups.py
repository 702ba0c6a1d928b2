"""Queries against the stored tables: story lookups by URL and ad hoc SQL."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import macro, news, sentiment
from riskloom.operators.calendar import collect_epoch_days, join_daily
from riskloom.operators.keyed import first_per_key
from riskloom.operators.scopes import touched_by
from riskloom.plans import silver
from riskloom.session import run_concurrently, materialize
from riskloom.settings import TICKER_DATE_KEYS
from riskloom.sources.scans import materialize_with_scan_count
from riskloom.sources.schemas import MACRO_OBSERVATIONS, NEWS, NEWS_RESPONSES, SCORES
from riskloom.sources.tables import Table
from riskloom.sources.warehouse import Warehouse, run_sql

log = logging.getLogger(__name__)


def story_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    urls: Sequence[str] | None = None
) -> DataFrame:
    """Look up stories by URL, returning each one's score with that day's ticker sentiment and market regime.

    ``urls`` defaults to all URLs in the successful news responses. Unavailable fields are null.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    lookup = NewsLookup(warehouse)
    stories = lookup.stories(_load_requested_urls(warehouse, urls))
    if log.isEnabledFor(logging.INFO):
        for step, table_name, rows_read, rows_stored, _ in lookup.cost().collect():
            log.info(
                "Finding %s read %d of the %d rows of %s",
                step,
                rows_read,
                rows_stored,
                table_name,
            )
    return stories


def story_lookup_cost(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    urls: Sequence[str] | None = None
) -> DataFrame:
    """Measure the fraction of the news and score tables scanned by each lookup step, to evaluate the table layout."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    lookup = NewsLookup(warehouse)
    lookup.stories(_load_requested_urls(warehouse, urls))
    return lookup.cost()


def query_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, sql: str
) -> DataFrame:
    """Run a SQL statement against the current rows of the bronze, silver and gold tables, referenced by name."""
    return run_sql(spark, Warehouse(spark, data_dir, out_dir).out_dir, sql)


class NewsLookup:
    """Looks up stored news and scores with predicate pushdown, and tracks the number of rows scanned.

    Each step's keys are pushed down into the next scan. With too many keys, the lookup falls back to a regular join.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        adopt_tasks = (partial(warehouse.adopt, spec) for spec in (NEWS, SCORES))
        self._news, self._scores = run_concurrently(warehouse.spark, adopt_tasks)
        self._reads: list[tuple[str, Table, int]] = []

    def stories(self, urls: DataFrame) -> DataFrame:
        """Return one row per URL. ``urls`` must be materialized and deduplicated."""
        articles = self.articles(urls)
        news_ids = articles.select("news_id")
        scored = articles.join(
            self.scores(news_ids).select("news_id", "sentiment_score"),
            "news_id",
            "left",
        )
        daily_sentiment = self.ticker_days(articles.select(*TICKER_DATE_KEYS).dropna())
        enriched = join_daily(
            scored.join(daily_sentiment, TICKER_DATE_KEYS, "left"),
            self.regimes(articles.select("date")),
            "left",
        )
        return urls.join(enriched, "url", "left").select(
            *(
                "url",
                "news_id",
                *TICKER_DATE_KEYS,
                "sentiment_score",
                "num_articles",
                "daily_sentiment",
            ),
            *("macro_date", "put_call_ratio", "market_regime"),
        )

    def articles(self, urls: DataFrame) -> DataFrame:
        """Return the article ID, ticker and date for each URL, keeping the lowest ID among duplicates."""
        stored = self._news.read(touched_by(urls, ["url"])).join(
            urls, "url", "left_semi"
        )
        matched = stored.selectExpr(
            "url", "id AS news_id", "ticker", "to_date(published_at) AS date"
        )
        return self._run(
            "articles by url", self._news, first_per_key(matched, ["url"], "news_id")
        )

    def scores(self, articles: DataFrame, step: str = "their scores") -> DataFrame:
        """Return the scores for the ``news_id`` values in a materialized DataFrame."""
        stored = self._scores.read(touched_by(articles, ["news_id"], span="news_id"))
        matched = stored.select("news_id", "sentiment_score", "confidence").join(
            articles, "news_id", "left_semi"
        )
        return self._run(step, self._scores, matched)

    def ticker_days(self, days: DataFrame) -> DataFrame:
        """Aggregate daily sentiment over all articles for the (ticker, date) pairs in a materialized DataFrame."""
        stored = touched_by(days, ["ticker"])(
            self._news.read(news.published_on(collect_epoch_days(days)))
        )
        matched = sentiment.dated_articles(stored).join(
            days.distinct(), TICKER_DATE_KEYS, "left_semi"
        )
        articles = self._run("articles of the same days", self._news, matched)
        return sentiment.daily_report(
            articles.join(self.scores(articles, "scores of the same days"), "news_id")
        )

    def regimes(self, days: DataFrame) -> DataFrame:
        """Return the latest macro row as of each distinct ``date``, with that row's date as ``macro_date``."""
        observations = self._warehouse.landed(MACRO_OBSERVATIONS, optional=True)
        as_of_dates = materialize(
            macro.with_last_observed_day(
                days.dropna().distinct(), observations, "macro_date"
            ).dropna()
        )
        macro_features = silver.load_macro_features_for_days(
            self._warehouse, as_of_dates.selectExpr("macro_date AS date").distinct()
        )
        return as_of_dates.join(
            macro_features.withColumnRenamed("date", "macro_date"), "macro_date"
        )

    def cost(self) -> DataFrame:
        """Return scan metrics for each executed step: table name, rows read, rows stored and the fraction read."""

        def build_step_metrics(step: str, table: Table, rows_read: int) -> DataFrame:
            metric_columns = (
                F.lit(step),
                F.lit(table.spec.name),
                F.lit(rows_read).cast("long"),
                F.count("*"),
            )
            return (
                table.read()
                .agg(*metric_columns)
                .toDF("step", "table_name", "rows_read", "rows_stored")
            )

        metrics = reduce(
            lambda left, right: left.union(right),
            (build_step_metrics(*scan) for scan in self._reads),
        )
        return metrics.withColumn(
            "share_read", F.try_divide("rows_read", "rows_stored")
        )

    def _run(self, step: str, table: Table, rows: DataFrame) -> DataFrame:
        materialized, rows_read = materialize_with_scan_count(rows, table.path)
        self._reads.append((step, table, rows_read))
        return materialized


def _load_requested_urls(warehouse: Warehouse, urls: Sequence[str] | None) -> DataFrame:
    if urls is None:
        url_arrays = (
            warehouse.landed(NEWS_RESPONSES)
            .filter("status = 'ok'")
            .selectExpr("articles.url AS urls")
        )
    else:
        url_arrays = warehouse.spark.range(1).select(
            F.lit(list(urls)).cast("array<string>").alias("urls")
        )
    return materialize(
        url_arrays.select(F.explode("urls").alias("url")).filter("url != ''").distinct()
    )
