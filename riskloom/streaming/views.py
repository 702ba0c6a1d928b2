"""Incrementally maintained tables that tolerate out-of-order and duplicate rows.

Most updates follow the same three steps: insert the micro-batch's new rows into a narrow journal table,
recompute the affected keys from that journal with the regular batch operator, and upsert the results.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import macro, messages, options, resuming, sentiment
from riskloom.operators.messages import ARRIVAL_ORDER, NEWS_ROUTE
from riskloom.operators.scopes import touched_by
from riskloom.session import cached, run_concurrently
from riskloom.settings import TICKER_DATE_KEYS
from riskloom.sources.schemas import MACRO, NEWS, TIMED_OPTIONS, TableSpec
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming import schemas


def update_scores(
    warehouse: Warehouse, batch: DataFrame, model: sentiment.TextModel
) -> None:
    """Upsert the score of the earliest valid message per URL across batches, skipping URLs in the landed news."""
    scores = warehouse.table(schemas.LIVE_SCORES)
    arrival = F.struct(*ARRIVAL_ORDER)
    with cached(
        messages.get_first_arrivals(
            messages.validate_messages(batch, [NEWS_ROUTE]), NEWS_ROUTE
        )
    ) as articles:
        url_scope = touched_by(articles, ["url"])
        existing_arrivals = scores.read(url_scope).select("url", arrival.alias("rival"))
        candidates = articles.join(
            url_scope(warehouse.starting_rows(NEWS)), "url", "left_anti"
        ).join(existing_arrivals, "url", "left")
        with cached(
            candidates.filter(F.isnull("rival") | (arrival < F.col("rival")))
        ) as articles_to_score:
            new_scores = sentiment.score_articles(
                articles_to_score.select("url", "title", "description"), model
            )
            scores.upsert(articles_to_score.join(new_scores, "url", "left"), url_scope)


def update_daily_sentiment(warehouse: Warehouse, batch: DataFrame) -> None:
    """Recompute the days affected by a batch of dated articles and scores, which may arrive in either order."""
    articles = warehouse.table(schemas.ARTICLES_JOURNAL)
    scores = warehouse.table(schemas.SCORES_JOURNAL)
    with cached(batch):
        id_scope = touched_by(batch, ["news_id"], span="news_id")
        inserts = [
            partial(
                articles.insert, batch.filter("ticker IS NOT NULL").distinct(), id_scope
            ),
            partial(
                scores.insert,
                batch.filter("sentiment_score IS NOT NULL").distinct(),
                id_scope,
            ),
        ]
        run_concurrently(batch.sparkSession, inserts)
        with cached(
            articles.read(id_scope).select(*TICKER_DATE_KEYS).distinct()
        ) as affected_keys:
            day_scope = touched_by(affected_keys, TICKER_DATE_KEYS, span="date")
            with cached(articles.read(day_scope)) as affected_articles:
                article_scores = scores.read(
                    touched_by(affected_articles, ["news_id"], span="news_id")
                )
                report = sentiment.daily_report(
                    affected_articles.join(article_scores, "news_id")
                )
                warehouse.table(schemas.LIVE_DAILY_SENTIMENT).upsert(report, day_scope)


def update_latest_indicators(warehouse: Warehouse, batch: DataFrame) -> None:
    """Update each ticker's saved indicator state from a batch of clean bars. Only late bars trigger a journal replay."""
    journal = warehouse.table(schemas.BARS_JOURNAL)
    states = warehouse.table(schemas.LIVE_INDICATORS)
    with cached(batch.distinct()) as bars:
        series = bars
        if states.exists():
            # After a restart, either write may have committed. Bars already in the state are treated as late and replayed.
            series = resuming.build_resumed_series(
                bars,
                states.read(touched_by(bars, ["ticker"])),
                lambda late_scope: journal.read(late_scope).union(bars).distinct(),
            )
        writes = [
            partial(journal.insert, bars, touched_by(bars, ["ticker"], span="date")),
            partial(states.upsert, resuming.extract_states(resuming.advance(series))),
        ]
        run_concurrently(batch.sparkSession, writes)


def update_options(
    warehouse: Warehouse,
    batch: DataFrame,
    journal: TableSpec = schemas.CONTRACTS_JOURNAL,
    target: TableSpec = TIMED_OPTIONS,
) -> None:
    """Recompute the option features for the days in a batch of contracts.

    A contract superseded within its batch by a later snapshot or an earlier expiration can never affect the
    result, so it is not written to the journal.
    """
    contracts = warehouse.table(journal)
    with cached(options.nearest_expiry(batch.drop("open_interest"))) as candidates:
        day_scope = touched_by(candidates, TICKER_DATE_KEYS, span="date")
        contracts.insert(candidates, day_scope)
        warehouse.table(target).upsert(
            options.daily_features(contracts.read(day_scope)), day_scope
        )


def update_macro(warehouse: Warehouse, batch: DataFrame) -> None:
    """Update the macro table from a batch of ``observation`` and market ``contract`` structs.

    One late value can change every subsequent day, so all days are recomputed; the table has only one row per day.
    Only changed rows are written.
    """

    def flatten_struct(column: str) -> DataFrame:
        return batch.filter(F.isnotnull(column)).select(f"{column}.*")

    journal = warehouse.table(schemas.OBSERVATIONS_JOURNAL)
    with cached(batch):
        updates = [
            partial(journal.insert, flatten_struct("observation").distinct()),
            partial(
                update_options,
                warehouse,
                flatten_struct("contract"),
                schemas.MARKET_CONTRACTS_JOURNAL,
                schemas.MARKET_VOLUMES_JOURNAL,
            ),
        ]
        run_concurrently(batch.sparkSession, updates)
    observations = journal.read()
    volumes = warehouse.table(schemas.MARKET_VOLUMES_JOURNAL).read()
    warehouse.table(MACRO).upsert(
        macro.daily_features(macro.observed_days(observations), observations, volumes)
    )


def update_topic_activity(
    warehouse: Warehouse, batch: DataFrame, batch_no: int
) -> None:
    """Recompute topic activity for the hours in a batch of messages.

    Redeliveries are counted, so the journal key includes the batch number to distinguish them from a replayed batch.
    """
    journal = warehouse.table(schemas.DELIVERIES_JOURNAL)
    activity = warehouse.table(schemas.LIVE_TOPIC_ACTIVITY)
    with cached(
        messages.count_deliveries(batch).withColumn("batch_no", F.lit(batch_no))
    ) as deliveries:
        hour_scope = touched_by(deliveries, activity.spec.keys, span="hour_start")
        journal.insert(deliveries, hour_scope)
        activity.upsert(messages.hourly_activity(journal.read(hour_scope)), hour_scope)
