"""Test that streaming tables match batch results regardless of row order, batch boundaries, restarts and crashes."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans import live
from riskloom.sources import schemas
from riskloom.sources.tables import Table
from riskloom.sources.warehouse import Warehouse
from tests.helpers import (
    assert_tables_equal,
    day,
    make_df,
    land,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.payloads import make_article_payload, make_message_rows

STREAMS = [
    (live.stream_daily_sentiment, "daily_sentiment", [schemas.NEWS, schemas.SCORES]),
    (live.stream_latest_indicators, "latest_indicators", [schemas.BARS]),
    (
        live.stream_options_features,
        "options_features_with_snapshot",
        [schemas.OPTION_CHAINS],
    ),
    (
        live.stream_macro_features,
        "macro_features",
        [schemas.MACRO_OBSERVATIONS, schemas.OPTION_CHAINS],
    ),
    (live.stream_topic_activity, "topic_activity", [schemas.TOPIC_MESSAGES]),
]


@pytest.mark.parametrize(
    "job, statement, inputs", STREAMS, ids=[statement for _, statement, _ in STREAMS]
)
def test_out_of_order_batches_match_reference_sql_after_crash_and_restart(
    spark, data_root, data_dir, out_dir, monkeypatch, job, statement, inputs
):
    tables = {
        spec: pq.read_table(data_root / "sf0.001" / f"{spec.name}.parquet")
        for spec in inputs
    }

    def land_batch(start, end):
        for seed, (spec, table) in enumerate(tables.items()):
            random_values = np.random.default_rng(seed).random(len(table))
            land(
                data_dir,
                spec,
                table.filter((random_values >= start) & (random_values < end)),
            )

    def failing_upsert(*_):
        raise OSError("stopped between the journal and the table")

    land_batch(0, 0.6)
    job(spark, data_dir, out_dir)
    land_batch(0.6, 0.98)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", failing_upsert)
        job(spark, data_dir, out_dir)
    land_batch(0.98, 1)
    assert_tables_equal(
        job(spark, data_dir, out_dir), run_reference_sql(data_dir, statement)
    )


def test_each_url_is_scored_only_from_its_first_message(spark, data_dir, out_dir):
    land(
        data_dir,
        schemas.SENTIMENT_WEIGHTS,
        [("up", 0.0, 0.0, 1.0), ("down", 1.0, 0.0, 0.0)],
    )
    land(data_dir, schemas.NEWS, [{"id": 1, "url": "stored"}])
    first_payloads = [
        make_article_payload(url="a", title="up"),
        make_article_payload(url="untitled", title=None),
        make_article_payload(url="b", published_at="?"),
    ]
    land(data_dir, schemas.TOPIC_MESSAGES, make_message_rows(first_payloads))
    live.stream_sentiment_scores(spark, data_dir, out_dir)
    later_payloads = [
        make_article_payload(url=url, title="down")
        for url in ("a", "untitled", "b", "stored")
    ]
    land(
        data_dir,
        schemas.TOPIC_MESSAGES,
        make_message_rows(first_payloads + later_payloads),
    )
    scores_df = live.stream_sentiment_scores(spark, data_dir, out_dir)
    assert to_sorted_tuples(scores_df, "url", "label") == [
        ("a", "Positive"),
        ("b", "Negative"),
    ]


def test_late_arriving_earlier_message_supersedes_existing_score(
    spark, data_dir, out_dir
):
    land(
        data_dir,
        schemas.SENTIMENT_WEIGHTS,
        [("up", 0.0, 0.0, 1.0), ("down", 1.0, 0.0, 0.0)],
    )
    land(
        data_dir,
        schemas.TOPIC_MESSAGES,
        make_message_rows(
            [make_article_payload(url=url, title="down") for url in "ab"], first=5
        ),
    )
    assert live.stream_sentiment_scores(spark, data_dir, out_dir).count() == 2
    land(
        data_dir,
        schemas.TOPIC_MESSAGES,
        make_message_rows(
            [
                make_article_payload(url="a", title="up"),
                make_article_payload(url="b", title=None),
            ]
        ),
    )
    assert to_sorted_tuples(
        live.stream_sentiment_scores(spark, data_dir, out_dir), "url", "label"
    ) == [("a", "Positive")]


def test_stream_reads_imported_table_and_ignores_uncommitted_writes(
    spark, data_dir, out_dir
):
    def make_bar_df(ticker, offset):
        return make_df(spark, schemas.BARS.schema, [(offset, ticker, day(offset))])

    table = (
        Warehouse(spark, data_dir, out_dir)
        .table(schemas.BARS)
        .create(make_bar_df("A", 0))
    )
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    make_bar_df("GHOST", 1).write.options(**no_marker_options).parquet(
        f"{table.path}/000002-insert"
    )
    assert to_sorted_tuples(
        live.stream_latest_indicators(spark, data_dir, out_dir), "ticker", "num_bars"
    ) == [("A", 1)]
    table.insert(make_bar_df("A", 2))
    assert to_sorted_tuples(
        live.stream_latest_indicators(spark, data_dir, out_dir), "ticker", "num_bars"
    ) == [("A", 2)]
