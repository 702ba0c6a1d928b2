"""Tests for the consumer progress report. All messages are synthetic, and many are deliberately invalid."""

import queue
import threading

import pytest

from riskloom.plans import ingestion
from riskloom.settings import BATCH_BYTES_CONF, MARKET_TOPIC, NEWS_TOPIC
from riskloom.sources.schemas import BARS, MESSAGE_OUTCOMES, TOPIC_MESSAGES
from riskloom.sources.tables import Table
from riskloom.sources.warehouse import Warehouse
from tests.helpers import configured, land, to_sorted_tuples
from tests.payloads import (
    ABSENT,
    make_article_payload,
    make_bar_payload,
    make_message_rows,
)


def get_outcome_counts(report) -> dict[tuple[str, str], int]:
    return {(topic, outcome): count for topic, outcome, count, _ in report if count}


def test_report_has_fifteen_zero_count_rows_without_messages(spark, data_dir):
    report = to_sorted_tuples(ingestion.consumer_progress(spark, data_dir))
    assert len({row[:2] for row in report}) == 15 and {row[2:] for row in report} == {
        (0, None)
    }


@pytest.mark.parametrize(
    "failing",
    [MESSAGE_OUTCOMES, BARS],
    ids=["before the outcomes", "after the outcomes"],
)
def test_totals_match_outcome_table_after_write_failure_and_redelivery(
    spark, data_dir, out_dir, monkeypatch, caplog, failing
):
    first_batch = make_message_rows(
        [
            make_article_payload(),
            make_article_payload(),
            make_bar_payload(),
            make_bar_payload(volume=ABSENT),
            (NEWS_TOPIC, "{bad"),
            ("weather", "{}"),
        ]
    )
    land(data_dir, TOPIC_MESSAGES, first_batch + first_batch[:1])
    original_append = Table.append

    def append_or_fail(table, df):
        if table.spec == failing:
            raise OSError("the disk is gone")
        return original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk is gone"):
        patch.setattr(Table, "append", append_or_fail)
        ingestion.consumer_progress(spark, data_dir, out_dir)

    land(data_dir, TOPIC_MESSAGES, first_batch)
    land(
        data_dir,
        TOPIC_MESSAGES,
        make_message_rows(
            [
                make_bar_payload(date=None),
                make_bar_payload(low="?"),
                make_bar_payload(ticker="X" * 11),
                ("x", ""),
            ],
            first=6,
        ),
    )
    with configured(spark, {BATCH_BYTES_CONF[0]: 1}), caplog.at_level(
        "INFO", "riskloom"
    ):
        report = to_sorted_tuples(ingestion.consumer_progress(spark, data_dir, out_dir))

    outcomes_df = (
        Warehouse(spark, data_dir, out_dir)
        .read(MESSAGE_OUTCOMES)
        .replace({"weather": "other", "x": "other"})
    )
    assert get_outcome_counts(report) == {
        row[:2]: row[2]
        for row in to_sorted_tuples(outcomes_df.groupBy("topic", "outcome").count())
    }
    assert (
        sum(get_outcome_counts(report).values()) == 10
        and len(get_outcome_counts(report)) == 9
    )
    assert {row[3] for row in report if row[0] == MARKET_TOPIC} == {0.0, 0.2}
    assert (
        "Batch 2 brought" in caplog.text
        and "{'news-ingestion/valid': 2, 'news-ingestion/malformed'" in caplog.text
    )


def test_polling_consumer_emits_report_after_each_poll(spark, data_dir, out_dir):
    reports = queue.Queue()
    land(data_dir, TOPIC_MESSAGES, make_message_rows([make_bar_payload()]))
    args = spark, data_dir, out_dir, reports.put
    consumer = threading.Thread(
        target=ingestion.consumer_progress, args=args, kwargs={"every": 1}, daemon=True
    )
    consumer.start()
    assert get_outcome_counts(reports.get(timeout=240)) == {(MARKET_TOPIC, "stored"): 1}
    land(
        data_dir,
        TOPIC_MESSAGES,
        make_message_rows([make_bar_payload(), make_bar_payload()]),
    )
    assert get_outcome_counts(reports.get(timeout=240)) == {
        (MARKET_TOPIC, "stored"): 1,
        (MARKET_TOPIC, "duplicate"): 1,
    }
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()
    consumer.join(timeout=60)
    assert not consumer.is_alive()
