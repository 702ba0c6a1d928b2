"""Synthetic message payloads for tests. Keyword arguments override, add or remove fields of a valid payload."""

import json

from riskloom.settings import MARKET_TOPIC, NEWS_TOPIC
from tests.helpers import timestamp_at

ABSENT = object()


def make_article_payload(**overrides) -> tuple[str, str]:
    timestamps = {
        "published_at": "2025-01-06T12:00:00+09:00",
        "ingested_at": "2025-01-06T13:00:00.000001",
    }
    text_fields = {
        "ticker": "A",
        "title": "t",
        "description": "d",
        "url": "u",
        "source": "s",
        "author": "a",
    }
    return _encode_payload(NEWS_TOPIC, text_fields | timestamps | overrides)


def make_bar_payload(**overrides) -> tuple[str, str]:
    ohlcv = {"open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 10}
    return _encode_payload(
        MARKET_TOPIC,
        {"ticker": "A", "date": "2025-01-06", "ingested_at": None} | ohlcv | overrides,
    )


def make_message_rows(payloads, first: int = 0) -> list[tuple]:
    """Build message table rows with offsets and timestamps incrementing from ``first``."""
    return [
        (topic, 0, offset, timestamp_at(0, offset), value)
        for offset, (topic, value) in enumerate(payloads, first)
    ]


def _encode_payload(topic: str, fields: dict) -> tuple[str, str]:
    return topic, json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )
