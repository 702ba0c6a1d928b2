"""Test that every job with an exact result matches its reference SQL on the sample tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from riskloom.cli import jobs
from tests.helpers import assert_tables_equal, run_reference_sql

STATEMENTS = {
    name: name
    for name in jobs()
    if files("riskloom.plans.sql").joinpath(f"{name}.sql").is_file()
} | {
    "ingest_bronze_news": "ingested_news",
    "ingest_bronze_market_data": "ingested_bars",
    "stream_sentiment_scores": "arriving_news_scores",
    "stream_daily_sentiment": "daily_sentiment",
    "stream_latest_indicators": "latest_indicators",
    "stream_options_features": "options_features_with_snapshot",
    "stream_macro_features": "macro_features",
    "stream_topic_activity": "topic_activity",
}


@pytest.fixture(scope="module")
def results(request, spark, data_root):
    """Yield a future per selected job. Jobs run concurrently because a single job leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job):
        return jobs()[job](spark, str(data_root / "sf0.01")).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(job, results, data_root):
    actual = results[job].result()
    if job.startswith("ingest_bronze_"):
        assert actual["id"].null_count == 0 and len(actual["id"].unique()) == len(
            actual
        )
        actual = actual.drop_columns("id")
    assert len(actual) > 0
    assert_tables_equal(
        actual, run_reference_sql(data_root / "sf0.01", STATEMENTS[job])
    )
