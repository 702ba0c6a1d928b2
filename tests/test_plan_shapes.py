"""Physical plan checks that keep reports efficient on large tables: pruned scans, few shuffles and no cross joins."""

import re
from datetime import date

import pytest

from riskloom.cli import jobs
from riskloom.operators.options import nearest_expiry
from riskloom.plans.features import get_training_set
from riskloom.sources.warehouse import Warehouse
from tests.helpers import configured


@pytest.fixture
def plan(spark, data_root, capsys):
    """A function that returns a job's physical plan with automatic broadcast joins disabled."""

    def explain(job, **options):
        no_broadcast_conf = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
        with configured(spark, no_broadcast_conf):
            jobs()[job](spark, str(data_root / "sf0.001"), **options).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "var_target",
        "historical_var",
        "atr_trailing_stop",
        "indicator_period_sweep",
        "baseline_var_metrics",
    ],
)
def test_time_series_reports_shuffle_once_and_prune_unused_columns(plan, job):
    plan_text = plan(job)
    assert plan_text.count("Exchange") == 1 and "volume" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        "rolling_sentiment",
        "trading_day_sentiment",
        "bar_gaps",
        "risk_snapshot",
        "ticker_news_search",
        "feature_panel",
    ],
)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(plan, job):
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan(job))


def test_indicators_forward_fill_and_labels_share_one_shuffle(spark, data_root, capsys):
    get_training_set(
        Warehouse(spark, data_root / "sf0.001"), date(2025, 6, 30)
    ).explain()
    final_stage_plan = capsys.readouterr().out.partition("Exchange")[0]
    assert all(
        step in final_stage_plan
        for step in ("stddev_pop", "last(vix", "lead(returns_1d", "MapInArrow")
    )


def test_filters_are_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters.*EqualTo\(language,en\).*LessThan\(published_at",
        plan("ticker_news_search"),
    )
    single_day_plan = plan("daily_sentiment", day=date(2024, 10, 1))
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(published_at", single_day_plan
    )
    assert re.search(
        r"silver_news_sentiment.*PushedFilters.*In\(news_id", single_day_plan
    )
    scans = [
        line for line in plan("latest_macro").splitlines() if "option_chains" in line
    ]
    assert scans and all("EqualTo(ticker,SPY)" in scan for scan in scans)


def test_sentiment_reports_never_read_article_text(plan):
    assert "description" not in plan("sentiment_features")


def test_watchlist_joins_have_no_broadcast_hint(plan):
    assert "Broadcast" not in plan("price_series") + plan("ticker_news_search")


@pytest.mark.parametrize(
    "job",
    [
        "nearest_expiry",
        "options_term_structure",
        "greek_gamma_exposure",
        "approx_iv_range",
    ],
)
def test_option_reports_scan_chains_at_most_twice(plan, job):
    assert 1 <= plan(job).count("option_chains.parquet") <= 2


def test_skewed_snapshot_is_split_by_adaptive_skew_join(spark, capsys):
    chains_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 'SPY', string(id % 999)) AS ticker",
        *(
            "DATE '2025-01-06' AS date",
            "id % 2 AS fetched_at",
            "DATE '2025-02-07' AS expiration",
            "id AS strike",
        ),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(spark, skew_join_conf):
        contracts_df = nearest_expiry(chains_df)
        assert len(contracts_df.collect()) == 30_000
        contracts_df.explain()
    assert "skew=true" in capsys.readouterr().out
