"""Tests that daily lookups scan only a small part of the news, score and option chain tables. All articles are synthetic."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.operators.calendar import (
    business_days_between,
    date_range_filter,
    find_as_of_days,
)
from riskloom.operators.scopes import touched_by
from riskloom.plans import ingestion, layers, lookups, macro, news, silver
from riskloom.settings import BUCKETS_CONF, ROW_GROUP_ROWS_CONF
from riskloom.sources.scans import materialize_with_scan_count
from riskloom.sources.schemas import (
    MACRO_OBSERVATIONS,
    NEWS,
    OPTION_CHAINS,
    SCORES,
    TOPIC_MESSAGES,
)
from riskloom.sources.tables import Table
from riskloom.sources.warehouse import Warehouse
from tests.helpers import (
    assert_tables_equal,
    configured,
    day,
    make_df,
    land,
    timestamp_at,
    plan_of,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.payloads import make_article_payload, make_message_rows

NUM_ARTICLES = 60_000
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 1000,
}


def url(article_id: int) -> str:
    """Return a URL whose sort order is unrelated to the ID, so each row group's min/max range spans nearly all URLs."""
    return f"https://example.org/{article_id * 7919 % 100_003}"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A warehouse with 100 articles per day across five tickers, most of them scored, built by an initial load and an append."""
    warehouse = Warehouse(
        spark, *(tmp_path_factory.mktemp(name) for name in ("in", "out dir's"))
    )
    articles = [
        (n, f"T{n % 5}", "t", None, url(n), timestamp_at(n // 100))
        for n in range(NUM_ARTICLES)
    ]
    scores = [
        (n, n / NUM_ARTICLES, 0.0, 0.0, 0.0, 0.5) for n in range(NUM_ARTICLES) if n % 7
    ]
    with configured(spark, {BUCKETS_CONF: 4, ROW_GROUP_ROWS_CONF[0]: 500}):
        for spec, rows in ((NEWS, articles), (SCORES, scores)):
            table = warehouse.table(spec).create(
                make_df(spark, spec.schema, rows[:40_000])
            )
            table.append(make_df(spark, spec.schema, rows[40_000:]))
    return warehouse


@pytest.mark.parametrize("known, unknown", [(2, 1), (3, 3000)])
def test_url_batch_lookup_skips_most_non_matching_row_groups(
    spark, stored, known, unknown
):
    article_ids = [17, 55_555, 30_000][:known]
    table = stored.table(NEWS)
    batch_df = make_df(
        spark,
        "url string",
        [
            (url(n),)
            for n in (*article_ids, *range(NUM_ARTICLES, NUM_ARTICLES + unknown))
        ],
    )
    matched_df, rows_read = materialize_with_scan_count(
        table.read(touched_by(batch_df, ["url"])), table.path
    )
    assert to_sorted_tuples(matched_df, "id") == sorted(
        (n,) for n in article_ids
    ) and 500 * known <= rows_read <= 500 * (known + 4)


def test_large_batch_with_few_distinct_urls_scans_only_matching_row_groups(
    spark, stored
):
    table = stored.table(NEWS)
    urls = F.array(*map(F.lit, (url(17), url(17), url(55_555), "unknown", None)))
    batch_df = spark.range(30_000).select(
        F.get(urls, (F.col("id") % 5).cast("int")).alias("url")
    )
    matched_df, rows_read = materialize_with_scan_count(
        table.read(touched_by(batch_df, ["url"])), table.path
    )
    assert (
        to_sorted_tuples(matched_df, "id") == [(17,), (55_555,)] and rows_read == 1000
    )


def test_ingestion_deduplicates_urls_without_full_scan(spark, stored, monkeypatch):
    original_absent, scan_counts = Table.absent, []

    def absent_with_scan_count(table, *args):
        df, rows_read = materialize_with_scan_count(
            original_absent(table, *args), table.path
        )
        scan_counts.extend([rows_read] if table.spec == NEWS else [])
        return df

    monkeypatch.setattr(Table, "absent", absent_with_scan_count)
    land(
        stored.data_dir,
        TOPIC_MESSAGES,
        make_message_rows(
            [
                make_article_payload(url=url(123)),
                make_article_payload(url="it's \\ néw"),
            ]
        ),
    )
    outcomes_df = ingestion.ingest_bronze(spark, stored.data_dir, stored.out_dir)
    assert to_sorted_tuples(outcomes_df, "offset_no", "outcome") == [
        (0, "duplicate"),
        (1, "stored"),
    ] and scan_counts == [500]


def test_news_and_scores_join_without_shuffle(spark, stored):
    with configured(spark, NO_BROADCAST_CONF):
        scored_df = layers.load_scored_news(stored)
        unscored_df = layers.load_unscored_news(stored, "ticker")
        assert all(
            "Join" in plan and "Exchange" not in plan
            for plan in map(plan_of, (scored_df, unscored_df))
        )
        assert to_sorted_tuples(
            unscored_df.filter(F.col("id") < NUM_ARTICLES), "id"
        ) == [(n,) for n in range(0, NUM_ARTICLES, 7)]
        assert scored_df.count() == stored.read(SCORES).count()


def test_join_is_correct_with_mismatched_or_missing_bucketing(spark, data_dir, out_dir):
    warehouse = Warehouse(spark, data_dir, out_dir)
    make_df(spark, SCORES.schema, [(n,) for n in range(10)]).write.parquet(
        f"{warehouse.table(SCORES).path}/000001-full"
    )
    with configured(spark, NO_BROADCAST_CONF | {BUCKETS_CONF: 3}):
        warehouse.table(NEWS).create(
            make_df(spark, NEWS.schema, [(n,) for n in range(21)])
        )
        warehouse.table(SCORES).append(
            make_df(spark, SCORES.schema, [(n,) for n in range(10, 20)])
        )
        assert to_sorted_tuples(layers.load_unscored_news(warehouse)) == [(20,)]
        warehouse.table(SCORES).compact()
        assert to_sorted_tuples(backlog_df := layers.load_unscored_news(warehouse)) == [
            (20,)
        ] and "Exchange" not in plan_of(backlog_df)


def test_single_day_report_prunes_scores_scan(spark, stored):
    job_args = spark, stored.data_dir, stored.out_dir
    report_df, rows_read = materialize_with_scan_count(
        news.daily_sentiment(*job_args, day=day(450)), stored.table(SCORES).path
    )
    assert_tables_equal(
        report_df, news.daily_sentiment(*job_args).filter(F.col("date") == day(450))
    )
    assert report_df.count() == 5 and 0 < rows_read <= 0.08 * NUM_ARTICLES


def test_next_scoring_batch_prunes_news_scan(spark, stored):
    batch_df = news.newest_unscored(spark, stored.data_dir, stored.out_dir)
    batch_df, rows_read = materialize_with_scan_count(batch_df, stored.table(NEWS).path)
    expected_ids = sorted(range(0, NUM_ARTICLES, 7), key=lambda n: (-(n // 100), n))[
        :50
    ]
    assert (
        to_sorted_tuples(batch_df, "position", "id") == list(enumerate(expected_ids, 1))
        and 0 < rows_read <= 0.08 * NUM_ARTICLES
    )


def test_story_lookup_scans_small_fraction_at_every_step(spark, stored):
    lookup = lookups.NewsLookup(stored)
    stories_df = lookup.stories(
        make_df(spark, "url string", [(url(45_003),), ("unknown",)])
    )
    same_day_scores = [n / NUM_ARTICLES for n in range(45_003, 45_100, 5) if n % 7]
    expected_story = (
        url(45_003),
        45_003,
        "T3",
        day(450),
        None,
        len(same_day_scores),
        pytest.approx(sum(same_day_scores) / len(same_day_scores)),
    )
    assert to_sorted_tuples(stories_df) == [
        (*expected_story, None, None, None),
        ("unknown", *[None] * 9),
    ]
    scan_fractions = dict(to_sorted_tuples(lookup.cost(), "step", "share_read"))
    assert (
        len(scan_fractions) == 4 and max(scan_fractions.values()) < 0.08
    ), scan_fractions


def test_story_lookup_for_url_subset_matches_full_lookup(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    all_stories = run_reference_sql(sample_dir, "story_lookup")
    sampled_stories = all_stories.sort_by("url").take(
        list(range(0, len(all_stories), len(all_stories) // 5))
    )
    assert_tables_equal(
        lookups.story_lookup(
            spark, sample_dir, urls=[*sampled_stories["url"].to_pylist(), ""]
        ),
        sampled_stories,
    )


def test_story_lookup_is_correct_when_keys_exceed_pushdown_limit(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr("riskloom.operators.scopes.MAX_PUSHED_KEYS", 1)
    sample_dir = str(data_root / "sf0.001")
    assert_tables_equal(
        lookups.story_lookup(spark, sample_dir),
        run_reference_sql(sample_dir, "story_lookup"),
    )


def test_single_day_macro_features_read_only_as_of_chain_date_across_gaps(
    spark, data_dir
):
    land(
        data_dir,
        MACRO_OBSERVATIONS,
        [("^VIX", day(n), "20", timestamp_at(n)) for n in (-7, 1400)],
    )
    quotes = [
        ("SPY", 0, 1, 2),
        ("SPY", 700, 3, 0),
        ("SPY", 800, 5, 2),
        ("OTHER", 699, 1, 1),
    ]
    contracts = [
        (ticker, n, *side)
        for ticker, n, puts, calls in quotes
        for side in (("put", puts), ("call", calls))
    ]
    land(
        data_dir,
        OPTION_CHAINS,
        [
            (t, day(n), timestamp_at(n), day(n + 3), side, 1.0, size)
            for t, n, side, size in contracts
        ],
    )
    all_days_df = macro.macro_features(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)

    for requested_day, chain_day in ((-3, None), (0, 0), (696, 0), (721, 700)):
        with configured(spark, NO_BROADCAST_CONF):
            single_day_df = silver.derive_macro_features_for_days(
                warehouse,
                business_days_between(spark, day(requested_day), day(requested_day)),
            )
            pushed_dates = re.findall(
                r"option_chains.*PushedFilters.*EqualTo\(date,([\d-]+)\)",
                plan_of(single_day_df),
            )
        assert pushed_dates == ([] if chain_day is None else [str(day(chain_day))] * 2)
        assert_tables_equal(
            single_day_df, all_days_df.filter(F.col("date") == day(requested_day))
        )
    assert to_sorted_tuples(
        macro.macro_features(spark, data_dir, day=day(1400)), "date", "put_call_ratio"
    ) == [(day(1400), 2.5)]


def test_find_as_of_days_handles_many_sparse_days(spark):
    available_days = [-30_000, 5, 6, 70, 2000, *range(9000, 20_000, 333)]
    requested_days = [-40_000, 4, 6, *range(60, 21_000, 101)]
    df = make_df(
        spark,
        "date date",
        [(None,), *((date(1970, 1, 1) + timedelta(n),) for n in available_days)],
    )
    assert find_as_of_days(df, requested_days) == {
        max(n for n in available_days if n <= as_of) for as_of in requested_days[1:]
    }
    assert find_as_of_days(df, []) == set()
    assert df.filter(date_range_filter([(6, 70), (7, 8), (2001, 8999)])).count() == 2
