"""Tests that SQL views expose the stored tables by name and return their current rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.plans import live, lookups
from riskloom.session import materialize
from riskloom.sources import schemas
from riskloom.sources.warehouse import Warehouse, register_views, drop_views, run_sql
from tests.helpers import (
    assert_tables_equal,
    configured,
    day,
    make_df,
    land,
    timestamp_at,
    plan_of,
    to_sorted_tuples,
)


@pytest.fixture
def warehouse(spark, data_dir, out_dir):
    register_views(spark, out_dir)
    yield Warehouse(spark, data_dir, out_dir)
    drop_views(spark)
    assert spark.catalog.listTables() == []


def make_vix_df(spark, value):
    return make_df(spark, schemas.MACRO.schema, [(day(0), value)])


def test_all_views_have_expected_schema_before_first_write(spark, warehouse):
    for spec in schemas.STORED_TABLES:
        df = spark.sql(f"SELECT * FROM {spec.name}")
        assert df.schema == StructType.fromDDL(spec.schema) and df.isEmpty()


def test_view_reflects_only_committed_writes(spark, warehouse):
    table = warehouse.table(schemas.MACRO)
    for value in (10.0, 20.0):
        table.upsert(make_vix_df(spark, value))
        assert to_sorted_tuples(spark.sql("SELECT vix FROM silver_macro_features")) == [
            (value,)
        ]
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            materialize(make_vix_df(spark, 30.0)).withColumn(
                "vix", F.raise_error("lost").cast("double")
            )
        )
    table.fold()
    table.expire(retention_seconds=0)
    assert_tables_equal(
        spark.sql("SELECT * FROM silver_macro_features"), make_vix_df(spark, 20.0)
    )


def test_news_and_score_views_preserve_bucketing(spark, warehouse):
    for news_id in range(2):
        warehouse.table(schemas.NEWS).insert(
            make_df(spark, schemas.NEWS.schema, [{"id": news_id, "url": str(news_id)}])
        )
        warehouse.table(schemas.SCORES).insert(
            make_df(spark, schemas.SCORES.schema, [(news_id, 0.5)])
        )
    assert_tables_equal(
        spark.sql("SELECT * FROM bronze_news"), warehouse.read(schemas.NEWS)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = spark.sql(
            "SELECT url FROM bronze_news JOIN silver_news_sentiment ON id = news_id"
        )
        assert "Exchange" not in plan_of(joined_df) and to_sorted_tuples(joined_df) == [
            ("0",),
            ("1",),
        ]


def test_view_reflects_streaming_writes(spark, warehouse, data_dir, out_dir):
    land(
        data_dir,
        schemas.OPTION_CHAINS,
        [("A", day(0), timestamp_at(0), day(3), "put", 1.0, 7)],
    )
    live.stream_options_features(spark, data_dir, out_dir)
    assert to_sorted_tuples(
        spark.sql("SELECT ticker, puts_volume FROM silver_options_gamma")
    ) == [("A", 7)]


def test_new_session_sees_external_writes(spark, warehouse, data_dir, out_dir):
    new_session = spark.newSession()
    path = warehouse.table(schemas.MACRO).path
    with pytest.raises(FileNotFoundError):
        run_sql(new_session, out_dir, "SELECT 1")
    for version in (1, 2):
        make_vix_df(spark, float(version)).write.parquet(
            f"{path}/00000{version}-upsert"
        )
        result_df = lookups.query_tables(
            new_session, data_dir, out_dir, sql="SELECT vix FROM silver_macro_features"
        )
        assert to_sorted_tuples(result_df) == [(version,)] and all(
            path in file for file in result_df.inputFiles()
        )
    drop_views(new_session)
