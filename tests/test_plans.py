"""Test query plan scalability: predicate pushdown, shuffle counts, single-pass Python UDFs and skew handling."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from closecast.operators.bars import deduplicate_bars
from closecast.operators.hindsight import point_in_time_histories
from closecast.operators.keyed import salted_left_join
from closecast.operators.probes import find_outages
from closecast.operators.requests import build_responses
from closecast.plans import diagnosis, preparation, profiling, serving, track_record
from closecast.sources.tables import SCHEMAS, read_serving_tables, read_table
from tests.support import (
    to_arrow_table,
    iter_executed_nodes,
    get_query_plan,
    session_conf,
)


def count_plan_operators(df) -> Counter:
    return Counter(re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        preparation.filled_bars,
        profiling.profile_bars,
        profiling.return_histogram,
        profiling.price_box_stats,
        track_record.grade_predictions,
        track_record.rolling_accuracy,
        track_record.error_histogram,
    ],
)
def test_shuffles_once_to_deduplicate_and_once_by_symbol(spark, small_data_dir, job):
    assert count_plan_operators(job(spark, small_data_dir))["Exchange"] == 2


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, small_data_dir):
    assert "GreaterThanOrEqual(trade_date,2024-08-03)" in get_query_plan(
        serving.latest_windows(spark, small_data_dir)
    )
    assert "open_price" not in get_query_plan(
        profiling.return_histogram(spark, small_data_dir)
    )


def test_build_responses_scans_only_required_date_range(spark, small_data_dir):
    requests_df = read_table(spark, small_data_dir, "forecast_requests")
    responses_df = build_responses(
        requests_df, *read_serving_tables(spark, small_data_dir)
    )
    assert "GreaterThanOrEqual(trade_date,2024-05-" in get_query_plan(responses_df)
    assert count_plan_operators(responses_df)["ArrowEvalPython"] == 1


@pytest.fixture
def largest_share(spark):
    """Yield a helper that measures the largest partition's share of rows, with AQE and auto-broadcast disabled."""

    def measure_skew(df) -> float:
        partition_sizes = Counter(df.select(F.spark_partition_id()).collect()).values()
        return max(partition_sizes) / sum(partition_sizes)

    with session_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield measure_skew


def test_deduplication_distributes_hot_symbol_across_partitions(spark, largest_share):
    raw_bars_df = spark.range(50_000).selectExpr(
        "'HOT' AS symbol",
        "date_from_unix_date(int(id % 500)) AS trade_date",
        "id AS fetched_at",
        *(f"double(id) AS {field}_price" for field in ("open", "high", "low", "close")),
    )
    assert largest_share(deduplicate_bars(raw_bars_df)) < 0.25


def test_salted_join_distributes_hot_key_across_partitions(spark, largest_share):
    skewed_df = spark.range(10_000).withColumn("key", F.signum("id"))
    lookup_df = spark.range(2).toDF("key")
    assert (
        largest_share(salted_left_join(skewed_df, lookup_df, ["key"], spread_by="id"))
        < 0.25
    )


def test_outage_detection_distributes_hot_service_across_partitions(
    spark, largest_share
):
    timestamps = (datetime(2024, 1, 1) + timedelta(seconds=10 * n) for n in range(9000))
    rows = [
        {
            "service": "hot",
            "kind": "health",
            "sampled_at": ts,
            "status_code": 200 + ts.second % 30,
        }
        for ts in timestamps
    ]
    readings_df = spark.createDataFrame(
        to_arrow_table(rows, SCHEMAS["probe_readings"]), SCHEMAS["probe_readings"]
    )
    assert find_outages(readings_df).count() == 3000
    assert largest_share(find_outages(readings_df)) < 0.3


def test_feature_reliance_sends_each_series_to_udf_once_for_all_variants(
    spark, small_data_dir
):
    result_df = diagnosis.feature_reliance(spark, small_data_dir)
    (udf_metrics,) = (
        metrics
        for name, _, metrics in iter_executed_nodes(result_df)
        if name == "ArrowEvalPython"
    )
    assert 10 * udf_metrics["pythonNumRowsReceived"] == result_df.count()


def test_point_in_time_histories_distributes_hot_symbol_across_partitions(
    spark, largest_share
):
    raw_bars_df = spark.range(400).selectExpr(
        "'HOT' AS symbol",
        "date_add(DATE '2024-01-01', int(id % 5)) AS trade_date",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-02-01 00:00:00') AS fetched_at",
        "id AS volume",
        *(f"double(id) AS {field}_price" for field in ("open", "high", "low", "close")),
    )
    assert (
        largest_share(point_in_time_histories(raw_bars_df, days=150))
        < 2 / spark.sparkContext.defaultParallelism
    )
