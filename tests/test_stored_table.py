"""Writes to stored tables are idempotent and atomic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from closecast.sources import stored_table
from closecast.sources.stored_table import AppendTable, KeyedTable
from tests.support import iter_executed_nodes, get_query_plan, stopped_at

SCHEMA = "name string, value int"


@pytest.fixture
def reopen(spark, out_dir):
    return lambda: KeyedTable(spark, out_dir, SCHEMA, ["name"])


@pytest.fixture
def put(spark, reopen):
    """Upsert through a newly opened table, as a restarted job would. A negative value deletes its key."""

    def upsert(revision: int, **values: int | None) -> None:
        updates_df = spark.createDataFrame(list(values.items()), SCHEMA).coalesce(1)
        reopen().upsert(updates_df, revision, delete_if=F.col("value") < 0)

    return upsert


def collect_as_dict(df) -> dict:
    return dict(df.select("name", "value").collect())


def test_upsert_inserts_updates_and_deletes_rows(put, reopen):
    assert reopen().revision == -1 and collect_as_dict(reopen().read()) == {}
    put(0, a=1, b=2, c=3, never=-1)
    put(1, b=None, c=-1, d=4)
    put(5, a=-1, c=30)
    assert reopen().revision == 5
    assert collect_as_dict(reopen().read()) == {"b": None, "c": 30, "d": 4}
    assert collect_as_dict(reopen().changed_after(1)) == {"c": 30}


def test_replayed_revision_is_skipped(put, reopen):
    put(0, a=1)
    put(0, a=2)
    assert collect_as_dict(reopen().read()) == {"a": 1}


def test_uncommitted_upsert_is_invisible_and_can_be_retried(put, reopen, out_dir):
    put(0, a=1)
    with stopped_at("-00000001"):
        put(1, a=2, b=2)
    assert collect_as_dict(reopen().read()) == {"a": 1}
    put(2, a=3)
    assert collect_as_dict(reopen().read()) == {"a": 3}
    assert reopen().superseded_folders() == [f"{out_dir}/00000001-00000001"]


def test_compaction_preserves_rows_deletions_and_revisions(
    spark, put, reopen, monkeypatch, out_dir
):
    monkeypatch.setattr(stored_table, "MAX_LIVE_FOLDERS", 3)
    expected = {f"key {n}": n for n in range(5000)}
    put(0, **expected)
    for revision in range(1, 7):
        put(revision, counter=revision, **{f"key {revision}": -1})
        del expected[f"key {revision}"]
    assert collect_as_dict(reopen().read()) == {**expected, "counter": 6}
    assert collect_as_dict(reopen().changed_after(5)) == {"counter": 6}
    assert len(reopen().read().inputFiles()) <= 3
    assert f"{out_dir}/00000000-00000000" not in reopen().superseded_folders()


def test_lookup_pushes_down_date_range_filter(spark, out_dir):
    def make_days_df(*days: int):
        return spark.createDataFrame(
            [(date(2024, 1, day),) for day in days], "day date"
        )

    table = AppendTable(spark, out_dir, "day date", ["day"], "day")
    table.append(make_days_df(1, 2, 3, 4), 0)
    assert sorted(
        row.day.day for row in table.unseen(make_days_df(3, 5, 5)).collect()
    ) == [5]
    assert table.matching(make_days_df()).count() == 0
    assert "GreaterThanOrEqual(day,2024-01-03)" in get_query_plan(
        table.matching(make_days_df(3, 5))
    )


@pytest.fixture
def ten_years(spark, out_dir):
    table = KeyedTable(spark, out_dir, "day date, value int", ["day"], "day")
    table.upsert(
        spark.range(3653).selectExpr("date'2015-01-01' + int(id) AS day", "0 AS value"),
        0,
    )
    return table, spark.createDataFrame(
        [(date(2015, 3, 2), 1), (date(2024, 12, 31), 1)], "day date, value int"
    )


def test_lookup_of_distant_dates_prunes_intervening_years(ten_years):
    table, batch_df = ten_years
    matched_df = table.matching(batch_df)
    assert (
        sum(
            metrics.get("numFiles", 0)
            for _, _, metrics in iter_executed_nodes(matched_df)
        )
        == 2
    )
    assert (
        "LessThanOrEqual(day,2015-03-02)" in get_query_plan(matched_df)
        and matched_df.count() == 2
    )


@pytest.mark.parametrize(("limit", "n_shuffled"), [(2, 0), (1, 3655)])
def test_read_avoids_shuffle_when_upsert_is_within_broadcast_limit(
    ten_years, monkeypatch, limit, n_shuffled
):
    monkeypatch.setattr(stored_table, "MAX_BROADCAST_KEYS", limit)
    table, batch_df = ten_years
    table.upsert(batch_df, 1)
    df = table.read()
    assert (
        sum(
            metrics.get("shuffleRecordsWritten", 0)
            for _, _, metrics in iter_executed_nodes(df)
        )
        == n_shuffled
    )
    assert df.agg(F.count("*"), F.sum("value")).first() == (3653, 2)
    assert table.matching(batch_df).count() == 2
