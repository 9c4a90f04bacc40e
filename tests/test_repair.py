"""Test trading calendar inference, gap detection and stock split adjustment on small, hand-verifiable inputs."""

import math
from datetime import date, timedelta

import pytest
from dateutil.easter import easter
from dateutil.relativedelta import MO, TH, relativedelta
from closecast.operators import sessions
from closecast.plans import repair, repair_sql, serving
from tests.odd_tables import make_network, make_scaler
from tests.support import (
    FETCHED_AT,
    add_rows,
    assert_same_rows,
    make_bar,
    index_by_key,
    iter_executed_nodes,
    collect_rows,
    query_duckdb,
    make_wave_bars,
)


def january(day: int) -> date:
    return date(2024, 1, day)


def test_non_trading_days_do_not_count_toward_or_split_gaps(spark, in_dir, out_dir):
    trading_days = [1, 2, 3, 6, 8, 9, 10, 11]
    sparse_closes = {1: None, 2: 0.0, 4: 5.0, 6: math.inf, 9: 5.0, 10: 5.0, 13: 5.0}
    bars = [
        make_bar(symbol, january(day), 1.0)
        for symbol in "AB"
        for day in [*trading_days, 15]
    ]
    bars += [
        make_bar("PATCHY", january(day), close) for day, close in sparse_closes.items()
    ]
    bars += [
        make_bar(
            "PATCHY", january(10), None, fetched_at=FETCHED_AT + timedelta(hours=1)
        ),
        make_bar("STRAY", january(5), 1.0),
    ]
    add_rows(in_dir, "daily_bars", bars + bars)

    assert sorted(
        map(tuple, repair.plan_backfill(spark, in_dir, out_dir).collect())
    ) == [
        ("PATCHY", january(1), january(1), 0, 1),
        ("PATCHY", january(3), january(8), 2, 1),
        ("PATCHY", january(10), january(11), 1, 1),
    ]
    calendar = index_by_key(spark.read.parquet(f"{out_dir}/calendar"), "trade_date")
    assert (
        len(calendar) == 15
        and [day for day in range(1, 15) if calendar[january(day)]["is_session"]]
        == trading_days
    )
    coverage = repair.session_coverage(
        spark, in_dir, out_dir, symbols=["PATCHY", "STRAY"]
    ).collect()
    assert sorted(row[3:] for row in coverage) == [
        (0, 0, 0, 1, None),
        (8, 3, 3, 2, 25.0),
    ]


def test_date_is_session_when_half_of_listed_symbols_trade(spark, in_dir, out_dir):
    days_by_symbol = {"A": [1, 2, 3], "B": [1, 3], "LATER": [7]}
    add_rows(
        in_dir,
        "daily_bars",
        [
            make_bar(symbol, january(day), 1.0)
            for symbol, days in days_by_symbol.items()
            for day in days
        ],
    )
    observed = (
        repair.market_calendar(spark, in_dir, out_dir)
        .filter("NOT is_projected")
        .orderBy("trade_date")
        .collect()
    )
    assert [(row.n_listed, row.session_no) for row in observed] == [
        (2, 1),
        (2, 2),
        (2, 3),
        *[(0, 3)] * 3,
        (1, 4),
    ]


def test_empty_input_returns_empty_calendar_and_backfill_plan(spark, in_dir):
    add_rows(in_dir, "daily_bars", [])
    assert (
        repair.market_calendar(spark, in_dir).count()
        == repair.plan_backfill(spark, in_dir).count()
        == 0
    )


def test_long_gaps_do_not_cause_row_explosion(spark):
    date_template = "date_from_unix_date(int({})) AS trade_date"
    bars_df = spark.range(2000).selectExpr(
        "string(id div 2) AS symbol",
        date_template.format("id % 2 * 2999"),
        "1d AS close_price",
    )
    calendar_df = spark.range(3000).selectExpr(
        date_template.format("id"), "true AS is_session", "id + 1 AS session_no"
    )
    gaps_df = sessions.find_session_gaps(bars_df, calendar_df)
    assert {row.n_absent for row in gaps_df.collect()} == {2998}
    for result_df in (gaps_df, sessions.infer_trading_calendar(bars_df)):
        assert (
            max(
                metrics.get("numOutputRows", 0)
                for *_, metrics in iter_executed_nodes(result_df)
            )
            <= 3000
        )


def test_floating_holidays_are_inferred_and_projected(spark, in_dir, out_dir):
    def get_holidays(year: int) -> set[date]:
        easter_holidays = {
            easter(year) + timedelta(offset) for offset in (-48, -47, -2, 60)
        }
        weekday_holidays = date(year, 5, 31) + relativedelta(weekday=MO(-1)), date(
            year, 11, 1
        ) + relativedelta(weekday=TH(4))
        return {
            *easter_holidays,
            *weekday_holidays,
            date(year, 4, 21),
            date(year, 12, 24),
            date(year, 12, 25),
        }

    closures = {date(2022, 8, 9)}.union(*map(get_holidays, range(2017, 2026)))
    add_rows(
        in_dir,
        "daily_bars",
        [row for row in make_wave_bars("A", 2000) if row["trade_date"] not in closures],
    )
    calendar = collect_rows(repair.market_calendar(spark, in_dir, out_dir))
    projected = {
        row["trade_date"]: row["is_session"] for row in calendar if row["is_projected"]
    }
    assert len(projected) == 366 and projected == {
        day: day.weekday() < 5 and day not in closures for day in projected
    }
    assert_same_rows(
        calendar, query_duckdb(in_dir, repair_sql.PROJECTED_CALENDAR), ["trade_date"]
    )


def test_forecast_steps_skip_known_closures_and_recurring_holidays(
    spark, in_dir, out_dir
):
    holidays = {date(year, 1, 3) for year in (2022, 2023, 2024)}
    closures = holidays | {date(2023, 1, 6), date(2024, 12, 23)}
    bars = (
        make_wave_bars("A", 900)
        + make_wave_bars("B", 900)
        + make_wave_bars("STALE", 100, last=date(2024, 12, 19))
    )
    add_rows(
        in_dir, "daily_bars", [row for row in bars if row["trade_date"] not in closures]
    )
    add_rows(
        in_dir,
        "daily_bars",
        [make_bar(symbol, date(2025, 1, 3), 100.0) for symbol in "AB"],
    )
    add_rows(
        in_dir,
        "symbol_models",
        [{"symbol": symbol, **make_network()} for symbol in ("A", "STALE")],
    )
    add_rows(in_dir, "scalers", [make_scaler("A"), make_scaler("STALE")])

    steps = (
        serving.forecast_sessions(spark, in_dir, out_dir, days_ahead=4)
        .orderBy("symbol", "step")
        .collect()
    )
    assert [(row.session_date.day, row.is_projected) for row in steps] == [
        *((day, True) for day in (31, 1, 2, 6)),
        *((day, False) for day in (20, 24, 25, 26)),
    ]
    baseline_steps = (
        serving.forecast_symbols(spark, in_dir, days_ahead=4)
        .orderBy("symbol", "step")
        .collect()
    )
    assert [row.predicted_price for row in steps] == [
        row.predicted_price for row in baseline_steps
    ]


def test_split_adjustments_compound_and_span_missing_closes(spark, in_dir, out_dir):
    closes = [600.0, 290.0, None, 0.0, 100.0, 179.0, 1790.0]
    add_rows(
        in_dir,
        "daily_bars",
        [
            make_bar("A", january(day), close, volume=10)
            for day, close in enumerate(closes, 1)
        ],
    )
    adjusted = (
        repair.adjust_stock_splits(spark, in_dir, out_dir)
        .orderBy("trade_date")
        .collect()
    )
    assert [row.split_ratio for row in adjusted] == [1, 2, 1, 1, 3, 1, 0.1]
    assert [row.close_price for row in adjusted] == pytest.approx(
        [1000, 290 / 0.3, None, 0, 1000, 1790, 1790]
    )
    assert [row.volume for row in adjusted] == pytest.approx([6, 3, 3, 3, 1, 1, 10])
    assert index_by_key(
        spark.read.parquet(f"{out_dir}/splits"), "trade_date"
    ).keys() == set(map(january, (2, 5, 7)))
    assert (
        repair.adjust_stock_splits(spark, in_dir, min_jump=5)
        .filter("split_ratio != 1")
        .count()
        == 1
    )
    with pytest.raises(ValueError, match="above 1"):
        repair.adjust_stock_splits(spark, in_dir, min_jump=1)
