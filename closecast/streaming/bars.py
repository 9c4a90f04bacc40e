"""Streaming jobs over bar downloads, which may contain duplicates and corrections to bars of any age."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.constants import (
    BAR_FIELDS,
    BAR_KEY,
    FORECAST_LOOKBACK_DAYS,
    HISTORY_START,
)
from closecast.functions.dates import weekday_after
from closecast.operators.bars import deduplicate_bars
from closecast.operators.forecasting import forecast_prices
from closecast.plans import upkeep
from closecast.sources.folders import resolve_output_folder
from closecast.sources.stored_table import KeyedTable
from closecast.sources.tables import SCHEMAS
from closecast.streaming.runner import Follow, read_stream, run_stream

_RECENT_SCHEMA = f"symbol string, bars array<struct<{SCHEMAS['daily_bars']}>>"
_FORECAST_SCHEMA = "symbol string, last_date date, forecast_date date, current_price double, predicted_price double"


def stream_merge_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    follow: Follow | None = None,
) -> DataFrame:
    """Upsert the latest version of each bar into the ``bars`` table, along with its first fetch time."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_merge_bars")
    bars_table = upkeep.open_bars(spark, out_dir)
    raw_bars_df = read_stream(spark, data_dir, "daily_bars", out_dir, follow)
    run_stream(
        raw_bars_df,
        lambda batch_df, batch_id: upkeep.merge_bars(bars_table, batch_df, batch_id),
        out_dir,
        follow,
    )
    return bars_table.read().select(
        *BAR_KEY, *BAR_FIELDS, "fetched_at", "first_fetched_at"
    )


def stream_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    follow: Follow | None = None,
    start: date = HISTORY_START,
) -> DataFrame:
    """Maintain the ``features`` table, updating or deleting the rows affected by late or corrected bars."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_features")
    bars_table = upkeep.open_bars(spark, out_dir)
    features_table = upkeep.open_features(spark, out_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upkeep.merge_bars(bars_table, batch_df, batch_id)
        upkeep.catch_up_features(features_table, bars_table, start)

    raw_bars_df = read_stream(spark, data_dir, "daily_bars", out_dir, follow)
    run_stream(
        raw_bars_df.filter(F.col("trade_date") >= start), process_batch, out_dir, follow
    )
    return features_table.read().drop("revision")


def stream_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    follow: Follow | None = None,
) -> DataFrame:
    """Maintain each symbol's next-day forecast in the ``forecasts`` table, as of that symbol's latest bar.

    A symbol's latest date never decreases, so the ``recent`` table only needs to retain the 150 days before it.
    Models and scalers are snapshotted at startup, and each batch reads only those for its own symbols.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_forecast")
    models_table = upkeep.open_pairs(spark, data_dir, out_dir)
    recent_table = KeyedTable(
        spark, f"{out_dir}/recent", _RECENT_SCHEMA, ["symbol"], ordered_by="symbol"
    )
    forecasts_table = KeyedTable(
        spark, f"{out_dir}/forecasts", _FORECAST_SCHEMA, ["symbol"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_bars_df = recent_table.matching(batch_df).select(F.inline("bars"))
        recent_table.upsert(
            _collect_recent_bars(batch_df.unionByName(stored_bars_df)), batch_id
        )
        changes_df = recent_table.changed_after(forecasts_table.revision)
        forecasts_df = _forecast_next_day(changes_df, models_table.matching(changes_df))
        forecasts_table.upsert(
            forecasts_df, recent_table.revision, delete_if=F.col("last_date").isNull()
        )

    run_stream(
        read_stream(spark, data_dir, "daily_bars", out_dir, follow),
        process_batch,
        out_dir,
        follow,
    )
    return forecasts_table.read().drop("revision")


def _collect_recent_bars(raw_bars_df: DataFrame) -> DataFrame:
    """Collect each symbol's deduplicated bars within the forecast lookback window of its latest date (at most 151)."""
    age_days = F.datediff(
        F.max("trade_date").over(Window.partitionBy("symbol")), "trade_date"
    )
    recent_df = (
        deduplicate_bars(raw_bars_df)
        .withColumn("age", age_days)
        .filter(F.col("age") <= FORECAST_LOOKBACK_DAYS)
    )
    return recent_df.groupBy("symbol").agg(
        F.collect_list(F.struct(*raw_bars_df.columns)).alias("bars")
    )


def _forecast_next_day(recent_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return one forecast row per symbol in ``recent_df``, with nulls for symbols that cannot be forecast."""
    forecasts_df = forecast_prices(
        recent_df.select(F.inline("bars")), models_df, models_df, days_ahead=1
    ).withColumns(
        {
            "forecast_date": weekday_after(F.col("last_date"), F.lit(1)),
            "predicted_price": F.col("predicted_prices")[0],
        }
    )
    return recent_df.select("symbol").join(forecasts_df, "symbol", "left")
