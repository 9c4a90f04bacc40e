"""Validate forecast requests and build their responses, each as of its request date.

The operators take one row per request. Regardless of request volume, features are computed once per symbol and
inference runs once per symbol and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.constants import FORECAST_LOOKBACK_DAYS, MAX_DAYS_AHEAD
from closecast.execution import estimate_num_partitions
from closecast.operators.bars import (
    symbol_date_window,
    deduplicate_bars,
    cumulative_frame,
)
from closecast.operators.features import WARM_UP_BARS, is_complete, with_features
from closecast.operators.forecasting import (
    OK,
    forecast_status,
    with_dates_and_band,
    with_steps,
)
from closecast.operators.keyed import salted_left_join
from closecast.operators.models import with_network
from closecast.operators.scaling import scale, to_price
from closecast.operators.scoring import own_network
from closecast.operators.series import series_aggregates, window_length

ACCEPTED = "accepted"
DEFAULT_DAYS_AHEAD = 1

RESPONSE_SCHEMA = (
    "request_id bigint, step int, symbol string, days_ahead int, status string, forecast_date date, "
    "current_price double, predicted_price double, lower_price double, upper_price double"
)


def with_default_horizon(requests: DataFrame) -> DataFrame:
    """Fill missing horizons with the default and flag those requests as ``defaulted``."""
    days_ahead = F.col("days_ahead")
    return requests.select(
        "request_id",
        "symbol",
        "requested_at",
        F.coalesce(days_ahead, F.lit(DEFAULT_DAYS_AHEAD)).alias("days_ahead"),
        days_ahead.isNull().alias("defaulted"),
    )


def _horizon_is_valid() -> Column:
    return F.col("days_ahead").between(1, MAX_DAYS_AHEAD)


def _known_symbols(downloads: DataFrame) -> DataFrame:
    return downloads.select("symbol").distinct().withColumn("known", F.lit(True))


def _request_status() -> Column:
    status = (
        F.when(~_horizon_is_valid(), "bad_horizon")
        .when(F.col("known"), ACCEPTED)
        .otherwise("unknown_symbol")
    )
    return status.alias("status")


def check_requests(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Label each request ``accepted``, ``bad_horizon`` or ``unknown_symbol``. Values are not trimmed or clamped."""
    with_defaults = with_default_horizon(requests)
    joined = salted_left_join(
        with_defaults, _known_symbols(downloads), ["symbol"], spread_by="request_id"
    )
    return joined.select(*with_defaults.columns, _request_status())


def requested_horizons(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the distinct ``symbol`` and ``days_ahead`` pairs, with the ``status`` that ``check_requests`` assigns."""
    pairs = (
        requests.select("symbol", "days_ahead").fillna(DEFAULT_DAYS_AHEAD).distinct()
    )
    return pairs.join(_known_symbols(downloads), "symbol", "left").select(
        *pairs.columns, _request_status()
    )


def build_responses(
    requests: DataFrame, downloads: DataFrame, models: DataFrame, scalers: DataFrame
) -> DataFrame:
    """Return one row per request with its ``status`` and, if that is ``ok``, the response payload columns."""
    dated_requests = with_default_horizon(requests).withColumn(
        "run_date", F.col("requested_at").cast("date")
    )
    valid_requests = dated_requests.filter(_horizon_is_valid())
    request_days = valid_requests.groupBy("symbol", "run_date").agg(
        F.max("days_ahead").alias("steps")
    )
    forecasts = _forecast_days(
        request_days, _get_required_bars(valid_requests, downloads), models, scalers
    )
    joined = salted_left_join(
        dated_requests, forecasts, ["symbol", "run_date"], spread_by="request_id"
    )

    # If a symbol has a model and a scaler, each of its request dates matches a forecast row, even without bars.
    has_model = F.col("has_bars").isNotNull()
    status = forecast_status(has_model, F.col("has_bars"), F.col("has_window"))
    with_status = joined.withColumn(
        "status", F.when(_horizon_is_valid(), status).otherwise("bad_horizon")
    )
    is_ok = F.col("status") == OK
    return with_dates_and_band(
        with_status.select(
            "request_id",
            "symbol",
            "days_ahead",
            "status",
            "last_date",
            F.when(is_ok, F.col("current_price")).alias("current_price"),
            F.when(is_ok, F.slice("prices", 1, F.col("days_ahead"))).alias(
                "predicted_prices"
            ),
        )
    )


def explode_response_steps(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per forecast step. A rejected request gets a single row with step 0."""
    return with_steps(responses, keep_empty=True).select(
        "request_id",
        "step",
        "symbol",
        "days_ahead",
        "status",
        "forecast_date",
        "current_price",
        "predicted_price",
        "lower_price",
        "upper_price",
    )


def _get_required_bars(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the latest version of each bar the requests may need. The date range is collected first for pushdown."""
    epoch_day = F.unix_date("run_date")
    date_range = requests.agg(
        F.min(epoch_day) - FORECAST_LOOKBACK_DAYS, F.max(epoch_day)
    ).first()
    in_range = F.col("trade_date").between(
        *(F.date_from_unix_date(F.lit(bound)) for bound in date_range)
    )
    return deduplicate_bars(downloads.filter(in_range)).join(
        requests.select("symbol").distinct(), "symbol", "left_semi"
    )


def _build_timeline(request_days: DataFrame, bars: DataFrame) -> DataFrame:
    """Union each symbol's feature rows and request dates into one timeline, adding the as-of state to each request date.

    A forecast may use only its last 150 days of bars. A feature row is the same whichever date range it is computed
    from, as long as the range includes the bars it depends on. So a request date has a full input window if and only
    if the oldest complete row in that window depends on no bar before the lookback period.
    """
    depends_from = F.when(
        is_complete(), F.lag("trade_date", WARM_UP_BARS).over(symbol_date_window())
    )
    n_partitions = estimate_num_partitions(bars)
    feature_rows = with_features(bars.repartition(n_partitions, "symbol")).withColumn(
        "depends_from", depends_from
    )
    request_rows = request_days.repartition(n_partitions, "symbol").withColumn(
        "trade_date", F.col("run_date")
    )
    merged = feature_rows.unionByName(request_rows, allowMissingColumns=True)

    is_request = F.col("run_date").isNotNull()
    timeline_window = Window.partitionBy("symbol").orderBy(
        "trade_date", F.asc_nulls_first("run_date")
    )
    latest_bar = F.last(
        F.when(~is_request, F.struct("trade_date", "close_price")), True
    ).over(cumulative_frame(timeline_window))
    lookback_start = F.date_sub("run_date", FORECAST_LOOKBACK_DAYS)
    as_of_state = F.struct(
        F.coalesce(latest_bar["trade_date"] >= lookback_start, F.lit(False)).alias(
            "has_bars"
        ),
        "run_date",
        latest_bar["trade_date"].alias("last_date"),
        latest_bar["close_price"].alias("current_price"),
        F.count("depends_from")
        .over(cumulative_frame(timeline_window))
        .cast("int")
        .alias("n_rows"),
    )
    return merged.withColumn("day", F.when(is_request, as_of_state))


def _forecast_days(
    request_days: DataFrame, bars: DataFrame, models: DataFrame, scalers: DataFrame
) -> DataFrame:
    """Return one row per request date of each symbol with a model and scaler, with ``prices`` if it has a full window."""
    series = (
        scale(_build_timeline(request_days, bars), scalers)
        .groupBy("symbol", "close_min", "close_range")
        .agg(
            F.collect_list("day").alias("days"),
            F.sort_array(F.collect_list("depends_from")).alias("oldest_bars"),
            F.max("steps").alias("steps"),
            *series_aggregates(include=F.col("depends_from").isNotNull()),
        )
    )

    def with_window(day: Column) -> Column:
        start = day["n_rows"] - window_length()
        has_window = F.get("oldest_bars", start) >= F.date_sub(
            day["run_date"], FORECAST_LOOKBACK_DAYS
        )
        return F.struct(
            has_window.eqNullSafe(True).alias("has_window"),
            start.alias("start"),
            day.alias("day"),
        )

    # Days with a full window sort first, so the n-th day maps to the n-th slice of predictions.
    ordered = with_network(series, models).withColumn(
        "days", F.sort_array(F.transform("days", with_window), asc=False)
    )
    window_starts = F.filter("days", lambda day: day["has_window"])["start"]
    scored = ordered.withColumn("paths", own_network(window_starts, F.col("steps")))

    def with_prices(day: Column, index: Column) -> Column:
        predictions = F.slice("paths", index * F.col("steps") + 1, F.col("steps"))
        return day.withField("prices", F.transform(predictions, to_price))

    forecasts = scored.select("symbol", F.inline(F.transform("days", with_prices)))
    return forecasts.select("symbol", "has_window", "prices", "day.*")
