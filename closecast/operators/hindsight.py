"""Point-in-time price history at each download, compared with the latest data for the same dates.

Version lookups are partitioned by symbol and date, and feature computation by download. Nothing is grouped by symbol
alone, so a frequently downloaded symbol is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.constants import BAR_FIELDS, BAR_KEY, CLOSE_INDEX, FEATURES
from closecast.execution import estimate_num_partitions
from closecast.operators.bars import nullify_non_finite_prices, cumulative_frame
from closecast.operators.features import is_complete, with_features
from closecast.operators.keyed import find_hot_keys, salted_left_join
from closecast.operators.scaling import scale_row_array, inverse_scale
from closecast.operators.scoring import own_network
from closecast.operators.series import window_length

DOWNLOAD_KEY_COLUMNS = ("symbol", "fetched_at")
VIEWS = ("known", "final")

# A symbol with at least this many downloads is scored by many tasks, each of which needs a copy of its network.
_HOT_SYMBOL_DOWNLOADS = 256


def _versions_by_download(downloads: DataFrame, days: int) -> DataFrame:
    """Return each bar in a download's last ``days`` as ``known`` at fetch time, if at all, and in its ``final`` version.

    This is an as-of join. Each download generates one lookup row per date, and the lookups are sorted together with
    the bar's versions, so duplicate versions are harmless. The overall date range is collected first so that the
    filter can be pushed down to the scan.
    """
    fetch_date = F.col("fetched_at").cast("date")
    date_range = downloads.agg(
        F.min(F.unix_date(fetch_date)) - days, F.max(F.unix_date(fetch_date))
    ).first()
    in_range = F.col("trade_date").between(
        *(F.date_from_unix_date(F.lit(bound)) for bound in date_range)
    )
    versions = nullify_non_finite_prices(downloads.filter(in_range))
    bar_versions = versions.select(
        *BAR_KEY, "fetched_at", F.struct(*BAR_FIELDS).alias("bar")
    )

    day_offsets = (
        downloads.select(*DOWNLOAD_KEY_COLUMNS)
        .distinct()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days))))
    )
    lookups = day_offsets.select(
        *DOWNLOAD_KEY_COLUMNS, F.date_sub(fetch_date, "age").alias("trade_date")
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("fetched_at", F.isnull("bar"))
    frames = cumulative_frame(bar_window), bar_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_by_view = {
        view: F.last("bar", ignorenulls=True).over(frame)
        for view, frame in zip(VIEWS, frames)
    }
    merged = bar_versions.unionByName(lookups, allowMissingColumns=True).withColumns(
        latest_by_view
    )
    return merged.filter("bar IS NULL AND final IS NOT NULL").drop("bar")


def point_in_time_histories(downloads: DataFrame, days: int) -> DataFrame:
    """Return one row per download with a known bar in its last ``days``, holding both views up to its ``last_date``.

    ``n_late`` counts the bars with no version available at fetch time, and ``n_revised`` those revised afterwards.
    Each view has its close on the last date and its complete feature rows, computed from that view's bars only.
    """
    bars = _versions_by_download(downloads, days).repartition(
        estimate_num_partitions(downloads), *DOWNLOAD_KEY_COLUMNS
    )
    last_known_date = F.max(F.when(F.isnotnull("known"), F.col("trade_date"))).over(
        Window.partitionBy(*DOWNLOAD_KEY_COLUMNS)
    )
    views = F.explode(
        F.create_map(*(col for view in VIEWS for col in (F.lit(view), F.col(view))))
    )
    bars_by_view = (
        bars.withColumn("last_date", last_known_date)
        .filter("trade_date <= last_date")
        .select("*", views.alias("view", "bar"))
    )
    features = with_features(
        bars_by_view.filter("bar IS NOT NULL").select("*", "bar.*"),
        "fetched_at",
        "view",
    )

    def view_aggregates(view: str) -> list[Column]:
        in_view = F.col("view") == view
        row = F.struct("trade_date", F.array(*FEATURES).alias("values"))
        close = F.max(
            F.when(
                in_view & (F.col("trade_date") == F.col("last_date")),
                F.col("close_price"),
            )
        )
        complete_rows = F.sort_array(
            F.collect_list(F.when(in_view & is_complete(), row))
        )["values"]
        return [close.alias(f"{view}_close"), complete_rows.alias(f"{view}_rows")]

    return features.groupBy(*DOWNLOAD_KEY_COLUMNS, "last_date").agg(
        F.count_if(F.isnull("known")).alias("n_late"),
        F.count_if(F.col("bar") != F.col("final")).alias("n_revised"),
        *(column for view in VIEWS for column in view_aggregates(view)),
    )


def _join_model_scaler_pairs(
    histories: DataFrame, model_scaler_pairs: DataFrame
) -> DataFrame:
    """Inner-join histories to their network and scaler, trimming them to the longest input window before the shuffle."""
    max_window_length = model_scaler_pairs.agg(F.max(window_length())).first()[0] or 0

    def trim_to_window(col_name: str) -> Column:
        return F.slice(
            col_name,
            F.greatest(F.array_size(col_name) - max_window_length, F.lit(0)) + 1,
            F.array_size(col_name),
        )

    hot_symbols = find_hot_keys(histories, "symbol", _HOT_SYMBOL_DOWNLOADS).withColumn(
        "is_hot", F.lit(True)
    )
    trimmed = histories.withColumns(
        {f"{view}_rows": trim_to_window(f"{view}_rows") for view in VIEWS}
    )
    flagged = trimmed.join(hot_symbols, "symbol", "left").withColumn(
        "hot_at", F.when(F.col("is_hot"), F.col("fetched_at"))
    )
    return salted_left_join(
        flagged, model_scaler_pairs, ["symbol"], spread_by="hot_at"
    ).filter(F.isnotnull("weights"))


def forecast_both_views(
    histories: DataFrame, model_scaler_pairs: DataFrame
) -> DataFrame:
    """Forecast the next close from each view of the stored ``point_in_time_histories`` output.

    A view without a full input window gets a null forecast. ``model_scaler_pairs`` holds each symbol's usable network
    and scaler. ``direction_flipped`` is true when exactly one of the two forecasts predicts a rise.
    """
    n_rows = {view: F.array_size(f"{view}_rows") for view in VIEWS}
    has_window = {view: n_rows[view] >= window_length() for view in VIEWS}
    window_ends = {"known": n_rows["known"], "final": n_rows["known"] + n_rows["final"]}
    window_starts = F.array_compact(
        F.array(
            *(
                F.when(has_window[view], window_ends[view] - window_length())
                for view in VIEWS
            )
        )
    )
    scaled = _join_model_scaler_pairs(histories, model_scaler_pairs).withColumn(
        "inputs", scale_row_array(F.concat("known_rows", "final_rows"))
    )
    prices = {
        f"{view}_price": F.when(
            has_window[view], inverse_scale(F.element_at("outputs", index), CLOSE_INDEX)
        )
        for view, index in zip(VIEWS, (1, -1))
    }
    return (
        scaled.withColumn("outputs", own_network(window_starts))
        .withColumns(prices)
        .select(
            *DOWNLOAD_KEY_COLUMNS,
            "last_date",
            "n_late",
            "n_revised",
            "known_close",
            "final_close",
            *prices,
            F.expr("(known_price > known_close) != (final_price > final_close)").alias(
                "direction_flipped"
            ),
        )
    )
