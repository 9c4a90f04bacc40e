"""Jobs that prepare training data from raw bars: features, scalers, splits and windows."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closecast.constants import (
    BAR_KEY,
    DEFAULT_TARGET,
    HISTORY_START,
    RUN_DATE,
    SCALED_FEATURES,
    TRAIN_SHARE,
    VAL_SHARE,
)
from closecast.execution import (
    cached,
    computed,
    run_concurrently,
    repartition_by_symbol,
)
from closecast.model.settings import Windowing
from closecast.operators import profile
from closecast.operators.bars import (
    forward_fill_with_counts,
    get_earliest_rows,
    partition_downloads_by_symbol,
    get_bar_history,
)
from closecast.operators.features import training_features
from closecast.operators.scaling import bounds_by_feature, fit_bounds, scale
from closecast.operators.series import SERIES_SCHEMA, pack_series
from closecast.operators.splits import (
    SPLITS,
    TRAIN,
    in_split,
    split_summary,
    with_split,
)
from closecast.operators.targets import check_targets
from closecast.operators.windows import cut_windows, window_checksum
from closecast.plans.ingest import read_history
from closecast.sources.files import read_csv, save_csv, save_parquet
from closecast.sources.folders import resolve_output_folder
from closecast.sources.tables import FEATURE_SCHEMA, Symbols, read_table

# Consecutive windows overlap, but compression only exploits that within a page, so use large pages.
# Windows are all distinct, so dictionary encoding does not help.
_WINDOW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size": 8 * 2**20,
    "parquet.enable.dictionary#x": False,
}


def read_features(
    spark: SparkSession,
    data_dir: str,
    start: date,
    run_date: date,
    symbols: Symbols = None,
) -> DataFrame:
    """Return the training features for the full price history, partitioned by symbol."""
    return training_features(
        repartition_by_symbol(read_history(spark, data_dir, start, run_date, symbols))
    )


def _read_partitioned_history(
    spark: SparkSession, data_dir: str, start: date, run_date: date, symbols: Symbols
) -> DataFrame:
    """Like ``read_history``, but partitioned by symbol for write-heavy jobs. Rescans the input to avoid a shuffle."""
    return get_bar_history(
        partition_downloads_by_symbol(
            read_table(spark, data_dir, "daily_bars", symbols)
        ),
        start,
        run_date,
    )


def filled_bars(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Forward-fill missing prices and volume, and count the filled values in each bar."""
    return forward_fill_with_counts(read_history(spark, data_dir, start, run_date))


def feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
    symbols: Symbols = None,
) -> DataFrame:
    """Forward-fill bars, compute the ten daily features per symbol, and write them to ``features``.

    The features are unscaled and written as gzipped CSV.
    """
    out_dir = resolve_output_folder(spark, out_dir, "feature_table")
    features = training_features(
        _read_partitioned_history(spark, data_dir, start, run_date, symbols)
    )
    return save_csv(features, f"{out_dir}/features", gzip=True)


def fit_scalers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Fit each symbol's scaler on all its feature rows, write it to ``scalers``, and return the bounds per feature."""
    out_dir = resolve_output_folder(spark, out_dir, "fit_scalers")
    scalers = fit_bounds(read_features(spark, data_dir, start, run_date))
    return bounds_by_feature(save_parquet(scalers, f"{out_dir}/scalers"))


def first_scaled_rows(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Preview the model input: each symbol's first ``count`` feature rows, scaled with newly fitted scalers."""
    features = read_features(spark, data_dir, start, run_date)
    scaled = scale(get_earliest_rows(features, count), fit_bounds(features))
    return scaled.select("symbol", "row_no", "trade_date", *SCALED_FEATURES)


def train_only_scaling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
    train_share: float = TRAIN_SHARE,
    val_share: float = VAL_SHARE,
) -> DataFrame:
    """Split the features and scale them with bounds fitted on the training split only, to avoid data leakage.

    Writes the split features to ``features`` and the bounds to ``scalers``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "train_only_scaling")
    features = read_features(spark, data_dir, start, run_date)
    split_features = save_parquet(
        with_split(features, train_share, val_share), f"{out_dir}/features"
    )
    scalers = save_parquet(
        fit_bounds(split_features.filter(in_split(TRAIN))), f"{out_dir}/scalers"
    )
    return scale(split_features, scalers).select(
        *BAR_KEY, "split_name", *SCALED_FEATURES
    )


def collect_and_preprocess(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
    windowing: Windowing = Windowing(),
    symbols: Symbols = None,
) -> DataFrame:
    """Run the full preparation pipeline on a single load of the downloads, and summarise each symbol's three splits.

    Writes ``raw_bars`` and ``features`` as gzipped CSV, and ``profile``, ``return_histogram``, ``box_statistics``,
    ``chart_series``, ``scalers`` and ``splits`` as Parquet.
    """
    out_dir = resolve_output_folder(spark, out_dir, "collect_and_preprocess")
    with (
        computed(
            _read_partitioned_history(spark, data_dir, start, run_date, symbols)
        ) as bars,
        computed(training_features(bars)) as features,
    ):

        def scale_and_split() -> DataFrame:
            scalers = save_parquet(fit_bounds(features), f"{out_dir}/scalers")
            return save_parquet(
                split_summary(bars, scale(features, scalers), windowing),
                f"{out_dir}/splits",
            )

        summary, *_ = run_concurrently(
            spark,
            scale_and_split,
            lambda: save_csv(bars, f"{out_dir}/raw_bars", gzip=True),
            lambda: save_csv(features, f"{out_dir}/features", gzip=True),
            lambda: save_parquet(
                profile.describe_bars(bars, gathered=True), f"{out_dir}/profile"
            ),
            lambda: save_parquet(
                profile.return_distribution(bars), f"{out_dir}/return_histogram"
            ),
            lambda: save_parquet(
                profile.box_statistics(bars, gathered=True), f"{out_dir}/box_statistics"
            ),
            lambda: save_parquet(
                profile.chart_points(bars, gathered=True), f"{out_dir}/chart_series"
            ),
        )
    return summary


def split_series(
    features: DataFrame, scalers: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Build one scaled series per symbol and split, so that no window crosses a split boundary."""
    split_features = with_split(features, windowing.train_share, windowing.val_share)
    return pack_series(
        scale(split_features, scalers), "split_name", window_rows=windowing.window_rows
    )


def _fit_and_split_series(
    features: DataFrame, out_dir: str, windowing: Windowing
) -> DataFrame:
    return split_series(
        features, save_parquet(fit_bounds(features), f"{out_dir}/scalers"), windowing
    )


def store_series(
    features: DataFrame, out_dir: str, windowing: Windowing = Windowing()
) -> DataFrame:
    """Fit ``scalers`` and write the scaled ``series``, the compact form of the training data, partitioned by split."""
    with cached(features):
        return save_parquet(
            _fit_and_split_series(features, out_dir, windowing),
            f"{out_dir}/series",
            "split_name",
        )


def read_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the series that ``store_series`` wrote to ``out_dir``."""
    return spark.read.schema(f"{SERIES_SCHEMA}, split_name string").parquet(
        f"{out_dir}/series"
    )


def store_windows(
    spark: SparkSession,
    features_dir: str,
    out_dir: str,
    windowing: Windowing = Windowing(),
    target: str = DEFAULT_TARGET,
    keep_series: bool = True,
) -> DataFrame:
    """Fit ``scalers`` on a saved feature CSV, and materialise every window in ``windows``, partitioned by split.

    If ``keep_series`` is true, also write the same values in the compact format of ``store_series``.
    """
    with cached(
        repartition_by_symbol(read_csv(spark, features_dir, FEATURE_SCHEMA))
    ) as features:
        series = _fit_and_split_series(features, out_dir, windowing)
        if keep_series:
            save_parquet(series, f"{out_dir}/series", "split_name")

        # Write each split separately: a partitioned write would sort the windows, which are 60x the size of the series.
        def write_split(split_name: str) -> None:
            writer = cut_windows(
                series.filter(in_split(split_name)), target
            ).write.options(**_WINDOW_WRITE_OPTIONS)
            writer.parquet(
                f"{out_dir}/windows/split_name={split_name}", mode="overwrite"
            )

        run_concurrently(
            spark, *(partial(write_split, split_name) for split_name in SPLITS)
        )
    return spark.read.parquet(f"{out_dir}/windows")


def training_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
    windowing: Windowing = Windowing(),
    symbols: Symbols = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Write the features and all windows with their targets, and return each window's metadata and checksum."""
    check_targets([target])
    out_dir = resolve_output_folder(spark, out_dir, "training_windows")
    feature_table(spark, data_dir, out_dir, start, run_date, symbols)
    windows = store_windows(
        spark, f"{out_dir}/features", out_dir, windowing, target, keep_series=False
    )
    checksum = window_checksum("x", windowing.window_rows).alias("x_checksum")
    return windows.select(
        "symbol",
        "target_date",
        "split_name",
        "window_start",
        "window_end",
        "y",
        checksum,
    )
