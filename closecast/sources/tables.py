"""Input tables. Each is a file or folder at ``<data_dir>/<name>.parquet`` and is read with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closecast.sources.files import save_parquet

# The symbols a job should process; None means all symbols.
Symbols = Sequence[str] | None

BAR_SCHEMA = (
    "symbol string, trade_date date, "
    "open_price double, high_price double, low_price double, close_price double, volume bigint"
)
FEATURE_SCHEMA = f"{BAR_SCHEMA}, daily_return double, price_range double, ma_7 double, ma_21 double, volatility double"
NETWORK_SCHEMA = "saved_at timestamp_ntz, units_1 int, units_2 int, weights array<float>, window_rows int"
BOUNDS_SCHEMA = "feature_min array<double>, feature_max array<double>"

# A model for an arbitrary target feature, with the metadata needed for evaluation and inference.
TARGET_MODEL_SCHEMA = f"symbol string, target_name string, {NETWORK_SCHEMA}, train_share double, val_share double, {BOUNDS_SCHEMA}"

SCHEMAS = {
    "daily_bars": f"{BAR_SCHEMA}, fetched_at timestamp_ntz",
    "vendor_files": "file_id bigint, symbol string, fetched_at timestamp_ntz, body string",
    "symbol_models": f"symbol string, {NETWORK_SCHEMA}, metrics struct<mae: double, rmse: double, mape: double>",
    "pooled_models": f"model_name string, {NETWORK_SCHEMA}",
    "scalers": f"symbol string, {BOUNDS_SCHEMA}",
    "epoch_log": "run_id bigint, symbol string, epoch int, loss double, mae double, val_loss double, val_mae double",
    "forecast_requests": "request_id bigint, symbol string, days_ahead int, requested_at timestamp_ntz",
    "forecast_responses": "response_id bigint, served_at timestamp_ntz, status_code int, body string",
    "prediction_log": "symbol string, target_date date, predicted_price double, scored_at timestamp_ntz",
    "probe_readings": (
        "service string, sampled_at timestamp_ntz, kind string, "
        "status_code int, response_time_ms double, error_text string, "
        "cpu_percent double, memory_percent double, disk_percent double, received_at timestamp_ntz"
    ),
    "probe_log": "log_id bigint, line_no bigint, service string, line_text string",
}


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimiser eliminate the joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, symbols: Symbols = None
) -> DataFrame:
    """Read a raw input table. Deduplication and validation are left to the operators."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))


def save_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write ``df`` as the input table ``name`` for ``read_table``, keeping only the columns in that table's schema."""
    save_parquet(
        df.select(StructType.fromDDL(SCHEMAS[name]).names), table_path(data_dir, name)
    )


def read_serving_tables(
    spark: SparkSession, data_dir: str, symbols: Symbols = None
) -> tuple[DataFrame, ...]:
    """Read the inputs shared by all jobs that use stored models: raw bars, per-symbol models and scalers."""
    return tuple(
        read_table(spark, data_dir, name, symbols)
        for name in ("daily_bars", "symbol_models", "scalers")
    )
