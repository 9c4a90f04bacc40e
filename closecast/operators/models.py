"""Validation, joins and catalog metadata for stored models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.constants import N_FEATURES
from closecast.execution import estimate_num_partitions
from closecast.functions.numeric import finite_or_null, is_finite_array
from closecast.operators.scaling import scaler_is_usable
from closecast.operators.series import window_length

NETWORK_COLUMNS = ("units_1", "units_2", "window_rows", "weights")
METRIC_NAMES = ("mae", "rmse", "mape")

# Two LSTM layers, each followed by dropout, and the output layer.
N_LAYERS = 5


def expected_weight_count() -> Column:
    """Return the number of weights implied by a network's layer sizes."""
    units_1 = F.col("units_1").cast("double")
    units_2 = F.col("units_2").cast("double")
    return (
        4 * units_1 * (N_FEATURES + units_1 + 1)
        + 4 * units_2 * (units_1 + units_2 + 1)
        + units_2
        + 1
    )


def model_is_usable() -> Column:
    """Check that layer sizes and window length are positive and the weights are finite and of the expected count."""
    has_positive_sizes = (
        (F.col("units_1") > 0) & (F.col("units_2") > 0) & (window_length() > 0)
    )
    return is_finite_array("weights", expected_weight_count()) & has_positive_sizes


def with_network(df: DataFrame, models: DataFrame) -> DataFrame:
    """Join each symbol's usable network to its single row in ``df``, dropping symbols without one.

    Weights are large. A sort-merge join streams them and does not reshuffle rows already partitioned by symbol.
    """
    usable_models = models.filter(model_is_usable()).select("symbol", *NETWORK_COLUMNS)
    return df.drop("window_rows").join(
        usable_models.withColumn("window_rows", window_length()).hint("merge"), "symbol"
    )


def with_shared_network(df: DataFrame, model: DataFrame) -> DataFrame:
    """Join the single-row ``model`` to every symbol's row by shuffling a copy of it to each task."""
    n_copies = estimate_num_partitions(df)
    replicated = model.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
    )
    salted = df.drop("window_rows").withColumn(
        "copy", F.pmod(F.hash("symbol"), F.lit(n_copies))
    )
    return salted.join(replicated.hint("merge"), "copy")


def usable_model_scaler_pairs(models: DataFrame, scalers: DataFrame) -> DataFrame:
    """Return the symbols whose model and scaler are both usable. The result can be used in place of either table."""
    return with_network(scalers.filter(scaler_is_usable()), models)


def symbol_inventory(
    downloads: DataFrame, models: DataFrame, scalers: DataFrame
) -> DataFrame:
    """List every symbol in the three tables. ``has_model`` and ``has_scaler`` are false if absent or unusable."""
    stored_models = models.select(
        "symbol",
        model_is_usable().alias("model_usable"),
        window_length().alias("window_rows"),
        F.array_size("weights").cast("bigint").alias("total_params"),
        *(finite_or_null(f"metrics.{name}").alias(name) for name in METRIC_NAMES),
    )
    combined = (
        downloads.select("symbol")
        .unionByName(stored_models, allowMissingColumns=True)
        .unionByName(
            scalers.select("symbol", scaler_is_usable().alias("scaler_usable")),
            allowMissingColumns=True,
        )
    )
    per_symbol = combined.groupBy("symbol").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    flags = {
        f"has_{artifact}": F.col(f"{artifact}_usable").eqNullSafe(True)
        for artifact in ("model", "scaler")
    }
    return per_symbol.withColumns(flags)


def find_unservable_symbols(
    downloads: DataFrame, models: DataFrame, scalers: DataFrame
) -> DataFrame:
    """Return the symbols that cannot be scored, with model and scaler each labeled usable, unusable or absent."""

    def artifact_status(artifact: str) -> Column:
        is_usable = F.col(f"{artifact}_usable")
        return (
            F.when(is_usable, "usable")
            .when(~is_usable, "unusable")
            .otherwise("absent")
            .alias(artifact)
        )

    unservable = symbol_inventory(downloads, models, scalers).filter(
        ~(F.col("has_model") & F.col("has_scaler"))
    )
    return unservable.select(
        "symbol", artifact_status("model"), artifact_status("scaler")
    )


def build_model_catalog(
    downloads: DataFrame, models: DataFrame, scalers: DataFrame
) -> DataFrame:
    """Return each symbol's model load status and, for loaded models, the architecture and saved metrics."""
    is_loaded = F.col("has_model") & F.col("has_scaler")
    return symbol_inventory(downloads, models, scalers).select(
        "symbol",
        is_loaded.alias("model_loaded"),
        F.when(is_loaded, "healthy").otherwise("unhealthy").alias("status"),
        F.when(is_loaded, F.col("window_rows")).alias("sequence_length"),
        F.when(is_loaded, N_LAYERS).alias("n_layers"),
        *(
            F.when(is_loaded, F.col(name)).alias(name)
            for name in ("total_params", *METRIC_NAMES)
        ),
    )
