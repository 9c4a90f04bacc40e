"""Streaming jobs over forecast requests and logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions.metrics import confusion_matrix_counts
from closecast.functions.numeric import is_finite
from closecast.operators.bars import deduplicate_bars
from closecast.operators.evaluation import with_grade, with_previous_close
from closecast.operators.keyed import merge_totals, get_latest_versions
from closecast.operators.requests import (
    RESPONSE_SCHEMA,
    build_responses,
    explode_response_steps,
)
from closecast.plans.upkeep import open_pairs
from closecast.sources.folders import resolve_output_folder
from closecast.sources.stored_table import AppendTable, KeyedTable
from closecast.sources.tables import SCHEMAS, read_table
from closecast.streaming.runner import Follow, read_stream, run_stream

_DAY_KEY = ["symbol", "target_date"]
_CLOSE_SCHEMA = (
    "symbol string, target_date date, current_price double, actual_price double"
)
_PREDICTION_SCHEMA = f"{SCHEMAS['prediction_log']}, withdrawn_price double"
_SCORE_SCHEMA = "symbol string, n_total bigint, tn bigint, fp bigint, fn bigint, tp bigint, direction_accuracy double, grade string"


def stream_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    follow: Follow | None = None,
) -> DataFrame:
    """Deduplicate requests and append each one's forecast or rejection to the ``answers`` table exactly once."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_requests")
    raw_bars_df = read_table(spark, data_dir, "daily_bars")
    models_table = open_pairs(spark, data_dir, out_dir)
    requests_table = AppendTable(
        spark,
        f"{out_dir}/requests",
        SCHEMAS["forecast_requests"],
        ["request_id"],
        "request_id",
    )
    responses_table = AppendTable(
        spark, f"{out_dir}/answers", RESPONSE_SCHEMA, ["request_id", "step"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_table.append(requests_table.unseen(batch_df), batch_id)
        pending_df = requests_table.changed_after(responses_table.revision)
        models_df = models_table.matching(pending_df)
        responses_table.append(
            explode_response_steps(
                build_responses(pending_df, raw_bars_df, models_df, models_df)
            ),
            requests_table.revision,
        )

    run_stream(
        read_stream(spark, data_dir, "forecast_requests", out_dir, follow),
        process_batch,
        out_dir,
        follow,
    )
    return responses_table.read().drop("revision")


def stream_direction_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    follow: Follow | None = None,
) -> DataFrame:
    """Maintain each symbol's confusion matrix, direction accuracy and grade in the ``scores`` table.

    A newer prediction for the same day replaces the earlier one, even if it has no price. Closing prices are
    snapshotted once, when the stream first starts.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_direction_accuracy")
    closes_table = AppendTable(
        spark, f"{out_dir}/closes", _CLOSE_SCHEMA, _DAY_KEY, ordered_by="target_date"
    )
    predictions_table = KeyedTable(
        spark,
        f"{out_dir}/predictions",
        _PREDICTION_SCHEMA,
        _DAY_KEY,
        ordered_by="target_date",
    )
    scores_table = KeyedTable(spark, f"{out_dir}/scores", _SCORE_SCHEMA, ["symbol"])
    closes_table.append(
        _get_actual_closes(read_table(spark, data_dir, "daily_bars")), revision=0
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_table.upsert(
            _get_prediction_updates(batch_df, predictions_table.matching(batch_df)),
            batch_id,
        )
        changes_df = predictions_table.changed_after(scores_table.revision)
        deltas_df = _compute_confusion_deltas(
            changes_df.join(closes_table.matching(changes_df), _DAY_KEY)
        )
        totals_df = with_grade(
            merge_totals(deltas_df, scores_table.matching(changes_df), ["symbol"])
        )
        scores_table.upsert(
            totals_df, predictions_table.revision, delete_if=F.col("n_total") == 0
        )

    run_stream(
        read_stream(spark, data_dir, "prediction_log", out_dir, follow),
        process_batch,
        out_dir,
        follow,
    )
    return scores_table.read().drop("revision")


def _get_prediction_updates(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the predictions that are new or newer than the stored ones. ``withdrawn_price`` is the replaced price."""
    previous_df = stored_df.selectExpr(
        *_DAY_KEY, "scored_at AS withdrawn_at", "predicted_price AS withdrawn_price"
    )
    joined_df = get_latest_versions(batch_df, _DAY_KEY, "scored_at").join(
        previous_df, _DAY_KEY, "left"
    )
    return joined_df.filter(
        F.col("withdrawn_at").isNull() | (F.col("scored_at") > F.col("withdrawn_at"))
    )


def _compute_confusion_deltas(changes_df: DataFrame) -> DataFrame:
    """Compute per-symbol confusion matrix deltas, weighting new predictions +1 and retracted ones -1."""
    stacked = F.stack(
        F.lit(2), "predicted_price", F.lit(1), "withdrawn_price", F.lit(-1)
    )
    weighted_df = changes_df.select(
        "symbol",
        "current_price",
        "actual_price",
        stacked.alias("predicted_price", "weight"),
    )
    return (
        weighted_df.filter(is_finite("predicted_price"))
        .groupBy("symbol")
        .agg(*confusion_matrix_counts(F.col("weight")))
    )


def _get_actual_closes(raw_bars_df: DataFrame) -> DataFrame:
    rename_map = {"trade_date": "target_date", "close_price": "actual_price"}
    return with_previous_close(
        deduplicate_bars(raw_bars_df)
        .select("symbol", *rename_map)
        .withColumnsRenamed(rename_map)
    )
