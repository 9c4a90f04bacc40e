"""Jobs that ingest price history and incrementally update the bar and feature tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closecast.constants import BAR_FIELDS, BAR_KEY, HISTORY_START, RUN_DATE
from closecast.execution import run_concurrently
from closecast.operators.bars import deduplicate_bars, get_bar_history
from closecast.operators.revisions import count_merge_effects
from closecast.plans import upkeep
from closecast.plans.vendor_intake import VendorIntake
from closecast.sources.arrivals import consume_new_files
from closecast.sources.files import save_csv, save_parquet
from closecast.sources.folders import resolve_output_folder
from closecast.sources.tables import Symbols, read_table
from closecast.sources.vendor_csv import (
    accepted_bars,
    read_vendor_folder,
    rejected_input,
)


def read_history(
    spark: SparkSession,
    data_dir: str,
    start: date,
    run_date: date,
    symbols: Symbols = None,
) -> DataFrame:
    """Read the latest version of each symbol's bars from ``start`` (inclusive) to ``run_date`` (exclusive)."""
    return get_bar_history(
        read_table(spark, data_dir, "daily_bars", symbols), start, run_date
    )


def collect_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = HISTORY_START,
    run_date: date = RUN_DATE,
    symbols: Symbols = None,
) -> DataFrame:
    """Deduplicate overlapping downloads to one raw bar per symbol and day, and write them as CSV to ``raw_bars``."""
    out_dir = resolve_output_folder(spark, out_dir, "collect_bars")
    return save_csv(
        read_history(spark, data_dir, start, run_date, symbols), f"{out_dir}/raw_bars"
    )


def import_vendor_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse vendor CSV files into typed bars in ``imported``. Malformed files and lines are written to ``rejected``.

    Files are read from ``files_dir`` if given, and otherwise from the ``vendor_files`` table.
    """
    out_dir = resolve_output_folder(spark, out_dir, "import_vendor_files")
    files = (
        read_vendor_folder(spark, files_dir)
        if files_dir
        else read_table(spark, data_dir, "vendor_files")
    )
    imported, _ = run_concurrently(
        spark,
        lambda: save_parquet(accepted_bars(files), f"{out_dir}/imported"),
        lambda: save_parquet(rejected_input(files), f"{out_dir}/rejected"),
    )
    return imported


def preview_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and report each vendor file's effect on the price history, so bad files can be excluded."""
    files, downloads = (
        read_table(spark, data_dir, name) for name in ("vendor_files", "daily_bars")
    )
    return count_merge_effects(files, accepted_bars(files), deduplicate_bars(downloads))


def load_and_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    features_from: date | None = None,
    drop_withdrawn: bool = False,
) -> int:
    """Merge unprocessed downloads into the bar table, followed by unprocessed vendor files.

    If ``features_from`` is set, the feature table is updated along with each step. Returns the bar table's revision
    after the downloads are loaded and before the vendor files are merged.
    """
    bars = upkeep.open_bars(spark, out_dir)
    features = upkeep.open_features(spark, out_dir)
    vendor_intake = VendorIntake(spark, data_dir, out_dir)
    ledger_path = f"{out_dir}/loaded_files"

    def update_features() -> None:
        if features_from:
            upkeep.catch_up_features(features, bars, features_from)

    def load_downloads(downloads: DataFrame) -> None:
        upkeep.merge_bars(bars, downloads, bars.revision + 1)
        update_features()

    run_concurrently(
        spark,
        vendor_intake.parse_new_files,
        lambda: consume_new_files(
            spark, data_dir, "daily_bars", ledger_path, load_downloads
        ),
    )
    base_revision = bars.revision
    vendor_intake.merge_into(bars)
    if drop_withdrawn:
        vendor_intake.drop_withdrawn(bars)
    update_features()
    return base_revision


def merge_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_withdrawn: bool = False,
) -> DataFrame:
    """Upsert the vendor files into the ``bars`` table, and return the table with each bar's ``merge_action``.

    New dates are inserted and newer versions overwrite stored ones. A rerun with the same ``out_dir`` parses only new
    or modified files. Nothing is deleted by default. With ``drop_withdrawn``, bars that were removed from a corrected
    file and that no other source supplies are deleted, so the table always matches a full rebuild.
    """
    out_dir = resolve_output_folder(spark, out_dir, "merge_downloads")
    base_revision = load_and_merge(
        spark, data_dir, out_dir, drop_withdrawn=drop_withdrawn
    )
    merge_action = upkeep.action_after(base_revision).alias("merge_action")
    return (
        upkeep.open_bars(spark, out_dir)
        .read()
        .select(*BAR_KEY, *BAR_FIELDS, "fetched_at", merge_action)
    )


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = HISTORY_START,
    drop_withdrawn: bool = False,
) -> DataFrame:
    """Merge the vendor files and incrementally refresh the ``features`` table, rewriting only the affected rows."""
    out_dir = resolve_output_folder(spark, out_dir, "refresh_features")
    load_and_merge(spark, data_dir, out_dir, start, drop_withdrawn)
    return upkeep.open_features(spark, out_dir).read().drop("revision")
