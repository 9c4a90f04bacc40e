"""Effects of merging vendor files into a price history. Versions are only aggregated, so a bar may have any number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.constants import BAR_FIELDS, BAR_KEY
from closecast.execution import checkpoint_dataframe
from closecast.functions.numeric import percent_change

MERGE_EFFECTS = ("inserted", "revised", "confirmed", "stale")


def _merge_effect() -> Column:
    """Classify the effect of a bar's ``new`` version on the ``old`` one. Fields are compared with null-safe equality."""
    new, old = (
        F.struct(*(f"{side}.{field}" for field in BAR_FIELDS))
        for side in ("new", "old")
    )
    return (
        F.when(F.isnull("old.fetched_at"), "inserted")
        .when(F.col("new.fetched_at") <= F.col("old.fetched_at"), "stale")
        .when(new == old, "confirmed")
        .otherwise("revised")
    )


def count_merge_effects(
    files: DataFrame, imported: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count each vendor file's ``imported`` bars by the effect of upserting them into the ``stored`` bars.

    ``n_outdone`` counts bars superseded by a later version in another file, with ties going to the greater file ID.
    Every other bar is ``inserted``, ``revised``, ``confirmed`` (unchanged) or ``stale``. ``largest_revision_pct`` is
    the file's largest absolute percentage change to a stored close. A file with no usable bars has zero counts.
    """
    imported = checkpoint_dataframe(imported)
    version_order = F.struct("fetched_at", "file_id")
    latest_values = (
        F.max_by(name, version_order).alias(name)
        for name in ("file_id", "fetched_at", *BAR_FIELDS)
    )
    joined = (
        imported.groupBy(*BAR_KEY)
        .agg(*latest_values)
        .alias("new")
        .join(stored.alias("old"), list(BAR_KEY), "left")
    )
    revision_pct = F.when(
        _merge_effect() == "revised",
        F.abs(percent_change("new.close_price", "old.close_price")),
    )
    counts = {
        f"n_{effect}": F.count_if(_merge_effect() == effect) for effect in MERGE_EFFECTS
    }
    effects = joined.groupBy("file_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max(revision_pct).alias("largest_revision_pct"),
    )
    bar_counts = imported.groupBy("file_id").agg(F.count("*").alias("n_bars"))
    file_stats = (
        files.select("file_id", "fetched_at")
        .join(bar_counts, "file_id", "left")
        .join(effects, "file_id", "left")
    )
    n_superseded = (F.col("n_bars") - sum(map(F.col, counts))).alias("n_outdone")
    return file_stats.fillna(0, ["n_bars", *counts]).select(
        "file_id", "fetched_at", "n_bars", *counts, n_superseded, "largest_revision_pct"
    )
