"""Mix sources to target weights by entropy balancing (Hainmueller 2012).

Among all sampling rates that give each source its target number of words, those closest in relative entropy to
a uniform rate of 1 are ``min(max_copies, exp(tilt * size))``, with one tilt per source. The tilts minimise the
convex dual, whose gradient is the gap between expected and target words. Each Newton step is one Spark aggregation over
the document counts by source and size (``cells``, one row per stratum). The rates are then rounded to integer copy counts.

The tilt acts on length: a downsampled source loses mostly long documents, and an upsampled one repeats mostly those.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm.corpus import pack_row_struct, document_join_key, text_or_empty
from closecast.llm.scratch import Scratch, write_persistent_table

MAX_COPIES = 3
MAX_SOURCES = 1_000_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Each (source, size) stratum is ranked in this many hash buckets, to limit skew when many documents share a stratum.
_NUM_BUCKETS = 1024
_MAX_NEWTON_STEPS = 100
_STRATUM_COLUMNS = ["group", "size"]


def cycling_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the repeating weights 1, 2, 3 to the sources, which are given in name order."""
    return dict(zip(sources, cycle((1.0, 2.0, 3.0))))


def allocate_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_copies: int
) -> np.ndarray:
    """Allocate ``budget`` by weight, capping each source at ``max_copies`` times its size and redistributing the excess."""
    caps = max_copies * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        budget_per_weight = (budget - caps[is_capped].sum()) / (
            weights[~is_capped].sum() or np.inf
        )
        targets = np.where(is_capped, caps, budget_per_weight * weights)
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def _with_size_buckets(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and add its stratum, hash bucket (``lot``) and join key.

    ``group`` is a non-null encoding of the source that sorts a null source last.
    """
    key = document_join_key("row.doc_id", "row.text")
    return pack_row_struct(docs).select(
        "row",
        F.coalesce(F.concat(F.lit("="), F.col("row.source")), F.lit("null")).alias(
            "group"
        ),
        F.regexp_count(text_or_empty("row.text"), F.lit(r"\S+"))
        .cast("long")
        .alias("size"),
        F.pmod(key, F.lit(_NUM_BUCKETS)).alias("lot"),
        key.alias("key"),
    )


def _with_source_values(
    cells: DataFrame, groups: pa.Array, **values: np.ndarray
) -> DataFrame:
    return cells.join(
        F.broadcast(
            cells.sparkSession.createDataFrame(pa.table({"group": groups, **values}))
        ),
        "group",
    )


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _solve_tilts(
    cells: DataFrame, sources: pa.Table, targets: np.ndarray, max_copies: int
) -> np.ndarray:
    """Solve for the tilts with Newton's method on the dual, whose Hessian is diagonal.

    Falls back to bisection when a step leaves the current bracket.
    """
    sizes = sources["source_size"].to_numpy()
    sum_squares = sources["squares"].to_numpy()
    at_limit = (targets <= 0) | (targets >= max_copies * sizes)
    log_ratio = np.log(np.where(at_limit, 1.0, targets / np.maximum(sizes, 1)))
    low = np.minimum(log_ratio, 0)
    high = np.maximum(log_ratio, 0)
    tilts = np.where(
        at_limit,
        np.where(targets > 0, max_copies, -1e3),
        log_ratio * sizes / np.maximum(sum_squares, 1),
    )
    expected_words = F.col("n_docs") * F.col("size") * _sampling_rate(max_copies)
    curvature = F.when(
        _sampling_rate(max_copies) < max_copies, expected_words * F.col("size")
    ).otherwise(0.0)
    for _ in range(_MAX_NEWTON_STEPS):
        by_source = _with_source_values(cells, sources["group"], tilt=tilts).groupBy(
            "group"
        )
        sums = (
            by_source.agg(
                F.sum(expected_words).alias("words"), F.sum(curvature).alias("hessian")
            )
            .toArrow()
            .sort_by("group")
        )
        gradient = sums["words"].to_numpy() - targets
        converged = at_limit | (np.abs(gradient) <= np.maximum(0.01, 1e-6 * targets))
        if converged.all():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        next_tilts = tilts - gradient / np.maximum(sums["hessian"].to_numpy(), 1e-12)
        tilts = np.where(
            converged,
            tilts,
            np.where(
                (low < next_tilts) & (next_tilts < high), next_tilts, (low + high) / 2
            ),
        )
    raise ArithmeticError(f"the tilts did not converge in {_MAX_NEWTON_STEPS} steps")


def _round_source_copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Choose how many documents of each size round up, carrying the rounding error from longer to shorter ones.

    A source has one row per distinct size, so the length of its longest document bounds the group size.
    """
    cells = cells.sort_values("size", ascending=False)
    residual, n_up = 0.0, []
    for size, n_docs, fraction in zip(
        cells["size"], cells["n_docs"], cells["rate"] % 1
    ):
        residual += size * n_docs * fraction
        n_up.append(min(max(round(residual / size), 0), n_docs) if fraction else 0)
        residual -= size * n_up[-1]
    return cells.assign(n_up=n_up)


def _plan_buckets(
    docs: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute each bucket's sampling rate, how many of its documents round up, and its source's size and target."""
    with Scratch(docs.sparkSession, "mix") as scratch:
        buckets = scratch.table(
            _with_size_buckets(docs)
            .groupBy(*_STRATUM_COLUMNS, "lot")
            .agg(F.count("*").alias("in_lot"))
        )
        cells = scratch.table(
            buckets.groupBy(_STRATUM_COLUMNS).agg(F.sum("in_lot").alias("n_docs"))
        )
        n_words = F.col("n_docs") * F.col("size")
        totals = F.sum(n_words).alias("source_size"), F.sum(
            n_words.cast("double") * F.col("size")
        ).alias("squares")
        sources = (
            cells.groupBy("group")
            .agg(*totals)
            .limit(MAX_SOURCES + 1)
            .toArrow()
            .sort_by("group")
        )
        if sources.num_rows > MAX_SOURCES:
            raise ValueError(
                f"a mix takes at most {MAX_SOURCES} sources: group them first"
            )

        names = [
            group[1:] if group.startswith("=") else None
            for group in sources["group"].to_pylist()
        ]
        weights_by_name = weights(names) if callable(weights) else weights
        source_weights = np.array(
            [weights_by_name.get(name, 0.0) for name in names], float
        )
        if (source_weights < 0).any():
            raise ValueError("weights must not be negative")
        sizes = sources["source_size"].to_numpy()
        targets = allocate_capped_targets(
            sizes, source_weights, share * sizes.sum(), max_copies
        )
        tilts = _solve_tilts(cells, sources, targets, max_copies)

        rates = _with_source_values(
            cells, sources["group"], tilt=tilts, source_size=sizes, target=targets
        )
        rates = rates.withColumns(
            {"rate": _sampling_rate(max_copies), "n_up": F.lit(0).cast("long")}
        )
        rounded = rates.groupBy("group").applyInPandas(
            _round_source_copies, rates.schema
        )
        n_preceding = F.sum("in_lot").over(
            Window.partitionBy(_STRATUM_COLUMNS).orderBy("lot")
        ) - F.col("in_lot")
        plan = buckets.join(rounded, _STRATUM_COLUMNS).withColumn(
            "n_up", F.col("n_up") - n_preceding
        )
        return write_persistent_table(
            plan.select(
                *_STRATUM_COLUMNS, "lot", "source_size", "target", "rate", "n_up"
            ),
            "mix-plan",
        )


def _with_copy_counts(
    docs: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Return each row's ``doc_id`` and ``key`` with its bucket's plan and its ``copies``. The text is dropped."""
    plan = _plan_buckets(docs, weights, share, max_copies)
    row_number = F.row_number().over(
        Window.partitionBy(*_STRATUM_COLUMNS, "lot").orderBy("key")
    )
    joined = (
        _with_size_buckets(docs)
        .select("row.doc_id", *_STRATUM_COLUMNS, "lot", "key")
        .join(plan, [*_STRATUM_COLUMNS, "lot"], "left")
    )
    return joined.withColumn(
        "copies", F.floor("rate") + (row_number <= F.col("n_up")).cast("long")
    )


def _compute_copy_cutoffs(copy_counts: DataFrame) -> DataFrame:
    """Compute each stratum's minimum copy count (``least``) and the ``last`` bucket and key that round up, if any.

    Duplicate rows share a key. If the cutoff falls among them, ``last.n_up`` is how many round up; otherwise it is null.
    """
    min_copies = F.floor("rate").alias("least")
    n_up = F.col("n_up")
    by_key = copy_counts.groupBy(*_STRATUM_COLUMNS, "lot", "key", min_copies).agg(
        F.count_if(F.col("copies") > F.col("rate")).alias("n_up"),
        F.count("*").alias("n_rows"),
    )
    cutoff = F.when(
        n_up > 0, F.struct("lot", "key", F.nullif(n_up, F.col("n_rows")).alias("n_up"))
    )
    return by_key.groupBy(*_STRATUM_COLUMNS, "least").agg(F.max(cutoff).alias("last"))


def build_mix_plan(
    docs: DataFrame,
    weights: Weights = cycling_weights,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for each row.

    Sizes are word counts. A budget of ``share`` times the total word count is split across sources by ``weights``,
    which is a mapping or a function that builds one from the sorted sources. Missing weights default to 0, and null is
    treated as a separate source that sorts last. ``copies`` is ``rate`` rounded up or down, deterministically across
    runs and partitionings. Duplicate rows count separately. A document without words has size 0 and keeps one copy.
    """
    copy_counts = _with_copy_counts(docs, weights, share, max_copies)
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights = cycling_weights,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Replicate each row according to ``build_mix_plan``, numbering the copies from 1 in ``copy``.

    An existing ``copy`` column is overwritten. Only keys are ranked; the full rows then get their copy counts from a
    join with a cutoff table that has one row per source and size.
    """
    cutoffs = write_persistent_table(
        _compute_copy_cutoffs(_with_copy_counts(docs, weights, share, max_copies)),
        "mix-cuts",
    )
    sort_key = F.struct("lot", "key")
    cutoff_key = F.struct("last.lot", "last.key")
    joined = _with_size_buckets(docs).join(cutoffs, _STRATUM_COLUMNS, "left")
    is_tied = F.isnotnull("last.n_up") & (sort_key == cutoff_key)

    def with_copies(df: DataFrame, rounds_up: Column) -> DataFrame:
        return df.select(
            "row", (F.col("least") + F.when(rounds_up, 1).otherwise(0)).alias("copies")
        )

    copy_counts = with_copies(joined.where(~is_tied), sort_key <= cutoff_key)
    if not cutoffs.where(F.isnotnull("last.n_up")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(*_STRATUM_COLUMNS, "key").orderBy("lot")
        )
        copy_counts = copy_counts.union(
            with_copies(joined.where(is_tied), row_number <= F.col("last.n_up"))
        )
    exploded = copy_counts.select(
        "row",
        F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))).alias(
            "copy"
        ),
    )
    return exploded.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")
