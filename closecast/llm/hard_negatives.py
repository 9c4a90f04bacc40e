"""Mine triplets for contrastive training: an anchor, a positive, and hard negatives that score nearly as high.

The top-scoring rows with a different label are often false negatives. A negative must therefore score a margin below
its positive (de Souza Moreira et al. 2024), but high enough to provide a useful training signal.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.execution import estimate_num_partitions
from closecast.llm.query_blocks import BLOCK_BYTES, top_k_per_group
from closecast.llm.scratch import Scratch, write_persistent_table
from closecast.llm.threshold_join import top_k_in_windows
from closecast.llm.vectors import select_finite_vectors

# A score multiplied by 100 must not overflow a 64-bit integer.
_MAX_SCORE = 2**63 / 101


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives per anchor, the number of negatives per positive, and the score range for negatives.

    A negative scores from ``min_pct`` to ``max_pct`` percent of its positive's score. Components are multiplied by
    ``resolution`` and rounded down, so scores are integers and results are reproducible across machines.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_pct: int = 50
    max_pct: int = 95
    resolution: int = 256

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives, self.resolution) < 1
            or not 0 <= self.min_pct < self.max_pct <= 100
        ):
            raise ValueError(
                f"counts must be positive, and the percentages must rise within 0 to 100: {self}"
            )


def _quantise_embeddings(embeddings: DataFrame, resolution: int) -> DataFrame:
    """Quantise the valid vectors and hash their labels, then repartition evenly and sort each partition by label."""
    quantised = select_finite_vectors(embeddings, "label").select(
        "vec_id",
        F.xxhash64("label").alias("label"),
        F.transform("vector", lambda value: F.floor(resolution * value)).alias(
            "vector"
        ),
    )
    return quantised.repartition(
        estimate_num_partitions(quantised), "vec_id"
    ).sortWithinPartitions("label")


def _l2_norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x**2))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column | str,
    config: MiningConfig = MiningConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return triplets as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a predicate on ``vec_id``. A row's score is its inner product with the anchor. Rows are ranked by
    descending score, and ties go to the smaller id. An anchor's positives are the top other rows with its ``label``,
    and a positive's negatives are the top rows with a different label within its score window. The result is exact.

    Fewer triplets are returned if too few rows qualify, and none for a positive that scores below zero. Rows with a
    null id, label or vector, or a null or non-finite component, are ignored. Rows are deduplicated by id, keeping the
    smallest by vector and label. Shorter vectors are treated as zero-padded.
    """
    with Scratch(embeddings.sparkSession, "hard-negatives") as scratch:
        quantised = scratch.table(_quantise_embeddings(embeddings, config.resolution))
        n_dims, max_norm = (
            quantised.agg(F.max(F.size("vector")), F.max(_l2_norm()))
            .toDF("n_dims", "norm")
            .fillna(0)
            .first()
        )
        if max_norm**2 > _MAX_SCORE:
            raise ValueError(
                f"scores of up to {max_norm**2:.3g} do not fit into 64 bits: scale the vectors down"
            )
        anchors = quantised.filter(is_anchor).withColumnRenamed("vec_id", "anchor_id")

        def search_windows(
            windows: DataFrame, count: int, same_label: bool
        ) -> DataFrame:
            stored_windows = scratch.table(
                windows.select(
                    "anchor_id", "window_id", "label", "vector", "low", "high"
                )
            )
            return top_k_in_windows(
                quantised,
                stored_windows,
                n_dims,
                count,
                same_label,
                block_bytes,
                scratch,
            )

        # Scores are bounded by the product of the norms. Fetch one extra row, since the anchor may match itself.
        zero = F.lit(0).cast("long")
        window_cols = {
            "window_id": zero,
            "low": zero,
            "high": F.ceil(1.001 * max_norm * _l2_norm()),
        }
        positive_candidates = search_windows(
            anchors.withColumns(window_cols), config.n_positives + 1, same_label=True
        )
        positives = top_k_per_group(
            positive_candidates.filter("vec_id != anchor_id"),
            ["anchor_id"],
            ["rank"],
            config.n_positives,
        )
        positives = scratch.table(
            positives.selectExpr(
                "anchor_id", "vec_id AS window_id", "score AS positive_score"
            )
        )

        window_cols = {
            "low": F.expr(f"({config.min_pct} * positive_score + 99) div 100"),
            "high": F.expr(f"{config.max_pct} * positive_score div 100"),
        }
        negative_windows = positives.withColumns(window_cols).join(anchors, "anchor_id")
        negatives = search_windows(
            negative_windows, config.n_negatives, same_label=False
        )
        triplets = negatives.join(positives, ["anchor_id", "window_id"]).select(
            "anchor_id",
            F.col("window_id").alias("positive_id"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
        return write_persistent_table(triplets, "triplets")
