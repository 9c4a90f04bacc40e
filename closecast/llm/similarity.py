"""Predicates for a Jaccard similarity threshold of ``min_pct`` percent, using exact integer arithmetic.

Each row represents a pair of sets, with their sizes in ``size`` and ``other_size``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def validate_similarity_params(shingle_size: int, min_pct: int) -> None:
    if shingle_size < 1 or not 0 < min_pct <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )


def min_required_overlap(size: Column, min_pct: int) -> Column:
    """Return the minimum number of tokens that a set of this size shares with any similar set."""
    return F.ceil(size.cast("long") * min_pct / 100)


def passes_length_filter(min_pct: int) -> Column:
    """Return whether the smaller set is at least ``min_pct`` percent of the size of the larger one."""
    return 100 * F.least("size", "other_size") >= min_pct * F.greatest(
        "size", "other_size"
    )


def meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_pct: int
) -> Column:
    """Return whether two sets with combined size ``total_size`` and ``overlap`` shared tokens meet the threshold."""
    return (100 + min_pct) * overlap.cast("long") >= min_pct * total_size.cast("long")


def verify_candidate_pairs(
    pairs: DataFrame, token_sets: DataFrame, min_pct: int
) -> DataFrame:
    """Return the distinct id ``pairs`` that meet the threshold. ``token_sets`` has an id and a token array per row."""
    # Renaming both copies makes their plans identical, so the token sets are shuffled only once.
    left_sets = token_sets.toDF("one", "one_tokens")
    right_sets = token_sets.toDF("other", "other_tokens")
    joined = (
        pairs.toDF("one", "other")
        .distinct()
        .join(right_sets, "other")
        .join(left_sets, "one")
    )
    overlap = F.size(F.array_intersect("one_tokens", "other_tokens"))
    similar_pairs = joined.filter(
        meets_jaccard_threshold(
            overlap, F.size("one_tokens") + F.size("other_tokens"), min_pct
        )
    )
    return similar_pairs.select("one", "other").toDF(*pairs.columns)
