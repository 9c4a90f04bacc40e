"""Generate candidate line pairs from prefix-filter posting lists, avoiding a full self-join of skewed lists.

An entry adds a ``line``, with its ``place`` (sort order) and ``size``, to the posting ``list`` of one of its rare
tokens. A list covers the pairs whose rarest common token is that token. ``shared`` is their overlap so far, and
``bound`` is an upper bound on their total overlap.

Templated lines have no rare tokens, so their lists are long. Such a list is split recursively on the next token that
a pair could share, as long as splitting reduces the work (the extended prefixes of Wang, Li and Feng 2012, used as
join keys). Lists that remain long are partitioned into tiles. No step drops a similar pair.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.llm.scratch import Scratch
from closecast.llm.similarity import (
    min_required_overlap,
    meets_jaccard_threshold,
    passes_length_filter,
)

# Minimum pairs, in total and per sublist entry, for a list to be split. Neither threshold affects the result.
CROWDED_PAIRS, PAIRS_PER_ENTRY = 2**10, 2

# Splitting scans all token sets, which is only worthwhile if the lists average at least this many pairs per entry.
MAX_MEAN_PAIRS = 16

# Approximate maximum number of entries on each side of a tile.
ENTRIES_PER_TILE = 2**10

_POSTING_COLUMNS = ["place", "line", "size", "bound"]
_OTHER_POSTING_COLUMNS = ["other_place", "other", "other_size", "other_bound"]
_ENTRY_COLUMNS = ["list", *_POSTING_COLUMNS, "shared", "probes"]


def _join_probes_to_postings(
    probes: DataFrame, postings: DataFrame, min_pct: int
) -> DataFrame:
    """Pair each probe ``line`` with earlier ``other`` lines in its lists that pass the length and positional filters."""
    joined = probes.join(
        postings.select("list", *_POSTING_COLUMNS).toDF(
            "list", *_OTHER_POSTING_COLUMNS
        ),
        "list",
    )
    positional_filter = meets_jaccard_threshold(
        F.least("bound", "other_bound"), F.col("size") + F.col("other_size"), min_pct
    )
    return (
        joined.filter("other_place < place")
        .filter(passes_length_filter(min_pct) & positional_filter)
        .select("line", "other")
    )


def pair_with_earliest(entries: DataFrame, min_pct: int, scratch: Scratch) -> DataFrame:
    """Pair each line with the earliest line in each of its lists, using a join in which Spark can split skewed keys."""
    earliest = entries.groupBy("list").agg(
        F.min(F.struct(*_POSTING_COLUMNS)).alias("holder"),
        F.count("*").alias("n_entries"),
    )
    return _join_probes_to_postings(
        entries,
        scratch.table(earliest.filter("n_entries > 1").select("list", "holder.*")),
        min_pct,
    )


def _in_index_prefix(min_pct: int) -> Column:
    """Return whether an entry could match a line of equal size. This holds for the shorter line of any similar pair."""
    return meets_jaccard_threshold(F.col("bound"), 2 * F.col("size"), min_pct)


def _compute_list_stats(
    entries: DataFrame, min_pct: int, *extra_keys: str
) -> DataFrame:
    """Return stats for lists that yield pairs, including ``n_pairs`` and ``n_split``, the maximum entries once split."""
    in_prefix = _in_index_prefix(min_pct)
    is_probe = F.col("probes")
    n_pairs = F.count_if(is_probe & in_prefix) * (F.count("*") - 1.0) + F.count_if(
        is_probe & ~in_prefix
    ) * 1.0 * F.count_if(in_prefix)
    list_stats = entries.groupBy("list", *extra_keys).agg(
        F.count("*").alias("n_entries"),
        F.count_if(is_probe).alias("n_probes"),
        F.min("size").alias("least_size"),
        n_pairs.alias("n_pairs"),
        F.sum(F.col("bound") - min_required_overlap(F.col("size"), min_pct) + 1).alias(
            "n_split"
        ),
    )
    return list_stats.filter("n_pairs > 0")


def _required_overlap(min_pct: int) -> Column:
    """Return the token overlap that an entry's line needs to match even the shortest line in its list."""
    overlap_with_shortest = F.ceil(
        (F.col("size") + F.col("least_size")) * min_pct / (100 + min_pct)
    )
    return F.greatest(
        min_required_overlap(F.col("size"), min_pct), overlap_with_shortest
    )


def _live(entries: DataFrame, list_stats: DataFrame, min_pct: int) -> DataFrame:
    """Join entries to their list's stats and keep those that can still match a line in that list."""
    entries_with_stats = entries.select(_ENTRY_COLUMNS).join(
        list_stats.select("list", "n_entries", "n_probes", "least_size"), "list"
    )
    return entries_with_stats.filter(F.col("bound") >= _required_overlap(min_pct))


def _tails(tokens: DataFrame) -> DataFrame:
    """Collect each line's ordered tokens into ``tail``, plus a zero-weight sentinel for pairs with no more overlap."""
    sentinel = F.struct(
        *(F.lit(0).cast("long").alias(name) for name in ("token", "weight", "left"))
    )
    tail = F.array_append(F.collect_list(F.struct("token", "weight", "left")), sentinel)
    return tokens.groupBy("line").agg(tail.alias("tail"))


def _build_sublists(entries: DataFrame, tails: DataFrame, min_pct: int) -> DataFrame:
    """Split each ``parent`` list, re-keying entries by every later token from which the required overlap is reachable."""
    shared = F.col("shared")
    min_remaining = _required_overlap(min_pct) - shared
    max_remaining = F.col("bound") - shared
    next_tokens = F.filter(
        "tail", lambda token: token["left"].between(min_remaining, max_remaining)
    )
    return (
        entries.join(tails, "line")
        .select(*_ENTRY_COLUMNS, F.inline(next_tokens))
        .select(
            F.col("list").alias("parent"),
            F.xxhash64("list", "token").alias("list"),
            "place",
            "line",
            "size",
            (shared + F.col("left")).alias("bound"),
            (shared + F.col("weight")).alias("shared"),
            "probes",
        )
    )


def _split_skewed_lists(
    entries: DataFrame,
    get_tokens: Callable[[DataFrame], DataFrame],
    min_pct: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the final lists' entries and stats. A split is applied only if it at least halves a list's pair count."""
    is_skewed = F.col("n_pairs") >= F.greatest(
        F.lit(CROWDED_PAIRS), PAIRS_PER_ENTRY * F.col("n_split")
    )
    list_stats = scratch.table(_compute_list_stats(entries, min_pct))
    tails = None
    levels = []
    should_split = list_stats.agg(
        F.sum("n_pairs") >= MAX_MEAN_PAIRS * F.sum("n_entries")
    ).first()[0]
    while (
        should_split
        and not (
            skewed_lists := list_stats.filter(is_skewed & (F.col("n_entries") > 2))
        ).isEmpty()
    ):
        skewed_entries = _live(entries, skewed_lists, min_pct)
        if tails is None:
            tails = scratch.table(
                _tails(get_tokens(skewed_entries.select("line").distinct()))
            )
        sublists = scratch.table(_build_sublists(skewed_entries, tails, min_pct))
        sublist_stats = scratch.table(_compute_list_stats(sublists, min_pct, "parent"))
        post_split_counts = sublist_stats.groupBy(F.col("parent").alias("list")).agg(
            F.sum("n_pairs").alias("n_after")
        )
        halved_lists = skewed_lists.join(post_split_counts, "list", "left").filter(
            "2 * coalesce(n_after, 0) <= n_pairs"
        )
        split_list_ids = scratch.table(halved_lists.select("list"))
        levels.append((entries, list_stats.join(split_list_ids, "list", "left_anti")))
        entries = sublists
        list_stats = sublist_stats.join(
            split_list_ids.toDF("parent"), "parent", "left_semi"
        )
    levels.append((entries, list_stats))
    return reduce(DataFrame.unionByName, (_live(*level, min_pct) for level in levels))


def generate_candidate_pairs(
    entries: DataFrame,
    get_tokens: Callable[[DataFrame], DataFrame],
    min_pct: int,
    scratch: Scratch,
) -> DataFrame:
    """Return a superset of the similar pairs between a probe ``line`` (``probes`` is true) and an earlier ``other``.

    Given a DataFrame of lines, ``get_tokens`` returns ``line``, ``token``, ``weight`` and ``left`` for each of their
    tokens that occurs in more than two lines.
    """
    postings = _split_skewed_lists(scratch.table(entries), get_tokens, min_pct, scratch)
    in_prefix = _in_index_prefix(min_pct)
    n_rows, n_columns = (
        F.ceil(F.col(count_column) / ENTRIES_PER_TILE)
        for count_column in ("n_probes", "n_entries")
    )

    def assign_to_one_tile(n_tiles: Column) -> Column:
        return F.array(F.pmod("line", n_tiles))

    def replicate_to_all_tiles(n_tiles: Column) -> Column:
        return F.sequence(F.lit(0), n_tiles - 1)

    def salt_join_key(df: DataFrame, **salts: Column) -> DataFrame:
        for name, salt_values in salts.items():
            df = df.withColumn(name, F.explode(salt_values))
        return df.select(F.xxhash64("list", *salts).alias("list"), *_POSTING_COLUMNS)

    # Probes in the index prefix join to all entries. Other probes join only to entries in the index prefix.
    probes = salt_join_key(
        postings.filter("probes"),
        lane=F.array(in_prefix),
        row=assign_to_one_tile(n_rows),
        column=replicate_to_all_tiles(n_columns),
    )
    posting_lanes = F.array_distinct(F.array(F.lit(True), ~in_prefix))
    return _join_probes_to_postings(
        probes,
        salt_join_key(
            postings,
            lane=posting_lanes,
            row=replicate_to_all_tiles(n_rows),
            column=assign_to_one_tile(n_columns),
        ),
        min_pct,
    )
