"""Remove exact and near duplicates of earlier lines using an exact set-similarity join (Xiao et al. 2008).

A line's tokens are its lowercased word shingles, sorted by ascending frequency. Two lines are compared only if their
prefixes in that order overlap and they pass the length and positional filters. Identical lines are collapsed before
the join. ``prefix_lists`` prevents frequent tokens from generating all pairs of the lines that contain them. Only
built-in Spark functions are used.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm import prefix_lists
from closecast.llm.corpus import (
    MIN_SIMILARITY_PCT,
    SHINGLE_WORDS,
    pack_row_struct,
    document_join_key,
    document_sort_key,
)
from closecast.llm.scratch import Scratch, write_persistent_table
from closecast.llm.similarity import (
    validate_similarity_params,
    min_required_overlap,
    verify_candidate_pairs,
)
from closecast.operators.keyed import split_by_bloom_filter

_DOCUMENT_KEY_COLUMNS = ["order", "key"]
_LINE_KEY_COLUMNS = ["line", "check"]
_NON_SPACE_WHITESPACE = "\t\n\v\f\r"

# Intermediate tables hold high-cardinality hashes and text, and are read only a few times.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}

# Shingles represented by each core in the first and second prefilter passes. These never affect the result.
_COARSE_REACH, _FINE_REACH = 3, 2

# A document with at least this percentage of its bytes removed is compared in full with those whose lines it repeats.
MIN_REMOVED_PCT = 20


def _has_word(text: Column) -> Column:
    return (F.ascii(text) > ord(" ")) | text.rlike(r"\S")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its corpus position (``place``) and a 96-bit hash of its text.

    ``n_bytes`` is the line size and ``total_bytes`` the document size, both counting one terminator per line.
    """
    n_bytes = F.octet_length("text") + 1
    keyed_docs = docs.select(
        document_sort_key().alias("order"),
        document_join_key().alias("key"),
        F.col("text").cast("string"),
    )
    sized_docs = keyed_docs.withColumn("total_bytes", n_bytes)
    lines = sized_docs.select(
        *_DOCUMENT_KEY_COLUMNS,
        "total_bytes",
        F.posexplode_outer(F.split("text", "\n")).alias("number", "text"),
    )
    return lines.filter(_has_word(F.col("text"))).select(
        F.xxhash64("text").alias("line"),
        F.crc32("text").alias("check"),
        F.struct(*_DOCUMENT_KEY_COLUMNS, "number").alias("place"),
        n_bytes.alias("n_bytes"),
        "total_bytes",
        "text",
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that the optimiser does not inline it at every use."""
    return F.explode_outer(F.array(value))


def _tokenise_lines(lines: DataFrame) -> DataFrame:
    """Replace ``text`` with an array of its lowercased ``words``."""
    # Unlike a regex, ``contains`` searches the bytes without decoding them.
    text = F.col("text")
    has_other_whitespace = reduce(or_, map(text.contains, _NON_SPACE_WHITESPACE))
    normalised = F.when(
        has_other_whitespace, F.regexp_replace(text, f"[{_NON_SPACE_WHITESPACE}]", " ")
    ).otherwise(text)
    words = F.array_remove(F.split(F.lower(normalised), " "), "")
    return lines.withColumn("words", _evaluate_once(words)).drop("text")


def _shingle_starts(width: int) -> Column:
    """Return the start index of each shingle. A line with fewer than ``width`` words forms a single shingle."""
    return F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))


def _shingle_hash(start: Column, width: int) -> Column:
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(width)))


def _extract_shingle_cores(
    lines: DataFrame, shingles_per_core: int, width: int, min_pct: int
) -> DataFrame:
    """Extract cores: word n-grams common to ``shingles_per_core`` consecutive shingles.

    A core starts at an anchor word, selected by hash, if the next ``shingles_per_core - 1`` words are not anchors. An
    n-gram is therefore a core in every line or in none, and no shingle contains two cores. ``share`` is the fraction
    of the line's prefix that the core's shingles would fill. Shares sum to more than 1 once the whole prefix is filled.
    """
    shingles_per_core = min(shingles_per_core, (width + 1) // 2)
    core_width = width - shingles_per_core + 1
    start = F.col("start")
    anchor_flags = [
        F.hash(F.get("words", start + offset)) % shingles_per_core == 0
        for offset in range(shingles_per_core)
    ]
    is_core = reduce(lambda acc, is_anchor: acc & ~is_anchor, anchor_flags)

    n_shingles = F.greatest(F.size("words") - width + 1, F.lit(1))
    n_covering_shingles = F.least(start + 1, n_shingles) - F.greatest(
        start + 1 - shingles_per_core, F.lit(0)
    )
    prefix_fraction = n_covering_shingles / (
        (n_shingles - min_required_overlap(n_shingles, min_pct)) + 0.5
    )
    ngrams = _tokenise_lines(lines.select("line", "text")).withColumn(
        "start", F.explode_outer(_shingle_starts(core_width))
    )
    return ngrams.filter(is_core).select(
        _shingle_hash(start, core_width).alias("core"),
        "line",
        prefix_fraction.alias("share"),
    )


def _find_unique_prefix_lines(
    lines: DataFrame, shingles_per_core: int, width: int, min_pct: int, scratch: Scratch
) -> DataFrame:
    """Find lines whose prefix contains only tokens unique to them, so that only an exact duplicate can match.

    ``is_single`` is true if the line has no exact duplicate either. Tokens unique to one line sort first by frequency,
    and every shingle containing a core unique to one line is such a token.
    """
    cores = _extract_shingle_cores(lines, shingles_per_core, width, min_pct).groupBy(
        "core"
    )
    core_stats = cores.agg(
        F.min("line").alias("line"),
        F.max("line").alias("last"),
        F.max("share").alias("share"),
        F.count("*").alias("n"),
    )
    # A line's cores are spread across different tasks, so partial aggregation before the shuffle would not help.
    unique_cores = (
        core_stats.filter("line = last")
        .select("line", "share", "n")
        .repartition("line")
    )
    totals = unique_cores.groupBy("line").agg(
        F.sum("share").alias("share"), (F.min("n") == 1).alias("is_single")
    )
    return scratch.table(totals.filter("share > 1").drop("share")).hint("shuffle_hash")


def _find_candidate_lines(
    docs: DataFrame, width: int, min_pct: int, scratch: Scratch
) -> DataFrame:
    """Return the lines that may have a duplicate. ``text`` is null for those that can only have exact duplicates."""
    lines = _explode_lines(docs)
    flagged_lines = lines.join(
        _find_unique_prefix_lines(lines, _COARSE_REACH, width, min_pct, scratch),
        "line",
        "left",
    )
    text = F.when(F.isnull("is_single"), F.col("text"))
    return (
        flagged_lines.filter("is_single is not true")
        .withColumn("text", text)
        .drop("is_single")
    )


def _build_token_sets(lines: DataFrame, width: int) -> DataFrame:
    # Spark interprets lambda functions, and in interpreted mode binary values hash much faster than strings.
    words = _tokenise_lines(lines).withColumn(
        "words", _evaluate_once(F.col("words").cast("array<binary>"))
    )
    tokens = F.array_distinct(
        F.transform(_shingle_starts(width), lambda start: _shingle_hash(start, width))
    )
    token_sets = words.select("line", "place", _evaluate_once(tokens).alias("tokens"))
    return token_sets.withColumn("size", F.size("tokens").cast("long"))


def _count_shared_tokens(token_sets: DataFrame) -> DataFrame:
    """Return tokens found in multiple lines, with the ``count``, minimum (``first``) and XOR (``mark``) of line hashes.

    Tokens that occur in exactly the same lines are adjacent in the sort order. Each such group is represented by its
    smallest token, with the group size as ``weight``.
    """
    tokens = token_sets.select("line", F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    token_stats = tokens.agg(
        F.count("*").alias("count"),
        F.min("line").alias("first"),
        F.bit_xor("line").alias("mark"),
    )
    token_groups = token_stats.filter("count > 1").groupBy("count", "first", "mark")
    return token_groups.agg(F.min("token").alias("token"), F.count("*").alias("weight"))


def _order_tokens_by_frequency(
    token_sets: DataFrame, token_counts: DataFrame
) -> DataFrame:
    """Return each line's tokens in ``token_counts``. ``left`` is the suffix sum of weights in rarest-first order."""
    line_pair = F.array("first", F.col("first").bitwiseXOR(F.col("mark")))
    two_line_entries = token_counts.filter("count = 2").withColumn(
        "line", F.explode(line_pair)
    )
    # Few tokens are group representatives, so the Bloom filter drops nearly all rows before the shuffle.
    frequent_tokens = token_counts.filter("count > 2")
    tokens, _ = split_by_bloom_filter(
        token_sets.select("line", F.explode("tokens").alias("token")),
        frequent_tokens,
        ["token"],
        F.col("token"),
    )
    frequent_entries = tokens.join(frequent_tokens.hint("shuffle_hash"), "token")
    frequency_window = Window.partitionBy("line").orderBy(
        F.desc("count"), F.desc("token")
    )
    suffix_weight = F.sum("weight").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return two_line_entries.unionByName(frequent_entries).select(
        "line", "token", "weight", suffix_weight.alias("left")
    )


def _build_prefix_entries(
    token_sets: DataFrame, token_counts: DataFrame, min_pct: int
) -> DataFrame:
    """Build a ``prefix_lists`` entry for each prefix token that a line shares with another line."""
    ranked = _order_tokens_by_frequency(token_sets, token_counts).join(
        token_sets.drop("tokens"), "line"
    )
    prefixes = ranked.filter(
        F.col("left") >= min_required_overlap(F.col("size"), min_pct)
    )
    return prefixes.selectExpr(
        "token AS list", "place", "line", "size", "left AS bound", "weight AS shared"
    )


def _find_near_duplicate_lines(
    token_sets: DataFrame, min_pct: int, scratch: Scratch
) -> DataFrame:
    """Return each line that is similar to an earlier line, with one such match as ``other``.

    One match is sufficient. Each line is first compared with the earliest line for each token, and only unmatched
    lines are compared with all candidates. This avoids a quadratic self-join on large clusters of near duplicates.
    """

    def find_matches(pairs: DataFrame) -> DataFrame:
        similar_pairs = verify_candidate_pairs(
            pairs, token_sets.select("line", "tokens"), min_pct
        )
        return similar_pairs.groupBy("line").agg(F.min("other").alias("other"))

    def get_frequent_tokens(lines: DataFrame) -> DataFrame:
        return _order_tokens_by_frequency(
            token_sets.join(lines, "line", "left_semi"),
            token_counts.filter("count > 2"),
        )

    token_counts = scratch.table(_count_shared_tokens(token_sets))
    prefixes = scratch.table(_build_prefix_entries(token_sets, token_counts, min_pct))
    initial_matches = scratch.table(
        find_matches(prefix_lists.pair_with_earliest(prefixes, min_pct, scratch))
    )
    entries = prefixes.join(
        initial_matches.withColumn("probes", F.lit(False)), "line", "left"
    ).fillna(True, "probes")
    return initial_matches.union(
        find_matches(
            prefix_lists.generate_candidate_pairs(
                entries, get_frequent_tokens, min_pct, scratch
            )
        )
    )


def _find_duplicate_lines(
    lines: DataFrame, width: int, min_pct: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicates among the candidate ``lines``, and the first position of each distinct line.

    Each duplicate includes the ``first`` position of its text and, if there is one, a similar earlier line (``other``).
    """
    lines = scratch.table(lines)
    distinct_lines = scratch.table(
        lines.groupBy(_LINE_KEY_COLUMNS).agg(
            *(F.min(name).alias(name) for name in ("place", "text"))
        )
    )

    candidates = distinct_lines.dropna(subset="text")
    candidates = candidates.join(
        _find_unique_prefix_lines(candidates, _FINE_REACH, width, min_pct, scratch),
        "line",
        "left_anti",
    )
    token_sets = scratch.table(_build_token_sets(candidates, width))
    near_duplicates = _find_near_duplicate_lines(token_sets, min_pct, scratch)

    match_lookup = distinct_lines.join(near_duplicates, "line", "left").select(
        *_LINE_KEY_COLUMNS, F.col("place").alias("first"), "other"
    )
    annotated_lines = lines.join(match_lookup.hint("shuffle_hash"), _LINE_KEY_COLUMNS)
    return annotated_lines.filter("place > first or other is not null").drop(
        "text"
    ), distinct_lines.select("line", "place")


def _collect_removed_line_numbers(duplicates: DataFrame) -> DataFrame:
    """Collect the sorted line numbers to remove from each document that has duplicate lines."""
    return (
        duplicates.select("place.*")
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("number")).alias("removed"))
    )


def _find_near_duplicate_remnants(
    docs: DataFrame,
    duplicates: DataFrame,
    first_positions: DataFrame,
    width: int,
    min_pct: int,
    min_removed_pct: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``key`` of each near-duplicate document that is only partially removed by line deduplication.

    Its ``duplicates`` must account for at least ``min_removed_pct`` percent of its bytes, but not all of them.
    """
    removal_stats = duplicates.groupBy(
        F.col("place.key").alias("key"), "total_bytes"
    ).agg(F.sum("n_bytes").alias("lost"))
    removed_bytes = F.col("lost")
    total_bytes = F.col("total_bytes").cast("long")
    partially_removed = removal_stats.filter(
        (removed_bytes < total_bytes)
        & (100 * removed_bytes >= min_removed_pct * total_bytes)
    )

    match_positions = duplicates.join(
        first_positions.toDF("other", "other_place"), "other", "left"
    )
    sources = match_positions.select(
        "place.key", F.explode(F.array("first.key", "other_place.key")).alias("source")
    )
    pairs = scratch.table(
        sources.filter("key != source")
        .join(partially_removed, "key", "left_semi")
        .distinct()
    )

    candidate_keys = pairs.select(
        F.explode(F.array("key", "source")).alias("line")
    ).distinct()
    full_texts = docs.select(
        document_join_key().alias("line"),
        document_sort_key().alias("place"),
        F.col("text").cast("string"),
    )
    token_sets = _build_token_sets(
        full_texts.join(
            scratch.table(candidate_keys), "line", "left_semi"
        ).dropDuplicates(["line"]),
        width,
    )
    return (
        verify_candidate_pairs(
            pairs, scratch.table(token_sets.select("line", "tokens")), min_pct
        )
        .select("key")
        .distinct()
    )


def _with_deduplicated_text(docs: DataFrame, removed_lines: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct, left join ``removed_lines`` and add the remaining text as ``kept``."""
    join_keys = {
        "order": document_sort_key("row.doc_id"),
        "key": document_join_key("row.doc_id", "row.text"),
    }
    joined = (
        pack_row_struct(docs)
        .withColumns(join_keys)
        .join(removed_lines.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS, "left")
    )

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    text = F.col("row.text").cast("string")
    deduplicated_text = F.when(F.isnull("removed"), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), concat_remaining_lines)[0]
    )
    return joined.withColumns(
        {"kept": deduplicated_text, "removed": F.coalesce("removed", F.array())}
    )


def dedup_lines(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_pct: int = MIN_SIMILARITY_PCT
) -> DataFrame:
    """Return ``doc_id``, the zero-based ``removed`` line numbers and the deduplicated ``text`` for each row.

    A line is removed if its set of ``width``-word shingles has a Jaccard similarity of at least ``min_pct`` percent
    with that of any earlier input line, in the same document or another. ``width=1`` compares sets of words. Blank
    lines and null or empty texts are preserved. Rows with the same id and text are treated as one document and get the
    same result. Rows with the same id but different texts are ordered by a hash of their text.
    """
    validate_similarity_params(width, min_pct)
    with Scratch(docs.sparkSession, "line-dedup", **_PARQUET_OPTIONS) as scratch:
        lines = _find_candidate_lines(docs, width, min_pct, scratch).drop(
            "n_bytes", "total_bytes"
        )
        duplicates, _ = _find_duplicate_lines(lines, width, min_pct, scratch)
        removed_lines = write_persistent_table(
            _collect_removed_line_numbers(duplicates), "removed-lines"
        )
    deduplicated = _with_deduplicated_text(docs.select("doc_id", "text"), removed_lines)
    return deduplicated.select("row.doc_id", "removed", F.col("kept").alias("text"))


def drop_repeated_lines(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_pct: int = MIN_SIMILARITY_PCT,
    min_removed_pct: int = MIN_REMOVED_PCT,
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, update ``n_chars`` if present, and drop rows that become blank.

    A near-duplicate document would retain only its edited lines, which no longer resemble the original. A row with at
    least ``min_removed_pct`` percent of its bytes removed is therefore also dropped if its full text is at least
    ``min_pct`` percent similar to a document in which one of its lines was matched. Set ``min_removed_pct=100`` to keep
    these remnants.
    """
    validate_similarity_params(width, min_pct)
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        with Scratch(
            docs.sparkSession, "line-join", **_PARQUET_OPTIONS
        ) as join_scratch:
            duplicates, first_positions = _find_duplicate_lines(
                _find_candidate_lines(docs, width, min_pct, join_scratch),
                width,
                min_pct,
                join_scratch,
            )
            duplicates, first_positions = scratch.table(
                duplicates.drop(*_LINE_KEY_COLUMNS).distinct()
            ), scratch.table(first_positions)
        remnants = _find_near_duplicate_remnants(
            docs, duplicates, first_positions, width, min_pct, min_removed_pct, scratch
        )
        removed_lines = _collect_removed_line_numbers(duplicates).join(
            remnants.withColumn("is_remnant", F.lit(True)), "key", "left"
        )
        deduplicated = _with_deduplicated_text(
            docs, write_persistent_table(removed_lines, "removed-lines")
        )
    deduplicated = deduplicated.filter(F.isnull("is_remnant")).select(
        "row", "removed", _evaluate_once(F.col("kept")).alias("kept")
    )
    retained_rows = deduplicated.filter(
        (F.size("removed") == 0) | _has_word(F.col("kept"))
    )
    updated_row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars",
            F.when(F.size("removed") > 0, n_chars).otherwise(F.col("row.n_chars")),
        )
    return retained_rows.select(updated_row.alias("row")).select("row.*")
