"""Small synthetic corpora with known duplicates and edge-case rows."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "order",
    "place",
    "removed",
    "spans",
    "guess",
    "group",
    "node",
    "score",
    "a.b",
)
SYLLABLES = {
    "aa": ("th", "er", "on", "ing", "ed", "wh"),
    "bb": ("qué", "ou", "aix", "lè", "ç", "zu"),
}


def words(rng, count, lang="aa"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def apply_random_edits(rng, original, n_edits):
    """Return a copy with random words replaced, inserted or deleted."""
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def make_edge_case_texts(seed=0):
    """Return (id, text) pairs covering near-duplicate clusters, shared passages and edge cases."""
    rng = random.Random(seed)
    passage = " ".join(words(rng, 60))
    footer = " ".join(words(rng, 12))
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "ONE",
        "one two",
        "123 456",
        "É é 😀 \x00 x\xa0y",
    ]
    texts += ["la " * 300, "a" * 400]
    for length in (4, 6, 9, 17, 19, 20, 21, 35, 36, 68, 130, 400):
        original = words(rng, length, rng.choice(list(SYLLABLES)))
        texts += [
            " ".join(apply_random_edits(rng, original, n_edits))
            for n_edits in (0, 0, 1, 1, 2, 3, 5, 9, 20)
        ]
        texts += [
            "\t ".join(original).upper(),
            "\n".join([" ".join(original), "", footer, " ".join(original)]),
        ]
    texts += [
        f"{' '.join(words(rng, count))} {passage}\n{footer}"
        for count in range(0, 40, 2)
    ]
    rng.shuffle(texts)
    pairs = [(3 * i - 20, text) for i, text in enumerate(texts)]
    text_a = " ".join(words(rng, 40))
    text_b = " ".join(words(rng, 40))
    return [
        *pairs,
        *pairs[:5],
        (900, text_a),
        (900, text_a),
        (901, text_b),
        (901, "same id"),
        (None, text_b),
        (None, None),
    ]


def make_long_texts():
    """Return two near-duplicate texts of a few hundred kilobytes each, plus a short excerpt."""
    rng = random.Random(1)
    original = words(rng, 40_000)
    return list(
        enumerate(
            map(
                " ".join,
                [original, apply_random_edits(rng, original, 30), original[900:990]],
            ),
            2000,
        )
    )


def make_documents_df(spark, pairs, langs=None, sources=None):
    """Build a three-partition documents DataFrame with extra columns whose names collide with the operators' own."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": langs[index] if langs else None,
            "source": sources[index] if sources else None,
            "n_chars": text and len(text) or None,
        }
        for index, (doc_id, text) in enumerate(pairs)
    ]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)
    return docs_df.select(
        "*", *(F.lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset of tuples for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def make_vectors_df(spark, rows):
    """Build a three-partition (id, vector, label) DataFrame with extra columns that collide with intermediate ones."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    vectors_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_columns = (
        *CONFLICTING_COLUMNS,
        "vector",
        "rank",
        "low",
        "bucket",
        "offset",
        "query_id",
        "anchor_id",
    )
    return vectors_df.repartition(3).select(
        "*", *(F.lit(f"extra {name}").alias(name) for name in extra_columns)
    )


def make_invalid_vectors(first_id, spacing):
    """Return invalid rows that every search must skip, even though their ids would select them as queries."""
    vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [1.0, float("inf")],
        [-float("inf")],
    ]
    return [
        *((first_id + spacing * i, vector, 0) for i, vector in enumerate(vectors)),
        (None, [1.0, 1.0], 0),
    ]
