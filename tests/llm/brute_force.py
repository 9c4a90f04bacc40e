"""Brute-force reference implementations that compute the operators' expected output."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def in_order(pairs):
    """Return the distinct documents sorted by id, with null ids last."""
    return sorted(set(pairs), key=lambda pair: (pair[0] is None, pair[0] or 0))


def spaced_words(text):
    return (text or "").encode().split()


def alphanumeric_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def ngrams(items, width):
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def shingle_set(words, width):
    return set(ngrams(words, min(width, len(words)))) if words else set()


def is_jaccard_similar(left, right, min_pct):
    return not left.isdisjoint(right) and 100 * len(left & right) >= min_pct * len(
        left | right
    )


def find_connected_components(pairs, width=5, min_pct=75):
    """Return each row's id, shingle count and the smallest id in its connected component."""
    docs = in_order(pairs)
    shingle_sets = [
        shingle_set([word.lower() for word in spaced_words(text)], width)
        for _, text in docs
    ]
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if labels[i] != labels[j] and is_jaccard_similar(
            shingle_sets[i], shingle_sets[j], min_pct
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    results = {
        doc: (doc[0], len(shingles), docs[label][0])
        for doc, shingles, label in zip(docs, shingle_sets, labels)
    }
    return [results[pair] for pair in pairs]


def deduplicate_units(pairs, tokenize, window, within_document):
    """Return each row's id, units, retained units and the positions covered by duplicates of earlier windows."""
    first_seen, results = {}, {}
    for doc_id, text in in_order(pairs):
        units, removed = tokenize(text), set()
        for start, ngram in enumerate(ngrams(units, window)):
            location = (doc_id, start if within_document else None)
            if first_seen.setdefault(ngram, location) != location:
                removed.update(range(start, start + window))
        results[doc_id, text] = (
            doc_id,
            units,
            [unit for pos, unit in enumerate(units) if pos not in removed],
            removed,
        )
    return [results[pair] for pair in pairs]


def deduplicate_lines(pairs, width=5, min_pct=75):
    """Return each row's id, removed line numbers and remaining text."""
    seen_shingle_sets, results = [], {}
    for doc_id, text in in_order(pairs):
        lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            shingles = shingle_set(spaced_words(line.lower()), width)
            if any(
                is_jaccard_similar(shingles, seen, min_pct)
                for seen in seen_shingle_sets
            ):
                removed.append(line_no)
            seen_shingle_sets.append(shingles)
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (
            doc_id,
            removed,
            None if text is None else deduplicated_text,
        )
    return [results[pair] for pair in pairs]


def find_benchmark_matches(pairs, items, window=13):
    """Yield each row's id, word count, matched word positions, matched item ids and contamination flag."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in shingle_set(alphanumeric_words(text), window):
            item_ids_by_ngram.setdefault(ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    for doc_id, text in pairs:
        words = alphanumeric_words(text)
        matched = set()
        item_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    matched.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), sorted(matched), sorted(item_ids), bool(
            matched
        ) and 20 * len(matched) >= len(words)


def rank_top_documents(pairs, items, count=10):
    """Yield the item id, rank, document id and score of the top matches, scoring every document for every item."""
    docs = [
        (doc_id, Counter(words), len(words))
        for doc_id, text in pairs
        if (words := alphanumeric_words(text))
    ]
    n_terms = sum(length for *_, length in docs)
    doc_freq = Counter(term for _, tf, _ in docs for term in tf)
    for item_id, text in set(items):
        terms, scored = alphanumeric_words(text), []
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        }
        for doc_id, tf, length in docs:
            length_norm = 8 * (25 + 75 * length * len(docs) // n_terms)
            score = sum(
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
                for term in terms
            )
            scored += [(-score, doc_id is None, doc_id)] * (score > 0)
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:count], 1):
            yield item_id, rank, doc_id, -score


def get_valid_vectors(rows):
    """Map each id to its smallest (vector, label) pair, skipping rows with null or non-finite values."""
    valid_rows = (
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    )
    return {
        vec_id: (vector, label)
        for vec_id, vector, label in sorted(valid_rows, reverse=True)
    }


def mine_triplets(rows, spacing, n_positives=5, n_negatives=3):
    """Yield the anchor, positive, rank, negative and both scores, scoring every row against every anchor."""
    valid = get_valid_vectors(rows)
    quantized = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, (vector, label) in valid.items()
    }
    for anchor_id in (vec_id for vec_id in quantized if vec_id % spacing == 0):
        anchor, anchor_label = quantized[anchor_id]
        scores = {
            vec_id: sum(x * y for x, y in zip(anchor, vector))
            for vec_id, (vector, _) in quantized.items()
        }
        ranked = sorted(
            quantized.keys() - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [
            vec_id for vec_id in ranked if quantized[vec_id][1] != anchor_label
        ]
        for positive in [
            vec_id for vec_id in ranked if quantized[vec_id][1] == anchor_label
        ][:n_positives]:
            hard_negatives = [
                neg
                for neg in negatives
                if 50 * scores[positive] <= 100 * scores[neg] <= 95 * scores[positive]
            ]
            for rank, negative in enumerate(hard_negatives[:n_negatives], 1):
                yield anchor_id, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def find_longest_match(text, items):
    """Return the length, start, item id and item start of the longest word sequence shared with an item, or None."""
    postings = defaultdict(list)
    for item_idx, (_, item) in enumerate(items):
        for pos, word in enumerate(alphanumeric_words(item)):
            postings[word].append((item_idx, pos))
    match_lengths, matches = {}, []
    for end, word in enumerate(alphanumeric_words(text)):
        match_lengths = {
            (item_idx, pos): match_lengths.get((item_idx, pos - 1), 0) + 1
            for item_idx, pos in postings[word]
        }
        matches += [
            (
                -length,
                end + 1 - length,
                items[item_idx][0] is None,
                str(items[item_idx][0]),
                pos + 1 - length,
            )
            for (item_idx, pos), length in match_lengths.items()
        ]
    if not matches:
        return None
    length, start, has_null_id, item_id, item_start = min(matches)
    return -length, start, None if has_null_id else item_id, item_start
