"""Detect and mask personally identifiable information (PII) using only built-in Spark functions, with no shuffle.

A regex finds candidate spans, a validator filters them, and nearby context words raise or lower the score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.llm.corpus import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.1
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "tracking",
    "checksum",
)

# F.aggregate copies its accumulator at every step, so matches are aggregated in chunks of this size and then combined.
_CHUNK_SIZE = 128

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _chunk_array(values: Column) -> Column:
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_CHUNK_SIZE)
    )
    return F.transform(chunk_starts, lambda start: F.slice(values, start, _CHUNK_SIZE))


def _extract_digits(span: Column) -> Column:
    return F.regexp_extract_all(span, F.lit("[0-9]"), 0)


def _sum_integers(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def passes_luhn(span: Column) -> Column:
    """Return whether the digits of ``span`` pass the Luhn check."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        _sum_integers(F.transform(F.reverse(_extract_digits(span)), weight_digit)) % 10
        == 0
    )


def passes_mod_97(span: Column) -> Column:
    """Return whether ``span`` passes the IBAN mod-97 checksum."""
    rotated = F.regexp_replace(span, "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
        lambda c: F.conv(c, 36, 10).cast("int"),
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97,
        )
        == 1
    )


def _is_routing_number(span: Column) -> Column:
    weights = F.lit([3, 7, 1] * 3)
    return (
        _sum_integers(
            F.zip_with(
                _extract_digits(span),
                weights,
                lambda digit, weight: digit.cast("int") * weight,
            )
        )
        % 10
        == 0
    )


def _is_ip_address(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(span: Column) -> Column:
    return F.size(_extract_digits(span)).between(13, 19) & passes_luhn(span)


def _is_phone_number(span: Column) -> Column:
    return F.size(_extract_digits(span)).between(9, 15)


def _is_social_security_number(span: Column) -> Column:
    return ~span.rlike("^(000|666|9)|-00-|-0000$")


def _has_letters_and_digits(span: Column) -> Column:
    return span.rlike("[0-9]") & span.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``pattern`` is a Java regex, applied only to texts that match the cheaper ``hint`` prefilter.
    A match that passes the ``confirm`` validator gets ``score``, plus a bonus if a ``context`` word appears nearby.
    """

    kind: str
    hint: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = F.isnotnull


# Possessive quantifiers and leading assertions keep matching linear and avoid stack overflows on very long runs.
EMAIL = Recognizer(
    "email",
    "@",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.8,
    ("email", "e-mail", "mail", "contact"),
)
IP_ADDRESS = Recognizer(
    "ip",
    r"\.[0-9]",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    0.6,
    ("ip", "host", "address", "client"),
    _is_ip_address,
)
CARD = Recognizer(
    "card",
    "[0-9]",
    r"[0-9](?:[ -]?[0-9])++",
    0.7,
    ("card", "credit", "debit", "visa", "mastercard"),
    _is_card_number,
)
PHONE = Recognizer(
    "phone",
    r"\+",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.6,
    ("phone", "tel", "call", "mobile"),
    _is_phone_number,
)
IBAN = Recognizer(
    "iban",
    "[0-9]",
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
    0.8,
    ("iban", "account", "bank", "transfer"),
    passes_mod_97,
)
SOCIAL_SECURITY = Recognizer(
    "ssn",
    "-[0-9]",
    r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    0.3,
    ("ssn", "social security"),
    _is_social_security_number,
)
ROUTING_NUMBER = Recognizer(
    "routing", "[0-9]", r"\b[0-9]{9}\b", 0.3, ("routing", "aba"), _is_routing_number
)
SECRET = Recognizer(
    "secret",
    "[0-9]",
    r"(?<![\w-])[\w-]{24,}+",
    0.3,
    ("token", "secret", "key", "password", "bearer"),
    _has_letters_and_digits,
)

# The base recognizers reach MIN_SCORE in any context. The last three recognizers need a nearby context word.
BASE_RECOGNIZERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
RECOGNIZERS = (*BASE_RECOGNIZERS, IBAN, SOCIAL_SECURITY, ROUTING_NUMBER, SECRET)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context_text = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context_text.rlike(
            rf"(?i)(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})"
        ).cast("int")

    score = (
        recognizer.score
        + CONTEXT_BONUS * contains_any(recognizer.context)
        - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's validated spans. Offsets are running sums of match lengths and the gaps between them."""

    def build_spans(parts: Column) -> Column:
        def process_match(state: Column, match: Column) -> Column:
            before = parts.gaps[state.seen]
            after = parts.gaps[state.seen + 1]
            start = state.offset + F.length(before)
            end = start + F.length(match)
            span = F.array(
                F.struct(
                    F.lit(recognizer.kind),
                    start,
                    end,
                    _score_with_context(recognizer, before, after),
                )
            )
            spans = F.when(
                recognizer.confirm(match),
                F.concat(state.spans, span.cast(_SPANS_SCHEMA)),
            ).otherwise(state.spans)
            return F.struct(
                (state.seen + 1).alias("seen"),
                end.alias("offset"),
                spans.alias("spans"),
            )

        def process_chunk(acc: Column, matches: Column) -> Column:
            def append_chunk(state: Column) -> Column:
                return state.withField("spans", F.array_append(acc.spans, state.spans))

            return F.aggregate(
                matches,
                acc.withField("spans", F.array().cast(_SPANS_SCHEMA)),
                process_match,
                append_chunk,
            )

        empty_chunks = F.array().cast(f"array<{_SPANS_SCHEMA}>")
        initial_state = F.struct(
            F.lit(0).alias("seen"),
            F.lit(0).alias("offset"),
            empty_chunks.alias("spans"),
        )
        return F.flatten(
            F.aggregate(_chunk_array(parts.matches), initial_state, process_chunk).spans
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)

    def with_gaps(regex_matches: Column) -> Column:
        gaps = F.when(F.size(regex_matches) > 0, F.split(text, recognizer.pattern))
        return F.struct(regex_matches.alias("matches"), gaps.alias("gaps"))

    return F.when(
        text.rlike(recognizer.hint), _let(_let(matches, with_gaps), build_spans)
    ).otherwise(F.array().cast(_SPANS_SCHEMA))


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return ``(kind, start, end, score)`` for each PII match, ordered by recognizer and then by start.

    Offsets are in code points and the end is exclusive. Each recognizer takes the leftmost non-overlapping matches,
    and a match that fails validation is dropped, not retried. Spans of different kinds may overlap.
    """
    spans = F.concat(
        *(_find_validated_spans(text, recognizer) for recognizer in recognizers)
    )
    return F.filter(spans, lambda span: span.score >= min_score)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row. Rows are scanned independently, and null or empty text has no spans."""
    return docs.select(
        "doc_id", pii_spans(text_or_empty(), recognizers, min_score).alias("spans")
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each match with its kind, e.g. ``<EMAIL>``. Overlapping matches share one mask. Null text stays null."""
    text = F.col("text")

    def mask_chunk(acc: Column, spans: Column, segment: Column) -> Column:
        """Mask one chunk of spans. ``segment`` is the text from the previous chunk's end to the last span's start."""

        def mask_span(state: Column, span: Column) -> Column:
            gap = F.substring(
                segment, state.offset - acc.offset + 1, span.start - state.offset
            )
            mask = F.when(
                span.start >= state.offset,
                F.concat(gap, F.lit("<"), F.upper(span.kind), F.lit(">")),
            )
            offset = F.greatest(state.offset, span.end)
            return F.struct(
                offset.alias("offset"),
                F.concat_ws("", state.masked, mask).alias("masked"),
            )

        def append_chunk(state: Column) -> Column:
            return state.withField("masked", F.concat(acc.masked, state.masked))

        return F.aggregate(
            spans, acc.withField("masked", F.lit("")), mask_span, append_chunk
        )

    def process_chunk(acc: Column, spans: Column) -> Column:
        segment = F.substring(
            text, acc.offset + 1, F.array_max(spans.start) - acc.offset
        )
        return _let(segment, lambda x: mask_chunk(acc, spans, x))

    def append_remaining_text(state: Column) -> Column:
        return F.concat(state.masked, F.substr(text, state.offset + 1))

    spans = F.array_sort(
        pii_spans(text_or_empty(), recognizers, min_score),
        lambda left, right: left.start - right.start,
    )
    initial_state = F.struct(F.lit(0).alias("offset"), F.lit("").alias("masked"))
    return docs.withColumn(
        "text",
        F.aggregate(
            _let(spans, _chunk_array),
            initial_state,
            process_chunk,
            append_remaining_text,
        ),
    )
