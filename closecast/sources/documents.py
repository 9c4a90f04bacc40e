"""Serialization and parsing of the JSON forecast documents served to clients."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions.cells import date_cell, parsed_once
from closecast.functions.numeric import is_finite

DOCUMENT_SCHEMA = (
    "symbol string, current_price double, predicted_prices array<double>, prediction_dates array<date>, "
    "confidence_interval struct<lower: array<double>, upper: array<double>>"
)
DOCUMENT_KEYS = (
    "symbol",
    "current_price",
    "predicted_prices",
    "prediction_dates",
    "confidence_interval",
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON string. Group 1 captures everything after the opening quote.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def to_json_document(*leading_keys: str) -> Column:
    """Serialize the ``leading_keys`` and ``DOCUMENT_KEYS`` columns to JSON. Missing prices are written as null."""
    return F.to_json(
        F.struct(*leading_keys, *DOCUMENT_KEYS), {"ignoreNullFields": "false"}
    )


def write_documents(forecasts: DataFrame, path: str, *leading_keys: str) -> None:
    """Overwrite ``path`` with one JSON document per line."""
    forecasts.select(to_json_document(*leading_keys)).write.mode("overwrite").text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON lines under ``path``, returning the raw ``document`` and its parsed fields."""
    parsed = F.from_json("value", DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    return spark.read.text(path).select(
        F.col("value").alias("document"), F.inline(F.array(parsed))
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Validate bodies against the document schema, returning typed fields or a rejection ``reason`` per response.

    Types are not coerced. A quoted number, a null element or trailing text invalidates the whole response.
    Only rejected rows keep their ``body``.
    """
    parsed = responses.dropDuplicates(["response_id"]).select(
        "*", parsed_once(members=_parse_json_members(F.col("body")))
    )
    interval = F.from_json(
        "members._confidence_interval", "_lower string, _upper string"
    )
    fields = parsed_once(
        symbol=_text(F.col("members._symbol")),
        current_price=F.col("members._current_price").try_cast("double"),
        predicted_prices=_parse_number_array(F.col("members._predicted_prices")),
        prediction_dates=_parse_date_array(F.col("members._prediction_dates")),
        confidence_interval=F.struct(
            _parse_number_array(interval["_lower"]).alias("lower"),
            _parse_number_array(interval["_upper"]).alias("upper"),
        ),
    )
    price_array_cols = (
        "predicted_prices",
        "confidence_interval.lower",
        "confidence_interval.upper",
    )
    matches_schema = (
        F.col("symbol").isNotNull()
        & F.forall(F.concat(F.array("current_price"), *price_array_cols), is_finite)
        & F.forall("prediction_dates", F.isnotnull)
    )
    reason = (
        F.when(~F.col("status_code").eqNullSafe(200), "failed_request")
        .when(F.col("members").isNull(), "malformed_json")
        .when(~matches_schema.eqNullSafe(True), "schema_mismatch")
    )
    rejected_body = F.when(F.col("reason").isNotNull(), F.col("body")).alias("body")
    validated = parsed.select("*", fields).withColumn("reason", reason)
    return validated.select(
        "response_id",
        "served_at",
        "status_code",
        *DOCUMENT_KEYS,
        "reason",
        rejected_body,
    )


def _parse_json_members(body: Column) -> Column:
    """Parse the top-level fields as strings, or return null unless ``body`` is exactly one JSON object.

    For duplicate keys, the last value is used. This works around three cases where Spark's parser is too lenient:

    - Parsed as strings, "7" and 7 are indistinguishable, so all strings, including keys, are prefixed with ``_``.
    - It ignores content after the first value, so the body is wrapped in an array whose second element must be a
      sentinel that the body cannot contain: its own MD5 digest.
    - It continues after an error inside a field and reports it only in the corrupt-record column.
    """
    prefixed_body = F.regexp_replace(body, _JSON_STRING_PATTERN, '"_$1')
    digest = F.md5(body)
    wrapped = F.concat(
        F.lit('{"items":['), prefixed_body, F.lit(',{"digest":"'), digest, F.lit('"}]}')
    )
    fields_ddl = ", ".join(f"_{key}: string" for key in DOCUMENT_KEYS)
    schema = f"items array<struct<digest: string, {fields_ddl}>>, damage string"
    parsed = F.from_json(
        wrapped, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    )

    def extract_if_valid(result: Column) -> Column:
        items = result["items"]
        return F.when(
            result["damage"].isNull() & (F.get(items, 1)["digest"] == digest), items[0]
        )

    return F.transform(F.array(parsed), extract_if_valid)[0]


def _text(value: Column) -> Column:
    return F.when(value.startswith("_"), F.substr(value, F.lit(2)))


def _parse_number_array(value: Column) -> Column:
    return F.from_json(value, "array<double>", _STRICT_JSON_OPTIONS)


def _parse_date_array(value: Column) -> Column:
    return F.transform(
        F.from_json(value, "array<string>"), lambda element: date_cell(_text(element))
    )
