"""Decode landed API responses into records without assuming a fixed schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    posexplode,
    regexp_replace,
    size,
    transform,
    transform_values,
    when,
)

from stakeline.functions.evaluation import evaluate_once, bind_once
from stakeline.functions.json_values import STRING_CONTENT_PATTERN, parse_json_strict
from stakeline.home_health import DCAT, PDC

PULL_KEY = ["portal", "dataset_id", "pull_date"]
PAGE_KEY = [*PULL_KEY, "page_offset"]

# from_json uses Java's float formatting, which turns the id 1234567890.0 into 1.23456789E9.
# Wrap numbers with a fraction or exponent in a sentinel-prefixed string to preserve their text.
_LOSSY_NUMBER_PATTERN = (
    r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
)
_UP_TO_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:"{STRING_CONTENT_PATTERN}"|[^":,\[]++|[:,\[](?!\s*+{_LOSSY_NUMBER_PATTERN}))*+[:,\[]\s*+)'
    rf"({_LOSSY_NUMBER_PATTERN})"
)
_NUMBER_SENTINEL = "\ufdd0number\ufdd0"


def decode_pages(pages: DataFrame) -> DataFrame:
    """Add ``records``, an array of field-to-string maps, and ``record_count`` to each response.

    Both are null for a malformed response, which distinguishes it from an empty page. ``pdc``
    nests its records under ``results``; ``dcat`` uses a top-level array or the ``data`` field.
    """
    body = col("body")
    has_lossy_number = col("_is_fragile")
    escaped = regexp_replace(
        body, _UP_TO_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    flagged = pages.withColumn(
        "_is_fragile", body.rlike(rf"[:,\[]\s*+{_LOSSY_NUMBER_PATTERN}")
    )
    parsed = _parse_page_bodies(
        flagged, when(has_lossy_number, escaped).otherwise(body), "map<string, string>"
    )
    records = col("records")
    unescaped = when(
        has_lossy_number, transform(records, _strip_number_sentinels)
    ).otherwise(records)
    return parsed.withColumn("records", unescaped).drop("_is_fragile")


def count_records(pages: DataFrame) -> DataFrame:
    """Add only ``record_count``. Much faster than :func:`decode_pages`, as fields are skipped."""
    return _parse_page_bodies(pages, col("body"), "struct<>").drop("records")


def unreadable_pages(decoded: DataFrame) -> DataFrame:
    """Return the decoded or counted responses that failed to parse, in their raw form."""
    return decoded.where(col("record_count").isNull()).drop("records", "record_count")


def page_records(decoded: DataFrame) -> DataFrame:
    """Explode to one row per record with its ``position``. Duplicate fields keep the last value."""
    record = col("record")
    keys = map_keys(record)
    last_entries = F.filter(
        map_entries(record),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry.key
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return (
        decoded.select("*", posexplode("records").alias("position", "record"))
        .drop("records")
        .withColumn(
            "record",
            when(has_duplicates, map_from_entries(last_entries)).otherwise(record),
        )
    )


def _parse_page_bodies(pages: DataFrame, body: Column, record_type: str) -> DataFrame:
    def extract_records(field: str, text: Column) -> Column:
        envelope = parse_json_strict(text, f"struct<{field}: array<{record_type}>>")
        return bind_once(
            envelope,
            lambda value: when(value.isNotNull(), coalesce(value[field], array())),
        )

    text, records = col("_text"), col("_found")
    wrapped_array = when(
        text.rlike(r"\A\s*+\["), concat(lit('{"data":'), text, lit("}"))
    )
    records_by_portal = when(
        col("portal") == PDC, extract_records("results", text)
    ).when(
        col("portal") == DCAT, extract_records("data", wrapped_array.otherwise(text))
    )
    return (
        pages.withColumn("_text", body)
        .withColumn("_found", evaluate_once(records_by_portal))
        .select(
            *pages.columns, when(~exists(records, isnull), records).alias("records")
        )
        .withColumn("record_count", array_size("records").cast("bigint"))
    )


def _strip_number_sentinels(record: Column) -> Column:
    pattern = rf'\A{_NUMBER_SENTINEL}|"{_NUMBER_SENTINEL}([^"]*)"'
    return transform_values(
        record, lambda _, value: regexp_replace(value, pattern, "$1")
    )
