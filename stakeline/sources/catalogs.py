"""Parse the catalog documents of both portals into a single table of items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract,
    transform,
    when,
)

from stakeline.functions import json_values as J
from stakeline.functions.evaluation import evaluate_once
from stakeline.home_health import DCAT, PDC

# Matches the 8-4-4-4-12 hexadecimal UUID that follows /dataset/ in an API URL.
_UUID_IN_URL = r"(?i)/dataset/(\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12})"


def scan_catalogs(documents_df: DataFrame) -> DataFrame:
    """Return one row per catalog item with its position, title, raw ``modified`` and dataset id.

    Array elements that are not objects are skipped but still count toward the position. Malformed
    documents produce no rows; :func:`find_malformed_documents` lists them.
    """
    parsed_item = J.as_object(col("node"), ["title", "modified", "distribution"])
    item = col("item")
    distribution = col("distribution")
    return (
        documents_df.select(
            "doc_id",
            "portal",
            "pull_date",
            posexplode(_extract_catalog_items()).alias("item_pos", "node"),
        )
        .where(J.is_object(col("node")))
        .withColumn("item", evaluate_once(parsed_item))
        .withColumn("distribution", J.as_array(J.member(item, "distribution")))
        .select(
            "doc_id",
            "item_pos",
            "portal",
            "pull_date",
            coalesce(J.as_string(J.member(item, "title")), lit("")).alias("title"),
            J.as_string(J.member(item, "modified")).alias("modified"),
            coalesce(array_size(distribution), lit(0)).alias("distribution_count"),
            when(col("portal") == PDC, extract_distribution_id(distribution))
            .otherwise(extract_dataset_uuid(distribution))
            .alias("dataset_id"),
        )
    )


def find_malformed_documents(documents_df: DataFrame) -> DataFrame:
    """Return documents that are null, are invalid JSON, or do not match their portal's schema."""
    return documents_df.where(_extract_catalog_items().isNull()).select(
        "doc_id", "portal", "pull_date"
    )


def extract_distribution_id(distribution: Column) -> Column:
    """Extract the id from a ``pdc`` item's distributions.

    Each entry references its data by ``identifier``, falling back to ``%Ref:downloadURL`` if blank.
    The first reference that is a string or a non-empty array is used. For an array, the id is read
    from its first element, and the result is null if that element has no id.
    """

    def get_reference(entry: Column) -> Column:
        identifier = J.member(entry, "identifier")
        download_ref = J.member(entry, "%Ref:downloadURL")
        return when(J.is_blank(identifier), download_ref).otherwise(identifier)

    def is_valid_reference(node: Column) -> Column:
        return J.as_string(node).isNotNull() | (array_size(J.as_array(node)) > 0)

    def extract_id(node: Column) -> Column:
        first_element = J.as_object(get(J.as_array(node), 0), ["identifier"])
        return coalesce(
            J.as_string(node), J.as_string(J.member(first_element, "identifier"))
        )

    entries = transform(
        distribution, lambda node: J.as_object(node, ["identifier", "%Ref:downloadURL"])
    )
    return get(
        transform(
            F.filter(transform(entries, get_reference), is_valid_reference), extract_id
        ),
        0,
    )


def extract_dataset_uuid(distribution: Column) -> Column:
    """Extract the first dataset UUID from the access and download URLs of a ``dcat`` item."""
    url_fields = ["accessURL", "downloadURL"]

    def extract_uuids(entry: Column) -> Column:
        urls = [J.as_string(J.member(entry, name)) for name in url_fields]
        return array(*(regexp_extract(url, _UUID_IN_URL, 1) for url in urls))

    entries = transform(distribution, lambda node: J.as_object(node, url_fields))
    return get(
        F.filter(flatten(transform(entries, extract_uuids)), lambda uuid: uuid != ""), 0
    )


def _extract_catalog_items() -> Column:
    body = J.tag_strings(col("body"))
    envelope = J.parse_json_strict(
        body, J.tagged_struct_schema(["dataset"], "array<string>")
    )
    return when(col("portal") == PDC, J.parse_json_strict(body, "array<string>")).when(
        col("portal") == DCAT, J.member(envelope, "dataset")
    )
