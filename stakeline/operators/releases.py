"""Schema profiling and mapping for archived releases, whose rows store raw headers in ``cells``.

Headers are stored as data, so one query plan can profile and bind any number of releases.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lag,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from stakeline.functions.evaluation import evaluate_once
from stakeline.functions.text import snake_case
from stakeline.home_health import PANEL_FIELDS, Field
from stakeline.runtime.skew import join_lookup

RELEASE = ["source_key", "snapshot_date"]

FieldsBySource = Mapping[str, Sequence[Field]]


def header_inventory(archive: DataFrame) -> DataFrame:
    """List each release's raw headers with their normalized column names and flag collisions."""
    name_window = Window.partitionBy(*RELEASE, "column_name")
    return (
        _header_counts(archive)
        .where(col("raw_header").isNotNull())
        .select(
            *RELEASE,
            "raw_header",
            "column_name",
            (count("*").over(name_window) > 1).alias("collides"),
            "filled_count",
        )
    )


def profile_releases(
    archive: DataFrame, fields: FieldsBySource = PANEL_FIELDS
) -> DataFrame:
    """Return one row per release with its row count, headers, field bindings and schema errors.

    ``raw_headers`` and ``column_names`` are parallel arrays, sorted by column name.
    """
    names = col("column_names")
    header = when(col("raw_header").isNotNull(), struct("column_name", "raw_header"))
    missing = F.filter(
        "bindings", lambda field: field.is_required & field.bound_column.isNull()
    )
    colliding = F.filter(names, lambda name, index: name == get(names, index + 1))
    return (
        _header_counts(archive)
        .groupBy(*RELEASE)
        .agg(
            F.sum("rows_opened").alias("row_count"),
            sort_array(collect_list(header)).alias("headers"),
        )
        .select(
            *RELEASE,
            "row_count",
            col("headers.raw_header").alias("raw_headers"),
            col("headers.column_name").alias("column_names"),
        )
        .withColumn("bindings", _bindings(fields))
        .withColumn("missing_fields", sort_array(missing["field_name"]))
        .withColumn("colliding_columns", array_distinct(colliding))
        .withColumn(
            "is_usable", size("missing_fields") + size("colliding_columns") == 0
        )
    )


def field_bindings(profiles: DataFrame) -> DataFrame:
    """Return the column bound to each logical field in each release, or null if none matches."""
    return profiles.select(*RELEASE, inline("bindings"))


def unusable_releases(profiles: DataFrame) -> DataFrame:
    """Return the releases excluded from a build, with their schema errors and raw headers."""
    return profiles.where(~col("is_usable")).select(
        *RELEASE, "missing_fields", "colliding_columns", "raw_headers"
    )


def schema_drift_report(profiles: DataFrame) -> DataFrame:
    """List the columns added and removed since the source's previous release, comma-separated."""
    names = col("column_names")
    previous_names = lag(names).over(
        Window.partitionBy("source_key").orderBy("snapshot_date")
    )
    return profiles.select(
        *RELEASE,
        "row_count",
        array_join(array_except(names, previous_names), ",").alias("added_columns"),
        array_join(array_except(previous_names, names), ",").alias("removed_columns"),
        array_join("missing_fields", ",").alias("missing_fields"),
        array_join("colliding_columns", ",").alias("colliding_columns"),
        "is_usable",
    )


def bind_releases(
    archive: DataFrame, profiles: DataFrame, source_key: str, fields: Sequence[Field]
) -> DataFrame:
    """Return the rows of a source's usable releases, with one string column per logical field."""

    def resolve_header(field: Field) -> Column:
        return _value_at(col("raw_headers"), col("column_names"), _first_alias(field))

    def extract_value(field: Field) -> Column:
        header = col(f"header_of_{field.name}")
        value = _value_at(col("cells.raw_value"), col("cells.raw_header"), header)
        if field.distinct_when_absent:
            return when(header.isNull(), col("row_ord").cast("string")).otherwise(value)
        return value

    source_filter = col("source_key") == source_key
    headers = profiles.where(source_filter & col("is_usable")).select(
        "snapshot_date",
        *(resolve_header(f).alias(f"header_of_{f.name}") for f in fields),
    )
    values = struct(*(extract_value(field).alias(field.name) for field in fields))
    return (
        join_lookup(archive.where(source_filter), headers, ["snapshot_date"])
        .withColumn("bound", evaluate_once(values))
        .select("row_ord", "snapshot_date", "bound.*")
    )


def _header_counts(archive: DataFrame) -> DataFrame:
    """Per release and header, count the non-null values and the rows starting with that header."""
    return (
        archive.select(*RELEASE, posexplode_outer("cells").alias("position", "cell"))
        .groupBy(*RELEASE, col("cell.raw_header").alias("raw_header"))
        .agg(
            count("cell.raw_value").alias("filled_count"),
            count_if(coalesce("position", lit(0)) == 0).alias("rows_opened"),
        )
        .withColumn("column_name", snake_case("raw_header"))
    )


def _bindings(fields: FieldsBySource) -> Column:
    def build_binding(field: Field) -> Column:
        return struct(
            lit(field.name).alias("field_name"),
            _first_alias(field).alias("bound_column"),
            lit(field.required).alias("is_required"),
        )

    source_bindings = [
        when(col("source_key") == source, array(*map(build_binding, source_fields)))
        for source, source_fields in fields.items()
    ]
    return coalesce(*source_bindings, array())


def _first_alias(field: Field) -> Column:
    return get(array_intersect(lit(list(field.aliases)), "column_names"), 0)


def _value_at(values: Column, keys: Column, key: Column) -> Column:
    """Return the element of ``values`` at the first index of ``key`` in ``keys``, or null."""
    return get(values, (array_position(keys, key) - 1).cast("int"))
