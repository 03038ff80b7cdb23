"""Type conversion and deduplication for rows mapped to logical fields by ``select_by_alias``."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stakeline.functions.text import flag_keywords, strip
from stakeline.functions.values import clean_identifier, parse_number
from stakeline.home_health import CCN, FINANCIAL_PHRASES, RATINGS, Field
from stakeline.operators.calendars import AGENCY_DATE
from stakeline.operators.headers import as_text, bind_fields, normalize_headers
from stakeline.runtime.skew import deduplicate_by_key

UNDATED = dt.date(1900, 1, 1)
QUALITY_COLUMNS = [
    *AGENCY_DATE,
    "provider_name",
    "state",
    "quality_star",
    "survey_star",
    "declared_ownership_type",
]


def attach_entity_key(raw_df: DataFrame, key: Field = CCN) -> DataFrame:
    """Add the panel's join key to any published table.

    Headers are normalized to snake case, the key is resolved from its aliases and cleaned, and
    rows with a null key are dropped. All other columns are preserved.
    """
    df = normalize_headers(raw_df)
    key_col = bind_fields(df.columns, [key])[key.name]
    cleaned_key = clean_identifier(expr(as_text(key_col, dict(df.dtypes)[key_col])))
    return df.withColumn(key.name, cleaned_key).where(col(key.name).isNotNull())


def type_quality(quality: DataFrame) -> DataFrame:
    """Clean the agency key and parse both ratings, keeping every row."""
    return quality.withColumns(
        {
            "ccn": clean_identifier("ccn"),
            **{rating: parse_number(rating) for rating in RATINGS},
        }
    )


def dedupe_keep_first(df: DataFrame) -> DataFrame:
    """Keep the first row per agency and date in source order, even if its rating is suppressed."""
    return deduplicate_by_key(
        df.where(col("ccn").isNotNull()), AGENCY_DATE, ["row_ord"]
    )


def conform_quality(quality: DataFrame) -> DataFrame:
    """Return one typed row of ratings per agency and date."""
    return dedupe_keep_first(type_quality(quality)).select(*QUALITY_COLUMNS)


def conform_owners(
    owners: DataFrame, phrases: Sequence[str] = FINANCIAL_PHRASES
) -> DataFrame:
    """Parse roster fields and flag financial owners by keyword matching on the owner type.

    The flag is a heuristic: investors behind an operating company are false negatives, and family
    holding companies are false positives. Owner IDs are left unchanged.
    """
    return owners.withColumns(
        {
            "enrollment_id": strip("enrollment_id"),
            "pct": parse_number("pct"),
            "is_financial": flag_keywords("owner_type", phrases),
        }
    )


def fill_missing_snapshot_date(enrollments: DataFrame) -> DataFrame:
    """Add an early sentinel ``snapshot_date`` if the column is missing, so all rosters can join."""
    if "snapshot_date" in enrollments.columns:
        return enrollments
    return enrollments.withColumn("snapshot_date", lit(UNDATED))


def conform_enrollments(enrollments: DataFrame) -> DataFrame:
    """Clean both join keys. Rows with a null key are kept, as they still record a snapshot date."""
    return fill_missing_snapshot_date(enrollments).withColumns(
        {"enrollment_id": strip("enrollment_id"), "ccn": clean_identifier("ccn")}
    )
