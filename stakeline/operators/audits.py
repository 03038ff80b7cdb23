"""Data quality checks for raw records that the build would otherwise silently drop or accept."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from stakeline.functions.text import flag_keywords
from stakeline.functions.values import parse_number
from stakeline.home_health import (
    DIRECT_STAKE_ROLE,
    FINANCIAL_PHRASES,
    HIGHEST_STAR,
    LOWEST_STAR,
    RATINGS,
)
from stakeline.operators.calendars import (
    AGENCY_DATE,
    agency_history,
    calendar,
    date_set,
)
from stakeline.operators.linkage import (
    LINK,
    distinct_bridge,
    link_rosters,
    pair_snapshots,
)
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import deduplicate_by_key, join_lookup

STAKE_TOLERANCE = 0.5

_METADATA_COLUMNS = (
    "row_ord",
    "snapshot_date",
    "source_key",
    "source_dataset_id",
    "loaded_at",
)


def number_spellings(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each distinct raw value of the numeric fields, with its parsed value and row count."""
    return (
        df.unpivot([], list(fields), "field_name", "raw_value")
        .where(col("raw_value").isNotNull())
        .groupBy("field_name", "raw_value")
        .agg(
            parse_number("raw_value").alias("parsed_value"),
            count("*").alias("row_count"),
        )
    )


def owner_type_flags(
    owners: DataFrame, phrases: Sequence[str] = FINANCIAL_PHRASES
) -> DataFrame:
    """Return each distinct owner type with its flag and row count, for tuning the keyword list."""
    return owners.groupBy("owner_type").agg(
        flag_keywords("owner_type", phrases).alias("is_financial"),
        count("*").alias("row_count"),
    )


def validate_quality_rows(typed_quality: DataFrame) -> DataFrame:
    """Return one row per violation in ``type_quality`` output, flagging rows the build drops."""
    has_key = col("ccn").isNotNull()
    ratings = typed_quality.select("row_ord", *AGENCY_DATE, *RATINGS)
    deduplicated = deduplicate_by_key(
        ratings.where(has_key), AGENCY_DATE, ["row_ord"]
    ).select(
        *AGENCY_DATE,
        col("row_ord").alias("kept_row"),
        struct(*RATINGS).alias("kept_ratings"),
    )
    is_duplicate = col("row_ord") > col("kept_row")
    ratings_match = struct(*RATINGS) == col("kept_ratings")
    checks = {
        "no_key": ~has_key,
        "odd_key": ~col("ccn").rlike(r"\A[A-Za-z0-9]{6}\z"),
        "repeat": is_duplicate & ratings_match,
        "conflict": is_duplicate & ~ratings_match,
        "out_of_range": (least(*RATINGS) < LOWEST_STAR)
        | (greatest(*RATINGS) > HIGHEST_STAR),
    }
    violations = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    return (
        join_lookup(ratings, deduplicated, AGENCY_DATE, "left")
        .select(
            "row_ord",
            explode(violations).alias("problem"),
            "snapshot_date",
            "ccn",
            (~has_key | is_duplicate).alias("is_dropped"),
        )
        .where(col("problem").isNotNull())
    )


def bridge_coverage(
    typed_quality: DataFrame, rosters: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Count unmatched roster rows and agencies per date when joining rosters to ratings."""
    roster_sizes = materialize(
        rosters.groupBy("snapshot_date", "enrollment_id")
        .agg(count("*").alias("rows"))
        .join(broadcast(pair_snapshots(rosters, enrollments)), "snapshot_date"),
        "roster-sizes",
    )
    bridge = distinct_bridge(enrollments)
    roster_counts = roster_sizes.groupBy("snapshot_date", "bridge_date").agg(
        F.sum("rows").alias("roster_rows")
    )
    unmatched_counts = (
        roster_sizes.join(bridge, LINK, "left_anti")
        .groupBy("snapshot_date")
        .agg(F.sum("rows").alias("unbridged_rows"))
    )
    is_rated = col("is_rated")
    is_owned = col("is_owned")
    rated = typed_quality.select(
        *AGENCY_DATE,
        col("ccn").isNotNull().alias("is_rated"),
        lit(False).alias("is_owned"),
    )
    owned = roster_sizes.join(bridge, LINK).select(*AGENCY_DATE, lit(False), lit(True))
    agency_counts = (
        rated.union(owned)
        .groupBy(*AGENCY_DATE)
        .agg(F.max(is_rated).alias("is_rated"), F.max(is_owned).alias("is_owned"))
        .groupBy("snapshot_date")
        .agg(
            count_if(is_rated).alias("quality_agencies"),
            count_if(is_rated & is_owned).alias("linked_agencies"),
            count_if(is_owned & ~is_rated).alias("orphan_agencies"),
        )
    )
    count_cols = ["roster_rows", "unbridged_rows", *agency_counts.columns[1:]]
    return (
        roster_counts.join(unmatched_counts, "snapshot_date", "left")
        .join(agency_counts, "snapshot_date", "full")
        .select(
            "snapshot_date",
            "bridge_date",
            *count_cols,
            try_divide("linked_agencies", "quality_agencies").alias("coverage"),
        )
        .fillna(0, count_cols)
    )


def direct_stake_audit(rosters: DataFrame) -> DataFrame:
    """Check whether the direct stakes of each enrollment sum to 100 percent.

    Stakes are summed as decimals, so the total does not depend on row order.
    """
    enrollment_key = ["snapshot_date", "enrollment_id"]
    stakes = (
        rosters.where(
            (col("role_code") == DIRECT_STAKE_ROLE) & isnotnull("enrollment_id")
        )
        .groupBy(*enrollment_key, "owner_id")
        .agg(F.max(when(col("pct").between(0, 100), col("pct"))).alias("stake"))
    )
    exact_sum = F.sum(col("stake").cast("decimal(28, 18)"))
    total = col("total_pct")
    return (
        stakes.groupBy(*enrollment_key)
        .agg(
            count("*").alias("direct_owners"),
            count_if(col("stake").isNull()).alias("unknown_stakes"),
            coalesce(F.round(exact_sum, 2).cast("double"), lit(0.0)).alias("total_pct"),
        )
        .withColumn(
            "verdict",
            when(total > 100 + STAKE_TOLERANCE, "over")
            .when(col("unknown_stakes") > 0, "unknown")
            .when(total < 100 - STAKE_TOLERANCE, "under")
            .otherwise("ok"),
        )
    )


def keyword_sensitivity(
    typed_quality: DataFrame,
    rosters: DataFrame,
    enrollments: DataFrame,
    phrases: Sequence[str] = FINANCIAL_PHRASES,
) -> DataFrame:
    """Compute the panel's summary metrics for each leave-one-out variant of the keyword list.

    Each variant has its own flag column, so all of them are computed in one pass over the data.
    """
    variants = {"none": phrases} | {
        dropped: [phrase for phrase in phrases if phrase != dropped]
        for dropped in phrases
    }
    flags = {f"flag_{i}": dropped for i, dropped in enumerate(variants)}
    by_enrollment = (
        rosters.where(flag_keywords("owner_type", phrases))
        .groupBy("snapshot_date", "enrollment_id")
        .agg(
            *(
                F.max(flag_keywords("owner_type", variants[dropped])).alias(flag)
                for flag, dropped in flags.items()
            )
        )
    )
    snapshot_pairs = pair_snapshots(rosters, enrollments)
    by_agency = (
        link_rosters(by_enrollment, snapshot_pairs, distinct_bridge(enrollments))
        .groupBy(*AGENCY_DATE)
        .agg(*(F.max(flag).alias(flag) for flag in flags))
    )

    def build_variant_struct(flag: str, dropped: str) -> Column:
        is_flagged = col(flag)
        return struct(
            lit(dropped).alias("dropped_phrase"),
            is_flagged.alias("is_flagged"),
            (is_flagged & (count_if(is_flagged).over(agency_history()) == 1)).alias(
                "is_first"
            ),
            (is_flagged & ~lag(is_flagged).over(agency_history())).alias(
                "is_transition"
            ),
        )

    metrics = (
        typed_quality.select(*AGENCY_DATE)
        .where(col("ccn").isNotNull())
        .distinct()
        .join(by_agency, AGENCY_DATE, "left")
        .fillna(False, list(flags))
        .select(
            array(*(build_variant_struct(*pair) for pair in flags.items())).alias(
                "variants"
            )
        )
        .select(inline("variants"))
        .groupBy("dropped_phrase")
        .agg(
            count_if("is_flagged").alias("flagged_rows"),
            count_if("is_first").alias("flagged_agencies"),
            (count_if("is_flagged") / count("*")).alias("flagged_share"),
            count_if("is_transition").alias("transitions"),
        )
    )
    variant_names = rosters.sparkSession.tvf.explode(lit(list(variants))).toDF(
        "dropped_phrase"
    )
    return variant_names.join(metrics, "dropped_phrase", "left").fillna(
        0, ["flagged_rows", "flagged_agencies", "transitions"]
    )


def snapshot_row_changes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Diff each raw snapshot against the previous one to detect duplicate downloads.

    Rows are shuffled as SHA-256 content hashes, so shuffle size is independent of table width.
    """

    def hash_rows(source_key: str, df: DataFrame) -> DataFrame:
        content = to_json(
            struct(*(name for name in df.columns if name not in _METADATA_COLUMNS))
        )
        return df.select(
            lit(source_key).alias("source_key"),
            "snapshot_date",
            unhex(sha2(content, 256)).alias("content"),
        )

    snapshot_key = ["source_key", "snapshot_date"]
    row_hashes = reduce(
        DataFrame.unionByName, (hash_rows(*source) for source in tables.items())
    )
    sizes = (
        row_hashes.groupBy("source_key", "content")
        .agg(date_set().alias("dates"))
        .withColumn("snapshot_date", explode("dates"))
        .join(broadcast(calendar(row_hashes, ["source_key"])), snapshot_key)
        .groupBy(*snapshot_key, "previous_date")
        .agg(
            count("*").alias("size"),
            count_if(array_contains("dates", col("previous_date"))).alias("kept_rows"),
        )
    )
    previous_size = lag("size").over(
        Window.partitionBy("source_key").orderBy("snapshot_date")
    )
    return (
        sizes.select(
            *snapshot_key,
            "previous_date",
            (col("size") - col("kept_rows")).alias("added_rows"),
            (previous_size - col("kept_rows")).alias("removed_rows"),
            "kept_rows",
        )
        .where(col("previous_date").isNotNull())
        .withColumn("is_stale", col("added_rows") + col("removed_rows") == 0)
    )
