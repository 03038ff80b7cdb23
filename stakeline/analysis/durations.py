"""Duration analysis of the time agencies spend with or without a financial owner.

Only rows with a roster are used, so a missing roster neither starts nor ends an ownership spell.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    product,
    when,
)

from stakeline.functions.text import category_label
from stakeline.operators.calendars import agency_history
from stakeline.operators.panel import has_roster


def financial_ownership_spells(panel: DataFrame) -> DataFrame:
    """Return each continuous spell of financial ownership with its first and last rating."""
    history_window = agency_history()
    is_financial = col("any_financial_owner")
    date = col("snapshot_date")
    return (
        panel.where(has_roster(panel))
        .withColumns(
            {
                "was_flagged": lag(is_financial).over(history_window),
                "next_date": lead(date).over(history_window),
            }
        )
        .where(is_financial)
        .withColumn("starts_spell", ~col("was_flagged").eqNullSafe(True))
        .withColumn("spell_number", count_if("starts_spell").over(history_window))
        .groupBy("ccn", col("spell_number").cast("int").alias("spell_number"))
        .agg(
            F.min(date).alias("start_date"),
            F.max(date).alias("last_date"),
            max_by("next_date", date).alias("ended_on"),
            count("*").alias("snapshot_count"),
            F.max(col("was_flagged").isNull()).alias("start_unseen"),
            min_by("quality_star", date).alias("first_star"),
            max_by("quality_star", date).alias("last_star"),
        )
    )


def time_to_financial_ownership(panel: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve for time to financial ownership, by declared type.

    Agencies with a financial owner on their first roster were never at risk and are excluded. The
    curve is computed from daily counts, so window partitions are bounded by the number of days.
    """
    date = col("snapshot_date")
    agencies = (
        panel.where(has_roster(panel))
        .groupBy("ccn")
        .agg(
            category_label(min_by("declared_ownership_type", date)).alias(
                "declared_type"
            ),
            F.min(date).alias("entered_on"),
            F.min(when(col("any_financial_owner"), date)).alias("acquired_on"),
            F.max(date).alias("last_seen_on"),
        )
        .where(~col("acquired_on").eqNullSafe(col("entered_on")))
    )
    duration = datediff(coalesce("acquired_on", "last_seen_on"), "entered_on")
    type_window = Window.partitionBy("declared_type")
    return (
        agencies.groupBy("declared_type", duration.alias("duration_days"))
        .agg(count("*").alias("ended"), count("acquired_on").alias("acquired"))
        .select(
            "declared_type",
            "duration_days",
            F.sum("ended")
            .over(type_window.orderBy(desc("duration_days")))
            .alias("at_risk"),
            "acquired",
            (col("ended") - col("acquired")).alias("censored"),
        )
        .withColumn(
            "survival",
            product(1 - col("acquired") / col("at_risk")).over(
                type_window.orderBy("duration_days")
            ),
        )
    )
