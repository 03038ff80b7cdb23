"""Evaluate financial-owner phrases against manual reviews to decide which to drop or add."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from stakeline.functions.text import flag_keywords, tokenize_words
from stakeline.home_health import FINANCIAL_PHRASES
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import deduplicate_by_key, join_lookup

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each owner's latest labeled review as ``reviewed_label`` and ``reviewed_on``."""
    labeled = reviews.where(col("is_financial").isNotNull())
    newest_first = [desc("reviewed_on"), desc("review_id")]
    return deduplicate_by_key(labeled, ["associate_id_owner"], newest_first).select(
        col("associate_id_owner").alias("owner_id"),
        col("is_financial").alias("reviewed_label"),
        "reviewed_on",
    )


def keyword_accuracy(
    rosters: DataFrame, reviews: DataFrame, phrases: Sequence[str] = FINANCIAL_PHRASES
) -> DataFrame:
    """Compute precision and recall on reviewed owners, per phrase and for the full list (``any``).

    ``sole_hits`` and ``sole_false_alarms`` count the true and false positives matched only by
    that phrase, which shows the cost and benefit of dropping it.
    """
    phrase_by_flag = {f"flag_{index}": phrase for index, phrase in enumerate(phrases)}
    label = col("reviewed_label")
    match_count = col("matches")
    owners = (
        rosters.groupBy("owner_id")
        .agg(
            F.max(flag_keywords("owner_type", phrases)).alias("any"),
            *(
                F.max(flag_keywords("owner_type", [phrase_by_flag[flag]])).alias(flag)
                for flag in phrase_by_flag
            ),
        )
        .join(get_latest_reviews(reviews), "owner_id")
        .withColumn(
            "matches", sum((col(flag).cast("int") for flag in phrase_by_flag), lit(0))
        )
    )

    def build_metrics(flag: str, phrase: str) -> Column:
        is_flagged = col(flag)
        flagged_count = count_if(is_flagged)
        true_positives = count_if(is_flagged & label)
        return struct(
            lit(phrase).alias("phrase"),
            flagged_count.alias("flagged_owners"),
            true_positives.alias("hits"),
            try_divide(true_positives, flagged_count).alias("precision"),
            try_divide(true_positives, count_if(label)).alias("recall"),
            count_if(is_flagged & label & (match_count == 1)).alias("sole_hits"),
            count_if(is_flagged & ~label & (match_count == 1)).alias(
                "sole_false_alarms"
            ),
        )

    metrics = array(
        *(build_metrics(*item) for item in {"any": "any", **phrase_by_flag}.items())
    )
    return owners.agg(metrics.alias("lines")).select(inline("lines"))


def keyword_candidates(rosters: DataFrame, reviews: DataFrame) -> DataFrame:
    """Extract candidate keywords from the ``owner_type`` of financial owners the phrases miss.

    Counts cover reviewed owners that are not yet flagged. Sort by ``precision_floor``, the lower
    bound of the Wilson score interval, so a word seen only once does not rank first.
    """
    owner_types = rosters.select("owner_id", "owner_type", "is_financial").distinct()
    reviewed = materialize(
        owner_types.join(get_latest_reviews(reviews), "owner_id"), "reviewed-types"
    )
    flagged = reviewed.where("is_financial").select("owner_id").distinct()
    true_positives = col("new_hits")
    owner_count = col("new_hits") + col("new_false_alarms")
    margin = CONFIDENCE_Z * sqrt(
        true_positives * (1 - true_positives / owner_count) + CONFIDENCE_Z**2 / 4
    )
    lower_bound = (true_positives + CONFIDENCE_Z**2 / 2 - margin) / (
        owner_count + CONFIDENCE_Z**2
    )
    return (
        join_lookup(reviewed, flagged, ["owner_id"], "left_anti")
        .select(
            "owner_id",
            "reviewed_label",
            explode(tokenize_words("owner_type")).alias("word"),
        )
        .distinct()
        .groupBy("word")
        .agg(
            count_if("reviewed_label").alias("new_hits"),
            count_if(~col("reviewed_label")).alias("new_false_alarms"),
        )
        .where(true_positives > 0)
        .withColumn("precision_floor", lower_bound)
    )
