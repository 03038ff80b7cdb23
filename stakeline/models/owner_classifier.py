"""Financial owner classifier, trained on manually reviewed labels to correct keyword errors."""

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    pmod,
    transform,
    try_divide,
    when,
)

from stakeline.analysis.keywords import get_latest_reviews
from stakeline.functions.text import tokenize_words
from stakeline.models.propensity import sigmoid
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import join_lookup
from stakeline.runtime.small_tables import collect_bounded, create_small_dataframe

log = logging.getLogger(__name__)

TEST_FROM = dt.date(2026, 1, 1)
FEATURES = 1 << 18

# Weights are stored as integer multiples of this unit, so that scores do not depend on row order.
_WEIGHT_UNIT = 1e-3


def financial_owner_classifier(
    rosters: DataFrame,
    reviews: DataFrame,
    test_from: dt.date = TEST_FROM,
    num_features: int = FEATURES,
) -> DataFrame:
    """Score every owner with a logistic regression on tokens from its names, types and roles.

    An owner's label is its latest decided review. Labels dated before ``test_from`` form the
    training set. The rest are held out, and the test AUC is logged alongside that of the keyword
    flag. Tokens are hashed into ``num_features`` buckets, with no minimum frequency.
    """
    identified = rosters.where(col("owner_id").isNotNull())
    labels = get_latest_reviews(reviews).select(
        "owner_id",
        "reviewed_label",
        when(col("reviewed_on") < test_from, "train")
        .otherwise("test")
        .alias("data_split"),
    )
    tokens = materialize(_extract_owner_tokens(identified), "owner-traits")
    # HashingTF maps an integer term to the same index as pmod(hash(term), num_features).
    tokens = tokens.withColumn("term", F.hash("trait"))
    tokens = tokens.withColumn("feature", pmod(F.hash("term"), lit(num_features)))
    train_df = join_lookup(
        tokens, labels.where(col("data_split") == "train"), ["owner_id"]
    )
    intercept, weights = _fit(train_df, num_features)

    weights_df = create_small_dataframe(
        rosters.sparkSession, weights.items(), "feature int, weight bigint"
    )
    log_odds = (intercept + coalesce(F.sum("weight"), lit(0))) * _WEIGHT_UNIT
    scored = materialize(
        tokens.join(broadcast(weights_df), "feature", "left")
        .groupBy("owner_id")
        .agg(
            F.max(col("trait") == "keyword:true").alias("keyword_flag"),
            sigmoid(log_odds).alias("score"),
        )
        .join(labels, "owner_id", "left")
        .fillna("unlabelled", "data_split")
        .select("owner_id", "keyword_flag", "reviewed_label", "data_split", "score"),
        "owner-scores",
    )
    if aucs := held_out_auc(scored):
        log.info(
            "Test AUC: %(score)s for the model, %(keyword_flag)s for the keywords.",
            aucs,
        )
    return scored


def held_out_auc(scored: DataFrame) -> dict[str, float | None]:
    """Compute the area under the ROC curve for ``score`` and ``keyword_flag`` on the test set."""
    label = col("reviewed_label")
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("predictor").orderBy("value")
    )
    u_statistic = F.sum(col("positives") * (col("up_to_here") - col("negatives") / 2))
    auc_df = (
        scored.where(col("data_split") == "test")
        .select(
            label,
            F.round("score", 6).alias("score"),
            col("keyword_flag").cast("double"),
        )
        .unpivot([label], ["score", "keyword_flag"], "predictor", "value")
        .groupBy("predictor", "value")
        .agg(count_if(label).alias("positives"), count_if(~label).alias("negatives"))
        .withColumn("up_to_here", cumulative_negatives)
        .groupBy("predictor")
        .agg(
            try_divide(
                u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
            )
        )
    )
    return dict(collect_bounded(auc_df, "predictors"))


def _extract_owner_tokens(rosters: DataFrame) -> DataFrame:
    """Return each owner's distinct ``trait`` tokens, which always include its keyword flag."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return transform(
            coalesce(values, array()), lambda word: concat(lit(prefix), word)
        )

    stake = when(col("pct") > 50, "majority").when(col("pct") > 0, "minority")
    tokens = concat(
        add_prefix("keyword:", array(col("is_financial").cast("string"))),
        add_prefix("name:", tokenize_words("owner_name")),
        add_prefix("type:", tokenize_words("owner_type")),
        add_prefix("role:", tokenize_words("role_code")),
        add_prefix("stake:", tokenize_words("stake")),
    )
    return (
        rosters.select(
            "owner_id",
            "owner_name",
            "owner_type",
            "role_code",
            "is_financial",
            stake.alias("stake"),
        )
        .distinct()
        .select("owner_id", explode(tokens).alias("trait"))
        .distinct()
    )


def _fit(train_df: DataFrame, num_features: int) -> tuple[int, dict[int, int]]:
    """Fit the model and return its intercept and non-zero weights.

    Terms are deduplicated to one per owner and feature.
    """
    examples = materialize(
        train_df.groupBy("owner_id", "reviewed_label", "feature")
        .agg(F.min("term").alias("term"))
        .groupBy("owner_id", col("reviewed_label").cast("double").alias("label"))
        .agg(collect_list("term").alias("terms")),
        "training-owners",
    )
    class_counts = dict(collect_bounded(examples.groupBy("label").count(), "labels"))
    if len(class_counts) < 2:
        return 0, {}

    vectorizer = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="features"
    )
    estimator = LogisticRegression(
        regParam=1 / sum(class_counts.values()), standardization=False
    )
    model = estimator.fit(vectorizer.transform(examples))
    quantized = (
        round(weight / _WEIGHT_UNIT) for weight in model.coefficients.toArray().tolist()
    )
    weights = {feature: weight for feature, weight in enumerate(quantized) if weight}
    return round(model.intercept / _WEIGHT_UNIT), weights
