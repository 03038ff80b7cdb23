"""Score document quality with a small, interpretable rule ensemble over text statistics.

The model is trained on a bounded sample of labelled documents. Scoring evaluates the rules as a
Spark column expression in a single scan, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, isnotnull, lit, xxhash64

from stakeline.llm.frames import add_derived_columns
from stakeline.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from stakeline.llm.tasks import apply_text_udf, text_as_utf8
from stakeline.llm.text_counts import COUNTS_SCHEMA, count_all
from stakeline.llm.training import MAX_LABELLED, with_labels
from stakeline.runtime.scratch import temporary_tables

# Maps each feature name to its (numerator, denominator) count fields.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "sentence_line_share": ("n_sentence_lines", "n_lines"),
}


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    lasso: float = 1.0,
) -> RuleEnsemble:
    """Train on at most ``max_labelled`` documents that ``labels`` marks as good (1) or bad (0).

    Null and conflicting labels are ignored. With no labels, the model scores every document 0.5.
    """
    with temporary_tables():
        labelled = with_labels(docs, labels, max_labelled).where(isnotnull("label"))
        examples = (
            add_derived_columns(labelled, _text_counts_column(), _build_feature_columns)
            .withColumn("draw", xxhash64("text", "label"))
            .drop("text")
            .orderBy("draw")
            .limit(max_labelled)
            .toArrow()
        )
    features = {name: examples[name].to_numpy() for name in ("n_words", *RATIOS)}
    return fit_rule_ensemble(features, examples["label"].to_numpy(), lasso=lasso)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the text is high quality.

    Null or empty texts are scored with all features set to zero. The score depends only on the
    text, so duplicate rows get identical scores.
    """
    return add_derived_columns(
        docs,
        _text_counts_column(),
        lambda counts: {"score": model.probability(_build_feature_columns(counts))},
    )


def _text_counts_column() -> Column:
    return apply_text_udf(count_all, COUNTS_SCHEMA, text_as_utf8())


def _build_feature_columns(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double")} | ratios
