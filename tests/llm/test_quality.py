import random

import brute_force
import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from made_up import documents, generate_prose
from pyspark.sql.functions import col
from support import get_data_dir, get_executed_plan, read_rows

from stakeline.llm import quality_rules, queries, rule_ensemble
from stakeline.llm.ragged import Ragged
from stakeline.llm.text_counts import count_all
from stakeline.llm.training import Design, fit_logistic, sigmoid
from stakeline.runtime.small_tables import create_small_dataframe

pieces = st.sampled_from(
    ["a ", "b ", "a a a ", "é", "\n", "\r", "\x1c", "\u00a0", "#|", "🙂"]
)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.lists(st.lists(pieces, max_size=30).map("".join), min_size=1, max_size=5)
)
def test_counts_do_not_leak_between_texts(texts):
    counts = count_all(Ragged.from_bytes([text.encode() for text in texts]))
    actual = zip(*(counts[name] for name in quality_rules.BASE_COUNTS), strict=True)
    assert list(actual) == list(map(brute_force.base_counts, texts))


def test_log_ratio_rejects_low_quality_text_and_keeps_unseen_prose(spark):
    rng = random.Random(0)
    high_quality = [generate_prose(rng, 300) for _ in range(300)]
    low_quality = [
        " | ".join(generate_prose(rng, 200).upper().split()) for _ in range(30)
    ]
    docs = documents(spark, list(enumerate(high_quality + low_quality)))
    trusted_ids = spark.range(150).toDF("doc_id")
    broadcast_ratios, joined_ratios = (
        quality_rules.fit_log_ratios(
            quality_rules.mark_trusted(docs, trusted_ids, threshold)
        )
        for threshold in (150, 149)
    )
    assert (broadcast_ratios == joined_ratios).all()
    filtered_df = quality_rules.evaluate_quality(docs, broadcast_ratios).where("kept")
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(300))
    assert (
        get_executed_plan(filtered_df)
        .partition("Initial Plan")[0]
        .count("ArrowEvalPython")
        == 1
    )


def test_log_ratios_are_zero_without_trusted_documents(spark):
    docs = documents(spark, [(1, generate_prose(random.Random(0), 50))])
    assert not quality_rules.fit_log_ratios(
        quality_rules.mark_trusted(docs, docs.limit(0))
    ).any()


def test_quality_rules_match_sample_labels(spark):
    data_dir = get_data_dir("sf0.01")
    verdicts = {
        row.doc_id: row.kept
        for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert (
        np.mean(
            [
                verdicts[r["doc_id"]] == r["quality"]
                for r in read_rows(data_dir, "labels")
            ]
        )
        > 0.97
    )


def test_lasso_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(400, 12))
    targets = sigmoid(2 * matrix[:, 0] - matrix[:, 1] + 0.5)
    rows, columns = np.nonzero(matrix)
    design = Design(rows, columns, matrix[rows, columns], matrix.shape)
    intercept, weights = fit_logistic(
        design, targets, np.ones(400), lasso=5.0, ridge=0.01
    )
    gradient = matrix.T @ (sigmoid(matrix @ weights + intercept) - targets)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-5, 5], abs=0.05)
        and np.abs(gradient[2:]).max() < 5
    )


def test_rule_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    values = np.random.default_rng(0).random((3000, 4))
    features = dict(zip("abcd", values.T, strict=True))
    labels = ((features["a"] > 0.6) & (features["b"] <= 0.5)).astype(int)
    train_features = {name: column[:2000] for name, column in features.items()}
    model = rule_ensemble.fit_rule_ensemble(train_features, labels[:2000], lasso=5.0)
    assert len(model.weights) < 20 and " and " in str(model)

    df = create_small_dataframe(
        spark, values.tolist(), "a double, b double, c double, d double"
    )
    scored_df = df.select(model.probability({name: col(name) for name in features}))
    scores = np.array(scored_df.collect()).ravel()
    terms = (
        weight * rule_ensemble.holds(rule, features)
        for rule, weight in model.weights.items()
    )
    assert scores == pytest.approx(sigmoid(sum(terms, model.intercept)))
    assert np.mean((scores >= 0.5)[2000:] == labels[2000:]) > 0.99


def test_classifier_accuracy_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    scored = queries.quality_scores(spark, data_dir).where("held_out").collect()
    assert (
        np.mean([r.predicted == labels[r.doc_id] for r in scored if r.doc_id in labels])
        > 0.97
    )
