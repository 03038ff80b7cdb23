"""Model tests against dense reference implementations, simulated effects and held-out data."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, sqrt, stddev_pop, when
from support import (
    assert_same_rows,
    get_data_dir,
    run_sql_definition,
    quarter,
    read_rows,
    collect_sorted_rows,
)

from stakeline.analysis.events import pooled_cohort_effects
from stakeline.errors import StakelineError
from stakeline.home_health import RATINGS
from stakeline.models import (
    bootstrap,
    clusters,
    fixed_effects,
    forecast,
    imputation,
    kernels,
    owner_classifier,
    propensity,
    queries,
    synthetic_control,
)
from stakeline.operators.history import History
from stakeline.runtime.scratch import materialize
from stakeline.runtime.small_tables import create_small_dataframe
from stakeline.sources.tables import read_table

TRUE_EFFECT = -0.5


@pytest.fixture(scope="module")
def make_panel(spark):
    def build(rows: list[tuple]):
        """Build a panel from (agency, wave, is_financial, rating) rows, with both ratings equal."""
        return create_small_dataframe(
            spark,
            [
                (str(agency), quarter(wave), 1, flag, star, star, None)
                for agency, wave, flag, star in rows
            ],
            "ccn string, snapshot_date date, owner_count bigint, any_financial_owner boolean, "
            "quality_star double, survey_star double, declared_ownership_type string",
        )

    return build


@pytest.fixture(scope="module")
def planted(make_panel):
    """Simulate 400 agencies, of which 100 are acquired and lose half a star. About 20% of ratings are null."""
    rng = np.random.default_rng(0)
    rows = []
    for agency in range(400):
        baseline = rng.normal(3, 0.4)
        event_wave = rng.integers(5, 8) if agency % 4 == 0 else math.inf
        for wave in range(12):
            star = (
                baseline
                + 0.03 * wave
                + TRUE_EFFECT * (wave >= event_wave)
                + rng.normal(0, 0.15)
            )
            rows.append(
                (
                    agency,
                    wave,
                    bool(wave >= event_wave),
                    star if rng.random() < 0.8 else None,
                )
            )
    return make_panel(rows)


@pytest.fixture(scope="module")
def large_panel(spark):
    return materialize(
        History.from_tables(spark, get_data_dir("sf0.1")).panel(), "panel"
    )


def build_fixed_effect_dummies(rows: pd.DataFrame) -> np.ndarray:
    return pd.get_dummies(rows[["ccn", "snapshot_date"]].astype(str)).to_numpy(float)


def compute_residuals(target: np.ndarray, design: np.ndarray) -> np.ndarray:
    return target - design @ np.linalg.lstsq(design, target)[0]


def test_fixed_effects_match_dummy_variable_regression(spark, data_dir):
    panel = pd.DataFrame(run_sql_definition("build_panel", data_dir))
    expected = []
    for outcome in RATINGS:
        rows = panel[(panel.owner_count > 0) & np.isfinite(panel[outcome])]
        x = compute_residuals(
            rows.any_financial_owner.to_numpy(float), build_fixed_effect_dummies(rows)
        )
        y = compute_residuals(
            rows[outcome].to_numpy(), build_fixed_effect_dummies(rows)
        )
        slope = x @ y / (x @ x)
        scores = pd.Series(x * (y - slope * x)).groupby(rows.ccn.to_numpy()).sum()
        expected.append(
            (outcome, len(rows), len(scores), slope, np.linalg.norm(scores) / (x @ x))
        )
    assert_same_rows(
        queries.fixed_effects_estimate(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize(
    "is_financial",
    [lambda agency, wave: agency == 0, lambda agency, wave: wave > 0, lambda *_: False],
)
def test_estimate_is_null_when_treatment_is_collinear_with_fixed_effects(
    make_panel, is_financial
):
    rows = [
        (a, w, is_financial(a, w), 1.0 + a * w % 4) for a in range(3) for w in range(3)
    ]
    estimate = fixed_effects.fixed_effects_estimate(
        make_panel([*rows, (9, 0, False, math.inf)])
    )
    assert collect_sorted_rows(estimate.drop("outcome")) == [(9, 3, None, None)] * 2


def test_leads_and_lags_match_dummy_variable_regression(spark, data_dir):
    panel = pd.DataFrame(run_sql_definition("panel_waves", data_dir))
    expected = []
    bins = [relative_wave for relative_wave in range(-4, 9) if relative_wave != -1]
    for outcome in RATINGS:
        rows = panel[
            (panel.is_control | panel.event_wave.notna()) & np.isfinite(panel[outcome])
        ]
        indicators = (rows.wave - rows.event_wave).clip(-4, 8).to_numpy()[
            :, None
        ] == bins
        for i, relative_wave in enumerate(bins):
            covariates = np.hstack(
                [np.delete(indicators, i, axis=1), build_fixed_effect_dummies(rows)]
            )
            x = compute_residuals(indicators[:, i].astype(float), covariates)
            slope = x @ rows[outcome].to_numpy() / (x @ x) if x @ x > 1e-9 else None
            expected.append((outcome, relative_wave, indicators[:, i].sum(), slope))
    assert_same_rows(
        queries.event_study_regression(spark, data_dir).collect(), expected
    )


def test_leads_and_lags_are_null_for_single_cohort_without_controls(make_panel):
    panel = make_panel(
        [(a, w, w >= 2, 1.0 + a * w % 4) for a in range(4) for w in range(4)]
    )
    estimates = fixed_effects.event_study_regression(panel)
    assert set(collect_sorted_rows(estimates, "observations", "coefficient")) == {
        (4, None),
        (0, None),
    }


def test_propensities_satisfy_penalized_optimality_conditions(spark, data_dir):
    panel = pd.DataFrame(run_sql_definition("build_panel", data_dir)).sort_values(
        "snapshot_date"
    )
    panel = panel[panel.owner_count > 0]
    panel = panel.assign(
        label=panel.groupby("ccn").any_financial_owner.shift(-1).astype(float)
    )
    scored = pd.DataFrame(
        queries.acquisition_propensity(spark, data_dir).toArrow().to_pylist()
    )
    rows = panel[~panel.any_financial_owner].merge(
        scored, how="outer", validate="one_to_one"
    )
    assert np.array_equal(rows.label, rows.acquired_next.astype(float), equal_nan=True)

    is_rated = rows.quality_star.between(1, 5)
    is_proprietary = (
        rows.declared_ownership_type.str.strip().str.lower() == "proprietary"
    )
    features = [is_proprietary, rows.quality_star.where(is_rated, 3), ~is_rated]
    x = np.column_stack([np.ones(len(rows)), *features, np.log(rows.owner_count)])
    log_odds = np.log(rows.propensity / (1 - rows.propensity)).to_numpy()
    weights = np.linalg.lstsq(x, log_odds)[0]
    gradient = x.T @ (rows.propensity - rows.label).fillna(0) + np.r_[0, weights[1:]]
    assert x @ weights == pytest.approx(log_odds) and gradient == pytest.approx(
        0, abs=1e-8
    )


def test_propensity_weighting_removes_simulated_selection_bias(make_panel):
    rng = np.random.default_rng(0)
    stars = rng.uniform(1, 5, 3000)
    is_acquired = rng.random(3000) < 1 / (1 + np.exp(3 - 0.6 * stars))
    rows = [(agency, 0, False, star) for agency, star in enumerate(stars)]
    rows += [(agency, 1, bool(flag), None) for agency, flag in enumerate(is_acquired)]
    invalid_columns = {
        "quality_star_delta": lit(math.inf),
        "max_owner_pct": lit(1000.0),
    }
    balance = propensity.covariate_balance(
        make_panel(rows).withColumns(invalid_columns)
    )
    by_covariate = {row.covariate: row for row in balance.collect()}

    standardized_diff = (
        stars[is_acquired].mean() - stars[~is_acquired].mean()
    ) / stars.std()
    assert standardized_diff > 0.5 and by_covariate[
        "star"
    ].raw_difference == pytest.approx(standardized_diff)
    assert abs(by_covariate["star"].weighted_difference) < 0.05
    assert abs(by_covariate["survey_star"].weighted_difference) < 0.05
    assert (
        by_covariate["log_owners"].raw_difference is None
        and "largest_stake" not in by_covariate
    )


def test_pooled_cohorts_recover_true_effect_without_pre_trend(planted):
    estimates = (
        pooled_cohort_effects(planted).where(col("outcome") == "quality_star").collect()
    )
    assert {row.relative_wave for row in estimates} == set(range(-7, 7)) - {-1}
    for row in estimates:
        expected = TRUE_EFFECT if row.relative_wave >= 0 else 0
        assert abs(row.effect - expected) < 3.5 * row.std_error < 0.25


def test_propensities_are_null_unless_both_outcomes_occur(make_panel):
    scored = propensity.acquisition_propensity(
        make_panel([(1, w, False, 3.0) for w in range(2)])
    )
    assert collect_sorted_rows(scored, "acquired_next", "propensity") == [
        (False, None),
        (None, None),
    ]


def test_classifier_beats_keyword_baseline_without_label_leakage(spark):
    data_dir = get_data_dir("sf0.1")
    rosters = History.from_tables(spark, data_dir).rosters()
    reviews = read_table(spark, data_dir, "owner_reviews")
    scored = owner_classifier.financial_owner_classifier(rosters, reviews)

    test_set = scored.where(col("data_split") == "test").toPandas()
    positives = test_set[test_set.reviewed_label]
    negatives = test_set[~test_set.reviewed_label]
    aucs = owner_classifier.held_out_auc(scored)
    for predictor, auc in aucs.items():
        score_diffs = positives[predictor].to_numpy(float)[:, None] - negatives[
            predictor
        ].to_numpy(float)
        assert auc == pytest.approx((np.sign(score_diffs).mean() + 1) / 2, abs=1e-3)
    assert aucs["score"] > aucs["keyword_flag"] + 0.05

    is_test = col("reviewed_on") >= owner_classifier.TEST_FROM
    flipped_reviews = reviews.withColumn("is_financial", col("is_financial") != is_test)
    rescored = owner_classifier.financial_owner_classifier(
        rosters.repartition(5), flipped_reviews
    )
    assert collect_sorted_rows(rescored, "owner_id", "score") == collect_sorted_rows(
        scored, "owner_id", "score"
    )


def test_every_owner_is_scored_and_gets_latest_non_null_review_label(spark, data_dir):
    flags, labels = defaultdict(bool), {}
    for row in run_sql_definition("conform_owners", data_dir):
        flags[row["owner_id"]] |= row["is_financial"]
    flags.pop(None)
    reviews = read_rows(data_dir, "owner_reviews")
    for review in sorted(
        reviews, key=lambda review: (review["reviewed_on"], review["review_id"])
    ):
        if review["is_financial"] is not None:
            split = "train" if review["reviewed_on"].year < 2026 else "test"
            labels[review["associate_id_owner"]] = review["is_financial"], split
    scored = queries.financial_owner_classifier(spark, data_dir).collect()
    expected = [
        (owner_id, flag, *labels.get(owner_id, (None, "unlabelled")))
        for owner_id, flag in flags.items()
    ]
    assert_same_rows([row[:4] for row in scored], expected)
    assert all(0 <= row.score <= 1 for row in scored)


def test_forecast_beats_last_rating_baseline_without_target_leakage(large_panel):
    predicted = forecast.next_rating_forecast(large_panel)
    errors = forecast.forecast_errors(predicted)
    assert errors["predicted_star"] < 0.95 * errors["last_star"]

    is_target = col("snapshot_date") == predicted.first().snapshot_date
    masked = large_panel.withColumns({r: when(~is_target, col(r)) for r in RATINGS})
    predicted_masked = forecast.next_rating_forecast(masked.repartition(5))
    assert collect_sorted_rows(
        predicted_masked, "ccn", "predicted_star"
    ) == collect_sorted_rows(predicted, "ccn", "predicted_star")


def test_forecast_covers_agencies_with_prior_valid_rating(spark, data_dir):
    ratings = sorted(
        run_sql_definition("conform_quality", data_dir),
        key=lambda row: row["snapshot_date"],
    )
    last_ratings, expected = {}, []
    for row in ratings:
        star = row["quality_star"] if 1 <= (row["quality_star"] or 0) <= 5 else None
        if (
            row["snapshot_date"] == ratings[-1]["snapshot_date"]
            and row["ccn"] in last_ratings
        ):
            expected.append(
                (row["ccn"], row["snapshot_date"], last_ratings[row["ccn"]], star)
            )
        elif star:
            last_ratings[row["ccn"]] = star
    predicted = queries.next_rating_forecast(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in predicted], expected)
    assert all(1 <= row.predicted_star <= 5 for row in predicted)


def test_forecast_falls_back_to_last_rating_without_training_data(make_panel):
    predicted = forecast.next_rating_forecast(
        make_panel([(1, 0, False, 4.5), (1, 1, False, 2.0)])
    )
    assert collect_sorted_rows(predicted, "predicted_star") == [(4.5,)]


def best_kmeans_inertia(points: np.ndarray) -> float:
    """Return the lowest within-cluster sum of squares across random k-means restarts."""
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(300):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in set(labels)]
            )
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia


def test_clusters_are_near_optimal_and_numbered_by_mean_rating(spark, data_dir):
    slopes = pd.DataFrame(
        run_sql_definition("quality_drift_slopes", data_dir)
    ).sort_values("ccn")
    features = slopes[["mean_star", "slope_per_year", "star_stddev"]].to_numpy()
    result = (
        queries.rating_trajectory_clusters(spark, data_dir)
        .toPandas()
        .sort_values("ccn")
    )
    points = result[["level_z", "drift_z", "volatility_z"]]
    assert np.allclose(
        points, (features - features.mean(axis=0)) / features.std(axis=0), atol=1e-6
    )

    by_cluster = points.groupby(result.cluster_id)
    inertia = np.square(points - by_cluster.transform("mean")).to_numpy().sum()
    assert inertia <= 1.05 * best_kmeans_inertia(points.to_numpy())
    assert list(by_cluster.level_z.mean().sort_values().index) == [1, 2, 3, 4]


def test_assigns_one_cluster_per_distinct_point_when_fewer_than_four(spark):
    rows = [
        ("a", 4.0, 1e-17, 0.5),
        ("b", 2.0, 0.0, 0.5),
        ("c", 4.0 + 1e-15, -1e-17, 0.5),
    ]
    schema = "ccn string, mean_star double, slope_per_year double, star_stddev double"
    result = clusters.rating_trajectory_clusters(
        create_small_dataframe(spark, rows, schema)
    )
    assert collect_sorted_rows(result, "ccn", "drift_z", "cluster_id") == [
        ("a", 0, 2),
        ("b", 0, 1),
        ("c", 0, 2),
    ]


@pytest.mark.parametrize("values_per_shard", [7, 2000])
def test_bootstrap_bounds_match_direct_resampling_in_any_row_order(
    spark, values_per_shard
):
    rng = np.random.default_rng(0)
    changes = {
        0: rng.exponential(size=60),
        1: np.r_[np.zeros(29), 40.0],
        2: np.ones(29),
    }
    rows = [(wave, float(change), None) for wave in changes for change in changes[wave]]
    schema = "relative_wave int, quality_change double, survey_change double"
    result, reversed_result = (
        collect_sorted_rows(
            bootstrap.bootstrap_rating_change(
                create_small_dataframe(spark, input_rows, schema),
                values_per_shard=values_per_shard,
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(result, reversed_result, 1e-12)
    assert result[2] == ("quality_star", 2, 29, 1.0, None, None)
    for _, wave, num_agencies, mean, lower, upper in result[:2]:
        means = rng.choice(changes[wave], (100_000, num_agencies)).mean(axis=1)
        quantiles = np.quantile(means, [0.01, 0.045, 0.955, 0.99])
        assert mean == pytest.approx(changes[wave].mean())
        assert (
            quantiles[0] <= lower <= quantiles[1]
            and quantiles[2] <= upper <= quantiles[3]
        )


def test_bootstrap_rows_match_event_study(spark, data_dir):
    expected = [
        tuple(row.values())[:4] for row in run_sql_definition("event_study", data_dir)
    ]
    result = queries.bootstrap_rating_change(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in result], expected)


def test_pooled_imputation_recovers_true_effect_and_reflects_financial_shift(planted):
    pooled = imputation.impute_suppressed_ratings(planted).first()
    assert pooled.observations == planted.count()
    assert pooled.imputed_ratings == planted.where(col("quality_star").isNull()).count()
    assert abs(pooled.pooled_effect - TRUE_EFFECT) < 3 * pooled.std_error < 0.05
    assert 0.05 < pooled.missing_information < 0.6

    shifted = imputation.impute_suppressed_ratings(
        planted, financial_shift=-0.5
    ).first()
    assert shifted.pooled_effect == pytest.approx(
        pooled.pooled_effect - 0.2 * 0.5, abs=0.03
    )


def test_imputations_predict_held_out_ratings_with_calibrated_coverage(large_panel):
    is_held_out = pmod(F.hash("ccn", "snapshot_date"), 10) == 0
    masked = large_panel.withColumn(
        "quality_star", when(~is_held_out, col("quality_star"))
    )
    true_rating = col("quality_star")
    imputation_stats = (
        imputation.imputed_ratings(masked)
        .where(col("outcome") == "quality_star")
        .join(large_panel.where(true_rating.between(1, 5)), ["ccn", "snapshot_date"])
        .groupBy("ccn", "snapshot_date", true_rating)
        .agg(
            avg("rating").alias("guess"),
            F.min("rating").alias("low"),
            F.max("rating").alias("high"),
        )
    )
    rmse, stddev, coverage, min_rating, max_rating = imputation_stats.agg(
        sqrt(avg(F.pow(col("guess") - true_rating, 2))),
        stddev_pop(true_rating),
        avg(true_rating.between(col("low"), col("high")).cast("int")),
        F.min("low"),
        F.max("high"),
    ).first()
    assert rmse < 0.7 * stddev and 1 <= min_rating < max_rating <= 5
    assert coverage == pytest.approx(9 / 11, abs=0.08)


def test_donor_weights_recover_exact_fit_without_excluded_donors():
    donors = np.array([[[1.0, 1, 1], [3, 5, 3], [5, 1, 1], [2, 3, 2]]])
    penalties = np.array([[0, 0, 0, np.inf]])
    target = np.array([[2.0, 3, 2]])
    max_gap = synthetic_control.MAX_DUALITY_GAP
    weights = kernels.solve_donor_weights(donors, target, penalties, max_gap)
    assert weights[0] == pytest.approx([0.5, 0.5, 0, 0], abs=1e-4)


def test_synthetic_controls_recover_true_effect_with_near_zero_placebo_effects(planted):
    result = synthetic_control.synthetic_control_effects(planted).toPandas()
    assert len(result) == 100 and result.effect.notna().mean() > 0.95
    assert result.effect.mean() == pytest.approx(TRUE_EFFECT, abs=0.05)
    assert result.placebo_effect.abs().max() < 0.03
    assert result.pre_rmse.median() < 0.2 and result.p_value.median() < 0.15


def test_placebo_p_values_are_uniform_under_null_hypothesis(planted):
    untreated_rating = col("quality_star") - TRUE_EFFECT * col(
        "any_financial_owner"
    ).cast("int")
    no_effect_panel = planted.withColumn("quality_star", untreated_rating)
    result = synthetic_control.synthetic_control_effects(no_effect_panel)
    p_values = result.toPandas().p_value.dropna()
    assert (
        p_values.mean() == pytest.approx(0.5, abs=0.1) and (p_values < 0.1).mean() < 0.2
    )


def test_acquired_agency_without_controls_has_null_effect(make_panel):
    panel = make_panel([(1, wave, wave >= 2, 3.0) for wave in range(4)])
    result = synthetic_control.synthetic_control_effects(panel)
    assert collect_sorted_rows(result, "ccn", "event_date", "effect") == [
        ("1", quarter(2), None)
    ]


def test_synthetic_control_effects_are_stable_under_tighter_duality_gap(planted):
    default_effects, tighter_effects = (
        collect_sorted_rows(
            synthetic_control.synthetic_control_effects(planted, max_gap),
            "ccn",
            "effect",
        )
        for max_gap in (
            synthetic_control.MAX_DUALITY_GAP,
            synthetic_control.MAX_DUALITY_GAP / 20,
        )
    )
    assert_same_rows(default_effects, tighter_effects, 1e-5)


def test_donor_weight_solver_raises_when_duality_gap_is_not_reached():
    with pytest.raises(ArithmeticError, match="duality gap"):
        kernels.solve_donor_weights(
            np.eye(3)[None], np.ones((1, 3)), np.ones((1, 3)), max_gap=-1
        )


def test_clustering_raises_when_not_converged(spark, sample, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    with pytest.raises(StakelineError, match="did not converge"):
        queries.rating_trajectory_clusters(spark, sample)


def test_rarest_token_in_large_vocabulary_affects_owner_score(spark):
    common_tokens = " ".join(f"word{i}" for i in range(21_000))
    names = [f"{common_tokens} rare"] * 2 + [common_tokens] * 2 + ["rare", "unseen"]
    rosters = create_small_dataframe(
        spark,
        [(str(i), name, None, None, None, False) for i, name in enumerate(names)],
        "owner_id string, owner_name string, owner_type string, role_code string, pct double, "
        "is_financial boolean",
    )
    reviews = create_small_dataframe(
        spark,
        [(i, str(i), i < 2, quarter(0)) for i in range(4)],
        "review_id bigint, associate_id_owner string, is_financial boolean, reviewed_on date",
    )
    scored = owner_classifier.financial_owner_classifier(rosters, reviews)
    scores = dict(collect_sorted_rows(scored, "owner_id", "score"))
    assert scores["4"] > scores["5"] + 0.1
