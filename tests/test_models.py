"""Validate the models against Spark ML, brute-force implementations and holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr

from ledgerlight.models import odds, scoring, segments
from ledgerlight.models.quality import evaluate_predictions
from ledgerlight.models.regression import fit_logistic
from ledgerlight.models.scorecard import Scorecard
from ledgerlight.operators.deliveries import to_bronze
from ledgerlight.queries import models
from ledgerlight.schema import FLAG_COLUMNS, NUMERIC_COLUMNS
from ledgerlight.sources.datasets import CSV_LINES, CUSTOMERS
from ledgerlight.sources.figures import create_literal_df
from tests.comparing import assert_dataframes_equal, column, collect_sorted_rows
from tests.made_up import make_edge_case_customers, make_customers, create_extract_df


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def standardise(values: pd.DataFrame) -> pd.DataFrame:
    return ((values - values.mean()) / values.std(ddof=0)).fillna(0)


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def test_odds_ratios_match_spark_ml(spark, sample_dir):
    train_pdf = (
        CUSTOMERS.read(spark, sample_dir).toPandas().dropna(subset=list(odds.FEATURES))
    )
    train_pdf = train_pdf[train_pdf[list(FLAG_COLUMNS)].isin([0, 1]).all(axis=1)]
    train_df = spark.createDataFrame(
        standardise(train_pdf[list(odds.FEATURES)]).assign(label=train_pdf.exited)
    )
    # Spark ML's L2 penalty is regParam / 2 times the sum of squared coefficients.
    regression = LogisticRegression(regParam=0.001, standardization=False, tol=1e-14)
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(array(*odds.FEATURES)))
    )

    expected = dict(
        zip(
            ["intercept", *odds.FEATURES],
            np.exp([model.intercept, *model.coefficients]),
        )
    )
    actual = models.exit_odds_ratios(spark, sample_dir).collect()
    assert {row.term: row.odds_ratio for row in actual} == pytest.approx(
        expected, rel=1e-6
    )
    assert {row.rows_used for row in actual} == {len(train_pdf)}


def test_odds_ratios_are_finite_with_perfect_separation_and_constant_features(spark):
    df = create_extract_df(
        spark, make_customers(age=[20, 21, 70, 71], exited=[0, 0, 1, 1])
    )
    odds_ratios = dict(odds.exit_odds_ratios(df).select("term", "odds_ratio").collect())
    assert 10 < odds_ratios.pop("age") < 1000
    assert odds_ratios == pytest.approx(dict.fromkeys(odds_ratios, 1.0))


@pytest.mark.parametrize("exits", [[], [1, 1], [0, 2, None]])
def test_odds_ratios_are_empty_without_both_classes(spark, exits):
    assert (
        odds.exit_odds_ratios(
            create_extract_df(spark, make_customers(exited=exits))
        ).collect()
        == []
    )


def test_logistic_regression_converges_after_initial_overshoot(spark):
    df = create_literal_df(
        spark, [(1, 1.0), (0, 1.0), (1, -1.0), (0, -1.0)], "flag int, x double"
    )
    weights = fit_logistic(
        df, "flag", [col("x")], start=[0.0, 3.0], penalty=0.0, tolerance=1e-4
    )
    assert weights == pytest.approx([0, 0], abs=1e-6)


@pytest.mark.parametrize(
    "target",
    [scoring.EXIT_RISK, scoring.CARD_PROPENSITY],
    ids=lambda target: target.score,
)
def test_scores_are_calibrated_and_outperform_single_feature_baselines(
    spark, sample_dir, warehouse, target
):
    result = scoring.train_and_score(
        CUSTOMERS.read(spark, sample_dir), target, warehouse
    )
    scored_pdf = result.scored.where(col(target.flag).isin(0, 1)).toPandas()
    train_pdf = scored_pdf[~scored_pdf.held_out]
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    assert train_pdf[target.score].mean() == pytest.approx(
        train_pdf[target.flag].mean(), abs=0.005
    )

    labels = holdout_pdf[target.flag]
    numeric_features = holdout_pdf[list(target.attributes)].select_dtypes("number")
    feature_aucs = [
        area_under_roc(labels, values.fillna(values.mean()))
        for _, values in numeric_features.items()
    ]
    model_auc = area_under_roc(labels, holdout_pdf[target.score])
    assert model_auc > max(max(feature_aucs), 1 - min(feature_aucs))
    stored_metrics = target.quality_table(warehouse).read().first()
    assert (stored_metrics.rows, stored_metrics.area_under_roc) == (
        len(holdout_pdf),
        pytest.approx(model_auc),
    )


def test_holdout_labels_do_not_leak_into_scores(spark, sample_dir, warehouse):
    extract_df = CUSTOMERS.read(spark, sample_dir)
    flipped_df = extract_df.withColumn(
        "exited", expr("if(customerid % 5 = 0, 1 - exited, exited)")
    )
    results = (
        scoring.train_and_score(df, scoring.EXIT_RISK, warehouse)
        for df in (extract_df, flipped_df)
    )
    assert_dataframes_equal(
        *(result.scored.select("rownumber", "exit_risk") for result in results)
    )


def test_reloaded_scorecard_scores_unseen_values(spark, sample_dir, reopen):
    result = scoring.train_and_score(
        CUSTOMERS.read(spark, sample_dir), scoring.EXIT_RISK, reopen()
    )
    unseen_df = create_extract_df(spark, make_edge_case_customers())
    scored_df = scoring.score_with_stored_model(unseen_df, scoring.EXIT_RISK, reopen())
    assert_dataframes_equal(
        scored_df, unseen_df.withColumn("exit_risk", result.scorecard.probability())
    )
    assert all(0 < risk < 1 for risk in column(scored_df, "exit_risk"))


def test_scorecard_generalises_to_csv_delivery(spark, sample_dir):
    scored_pdf = models.delivery_exit_risk(spark, sample_dir).toPandas()
    assert area_under_roc(scored_pdf.exited, scored_pdf.exit_risk) > 0.7
    assert (
        len(scored_pdf) == to_bronze(CSV_LINES.read(spark, sample_dir)).count()
        and scored_pdf.exit_risk.notna().all()
    )


def test_scorecard_groups_rare_categories_and_respects_bin_count(spark):
    countries = ["France"] * 900 + [f"rare {number}" for number in range(100)]
    train_df = create_extract_df(
        spark,
        make_customers(
            geography=countries, age=range(1000), exited=[0] * 890 + [1] * 110
        ),
    )
    unseen_df = create_extract_df(
        spark, make_customers(geography=["France", "never seen"])
    )
    scored_df = unseen_df.select(
        Scorecard.fit(train_df, "exited", ["geography"]).probability().alias("risk")
    )
    assert [round(risk) for risk in column(scored_df, "risk")] == [0, 1]
    assert [
        len(Scorecard.fit(train_df, "exited", ["age"], num_bins).bins)
        for num_bins in (3, 20)
    ] == [3, 20]


def test_auc_distinguishes_near_zero_scores(spark):
    rows = [(1, 0.00045), (1, 0.000200001), *[(0, 0.0002)] * 50]
    assert (
        evaluate_predictions(
            create_literal_df(spark, rows, "flag int, score double"), "flag", "score"
        ).area_under_roc
        == 1
    )


@pytest.mark.parametrize(
    ("exits", "risk"),
    [([1, 1, None], 1.0), ([0, 9], 0.0), ([None], 0.5), ([0, 0, 0, 1], 0.25)],
)
def test_scorecard_predicts_base_rate_without_informative_features(spark, exits, risk):
    df = create_extract_df(spark, make_customers(exited=exits))
    scorecard = Scorecard.fit(df, "exited", scoring.EXIT_RISK.attributes)
    assert collect_sorted_rows(df.select(scorecard.probability()).distinct()) == [
        (pytest.approx(risk, abs=0.002),)
    ]


def test_auc_gives_half_credit_for_ties(spark):
    scored_df = create_literal_df(
        spark,
        [(1, 1.0), (1, 0.5), (0, 0.5), (0, 0.0), (None, 0.9)],
        "flag int, score double",
    )
    assert evaluate_predictions(scored_df, "flag", "score") == (4, 2, 0.875, 0.125)


@pytest.mark.parametrize(
    "query",
    [models.exit_risk_scores, models.card_offer_propensity, models.customer_segments],
)
@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_every_record_gets_exactly_one_prediction(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert sorted(column(result_df, "rownumber")) == sorted(
        set(column(CUSTOMERS.read(spark, data_dir), "rownumber"))
    )
    assert None not in column(result_df, result_df.columns[-1])


def test_segments_converge_with_inertia_near_best_of_ten_kmeans_runs(spark, sample_dir):
    segmented_df = segments.segment_customers(CUSTOMERS.read(spark, sample_dir))
    segmented_pdf = segmented_df.toPandas()
    points = standardise(segmented_pdf[list(NUMERIC_COLUMNS)]).to_numpy()
    labels = segmented_pdf.segment.to_numpy()
    distances = compute_squared_distances(points, compute_centroids(points, labels))
    assert set(labels) == set(range(6))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95

    def compute_kmeans_inertia(seed):
        centroids = np.random.default_rng(seed).choice(points, 6)
        for _ in range(40):
            centroids = compute_centroids(
                points, compute_squared_distances(points, centroids).argmin(axis=1)
            )
        return compute_squared_distances(points, centroids).min(axis=1).sum()

    assert distances[np.arange(len(points)), labels].sum() <= 1.05 * min(
        map(compute_kmeans_inertia, range(10))
    )
    profiles_pdf = (
        segments.segment_profiles(segmented_df).toPandas().sort_values("segment")
    )
    assert list(profiles_pdf.customers) == list(np.bincount(labels))
    assert list(profiles_pdf.mean_age) == pytest.approx(
        list(segmented_pdf.groupby("segment").age.mean())
    )


@pytest.mark.parametrize(
    ("balances", "count"),
    [
        ([5.0] * 4, 1),
        ([1.0, 1.0, 2.0, 3.0], 3),
        ([0.01, 0.02, 0.03, 0.04, 0.05, 0.05, 1e6], 6),
    ],
)
def test_segment_count_is_capped_by_distinct_points(spark, balances, count):
    segmented_df = segments.segment_customers(
        create_extract_df(spark, make_customers(balance=balances))
    )
    assert set(column(segmented_df, "segment")) == set(range(count))
