"""Compare each model with a simple baseline on held-out rows."""

import numpy as np
import pytest

from blotter.analysis.models import predict_crime_levels, predict_search_outcomes
from blotter.analysis.queries import (
    area_crime_segments,
    crime_level_model,
    search_outcome_model,
)
from blotter.plans.build import derive_tables
from tests.support import assert_same_rows, make_raw_rows, rows_of


def test_crime_level_mse_is_comparable_to_in_sample_linear_baseline(
    spark, rough_dir, expected_rough
):
    predictions = crime_level_model(spark, rough_dir)
    lsoas = predictions.toPandas().set_index("lsoa_code").sort_index()
    deprivation = expected_rough.table("deprivation_ranks_england").to_pandas()
    ranks = deprivation.groupby("lsoa_code").multiple_rank.min().dropna()
    crime_counts = (
        expected_rough.table("clean_street").to_pandas().groupby("lsoa_code").size()
    )
    assert (
        lsoas.crimes.to_dict()
        == crime_counts[crime_counts.index.isin(ranks.index)].to_dict()
    )

    baseline = np.polynomial.Polynomial.fit(ranks[lsoas.index], lsoas.observed, 1)
    assert np.allclose(lsoas.residual, np.log1p(lsoas.crimes) - lsoas.predicted)
    assert np.mean(lsoas.residual**2) <= 1.25 * np.mean(
        (lsoas.observed - baseline(ranks[lsoas.index])) ** 2
    )
    assert rows_of(crime_level_model(spark, rough_dir)) == rows_of(predictions)


def test_lsoa_prediction_has_no_target_leakage(spark):
    ranks = [{"lsoa_code": str(i), "multiple_rank": float(i)} for i in range(30)]
    deprivation_df = make_raw_rows(spark, "england_deprivation", *ranks)

    def predict_for_lsoa(extra_crimes):
        street_df = spark.range(100 + extra_crimes).selectExpr(
            "string(IF(id < 100, id % 30, 7)) AS lsoa_code"
        )
        return (
            predict_crime_levels(street_df, deprivation_df)
            .where("lsoa_code = '7'")
            .first()
            .predicted
        )

    assert predict_for_lsoa(0) == predict_for_lsoa(5000)


def test_search_outcome_log_loss_is_comparable_to_per_object_baseline(
    spark, rough_dir, expected_rough
):
    searches = (
        expected_rough.table("labelled_searches")
        .to_pandas()
        .fillna({"object_of_search": "none"})
    )
    predictions = search_outcome_model(spark, rough_dir).toArrow()
    holdout = expected_rough.query(
        "SELECT * FROM labelled_searches WHERE year(searched_at) >= 2018"
    )
    assert_same_rows(predictions.drop_columns("probability"), holdout)

    predictions = predictions.to_pandas().fillna({"object_of_search": "none"})
    training_labels = (
        searches[searches.searched_at.dt.year < 2018]
        .groupby("object_of_search")
        .actioned
    )
    baseline = predictions.object_of_search.map(
        (training_labels.sum() + 1) / (training_labels.size() + 2)
    ).fillna(0.5)

    def log_loss(probability):
        return -np.log(
            np.where(predictions.actioned, probability, 1 - probability)
        ).mean()

    assert predictions.probability.between(0, 1, inclusive="neither").all()
    assert log_loss(predictions.probability) <= 1.02 * log_loss(baseline)


def test_searches_are_scored_without_training_data(spark, tiny_dir):
    predictions = predict_search_outcomes(
        *derive_tables(spark, tiny_dir, "clean_searches", "crosswalks"),
        first_scored_year=2000
    )
    assert rows_of(predictions.select("probability").distinct()) == [
        (pytest.approx(0.5),)
    ]


def test_segment_inertia_does_not_exceed_dominant_class_baseline(
    spark, rough_dir, expected_rough
):
    segmented = area_crime_segments(spark, rough_dir).toArrow()
    assert_same_rows(
        segmented.drop_columns("segment"), expected_rough.table("crime_mixes")
    )
    lsoas = segmented.to_pandas()
    shares = lsoas.filter(like="_share")

    def compute_inertia(labels):
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = shares.groupby(lsoas.segment).mean()
    nearest_segments = centroids.index[
        ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert compute_inertia(lsoas.segment) <= compute_inertia(shares.idxmax(axis=1))
    assert np.mean(nearest_segments == lsoas.segment) >= 0.99
    assert lsoas.groupby(list(shares)).segment.nunique().max() == 1
