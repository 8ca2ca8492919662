"""Regression and clustering models. All are trained on aggregated data, and none uses ethnicity as a feature."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cleansing.census import ENGLISH_RANKS
from blotter.cleansing.classify import (
    DRUGS,
    THEFT,
    VIOLENCE,
    WEAPONS,
    label_key,
    build_outcome_map,
    with_crime_class,
)
from blotter.functions.numbers import total
from blotter.operators.columns import with_pushdown_barrier
from blotter.operators.joins import lookup_join
from blotter.session import run_concurrently
from blotter.sources.scratch import materialise

# L2 regularisation strength, expressed as a prior sample size in rows.
_PRIOR_ROWS = 100

_SEARCH_ATTRIBUTES = ["search_type", "object_of_search", "age_range", "legislation"]
_SEARCH_FEATURES = [*_SEARCH_ATTRIBUTES, "hours"]
_HOURS_PER_BAND = 3
_NUM_HASHED_FEATURES = 512
_MIN_PROBABILITY = 1e-9

_SHARE_COLUMNS = {
    "drugs_share": DRUGS,
    "weapons_share": WEAPONS,
    "theft_share": THEFT,
    "violence_share": VIOLENCE,
}
_Centroids = Mapping[int, Sequence[float]]


def predict_crime_levels(
    street: DataFrame, england_ranks: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Return each English LSOA's observed crime level and the level predicted from its deprivation ranks.

    A ridge regression on log(1 + crimes) is fitted per fold, and each LSOA gets an out-of-fold
    prediction. A large `residual` indicates crime that deprivation does not explain.
    """
    ranks = england_ranks.groupBy("lsoa_code").agg(
        *[F.min(rank).alias(rank) for rank in ENGLISH_RANKS]
    )
    crime_counts = street.groupBy("lsoa_code").agg(F.count("*").alias("crimes"))
    lsoas = materialise(
        ranks.dropna(subset="multiple_rank")
        .join(crime_counts, "lsoa_code")
        .withColumns(
            {rank: F.coalesce(rank, "multiple_rank") for rank in ENGLISH_RANKS}
        )
        .withColumns(
            {
                "observed": F.log1p("crimes"),
                "fold": F.pmod(F.xxhash64("lsoa_code"), num_folds),
            }
        )
    )
    fold_sizes = dict(lsoas.groupBy("fold").count().collect())
    examples = VectorAssembler(
        inputCols=list(ENGLISH_RANKS), outputCol="features"
    ).transform(lsoas)

    def fit_fold(fold: int) -> Column:
        training_size = sum(fold_sizes.values()) - fold_sizes[fold]
        if not training_size:
            return F.lit(math.log1p(1))
        regression = LinearRegression(
            labelCol="observed", solver="normal", regParam=_PRIOR_ROWS / training_size
        )
        model = regression.fit(examples.filter(F.col("fold") != fold))
        # Round the coefficients for reproducibility, since the last digits depend on summation order.
        terms = [
            f"{weight:.7e} * {rank}"
            for weight, rank in zip(model.coefficients, ENGLISH_RANKS)
        ]
        return F.expr(" + ".join([f"{model.intercept:.7e}", *terms]))

    predicted = F.lit(None).cast("double")
    for fold, fold_prediction in zip(
        fold_sizes, run_concurrently(street.sparkSession, fit_fold, fold_sizes)
    ):
        predicted = F.when(F.col("fold") == fold, fold_prediction).otherwise(predicted)
    scored = lsoas.select(
        "lsoa_code", "crimes", "observed", predicted.alias("predicted")
    )
    return scored.withColumn("residual", F.col("observed") - F.col("predicted"))


def predict_search_outcomes(
    searches: DataFrame, crosswalks: DataFrame, first_scored_year: int = 2018
) -> DataFrame:
    """Predict the probability of action for searches from `first_scored_year` onwards, training on earlier years.

    The baseline is the smoothed success rate per object of search. A logistic regression adjusts it
    for the other features, regularised so that predictions stay near the baseline when data is sparse.
    """
    flags_by_label = build_outcome_map(crosswalks).groupBy("outcome_label")
    unambiguous_outcomes = flags_by_label.agg(
        F.max("outcome_flag").alias("actioned"), F.count("*").alias("flags")
    ).filter("flags = 1")
    prepared = with_pushdown_barrier(searches, "searched_at").withColumns(
        {
            "outcome_label": label_key("outcome"),
            "hours": F.floor(F.hour("searched_at") / _HOURS_PER_BAND).cast("string"),
        }
    )
    labelled = lookup_join(prepared, unambiguous_outcomes, ["outcome_label"], "inner")
    in_scoring_period = F.year("searched_at") >= first_scored_year

    training_groups = labelled.filter(~in_scoring_period).groupBy(*_SEARCH_FEATURES)
    training_counts = materialise(
        training_groups.agg(
            F.count("*").alias("rows"), F.count_if("actioned").alias("successes")
        )
    )
    baseline_log_odds = training_counts.groupBy("object_of_search").agg(
        F.expr("ln((sum(successes) + 1) / (sum(rows - successes) + 1))").alias(
            "log_odds"
        )
    )

    def with_log_odds(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, baseline_log_odds, ["object_of_search"], null_safe=True
        ).fillna(0.0, "log_odds")

    scored = with_log_odds(labelled.filter(in_scoring_period))
    if training_size := training_counts.agg(total("rows")).first()[0]:
        examples = materialise(
            with_log_odds(training_counts).withColumn(
                "label", F.col("successes") / F.col("rows")
            )
        )
        scored = _build_outcome_pipeline(training_size).fit(examples).transform(scored)
    else:
        scored = scored.withColumn("prediction", F.lit(0.5))
    probability = F.least(
        F.greatest("prediction", F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return scored.select(
        "searched_at", *_SEARCH_ATTRIBUTES, "actioned", probability.alias("probability")
    )


def cluster_by_crime_mix(
    street: DataFrame, crosswalks: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Cluster LSOAs into four segments by their shares of drug, weapon, theft and violent crime.

    Uses k-means initialised from each LSOA's dominant class, so it needs no seed and never fits worse
    than that initial assignment. Segment 0 is initialised from drugs, 1 from weapons, and so on.
    Iteration stops when the fraction of LSOAs that would be reassigned is at most `tolerance`.
    """
    type_counts = (
        street.dropna(subset="lsoa_code").groupBy("lsoa_code", "crime_type").count()
    )
    classified = with_crime_class(type_counts, crosswalks).filter(
        F.col("crime_class").isin(*_SHARE_COLUMNS.values())
    )
    shares = [
        (
            total(F.when(F.col("crime_class") == crime_class, F.col("count")))
            / F.sum("count")
        ).alias(name)
        for name, crime_class in _SHARE_COLUMNS.items()
    ]
    lsoa_shares = materialise(
        classified.groupBy("lsoa_code").agg(F.sum("count").alias("crimes"), *shares)
    )

    def update_centroids(
        centroids: _Centroids, previous_centroids: _Centroids
    ) -> tuple[_Centroids, float]:
        """Run one k-means iteration and return the new centroids and the fraction of LSOAs reassigned."""
        segments = lsoa_shares.withColumns(
            {
                "segment": _nearest_centroid(centroids),
                "was": _nearest_centroid(previous_centroids),
            }
        ).groupBy("segment")
        means = F.array(*map(F.avg, _SHARE_COLUMNS)).alias("mean")
        rows = segments.agg(
            F.expr("count(*) AS lsoas"),
            F.expr("count_if(segment <> was) AS moved"),
            means,
        ).collect()
        reassigned_fraction = sum(row.moved for row in rows) / max(
            1, sum(row.lsoas for row in rows)
        )
        return {
            **centroids,
            **{row.segment: row.mean for row in rows},
        }, reassigned_fraction

    centroids = {
        index: [float(name == other) for other in _SHARE_COLUMNS]
        for index, name in enumerate(_SHARE_COLUMNS)
    }
    means, _ = update_centroids(centroids, centroids)
    while True:
        next_means, reassigned_fraction = update_centroids(means, centroids)
        if reassigned_fraction <= tolerance:
            return lsoa_shares.withColumn("segment", _nearest_centroid(centroids))
        centroids, means = means, next_means


def _build_outcome_pipeline(training_size: int) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=_SEARCH_FEATURES,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="rows",
        offsetCol="log_odds",
        fitIntercept=False,
        regParam=_PRIOR_ROWS / training_size,
        tol=1e-3,
    )
    return Pipeline(stages=[hasher, regression])


def _nearest_centroid(centroids: _Centroids) -> Column:
    """Return the index of the centroid nearest to a row's shares, breaking ties by lowest index."""
    candidates = []
    for index, centroid in centroids.items():
        # Squared Euclidean distance, omitting the row's squared norm, which is the same for every centroid.
        cross_term = " + ".join(
            f"{2 * value:.12e} * {name}"
            for name, value in zip(_SHARE_COLUMNS, centroid)
        )
        candidates.append(
            f"struct({sum(value**2 for value in centroid):.12e} - ({cross_term}) AS far, {index} AS number)"
        )
    return F.expr(f"least({', '.join(candidates)}).number")
