"""Comparisons of incidents with published statistics on drugs, deprivation, tasers and licensing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleansing.classify import CRIME_CLASSES, VIOLENCE, WEAPONS
from blotter.cleansing.hierarchy import compute_force_region_overlap
from blotter.functions.numbers import correlation, total, has_multiple_values
from blotter.functions.text import is_one_of
from blotter.operators.joins import lookup_join
from blotter.operators.reshape import blank_row, cross_join_axes, union_by_name, unpivot
from blotter.operators.windows import compute_rank_bounds
from blotter.session import run_concurrently
from blotter.sources.scratch import materialise
from blotter.star.dimensions import SHARED_RANKS
from blotter.star.fact import join_dimension


def drug_harm(
    yearly_region: DataFrame,
    yearly_force: DataFrame,
    geo: DataFrame,
    population: DataFrame,
) -> DataFrame:
    """Compare drug seizures with deaths and hospital admissions per drug user, by region and year.

    London is excluded as an outlier, and Wales because it has no admissions data. Each force's seizures
    are attributed to its main region. Drug use prevalence covers ages 16 to 59 but is applied to the
    whole population, so `drug_users` is overestimated by a roughly constant factor.
    """
    join_keys = ["year", "region_code"]
    main_regions = (
        compute_force_region_overlap(geo)
        .filter("is_main")
        .select("force_code", "region_code")
    )
    seizures = (
        yearly_force.join(main_regions, "force_code")
        .groupBy(*join_keys)
        .agg(F.sum("seizures").alias("seizures"))
    )
    residents = (
        population.join(geo, "lsoa_code")
        .groupBy(*join_keys)
        .agg(F.sum("population").alias("residents"))
    )
    regions = yearly_region.filter(
        F.isnull("region_name") | ~is_one_of("region_name", ["London", "Wales"])
    )
    harm_metrics = (
        regions.join(seizures, join_keys, "left")
        .join(residents, join_keys, "left")
        .selectExpr(
            *join_keys,
            "region_name",
            "seizures",
            "any_drug_pct / 100 * residents AS drug_users",
            "misuse_deaths + poison_deaths AS deaths",
            "mental_male + mental_female + poison_male + poison_female AS admissions",
        )
    )
    return harm_metrics.withColumns(
        {
            f"{name}_per_user": F.try_divide(name, "drug_users")
            for name in ("deaths", "admissions")
        }
    )


def correlate_deprivation_with_crime(
    counts: DataFrame, geo: DataFrame, crime_outcome: DataFrame
) -> DataFrame:
    """Correlate each deprivation index with each crime class (Pearson and Spearman) over each country's LSOAs.

    Rank 1 is the most deprived, so a negative value means more crime in deprived areas.
    """
    classified = join_dimension(
        counts, "dim_crime_outcome", crime_outcome, "crime_class"
    )
    class_totals = [
        total(F.when(F.col("crime_class") == name, F.col("incidents")))
        for name in CRIME_CLASSES
    ]
    crime_counts = classified.groupBy(F.col("geo_id").alias("id")).agg(
        F.array(*class_totals).alias("per_class")
    )
    lsoas = materialise(
        geo.join(crime_counts, "id", "left").select(
            "rank_domain",
            F.array(*SHARED_RANKS).alias("ranks"),
            F.coalesce("per_class", F.lit([0] * len(CRIME_CLASSES))).alias("per_class"),
        )
    )

    def unpivot_classes(df: DataFrame) -> DataFrame:
        return unpivot(df, "per_class", CRIME_CLASSES, "crime_class", "crimes")

    rank_keys = ["rank_domain", "deprivation"]
    group_keys = [*rank_keys, "crime_class"]
    ranks = unpivot(
        lsoas,
        "ranks",
        [rank.removesuffix("_rank") for rank in SHARED_RANKS],
        "deprivation",
        "rank",
    )
    non_null_ranks = ranks.dropna(subset="rank")
    rank_positions, crime_positions = run_concurrently(
        geo.sparkSession,
        lambda args: _compute_average_ranks(*args),
        [
            (non_null_ranks, rank_keys, "rank"),
            (unpivot_classes(non_null_ranks), group_keys, "crimes"),
        ],
    )
    pairs = lookup_join(
        unpivot_classes(lookup_join(ranks, rank_positions, [*rank_keys, "rank"])),
        crime_positions,
        [*group_keys, "crimes"],
    )

    has_rank = F.isnotnull("rank")
    return pairs.groupBy(*group_keys).agg(
        F.count("rank").alias("lsoas"),
        correlation("rank", F.when(has_rank, F.col("crimes"))).alias("pearson"),
        correlation("rank_position", F.when(has_rank, F.col("crimes_position"))).alias(
            "spearman"
        ),
    )


def taser_vs_weapons(
    counts: DataFrame, yearly_force: DataFrame, crime_outcome: DataFrame
) -> DataFrame:
    """Compare taser use with weapon and violent incident counts, returning one row per year and force."""
    classified = join_dimension(
        counts, "dim_crime_outcome", crime_outcome, "crime_class"
    )
    force_counts = classified.groupBy(F.col("yearly_force_id").alias("id")).agg(
        F.sum(F.when(F.col("crime_class") == WEAPONS, F.col("incidents"))).alias(
            "weapon"
        ),
        F.sum(F.when(F.col("crime_class") == VIOLENCE, F.col("incidents"))).alias(
            "violent"
        ),
    )
    comparison = yearly_force.join(force_counts, "id", "left").selectExpr(
        "year",
        "force_code",
        "force_name",
        "taser_incidents",
        "coalesce(weapon, 0) AS weapon_incidents",
        "coalesce(violent, 0) AS violent_incidents",
    )
    rate = F.expr(
        "try_divide(1000 * taser_incidents, weapon_incidents + violent_incidents)"
    )
    return comparison.withColumn("tasers_per_1000", rate)


def correlate_licensing_with_offences(
    yearly_force: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Compute the correlation and linear fit of firearm offences against licensed firearms, per year and overall."""
    x, y = "licensed_firearms", "firearm_offences"
    pairs = yearly_force.select("year", x, y).dropna()
    year_spine = cross_join_axes(blank_row(yearly_force.sparkSession), year=years)
    return (
        union_by_name([pairs, year_spine])
        .rollup("year")
        .agg(
            F.count(x).alias("pairs"),
            correlation(x, y).alias("correlation"),
            F.when(has_multiple_values(x), F.regr_slope(y, x)).alias("slope"),
            F.when(has_multiple_values(x), F.regr_intercept(y, x)).alias("intercept"),
        )
    )


def _compute_average_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    average_rank = f"(first_position + last_position) / 2 AS {value_column}_position"
    return materialise(
        compute_rank_bounds(df, keys, value_column).selectExpr(
            *keys, value_column, average_rank
        )
    )
