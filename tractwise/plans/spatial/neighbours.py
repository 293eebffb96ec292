"""Spatial neighbourhood analyses of census tracts.

Tracts with identical coordinates are aggregated before distances are computed, so a gazetteer
that assigns many tracts the same default coordinates adds no extra cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.geo import has_valid_coordinates
from tractwise.functions.lending import (
    OUTCOME_COUNT_COLUMNS,
    is_minority_tract,
    outcome_counts,
)
from tractwise.functions.numbers import ratio, total, integer_divide
from tractwise.operators.joins import checkpoint_lookup
from tractwise.operators.ordering import top_k
from tractwise.operators.proximity import find_nearest_within_radius, sum_within_radius
from tractwise.plans.marts.denials import RATE_COLUMNS, TRACT_KEYS, denial_rates
from tractwise.sources.scratch import materialize

COORDINATE_COLUMNS = ["lat", "lon"]
NEIGHBOUR_RADIUS_KM = 2.0
COMPARISON_RADIUS_KM = 10.0
NUM_COMPARISON_TRACTS = 3


def join_centroids(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``, dropping rows whose tract has no valid coordinates."""
    return df.join(centroids.filter(has_valid_coordinates()), "census_tract")


def neighbourhood_denial_rates(
    purchases: DataFrame, centroids: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Aggregate denial metrics within ``radius_km`` of each tract with valid coordinates."""
    tract_outcomes = purchases.groupBy("census_tract").agg(*outcome_counts())
    tracts = centroids.filter(has_valid_coordinates())
    points = materialize(
        tracts.join(tract_outcomes, "census_tract", "left")
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.count("*").alias("tract_count"),
            *[total(name).alias(name) for name in OUTCOME_COUNT_COLUMNS],
        )
    )
    metric_columns = ["tract_count", *OUTCOME_COUNT_COLUMNS]
    neighbourhood_metrics = (
        sum_within_radius(
            points.select(*COORDINATE_COLUMNS), points, radius_km, metric_columns
        )
        .toDF(*COORDINATE_COLUMNS, *metric_columns)
        .withColumns(denial_rates("applications", "denials"))
    )
    return tracts.join(
        checkpoint_lookup(neighbourhood_metrics), COORDINATE_COLUMNS
    ).select("census_tract", "tract_count", "applications", "denials", *RATE_COLUMNS)


def nearest_comparison_tracts(
    tracts: DataFrame,
    centroids: DataFrame,
    k: int = NUM_COMPARISON_TRACTS,
    radius_km: float = COMPARISON_RADIUS_KM,
) -> DataFrame:
    """Find each minority-majority tract's ``k`` nearest white-majority tracts in the same market.

    Ranks are not used, so ``tracts`` can be the score mart or the output of ``join_demographics``.
    """
    location_keys = ["msa_md", *COORDINATE_COLUMNS]
    geocoded_tracts = materialize(
        join_centroids(
            tracts.select(*TRACT_KEYS, *RATE_COLUMNS, "minority_pct"), centroids
        )
    )
    minority_tracts = geocoded_tracts.filter(is_minority_tract())
    # Distance ties are broken by lowest tract ID, so only the first k tracts per point can match.
    candidates = top_k(
        geocoded_tracts.filter(~is_minority_tract()),
        location_keys,
        ["census_tract"],
        k,
        "on_point",
    )
    points = minority_tracts.select(*location_keys).distinct()
    nearest = find_nearest_within_radius(
        points, materialize(candidates), radius_km, k, "census_tract", ["msa_md"]
    )
    return minority_tracts.join(nearest, location_keys).select(
        *TRACT_KEYS,
        "list_position",
        F.col("other_census_tract").alias("comparison_tract"),
        "distance_km",
        *RATE_COLUMNS,
        F.col("other_denial_rate").alias("comparison_denial_rate"),
        F.col("other_collateral_denial_pct").alias("comparison_collateral_pct"),
    )


def denial_spatial_autocorrelation(
    denials: DataFrame, centroids: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compute Moran's I of the denial rate per market; positive values indicate clustering."""
    tracts = materialize(
        join_centroids(denials, centroids).select(
            "msa_md", *COORDINATE_COLUMNS, "denial_rate"
        )
    )
    market_stats = checkpoint_lookup(
        tracts.groupBy("msa_md").agg(
            F.count("*").alias("tract_count"),
            F.avg("denial_rate").alias("mean_denial_rate"),
            (F.min("denial_rate") < F.max("denial_rate")).alias("rates_vary"),
        )
    )
    deviation = F.col("denial_rate") - F.col("mean_denial_rate")
    points = materialize(
        tracts.join(market_stats, "msa_md")
        .groupBy("msa_md", *COORDINATE_COLUMNS)
        .agg(
            F.count("*").alias("tracts"),
            F.sum(deviation).alias("deviation"),
            F.sum(deviation * deviation).alias("squares"),
        )
    )
    # The radius sums count each tract pair twice and each self-pair once.
    ordered_pair_count = F.sum(F.col("tracts") * (F.col("other_tracts") - 1))
    cross_product_sum = F.sum(
        F.col("deviation") * F.col("other_deviation") - F.col("squares")
    )
    pair_stats = (
        sum_within_radius(
            points, points, radius_km, ["tracts", "deviation"], ["msa_md"]
        )
        .groupBy("msa_md")
        .agg(
            integer_divide(ordered_pair_count, F.lit(2)).alias("neighbour_pairs"),
            ratio(
                F.sum("tracts") * cross_product_sum,
                ordered_pair_count * F.sum("squares"),
            ).alias("morans_i"),
        )
    )
    morans_i = F.when(F.col("rates_vary"), F.col("morans_i")).alias("morans_i")
    return market_stats.join(pair_stats, "msa_md").select(
        "msa_md", "tract_count", "neighbour_pairs", "mean_denial_rate", morans_i
    )
