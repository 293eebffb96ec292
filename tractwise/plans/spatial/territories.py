"""Tract clustering and branch site selection for lender market entry."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.geo import distance_km
from tractwise.operators.components import connected_components
from tractwise.operators.joins import checkpoint_lookup
from tractwise.operators.ordering import top_k
from tractwise.operators.proximity import join_within_radius, sum_within_radius
from tractwise.plans.marts.metros import join_metros
from tractwise.plans.marts.scoring import HIGH_SCORE_THRESHOLD
from tractwise.plans.spatial.neighbours import (
    NEIGHBOUR_RADIUS_KM,
    COORDINATE_COLUMNS,
    join_centroids,
)
from tractwise.sources.scratch import materialize

BRANCH_RADIUS_KM = 3.0
MAX_BRANCHES = 5


def opportunity_clusters(
    scores: DataFrame,
    centroids: DataFrame,
    min_score: float = HIGH_SCORE_THRESHOLD,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Cluster high-scoring tracts into connected components, linking those within ``radius_km``.

    The cluster ID is the lowest tract ID in the cluster.
    """
    high_scores = scores.filter(F.col("opportunity_score") >= min_score)
    volumes = high_scores.groupBy("census_tract").agg(
        F.sum("total_applications").alias("applications")
    )
    tracts = materialize(join_centroids(volumes, centroids))
    sorted_points = (
        tracts.select(*COORDINATE_COLUMNS).distinct().orderBy(*COORDINATE_COLUMNS)
    )
    nodes = materialize(
        sorted_points.withColumn("node", F.monotonically_increasing_id())
    )
    # Points in a merged dense group are already connected, so an edge to one connects to all.
    neighbour_pairs = join_within_radius(nodes, nodes, radius_km, {"node": F.min})
    edges = neighbour_pairs.select(
        F.col("node").alias("a"), F.col("other_node").alias("b")
    )
    members = materialize(
        tracts.join(connected_components(nodes, edges), COORDINATE_COLUMNS)
    )
    clusters = members.groupBy("component").agg(
        F.min("census_tract").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.sum("applications").alias("cluster_applications"),
    )
    return members.join(checkpoint_lookup(clusters), "component").select(
        "census_tract", "cluster_id", "cluster_size", "cluster_applications"
    )


def branch_site_selection(
    tracts: DataFrame,
    metros: DataFrame,
    centroids: DataFrame,
    max_branches: int = MAX_BRANCHES,
    radius_km: float = BRANCH_RADIUS_KM,
) -> DataFrame:
    """Select branch sites per metro using greedy maximum coverage of collateral denials.

    Each round processes all metros; a metro drops out once no site adds coverage. Ranks are not
    used, so ``tracts`` can be the score mart or the output of ``join_demographics``.
    """
    if max_branches < 1:
        raise ValueError("at least one branch must be placed")
    sites = materialize(
        join_metros(join_centroids(tracts, centroids), metros)
        .groupBy("short_name", *COORDINATE_COLUMNS)
        .agg(
            F.min("census_tract").alias("census_tract"),
            F.sum("collateral_denials").alias("demand"),
        )
    )
    uncovered = sites.filter(F.col("demand") > 0)
    selected_sites = []
    for round_number in range(1, max_branches + 1):
        marginal_gains = sum_within_radius(
            sites, uncovered, radius_km, ["demand"], ["short_name"]
        )
        order_by = [F.desc("other_demand"), "census_tract"]
        best_sites = checkpoint_lookup(
            top_k(marginal_gains, ["short_name"], order_by, 1)
        )
        selected_sites.append(
            best_sites.withColumn("round_number", F.lit(round_number))
        )
        branch_locations = best_sites.select(
            "short_name", F.struct(*COORDINATE_COLUMNS).alias("branch")
        )
        is_outside_radius = (
            distance_km("branch.lat", "branch.lon", *COORDINATE_COLUMNS) > radius_km
        )
        uncovered = (
            uncovered.join(branch_locations, "short_name")
            .filter(is_outside_radius)
            .drop("branch")
        )

    gain = F.col("other_demand")
    cumulative_window = Window.partitionBy("short_name").orderBy("round_number")
    return reduce(DataFrame.union, selected_sites).select(
        "short_name",
        "round_number",
        "census_tract",
        gain.alias("demand_gained"),
        F.sum(gain).over(cumulative_window).alias("demand_covered"),
    )
