"""Lender competition metrics at the tract, market and overall level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import lending
from tractwise.functions.numbers import ratio, sum_columns, total, integer_divide
from tractwise.operators.joins import checkpoint_lookup
from tractwise.operators.ranking import with_cumulative_counts
from tractwise.operators.similarity import find_most_similar_sets
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.plans.marts.staging import join_minority_share
from tractwise.sources.scratch import materialize, materialize_with_metrics

NUM_COMPETITORS = 5
# Two lenders are peers if their application counts are within this factor of each other,
# inclusive.
PEER_SIZE_FACTOR = 2


def lender_concentration(scores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each scored tract's lender count, top lender and Herfindahl-Hirschman index (HHI)."""
    total_loans = F.sum("count")
    competition = (
        purchases.filter(lending.is_originated() & F.col("lei").isNotNull())
        .groupBy(*TRACT_KEYS, "lei")
        .count()
        .groupBy(*TRACT_KEYS)
        .agg(
            total_loans.alias("loans"),
            F.count("*").alias("lenders"),
            (F.sum(F.pow("count", 2)) / F.pow(total_loans, 2)).alias("concentration"),
            F.min_by("lei", F.struct(-F.col("count"), "lei")).alias("leading_lei"),
            (F.max("count") / total_loans).alias("leading_share"),
        )
    )
    scored_tracts = scores.select(*TRACT_KEYS, "opportunity_score")
    return scored_tracts.join(competition, list(TRACT_KEYS), "left").fillna(
        0, ["loans", "lenders"]
    )


def lender_peer_comparison(purchases: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compare each lender's share of applications from minority-majority tracts with its peers'.

    Peers are other lenders of similar size in the same market. To avoid enumerating peer pairs,
    the total for a size range is computed as the difference of two cumulative sums by size.
    """
    by_tract = (
        purchases.filter(F.col("lei").isNotNull()).groupBy("lei", *TRACT_KEYS).count()
    )
    lenders = materialize(
        join_minority_share(by_tract, demographics)
        .groupBy("msa_md", "lei")
        .agg(
            F.sum("count").alias("applications"),
            total("count", lending.is_minority_tract()).alias("in_minority_tracts"),
        )
    )
    peer_applications = F.col("range_applications") - F.col("applications")
    peer_in_minority_tracts = F.col("range_in_minority_tracts") - F.col(
        "in_minority_tracts"
    )
    return lenders.join(
        checkpoint_lookup(_aggregate_peer_totals(lenders)), ["msa_md", "applications"]
    ).select(
        "msa_md",
        "lei",
        "applications",
        ratio("in_minority_tracts", "applications").alias("minority_tract_share"),
        (F.col("range_lenders") - 1).alias("peer_count"),
        peer_applications.alias("peer_applications"),
        ratio(peer_in_minority_tracts, peer_applications).alias(
            "peer_minority_tract_share"
        ),
    )


def lender_turnover(
    purchases: DataFrame, demographics: DataFrame, year: int | None = None
) -> DataFrame:
    """Count retained, new and lost lenders year over year, by market and tract type.

    A lender counts once per market and tract type if it originated a loan in any such tract, so
    moving between those tracts is not turnover. ``year`` defaults to the latest year with a loan.
    """
    loans = purchases.filter(lending.is_originated() & F.col("lei").isNotNull())
    lender_activity, metrics = materialize_with_metrics(
        loans.select(*TRACT_KEYS, "lei", "activity_year").distinct(),
        last=F.max("activity_year"),
    )
    year = (metrics["last"] or 0) if year is None else year
    was_active = F.col("first_year") < year
    is_active = F.col("last_year") == year
    return (
        join_minority_share(
            lender_activity.filter(F.col("activity_year").isin(year - 1, year)),
            demographics,
        )
        .groupBy("msa_md", lending.tract_type().alias("tract_type"), "lei")
        .agg(
            F.min("activity_year").alias("first_year"),
            F.max("activity_year").alias("last_year"),
        )
        .groupBy("msa_md", "tract_type")
        .agg(
            F.count_if(was_active & is_active).alias("kept_lenders"),
            F.count_if(~was_active).alias("new_lenders"),
            F.count_if(~is_active).alias("lost_lenders"),
            ratio(F.count_if(~is_active), F.count_if(was_active)).alias("loss_rate"),
        )
    )


def lender_presence(purchases: DataFrame) -> DataFrame:
    """Return one row per lender and tract with an application; ``lends`` flags any origination.

    If a lender reports a tract under several markets, the lowest market code is used.
    """
    with_valid_keys = purchases.filter(
        F.col("lei").isNotNull() & F.col("census_tract").isNotNull()
    )
    return with_valid_keys.groupBy("lei", "census_tract").agg(
        F.min("msa_md").alias("msa_md"), F.max(lending.is_originated()).alias("lends")
    )


def find_closest_competitors(
    presence: DataFrame, k: int = NUM_COMPETITORS
) -> DataFrame:
    """Find the ``k`` lenders whose lending tracts overlap most with each lender's own.

    ``presence`` is the materialized output of ``lender_presence``.
    """
    lender_tracts = (
        presence.filter("lends").select("lei", "census_tract").toDF("owner", "item")
    )
    column_mapping = {
        "owner": "lei",
        "other_owner": "competitor_lei",
        "shared": "shared_tracts",
    }
    return find_most_similar_sets(lender_tracts, k).withColumnsRenamed(column_mapping)


def _aggregate_peer_totals(lenders: DataFrame) -> DataFrame:
    """For each market and lender size, aggregate all lenders within the peer size range."""
    size = F.col("size")
    by_size = lenders.groupBy("msa_md", F.col("applications").alias("size")).agg(
        F.count("*").alias("lenders"),
        *sum_columns("applications", "in_minority_tracts"),
    )

    def make_entry(position: Column, sign: int) -> Column:
        return F.struct(position.alias("position"), F.lit(sign).alias("sign"))

    # Emit three rows per size: one carries its totals (sign 0), and two look up the cumulative
    # sums at the range's upper bound (+1) and just below its lower bound (-1).
    exclusive_lower_bound = integer_divide(size - 1, F.lit(PEER_SIZE_FACTOR))
    entries = F.inline(
        F.array(
            make_entry(size, 0),
            make_entry(size * PEER_SIZE_FACTOR, 1),
            make_entry(exclusive_lower_bound, -1),
        )
    )
    measures = ["lenders", "applications", "in_minority_tracts"]
    exploded = by_size.select("*", entries).withColumns(
        {
            name: F.when(F.col("sign") == 0, F.col(name)).otherwise(0)
            for name in measures
        }
    )
    range_sums = [
        F.sum(F.col("sign") * F.col(f"{name}_through")).alias(f"range_{name}")
        for name in measures
    ]
    cumulative = with_cumulative_counts(exploded, ["msa_md"], "position", *measures)
    return cumulative.groupBy("msa_md", size.alias("applications")).agg(*range_sums)
