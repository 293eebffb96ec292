"""Record linkage to separate demand met by another lender from unmet demand.

Applications have no applicant identifier, so records are matched exactly on location, year and
demographics, and within a tolerance on income and property value.
"""

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import lending
from tractwise.functions.numbers import total
from tractwise.operators.joins import salted_join_summary, tiled_join
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.sources.scratch import materialize

LINKAGE_KEYS = (
    *TRACT_KEYS,
    "activity_year",
    "derived_race",
    "derived_ethnicity",
    "derived_sex",
    "applicant_age",
)
_BUYER_COLUMNS = [*LINKAGE_KEYS, "lei", "income", "property_value"]


def denials_served_elsewhere(
    purchases: DataFrame, income_tolerance: float = 5, value_tolerance: float = 10_000
) -> DataFrame:
    """Count the denials in each tract whose buyer likely obtained a loan from another lender.

    One loan may match several denials. ``open_amount`` is the total loan amount of all unmatched
    denials, including those that lack the fields needed for linkage.
    """
    is_linkable = reduce(and_, [F.col(name).isNotNull() for name in _BUYER_COLUMNS]) & (
        F.least("income", "property_value") > 0
    )
    # Pre-aggregate identical applications so that each group is matched as a single row.
    buyers = materialize(
        purchases.filter(
            F.col("census_tract").isNotNull() & (lending.is_denied() | is_linkable)
        )
        .groupBy(*_BUYER_COLUMNS, lending.is_denied().alias("is_denied"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_collateral_denial").alias("collateral"),
            total("loan_amount", F.col("loan_amount") > 0).alias("amount"),
        )
        .withColumn("buyer", F.monotonically_increasing_id())
    )
    denials = buyers.filter("is_denied")
    tolerances = {"income": income_tolerance, "property_value": value_tolerance}
    matched = _match_denials_to_loans(
        denials.filter(is_linkable), buyers.filter("NOT is_denied"), tolerances
    )
    is_served = F.col("is_served").isNotNull()
    return (
        denials.join(matched.withColumn("is_served", F.lit(True)), "buyer", "left")
        .groupBy(*TRACT_KEYS)
        .agg(
            total("rows").alias("denials"),
            total("rows", is_linkable).alias("linkable_denials"),
            total("rows", is_served).alias("served_denials"),
            total("collateral").alias("collateral_denials"),
            total("collateral", is_served).alias("served_collateral_denials"),
            total("amount", ~is_served).alias("open_amount"),
        )
    )


def _match_denials_to_loans(
    denials: DataFrame, loans: DataFrame, tolerances: dict[str, float]
) -> DataFrame:
    """Return the denied buyers with a matching loan, blocking on a grid of tolerance-sized cells.

    Two candidate loans from different lenders match nearly every denial in a cell, however dense
    it is. Only the remaining denials are joined to all loans in their 3x3 cell neighbourhood.
    """

    def cell_key(offsets=(0, 0)) -> Column:
        # Cells are slightly wider than the tolerance, so rounding cannot put a match two cells away.
        indices = [
            F.rint(F.col(name) / (tol * 1.000001 or 1))
            for name, tol in tolerances.items()
        ]
        return F.xxhash64(
            *LINKAGE_KEYS, *[index + offset for index, offset in zip(indices, offsets)]
        )

    def is_match(loan: Column) -> Column:
        within_tolerance = [
            F.abs(loan[name] - F.col(name)) <= tol for name, tol in tolerances.items()
        ]
        keys_equal = [loan[name] == F.col(name) for name in LINKAGE_KEYS]
        return reduce(
            and_, [loan["lei"] != F.col("lei"), *within_tolerance, *keys_equal]
        )

    binned_loans = loans.select(
        cell_key().alias("cell"), F.struct(*_BUYER_COLUMNS).alias("loan")
    )
    denials = denials.select("buyer", *_BUYER_COLUMNS, cell_key().alias("cell"))
    candidates = F.array(F.min_by("loan", "loan.lei"), F.max_by("loan", "loan.lei"))
    cells = denials.groupBy("cell").count()
    cells = cells.join(
        binned_loans.groupBy("cell").agg(candidates.alias("witnesses")), "cell", "left"
    )
    first_pass = materialize(
        salted_join_summary(denials, cells, ["cell"], "count", ["buyer"]).select(
            "buyer",
            *_BUYER_COLUMNS,
            F.exists("witnesses", is_match).eqNullSafe(True).alias("is_settled"),
        )
    )
    neighbour_cells = F.explode(F.array(*map(cell_key, product((-1, 0, 1), repeat=2))))
    unmatched = first_pass.filter("NOT is_settled").withColumn("cell", neighbour_cells)
    candidate_pairs = tiled_join(unmatched, binned_loans, ["cell"])
    neighbour_matches = (
        candidate_pairs.filter(is_match(F.col("loan"))).select("buyer").distinct()
    )
    return first_pass.filter("is_settled").select("buyer").union(neighbour_matches)
