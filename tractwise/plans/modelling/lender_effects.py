"""Decompose denial rates into lender and tract effects to separate strictness from location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.lending import outcome_counts
from tractwise.functions.numbers import ratio, sum_columns
from tractwise.operators.effects import fit_crossed_effects
from tractwise.sources.scratch import materialize_with_metrics

# Ridge penalty: shrinks each effect as if it had this many extra applications at the overall rate.
PENALTY = 10.0
TOLERANCE = 5e-5


def lender_tract_effects(
    purchases: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Jointly estimate additive lender and tract effects relative to the overall denial rate."""
    denial_rate = ratio(F.sum("denials"), F.sum("applications"))
    lender_tract_counts, metrics = materialize_with_metrics(
        purchases.dropna(subset=["lei", "census_tract"])
        .groupBy(F.col("lei").alias("row"), F.col("census_tract").alias("column"))
        .agg(*outcome_counts()),
        rate=denial_rate,
    )
    excess_denials = F.col("denials") - F.col("applications") * (metrics["rate"] or 0.0)
    lender_effects, tract_effects = fit_crossed_effects(
        lender_tract_counts.select(
            "row", "column", F.col("applications").alias("n"), excess_denials.alias("y")
        ),
        penalty,
        tolerance,
    )

    def summarize_effects(entity_type: str, key: str, effects: DataFrame) -> DataFrame:
        observed = lender_tract_counts.groupBy(key).agg(
            *sum_columns("applications"), denial_rate.alias("denial_rate")
        )
        summary = observed.join(effects, key).withColumnRenamed(key, "entity_id")
        return summary.select(F.lit(entity_type).alias("entity_type"), "*")

    return summarize_effects("lender", "row", lender_effects).union(
        summarize_effects("tract", "column", tract_effects)
    )
