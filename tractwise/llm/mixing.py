"""Sampling a corpus to target shares of source, language and topic, in built-in functions only.

The targets are marginal: each says what share of the tokens a source, a language or a topic should
have, and none says how they combine. Iterative proportional fitting (Deming and Stephan, 1940)
scales the weight of every combination to one margin after the other until all hold. A weight above
1 samples everything, so no document is repeated, and other combinations make up for it.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName, as_column
from tractwise.llm.corpus import (
    deduplicate_documents,
    split_on_whitespace,
    checkpoint_result,
)
from tractwise.llm.fitting import (
    iterate_until_converged,
    iterate_until_converged_distributed,
)
from tractwise.operators.joins import BROADCAST_ROWS, salted_join_summary
from tractwise.sources.scratch import materialize, materialize_with_metrics

# Up to so many combinations of levels, one task rakes faster than a job per margin and step.
ONE_TASK_CELLS = 100_000
_RANDOM_BITS = 53


@dataclass(frozen=True)
class Margin:
    """One way of dividing the corpus: documents with the same ``value`` form a level.

    ``targets`` gives levels their relative weights. Its key ``None`` stands for null and all levels
    that it does not name, which otherwise get nothing. Without ``targets`` a level's weight is its
    number of tokens to the power ``smoothing``: 1 keeps the mix as it is, and 0 makes it even.
    """

    name: str
    value: ColumnOrName
    targets: Mapping[str | None, float] | None = None
    smoothing: float = 0.5


def vocabulary_topic(text: ColumnOrName, topics: int = 8) -> Column:
    """A stand-in topic for a corpus that has none: the MinHash of the long words, in a few buckets.

    The more of their vocabulary two texts share, the likelier they get the same topic. A text
    without a word of eight letters has none.
    """
    long_words = F.regexp_extract_all(as_column(text), F.lit(r"\p{L}{8,}"), 0)
    least = F.array_min(F.transform(long_words, lambda word: F.xxhash64(word)))
    return F.concat(F.lit("topic_"), F.pmod(least, F.lit(topics)))


def default_margins() -> list[Margin]:
    """Source, language and topic, each moved halfway, on a log scale, towards an even mix."""
    topic = vocabulary_topic("text")
    return [Margin("source", "source"), Margin("lang", "lang"), Margin("topic", topic)]


@checkpoint_result
def mix_to_targets(
    documents: DataFrame,
    margins: Sequence[Margin] | None = None,
    token_share: float = 0.5,
    tokens: ColumnOrName | None = None,
    *,
    seed: int = 0,
) -> DataFrame:
    """Choose about ``token_share`` of all tokens so that every margin has its target mix.

    ``tokens`` is a document's size, by default its number of words. A level with too few tokens
    gives all it has, and the others share the rest. If the margins contradict each other, the first
    holds best. In a margin without targets every level has its own quota, however small it is and
    however many there are. Null is a level too.

    A null text, or a null or negative size, weighs nothing and is drawn like the documents beside
    it; ``corpus`` covers other odd rows. The draw is a hash of ``seed`` and ``doc_id``, so it does
    not depend on partitioning or on repeated tasks.

    Returns per document the value of each margin, ``n_tokens``, its sampling ``probability`` and
    whether it is ``selected``.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be in (0, 1]")
    margins = margins or default_margins()
    size = (
        F.size(split_on_whitespace(F.col("text")))
        if tokens is None
        else as_column(tokens)
    )
    described, found = materialize_with_metrics(
        deduplicate_documents(documents).select(
            F.col("doc_id").cast("bigint"),
            *[
                as_column(margin.value).cast("string").alias(margin.name)
                for margin in margins
            ],
            F.greatest(size, F.lit(0)).cast("bigint").alias("n_tokens"),
        ),
        tokens=F.sum("n_tokens"),
    )
    budget = token_share * (found["tokens"] or 0)
    levels = {f"_level_{index}": margin for index, margin in enumerate(margins)}
    levelled = described.withColumns(
        {name: _margin_level(margin) for name, margin in levels.items()}
    )
    cells = levelled.groupBy(*levels).agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    raked = _fit_weights(
        cells.withColumn("weight", F.lit(float(token_share))), levels, budget
    )

    chances = raked.selectExpr(*levels, "documents", "least(weight, 1) as probability")
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _RANDOM_BITS)
    selected = bits / float(1 << _RANDOM_BITS) < F.col("probability")
    return salted_join_summary(
        levelled, chances, list(levels), "documents", ["doc_id"]
    ).select(*described.columns, "probability", selected.alias("selected"))


def _margin_level(margin: Margin) -> Column:
    value = F.col(margin.name)
    if margin.targets is None:
        return value
    return F.when(
        value.isin([level for level in margin.targets if level is not None]), value
    )


def _fit_weights(
    cells: DataFrame, margins: Mapping[str, Margin], budget: float
) -> DataFrame:
    """Rake the cells' weights to the quotas. ``margins`` is keyed by the columns of the levels."""
    levels = list(margins)
    stored, found = materialize_with_metrics(cells, cells=F.count("*"))
    cells = stored
    for level, margin in margins.items():
        cells = _join_level_summary(
            cells, _allocate_quotas(stored, level, margin, budget), level
        )
    fit, rake = iterate_until_converged_distributed, _rake_by_joins
    if found["cells"] <= ONE_TASK_CELLS:
        fit, rake = iterate_until_converged, _rake_by_windows
    moved = F.expr("max(abs(least(weight, 1) - least(previous, 1)))")
    cells = fit(
        materialize(cells),
        lambda table: rake(table, levels),
        moved,
        1e-4,
        max_steps=300,
    )

    # Small levels often contradict other margins, which leaves weights so far above 1 that scaling
    # them down changes nothing. From below, the first margin alone reaches its quotas exactly.
    quota = f"{levels[0]}_quota"
    below = f"if(sum(tokens * least(weight, 1)) > {quota}, {quota} / sum(tokens * weight), 1)"
    cells = materialize(_scale_levels(cells, levels[0], below))
    grown = F.expr("max(abs(try_divide(weight, previous) - 1))")
    return fit(cells, lambda table: rake(table, levels[:1]), grown, 1e-4, max_steps=300)


def _allocate_quotas(
    cells: DataFrame, level: str, margin: Margin, budget: float
) -> DataFrame:
    """Share out the budget by weight, giving no level more than it has.

    A level with neither tokens nor a target has a null quota, and no say in the fit.
    """
    supply, weight = F.col("supply"), F.col("weight")
    sizes = cells.groupBy(level).agg(
        F.count("*").alias("cells"), F.sum("tokens").alias("supply")
    )
    if margin.targets is None:
        target = F.when(supply > 0, F.pow(supply, float(margin.smoothing)))
    else:
        target = F.greatest(_look_up(level, margin.targets), F.lit(0.0))
    sizes = materialize(sizes.withColumn("weight", target))
    fair = weight * _tokens_per_weight(sizes.filter(weight > 0), budget)
    quota = F.when(supply <= fair, supply).otherwise(fair)
    return sizes.select(level, "cells", quota.alias(f"{level}_quota"))


def _tokens_per_weight(sizes: DataFrame, budget: float) -> float:
    """The rate at which the levels fill the budget, when those that run out give all they have.

    Each pass shares out what the exhausted levels leave, until it exhausts no further one.
    """
    rate, exhausted_before = 0.0, None
    while True:
        runs_out = F.col("supply") <= F.col("weight") * rate
        exhausted, given, weight_left = sizes.agg(
            F.count_if(runs_out),
            F.sum(F.when(runs_out, F.col("supply")).otherwise(0)),
            F.sum(F.when(~runs_out, F.col("weight"))),
        ).first()
        if exhausted == exhausted_before or not weight_left:
            return rate
        rate = max(rate, (budget - given) / weight_left)
        exhausted_before = exhausted


def _look_up(level: str, targets: Mapping[str | None, float]) -> Column:
    named = {
        name: float(target) for name, target in targets.items() if name is not None
    }
    table = F.from_json(F.lit(json.dumps(named)), "map<string, double>")
    return F.coalesce(
        F.try_element_at(table, F.col(level)), F.lit(float(targets.get(None, 0)))
    )


def _join_level_summary(cells: DataFrame, summary: DataFrame, level: str) -> DataFrame:
    """Give each cell the summary of its level. One language can have most of the cells."""
    return salted_join_summary(
        cells, summary, [level], "cells", cells.columns, broadcast_rows=BROADCAST_ROWS
    ).drop("cells")


def _scale_levels(cells: DataFrame, level: str, factor: str) -> DataFrame:
    """Multiply the weights of each level by ``factor``, an SQL aggregate over its cells."""
    factors = cells.groupBy(level, f"{level}_quota").agg(
        F.count("*").alias("cells"), F.expr(factor).alias("factor")
    )
    cells = _join_level_summary(cells, factors.drop(f"{level}_quota"), level)
    return cells.withColumn("weight", _scaled_weight("factor")).drop("factor")


def _rake_by_joins(cells: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Scale the weights to each margin once, the first margin last."""
    cells = cells.withColumn("previous", F.col("weight"))
    for level in reversed(levels):
        cells = _scale_levels(cells, level, _scale_factor_sql(level))
    return cells


def _rake_by_windows(cells: DataFrame, levels: Sequence[str]) -> DataFrame:
    """``_rake_by_joins`` for cells in one partition, where it needs no job of its own."""
    cells = cells.withColumn("previous", F.col("weight"))
    for level in reversed(levels):
        cells = cells.withColumn(
            "weight",
            _scaled_weight(_scale_factor_sql(level, f"over (partition by {level})")),
        )
    return cells


def _scale_factor_sql(level: str, window: str = "") -> str:
    """SQL for the factor that takes a level to its quota, as an aggregate or over a window."""
    quota = f"{level}_quota"
    expected = f"sum(tokens * least(weight, 1)) {window}"
    # A shortfall has to come from the cells that are not yet taken whole.
    growing = f"sum(if(weight < 1, tokens * weight, 0)) {window}"
    up = f"1 + coalesce(try_divide({quota} - {expected}, {growing}), 0)"
    down = f"coalesce(try_divide({quota}, {expected}), 0)"
    return f"case when {quota} is null then 1 when {quota} > {expected} then {up} else {down} end"


def _scaled_weight(factor: str) -> Column:
    # Contradicting margins drive some weights up without end, which must not overflow.
    return F.expr(f"least(weight * least({factor}, 1e9), 1e100)")
