"""Quality rules combined by weak supervision, using only built-in Spark functions.

Each rule votes that a document is good or bad, or abstains. No labels are needed: each rule's
accuracy on good and bad documents is estimated from the agreement between rules, using
expectation-maximisation (Dawid and Skene, 1979). Documents are then classified by their posterior
probability of being good, so a single unreliable rule cannot reject a document as it could if
every rule had to pass.

The label model is fitted on document counts per vote pattern: at most ``3 ** len(rules)`` rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.corpus import (
    sliding_reduce,
    split_on_whitespace,
    checkpoint_result,
    select_texts,
)
from tractwise.llm.fitting import iterate_until_converged
from tractwise.sources.scratch import materialize

MAX_RULES = 12
REPEAT_WINDOW = 8

# Pseudocounts that keep estimates away from 0 and 1 and break the symmetry between the classes.
# The prior assumes that a rule passes most good documents and flags half of the bad ones.
_GOOD_PASSED = 9.5
_GOOD_FAILED = 0.5
_BAD_PASSED = 1.0
_BAD_FAILED = 1.0


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes bad if ``bad`` holds, otherwise good if ``good`` holds.

    Both are SQL conditions and may reference the columns returned by ``text_statistics``.
    """

    name: str
    good: str
    bad: str


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.25 * word_chars"
    ),
    Rule(
        "exclamations",
        "n_exclamations <= 0.03 * n_words",
        "n_exclamations > 0.15 * n_words",
    ),
    Rule(
        "plain_words",
        "n_plain_words >= 0.85 * n_words",
        "n_plain_words < 0.7 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words >= 0.2 * n_words",
        "n_short_words < 0.1 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars between 3.5 * n_words and 8 * n_words",
        "word_chars not between 3 * n_words and 10 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "vocabulary",
        "n_distinct >= pow(n_words, 0.8)",
        "n_distinct < pow(n_words, 0.7)",
    ),
    Rule("stutter", "n_stutters <= 0.05 * n_words", "n_stutters > 0.15 * n_words"),
)


@checkpoint_result
def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return each document's ``text_statistics``, rule ``votes`` and filter decision.

    ``votes`` has one character per rule: ``+``, ``-``, or ``.`` for an abstention. ``base_failed``
    flags documents with fewer than ``min_words`` words, on which all rules abstain, or with more
    than ``max_repeat_percent`` percent of their words in repeated passages. Any other document is
    ``kept`` if its ``quality_probability`` is at least ``min_probability``. Null and blank texts
    have zero words, and long texts are never truncated. See ``corpus`` for other edge cases.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote")
    too_short = F.col("n_words") < min_words
    votes = [
        F.when(too_short, ".")
        .when(F.expr(r.bad), "-")
        .when(F.expr(r.good), "+")
        .otherwise(".")
        for r in rules
    ]
    votes_df = materialize(text_statistics(documents)).withColumn(
        "votes", F.concat(*votes)
    )
    posteriors_df = _fit_label_model(votes_df).filter(F.col("rule") == 0)
    posteriors_df = posteriors_df.select(
        "votes", F.col("good").alias("quality_probability")
    )
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return votes_df.join(F.broadcast(posteriors_df), "votes").select(
        *votes_df.columns,
        "quality_probability",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality_probability") >= min_probability)).alias(
            "kept"
        ),
    )


def estimate_rule_accuracies(
    scored_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Estimate each rule's coverage and per-class accuracy from ``apply_quality_rules`` output."""
    p_good = F.col("quality_probability")
    vote = F.col("vote")

    def accuracy(weight: Column, correct_vote: str) -> Column:
        total_weight = F.sum(F.when(vote != ".", weight))
        return F.try_divide(
            F.sum(F.when(vote == correct_vote, weight).otherwise(0)), total_weight
        )

    return (
        scored_df.select(p_good, _explode_votes())
        .groupBy(F.get(F.lit([rule.name for rule in rules]), "rule").alias("rule"))
        .agg(
            F.avg((vote != ".").cast("int")).alias("coverage"),
            accuracy(p_good, "+").alias("accuracy_on_good"),
            accuracy(1 - p_good, "-").alias("accuracy_on_bad"),
        )
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the rules. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct``, ``word_chars``: words, distinct words and code points in words.
    - ``n_symbols``, ``n_capitals``, ``n_exclamations``: characters in ``#*$%&|<>``, A-Z and ``!``.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words in an n-gram of length ``REPEAT_WINDOW`` that repeats in the text.
    - ``n_plain_words``: alphabetic words, not all caps, with optional surrounding punctuation.
    - ``n_short_words``: words of one to three lowercase letters, a proxy for function words.
    - ``n_stutters``: words identical to the preceding word.
    """
    text = F.col("text")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_matching_words(pattern: str) -> Column:
        return count_matches(rf"(?<!\S)(?:{pattern})(?!\S)")

    consecutive_repeats = F.filter(
        "hashes", lambda word_hash, i: word_hash == F.get("hashes", i - 1)
    )
    counts = {
        "n_words": F.size("words"),
        "n_distinct": F.size(F.array_distinct("hashes")),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches("[A-Z]"),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words("repeats"),
        "n_plain_words": count_matching_words(
            r"""["'(]?\p{L}[\p{Ll}\p{Lo}\p{M}'-]*+["')]?[.,;:?!]?["')]?"""
        ),
        "n_short_words": count_matching_words(r"\p{Ll}{1,3}[.,]?"),
        "n_stutters": F.size(consecutive_repeats),
    }
    return (
        select_texts(documents)
        .withColumn("words", split_on_whitespace(text))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .transform(_with_repeats)
        .select(
            "doc_id",
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
        )
    )


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``repeats``: sorted start positions of windows whose 64-bit hash repeats in the text."""
    indexed_windows = F.transform(
        "windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))
    )
    has_duplicates = F.size(F.array_distinct("windows")) < F.size("windows")

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.get("sorted", index + step)["hash"] for step in (-1, 1)
        )
        return (prev_hash == window["hash"]) | (next_hash == window["hash"])

    return (
        rows.withColumn("windows", sliding_reduce("hashes", REPEAT_WINDOW, F.xxhash64))
        .withColumn(
            "sorted",
            F.when(has_duplicates, F.sort_array(indexed_windows)).otherwise(F.array()),
        )
        .withColumn("repeats", F.sort_array(F.filter("sorted", is_duplicate)["at"]))
    )


def _count_covered_words(starts_col: str) -> Column:
    covered_lengths = F.transform(
        starts_col,
        lambda start, i: F.least(
            F.get(starts_col, i + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(covered_lengths, F.lit(0), lambda acc, x: acc + x)


def _explode_votes() -> Column:
    return F.posexplode(F.split("votes", "")).alias("rule", "vote")


def _fit_label_model(votes_df: DataFrame) -> DataFrame:
    """Return one row per ``votes`` pattern and ``rule``, with the pattern's posterior ``good``."""
    # Initialise EM by labelling a pattern as good only if no rule votes bad.
    initial_posterior = (~F.col("votes").contains("-")).cast("double").alias("good")
    patterns_df = materialize(
        votes_df.groupBy("votes")
        .count()
        .select("*", initial_posterior, _explode_votes())
    )
    mean_delta = F.sum(
        F.col("count") * F.abs(F.col("good") - F.col("previous"))
    ) / F.sum("count")
    return iterate_until_converged(
        patterns_df, _em_step, mean_delta, tolerance=1e-5, max_steps=300
    )


def _em_step(patterns_df: DataFrame) -> DataFrame:
    """Estimate rule accuracies from the posteriors (M-step), then update the posteriors (E-step)."""

    def likelihood_sql(weight: str, prior_passed: float, prior_failed: float) -> str:
        pseudocount = f"if(vote = '+', {prior_passed}, {prior_failed})"
        numerator = f"sum({weight}) over (partition by rule, vote) + {pseudocount}"
        denominator = f"sum(if(vote = '.', 0, {weight})) over (partition by rule) + {prior_passed + prior_failed}"
        return f"(({numerator}) / ({denominator}))"

    good_weight = "count * good"
    bad_weight = "count * (1 - good)"
    good_likelihood = likelihood_sql(good_weight, _GOOD_PASSED, _GOOD_FAILED)
    bad_likelihood = likelihood_sql(bad_weight, _BAD_PASSED, _BAD_FAILED)
    n_good = (
        f"sum({good_weight}) over (partition by rule) + {_GOOD_PASSED + _GOOD_FAILED}"
    )
    n_bad = f"sum({bad_weight}) over (partition by rule) + {_BAD_PASSED + _BAD_FAILED}"
    passthrough_cols = ["votes", "count", "rule", "vote"]
    return patterns_df.selectExpr(
        *passthrough_cols,
        "good as previous",
        f"if(vote = '.', 0, ln({good_likelihood} / {bad_likelihood})) as evidence",
        f"ln(({n_good}) / ({n_bad})) as prior",
    ).selectExpr(
        *passthrough_cols,
        "previous",
        "1 / (1 + exp(-prior - sum(evidence) over (partition by votes))) as good",
    )
