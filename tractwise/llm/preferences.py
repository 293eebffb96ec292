"""Format conversation pairs as preference-training examples, using only built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, the role, ``after_role``, the text and ``end``."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)

    def render(self, turn: Column) -> Column:
        """Render the turn as a string."""
        return F.concat(self._header(turn), self._body(turn))

    def mask(self, turn: Column) -> Column:
        """Return the turn's per-character loss mask: 1 for a trained role's text and ``end``."""
        mask_digit = F.when(turn["role"].isin(list(self.trained_roles)), "1").otherwise(
            "0"
        )
        header_mask = F.repeat(F.lit("0"), F.length(self._header(turn)))
        return F.concat(header_mask, F.repeat(mask_digit, F.length(self._body(turn))))

    def is_forged(self, turn: Column) -> Column:
        """Check whether the turn contains a template marker, which could inject extra turns."""
        markers = [
            marker.strip() for marker in (self.start, self.end) if marker.strip()
        ]
        content = F.concat(turn["role"], F.lit(self.after_role), turn["text"])
        return F.exists(
            F.lit(markers).cast("array<string>"), lambda m: content.contains(m)
        )

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.start), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.end))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per ``conv_id`` from its chosen and rejected conversations.

    Both inputs have one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. The longest
    common prefix of turns, compared by role and text, becomes the ``prompt``, which is excluded
    from the loss. The remaining turns become the ``chosen`` and ``rejected`` completions.
    ``chosen_mask`` and ``rejected_mask`` have one digit per character, 1 where the loss applies.

    ``status`` is ``ready`` or the reason to skip the pair: ``one_sided``, ``identical``,
    ``marker_in_text``, or ``nothing_to_learn`` if a completion has no turn from a trained role.

    Turns are sorted by ``turn`` (nulls first), then by role and text. Rows are deduplicated, null
    text becomes an empty string, a null role becomes ``unknown``, and rows with a null ``conv_id``
    are dropped. Other columns are ignored and nothing is truncated. Each aggregated row holds only
    one pair, so a prefix shared by many conversations does not cause skew.
    """
    turn = F.struct(
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    sides = {"chosen": chosen, "rejected": rejected}
    chosen_turns, rejected_turns = (
        df.select("conv_id", F.lit(side).alias("side"), turn.alias("turn"))
        for side, df in sides.items()
    )
    turn_aggs = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(
            side
        )
        for side in sides
    ]
    pairs = (
        chosen_turns.union(rejected_turns)
        .filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
    )

    def turns_equal(a: Column, b: Column) -> Column:
        return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])

    turn_matches = F.array_append(F.zip_with("chosen", "rejected", turns_equal), False)
    prefix_len = F.col("n_prompt_turns")
    completions = {
        side: F.slice(side, prefix_len + 1, F.size(side) - prefix_len) for side in sides
    }

    def format_turns(turns: Column, formatter) -> Column:
        return F.array_join(F.transform(turns, lambda turn: formatter(turn)), "")

    def has_trained_turn(side: str) -> Column:
        return F.exists(
            completions[side],
            lambda turn: turn["role"].isin(list(template.trained_roles)),
        )

    status = (
        F.when(F.least(*map(F.size, sides)) == 0, "one_sided")
        .when(F.greatest(*map(F.size, sides)) == prefix_len, "identical")
        .when(
            F.exists(F.concat(*sides), lambda turn: template.is_forged(turn)),
            "marker_in_text",
        )
        .when(has_trained_turn("chosen") & has_trained_turn("rejected"), "ready")
        .otherwise("nothing_to_learn")
    )
    return (
        pairs.agg(*turn_aggs)
        .withColumn(
            "n_prompt_turns", (F.array_position(turn_matches, False) - 1).cast("int")
        )
        .select(
            "conv_id",
            prefix_len,
            format_turns(F.slice("chosen", 1, prefix_len), template.render).alias(
                "prompt"
            ),
            *[
                format_turns(completions[side], template.render).alias(side)
                for side in sides
            ],
            *[
                format_turns(completions[side], template.mask).alias(f"{side}_mask")
                for side in sides
            ],
            status.alias("status"),
        )
    )
