"""Join helpers for size-checked broadcasts, nullable keys and skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.reshaping import get_shuffle_partitions, repartition_for_fanout
from tractwise.sources.scratch import materialize_with_metrics

BROADCAST_ROWS = 100_000
MAX_BROADCAST_IDS = 2_000_000
TILE_ROWS = 256
ROWS_PER_SALT = 100
_SALTS_PER_PARTITION = 4
_LOOKUP_REPLICAS = 16


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows`` rows.

    The size check stops reading at that limit. A larger DataFrame gets no hint and is shuffled.
    """
    return F.broadcast(df) if df.offset(max_rows).isEmpty() else df


def checkpoint_lookup(summary: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow aggregate before it is joined back to its source rows.

    With at most ``max_rows`` rows it gets a broadcast hint, so the source rows are not shuffled.
    Otherwise it gets a sort-merge hint, however well its file compresses. Materializing still
    helps: AQE only splits a skewed key if neither side comes directly from an aggregation.
    """
    materialized, metrics = materialize_with_metrics(summary, rows=F.count("*"))
    return (
        F.broadcast(materialized)
        if metrics["rows"] <= max_rows
        else materialized.hint("merge")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_cols: Sequence[str],
    how: str = "left",
    broadcast_rows: int = 0,
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, salting the skewed keys.

    The summary's ``count_col`` holds each key's row count, and ``salt_cols`` are columns that
    distinguish those rows. A salt bucket holds at most about a quarter of an average partition,
    so there are at most four skewed keys per partition to broadcast. The join is null-safe. A
    summary with at most ``broadcast_rows`` rows is broadcast in full instead.
    """
    materialized, metrics = materialize_with_metrics(
        summary, keys=F.count("*"), rows=F.sum(count_col)
    )
    if metrics["keys"] <= broadcast_rows:
        return join_null_safe(df, F.broadcast(materialized), keys, how)
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    rows_per_salt = max(ROWS_PER_SALT, (metrics["rows"] or 0) / max_salts)
    num_salts = F.greatest(F.ceil(F.col(count_col) / rows_per_salt), F.lit(1))
    skewed_keys = materialized.filter(F.col(count_col) > rows_per_salt).select(
        *keys, num_salts.alias("_slices")
    )
    salted = join_null_safe(df, F.broadcast(skewed_keys), keys, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(*salt_cols), F.coalesce("_slices", F.lit(1)))
    )
    replicated = materialized.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted, replicated, [*keys, "_slice"], how).drop(
        "_slice", "_slices"
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a much smaller lookup table when the skewed keys are not known in advance.

    A lookup with at most ``max_rows`` rows is broadcast. A larger one is replicated a fixed number
    of times, and every key in ``df`` is salted across the replicas by hashing ``salt_cols``.
    """
    materialized, metrics = materialize_with_metrics(lookup, rows=F.count("*"))
    if metrics["rows"] <= max_rows:
        return df.join(F.broadcast(materialized), list(keys), how)
    salted = df.withColumn("_copy", F.pmod(F.hash(*salt_cols), F.lit(_LOOKUP_REPLICAS)))
    replicated = materialized.withColumn(
        "_copy", F.explode(F.lit(list(range(_LOOKUP_REPLICAS))))
    )
    # Without the hint, Spark would size the replicas as one compressed file and broadcast them.
    return salted.join(replicated.hint("merge"), [*keys, "_copy"], how).drop("_copy")


def anti_join_ids(
    df: DataFrame, excluded_ids: DataFrame, key: str, max_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Anti join on an integer ``key`` when ``df`` is too expensive to shuffle.

    Up to ``max_ids`` ids are broadcast. Beyond that, they go into a Bloom filter of ``max_ids``
    64-bit words and only the possible matches are shuffled; ``df`` is then read twice.
    """
    ids, metrics = materialize_with_metrics(
        _cast_ids_to_match(df, excluded_ids, key), ids=F.count("*")
    )
    if metrics["ids"] <= max_ids:
        return df.join(F.broadcast(ids), df[key] == ids[key], "left_anti")
    candidates, non_matches = _split_by_bloom_filter(df, ids, key, max_ids)
    return candidates.join(ids, df[key] == ids[key], "left_anti").union(non_matches)


def prefilter_by_bloom_filter(
    df: DataFrame, ids: DataFrame, key: str, num_words: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``ids``, usually with few false positives.

    This reduces the input of a later join without shuffling ``df``. Only a Bloom filter of at most
    ``num_words`` 64-bit words is broadcast.
    """
    return _split_by_bloom_filter(df, _cast_ids_to_match(df, ids, key), key, num_words)[
        0
    ]


def with_previous_period(
    df: DataFrame, keys: Sequence[str], period_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add the previous period's values of ``columns``, a mapping of source to output names.

    ``period_col`` is an integer column. Unlike with ``lag``, a missing period gives nulls.
    ``df`` is read twice.
    """
    lagged_cols = [F.col(name).alias(alias) for name, alias in columns.items()]
    previous = df.select(
        *keys, F.try_add(period_col, F.lit(1)).alias(period_col), *lagged_cols
    )
    return df.join(previous, [*keys, period_col], "left").select(
        *df.columns, *columns.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, spreading the output of each skewed key across tasks.

    AQE splits partitions by input size, so it misses keys with few rows but high fan-out. For such
    keys, the right rows are hashed into tiles of about ``tile_rows`` rows and the left rows are
    replicated to every tile. ``right`` is read twice.
    """
    skewed_keys = checkpoint_lookup(
        right.groupBy(*keys)
        .agg(F.ceil(F.count("*") / tile_rows).alias("_tiles"))
        .filter(F.col("_tiles") > 1)
    )
    num_tiles = F.coalesce("_tiles", F.lit(1))
    salted = right.join(skewed_keys, list(keys), "left").withColumn(
        "_tile", F.pmod(F.xxhash64(*right.columns), num_tiles)
    )
    replicated = left.join(skewed_keys, list(keys), "left").withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    join_keys = [*keys, "_tile"]
    return (
        repartition_for_fanout(replicated.drop("_tiles"), *join_keys)
        .join(salted.drop("_tiles"), join_keys)
        .drop("_tile")
    )


def _cast_ids_to_match(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Select ``key`` from ``ids``, cast to its type in ``df`` because hashes depend on the type."""
    return ids.select(F.col(key).cast(df.schema[key].dataType))


def _split_by_bloom_filter(
    df: DataFrame, ids: DataFrame, key: str, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``ids`` and rows whose key definitely is not."""
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash({seed}, `{key}`) & 63)" for seed in range(3))
    )
    bloom = ids.groupBy(word_index.alias("word")).agg(F.bit_or(bitmask).alias("bits"))
    joined = df.join(F.broadcast(bloom), word_index == bloom["word"], "left")
    is_candidate = bloom["bits"].bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(is_candidate).select(df["*"]), joined.filter(
        ~is_candidate
    ).select(df["*"])
