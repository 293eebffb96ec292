"""Document normalization and helpers shared by all document operators.

Every operator handles edge cases the same way:

- A null ``text`` is treated as an empty string.
- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Columns that an operator does not use are never read, so their names cannot collide.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import ColumnOrName
from tractwise.operators.joins import prefilter_by_bloom_filter, anti_join_ids
from tractwise.sources.scratch import materialize, new_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_documents(df: DataFrame) -> DataFrame:
    """Return one full row per ``doc_id``. Texts are shuffled only if there are duplicate ids."""
    df = df.filter(F.col("doc_id").isNotNull())
    if df.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return df
    row_struct = F.struct("*")
    return (
        df.select(
            "doc_id",
            row_struct.alias("row"),
            F.struct("text", F.to_json(row_struct)).alias("rank"),
        )
        .groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select a bigint ``doc_id`` and a non-null ``text``, deduplicated by ``doc_id``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_documents(
        documents_df.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    )


def join_texts(
    texts_df: DataFrame, metadata_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join one narrow metadata row per document, using a shuffle hash join to avoid sorting texts."""
    return texts_df.join(metadata_df.hint("shuffle_hash"), "doc_id", how)


def join_texts_sparse(texts_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Like ``join_texts``, for metadata on few documents. A Bloom filter avoids shuffling the rest."""
    metadata_df = materialize(metadata_df)
    return join_texts(
        prefilter_by_bloom_filter(texts_df, metadata_df, "doc_id"), metadata_df
    )


def filter_documents_by_id(documents_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df``, with their columns unchanged.

    The ids to drop are broadcast, as a list or a Bloom filter, to avoid shuffling the texts.
    """
    documents_df = deduplicate_documents(documents_df)
    dropped_ids_df = documents_df.select("doc_id").join(
        ids_df.select("doc_id"), "doc_id", "left_anti"
    )
    return anti_join_ids(documents_df, dropped_ids_df, "doc_id")


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def sliding_reduce(
    values: ColumnOrName, width: int, combine: Callable[..., Column]
) -> Column:
    """Reduce each sliding window of ``width`` numbers with ``combine``, by repeated doubling.

    Subwindows may overlap, which is safe for hashes and minima.
    """

    def merge_windows(acc: Column, step: Column) -> Column:
        size = F.greatest(F.size(acc) - step, F.lit(0))
        slices = F.slice(acc, 1, size), F.slice(acc, step + 1, size)
        return F.zip_with(*slices, lambda left, right: combine(left, right))

    steps = [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]
    return F.aggregate(F.lit(steps).cast("array<int>"), values, merge_windows)


def checkpoint_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly, checkpoint its result and delete intermediate files.

    Each step of such an operator writes to the shared checkpoint directory, so losing an executor
    reruns at most the current step, and a step's shuffle files can be deleted once it completes.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        checkpoint_dir = new_folder(spark)
        with scratch_scope(), _shuffle_cleanup_enabled(spark):
            result_df = operator(df, *args, **kwargs)
            result_df.write.parquet(checkpoint_dir)
        return spark.read.schema(result_df.schema).parquet(checkpoint_dir)

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        # Do not restore "true": an operator in another thread may have disabled it since.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
