"""CSV readers and writers that preserve whitespace, quotes and line breaks on a round trip."""

from collections import Counter
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tractwise.errors import DataQualityError
from tractwise.operators.joins import join_null_safe
from tractwise.sources.open_files import raised_open_file_limit
from tractwise.sources.scratch import materialize_with_metrics

# RFC 4180 quoting. A fixed line separator preserves carriage returns inside fields.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_ROWS_PER_SPLIT = 250_000
# Above this many shuffle partitions, each task sorts all of its rows. Adaptive query execution
# (AQE) splits large partitions, so the number of write tasks still scales with the input.
_MAX_UNSORTED_PARTITIONS = 200


def write_csv(
    rows: DataFrame,
    folder: str,
    columns: Sequence[str],
    null_text: str = "",
    partition_by: Sequence[str] = (),
    possible_folders: int | None = None,
) -> None:
    """Write exactly ``columns``, in order, to a new directory, filling missing ones with null.

    With ``partition_by``, each task keeps one file open per output partition to avoid a sort.
    If there are too many partitions for that, the rows are first shuffled into even-sized splits.
    Counting partitions takes an extra pass over ``rows``, skipped if ``possible_folders`` is
    below the open file limit. That value is only a performance hint and does not affect the data.
    """
    existing_columns = set(rows.columns)
    output_columns = [
        name if name in existing_columns else F.lit(None).cast("string").alias(name)
        for name in columns
    ]
    rows = rows.select(*output_columns, *partition_by)
    with (
        raised_open_file_limit(rows.sparkSession) if partition_by else nullcontext()
    ) as max_open_files:
        if partition_by and (
            possible_folders is None or possible_folders >= max_open_files
        ):
            row_counts, metrics = materialize_with_metrics(
                rows.groupBy(*partition_by).agg(F.count("*").alias("_rows")),
                folders=F.count("*"),
            )
            if metrics["folders"] >= max_open_files:
                rows = _repartition_with_salt(rows, partition_by, row_counts)
        rows.write.partitionBy(*partition_by).options(**_CSV_OPTIONS).csv(
            folder,
            nullValue=null_text,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_csv(
    spark: SparkSession, path: str, schema: str, null_text: str = ""
) -> DataFrame:
    """Read files written by ``write_csv``, failing on a mismatched header or malformed record."""
    reader = spark.read.options(**_CSV_OPTIONS, recursiveFileLookup=True).schema(schema)
    return reader.csv(
        path, nullValue=null_text, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def read_csv_inferred(
    spark: SparkSession, path: str, keep_text: Sequence[str] = ()
) -> DataFrame:
    """Read files written by ``write_csv`` using schema inference.

    Only inferred integer types are used, because floats and dates do not round-trip to their
    original text. Columns in ``keep_text`` are always read as strings.
    """
    inferred_schema = (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, inferSchema=True)
        .schema
    )
    int_columns = {
        field.name
        for field in inferred_schema
        if isinstance(field.dataType, IntegralType)
    }
    int_columns -= set(keep_text)
    column_defs = [
        f"`{name}` {'bigint' if name in int_columns else 'string'}"
        for name in inferred_schema.names
    ]
    return read_csv(spark, path, ", ".join(column_defs))


def read_text_table(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    separator: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read ``required_columns`` by name, as strings, from a hand-maintained or third-party file."""
    # With the default null marker, a quoted empty field would become null like an unquoted one.
    reader = spark.read.options(
        header=True, escape='"', nullValue="\0", enforceSchema=False
    )
    df = clean_column_names(reader.csv(path, sep=separator, multiLine=multi_line))
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise DataQualityError(f"{path} has no column {', '.join(missing_columns)}")
    return df.select(*required_columns)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Trim whitespace from column names and replace hyphens with underscores."""
    names = [name.strip().replace("-", "_") for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise DataQualityError(
            f"more than one column is called {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def _repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], row_counts: DataFrame
) -> DataFrame:
    """Repartition by ``keys``, salting skewed keys to spread their rows across several tasks.

    AQE alone cannot split the rows that a single map task has read for one output partition.
    """
    split_counts = row_counts.select(
        *keys, F.ceil(F.col("_rows") / _ROWS_PER_SPLIT).alias("_pieces")
    )
    skewed_keys = F.broadcast(split_counts.filter(F.col("_pieces") > 1))
    # The partition ID spreads duplicate rows. Unlike row position, it is stable on task retry.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *rows.columns), F.coalesce("_pieces", F.lit(1))
    )
    salted = join_null_safe(rows, skewed_keys, keys, "left").select(
        *rows.columns, salt.alias("_piece")
    )
    return salted.hint("rebalance", _MAX_UNSORTED_PARTITIONS, *keys, "_piece").drop(
        "_piece"
    )
