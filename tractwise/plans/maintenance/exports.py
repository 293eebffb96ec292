"""Export the raw tables as CSV for other systems, and re-import those exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import lending
from tractwise.functions.text import ID_WIDTHS, NULL_MARKERS, null_if_marker, zero_pad
from tractwise.operators.joins import broadcast_if_small
from tractwise.schemas import (
    APPLICATION_COLUMNS,
    RAW_DEMOGRAPHICS,
    SURVEY_COLUMNS,
    SURVEY_TEXT_COLUMNS,
    SURVEY_VARIABLES,
    build_ddl,
)
from tractwise.sources.csv_files import read_csv, read_csv_inferred, write_csv
from tractwise.sources.releases import ReleaseStore
from tractwise.sources.warehouse import Warehouse

_CSV_NULL_VALUE = NULL_MARKERS[0]


def filter_applications(
    raw_df: DataFrame,
    markets: DataFrame,
    years: Sequence[int | str] = lending.FILING_YEARS,
    actions: Sequence[int | str] = (lending.ORIGINATED, lending.DENIED),
    purposes: Sequence[int | str] = (lending.HOME_PURCHASE,),
) -> DataFrame:
    """Filter raw applications to the given codes and the ``msa_md`` values in ``markets``.

    Codes are compared as strings without normalization. This allows predicate pushdown to the
    Parquet scan, but means that '03' does not match action 3.
    """
    allowed_codes = {
        "activity_year": years,
        "action_taken": actions,
        "loan_purpose": purposes,
    }
    for name, codes in allowed_codes.items():
        raw_df = raw_df.filter(F.col(name).isin([str(code) for code in codes]))
    market_ids = broadcast_if_small(
        markets.select(F.col("msa_md").cast("string").alias("listed"))
    )
    return raw_df.join(
        market_ids, F.col("derived_msa_md") == F.col("listed"), "left_semi"
    )


def count_possible_slices(
    markets: DataFrame, years: Sequence[int | str] = lending.FILING_YEARS
) -> int:
    """Return an upper bound on the (year, market) pairs that ``filter_applications`` returns."""
    return len(years) * markets.select("msa_md").distinct().count()


def export_applications(
    df: DataFrame, export_dir: str, max_partitions: int | None = None
) -> str:
    """Write applications as CSV partitioned by year and market, and return the output path.

    The export replaces the previous one in ``export_dir`` only once it is complete. Passing the
    result of ``count_possible_slices`` as ``max_partitions`` can avoid an extra scan.
    """
    releases = ReleaseStore(df.sparkSession, export_dir)
    folder = releases.new_folder()
    output_df = df.select(
        *[null_if_marker(name).alias(name) for name in APPLICATION_COLUMNS],
        F.col("activity_year").alias("year"),
        F.col("derived_msa_md").alias("market"),
    )
    write_csv(
        output_df,
        folder,
        APPLICATION_COLUMNS,
        _CSV_NULL_VALUE,
        ["year", "market"],
        max_partitions,
    )
    releases.publish({"folder": folder})
    return folder


def read_exported_applications(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current export in ``export_dir``, with all columns as strings."""
    folder = ReleaseStore(spark, export_dir).current()["folder"]
    return read_csv(spark, folder, build_ddl(APPLICATION_COLUMNS), _CSV_NULL_VALUE)


def filter_survey(
    survey: DataFrame, states: DataFrame, variables: Sequence[str] = SURVEY_VARIABLES
) -> DataFrame:
    """Select the IDs, names and given variables of all tracts in the target states."""
    state_ids = broadcast_if_small(states.select(F.col("state_fips").alias("state")))
    return survey.join(state_ids, "state", "left_semi").select(
        *SURVEY_TEXT_COLUMNS, *variables
    )


def export_survey(survey: DataFrame, folder: str) -> None:
    """Write tracts as CSV to a new folder, always including every survey column."""
    write_csv(survey, folder, SURVEY_COLUMNS)


def reload_survey(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the raw tract table from CSV files, inferring their schema.

    Schema inference parses the IDs as numbers, so they are zero-padded to restore leading zeros.
    """
    inferred = read_csv_inferred(
        warehouse.spark, folder, keep_text=["state_abbr", "name"]
    )
    padded_ids = {name: zero_pad(name, width) for name, width in ID_WIDTHS.items()}
    numeric_columns = {
        code: F.col(code).try_cast("bigint") for code in SURVEY_VARIABLES
    }
    restored = inferred.withColumns({**padded_ids, **numeric_columns}).select(
        *SURVEY_COLUMNS
    )
    return warehouse.replace(RAW_DEMOGRAPHICS, restored)
