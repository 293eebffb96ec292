"""Read the gazetteer, a tab-separated file with the centroid of every tract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.numbers import parse_decimal
from tractwise.sources.csv_files import read_text_table

# Source column names for tract ID, latitude and longitude.
GAZETTEER_COLUMNS = ("GEOID", "INTPTLAT", "INTPTLONG")


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read the gazetteer columns as strings, ignoring the padding in the last header name."""
    raw_df = read_text_table(
        spark, path, GAZETTEER_COLUMNS, separator="\t", multi_line=True
    )
    return raw_df.toDF(*map(str.lower, GAZETTEER_COLUMNS))


def centroids(gazetteer: DataFrame) -> DataFrame:
    """Return ``census_tract``, ``lat`` and ``lon``. Non-numeric coordinates become null."""
    return gazetteer.select(
        F.col("geoid").alias("census_tract"),
        parse_decimal("intptlat").alias("lat"),
        parse_decimal("intptlong").alias("lon"),
    )
