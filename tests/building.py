"""Factories for test input rows. All lenders, places and figures are synthetic."""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tractwise.schemas import APPLICATION_COLUMNS, INPUT_SCHEMAS, SURVEY_VARIABLES

BASE_TIME = datetime(2024, 3, 4, tzinfo=UTC)
MARKET = "10001"
TRACT = "03001000100"
RESPONSE_HEADER = [
    "NAME",
    *map(str.upper, SURVEY_VARIABLES),
    "state",
    "county",
    "tract",
]
STATES = [
    {"state_fips": "03", "state_abbr": "QV"},
    {"state_fips": "14", "state_abbr": "ZR"},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, given a DDL schema or an input table name."""
    fields = [
        field.replace("`", "").split()
        for field in INPUT_SCHEMAS.get(schema, schema).split(",")
    ]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from the same schema and rows that ``make_arrow_table`` accepts."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables) -> Path:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def make_application(**overrides) -> dict:
    """Build an originated home purchase application from a white non-Hispanic applicant."""
    defaults = {
        "activity_year": "2022",
        "lei": "LENDER-A",
        "derived_msa_md": MARKET,
        "census_tract": TRACT,
        "derived_ethnicity": "Not Hispanic or Latino",
        "derived_race": "White",
        "action_taken": "1",
        "loan_type": "1",
        "loan_purpose": "1",
        "loan_amount": "200000",
        "income": "100",
    }
    return {**dict.fromkeys(APPLICATION_COLUMNS), **defaults, **overrides}


def make_denied_application(reason: str | None = "4", **overrides) -> dict:
    """Build a denied application. The default denial reason is collateral."""
    return make_application(action_taken="3", denial_reason_1=reason, **overrides)


def tract(census_tract: str = TRACT, **overrides) -> dict:
    """Build a stored survey row for a tract with 1,000 residents, 600 of them white."""
    estimates = dict(
        zip(SURVEY_VARIABLES, [1000, 60000, 250000, 1000, 600, 200, 1000, 100])
    )
    return {
        "census_tract": census_tract.lstrip("0"),
        "state_abbr": "QV",
        "name": f"Tract {census_tract}",
        "state": census_tract[:2],
        "county": census_tract[2:5],
        "tract": census_tract[5:],
        **estimates,
        **overrides,
    }


def market(msa_md: str = MARKET, short_name: str = "Ashby", **overrides) -> dict:
    """Build a row of the market lookup table."""
    names = {
        "msa_md": msa_md,
        "msa_name": f"{short_name}, QV",
        "short_name": short_name,
    }
    return {**names, **STATES[0], **overrides}


def make_csv_body(records, columns=APPLICATION_COLUMNS, **dialect) -> str:
    """Serialize application records as the CSV body of an extract."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerows(
        [columns, *([record.get(name) for name in columns] for record in records)]
    )
    return buffer.getvalue()


def make_landing(
    extract_id: int, body: str | None, file_name="a.csv", minute=0.0, **overrides
) -> dict:
    """Build a row for an extract that landed ``minute`` minutes after ``BASE_TIME``."""
    request = {"file_name": file_name, "request_year": 2022, "request_market": MARKET}
    landed_at = BASE_TIME + timedelta(minutes=minute)
    return {
        "extract_id": extract_id,
        **request,
        "landed_at": landed_at,
        "body": body,
        **overrides,
    }


def make_json_body(tracts, header=RESPONSE_HEADER) -> str:
    """Serialize survey rows as the JSON body of an API response."""
    cells = [[row.get(name.lower()) for name in header] for row in tracts]
    return json.dumps(
        [header, *([None if c is None else str(c) for c in row] for row in cells)]
    )


def make_response(
    response_id: int, body: str | None, file_name="a.json", minute=0, **overrides
) -> dict:
    """Build a successful API response fetched ``minute`` minutes after ``BASE_TIME``."""
    request = {"file_name": file_name, "request_state": "03", "http_status": 200}
    fetched_at = BASE_TIME + timedelta(minutes=minute)
    return {
        "response_id": response_id,
        **request,
        "fetched_at": fetched_at,
        "body": body,
        **overrides,
    }
