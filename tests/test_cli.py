"""End-to-end tests of the CLI commands, from raw files on disk to the published dashboard."""

import pytest

from tests import building
from tests.comparing import to_sorted_tuples
from tractwise.cli import main
from tractwise.plans.maintenance.exports import read_exported_applications
from tractwise.schemas import MARKET_COLUMNS


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a command runner whose input is one tract with six applications in each of two years."""
    markets = [building.market(), building.market("10002", "Brook")]
    files = {
        "responses/survey_03.json": building.make_json_body([building.tract()]),
        "markets.csv": building.make_csv_body(markets, MARKET_COLUMNS),
        "centres.txt": f"GEOID\tINTPTLAT\tINTPTLONG  \n{building.TRACT}\t40\t-75  \n",
    }
    for year in ("2022", "2023"):
        records = [
            building.make_application(activity_year=year),
            building.make_denied_application(activity_year=year),
        ]
        files[f"extracts/applications_{year}_10001.csv"] = building.make_csv_body(
            records * 3
        )
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    options = [
        f"--warehouse={warehouse.root}",
        f"--database={warehouse.database}",
        f"--extract-files={tmp_path}/extracts",
        f"--response-files={tmp_path}/responses",
        f"--market-file={tmp_path}/markets.csv",
        f"--gazetteer-file={tmp_path}/centres.txt",
    ]
    return lambda *command: main([*command, *options], spark)


def test_refresh(run, warehouse):
    assert run("refresh", "--run-id", "monday") == 0
    assert to_sorted_tuples(
        warehouse.read("opportunity_score").select("total_applications")
    ) == [(12,)]


def test_malformed_number_or_outage_fails_and_leaves_tables_unchanged(
    run, warehouse, tmp_path, capsys
):
    assert run("refresh", "--run-id", "monday", "--strict") == 0
    malformed_csv = building.make_csv_body(
        [building.make_denied_application(loan_amount="250,000")]
    )
    (tmp_path / "extracts/more_2022_10001.csv").write_text(malformed_csv)
    assert run("refresh", "--run-id", "tuesday", "--strict") == 1
    assert "250,000" in capsys.readouterr().err
    assert to_sorted_tuples(
        warehouse.read("opportunity_score").select("total_applications")
    ) == [(12,)]

    # Simulate an outage with a synthetic error page.
    (tmp_path / "responses/survey_03.json").write_text("<html>503</html>")
    assert run("load-demographics") == 1
    assert "states 03" in capsys.readouterr().err
    assert warehouse.read("raw_demographics").count() == 1


def test_append_adds_rows_and_reload_replaces_them(run, warehouse):
    assert run("load-applications", "--year", "2022") == 0
    for command, expected_count in [
        ("append-applications", 6 + 12),
        ("reload-applications", 12),
    ]:
        assert run(command) == 0
        assert warehouse.read("raw_applications").count() == expected_count


def test_add_delivery_is_idempotent(run, warehouse):
    assert run("load-applications", "--year", "2022") == 0
    for _ in range(2):
        assert run("add-delivery", "--delivery-id", "march") == 0
        assert to_sorted_tuples(
            warehouse.read("tract_denials").select("total_applications")
        ) == [(6 + 12,)]


def test_stream(run, warehouse, untidy, tmp_path):
    untidy.table("application_extracts").write.parquet(f"{tmp_path}/arrivals")
    assert run("stream", "monitor", "--arrivals", f"{tmp_path}/arrivals") == 0
    assert (
        sum(row.landings for row in warehouse.read("landing_monitor").collect()) == 90
    )


def test_list_and_query(spark, untidy, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "opportunity_score" in capsys.readouterr().out
    output_path = f"{tmp_path}/missing"
    command = [
        "query",
        "missing_markets",
        "--data",
        untidy.folder,
        "--output",
        output_path,
    ]
    assert main(command, spark) == 0
    assert to_sorted_tuples(spark.read.parquet(output_path)) == [
        (10005, "Nobody Applies")
    ]
