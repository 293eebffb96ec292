"""Tests that tables are replaced atomically and remain readable by later sessions."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import to_sorted_tuples
from tractwise.errors import DataQualityError
from tractwise.sources import filesystem, scratch
from tractwise.sources.warehouse import Warehouse


def reopen(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse root with an empty catalog, as a new session would."""
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.database}_later")


def test_replace_does_not_affect_readers_of_previous_version(spark, warehouse):
    old_df = warehouse.replace("numbers", spark.range(2))
    warehouse.replace("numbers", old_df.select((F.col("id") + 10).alias("id")))

    assert to_sorted_tuples(old_df) == [(0,), (1,)]
    assert to_sorted_tuples(
        spark.sql(f"SELECT * FROM {warehouse.database}.numbers")
    ) == [(10,), (11,)]
    assert to_sorted_tuples(reopen(warehouse).read("numbers")) == [(10,), (11,)]


def test_failed_write_leaves_data_and_metadata_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(1), notes={"load": 1})
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing_df, notes={"load": 2})
    assert (
        to_sorted_tuples(warehouse.read("numbers")),
        warehouse.notes("numbers"),
    ) == ([(0,)], {"load": 1})


def test_catalog_refreshes_to_version_published_by_another_session(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    reopen(warehouse).replace("numbers", make_df(spark, "word string", [("one",)]))
    assert warehouse.read("numbers").first().asDict() == {"word": "one"}


def test_replace_partitions_overwrites_adds_preserves_and_drops_partitions(
    spark, warehouse
):
    schema = "word string, year int"
    warehouse.replace_partitions(
        "words", make_df(spark, schema, zip("abc", (1, 2, 3))), "year"
    )
    warehouse.replace_partitions(
        "words", make_df(spark, schema, zip("xy", (2, 4))), "year", [3]
    )
    for instance in (warehouse, reopen(warehouse)):
        assert to_sorted_tuples(instance.read("words")) == [
            ("a", 1),
            ("x", 2),
            ("y", 4),
        ]


def test_view_reflects_updates_to_source_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    warehouse.publish_view("odd", lambda df: df.filter("id % 2 = 1"), "numbers")
    warehouse.replace("numbers", spark.range(2, 4))
    assert to_sorted_tuples(spark.sql(f"SELECT * FROM {warehouse.database}_odd")) == [
        (3,)
    ]
    warehouse.append("numbers", spark.range(4, 6))
    assert to_sorted_tuples(warehouse.read("odd")) == [(3,), (5,)]


def test_append_requires_matching_schema_and_column_order(spark, warehouse):
    df = make_df(spark, "a string, b string", [("1", "2")])
    warehouse.replace("pairs", df)
    for mismatched_df in (
        df.select("b", "a"),
        df.withColumn("b", F.lit(2)),
        df.drop("b"),
    ):
        with pytest.raises(DataQualityError):
            warehouse.append("pairs", mismatched_df)
    assert to_sorted_tuples(warehouse.append("pairs", df)) == [("1", "2")] * 2


def test_external_files_are_never_modified(spark, warehouse, tmp_path):
    external_dir = tmp_path / "someone's files"
    spark.range(3).write.parquet(str(external_dir))
    files_before = sorted(external_dir.iterdir())

    with warehouse.external_table(
        "visitor", str(external_dir), "id bigint"
    ) as external_df:
        assert external_df.count() == 3
    assert not spark.catalog.tableExists(f"{warehouse.database}.visitor")
    warehouse.link("numbers", str(external_dir), "id bigint")
    with pytest.raises(ValueError):
        warehouse.append("numbers", spark.range(1))
    warehouse.replace("numbers", spark.range(1).toDF("renamed"))
    assert sorted(external_dir.iterdir()) == files_before


def test_replace_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.range(3).write.saveAsTable(f"{warehouse.database}.theirs")
    with pytest.raises(ValueError):
        warehouse.replace("theirs", spark.range(1))
    assert spark.table(f"{warehouse.database}.theirs").count() == 3


def test_reading_unknown_table_raises_with_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        warehouse.read("nothing_here")


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "record.json")
    filesystem.create_json(spark, path, {"first": "é"})
    with pytest.raises(FileExistsError):
        filesystem.create_json(spark, path, "second")
    assert filesystem.read_json(spark, path) == {"first": "é"}


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope():
        inner_file = scratch.materialize(spark.range(1)).inputFiles()[0]
        assert Path(scratch.get_checkpoint_dir(spark)).name in inner_file
    assert not filesystem.exists(spark, inner_file)
    assert outer_df.count() == 1


def test_temporary_warehouse_is_dropped_on_scope_exit_but_keeps_external_files(
    spark, tmp_path
):
    external_path = str(tmp_path / "theirs")
    spark.range(3).write.parquet(external_path)
    with scratch.scratch_scope():
        temp_warehouse = Warehouse.temporary(spark)
        temp_warehouse.replace(
            "copy", temp_warehouse.link("numbers", external_path, "id bigint")
        )
    assert not spark.catalog.databaseExists(temp_warehouse.database)
    assert not filesystem.exists(spark, temp_warehouse.root)
    assert spark.read.parquet(external_path).count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_fake_session({scratch.CHECKPOINT_SETTING: "hdfs:///c/"})
        )
        == "hdfs:///c"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(make_fake_session({}))
