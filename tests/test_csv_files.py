"""Test partitioned CSV writes."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import to_sorted_tuples
from tractwise.sources.csv_files import read_csv, write_csv

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("folders", [40, 130])
def test_partitioned_write_avoids_sorting_full_task_input(
    spark, tmp_path, monkeypatch, capsys, folders
):
    original_limit = spark.conf.get(MAX_WRITERS_CONF)
    writer_limits = []
    original_csv = DataFrameWriter.csv

    def explain_and_write(writer, path, **options):
        writer._df.explain()
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_CONF)))
        original_csv(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "csv", explain_and_write)
    df = spark.range(500, numPartitions=1).withColumn("key", F.col("id") % folders)
    write_csv(df, str(tmp_path / "out"), ["id"], partition_by=["key"])

    is_rebalanced = "REBALANCE" in capsys.readouterr().out
    assert is_rebalanced == (writer_limits[0] <= folders)
    assert spark.conf.get(MAX_WRITERS_CONF) == original_limit
    assert len(list(tmp_path.glob("out/key=*"))) == folders
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path / "out"), "id bigint")
    ) == to_sorted_tuples(df.select("id"))


def test_rebalance_stays_within_shuffle_bypass_merge_threshold(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "600")
    monkeypatch.setattr(
        DataFrameWriter, "csv", lambda writer, *_, **__: writer._df.explain()
    )
    df = session.range(500).withColumn("key", F.col("id") % 130)
    write_csv(df, str(tmp_path / "out"), ["id"], partition_by=["key"])

    (num_partitions,) = re.findall(r"(\d+)\), REBALANCE", capsys.readouterr().out)
    assert int(num_partitions) <= int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )


def test_skewed_partition_is_split_across_write_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    # 130 partitions have two rows each, and the null-key partition has the rest.
    key = F.when(F.col("id") < 260, F.col("id") % 130)
    df = spark.range(1_000_000, numPartitions=1).withColumn("key", key)
    write_csv(df, str(tmp_path / "out"), ["id"], partition_by=["key"])

    rows_by_task = Counter()
    for file in tmp_path.glob("out/key=*/part-*.csv"):
        rows_by_task[file.name.split("-")[1]] += file.read_text().count("\n") - 1
    assert max(rows_by_task.values()) < 300_000
    assert len(list(tmp_path.glob("out/key=[0-9]*/part-*.csv"))) == 130
    written_df = read_csv(spark, str(tmp_path / "out"), "id bigint")
    assert written_df.distinct().count() == rows_by_task.total() == 1_000_000


def test_concurrent_write_keeps_writer_limit_after_earlier_write_finishes(
    spark, tmp_path, monkeypatch
):
    original_limit = spark.conf.get(MAX_WRITERS_CONF)
    writer_limits = []
    original_csv = DataFrameWriter.csv
    first_started, second_started = Event(), Event()

    def synchronized_write(writer, path, **options):
        if path.endswith("first"):
            first_started.set()
            assert second_started.wait(120)
        else:
            second_started.set()
            first_future.result(120)
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_CONF)))
        original_csv(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "csv", synchronized_write)
    df = spark.range(100, numPartitions=1).withColumn("key", F.col("id") % 20)
    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(
            write_csv, df, str(tmp_path / "first"), ["id"], partition_by=["key"]
        )
        assert first_started.wait(120)
        write_csv(df, str(tmp_path / "second"), ["id"], partition_by=["key"])

    assert writer_limits[0] == writer_limits[1] > 20
    assert spark.conf.get(MAX_WRITERS_CONF) == original_limit
