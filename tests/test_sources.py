"""Tests for CSV files, the layered store, run history and the shared checkpoint directory."""

import csv
import math
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ebbtide.operators.checks import DataCheckError
from ebbtide.operators.reshape import create_small_dataframe
from ebbtide.session import map_concurrently
from ebbtide.sources import files
from ebbtide.sources.history import RUN_PARTITIONS, first_runs, save_runs
from ebbtide.sources.scratch import materialize, get_checkpoint_dir, cleanup_temp_tables
from ebbtide.sources.store import Layer

RUN_SCHEMA = "seller_id string, cohort int, run_date date, score double"
MAY, JUNE = date(2018, 5, 3), date(2018, 6, 3)


def test_store_overwrites_tables_and_isolates_namespaces(spark, store):
    store.write(Layer.RAW, "numbers", spark.range(5))
    store.write(Layer.RAW, "numbers", spark.range(2))
    store.within("other").write(Layer.RAW, "numbers", spark.range(9))
    store.write_json(Layer.MODELS, "limits", {"Produção": [0.1, 2]})
    assert store.tables(Layer.RAW)("numbers").count() == 2
    assert store.read_json(Layer.MODELS, "limits") == {"Produção": [0.1, 2]}


def test_partitioned_tables_preserve_column_order_even_when_empty(spark, store):
    facts = create_small_dataframe(
        spark, [("a", 201805, MAY, 1.0), ("b", None, MAY, 2.0)], RUN_SCHEMA
    )
    for df in (facts, facts.limit(0)):
        store.write(Layer.INTERMEDIATE, "facts", df, by="cohort")
        assert sorted(store.read(Layer.INTERMEDIATE, "facts").collect()) == df.collect()
    with pytest.raises(DataCheckError, match="no table is stored"):
        store.read(Layer.INTERMEDIATE, "others")


def test_rerun_overwrites_only_its_partitions_and_first_runs_keeps_earliest_row(
    spark, tmp_path
):
    path = str(tmp_path / "runs")
    save_runs(
        create_small_dataframe(
            spark, [("a", 201805, JUNE, 1.0), ("x", 201806, JUNE, 2.0)], RUN_SCHEMA
        ),
        path,
    )
    save_runs(
        create_small_dataframe(spark, [("a", 201805, MAY, None)], RUN_SCHEMA), path
    )
    runs = save_runs(
        create_small_dataframe(spark, [("b", 201806, JUNE, 3.0)], RUN_SCHEMA), path
    )
    assert runs.count() == 3
    deduplicated = sorted(first_runs(runs).collect())
    assert deduplicated == [("a", 201805, MAY, None), ("b", 201806, JUNE, 3.0)]


def test_table_without_cohort_is_partitioned_by_run_date(spark, tmp_path):
    save_runs(
        create_small_dataframe(spark, [(MAY, 1), (JUNE, 2)], "run_date date, n int"),
        str(tmp_path),
    )
    partition_dirs = sorted(path.name for path in tmp_path.iterdir() if path.is_dir())
    assert partition_dirs == ["run_date=2018-05-03", "run_date=2018-06-03"]


def test_partition_stats_count_rows_and_data_files_only(spark, tmp_path):
    rows = [("a", 201805, MAY, 1.0), ("b", 201805, MAY, 1.0), ("a", 201806, JUNE, 1.0)]
    writer = create_small_dataframe(spark, rows, RUN_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.partitionBy("cohort", "run_date").parquet(str(tmp_path / "runs"))
    (tmp_path / "runs/cohort=201805/run_date=2018-05-03/_SUCCESS").write_text("done")
    stats = sorted(
        files.get_partition_stats(spark, f"{tmp_path}/runs", RUN_PARTITIONS).collect()
    )
    assert [row[:4] for row in stats] == [(201805, MAY, 2, 2), (201806, JUNE, 1, 1)]
    latest_mtime = max(
        path.stat().st_mtime for path in tmp_path.rglob("cohort=201805/*/*.parquet")
    )
    assert stats[0].last_modified.timestamp() == pytest.approx(latest_mtime, abs=1)


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(urlparse(path).path).is_relative_to(
        urlparse(get_checkpoint_dir(spark)).path
    )


def test_cleanup_removes_only_temp_tables_created_in_its_scope(spark, store):
    existing_df = materialize(spark.range(3))
    with cleanup_temp_tables(spark):
        (temp_df,) = map_concurrently(spark, materialize, [spark.range(4)])
        stored_df = store.write(Layer.RAW, "numbers", temp_df)
    assert not any(files.exists(spark, path) for path in temp_df.inputFiles())
    assert (existing_df.count(), stored_df.count()) == (3, 4)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
    session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///work"
