"""Tests for stored tables: idempotent writes, failure recovery and shared storage for intermediate results."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lit

from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    interrupted_after,
    read_table_rows,
)
from tollbook.plans.estimates.distincts import approx_rolling_clients
from tollbook.plans.upkeep.registry import client_registry_upsert
from tollbook.plans.upkeep.restatement import DailyMetrics, restate_late_days
from tollbook.plans.upkeep.retention import TieredLog, compact_old_entries
from tollbook.plans.upkeep.sampling import sample_clients, sample_whole_clients
from tollbook.sources import layered, partitioned
from tollbook.sources.layered import LayeredTable
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.storage import StoragePath
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import (
    LoopState,
    materialize,
    get_shared_root,
    short_lived_results,
)

COUNTS_SCHEMA = "name string, n bigint, part int"


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "counts [1]"), COUNTS_SCHEMA, "part")
    add(table, 0, ("a", 1, 1), ("b", 1, 1), ("c", 1, 2))
    return table


def add(table, batch_id, *rows):
    table.add(table.spark.createDataFrame(list(rows), COUNTS_SCHEMA), batch_id, ["n"])


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).iterdir()}


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(table):
    mtimes_before = get_file_mtimes(f"{table.path}/part=2")
    for batch_id in (1, 2, 1):
        add(table, batch_id, ("a", 5, 1))
    assert_rows_equal(table.read(), [("a", 11, 1), ("b", 1, 1), ("c", 1, 2)])
    assert_rows_equal(table.read([2, 7]), [("c", 1, 2)])
    assert get_file_mtimes(f"{table.path}/part=2") == mtimes_before
    assert not get_file_mtimes(f"{table.path}/_staged")


def test_partition_is_emptied_when_counts_sum_to_zero(table):
    add(table, 1, ("c", -1, 2), ("c", 1, 3))
    assert_rows_equal(table.read(), [("a", 1, 1), ("b", 1, 1), ("c", 1, 3)])


@pytest.mark.parametrize(
    "step", [(StoragePath, "write_text"), (partitioned, "overwrite_partitions")]
)
def test_merge_recovers_from_partial_partition_overwrite(table, step):
    with interrupted_after(*step):
        add(table, 1, ("a", 5, 1))
    table.read([]).drop("part").write.mode("overwrite").parquet(f"{table.path}/part=1")
    add(table, 2, ("b", 1, 1))
    add(table, 1, ("a", 5, 1))
    assert_rows_equal(table.read(), [("a", 6, 1), ("b", 2, 1), ("c", 1, 2)])


def test_merge_recovers_from_failure_between_new_partitions(table):
    changes = [("a", 1, 1), ("c", -1, 2), ("d", 1, 3), ("e", 1, 4)]
    with interrupted_after(StoragePath, "move_to"):
        add(table, 1, *changes)
    add(table, 1, *changes)
    assert_rows_equal(
        table.read(), [("a", 2, 1), ("b", 1, 1), ("d", 1, 3), ("e", 1, 4)]
    )


@pytest.mark.parametrize(
    "job", [client_registry_upsert, restate_late_days, compact_old_entries]
)
def test_maintenance_job_is_idempotent(spark, awkward, tmp_path, job):
    job(spark, awkward, tmp_path)
    assert_matches_sql(job(spark, awkward, tmp_path), awkward, job.__name__)


@pytest.mark.parametrize(
    "same_folder", [True, False], ids=["further file", "other folder"]
)
@pytest.mark.parametrize(
    "job",
    [
        client_registry_upsert,
        restate_late_days,
        compact_old_entries,
        approx_rolling_clients,
    ],
)
def test_incremental_batch_is_applied_exactly_once(
    spark, awkward, tmp_path, job, same_folder
):
    def write_batch(dir_name, part):
        rows_by_table = {
            name: read_table_rows(awkward, name)[part::2]
            for name in ("log_entries", "log_lines")
        }
        return add_rows(tmp_path / dir_name, **rows_by_table)

    state_dir = tmp_path / "state"
    job(spark, write_batch("first", 0), state_dir)
    second_dir = write_batch("first" if same_folder else "second", 1)
    with interrupted_after(StoragePath, "write_text", 2):
        job(spark, second_dir, state_dir)
    job(spark, second_dir, state_dir)
    assert_rows_equal(
        job(spark, second_dir, state_dir).drop("merge_action"),
        job(spark, awkward).drop("merge_action").collect(),
    )


def test_layered_table_aggregates_by_key_compacts_and_skips_replayed_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layered, "LAYERS_PER_MERGE", 2)
    totals = LayeredTable(
        spark,
        f"{tmp_path}/totals [1]",
        "name string, n bigint",
        ["name"],
        [F.sum("n").alias("n")],
    )
    for batch_id in (0, 1, 1, 2, 3, 0, 4, 5, 6, 5):
        totals.add(
            spark.sql(
                f"SELECT * FROM VALUES ('own {batch_id}', 1L), (NULL, 1L) AS (name, n)"
            ),
            batch_id,
        )
    assert_rows_equal(
        totals.read(), [(None, 7), *((f"own {batch_id}", 1) for batch_id in range(7))]
    )
    assert (
        totals.batch_count() == 7
        and len(list(Path(totals.path).glob("*/_SUCCESS"))) == 3
    )


@pytest.mark.parametrize("earlier_cutoff", [dt.date(2024, 2, 10), dt.date(2024, 2, 28)])
def test_changing_cutoff_creates_new_tiers_and_preserves_existing_ones(
    spark, awkward, tmp_path, earlier_cutoff
):
    original_rows = compact_old_entries(
        spark, awkward, tmp_path, keep_from=earlier_cutoff
    ).collect()
    assert_matches_sql(
        compact_old_entries(spark, awkward, tmp_path), awkward, "compact_old_entries"
    )
    assert_rows_equal(
        TieredLog(spark, str(tmp_path), earlier_cutoff).contents(), original_rows
    )


def test_only_days_with_late_records_are_restated(spark, tmp_path):
    monday = dt.date(1970, 1, 5)
    tuesday = dt.date(1970, 1, 6)
    schema = "log_day date, epoch_second bigint, requests bigint, bytes_count bigint"
    metrics = DailyMetrics(spark, str(tmp_path))
    metrics.publish(
        spark.createDataFrame(
            [(monday, 345_600, 2, 20), (tuesday, 432_000, 1, 10)], schema
        ),
        0,
    )
    mtimes_before = get_file_mtimes(tmp_path / "days" / f"log_day={tuesday}")
    metrics.publish(spark.createDataFrame([(monday, 345_600, 1, 5)], schema), 1)
    assert_rows_equal(
        metrics.table.read(),
        [(monday, 2, 20, 2, 3, 25, 3, True), (tuesday, 1, 10, 1, 1, 10, 1, False)],
    )
    assert get_file_mtimes(tmp_path / "days" / f"log_day={tuesday}") == mtimes_before


def test_sample_contains_all_records_for_ten_percent_of_clients(
    spark, data_dir, tmp_path
):
    entries_df = read_table(spark, data_dir, "log_entries")
    totals_df = sample_whole_clients(spark, data_dir, tmp_path)
    num_clients = entries_df.select("client_ip").distinct().count()
    assert abs(totals_df.count() - num_clients / 10) <= 1.5 * num_clients**0.5 + 1
    sampled_df = entries_df.join(totals_df, "client_ip", "left_semi").select(
        entries_df.columns
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "log_entries"), sampled_df.collect()
    )
    total_bytes = expr("sum(coalesce(header_size + response_size, 0))")
    assert_rows_equal(
        totals_df,
        sampled_df.groupBy("client_ip").agg(count("*"), total_bytes).collect(),
    )


def test_client_sampling_is_independent_of_ip_range_and_other_rows(spark):
    clients_df = spark.range(20_000).select(
        "id", concat(lit("10.0."), "id").alias("client_ip")
    )
    sampled_df = sample_clients(clients_df, 0.1)
    assert 900 < sampled_df.filter("id < 10000").count() < 1100
    assert_rows_equal(
        sample_clients(clients_df.filter("id > 15000").repartition(3), 0.1),
        sampled_df.filter("id > 15000").collect(),
    )


def test_materialize_writes_to_shared_root(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def exists(spark, df):
    return StoragePath(spark, df.inputFiles()[0]).exists()


def test_loop_state_keeps_only_latest_iteration(spark):
    state = LoopState()
    first_df = state.store(spark.range(5))
    assert state.store(first_df.filter("id > 1")).count() == 3
    assert not exists(spark, first_df)


def test_short_lived_results_deletes_only_results_created_in_scope(spark):
    outer_df = materialize(spark.range(5))
    with short_lived_results():
        scoped_df = materialize(outer_df)
    assert exists(spark, outer_df) and not exists(spark, scoped_df)


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)


def test_write_text_overwrites_file_on_non_local_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./reports", tmp_path.as_uri()
    )
    path = StoragePath(spark, "viewfs://test/reports/report.json")
    for text in ("first", "zweiter Bericht, länger"):
        path.write_text(text)
        assert path.read_text() == text
