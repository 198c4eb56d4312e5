"""Tests for keyed tables: range partitioning, file pruning, compaction and version retention."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import to_multiset, list_data_files, collect_multiset
from trialweave.operators.sizing import estimate_input_bytes
from trialweave.sinks import keyed
from trialweave.sinks.keyed import KeyedTable, RangeIndex
from trialweave.sinks.retention import Retention
from trialweave.sinks.versioned import VersionedTable

SCHEMA = "key string, value int"


def list_version_numbers(directory: Path) -> set[int]:
    return {
        int(path.name.partition("=")[2]) for path in directory.glob("version_number=*")
    }


def test_upserts_are_correct_after_retries_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_change_sets=2)
    expected = {}
    assert table.read().isEmpty()
    for version, changes in enumerate(
        [{"a": 1, None: 1}, {}, {"a": None, "b": 3}, {None: 4}], 1
    ):
        for attempt in ({"abandoned": 0}, changes):
            table.upsert(spark.createDataFrame(list(attempt.items()), SCHEMA), version)
        expected |= changes
        assert collect_multiset(table.read()) == to_multiset(expected.items())
    assert collect_multiset(table.read(through=2)) == to_multiset([("a", 1), (None, 1)])
    assert not any("version_number=1" in file for file in table.read().inputFiles())


def test_large_study_is_split_and_small_upsert_rewrites_only_its_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "RANGE_BYTES", 20_000)
    schema = "study string, tube long, value double"
    rng = random.Random(0)
    row_counts = {None: 100, "": 100, "large": 30_000, "large\1é": 100, "small": 300}
    expected = {
        (study, n - 50): rng.random()
        for study in row_counts
        for n in range(row_counts[study])
    }
    table = KeyedTable(
        spark, str(tmp_path), schema, ["study", "tube"], max_change_sets=1
    )
    table.upsert(
        spark.createDataFrame([(*key, v) for key, v in expected.items()], schema), 1
    )
    initial_files = set(table.read().inputFiles())

    update_df = spark.createDataFrame([("small", 7, -1.0)], schema)
    table.upsert(update_df, 2)
    expected["small", 7] = -1.0
    assert collect_multiset(table.read()) == to_multiset(
        (*key, value) for key, value in expected.items()
    )
    assert (
        len(initial_files) > 10
        and len(initial_files - set(table.read().inputFiles())) == 1
    )

    assert (
        estimate_input_bytes(table.read(near=update_df.select("study")))
        < estimate_input_bytes(table.read()) / 4
    )
    for study in (None, "large", "small"):
        is_study = col("study").eqNullSafe(study)
        keys_df = spark.range(1).select(lit(study).cast("string").alias("study"))
        assert table.read(near=keys_df).filter(is_study).count() == row_counts[study]


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["value"], max_change_sets=2
    )
    expected = {str(i): i for i in range(5000)}
    table.upsert(spark.createDataFrame(list(expected.items()), SCHEMA), 1)
    initial_files = set(table.read().inputFiles())
    for version, (key, value) in enumerate(
        [("7", 6), ("8", 9), ("8", 0), ("new", 1)], 2
    ):
        table.upsert(
            spark.range(1).select(lit(key), lit(value)).toDF("key", "value"), version
        )
    assert collect_multiset(table.read()) == to_multiset(
        (expected | {"8": 9, "new": 1}).items()
    )
    changed_files = set(table.read().inputFiles()) ^ initial_files
    assert changed_files and all(
        "snapshots/version_number=5" in file for file in changed_files
    )


def test_retention_keeps_versions_needed_by_readers_and_retries(spark, tmp_path):
    options = {"max_change_sets": 2, "retention": Retention(versions=2)}
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], **options)
    reader_df = None
    for version in (1, 2, 3, 4, 5, 6, 6):
        update_df = spark.range(1).select(
            lit(f"k{version}").alias("key"), lit(1).alias("value")
        )
        table.upsert(update_df, version)
        assert reader_df is None or len(reader_df.collect()) >= version - 1
        reader_df = table.read()
    assert reader_df.count() == 6
    retained_versions = [
        list_version_numbers(tmp_path / subdir)
        for subdir in ("changes", "snapshots", "index")
    ]
    assert retained_versions == [{6}, {5}, {5, 6}]
    with pytest.raises(FileNotFoundError, match="version 4"):
        table.read(through=4)


def test_expired_layers_from_another_run_are_listed_but_not_deleted(spark, tmp_path):
    update_df = spark.range(1).select(lit("a").alias("key"), lit(1).alias("value"))
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(update_df, 1)
    previous_run_files = list_data_files(tmp_path)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], (), 1, Retention())
    for version in (2, 3, 4):
        table.upsert(update_df, version)
    assert previous_run_files < list_data_files(tmp_path)
    expired_paths = RangeIndex(spark, str(tmp_path)).expired(Retention())
    assert {
        f"{tmp_path}/{subdir}/version_number=1" for subdir in ("changes", "index")
    } <= set(expired_paths)
    assert all("version_number=1" in path for path in expired_paths)


def test_versioned_table_deletes_only_its_own_expired_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).write(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id long", Retention(versions=2))
    for _ in range(4):
        table.write(table.read().withColumn("id", col("id") + 1))
    assert collect_multiset(table.read()) == to_multiset(
        [(4,)]
    ) and list_version_numbers(tmp_path) == {1, 4, 5}
    assert table.expired(Retention()) == [f"{tmp_path}/version_number=1"]
    assert table.expired(Retention(minutes=60)) == []


def test_superseded_version_is_retained_for_configured_minutes():
    commit_times = {1: 0, 2: 1000, 3: 1500, 4: 1700, 5: 1800}
    assert [
        Retention(2, minutes).oldest_kept(commit_times) for minutes in (0, 2, 10, 99)
    ] == [4, 3, 2, 1]
    assert (Retention(4).oldest_kept(commit_times), Retention().oldest_kept({})) == (
        2,
        0,
    )
    with pytest.raises(ValueError):
        Retention(versions=1)
