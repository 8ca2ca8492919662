"""Tests for publishing tables to a zone."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from blotter.operators.dispositions import disposition
from blotter.operators.weights import estimate_memory_bytes
from blotter.plans.retention import find_unused_versions
from blotter.session import run_concurrently
from blotter.sources.files import CommitLog
from blotter.sources.raw import read_raw
from blotter.sources.scratch import scratch_folder, scratch_scope
from blotter.sources.zone import MERGED_AT_ONCE, Zone
from blotter.streaming.arrivals import append_batch_once
from tests.support import jobs_run, make_raw_rows, rows_of, stop_before_publishing


def test_write_modes(spark, zone):
    first_version_df = zone.write("numbers", spark.range(2), mode="create")
    zone.write("numbers", spark.range(1), mode="append")
    assert rows_of(zone.read("numbers")) == [(0,), (0,), (1,)]

    with pytest.raises(FileExistsError):
        zone.write("numbers", spark.range(1), mode="create")
    with pytest.raises(ValueError, match="cannot append"):
        zone.write("numbers", spark.range(1).toDF("other"), mode="append")
    with pytest.raises(FileNotFoundError):
        zone.read("letters")

    zone.write("numbers", zone.read("numbers").filter("id = 1"))
    assert rows_of(zone.read("numbers")) == [(1,)]
    assert rows_of(first_version_df) == [(0,), (1,)]


def test_interrupted_or_rejected_write_leaves_table_unchanged(spark, zone):
    def fail_audit(df):
        raise ValueError(f"{df.count()} rows are too many")

    zone.write("numbers", spark.range(1))
    with stop_before_publishing("numbers"):
        zone.write("numbers", spark.range(5))
    with pytest.raises(ValueError, match="7 rows"):
        zone.write("numbers", spark.range(7), audit=fail_audit)
    assert rows_of(zone.read("numbers")) == [(0,)]


def test_conflicting_commit_fails_for_second_writer(zone):
    first_writer = CommitLog(zone.root)
    second_writer = CommitLog(zone.root)
    first_writer.add({"by": "one"})
    with pytest.raises(FileExistsError):
        second_writer.add({"by": "other"})
    assert CommitLog(zone.root).latest() == {"by": "one"}


def test_side_output_is_stored_with_its_table(spark, zone):
    df = spark.range(3).select(
        "id", F.lit("why").alias("rejected_note"), disposition(odd=F.col("id") == 1)
    )
    assert rows_of(zone.write("numbers", df)) == [(0,), (2,)]
    assert rows_of(zone.side_output("numbers")) == [(1, "why", "odd")]


def test_empty_partitioned_table_preserves_schema(spark, zone):
    empty_df = spark.createDataFrame([], "year int, code string")
    assert (
        zone.write("empty", empty_df, partition_by=["year"]).dtypes == empty_df.dtypes
    )
    assert zone.read("empty").count() == 0


def test_partition_rewrite_preserves_files_in_other_partitions(spark, zone):
    def make_df(*rows):
        return spark.createDataFrame(rows, "year int, month int, note string")

    history_df = make_df(
        (2015, 1, "old"), (2015, 2, "old"), (2016, 1, "old"), (None, None, "old")
    )
    old_files = zone.write(
        "notes", history_df, partition_by=["year", "month"]
    ).inputFiles()
    new_df = make_df((2015, 1, "new"), (2017, 5, "new"))
    zone.rewrite_partitions("notes", new_df, new_df.unionByName)
    zone.rewrite_partitions(
        "notes", make_df((2016, 1, ""), (None, None, "")), lambda df: df.limit(0)
    )

    assert rows_of(zone.read("notes")) == [
        (2015, 1, "new"),
        (2015, 1, "old"),
        (2015, 2, "old"),
        (2017, 5, "new"),
    ]
    assert set(old_files) & set(zone.read("notes").inputFiles()) == {
        file for file in old_files if "month=2" in file
    }


def test_derived_partition_rewrite_includes_side_output(spark, zone):
    def make_df(*numbers):
        df = spark.createDataFrame([(number,) for number in numbers], "id int")
        return df.select("id", disposition(odd=F.col("id") % 2 == 1))

    zone.write(
        "numbers",
        make_df(10, 11, 20, 21),
        partition_by=["tens"],
        derived={"tens": "id div 10"},
    )
    old_files = set(zone.read_all("numbers").inputFiles())
    zone.rewrite_partitions(
        "numbers", spark.sql("SELECT 2 AS tens"), lambda _: make_df(22, 23), mark=7
    )

    assert rows_of(zone.read_all("numbers")) == [
        (10, "kept"),
        (11, "odd"),
        (22, "kept"),
        (23, "odd"),
    ]
    assert old_files & set(zone.read_all("numbers").inputFiles()) == {
        file for file in old_files if "tens=1" in file
    }
    assert zone.manifest("numbers").mark == 7

    zone.write("numbers", make_df(10, 11))
    with pytest.raises(ValueError, match="not divided"):
        zone.rewrite_partitions("numbers", make_df(10), lambda df: df)


@pytest.mark.parametrize(("size", "wanted"), [(12, [(10,), (11,)]), (0, [])])
def test_read_filters_on_derived_partition_column(spark, zone, size, wanted):
    zone.write(
        "numbers",
        spark.range(size),
        partition_by=["tens"],
        derived={"tens": "id div 10"},
    )
    assert rows_of(zone.read_all("numbers", where=F.expr("int(tens) = 1"))) == wanted


def test_compaction_bounds_file_count_across_many_batches(spark, zone):
    for batch_id in range(500):
        append_batch_once(
            zone, "numbers", spark.range(batch_id, batch_id + 1, 1, 1), batch_id
        )
        assert len(zone.manifest("numbers").folders) <= MERGED_AT_ONCE
    assert rows_of(zone.read("numbers")) == [(number,) for number in range(500)]
    assert len(zone.read("numbers").inputFiles()) <= MERGED_AT_ONCE
    assert rows_of(append_batch_once(zone, "numbers", spark.range(5), 499)) == [(499,)]


def test_compaction_skips_large_versions_and_recovers_from_interruption(
    spark, zone, monkeypatch
):
    def append_rows(count):
        df = spark.range(count, numPartitions=1).select(
            F.xxhash64("id").alias("id"), disposition(odd=F.lit(False))
        )
        zone.write("numbers", df.union(spark.sql("SELECT 1L, 'odd'")), mode="append")

    monkeypatch.setattr("blotter.sources.zone.MERGED_AT_ONCE", 2)
    monkeypatch.setattr("blotter.sources.zone.SIZE_CLASSES", (10_000, 100_000))
    for count in (20_000, 20_000, 2_000, 1, 1):
        append_rows(count)
    versions_before = zone.manifest("numbers").folders
    snapshot_df = zone.read("numbers")
    with stop_before_publishing("numbers"):
        append_rows(1)
    append_rows(1)

    versions_after = zone.manifest("numbers").folders
    assert versions_after[:3] == versions_before[:3] and len(versions_after) == 5
    assert set(versions_before[3:]) < {
        folder.split("/")[-1] for folder in find_unused_versions([zone])
    }
    counts = [
        df.count()
        for df in (snapshot_df, zone.read("numbers"), zone.side_output("numbers"))
    ]
    assert counts == [42_002, 42_003, 6]


def test_size_estimate_of_valid_rows_is_stored_with_table(spark, zone):
    for _ in range(2):
        zone.write(
            "numbers",
            spark.range(10).select("id", disposition(large=F.col("id") > 2)),
            mode="append",
        )
    with jobs_run(spark) as jobs:
        assert estimate_memory_bytes(
            Zone(spark, zone.root.path).read("numbers")
        ) == 6 * (3 * 8 + len("kept"))
    assert not jobs


def test_scratch_scope_deletes_only_its_own_directories(spark):
    unscoped_dir = Path(scratch_folder(spark))
    with scratch_scope(spark):
        scoped_dirs = [
            Path(folder)
            for folder in run_concurrently(spark, scratch_folder, [spark, spark])
        ]
        assert all(map(Path.exists, scoped_dirs))
    assert unscoped_dir.exists() and not any(map(Path.exists, scoped_dirs))


def test_read_raw_fails_when_imported_table_shadows_raw_file(spark, zone):
    crosswalks_df = make_raw_rows(spark, "crosswalks", {"map_name": "crime"})
    crosswalks_df.write.parquet(f"{zone.root.path}/crosswalks.parquet")
    assert read_raw(spark, zone.root.path, "crosswalks").count() == 1
    zone.write("crosswalks", crosswalks_df)
    with pytest.raises(FileExistsError, match="twice"):
        read_raw(spark, zone.root.path, "crosswalks")


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = Path(scratch_folder(spark))
    assert folder.parent == Path(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
