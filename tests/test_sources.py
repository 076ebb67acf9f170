"""Tests for CSV I/O, versioned datasets, keyed tables, the update log and the shared folder."""

import threading
from functools import partial
from itertools import product
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest

from sluiceway.sources import csv_files
from sluiceway.sources.filesystem import require_sources_outside_outputs, wait_for_path
from sluiceway.sources.keyed_table import KeyedTable, partition_by_hash
from sluiceway.sources.update_log import UpdateLog
from sluiceway.sources.versions import VersionedDataset, VersionNotFoundError
from sluiceway.sources.warehouse import save_table
from sluiceway.workspace import (
    materialize,
    release,
    run_concurrently,
    get_shared_folder,
)
from tests.support import read_csv_rows, collect_sorted_rows, table


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('",\\\n\r #a\0\t😀', repeat=length)
    ]
    df = table(
        spark,
        [(text, i, text) for i, text in enumerate(texts)],
        "a STRING, place INT, b STRING",
    )
    csv_files.write_csv(df, f"{tmp_path}/out")
    assert collect_sorted_rows(
        csv_files.read_csv(spark, f"{tmp_path}/out", df.schema)
    ) == collect_sorted_rows(df)
    assert sorted(
        row[0] for row in read_csv_rows(tmp_path / "out", ["a", "place", "b"])
    ) == sorted(texts)


@pytest.mark.parametrize("kind", ["csv", "parquet", "version"])
def test_failed_write_preserves_previous_output(spark, tmp_path, kind):
    path = f"{tmp_path}/out"
    dataset = VersionedDataset(spark, f"{tmp_path}/out", "id BIGINT")
    write, read = {
        "csv": (
            partial(csv_files.write_csv, path=path),
            partial(csv_files.read_csv, spark, path, "id BIGINT"),
        ),
        "parquet": (partial(save_table, path=path), partial(spark.read.parquet, path)),
        "version": (partial(dataset.publish, version=1), dataset.read),
    }[kind]
    write(spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        write(
            spark.range(5).selectExpr("if(id < 4, id, raise_error('on purpose')) AS id")
        )
    assert collect_sorted_rows(read()) == [(0,), (1,)]
    write(read().filter("id = 1"))
    assert collect_sorted_rows(read()) == [(1,)]


def test_write_csv_copies_overwrites_every_destination(spark, tmp_path):
    paths = [f"file://{tmp_path}/local", f"{tmp_path}/mirror"]
    csv_files.write_csv(spark.range(5, 9), paths[1])
    csv_files.write_csv_copies(spark.range(2), paths)
    assert [
        collect_sorted_rows(csv_files.read_csv(spark, path, "id BIGINT"))
        for path in paths
    ] == [[(0,), (1,)]] * 2


def test_refuses_to_overwrite_unrelated_files_or_sources(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            csv_files.write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"

    require_sources_outside_outputs(
        spark, [f"{tmp_path}/clean_2"], [f"{tmp_path}/clean"]
    )
    with pytest.raises(FileExistsError):
        require_sources_outside_outputs(
            spark, [f"file://{tmp_path}/clean/part-0.csv"], [f"{tmp_path}/./clean/"]
        )


def test_partitioned_write_overwrites_only_its_own_outputs(spark, tmp_path):
    outputs = {"New": "new", "Used": "used"}
    (tmp_path / "notes.txt").write_text("not an output")
    for conditions in (["New", "Used"], ["New", "New", "used", None]):
        df = table(spark, enumerate(conditions), "id INT, condition STRING")
        csv_files.write_csv_partitioned(df, "condition", outputs, str(tmp_path))
    assert read_csv_rows(tmp_path / "target=new", ["id", "condition"]) == [
        ["0", "New"],
        ["1", "New"],
    ]
    assert read_csv_rows(tmp_path / "target=used", ["id", "condition"]) == []
    assert (tmp_path / "notes.txt").exists()

    (tmp_path / "target=new/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        csv_files.write_csv_partitioned(df, "condition", outputs, str(tmp_path))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_readers_see_only_committed_versions(spark, tmp_path, file_format):
    dataset = VersionedDataset(spark, f"{tmp_path}/numbers", "id BIGINT", file_format)
    with pytest.raises(VersionNotFoundError, match="no complete version"):
        dataset.read()
    assert dataset.read_newest_or_empty().isEmpty()
    assert [dataset.publish(spark.range(size)) for size in (1, 2)] == [1, 2]
    spark.range(7).write.save(dataset.folder(3), file_format)

    assert dataset.versions() == [1, 2]
    assert (
        collect_sorted_rows(dataset.read(1)),
        collect_sorted_rows(dataset.read()),
    ) == ([(0,)], [(0,), (1,)])
    with pytest.raises(VersionNotFoundError, match="unfinished"):
        dataset.read(3)
    with pytest.raises(VersionNotFoundError, match="does not exist"):
        dataset.read(4)

    assert dataset.publish(spark.range(0), note="repeated") == 3
    assert dataset.details(3) == {"note": "repeated"}
    assert collect_sorted_rows(dataset.read_versions()) == [(1, 0), (2, 0), (2, 1)]


def test_keyed_table_matches_dict_across_compactions_and_replays(spark, tmp_path):
    rng, expected = Random(5), {}
    for version in range(-1, 7):
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        keyed_table = KeyedTable(
            spark,
            str(tmp_path),
            "key INT, value INT",
            ["key"],
            partition_by_hash("key", 2),
            fold_every=3,
        )
        keyed_table.merge(
            table(spark, changes, "key INT, value INT, deleted BOOLEAN"), version
        )
        keyed_table.merge(table(spark, [(99, 99)], "key INT, value INT"), version)
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert collect_sorted_rows(keyed_table.read()) == sorted(
            row for row in expected.items() if row[1] is not None
        )
        assert collect_sorted_rows(keyed_table.changes(version)) == sorted(changes)
    for partition_dir in ("/part=0/", "/part=1/"):
        assert (
            len(
                {
                    path.split("/")[-3]
                    for path in keyed_table.read().inputFiles()
                    if partition_dir in path
                }
            )
            <= 3
        )
    assert collect_sorted_rows(
        keyed_table.read(matching=spark.range(4).toDF("key"))
    ) == collect_sorted_rows(keyed_table.read().filter("key < 4"))


def test_small_merge_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    def get_partition_dirs(paths):
        return {str(path).split("/")[-2] for path in paths}

    keyed_table = KeyedTable(
        spark, str(tmp_path), "id BIGINT, hits INT", ["id"], "id div 10", fold_every=2
    )
    keyed_table.merge(spark.range(50).selectExpr("id", "0 AS hits"), 0)
    reopened_table = KeyedTable(
        spark, str(tmp_path), "id BIGINT, hits INT", ["id"], "id div 7", fold_every=2
    )
    for version in (1, 2, 3):
        existing_df = reopened_table.read(matching=spark.range(31, 34))
        assert get_partition_dirs(existing_df.inputFiles()) == {"part=3"}
        reopened_table.merge(existing_df.selectExpr("id", "hits + 1 AS hits"), version)
        assert get_partition_dirs(tmp_path.glob(f"version={version}/*/*.parquet")) == {
            "part=3"
        }
    assert collect_sorted_rows(keyed_table.read()) == [
        (key, 3 * (31 <= key < 34)) for key in range(50)
    ]


def test_update_log_deduplicates_only_versioned_updates(spark, tmp_path):
    update_log = UpdateLog(spark, f"{tmp_path}/updates")
    for version in (1, 1, 2, None, None):
        update_log.announce("file:///lake/a.csv", version)
    assert collect_sorted_rows(
        update_log.read().filter("updated_at IS NOT NULL").select("version")
    ) == [(1,), (2,), (None,), (None,)]


def test_wait_for_path_returns_when_file_appears_or_times_out(spark, tmp_path):
    late_file = tmp_path / "late.csv"
    with pytest.raises(TimeoutError):
        wait_for_path(spark, str(late_file), poll_seconds=0.02, patience_seconds=0.1)
    threading.Timer(0.2, late_file.touch).start()
    wait_for_path(spark, str(late_file), poll_seconds=0.02, patience_seconds=30)
    assert late_file.exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_only_materialized_tables_can_be_released(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    saved_df = save_table(spark.range(3), f"{tmp_path}/table")
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (materialized_df, saved_df)
    ]
    release(materialized_df, saved_df)
    assert [file.exists() for file in files] == [False, True]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
