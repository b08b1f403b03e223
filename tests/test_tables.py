"""Tests for tables under replayed, failed and concurrent writes, and for scratch storage."""

import pytest

from paysieve.session import session_settings
from paysieve.sources.files import Folder, FolderSequence
from paysieve.sources.scratch import broadcast_if_small, materialize, materialize_result
from paysieve.sources.tables import AppendTable, Delivery, SnapshotTable
from paysieve.streaming.group import QueryGroup
from tests.support import (
    with_task_failure,
    get_file_mtimes,
    create_df,
    collect_tuples,
    values,
)

SCHEMA = {"id": "string", "seq": "bigint"}


def rows(spark, *pairs: tuple[str | None, int]):
    return create_df(spark, [dict(zip(SCHEMA, pair)) for pair in pairs], SCHEMA)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replayed_empty_and_failed_appends_leave_table_unchanged(
    spark, tmp_path, file_format
):
    table = AppendTable(str(tmp_path), SCHEMA, file_format)
    table.append(rows(spark, ("a", 1)), Delivery("job", 0))
    mtimes_before = get_file_mtimes(tmp_path)

    table.append(rows(spark, ("a", 1)), Delivery("job", 0))
    table.append(rows(spark), Delivery("job", 1))
    with pytest.raises(Exception, match="planned failure"):
        table.append(with_task_failure(rows(spark, ("b", 2))), Delivery("job", 2))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_tuples(table.read(spark)) == [("a", 1)]


def test_batch_ids_are_scoped_per_writer(spark, tmp_path):
    table = AppendTable(str(tmp_path), SCHEMA)
    table.append(rows(spark, ("a", 1)), Delivery("first_job", 0))
    table.append(rows(spark, ("b", 2)), Delivery("second_job", 0))
    assert values(table.read(spark), "id") == ["a", "b"]
    assert values(table.read(spark, [Delivery("second_job", 0)]), "id") == ["b"]
    assert values(spark.read.parquet(str(tmp_path)), "id") == ["a", "b"]


def test_batch_and_streaming_reads_preserve_partition_column_values(
    spark, tmp_path, checkpoint
):
    table = AppendTable(f"{tmp_path}/table", SCHEMA)
    rows(spark, ("a", 1), ("b", 2)).write.partitionBy("id").parquet(table.path)
    streamed_rows = []
    with QueryGroup(spark, checkpoint) as group:
        group.start(
            "reader",
            table.stream(spark),
            lambda batch_df, _: streamed_rows.extend(collect_tuples(batch_df)),
        )
    assert streamed_rows == collect_tuples(table.read(spark)) == [("a", 1), ("b", 2)]


def test_read_ignores_orphaned_staging_files(spark, tmp_path):
    table = AppendTable(str(tmp_path), SCHEMA)
    table.append(rows(spark, ("a", 1)), Delivery("job"))
    rows(spark, ("half-written", 2)).write.parquet(
        f"{tmp_path}/_staging-0/delivery=job_1"
    )
    assert values(table.read(spark), "id") == ["a"]


def test_snapshot_applies_each_delivery_exactly_once(spark, tmp_path):
    table = SnapshotTable(str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1, 0):
        table.update(
            spark,
            Delivery("job", batch_id),
            lambda current_df: current_df.union(rows(spark, ("a", 1))),
        )
    assert table.read(spark).count() == 2


def test_snapshot_replace_rejects_stale_base_version(spark, tmp_path):
    table = SnapshotTable(str(tmp_path), SCHEMA)
    base_version = table.current(spark)
    table.replace(base_version, rows(spark, ("winner", 1)), [])
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(base_version, rows(spark, ("loser", 2)), [])
    assert values(table.read(spark), "id") == ["winner"]


def test_folder_sequence_deletes_only_folders_it_created(spark, tmp_path):
    previous_run, current_run = (
        FolderSequence(str(tmp_path), "v=", keep=2) for _ in range(2)
    )
    for sequence in [previous_run] * 2 + [current_run] * 4:
        with sequence.adding(spark, after=sequence.last_number(spark)):
            pass
    assert current_run.numbers(spark) == [1, 2, 5, 6]


def test_folder_names_support_commas_and_spaces(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/a, {{b}}")
    assert folder.names("x") == [] == folder.create().names("x")
    for name in ("x,1", "x }", "y"):
        (folder / name).create()
    assert folder.names("x") == ["x }", "x,1"]


def test_withdraw_physically_deletes_rows_and_replay_does_not_restore_them(
    spark, tmp_path
):
    table = AppendTable(str(tmp_path), SCHEMA)
    batches = [
        rows(spark, ("a", 1), ("b", 2)),
        rows(spark, ("a", 3)),
        rows(spark, ("c", 4)),
    ]
    for batch_id, batch_df in enumerate(batches):
        table.append(batch_df, Delivery("job", batch_id))
    mtimes_before = get_file_mtimes(tmp_path / Delivery("job", 2).folder)

    table.withdraw(batches[1].select("id"))
    table.append(batches[1], Delivery("job", 1))
    assert values(spark.read.parquet(str(tmp_path)), "id") == ["b", "c"]
    assert get_file_mtimes(tmp_path / Delivery("job", 2).folder) == mtimes_before


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    files = materialize(session.range(3)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_materialize_result_deletes_intermediate_files(spark):
    intermediate_files = []

    def compute():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert values(materialize_result(spark, compute), "id") == [1, 2]
    assert intermediate_files and not any(
        Folder(spark, file).exists() for file in intermediate_files
    )


def test_broadcasts_only_tables_within_row_limit(spark, capsys):
    materialized_df = materialize(spark.range(10))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_rows in (10, 9):
            spark.range(100).join(
                broadcast_if_small(materialized_df, max_rows), "id"
            ).explain()
            assert ("Broadcast" in capsys.readouterr().out) == (max_rows == 10)
