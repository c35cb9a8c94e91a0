import pytest
from pyspark.sql import functions as F

from chartloom.sources import filesystem
from chartloom.sources.scratch import passing_snapshots, get_checkpoint_folder, snapshot
from chartloom.sources.workspace import Workspace


def test_snapshots_are_written_to_checkpoint_folder(spark):
    checkpoint_dir = filesystem.qualify_path(spark, get_checkpoint_folder(spark))
    files = snapshot(spark.range(3)).inputFiles()
    assert files and all(
        filesystem.qualify_path(spark, file).startswith(checkpoint_dir)
        for file in files
    )


def test_temporary_snapshots_are_deleted_on_context_exit(spark):
    with passing_snapshots(spark) as create_temp_snapshot:
        temp_df = create_temp_snapshot(spark.range(3))
        files = temp_df.inputFiles()
        retained_df = snapshot(temp_df)
    assert (
        files
        and not any(filesystem.exists(spark, file) for file in files)
        and retained_df.count() == 3
    )


def test_stage_snapshots_are_deleted_after_materialization(spark, tmp_path):
    def build():
        snapshot_df = snapshot(spark.range(3))
        files.extend(snapshot_df.inputFiles())
        return snapshot_df

    files = []
    assert (
        Workspace(spark, str(tmp_path)).materialize("numbers", build).rows.count() == 3
    )
    assert files and not any(filesystem.exists(spark, file) for file in files)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    workspace.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        workspace.write(
            "numbers",
            spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "made to fail").isNull()
            ),
        )
    assert workspace.read("numbers").count() == 3
    workspace.write("numbers", spark.range(5))
    assert workspace.read("numbers").count() == 5
    with pytest.raises(FileNotFoundError, match="letters"):
        workspace.read("letters")
