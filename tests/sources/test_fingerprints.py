import os

from chartloom.sources.workspace import Workspace


def test_detects_added_modified_and_deleted_files_only_when_enabled(spark, tmp_path):
    def run_stage(detect_changes: bool = True) -> tuple[bool, list[str]]:
        workspace = Workspace(
            spark, str(tmp_path / "out"), notice_changes=detect_changes
        )
        stage = workspace.materialize(
            "lines", lambda: spark.read.text(str(folder)), reads=[str(folder)]
        )
        return stage.reused, sorted(row[0] for row in stage.rows.collect())

    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a").write_text("a")
    assert [run_stage(False), run_stage(), run_stage()] == [
        (False, ["a"]),
        (False, ["a"]),
        (True, ["a"]),
    ]

    (folder / "_SUCCESS").write_text("no data")
    assert run_stage() == (True, ["a"])
    (folder / "b").write_text("b")
    assert [run_stage(False), run_stage()] == [(True, ["a"]), (False, ["a", "b"])]

    (folder / "b").write_text("c")
    os.utime(folder / "b", (1, 1))
    assert run_stage() == (False, ["a", "c"])
    (folder / "a").unlink()
    assert run_stage() == (False, ["c"])
    [fingerprint] = (
        Workspace(spark, str(tmp_path / "out"))
        .current("lines")
        .notes["inputs"]
        .values()
    )
    assert (fingerprint["n_files"], fingerprint["n_bytes"]) == (1, 1)
