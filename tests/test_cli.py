import json

import pytest

from chartloom import cli
from chartloom.sources.workspace import Workspace


def test_list_shows_every_job_with_its_options(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    assert "episode_sequences(time_h, refresh, chart_anchor, notice_changes)" in listing
    assert len(listing.splitlines()) == 2 * len(cli.discover_jobs())


def test_run_writes_result_and_cli_options_override_config_file(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    (tmp_path / "options.json").write_text(json.dumps({"k": 9, "min_count": 1}))
    path_args = ["--data", str(awkward), "--out", str(tmp_path)]
    cli.main(
        [
            "run",
            "top_words",
            *path_args,
            "--config",
            str(tmp_path / "options.json"),
            "--set",
            "k=2",
        ]
    )
    assert Workspace(spark, str(tmp_path)).read("results/top_words").count() == 2


def test_unknown_option_is_reported_in_error_message(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "top_words", "--data", "in", "--out", "out", "--set", "limit=2"]
        )
    assert "no option limit" in capsys.readouterr().err
