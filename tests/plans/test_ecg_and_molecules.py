from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from chartloom.plans import ecg, molecules
from tests.support import (
    assert_same_rows,
    assert_valid_split,
    compute_auc_from_rows,
    group_rows,
    only,
    runs,
    write_table,
)


@runs(ecg.ecg_training_set, "sf0.001", "awkward")
def test_channel_features_match_numpy_reference(run):
    assert_valid_split(run.rows, "record_id", train=8, val=1, test=1)
    stored = group_rows(
        run.stored("ecg_training_set"), "record_id", "start_pos", "channel"
    )
    expected = []
    for segment in run.stated("ecg_segments"):
        padded = np.pad(segment["signal"], 16)
        for channel in range(4):
            y = sum(
                padded[16 + j : 3016 + j] * np.cos(2 * np.pi * channel * j / 33) / 33
                for j in range(-16, 17)
            )
            beat = np.concatenate([[0], y[1:] - y[:-1]])
            rhythm = [y[start : start + 50].std() for start in range(0, 3000, 50)]
            features = {
                "beat_mean_abs": np.abs(beat).mean(),
                "k_rhythm": rhythm,
                "k_freq": np.mean(y**2),
            }
            expected.append({**segment, "channel": channel, **features})
            [row] = stored[segment["record_id"], segment["start_pos"], channel]
            assert np.allclose(
                [row["signal"], row["k_beat"]], [y, beat], rtol=0, atol=1e-12
            )
    columns = [name for name in run.table.column_names if name != "split"]
    assert_same_rows(only(run.rows, *columns), only(expected, *columns))


@runs(ecg.ecg_training_set, "sf0.01")
def test_overlapping_segments_are_stored_compactly(run):
    stored_bytes = sum(
        path.stat().st_size for path in Path(run.workspace.root).rglob("*.parquet")
    )
    assert 0 < stored_bytes < 0.35 * run.table.num_rows * 2 * 3_000 * 8


@pytest.mark.parametrize(
    "chosen, values", [(None, "signal.array"), ("false", "signal.list.element")]
)
def test_signals_use_legacy_parquet_format_unless_session_overrides(
    spark, tmp_path, chosen, values
):
    session = spark.newSession()
    config_key = "spark.sql.parquet.writeLegacyFormat"
    if chosen:
        session.conf.set(config_key, chosen)
    # Synthetic recordings: one valid, then one each with a null sample, a null samples array and a null label.
    waveform = [n % 7 for n in range(3_000)]
    rows = [
        (1, 0, waveform),
        (2, 0, [None, *waveform]),
        (3, 1, None),
        (4, None, waveform),
    ]
    write_table(
        tmp_path,
        "ecg_records",
        [dict(zip(("record_id", "label", "samples"), row)) for row in rows],
    )
    result_df = ecg.ecg_training_set(session, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, result_df.select("record_id", "channel").collect())) == [
        (1, c) for c in range(4)
    ]
    assert session.conf.get(config_key, None) == chosen

    [parquet_file] = map(pq.ParquetFile, (tmp_path / "out").rglob("*.parquet"))
    assert values in [column.path for column in parquet_file.schema]
    assert np.shape(parquet_file.read()["signal"].to_pylist()) == (4, 3_000)


@runs(ecg.ecg_rhythm_model, "sf0.1")
def test_rhythm_model_detects_arrhythmia_in_held_out_recordings(run):
    assert_valid_split(run.rows, "record_id", train=8, val=1, test=1)
    assert (
        compute_auc_from_rows(row for row in run.rows if row["split"] != "train") > 0.8
    )
    assert [row["f1"] > 0.7 for row in run.stored("reports/ecg_rhythm")] == [True] * 3


@runs(ecg.ecg_rhythm_model, "awkward")
def test_rhythm_model_scores_segments_without_beats(run):
    scored = [row for row in run.rows if 0 <= row["score"] <= 1]
    assert_same_rows(
        *(
            only(rows, "record_id", "start_pos", "label")
            for rows in (scored, run.stated("ecg_segments"))
        )
    )


@runs(molecules.mutagenicity_model, "sf0.01", "awkward")
def test_every_labelled_compound_with_atoms_is_scored(run):
    valid_rows = [
        row for row in run.input("molecules") if row["label"] in (0, 1) and row["atoms"]
    ]
    assert_same_rows(
        only(run.rows, "graph_id", "label"), only(valid_rows, "graph_id", "label")
    )
    assert_valid_split(run.rows, "graph_id", train=8, test=2)


@runs(molecules.mutagenicity_model, "sf0.01")
def test_mutagenicity_model_meets_accuracy_threshold(run):
    for rows in group_rows(run.rows, "split").values():
        assert np.mean([row["predicted"] == row["label"] for row in rows]) > 0.7


@runs(molecules.molecule_graph_stats, "awkward")
def test_graph_sizes_are_reported(run):
    for row in run.stored("reports/graph_sizes"):
        sizes = run.table[row["measure"]].to_numpy()
        assert np.allclose(
            [row["minimum"], row["maximum"], row["mean"]],
            [sizes.min(), sizes.max(), sizes.mean()],
        )
