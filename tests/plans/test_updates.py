"""Test incremental updates of stored results after new deliveries and input file changes."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from chartloom.plans import icu
from chartloom.plans.icu.build import MEASUREMENT_TABLES
from chartloom.sources.schemas import ICU_TABLES
from chartloom.sources.workspace import Workspace
from chartloom.statements import load_statement
from tests.support import (
    assert_same_rows,
    group_rows,
    only,
    read_table,
    collect_rows,
    run_sql,
    write_table,
)


def test_new_file_rebuilds_only_downstream_stages_and_matches_full_build(
    spark, awkward, tmp_path
):
    def run_update(**options) -> list[dict]:
        return collect_rows(
            icu.update_episode_sequences(
                spark, str(tmp_path), str(tmp_path / "out"), **options
            )
        )

    def run_reference_sql(name: str) -> list[dict]:
        return run_sql(tmp_path, load_statement(name)).to_pylist()

    for table in set(ICU_TABLES) - {"outputevents"}:
        shutil.copy(awkward / f"{table}.parquet", tmp_path)
    output_events = read_table(awkward, "outputevents")
    write_table(tmp_path, "outputevents", output_events, part="first")
    assert {
        (row["change"], len(row["rebuilt"])) for row in run_update(notice_changes=True)
    } == {("inserted", 9)}

    # A new item whose token sorts first shifts every vocabulary index, but changes only one patient's tokens.
    token_row = group_rows(run_reference_sql("measurement_tokens"), "source")["output"][
        0
    ]
    [late_event] = [
        row | {"row_id": -1, "itemid": 0}
        for row in output_events
        if row["row_id"] == token_row["row_id"]
    ]
    write_table(tmp_path, "outputevents", [late_event], part="second")
    assert {(row["change"], *row["rebuilt"]) for row in run_update()} == {
        ("unchanged",)
    }

    updated = run_update(notice_changes=True)
    assert_same_rows(
        only(updated, "subject_id", "itemidx", "mortality_tf"),
        run_reference_sql("episode_sequences"),
    )
    assert updated[0]["rebuilt"] == [
        "output_window",
        "output_tokens",
        "vocabulary",
        "sequences",
    ]
    changes = {
        change: [row["subject_id"] for row in rows]
        for change, rows in group_rows(updated, "change").items()
    }
    assert set(changes) == {"updated", "unchanged"} and changes["updated"] == [
        late_event["subject_id"]
    ]
    assert run_update(notice_changes=True)[0]["rebuilt"] == []


def test_decile_edges_update_within_rank_error_without_rereading_old_rows(
    spark, tmp_path
):
    def write_and_ingest(name: str, values_by_item: dict[int, np.ndarray]) -> dict:
        (folder := tmp_path / name).mkdir()
        for table in MEASUREMENT_TABLES:
            write_table(folder, table, [])
        item_ids = np.repeat(
            list(values_by_item), [len(values) for values in values_by_item.values()]
        ).astype(np.int64)
        measurements = pa.table(
            {
                "itemid": item_ids,
                "valuenum": np.concatenate([[], *values_by_item.values()]),
            }
        )
        labs_path = folder / "labevents.parquet"
        pq.write_table(
            pa.concat_tables(
                [pq.read_table(labs_path), measurements], promote_options="default"
            ),
            labs_path,
        )
        edges = ingest(name)
        labs_path.write_text(
            "deliberately spoiled, so that reading it again would fail"
        )
        return edges

    def ingest(name: str) -> dict:
        edges_df = icu.update_decile_edges(
            spark, str(tmp_path / name), str(tmp_path / "out")
        )
        return {row["itemid"]: row for row in collect_rows(edges_df)}

    rng = np.random.default_rng(0)
    initial = rng.normal(size=300_000)
    appended = rng.exponential(5, 200_000)
    unchanged = rng.random(50_000)
    first = write_and_ingest(
        "first", {1: initial, 2: unchanged, 3: np.array([np.nan, np.inf])}
    )
    second = write_and_ingest("second", {1: appended, 4: np.array([7.0])})
    all_values = np.sort(np.append(initial, appended))
    assert (second[1]["delivery"], second[1]["n"], second[1]["edges"][-1]) == (
        2,
        500_000,
        all_values[-1],
    )
    assert np.isin(second[1]["edges"], all_values).all()
    assert (
        np.abs(
            np.searchsorted(all_values, second[1]["edges"]) - np.arange(1, 11) * 50_000
        ).max()
        < 0.002 * 500_000
    )
    assert (
        second[2]["edges"] == first[2]["edges"]
        and second[4]["edges"] == [7.0] * 10
        and 3 not in second
    )

    assert ingest("first") == ingest("second") == second
    assert write_and_ingest("empty", {}) == {
        item_id: row | {"delivery": 3} for item_id, row in second.items()
    }
    summaries = collect_rows(
        Workspace(spark, str(tmp_path / "out")).read("item_summaries")
    )
    assert max(len(row["sketch"]) for row in summaries) < 100_000
