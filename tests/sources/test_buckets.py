import re

from pyspark.sql import functions as F

from chartloom.operators.cohort import restrict_to_cohort
from chartloom.plans.icu.cohort import read_cohort
from chartloom.plans.icu.staged import stage_measurements
from chartloom.sources.buckets import stage_bucketed_events
from chartloom.sources.scratch import snapshot
from chartloom.sources.workspace import Workspace
from tests.support import assert_same_rows


def get_exchange_and_sort_columns(df, capsys) -> str:
    """Return the input columns of every shuffle, broadcast and sort in the physical plan."""
    df.explain("formatted")
    return " ".join(
        re.findall(r"\) (?:\w*Exchange|Sort).*\nInput(.*)", capsys.readouterr().out)
    )


def test_measurements_avoid_shuffle_and_sort_after_catalog_tables_are_dropped(
    crowded, awkward, tmp_path, capsys
):
    workspace = Workspace(crowded, str(tmp_path / "it's a study"))
    cohort = snapshot(read_cohort(crowded, str(awkward)))
    existing_tables = {table.name for table in crowded.catalog.listTables()}
    expected = (
        stage_measurements(workspace, str(awkward), 3).window(cohort, 24).toArrow()
    )
    for name in {
        table.name for table in crowded.catalog.listTables()
    } - existing_tables:
        crowded.sql(f"DROP TABLE {name}")

    window_df = stage_measurements(workspace, str(awkward), 3).window(cohort, 24)
    columns = get_exchange_and_sort_columns(window_df, capsys)
    assert "intime" in columns and not re.search(
        "row_id|itemid|charttime|value#|valuenum", columns
    )
    assert (
        workspace.current("bucketed/chartevents").path.endswith("v0001")
        and expected.num_rows
    )
    assert_same_rows(window_df, expected)


def test_skewed_patient_is_salted_across_buckets_and_joins_without_row_loss(
    crowded, tmp_path, capsys
):
    events_df = crowded.range(3_000).selectExpr(
        "id AS row_id", "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS subject_id"
    )
    staged = stage_bucketed_events(
        Workspace(crowded, str(tmp_path)),
        "events",
        lambda: events_df,
        ["subject_id"],
        8,
    )
    rows_per_file = [
        row["count"]
        for row in staged.rows.groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        len(rows_per_file) == 8
        and sum(rows_per_file) == 3_000
        and max(rows_per_file) < 600
    )

    cohort = crowded.range(0, 100, 2).toDF("subject_id")
    joined_df = restrict_to_cohort(
        staged.rows, staged.in_lanes(cohort), staged.join_keys
    )
    assert "row_id" not in get_exchange_and_sort_columns(joined_df, capsys)
    assert_same_rows(
        joined_df.drop("lane"), restrict_to_cohort(events_df, cohort, ["subject_id"])
    )
