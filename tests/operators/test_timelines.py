import json

from chartloom.operators.records import apply_task, nest_records
from chartloom.operators.timelines import (
    TimelineRule,
    apply_timeline_task,
    stack_timelines,
)
from chartloom.plans.records.dataset import VISIT_ATTRIBUTES, read_dataset


def test_rule_receives_full_record_in_order_across_batches(crowded, awkward):
    class RebuildRecordRule(TimelineRule):
        def visit(self, visit):
            self.patient.setdefault("visits", []).append({**visit, "events": []})

        def event(self, event):
            self.patient["visits"][-1]["events"].append(event)

        def finish(self):
            return to_json_rows({"visits": [], **self.patient})

    def to_json_rows(patient):
        return [{"record": json.dumps(patient, default=str, sort_keys=True)}]

    session = crowded.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    dataset = read_dataset(session, str(awkward))
    extra_columns = (["expire_flag"], VISIT_ATTRIBUTES)
    nested_rows = apply_task(
        nest_records(*dataset, *extra_columns), to_json_rows, "record string"
    ).collect()
    timeline_rows = apply_timeline_task(
        stack_timelines(*dataset, *extra_columns), RebuildRecordRule, "record string"
    ).collect()
    assert any('"visits": []' in row[0] for row in nested_rows) and sorted(
        timeline_rows
    ) == sorted(nested_rows)


def test_large_patient_timeline_is_streamed_without_collect_list(spark, capsys):
    class CountEventsRule(TimelineRule):
        n_events, last = 0, -1

        def event(self, event):
            if event["seq_num"] < self.last:
                yield {"n_events": -1}
            self.n_events, self.last = self.n_events + 1, event["seq_num"]

        def finish(self):
            yield {"n_events": self.n_events}

    id_exprs = ["id % 2 AS subject_id", "id % 2 AS hadm_id"]
    timestamp_expr = "timestamp_ntz '2201-01-01'"
    patients_df = spark.range(2).selectExpr(
        id_exprs[0],
        "'F' AS gender",
        f"{timestamp_expr} AS dob",
        f"{timestamp_expr} AS dod",
    )
    visit_exprs = [
        f"{timestamp_expr} AS admittime",
        f"{timestamp_expr} AS dischtime",
        "0 AS hospital_expire_flag",
    ]
    visits_df = spark.range(1).selectExpr(*id_exprs, *visit_exprs)
    string_exprs = [
        f"'x' AS {name}" for name in ("source_table", "vocabulary", "code", "dosage")
    ]
    events_df = spark.range(400_000, 0, -2).selectExpr(
        *id_exprs,
        *string_exprs,
        "int(id) AS seq_num",
        f"{timestamp_expr} AS event_time",
    )
    counts_df = apply_timeline_task(
        stack_timelines(patients_df, visits_df, events_df),
        CountEventsRule,
        "n_events bigint",
    )
    counts_df.explain()
    plan = capsys.readouterr().out
    assert (
        "UDTF" in plan
        and "collect_list" not in plan
        and sorted(counts_df.collect()) == [(0,), (200_000,)]
    )
