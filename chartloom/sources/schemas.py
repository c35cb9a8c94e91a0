"""Declared input table schemas. Timestamps have no time zone, and codes are strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "patients": """
        row_id bigint, subject_id bigint, gender string, dob timestamp_ntz, dod timestamp_ntz,
        dod_hosp timestamp_ntz, dod_ssn timestamp_ntz, expire_flag int""",
    "admissions": """
        row_id bigint, subject_id bigint, hadm_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz,
        deathtime timestamp_ntz, admission_type string, admission_location string, discharge_location string,
        insurance string, language string, religion string, marital_status string, ethnicity string,
        edregtime timestamp_ntz, edouttime timestamp_ntz, diagnosis string, hospital_expire_flag smallint,
        has_chartevents_data smallint""",
    "icustays": """
        row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, dbsource string,
        first_careunit string, last_careunit string, first_wardid bigint, last_wardid bigint,
        intime timestamp_ntz, outtime timestamp_ntz, los double""",
    "chartevents": """
        row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid bigint,
        charttime timestamp_ntz, storetime timestamp_ntz, cgid bigint, value string, valuenum double,
        valueuom string, warning int, error int, resultstatus string, stopped string""",
    "labevents": """
        row_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz,
        value string, valuenum double, valueuom string, flag string""",
    "outputevents": """
        row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, charttime timestamp_ntz,
        itemid bigint, value double, valueuom string, storetime timestamp_ntz, cgid bigint, stopped string,
        newbottle string, iserror int""",
    "visit_codes": """
        subject_id bigint, hadm_id bigint, source_table string, seq_num int, code string,
        startdate timestamp_ntz, drug string, dosage string""",
    "medical_codes": """
        vocabulary string, code string, parent_code string, name string, description string, indication string,
        maps_to array<struct<vocabulary: string, code: string>>""",
    "inference_log": """
        prediction_id bigint, run_name string, task string, epoch_no int, split_name string, batch_no bigint,
        person_id bigint, y_true int, y_prob double, logits array<double>, true_labels array<int>,
        label_probs array<double>""",
    "ecg_records": "record_id bigint, label int, samples array<smallint>",
    "molecules": "graph_id bigint, label int, atoms array<int>, edges array<struct<src: int, dst: int>>",
    "xray_files": "file_path string, content binary",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}

ICU_TABLES = (
    "patients",
    "admissions",
    "icustays",
    "chartevents",
    "labevents",
    "outputevents",
)


def get_table_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    if table not in TABLE_SCHEMAS:
        raise ValueError(
            f"unknown table {table!r}; known tables are {', '.join(TABLE_SCHEMAS)}"
        )
    return StructType.fromDDL(TABLE_SCHEMAS[table])
