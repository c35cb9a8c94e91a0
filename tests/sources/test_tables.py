from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartloom.sources.schemas import get_table_schema
from chartloom.sources.tables import scan_parquet
from tests.support import collect_rows


def test_casts_int32_and_nanosecond_timestamps_to_table_schema(spark, tmp_path):
    dob = datetime(2201, 2, 3, 4, 5, 6, 789_012)
    time_cols = {
        name: pa.array([dob], pa.timestamp("ns"))
        for name in ("DOB", "DOD", "DOD_HOSP", "DOD_SSN")
    }
    int_cols = {
        name: pa.array([7], pa.int32())
        for name in ("ROW_ID", "SUBJECT_ID", "EXPIRE_FLAG")
    }
    pq.write_table(
        pa.table({**time_cols, **int_cols, "GENDER": ["F"], "EXTRA": [1]}),
        tmp_path / "patients.parquet",
    )
    patients_df = scan_parquet(spark, str(tmp_path), "patients")
    assert patients_df.schema == get_table_schema("patients")
    assert collect_rows(patients_df)[0]["dob"] == dob
    assert (
        "row_id"
        not in scan_parquet(spark, str(tmp_path), "patients", keep_row_id=False).columns
    )


def test_errors_identify_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'documents'"):
        scan_parquet(spark, str(tmp_path), "documents")
    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "documents.parquet")
    with pytest.raises(ValueError, match="'documents' lacks .* text"):
        scan_parquet(spark, str(tmp_path), "documents")
