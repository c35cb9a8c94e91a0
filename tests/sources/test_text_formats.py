import random
from datetime import date, datetime

import pytest
from pyspark.errors import NumberFormatException

from chartloom.sources.delimited import scan_csv, write_csv
from chartloom.sources.svmlight import scan_libsvm, write_libsvm
from chartloom.sources.tables import create_local_table
from tests.support import assert_same_rows, collect_rows


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("a,\"\\ \t\r\n#é'", k=rng.randint(1, 5)))
        for _ in range(3_000)
    ] + ["x" * 100_000]
    df = create_local_table(
        spark,
        [(text, n, text) for n, text in enumerate([*texts, None])],
        "a string, n int, b string",
    )
    write_csv(df, str(tmp_path / "export"))
    assert_same_rows(scan_csv(spark, str(tmp_path / "export"), df.schema), df)


def test_headers_match_in_any_case_and_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'CODE,Extra,Seen,BORN\n0389,x,2201-03-04 05:06:07,2150-01-02 00:00:00\n"",,,\n'
    )
    assert collect_rows(
        scan_csv(spark, str(tmp_path), "born date, seen timestamp_ntz, code string")
    ) == [
        {
            "born": date(2150, 1, 2),
            "seen": datetime(2201, 3, 4, 5, 6, 7),
            "code": "0389",
        },
        {"born": None, "seen": None, "code": None},
    ]
    assert dict(scan_csv(spark, str(tmp_path)).dtypes)["code"] == "int"
    with pytest.raises(ValueError, match="gender"):
        scan_csv(spark, str(tmp_path), "gender string")
    with pytest.raises(NumberFormatException):
        scan_csv(spark, str(tmp_path), "extra int").collect()


def test_svmlight_preserves_index_zero_and_skips_comments(spark, tmp_path):
    (tmp_path / "a.txt").write_text("# a comment\n+1 qid:3 0:0.5\t7:1e-2 # 9:9\n\n0\n")
    loaded_df = scan_libsvm(spark, str(tmp_path / "a.txt"))
    assert collect_rows(loaded_df) == [
        {"label": 1, "n_features": 8, "indices": [0, 7], "feature_values": [0.5, 0.01]},
        {"label": 0, "n_features": 8, "indices": [], "feature_values": []},
    ]
    write_libsvm(loaded_df, str(tmp_path / "copy"))
    assert_same_rows(
        scan_libsvm(spark, str(tmp_path / "copy"), n_features=8), loaded_df
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("X,Y\n3,4\n")
    assert sorted(
        row["y"] for row in scan_csv(spark, str(tmp_path), "y int").collect()
    ) == [2, 4]
    (tmp_path / "c.csv").write_text("y,x\n5,6\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path), "x int, y int").collect()
