"""Test reading a CSV file across many input splits. Notes are synthetic, and some files are deliberately misquoted."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from chartloom.sources.delimited import scan_csv, write_csv
from chartloom.sources.tables import create_local_table
from tests.support import assert_same_rows

NOTE_SCHEMA = "id int, note string, author string"


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    settings = {
        "files.maxPartitionBytes": 2_000,
        "files.openCostInBytes": 1,
        "execution.arrow.maxRecordsPerBatch": 50,
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", str(value))
    return session


def write_notes(path, line_ending: str) -> list[tuple]:
    rng = random.Random(4)
    fragments = [
        "word",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        '\n7,"like a row",x\n',
        "é",
        "\\",
    ]
    rows = [
        (n, *("".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in "ab"))
        for n in range(500)
    ]
    rows[250] = (250, "a note of several splits\n" * 300, "\n")
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_ending).writerows(
            [("ID", "note", "author"), *rows[:99], (), *rows[99:]]
        )
    return rows


def test_parallel_read_of_multiline_csv_matches_whole_file_read(small_splits, tmp_path):
    rows = write_notes(tmp_path / "notes.csv", "\n")
    actual = (
        scan_csv(small_splits, str(tmp_path), NOTE_SCHEMA)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        len({row["task"] for row in actual}) > 10
        and sorted(row[:3] for row in actual) == rows
    )
    assert (
        sorted(
            scan_csv(
                small_splits, str(tmp_path), NOTE_SCHEMA, whole_files=True
            ).collect()
        )
        == rows
    )


def test_supports_crlf_line_endings(small_splits, tmp_path):
    rows = write_notes(tmp_path / "notes.csv", "\r\n")
    assert sorted(scan_csv(small_splits, str(tmp_path), NOTE_SCHEMA).collect()) == rows


def test_discovers_partition_column_from_folder_names(spark, tmp_path):
    df = create_local_table(
        spark, [(1, "two\nlines", "ann"), (2, None, "bo")], NOTE_SCHEMA
    )
    write_csv(df, str(tmp_path / "export"), split_col="author")
    assert_same_rows(scan_csv(spark, str(tmp_path / "export"), NOTE_SCHEMA), df)


def test_quotes_in_unquoted_fields_never_silently_drop_rows(spark, tmp_path):
    (tmp_path / "one.csv").write_text('id,note,author\n1,5" wide,a\n2,x,b\n')
    (tmp_path / "two.csv").write_text('id,note,author\n1,5" wide,a\n2,6" wide,b\n')
    assert scan_csv(spark, str(tmp_path / "one.csv"), NOTE_SCHEMA).collect() == [
        (1, '5" wide', "a"),
        (2, "x", "b"),
    ]
    with pytest.raises(Exception, match="quote in the midst of a field"):
        scan_csv(spark, str(tmp_path / "two.csv"), NOTE_SCHEMA).collect()
    assert (
        scan_csv(
            spark, str(tmp_path / "two.csv"), NOTE_SCHEMA, whole_files=True
        ).count()
        == 2
    )


def test_downstream_filter_skips_header_rows_without_bypassing_header_validation(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    assert scan_csv(spark, str(tmp_path), "x int, y int").filter(
        "x IS NOT NULL AND y > 0"
    ).collect() == [(1, 2)]
    (tmp_path / "b.csv").write_text("y,x\n5,6\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path), "x int, y int").filter(
            "x IS NOT NULL AND y > 0"
        ).collect()
