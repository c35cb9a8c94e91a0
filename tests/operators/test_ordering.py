import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from chartloom.operators import ordering
from chartloom.operators.ordering import (
    limit_entities,
    number_rows,
    number_rows_within_groups,
    add_running_totals,
)
from chartloom.session import ROWS_PER_TASK_SETTING
from chartloom.sources.tables import create_local_table
from tests.support import group_rows, collect_rows


@pytest.fixture(scope="module")
def many_slices(spark):
    """Return a session that sorts even a few hundred rows across multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(ROWS_PER_TASK_SETTING, "50")
    return session


def test_number_rows_is_gapless_across_partitions(many_slices):
    values = [*random.Random(1).sample(range(10_000), 500), None]
    numbered_df, n_rows = number_rows(
        create_local_table(many_slices, [(value,) for value in values], "x int"), ["x"]
    )
    assert n_rows == 501
    assert sorted(
        (row["position"], row["x"]) for row in collect_rows(numbered_df)
    ) == list(enumerate([*sorted(values[:-1]), None]))


@pytest.mark.parametrize("by", [["group"], []])
def test_running_totals_are_correct_for_skewed_and_small_groups(many_slices, by):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", None, f"small {n % 40}"]), n, rng.randint(0, 9))
        for n in range(900)
    ]
    rng.shuffle(rows)
    df = create_local_table(many_slices, rows, "group string, x int, amount int")
    result = collect_rows(
        add_running_totals(df, by, [F.desc("x")], {"amount": "amount"})
    )
    assert len(result) == 900
    for group in group_rows(result, "group").values() if by else [result]:
        group.sort(key=lambda row: -row["x"])
        expected = list(accumulate(row["amount"] for row in group))
        assert [row["amount_running"] for row in group] == expected
        assert {row["amount_total"] for row in group} == {expected[-1]}


def test_duplicate_rows_in_skewed_group_are_numbered_across_partitions(many_slices):
    duplicates_df = many_slices.range(2_000).select(
        F.lit("hot").alias("group"), F.lit(1).alias("x")
    )
    numbered_rows = collect_rows(
        number_rows_within_groups(duplicates_df, ["group"], ["x"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert sorted(row["position"] for row in numbered_rows) == list(range(2_000))
    assert max(map(len, group_rows(numbered_rows, "task").values())) < 400


def test_limit_entities_keeps_all_rows_of_selected_entities(spark):
    df = create_local_table(spark, [(key,) for key in (3, 1, None, 2, 1, 3)], "key int")
    assert sorted(row["key"] for row in collect_rows(limit_entities(df, "key", 2))) == [
        1,
        1,
        2,
    ]
    assert sorted(
        row["key"] for row in collect_rows(limit_entities(df, "key", 1, tail=True))
    ) == [3, 3]


def test_all_groups_are_split_when_skewed_group_limit_is_exceeded(
    many_slices, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_HOT_GROUPS", 2)
    df = many_slices.range(320).withColumn("group", (F.col("id") / 100).cast("int"))
    numbered_rows = collect_rows(
        number_rows_within_groups(df, ["group"], ["id"], size="size")
    )
    assert sorted(
        (row["id"], row["position"], row["size"]) for row in numbered_rows
    ) == [(n, n % 100, 100 if n < 300 else 20) for n in range(320)]
