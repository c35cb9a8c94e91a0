from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from chartloom.operators import batches
from chartloom.operators.batches import sum_over_partitions, to_python
from chartloom.operators.signals import convolve_series
from chartloom.sources.tables import create_local_table


@pytest.mark.parametrize("collect_up_to", [batches.MAX_COLLECTED_NUMBERS, 0])
def test_sums_partition_results_via_collect_or_shuffle(
    spark, monkeypatch, collect_up_to
):
    monkeypatch.setattr(batches, "MAX_COLLECTED_NUMBERS", collect_up_to)
    values = np.arange(70_000.0)
    total = sum_over_partitions(
        spark.range(5, numPartitions=8),
        lambda record_batches: values * sum(batch.num_rows for batch in record_batches),
        len(values),
    )
    assert np.array_equal(total, 5 * values)


def test_convolution_with_stride_and_padding(spark):
    signals_df = create_local_table(
        spark, [(1, [1, 2, 3, 4]), (2, []), (3, None)], "id int, x array<smallint>"
    )
    responses_df = convolve_series(
        signals_df, "x", [[1, 0, -1], [2]], stride=2, padding=1
    )
    assert {
        (row["id"], row["kernel_no"]): row["response"] for row in responses_df.collect()
    } == {
        (1, 0): [-2.0, -2.0],
        (1, 1): [0.0, 4.0, 8.0],
        (2, 0): [],
        (2, 1): [0.0],
    }


def test_to_python_matches_arrow_for_nested_columns():
    event = {"code": "0389", "time": datetime(2301, 1, 1, 0, 0, 0, 1), "priority": 1}
    visits = pa.array(
        [[event], None, [], [None, dict.fromkeys(event), event], [event, event]]
    )
    for array in (visits, visits.slice(1, 3)):
        assert to_python(array) == array.to_pylist()
    attributes = pa.array(
        [[("ward", "A")], None, []], pa.map_(pa.string(), pa.string())
    )
    assert to_python(attributes) == [{"ward": "A"}, None, {}]
