"""Tests that a bounded sample matches the first rows of a full sort."""

import pytest

from tallyline.llm.sampling import sample_order, drawn


@pytest.mark.parametrize(
    "count, most", [(0, 5), (3, 5), (70, 3), (50_000, 1), (50_000, 400)]
)
def test_sample_matches_first_rows_in_sample_order(spark, count, most):
    df = spark.range(count, numPartitions=13)
    assert (
        drawn(df, "id", most).collect()
        == df.orderBy(*sample_order("id")).collect()[:most]
    )
