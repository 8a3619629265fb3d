from __future__ import annotations

import random
from itertools import accumulate

import pytest

from gridstats.operators.ordering import add_row_numbers, preview, add_running_totals
from tests.support import assert_same_rows, collect_rows, make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_row_numbers_are_consecutive_across_partitions(spark):
    keys = random.Random(2).sample(range(10**6), 2000)
    numbered_df = add_row_numbers(
        make_df(spark, "key BIGINT", zip(keys)), ["-key"], "place"
    )
    expected = [
        (key, row_number) for row_number, key in enumerate(sorted(keys, reverse=True))
    ]
    assert_same_rows(numbered_df, expected)


def test_running_totals_for_group_spanning_all_partitions(spark):
    rng = random.Random(3)
    amounts = {
        key: rng.choices(range(10**4), k=size)
        for key, size in ((1, 5), (2, 900), (3, 1))
    }
    rows = [
        (key, index, amount)
        for key in amounts
        for index, amount in enumerate(amounts[key])
    ]
    totals_df = add_running_totals(
        make_df(
            spark, "key BIGINT, turn BIGINT, amount BIGINT", rng.sample(rows, len(rows))
        ),
        ["key"],
        ["turn"],
        {"total": ("sum", "amount"), "least": ("min", "amount")},
    )
    expected = [
        (key, index, *metrics)
        for key, values in amounts.items()
        for index, metrics in enumerate(
            zip(values, accumulate(values), accumulate(values, min))
        )
    ]
    assert_same_rows(totals_df, expected)


def test_preview_returns_top_rows_with_row_numbers(spark):
    assert collect_rows(preview(spark.range(50), 2, ["id % 7", "-id"])) == [
        (1, 49),
        (2, 42),
    ]
