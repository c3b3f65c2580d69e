"""Tests for running aggregates over skewed groups that are too large for one task."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from duebook.operators.ordered import (
    SkewAwareGroups,
    preceding_max,
    group_sum,
    running_count,
    running_min,
    running_sum,
)
from duebook.session import TASK_ROWS_SETTING
from tests.compare import collect_rows

SCHEMA = "id long, key string, day date, text string, value decimal(18,2)"
EDGE_CASE_DATES = [None, date(1, 1, 2), date(1582, 10, 10)]


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    return [
        (
            row_id,
            rng.choice(["hot", None, ""] * 2 + [f"small{row_id // 9}"]),
            rng.choice([*EDGE_CASE_DATES, date(2025, 1, rng.randint(1, 4))]),
            rng.choice([None, "", 'a"\\\n\0', "😀", "￮"]),
            rng.choice([None, None, Decimal(rng.randint(-900, 900)) / 100]),
        )
        for row_id in range(400)
    ]


def nulls_first_key(values):
    return [(value is not None, value) for value in values]


def over(agg_func, group):
    values = [row[-1] for row in group if row[-1] is not None]
    return agg_func(values) if values else None


@pytest.mark.parametrize("descending", [False, True])
def test_skewed_aggregates_match_brute_force_with_ties_and_nulls(
    spark, rows, tiny_tasks, descending
):
    df = spark.createDataFrame(rows, SCHEMA)
    groups = SkewAwareGroups.of(df, ["key"], "id")
    assert len(groups.oversized) == 3
    aggregates = {
        "count": running_count(),
        "sum": running_sum("value"),
        "least": running_min("value"),
        "all": group_sum("value"),
    }
    result_df = groups.accumulate(
        df, ["day", "text"], descending=descending, **aggregates
    )

    def compute_expected(row):
        group = [other for other in rows if other[1] == row[1]]
        current_key = nulls_first_key(row[2:4])
        first_in_order = max if descending else min
        window = [
            r
            for r in group
            if first_in_order(current_key, key := nulls_first_key(r[2:4])) == key
        ]
        return (
            row[0],
            len(window),
            over(sum, window),
            over(min, window),
            over(sum, group),
        )

    assert result_df.columns == [*df.columns, *aggregates]
    assert collect_rows(result_df, "id", *aggregates) == list(
        map(compute_expected, rows)
    )


def test_aggregates_entire_table_as_single_group(spark, rows, tiny_tasks):
    df = spark.createDataFrame(rows, SCHEMA)
    result_df = SkewAwareGroups.single(df, "id").accumulate(
        df, ["id"], most=preceding_max("value")
    )
    assert collect_rows(result_df, "id", "most") == [
        (i, over(max, rows[:i])) for i in range(len(rows))
    ]


def test_empty_input_returns_empty_result(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert (
        SkewAwareGroups.single(df, "id")
        .accumulate(df, ["id"], count=running_count())
        .isEmpty()
    )


@pytest.mark.parametrize("order", ["id", "constant"])
def test_hot_key_is_spread_across_partitions_even_when_all_rows_tie(
    spark, configure, order
):
    configure(TASK_ROWS_SETTING, 2_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    df = spark.range(40_000).withColumns({"key": skewed_key, "constant": lit("same")})
    result_df = SkewAwareGroups.of(df, ["key"], "id").accumulate(
        df, [order], count=running_count()
    )
    partition_stats = (
        result_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("count"))
        .collect()
    )
    assert max(row[2] for row in partition_stats) == 20_000
    assert max(row[1] for row in partition_stats) < 40_000 / 5
