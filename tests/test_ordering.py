"""Verify that skew-aware operators match standard window functions and joins."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, table_to_rows
from tests.rows import FORCE_LARGE_DATA_CONFIG, to_dataframe
from tickloom.operators import ordering
from tickloom.operators.components import connected_components
from tickloom.operators.joins import fits_broadcast, join_lookup
from tickloom.session import temporary_settings


@pytest.fixture
def rows(spark):
    rng = random.Random(5)
    keys = ["hot"] * 6 + ["a", "z", None]
    values = [None, *range(20)]
    rows = [
        (rng.choice(keys), position, rng.choice(values))
        for position in range(-300, 300, 2)
    ]
    return to_dataframe(spark, "key string, at long, value long", rows)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_match_window_function(rows, keys, either_size):
    order_by = [F.desc_nulls_last("value"), "at"]
    partition_window = Window.partitionBy(*keys)
    row_number = F.row_number().over(partition_window.orderBy(*order_by))
    expected_df = rows.select("*", row_number, F.count("*").over(partition_window))
    assert_same_rows(
        ordering.with_row_number(rows, keys, order_by, size="size"), expected_df
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates(rows, keys, either_size):
    partition_window = Window.partitionBy(*keys)
    preceding_window = partition_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.select(
        "*",
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.min("value").over(partition_window),
    )
    preceding_aggs = {
        "sum": ordering.total("value"),
        "top": ordering.running_max("value"),
    }
    overall_aggs = {"bottom": ordering.running_min("value")}
    assert_same_rows(
        ordering.with_running_aggregates(
            rows, keys, ["at"], preceding_aggs, overall_aggs
        ),
        expected_df,
    )


def test_range_window_spans_block_boundaries(rows):
    def build_aggs(window):
        return {"sum": F.sum("value").over(window.rangeBetween(-25, 6))}

    result_df = ordering.with_range_window(
        rows, ["key"], "at", build_aggs, block_size=10, before=25, after=6
    )
    assert_same_rows(
        result_df, rows.withColumns(build_aggs(Window.partitionBy("key").orderBy("at")))
    )


def test_merges_intervals_across_block_boundaries(spark):
    rng = random.Random(2)
    starts = sorted(rng.randrange(-500, 500) for _ in range(90))
    intervals = [
        ("a", start, start + rng.choice([0, 0, 0, 2, 5, 45]), 1) for start in starts
    ]
    expected = []
    for _, start, end, count in intervals:
        if expected and start - expected[-1][2] <= 4:
            _, start, previous_end, previous_count = expected.pop()
            end = max(end, previous_end)
            count = count + previous_count
        expected.append(("a", start, end, count))
    intervals_df = to_dataframe(
        spark, "key string, first long, last long, n long", intervals
    )
    merged_df = ordering.merge_intervals(
        intervals_df, ["key"], "first", "last", 4, 20, {"n": F.sum}
    )
    assert_same_rows(merged_df, expected)


def test_hot_key_is_detected_and_distributed_evenly(spark, rows):
    assert not ordering.has_hot_key(rows, ["key"])
    with temporary_settings(
        spark, FORCE_LARGE_DATA_CONFIG | {"spark.sql.adaptive.enabled": "false"}
    ):
        assert ordering.has_hot_key(rows, ["key"]) and not ordering.has_hot_key(
            rows, ["at"]
        )
        blocks_df = ordering.sort_into_blocks(rows, ["key", "at"])
    assert (
        max(size for _, size in table_to_rows(blocks_df.groupBy("_block").count()))
        < 150
    )


def test_row_numbers_are_stable_across_task_retries(spark, rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failed on purpose")

    with temporary_settings(spark, FORCE_LARGE_DATA_CONFIG):
        flaky_df = rows.coalesce(2).mapInArrow(fail_first_attempt, rows.schema)
        numbered_df = ordering.with_row_number(flaky_df, ["key"], ["at"])
    assert_same_rows(numbered_df, ordering.with_row_number(rows, ["key"], ["at"]))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, rows, how, either_size):
    lookup_df = to_dataframe(
        spark, "key string, name string", [("hot", "H"), ("a", "A"), ("b", "B")]
    )
    assert_same_rows(
        join_lookup(rows, lookup_df, ["key"], "at", how),
        rows.join(lookup_df, "key", how),
    )


def test_broadcast_eligibility_depends_on_size_in_bytes(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        spark.range(1000).select(F.repeat(F.lit("x"), 10**5).alias("text"))
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(4).sample(range(60), 60)
    chains = nodes[:45], nodes[45:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = connected_components(
        to_dataframe(spark, "a int, b int", [*edges, (99, 99)])
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(components_df, expected)
