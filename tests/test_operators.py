"""Tests that skew-safe operators match their standard Spark equivalents and split skewed groups across partitions."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tests.support import assert_same_rows, get_physical_plan
from touchledger.operators import keyed
from touchledger.operators.components import connected_components
from touchledger.operators.ordered import (
    EARLIER,
    LATER,
    OVERALL,
    SLICE_COLUMN,
    OrderedGroups,
    with_row_number,
)
from touchledger.operators.quantiles import weighted_quantiles
from touchledger.operators.skew import (
    SPLITS_PER_PARTITION,
    SkewedGroups,
    explode_range,
    salted_join,
)

pytestmark = pytest.mark.usefixtures("split_groups")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3000 rows with two skewed keys: "hot" has a third of the rows, all with the same time, and "warm" a sixth."""
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 6 == 1, "warm")
        .otherwise((row_id % 500).cast("string"))
    )
    time = F.when(row_id % 3 == 0, 5).when(row_id % 11 > 0, row_id % 17)
    value = F.when(row_id % 7 > 0, row_id * 37 % 101 - 50)
    return spark.range(3000).select(
        key.alias("key"), time.alias("time"), "id", value.alias("value")
    )


def test_measures_match_standard_window_aggregates(skewed):
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    windows = {
        EARLIER: ordered_window.rowsBetween(Window.unboundedPreceding, -1),
        LATER: ordered_window.rowsBetween(1, Window.unboundedFollowing),
        OVERALL: Window.partitionBy("key"),
    }
    measures, expected = {}, {}
    for frame, window in windows.items():
        window_aggs = {"sum": F.coalesce(F.sum("value").over(window), F.lit(0))}
        window_aggs |= {
            "min": F.min("value").over(window),
            "max": F.max("value").over(window),
        }
        for agg_name, column in window_aggs.items():
            measures[f"{frame.value}_{agg_name}"] = getattr(frame, agg_name)("value")
            expected[f"{frame.value}_{agg_name}"] = column

    groups = OrderedGroups.of(skewed, ["key"], ["time", "id"])
    assert len(groups.heavy.pieces) == 2
    assert_same_rows(
        groups.annotate(**measures).rows.select("id", *measures),
        skewed.select("id", *expected.values()),
    )


def test_skewed_group_is_sliced_even_with_identical_timestamps(skewed):
    sliced_df = OrderedGroups.of(skewed, ["key"], ["time", "id"]).sliced
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 250
    )


def test_skewed_group_is_repartitioned_even_if_input_is_partitioned_by_key(skewed):
    numbered_df = with_row_number(
        skewed.repartition("key"), "place", ["id"], by=["key"]
    )
    assert f"hashpartitioning(key, {SLICE_COLUMN}" in get_physical_plan(numbered_df)


def test_skewed_group_count_is_bounded(spark):
    df = spark.range(20_000).select((F.col("id") % 400).alias("key"))
    skewed_groups = SkewedGroups.find(df, ["key"])
    assert len(skewed_groups.pieces) <= SPLITS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_global_row_numbers_are_consecutive_across_slices(skewed):
    numbered_df = with_row_number(skewed.select("id"), "place", ["id"])
    assert_same_rows(numbered_df, [(row_id, row_id + 1) for row_id in range(3000)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        pa.table({"key": ["hot", "hot", "2", "absent"], "label": [1, 2, 3, 4]})
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(skewed, skewed, ["key"], "full")


def test_explode_range_splits_long_range_across_partitions(skewed):
    skewed_groups = SkewedGroups.find(skewed, ["key"])
    exploded_df = explode_range(
        skewed.where("id = 3").select("key", "id"),
        "number",
        F.col("id"),
        F.lit(1000),
        skewed_groups,
    )
    assert_same_rows(exploded_df, [("hot", 3, number) for number in range(3, 1001)])
    assert "hashpartitioning(key, _start" in get_physical_plan(exploded_df)


def test_semi_join_keeps_exactly_the_matching_rows(spark, skewed):
    duplicate_keys_df = spark.range(2_500_000).select(F.lit("hot").alias("key"))
    assert_same_rows(
        keyed.semi_join_keys(skewed, duplicate_keys_df, ["key"]),
        skewed.where("key = 'hot'"),
    )


def test_semi_join_matches_int_keys_to_bigint_keys(skewed):
    int_keys_df = skewed.where("id < 5").select(F.col("id").cast("int"))
    assert keyed.semi_join_keys(skewed, int_keys_df, ["id"]).count() == 5
    hot_key_df = skewed.where("time = 5")
    assert_same_rows(
        keyed.semi_join_keys(
            skewed, hot_key_df.select(F.col("time").cast("int")), ["time"]
        ),
        hot_key_df,
    )


def test_weighted_median_is_lower_middle_value_for_even_total_weight(spark):
    df = spark.createDataFrame(
        pa.table({"key": [0, 0, 0, 1], "value": [1, 2, 9, 4], "weight": [1, 2, 3, 5]})
    )
    quantiles = weighted_quantiles(
        df, ["key"], "value", "weight", {"median": 0.5, "top": 1.0}
    )
    assert_same_rows(quantiles, [(0, 6, 2, 9), (1, 5, 4, 4)])


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(300, 500)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    edge_table = pa.table({"a": [a for a, _ in edges], "b": [b for _, b in edges]})
    expected = (
        [(node, 100) for node in chain]
        + [(node, 300) for node in (999, *range(300, 500))]
        + [(1, 1), (2, 1)]
    )
    assert_same_rows(connected_components(spark.createDataFrame(edge_table)), expected)
