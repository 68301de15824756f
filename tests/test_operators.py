"""Check that skew-tolerant operators match the equivalent window function, join or reference algorithm."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lag,
    lit,
    nullif,
    row_number,
    spark_partition_id,
)

from tests import brute_force
from tests.support import assert_rows_equal
from tollbook.operators import graphs, joins, page_rank
from tollbook.operators.floods import route_skewed_keys
from tollbook.operators.joins import (
    semi_join,
    skew_join,
    salted_join,
    with_group_totals,
)
from tollbook.operators.ordered import (
    with_quantile_blocks,
    with_global_row_number,
    with_lag,
    with_running_aggregates,
    with_sliding_sums,
)
from tollbook.operators.percentiles import exact_percentiles
from tollbook.operators.sessions import merge_sessions


def time_ordered_window():
    return Window.partitionBy("key").orderBy("epoch_second")


@pytest.fixture(scope="module")
def rows(spark):
    """Rows with unique (key, second) pairs spanning a block boundary, including a hot key and a null key."""
    rng = random.Random(7)
    keys = ["hot"] * 5 + ["a", "b", None]
    values = {
        (rng.choice(keys), 86_400 + rng.randrange(-400, 400)): rng.randrange(-5, 9)
        for _ in range(900)
    }
    data = [(*key_and_second, value) for key_and_second, value in values.items()] + [
        ("lone", 0, 1)
    ]
    return spark.createDataFrame(data, "key string, epoch_second bigint, value bigint")


@pytest.mark.parametrize("width", [1, 7, 10**6])
def test_running_aggregates_match_window(rows, width):
    value = nullif(col("value"), lit(0))
    block = floor(col("epoch_second") / width)
    result = with_running_aggregates(
        rows,
        ["key"],
        block,
        ["epoch_second"],
        total=(F.sum, value),
        peak=(F.max, value),
    )
    assert_rows_equal(
        result,
        rows.select(
            "*",
            F.sum(value).over(time_ordered_window()),
            F.max(value).over(time_ordered_window()),
        ).collect(),
    )


@pytest.mark.parametrize("width", [1, 7, 10**6])
def test_lag_matches_window(rows, width):
    result = with_lag(
        rows,
        ["key"],
        floor(col("epoch_second") / width),
        ["epoch_second"],
        before="value",
    )
    assert_rows_equal(
        result, rows.select("*", lag("value").over(time_ordered_window())).collect()
    )


@pytest.mark.parametrize(("ahead", "frame"), [(False, (-59, 0)), (True, (0, 59))])
def test_sliding_sums_match_window(rows, ahead, frame):
    expected = rows.select(
        "*", F.sum("value").over(time_ordered_window().rangeBetween(*frame))
    )
    assert_rows_equal(
        with_sliding_sums(rows, ["key"], ahead, total=("value", 60)), expected.collect()
    )


def test_global_row_number_is_consecutive_when_ties_span_partitions(spark, rows):
    order = [desc("value"), "key", "epoch_second"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = with_global_row_number(rows, order, total=(F.sum, col("value")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranked_df.inputFiles()) > 1
    window = Window.orderBy(*order)
    assert_rows_equal(
        ranked_df,
        rows.select(
            "*", row_number().over(window), F.sum("value").over(window)
        ).collect(),
    )


def test_quantile_blocks_preserve_order_and_split_skewed_range(spark):
    timestamps_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 5000 + id / 1e6, id) AS ts"
    )
    blocks_df = (
        with_quantile_blocks(timestamps_df, col("ts"))
        .groupBy("block")
        .agg(F.min("ts"), F.max("ts"), count("*"))
    )
    _, starts, ends, sizes = zip(*sorted(blocks_df.collect()))
    assert all(end < next_start for end, next_start in zip(ends, starts[1:]))
    assert max(sizes) <= 30_000 / 2 / spark.sparkContext.defaultParallelism


def test_semi_join_matches_left_semi_join(rows):
    right_df = rows.filter("value > 6")
    expected = rows.join(right_df, ["key", "value"], "left_semi").select(*rows.columns)
    assert_rows_equal(semi_join(rows, right_df, ["key", "value"]), expected.collect())


def test_group_totals_match_window(rows):
    non_null_df = rows.dropna()
    result = with_group_totals(
        non_null_df, ["key"], "epoch_second", total=(F.sum, col("value"))
    )
    assert_rows_equal(
        result,
        non_null_df.select(
            "*", F.sum("value").over(Window.partitionBy("key"))
        ).collect(),
    )


def test_salted_join_matches_plain_join_and_distributes_hot_key(rows):
    left_df = rows.select("key", "value").distinct()
    right_df = rows.select("key", "epoch_second")
    joined_df = salted_join(left_df, right_df, ["key"], tile_rows=20)
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())
    assert (
        joined_df.select("key", spark_partition_id())
        .distinct()
        .filter("key = 'hot'")
        .count()
        > 4
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE so Spark does not mitigate skew itself."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for setting in settings.items():
        spark.conf.set(*setting)
    yield
    for setting in settings:
        spark.conf.unset(setting)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_keys", [10, 1000])
def test_skew_join_matches_plain_join_and_keeps_hot_keys_distributed(
    spark, plain_shuffles, monkeypatch, how, hot_keys
):
    monkeypatch.setattr(joins, "_HOT_KEYS", hot_keys)
    # A quarter of the rows each: a matched hot key, an unmatched hot key, null keys and unique keys.
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    skewed_df = spark.range(4000, numPartitions=8).selectExpr("id", key_expr)
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS entry")
    joined_df = skew_join(skewed_df, lookup_df, "key", how)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    # No output partition exceeds the input partition size; shuffling a hot key would produce one twice as large.
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 4000 / 8
    )


def test_exact_percentiles(spark):
    rng = random.Random(8)
    groups = {
        "close": [2**60 + rng.randrange(50) for _ in range(300)],
        "spread": [
            int(rng.choice([-1, 0, 1]) * 2 ** rng.uniform(0, 62)) for _ in range(700)
        ],
        "extremes": [-(2**63), 2**63 - 1],
        None: [5],
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v bigint",
    )
    percentiles = {"p1": 1, "p7": 7, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_percentiles(df, ["key"], "v", lit(1), **percentiles), expected
    )


def test_merge_sessions_merges_nested_intervals(spark):
    intervals = [
        ("u", 0, 500, 1),
        ("u", 20, 30, 1),
        ("u", 510, 510, 1),
        ("u", 521, 521, 1),
        ("v", 515, 515, 1),
    ]
    df = spark.createDataFrame(
        intervals, "key string, start_second bigint, end_second bigint, n bigint"
    )
    assert_rows_equal(
        merge_sessions(df, ["key"], 10, ["n"]),
        [("u", 0, 510, 3), ("u", 521, 521, 1), ("v", 515, 515, 1)],
    )


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(9)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(200, 300)),
        (7000, 7000),
        (chain[0], chain[1]),
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    expected = [
        (node, min(component))
        for component in brute_force.find_components(edges)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        graphs.connected_components(
            spark.createDataFrame(edges, "source int, target int")
        ),
        expected,
    )


def test_hop_distances_have_no_depth_limit(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_LAYERS_PER_UNION", 4)
    edges = [(n + 1, n) for n in range(14)] + [
        (0, 3),
        (3, 0),
        (5, 7),
        (4, 4),
        (20, 21),
        (30, 31),
    ]
    seeds = [0, 21, 40]
    distances_df = graphs.compute_hop_distances(
        spark.createDataFrame(edges, "source int, target int"),
        spark.createDataFrame(zip(seeds), "node int"),
    )
    assert_rows_equal(distances_df, brute_force.hop_distances(edges, seeds).items())


def test_page_rank_on_long_chain_where_acceleration_helps_little(spark):
    edges = (
        [(n, n + 1, 1) for n in range(60)]
        + [(n, 0, 1) for n in range(100, 400)]
        + [(60, 60, 1), (3, 4, 2)]
    )
    scores_df = page_rank.page_rank(
        spark.createDataFrame(edges, "source int, target int, weight int")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.exact_page_rank(edges), rel=0.01
    )


def test_page_rank_with_sharded_hub_dangling_nodes_and_rank_sink(spark, monkeypatch):
    monkeypatch.setattr(page_rank, "_EDGES_PER_SHARD", 8)
    edges = (
        [(0, n, n) for n in range(1, 40)]
        + [(n, n + 1, 1) for n in range(20, 41)]
        + [(41, 40, 3), (5, 0, 2)]
    )
    scores_df = page_rank.page_rank(
        spark.createDataFrame(edges, "source int, target int, weight int")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.exact_page_rank(edges), rel=0.01
    )


def test_route_skewed_keys_reroutes_only_hot_keys_and_preserves_rows(spark):
    def make_counter(step):
        return (
            lambda branch_df: branch_df.groupBy("key")
            .count()
            .withColumn("step", lit(step))
        )

    df = spark.createDataFrame(
        [("large",)] * 5000 + [(None,)] * 5000 + [("small",)] * 7, "key string"
    )
    original_conf = spark.conf.getAll
    result = route_skewed_keys(
        df, ["key"], usual=make_counter("usual"), flooded=make_counter("flooded")
    )
    assert_rows_equal(
        result,
        [("large", 5000, "flooded"), (None, 5000, "usual"), ("small", 7, "usual")],
    )
    assert spark.conf.getAll == original_conf
