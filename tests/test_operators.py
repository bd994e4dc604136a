"""Tests comparing the operators with brute-force Python on skewed data, where one key has about half the rows."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.comparing import assert_tables_equal, to_normalized_rows
from tests.made_up import at
from wardlake.operators import joins, sparse_joins
from wardlake.operators.components import connected_components, with_min_node
from wardlake.operators.cooccurrence import count_cooccurrences
from wardlake.operators.joins import fits_broadcast, lookup
from wardlake.operators.keys import MAX_SURROGATE_KEY, with_dense_keys
from wardlake.operators.skew import find_hot_keys
from wardlake.operators.sparse_joins import (
    flag_missing_keys,
    sparse_semi_join,
    sparse_lookup,
)
from wardlake.operators.timelines import (
    LEAST,
    SUM,
    merge_periods,
    with_event_aggregates,
)
from wardlake.operators.versions import get_latest_records, flag_latest_records


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def generate_skewed_keys(rng: random.Random, count: int) -> list[str]:
    return [
        "hot" if rng.random() < 0.5 else f"k{rng.randrange(count // 4)}"
        for _ in range(count)
    ]


def nulls_lowest(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup, sparse_lookup])
def test_lookups_match_native_join(spark, at_any_size, chance, monkeypatch, join, how):
    # Undersize the Bloom filter so that it produces many false positives.
    monkeypatch.setattr(sparse_joins, "FILTER_WORDS", 1)
    keys = [*generate_skewed_keys(chance, 200), *[None] * 30, *["unknown"] * 30]
    df = spark.createDataFrame(
        list(zip(keys, range(len(keys)))), "key string, number int"
    )
    lookup_df = spark.range(30).selectExpr(
        "if(id = 0, 'hot', concat('k', id)) AS key", "id AS value"
    )
    assert_tables_equal(
        join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_spreads_duplicate_hot_key_rows_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 > 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).toDF("key")
    assert max_partition_fraction(df.join(lookup_df, "key")) > 0.66
    assert max_partition_fraction(lookup(df, lookup_df, "key")) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_narrow_lookup_scales_partition_count_with_table_size(
    spark, as_if_large, chance, monkeypatch, how
):
    monkeypatch.setattr(joins, "HASHED_ROWS_PER_TASK", 5)
    keys = [*generate_skewed_keys(chance, 200), *[None] * 30, *["unknown"] * 30]
    df = spark.createDataFrame(
        list(zip(keys, range(len(keys)))), "key string, number int"
    )
    lookup_df = spark.range(30).selectExpr(
        "if(id = 0, 'hot', concat('k', id)) AS key", "id AS value"
    )
    result_df = lookup(df, lookup_df, "key", how, narrow=True)
    assert_tables_equal(result_df, df.join(lookup_df, "key", how))
    assert result_df.rdd.getNumPartitions() >= 6


def test_only_tables_within_the_threshold_are_broadcast(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**9))


def test_uniform_distribution_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(100_000), ["id"]) is None


def test_sparse_semi_join_and_missing_key_flags(spark, at_any_size):
    df = spark.range(20).selectExpr("nullif(id % 10, 0) AS key", "id")
    keys_df = spark.range(9, 30).toDF("key")
    assert to_normalized_rows(sparse_semi_join(df, keys_df, "key")) == [(9, 9), (9, 19)]
    flagged_df = flag_missing_keys(df, keys_df, "key", "missing", df)
    assert_tables_equal(flagged_df, df.withColumn("missing", expr("id NOT IN (9, 19)")))


def test_sparse_lookup_filters_most_unmatched_rows_before_shuffle(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sparse_joins, "lookup", lambda df, *args, **kwargs: df)
    assert (
        2_000
        <= sparse_lookup(
            spark.range(200_000), spark.range(0, 10**7, 100), ["id"]
        ).count()
        <= 2_050
    )


def test_latest_record_is_highest_version_with_nulls_lowest(spark, at_any_size, chance):
    versions = [
        (key, chance.choice([None, 1, 2]), chance.choice([None, "a", "é"]))
        for key in generate_skewed_keys(chance, 200)
    ]
    expected = sorted(
        {row[0]: row for row in sorted(versions, key=nulls_lowest)}.values()
    )
    df = spark.createDataFrame(versions, "key string, first int, second string")

    assert (
        to_normalized_rows(get_latest_records(df, ["key"], ["first", "second"]))
        == expected
    )
    assert to_normalized_rows(
        get_latest_records(df, ["key"], ["first", "second"], keep=["second"])
    ) == [row[::2] for row in expected]
    flagged_df = flag_latest_records(df, ["key"], ["first", "second"], "wins")
    assert to_normalized_rows(flagged_df.filter("wins").drop("wins")) == expected
    assert_tables_equal(flagged_df.drop("wins"), df)


def test_dense_keys_follow_code_point_order(spark, at_any_size, chance):
    names = [*[f"{chance.random()}" for _ in range(500)], "", " ", "Z", "a", "￮", "😀"]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    keyed_df = with_dense_keys(df, ["name"], "key", first=10)
    assert to_normalized_rows(keyed_df) == [
        (name, key) for key, name in enumerate(sorted(names), start=10)
    ]


def test_dense_keys_raise_on_overflow(spark):
    assert to_normalized_rows(
        with_dense_keys(spark.range(1), ["id"], "key", first=MAX_SURROGATE_KEY)
    ) == [(0, MAX_SURROGATE_KEY)]
    with pytest.raises(OverflowError):
        with_dense_keys(spark.range(2), ["id"], "key", first=MAX_SURROGATE_KEY)


@pytest.mark.parametrize("later", [False, True])
def test_aggregates_events_strictly_before_or_after_each_row(
    spark, at_any_size, chance, later
):
    def generate_timestamped_keys(count: int) -> list[tuple]:
        keys = generate_skewed_keys(chance, count)
        return [
            (key, at("1969-12-25") + timedelta(hours=6 * chance.randrange(60)))
            for key in keys
        ]

    rows, events = generate_timestamped_keys(120), [
        (*event, amount := chance.randrange(9), amount)
        for event in generate_timestamped_keys(120)
    ]
    expected = []
    for key, row_time in rows:
        amounts = [
            amount
            for event_key, event_time, amount, _ in events
            if event_key == key
            and (event_time > row_time if later else event_time < row_time)
        ]
        expected.append(
            (
                key,
                row_time,
                sum(amounts) if amounts else None,
                min(amounts, default=None),
            )
        )

    df = spark.createDataFrame(rows, "key string, instant timestamp")
    events_df = spark.createDataFrame(
        events, "key string, seen timestamp, total bigint, least bigint"
    )
    aggregates = {"total": SUM, "least": LEAST}
    is_hot = find_hot_keys(df, ["key"])
    result_df = with_event_aggregates(
        df,
        events_df,
        ["key"],
        row_time="instant",
        event_time="seen",
        values=aggregates,
        is_hot=is_hot,
        later=later,
    )
    assert to_normalized_rows(result_df) == sorted(expected)


def test_event_burst_aggregates_across_fine_and_coarse_time_buckets(spark, as_if_large):
    # Both the fine and the coarse time buckets have a boundary at the Unix epoch.
    timestamps = [
        at("1969-12-31 23:59:30") + timedelta(milliseconds=250 * step)
        for step in range(240)
    ]
    df = spark.createDataFrame(
        [("hot", timestamp) for timestamp in timestamps],
        "key string, instant timestamp",
    )
    events_df = df.withColumn("total", lit(1))
    is_hot = find_hot_keys(df, ["key"])
    result_df = with_event_aggregates(
        df,
        events_df,
        ["key"],
        row_time="instant",
        event_time="instant",
        values={"total": SUM},
        is_hot=is_hot,
    )
    assert to_normalized_rows(result_df) == [
        ("hot", timestamp, prior_count or None)
        for prior_count, timestamp in enumerate(timestamps)
    ]


def test_merges_overlapping_or_adjacent_periods(spark, at_any_size, chance):
    periods = [("hot", at("2020-07-01"), None), ("k1", at("2020-01-20"), None)]
    for key in generate_skewed_keys(chance, 240):
        start = at("2020-01-01") + timedelta(hours=6 * chance.randrange(800))
        periods.append(
            (key, start, start + timedelta(hours=6 * chance.choice([0, 1, 2, 5, 20])))
        )

    open_end, merged = at("9999-01-01"), []
    for key, start, stop in sorted(
        (key, start, stop or open_end) for key, start, stop in periods
    ):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1][2:] = max(merged[-1][2], stop), merged[-1][3] + 1
        else:
            merged.append([key, start, stop, 1])

    df = spark.createDataFrame(
        periods, "key string, start timestamp, stop timestamp"
    ).withColumn("parts", lit(1))
    result_df = merge_periods(
        df, ["key"], "start", "stop", ["parts"], find_hot_keys(df, ["key"])
    )
    assert to_normalized_rows(result_df) == [
        (*key_and_start, None if stop == open_end else stop, period_count)
        for *key_and_start, stop, period_count in merged
    ]


def test_with_min_node_links_each_group_to_its_smallest_node(spark, at_any_size):
    df = spark.createDataFrame(
        [("big", node) for node in range(5, 55)] + [("alone", 1)] * 2,
        "key string, node int",
    )
    assert to_normalized_rows(with_min_node(df, ["key"], "node")) == [
        ("big", node, 5) for node in range(5, 55)
    ]


def test_connected_components_of_chain_star_and_cycle_graphs(spark, at_any_size):
    chain = [(node, node + 1) for node in range(150)]
    star = [(node, 200) for node in range(201, 260)]
    cycle = [(300, 301), (301, 302), (302, 300), (301, 300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, (400, 400)], "one int, other int"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert to_normalized_rows(components_df.drop("component")) == [
        (0, 150, 151),
        (200, 259, 60),
        (300, 302, 3),
    ]


def test_cooccurrence_counts_match_brute_force(spark, configure, at_any_size, chance):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    entries = [
        (basket, chance.choice([*"abcdefg", "é", "😀", "", None]))
        for basket in generate_skewed_keys(chance, 1_600)
    ]
    expected = Counter()
    for basket in {basket for basket, _ in entries}:
        items = {
            item
            for item_basket, item in entries
            if item_basket == basket and item is not None
        }
        expected.update(combinations_with_replacement(sorted(items), 2))

    counts_df = count_cooccurrences(
        spark.createDataFrame(entries, "basket string, item string"), "basket", "item"
    )
    assert to_normalized_rows(counts_df) == sorted(
        (*pair, basket_count) for pair, basket_count in expected.items()
    )
