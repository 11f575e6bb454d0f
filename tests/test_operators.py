"""Tests comparing operators with brute-force results, on small tables forced into many slices."""

import random
from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    spark_partition_id,
    when,
)

from rollcall.functions.bitmaps import lowest_clear_bit
from rollcall.functions.names import normalize_name
from rollcall.operators.bloom import build_filter, probe_filter
from rollcall.operators.components import banded_components
from rollcall.operators.copies import deduplicate_within_batches
from rollcall.operators.id_sets import (
    ALL_ROWS,
    count_ids,
    pack_ids,
    pack_ranges,
    rank_ids,
    stretches,
    unpack_ids,
)
from rollcall.operators.joins import salted_lookup
from rollcall.operators.latest import keep_latest
from rollcall.operators.ordering import SLICE_COLUMN, OrderedGroups, add_running_total
from rollcall.operators.ranges import explode_range
from tests.support import LONG_MAX, LONG_MIN, to_multiset, column, make_df, make_ids_df

BOUNDARY_VALUES = [LONG_MIN, -(2**32), -65, -1, 0, 63, 1000, 2**31, LONG_MAX - 140]


@st.composite
def id_sets(draw):
    """Generate ids in contiguous ranges starting near bitmap word boundaries and int64 limits."""
    range_spec = st.tuples(
        st.sampled_from(BOUNDARY_VALUES), st.integers(0, 70), st.integers(1, 71)
    )
    ranges = draw(st.lists(range_spec, min_size=3, max_size=12))
    return sorted(
        {base + offset + n for base, offset, length in ranges for n in range(length)}
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(ids=id_sets())
def test_bitmap_id_sets(spark, sliced, ids):
    ids = sorted({*ids, LONG_MIN, LONG_MAX})
    bitmap_df = pack_ids(make_ids_df(spark, ids + ids[::3]))
    assert sorted(column(unpack_ids(bitmap_df), "id")) == ids

    ranked_df, num_ids = rank_ids(bitmap_df)
    assert num_ids == len(ids)
    assert sorted(ranked_df.collect()) == [
        (value, rank) for rank, value in enumerate(ids)
    ]

    runs = (
        [v for _, v in run] for _, run in groupby(enumerate(ids), lambda p: p[1] - p[0])
    )
    ranges_df = stretches(bitmap_df)
    assert sorted(ranges_df.collect()) == [(run[0], run[-1]) for run in runs]
    assert sorted(column(unpack_ids(pack_ranges(ranges_df)), "id")) == ids


def test_count_ids_counts_distinct_ids_per_group_and_condition(spark):
    rows = [
        ("a", 1, True),
        ("a", 1, False),
        ("a", 65, None),
        ("a", -1, True),
        (None, 1, False),
    ]
    df = make_df(spark, rows, "key string, id long, flag boolean")
    counts_df = count_ids(df, "key", every=ALL_ROWS, flagged=col("flag"))
    assert set(counts_df.collect()) == {("a", 3, 2), (None, 1, 0)}
    assert count_ids(df.limit(0), every=ALL_ROWS).collect() == [(0,)]


def test_lowest_clear_bit(spark):
    bitmap_df = make_df(
        spark, [(0,), (0b1011,), (LONG_MAX,), (LONG_MIN,), (-1,)], "bits long"
    )
    result_df = bitmap_df.select(lowest_clear_bit(col("bits")).alias("bit"))
    assert column(result_df, "bit") == [0, 2, 63, 0, None]


def test_explode_range_distributes_large_range_across_partitions(spark):
    ranges_df = make_df(
        spark, [(1, -5, 400_000), (2, 7, 7), (3, 9, 8)], "key int, low long, high long"
    )
    values_df = explode_range(ranges_df, "value", col("low"), col("high"))
    summary_df = values_df.groupBy("key").agg(
        count_distinct("value"), F.min("value"), F.max("value")
    )
    assert sorted(summary_df.collect()) == [(1, 400_006, -5, 400_000), (2, 1, 7, 7)]
    partition_sizes = column(values_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 400_007
    assert max(partition_sizes) < 400_007 / 6


def test_running_total(spark, sliced):
    weights = [random.Random(n).randrange(-5, 9) for n in range(500)]
    df = make_df(spark, list(enumerate(weights))[::-1], "place long, weight long")
    result_df, total = add_running_total(df, ["place"], "so_far", col("weight"))
    assert total == sum(weights)
    assert column(result_df.orderBy("place"), "so_far") == list(accumulate(weights))


@pytest.mark.parametrize("largest_group", [1, None])
def test_ordered_groups_with_a_hot_key(spark, sliced, largest_group):
    groups = {
        0: [4],
        1: list(range(0, 900, 3)),
        2: [1, 2],
        **{k: [k] for k in range(3, 60)},
    }
    df = make_df(
        spark,
        [(k, ts) for k, times in groups.items() for ts in times],
        "k long, at long",
    )
    ordered_groups = OrderedGroups.of(df, ["k"], ["at"], largest_group)
    if largest_group is None:
        assert (
            ordered_groups.table.where("k = 1").select(SLICE_COLUMN).distinct().count()
            > 3
        )

    result = (
        ordered_groups.where(col("at") % 100 < 60)
        .with_position("place")
        .with_neighbour("before", col("at"), -1)
        .with_neighbour("after", col("at"), 1)
    )
    expected = []
    for key, times in groups.items():
        padded = [None, *(ts for ts in times if ts % 100 < 60), None]
        positions = range(1, len(padded) - 1)
        expected += [
            (key, padded[n], n, padded[n - 1], padded[n + 1]) for n in positions
        ]
    assert (
        sorted(result.rows.select("k", "at", "place", "before", "after").collect())
        == expected
    )


def test_keep_latest_returns_one_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, 5, "old", "x"),
        (1, 6, None, "y"),
        (1, None, "z", "z"),
        (2, None, "only", None),
    ]
    df = make_df(spark, rows, "key int, at int, a string, b string")
    latest_df = keep_latest(df, ["key"], ["at"], "a", "b")
    assert sorted(latest_df.collect()) == [(1, None, "y"), (2, "only", None)]


def test_keep_latest_breaks_ties_deterministically(spark):
    rows = [(1, 5, None), (1, 5, [None]), (1, 5, [2, 1]), (1, 5, [2]), (1, 4, [9])]
    for input_rows in (rows, rows[::-1]):
        df = make_df(spark, input_rows, "key int, at int, photos array<int>")
        assert keep_latest(df, ["key"], ["at"], "photos").collect() == [(1, [2, 1])]


def test_batch_deduplication_keeps_all_keys_and_reduces_hot_key_duplicates(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 60_000, numPartitions=2).select(
        key.alias("key"), (-key).alias("value")
    )
    deduplicated = to_multiset(deduplicate_within_batches(df, "key"))
    assert deduplicated.keys() == to_multiset(df).keys()
    assert deduplicated[0, 0] <= 6


def test_salted_lookup_equals_a_left_join(spark, sliced):
    keys = ["hot"] * 300 + ["cold", "unknown", None]
    df = make_df(spark, enumerate(keys), "n long, key string")
    lookup_df = make_df(
        spark, [("hot", 1), ("cold", 2), ("unused", 3)], "key string, value int"
    )
    assert to_multiset(salted_lookup(df, lookup_df, ["key"], "n")) == to_multiset(
        df.join(lookup_df, "key", "left")
    )


def test_connected_components_across_all_block_levels(spark):
    rng = random.Random(5)
    centres = [0, 2**16, 2**32, 2**48, -(2**40), LONG_MAX - 500]
    ids = [centre + n for centre in centres for n in range(-300, 300)]
    edges = [(low, low + rng.randint(1, 24)) for low in ids if rng.random() < 0.6]
    edges += [(n, n + 1) for n in range(1000, 140_000)]

    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for low, high in edges:
        min_root, max_root = sorted((find_root(low), find_root(high)))
        parents[max_root] = min_root
    components_df = banded_components(make_df(spark, edges, "low long, high long"))
    assert sorted(to_multiset(components_df).elements()) == sorted(
        (node, find_root(node)) for node in list(parents)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    stored_df = spark.range(-20_000, 20_000).select((col("id") * 2).alias("id"))
    probed_df = probe_filter(
        build_filter(stored_df), spark.range(-40_000, 40_000), "maybe"
    )
    hit_counts = dict(
        probed_df.groupBy(col("id") % 2 == 0).agg(count_if("maybe")).collect()
    )
    assert hit_counts[True] == 40_000
    assert hit_counts[False] < 400


def test_normalize_name(spark):
    expected = {
        " RENÉ  ": "rené",
        "René": "rené",
        "Йо": "йо",
        "ΟΔΟΣ": "οδος",
        "İI": "i̇i",
        "\tA B ": "\ta b",
        None: None,
    }
    df = make_df(spark, [(name,) for name in expected], "name string")
    assert dict(df.select("name", normalize_name(col("name"))).collect()) == expected
