import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from swipelake.operators import graph, sampling
from swipelake.operators.joins import BROADCAST_SETTING, Lookup, join_lookup
from swipelake.operators.sampling import stratified_sample
from swipelake.operators.sequences import (
    add_sequence_numbers,
    add_lookback_columns,
    trailing_sum,
)
from swipelake.operators.similarity import find_fuzzy_matches
from tests import brute_force
from tests.builders import make_df, get_physical_plan
from tests.comparison import assert_same_rows, collect_rows

MEMBERSHIP_SCHEMA = "node string, link string"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 1000)
    return spark.range(0, 20_000, 1, 16).select("id", key.alias("key"))


@pytest.fixture
def labels(spark):
    return spark.range(600).select(F.col("id").alias("key"), F.hex("id").alias("label"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, labels, nothing_fits_broadcast, how):
    joined_df = join_lookup(skewed, labels, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(labels, "key", how))


def test_salted_join_distributes_hot_key(spark, skewed, labels, nothing_fits_broadcast):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = join_lookup(skewed, labels, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = Counter(
            task
            for key, task in collect_rows(joined_df.select("key", "task"))
            if key == 0
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_broadcast_depends_on_measured_bytes(spark, labels):
    spark.conf.set(BROADCAST_SETTING, "100000")
    try:
        assert Lookup(labels, ["key"]).fits_broadcast
        wide_lookup = Lookup(
            labels.withColumn("label", F.repeat("label", 500)), ["key"]
        )
        assert not wide_lookup.fits_broadcast

        few_keys_df = spark.range(100).select((F.col("id") % 3).alias("key"))
        filtered_lookup = wide_lookup.narrowed_to(few_keys_df)
        assert filtered_lookup.fits_broadcast
        assert_same_rows(
            filtered_lookup.join(few_keys_df), wide_lookup.join(few_keys_df)
        )
    finally:
        spark.conf.unset(BROADCAST_SETTING)


@pytest.mark.parametrize("key_count", [0, 3, 600])
def test_small_key_set_is_pushed_down_to_scan(spark, skewed, root, key_count):
    skewed.write.parquet(root)
    key_lookup = Lookup(spark.range(key_count).toDF("key"), ["key"])
    selected_df = key_lookup.select_from(spark.read.parquet(root))
    assert_same_rows(selected_df, skewed.filter(F.col("key") < key_count))
    assert ("PushedFilters: [In(key" in get_physical_plan(selected_df)) == (
        key_count == 3
    )


def test_blockwise_sequence_numbers_match_single_window(skewed):
    weighted_df = skewed.withColumn("weight", F.col("id") % 3)
    block = F.floor(F.col("id") / 700)
    numbered_df = add_sequence_numbers(
        weighted_df, ["key"], ["id"], block, carry=["id"], weight="weight"
    )
    window = Window.partitionBy("key")
    assert_same_rows(
        numbered_df.select(
            "id", "position", "group_size", F.col("previous.id").alias("before")
        ),
        weighted_df.select(
            "id",
            F.sum("weight").over(window.orderBy("id")),
            F.sum("weight").over(window),
            F.lag("id").over(window.orderBy("id")),
        ),
    )


def test_time_bucketed_lookback_matches_single_window(skewed):
    lookback = 100_000
    events_df = skewed.withColumn("clock", F.col("id") * 250 - 1_000_000)
    result_df = add_lookback_columns(
        events_df,
        ["key"],
        F.col("clock"),
        lookback,
        lambda w: {"recent": trailing_sum("id", w, lookback)},
    )
    window = Window.partitionBy("key").orderBy("clock").rangeBetween(1 - lookback, 0)
    assert_same_rows(
        result_df, events_df.withColumn("recent", F.sum("id").over(window))
    )


def test_fuzzy_match_finds_all_pairs_within_two_edits(spark):
    rng = random.Random(7)
    alphabet = "ab é😀"
    targets = {"".join(rng.choices(alphabet, k=rng.randrange(20))) for _ in range(120)}

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    probes = {add_typos(target) for target in sorted(targets) for _ in range(8)}
    scored_pairs = (
        (probe, target, brute_force.edit_distance(probe, target))
        for probe in probes
        for target in targets
        if abs(len(probe) - len(target)) <= 2
    )
    matches_df = find_fuzzy_matches(
        *(make_df(spark, zip(texts), "text string") for texts in (probes, targets))
    )
    assert_same_rows(matches_df, [pair for pair in scored_pairs if pair[2] <= 2])


def test_sample_has_exact_sizes_and_ignores_input_order(spark):
    sizes = {"one": 1, "hundred": 100, "more": 101, None: 2500}
    rows = [(stratum, str(i)) for stratum, size in sizes.items() for i in range(size)]

    def draw_sample(rows, seed):
        df = make_df(spark, rows, "stratum string, value string")
        return set(
            collect_rows(stratified_sample(df, ["stratum"], one_in=100, seed=seed))
        )

    sample = draw_sample(rows, seed=1)
    assert_same_rows(
        [row[:3] for row in sample],
        [
            (n + 1, size, name)
            for name, size in sizes.items()
            for n in range(math.ceil(size / 100))
        ],
    )
    assert len({row[2:] for row in sample} & set(rows)) == len(sample)
    assert sample == draw_sample(rows[::-1], seed=1) != draw_sample(rows, seed=2)


def test_duplicate_rows_are_sampled_independently(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_CHUNK", 999)
    value = F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string"))
    df = spark.range(60_000).select(F.lit("all").alias("stratum"), value.alias("value"))
    sample = collect_rows(stratified_sample(df, ["stratum"], one_in=100))
    assert len(sample) == 600 and {row[1] for row in sample} == {60_000}
    assert 150 < sum(row[3] == "copy" for row in sample) < 250


def test_early_rejection_does_not_change_sample(spark, monkeypatch):
    # Each row appears between one and nine times.
    copy_index = F.explode(F.sequence(F.lit(0), F.col("id") % 9))
    df = (
        spark.range(20_000)
        .select(F.hex(F.col("id") % 2), F.hex("id"), copy_index)
        .drop("col")
    )
    df = df.toDF("stratum", "value")
    sample = collect_rows(stratified_sample(df, ["stratum"], one_in=100))

    monkeypatch.setattr(sampling, "_cutoff", lambda *_: F.lit(1.0))
    assert_same_rows(stratified_sample(df, ["stratum"], one_in=100), sample)


def make_edge_case_memberships(chain: int) -> list[tuple[str, str]]:
    """Build (node, link) pairs: a shuffled chain, a hub, a high-degree node and an isolated node."""
    chain_nodes = random.Random(3).sample(
        [f"n{i}" for i in range(chain + 1)], chain + 1
    )
    return [
        *(
            (chain_nodes[link + offset], f"chain{link}")
            for link in range(chain)
            for offset in (0, 1)
        ),
        *((f"member{i}", "hub") for i in range(300)),
        *((node, f"spoke{i}") for i in range(50) for node in ("member7", f"far{i}")),
        *[("alone", "own")] * 2,
    ]


@pytest.mark.parametrize(
    "chain, fixtures", [(1500, []), (12, ["nothing_fits_broadcast"])]
)
def test_connected_components_converge_on_long_chains(spark, request, chain, fixtures):
    for fixture in fixtures:
        request.getfixturevalue(fixture)
    memberships = make_edge_case_memberships(chain)
    adjacency = brute_force.build_adjacency(memberships)
    labels = dict(
        collect_rows(
            graph.connected_components(make_df(spark, memberships, MEMBERSHIP_SCHEMA))
        )
    )
    assert labels.keys() == adjacency.keys() - {"alone"}
    for component in set(labels.values()):
        members = {node for node, label in labels.items() if label == component}
        assert members == brute_force.shortest_path_lengths(component, adjacency).keys()


def test_nearest_source_search_traverses_full_chain_and_breaks_ties_by_name(spark):
    memberships = make_edge_case_memberships(chain=48)
    sources = [
        memberships[0][0],
        memberships[23][0],
        "far3",
        "far20",
        "alone",
        "unknown",
    ]
    adjacency = brute_force.build_adjacency(memberships)
    nearest_by_node = {}
    for source in sources:
        for node, hops in brute_force.shortest_path_lengths(source, adjacency).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, source)), (hops, source)
            )
    result_df = graph.find_nearest_sources(
        make_df(spark, memberships, MEMBERSHIP_SCHEMA),
        make_df(spark, zip(sources), "node string"),
    )
    assert_same_rows(
        result_df, [(node, *nearest) for node, nearest in nearest_by_node.items()]
    )


@pytest.mark.parametrize("iterations", [1, 4, 5])
def test_pagerank_with_sharded_nodes_matches_brute_force(
    spark, monkeypatch, iterations
):
    monkeypatch.setattr(graph, "_LINKS_PER_SHARD", 7)
    memberships = make_edge_case_memberships(chain=12)
    seeds = {"member7", "n3", "unknown"}
    pairs_df = make_df(spark, memberships, MEMBERSHIP_SCHEMA)
    seeds_df = make_df(spark, zip(seeds), "node string")
    scores_df = graph.compute_link_pagerank(pairs_df, seeds_df, iterations, 0.2)
    assert_same_rows(
        scores_df, brute_force.page_rank(set(memberships), seeds, iterations, 0.2)
    )
