"""Test the distributed primitives against brute-force results on skewed data."""

import math
import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    rand,
    spark_partition_id,
)

from quietbid.scaling.components import connected_components
from quietbid.scaling.draws import hypergeometric
from quietbid.scaling.joins import look_up, aggregate_for_skew_join, with_share
from quietbid.scaling.medians import aggregate_with_median
from quietbid.scaling.ranks import count_smaller
from quietbid.scaling.scratch import (
    materialize,
    materialize_if_needed,
    scratch_path,
    scratch_scope,
    shared_path,
)
from quietbid.scaling.set_join import set_similarity_join
from quietbid.scaling.sizes import ROWS_PER_TASK, SMALL_INPUT_BYTES, is_small_input
from quietbid.scaling.together import for_each_table
from quietbid.sources.tables import create_small_df
from tests.building import make_df
from tests.comparing import assert_same_rows


def count_smaller_values(value, others) -> int:
    return sum(
        other is not None and (value is None or other < value) for other in others
    )


def test_ranks_are_exact_with_skewed_ties_nulls_and_small_groups(either_spark):
    rng = random.Random(0)
    groups = ["hot"] * 500 + ["mid"] * 40 + ["alone"]
    rows = [
        (
            n,
            group,
            rng.choice([None, 47.13, 47.13, 0.0, -0.0, rng.gauss(0, 9), rng.random()]),
            rng.choice([None, 1, 2, 3]),
        )
        for n, group in enumerate(groups)
    ] + [(1000 + n, "only nulls", None, None) for n in range(30)]
    input_df = create_small_df(either_spark, rows, "id int, g string, x double, k int")

    ranked = count_smaller(
        input_df,
        ["g"],
        {"by_x": col("x"), "by_k": col("k")},
        spread_by="id",
        few_valued=["by_k"],
    )

    def build_expected_row(row):
        peers = [peer for peer in rows if peer[1] == row[1]]
        return (
            *row,
            *(
                count_smaller_values(row[i], [peer[i] for peer in peers])
                for i in (2, 3)
            ),
            len(peers),
        )

    assert_same_rows(ranked, [build_expected_row(row) for row in rows])


@pytest.mark.parametrize("value", ["id * 0.5", "if(id % 10 = 0, id, 4713)"])
def test_ranking_distributes_large_group_across_tasks(spark, value):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(SMALL_INPUT_BYTES, "0")
    session.conf.set(ROWS_PER_TASK, "500")
    ranked = count_smaller(
        session.range(8000).withColumn("g", lit(1)),
        ["g"],
        {"r": expr(value)},
        spread_by="id",
    )
    rows_by_task = Counter(
        row.task
        for row in ranked.select("r", spark_partition_id().alias("task")).collect()
    )
    assert max(rows_by_task.values()) < 8000 / 4


def test_medians_are_exact_with_ties_and_outliers(either_spark):
    rng = random.Random(0)
    groups = {
        "odd count": [rng.gauss(0, 1) for _ in range(301)],
        "even count": [rng.gauss(0, 1) for _ in range(300)],
        "far outliers": [-1e9, 1e12] + [rng.random() * 1e-3 for _ in range(200)],
        "hot middle": [0.0] * 200 + [rng.gauss(0, 1e-3) for _ in range(100)],
        "hot top": [1.0] * 200 + [rng.random() for _ in range(50)],
        "two hot halves": [1.0] * 100 + [2.0] * 100,
        "constant": [3.0] * 50,
        "few": [1.0, 2.0, 3.0, 10.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result = aggregate_with_median(
        create_small_df(either_spark, rows, "g string, x double"),
        ["g"],
        "x",
        "median",
        F.max("x"),
    )
    assert_same_rows(
        result,
        [
            (name, max(values), statistics.median(values))
            for name, values in groups.items()
        ],
    )


def test_connected_components_handle_long_chains_and_hubs_per_group(spark):
    rng = random.Random(0)
    graphs = {
        "chain": list(pairwise(range(40))),
        "shuffled chain": list(pairwise(rng.sample(range(40), 40))),
        "hub": [(99, n) for n in range(30)] * 2,
        "sparse": [tuple(rng.sample(range(60), 2)) for _ in range(35)],
    }
    expected = []
    for name, edges in graphs.items():
        component_by_node = {node: {node} for edge in edges for node in edge}
        for a, b in edges:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
        expected += [
            (name, node, min(members)) for node, members in component_by_node.items()
        ]
    edges = create_small_df(
        spark,
        [(name, *edge) for name, edges in graphs.items() for edge in edges],
        "g string, a int, b int",
    )
    assert_same_rows(connected_components(edges, "g", "a", "b"), expected)


@pytest.mark.parametrize(
    ("min_overlap", "min_jaccard"), [(10, Fraction(2, 5)), (1, Fraction(3, 4))]
)
@pytest.mark.parametrize("sets_per_tile", [7, 1000])
def test_set_similarity_join_finds_each_similar_pair_once(
    spark, min_overlap, min_jaccard, sets_per_tile
):
    rng = random.Random(0)
    sets = [
        (n % 2, n, rng.sample(range(-70, 140, 7), rng.randint(0, 28)))
        for n in range(160)
    ]
    expected = [
        (group_a, a, b)
        for (group_a, a, items_a), (group_b, b, items_b) in combinations(sets, 2)
        if group_a == group_b
        and len({*items_a} & {*items_b})
        >= max(min_overlap, min_jaccard * len({*items_a, *items_b}))
    ]
    input_df = create_small_df(spark, sets, "g int, owner int, items array<int>")
    actual = set_similarity_join(
        input_df, "g", "owner", "items", min_overlap, min_jaccard, sets_per_tile
    )
    assert expected
    assert_same_rows(
        actual.select("g", least("first", "second"), greatest("first", "second")),
        expected,
    )


def test_lookup_join_returns_one_row_per_input_row(either_spark):
    keys = ["hot"] * 200 + ["rare", "unknown", None]
    df = make_df(
        either_spark, "key string, id int", key=keys, id=list(range(len(keys)))
    )
    mapping = {"hot": 1, "rare": 2, "unasked": 3}
    actual = look_up(
        df,
        create_small_df(either_spark, list(mapping.items()), "key string, answer int"),
        "key",
        ["id"],
    )
    assert_same_rows(actual, [(key, n, mapping.get(key)) for n, key in enumerate(keys)])


def test_share_is_null_when_group_total_is_zero(spark):
    df = make_df(spark, "g string, n int", g=["a", "a", "b"], n=[1, 3, 0])
    assert_same_rows(
        with_share(df, ["g"], "n", "share"),
        [("a", 1, 0.25), ("a", 3, 0.75), ("b", 0, None)],
    )


def test_is_small_input_uses_source_size_not_result_size(spark, tiny):
    assert is_small_input(tiny["market_data"].join(tiny["expert_scores"], "ticker"))
    assert not is_small_input(spark.range(10**9).limit(1))
    assert not is_small_input(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "x int")
    )


def test_materialize_if_needed_skips_only_simple_scans(tiny):
    scan_df = tiny["market_data"].filter("close_price > 0").select("ticker")
    assert materialize_if_needed(scan_df, "x") is scan_df
    for derived_df in (scan_df.distinct(), scan_df.withColumn("noise", rand())):
        assert (
            materialize_if_needed(derived_df, "x").inputFiles() != scan_df.inputFiles()
        )


def test_joining_aggregates_back_splits_skewed_partition(spark, capsys):
    session = spark.newSession()
    for name in (
        "adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.{name}", "1k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, id, 1) AS key"
    )
    joined = df.join(aggregate_for_skew_join(df, ["key"], count("*").alias("n")), "key")

    assert Counter(row.n for row in joined.collect()) == {1: 1000, 49_000: 49_000}
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_hypergeometric_matches_distribution_for_small_and_large_populations():
    rng, n_samples = np.random.default_rng(0), 50_000
    small_draws = hypergeometric(rng, np.full(n_samples, 6), 5, 4)
    exact_pmf = [
        math.comb(5, k) * math.comb(4, 6 - k) / math.comb(9, 6) for k in range(6)
    ]
    assert np.bincount(small_draws) / n_samples == pytest.approx(exact_pmf, abs=0.01)

    centered_draws = (
        hypergeometric(rng, np.full(n_samples, 2 * 10**12), 10**12, 3 * 10**12)
        - 10**12 // 2
    )
    stddev = math.sqrt(2e12 * 0.25 * 0.75 * 0.5)
    assert (
        centered_draws.mean() / stddev,
        centered_draws.std() / stddev,
    ) == pytest.approx((0, 1), abs=0.02)


def test_local_session_without_checkpoint_dir_uses_stable_fallback_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert (
        Path(shared_path(session, "x")).parent == Path(shared_path(session, "y")).parent
    )


def test_shared_path_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}, sparkContext=None
    )
    assert shared_path(session, "x").startswith("hdfs://shared/checkpoints/quietbid/x-")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def materialize_to_file(name, df) -> Path:
        return Path(urlparse(materialize(df, name).inputFiles()[0]).path)

    unscoped_file = materialize_to_file("outside", spark.range(1))
    with scratch_scope(spark):
        scoped_file = for_each_table(
            {"in_a_thread": spark.range(1)}, materialize_to_file
        )["in_a_thread"]
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(
        Path(urlparse(shared_path(spark, "x")).path).parent
    )


def test_cluster_session_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "x")
