"""Allocate each source's blocks to output shards as a global random shuffle would, without shuffling the data.

The root of a binary tree holds every source's quota. Each node assigns a multivariate hypergeometric
sample of its blocks to its left child and the remainder to its right child, so quotas and shard sizes
are both met exactly. Random numbers are hashes of the position in the tree, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    ceil,
    col,
    collect_list,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quietbid.llm.columns import (
    bind_once,
    doubling_steps,
    int_div,
    make_struct,
    prefix_scan,
)

# Number of tree levels a task expands before the nodes are repartitioned.
_LEVELS_PER_STAGE = 6


def allocate_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Allocate (``source_no``, ``blocks``) quotas to shards, returning one row per ``shard`` with its ``holdings``.

    Each entry of ``holdings`` is a range of ``blocks`` draws from one source, starting at ``first_draw``.
    A source's ranges are disjoint and cover its quota. Shard sizes differ by at most one block.
    """
    allocation = make_struct(
        source_no=col("source_no"), first_draw=lit(0).cast("long"), blocks=col("blocks")
    )
    root = quotas.filter("blocks > 0").agg(
        sort_array(collect_list(allocation)).alias("holdings")
    )
    nodes = root.select(
        lit(0).cast("long").alias("shard"),
        lit(n_shards).cast("long").alias("shards"),
        "holdings",
    )
    depth = (n_shards - 1).bit_length()
    children = _split_node(seed) if depth else None
    for level in range(depth):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(2**level, "shard")
        nodes = nodes.select(inline(children))
    return nodes.drop("shards")


def hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in ``n_draws`` draws without replacement, determined by the long ``seed``.

    Uses the Gumbel-max trick: add Gumbel noise to each outcome's log probability and take the argmax.
    Outcomes far from the mean are skipped; by Hoeffding's bound, their total probability is below 1e-21.
    """
    mean = n_draws * (n_good / (n_good + n_bad))
    max_deviation = 5 * sqrt(least(n_good, n_bad, n_draws))
    low = greatest(lit(0), n_draws - n_bad, floor(mean - max_deviation))
    high = least(n_good, n_draws, ceil(mean + max_deviation))

    def update_argmax(state: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        score = state["log_weight"] - log(-log(uniform))
        pmf_ratio = (
            (n_good - outcome)
            / (outcome + 1)
            * ((n_draws - outcome) / (n_bad - n_draws + outcome + 1))
        )
        return make_struct(
            log_weight=state["log_weight"] + log(pmf_ratio),
            best=greatest(state["best"], score),
            winner=when(score > state["best"], outcome).otherwise(state["winner"]),
        )

    initial_state = make_struct(
        log_weight=lit(0.0), best=lit(float("-inf")), winner=low
    )
    return aggregate(sequence(low, high), initial_state, update_argmax)["winner"]


def multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the count of each category in ``n_draws`` draws without replacement, by bisecting the category range.

    ``counts`` must be a non-empty array of positive longs.
    """

    def sample_categories(prefix_sums: Column) -> Column:
        def bisect_range(category_range: Column) -> Column:
            low = category_range["low"]
            high = category_range["high"]
            range_draws = category_range["draws"]
            middle = shiftright(low + high, 1)
            params = make_struct(
                good=get(prefix_sums, middle) - get(prefix_sums, low),
                bad=get(prefix_sums, high) - get(prefix_sums, middle),
                stream=xxhash64(seed, low, high),
            )
            subranges = bind_once(
                bind_once(
                    params,
                    lambda p: hypergeometric(
                        p["good"], p["bad"], range_draws, p["stream"]
                    ),
                ),
                lambda n_left: array(
                    make_struct(low=low, high=middle, draws=n_left),
                    make_struct(low=middle, high=high, draws=range_draws - n_left),
                ),
            )
            return when(high - low > 1, subranges).otherwise(array(category_range))

        initial_ranges = array(
            make_struct(low=lit(0), high=size(counts), draws=n_draws)
        )
        levels = doubling_steps(size(counts))
        return aggregate(
            levels,
            initial_ranges,
            lambda ranges, _: flatten(transform(ranges, bisect_range)),
        )["draws"]

    return bind_once(
        prefix_scan(array_prepend(counts, lit(0).cast("long"))), sample_categories
    )


def _split_node(seed: int) -> Column:
    """Split the node covering ``shards`` shards starting at ``shard`` into two children. A leaf returns only itself."""
    first_shard = col("shard")
    n_shards = col("shards")
    allocations = col("holdings")
    left_shards = shiftright(n_shards, 1)
    total_blocks = aggregate(
        allocations["blocks"], lit(0).cast("long"), lambda acc, blocks: acc + blocks
    )
    left_blocks = int_div(total_blocks, n_shards) * left_shards + least(
        total_blocks % n_shards, left_shards
    )

    def get_remainder(allocation: Column, n_sampled: Column) -> Column:
        shifted = allocation.withField(
            "first_draw", allocation["first_draw"] + n_sampled
        )
        return shifted.withField("blocks", allocation["blocks"] - n_sampled)

    def make_node(start: Column, count: Column, node_allocations: Column) -> Column:
        return make_struct(
            shard=start,
            shards=count,
            holdings=F.filter(
                node_allocations, lambda allocation: allocation["blocks"] > 0
            ),
        )

    def make_children(sample: Column) -> Column:
        left = zip_with(
            allocations,
            sample,
            lambda allocation, n_sampled: allocation.withField("blocks", n_sampled),
        )
        right = zip_with(allocations, sample, get_remainder)
        return array(
            make_node(first_shard, left_shards, left),
            make_node(first_shard + left_shards, n_shards - left_shards, right),
        )

    sample = multivariate_hypergeometric(
        allocations["blocks"], left_blocks, xxhash64(lit(seed), first_shard, n_shards)
    )
    return when(n_shards > 1, bind_once(sample, make_children)).otherwise(
        array(make_node(first_shard, n_shards, allocations))
    )
