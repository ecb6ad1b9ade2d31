"""Mixing sources to target weights, in built-in expressions only.

A source's documents are laid end to end in a random order and cut into blocks of equal word count.
Its target becomes an exact quota of block draws, which a splitting tree deals to the output shards.
Within an epoch, draws map to blocks by a permutation, so no block is used again before all have been
used. Each shard then shuffles its own blocks. The plan is made on sizes alone; texts join it last.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quietbid.llm.columns import (
    NON_SPACE,
    SPACE,
    bind_once,
    int_div,
    make_struct,
    text_or_empty,
    words,
)
from quietbid.llm.documents import materialize_for_join, make_row_key
from quietbid.llm.splitting_tree import allocate_to_shards
from quietbid.scaling.joins import broadcast_if_small
from quietbid.scaling.scratch import materialize
from quietbid.scaling.sizes import estimate_task_count

# The root of the splitting tree lists all sources, at about 40 bytes each.
MAX_SOURCES = 1_000_000
# A prime above any block count, so that multiplying by it permutes the blocks.
_STRIDE = 6_364_136_223_846_793_061
_BUCKETS_PER_TASK = 64

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``volume`` times the corpus's words, and passes over no source more than ``max_epochs`` times."""

    volume: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 8192
    shard_blocks: int = 512
    seed: int = 0


DEFAULT_MIX_SETTINGS = MixSettings()


@dataclass(frozen=True)
class Mixture:
    """A planned mix of ``docs``. ``placed`` puts each row in its source's stream; ``draws`` puts blocks in shards."""

    docs: DataFrame
    placed: DataFrame
    draws: DataFrame
    settings: MixSettings

    def usage(self) -> DataFrame:
        """One row per document with its ``size``, its source's size and target, and the words ``taken`` from it."""
        place = ["source_no", "offset", "size"]
        taken = (
            self._pieces().groupBy(*place).agg(F.sum("piece.n_words").alias("taken"))
        )
        used = self.placed.join(taken, place, "left").fillna(0, ["taken"])
        return used.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def shards(self) -> DataFrame:
        """The mixed corpus in reading order: ``shard``, ``slot`` of the block in it, and ``position`` in the block.

        A row holds ``n_words`` words of a document from ``first_word`` on: all of it, unless a block ends inside it.
        """
        wanted = (
            self._pieces()
            .groupBy("key", "source", "offset", "size")
            .agg(collect_list("piece").alias("pieces"))
        )
        # With the key in exactly its stored type, the join can reuse the shuffle that drops repeated rows.
        key = make_row_key().cast(wanted.schema["key"].dataType)
        texts = self.docs.select(key.alias("key"), "text").dropDuplicates(["key"])

        def cut(spaced_words: Column) -> Column:
            def with_text(piece: Column) -> Column:
                some = F.slice(
                    spaced_words,
                    piece["first_word"].cast("int") + 1,
                    piece["n_words"].cast("int"),
                )
                return piece.withField(
                    "text", coalesce(array_join(some, ""), col("text"))
                )

            return transform("pieces", with_text)

        is_cut = array_min("pieces.n_words") < col("size")
        spaced_words = when(
            is_cut,
            regexp_extract_all("text", lit(f"{SPACE}*+{NON_SPACE}++{SPACE}*+"), 0),
        )
        mixed = wanted.join(texts, "key").select(
            "key.doc_id", "source", inline(bind_once(spaced_words, cut))
        )
        return mixed.repartition("shard").sortWithinPartitions(
            "shard", "slot", "position"
        )

    def _pieces(self) -> DataFrame:
        """One row for each time that a draw takes words of a document."""
        block_words = self.settings.block_words
        start = col("offset")
        end = col("offset") + col("size")
        source_size = col("source_size")
        epoch, block = col("epoch"), col("block")
        rows = self.placed.filter("size > 0 AND quota > 0")
        rows = rows.withColumn(
            "epoch", explode(sequence(lit(0), int_div(col("quota") - 1, source_size)))
        )
        blocks = sequence(int_div(start, block_words), int_div(end - 1, block_words))
        rows = rows.withColumn("block", explode(blocks))

        # A source's short last block is drawn last in every epoch, so a draw's turn tells how many words precede it.
        whole_blocks = int_div(source_size, block_words)
        rotation = xxhash64(lit(self.settings.seed), "source_no", epoch)
        permuted = pmod(
            block.cast("decimal(18, 0)") * _STRIDE + rotation, whole_blocks
        ).cast("long")
        rows = rows.withColumn(
            "turn", when(block < whole_blocks, permuted).otherwise(block)
        )

        piece_start = greatest(start, block * block_words)
        position = piece_start - block * block_words
        quota_left = col("quota") - (
            epoch * source_size + col("turn") * block_words + position
        )
        measures = {
            "draw": epoch * _count_blocks(source_size, block_words) + col("turn"),
            "position": position,
            "first_word": piece_start - start,
            "n_words": least(end - piece_start, block_words - position, quota_left),
        }
        drawn = (
            rows.withColumns(measures)
            .filter("n_words > 0")
            .join(self.draws, ["source_no", "draw"])
        )
        piece = struct("shard", "slot", "position", "epoch", "first_word", "n_words")
        return drawn.select(
            "key", "source", "source_no", "offset", "size", piece.alias("piece")
        )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = DEFAULT_MIX_SETTINGS
) -> Mixture:
    """Plan a mix in which each ``source`` gives its target, rounded to whole words. Reruns give the same mix.

    ``weights`` maps sources to weights, with 0 for the unlisted. A sequence is instead dealt out
    again and again to the sources in code point order. Null is a source like any other, and the last.
    A null or empty text has size 0 and is never taken; a long one spans several blocks. Repeated
    rows are separate documents, and no rows give an empty mix.
    """
    size = F.size(words(text_or_empty())).cast("long")
    # Inside a struct, a null source joins with itself.
    sizes = docs.select(
        make_row_key().alias("key"),
        struct("source").alias("origin"),
        size.alias("size"),
    )
    sizes = materialize(sizes, "document-sizes")
    sources = materialize(_compute_quotas(sizes, weights, settings), "source-quotas")
    n_sources, n_docs, n_blocks = (
        sources.agg(count("*"), F.sum("documents"), F.sum("blocks")).fillna(0).first()
    )
    if n_sources > MAX_SOURCES:
        raise ValueError(
            f"{n_sources} sources are more than {MAX_SOURCES}; group them before mixing"
        )

    shards = max(math.ceil(n_blocks / settings.shard_blocks), 1)
    draws = _shuffle_draws(
        allocate_to_shards(sources, shards, settings.seed), settings.seed
    )
    placed = _assign_offsets(
        sizes,
        sources,
        _BUCKETS_PER_TASK * estimate_task_count(docs.sparkSession, n_docs),
        settings.seed,
    )
    return Mixture(
        docs,
        materialize(placed, "placed-documents"),
        materialize_for_join(draws, "block-draws"),
        settings,
    )


def _compute_quotas(
    sizes: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Each source's ``target``, and that as a ``quota`` of words and a number of ``blocks``.

    Resharing what full sources cannot give only raises the words per unit of weight. With sources in
    the order in which they fill up, the final level is the highest that any number of full ones implies.
    """
    sources = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    by_name = Window.orderBy(col("origin.source").asc_nulls_last())
    sources = sources.withColumn(
        "source_no", row_number().over(by_name) - 1
    ).withColumn("weight", _source_weight(weights))

    size, quota = col("source_size"), col("quota")
    cap = size * float(settings.max_epochs)
    filling = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source_no")
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    from_here_on = Window.orderBy(
        try_divide(cap, "weight").desc_nulls_first(), desc("source_no")
    )
    left_to_share = settings.volume * F.sum(size).over(everything) - (
        F.sum(cap).over(filling) - cap
    )
    sources = sources.withColumn(
        "level", try_divide(left_to_share, F.sum("weight").over(from_here_on))
    )
    target = least(
        cap, col("weight") * coalesce(F.max("level").over(everything), lit(0.0))
    )
    sources = sources.withColumn("target", target).withColumn(
        "quota", floor(least(col("target") + 0.5, cap))
    )

    in_whole_epochs = int_div(quota, size) * _count_blocks(size, settings.block_words)
    blocks = when(
        size > 0, in_whole_epochs + _count_blocks(quota % size, settings.block_words)
    ).otherwise(0)
    return sources.withColumn("blocks", blocks).drop("weight", "level")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if not isinstance(weights, Mapping):
        return get(
            lit([float(value) for value in values]), col("source_no") % len(values)
        )
    named = (
        when(col("origin.source").eqNullSafe(name), float(value))
        for name, value in weights.items()
    )
    return coalesce(*named, lit(0.0))


def _count_blocks(n_words: Column, block_words: int) -> Column:
    return int_div(n_words + (block_words - 1), block_words)


def _assign_offsets(
    sizes: DataFrame, sources: DataFrame, lanes: int, seed: int
) -> DataFrame:
    """Add each document's ``offset``: the words of its source that come before it in hash order.

    A source is summed in lanes, which are ranges of the hash. Their number does not change any offset.
    """
    rows = sizes.withColumn("order", xxhash64(lit(seed), "key"))
    rows = rows.withColumn("lane", shiftright("order", 64 - lanes.bit_length()))

    def before(amount: str, groups: Sequence[str], *order: str) -> Column:
        so_far = (
            Window.partitionBy(*groups)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(so_far) - col(amount)

    lane_sizes = rows.groupBy("origin", "lane").agg(F.sum("size").alias("lane_size"))
    lane_starts = lane_sizes.withColumn(
        "lane_start", before("lane_size", ["origin"], "lane")
    )
    rows = rows.join(
        lane_starts.join(broadcast_if_small(sources), "origin"), ["origin", "lane"]
    )
    rows = rows.withColumn(
        "offset", col("lane_start") + before("size", ["origin", "lane"], "order", "key")
    )
    return rows.select(
        "key",
        "origin.source",
        "source_no",
        "source_size",
        "target",
        "quota",
        "offset",
        "size",
    )


def _shuffle_draws(shards: DataFrame, seed: int) -> DataFrame:
    """One row per draw: its ``shard``, its random ``slot`` there, ``source_no`` and its number ``draw``."""

    def draws_of(holding: Column) -> Column:
        source_no = holding["source_no"]
        first = holding["first_draw"]
        return transform(
            sequence(first, first + holding["blocks"] - 1),
            lambda draw: make_struct(
                order=xxhash64(lit(seed), draw, source_no),
                source_no=source_no,
                draw=draw,
            ),
        )

    shuffled = posexplode(sort_array(flatten(transform("holdings", draws_of))))
    return shards.select("shard", shuffled.alias("slot", "of")).select(
        "shard", "slot", "of.source_no", "of.draw"
    )
