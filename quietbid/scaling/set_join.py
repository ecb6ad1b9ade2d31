"""An exact Jaccard similarity join for dense sets of small integers, such as calendar days.

Such sets nearly always overlap, so joining on elements would produce each pair many times. Instead,
each set is encoded as a few 64-bit masks and each pair is compared at most once, in the join condition,
using a size filter and a bit count. Only matching pairs are emitted as rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    count,
    explode,
    pmod,
    shiftright,
    transform,
    xxhash64,
)

from quietbid.scaling.joins import aggregate_for_skew_join

SETS_PER_TILE = 2048


def set_similarity_join(
    sets: DataFrame,
    group_col: str,
    id_col: str,
    elements_col: str,
    min_overlap: int,
    min_jaccard: Fraction,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Find the pairs of IDs in each group whose sets meet both ``min_overlap`` and ``min_jaccard``.

    Each pair is returned once, as ``group_col``, ``first`` and ``second``. ``elements_col`` must be an
    array of integers without nulls or duplicates. Large groups are split into slices, and each pair
    of slices has its own join key.
    """
    word_indices = sets.select(
        explode(
            array_distinct(
                transform(elements_col, lambda element: shiftright(element, 6))
            )
        )
    )
    masks = [
        f"aggregate({elements_col}, 0L, (mask, e) -> if(shiftright(e, 6) = {word_index}, mask | shiftleft(1L, e & 63), mask))"
        for (word_index,) in word_indices.distinct().collect()
    ]
    slice_counts = aggregate_for_skew_join(
        sets, [group_col], ceil(count("*") / sets_per_tile).alias("slices")
    )
    sliced = sets.join(slice_counts, group_col).withColumn(
        "slice", pmod(xxhash64(id_col), "slices")
    )

    def build_join_side(
        alias: str, slice_expr: str, paired_slices_expr: str
    ) -> DataFrame:
        id_and_size = f"{id_col} AS {alias}", f"size({elements_col}) AS {alias}_size"
        encoded = sliced.selectExpr(
            "*",
            *id_and_size,
            *(f"{mask} AS {alias}_{i}" for i, mask in enumerate(masks)),
        )
        return encoded.selectExpr(
            group_col,
            *encoded.columns[len(sliced.columns) :],
            slice_expr,
            paired_slices_expr,
        )

    left = build_join_side(
        "first", "slice AS low", "explode(sequence(slice, slices - 1)) AS high"
    )
    right = build_join_side(
        "second", "slice AS high", "explode(sequence(0, slice)) AS low"
    )
    overlap = (
        " + ".join(f"bit_count(first_{i} & second_{i})" for i in range(len(masks)))
        or "0"
    )
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    required_overlap = f"((first_size + second_size) * {numerator} + {numerator + denominator - 1}) DIV {numerator + denominator}"
    is_match = f"""CASE
        WHEN low = high AND first >= second THEN false
        WHEN least(first_size, second_size) * {denominator} < greatest(first_size, second_size) * {numerator} THEN false
        ELSE ({overlap}) >= greatest({min_overlap}, {required_overlap}) END"""
    return (
        left.join(right, [group_col, "low", "high"])
        .filter(is_match)
        .select(group_col, "first", "second")
    )
