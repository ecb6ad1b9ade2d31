"""Tests for detecting and removing benchmark contamination in documents. All benchmark items are synthetic."""

import pytest

from quietbid.llm.decontamination import (
    ContaminationRule,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
    build_benchmark_index,
    match_windows,
)
from quietbid.sources.tables import create_small_df
from tests.llm.corpus import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_ROWS,
    collect_column_by_doc_id,
    make_documents,
    make_random_words,
    collect_rows_by_doc_id,
    make_edge_case_documents,
    make_random_text,
)

BENCHMARK_ITEM_WORDS = make_random_words(20, "item")


def make_benchmark(spark, *items):
    return create_small_df(spark, items, "item_id long, text string")


def make_excerpt(start: int, end: int) -> str:
    return " ".join(BENCHMARK_ITEM_WORDS[start:end])


@pytest.mark.parametrize("broadcast_bytes", [100, 2**20])
def test_single_and_multi_pass_matching_ignores_case_and_punctuation(
    spark, broadcast_bytes
):
    benchmark_df = make_benchmark(
        spark,
        (9, make_excerpt(0, 20)),
        (10, make_excerpt(5, 20)),
        (2, "Two, words"),
        (3, "?!"),
        (4, None),
    )
    cases = {
        make_excerpt(0, 12): (0, [], False),
        make_excerpt(12, 20): (0, [], False),
        "--\n".join(BENCHMARK_ITEM_WORDS[:13]).replace("g", "G"): (13, ["9"], True),
        f"{make_excerpt(3, 19)} TWO_words": (18, ["10", "2", "9"], True),
        f"{make_excerpt(0, 13)} {make_random_text(247, 1)}": (13, ["9"], True),
        f"{make_excerpt(0, 13)} {make_random_text(248, 2)}": (13, ["9"], False),
        "twowords two wordsé two": (0, [], False),
        "words": (0, [], False),
    }
    rule = ContaminationRule(broadcast_bytes=broadcast_bytes)
    result_df = find_contamination(
        make_documents(spark, list(cases)).coalesce(1), benchmark_df, rule
    )
    assert result_df.orderBy("doc_id").select(
        "n_hit", "item_ids", "contaminated"
    ).collect() == list(cases.values())


def test_hash_collision_does_not_count_as_match():
    index = build_benchmark_index(["1"], [b"same hash"], 13)
    assert match_windows([b"same hash"], index)["item_ids"] == [["1"]]
    colliding_index = index._replace(content=index.content.replace(b"same", b"some"))
    assert match_windows([b"same hash"], colliding_index)["item_ids"] == [[]]


def test_removes_benchmark_spans_without_dropping_documents(spark):
    docs_df = make_documents(
        spark,
        [
            f"É said: {make_excerpt(0, 15)}! Then ({make_excerpt(7, 20)})",
            "untouched",
            None,
        ],
    )
    cleaned_df = remove_benchmark_spans(
        docs_df, make_benchmark(spark, (1, make_excerpt(0, 20)))
    )
    assert collect_rows_by_doc_id(cleaned_df, "text", "n_chars") == [
        (0, "É said: ! Then ()", 17),
        (1, "untouched", 9),
        (2, None, 0),
    ]


def test_handles_edge_case_rows(spark):
    suffix = " ".join(make_random_words(LONG_DOC_WORD_COUNT, "long")[-13:])
    docs_df = make_edge_case_documents(spark)
    benchmark_df = make_benchmark(
        spark, (None, make_random_text(60, "one")), (1, suffix), (1, suffix)
    )
    cleaned_df = drop_contaminated(docs_df, benchmark_df)
    assert (cleaned_df.dtypes, cleaned_df.count()) == (
        docs_df.dtypes,
        len(EDGE_CASE_ROWS) - 1,
    )
    matched_df = find_contamination(docs_df, benchmark_df).filter("n_hit > 0")
    assert collect_rows_by_doc_id(matched_df, "n_hit", "item_ids") == [
        (4, 13, ["1"]),
        (6, 60, []),
    ]


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(
            make_documents(spark, []), make_benchmark(spark, (1, "x"))
        ).collect()
        == []
    )
    assert collect_column_by_doc_id(
        find_contamination(make_documents(spark, ["x"]), make_benchmark(spark)),
        "contaminated",
    ) == [False]
