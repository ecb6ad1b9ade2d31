"""End-to-end tests for the corpus pipeline. The credential is fake test data."""

from collections import Counter

import pytest

import corpus_pipeline
from quietbid.sources.tables import create_small_df
from tests.llm.corpus import make_documents, make_edge_case_documents, make_random_text

QUESTION = make_random_text(20, "question")


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(docs) -> list:
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark = create_small_df(spark, [(1, QUESTION)], "item_id long, text string")
        benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run_pipeline


def test_pipeline_applies_every_stage(spark, run):
    texts = [
        make_random_text(200, "clean"),
        "too short",
        f"{make_random_text(200, 'clean')} with a little more",
        f"{make_random_text(100, 'leak')} {QUESTION}",
        f"{make_random_text(98, 'secret')} password: made-up",
    ]

    segments = run(make_documents(spark, texts))

    first_epoch = {
        segment.doc_id: segment.text for segment in segments if segment.epoch == 0
    }
    assert first_epoch == {0: texts[0], 4: texts[4].replace("made-up", "[REDACTED]")}
    assert sum(segment.n_words for segment in segments) == 450


def test_edge_case_rows(spark, run):
    doc_counts = Counter(
        segment.doc_id
        for segment in run(make_edge_case_documents(spark))
        if segment.epoch == segment.first_word == 0
    )
    assert doc_counts == {4: 1, 5: 1, 6: 2, None: 1}


def test_empty_input(spark, run):
    assert run(make_documents(spark, [])) == []
