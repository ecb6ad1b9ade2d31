"""Tests for the report queries on the sample tables."""

import html
import re
from pathlib import Path

import duckdb
import pytest

from quietbid.llm import plain_sql, queries
from quietbid.llm.__main__ import main
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.benchmark_contamination,
            plain_sql.BENCHMARK_CONTAMINATION_SQL,
            id="contamination",
        ),
        pytest.param(
            queries.near_duplicate_groups,
            plain_sql.NEAR_DUPLICATE_GROUPS_SQL,
            id="near duplicates",
        ),
        pytest.param(
            queries.quality_verdicts, plain_sql.QUALITY_VERDICTS_SQL, id="quality"
        ),
    ],
)
def test_reports_match_plain_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(sample_dir, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read_table(spark, sample_dir, "pages").collect()
    }
    actual = queries.page_main_text(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    # Low-quality documents inherit the label of their source text, even if its toxic words were removed.
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels.filter("quality = 1"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = scored_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.98 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )


def test_language_model_beats_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]


@pytest.mark.parametrize(
    "query",
    [queries.secret_scan, queries.benchmark_contamination, queries.page_main_text],
)
def test_scans_avoid_shuffles_and_repeated_udf_evaluation(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert plan.count("EvalPython") == (query is not queries.secret_scan)


def test_cli_writes_report(spark, sample_dir, tmp_path):
    main(["formatted_conversations", sample_dir, str(tmp_path / "chats")])
    conversations = (
        queries.read_table(spark, sample_dir, "conversations")
        .select("conv_id")
        .distinct()
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "chats")).select("conv_id"), conversations
    )
