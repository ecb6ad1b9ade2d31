"""Regression tests for the physical plan properties that keep queries scalable."""

import re

import pytest

from quietbid.queries import brokers, checks, ingest, marts, serving, steps, studies
from quietbid.scaling.sizes import SMALL_INPUT_BYTES


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(query, small_inputs: bool = True) -> str:
        if not small_inputs:
            session.conf.set(SMALL_INPUT_BYTES, "0")
        query(session, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def count(operator: str, plan_text: str) -> int:
    return len(re.findall(rf"- {operator}\b", plan_text))


@pytest.mark.parametrize(
    ("query", "shuffles", "sorts", "windows"),
    [
        (marts.daily_price_feat, 2, 1, 2),
        (marts.sig_accumulation, 2, 1, 2),
        (marts.score_history, 3, 5, 6),
        (brokers.daily_broker_agg, 1, 2, 0),
        (brokers.broker_inventory_cost, 2, 2, 4),
    ],
)
def test_layers_share_shuffles_and_sorts(plan, query, shuffles, sorts, windows):
    plan_text = plan(query)
    assert (
        count("Exchange", plan_text),
        count("Sort", plan_text),
        count("Window", plan_text),
    ) == (shuffles, sorts, windows)


@pytest.mark.parametrize(
    "query",
    [
        serving.watchlist,
        serving.ticker_lookup,
        checks.orphan_tickers,
        studies.proxy_broker_agreement,
    ],
)
def test_large_inputs_avoid_broadcasts_and_python_udfs(plan, query):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas|SinglePartition",
        plan(query, small_inputs=False),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "GreaterThanOrEqual(trade_date,2024-02-01)" in plan(
        ingest.extract_market_data
    )
    assert "struct<ticker:string,trade_date:date,close_price:decimal(18,4)>" in plan(
        steps.rolling_volatility
    )
    assert not re.search(
        "volume_shares|volume_score|stddev", plan(serving.bucket_edge_report)
    )


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan(serving.distribution_warning)
    assert re.search(
        r"WindowGroupLimit \[sector.*20, Partial",
        plan(serving.sector_distribution_warning),
    )


def test_upstream_labels_are_filtered_to_latest_dates_before_sort(plan):
    plan_above_scan = plan(serving.watchlist).partition("stock_scores.parquet")[0]
    assert re.findall(r"Exchange hash|Sort|LeftSemi", plan_above_scan)[-1] == "LeftSemi"
