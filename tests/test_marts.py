"""Tests for building, refreshing and querying stored marts, including recovery from interrupted runs."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from quietbid import ScoreConfig
from quietbid.functions.dates import between
from quietbid.operators.edge import signal_edge
from quietbid.operators.features import daily_price_feat
from quietbid.operators.merges import overwrite_keys
from quietbid.operators.scoring import score_history
from quietbid.operators.signals import sig_accumulation
from quietbid.plans import refresh, upserts
from quietbid.plans.broker_mart import rebuild_broker_mart
from quietbid.plans.saved_queries import SAVED_QUERIES, run_saved_queries
from quietbid.plans.signal_mart import rebuild_signal_mart
from tests.building import column, day, make_dates, make_df
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.stopping import stop_after_writing


def test_rebuild_replaces_all_layers_and_serves_sql_and_saved_queries(
    spark, tiny, warehouse
):
    with warehouse.update() as txn:
        txn.replace("score_history", spark.range(3))
    with stop_after_writing("score_history"):
        rebuild_signal_mart(tiny, warehouse)
    assert (list(warehouse.snapshot()), warehouse["score_history"].count()) == (
        ["score_history"],
        3,
    )

    rebuild_signal_mart(tiny, warehouse)

    assert list(warehouse.snapshot()) == [
        "daily_price_feat",
        "score_history",
        "sig_accumulation",
        "signal_edge",
    ]
    views = {
        name: spark.sql(f"SELECT * FROM {name}")
        for name in ("watchlist", "position_sizing")
    }
    for name in [*warehouse.snapshot(), *views]:
        assert_matches_reference_sql(
            views[name] if name in views else warehouse[name], name, tiny.folder
        )

    result = run_saved_queries(
        views | {"watchlist": views["watchlist"].limit(0)}, warehouse
    )
    non_empty_queries = {row.query_name for row in result.summary.collect()}
    assert (
        "edge_disclosure" in non_empty_queries
        and "distribution_warning" in result.empty
    )
    assert non_empty_queries == set(SAVED_QUERIES) - set(result.empty)
    assert_matches_reference_sql(
        warehouse["answer_edge_disclosure"].drop("row_no"),
        "edge_disclosure",
        tiny.folder,
    )


def test_broker_mart_stores_all_layers(tiny, warehouse):
    rebuild_broker_mart(tiny, warehouse)
    assert len(list(warehouse.snapshot())) == 7
    for name in warehouse.snapshot():
        assert_matches_reference_sql(warehouse[name], name, tiny.folder)


def test_incremental_refresh_rescores_only_affected_dates_and_matches_rebuild(
    spark, warehouse
):
    keys = {
        "ticker": [ticker for ticker in "ABC" for _ in range(99)],
        "trade_date": [d for d in make_dates(100) if d != day(52)] * 3,
    }
    market_df = make_df(
        spark,
        "market_data",
        **keys,
        close_price=[100 + n * 37 % 23 for n in range(297)],
        value_idr=100,
    )
    expert_df = make_df(
        spark,
        "expert_scores",
        **keys,
        accumulation_score=[n * 11 % 17 for n in range(297)],
        distribution_score=8,
    )
    score_config = ScoreConfig(weights=(0.1, 0.1, 0.1, 0.7), min_value=100)
    bars_df = make_df(
        spark,
        "market_data",
        ticker=["A", "B"],
        trade_date=[day(50), day(52)],
        close_price=[500, 1],
        value_idr=[0, 100],
    )
    refresh.store_baseline(warehouse, market_df, expert_df, score_config)
    baseline_files = set(warehouse["score_history"].inputFiles())

    changes_df = refresh.incremental_score_refresh(warehouse, bars_df, expert_df)

    prices_df = overwrite_keys(market_df, bars_df)
    scores_df = score_history(sig_accumulation(prices_df, expert_df), score_config)
    expected_tables = {
        "market_data": prices_df,
        "daily_price_feat": daily_price_feat(prices_df),
        "sig_accumulation": sig_accumulation(prices_df, expert_df),
        "score_history": scores_df,
        "signal_edge": signal_edge(scores_df),
    }
    for name, expected_df in expected_tables.items():
        assert_same_rows(warehouse[name], expected_df)
    assert {row.change_type for row in changes_df.collect()} == {
        "ADDED",
        "REMOVED",
        "CHANGED",
    }
    rewritten_df = spark.read.parquet(
        *set(warehouse["score_history"].inputFiles()) - baseline_files
    )
    assert rewritten_df.agg(F.min("trade_date"), F.max("trade_date")).first() == (
        day(30),
        day(72),
    )

    folders_before_rerun = warehouse.snapshot().folders()
    assert refresh.incremental_score_refresh(warehouse, bars_df, expert_df).isEmpty()
    assert warehouse.snapshot().folders() == folders_before_rerun

    with warehouse.update() as txn:
        upserts.store_prices(txn, market_df)
    with pytest.raises(ValueError, match="not built from the stored prices"):
        refresh.incremental_score_refresh(warehouse, bars_df, expert_df)


def test_bar_correction_reads_only_nearby_month_partitions(spark, warehouse):
    keys = {"ticker": ["A"] * 400 + ["B"] * 400, "trade_date": make_dates(400) * 2}
    values = [1 + n * 37 % 23 for n in range(800)]
    market_df = make_df(
        spark, "market_data", **keys, close_price=values, value_idr=10**9
    )
    expert_df = make_df(
        spark, "expert_scores", **keys, accumulation_score=values, distribution_score=8
    )
    bar_df = make_df(
        spark,
        "market_data",
        ticker="A",
        trade_date=day(200),
        close_price=99,
        value_idr=10**9,
    )
    refresh.store_baseline(warehouse, market_df, expert_df)
    start_date = dt.date(2024, 7, 1)
    end_date = dt.date(2024, 11, 30)
    # Corrupt the files in all other month partitions so that reading any of them fails.
    for file in Path(urlparse(warehouse.folder.url).path).glob(
        "tables/*/*/section=*/*.parquet"
    ):
        if not "section=202407" <= file.parent.name <= "section=202411":
            file.write_bytes(b"unreadable")

    with warehouse.update() as txn:
        rescored_dates = refresh.apply_bars(txn, bar_df, expert_df)

    expected_df = score_history(
        sig_accumulation(overwrite_keys(market_df, bar_df), expert_df)
    )
    assert rescored_dates == make_dates(220)[179:]
    assert_same_rows(
        txn.between("score_history", start_date, end_date),
        expected_df.filter(between(start_date, end_date)),
    )


@pytest.mark.parametrize("changed", [40, 300])
def test_refresh_window_spans_long_trading_suspension(spark, warehouse, changed):
    rows_since_resuming = {"LONG": 100, "JUST ENOUGH": 40, "ONE SHORT": 39, "FRESH": 0}
    ticker_dates = [
        (ticker, day(n))
        for ticker, count in rows_since_resuming.items()
        for n in [*range(45), *range(300 - count, 301)]
    ]
    keys = dict(
        zip(
            ["ticker", "trade_date"],
            map(list, zip(*ticker_dates, strict=True)),
            strict=True,
        )
    )
    values = [1 + n * 37 % 23 for n in range(len(ticker_dates))]
    market_df = make_df(
        spark, "market_data", **keys, close_price=values, value_idr=values
    )
    expert_df = make_df(
        spark, "expert_scores", **keys, accumulation_score=values, distribution_score=8
    )
    bars_df = make_df(
        spark,
        "market_data",
        ticker=[*rows_since_resuming, "NEW"],
        trade_date=day(changed),
        close_price=99,
    )
    refresh.store_baseline(warehouse, market_df, expert_df)

    refresh.incremental_score_refresh(warehouse, bars_df, expert_df)

    assert_same_rows(
        warehouse["sig_accumulation"],
        sig_accumulation(overwrite_keys(market_df, bars_df), expert_df),
    )


def test_upsert_after_interruption_does_not_lose_or_duplicate_bars(spark, warehouse):
    with warehouse.update() as txn:
        upserts.store_prices(
            txn,
            make_df(
                spark,
                "market_data",
                ticker=list("AABC"),
                trade_date=day(1),
                close_price=[1, 1, None, 3],
            ),
        )
    bars_df = make_df(
        spark,
        "market_data",
        ticker=list("BCD"),
        trade_date=[day(1), day(1), dt.date(1500, 1, 1)],
    )
    with stop_after_writing("market_data"):
        upserts.upsert_market_data(warehouse, bars_df)

    merged_df = upserts.upsert_market_data(warehouse, bars_df)

    assert column(merged_df, "merge_action") == [
        "UNCHANGED",
        "UNCHANGED",
        "UPDATED",
        "INSERTED",
    ]
    assert column(warehouse["market_data"], "close_price") == [1, None, None, None]


def test_issuer_merge_preserves_manual_values_and_is_idempotent(spark, warehouse):
    issuers_df = make_df(
        spark,
        "issuers",
        ticker=["A", "B"],
        company_name="Old",
        listed_shares=5,
        is_active=False,
    )
    stocks_df = make_df(
        spark,
        "stocks",
        ticker=list("ABC"),
        stock_name=[None, "New", "New"],
        is_active=[1, 0, 1],
    )
    expected = [
        ("A", None, 5, None, True),
        ("B", "Old", 5, None, False),
        ("C", "New", None, False, True),
    ]

    merged_df = upserts.refresh_issuers(warehouse, stocks_df, issuers_df)
    assert column(merged_df, "merge_action") == ["MATCHED", "KEPT", "INSERTED"]
    with stop_after_writing("issuers"):
        upserts.refresh_issuers(warehouse, stocks_df, issuers_df.limit(0))
    upserts.refresh_issuers(warehouse, stocks_df, warehouse["issuers"])

    assert_same_rows(
        warehouse["issuers"].drop("sector", "sub_sector", "free_float_pct"), expected
    )
