"""Test that jobs avoid unnecessary scans. All test data is synthetic."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from quietbid import Warehouse
from quietbid.operators import quality
from quietbid.operators.merges import settle_keys
from quietbid.operators.panels import latest_per_ticker
from quietbid.plans import gates, upserts
from quietbid.plans.load import load_staged_files
from quietbid.plans.settle import consolidate_tables
from quietbid.scaling.scratch import materialize
from quietbid.scaling.sizes import SMALL_INPUT_BYTES
from quietbid.schemas import MARKET_DATA
from quietbid.sources.tables import create_small_df
from quietbid.sources.warehouse import MONTH_PARTITION_EXPR, Transaction
from quietbid.streaming.alerts import _get_latest_scores_after_rescoring
from tests.building import day, make_dates, make_df, write_files
from tests.comparing import assert_same_rows

DATED_SCHEMA = "trade_date date, value int"
LABELLED_SCORES_SCHEMA = (
    "ticker string, trade_date date, bandar_score double, signal_label string"
)
MARCH, APRIL = (
    [date for date in make_dates(61) if date.weekday() < 5 and date.month == month]
    for month in (3, 4)
)


@pytest.fixture
def scans_of(monkeypatch):
    """Return a function that counts how many times the test's Parquet writes have scanned a given table so far."""
    scanned_files = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        leaves = writer._df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sources = (leaves.apply(i) for i in range(leaves.size()))
        scanned_files.extend(
            [
                leaf.relation().inputFiles()[0]
                for leaf in sources
                if leaf.nodeName() == "LogicalRelation"
            ]
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return lambda table_name: sum(
        f"/tables/{table_name}/" in file for file in scanned_files
    )


def count_scanned_rows(df):
    """Execute a shuffle-free query and return the total number of rows output by its Parquet scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_replaced_rows_are_not_scanned(spark, warehouse):
    with warehouse.update() as txn:
        original = txn.replace(
            "t",
            make_df(spark, DATED_SCHEMA, trade_date=MARCH + APRIL, value=0),
            MONTH_PARTITION_EXPR,
        )
        txn.replace_dates(
            "t", make_df(spark, DATED_SCHEMA, trade_date=MARCH, value=1), make_dates(31)
        )

    assert count_scanned_rows(txn["t"]) == len(MARCH + APRIL)
    assert set(txn.on_dates("t", MARCH).inputFiles()).isdisjoint(original.inputFiles())


def test_non_trading_days_do_not_prevent_pruning_replaced_month(spark, warehouse):
    with warehouse.update() as txn:
        txn.replace(
            "t",
            make_df(spark, DATED_SCHEMA, trade_date=(MARCH + APRIL) * 10, value=0),
            MONTH_PARTITION_EXPR,
        )
        txn.replace_dates(
            "t", make_df(spark, DATED_SCHEMA, trade_date=MARCH, value=1), MARCH
        )

    assert count_scanned_rows(txn["t"]) == len(MARCH + APRIL * 10)
    assert count_scanned_rows(txn.except_dates("t", APRIL)) == len(MARCH)


@pytest.mark.parametrize("layout", [MONTH_PARTITION_EXPR, None])
def test_partial_month_overwrite_preserves_duplicates_nulls_and_boundary_dates(
    spark, warehouse, layout
):
    boundary_dates = [
        dt.date(1500, 1, 1),
        dt.date(1500, 1, 31),
        day(-1),
        day(0),
        dt.date(9999, 12, 30),
        dt.date.max,
    ]
    expected = [
        (date, value)
        for date in boundary_dates + make_dates(40)
        for value in (0, 0, None)
    ]
    with warehouse.update() as txn:
        txn.replace("t", create_small_df(spark, expected, DATED_SCHEMA), layout)
        for value, dates in enumerate(
            [boundary_dates[::2] + make_dates(20), make_dates(35)[15:]], 1
        ):
            new_rows = [(date, value) for date in dates[:-1]]
            txn.replace_dates(
                "t", create_small_df(spark, new_rows, DATED_SCHEMA), dates
            )
            expected = [row for row in expected if row[0] not in dates] + new_rows

    filter_dates = boundary_dates[:3] + make_dates(36)[10:]
    assert_same_rows(txn["t"], expected)
    assert_same_rows(
        txn.on_dates("t", filter_dates),
        [row for row in expected if row[0] in filter_dates],
    )
    assert_same_rows(
        txn.except_dates("t", filter_dates),
        [row for row in expected if row[0] not in filter_dates],
    )
    assert_same_rows(txn.on_dates("t", []), [])
    assert_same_rows(txn.except_dates("t", []), expected)


def test_latest_score_fallback_skips_rescored_dates(spark, warehouse):
    def make_scores(days_by_ticker):
        rows = [
            (ticker, day(n), float(n), None)
            for ticker, offsets in days_by_ticker.items()
            for n in offsets
        ]
        return create_small_df(spark, rows, LABELLED_SCORES_SCHEMA)

    history = make_scores(
        {
            "FAR": [1, 41],
            "NEAR": [1, 39, 41],
            "BETWEEN": [39, 40, 41],
            "GONE": [41],
            "KEPT": [2],
            None: [3],
        }
    )
    rescored_dates = [day(39), day(41)]
    with warehouse.update() as txn:
        txn.replace("score_history", history, MONTH_PARTITION_EXPR)
        txn.replace("latest_signals", latest_per_ticker(history))
        txn.replace_dates(
            "score_history",
            make_scores({"NEAR": [39], "BETWEEN": [39], "NEW": [41]}),
            rescored_dates,
        )

    latest = _get_latest_scores_after_rescoring(txn, rescored_dates)

    assert_same_rows(
        latest,
        make_scores(
            {
                "FAR": [1],
                "NEAR": [39],
                "BETWEEN": [40],
                "KEPT": [2],
                None: [3],
                "NEW": [41],
            }
        ),
    )
    assert set(latest.inputFiles()).isdisjoint(
        txn.on_dates("score_history", rescored_dates).inputFiles()
    )


def test_key_checks_share_one_scan_and_handle_edge_case_keys(
    spark, warehouse, scans_of
):
    dates = [day(1), day(1), day(99), None, dt.date(1969, 12, 31), day(1), None]
    keys = {"ticker": ["A", "A", "A", "A", "B", None, None], "trade_date": dates}
    with warehouse.update() as txn:
        panels = txn.replace_all(
            {
                name: make_df(spark, name, **keys)
                for name in ("market_data", "expert_scores")
            }
        )
    panels["stock_scores"] = make_df(spark, "stock_scores", ticker=[])

    gates.quality_gate(
        panels | {"issuers": make_df(spark, "issuers", ticker="A")}, warehouse
    )

    assert (scans_of("market_data"), scans_of("expert_scores")) == (2, 1)
    assert_same_rows(warehouse["table_profile"], quality.table_profile(panels))
    assert_same_rows(warehouse["orphan_tickers"], [("B",), (None,)])
    assert_same_rows(warehouse["factor_coverage"], [(6, 3)])


def test_consolidation_reuses_quality_gate_key_stats_to_find_duplicates(
    spark, tmp_path, scans_of
):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "4000")
    keys = {"ticker": [*"AABBBCD", None, None], "trade_date": day(1)}
    market = make_df(
        session, "market_data", **keys, close_price=[1, 1, 1, 1, 2, 1, None, 1, 1]
    )
    with Warehouse(session, str(tmp_path)).update() as txn:
        panels = {
            name: make_df(session, name, ticker=[])
            for name in ("expert_scores", "stock_scores")
        }
        panels["market_data"] = txn.replace("raw_market_data", market.repartition(4))
        consolidate_tables(txn, [MARKET_DATA], gates.compute_panel_key_stats(panels))

    assert scans_of("raw_market_data") == 3
    expected = settle_keys(market, MARKET_DATA.key).filter("NOT conflict")
    assert_same_rows(txn["market_data"], expected.select(MARKET_DATA.columns))
    assert_same_rows(txn["key_conflicts"], [("market_data", "B", day(1), 3)])


def test_reloading_all_table_files_runs_delete_only_on_load_history(
    landing, landing_dir, warehouse, monkeypatch
):
    resent_path = "stage/1/issuers.csv"
    write_files(
        landing_dir,
        {
            resent_path: ["h", "A,Old,,,,,,", "A,Old,,,,,,"],
            "stage/2/issuers.csv": ["h", "", "bad"],
        },
    )
    load_staged_files(landing, warehouse)
    initial_snapshot = warehouse.snapshot()
    delete_targets = []
    original_delete = Transaction.delete

    def spy_delete(txn, name, condition):
        delete_targets.append(name)
        original_delete(txn, name, condition)

    monkeypatch.setattr(Transaction, "delete", spy_delete)
    write_files(landing_dir, {resent_path: ["h", "B,,,,,,,"]})
    load_staged_files(landing, warehouse)

    assert delete_targets == ["load_history"]
    assert warehouse.snapshot().folders("load_rejects") == initial_snapshot.folders(
        "load_rejects"
    )
    assert_same_rows(
        warehouse["raw_issuers"].select("ticker", "company_name"), [("B", None)]
    )
    assert_same_rows(warehouse["load_rejects"].select("line_text"), [("bad",)])
    assert initial_snapshot["raw_issuers"].count() == 2


def test_bars_on_unmerged_dates_are_compared_only_with_stored_prices(
    spark, warehouse, monkeypatch
):
    materialize_calls = []

    def spy_materialize(df, purpose):
        materialize_calls.append(purpose)
        return materialize(df, purpose)

    monkeypatch.setattr(upserts, "materialize", spy_materialize)
    keys = {
        "ticker": ["A", "B", "B", None],
        "trade_date": [day(1), day(40), day(40), day(2)],
    }
    bars = make_df(spark, "market_data", **keys, close_price=[1, 2, 2, None])
    with warehouse.update() as txn:
        upserts.store_prices(
            txn,
            make_df(spark, "market_data", ticker="A", trade_date=day(1), close_price=1),
        )
        result = upserts.merge_prices(txn, bars)

    assert materialize_calls == ["changed-bars"]
    changes, dates = result
    assert dates == [day(2), day(40)]
    assert_same_rows(changes.select("ticker"), [("B",), ("B",), (None,)])
    assert_same_rows(txn["merged_bars"], bars)

    folders = txn.folders()
    for noop_batch in (bars.filter("ticker = 'A'"), bars.limit(0)):
        assert upserts.merge_prices(txn, noop_batch)[1] == []
    assert txn.folders() == folders
