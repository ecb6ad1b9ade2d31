"""Large panels are merged with minimal shuffling and match the unoptimized plans. All data is synthetic."""

import datetime as dt

import pytest

from quietbid import ScoreConfig, Warehouse
from quietbid.operators.features import daily_price_feat
from quietbid.operators.merges import overwrite_keys, settle_keys
from quietbid.operators.quality import factor_coverage
from quietbid.operators.signals import sig_accumulation
from quietbid.plans import refresh, settle, signal_mart, upserts
from quietbid.scaling.scratch import materialize
from quietbid.scaling.sizes import SMALL_INPUT_BYTES
from quietbid.schemas import MARKET_DATA
from quietbid.sources.warehouse import MONTH_PARTITION_EXPR, Transaction
from quietbid.streaming.prices import merge_updates
from tests.building import day, make_dates, make_df
from tests.comparing import assert_same_rows

EDGE_CASE_KEYS = [
    (None, day(1)),
    ("A", None),
    (None, None),
    ("A", dt.date(1969, 12, 31)),
    ("A", dt.date(1970, 1, 1)),
]
KEYS = [(ticker, date) for ticker in "ABC" for date in make_dates(130)]


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that treats the test panels as large inputs and their day masks as small ones."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "4000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def warehouse(session, tmp_path):
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of the latest write to each table."""
    plans_by_table = {}
    original_write = Transaction._write

    def capture_plan_and_write(txn, name, df):
        plans_by_table[name] = get_executed_plan(df)
        return original_write(txn, name, df)

    monkeypatch.setattr(Transaction, "_write", capture_plan_and_write)
    return plans_by_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_panel(session, table_name, keys, **columns):
    tickers, dates = map(list, zip(*keys, strict=True))
    return materialize(
        make_df(
            session, table_name, ticker=tickers, trade_date=dates, **columns
        ).repartition(4),
        table_name,
    )


def test_overwrite_keys_does_not_shuffle_stored_rows(session):
    stored_df = make_panel(session, "market_data", KEYS + EDGE_CASE_KEYS, close_price=1)
    updates_df = make_panel(
        session,
        "market_data",
        [*KEYS[:65], *KEYS[::7], *EDGE_CASE_KEYS[:4], ("D", day(1))],
        close_price=2,
    )

    merged_df = overwrite_keys(stored_df, updates_df)

    assert "Exchange hash" not in get_executed_plan(merged_df)
    assert_same_rows(
        merged_df,
        stored_df.join(updates_df, ["ticker", "trade_date"], "left_anti").union(
            updates_df
        ),
    )


def test_merge_updates_returns_latest_bars_for_batch_keys_only(session, warehouse):
    keys = [(ticker, day(n)) for ticker in "AB" for n in (1, 40, 70)]
    with warehouse.update() as txn:
        merge_updates(
            txn, make_panel(session, "price_feed", keys, update_id=5, close_price=1)
        )
        merged_df = merge_updates(
            txn,
            make_panel(
                session, "price_feed", keys[:3], update_id=[4, 6, 7], close_price=2
            ),
        )
    assert_same_rows(
        merged_df.select("ticker", "close_price"), [("A", 1), ("A", 2), ("A", 2)]
    )
    assert warehouse["current_bars"].count() == len(keys)


@pytest.mark.parametrize("stored_apart", [False, True])
def test_refresh_writes_features_and_signals_once_without_shuffle(
    session, warehouse, plans, stored_apart
):
    values = [1 + n * 37 % 23 for n in range(len(KEYS))]
    market_df = make_panel(
        session, "market_data", KEYS, close_price=values, value_idr=10**9
    )
    expert_df = make_panel(
        session,
        "expert_scores",
        KEYS + KEYS[:60],
        accumulation_score=values + values[:60],
    )
    bar_df = make_df(
        session, "market_data", ticker="A", trade_date=day(70), close_price=99
    )

    def build_layers(prices_df):
        return {
            "daily_price_feat": daily_price_feat(prices_df),
            "sig_accumulation": sig_accumulation(prices_df, expert_df),
        }

    if stored_apart:
        with warehouse.update() as txn:
            txn.replace_all(
                build_layers(upserts.store_prices(txn, market_df)), MONTH_PARTITION_EXPR
            )
            txn.notes["mart"] = {"scoring": {}}
            signal_mart.mark_in_sync(txn)
    else:
        refresh.store_baseline(warehouse, market_df, expert_df)
    with warehouse.update() as txn:
        refresh.apply_bars(txn, bar_df, expert_df)

    assert txn.folders("daily_price_feat") == txn.folders("sig_accumulation")
    assert "Exchange hash" not in plans["signal_panel"]
    for name, expected_df in build_layers(overwrite_keys(market_df, bar_df)).items():
        assert_same_rows(warehouse[name], expected_df)


def test_consolidation_compares_only_candidate_duplicates(
    session, warehouse, monkeypatch
):
    duplicate_keys = [KEYS[0], KEYS[140], KEYS[140], *EDGE_CASE_KEYS]
    conflicting_keys = [KEYS[1], *[KEYS[300]] * 3]
    closes = [1] * len(KEYS + EDGE_CASE_KEYS + duplicate_keys) + [2] * len(
        conflicting_keys
    )
    raw_df = make_panel(
        session,
        "market_data",
        KEYS + EDGE_CASE_KEYS + duplicate_keys + conflicting_keys,
        close_price=closes,
    )
    raw_df = raw_df.filter("trade_date IS NOT NULL")
    compared_row_counts = []

    def spy_settle_keys(df, key):
        compared_row_counts.append(df.count())
        return settle_keys(df, key)

    monkeypatch.setattr(settle, "settle_keys", spy_settle_keys)
    with warehouse.update() as txn:
        txn.replace("raw_market_data", raw_df.repartition(4))
        settle.consolidate_tables(txn, [MARKET_DATA])

    assert compared_row_counts[0] < len(KEYS) / 2
    expected_df = settle_keys(raw_df, MARKET_DATA.key).filter("NOT conflict")
    assert_same_rows(warehouse["market_data"], expected_df.select(MARKET_DATA.columns))
    assert_same_rows(
        warehouse["key_conflicts"],
        [("market_data", *KEYS[1], 2), ("market_data", *KEYS[300], 4)],
    )


def test_factor_coverage_counts_distinct_keys_and_never_matches_nulls(session):
    market_df = make_panel(session, "market_data", (KEYS + EDGE_CASE_KEYS) * 2)
    expert_df = make_panel(
        session,
        "expert_scores",
        [*KEYS[:200], *KEYS[:9], *EDGE_CASE_KEYS, ("D", day(1))],
    )
    assert_same_rows(factor_coverage(market_df, expert_df), [(395, 202)])


def test_seed_table_write_shuffles_only_candidate_duplicates(session, warehouse, plans):
    market_df = make_panel(
        session,
        "market_data",
        KEYS + KEYS[::50] + [KEYS[3], EDGE_CASE_KEYS[0]] * 2,
        close_price=1,
    )
    with warehouse.update() as txn:
        settle.store_seed_tables(txn, {"market_data": market_df})
    assert "Exchange hash" not in plans["market_data"].partition("FileScan")[0]
    assert_same_rows(warehouse["market_data"], market_df.distinct())


def test_stored_prices_and_factor_scores_are_shuffled_once_for_all_signals(
    session, warehouse, plans
):
    market_df = make_panel(
        session, "market_data", KEYS, close_price=list(range(len(KEYS)))
    )
    expert_df = make_panel(
        session, "expert_scores", KEYS[::2], accumulation_score=3, distribution_score=2
    )
    with warehouse.update() as txn:
        txn.replace_all({"market_data": market_df, "expert_scores": expert_df})
        signal_mart.build_from_stored(txn, ScoreConfig())
    assert plans["signal_panel"].count("Exchange hash") == 1
    assert_same_rows(
        warehouse["sig_accumulation"], sig_accumulation(market_df, expert_df)
    )
