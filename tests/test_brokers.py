"""Hand-computed test cases for broker flows and behaviour."""

import datetime as dt
from itertools import combinations

from pyspark.sql.functions import expr

from quietbid import ParquetTables
from quietbid.operators import broker_behaviour, broker_flow
from quietbid.operators.quality import traded_value_reconciliation
from quietbid.research.broker_origin import infer_broker_origin
from quietbid.scaling.set_join import SETS_PER_TILE
from tests.building import SCORES_SCHEMA, column, day, make_dates, make_df
from tests.comparing import assert_same_rows

FLOW_SIGNALS_SCHEMA = (
    "ticker string, trade_date date, close_price decimal(18,4), close_lag20 decimal(18,4), close_fwd20 decimal(18,4), "
    "foreign_net_20d bigint, total_value_20d double, hhi_20d double, top_buyer_code string, "
    "top_buyer_persistence bigint, vol_20d double"
)


def compute_broker_net(spark, **columns):
    summary = make_df(
        spark,
        "broker_summary",
        **{"ticker": "T", "trade_date": day(1), "sell_value": 0, **columns},
    )
    return broker_flow.broker_net(
        summary,
        make_df(spark, "brokers", broker_code=["A", "B"], is_foreign=[True, None]),
    )


def test_daily_agg_with_foreign_unflagged_and_unmapped_brokers(spark):
    net_df = compute_broker_net(
        spark, broker_code=list("ABC"), buy_value=[100, 50, 0], sell_value=[40, 10, 100]
    )
    assert_same_rows(
        broker_flow.daily_broker_agg(net_df),
        [("T", day(1), 150.0, 100, 60, 0.52, "A", 0.6)],
    )


def test_top_buyer_handles_ties_net_sellers_and_nulls(spark):
    net_df = compute_broker_net(
        spark,
        trade_date=[day(n) for n in (1, 1, 2, 2, 3, 3, 4, 4)] + [None],
        broker_code=["C", "B", None, "Z", "B", "C", "C", "B", "B"],
        buy_value=[0, 0, 10**12, 10**12, None, 0, None, None, 1],
        sell_value=[10, 10, 0, 0, 0, 5, 0, 0, 0],
    )
    assert_same_rows(
        broker_flow.daily_broker_agg(net_df),
        [
            ("T", day(1), 10.0, 0, 0, 0.0, "B", None),
            ("T", day(2), 1e12, 2 * 10**12, 0, 0.5, "Z", 0.5),
            ("T", day(3), 2.5, 0, 0, 0.0, "C", None),
            ("T", day(4), None, 0, 0, 0.0, "B", None),
        ],
    )


def test_persistence_looks_back_four_calendar_weeks(spark):
    dates = [dt.date(2024, 1, n) for n in (1, 2, 28, 29)]
    daily_df = broker_flow.daily_broker_agg(
        compute_broker_net(
            spark, trade_date=dates, broker_code=["A", None, "A", "A"], buy_value=1
        )
    )
    assert column(
        broker_flow.top_buyer_persistence(daily_df), "top_buyer_persistence"
    ) == [1, 0, 2, 2]


def test_unmatched_days_count_in_pre_join_windows_only(spark):
    daily_df = broker_flow.daily_broker_agg(
        compute_broker_net(
            spark, trade_date=[day(1), day(3)], broker_code="A", buy_value=[7, 2]
        )
    )
    market = make_df(
        spark,
        "market_data",
        ticker="T",
        trade_date=[day(2), day(3)],
        value_idr=[10, 20],
    )
    (signal,) = broker_flow.broker_flow_signals(daily_df, market).collect()
    assert (signal.trade_date, signal.foreign_net_20d) == (day(3), 2)
    assert (signal.top_buyer_persistence, signal.avg_value_20d) == (2, 15)


def test_inventory_cost_ignores_partial_sales_and_resets_when_position_closes(spark):
    summary = make_df(
        spark,
        "broker_summary",
        ticker="T",
        broker_code=["A"] * 7 + ["SOLD OUT"] * 2,
        trade_date=make_dates(7) + make_dates(2),
        buy_lot=[5, 0, 10, 0, 6, -1, None, 1, 0],
        buy_value=[500_000, 0, 100_000, 0, 120_000, 0, 0, 100, 0],
        sell_lot=[0, 9, 0, 5, 1, 0, 3, 0, 1],
        sell_value=0,
    )
    assert_same_rows(
        broker_behaviour.broker_inventory_cost(summary), [("T", "A", 10, 150.0, day(3))]
    )


def test_buyer_rings_are_transitive_within_ticker(spark):
    buy_days = {
        ("T", "A"): range(10),
        ("T", "B"): range(25),
        ("T", "C"): range(15, 25),
        ("T", "D"): range(9),
        ("U", "A"): range(25),
    }
    tickers, codes, dates = map(
        list,
        zip(
            *(
                (*key, day(n))
                for key, day_numbers in buy_days.items()
                for n in day_numbers
            ),
            strict=True,
        ),
    )
    rings = broker_behaviour.buyer_rings(
        compute_broker_net(
            spark, ticker=tickers, broker_code=codes, trade_date=dates, buy_value=1
        )
    )
    assert_same_rows(
        rings, [("T", "A", "A", 3, 10), ("T", "B", "A", 3, 25), ("T", "C", "A", 3, 10)]
    )


def test_inferred_origin_ranks_foreign_brokers_above_domestic(spark, data_root):
    tables = ParquetTables(spark, str(data_root / "sf0.1"))
    rows = infer_broker_origin(
        tables["broker_summary"], tables["brokers"], tables["expert_scores"]
    ).collect()
    foreign, domestic = (
        [row.p_foreign for row in rows if row.listed_foreign is flag]
        for flag in (True, False)
    )
    assert all(0 <= row.p_foreign <= 1 for row in rows)
    assert sum(f > d for f in foreign for d in domestic) >= 0.9 * len(foreign) * len(
        domestic
    )


def test_broker_label_does_not_leak_into_own_estimate(spark, hostile_dir):
    tables = ParquetTables(spark, hostile_dir)

    def estimate_origins(is_foreign):
        brokers = tables["brokers"].withColumn(
            "is_foreign", expr(f"if(broker_code = 'B1', {is_foreign}, is_foreign)")
        )
        return {
            row.broker_code: row.p_foreign
            for row in infer_broker_origin(
                tables["broker_summary"], brokers, tables["expert_scores"]
            ).collect()
        }

    as_foreign = estimate_origins(True)
    as_domestic = estimate_origins(False)
    assert as_foreign["B1"] == as_domestic["B1"]
    assert as_foreign["B2"] != as_domestic["B2"]


def test_buyer_rings_when_broker_count_exceeds_tile_size(spark):
    # Each pair of brokers buys in two five-day periods. No other broker shares both periods with that pair.
    broker_periods = [
        periods for periods in list(combinations(range(52), 2))[:1300] for _ in range(2)
    ]
    buys = [
        (f"{n:04}", day(5 * period + d))
        for n, periods in enumerate(broker_periods)
        for period in periods
        for d in range(5)
    ]
    codes, dates = map(list, zip(*buys, strict=True))
    assert len(broker_periods) > SETS_PER_TILE

    rings = broker_behaviour.buyer_rings(
        compute_broker_net(spark, broker_code=codes, trade_date=dates, buy_value=1)
    )

    assert_same_rows(
        rings,
        [
            ("T", f"{n:04}", f"{n - n % 2:04}", 2, 10)
            for n in range(len(broker_periods))
        ],
    )


def test_order_flow_score_matches_hand_computed_values(either_spark):
    signals = make_df(
        either_spark,
        FLOW_SIGNALS_SCHEMA,
        ticker=list("ABCDEXY"),
        trade_date=[day(1)] * 5 + [day(2)] * 2,
        foreign_net_20d=[50, 10, -20, 0, 0, None, 0],
        total_value_20d=[100.0, 0.0, 100.0, 1.0, 1.0, 1.0, 1.0],
        hhi_20d=[0.5, 0.5, 0.2, 1.0, 1.0, 0.9, 0.1],
        top_buyer_persistence=[3, 5, 1, 9, 9, 2, 1],
        close_price=[100, 90, 120, 100, 100, 200, 0],
        close_lag20=[100, 100, 100, 0, None, 100, 100],
        close_fwd20=[110, None, 120, 100, 100, 100, 100],
    )
    scores = broker_flow.broker_score(signals)
    assert_same_rows(
        scores.select(
            "ticker",
            "accum_intensity",
            "ret_20d",
            "fwd_ret_20d",
            "bandar_score",
            "signal_label",
        ),
        [
            ("A", 0.5, 0.0, 0.1, 50.0, "NEUTRAL"),
            ("B", None, -0.1, None, 40 + 12.5 + 20 + 15, "STEALTH_ACCUMULATION"),
            ("C", -0.2, 0.2, 0.0, 0.0, "DISTRIBUTION"),
            ("X", None, 1.0, -0.5, 85.0, "STEALTH_ACCUMULATION"),
            ("Y", 0.0, -1.0, None, 15.0, "DISTRIBUTION"),
        ],
    )


def test_order_flow_edge_treats_zero_as_loss_and_skips_null_returns(spark):
    returns = [0.2, 0.2, 0.0, -0.2, None, 0.1, 0.0, None]
    edge = broker_flow.broker_signal_edge(
        make_df(
            spark, SCORES_SCHEMA, signal_label=list("AAAAABCD"), fwd_ret_20d=returns
        )
    )
    assert_same_rows(
        edge,
        [("A", 4, 0.5, 0.2, 0.1), ("B", 1, 1.0, 0.1, None), ("C", 1, 0.0, None, 0.0)],
    )


def test_order_flow_sizing_at_haircut_thresholds(spark):
    edge = make_df(
        spark,
        "signal_label string, n_obs bigint, win_rate double, avg_win double, avg_loss double",
        signal_label=list("ABC"),
        n_obs=[100, 99, 500],
        win_rate=[0.6, 0.5625, 1.0],
        avg_win=[0.2, 0.1, 0.1],
        avg_loss=[0.1, 0.1, None],
    )
    scores = make_df(
        spark,
        f"{SCORES_SCHEMA}, top_buyer_code string",
        ticker=[
            "calm",
            "wild",
            "unknown",
            "thin",
            "lossless",
            "unmeasured",
            "unmeasured",
        ],
        trade_date=[day(2)] * 6 + [day(1)],
        signal_label=list("AAABCDA"),
        vol_20d=[0.05, 0.0501, None, 0.0, 0.0, 0.0, 0.0],
    )
    sizing_df = broker_flow.broker_sizing(scores, edge)
    assert_same_rows(
        sizing_df.select(
            "ticker", "win_rate", "payoff", "kelly_full", "suggested_weight"
        ),
        [
            ("calm", 0.6, 2.0, 0.4, 0.1),
            ("wild", 0.6, 2.0, 0.4, 0.05),
            ("unknown", 0.6, 2.0, 0.4, 0.1),
            ("thin", 0.563, 1.0, 0.125, 0.0156),
            ("lossless", 1.0, None, 0.0, 0.0),
        ],
    )


def test_league_table_across_month_boundary(spark):
    net_df = compute_broker_net(
        spark,
        ticker=["T", "U", "T", "T", "T", None],
        trade_date=[day(31)] * 4 + [day(32), day(32)],
        broker_code=["A", "A", "B", None, "B", "B"],
        buy_value=[30, 60, 30, 5, None, 7],
    )
    league = broker_behaviour.broker_league_table(
        net_df, broker_flow.daily_broker_agg(net_df)
    )
    assert_same_rows(
        league,
        [
            (day(1), "A", True, 2, 90, 90, 0.75, 2),
            (day(1), "B", False, 1, 30, 30, 0.25, 0),
            (day(32), "B", False, 1, 0, 0, None, 1),
        ],
    )


def test_follow_edge_counts_only_net_buy_days_with_forward_returns(spark):
    dates = [day(n) for n in (1, 1, 2, 3, 3, 4, 5, 6, 1)]
    net_df = compute_broker_net(
        spark,
        trade_date=dates,
        broker_code=list("AAAAAAAAB"),
        buy_value=[15, 15, 10, 5, -5, 1, 1, 1, None],
    )
    features = make_df(
        spark,
        FLOW_SIGNALS_SCHEMA,
        ticker="T",
        trade_date=make_dates(5),
        close_price=[100, 100, 100, 0, 100],
        close_fwd20=[120, 100, 900, 900, None],
    )
    assert_same_rows(
        broker_behaviour.broker_follow_edge(net_df, features),
        [("A", 2, 0.5, 0.1, 0.15, 0.1)],
    )


def test_reconciliation_compares_only_values_present_in_both_sources(spark):
    totals = {
        "ticker": list("TTTTTU"),
        "trade_date": make_dates(6),
        "total_value": [100.0, 100.0, 0.0, 9.0, 9.0, 9.0],
    }
    daily_df = make_df(
        spark, "ticker string, trade_date date, total_value double", **totals
    )
    market = make_df(
        spark,
        "market_data",
        ticker="T",
        trade_date=[day(1), *make_dates(4)],
        value_idr=[110, 110, 70, 5, None],
    )
    assert_same_rows(
        traded_value_reconciliation(daily_df, market),
        [("T", 5, 1, 2, 0.2, 0.3), ("U", 1, 1, 0, None, None)],
    )
