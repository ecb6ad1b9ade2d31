"""Check position sizing, label and outcome reports against hand-computed results with ties, nulls and boundary values."""

from quietbid.operators import screens
from quietbid.research import crosschecks, robustness, stability
from quietbid.research.walk_forward import sizing_backtest
from tests.building import SCORES_SCHEMA, SIGNALS_SCHEMA, day, make_dates, make_df
from tests.comparing import assert_same_rows


def sizes(spark):
    return make_df(
        spark,
        "ticker string, signal_label string, bandar_score double, win_rate double, payoff_ratio double, "
        "kelly_full double, suggested_weight double, sizing_caveat string, edge_sample_size bigint",
        ticker=list("BACDEF"),
        signal_label=list("XXYYYX"),
        win_rate=[0.6, 0.6, 0.5, 0.7, 0.6, 0.6],
        kelly_full=[0.2, 0.2, 0.4, 0.0, 0.0005, 0.2],
        suggested_weight=[0.05, 0.05, 0.1, 0.0, 0.0001, 0.1],
        sizing_caveat=["OK"] * 5 + ["HIGH_VOLATILITY"],
    )


def test_sizing_with_real_edge_sorts_by_weight_then_ticker(spark):
    assert [
        row.ticker for row in screens.sizing_with_real_edge(sizes(spark)).collect()
    ] == list("CABE")
    assert [
        row.ticker
        for row in screens.sizing_with_real_edge(sizes(spark), limit=2).collect()
    ] == list("CA")


def test_edge_disclosure_groups_all_tickers_by_label_and_caveat(spark):
    expected = [
        ("X", "HIGH_VOLATILITY", 1, 0.6, 0.2),
        ("X", "OK", 2, 0.6, 0.2),
        ("Y", "OK", 3, 0.6, 0.1335),
    ]
    assert_same_rows(screens.edge_disclosure(sizes(spark)), expected, ordered=True)


def test_sector_exposure_sums_weights_without_caveats_and_keeps_null_sectors(spark):
    issuers_df = make_df(
        spark,
        "issuers",
        ticker=list("ABCDF"),
        sector=["Banks", "Banks", None, "Mines", "Mines"],
    )
    assert_same_rows(
        screens.sector_exposure(sizes(spark), issuers_df),
        [("Banks", 2, 0.1), (None, 2, 0.1001)],
    )


def test_backtest_starts_trading_once_50_outcomes_are_known(spark):
    signals_df = make_df(
        spark,
        SIGNALS_SCHEMA,
        ticker=[f"T{n}" for n in range(25) for _ in range(24)],
        trade_date=make_dates(24) * 25,
        close_price=([100] * 22 + [110, 99]) * 24 + [100] * 22 + [110, None],
        fwd_ret_20d=([0.2, -0.1] + [None] * 22) * 25,
        avg_value_20d=1e9,
        accum_score_20d=1.0,
    )
    # A 50% win rate and 2:1 payoff give a Kelly fraction of 0.25, then quartered, halved for thin liquidity, and rounded.
    gain, loss = 25 * 0.0313 * 0.1, 24 * 0.0313 * 0.1
    assert_same_rows(
        sizing_backtest(signals_df),
        [
            *((date, 0, 0.0, 0.0, 1.0, 0.0) for date in make_dates(21)),
            (day(22), 25, 0.7825, gain, 1 + gain, 0.0),
            (day(23), 25, 0.7825, -loss, (1 + gain) * (1 - loss), loss),
            (day(24), 25, 0.7825, 0.0, (1 + gain) * (1 - loss), loss),
        ],
    )


def test_sampling_phases_count_unscored_rows_and_repeat_every_20_rows(spark):
    signals_df = make_df(
        spark,
        SIGNALS_SCHEMA,
        ticker="A",
        trade_date=make_dates(22),
        avg_value_20d=[1e9, 0.0] + [1e9] * 20,
        accum_score_20d=1.0,
        fwd_ret_20d=[0.1, 9.0] + [None] * 18 + [0.0, -0.2],
    )
    expected = [("DISTRIBUTION", 0, 2, 0.5, 0.05), ("DISTRIBUTION", 1, 1, 0.0, -0.2)]
    assert_same_rows(robustness.non_overlapping_edge(signals_df), expected)


def test_score_bands_start_at_multiples_of_10_and_top_band_includes_100(spark):
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        bandar_score=[9.99, 10.0, 90.0, 90.0, 99.99, 100.0],
        fwd_ret_5d=[0.1, None, 0.0, 0.0, 0.1, 0.7],
        fwd_ret_20d=[None, -0.1, None, None, None, 0.3],
    )
    expected_5d = [(5, 0, 1, 1.0, 0.1, 0.1), (5, 90, 4, 0.5, 0.2, 0.05)]
    expected_20d = [(20, 10, 1, 0.0, -0.1, -0.1), (20, 90, 1, 1.0, 0.3, 0.3)]
    assert_same_rows(
        robustness.edge_by_score_band(scores_df), expected_5d + expected_20d
    )


def test_parameter_sensitivity_ranks_per_liquidity_floor_and_labels_per_weighting(
    spark,
):
    signals_df = make_df(
        spark,
        SIGNALS_SCHEMA,
        ticker=list("AABBC"),
        trade_date=[*make_dates(2), *make_dates(2), day(1)],
        avg_value_20d=[10.0, 10.0, 9.0, 9.0, None],
        accum_score_20d=[2.0, 2.0, 1.0, 1.0, 3.0],
        dist_score_20d=[1.0, 1.0, 2.0, 2.0, 0.0],
        persist_days_20d=[2, 2, 1, 1, 3],
        ret_20d=[0.2, 0.2, 0.1, 0.1, 0.0],
        fwd_ret_20d=[0.2, -0.1, 0.0, None, 9.0],
    )
    ticker_a_stats = (2, 0.5, 0.05, 0.25)
    ticker_b_stats = (1, 0.0, 0.0, None)
    assert_same_rows(
        robustness.parameter_sensitivity(signals_df, floors=[0, 10]),
        [
            (0, "default", "STEALTH_ACCUMULATION", *ticker_a_stats),
            (0, "default", "DISTRIBUTION", *ticker_b_stats),
            (0, "equal", "ACCUMULATION", *ticker_a_stats),
            (0, "equal", "NEUTRAL", *ticker_b_stats),
            (10, "default", "DISTRIBUTION", *ticker_a_stats),
            (10, "equal", "DISTRIBUTION", *ticker_a_stats),
        ],
    )


def make_labelled_scores(spark):
    return make_df(
        spark,
        SCORES_SCHEMA,
        ticker=list("AAAAAB"),
        trade_date=[day(n) for n in (1, 2, 50, 51, 52, 1)],
        signal_label=list("XXXYXY"),
        bandar_score=[70.0, 80.0, 80.0, 10.0, 75.0, 5.0],
        close_price=[100, None, 125, 0, 50, None],
    )


def test_transitions_span_gaps_but_not_tickers(spark):
    expected = [("X", "X", 2, 2 / 3), ("X", "Y", 1, 1 / 3), ("Y", "X", 1, 1.0)]
    assert_same_rows(stability.label_transitions(make_labelled_scores(spark)), expected)


def test_episodes_span_gaps_and_returns_require_two_valid_closes(spark):
    assert_same_rows(
        stability.label_episodes(make_labelled_scores(spark)),
        [
            ("A", day(1), day(50), "X", 3, 80.0, 0.25, "Y"),
            ("A", day(51), day(51), "Y", 1, 10.0, None, "X"),
            ("A", day(52), day(52), "X", 1, 75.0, 0.0, None),
            ("B", day(1), day(1), "Y", 1, 5.0, None, None),
        ],
    )


def test_proxy_broker_agreement_keeps_unmatched_dates(spark):
    def make_scores(day_numbers, scores, returns, label):
        columns = {
            "bandar_score": scores,
            "fwd_ret_20d": returns,
            "signal_label": label,
        }
        return make_df(
            spark,
            SCORES_SCHEMA,
            ticker="A",
            trade_date=list(map(day, day_numbers)),
            **columns,
        )

    proxy_df = make_scores([1, 2, 3], [70.0, 50.0, 1.0], [0.1, None, None], "X")
    broker_df = make_scores([1, 2, 4], [80.0, 50.0, 1.0], [0.1, None, 0.4], "Y")
    assert_same_rows(
        crosschecks.proxy_broker_agreement(proxy_df, broker_df),
        [
            ("X", "Y", 2, 1, 5.0, 0.1),
            ("X", "UNSCORED", 1, 1, None, None),
            ("UNSCORED", "Y", 1, 1, None, 0.4),
        ],
    )


def test_upstream_labels_match_exactly_and_missing_rows_get_null_labels(spark):
    scores_df = make_df(
        spark, SCORES_SCHEMA, ticker="A", trade_date=make_dates(5), signal_label="X"
    )
    upstream_df = make_df(
        spark,
        "stock_scores",
        ticker="A",
        trade_date=[day(1), *make_dates(4)],
        src_bandar_signal=["BUY", "BUY", "BUY", "buy ", None],
        src_bandar_score=[0, 0, 50, None, 7],
    )
    assert_same_rows(
        crosschecks.upstream_label_crosscheck(scores_df, upstream_df),
        [
            ("X", "BUY", 2, 2, 0.4, 25.0),
            ("X", "buy ", 1, 1, 0.2, None),
            ("X", None, 2, 1, 0.4, 7.0),
        ],
    )


def test_relative_strength_uses_as_of_index_level_without_lookahead(spark):
    market_df = make_df(
        spark,
        "market_data",
        ticker="A",
        trade_date=make_dates(23),
        close_price=[100, 100, 0] + [150] * 20,
    )
    index_df = make_df(
        spark,
        "index_daily",
        index_code=["BROAD"] * 5 + ["broad"],
        trade_date=[day(n) for n in (2, 2, 20, 22, 23, 1)],
        close_level=[200, 200, 250, None, 100, 1],
    )
    assert_same_rows(
        crosschecks.index_relative_strength(market_df, index_df).drop("ticker"),
        [
            (day(21), day(1), 0.5, None, None),
            (day(22), day(2), 0.5, 0.25, 1.2),
            (day(23), day(3), None, -0.5, None),
        ],
    )
