"""Test features, signals and scores against hand-computed values."""

import datetime as dt

import pytest
from pyspark.sql.functions import col
from pytest import approx

from quietbid import ScoreConfig
from quietbid.operators import scoring
from quietbid.operators.features import daily_price_feat, with_price_features
from quietbid.operators.signals import sig_accumulation
from tests.building import SIGNALS_SCHEMA, column, day, make_dates, make_df
from tests.comparing import assert_same_rows, to_tuples


def make_prices(spark, close_prices, **overrides):
    return make_df(
        spark,
        "market_data",
        **{
            "ticker": "A",
            "trade_date": make_dates(len(close_prices)),
            "close_price": close_prices,
            **overrides,
        },
    )


def make_single_day_signals(spark, n_tickers, **overrides):
    defaults = {
        "avg_value_20d": 1e9,
        "accum_score_20d": 1.0,
        "dist_score_20d": 1.0,
        "persist_days_20d": 1,
        "ret_20d": 0.0,
    }
    return make_df(
        spark,
        SIGNALS_SCHEMA,
        ticker=list("ABCDEFGH"[:n_tickers]),
        trade_date=day(1),
        **defaults | overrides,
    )


def test_volatility_requires_two_returns(spark):
    features = with_price_features(make_prices(spark, [100, 110, 99]))
    assert column(features, "ret_1d") == approx([None, 0.1, -0.1])
    assert column(features, "vol_20d") == approx([None, None, 0.02**0.5])


def test_return_is_null_when_previous_close_is_zero(spark):
    assert column(
        with_price_features(make_prices(spark, [100, 0, 50, None, 7])), "ret_1d"
    ) == [None, -1, None, None, None]


def test_window_frames_span_20_rows_despite_date_gaps_and_duplicates(spark):
    values = list(range(1, 23))
    market = make_prices(
        spark, values, value_idr=values, trade_date=[day(n * n) for n in values]
    )
    first, *_, last = sorted(daily_price_feat(market.union(market)).collect())
    assert (last.close_lag1, last.close_lag5, last.close_lag20, last.close_fwd5) == (
        21,
        17,
        2,
        None,
    )
    assert last.avg_value_20d == sum(range(3, 23)) / 20
    assert (first.close_fwd5, first.close_fwd20, first.avg_value_20d) == (6, 21, 1)


def test_window_includes_unscored_days_and_ignores_scores_without_prices(spark):
    expert_scores = make_df(
        spark,
        "expert_scores",
        ticker="A",
        trade_date=[day(0), day(1), day(1), day(3)],
        accumulation_score=[99, 60, 60, 50],
        distribution_score=[0, 40, 40, 50],
    )
    signals = sig_accumulation(make_prices(spark, [1] * 23), expert_scores)
    assert column(signals, "accum_score_20d") == [60, 60] + [55] * 18 + [50, 50, None]
    assert column(signals, "persist_days_20d") == [1] * 20 + [0] * 3


def test_equal_means_tie_despite_floating_point_error(spark):
    keys = {"ticker": ["A", "A", "B", "B"], "trade_date": make_dates(2) * 2}
    expert_scores = make_df(
        spark, "expert_scores", **keys, accumulation_score=[0.1, 0.2, 0.15, 0.15]
    )
    _, mean_a, _, mean_b = column(
        sig_accumulation(make_df(spark, "market_data", **keys), expert_scores),
        "accum_score_20d",
    )
    assert mean_a == mean_b


def test_liquidity_threshold_is_inclusive_and_null_scores_are_excluded(spark):
    signals = make_single_day_signals(
        spark,
        4,
        avg_value_20d=[999_999_999.0, 1e9, 1e9, None],
        accum_score_20d=[1.0, 1.0, None, 1.0],
    )
    assert column(scoring.eligible_universe(signals), "ticker") == ["B"]
    assert_same_rows(scoring.universe_funnel(signals), [(day(1), 4, 2, 1, 1, 0)])


def test_nulls_rank_highest_and_ties_share_the_lowest_rank(spark):
    tied_scores = [1.0, 1.0, 2.0]
    ranked = scoring.cross_sectional_ranks(
        make_single_day_signals(
            spark,
            3,
            accum_score_20d=tied_scores,
            dist_score_20d=tied_scores,
            ret_20d=[0.1, 0.2, None],
        )
    )
    assert_same_rows(
        ranked.select("ticker", *scoring.PROXY_RANKS),
        [
            ("A", 0.0, 0.5, 0.0, 0.5),
            ("B", 0.0, 0.5, 0.0, 0.0),
            ("C", 1.0, 0.0, 0.0, 1.0),
        ],
    )


def test_score_is_zero_when_date_has_single_ticker(spark):
    assert_same_rows(
        scoring.score_decomposition(make_single_day_signals(spark, 1)),
        [("A", day(1), 0.0, "DISTRIBUTION", 0.0, 0.0, 0.0, 0.0)],
    )


def test_labels_use_unrounded_score(spark):
    labels = {
        85.0: "STEALTH_ACCUMULATION",
        84.996: "ACCUMULATION",
        70.0: "ACCUMULATION",
        15.004: "NEUTRAL",
        15.0: "DISTRIBUTION",
    }
    assert_same_rows(
        scoring.signal_label(
            make_df(spark, "raw_score double", raw_score=list(labels))
        ),
        list(labels.items()),
    )


@pytest.mark.parametrize(
    ("config", "expected"),
    [
        (ScoreConfig(), [15.0, 40.0]),
        (ScoreConfig(weights=(0, 0, 0, 1)), [100.0, 0.0]),
        (ScoreConfig(min_value=2e9), []),
    ],
)
def test_weights_and_liquidity_threshold_are_configurable(spark, config, expected):
    signals = make_single_day_signals(
        spark, 2, accum_score_20d=[1.0, 2.0], ret_20d=[0.0, 0.5]
    )
    assert column(scoring.score_history(signals, config), "bandar_score") == expected


def test_scores_are_independent_of_future_data_and_row_order(tiny):
    def compute_scores(market):
        history = scoring.score_history(sig_accumulation(market, tiny["expert_scores"]))
        return sorted(
            to_tuples(
                history.filter(before_cutoff).select(
                    "ticker", "trade_date", "bandar_score", "signal_label"
                )
            )
        )

    before_cutoff = col("trade_date") < dt.date(2024, 6, 1)
    assert (
        compute_scores(tiny["market_data"])
        == compute_scores(tiny["market_data"].filter(before_cutoff).repartition(5))
        != []
    )
