"""Tests for signal edge and Kelly position sizing, using hand-computed expected values."""

from quietbid import SizingConfig
from quietbid.operators import sizing
from quietbid.operators.edge import compute_edge_by_label, signal_edge
from quietbid.sources.tables import create_small_df
from tests.building import SCORES_SCHEMA, column, day, make_dates, make_df
from tests.comparing import assert_same_rows

EVIDENCE_SCHEMA = (
    "n_obs bigint, win_rate double, avg_win double, avg_loss double, vol_20d double"
)

# Each case pairs an input row with the expected (raw Kelly fraction, suggested weight, caveat).
CASES = [
    ((400, 0.4, 1.0, 1.0, 0.02), (-0.2, 0.0, "NO_EDGE")),
    ((200, 0.5, 1.0, 1.0, 0.09), (0.0, 0.0, "NO_EDGE")),
    ((3, 1.0, 1.0, None, 0.02), (None, 0.0, "INSUFFICIENT_SAMPLE")),
    ((201, 0.0, None, 1.0, 0.02), (None, 0.0, "OK")),
    ((202, 0.5, 1.0, 0.0, 0.02), (None, 0.0, "OK")),
    ((100, 0.55, 1.5, 1.0, 0.05), (0.25, 0.0625, "OK")),
    ((203, 0.55, 1.5, 1.0, None), (0.25, 0.0625, "OK")),
    ((99, 0.55, 1.5, 1.0, 0.02), (0.25, 0.0313, "OK")),
    ((204, 0.6, 2.0, 1.0, 0.06), (0.4, 0.05, "HIGH_VOLATILITY")),
    ((50, 0.6, 2.0, 1.0, 0.02), (0.4, 0.05, "OK")),
    ((49, 0.6, 2.0, 1.0, 0.06), (0.4, 0.025, "INSUFFICIENT_SAMPLE")),
    ((205, 0.8, 2.0, 1.0, 0.02), (0.7, 0.1, "OK")),
    ((206, 0.8, 2.0, 1.0, 0.06), (0.7, 0.0875, "HIGH_VOLATILITY")),
]


def test_sizing_applies_haircuts_cap_and_caveats(spark):
    stats_df = create_small_df(spark, [inputs for inputs, _ in CASES], EVIDENCE_SCHEMA)
    sized_df = sizing.sizing_caveat(
        sizing.suggested_weight(sizing.kelly_fraction(stats_df))
    )
    assert_same_rows(
        sized_df.drop("payoff_ratio", "kelly_full"),
        [inputs + expected for inputs, expected in CASES],
    )


def test_kelly_share_and_max_weight_are_configurable(spark):
    kelly_df = sizing.kelly_fraction(
        create_small_df(spark, [(200, 0.8, 2.0, 1.0, 0.02)], EVIDENCE_SCHEMA)
    )
    aggressive_config = SizingConfig(kelly_share=0.5, max_weight=1)
    assert (
        sizing.suggested_weight(kelly_df, aggressive_config).first().suggested_weight
        == 0.35
    )


def test_signal_edge_counts_zero_return_as_loss_and_uses_exact_median(spark):
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        signal_label=["L"] * 5 + ["UNMEASURED"],
        fwd_ret_20d=[0.1, 0.2, 0.0, -0.1, None, None],
    )
    assert_same_rows(signal_edge(scores_df), [("L", 4, 0.5, 0.15, 0.05, 0.05, 0.05)])


def test_ticker_without_edge_stats_for_latest_label_is_counted_but_not_sized(spark):
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        ticker=["A", "A", "B"],
        trade_date=[day(1), day(2), day(1)],
        signal_label=["NEUTRAL", "ACCUMULATION", "NEUTRAL"],
        fwd_ret_20d=[0.2, None, -0.1],
    )
    edge_df = compute_edge_by_label(scores_df)
    lenient_config = SizingConfig(min_sample=2)
    assert column(sizing.position_sizing(scores_df, edge_df), "ticker") == ["B"]
    assert_same_rows(
        sizing.proven_edge_count(scores_df, edge_df, lenient_config), [(2, 1, 1, 0)]
    )
    assert_same_rows(
        sizing.bucket_edge_report(edge_df, lenient_config),
        [("NEUTRAL", 2, 0.5, 2.0, 0.05, 0.25, "OK")],
    )


def test_weight_is_zero_when_returns_have_no_edge(spark):
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        ticker=["A"] * 100 + ["B"] * 100,
        trade_date=make_dates(100) * 2,
        signal_label="L",
        fwd_ret_20d=[0.1, -0.1] * 100,
    )
    (explanation,) = sizing.explain_sizing(
        scores_df, compute_edge_by_label(scores_df), tickers=["B", "UNKNOWN"]
    ).collect()
    assert (explanation.ticker, explanation.n_obs) == ("B", 200)
    assert (explanation.suggested_weight, explanation.sizing_caveat) == (0, "NO_EDGE")
