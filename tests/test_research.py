"""Test the research analyses that SQL cannot express against brute-force results on small synthetic datasets."""

import math
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from quietbid.operators.scoring import PROXY_RANKS
from quietbid.research import comovement, factor_models, negative_control
from quietbid.research.bootstrap import edge_bootstrap_interval
from quietbid.research.growth import empirical_kelly_fraction
from quietbid.research.robustness import approx_edge_quantiles
from quietbid.research.walk_forward import point_in_time_sizing, purged_walk_forward
from quietbid.scaling.draws import ResamplingConfig
from quietbid.sources.tables import create_small_df
from tests.building import SIGNALS_SCHEMA, column, day, make_dates, make_df

OUTCOMES_SCHEMA = (
    "ticker string, trade_date date, signal_label string, fwd_ret_20d double"
)
RANKED_SCHEMA = (
    "r_accum double, r_anti_dist double, r_persist double, r_quiet double, "
    "fwd_ret_20d double, trade_date date, outcome_date date"
)


def collect_by_label(df) -> dict:
    return {row.signal_label: row for row in df.collect()}


def make_labelled_outcomes(spark, returns_by_label):
    rows = [
        ("T", day(1), label, value)
        for label, values in returns_by_label.items()
        for value in [*values, None]
    ]
    return create_small_df(spark, rows, OUTCOMES_SCHEMA)


def make_ranked_signals(spark, ranks: np.ndarray, returns: list, outcome_date=day(1)):
    columns = dict(zip(PROXY_RANKS, ranks.T.tolist(), strict=True))
    return make_df(
        spark,
        RANKED_SCHEMA,
        **columns,
        fwd_ret_20d=returns,
        trade_date=day(0),
        outcome_date=outcome_date,
    )


def test_sizing_and_walk_forward_have_no_lookahead_bias(spark):
    signals = make_df(
        spark,
        SIGNALS_SCHEMA,
        ticker="A",
        trade_date=make_dates(60),
        avg_value_20d=1e9,
        accum_score_20d=1.0,
        fwd_ret_20d=[0.1] * 40 + [None] * 20,
    )
    assert column(point_in_time_sizing(signals), "n_obs") == [0] * 20 + list(
        range(1, 41)
    )
    # The April fold trains on outcomes known by 24 March, which covers only the first four days of signals.
    assert column(purged_walk_forward(signals), "train_n", "test_month") == [0, 4]


def test_approx_quantiles_stay_within_rank_error_bound(spark):
    rng = np.random.default_rng(0)
    returns = {
        "wide": rng.standard_t(2, 60_000),
        "tied": rng.integers(3, size=999) / 10,
        "single": np.array([0.5]),
    }
    scores = make_labelled_outcomes(
        spark, {label: values.tolist() for label, values in returns.items()}
    )
    rows = approx_edge_quantiles(scores).collect()
    assert len(rows) == 15
    for label, pct, n_obs, estimate in rows:
        assert n_obs == len(returns[label])
        assert (returns[label] < estimate).sum() <= (pct / 100 + 0.001) * n_obs + 1
        assert (returns[label] <= estimate).sum() >= (pct / 100 - 0.001) * n_obs - 1


def test_kelly_fraction_matches_bisection_and_respects_bounds(spark):
    returns = {
        "two outcomes": [1.0] * 6 + [-1.0] * 4,
        "noisy": np.random.default_rng(0).normal(0.03, 0.3, 500).tolist(),
        "ruinous": [0.05] * 400 + [-3.0],
        "one windfall": [5000.0] + [-0.5] * 50,
        "absurd windfall": [1e12, -0.5],
        "losing": [0.1, -0.2],
        "fair": [110 / 100 - 1, 90 / 100 - 1],
        "flat": [0.0, 0.0],
        "always up": [0.01, 0.5],
    }
    actual = collect_by_label(
        empirical_kelly_fraction(make_labelled_outcomes(spark, returns))
    )
    for label, values in returns.items():
        r, low, high = np.maximum(values, -1), 0.0, 0.99
        for _ in range(60):
            mid = (low + high) / 2
            low, high = (mid, high) if np.mean(r / (1 + mid * r)) > 0 else (low, mid)
        assert actual[label].best_fraction == approx(low, abs=1e-10)
        assert actual[label].best_growth == approx(np.log1p(low * r).mean(), abs=1e-10)
    assert [
        actual[label].best_fraction for label in ("losing", "fair", "flat", "always up")
    ] == [0, 0, 0, 0.99]
    assert actual["two outcomes"].best_fraction == approx(
        actual["two outcomes"].kelly_raw
    )


def test_factor_weights_match_least_squares(spark):
    rng = np.random.default_rng(0)
    ranks = rng.random((300, 4))
    returns = rng.standard_t(2, 299)
    expected, *_ = np.linalg.lstsq(np.c_[np.ones(299), ranks[:-1]], returns, rcond=None)
    fitted = factor_models.fit_factor_weights(
        make_ranked_signals(spark, ranks, [*returns.tolist(), None])
    ).collect()
    assert [row.coefficient for row in fitted] == approx(expected.tolist(), rel=1e-9)
    assert [(row.default_weight, row.n_obs) for row in fitted] == [
        (weight, 299) for weight in (None, 0.4, 0.25, 0.2, 0.15)
    ]


@pytest.mark.parametrize(
    "last_rank",
    [lambda ranks: 1 - ranks[:, 0], lambda ranks: np.full(len(ranks), 1 / 3)],
)
def test_collinear_ranks_yield_null_coefficients(spark, last_rank):
    ranks = np.random.default_rng(0).random((50, 4))
    ranks[:, 3] = last_rank(ranks)
    fitted = factor_models.fit_factor_weights(
        make_ranked_signals(spark, ranks, ranks[:, 1].tolist())
    )
    assert column(fitted, "coefficient", "term") == [None] * 5


def test_information_coefficient_is_null_for_constant_rank(spark):
    ranks = np.array([[0, 1, 1 / 3, 0], [0.5, 0.5, 1 / 3, 1], [1, 0, 1 / 3, 0]])
    coefficients = factor_models.factor_information_coefficient(
        make_ranked_signals(spark, ranks, [0.1, 0.2, 0.3])
    )
    assert column(coefficients, "ic", "factor") == approx([1, -1, None, 0])


def test_win_model_minimizes_regularized_loss_on_outcomes_before_cutoff(spark):
    rng = np.random.default_rng(0)
    ranks = rng.random((400, 4))
    returns = np.where(ranks[:, 0] + rng.normal(0, 0.1, 400) > 0.8, 0.1, 0.0)
    signals = make_ranked_signals(
        spark, ranks, returns.tolist(), outcome_date=[day(1)] * 300 + [day(2)] * 100
    )

    model = factor_models.fit_win_probability(signals, known_before=day(2))

    weights = np.array([row.coefficient for row in model.collect()])
    features = np.c_[np.ones(400), ranks]
    probabilities = 1 / (1 + np.exp(-features @ weights))
    gradient = (
        features[:300].T @ (probabilities - (returns > 0))[:300] + np.r_[0, weights[1:]]
    )
    assert gradient == approx(np.zeros(5), abs=1e-9)
    predictions = factor_models.win_probability(signals, model).collect()
    assert [row.win_probability for row in predictions] == approx(
        probabilities.tolist()
    )


def test_win_probability_is_null_when_training_data_has_no_losses(spark):
    signals = make_ranked_signals(spark, np.eye(4), [0.1, 0.1, 0.1, None])
    model = factor_models.fit_win_probability(signals, known_before=day(2))
    assert [
        row.win_probability
        for row in factor_models.win_probability(signals, model).collect()
    ] == [None] * 4


@pytest.mark.parametrize("replace", [True, False])
@pytest.mark.parametrize(("population", "block_rows"), [(23, 5), (5 * 10**9, 10**9)])
def test_per_block_draw_counts_sum_to_sample_size(population, block_rows, replace):
    sample_size = population // 2
    config = ResamplingConfig(resamples=20_000, block_rows=block_rows)
    blocks = (
        pd.DataFrame({"group_rows": [population], "block": [block_id]})
        for block_id in range(5)
    )
    draw_counts = np.array(
        [config.draws_in(block, sample_size, [0], replace=replace) for block in blocks]
    )
    share = block_rows / population
    variance = (
        sample_size
        * share
        * (1 - share)
        * (1 if replace else (population - sample_size) / (population - 1))
    )
    assert (draw_counts.sum(axis=0) == sample_size).all()
    assert (draw_counts[0].mean(), draw_counts[0].var()) == approx(
        (sample_size * share, variance), rel=0.05
    )


def test_bootstrap_interval_matches_exhaustive_resampling(either_spark):
    rng = np.random.default_rng(0)
    sizes = {"one": [3], "two": [1, 4], "six": [1, 2, 3, 5, 8, 40]}
    returns = {
        label: [rng.standard_t(2, n) for n in counts] for label, counts in sizes.items()
    }
    rows = [
        (f"T{i}", day(1), label, r)
        for label, ticker_returns in returns.items()
        for i, series in enumerate(ticker_returns)
        for r in [*series.tolist(), None]
    ]

    actual = collect_by_label(
        edge_bootstrap_interval(
            create_small_df(either_spark, rows, OUTCOMES_SCHEMA),
            ResamplingConfig(block_rows=2),
        )
    )

    for label, ticker_returns in returns.items():
        resamples = [
            np.concatenate(draw)
            for draw in product(ticker_returns, repeat=len(ticker_returns))
        ]
        metrics = {
            "win_rate": [(r > 0).mean() for r in resamples],
            "avg_ret": [r.mean() for r in resamples],
        }
        for metric, values in metrics.items():
            for bound, percentiles in {"lo": [1, 5], "hi": [95, 99]}.items():
                lower, upper = np.percentile(values, percentiles, method="inverted_cdf")
                assert (
                    lower - 1e-12 <= actual[label][f"{metric}_{bound}"] <= upper + 1e-12
                )
        assert (actual[label].n_obs, actual[label].n_tickers) == (
            sum(sizes[label]),
            len(ticker_returns),
        )


def test_p_values_match_exact_permutation_test(spark):
    returns = [
        [0.0, 0.0, 0.1, 0.1, 0.3, -0.2, 9.0],
        [0.2, 0.1, 0.0, -1.0, 0.1],
        [0.7, 0.7, 0.7],
    ]
    labels = ["AABBCCC", "ABBCC", "DDE"]
    rows = [
        (f"T{i}", day(d), labels[d][i], r)
        for d in range(3)
        for i, r in enumerate(returns[d])
    ]
    scores = create_small_df(spark, [*rows, ("X", day(0), "A", None)], OUTCOMES_SCHEMA)

    actual = collect_by_label(
        negative_control.edge_negative_control(scores, ResamplingConfig(block_rows=3))
    )

    for label in "ABCDE":
        observed = [r for *_, row_label, r in rows if row_label == label]
        draws = product(
            *(combinations(returns[d], labels[d].count(label)) for d in range(3))
        )
        means = np.array([sum(map(sum, draw)) / len(observed) for draw in draws])
        assert actual[label].control_mean == approx(means.mean())
        assert actual[label].p_value == approx(
            (means >= np.mean(observed) - 1e-12).mean(), abs=0.04
        )
    assert actual == collect_by_label(
        negative_control.edge_negative_control(
            scores.repartition(5), ResamplingConfig(block_rows=3)
        )
    )


def test_blockwise_permutation_matches_full_day_permutation(spark):
    rng = np.random.default_rng(0)
    returns = rng.uniform(-1, 1, 40_000)
    is_label_a = rng.random(40_000) < 0.4
    rows = [
        (str(i), day(1), "A" if is_label_a[i] else "B", r)
        for i, r in enumerate(returns.tolist())
    ]
    permuted_sums = np.array(
        [rng.permutation(returns)[: is_label_a.sum()].sum() for _ in range(2000)]
    )

    actual = collect_by_label(
        negative_control.edge_negative_control(
            create_small_df(spark, rows, OUTCOMES_SCHEMA)
        )
    )

    assert actual["A"].p_value == approx(
        (permuted_sums >= returns[is_label_a].sum()).mean(), abs=0.04
    )


@pytest.mark.parametrize("bucket_rows", [32, comovement.BUCKET_ROWS])
def test_correlated_pair_search_has_high_recall_without_duplicates_or_false_positives(
    spark, bucket_rows
):
    rng = np.random.default_rng(0)
    common_factors = np.repeat(rng.normal(size=(151, 60)), [150] + [3] * 150, axis=0)
    series = math.sqrt(0.7) * common_factors + math.sqrt(0.3) * rng.normal(
        size=common_factors.shape
    )
    series[1] = series[0]
    expected = {
        (f"{a:03}", f"{b:03}"): c
        for (a, b), c in np.ndenumerate(np.corrcoef(series))
        if a < b and c >= 0.7
    }
    input_df = create_small_df(
        spark,
        [(f"{n:03}", row) for n, row in enumerate(series.tolist())],
        "ticker string, returns array<double>",
    )

    pairs = comovement.find_correlated_pairs(
        input_df, bucket_rows=bucket_rows
    ).collect()

    actual = {(a, b): c for a, b, c in pairs}
    assert actual == approx({pair: expected[pair] for pair in actual})
    assert len(pairs) == len(actual) >= 0.999 * len(expected)


def test_return_series_exclude_sparse_constant_and_illiquid_tickers(spark):
    returns = {
        "kept": [0.1, None, 0.2],
        "sparse": [0.1, None, None],
        "constant": [0.0, 0.0, None],
        "illiquid": [0.1, 0.2, 0.3],
    }
    rows = [
        (ticker, day(n), r, 0.0 if ticker == "illiquid" else 1e9, 1.0)
        for ticker, series in returns.items()
        for n, r in enumerate([9.0, *series])
    ]
    panel = create_small_df(
        spark,
        rows,
        "ticker string, trade_date date, ret_1d double, avg_value_20d double, accum_score_20d double",
    )
    assert comovement.build_return_series(
        panel, make_dates(4), min_returns=2
    ).collect() == [("kept", [0.1, 0.0, 0.2, 0.0])]
