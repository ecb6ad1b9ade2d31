"""Test the watchlist, screens, metrics and lookups on small hand-written views."""

from itertools import product

import pytest

from quietbid.operators import lookup, metrics, screens
from quietbid.operators.watchlist import stale_watchlist_entries, watchlist
from tests.building import SCORES_SCHEMA, day, make_df
from tests.comparing import assert_same_rows

WATCHLIST_SCHEMA = (
    "ticker string, company_name string, sector string, trade_date date, close_price decimal(18,4), "
    "bandar_score double, signal_label string, persist_days_20d bigint, ret_20d_pct double, avg_value_20d double, "
    "src_bandar_signal string, src_smart_money_label string"
)


@pytest.fixture(scope="module")
def view(spark):
    return make_df(
        spark,
        WATCHLIST_SCHEMA,
        ticker=list("ABCDEFG"),
        sector=["Ore", "Ore", "ore", None, "Ore", "Ore", None],
        signal_label=[
            "ACCUMULATION",
            "STEALTH_ACCUMULATION",
            "ACCUMULATION",
            "ACCUMULATION",
            *["DISTRIBUTION"] * 3,
        ],
        bandar_score=[85.0, 85.0, 72.0, 72.0, 9.0, 3.0, 5.0],
        persist_days_20d=[10, 12, 20, 20, 0, 0, 0],
        ret_20d_pct=[-9.0, 0.0, 1.0, None, 0.0, 0.0, 0.0],
        avg_value_20d=[5e9, 4e9, 6e9, 7e9, 1e9, 1e9, 1e9],
    )


def tickers(df) -> str:
    return "".join(row.ticker for row in df.collect())


def test_watchlist_keeps_stale_tickers_and_joins_labels_on_exact_date(spark):
    scores = make_df(
        spark,
        SCORES_SCHEMA,
        ticker="A",
        trade_date=[day(0), day(1)],
        signal_label="NEUTRAL",
        ret_20d=0.00125,
    )
    issuers = make_df(spark, "issuers", ticker="a", company_name="Another ticker")
    stock_scores = make_df(
        spark,
        "stock_scores",
        ticker="A",
        trade_date=[day(0), day(2)],
        src_bandar_signal="UP",
    )
    (entry,) = watchlist(scores, issuers, stock_scores).collect()
    assert (entry.trade_date, entry.ret_20d_pct) == (day(1), 0.13)
    assert (entry.company_name, entry.src_bandar_signal) == (None, None)

    market = make_df(
        spark, "market_data", ticker=["A", "B"], trade_date=[day(2), day(5)]
    )
    assert_same_rows(
        stale_watchlist_entries(scores, market, issuers),
        [("A", day(1), "NEUTRAL", 4, day(2), None)],
    )


def test_screens_sort_results_and_break_ties_by_ticker(view):
    assert tickers(screens.stealth_accumulation_screen(view, limit=3)) == "BAC"
    assert tickers(screens.persistent_accumulation_screen(view)) == "CDBA"
    assert tickers(screens.strict_stealth_screen(view)) == ""
    assert tickers(screens.strict_stealth_screen(view, min_value=4e9)) == "B"
    assert tickers(screens.distribution_warning(view)) == "FGE"
    assert tickers(screens.distribution_warning(view, sector="Ore")) == "FE"
    assert (
        tickers(screens.sector_distribution_warning(view, limit=1).orderBy("ticker"))
        == "FG"
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, "ACD"),
        ({"min_persist_days": 20}, "CD"),
        ({"max_abs_ret_pct": 5}, "C"),
        ({"min_value": 7e9}, "D"),
        ({"sort_by": "ret_20d_pct"}, "CAD"),
        ({"sort_by": "bandar_score", "ascending": True}, "CDA"),
    ],
)
def test_quiet_liquid_watchlist_applies_filter_and_sort_settings(
    view, settings, expected
):
    assert tickers(screens.quiet_liquid_watchlist(view, **settings)) == expected


def test_metrics_filter_and_group_by_declared_fields(view):
    result = metrics.query_metrics(
        view, metrics.WATCHLIST, ["ret_20d_pct"], ["sector"], "bandar_score > 50"
    )
    assert_same_rows(result, [("Ore", -4.5), ("ore", 1.0), (None, None)])
    assert_same_rows(
        metrics.query_metrics(view, metrics.WATCHLIST, ["persist_days_20d"]),
        [(62 / 7,)],
    )


@pytest.mark.parametrize(
    "asked",
    [
        {"measures": ["close_price"]},
        {"measures": ["sector"]},
        {"by": ["bandar_score"]},
        {"where": "close_price > 1"},
    ],
)
def test_metrics_reject_undeclared_fields(view, asked):
    with pytest.raises(ValueError):
        metrics.query_metrics(view, metrics.WATCHLIST, **asked)


def test_ticker_lookup_normalizes_only_ascii_case_and_spaces(spark):
    scores = make_df(
        spark,
        SCORES_SCHEMA,
        ticker=["AB", "AB", "É"],
        trade_date=[day(1), day(3), day(1)],
        bandar_score=[9.0, 2.0, 0.0],
        signal_label="L",
    )
    queries = [" ab ", "\tAB", "é", "", None]
    result = lookup.ticker_lookup(
        make_df(
            spark, "ticker_requests", request_id=list(range(5)), ticker_text=queries
        ),
        scores,
    )
    unmatched_rows = [
        (n, query, False, None, None, None, 0, None) for n, query in enumerate(queries)
    ][1:]
    assert_same_rows(
        result, [(0, "AB", True, day(3), 2.0, "L", 2, day(1)), *unmatched_rows]
    )


def test_similar_tickers_are_exactly_those_at_edit_distance_one(spark):
    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words = [
        "".join(letters)
        for length in range(6)
        for letters in product("AB😀", repeat=length)
    ]
    known_tickers = [word for word in words[::3] if len(word) < 5]
    requests = make_df(spark, "ticker_requests", ticker_text=words * 2)
    expected = [
        (word, ticker, 2)
        for word in words
        if word not in known_tickers
        for ticker in known_tickers
        if is_one_edit_apart(word, ticker)
    ]
    assert_same_rows(
        lookup.similar_tickers(
            requests, make_df(spark, SCORES_SCHEMA, ticker=known_tickers * 2)
        ),
        expected,
    )
