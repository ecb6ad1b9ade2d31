"""Each data quality check detects injected defects without false positives."""

import pytest
from pyspark.sql.functions import length

from quietbid.operators import quality
from quietbid.plans.gates import broker_feed_gate, quality_gate
from tests.building import column, day, make_dates, make_df
from tests.comparing import assert_same_rows, to_tuples


def test_ohlc_check_compares_only_high_low_and_close(spark):
    market_df = make_df(
        spark,
        "market_data",
        ticker=list("ABCDEF"),
        open_price=[10, 10, 99, 10, 10, 10],
        high_price=[9, 12, 12, None, None, 10],
        low_price=[11, 9, 9, 9, 11, 10],
        close_price=[None, 13, 10, 10, 10, 10],
    )
    assert column(quality.ohlc_violations(market_df), "ticker") == ["A", "B", "E"]
    assert column(quality.ohlc_violations(market_df, limit=2), "ticker") == ["A", "B"]


def test_duplicate_key_check_distinguishes_exact_duplicates_from_conflicts(spark):
    df = make_df(
        spark,
        "k string, v int",
        k=["copy", "copy", None, None, None, "single"],
        v=[None, None, 1, 1, None, 1],
    )
    assert_same_rows(
        quality.find_duplicate_keys(df, ["k"]), [("copy", 2, 1), (None, 3, 2)]
    )


def test_gaps_count_trading_days_not_calendar_days(spark):
    market_df = make_df(
        spark,
        "market_data",
        ticker=list("AAAABBB"),
        trade_date=[day(n) for n in (1, 5, 6, 20, 1, 20, 20)],
    )
    assert_same_rows(quality.trading_gaps(market_df), [("B", day(1), day(20), 2)])


def test_quality_gate_reports_violations_without_failing(spark, warehouse):
    tables = {
        "market_data": make_df(
            spark,
            "market_data",
            ticker="A",
            trade_date=[day(1), day(2), day(2)],
            high_price=1,
            low_price=[1, 2, 2],
        ),
        "expert_scores": make_df(
            spark, "expert_scores", ticker="A", trade_date=[day(2), day(3)]
        ),
        "stock_scores": make_df(spark, "stock_scores", ticker=[]),
        "issuers": make_df(spark, "issuers", ticker="A "),
    }
    assert_same_rows(quality_gate(tables, warehouse), [(3, 2, 0, 1, 2, 1, 2)])
    assert list(warehouse.snapshot()) == [
        "factor_coverage",
        "ohlc_violations",
        "orphan_tickers",
        "table_profile",
    ]


@pytest.mark.parametrize(
    ("listed", "sold", "allowance", "passed"),
    [
        ("X", [100, 98, 100], 0, True),
        ("X", [100, 97, 100], 0.01, False),
        ("X", [100, 97, 100], 0.5, True),
        ("x", [100, 100, 100], 0.5, False),
    ],
)
def test_broker_gate_checks_imbalance_and_unmapped_codes(
    spark, warehouse, listed, sold, allowance, passed
):
    tables = {
        "broker_summary": make_df(
            spark,
            "broker_summary",
            ticker="A",
            trade_date=make_dates(3),
            broker_code="X",
            buy_value=100,
            sell_value=sold,
        ),
        "brokers": make_df(spark, "brokers", broker_code=listed),
    }
    assert broker_feed_gate(tables, warehouse, allowance).first().passed is passed


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id DIV 2) AS ticker", "DATE '2024-01-31' + int(id % 2) AS trade_date"
    )
    with_nulls_df = df.union(
        make_df(
            spark,
            "ticker string, trade_date date",
            ticker=[None, "A"],
            trade_date=[day(1), None],
        )
    )
    profile = sorted(to_tuples(quality.approx_load_profile({"t": with_nulls_df})))
    exact_counts = [("2024-01", 100_000), ("2024-02", 100_000), ("ALL", 200_000)]
    for (_, month, n_rows, n_tickers, n_days), (expected_month, expected_rows) in zip(
        profile, exact_counts, strict=True
    ):
        assert (month, n_rows) == (expected_month, expected_rows)
        assert (n_tickers, n_days) == pytest.approx((100_000, expected_rows), rel=0.03)

    with_duplicates_df = with_nulls_df.union(
        with_nulls_df.filter(length("ticker") < 5)
    ).repartition(3)
    profile_with_duplicates = sorted(
        to_tuples(quality.approx_load_profile({"t": with_duplicates_df}))
    )
    assert [row[3:] for row in profile_with_duplicates] == [row[3:] for row in profile]
