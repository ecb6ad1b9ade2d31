"""Tests for detecting unadjusted stock splits and computing split-adjusted prices."""

from quietbid.operators.splits import suspected_splits
from quietbid.plans.adjusted_prices import store_adjusted_prices
from tests.building import day, make_dates, make_df
from tests.comparing import assert_same_rows


def test_detects_unrecorded_splits_from_sustained_jumps_by_integer_factor(spark):
    close_prices = [1000, None, 0, 205, 200, 400, 201, 300, 610]
    market_df = make_df(
        spark,
        "market_data",
        ticker="A",
        trade_date=make_dates(9),
        close_price=close_prices,
    )
    splits_df = suspected_splits(
        market_df, make_df(spark, "corporate_actions", ticker=[])
    )
    assert_same_rows(
        splits_df.select("trade_date", "factor", "is_reverse", "confirmed"),
        [(day(4), 5, False, False), (day(9), 2, True, False)],
    )


def test_adjusts_only_recorded_splits_confirmed_by_close_prices(spark, warehouse):
    close_by_day = {1: 1000, 3: None, 5: 102, 6: 100, 7: 200, 8: 50}
    bar_columns = {
        "trade_date": [day(n) for n in close_by_day] * 2,
        "close_price": list(close_by_day.values()) * 2,
    }
    market_df = make_df(
        spark, "market_data", ticker="A", **bar_columns, volume_shares=10
    )
    ex_dates = [day(n) for n in (1, 2, 2, 3, 4, 6, 7, 8)]
    ratios = [3, 2, 2, -2, 5, 4, 0.5, 4]
    actions_df = make_df(
        spark,
        "corporate_actions",
        ticker=list("AAAAAAAa"),
        ex_date=ex_dates,
        split_ratio=ratios,
    )

    for _ in range(2):
        adjusted_df = store_adjusted_prices(warehouse, market_df, actions_df)

    assert_same_rows(
        adjusted_df.select("trade_date", "split_factor", "adj_close", "adj_volume"),
        [
            (day(1), 5.0, 200.0, 50.0),
            (day(3), 2.5, None, 25.0),
            (day(5), 0.5, 204.0, 5.0),
            (day(6), 0.5, 200.0, 5.0),
            (day(7), 1.0, 200.0, 10.0),
            (day(8), 1.0, 50.0, 10.0),
        ],
    )
