import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from quietbid import ScoreConfig, SizingConfig
from quietbid.functions.dates import to_utc_date, truncate_to_utc_hour
from quietbid.functions.delimited import split_fields, strict_cast, tsv_to_csv
from quietbid.functions.numeric import price_return, round_half_away, stable_sum
from quietbid.schemas import AMOUNT, DATE, BOOLEAN, SCORE
from tests.building import make_df
from tests.comparing import to_tuples


def evaluate(df, expression) -> list:
    return [value for (value,) in df.select(expression).collect()]


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    thousandths = range(-20_005, 100_000, 5)
    rounded = evaluate(
        make_df(spark, "x double", x=[n * 0.001 for n in thousandths]),
        round_half_away("x", 2),
    )
    assert rounded == [
        float(Decimal(n).scaleb(-3).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for n in thousandths
    ]


def test_rounding_preserves_null_and_avoids_negative_zero(spark):
    small_negative, null, near_tie = evaluate(
        make_df(spark, "x double", x=[-0.001, None, 1.00499999]),
        round_half_away("x", 2),
    )
    assert (str(small_negative), null, near_tie) == ("0.0", None, 1.0)


def test_equal_price_ratios_are_equal_doubles(spark):
    prices = make_df(
        spark,
        "a decimal(18,4), b decimal(18,4)",
        a=[0.3, 3, 146.4, 5, 5],
        b=[0.1, 1, 48.8, 0, None],
    )
    assert evaluate(prices, price_return("a", "b")) == [2.0, 2.0, 2.0, None, None]


def test_stable_sum_is_accurate_and_order_independent(spark):
    rng = random.Random(0)
    values = [rng.gauss(0, 1) * 10 ** rng.randint(-9, 3) for _ in range(5000)]
    orderings = values, sorted(values), values[::-1]
    (total,) = {
        evaluate(make_df(spark, "x double", x=ordering), stable_sum("x"))[0]
        for ordering in orderings
    }
    assert total == pytest.approx(math.fsum(values), rel=1e-15)


def test_utc_hours_and_dates_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamps = session.sql(
        "VALUES (TIMESTAMP '2024-09-01 23:59:59Z'), (TIMESTAMP '1969-12-31 23:30:00Z') AS t(at)"
    )
    assert to_tuples(
        timestamps.select(
            truncate_to_utc_hour("at").alias("hour"), to_utc_date("at").alias("day")
        )
    ) == [
        (dt.datetime(2024, 9, 1, 23), dt.date(2024, 9, 1)),
        (dt.datetime(1969, 12, 31, 23), dt.date(1969, 12, 31)),
    ]


def test_fields_split_only_outside_well_formed_quotes(spark):
    # The malformed lines are synthetic test data.
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a ""b"", c",,""': ['"a ""b"", c"', "", '""'],
        '"' + 'x""' * 50_000 + '"': ['"' + 'x""' * 50_000 + '"'],
        'a,"open': None,
        '"a"b,c': None,
        'a"b,c': None,
        ' "a",b': None,
    }
    assert evaluate(
        make_df(spark, "line string", line=list(cases)), split_fields(col("line"))
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("to", "valid", "invalid"),
    [
        (
            SCORE,
            {
                "-0.005": Decimal("-0.01"),
                "+.5": 0.5,
                "7.": 7,
                "999.994": Decimal("999.99"),
            },
            ["999.995", "1e1", " 1", "1\r", ".", "٣"],
        ),
        (
            AMOUNT,
            {"9" * 38: 10**38 - 1, "2.5": 3},
            ["1" + "0" * 38, "Infinity", "1,000"],
        ),
        (
            DATE,
            {"2024-02-29": dt.date(2024, 2, 29)},
            ["2023-02-29", "2024-2-01", "2024", "0000-01-01", "2024-02-01 x"],
        ),
        (BOOLEAN, {"tRuE": True, "0": False, "1": True}, ["yes", "t", "2", "true "]),
    ],
)
def test_strict_cast_parses_valid_values_and_nulls_invalid(spark, to, valid, invalid):
    df = make_df(spark, "text string", text=[*valid, *invalid])
    assert evaluate(df, strict_cast("text", to)) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_tsv_to_csv_quotes_only_where_needed(spark):
    lines = make_df(
        spark, "line string", line=['a,b\t"q"\tNULL\tnull\t x\\\t\t', "NULL"]
    )
    assert evaluate(lines, tsv_to_csv(col("line"))) == [
        '"a,b","""q""",,null, x\\,,',
        "",
    ]


@pytest.mark.parametrize(
    ("config", "settings"),
    [
        (ScoreConfig, {"weights": (0.5, 0.5)}),
        (ScoreConfig, {"weights": (0.4, 0.4, 0.4, 0.4)}),
        (ScoreConfig, {"accumulation_from": 90}),
        (SizingConfig, {"max_weight": 10}),
    ],
)
def test_rejects_invalid_config(config, settings):
    with pytest.raises(ValueError):
        config(**settings)
