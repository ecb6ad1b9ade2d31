"""Tests for exporting, converting and loading files on disk. The corrupt records are synthetic."""

import datetime as dt
from contextlib import nullcontext
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from quietbid import Warehouse
from quietbid.operators.extracts import extract_market_data
from quietbid.operators.records import conform_table, parse_records
from quietbid.plans import export, load, settle
from quietbid.plans.end_to_end import load_broker_files
from quietbid.schemas import EXPERT_SCORES, ISSUERS, MARKET_DATA
from quietbid.sources.landing import LandingArea
from tests.building import column, day, make_dates, make_df, write_files
from tests.comparing import assert_same_rows
from tests.stopping import stop_after_writing

HEADER = "ticker,date,a,b,c,d,e"
VALID_LINE = "A,2024-03-01,1,2,3,4,5"


def test_parse_records_assigns_reject_reasons(spark):
    expected_reasons = {
        '"😀😀😀😀😀😀😀😀😀😀",2024-03-01,,NULL,"null",NaN,""': None,
        "NaN,2024-03-01,1,2,3,4,5": "ticker is missing",
        "ABCDEFGHIJK,2024-03-01,1,2,3,4,5": "ticker is over 10 characters",
        "A,2024-02-30,1,2,3,4,5": "trade_date is not a valid date",
        "A,2024-03-01,1,1000.5,3,4,5": "distribution_score is not a valid decimal(5,2)",
        "A,2024-03-01,1": "expected 7 fields, found 3",
        VALID_LINE + ",": "expected 7 fields, found 8",
        'A,"2024-03-01,1,2,3,4,5': "broken quoting",
    }
    parsed_df = parse_records(
        make_df(spark, "line_text string", line_text=list(expected_reasons)),
        EXPERT_SCORES,
    )
    assert (
        dict(parsed_df.select("line_text", "reject_reason").collect())
        == expected_reasons
    )


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    (row,) = conform_table(
        make_df(spark, "ticker string, is_lq45 string", ticker="A"), ISSUERS
    ).collect()
    assert (row.is_lq45, row.is_active, row.sector, row.reject_reason) == (
        None,
        True,
        None,
        None,
    )


@pytest.mark.parametrize("cache_is_lost", [False, True])
def test_only_first_line_of_split_file_is_treated_as_header(
    spark, landing_dir, tmp_path, monkeypatch, cache_is_lost
):
    if cache_is_lost:
        monkeypatch.setattr(load, "cached", lambda *tables: nullcontext())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    files = {
        "stage/long/expert_scores.csv": [HEADER, *[VALID_LINE, HEADER, ""] * 20],
        "stage/no header/expert_scores.csv": [VALID_LINE, VALID_LINE, " "],
        "stage/blank start/expert_scores.csv": ["", VALID_LINE],
        "stage/long/expert_scores.csv.bak": [HEADER, VALID_LINE],
    }
    write_files(landing_dir, files)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))

    report_df = load.load_staged_files(
        LandingArea(session, str(landing_dir)), warehouse
    )

    assert_same_rows(
        report_df.drop("tbl"),
        [
            (name, *counts)
            for name, counts in zip(
                files, [(40, 20, 20), (2, 1, 1), (1, 1, 0)], strict=False
            )
        ],
    )
    assert (
        warehouse["raw_expert_scores"].count(),
        warehouse["raw_issuers"].count(),
    ) == (22, 0)
    assert (
        column(warehouse["load_rejects"], "line_text", "line_text")
        == [" "] + [HEADER] * 20
    )


def test_files_load_exactly_once_across_reruns_and_interruptions(
    landing, landing_dir, warehouse, monkeypatch
):
    monkeypatch.setattr("quietbid.sources.landing.PIECES_PER_STEP", 1)
    write_files(landing_dir, {"stage/1/expert_scores.csv": [HEADER, VALID_LINE, "bad"]})
    load.load_staged_files(landing, warehouse)
    write_files(
        landing_dir,
        {f"stage/{n}/expert_scores.csv": [HEADER, VALID_LINE] for n in (2, 3)},
    )
    with stop_after_writing("raw_expert_scores"):
        load.load_staged_files(landing, warehouse)

    for _ in range(2):
        assert load.load_staged_files(landing, warehouse).count() == 3
        assert (
            warehouse["raw_expert_scores"].count(),
            warehouse["load_rejects"].count(),
        ) == (3, 1)


def test_consolidation_deduplicates_rows_and_quarantines_conflicts(spark, warehouse):
    expert_df = make_df(
        spark,
        "expert_scores",
        ticker=list("AABBB"),
        trade_date=day(1),
        volume_score=[None, None, 1, 1, None],
    )
    issuers_df = make_df(spark, "issuers", ticker="A", sector=["x", "X"])
    with warehouse.update() as txn:
        load.create_tables(txn)
        for name, df in {"expert_scores": expert_df, "issuers": issuers_df}.items():
            txn.append(
                load.raw_table_name(name), df.selectExpr("*", "'a file' AS file_path")
            )
        settle.consolidate_tables(txn)
    assert column(warehouse["expert_scores"], "ticker") == ["A"]
    assert_same_rows(
        warehouse["key_conflicts"],
        [("expert_scores", "B", day(1), 3), ("issuers", "A", None, 2)],
    )


def test_extract_takes_all_columns_from_latest_bar_version(spark):
    feed_df = make_df(
        spark,
        "price_feed",
        update_id=[9, 1, 2, 3, 4],
        ticker=["A", "A", "A", "B", "B"],
        trade_date=[day(1)] * 4 + [dt.date(2024, 1, 31)],
        collected_at=[dt.datetime(2024, 9, n) for n in (1, 2, 2, 1, 1)],
        close_price=[7, 8, None, 0.5, 1],
        volume_shares=5,
    )
    extracted_df = extract_market_data(feed_df).select(
        "ticker", "close_price", "value_idr"
    )
    assert_same_rows(extracted_df, [("A", None, 0), ("B", Decimal("0.5"), 3)])


def test_export_round_trips_and_overwrites_previous_export(spark, landing, warehouse):
    edge_case_strings = [' a "b", c\\ ', "#商会\t", '"', None]
    keys = {
        "ticker": ["#A", " b", "É,", "D"],
        "trade_date": [day(1), day(1), day(2), day(0)],
    }
    source_tables = {
        "price_feed": make_df(
            spark,
            "price_feed",
            **keys,
            update_id=[1, 2, 3, 4],
            close_price="0.0001",
            volume_shares=10**33 + 1,
        ),
        "expert_scores": make_df(
            spark, "expert_scores", **keys, accumulation_score=[-999.99, 0, None, 1]
        ),
        "stock_scores": make_df(
            spark, "stock_scores", **keys, final_signal=edge_case_strings
        ),
        "stocks": make_df(spark, "stocks", ticker=[]),
        "issuers": make_df(spark, "issuers", ticker=[]),
    }
    export.export_source_tables(source_tables, landing, since=day(0))

    summary_df = export.export_source_tables(source_tables, landing, since=day(1))

    assert column(summary_df, "n_rows", "tbl") == [3, 0, 3, 3]
    assert column(load.load_staged_files(landing, warehouse), "n_loaded", "tbl") == [
        3,
        0,
        3,
        3,
    ]
    raw_tables = load.read_raw_tables(warehouse)
    assert_same_rows(
        raw_tables["market_data"],
        extract_market_data(source_tables["price_feed"], day(1)),
    )
    for name in ("expert_scores", "stock_scores"):
        assert_same_rows(raw_tables[name], source_tables[name].filter("ticker <> 'D'"))


def test_converted_export_preserves_row_order_and_loads(spark, landing_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines = ["t\td\to\th\tl\tc\tv\tx"] + [
        f"T,{n}\t2024-03-01\t1\t1\t1\tNULL\t1\t{n}" for n in range(40)
    ]
    write_files(landing_dir, {"export/d/market_data.tsv": lines})
    landing = LandingArea(session, str(landing_dir))

    export.convert_tsv_exports(landing)

    part_files = sorted(landing_dir.glob("export/d/market_data.csv*"))
    csv_lines = "".join(part_file.read_text() for part_file in part_files).splitlines()
    assert len(part_files) > 1
    assert csv_lines == ["t,d,o,h,l,c,v,x"] + [
        f'"T,{n}",2024-03-01,1,1,1,,1,{n}' for n in range(40)
    ]
    report_df = load.load_staged_files(
        landing,
        Warehouse(session, str(tmp_path / "warehouse")),
        [MARKET_DATA],
        folder="export",
    )
    assert_same_rows(
        report_df, [("export/d/market_data.csv", "market_data", 40, 40, 0)]
    )


def test_conversion_handles_hidden_files_and_special_characters_in_paths(
    landing, landing_dir
):
    names = [
        "export/d/_b",
        "export/d/.c",
        "export/2024-10-01T08:00 [x]/a",
        "export/_d/_é %",
    ]
    write_files(landing_dir, {f"{name}.tsv": ["h\tNULL"] for name in names})

    for _ in range(2):
        assert_same_rows(
            export.convert_tsv_exports(landing),
            [(f"{name}.csv", "h,") for name in names],
        )
        assert [(landing_dir / f"{name}.csv").read_text() for name in names] == [
            "h,\n"
        ] * 4


def test_empty_landing_area_converts_and_loads_nothing(landing, warehouse):
    assert (
        export.convert_tsv_exports(landing).collect()
        == load.load_staged_files(landing, warehouse).collect()
        == []
    )


def test_traded_value_is_exact_up_to_column_precision(spark):
    bars = [
        ("1", 10**34),
        ("1", 10**38 - 1),
        ("0.9999", 10**38 - 1),
        ("-0.5", 10**37 + 1),
        ("12.3456", -98765),
    ]
    closes, volumes = map(list, zip(*bars, strict=True))
    feed_df = make_df(
        spark,
        "price_feed",
        ticker="A",
        trade_date=make_dates(5),
        close_price=closes,
        volume_shares=volumes,
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            (Decimal(close) * volume).to_integral_value() for close, volume in bars
        ]
    assert column(extract_market_data(feed_df), "value_idr") == expected


def test_text_that_cannot_round_trip_is_written_and_reported(
    spark, landing, landing_dir, warehouse, caplog
):
    issuers_df = make_df(
        spark,
        "issuers",
        ticker=list("ABCD"),
        company_name=["two\r\nlines", "NaN", "", "Null"],
    )

    export.write_delivery({"issuers": issuers_df}, landing, "d")

    assert_same_rows(
        load.load_staged_files(landing, warehouse),
        [("stage/d/issuers.csv", "issuers", 4, 4, 0)],
    )
    assert column(warehouse["raw_issuers"], "company_name") == [
        "two  lines",
        None,
        None,
        "Null",
    ]
    report_df = spark.read.csv(
        str(landing_dir / "stage/d/altered_text.csv"), header=True, escape='"'
    )
    assert_same_rows(
        report_df.selectExpr("get_json_object(source_row, '$.company_name')", "reason"),
        [
            ("two\r\nlines", "holds a line break"),
            ("NaN", "loads as null"),
            ("", "loads as null"),
        ],
    )
    assert "3 values of delivery d" in caplog.text


def test_broker_load_keeps_duplicates_and_nulls_and_rejects_invalid_records(
    landing, landing_dir, warehouse
):
    max_bigint_line = "T,2024-03-01, a,1,9223372036854775807,0,0"
    files = {
        "stage/d/broker_summary.csv": [
            "h",
            ",,,,,,",
            ",,,,,,",
            max_bigint_line,
            max_bigint_line.replace("807", "808"),
            "U,2024-03-01,B,,,,",
        ],
        "stage/d/brokers.csv": [
            "h",
            " a,Padded,,",
            "B,Twice,1,",
            "B,Twice,1,",
            ",No code,0,",
        ],
    }
    write_files(landing_dir, files)

    for _ in range(2):
        gate_result = load_broker_files(landing, warehouse).first()

    assert (gate_result.n_rows, gate_result.passed) == (4, False)
    assert_same_rows(warehouse["brokers"], [(" a", "Padded", None, None)])
    assert_same_rows(warehouse["unmapped_brokers"].select("broker_code"), [("B",)])
    assert column(warehouse["load_rejects"], "reject_reason", "tbl") == [
        "buy_value is not a valid bigint",
        "broker_code is missing",
    ]
