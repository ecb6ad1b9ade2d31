"""Test warehouse reruns: redelivered files, upserts between loads and crash recovery. Bad records are synthetic."""

import pytest

from quietbid import Warehouse
from quietbid.plans import end_to_end, upserts
from quietbid.plans.export import export_source_tables
from quietbid.plans.load import load_staged_files
from quietbid.plans.refresh import incremental_score_refresh
from quietbid.plans.settle import consolidate_tables
from quietbid.schemas import STAGED_TABLES
from quietbid.streaming.staged_files import stream_staged_load
from tests.building import column, day, make_dates, make_df, write_files
from tests.comparing import assert_same_rows
from tests.stopping import stop_after_writing

OUTPUT_TABLES = [
    *(spec.name for spec in STAGED_TABLES),
    "key_conflicts",
    "load_rejects",
    "score_history",
    "signal_edge",
]


def load_as_stream(landing, warehouse):
    stream_staged_load(landing, warehouse).awaitTermination()


def bar(ticker, day_of_march, close):
    return f"{ticker},2024-03-0{day_of_march},,,,{close},,1000000000"


def assert_matches_clean_run(warehouse, landing, tmp_path):
    clean_warehouse = Warehouse(warehouse.spark, str(tmp_path / "clean"))
    end_to_end.staged_files_to_views(landing, clean_warehouse)
    for name in [*OUTPUT_TABLES, "load_history"]:
        assert_same_rows(warehouse[name], clean_warehouse[name])


@pytest.mark.parametrize("load", [load_staged_files, load_as_stream])
def test_overwritten_file_replaces_only_its_own_records(
    landing, landing_dir, warehouse, load
):
    resent_path = "stage/2024-10-01T08:00/issuers.csv"
    other_path = "stage/_retry/issuers.csv"
    write_files(
        landing_dir,
        {
            resent_path: ["h", "A,Old,,,,,,", "GONE,,,,,,,", "bad"],
            other_path: ["h", "B,One,,,,,,", "worse"],
        },
    )
    load(landing, warehouse)
    folders = warehouse.snapshot().folders()
    load(landing, warehouse)
    assert warehouse.snapshot().folders() == folders

    write_files(landing_dir, {resent_path: ["h", "A,New,,,,,,", "B,Another,,,,,,"]})
    load(landing, warehouse)

    with warehouse.update() as txn:
        consolidate_tables(txn)
    assert_same_rows(
        warehouse["issuers"].select("ticker", "company_name"), [("A", "New")]
    )
    assert_same_rows(warehouse["key_conflicts"], [("issuers", "B", None, 2)])
    assert_same_rows(warehouse["load_rejects"].select("line_text"), [("worse",)])
    assert_same_rows(
        warehouse["load_history"].drop("tbl", "fingerprint"),
        [(resent_path, 2, 2, 0), (other_path, 2, 1, 1)],
    )

    write_files(landing_dir, {resent_path: []})
    load(landing, warehouse)
    assert column(warehouse["raw_issuers"], "company_name") == ["One"]


def test_reexport_with_corrected_bar_matches_clean_run(
    spark, landing, warehouse, tmp_path
):
    keys = {"ticker": list("AABB"), "trade_date": make_dates(2) * 2}

    def export(close_prices):
        source_tables = {
            name: make_df(spark, name, ticker=[])
            for name in ("stock_scores", "stocks", "issuers")
        }
        source_tables["expert_scores"] = make_df(
            spark, "expert_scores", **keys, accumulation_score=[1, 2, 3, 4]
        )
        source_tables["price_feed"] = make_df(
            spark, "price_feed", **keys, close_price=close_prices, volume_shares=10**9
        )
        export_source_tables(source_tables, landing)

    export([1, 2, 3, 4])
    end_to_end.staged_files_to_views(landing, warehouse)
    export([1, 9, 3, 4])
    with stop_after_writing("signal_edge"):
        end_to_end.reload_files(landing, warehouse)
    report = end_to_end.reload_files(landing, warehouse)

    assert_same_rows(
        report.filter("n_keys > 0"),
        [("market_data", 4, 0, 4, 0, 0, 1), ("expert_scores", 4, 0, 4, 0, 0, 0)],
    )
    assert column(warehouse["score_history"], "close_price") == [1, 9, 3, 4]
    assert_matches_clean_run(warehouse, landing, tmp_path)


def test_run_interrupted_at_each_step_matches_clean_run(
    landing, landing_dir, warehouse, tmp_path
):
    files = {
        "stage/1/market_data.csv": [
            "h",
            bar("A", 1, 5),
            bar("A", 2, 6),
            bar("A", 2, 7),
            "bad",
        ],
        "stage/1/expert_scores.csv": ["h", "A,2024-03-01,1,2,3,4,5"],
    }
    write_files(landing_dir, files)
    for name in ("load_history", "table_profile", "key_conflicts", "score_history"):
        with stop_after_writing(name):
            end_to_end.staged_files_to_views(landing, warehouse)

    assert column(
        end_to_end.staged_files_to_views(landing, warehouse), "trade_date"
    ) == [day(1)]
    assert_matches_clean_run(warehouse, landing, tmp_path)


def test_later_loads_preserve_upserts_and_keep_initial_rows_on_conflict(
    spark, landing, landing_dir, warehouse
):
    initial_tables = {
        "market_data": make_df(
            spark,
            "market_data",
            ticker="A",
            trade_date=make_dates(5),
            close_price=1,
            value_idr=10**9,
        ),
        "expert_scores": make_df(
            spark, "expert_scores", ticker="A", trade_date=day(1), accumulation_score=1
        ),
        "stock_scores": make_df(spark, "stock_scores", ticker=[]),
        "issuers": make_df(
            spark, "issuers", ticker="A", company_name="Start", listed_shares=1
        ),
    }
    end_to_end.initialize_warehouse(initial_tables, warehouse)
    updates = {
        "trade_date": [day(1), day(2), day(6)],
        "close_price": [1, 2, 2],
        "value_idr": 10**9,
    }
    incremental_score_refresh(
        warehouse,
        make_df(spark, "market_data", ticker="A", **updates),
        initial_tables["expert_scores"],
    )
    stocks = make_df(
        spark, "stocks", ticker=["A", "B"], stock_name="Merged", is_active=1
    )
    upserts.refresh_issuers(warehouse, stocks, warehouse["issuers"])
    files = {
        "stage/1/market_data.csv": [
            "h",
            *(bar("A", n, 3) for n in (1, 2, 3, 4, 7)),
            bar("A", 4, 4),
        ],
        "stage/1/issuers.csv": ["h", "A,Loaded,,,7,,,"],
    }
    write_files(landing_dir, files)

    for _ in range(2):
        end_to_end.staged_files_to_views(landing, warehouse)
        assert column(warehouse["score_history"], "close_price") == [
            1,
            2,
            3,
            1,
            1,
            2,
            3,
        ]
        issuers = warehouse["issuers"].select("ticker", "company_name", "listed_shares")
        assert_same_rows(issuers, [("A", "Merged", 7), ("B", "Merged", None)])
