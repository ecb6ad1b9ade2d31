"""End-to-end tests for the daily CLI workflow."""

import pytest

from quietbid.cli import main
from quietbid.operators.edge import compute_edge_by_label
from quietbid.plans.signal_mart import get_stored_score_config
from tests.building import SCORES_SCHEMA, day, make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def quietbid(spark, landing, warehouse, capsys):
    def run_cli(*args, status=0) -> str:
        assert (
            main(
                [
                    *args,
                    "--landing",
                    landing.folder.url,
                    "--warehouse",
                    warehouse.folder.url,
                ],
                spark,
            )
            == status
        )
        return capsys.readouterr().out

    return run_cli


def test_export_run_and_query(quietbid, spark, tiny, warehouse, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "[scoring]\nmin_value = 0\nweights = [0.25, 0.25, 0.25, 0.25]\n"
    )

    quietbid("export", "--tables", tiny.folder)
    assert "stage/export/issuers.csv" in quietbid("files", "--like", "%.CSV")
    quietbid("run", "--settings", str(settings_path))

    ticker = warehouse["score_history"].first().ticker
    assert get_stored_score_config(warehouse.snapshot()).min_value == 0
    assert {"load_rejects", "table_profile", "key_conflicts"} <= set(
        warehouse.snapshot()
    )
    assert ticker in quietbid("sql", "SELECT ticker FROM watchlist")
    assert [
        expected in quietbid("lookup", ticker.lower(), "no such")
        for expected in ("true", "false")
    ] == [True, True]
    assert "NEUTRAL" in quietbid("metrics", "watchlist", "--by", "signal_label")
    assert "n_tickers" in quietbid("screen", "disclosure")
    assert "split_factor" in quietbid("adjust", "--tables", tiny.folder)

    quietbid("publish", "default")
    assert (ticker,) in spark.newSession().sql(
        "SELECT ticker FROM default.watchlist"
    ).collect()


def test_screen_applies_and_validates_options(quietbid, spark, warehouse):
    tickers = ["FIRST", "SECOND", "THIRD"]
    signal_columns = {
        "trade_date": day(1),
        "bandar_score": [1.0, 2.0, 3.0],
        "signal_label": "DISTRIBUTION",
    }
    scores = make_df(spark, SCORES_SCHEMA, ticker=tickers, **signal_columns)
    with warehouse.update() as transaction:
        transaction.replace_all(
            {"score_history": scores, "signal_edge": compute_edge_by_label(scores)}
        )
        transaction.replace(
            "issuers",
            make_df(
                spark, "issuers", ticker=tickers, sector=["Banks", "Mines", "Mines"]
            ),
        )
        transaction.replace("stock_scores", make_df(spark, "stock_scores", ticker=[]))

    output = quietbid("screen", "distribution", "--sector", "Mines", "--limit", "1")

    assert [ticker in output for ticker in tickers] == [False, True, False]
    with pytest.raises(SystemExit, match="takes no --sector"):
        quietbid("screen", "disclosure", "--sector", "Mines")


def test_broker_tables_round_trip_through_landing_area(quietbid, tiny, warehouse):
    quietbid("export-brokers", "--tables", tiny.folder)
    assert "n_unmapped_brokers" in quietbid("load-brokers")
    for name in ("broker_summary", "brokers"):
        assert_same_rows(warehouse[name], tiny[name])


def test_merges_issuers_into_warehouse(quietbid, tiny, warehouse):
    assert "MATCHED" in quietbid("merge-issuers", "--tables", tiny.folder)
    assert warehouse["issuers"].columns == tiny["issuers"].columns


def test_invalid_broker_data_returns_nonzero_exit_code(quietbid, tiny):
    assert "false" in quietbid("check-brokers", "--tables", tiny.folder, status=1)


def test_lists_and_writes_named_query(quietbid, spark, tiny, tmp_path):
    assert "table_profile" in quietbid("queries")
    quietbid(
        "query",
        "table_profile",
        "--tables",
        tiny.folder,
        "--output",
        str(tmp_path / "profile"),
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 3


def test_reports_missing_table_without_traceback(quietbid):
    with pytest.raises(SystemExit, match="has no table score_history"):
        quietbid("lookup", "A")


def test_reports_missing_warehouse_option(spark):
    with pytest.raises(SystemExit, match="--warehouse"):
        main(["build"], spark)
