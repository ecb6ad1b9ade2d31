"""Tests that streaming jobs match their batch equivalents despite late data, redeliveries and restarts."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from quietbid.operators.broker_flow import (
    BROKER_DAY_COLUMNS,
    broker_net,
    daily_broker_agg,
)
from quietbid.operators.edge import signal_edge
from quietbid.plans.load import load_staged_files
from quietbid.plans.refresh import incremental_score_refresh, store_baseline
from quietbid.plans.signal_mart import get_current_edge
from quietbid.schemas import BROKER_SUMMARY, PRICE_FEED
from quietbid.streaming import prices
from quietbid.streaming.alerts import stream_watchlist_alerts
from quietbid.streaming.brokers import stream_broker_day_agg
from quietbid.streaming.runner import (
    replay_as_stream,
    start_transactional_stream,
    read_parquet_stream,
)
from quietbid.streaming.staged_files import stream_staged_load
from tests.building import column, day, make_dates, make_df, write_files
from tests.comparing import assert_same_rows
from tests.stopping import stop_after_writing


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends one Parquet file to the input directory and returns a stream over that directory."""

    def append_and_read_stream(df, spec=PRICE_FEED):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        return read_parquet_stream(
            spark, str(tmp_path / "inbox"), spec, files_per_batch=1
        )

    return append_and_read_stream


def make_price_updates(spark, hour, **columns):
    defaults = {
        "ticker": "A",
        "trade_date": day(1),
        "collected_at": dt.datetime(2024, 3, 1, tzinfo=dt.UTC)
        + dt.timedelta(hours=hour),
    }
    return make_df(spark, "price_feed", **defaults | columns)


def test_upsert_ignores_stale_updates(spark, warehouse, deliver):
    deliver(make_price_updates(spark, 9, update_id=1, close_price=2))
    stream_df = deliver(
        make_price_updates(
            spark, 8, update_id=[2, 3], ticker=["A", "LATE"], close_price=1
        )
    )
    prices.stream_price_upsert(stream_df, warehouse).awaitTermination()
    assert column(warehouse["current_bars"], "close_price") == [2, 1]


def test_polling_query_processes_new_files_while_running(spark, warehouse, deliver):
    stream_df = deliver(make_price_updates(spark, 1, update_id=1, close_price=1))
    query = prices.stream_price_upsert(stream_df, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert column(warehouse["current_bars"], "close_price") == [1]
        deliver(make_price_updates(spark, 2, update_id=2, close_price=2))
        query.processAllAvailable()
        assert column(warehouse["current_bars"], "close_price") == [2]
    finally:
        query.stop()


def test_late_bar_updates_features_and_state_stays_bounded(spark, warehouse, deliver):
    days = [n for n in range(1, 31) if n != 25]
    stream_df = deliver(
        make_price_updates(
            spark,
            0,
            update_id=days,
            trade_date=[day(n) for n in days],
            close_price=days,
        )
    )
    prices.stream_price_features(stream_df, warehouse).awaitTermination()
    assert warehouse["latest_features"].first().ret_20d == pytest.approx(30 / 9 - 1)

    deliver(
        make_price_updates(
            spark, 1, update_id=[98, 99], trade_date=[day(25), day(2)], close_price=25
        )
    )
    prices.stream_price_features(stream_df, warehouse).awaitTermination()
    assert warehouse["latest_features"].first().ret_20d == pytest.approx(30 / 10 - 1)
    assert warehouse["recent_bars"].count() == 21


def test_single_ticker_batch_rewrites_one_feature_state_bucket(
    spark, warehouse, deliver
):
    stream_df = deliver(
        make_price_updates(
            spark,
            0,
            update_id=list(range(40)),
            ticker=[f"T{n}" for n in range(40)],
            close_price=1,
        )
    )
    prices.stream_price_features(stream_df, warehouse, buckets=4).awaitTermination()
    folders_before = warehouse.snapshot().folders()

    deliver(make_price_updates(spark, 1, update_id=99, ticker="T0", close_price=2))
    prices.stream_price_features(stream_df, warehouse, buckets=4).awaitTermination()

    assert (
        len(folders_before),
        len(set(folders_before) & set(warehouse.snapshot().folders())),
    ) == (8, 6)
    assert column(warehouse["latest_features"], "close_price") == [2] + [1] * 39


def test_feed_quality_deduplicates_redelivered_updates(spark, warehouse, deliver):
    first_batch_df = make_price_updates(
        spark, 23.5, update_id=[1, 1, 2], high_price=1, low_price=[2, 2, 1]
    )
    deliver(first_batch_df)
    stream_df = deliver(
        first_batch_df.union(make_price_updates(spark, 24, update_id=3, close_price=1))
    )
    prices.stream_feed_quality(stream_df, warehouse).awaitTermination()
    assert_same_rows(
        warehouse["feed_quality"],
        [
            (dt.datetime(2024, 3, 1, 23), 2, 1, 2, 0),
            (dt.datetime(2024, 3, 2), 1, 0, 0, 1),
        ],
    )


def test_broker_agg_is_exactly_once_on_failure_before_or_after_commit(
    tiny, warehouse, deliver, monkeypatch
):
    summary_df = tiny["broker_summary"]
    for predicate in ("hash(*) > 0", "hash(*) <= 0"):
        stream_df = deliver(
            summary_df.selectExpr("*", f"{predicate} AS taken")
            .filter("taken")
            .drop("taken"),
            BROKER_SUMMARY,
        )

    def run_stream():
        stream_broker_day_agg(stream_df, tiny["brokers"], warehouse).awaitTermination()

    def commit_then_fail(*args, commit=warehouse.folder.move):
        commit(*args)
        raise InterruptedError("stopped after publishing")

    with stop_after_writing("broker_days"):
        run_stream()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after publishing"
    ):
        patch.setattr(warehouse.folder, "move", commit_then_fail)
        run_stream()
    run_stream()

    assert_same_rows(
        warehouse["broker_days"].select(BROKER_DAY_COLUMNS),
        daily_broker_agg(broker_net(summary_df, tiny["brokers"])),
    )


def test_lost_checkpoint_fails_query_instead_of_skipping_rows(
    spark, warehouse, deliver
):
    with warehouse.update() as txn:
        txn.notes["last batch of price_upsert"] = 7
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        prices.stream_price_upsert(
            deliver(make_price_updates(spark, 0, update_id=1)), warehouse
        ).awaitTermination()


def test_replay_delivers_all_rows_across_micro_batches(tiny, warehouse):
    stream_df = replay_as_stream(tiny["price_feed"], PRICE_FEED)
    batch_sizes = []
    start_transactional_stream(
        "sizes", stream_df, warehouse, lambda _, df: batch_sizes.append(df.count())
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, tiny["price_feed"].count())


def test_staged_files_load_exactly_once_across_restart_and_batch_load(
    landing, landing_dir, warehouse
):
    def stage_file(file_id):
        write_files(
            landing_dir,
            {
                f"stage/{file_id}/issuers.csv": [
                    "header",
                    f"T{file_id},,,,,,,",
                    "too short",
                ]
            },
        )

    stage_file(1)
    load_staged_files(landing, warehouse)
    stage_file(2)
    with stop_after_writing("raw_issuers"):
        stream_staged_load(landing, warehouse).awaitTermination()
    stream_staged_load(landing, warehouse).awaitTermination()
    load_staged_files(landing, warehouse)

    assert (
        column(warehouse["raw_issuers"], "ticker"),
        warehouse["load_rejects"].count(),
    ) == (["T1", "T2"], 2)


def test_alert_opens_when_label_changes_and_closes_when_it_reverts(
    spark, warehouse, deliver
):
    key_columns = {"ticker": ["A", "B"], "trade_date": make_dates(1) * 2}
    expert_df = make_df(
        spark, "expert_scores", **key_columns, accumulation_score=[1, 2]
    )
    store_baseline(
        warehouse,
        make_df(spark, "market_data", **key_columns, value_idr=10**9),
        expert_df,
    )

    def process_update(hour, volume):
        stream_df = deliver(
            make_price_updates(
                spark, hour, update_id=hour, close_price=1, volume_shares=volume
            )
        )
        stream_watchlist_alerts(stream_df, expert_df, warehouse).awaitTermination()
        return warehouse["open_alerts"].select("ticker", "old_label", "new_label")

    assert_same_rows(
        process_update(1, volume=0),
        [("A", "DISTRIBUTION", None), ("B", "NEUTRAL", "DISTRIBUTION")],
    )
    assert_same_rows(process_update(2, volume=10**9), [])


def test_latest_signals_and_edge_match_full_rebuild_after_streaming(
    spark, warehouse, deliver
):
    key_columns = {"ticker": ["A"] * 60 + ["B"] * 60, "trade_date": make_dates(60) * 2}
    expert_df = make_df(spark, "expert_scores", **key_columns, accumulation_score=1)
    # B is liquid for only 20 rows from each of its two high-turnover days; the streamed update zeroes out the second.
    traded_values = [10**10] * 60 + [10**11] + [0] * 58 + [10**11]
    store_baseline(
        warehouse,
        make_df(
            spark, "market_data", **key_columns, close_price=1, value_idr=traded_values
        ),
        expert_df,
    )
    stale_edge_rows = warehouse["signal_edge"].collect()
    update_columns = {
        "update_id": [1, 2],
        "ticker": ["A", "B"],
        "trade_date": [day(61), day(60)],
    }

    stream_df = deliver(
        make_price_updates(spark, 0, **update_columns, close_price=2, volume_shares=0)
    )
    stream_watchlist_alerts(stream_df, expert_df, warehouse).awaitTermination()

    assert column(warehouse["latest_signals"], "trade_date") == [day(61), day(20)]
    rebuilt_edge_df = signal_edge(warehouse["score_history"])
    assert rebuilt_edge_df.collect() != stale_edge_rows
    assert_same_rows(get_current_edge(warehouse.snapshot()), rebuilt_edge_df)
    incremental_score_refresh(
        warehouse, make_df(spark, "market_data", ticker=[]), expert_df
    )
    assert_same_rows(warehouse["signal_edge"], rebuilt_edge_df)
