"""Every query with a reference SQL implementation returns the same columns and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quietbid.queries import ingest, marts, studies
from quietbid.queries.catalog import get_all_queries
from quietbid.queries.plain_sql import has_plain_sql
from tests.comparing import assert_matches_reference_sql
from tests.hostile_market import write_input_tables

QUERIES = {
    name: query for name, query in get_all_queries().items() if has_plain_sql(name)
}

ORDERED_QUERIES = {
    "stealth_accumulation_screen",
    "strict_stealth_screen",
    "persistent_accumulation_screen",
    "distribution_warning",
    "quiet_liquid_watchlist",
    "sizing_with_real_edge",
    "edge_disclosure",
    "rebuild_broker_mart",
}

# Together, these queries cover every rule for ties, nulls and duplicates on every input table.
EDGE_CASE_INPUT_QUERIES = [
    "export_source_tables",
    "convert_tsv_export",
    "list_staged_files",
    "load_staged_files",
    "load_stock_scores",
    "merge_issuer_dimension",
    "upsert_market_data",
    "duplicate_keys",
    "broker_feed_gate",
    "score_history",
    "signal_edge",
    "watchlist",
    "ticker_lookup",
    "similar_tickers",
    "daily_broker_agg",
    "broker_score",
    "broker_inventory_cost",
    "buyer_rings",
    "sizing_backtest",
    "label_episodes",
    "index_relative_strength",
    "stream_price_features",
]

# Reports that still return rows, with zero counts, when the input is empty.
EMPTY_INPUT_QUERIES = [
    "export_source_tables",
    "table_profile",
    "quality_gate",
    "broker_feed_gate",
    "proven_edge_count",
]

QUERY_NAMES_BY_INPUT = {
    "sample": QUERIES,
    "hostile": EDGE_CASE_INPUT_QUERIES,
    "empty": EMPTY_INPUT_QUERIES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, hostile_dir, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because one small query cannot saturate all cores."""
    input_dirs = {
        "sample": sample_dir,
        "hostile": hostile_dir,
        "empty": write_input_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def compare(name: str, data: str) -> None:
        assert_matches_reference_sql(
            QUERIES[name](spark, input_dirs[data]),
            name,
            input_dirs[data],
            name in ORDERED_QUERIES,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize(
    ("name", "data"),
    [(name, data) for data, names in QUERY_NAMES_BY_INPUT.items() for name in names],
)
def test_query(comparisons, name, data):
    comparisons[name, data].result()


def test_rejected_records_match_reference_sql_and_have_reasons(spark, hostile_dir):
    rejects_df = ingest.load_rejects(spark, hostile_dir)
    assert_matches_reference_sql(
        rejects_df.drop("reject_reason"), "rejected_records", hostile_dir
    )
    assert all(row.reject_reason for row in rejects_df.collect())


@pytest.mark.parametrize("query", [marts.score_history, studies.edge_by_score_band])
def test_split_plans_match_reference_sql(splitting_spark, sample_dir, query):
    assert_matches_reference_sql(
        query(splitting_spark, sample_dir), query.__name__, sample_dir
    )
