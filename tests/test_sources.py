"""Tests for the warehouse, the landing area and the JDBC source."""

import datetime as dt

import pytest
from pyspark.sql.functions import col

from quietbid.schemas import PRICE_FEED
from quietbid.sources.jdbc import JdbcTables
from quietbid.sources.landing import LandingArea, iter_file_batches
from quietbid.sources.tables import create_small_df
from quietbid.sources.warehouse import MONTH_PARTITION_EXPR, MissingTableError
from tests.building import day, make_df, write_files
from tests.comparing import assert_same_rows

DATED_SCHEMA = "trade_date date, value int"


def test_interrupted_transaction_leaves_tables_unchanged(spark, warehouse):
    with warehouse.update() as txn:
        txn.replace_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(InterruptedError), warehouse.update() as txn:
        assert txn.replace("a", spark.range(9)).count() == 9
        txn.append("b", spark.range(9))
        raise InterruptedError
    assert (
        warehouse["a"].count(),
        warehouse["b"].count(),
        len(warehouse.unused_folders()),
    ) == (1, 2, 2)


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    with warehouse.update() as txn:
        txn.replace("a", spark.range(1))
    old_snapshot = warehouse.snapshot()
    with warehouse.update() as txn:
        txn.replace("a", spark.range(5))
    assert (old_snapshot["a"].count(), warehouse["a"].count()) == (1, 5)


def test_snapshot_reads_latest_of_many_commits(warehouse):
    for commit_number in range(12):
        with warehouse.update() as txn:
            txn.notes["number"] = commit_number
        assert warehouse.snapshot().notes == {"number": commit_number}


def test_conflicting_concurrent_commit_is_rejected(warehouse):
    with pytest.raises(FileExistsError), warehouse.update() as slow_txn:
        slow_txn.notes["writer"] = "slow"
        with warehouse.update() as fast_txn:
            fast_txn.notes["writer"] = "fast"
    assert warehouse.snapshot().notes == {"writer": "fast"}


def test_replace_dates_overwrites_or_clears_only_given_dates(spark, warehouse):
    def make_dated_df(*pairs):
        return create_small_df(
            spark, [(day(n), value) for n, value in pairs], DATED_SCHEMA
        )

    with warehouse.update() as txn:
        txn.replace("t", make_dated_df((1, 0), (2, 0), (3, 0)))
        txn.replace_dates("t", make_dated_df((2, 1), (4, 1)), [day(2), day(3), day(4)])
        txn.replace_dates("t", make_dated_df((4, 2)), [day(4)])
        txn.replace_dates("t", make_dated_df((4, 3)), [day(4)])
    assert_same_rows(warehouse["t"], make_dated_df((1, 0), (2, 1), (4, 3)))
    assert len(warehouse.unused_folders()) == 1


def test_reading_by_date_prunes_month_partitions(spark, warehouse):
    with warehouse.update() as txn:
        txn.replace(
            "t",
            create_small_df(
                spark, [(day(n), n) for n in (1, 2, 40, 70)], DATED_SCHEMA
            ).coalesce(1),
            MONTH_PARTITION_EXPR,
        )
        txn.replace_dates(
            "t", create_small_df(spark, [(day(2), 0)], DATED_SCHEMA), [day(2), day(70)]
        )
    snapshot = warehouse.snapshot()
    assert_same_rows(snapshot["t"], [(day(1), 1), (day(2), 0), (day(40), 40)])
    assert_same_rows(
        snapshot.between("t", day(2), day(40)), [(day(2), 0), (day(40), 40)]
    )
    assert [
        path.split("/")[-2] for path in snapshot.on_dates("t", [day(40)]).inputFiles()
    ] == ["section=202404"]


def test_small_batch_folders_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("quietbid.sources.warehouse._MOST_SMALL_FOLDERS", 2)
    rows = [(day(n), n) for n in range(1, 7)]
    with warehouse.update() as txn:
        for row in rows:
            txn.append("appended", create_small_df(spark, [row], DATED_SCHEMA))
            txn.replace_dates(
                "dated", create_small_df(spark, [row], DATED_SCHEMA), [row[0]]
            )
            assert len(txn.folders("appended")) <= 2 and len(txn.folders("dated")) <= 2
    assert_same_rows(warehouse["appended"], rows)
    assert_same_rows(warehouse["dated"], rows)


def test_delete_rewrites_only_folders_with_matching_rows(spark, warehouse):
    with warehouse.update() as txn:
        txn.append("t", make_df(spark, DATED_SCHEMA, value=1))
        unaffected_folders = txn.folders("t")
        txn.append("t", make_df(spark, DATED_SCHEMA, value=[2, 3, None]))
        txn.delete("t", col("value") == 2)
    assert_same_rows(warehouse["t"].select("value"), [(1,), (3,), (None,)])
    assert set(unaffected_folders) < set(warehouse.snapshot().folders("t"))


def test_tables_enforce_declared_schema(spark, warehouse):
    with warehouse.update() as txn:
        txn.create("t", make_df(spark, DATED_SCHEMA).schema)
        assert txn["t"].collect() == []
        with pytest.raises(ValueError, match="holds"):
            txn.append("t", spark.range(1))
    with pytest.raises(MissingTableError):
        warehouse["missing"]


def test_list_files_matches_pattern_recursively_and_ignores_case(landing, landing_dir):
    write_files(
        landing_dir,
        {
            "a.yaml": ["é"],
            "x/k=v/B b+%.YAML": ["1", ""],
            "x/a_yaml": ["1"],
            "x/a.yaml.bak": ["1"],
        },
    )
    assert_same_rows(
        landing.list_files("%.yaml"), [("a.yaml", 3), ("x/k=v/B b+%.YAML", 3)]
    )
    assert landing.list_files("x/%").count() == 3


def test_list_files_includes_paths_hidden_by_spark(landing, landing_dir):
    paths = [
        ".top.yaml",
        "m/_base.yaml",
        "m/_drafts/deep/.x.yaml",
        "m/_k=v/a.yaml",
        "only hidden/below/_a.yaml",
    ]
    write_files(landing_dir, dict.fromkeys(paths, ["x"]) | {"m/_SUCCESS": []})
    assert_same_rows(landing.list_files(), [(path, 2) for path in paths])


def test_large_listing_is_streamed_and_batched_without_splitting_files(
    landing, landing_dir, monkeypatch
):
    monkeypatch.setattr("quietbid.sources.tables._ROWS_IN_MEMORY", 4)
    monkeypatch.setattr("quietbid.sources.landing.BYTES_PER_STEP", 8)
    part_paths = [
        f"stage/08:0{n}/a.csv/part-{part}" for n in range(5) for part in range(2)
    ]
    write_files(landing_dir, dict.fromkeys([*part_paths, "elsewhere/a.csv"], ["x"]))

    batches = list(iter_file_batches(landing.files("stage")))

    assert [[len(file.pieces) for file in batch] for batch in batches] == [
        [2, 2],
        [2, 2],
        [2],
    ]
    assert (
        sorted(path for batch in batches for file in batch for path in file.pieces)
        == part_paths
    )


def test_large_file_is_restored_in_parts_and_listed_as_one_file(
    splitting_spark, landing_dir
):
    lines = [f"line {n}" for n in range(1, 41)]
    archived_df = make_df(
        splitting_spark,
        "staged_lines",
        file_path="m/a.yaml",
        line_no=list(range(40, 0, -1)),
        line_text=lines[::-1],
    )
    landing = LandingArea(splitting_spark, str(landing_dir))

    landing.restore(archived_df)

    part_paths = sorted(landing_dir.glob("m/a.yaml*"))
    content = "".join(path.read_text() for path in part_paths)
    assert (len(part_paths), content.splitlines()) == (3, lines)
    assert_same_rows(landing.list_files(), [("m/a.yaml", len(content))])

    landing.restore(archived_df.filter("line_no = 1"))
    assert_same_rows(landing.list_files(), [("m/a.yaml", len("line 1\n"))])
    assert len(list(landing_dir.glob("_replaced/*/m/a.yaml*"))) == 3


def test_restore_rejects_path_traversal(spark, landing):
    with pytest.raises(ValueError, match="not a path inside"):
        landing.restore(
            make_df(
                spark, "staged_lines", file_path="../outside", line_no=1, line_text="x"
            )
        )


def test_jdbc_source_partitions_reads_by_date_and_maps_names(spark):
    # Placeholder JDBC URL; the test never opens a connection.
    name_mapping = {
        "price_feed": "bars",
        "price_feed.trade_date": "date",
        "price_feed.close_price": "close",
    }
    source = JdbcTables(
        spark,
        {"url": "jdbc:example://db"},
        name_mapping,
        connections=4,
        last_day=dt.date(2025, 1, 1),
    )

    options = source.read_options("price_feed")
    assert [
        options[key] for key in ("dbtable", "partitionColumn", "numPartitions")
    ] == ["bars", "date", "4"]
    assert (options["lowerBound"], options["upperBound"]) == (
        "2024-02-01",
        "2025-01-01",
    )
    assert "partitionColumn" not in source.read_options("stocks")

    expected_df = make_df(spark, "price_feed", trade_date=day(1), close_price=1.5)
    source_df = expected_df.selectExpr(
        "* EXCEPT (trade_date, close_price)",
        "trade_date AS date",
        "1.5D AS close",
        "0 AS unused",
    )
    assert source.declared("price_feed", source_df).dtypes == expected_df.dtypes
    assert_same_rows(source.declared(PRICE_FEED.name, source_df), expected_df)
